"""Quality checks, profiling and publishing on small hand-made tables."""

from apothecary.contracts import TABLES
from apothecary.operators import profile, quality
from apothecary.sinks import publish, read_published


def _table(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def _app(no):
    return (no, "N", "X", "Active", None, None)


def _prod(appl, prod="001"):
    return (appl, prod, *([None] * 11), None)


def test_duplicate_and_null_keys(spark):
    tables = {name: None for name in TABLES}
    tables["ob_dim_application"] = _table(spark, "ob_dim_application", [_app("a"), _app("a"), _app("a"), _app(None), _app(None)])
    contract = quality.table_contract(tables)
    status = {r.table_name: r.status for r in contract.collect()}
    assert status["ob_dim_application"] == "ok" and status["ob_dim_product"] == "error"
    m = quality.key_measures(tables, contract)
    dup = {r.table_name: (r.surplus_rows, r.severity) for r in quality.duplicate_keys(m).collect()}
    nul = {r.table_name: (r.null_key_rows, r.severity) for r in quality.null_keys(m).collect()}
    assert dup == {"ob_dim_application": (3, "WARN")}
    assert nul == {"ob_dim_application": (2, "WARN")}


def test_foreign_keys_count_distinct_non_null_keys(spark):
    tables = {name: None for name in TABLES}
    tables["ob_dim_application"] = _table(spark, "ob_dim_application", [_app("a")])
    tables["ob_dim_product"] = _table(spark, "ob_dim_product", [_prod("a"), _prod("b"), _prod("b"), _prod(None)])
    got = {(r.child, r.parent): r for r in quality.foreign_keys(tables).collect()}
    r = got[("ob_dim_product", "ob_dim_application")]
    assert (r.total, r.orphans, r.pct, r.sample, r.severity) == (2, 1, 50.0, ["b"], "WARN")
    missing = got[("ob_fact_patent", "ob_dim_product")]
    assert (missing.total, missing.orphans, missing.pct) == (None, None, None)


def test_report_fails_only_on_errors(spark):
    tables = {name: None for name in TABLES}
    tables["ob_dim_application"] = _table(spark, "ob_dim_application", [_app("a"), _app("a")])
    report = quality.quality_report(tables)
    errors, warnings = quality.error_count(report)
    assert errors == 12  # every missing table is an error
    assert warnings == 1


def test_profile_types(spark):
    df = spark.createDataFrame(
        [("007", "0", "Y", "x", "1", None, "2.5", "AB"), ("012", "1", "N", "y" * 60, "2", None, "3", "01")],
        "a string, b string, c string, d string, ProductCode string, e string, f string, TECode string",
    )
    got = {r.column_name: r.sql_type for r in profile.profile_table("t", df).collect()}
    assert got == {
        "a": "VARCHAR(50)", "b": "INTEGER", "c": "BOOLEAN", "d": "VARCHAR(200)", "ProductCode": "INTEGER",
        "e": "TEXT", "f": "NUMERIC", "TECode": "VARCHAR(50)",
    }


def test_publish_shows_only_complete_versions(spark, tmp_path):
    root = str(tmp_path / "out")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    first = {r.table_name: r.row_count for r in publish({"t": df, "empty": df.limit(0)}, root).collect()}
    assert first == {"t": 2, "empty": 0}
    publish({"t": df.union(df)}, root)
    assert read_published(spark, root, "t").count() == 4
    assert read_published(spark, root, "empty").count() == 0
    assert read_published(spark, root, "never") is None
