"""Catalog and JDBC loads on small tables; the JDBC target is an in-memory database of this process."""

from apothecary.contracts import TABLES
from apothecary.plans import refresh


def test_catalog_replace_and_append(spark):
    df = spark.createDataFrame(
        [(" 000123 ", "001", *([None] * 5), "Y", "N", "RX", "AB", None, None, None)], TABLES["ob_dim_product"].schema
    )
    assert refresh.load_table(df, "t_load", "replace", database="loadtest") == 1
    assert refresh.load_table(df, "t_load", "append", database="loadtest") == 1
    got = spark.table("loadtest.t_load")
    assert got.count() == 2
    row = got.first()
    assert row.ApplNo == "000123" and row.ReferenceListedDrugFlag is True and row.ReferenceStandardFlag is False
    assert refresh.load_table(df.limit(0), "t_load", "replace", database="loadtest") == 0
    assert spark.table("loadtest.t_load").count() == 2
    assert refresh.load_table(df, "t_load", "replace", database="loadtest") == 1
    assert spark.table("loadtest.t_load").count() == 1


def test_jdbc_load_in_batches(spark):
    # The embedded database rejects nulls bound to bounded text columns, so every declared cell is filled.
    df = spark.createDataFrame(
        [("1", "10", "00001000203", 1), ("1", "11", "00001000204", 0), ("2", "12", "00001000205", 0)],
        "IngredientRxCUI string, ProductRxCUI string, NDC11 string, IsCurrent int",
    )
    url = "jdbc:derby:memory:apothecary_loads;create=true"
    assert refresh.load_jdbc(df, url, "PACKS", batch_rows=2, partitions=2) == 3
    assert refresh.load_jdbc(df, url, "PACKS", mode="append") == 3
    back = spark.read.jdbc(url, "PACKS")
    assert back.count() == 6
    assert refresh.load_jdbc(df, url, "PACKS") == 3
    assert spark.read.jdbc(url, "PACKS").count() == 3


def test_declared_types_reject_values_that_do_not_fit(spark):
    df = spark.createDataFrame(
        [("1", "x" * 300, None, 0, 0), ("2" * 25, "ok", None, 0, 0), ("3", "y" * 301, None, 0, 0)], TABLES["rxnorm_dim_ingredient"].schema
    )
    loaded = refresh.load_declared({"rxnorm_dim_ingredient": df}, database="declaredtest")
    assert loaded == [("rxnorm_dim_ingredient", 1, 2)]
    assert spark.table("declaredtest.rxnorm_dim_ingredient").count() == 1


def test_manifest_goes_on_after_an_unreadable_group(spark, tmp_path):
    loaded = {r["table_name"]: r["status"] for r in refresh.sink_load_manifest(spark, str(tmp_path)).collect()}
    assert loaded == dict.fromkeys(TABLES, "failed")
