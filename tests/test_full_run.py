"""From landed files to checked and loaded tables (all file contents are made up for the tests)."""

import os
import re
import shutil

import pytest

from apothecary import catalog
from apothecary.contracts import TABLES
from apothecary.plans import refresh
from tests.conftest import data_root
from tests.test_landed import _archive
from tests.test_landing import _big, _files

EXPORT = (
    "N/R/U,BLA Number,Applicant,Proprietary Name,Ref. Product Proprietary Name,Exclusivity Expiration Date\n"
    "N,100,Acme,Brand,,Jan 2 2030\nN,101,Beta,Copy,Brand,\n")


def _landing(spark, folder, *more):
    for name in ("seed_names", "concept_responses"):
        shutil.copyfile(os.path.join(data_root(), "sf0.001", f"{name}.parquet"), folder / f"{name}.parquet")
    _files(spark, [("z/1.zip", _archive()), ("p/purple.csv", _big(EXPORT)), *more]).write.parquet(str(folder / "landed_files.parquet"))
    return str(folder)


def _run(spark, folder, database):
    rows = refresh.run_from_files(spark, folder, database)
    assert [r[:2] for r in rows] == [(force, name) for force in (False, True) for name in TABLES]
    return {force: {name: (status, count) for f, name, status, count in rows if f == force} for force in (False, True)}


def test_clean_files_are_loaded_and_checked(spark, tmp_path):
    folder = _landing(spark, tmp_path)
    found = _run(spark, folder, "clean_run")
    assert found[False] == found[True]
    assert all(status == "loaded" and count for status, count in found[True].values())
    seen = {r["table_name"]: r for r in refresh.check_loaded_tables(spark, "clean_run").collect()}
    assert {name: r["row_count"] for name, r in seen.items()} == {name: count for name, (_, count) in found[True].items()}
    assert (seen["pb_dim_application"]["surplus_rows"], seen["pb_dim_application"]["orphans"], seen["pb_dim_application"]["severity"]) == (0, 0, None)
    assert seen["ob_dim_tecode"]["surplus_rows"] is None
    # a change to a stored table shows in the next check
    refresh.load_table(spark.table("clean_run.pb_dim_application"), "pb_dim_application", "append", "clean_run")
    again = {r["table_name"]: r for r in refresh.check_loaded_tables(spark, "clean_run").collect()}
    assert (again["pb_dim_application"]["surplus_rows"], again["pb_dim_application"]["severity"]) == (2, "WARN")


def test_errors_block_unless_forced(spark, tmp_path):
    folder = _landing(spark, tmp_path, ("x/page.txt", b"<html>" + b"x" * 2000), ("x/pb_dim_product.csv", b"BLANumber\n7\n"))
    found = _run(spark, folder, "blocked_run")
    assert set(found[False].values()) == {("blocked", 0)}
    assert {name for name, (status, _) in found[True].items() if status == "skipped"} == {
        "pb_dim_biosimilar", "pb_fact_exclusivity", "pb_dim_application"}
    seen = {r["table_name"]: (r["row_count"], r["severity"]) for r in refresh.check_loaded_tables(spark, "blocked_run").collect()}
    assert seen["pb_dim_application"] == (None, "ERROR") and seen["pb_dim_product"] == (1, None)


def test_a_load_that_stops_leaves_all_earlier_tables(spark, monkeypatch):
    first, second = (spark.createDataFrame([(n,)], "n int") for n in (1, 2))
    refresh.load_tables({"a": first, "b": first}, database="stopped_run")
    record = catalog.Load._record
    monkeypatch.setattr(catalog.Load, "_record", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        refresh.load_tables({"a": second, "b": second, "c": second}, database="stopped_run")
    assert [spark.table(f"stopped_run.{t}").collect()[0][0] for t in "ab"] == [1, 1]
    assert spark.table("stopped_run.c").count() == 0
    monkeypatch.setattr(catalog.Load, "_record", record)
    refresh.load_tables({"a": second, "b": second, "c": second}, database="stopped_run")
    assert [r["n"] for t in "abc" for r in spark.table(f"stopped_run.{t}").collect()] == [2, 2, 2]


def test_only_live_loads_are_read(spark):
    for n in range(3):
        refresh.load_tables({"a": spark.createDataFrame([(n,)], "n int")}, database="pruned_run")
    scan = spark.table("pruned_run.a")
    assert [r["n"] for r in scan.collect()] == [2]
    assert re.search(r"PartitionFilters: [^:]*array_contains", scan._jdf.queryExecution().executedPlan().toString())


def test_a_failed_build_does_not_stop_the_others(spark, tmp_path):
    folder = _landing(spark, tmp_path)
    (tmp_path / "concept_responses.parquet").write_bytes(b"no table")
    found = _run(spark, folder, "failed_run")
    for run, other in ((found[False], "blocked"), (found[True], "loaded")):
        assert {name: status for name, (status, _) in run.items()} == {
            name: "failed" if t.group == "rxnorm" else other for name, t in TABLES.items()}
