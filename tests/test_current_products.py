"""Merging snapshot files into one current row per product."""

import os
import random

import duckdb
import pytest

from apothecary.plans import orange
from apothecary.streaming import products
from tests.conftest import data_root

NAMES = ["ApplNo", "ProductNo", "src_file", "ord", "TradeName", "ActiveIngredient", "Strength", "DosageForm", "Route",
         "ReferenceListedDrugFlag", "ReferenceStandardFlag", "MarketingStatus", "TECode"]


def expected(spark, folder):
    """By a plain loop over cleaned rows."""
    kept = {}
    for row in products.product_versions(spark.read.parquet(f"{folder}/ob_products.parquet")).collect():
        key = (row["ApplNo"], row["ProductNo"])
        if key not in kept or (row["src_file"], row["ord"]) > (kept[key]["src_file"], kept[key]["ord"]):
            kept[key] = row
    return {tuple(r) for r in kept.values()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, folder):
    folder = os.path.join(data_root(), folder)
    found = products.snapshot_merge_job(spark, folder)
    assert found.columns == NAMES
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected(spark, folder)
    keys = duckdb.sql(f"select count(distinct (trim(appl_no, ' \t'), trim(product_no, ' \t'))) from '{folder}/ob_products.parquet' "
                      "where trim(appl_no, ' \t') <> '' and trim(product_no, ' \t') <> ''").fetchall()[0][0]
    assert len(rows) == keys


def test_late_and_repeated_files_and_restarts(spark, tmp_path):
    delivered = spark.read.parquet(os.path.join(data_root(), "sf0.001", "ob_products.parquet")).toPandas()
    files = sorted(delivered["src_file"].unique())[-6:]
    arrivals = [*files, files[0], files[3]]
    random.Random(4).shuffle(arrivals)
    source, root, checkpoint = (str(tmp_path / name) for name in ("source", "root", "checkpoint"))
    for i, name in enumerate(arrivals):
        part = delivered[delivered["src_file"] == name]
        spark.createDataFrame(part, products.SOURCE_SCHEMA).coalesce(1).write.parquet(f"{source}/arrival={i}")
        if i in (2, 3, len(arrivals) - 1):  # the stream starts anew each time
            found = products.run_until_caught_up(spark, source, root, checkpoint)
    given = tmp_path / "given"
    spark.createDataFrame(delivered[delivered["src_file"].isin(files)], products.SOURCE_SCHEMA).write.parquet(str(given / "ob_products.parquet"))
    assert {tuple(r) for r in found.collect()} == expected(spark, str(given))


def _rows(spark, *rows):
    """Made-up product rows: (ord, file, application, trade name)."""
    blank = dict.fromkeys(orange.PRODUCT_FILE_COLUMNS)
    return spark.createDataFrame(
        [tuple({"ord": o, "src_file": f, "line_no": 1, **blank, "appl_no": a, "product_no": "001", "trade_name": t}.values()) for o, f, a, t in rows],
        products.SOURCE_SCHEMA)


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    root = str(tmp_path / "root")
    products.merge(_rows(spark, *((i, "2020-01", str(i), "old") for i in range(200))), 0, root)
    products.merge(_rows(spark, (900, "2020-02", "7", None), (901, "2019-12", "8", "late")), 1, root)
    written = {name for name in os.listdir(root) if name.startswith("batch-000000001")}
    assert len([x for x in os.listdir(f"{root}/{written.pop()}") if x.startswith("bucket=")]) <= 2
    found = {r["ApplNo"]: r["TradeName"] for r in products.current_products(spark, root).collect()}
    assert found == {str(i): "old" for i in range(200)} | {"7": None}


def test_a_stop_before_the_record_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "root")
    products.merge(_rows(spark, (1, "2020-01", "1", "old")), 0, root)
    monkeypatch.setattr(products, "VERSION_SCHEMA", None)  # writing the record fails
    with pytest.raises(Exception):
        products.merge(_rows(spark, (2, "2020-02", "1", "new")), 1, root)
    monkeypatch.undo()
    assert [r["TradeName"] for r in products.current_products(spark, root).collect()] == ["old"]
    products.merge(_rows(spark, (2, "2020-02", "1", "new")), 1, root)
    assert [r["TradeName"] for r in products.current_products(spark, root).collect()] == ["new"]


def test_small_files_share_a_batch(spark, tmp_path):
    source, root, checkpoint = (str(tmp_path / name) for name in ("source", "root", "checkpoint"))
    for i in range(5):
        _rows(spark, (i, f"2020-0{i}", "1", f"name {i}")).coalesce(1).write.parquet(f"{source}/arrival={i}")
    found = products.run_until_caught_up(spark, source, root, checkpoint)
    assert [r["TradeName"] for r in found.collect()] == ["name 4"]
    assert len([name for name in os.listdir(root) if name.startswith("batch-")]) == 1
