"""Ingesting landed files as they arrive."""

import datetime as dt
import os

from apothecary.streaming import landing


def test_small_files_share_a_batch(spark, tmp_path):
    source, target, checkpoint = (str(tmp_path / name) for name in ("source", "target", "checkpoint"))
    for i in range(5):  # made-up downloads, too small to hold a table
        landed = [(f"landed/{i}.csv", dt.datetime(2020, 1, 1 + i), 1, b"x")]
        spark.createDataFrame(landed, landing.LANDED_SCHEMA).coalesce(1).write.parquet(f"{source}/arrival={i}")
    assert landing.run_until_caught_up(spark, source, target, checkpoint).count() == 0
    assert len([name for name in os.listdir(target) if name.startswith("batch_id=")]) == 1
