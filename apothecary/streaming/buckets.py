"""Stored tables that a stream keeps current by rewriting only the buckets a batch touches.

Every table is cut into buckets by its key. A batch writes the buckets it changes into folders of its own;
one record then names them for all tables of the batch at once, so readers see a batch whole or not at all.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.session import append_records, new_run_id

VERSIONS = "_versions"
VERSION_SCHEMA = "version bigint, table_name string, bucket int, run string"
BUCKETS = 32


class BucketedTables:
    """The tables under ``root`` as they were when this object was made, and one batch of changes to them.

    ``tables`` names each table's columns (DDL) and key. There may be only one writer at a time, and tables
    keep the number of buckets that they began with.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, tuple[str, tuple[str, ...]]], buckets: int = BUCKETS):
        self.spark, self.root, self.tables, self.buckets = spark, root, tables, buckets
        self.run = new_run_id()
        try:
            log = spark.read.schema(VERSION_SCHEMA).json(os.path.join(root, VERSIONS))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            log = spark.createDataFrame([], VERSION_SCHEMA)  # nothing was stored yet
        current = log.groupBy("table_name", "bucket").agg(F.max(F.struct("version", "run")).alias("last")).collect()
        self.runs = {(r["table_name"], r["bucket"]): r["last"]["run"] for r in current}  # as many as there are buckets
        self.version = 1 + max((r["last"]["version"] for r in current), default=0)

    def read(self, name: str, buckets: set[int] | None = None) -> DataFrame:
        """The table, or some buckets of it, with this batch's changes so far."""
        columns, _ = self.tables[name]
        places = {b: run for (table, b), run in self.runs.items() if table == name and (buckets is None or b in buckets)}
        if not places:
            return self.spark.createDataFrame([], columns)
        folder = os.path.join(self.root, name)
        stored = self.spark.read.schema(f"{columns}, run string, bucket int").option("basePath", folder).parquet(
            *(os.path.join(folder, f"run={run}") for run in sorted(set(places.values()))))
        return stored.where(F.concat_ws("/", "run", "bucket").isin([f"{run}/{b}" for b, run in places.items()])).drop("run", "bucket")

    def change(self, name: str, keys: DataFrame, new_rows: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the buckets that hold ``keys``: ``new_rows`` gets their rows and returns what replaces them.

        A table can be changed once in a batch.
        """
        _, key = self.tables[name]
        place = F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int")
        touched = {r["bucket"] for r in keys.select(place.alias("bucket")).distinct().collect()}
        if touched:
            rows = new_rows(self.read(name, touched)).withColumn("bucket", place)
            rows.repartition("bucket").write.partitionBy("bucket").parquet(os.path.join(self.root, name, f"run={self.run}"))
            self.runs |= {(name, b): self.run for b in touched}

    def replace(self, name: str, keys: DataFrame, rows: DataFrame) -> None:
        """Remove all rows with one of ``keys`` and add ``rows``, whose keys must be among them."""
        _, key = self.tables[name]
        self.change(name, keys, lambda before: before.join(keys, list(key), "left_anti").unionByName(rows.select(*before.columns)))

    def commit(self) -> None:
        """Let readers see all changes."""
        changed = [(self.version, name, b, run) for (name, b), run in self.runs.items() if run == self.run]
        if changed:
            append_records(self.spark.createDataFrame(changed, VERSION_SCHEMA), os.path.join(self.root, VERSIONS))
