"""Catalog tables that several loads change together.

A load writes the rows of each table into a folder of its own, ``<root>/<table>/load=<id>``. One record
under ``<root>/_loads`` then names the loads that each changed table consists of. Catalog tables are views
over the loads that the latest record names. So readers see all tables of a load at once, or none
of them if it stopped before the record; appending rewrites nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.session import append_records, new_run_id

LOADS = "_loads"
LOADS_SCHEMA = "committed_at string, table_name string, loads array<string>"


class Load:
    """One change of some tables of ``database``, whose files are under ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark, self.database, self.root = spark, database, root
        self.id = f"load-{new_run_id()}"
        self.written: list[str] = []
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        if not _records_exist(spark, root):  # views need a record to be defined on
            self._record([("", "", [""])])

    def write(self, name: str, df: DataFrame) -> int:
        """Write a table's new rows, unseen by readers; returns their number. Without rows the table stays as it is."""
        path = os.path.join(self.root, name, f"load={self.id}")
        df.write.parquet(path)
        rows = self.spark.read.schema(df.schema).parquet(path).count()  # from the files' footers
        if rows:
            self.written.append(name)
        return rows

    def commit(self, append: bool = False) -> None:
        """Make the new rows the content of their tables, or add them to it."""
        if not self.written:
            return
        before = live_loads(self.spark, self.root) if append else {}
        for name in self.written:
            self.spark.sql(view_sql(self.spark, self.database, self.root, name, self.id))
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        self._record([(now, name, [*before.get(name, []), self.id]) for name in self.written])

    def _record(self, rows: list[tuple]) -> None:
        records = self.spark.createDataFrame(rows, LOADS_SCHEMA)
        append_records(records, os.path.join(self.root, LOADS))


def _records_exist(spark: SparkSession, root: str) -> bool:
    try:
        return not spark.read.schema(LOADS_SCHEMA).json(os.path.join(root, LOADS)).isEmpty()
    except AnalysisException:
        return False


def live_loads(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The loads that each table consists of; nothing before the first load."""
    if not _records_exist(spark, root):
        return {}
    records = spark.read.schema(LOADS_SCHEMA).json(os.path.join(root, LOADS)).where("table_name <> ''")
    return dict(map(tuple, records.groupBy("table_name").agg(F.max_by("loads", "committed_at")).collect()))  # a row per table


def view_sql(spark: SparkSession, database: str, root: str, name: str, load: str) -> str:
    """The view that finds the live loads of a table; it keeps the columns of the first load."""
    columns = ", ".join(f"`{c}`" for c in spark.read.parquet(os.path.join(root, name, f"load={load}")).columns)
    return f"""
        CREATE VIEW IF NOT EXISTS `{database}`.`{name}` AS SELECT {columns} FROM parquet.`{os.path.join(root, name)}`
        WHERE array_contains((SELECT max_by(loads, committed_at) FROM json.`{os.path.join(root, LOADS)}` WHERE table_name = '{name}'), load)"""


def loaded(spark: SparkSession, database: str, root: str, name: str) -> DataFrame | None:
    """A catalog table as its readers see it; None if it was never loaded."""
    return spark.table(f"`{database}`.`{name}`") if name in live_loads(spark, root) else None
