"""Publishing curated tables so that readers only ever see complete versions.

Each publish writes every table of a refresh to a fresh run folder, ``<root>/<table>/run=<id>``,
and only then appends one manifest record per table to ``<root>/_manifest``, all in one file. Several
jobs may publish under one root at the same time.
Readers resolve a table through the manifest's latest record, so a refresh stopped part-way
leaves the previous version visible, and a rerun publishes a new, complete version instead of
adding rows to an old one.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apothecary.session import append_records, new_run_id

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "table_name string, run_id string, path string, row_count bigint, published_at string"
COUNTS_SCHEMA = "table_name string, row_count bigint"


def _run_path(root: str, name: str, run_id: str) -> str:
    return os.path.join(root, name, f"run={run_id}")


def write_version(df: DataFrame, root: str, name: str, run_id: str) -> tuple[str, int]:
    """Write one table version as Parquet and return its path and row count."""
    path = _run_path(root, name, run_id)
    df.write.mode("errorifexists").parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path).count()
    return path, rows


def publish(tables: dict[str, DataFrame], root: str, run_id: str | None = None) -> DataFrame:
    """Write all tables, then make them visible together. Returns (table_name, row_count)."""
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    run_id = run_id or new_run_id()
    records = []
    for name, df in tables.items():
        path, rows = write_version(df, root, name, run_id)
        records.append((name, run_id, path, rows))
    stamp = dt.datetime.now(dt.timezone.utc).isoformat()
    manifest = spark.createDataFrame(
        [(n, r, p, c, stamp) for n, r, p, c in records], MANIFEST_SCHEMA
    )
    append_records(manifest, os.path.join(root, MANIFEST))
    return spark.createDataFrame([(n, c) for n, _, _, c in records], COUNTS_SCHEMA)


def latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """The manifest record of the current version of every published table."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(root, MANIFEST))
    return (
        manifest.groupBy("table_name")
        .agg(F.max_by(F.struct("run_id", "path", "row_count", "published_at"),
                      F.struct("published_at", "run_id")).alias("v"))
        .select("table_name", "v.*")
    )


def read_published(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame | None:
    """The current version of a published table, or None when it was never published."""
    try:
        current = latest_versions(spark, root).where(F.col("table_name") == name).select("path").first()
    except Exception:
        return None
    if current is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(current["path"])
