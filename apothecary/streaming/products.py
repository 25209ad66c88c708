"""Keeping one current row per approved product as monthly snapshot files land.

Each micro-batch of product rows is merged into a stored table that is cut into buckets by product.
Of a product's rows the one from the newest file stays, so a file that lands late, or lands again,
never replaces newer rows. Only the buckets that a batch touches are written anew, each batch into a
folder of its own; one record names the new folders, and readers see a batch from then on or not at all.
Merging the same rows twice changes nothing, so a batch may be replayed after a stop.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.plans import orange
from apothecary.session import append_records, checkpoint_dir, new_run_id, output_root

SOURCE_SCHEMA = "ord bigint, src_file string, line_no bigint, " + ", ".join(f"{c} string" for c in orange.PRODUCT_FILE_COLUMNS)
KEYS = ("ApplNo", "ProductNo")
#: Parts in which the table is rewritten. A table keeps the number that it began with.
BUCKETS = 32
#: Size of the files that one batch merges. Many small files share a batch, so the table is not rewritten for each of them.
BATCH_BYTES = 256 << 20
VERSIONS = "_versions"
VERSION_SCHEMA = "bucket int, batch_id bigint, path string"


def product_versions(products: DataFrame) -> DataFrame:
    """Product rows in the dimension's columns after their file and order; rows without a full key are left out."""
    columns = orange.product_columns()
    order = ["src_file", "ord"]
    rows = orange.cleaned(products).select(*[columns[k].alias(k) for k in KEYS], *order, *[c.alias(n) for n, c in columns.items() if n not in KEYS])
    return rows.dropna(subset=KEYS)


def newest(rows: DataFrame) -> DataFrame:
    """Of each product the whole row with the greatest file name, and in it the greatest ``ord``."""
    others = [c for c in rows.columns if c not in KEYS]
    kept = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*others), F.struct("src_file", "ord")).alias("row"))
    return kept.select(*KEYS, "row.*")


def current_products(spark: SparkSession, root: str, buckets: list[int] | None = None) -> DataFrame | None:
    """The stored table, or some of its buckets; None before anything was merged."""
    try:
        versions = spark.read.schema(VERSION_SCHEMA).json(os.path.join(root, VERSIONS))
    except AnalysisException:  # no batch was merged yet
        return None
    if buckets is not None:
        versions = versions.where(F.col("bucket").isin(buckets))
    paths = [r["path"] for r in versions.groupBy("bucket").agg(F.max_by("path", F.struct("batch_id", "path")).alias("path")).collect()]
    return spark.read.parquet(*paths) if paths else None


def merge(batch: DataFrame, batch_id: int, root: str, buckets: int = BUCKETS) -> None:
    """Merge product rows into the table under ``root``."""
    spark = batch.sparkSession
    place = F.pmod(F.xxhash64(*KEYS), F.lit(buckets)).cast("int")
    arrived = newest(product_versions(batch)).persist()
    touched = [r["bucket"] for r in arrived.select(place.alias("bucket")).distinct().collect()]
    if touched:
        before = current_products(spark, root, touched)
        merged = arrived if before is None else newest(arrived.unionByName(before))
        folder = os.path.join(root, f"batch-{batch_id:09d}-{new_run_id()}")
        merged.withColumn("bucket", place).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        versions = [(b, batch_id, os.path.join(folder, f"bucket={b}")) for b in touched]
        append_records(spark.createDataFrame(versions, VERSION_SCHEMA), os.path.join(root, VERSIONS))
    arrived.unpersist()


def run_until_caught_up(spark: SparkSession, source: str, root: str, checkpoint: str, batch_bytes: int = BATCH_BYTES) -> DataFrame | None:
    """Merge every file of ``source`` that has not been merged; returns the stored table."""
    stream = spark.readStream.schema(SOURCE_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(source)
    query = stream.writeStream.foreachBatch(lambda batch, batch_id: merge(batch, batch_id, root)).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return current_products(spark, root)


def snapshot_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table after all delivered snapshot rows have streamed into a new one."""
    run = new_run_id()
    source = os.path.join(data_dir, "ob_products.parquet*")  # a pattern, because the table may be one file or a folder
    merged = run_until_caught_up(spark, source, os.path.join(output_root(spark), "current_products", run),
                                 os.path.join(checkpoint_dir(spark), f"current-products-{run}"))
    return newest(product_versions(spark.createDataFrame([], SOURCE_SCHEMA))) if merged is None else merged
