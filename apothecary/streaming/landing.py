"""Continuous landing-zone ingestion: each newly landed file is parsed exactly once.

Landed files arrive as rows ``(path, modification_time, length, content)`` in a folder of
Parquet files (or any file source with that schema). The stream drops a path it has already
seen (state keyed by path), parses each micro-batch with the batch parser
(``sources.landing.landing_zone_records``) and appends the records to ``target`` under a
folder per batch id, so records equal the batch ingest once all files have arrived.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from apothecary.sources import landing

LANDED_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
#: Size of the files that one batch reads. A batch has a fixed cost, which many small files share.
BATCH_BYTES = 1 << 30


def _writer(target: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records = landing.landing_zone_records(batch)
        records.write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))

    return write_batch


def start(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    batch_bytes: int = BATCH_BYTES,
    available_now: bool = True,
):
    """Start the ingest stream from ``source`` into ``target``; returns the StreamingQuery."""
    stream = (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source)
        .dropDuplicates(["path"])
    )
    writer = stream.writeStream.foreachBatch(_writer(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def records(spark: SparkSession, target: str) -> DataFrame:
    """All records appended so far."""
    return spark.read.schema(landing.RECORDS_SCHEMA + ", batch_id bigint").parquet(target).select(
        "path", "member", "rec_no", "header", "cells"
    )


def run_until_caught_up(spark: SparkSession, source: str, target: str, checkpoint: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Process every file currently in ``source`` and return all records so far."""
    query = start(spark, source, target, checkpoint, batch_bytes, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return records(spark, target)
