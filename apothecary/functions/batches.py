"""Handing rows to Python and back to Spark in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Characters, about, in a batch.
BATCH = 4 << 20


#: Bytes, about, that are handed to Python at once where rows hold whole files. Spark's default is 64 MB for each task.
INPUT_BYTES = 4 << 20
INPUT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_input(spark: SparkSession) -> None:
    """Lower the bytes that the session hands to Python at once, unless it sets them itself."""
    if INPUT_CONF not in spark.conf.getAll:
        spark.conf.set(INPUT_CONF, str(INPUT_BYTES))


def _size(value) -> int:
    if isinstance(value, str):
        return len(value)
    return 8 + sum(map(_size, value)) if isinstance(value, list) else 8


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], ddl: str) -> DataFrame:
    """The rows that ``function`` makes of the batches of each partition, with the columns of ``ddl``."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in function(batches):
            held.append(row)
            size += sum(map(_size, row))
            if size >= BATCH:
                yield batch(held)
                held, size = [], 0
        if held:
            yield batch(held)

    return df.mapInArrow(run, ddl)
