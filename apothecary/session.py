"""Session helpers: input tables, the shared checkpoint folder and the output root."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "apothecary.output.dir"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish curated tables.

    ``apothecary.output.dir`` when set, else a folder inside the session's warehouse, which on a
    cluster is shared storage.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return configured or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "apothecary")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Only when the session names none (as in local tests) is a folder under the output root set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    path = configured or os.path.join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def new_run_id() -> str:
    return uuid.uuid4().hex


def append_records(records: DataFrame, folder: str) -> None:
    """Add a few records to a folder of JSON files as one new file, which appears whole.

    Jobs that write to one folder with Spark at the same time delete each other's unfinished files. So the
    file is written in a folder of its own, unseen by readers, and then moved.
    """
    own = os.path.join(folder, f"_new-{new_run_id()}")
    records.coalesce(1).write.json(own)
    jvm, conf = records.sparkSession._jvm, records.sparkSession._jsparkSession.sessionState().newHadoopConf()
    path = jvm.org.apache.hadoop.fs.Path
    files = path(own).getFileSystem(conf)
    for written in files.globStatus(path(own, "part-*")):
        if not files.rename(written.getPath(), path(folder, written.getPath().getName())):
            raise OSError(f"{written.getPath()} could not be moved to {folder}")
    files.delete(path(own), True)
