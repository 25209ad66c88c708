"""What all monthly snapshots together say about each approved product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apothecary.plans import orange

KEYS = ["ApplNo", "ProductNo"]


def protection_end(products: DataFrame, patents: DataFrame, exclusivity: DataFrame) -> DataFrame:
    """Per product, the last patent and exclusivity dates of all snapshots and the later of both; null without any."""
    listed = orange.dim_product(products).select(*KEYS).dropna().distinct()
    patented = orange.fact_patent(patents).groupBy(*KEYS).agg(F.max("PatentExpiration").alias("LastPatentExpiration"))
    exclusive = orange.fact_exclusivity(exclusivity).groupBy(*KEYS).agg(F.max("ExclusivityEndDate").alias("LastExclusivityEnd"))
    return listed.join(patented, KEYS, "left").join(exclusive, KEYS, "left").withColumn(
        "ProtectedUntil", F.greatest("LastPatentExpiration", "LastExclusivityEnd"))


def status_history(products: DataFrame) -> DataFrame:
    """Periods of unchanged marketing status per product, over the snapshot files that list it.

    Rows are first reduced to one per product and file, so a window never holds more rows than there are files.
    """
    p = orange.cleaned(products).select(
        F.col("appl_no").alias("ApplNo"), F.col("product_no").alias("ProductNo"), "src_file", "ord", F.upper("type").alias("status"))
    listed = p.dropna(subset=KEYS).groupBy(*KEYS, "src_file").agg(F.max_by("status", "ord").alias("status"))
    by_file = Window.partitionBy(*KEYS).orderBy("src_file")
    changed = F.lag("src_file").over(by_file).isNull() | ~F.col("status").eqNullSafe(F.lag("status").over(by_file))
    marked = listed.withColumn("changed", changed).withColumn("last", F.lead("src_file").over(by_file).isNull())
    periods = marked.withColumn("period", F.count_if("changed").over(by_file)).groupBy(*KEYS, "period")
    return periods.agg(
        F.min("src_file").alias("first_file"), F.max("src_file").alias("last_file"), F.max("status").alias("MarketingStatus"),
        F.count("*").alias("snapshots"), F.bool_or("last").alias("is_current")).drop("period")


def protection_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return protection_end(**orange.read_sources(spark, data_dir))


def status_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_history(orange.read_sources(spark, data_dir)["products"])
