"""Keeping the concept tables current as service answers land.

Of each request the latest answer counts (``fetched_at``, ties to the highest ``response_id``), whatever
the order of arrival. What a batch of answers changes is worked out along the way they are used: the seeds
that read one of them are expanded anew, then the products and ingredients that those seeds found before
or find now, or whose own answers arrived. All other rows stay as they are stored. The tables end equal to
the batch expansion over all answers, and a batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.contracts import TABLES
from apothecary.functions import clean
from apothecary.plans import concepts
from apothecary.sources import concepts as answers
from apothecary.streaming.buckets import BucketedTables

RESPONSES_SCHEMA = "response_id bigint, endpoint string, request_key string, fetched_at timestamp, body string"
INGREDIENTS, PRODUCTS, PACKS = "rxnorm_dim_ingredient", "rxnorm_dim_product", "rxnorm_dim_productpack"
REQUEST = ("endpoint", "request_key")
#: Size of the files that one batch merges. A batch has a fixed cost, which many small files share.
BATCH_BYTES = 256 << 20
#: Columns and key of each stored table: the latest answers, the id and brand names of each resolved seed, the drugs it found.
STORED = {
    "answers": (RESPONSES_SCHEMA, REQUEST),
    "seeds": ("seed_ord bigint, seed_id string, brands array<string>", ("seed_ord",)),
    "discoveries": ("seed_ord bigint, seed_id string, rxcui string, pos int", ("seed_ord",)),
    INGREDIENTS: (TABLES[INGREDIENTS].ddl, ("IngredientRxCUI",)),
    PRODUCTS: (TABLES[PRODUCTS].ddl, ("ProductRxCUI",)),
    PACKS: (TABLES[PACKS].ddl, ("ProductRxCUI",)),
}


def latest_answers(responses: DataFrame) -> DataFrame:
    last = responses.groupBy(*REQUEST).agg(
        F.max_by(F.struct("response_id", "fetched_at", "body"), F.struct("fetched_at", "response_id")).alias("a"))
    return last.select("a.response_id", *REQUEST, "a.fetched_at", "a.body")


def _request(endpoint: str, key: Column) -> Column:
    return F.struct(F.lit(endpoint).alias("endpoint"), key.alias("request_key"))


def _spellings(name: str) -> Column:
    """The names under which drugs are searched for a seed."""
    return F.array(F.col(name), F.lower(name), F.upper(name))


def _readers(seeds: DataFrame, found: DataFrame) -> DataFrame:
    """(seed_ord, endpoint, request_key): the requests whose answers each seed's expansion reads."""
    by_name = seeds.select("seed_ord", F.explode(F.concat(
        F.array(_request("rxcui", F.col("name"))), F.transform(_spellings("name"), lambda n: _request("drugs", n)))).alias("r"))
    by_id = found.select("seed_ord", F.explode(F.concat(
        F.array(_request("allrelated", F.col("seed_id"))), F.transform("brands", lambda n: _request("drugs", n)))).alias("r"))
    return by_name.unionByName(by_id).select("seed_ord", "r.*")


def merge(seeds: DataFrame, batch: DataFrame, root: str) -> None:
    """Merge a batch of answers into the tables under ``root``. ``seeds`` must be the same for all batches."""
    tables = BucketedTables(batch.sparkSession, root, STORED)
    kept = []

    def keep(df: DataFrame) -> DataFrame:
        kept.append(df.persist())
        return df

    try:
        _merge(tables, seeds, batch, keep)
    finally:
        for df in kept:
            df.unpersist()


def _merge(tables: BucketedTables, seeds: DataFrame, batch: DataFrame, keep) -> None:
    arrived = keep(latest_answers(batch))
    tables.change("answers", arrived, lambda before: latest_answers(before.unionByName(arrived.select(*before.columns))))
    stored = tables.read("answers")

    def asked(keys: DataFrame, *endpoints: str) -> DataFrame:
        """The latest answers of these endpoints to the requests in the only column of ``keys``."""
        wanted = keys.toDF("request_key")
        return stored.where(F.col("endpoint").isin(*endpoints)).join(wanted, "request_key", "left_semi")

    def arrived_for(column: str, *endpoints: str) -> DataFrame:
        return arrived.where(F.col("endpoint").isin(*endpoints)).select(F.col("request_key").alias(column))

    # seeds that read an answer of this batch
    named = seeds.select(F.col("seed_ord").cast("bigint").alias("seed_ord"), clean("name").alias("name")).dropna()
    touched = keep(_readers(named, tables.read("seeds")).join(arrived, list(REQUEST), "left_semi").select("seed_ord").distinct())
    own = named.join(touched, "seed_ord", "left_semi")
    resolved = keep(concepts.resolve_seeds(own, answers.name_index(asked(own.select("name"), "rxcui"), counted=True)))
    edges = keep(answers.edges(asked(resolved.select("rxcui"), "allrelated"), counted=True))
    brands = concepts.first_brands(edges)
    searched = own.select(F.explode(_spellings("name")).alias("name")).union(brands.select("brand_name"))
    hits = keep(answers.name_hits(asked(searched, "drugs"), counted=True))
    found = concepts.expand_prescribables(resolved, edges, hits)
    by_id = brands.groupBy("src").agg(F.collect_list("brand_name").alias("brands"))
    ids = resolved.join(by_id, resolved["rxcui"] == by_id["src"], "left").select(
        "seed_ord", F.col("rxcui").alias("seed_id"), F.coalesce("brands", F.array().cast("array<string>")).alias("brands"))

    def both(name: str, column: str, alias: str) -> DataFrame:
        """What the touched seeds had in ``column``, before or after this batch."""
        return before[name].unionByName(tables.read(name)).join(touched, "seed_ord", "left_semi").select(F.col(column).alias(alias))

    before = {name: tables.read(name) for name in ("seeds", "discoveries")}
    tables.replace("seeds", touched, ids)
    tables.replace("discoveries", touched, found)

    ingredients = keep(both("seeds", "seed_id", "IngredientRxCUI").union(
        arrived_for("IngredientRxCUI", "properties", "allrelated")).distinct())
    current = tables.read("seeds").select(F.col("seed_id").alias("IngredientRxCUI")).join(ingredients, "IngredientRxCUI", "left_semi")
    tables.replace(INGREDIENTS, ingredients, concepts.dim_ingredient(
        current.withColumnRenamed("IngredientRxCUI", "rxcui"), *_described(asked, ingredients)))

    products = keep(both("discoveries", "rxcui", "ProductRxCUI").union(
        arrived_for("ProductRxCUI", "properties", "allrelated", "ndcs", "allndcs")).distinct())
    finds = tables.read("discoveries").join(products.toDF("rxcui"), "rxcui", "left_semi")
    owned = keep(concepts.owned_products(finds))
    tables.replace(PRODUCTS, products, concepts.conform(
        concepts.dim_product_with_order(owned, *_described(asked, products)), PRODUCTS))
    codes = answers.ndc_lists(asked(products, "ndcs", "allndcs"), counted=True)
    tables.replace(PACKS, products, concepts.dim_productpack(owned, codes))
    tables.commit()


def _described(asked, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Properties and summarised neighbours of these concepts."""
    edges = answers.edges(asked(ids, "allrelated"), counted=True)
    return answers.properties(asked(ids, "properties"), counted=True), concepts.edge_summary(edges)


def current_table(spark: SparkSession, root: str, name: str = PRODUCTS) -> DataFrame:
    """A maintained table as of the last whole batch; empty before the first."""
    return BucketedTables(spark, root, STORED).read(name)


def start(
    spark: SparkSession,
    seeds: DataFrame,
    source: str,
    root: str,
    checkpoint: str,
    batch_bytes: int = BATCH_BYTES,
    available_now: bool = True,
):
    stream = spark.readStream.schema(RESPONSES_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(source)
    writer = stream.writeStream.foreachBatch(lambda batch, _: merge(seeds, batch, root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(
    spark: SparkSession, seeds: DataFrame, source: str, root: str, checkpoint: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Process every answer file currently in ``source``; return the maintained product table."""
    query = start(spark, seeds, source, root, checkpoint, batch_bytes, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_table(spark, root)
