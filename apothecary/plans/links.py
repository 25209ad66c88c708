"""Links that the delivered tables leave open: between biologics, and from products to drug concepts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.functions.text import trim_space
from apothecary.plans import orange, purple
from apothecary.session import read_input
from apothecary.sources import concepts


def reference_licences(rows: DataFrame) -> DataFrame:
    """The licence numbers of each biosimilar's reference product, found by its name without case; null without any."""
    pairs = purple.dim_biosimilar(rows).select("BLANumber", "ReferenceProductName").distinct()
    references = purple.dim_product(rows).where("IsReferenceProductFlag = 'Y' and BLANumber is not null").select(
        F.lower("ProprietaryName").alias("name"), F.col("BLANumber").alias("ReferenceBLANumber")).distinct()
    return pairs.join(references, F.lower("ReferenceProductName") == F.col("name"), "left").drop("name")


def ingredient_concepts(products: DataFrame, responses: DataFrame) -> DataFrame:
    """The concept ids of every approved product's ingredients, by name without case; null without any."""
    def key(name):
        return F.upper(trim_space(name))

    listed = orange.dim_product(products).select("ApplNo", "ProductNo", "ActiveIngredient").dropna().distinct()
    parts = listed.select("ApplNo", "ProductNo", F.explode(F.split("ActiveIngredient", ";")).alias("part"))
    parts = parts.select("ApplNo", "ProductNo", key("part").alias("Ingredient")).where("Ingredient <> ''").distinct()
    known = concepts.properties(responses).select("rxcui", "name", "tty").unionByName(
        concepts.edges(responses).select("rxcui", "name", "tty"))
    named = known.where("tty in ('IN', 'PIN') and rxcui is not null").select(
        key("name").alias("Ingredient"), F.col("rxcui").alias("RxCUI_Ingredient")).distinct()
    return parts.join(named, "Ingredient", "left").select("ApplNo", "ProductNo", "Ingredient", "RxCUI_Ingredient")


def reference_licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference_licences(read_input(spark, data_dir, "pb_rows"))


def ingredient_concepts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredient_concepts(read_input(spark, data_dir, "ob_products"), read_input(spark, data_dir, "concept_responses"))
