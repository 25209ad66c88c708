"""Cleaning a document corpus for language-model training, stage by stage.

Each stage takes what the one before it kept. All but the last return the columns of ``documents``;
the last adds each document's token ids and the text decoded from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.llm import byte_bpe, decontamination, quality, simhash, toxicity
from apothecary.llm.storage import free_name, materialise, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold too much benchmark text."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed token ids and the text decoded from them."""
    both = free_name(docs, "both")
    tokens = docs.select("*", byte_bpe.round_trip(F.col("text"), byte_bpe.default_vocabulary()).alias(both))
    return tokens.select(*docs.columns, F.col(f"{both}.token_ids").alias(free_name(docs, "token_ids")),
                         F.col(f"{both}.decoded").cast("string").alias(free_name(docs, "decoded_text")))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
