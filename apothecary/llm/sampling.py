"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """(doc_id, label), one row per document; those with a null or with differing labels are left out."""
    one = labels.where(f"doc_id is not null and {label_col} is not null").groupBy("doc_id").agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("other"))
    return one.where("label = other").select("doc_id", "label")


def some_ids(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of a table with ``doc_id``, chosen by the id's hash."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def sampled_texts(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """(doc_id, text, label) of the chosen ids, a table bounded by its sampling that is broadcast."""
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
