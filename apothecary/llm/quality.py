"""Text quality from trusted positives and unlabelled text, by positive-unlabelled learning."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.llm.sampling import consistent_labels, sampled_texts, some_ids
from apothecary.llm.storage import fold, free_name, limit_batches, materialise, read_table

#: Most positives and unlabelled texts that training uses.
POSITIVES, UNLABELLED = 3_000, 6_000
#: The estimated prior bounds the true one from above, and too high a prior hides negatives; so much of it is used.
PRIOR_SHARE = 0.95
FOLDS, HELD_OUT_FOLD = 3, 1
#: Bytes processed at a time, so that a very long text needs no more memory than a short one.
CHUNK = 1 << 20


def _byte_classes() -> np.ndarray:
    """32 classes of bytes: letters regardless of case, digits, blanks, line ends, marks and others."""
    kinds = np.full(256, 31)
    for code in range(128):
        char = chr(code).lower()
        kinds[code] = ord(char) - 97 if char.isalpha() else 26 if char.isdigit() else 27 if char in " \t" else (
            28 if char in "\r\n" else 29 if char in ".,;:!?'\"()-" else 30)
    return kinds


CLASSES = _byte_classes()
WIDTH = 32 * 32 + 1
PRIOR_PAIRS = 200


def text_features(text: str | None) -> np.ndarray:
    """Square roots of shares in the whole text: of each pair of neighbouring byte classes, and of repeated words.

    Shares count the text as PRIOR_PAIRS longer than it is, so that a few characters decide little.
    """
    coded = (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(coded, np.uint8)
    counts = np.zeros(WIDTH)
    for start in range(0, len(data) - 1, CHUNK):
        kinds = CLASSES[data[start:start + CHUNK + 1]]
        counts[:-1] += np.bincount(kinds[:-1] * 32 + kinds[1:], minlength=WIDTH - 1)
    words = coded.split()
    counts[-1] = sum(map(eq, words, words[1:])) * (len(coded) / max(1, len(words)))
    return np.sqrt(counts / (len(coded) + PRIOR_PAIRS)).astype(np.float32)


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _descend(gradient, width: int, steps: int, rate: float = 0.05) -> np.ndarray:
    """Adam from zero weights; the last weight is the intercept."""
    weights, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        slope = gradient(weights)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def _margin(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return rows @ weights[:-1].astype(np.float32) + weights[-1]


def _pull(rows: np.ndarray, slope: np.ndarray) -> np.ndarray:
    """Gradient of the weights from that of the mean loss over rows."""
    return np.append(slope.astype(np.float32) @ rows / len(rows), slope.mean())


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 150) -> float:
    """The share of positives among unlabelled texts.

    A classifier of positive against unlabelled text is trained on every other row. On the rest, no
    share of unlabelled text above a score can be smaller than the prior times that of positives, so
    the smallest such ratio, over scores that most positives pass, estimates the prior.
    """
    p, u = positive[::2], unlabelled[::2]
    weights = _descend(lambda w: _pull(p, _logistic(_margin(p, w)) - 1) + _pull(u, _logistic(_margin(u, w))), p.shape[1], steps)
    own, other = np.sort(_margin(positive[1::2], weights)), np.sort(_margin(unlabelled[1::2], weights))
    if not len(own) or not len(other):
        return 0.5
    cuts = np.quantile(own, np.linspace(0.02, 0.5, 25))
    ratios = (1 - np.searchsorted(other, cuts) / len(other)) / (1 - np.searchsorted(own, cuts) / len(own))
    return float(np.clip(ratios.min(), 0.05, 0.95))


def train(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 400, decay: float = 1e-4) -> np.ndarray:
    """Weights that minimise the non-negative unbiased risk with logistic loss.

    The risk of negatives is that of unlabelled text less the share due to positives. Where that
    estimate falls below zero, the model overfits, and the step goes back up instead.
    """
    prior = PRIOR_SHARE * estimate_prior(positive, unlabelled)

    def gradient(weights: np.ndarray) -> np.ndarray:
        own, other = _margin(positive, weights), _margin(unlabelled, weights)
        as_negative = np.logaddexp(0, other).mean() - prior * np.logaddexp(0, own).mean()
        negatives = _pull(unlabelled, _logistic(other)) - prior * _pull(positive, _logistic(own))
        if as_negative < 0:
            return -negatives
        return prior * _pull(positive, _logistic(own) - 1) + negatives + decay * weights

    return _descend(gradient, positive.shape[1], steps)


def learn_quality(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learned from ``documents(doc_id, text)`` and ``labels(doc_id, quality)``.

    Only the positives among the labels are used, with texts that have no label. Without positives
    or unlabelled texts all weights are zero, and every text scores one half.
    """
    ids = documents.select("doc_id").where("doc_id is not null")
    usable = fold("doc_id", FOLDS) != HELD_OUT_FOLD
    positive = consistent_labels(labels, "quality").where("label = 1").where(usable)
    unlabelled = ids.where(usable).join(labels.select("doc_id"), "doc_id", "left_anti")
    chosen = some_ids(positive.join(ids, "doc_id", "left_semi").select("doc_id"), POSITIVES).withColumn("label", F.lit(1)).union(
        some_ids(unlabelled, UNLABELLED).withColumn("label", F.lit(0)))

    limit_batches()
    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text_features(text).tobytes())

    rows = sampled_texts(documents, materialise(chosen.distinct(), "quality-sample")).select("doc_id", "label", features("text").alias("x"))
    sample = rows.toArrow().to_pandas().sort_values(["doc_id", "label"])  # bounded by POSITIVES and UNLABELLED
    by_label = [np.array([np.frombuffer(x, np.float32) for x in sample["x"][sample["label"] == label]]) for label in (1, 0)]
    return train(*by_label) if all(map(len, by_label)) else np.zeros(WIDTH + 1)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """The probability, from 0 to 1, that a text is good; null texts count as empty."""

    limit_batches()
    @F.pandas_udf("double")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([float(_logistic(text_features(t).astype(float) @ weights[:-1] + weights[-1])) for t in texts], dtype="float64")

    return of_batch(text)


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least one half, columns unchanged."""
    score = free_name(documents, "score")
    scored = documents.select("*", quality_score(F.col("text"), learn_quality(documents, labels)).alias(score))
    return scored.where(F.col(score) >= 0.5).drop(score)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, with the held-out fold marked."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights = learn_quality(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
