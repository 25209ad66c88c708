"""The classifiers learn what their labels mark, and their gradients and risk equal plain versions."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from apothecary.llm import quality, toxicity
from tests.conftest import data_root

MILD, HARSH = "the quiet river runs past old houses and green fields".split(), "zurgh vlekk".split()  # made-up words stand for toxic ones


def held_out_accuracy(spark, job, label):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    found = job(spark, folder)
    assert found.agg(F.count("*"), F.min("score") >= 0, F.max("score") <= 1).first()[1:] == (True, True)
    rows = found.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    right = [[p == wanted for p, wanted in rows if wanted == kind] for kind in (0, 1)]
    assert min(map(len, right)) > 5
    return min(sum(r) / len(r) for r in right)


def test_held_out_toxicity(spark):
    assert held_out_accuracy(spark, toxicity.document_toxicity, "toxic") > 0.8


def test_held_out_quality(spark):
    assert held_out_accuracy(spark, quality.document_quality, "quality") > 0.9


def test_network_gradient_equals_differences():
    rng = np.random.default_rng(2)
    net = toxicity.Network(["a", "b"], np.zeros(toxicity.BUCKETS), seed=1)
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    inputs = rng.normal(0, 1, (3, 5, toxicity.WORD + toxicity.CHARS))
    there, wanted, share = np.arange(5) < np.array([[5], [3], [1]]), np.array([1.0, 0, 1]), np.full(3, 1 / 3)

    def loss():
        projected = np.einsum("btx,wxg->btwg", inputs, net.p["inputs"]) + net.p["bias"]
        logits = net.run(projected, there)
        return float(share @ (np.logaddexp(0, logits) - wanted * logits))

    gradient, back = net.gradient(inputs, there, wanted, share)
    for values, slopes in [(inputs, back), *((net.p[k], g) for k, g in gradient.items())]:
        for at in rng.choice(values.size, min(5, values.size), replace=False):
            at, step = np.unravel_index(at, values.shape), 1e-3
            kept = values[at]
            values[at] = kept + step
            above = loss()
            values[at] = kept - step
            difference = (above - loss()) / (2 * step)
            values[at] = kept
            assert slopes[at] == pytest.approx(difference, abs=2e-4)


def labelled(spark, texts):
    documents = spark.createDataFrame([(i, text, "x") for i, (text, _) in enumerate(texts)], "doc_id long, text string, score string")
    return documents, spark.createDataFrame([(i, label) for i, (_, label) in enumerate(texts)], "doc_id long, toxic int")


def test_long_texts_teach_and_are_scored_whole(spark):
    rng = np.random.default_rng(1)

    def text(toxic, words=4_000):
        drawn = rng.choice(MILD, words)
        if toxic:
            at = rng.integers(0, words - 12)
            drawn[at:at + 12] = rng.choice(HARSH, 12)
        return " ".join(drawn)

    documents, labels = labelled(spark, [(text(i % 2), i % 2) for i in range(160)])
    kept = toxicity.drop_toxic(documents, labels)
    assert kept.columns == documents.columns
    right = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert len(right ^ set(range(0, 160, 2))) <= 8
    long = " ".join([text(0, 200_000), *HARSH * 6, text(0, 200_000)])
    net = toxicity.learn_toxicity(documents, labels)
    found = spark.createDataFrame([(long,), (text(0, 400_000),), (None,), ("",)], "text string").select(toxicity.toxicity_score(F.col("text"), net).alias("s"))
    assert [r["s"] >= 0.5 for r in found.collect()] == [True, False, False, False]


def test_no_labels_and_no_documents(spark):
    documents, labels = labelled(spark, [("some text", 1)])
    assert toxicity.drop_toxic(documents, labels.limit(0)).count() == 1
    assert toxicity.drop_toxic(documents.limit(0), labels).count() == 0
    marked = labels.withColumnRenamed("toxic", "quality")
    assert quality.keep_good(documents, marked.limit(0)).columns == documents.columns
    assert quality.keep_good(documents.limit(0), marked).count() == 0


def test_risk_of_positive_and_unlabelled_texts():
    """Two clouds of points: the prior is found, and the learned border divides them nearly as the true one does."""
    rng = np.random.default_rng(0)
    positive = rng.normal(1, 1, (1_500, 4)).astype(np.float32)
    hidden = rng.random(4_000) < 0.4
    unlabelled = np.where(hidden[:, None], rng.normal(1, 1, (4_000, 4)), rng.normal(-1, 1, (4_000, 4))).astype(np.float32)
    assert quality.estimate_prior(positive, unlabelled) == pytest.approx(0.4, abs=0.06)
    weights = quality.train(positive, unlabelled)
    assert np.mean((quality._margin(unlabelled, weights) > 0) == hidden) > 0.93

    prior = quality.PRIOR_SHARE * quality.estimate_prior(positive, unlabelled)

    def risk(w):
        own, other = positive @ w[:-1] + w[-1], unlabelled @ w[:-1] + w[-1]
        return prior * np.mean(np.log1p(np.exp(-own))) + max(0, np.mean(np.log1p(np.exp(other))) - prior * np.mean(np.log1p(np.exp(own))))

    assert all(risk(weights) <= risk(weights + rng.normal(0, 0.3, 5)) for _ in range(20))
