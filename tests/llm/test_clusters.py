"""Clusters equal those of plain integer arithmetic."""

import os

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from apothecary.llm import clusters
from tests.conftest import data_root
from tests.llm import brute



def start():
    return F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_embeddings(spark, folder):
    given = os.path.join(data_root(), folder)
    vectors = [tuple(r) for r in spark.read.parquet(f"{given}/embeddings.parquet").select("vec_id", "embedding").collect()]
    found = clusters.embedding_clusters(spark, given).collect()
    wanted, centroids = brute.clusters(vectors)
    assert {(r["vec_id"], r["cluster"], r["distance"]) for r in found} == wanted
    for r in found:
        assert r["cluster_inertia"] == sum(d for _, k, d in wanted if k == r["cluster"])
        assert r["inertia"] == sum(d for *_, d in wanted)
        assert r["centroid_sha256"] == brute.sha(",".join(map(str, centroids[r["cluster"]])))


def test_odd_vectors_and_ties(spark):
    rng = np.random.default_rng(3)
    good = [(i, rng.integers(-2, 3, 64).astype(float).tolist()) for i in range(60)]
    good += [(100 + i, good[i % 3][1]) for i in range(20)] + [(200, [0.0] * 64), (201, [-0.0005] * 64)]
    bad = [(300, None), (301, []), (302, [1.0] * 63), (303, [None] + [1.0] * 63), (304, [float("nan")] * 64), (305, [float("inf")] * 64)]
    given = spark.createDataFrame([(*r, 1) for r in good + bad], "vec_id long, embedding array<double>, cluster int")
    found, centroids = clusters.cluster(given, start())
    wanted = brute.clusters(good + bad)
    assert {tuple(r) for r in found.collect()} == wanted[0]
    assert centroids.tolist() == wanted[1]


def test_few_vectors_and_too_large_ones(spark):
    schema = "vec_id long, embedding array<double>"
    assert clusters.cluster(spark.createDataFrame([], schema), start())[0].count() == 0
    few = clusters.cluster(spark.createDataFrame([(1, [1.0] * 64), (2, [1.0] * 64)], schema), start())[0]
    assert sorted(map(tuple, few.collect())) == [(1, 0, 0), (2, 0, 0)]
    with pytest.raises(PySparkException, match="too large"):
        clusters.cluster(spark.createDataFrame([(1, [1e9] * 64)], schema), start())


def test_filter_leaves_no_nearer_centroid_out():
    rng = np.random.default_rng(5)
    whole, centroids = rng.integers(-600, 600, (3_000, 64)), rng.integers(-600, 600, (8, 64))
    axes = np.linalg.eigh(np.cov(whole.T))[1][:, ::-1]
    best, distance = clusters.nearest(whole, *clusters.rotated(whole.astype(float), axes), centroids, axes)
    exact = ((whole[:, None] - centroids) ** 2).sum(axis=2)
    assert (best == exact.argmin(axis=1)).all()
    assert (distance == exact.min(axis=1)).all()
