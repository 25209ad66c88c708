"""Clusters of embedding vectors around centroids, exact to the last integer."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apothecary.llm.storage import materialise, read_table

DIMENSIONS, CENTROIDS, ROUNDS = 64, 8, 10
#: Integer steps in one unit of a component.
STEPS = 1_024
#: Coordinates along the axes of greatest spread that are kept for filtering.
LEADING = 12
#: Relative slack of the filter for rounding; what it lets through is decided in integers.
SLACK = 1e-9
#: Distances are exact in 64 bits up to this size of a component: 64 * (2 * LARGEST)**2 < 2**63.
LARGEST = 1 << 27


def whole_numbers(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """The components in whole steps; null for vectors of another length or with null or non-finite parts."""
    values = vector.cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    too_large = F.exists(values, lambda x: F.abs(x) * STEPS > LARGEST)
    return F.when((F.size(vector) == dimensions) & finite, F.when(
        too_large, F.raise_error(F.lit("a component is too large for exact distances")).cast("array<bigint>")).otherwise(
        F.transform(values, lambda x: F.floor(x * STEPS).cast("bigint"))))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def principal_axes(whole: DataFrame, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Orthogonal axes by decreasing spread around the mean, from sums over all vectors."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            rows = np.pad(_matrix(batch["whole"], dimensions).astype(float), ((0, 0), (0, 1)), constant_values=1)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

    found = whole.select("whole").mapInArrow(moments, "at long, value double").groupBy("at").agg(
        F.sum("value").alias("value")).toArrow().sort_by("at")  # as many rows as squared dimensions
    if not len(found):
        return np.eye(dimensions)
    sums = found["value"].to_numpy().reshape(dimensions + 1, dimensions + 1)
    mean = sums[-1, :-1] / max(1, sums[-1, -1])
    return np.linalg.eigh(sums[:-1, :-1] - sums[-1, -1] * np.outer(mean, mean))[1][:, ::-1]


def rotated(whole: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leading coordinates of each vector along the axes, and the norm of what they leave out."""
    turned = whole @ axes
    return turned[:, :LEADING], np.linalg.norm(turned[:, LEADING:], axis=1)


def nearest(whole: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number in a tie, and the squared distance to it.

    The distance of the leading coordinates and the difference of the residual norms, both squared, bound the
    squared distance from below. The centroid with the lowest bound is measured first; of the others only those
    whose bound does not exceed that distance are.
    """
    near, far = rotated(centroids.astype(float), axes)
    bound = ((leading[:, None] - near) ** 2).sum(axis=2) + (rest[:, None] - far) ** 2
    best = bound.argmin(axis=1)
    distance = ((whole - centroids[best]) ** 2).sum(axis=1)
    scale = 1 + (leading**2).sum(axis=1) + rest**2 + (centroids.astype(float) ** 2).sum(axis=1).max()
    open_ = bound <= (distance + SLACK * scale)[:, None]
    open_[np.arange(len(best)), best] = False
    for number in range(len(centroids)):
        rows = np.flatnonzero(open_[:, number])
        other = ((whole[rows] - centroids[number]) ** 2).sum(axis=1)
        closer = (other < distance[rows]) | ((other == distance[rows]) & (number < best[rows]))
        best[rows[closer]], distance[rows[closer]] = number, other[closer]
    return best, distance


def cluster(vectors: DataFrame, order: Column, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = DIMENSIONS,
            number: int = CENTROIDS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The id, ``cluster`` and ``distance`` (squared, to its centroid) of every vector, and the centroids.

    Components count in whole steps of 1/1024. Vectors of another length, and those that are null or hold null or
    non-finite parts, are left out. The centroids start as the first vectors in ``order``, fewer if there are
    fewer. In each round every vector joins its nearest centroid, the one with the smaller number in a tie, and
    every centroid with vectors moves to the floor of their mean. Repeated rows count as often as they occur.
    Components beyond 131,072 would not fit into 64-bit distances and raise an error.

    All vectors count in every round; a task sends one sum for each centroid, never vectors.
    """
    whole = vectors.select(F.col(id_col).alias("id"), order.alias("turn"), whole_numbers(F.col(vector_col), dimensions).alias("whole")).where("whole is not null")
    axes = principal_axes(whole, dimensions)
    stored = materialise(_with_rotation(whole, axes, dimensions), "rotated-vectors")
    first = stored.orderBy("turn", "whole").select("whole").limit(number).collect()
    centroids = np.array([r["whole"] for r in first], np.int64)
    for _ in range(rounds if first else 0):
        centroids = _moved(stored, centroids, axes)
    return _assigned(stored, centroids, axes).withColumnRenamed("id", id_col), centroids


def _with_rotation(whole: DataFrame, axes: np.ndarray, dimensions: int) -> DataFrame:

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = rotated(_matrix(batch["whole"], dimensions).astype(float), axes)
            starts = np.arange(0, leading.size + 1, leading.shape[1], np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(starts, leading.ravel()), pa.array(rest)],
                                             names=[*batch.schema.names, "leading", "rest"])

    return whole.mapInArrow(rotate, StructType(whole.schema.fields + StructType.fromDDL("leading array<double>, rest double").fields))


def _nearest_of(batch: pa.RecordBatch, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    whole = _matrix(batch["whole"], len(axes))
    leading = _matrix(batch["leading"], min(LEADING, len(axes)))
    return whole, *nearest(whole, leading, batch["rest"].to_numpy(), centroids, axes)


def _moved(stored: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; centroids without vectors stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), len(axes) + 1), np.int64)
        for batch in batches:
            whole, best, _ = _nearest_of(batch, centroids, axes)
            for number in np.unique(best):
                total[number, :-1] += whole[best == number].sum(axis=0)
                total[number, -1] += np.count_nonzero(best == number)
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

    summed = stored.select("whole", "leading", "rest").mapInArrow(sums, "at long, value long").groupBy("at").agg(
        F.sum("value").alias("value")).toArrow().sort_by("at")["value"].to_numpy().reshape(len(centroids), -1)
    counts = summed[:, -1:]
    return np.where(counts > 0, summed[:, :-1] // np.maximum(counts, 1), centroids)


def _assigned(stored: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> DataFrame:

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, distance = _nearest_of(batch, centroids, axes)
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "cluster": best.astype(np.int32), "distance": distance})

    return stored.select("id", "whole", "leading", "rest").mapInArrow(
        assign, f"id {stored.schema['id'].dataType.simpleString()}, cluster int, distance long")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with the sums of distances and the hash of its centroid."""
    start = F.sha2(F.concat(F.lit("3:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    found, centroids = cluster(read_table(spark, data_dir, "embeddings"), start)
    found = materialise(found, "clusters")
    sums = dict(map(tuple, found.groupBy("cluster").agg(F.sum("distance")).collect()))  # a row for each centroid
    clusters = spark.createDataFrame(
        [(i, sums[i], sum(sums.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centroids.tolist()) if i in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
