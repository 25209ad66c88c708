"""Near-duplicate embedding vectors by tiled comparison along principal axes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.llm.components import connected_components
from apothecary.llm.storage import materialise, read_table

THRESHOLD = 0.95
#: About so many vectors share a block; a task compares two blocks. Within it, tiles are compared.
BLOCK_ROWS, TILE_ROWS = 4_096, 512
#: Leading dimensions after which a tile's residual bound is tested.
LEADING = (8, 24)
#: Slack for single-precision sums; what it lets through is decided in double precision.
SLACK = 1e-4


def _valid(vector: str):
    """Neither null nor empty, without null or non-finite parts, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Orthogonal axes of the unit vectors of one length, by decreasing spread, from sums over all rows."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            unit = _unit(batch["vector"])
            total = unit.T @ unit + (0 if total is None else total)
        if total is not None:
            yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    sums = vectors.select("vector").mapInPandas(moments, "at long, value double").groupBy("at").agg(
        F.sum("value").alias("value")).toArrow().to_pandas().sort_values("at")  # as many rows as squared dimensions
    size = int(round(len(sums) ** 0.5))
    return np.linalg.eigh(sums["value"].to_numpy().reshape(size, size))[1][:, ::-1]


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def linked_pairs(left: np.ndarray, right: np.ndarray, unit_left: np.ndarray, unit_right: np.ndarray,
                 threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of a tile whose cosine reaches the threshold.

    ``left`` and ``right`` are the vectors along the principal axes in single precision. Products of
    the leading dimensions are summed first; what the rest can add is at most the product of both
    suffix norms. Once no pair of the tile can reach the threshold, the comparison stops.
    """
    so_far, start = np.zeros((len(left), len(right)), np.float32), 0
    for end in [d for d in LEADING if d < left.shape[1]]:
        so_far += left[:, start:end] @ right[:, start:end].T
        start = end
        rest = np.outer(np.linalg.norm(left[:, end:], axis=1), np.linalg.norm(right[:, end:], axis=1))
        a, b = np.nonzero(so_far + rest >= threshold - SLACK)
        if len(a) <= len(left) * 4:  # few are left: finish them one by one
            exact = np.einsum("ij,ij->i", unit_left[a], unit_right[b]) >= threshold
            return a[exact], b[exact]
    return np.nonzero(unit_left @ unit_right.T >= threshold)


def _compare(threshold: float, axes: np.ndarray | None):
    """Compares the vectors of two blocks and returns, per vector, its links and the smallest vector it hangs on."""

    def compare(key: tuple, pair: pd.DataFrame) -> pd.DataFrame:
        _, first, last = key
        pair = pair.sort_values(["block", "id"], ignore_index=True)
        unit = _unit(pair["vector"])
        turned = (unit @ axes if axes is not None and len(axes) == unit.shape[1] else unit).astype(np.float32)
        copies, block = pair["copies"].to_numpy(), pair["block"].to_numpy()
        links, hangs = np.zeros(len(pair), np.int64), np.arange(len(pair))
        same = first == last
        border = 0 if same else int(np.searchsorted(block, last))  # without vectors in either block, nothing is compared
        low, high = turned.min(axis=0), None
        for i in range(0, len(pair) if same else border, TILE_ROWS):
            rows = slice(i, min(i + TILE_ROWS, len(pair) if same else border))
            low, high = turned[rows].min(axis=0), turned[rows].max(axis=0)
            for j in range(i if same else border, len(pair), TILE_ROWS):
                others = slice(j, min(j + TILE_ROWS, len(pair)))
                gap = np.maximum(0, np.maximum(low - turned[others].max(axis=0), turned[others].min(axis=0) - high))
                if gap @ gap > 2 - 2 * threshold + SLACK:  # unit vectors that far apart cannot be that similar
                    continue
                a, b = linked_pairs(turned[rows], turned[others], unit[rows], unit[others], threshold)
                a, b = a + i, b + j
                if i == j:
                    a, b = a[a < b], b[a < b]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                _join(hangs, a, b)
        linked = links > 0
        ids = pair["id"].to_numpy()
        return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": ids[hangs[linked]]})

    return compare


def _join(hangs: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all rows that pairs connect the smallest row number among them."""
    while len(a):
        lower = np.minimum(hangs[a], hangs[b])
        apart = hangs[a] != hangs[b]
        if not apart.any():
            break
        np.minimum.at(hangs, hangs[a], lower)
        np.minimum.at(hangs, hangs[b], lower)
        while (hangs != hangs[hangs]).any():
            hangs[:] = hangs[hangs]


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors with a cosine of at least ``threshold``) and
    ``component_id`` (the smallest id reachable over links, its own included).

    Vectors that are null, empty, zero or hold null or non-finite parts link with nothing, and those
    of different lengths do not link with each other. Ids must be unique and not null.

    Equal vectors are compared once. The rest are cut into blocks along the first principal axis;
    every two blocks of vectors of one length meet in one task, which emits at most a row per vector,
    not its pairs. An exact search over all vectors needs these comparisons; their number grows with
    the square of the distinct vectors.
    """
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    valid = given.where(_valid("vector"))
    distinct = materialise(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    sizes = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size")
    most = sizes.first()
    if most is None:
        return vectors.select(F.col(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col(id_col).alias("component_id"))
    axes = principal_axes(distinct.where(F.size("vector") == most["size"]))
    parts = max(1, -(-distinct.count() // BLOCK_ROWS))

    @F.pandas_udf("double")
    def along_first_axis(rows: pd.Series) -> pd.Series:
        return rows.map(lambda v: float(np.dot(v, axes[:, 0]) / np.linalg.norm(v)) if len(v) == len(axes) else 0.0)

    placed = materialise(distinct.select("*", along_first_axis("vector").alias("first")), "placed-vectors")
    cuts = placed.approxQuantile("first", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    # a value that many vectors share can fill several blocks: the rows beyond the cut are dealt by id
    block = F.lit(0)
    if cuts:
        bounds = F.array(*map(F.lit, sorted(cuts)))
        lower = F.size(F.filter(bounds, lambda cut: cut < F.col("first")))
        level = F.size(F.filter(bounds, lambda cut: cut == F.col("first")))
        block = lower + F.pmod(F.xxhash64("id"), level + 1).cast("int")
    size = F.size("vector")
    meeting = placed.select("id", "vector", "copies", size.alias("size"), block.alias("block")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("other"))
    pairs = meeting.select("id", "vector", "copies", "block", "size", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = materialise(pairs.groupBy("size", "low", "high").applyInPandas(
        _compare(threshold, axes), "id long, links long, root long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = distinct.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").where(
        "links is not null or copies > 1").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return given.join(known, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding; one vector of each group is kept."""
    found = near_duplicates(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
