"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecary.llm.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round hangs the neighbours of every node on the smallest node nearby, first those above the
    node, then those below it, until only stars are left; the number of rounds grows with the
    logarithm of a component's size. A node's neighbours are reduced to their minimum before they
    are shuffled and are never gathered, so a hub with millions of links costs no more memory.
    """
    edges = materialise(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct(),
        "links",
    )
    before = _signature(edges)
    while before[0]:
        edges = materialise(_hang_smaller(_hang_larger(edges)), "stars")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.union(edges.select("component", "component").distinct())


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of the node and its neighbours."""
    lowest = (
        edges.select(F.col("node").alias("hub"), F.col("component").alias("near"))
        .union(edges.select("component", "component"))
        .groupBy("hub").agg(F.min("near").alias("lowest"))
    )
    return (
        edges.join(lowest, edges["component"] == lowest["hub"])
        .select("node", F.col("lowest").alias("component")).distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    lowest = edges.groupBy(F.col("node").alias("hub")).agg(F.min("component").alias("lowest"))
    own = F.col("component") == F.col("lowest")
    return (
        edges.join(lowest, edges["node"] == lowest["hub"])
        .select(F.when(own, F.col("node")).otherwise(F.col("component")).alias("node"),
                F.col("lowest").alias("component"))
        .distinct()
    )
