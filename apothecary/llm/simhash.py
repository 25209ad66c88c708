"""Near-duplicate texts by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apothecary.llm.components import connected_components
from apothecary.llm.storage import free_name, limit_batches, materialise, read_table

BITS = 64
SEED = 42
#: Segments of a fingerprint, and most fingerprints that one segment value may return.
SEGMENTS, CROWDED = 2, 32
#: Shingles hashed at a time, so that a very long text needs no more memory than a short one.
CHUNK = 100_000


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number.

    Words are runs without ASCII white space, with A-Z lower-cased. A bit is set if it is set in
    more than half of the shingles' hashes; a text of fewer words is one shingle, one without words
    has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    width = min(shingle_words, len(tokens))
    total = len(tokens) - width + 1
    ones = np.zeros(BITS, np.int64)
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    for start in range(0, total, CHUNK):
        part = tokens[start:start + CHUNK + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)), strict=False))
        hashes = np.fromiter(map(digest, shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash fingerprint of a text column as a long."""

    limit_batches()
    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text)


def segment_values(fp: Column) -> list[Column]:
    """The value of each segment, with the segment's number above its bits."""
    width = BITS // SEGMENTS
    return [F.shiftrightunsigned(fp, s * width).bitwiseAND(F.lit((1 << width) - 1)).bitwiseOR(F.lit(s << width)) for s in range(SEGMENTS)]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprints(fp)`` at ``max_bits`` or fewer differing bits.

    Multi-index hashing: every fingerprint is filed in a table by the value of each of its two segments.
    Fingerprints that differ by two bits differ by one at most in some segment, so each looks up all values within one
    bit of its own, segment by segment, and what it finds there counts if the complete distance does.

    A large group of near copies can crowd a value. The fingerprints that meet there are split by
    the other segment too (``_crowded_links``), so that no lookup returns more than CROWDED of them.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    fp = F.col("fp")
    table = fingerprints.select(fp.alias("other"), F.explode(F.array(*segment_values(fp))).alias("value"))
    flips = [0, *(1 << bit for bit in range(BITS // SEGMENTS))] if max_bits >= SEGMENTS else [0]
    lookups = fingerprints.select("fp", F.explode(F.array(*[v.bitwiseXOR(F.lit(flip)) for v in segment_values(fp) for flip in flips])).alias("value"))
    crowded = materialise(table.groupBy("value").count().where(F.col("count") > CROWDED).select("value"), "crowded-segments")
    found = lookups.join(table.join(crowded, "value", "left_anti"), "value").where(
        F.bit_count(fp.bitwiseXOR(F.col("other"))).between(1, max_bits)).select(fp.alias("a"), F.col("other").alias("b"))
    if crowded.isEmpty():
        return found
    return found.union(_crowded_links(materialise(lookups.join(crowded, "value", "left_semi").select("fp").distinct(), "crowded-fingerprints"), max_bits))


def _crowded_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """The links of fingerprints that share segments, looked up by both segments together.

    Each is filed under every complete value within one bit of it. Two fingerprints differ by two bits or fewer
    exactly if they meet under some value, and at most 65 can meet under one. Linking neighbours there
    replaces all pairs.
    """
    fp = F.col("fp")
    ball = F.array(fp, *(fp.bitwiseXOR(F.lit(_signed(1 << bit))) for bit in range(BITS)))
    near = fingerprints.select("fp", F.explode(ball).alias("value"))
    if max_bits == 2:
        near = near.withColumn("other", F.lag("fp").over(Window.partitionBy("value").orderBy("fp")))
    else:  # only the fingerprint at the centre of a bucket is within one bit of the others
        near = near.join(fingerprints.select(F.col("fp").alias("value"), F.col("fp").alias("other")), "value")
    distance = F.bit_count(fp.bitwiseXOR(F.col("other")))
    return near.where(distance.between(1, max_bits)).select(fp.alias("a"), F.col("other").alias("b"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links between fingerprints, the
    document's own included. Null and blank texts have fingerprint 0 and link like others. Rows
    that repeat an id are kept; a null id never names a component unless it stands alone.
    """
    return _grouped(documents, id_col, text_col, shingle_words, max_bits).drop("group")


def _grouped(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``near_duplicates`` with ``group``, the smallest fingerprint of the component: ids may be in several."""
    marked = materialise(
        documents.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")),
        "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    linked = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    named = distinct.join(linked.withColumnRenamed("node", "fp"), "fp", "left").where(
        "component is not null or copies > 1").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "component").select("fp", "component_id", "component")
    return marked.join(groups, "fp", "left").select(
        F.col("id").alias(id_col), F.col("fp").alias("fingerprint"),
        F.coalesce("component_id", "id").alias("component_id"), F.coalesce("component", "fp").alias("group"))


def keep_one_each(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest ``doc_id``; columns unchanged.

    Of rows that repeat an id, one stays in each group. Rows without an id cannot be told apart and all stay.
    """
    found = _grouped(documents.where("doc_id is not null"))
    others = found.where("component_id <> doc_id").select("doc_id").distinct()
    repeated = materialise(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    kept = documents.join(materialise(others, "near-copies"), "doc_id", "left_anti").select(documents.columns)
    once = kept.join(repeated, "doc_id", "left_anti").select(documents.columns)
    fp, group = free_name(documents, "fp"), free_name(documents, "group")
    first = found.where("component_id = doc_id").join(repeated, "doc_id", "left_semi").select(
        "doc_id", F.col("fingerprint").alias(fp), F.col("group").alias(group)).distinct()
    several = documents.join(repeated, "doc_id", "left_semi").withColumn(fp, fingerprint(F.col("text")))
    return once.union(several.join(first, ["doc_id", fp]).dropDuplicates(["doc_id", group]).select(documents.columns))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
