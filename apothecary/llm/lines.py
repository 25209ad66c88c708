"""Dropping lines that many documents share, such as menus, notices and boilerplate."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.llm.storage import free_name, materialise, read_table

#: Shorter lines are never dropped, nor are lines found in fewer documents.
MIN_LENGTH, MIN_DOCUMENTS = 40, 5
WHITE_SPACE = " \t\n\x0b\f\r"


def normalised(line: Column) -> Column:
    """A line without white space at its ends, with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def line_keys(documents: DataFrame, id_col: str, text_col: str, min_length: int) -> DataFrame:
    """(id, text_hash, position, line_hash, line_check) of every line that is long enough; the last two, 96 bits, name its key."""
    texts = documents.where(F.col(id_col).isNotNull()).select(  # hashed before lines are exploded: once, not for every line
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.split(text_col, "\n", -1).alias("lines"))
    lines = texts.select("id", "text_hash", F.posexplode("lines").alias("position", "line"))
    keys = lines.select("id", "text_hash", "position", normalised(F.col("line")).alias("key")).where(F.char_length("key") >= min_length)
    return keys.select("id", "text_hash", "position", F.xxhash64("key").alias("line_hash"), F.hash("key").alias("line_check"))


def drop_shared_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents without lines that at least ``min_documents`` of them share, and ``n_lines`` and ``n_dropped``.

    Lines are told apart by ``normalised``. The document with the largest id keeps a shared line, wherever it
    repeats there; all others lose it. What is left of a text stays in order. A null or empty text has one
    empty line and becomes empty. Rows that repeat an id are one document. A row without an id keeps its text and
    does not count as a document. Where the documents have columns called ``n_lines`` or ``n_dropped``, the new
    ones get underscores.

    A line is counted by documents before it is shuffled by its hash alone, so one that a third of all documents
    hold costs a row per task. Texts are shuffled only once, by document, to take their dropped positions.
    """
    keys = line_keys(documents, id_col, text_col, min_length)
    shared = materialise(keys.groupBy("line_hash", "line_check").agg(
        F.count_distinct("id").alias("documents"), F.max("id").alias("keeper")).where(F.col("documents") >= min_documents), "shared-lines")
    dropped = keys.join(shared, ["line_hash", "line_check"]).where("id <> keeper").groupBy("id", "text_hash").agg(
        F.collect_set("position").alias("dropped"))

    lines, text_hash, gone = (free_name(documents, name) for name in ("lines", "text_hash", "gone"))
    split = documents.withColumns({lines: F.split(F.coalesce(text_col, F.lit("")), "\n", -1), text_hash: F.xxhash64(text_col)})
    at = dropped.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("dropped").alias(gone))
    both = split.join(at, (split[id_col] == at["_id"]) & (split[text_hash] == at["_hash"]), "left")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce(gone, F.array().cast("array<int>")))
    kept = F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")
    return both.select(
        *[kept.alias(c) if c == text_col else split[c] for c in documents.columns],
        F.size(lines).cast("bigint").alias(free_name(documents, "n_lines")),
        F.coalesce(F.size(gone), F.lit(0)).cast("bigint").alias(free_name(documents, "n_dropped")))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document has and loses, with the hash of what is left."""
    cleaned = drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
