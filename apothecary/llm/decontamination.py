"""Finding benchmark passages in training documents with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.llm.storage import materialise, read_table
from apothecary.llm.words import words

#: A window table of at most so many rows is broadcast (some 30 MB); a larger one is joined by shuffle.
BROADCAST_ROWS = 250_000
#: A document is contaminated if at least one word in so many lies in a benchmark passage.
HIT_SHARE = 20


def _bounded(table: DataFrame) -> DataFrame:
    """Mark a materialised table for broadcast if its counted rows allow that."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _anchor_words(length):
    """A run of this many words, taken at multiples of it, lies inside every window of ``length`` words."""
    return (length + 1) // 2


def _runs(tokens: Column, width: Column | int, step: Column | int, make) -> Column:
    """``make(start)`` for each whole run of ``width`` words at starts 0, step, 2 * step, ..."""
    last = F.size(tokens) - width
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, make)


def _run_hashes(tokens: Column, width: int, step: int) -> Column:
    """Start and hash of each run of ``width`` words, every ``step`` words."""
    return _runs(tokens, width, step, lambda start: F.struct(
        start.alias("at"), F.xxhash64(F.slice(tokens, start + 1, width)).alias("run")))


def _of_length(length: int):
    return lambda run: F.struct(F.lit(length).alias("length"), run["at"].alias("at"), run["run"].alias("run"))


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window_words: int = 13) -> DataFrame:
    """(length, window, item_ids): the distinct word windows of a benchmark and the items that hold them.

    An item of fewer words than a window, but not none, is one window of its own length.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("tokens"))
    items = items.where(F.size("tokens") > 0).withColumn("length", F.least(F.size("tokens"), F.lit(window_words)))
    window = F.explode(_runs(F.col("tokens"), F.col("length"), 1,
                             lambda s: F.array_join(F.slice("tokens", s + 1, F.col("length")), " ")))
    return items.select("item", "length", window.alias("window")).groupBy("length", "window").agg(
        F.collect_set("item").alias("item_ids"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window_words: int = 13) -> DataFrame:
    """The documents in which a benchmark window occurs, with what was hit.

    Columns: the id, ``text_hash`` (so that rows repeating an id stay apart), ``n_words``, ``spans``
    (start word and length of each occurring window), ``n_hit`` (words inside any of them),
    ``item_ids`` (sorted strings) and ``contaminated``. Null and blank texts have no words and no hits.

    A window of 13 words always contains a whole run of 7 words that starts at a multiple of 7 in the
    document. Only those runs are looked up in the broadcast set of benchmark runs; around each match
    every window is then verified word by word. That reads each text once and looks up one run per 7
    words without missing a window.
    """
    windows = materialise(benchmark_windows(benchmark, text_col=text_col, window_words=window_words), "windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # at most window_words
    runs = None
    for length in lengths:
        own = windows.where(F.col("length") == length).select(
            "length", F.explode(_run_hashes(F.split("window", " "), _anchor_words(length), 1)["run"]).alias("run")).distinct()
        runs = own if runs is None else runs.union(own)
    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                             words(F.col(text_col)).alias("tokens"))
    tokens, size = F.col("tokens"), F.size("tokens")
    looked_up = [
        F.when(size >= length, F.transform(
            _run_hashes(tokens, _anchor_words(length), _anchor_words(length)), _of_length(length)))
        for length in lengths
    ]
    empty = F.array().cast("array<struct<length:int,at:int,run:bigint>>")
    # explode_outer: the planner would evaluate the array twice to drop texts without runs
    found = texts.select("id", "text_hash", "tokens", F.explode_outer(F.concat(empty, *(F.coalesce(one, empty) for one in looked_up))).alias("look"))
    found = found.select("id", "text_hash", "tokens", "look.length", "look.at", "look.run")
    if runs is None:
        runs = windows.select("length", F.lit(0).cast("bigint").alias("run"))
    found = found.join(_bounded(materialise(runs, "runs")), ["length", "run"])
    length, at, width = F.col("length"), F.col("at"), F.floor((F.col("length") + 1) / 2).cast("int")
    starts = F.sequence(F.greatest(F.lit(0), at + width - length), F.least(at, size - length))
    found = found.select("id", "text_hash", "tokens", "length", F.explode(starts).alias("start")).select(
        "id", "text_hash", size.alias("n_words"), "length", "start",
        F.array_join(F.slice("tokens", F.col("start") + 1, length), " ").alias("window"))
    hits = found.join(_bounded(windows), ["length", "window"]).groupBy("id", "text_hash", "n_words").agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
    return hits.withColumn("n_hit", _covered("spans")).withColumn(
        "contaminated", F.col("n_hit") * HIT_SHARE >= F.col("n_words")).withColumnRenamed("id", id_col)


def _covered(spans: str) -> Column:
    """Words inside any of the sorted spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("total"))

    def add(so_far: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(F.lit(0), end - F.greatest(so_far["end"], span["start"]))
        return F.struct(F.greatest(so_far["end"], end).alias("end"), (so_far["total"] + new).alias("total"))

    return F.aggregate(spans, start, add, lambda done: done["total"])


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", window_words: int = 13) -> DataFrame:
    """The documents without those that a benchmark contaminates, columns unchanged."""
    bad = materialise(
        benchmark_hits(documents, benchmark, id_col, text_col, window_words).where("contaminated").select(
            F.col(id_col).alias("bad_id"), F.col("text_hash").alias("bad_hash")), "contaminated")
    same = documents[id_col].eqNullSafe(bad["bad_id"]) & (F.xxhash64(documents[text_col]) == bad["bad_hash"])
    return documents.join(bad, same, "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it occurs in the benchmark and in which items."""
    documents = read_table(spark, data_dir, "documents")
    hits = materialise(benchmark_hits(documents, read_table(spark, data_dir, "benchmark")), "hits").select(
        F.col("doc_id").alias("hit_id"), "text_hash", "n_hit", "item_ids", "contaminated")
    rows = documents.select("doc_id", F.xxhash64("text").alias("own_hash"), F.size(words(F.col("text"))).cast("bigint").alias("n_words"))
    same = rows["doc_id"].eqNullSafe(hits["hit_id"]) & (rows["own_hash"] == hits["text_hash"])
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return rows.join(hits, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.size(ids).cast("bigint").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"))
