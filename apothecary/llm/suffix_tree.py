"""Scoring texts with a probabilistic suffix tree over bytes, beside a word-frequency baseline."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.llm.storage import fold, limit_batches, materialise, read_table

#: Longest context in bytes: with the byte after it, it fills a 64-bit number.
DEPTH = 7
#: Contexts seen less often in the training texts are not considered, however many texts there are.
MIN_COUNT = 2
#: A context is retained if its next-byte distribution, against that of the next shorter one, explains its own
#: training bytes better by this many nats at least.
MIN_GAIN = 2.0
#: Weight of the shorter context's distribution, in observations for each different byte seen after a context.
SMOOTHING = 4.0
#: The tree is dealt out by the last bytes of its contexts. Shorter contexts form its trunk, which all parts need.
TRUNK = 3
#: Parts of the tree for every so many chunks of text, and about the bytes of text in a chunk.
PARTS, PARTED_CHUNKS, CHUNK = 256, 2_048, 8 << 20
FOLDS, HELD_OUT_FOLD = 10, 0
#: Bytes handled at a time.
BLOCK = 2 << 20
#: Grams sorted at a time: those of most chunks together.
SORTED = 12 << 20
END = b"\n"
#: No UTF-8 text holds this byte, so that it can stand for END between texts that have line breaks of their own.
BORDER = b"\xff"
BLANKS = bytes.maketrans(b"\t\n\v\f\r" + BORDER, b"     " + END)


def split_words(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


class Lines:
    """The words of each text with one blank between, all in one array: DEPTH ends stand before each line and one after it."""

    def __init__(self, texts: Iterable[bytes]):
        joined = BORDER * DEPTH + (BORDER * (DEPTH + 1)).join(texts) + BORDER
        data = np.frombuffer(joined.translate(BLANKS), np.uint8)
        blank, end = data == 32, data == END[0]
        kept = ~blank
        kept[:-1] |= ~(blank | end)[1:]  # the last blank of a run, unless a line ends there
        data = data[kept]
        leading = np.flatnonzero((data[1:] == 32) & (data[:-1] == END[0])) + 1
        self.data = np.delete(data, leading) if len(leading) else data
        ends = np.flatnonzero(self.data == END[0]).reshape(-1, DEPTH + 1)
        #: The place of each line's end, and its length with the end.
        self.ends, self.lengths = ends[:, -1], ends[:, -1] - ends[:, -2]
        #: What belongs to a line, not to the ends before it.
        self.own = np.ones(len(self.data), bool)
        self.own[ends[:, :-1]] = False

    def grams(self, size: int = DEPTH + 1) -> Iterator[np.ndarray]:
        """Each byte of the lines with the bytes before it, ``size`` in all, as one number: the byte highest, then the nearest."""
        for start in range(0, len(self.data) - DEPTH, BLOCK):
            block = self.data[start:start + BLOCK + DEPTH]
            code = np.ndarray(len(block) - DEPTH, "<u8", block, strides=1)  # a number starts at every byte
            code = code[self.own[start + DEPTH:start + BLOCK + DEPTH]]
            yield code >> np.uint64(8 * (DEPTH + 1 - size)) if size <= DEPTH else code

    def words(self) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All words in order, each with a blank after it, and how many each line has."""
        own = self.own.copy()
        own[self.ends[self.lengths == 1]] = False
        data = self.data[own]
        data[data == END[0]] = 32
        words = _cut(data)
        lasts = np.cumsum(np.where(self.lengths > 1, self.lengths, 0))  # where the next line starts in data
        return words.dictionary_encode(), np.diff(np.searchsorted(_offsets(words), lasts), prepend=0)


def _cut(data: np.ndarray) -> pa.Array:
    """Words, each with the blank after it."""
    ends = np.flatnonzero(data == 32)
    offsets = np.concatenate([[0], ends + 1]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _offsets(words: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(pc.binary_length(words).to_numpy())]).astype(np.int64)


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal numbers start."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order with the sums of their counts."""
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    starts = _starts(codes)
    return codes[starts], np.add.reduceat(counts, starts)


def count_grams(lines: Lines | Iterable[bytes], size: int = DEPTH + 1) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of ``size`` bytes of some lines in order, and how often each occurs."""
    lines = lines if isinstance(lines, Lines) else Lines(lines)
    found, counts, n = [], [], 0
    left = int(lines.lengths.sum())
    held = np.empty(min(left, SORTED + BLOCK), np.uint64)  # filled again and again, since new memory costs as much as the sort
    for codes in lines.grams(size):
        held[n:n + len(codes)] = codes
        n, left = n + len(codes), left - len(codes)
        if n >= SORTED or not left:
            ordered = held[:n]
            ordered.sort()
            starts = _starts(ordered)
            found.append(ordered[starts])
            counts.append(np.diff(starts, append=n))
            n = 0
    return (found[0], counts[0]) if len(found) == 1 else _summed(np.concatenate(found), np.concatenate(counts))


def _places(part: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts things by their part of the tree, and the borders of the parts."""
    part = part.astype(np.uint16 if parts <= 1 << 16 else np.int64)
    return np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])


def _dealt(codes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``_places``, for grams in order."""
    nearest = (codes >> np.uint64(8 * (DEPTH - TRUNK))) & np.uint64((1 << 8 * TRUNK) - 1)
    part = ((nearest * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(parts)
    return _places(part, parts)


def _dealt_words(words: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``_places``, for distinct words with a blank after each."""
    return _places(np.fromiter(map(zlib.crc32, bytes(words.buffers()[2] or b"").split()), np.int64, len(words)) % parts, parts)


def probabilities(codes: np.ndarray, counts: np.ndarray, depths: range, shorter: np.ndarray) -> np.ndarray:
    """The probability of each gram's byte after the longest retained context before it.

    ``codes`` are distinct grams in order with contexts of ``depths[-1]`` bytes, ``counts`` their training
    occurrences (0 for those only to be scored), ``shorter`` their probabilities after contexts shorter than
    ``depths``. All grams that share a context of one of the ``depths`` must be given together.
    """
    for depth in depths:
        level = codes >> np.uint64(8 * (depths[-1] - depth))
        starts = _starts(level)
        count, before = np.add.reduceat(counts, starts), shorter[starts]
        owner = np.unique(level[starts] & np.uint64((1 << 8 * depth) - 1), return_inverse=True)[1]
        total, weight = np.bincount(owner, count), SMOOTHING * np.bincount(owner, count > 0)
        smooth = (count + weight[owner] * before) / np.maximum(total + weight, 1)[owner]
        gain = np.bincount(owner, count * np.log(np.where(count > 0, smooth / before, 1)))
        kept = (total >= MIN_COUNT) & (gain >= MIN_GAIN) if depth else total > 0
        shorter = np.repeat(np.where(kept[owner], smooth, before), np.diff(starts, append=len(codes)))
    return shorter


def _encoded(texts: pa.ChunkedArray) -> list[bytes]:
    """Texts as bytes, A-Z lower-cased."""
    return [(t or "").encode().lower() for t in texts.to_pylist()]


def count_trunk(texts: DataFrame) -> DataFrame:
    """(gram, count): the grams of TRUNK bytes of whole ``texts(text, learned)``, counted where they are learned from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = np.zeros(1 << 8 * TRUNK, bool), np.zeros(1 << 8 * TRUNK, np.int64)
        for batch in batches:
            for learned in (True, False):
                texts = batch["text"].filter(batch["learned"] if learned else pc.invert(batch["learned"]))
                if len(texts):
                    for codes in Lines(_encoded(texts)).grams(TRUNK):
                        codes = np.sort(codes.astype(np.uint32))
                        starts = _starts(codes)
                        seen[codes[starts]] = True
                        if learned:
                            counts[codes[starts]] += np.diff(starts, append=len(codes))
        codes = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts[codes])], ["gram", "count"])

    return texts.select("text", "learned").mapInArrow(count, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))


class Lookup:
    """Numbers by 64-bit key, for whole arrays of keys at once: a hash table with linear probing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        """Keys are distinct and not 0."""
        self.bits = max(4, math.ceil(math.log2(2 * len(keys) + 1)))
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.values = np.zeros(1 << self.bits, np.float32)
        slot = self.slot(keys)
        while len(keys):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & (len(self.keys) - 1)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The values of keys that are all there."""
        slot = self.slot(keys)
        missed = np.flatnonzero(self.keys[slot] != keys)
        while len(missed):
            slot[missed] = (slot[missed] + 1) & (len(self.keys) - 1)
            missed = missed[self.keys[slot[missed]] != keys[missed]]
        return self.values[slot]


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed with their first bytes together, then their second and so on."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T), 1)


def _unpacked(packed: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.ascontiguousarray(np.frombuffer(zstandard.decompress(p), np.uint8).reshape(size, -1).T).view(kind).ravel() for p in packed])


def _rounded(scores: np.ndarray) -> np.ndarray:
    """Scores to 16 significant bits, so that the last of their four bytes is 0 and takes no space."""
    return ((scores.astype(np.float32).view(np.uint32) + np.uint32(0x80)) & np.uint32(0xFFFFFF00)).view(np.float32)


def _packed_codes(codes: np.ndarray) -> bytes:
    """Codes in order, as steps from one to the next: most of their high bytes are 0."""
    return _packed(np.diff(codes, prepend=np.uint64(0)))


def _unpacked_codes(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpacked([packed], np.uint64), dtype=np.uint64)


def count_chunks(chunks: DataFrame, parts: int) -> DataFrame:
    """(chunk, part, codes, counts, words, seen): each chunk's distinct grams and words with their counts, by part of the tree.

    Chunks below 0 of ``chunks(id, text, chunk)`` are not learned from: their counts are 0.
    """

    def count(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        learned = key[0].as_py() >= 0
        lines = Lines(sorted(_encoded(rows["text"])))  # words are dealt as they first occur: whoever asks for them sorts alike
        codes, counts = count_grams(lines)
        order, borders = _dealt(codes, parts)
        codes, counts = codes[order], (counts[order] * learned).astype(np.uint32)
        words = lines.words()[0]
        seen, words = np.bincount(words.indices, minlength=len(words.dictionary)), words.dictionary
        order, limits = _dealt_words(words, parts)
        words, seen = words.take(pa.array(order)), (seen[order] * learned).astype(np.uint32)
        data, offsets = memoryview(words.buffers()[2] or b""), _offsets(words)
        out = [(part, _packed_codes(codes[a:b]), _packed(counts[a:b]), zstandard.compress(data[offsets[c]:offsets[d]], 1), _packed(seen[c:d]))
               for part, (a, b, c, d) in enumerate(zip(borders, borders[1:], limits, limits[1:], strict=False)) if a < b or c < d]
        part, *packed = zip(*out, strict=True)
        return pa.table({"chunk": pa.array([key[0].as_py()] * len(out), pa.int64()), "part": pa.array(part, pa.int64())} | {
            name: pa.array(own, pa.binary()) for name, own in zip(("codes", "counts", "words", "seen"), packed, strict=True)})

    return chunks.groupBy("chunk").applyInArrow(count, "chunk long, part long, codes binary, counts binary, words binary, seen binary")


def learn_trunk(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All grams of TRUNK bytes in order, with their probabilities; there are at most 256**TRUNK."""
    rows = counted.toArrow().sort_by("gram")
    codes = rows["gram"].to_numpy().astype(np.uint64)
    start = np.full(len(codes), 1 / 256)
    return codes, probabilities(codes, rows["count"].to_numpy(), range(TRUNK), start) if len(codes) else start


def look_up(counted: DataFrame, trunk: np.ndarray, after_trunk: np.ndarray) -> DataFrame:
    """(chunk, part, scores, seen, n_distinct): the log10 probabilities of the grams of ``count_chunks`` and the counts of
    its words in all training texts, in their order.

    Each part of the tree is built and asked in one task, from the grams of all chunks that belong to it.
    ``n_distinct`` adds up to the number of different words that are learned from.
    """

    def of_part(rows: pa.Table) -> pa.Table:
        packed = [_unpacked_codes(p) for p in rows["codes"].to_pylist()]
        codes = np.concatenate(packed)
        distinct, counts = _summed(codes, _unpacked(rows["counts"].to_pylist(), np.uint32).astype(np.int64))
        shorter = after_trunk[np.searchsorted(trunk, distinct >> np.uint64(8 * (DEPTH - TRUNK + 1)))]
        found = _rounded(np.log10(probabilities(distinct, counts, range(TRUNK, DEPTH + 1), shorter)))
        scores = np.split(found[np.searchsorted(distinct, codes)], np.cumsum(list(map(len, packed)))[:-1])
        seen = [_unpacked([p], np.uint32) for p in rows["seen"].to_pylist()]
        word = _cut(np.frombuffer(b"".join(map(zstandard.decompress, rows["words"].to_pylist())), np.uint8)).dictionary_encode().indices.to_numpy()
        total = np.bincount(word, np.concatenate(seen)).astype(np.int64)
        n_distinct = np.zeros(len(rows), np.int64)
        n_distinct[0] = np.count_nonzero(total)
        totals = np.split(total[word], np.cumsum(list(map(len, seen)))[:-1])
        return pa.table({"chunk": rows["chunk"], "part": rows["part"], "scores": pa.array(map(_packed, scores), pa.binary()),
                         "seen": pa.array(map(_packed, totals), pa.binary()), "n_distinct": n_distinct})

    return counted.groupBy("part").applyInArrow(of_part, "chunk long, part long, scores binary, seen binary, n_distinct long")


def _line_scores(lines: Lines, table: Lookup) -> np.ndarray:
    """The sum of the looked-up values of each line's grams."""
    scores, firsts, done = np.zeros(len(lines.lengths)), np.cumsum(lines.lengths) - lines.lengths, 0
    for codes in lines.grams():
        if len(codes):
            a = np.searchsorted(firsts, done, "right") - 1
            b = np.searchsorted(firsts, done + len(codes))
            scores[a:b] += np.add.reduceat(table.find(codes).astype(np.float64), np.maximum(firsts[a:b] - done, 0))
            done += len(codes)
    return scores


def score_texts(documents: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The training texts are those of the documents for which ``learned`` holds. Tokens are the words and one
    end. ``base_score`` sums the log10 of each token's smoothed share of the training tokens, ``score`` is the
    suffix tree's log10 probability of the words and the end. Null and blank texts consist of their end.
    Without training texts the base knows no token and gives each the probability 1, and the tree gives
    each byte 1/256.

    The tree grows with the training texts and is never held in one place. Texts are dealt into chunks; the
    distinct grams and words of each chunk are sent to the parts of the tree, and their probabilities and
    counts come back.
    """
    limit_batches()
    learned = F.coalesce(learned, F.lit(False))
    trunk = learn_trunk(count_trunk(documents.select(F.col(text_col).alias("text"), learned.alias("learned"))))

    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
    sizes = documents.agg(F.sum(F.when(learned, size)), F.sum(F.when(~learned, size))).first()
    own, other = (-(-(n or 1) // CHUNK) for n in sizes)
    parts = PARTS * -(-(own + other) // PARTED_CHUNKS)
    place = F.xxhash64(id_col, text_col)
    chunks = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                              F.when(learned, F.pmod(place, F.lit(own))).otherwise(-1 - F.pmod(place, F.lit(other))).alias("chunk"))
    scores = look_up(count_chunks(chunks, parts), *trunk)  # one plan, in which the texts are dealt out once

    def of_chunk(key: tuple[pa.Scalar, ...], rows: pa.Table, found: pa.Table) -> pa.Table:
        texts, found = _encoded(rows["text"]), found.sort_by("part")
        order = sorted(range(len(texts)), key=texts.__getitem__)
        lines = Lines(texts[i] for i in order)
        codes = count_grams(lines)[0]
        score = _line_scores(lines, Lookup(codes[_dealt(codes, parts)[0]], _unpacked(found["scores"].to_pylist(), np.float32)))
        del codes
        words, n_words = lines.words()
        seen = np.zeros(len(words.dictionary), np.int64)
        seen[_dealt_words(words.dictionary, parts)[0]] = _unpacked(found["seen"].to_pylist(), np.int64)
        seen = seen[words.indices.to_numpy()]
        line = np.repeat(np.arange(len(rows)), n_words)
        n_distinct = np.zeros(len(rows), np.int64)
        n_distinct[0] = pc.sum(found["n_distinct"]).as_py()
        return pa.table({
            "id": rows["id"].take(pa.array(order, pa.int64())), "learned": np.full(len(rows), key[0].as_py() >= 0), "n_words": n_words.astype(np.int64),
            "n_known": np.bincount(line[seen > 0], minlength=len(rows)),
            "logs": np.bincount(line, np.log10(seen + 0.1), len(rows)), "score": score, "n_distinct": n_distinct})

    kind = chunks.schema["id"].dataType.simpleString()
    scored = materialise(chunks.groupBy("chunk").cogroup(scores.groupBy("chunk")).applyInArrow(
        of_chunk, f"id {kind}, learned boolean, n_words long, n_known long, logs double, score double, n_distinct long"), "token-scores")
    ends, words, distinct = (n or 0 for n in scored.agg(
        F.count_if("learned"), F.sum(F.when(F.col("learned"), F.col("n_words"))), F.sum("n_distinct")).first())
    total, known_end = ends + words, int(ends > 0)  # an end is a token like any word
    below = math.log10(total + 0.1 * (distinct + known_end + 1))
    n_tokens = F.col("n_words") + 1
    return scored.select(
        F.col("id").alias(id_col), n_tokens.alias("n_tokens"), (F.col("n_known") + known_end).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + math.log10(ends + 0.1) - n_tokens * below).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both scores of every document, learned from all documents outside the held-out fold."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", FOLDS) == HELD_OUT_FOLD
    scored = score_texts(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
