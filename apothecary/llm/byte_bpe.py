"""Byte-level BPE encoding and decoding with a public rank file, in time linear in the text."""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.llm.storage import limit_batches, read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: White space as Unicode defines it, which \\s in Python's re and regex modules only approaches.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: How the rank files split a text; each match is encoded on its own.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    .replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]")
)
#: A coarser split at white space only: every match of PATTERN lies inside one of these. It is fast, and most
#: of its results recur.
CHUNKS = f"[{SPACE}]+(?![^{SPACE}])| ?[^{SPACE}]+|[{SPACE}]+"
#: Entries that each of a task's caches may hold before it starts anew; longer strings are not cached.
CACHE_ENTRIES, CACHE_LENGTH = 250_000, 64


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, rank), by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def merge(data: bytes, rank: dict[bytes, int]) -> tuple[list[int], tuple[int, int]]:
    """Merging by rank as defined, slow: the token ids, and the two that the last merge joined."""
    parts, last = [data[i:i + 1] for i in range(len(data))], (-1, -1)
    while len(parts) > 1:
        best, at = min((rank.get(a + b, len(rank)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if best == len(rank):
            break
        last = rank[parts[at]], rank[parts[at + 1]]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [rank[part] for part in parts], last


class Vocabulary:
    """The tokens of a rank file, by rank, and for each the two tokens that merge into it last.

    ``halves`` is None for tokens that merging never makes of their own bytes: they stand only for a
    whole piece. A single byte has the halves (-1, -1).
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        rank = {token: i for i, token in enumerate(tokens)}
        self.halves = [last if ids == [i] else None for i, (ids, last) in enumerate(merge(t, rank) for t in tokens)]


class Encoder(dict):
    """Maps a chunk of text to its token ids, packed as little-endian unsigned 32-bit integers.

    The longest token at a position is found in pyahocorasick's automaton, for which bytes are read as
    Latin-1 characters. A sequence of tokens is what merging by rank gives exactly if each
    two adjacent tokens are compatible, that is, no merge across their border would have come first.
    So tokens are taken from the left, longest first, as long as each is compatible with the one
    before; where none is, the last one gives way to its next shorter prefix. A position found to be
    a dead end is never tried again, so the time is linear.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.tokens, self.halves = vocabulary.tokens, vocabulary.halves
        self.rank = {token: i for i, token in enumerate(self.tokens)}
        self.text = [token.decode("latin-1") for token in self.tokens]
        self.lengths = list(map(len, self.tokens))
        self.reach = max(self.lengths)
        self.starts: dict[str, int] = {}
        self.after: dict[tuple[int, int], int] = {(-1, -1): -1}
        self.pieces = regex.compile(PATTERN).findall
        self.automaton = ahocorasick.Automaton()
        for i, text in enumerate(self.text):
            if self.halves[i] is not None:
                self.automaton.add_word(text, i)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two again.

        Goes back in time from the finished tokens: the one made later is undone to its half at the
        border. A merge across the border that ranks before the undone one would have come first; of
        equal ranks, the merge further left does.
        """
        tokens, halves, rank = self.tokens, self.halves, self.rank
        before = never = len(tokens)
        while True:
            if rank.get(tokens[left] + tokens[right], never) < before:
                return False
            inner_left, inner_right = halves[left][1], halves[right][0]
            if inner_left >= 0 and (left > right or inner_right < 0):
                before, left = left, inner_left
            elif inner_right >= 0:
                before, right = right + 1, inner_right
            else:
                return True

    def longest(self, text: str) -> int:
        """The longest token that ``text``, a path of the automaton's trie, starts with; -1 without any."""
        found = self.starts.get(text)
        if found is None:
            size = len(text)
            while size and text[:size] not in self.automaton:
                size -= 1
            found = self.starts[text] = self.automaton.get(text[:size]) if size else -1
        return found

    def next_token(self, before: int, token: int) -> int:
        """The longest of ``token`` and its prefixes that is compatible with ``before``; -1 without any."""
        found = self.after.get((before, token))
        if found is None:
            found = token
            while found >= 0 and before >= 0 and not self.compatible(before, found):
                found = self.prefix(found)
            self.after[before, token] = found
        return found

    def prefix(self, token: int) -> int:
        """The longest token that is a proper prefix of this one; -1 without any."""
        return self.longest(self.text[token][:-1])

    def encode(self, piece: bytes) -> list[int]:
        whole = self.rank.get(piece)
        if whole is not None:
            return [whole]
        text, size, reach = piece.decode("latin-1"), len(piece), self.reach
        path, lengths, after = self.automaton.longest_prefix, self.lengths, self.after
        out, before, at = [], -1, 0
        dead: set[int] = set()
        token = -2  # to be looked up
        while at < size:
            if token == -2:
                ahead = text[at:at + reach]
                token = self.longest(ahead[:path(ahead)])
            chosen = after.get((before, token))
            if chosen is None:
                chosen = self.next_token(before, token)
            while dead and chosen >= 0 and at + lengths[chosen] in dead:
                chosen = self.next_token(before, self.prefix(chosen))
            if chosen >= 0:
                out.append(chosen)
                before, token = chosen, -2
                at += lengths[chosen]
            else:  # nothing fits here: the token before gives way to a shorter one
                dead.add(at)
                token = out.pop()
                at -= lengths[token]
                before = out[-1] if out else -1
        return out

    def __missing__(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(chunk):
            ids += self.encode(piece.encode("utf-8", "surrogatepass"))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self.after) >= CACHE_ENTRIES:
            self.after.clear()
        if len(chunk) <= CACHE_LENGTH:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[chunk] = packed
        return packed


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of each text, packed as little-endian unsigned 32-bit integers; null texts have none.

    Special tokens are not recognised: their strings are ordinary text.
    """
    limit_batches()
    @F.pandas_udf("binary")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids, chunks = Encoder(vocabulary).__getitem__, re.compile(CHUNKS).findall
        for texts in batches:
            yield pd.Series([b"".join(map(ids, chunks(t))) if t else b"" for t in texts], dtype=object)

    return of_batch(text)


def decode(ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that packed token ids stand for."""

    limit_batches()
    @F.pandas_udf("binary")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            yield pd.Series([b"".join(map(tokens.__getitem__, np.frombuffer(p or b"", "<u4").tolist())) for p in packed],
                            dtype=object)

    return of_batch(ids)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """``token_ids`` of each text and the bytes ``decoded`` from them, made by one Python worker a task."""
    limit_batches()

    @F.pandas_udf("token_ids binary, decoded binary")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ids, chunks, tokens = Encoder(vocabulary).__getitem__, re.compile(CHUNKS).findall, vocabulary.tokens
        for texts in batches:
            packed = [b"".join(map(ids, chunks(t))) if t else b"" for t in texts]
            back = [b"".join(map(tokens.__getitem__, memoryview(p).cast("I"))) for p in packed]
            yield pd.DataFrame({"token_ids": packed, "decoded": back})

    return of_batch(text)


def default_vocabulary() -> Vocabulary:
    """That of the multilingual rank file in the folder that TOKENIZER_DIR names."""
    return Vocabulary(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    vocabulary = default_vocabulary()
    texts = read_table(spark, data_dir, "documents").select("doc_id", round_trip(F.col("text"), vocabulary).alias("t"))
    return texts.select(
        "doc_id", (F.octet_length("t.token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("t.token_ids", 256).alias("ids_sha256"), F.sha2("t.decoded", 256).alias("decoded_sha256"))
