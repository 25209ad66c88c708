"""Fill-in-the-middle training texts: a text's middle moves behind its end, assembled from sorted pieces."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apothecary.llm.storage import limit_batches, read_table

#: What stands before the prefix, the suffix and the middle of a text.
MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
#: The order of the parts in each form; a plain text has no parts and stays as it is.
PLAIN, FORMS = "plain", {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
#: Of 100 texts, so many stay plain, and so many of the others begin with their suffix.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20
#: Code points in a piece: no step but ``transformed_texts`` holds more of a text than some pieces.
PIECE = 16_384
#: Bytes, about, that are handed back to Spark at a time.
BATCH = 4 << 20
#: Parts in the order of the original text.
ORIGINAL = ("prefix", "middle", "suffix")


def cuts(id_col: str, text: Column) -> dict[str, Column]:
    """``form``, and the code points ``first`` and ``second`` where the middle starts and ends, drawn from the id's hash."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4))
    places = F.char_length(text) + 1
    marked = F.length(text) == 0
    for mark in MARKS.values():
        marked = marked | F.contains(text, F.lit(mark))
    form = F.when(marked | (h3 % 100 >= 100 - PLAIN_SHARE), PLAIN).when(h4 % 100 < SUFFIX_FIRST_SHARE, "spm").otherwise("psm")
    return {"form": form, "first": F.least(h1 % places, h2 % places), "second": F.greatest(h1 % places, h2 % places)}


def text_pieces(text: str, form: str, first: int, second: int) -> Iterator[str]:
    """The transformed text in pieces. None spans two parts, and the first piece of a part starts with its mark."""
    borders = {"prefix": (0, first), "middle": (first, second), "suffix": (second, len(text))}
    for part in FORMS.get(form, (PLAIN,)):
        start, end = borders.get(part, (0, len(text)))
        yield MARKS.get(part, "") + text[start:min(start + PIECE, end)]
        for at in range(start + PIECE, end, PIECE):
            yield text[at:min(at + PIECE, end)]


def pieces(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, form, position, piece): the transformed texts in pieces, ``position`` counting code points."""

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for own, text_hash, form, first, second, text in rows:
            position = 0
            for piece in text_pieces(text, form, first, second):
                yield own, text_hash, form, position, piece
                position += len(piece)

    limit_batches()
    text = F.coalesce(text_col, F.lit(""))
    given = documents.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    drawn = given.select("id", "text_hash", *[c.alias(name) for name, c in cuts("id", F.col("text")).items()], "text")
    return _mapped(drawn, cut, "text_hash long, form string, position long, piece string")


def in_order(pieces: DataFrame) -> DataFrame:
    """All pieces of a text in one partition and in the order of the transformed text, by Spark's own sort, which can spill."""
    return pieces.repartition("id", "text_hash").sortWithinPartitions("id", "text_hash", "position")


def _mapped(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``function`` makes of the rows of each partition, in their order: ``id`` first, then the columns of ``schema``."""
    schema = f"id {df.schema['id'].dataType.simpleString()}, {schema}"
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in function(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            held.append(row)
            size += 100 + sum(len(x) for x in row if isinstance(x, str))
            if size >= BATCH:
                yield batch_of(held)
                held, size = [], 0
        if held:
            yield batch_of(held)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, target, strict=True)], schema=target)

    return df.mapInArrow(run, schema)


def _texts(rows: Iterator[tuple]) -> Iterator[tuple[tuple, Iterator[tuple[int, str]]]]:
    """For each text of sorted pieces its (id, text_hash, form) and its pieces, each with the number of equal rows."""
    for own, parts in groupby(rows, itemgetter(0, 1, 2)):
        yield own, ((1 + sum(1 for _ in same), first[4]) for _, same in groupby(parts, itemgetter(3)) for first in [next(same)])


def transformed_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, form, text): every document's text rearranged for infilling.

    A text is cut at two places drawn from the id's hash. In form ``psm`` prefix, suffix and middle follow each
    other, in ``spm`` suffix, prefix and middle, each after its mark. Empty texts, texts that hold a mark and a
    share of the others stay ``plain``. A null text counts as empty, a null id as an empty one; repeated rows give
    repeated results.
    """

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (own, _, form), parts in _texts(rows):
            copies, held = zip(*parts, strict=True)
            yield from repeat((own, form, "".join(held)), copies[0])

    joined = _mapped(in_order(pieces(documents, id_col, text_col)), join, "form string, text string")
    return joined.withColumnRenamed("id", id_col)


def restored_pieces(ordered: DataFrame) -> DataFrame:
    """The pieces of ``in_order`` without marks, as (id, text_hash, form, part, position, piece, copies, output_sha256).

    ``part`` and ``position`` give their order in the original text. They follow from the transformed text and
    its form alone: a mark starts a part. A row with part -1 and no piece has the digest of the whole transformed
    text, which is updated piece by piece.
    """
    part_of = {MARKS[part]: i for i, part in enumerate(ORIGINAL)}

    def split(rows: Iterator[tuple]) -> Iterator[tuple]:
        for own, parts in _texts(rows):
            digest, part, position, copies = hashlib.sha256(), 0, 0, 0
            for copies, piece in parts:
                digest.update(piece.encode())
                if own[2] != PLAIN and piece[:3] in part_of:
                    part, position, piece = part_of[piece[:3]], 0, piece[3:]
                yield *own, part, position, piece, copies, None
                position += len(piece)
            yield *own, -1, 0, None, copies, digest.hexdigest()

    return _mapped(ordered, split, "text_hash long, form string, part int, position long, piece string, copies long, output_sha256 string")


def transformation_digests(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and the SHA-256 of the
    transformed text and of the text restored from it; see ``transformed_texts`` for null and repeated rows.

    Pieces are shuffled once, by document. The sort that restores the original order happens within the partitions.
    """

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (own, _, form), parts in groupby(rows, itemgetter(0, 1, 2)):
            *_, copies, output = next(parts)
            restored, sizes = hashlib.sha256(), [0, 0, 0]
            for _, _, _, part, _, piece, *_ in parts:
                restored.update(piece.encode())
                sizes[part] += len(piece)
            prefix, middle = (None, None) if form == PLAIN else sizes[:2]
            yield from repeat((own, sum(sizes), form, prefix, middle, output, restored.hexdigest()), copies)

    parts = restored_pieces(in_order(pieces(documents, id_col, text_col))).sortWithinPartitions("id", "text_hash", "part", "position")
    found = _mapped(parts, digest, "n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")
    return found.withColumnRenamed("id", id_col)


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document rearranged for infilling."""
    return transformation_digests(read_table(spark, data_dir, "documents").select("doc_id", "text"))
