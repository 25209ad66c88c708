"""Cell cleaning and header normalisation."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# Characters with the Unicode White_Space property, as a regex class body usable by both
# Java regex (Spark) and RE2: tab to CR, space, NEL, NBSP, Ogham space, the en/em space block,
# line and paragraph separators, narrow NBSP, medium math space and ideographic space.
WHITE_SPACE = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# The same characters as a plain string, for Spark's character-set trim (no regex per cell).
WHITE_SPACE_CHARS = "".join(
    chr(c)
    for c in (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _visible(c: Column) -> Column:
    """Whether a text begins with a visible ASCII character."""
    return (c >= "!") & (c < "\x7f")


def _trimmed(c: Column) -> Column:
    """Whether a text has a visible ASCII character at both ends."""
    return _visible(c) & _visible(F.substring(c, -1, 1))


def trim_space(c) -> Column:
    """Remove leading and trailing white space of any kind; keep inner text as is.

    Trimming by a character set is slow, so it is left to texts that do not have a visible ASCII character
    at both ends once plain spaces are gone.
    """
    plain = F.trim(_col(c))
    return F.when(_trimmed(plain), plain).otherwise(F.trim(_col(c), F.lit(WHITE_SPACE_CHARS)))


def computed_once(c: Column, use: Callable[[Column], Column]) -> Column:
    """``use(c)`` with ``c`` computed once a row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(c), use), F.lit(0))


def clean(c) -> Column:
    """Trimmed text, with a cell that is then empty turned into null.

    As ``trim_space``, but only texts that need the slow trimming are compared with the empty text.
    """
    plain = F.trim(_col(c))
    return F.when(_trimmed(plain), plain).otherwise(F.nullif(F.trim(_col(c), F.lit(WHITE_SPACE_CHARS)), F.lit("")))


def clean_all(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``clean`` to every string column except those in ``keep``."""
    cols = []
    for field in df.schema.fields:
        if field.name not in keep and field.dataType.simpleString() == "string":
            cols.append(clean(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def normalise_header_text(name: str | None) -> str:
    """Compatibility-decompose, drop accents, lower-case and keep only a-z and 0-9."""
    if name is None:
        return ""
    text = unicodedata.normalize("NFKD", name)
    text = "".join(ch for ch in text if not unicodedata.combining(ch))
    return _NON_ALNUM.sub("", text.lower())


@pandas_udf(StringType())
def _normalise_header_udf(names: pd.Series) -> pd.Series:
    return names.map(normalise_header_text)


def normalise_header(c) -> Column:
    """Header normalisation as a column (Unicode decomposition needs Python; headers are few)."""
    return _normalise_header_udf(_col(c))
