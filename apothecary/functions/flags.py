"""Yes/no vocabularies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apothecary.functions.text import clean

# Spellings read as yes and as no, compared after trimming and upper-casing.
YES_WORDS = ("Y", "YES", "TRUE", "1")
NO_WORDS = ("N", "NO", "FALSE", "0")


def yes_no(c) -> Column:
    """``Y``, ``N`` or null from a free-form flag cell."""
    u = F.upper(clean(F.col(c) if isinstance(c, str) else c))
    return F.when(u.isin(*YES_WORDS), F.lit("Y")).when(u.isin(*NO_WORDS), F.lit("N"))


def yes_no_bool(c) -> Column:
    """The same vocabulary as a boolean: true, false or null."""
    u = F.upper(clean(F.col(c) if isinstance(c, str) else c))
    return F.when(u.isin(*YES_WORDS), F.lit(True)).when(u.isin(*NO_WORDS), F.lit(False))
