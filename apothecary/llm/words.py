"""Splitting text into lower-case words with built-in expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII characters that separate words: all but letters and digits. Other scripts' characters are kept.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words(text: Column) -> Column:
    """The words of a text, with A-Z lower-cased; null and blank texts have none."""
    spaced = F.translate(
        F.coalesce(text, F.lit("")),
        string.ascii_uppercase + SEPARATORS,
        string.ascii_lowercase + " " * len(SEPARATORS),
    )
    return F.array_remove(F.split(spaced, " "), "")
