"""Column expressions shared by every registry: cleaning, dates, flags, codes and strengths.

All of them are built-in Spark expressions (JVM side, inside whole-stage codegen) except
``normalise_header``, a vectorised pandas UDF applied only to header names.
"""

from apothecary.functions.text import clean, clean_all, normalise_header, WHITE_SPACE
from apothecary.functions.dates import parse_dates
from apothecary.functions.flags import yes_no, yes_no_bool, YES_WORDS, NO_WORDS
from apothecary.functions.codes import (
    split_form_route,
    split_code_list,
    extract_strength,
    normalize_ndc,
    STRENGTH_PATTERN,
)

__all__ = [
    "clean",
    "clean_all",
    "normalise_header",
    "WHITE_SPACE",
    "parse_dates",
    "yes_no",
    "yes_no_bool",
    "YES_WORDS",
    "NO_WORDS",
    "split_form_route",
    "split_code_list",
    "extract_strength",
    "normalize_ndc",
    "STRENGTH_PATTERN",
]
