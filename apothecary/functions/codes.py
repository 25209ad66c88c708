"""Splitting combined cells and pulling codes and quantities out of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apothecary.functions.text import WHITE_SPACE, clean, computed_once


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_form_route(c) -> tuple[Column, Column]:
    """(form, route) from a ``FORM;ROUTE`` cell, split at the first ``;`` only."""
    parts = F.split(clean(_col(c)), ";", 2)
    form, route = (computed_once(F.get(parts, F.lit(i)), clean) for i in (0, 1))
    return form, route


def split_code_list(c) -> Column:
    """Codes split on runs of commas, semicolons and white space; order, repeats and case kept."""
    parts = F.split(_col(c), f"[,;{WHITE_SPACE}]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


# A number, optional white space, then the first unit of this list that fits at that place,
# compared without case: mg, mcg, g, units, mL, mg/mL, mcg/mL, g/mL, %.
STRENGTH_PATTERN = r"(?i)[0-9]+(\.[0-9]+)?\s*(mg|mcg|g|units|mL|mg/mL|mcg/mL|g/mL|%)"


def extract_strength(c) -> Column:
    """Leftmost quantity with a unit, exactly as written; null when there is none."""
    return F.nullif(F.regexp_extract(_col(c), STRENGTH_PATTERN, 0), F.lit(""))


def normalize_ndc(c) -> Column:
    """Package code with every hyphen removed; nothing else changes."""
    return F.replace(_col(c), F.lit("-"), F.lit(""))
