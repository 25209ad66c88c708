"""The registry date parser: many spellings in, a real date or null out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apothecary.functions.text import WHITE_SPACE, clean, computed_once

# Accepted spellings, tried in this order; the first that yields a real date wins. Each comes
# with the shape a text must have before the (exception-raising) parser is tried at all.
DATE_FORMATS = (
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("yyyyMMdd", r"^[0-9]{8}$"),
    ("MMM d, yyyy", r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$"),
    ("MMMM d, yyyy", r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"),
)
TIMESTAMP_FORMAT = ("yyyy-MM-dd HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
TWO_DIGIT_YEAR_FORMATS = (
    ("M/d/yy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"),
    ("d-MMM-yy", r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$"),
)

# Two-digit years from 69 to 99 belong to the 1900s; 00 to 68 to the 2000s.
PIVOT_YEAR = 2069


def _pivot(d: Column) -> Column:
    return F.when(F.year(d) >= PIVOT_YEAR, F.add_months(d, -1200)).otherwise(d)


def strip_prior_to(c: Column) -> Column:
    """Trim, then drop a leading 'approved prior to' (any case) and the white space after it."""
    return F.regexp_replace(clean(c), f"(?i)^approved prior to[{WHITE_SPACE}]*", "")


def parse_dates(c) -> Column:
    """Parse one registry date cell into a ``date``; unknown text and impossible days give null.

    Uses Spark's strict ``try_to_date`` per spelling, so ``02/30/2020`` is null rather than
    rolled over, and month names match in any case. A spelling is only tried on texts of its
    shape: a failed parse is costly, and most cells fit exactly one spelling. The cell is cleaned once
    for all spellings.
    """
    return computed_once(strip_prior_to(F.col(c) if isinstance(c, str) else c), _first_date)


def _first_date(s: Column) -> Column:
    attempts = [F.when(s.rlike(shape), F.try_to_date(s, f)) for f, shape in DATE_FORMATS]
    f, shape = TIMESTAMP_FORMAT
    attempts.append(F.when(s.rlike(shape), F.to_date(F.try_to_timestamp(s, F.lit(f)))))
    attempts += [F.when(s.rlike(shape), _pivot(F.try_to_date(s, f))) for f, shape in TWO_DIGIT_YEAR_FORMATS]
    return F.coalesce(*attempts)
