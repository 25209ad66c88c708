"""Choosing a database column type for every column from all of its values.

One aggregation per table computes, for every column at once, the number of non-blank values,
whether all are whole numbers or numbers without leading zeros, whether all are yes/no words and
the longest length. The type rules are then applied to those few numbers per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecary.functions import NO_WORDS, YES_WORDS, clean

PROFILE_SCHEMA = "table_name string, column_name string, sql_type string"

WHOLE = r"^[+-]?(0|[1-9][0-9]*)(\.0+)?$"
NUMERIC = r"^[+-]?(0|[1-9][0-9]*)(\.[0-9]+)?$"


def _type_rule(name: str, n, whole, numeric, yes_no, longest):
    lower = name.lower()
    if "cui" in lower:
        return F.lit("VARCHAR(20)")
    if name == "NDC11":
        return F.lit("VARCHAR(11)")
    if "flag" in lower:
        return F.lit("BOOLEAN")
    if "date" in lower:
        return F.lit("DATE")
    by_length = (
        F.when(longest <= 50, "VARCHAR(50)")
        .when(longest <= 200, "VARCHAR(200)")
        .when(longest <= 500, "VARCHAR(500)")
        .otherwise("TEXT")
    )
    if "code" in lower:
        return F.when(n == 0, "TEXT").when(whole, "INTEGER").otherwise("VARCHAR(50)")
    return (
        F.when(n == 0, "TEXT")
        .when(numeric, F.when(whole, "INTEGER").otherwise("NUMERIC"))
        .when(yes_no, "BOOLEAN")
        .otherwise(by_length)
    )


def profile_table(name: str, df: DataFrame) -> DataFrame:
    aggs = []
    vocab = list(YES_WORDS + NO_WORDS)
    for i, col in enumerate(df.columns):
        v = clean(F.col(f"`{col}`").cast("string"))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.bool_and(v.rlike(WHOLE)).alias(f"w{i}"),
            F.bool_and(v.rlike(NUMERIC)).alias(f"u{i}"),
            F.bool_and(F.upper(v).isin(*vocab)).alias(f"y{i}"),
            F.max(F.length(v)).alias(f"l{i}"),
        ]
    stats = df.agg(*aggs)
    rows = []
    for i, col in enumerate(df.columns):
        n = F.col(f"n{i}")
        t = _type_rule(
            col, n,
            F.coalesce(F.col(f"w{i}"), F.lit(False)),
            F.coalesce(F.col(f"u{i}"), F.lit(False)),
            F.coalesce(F.col(f"y{i}"), F.lit(False)),
            F.coalesce(F.col(f"l{i}"), F.lit(0)),
        )
        rows.append(F.struct(F.lit(col).alias("column_name"), t.alias("sql_type")))
    return stats.select(F.inline(F.array(*rows))).select(F.lit(name).alias("table_name"), "column_name", "sql_type")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [profile_table(n, df) for n, df in tables.items() if df is not None]
    return reduce(lambda a, b: a.unionByName(b), parts)
