"""Data-quality checks over the curated tables.

Each check returns a small DataFrame of findings; ``quality_report`` stacks them into one table
of ``(severity, check, table_name, columns, n_bad, n_total, pct, sample)``. Only ERROR findings
fail a run; warnings never block.

Every per-table measure is one aggregation job over that table (keys grouped once for both the
surplus and the null-key count), and the per-table results are unioned so that all tables are
checked in one Spark job rather than a driver loop of small jobs.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from apothecary.contracts import FOREIGN_KEYS, KEYED_TABLES, TABLES

CONTRACT_SCHEMA = "table_name string, row_count bigint, missing_columns array<string>, status string"
CENSUS_SCHEMA = "table_name string, row_count bigint"
DUP_SCHEMA = "table_name string, key_columns array<string>, surplus_rows bigint, severity string"
NULL_SCHEMA = "table_name string, null_key_rows bigint, severity string"
FK_SCHEMA = (
    "child string, parent string, total bigint, orphans bigint, pct double, "
    "sample array<string>, severity string"
)
FINDINGS_SCHEMA = (
    "severity string, check string, table_name string, columns array<string>, n_bad bigint, "
    "n_total bigint, pct double, sample array<string>"
)

Tables = dict[str, "DataFrame | None"]


def _union(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    empty = spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), parts, empty)


def _spark(tables: Tables) -> SparkSession:
    for df in tables.values():
        if df is not None:
            return df.sparkSession
    return SparkSession.getActiveSession()


def row_census(tables: Tables, names=None) -> DataFrame:
    """Exact row count of every table; a missing table counts null."""
    spark = _spark(tables)
    parts = []
    for name in names or TABLES:
        df = tables.get(name)
        if df is None:
            parts.append(spark.createDataFrame([(name, None)], CENSUS_SCHEMA))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return _union(spark, parts, CENSUS_SCHEMA)


def table_contract(tables: Tables) -> DataFrame:
    """Existence, emptiness and required columns of each curated table."""
    spark = _spark(tables)
    counts = {r["table_name"]: r["row_count"] for r in row_census(tables).collect()}
    rows = []
    for name, contract in TABLES.items():
        df = tables.get(name)
        if df is None:
            rows.append((name, None, contract.columns, "error"))
            continue
        missing = [c for c in contract.columns if c not in df.columns]
        n = counts.get(name)
        status = "error" if (missing or not n) else "ok"
        rows.append((name, n, missing, status))
    return spark.createDataFrame(rows, CONTRACT_SCHEMA)


def _passing(tables: Tables, contract: DataFrame) -> list[str]:
    ok = {r["table_name"] for r in contract.where(F.col("status") == "ok").select("table_name").collect()}
    return [t for t in KEYED_TABLES if t in ok]


def key_measures(tables: Tables, contract: DataFrame) -> DataFrame:
    """Per keyed table: rows, surplus rows over distinct keys (nulls equal) and null-key rows."""
    spark = _spark(tables)
    parts = []
    for name in _passing(tables, contract):
        keys = list(TABLES[name].keys)
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        grouped = tables[name].groupBy(*keys).agg(
            F.count(F.lit(1)).alias("c"), F.first(any_null).alias("null_key")
        )
        parts.append(
            grouped.agg(
                F.sum("c").alias("rows"),
                F.sum(F.col("c") - 1).alias("surplus"),
                F.sum(F.when(F.col("null_key"), F.col("c")).otherwise(0)).alias("null_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                F.array(*[F.lit(k) for k in keys]).alias("key_columns"),
                F.col("rows").cast("bigint").alias("rows"),
                F.coalesce(F.col("surplus"), F.lit(0)).cast("bigint").alias("surplus_rows"),
                F.coalesce(F.col("null_rows"), F.lit(0)).cast("bigint").alias("null_key_rows"),
            )
        )
    schema = "table_name string, key_columns array<string>, rows bigint, surplus_rows bigint, null_key_rows bigint"
    return _union(spark, parts, schema)


def _warn_if_positive(c: str):
    return F.when(F.col(c) > 0, F.lit("WARN")).otherwise(F.lit(None).cast("string")).alias("severity")


def duplicate_keys(measures: DataFrame) -> DataFrame:
    return measures.select("table_name", "key_columns", "surplus_rows", _warn_if_positive("surplus_rows"))


def null_keys(measures: DataFrame) -> DataFrame:
    return measures.select("table_name", "null_key_rows", _warn_if_positive("null_key_rows"))


SAMPLE_SIZE = 3


def _key_uses(name: str, df: DataFrame) -> DataFrame | None:
    """(relation, is_child, key) for every distinct key and every relation that the table has a part in; null keys stay."""
    uses = []
    for i, fk in enumerate(FOREIGN_KEYS):
        if name in (fk.child, fk.parent) and set(fk.columns) <= set(df.columns):
            filled = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk.columns])
            key = F.when(filled, F.array(*[F.col(c).cast("string") for c in fk.columns]))
            uses.append(F.struct(F.lit(i).alias("relation"), F.lit(name == fk.child).alias("is_child"), key.alias("key")))
    if not uses:
        return None
    used = {c for fk in FOREIGN_KEYS if name in (fk.child, fk.parent) for c in fk.columns}
    rows = df.select(*[c for c in df.columns if c in used]).distinct()  # repeated keys are not multiplied by their relations
    return rows.select(F.explode(F.array(*uses)).alias("use")).select("use.*")


def foreign_keys(tables: Tables) -> DataFrame:
    """Orphaned distinct child keys for every declared child-to-parent relation.

    Child and parent keys of all relations are stacked and grouped once, so every table is read once and
    no table is joined. A key that a third of all rows share is one row per task when it is shuffled.
    """
    spark = _spark(tables)
    uses = [u for name, df in tables.items() if df is not None for u in [_key_uses(name, df)] if u is not None]
    keys = _union(spark, uses, "relation int, is_child boolean, key array<string>").groupBy("relation", "key").agg(
        F.bool_or("is_child").alias("in_child"), F.bool_or(~F.col("is_child")).alias("in_parent")).persist()
    orphan = F.col("key").isNotNull() & ~F.col("in_parent")
    found = {r["relation"]: r for r in keys.groupBy("relation").agg(
        F.bool_or("in_child").alias("has_child"), F.bool_or("in_parent").alias("has_parent"),
        F.count_if(F.col("in_child") & F.col("key").isNotNull()).alias("total"), F.count_if(orphan).alias("orphans")).collect()}
    smallest = keys.where(orphan).withColumn("rank", F.row_number().over(Window.partitionBy("relation").orderBy("key"))).where(
        F.col("rank") <= SAMPLE_SIZE)
    samples: dict[int, list[str]] = {}
    for r in smallest.orderBy("relation", "rank").collect():  # a few rows for each relation
        samples.setdefault(r["relation"], []).append("|".join(r["key"]))
    keys.unpersist()
    rows = []
    for i, fk in enumerate(FOREIGN_KEYS):
        r = found.get(i)
        if r is None or not (r["has_child"] and r["has_parent"]):
            rows.append((fk.child, fk.parent, None, None, None, None, None))
            continue
        pct = math.floor(r["orphans"] * 1000.0 / r["total"] + 0.5) / 10 if r["total"] else None
        rows.append((fk.child, fk.parent, r["total"], r["orphans"], pct, samples.get(i, []), "WARN" if r["orphans"] else None))
    return spark.createDataFrame(rows, FK_SCHEMA)


def _finding(df: DataFrame, **cols) -> DataFrame:
    """Project a check's rows onto the findings schema; unnamed columns are null."""
    out = []
    for f in _parse_datatype_string(FINDINGS_SCHEMA).fields:
        expr = cols.get(f.name)
        if expr is None:
            expr = F.lit(None)
        elif isinstance(expr, str):
            expr = F.col(expr)
        out.append(expr.cast(f.dataType).alias(f.name))
    return df.select(*out)


def _empty():
    return F.array().cast("array<string>")


def quality_report(
    tables: Tables,
    file_signatures: DataFrame | None = None,
    duplicate_headers: DataFrame | None = None,
) -> DataFrame:
    """All ERROR and WARN findings for landed files and curated tables."""
    spark = _spark(tables)
    contract = table_contract(tables)
    measures = key_measures(tables, contract)
    parts = []
    if file_signatures is not None:
        parts.append(_finding(
            file_signatures, severity="severity", check=F.lit("check_file_signatures"), table_name="path",
            columns=_empty(), sample=F.array("signature"),
        ))
    if duplicate_headers is not None:
        parts.append(_finding(
            duplicate_headers, severity="severity", check=F.lit("check_duplicate_headers"), table_name="path",
            columns=F.array("name"), n_bad="occurrences", sample=F.array("name"),
        ))
    parts.append(_finding(
        contract.where(F.col("status") == "error"), severity=F.lit("ERROR"), check=F.lit("check_table_contract"),
        table_name="table_name", columns=F.coalesce(F.col("missing_columns"), _empty()), n_total="row_count", sample=_empty(),
    ))
    parts.append(_finding(
        measures.where(F.col("surplus_rows") > 0), severity=F.lit("WARN"), check=F.lit("check_duplicate_keys"),
        table_name="table_name", columns="key_columns", n_bad="surplus_rows", n_total="rows", sample=_empty(),
    ))
    parts.append(_finding(
        measures.where(F.col("null_key_rows") > 0), severity=F.lit("WARN"), check=F.lit("check_null_keys"),
        table_name="table_name", columns="key_columns", n_bad="null_key_rows", n_total="rows", sample=_empty(),
    ))
    fks = foreign_keys(tables)
    key_cols = F.create_map(*[x for fk in FOREIGN_KEYS for x in (F.lit(fk.child + ">" + fk.parent), F.array(*map(F.lit, fk.columns)))])
    parts.append(_finding(
        fks.where(F.col("severity") == "WARN"), severity="severity", check=F.lit("check_foreign_keys"),
        table_name="child", columns=key_cols[F.concat_ws(">", "child", "parent")], n_bad="orphans",
        n_total="total", pct="pct", sample=F.coalesce(F.col("sample"), _empty()),
    ))
    return _union(spark, parts, FINDINGS_SCHEMA)


def table_findings(tables: Tables) -> DataFrame:
    """(table_name, row_count, surplus_rows, null_key_rows, orphans, severity): one row per curated table.

    A count is null where it does not apply: rows of a missing table, keys of a table without one or with an
    error, orphans where the table is no child or either side is missing or empty.
    """
    contract = table_contract(tables)
    measures = key_measures(tables, contract).select("table_name", "surplus_rows", "null_key_rows")
    orphans = foreign_keys(tables).select(F.col("child").alias("table_name"), "orphans")  # a table is a child once at most
    warned = F.greatest("surplus_rows", "null_key_rows", "orphans") > 0
    return contract.join(measures, "table_name", "left").join(orphans, "table_name", "left").select(
        "table_name", "row_count", "surplus_rows", "null_key_rows", "orphans",
        F.when(F.col("status") == "error", "ERROR").when(warned, "WARN").alias("severity"))


def passes(findings: DataFrame) -> bool:
    """The verdict on a findings table: any error fails it, warnings never do."""
    return findings.where(F.col("severity") == "ERROR").isEmpty()


def error_count(findings: DataFrame) -> tuple[int, int]:
    """(errors, warnings) in a findings table."""
    row = findings.agg(
        F.count_if(F.col("severity") == "ERROR").alias("e"), F.count_if(F.col("severity") == "WARN").alias("w")
    ).first()
    return int(row["e"]), int(row["w"])
