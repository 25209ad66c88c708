"""Flattening landed answers of the drug-concept service into relational tables.

The landed table holds one row per answer: ``(response_id, endpoint, request_key, fetched_at,
body)``. A request may be answered more than once; only its latest answer counts (ties go to the
highest ``response_id``). Bodies are parsed on the JVM with ``from_json`` and explicit schemas, so
malformed, cut-off or non-object bodies simply give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAME_INDEX_SCHEMA = "idGroup struct<rxnormId: array<string>>"
PROPERTIES_SCHEMA = "properties struct<rxcui: string, name: string, tty: string, rxstring: string>"
RELATED_SCHEMA = (
    "allRelatedGroup struct<conceptGroup: array<struct<tty: string, "
    "conceptProperties: array<struct<rxcui: string, name: string, tty: string>>>>>"
)
DRUGS_SCHEMA = (
    "drugGroup struct<conceptGroup: array<struct<tty: string, "
    "conceptProperties: array<struct<rxcui: string>>>>>"
)
NDC_SCHEMA = "ndcGroup struct<ndcList: struct<ndc: array<string>>>"

# Package-code endpoints and the list each one fills.
NDC_ENDPOINTS = (("ndcs", "current"), ("allndcs", "all"))


def counted_answers(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Latest answer per (endpoint, request_key); ties go to the highest response_id.

    ``max_by`` aggregates partially on the map side, so a request answered many times costs
    one candidate per task before the shuffle.
    """
    r = responses.where(F.col("endpoint").isin(*endpoints))
    latest = r.groupBy("endpoint", "request_key").agg(
        F.max_by(F.col("body"), F.struct("fetched_at", "response_id")).alias("body")
    )
    return latest


ENDPOINTS = ("rxcui", "properties", "allrelated", "drugs", "ndcs", "allndcs")


def _parsed(responses: DataFrame, endpoint: str, schema: str, counted: bool = False) -> DataFrame:
    """Parsed bodies of one endpoint; ``counted`` means ``responses`` already holds latest answers."""
    answers = responses.where(F.col("endpoint") == endpoint) if counted else counted_answers(responses, endpoint)
    return answers.select("request_key", F.from_json("body", schema, {"mode": "PERMISSIVE"}).alias("j"))


def name_index(responses: DataFrame, counted: bool = False) -> DataFrame:
    """(name, rank, rxcui) from name-to-id answers; empty ids are kept as null."""
    j = _parsed(responses, "rxcui", NAME_INDEX_SCHEMA, counted)
    return j.select(
        F.col("request_key").alias("name"),
        F.posexplode("j.idGroup.rxnormId").alias("p", "id"),
    ).select(
        "name",
        (F.col("p") + 1).cast("int").alias("rank"),
        F.nullif(F.col("id"), F.lit("")).alias("rxcui"),
    )


def properties(responses: DataFrame, counted: bool = False) -> DataFrame:
    """(rxcui, name, tty, rxstring), one row per answer holding a properties object."""
    j = _parsed(responses, "properties", PROPERTIES_SCHEMA, counted).where(F.col("j.properties").isNotNull())
    return j.select(
        F.col("request_key").alias("rxcui"),
        F.col("j.properties.name").alias("name"),
        F.col("j.properties.tty").alias("tty"),
        F.col("j.properties.rxstring").alias("rxstring"),
    )


def edges(responses: DataFrame, counted: bool = False) -> DataFrame:
    """(src, group_pos, item_pos, rxcui, name, tty): related concepts in answer order."""
    j = _parsed(responses, "allrelated", RELATED_SCHEMA, counted)
    groups = j.select(
        F.col("request_key").alias("src"),
        F.posexplode("j.allRelatedGroup.conceptGroup").alias("g", "grp"),
    )
    items = groups.select("src", "g", F.posexplode("grp.conceptProperties").alias("i", "c"))
    return items.select(
        "src",
        (F.col("g") + 1).cast("int").alias("group_pos"),
        (F.col("i") + 1).cast("int").alias("item_pos"),
        F.col("c.rxcui").alias("rxcui"),
        F.col("c.name").alias("name"),
        F.col("c.tty").alias("tty"),
    )


def name_hits(responses: DataFrame, counted: bool = False) -> DataFrame:
    """(name, group_pos, item_pos, tty, rxcui): drug-search hits with their group's term type."""
    j = _parsed(responses, "drugs", DRUGS_SCHEMA, counted)
    groups = j.select(
        F.col("request_key").alias("name"),
        F.posexplode("j.drugGroup.conceptGroup").alias("g", "grp"),
    )
    items = groups.select(
        "name", "g", F.col("grp.tty").alias("tty"), F.posexplode("grp.conceptProperties").alias("i", "c")
    )
    return items.select(
        "name",
        (F.col("g") + 1).cast("int").alias("group_pos"),
        (F.col("i") + 1).cast("int").alias("item_pos"),
        "tty",
        F.col("c.rxcui").alias("rxcui"),
    )


def ndc_lists(responses: DataFrame, counted: bool = False) -> DataFrame:
    """(rxcui, list, pos, ndc): current and all-time package codes as written."""
    endpoints = [e for e, _ in NDC_ENDPOINTS]
    if counted:
        answers = responses.where(F.col("endpoint").isin(*endpoints))
    else:
        answers = counted_answers(responses, *endpoints)
    list_name = F.col("endpoint")
    for endpoint, label in NDC_ENDPOINTS:
        list_name = F.when(F.col("endpoint") == endpoint, F.lit(label)).otherwise(list_name)
    parsed = answers.select(
        F.col("request_key").alias("rxcui"),
        list_name.alias("list"),
        F.from_json("body", NDC_SCHEMA).alias("j"),
    )
    return parsed.select(
        "rxcui", "list", F.posexplode("j.ndcGroup.ndcList.ndc").alias("p", "ndc")
    ).select("rxcui", "list", (F.col("p") + 1).cast("int").alias("pos"), "ndc")
