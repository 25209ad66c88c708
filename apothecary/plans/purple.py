"""Licensed-biologic (Purple Book) tables from rows of biologic product exports.

All builders first clean cells (trim any white space, blank to null) and drop rows that repeat
the export's header record. "First row per licence" is a partially aggregated ``min_by`` on the
row order, so a licence with a huge share of rows never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.contracts import conform
from apothecary.functions import sql as _s
from apothecary.functions import clean_all, parse_dates
from apothecary.session import read_input

POSITION_COLUMNS = ("ord", "src_file")

# Header cells of the export, used to recognise a header record repeated inside the data.
HEADER_NRU = "N/R/U"
HEADER_BLA = "BLA Number"

# The four exclusivity date columns and the exclusivity type each one records.
EXCLUSIVITY_COLUMNS = (
    ("exclusivity_exp_date", "ExclusivityExpirationDate"),
    ("first_interchangeable_excl_date", "FirstInterchangeableExclusivityExpDate"),
    ("ref_product_excl_date", "RefProductExclusivityExpDate"),
    ("orphan_excl_date", "OrphanExclusivityExpDate"),
)


def clean_rows(rows: DataFrame) -> DataFrame:
    """Every export cell trimmed and blank to null; ``ord`` and ``src_file`` unchanged."""
    return clean_all(rows, keep=POSITION_COLUMNS)


def data_rows(rows: DataFrame) -> DataFrame:
    """Cleaned rows without repeated header records."""
    c = clean_rows(rows)
    is_header = F.col("nru").eqNullSafe(HEADER_NRU) & F.col("bla_number").eqNullSafe(HEADER_BLA)
    return c.where(~is_header)


def _is_na(c: Column) -> Column:
    return F.upper(c) == "N/A"


def _usable(c: Column) -> Column:
    """The cell when it holds a real value: not null and not ``N/A`` (cells are already trimmed)."""
    return F.when(c.isNotNull() & ~_is_na(c), c)


def reference_name() -> Column:
    """First usable reference name: the brand, else the proper name."""
    return F.coalesce(_usable(F.col("ref_proprietary_name")), _usable(F.col("ref_proper_name")))


def status() -> Column:
    """Licensure status, else marketing status (``N/A`` counts as a value)."""
    return F.coalesce(F.col("licensure"), F.col("marketing_status"))


def reference_flag() -> Column:
    """``Y`` when no usable reference brand is named (a reference product), else ``N``."""
    ref = F.col("ref_proprietary_name")
    return F.when(ref.isNull() | _is_na(ref), F.lit("Y")).otherwise(F.lit("N"))


def interchangeability_flag() -> Column:
    """``Y`` when the first-interchangeable exclusivity cell holds any text, else ``N``."""
    return F.when(F.col("first_interchangeable_excl_date").isNotNull(), F.lit("Y")).otherwise(F.lit("N"))


def dim_product(rows: DataFrame) -> DataFrame:
    d = data_rows(rows)
    return conform(
        d.select(
            F.col("bla_number").alias("BLANumber"),
            F.col("proper_name").alias("ProperName"),
            F.col("proprietary_name").alias("ProprietaryName"),
            F.col("applicant").alias("Applicant"),
            F.col("dosage_form").alias("DosageForm"),
            F.col("route").alias("Route"),
            F.col("strength").alias("Strength"),
            F.col("ref_proprietary_name").alias("ReferenceProductName"),
            reference_flag().alias("IsReferenceProductFlag"),
            parse_dates("approval_date").alias("BLAApprovalDate"),
        ),
        "pb_dim_product",
    ).distinct()


def dim_biosimilar(rows: DataFrame) -> DataFrame:
    d = data_rows(rows).withColumn("_ref", reference_name()).where(F.col("_ref").isNotNull())
    licensure_text = F.coalesce(F.col("first_licensure_date"), F.col("approval_date"))
    return conform(
        d.select(
            F.col("bla_number").alias("BLANumber"),
            F.col("proprietary_name").alias("BiosimilarProprietaryName"),
            F.col("proper_name").alias("BiosimilarProperName"),
            F.col("_ref").alias("ReferenceProductName"),
            interchangeability_flag().alias("InterchangeabilityFlag"),
            parse_dates(licensure_text).alias("LicensureDate"),
        ),
        "pb_dim_biosimilar",
    ).distinct()


def fact_exclusivity(rows: DataFrame) -> DataFrame:
    """One row per licence row and filled exclusivity column; unparseable text keeps a null date."""
    d = data_rows(rows)
    ref = F.col("ref_proprietary_name")
    long = d.select(
        F.col("bla_number").alias("BLANumber"),
        F.when(~_is_na(ref) | ref.isNull(), ref).alias("ReferenceProductName"),
        F.explode(
            F.array(*[
                F.struct(F.lit(label).alias("ExclusivityType"), F.col(column).alias("cell"))
                for column, label in EXCLUSIVITY_COLUMNS
            ])
        ).alias("x"),
    )
    filled = long.where(F.col("x.cell").isNotNull() & ~_is_na(F.col("x.cell")))
    return conform(
        filled.select(
            "BLANumber",
            "ReferenceProductName",
            F.col("x.ExclusivityType").alias("ExclusivityType"),
            parse_dates(F.col("x.cell")).alias("ExclusivityEndDate"),
        ),
        "pb_fact_exclusivity",
    ).distinct()


def original_licensure(d: DataFrame) -> Column:
    """First-licensure date, or the approval date for every row when no row has one.

    The choice is made over the whole input: a single short-circuiting probe finds whether any
    first-licensure cell parses.
    """
    first_licensure = parse_dates("first_licensure_date")
    any_filled = not d.where(first_licensure.isNotNull()).isEmpty()
    return first_licensure if any_filled else parse_dates("approval_date")


def dim_application(rows: DataFrame) -> DataFrame:
    d = data_rows(rows)
    per_row = d.select(
        "ord",
        F.col("bla_number").alias("BLANumber"),
        F.col("applicant").alias("Applicant"),
        status().alias("Status"),
        original_licensure(d).alias("OriginalLicensureDate"),
        parse_dates("approval_date").alias("LastUpdateDate"),
    )
    first = per_row.groupBy("BLANumber").agg(
        F.min_by(F.struct("Applicant", "Status", "OriginalLicensureDate", "LastUpdateDate"), F.col("ord")).alias("r")
    )
    return conform(first.select("BLANumber", "r.*"), "pb_dim_application")


def build_tables(rows: DataFrame) -> dict[str, DataFrame]:
    return {
        "pb_dim_product": dim_product(rows),
        "pb_dim_biosimilar": dim_biosimilar(rows),
        "pb_fact_exclusivity": fact_exclusivity(rows),
        "pb_dim_application": dim_application(rows),
    }


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "pb_rows")


def dim_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_product(_rows(spark, data_dir))


def dim_biosimilar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_biosimilar(_rows(spark, data_dir))


def fact_exclusivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_exclusivity(_rows(spark, data_dir))


def dim_application_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_application(_rows(spark, data_dir))


def clean_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(_rows(spark, data_dir))


def coalesce_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export row, the first usable reference name and status."""
    c = clean_rows(_rows(spark, data_dir))
    return c.select("ord", reference_name().alias("ReferenceProductName"), status().alias("Status"))


def fallback_empty_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = data_rows(_rows(spark, data_dir))
    return d.select("ord", original_licensure(d).alias("OriginalLicensureDate"))


def filter_any_populated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows naming a reference product, and rows with any exclusivity date cell, tagged by kind."""
    d = data_rows(_rows(spark, data_dir))
    biosimilar = d.where(reference_name().isNotNull()).select("ord", F.lit("biosimilar").alias("kind"))
    any_date = F.lit(False)
    for column, _ in EXCLUSIVITY_COLUMNS:
        any_date = any_date | F.col(column).isNotNull()
    exclusivity = d.where(any_date).select("ord", F.lit("exclusivity").alias("kind"))
    return biosimilar.unionByName(exclusivity)


def derive_presence_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = data_rows(_rows(spark, data_dir))
    return d.select(
        "ord",
        reference_flag().alias("IsReferenceProductFlag"),
        interchangeability_flag().alias("InterchangeabilityFlag"),
    )


def dedupe_keep_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest row order per licence number (null licences form one group)."""
    d = data_rows(_rows(spark, data_dir))
    return d.groupBy("bla_number").agg(F.min("ord").alias("ord"))


# Reference SQL (DuckDB, over a view ``pb_rows``) stating what each builder returns.

_TEXT = ("nru", "bla_number", "applicant", "proprietary_name", "proper_name", "strength", "dosage_form",
         "route", "approval_date", "ref_proprietary_name", "ref_proper_name", "licensure", "marketing_status",
         "first_licensure_date", "exclusivity_exp_date", "first_interchangeable_excl_date",
         "ref_product_excl_date", "orphan_excl_date")

CLEAN_ROWS_SQL = "SELECT ord, src_file, " + ", ".join(f"{_s.clean(c)} AS {c}" for c in _TEXT) + " FROM pb_rows"

_DATA = (
    f"(SELECT * FROM ({CLEAN_ROWS_SQL}) "
    f"WHERE NOT (coalesce(nru = '{HEADER_NRU}', false) AND coalesce(bla_number = '{HEADER_BLA}', false)))"
)
_REF = (
    "coalesce(CASE WHEN upper(ref_proprietary_name) <> 'N/A' THEN ref_proprietary_name END, "
    "CASE WHEN upper(ref_proper_name) <> 'N/A' THEN ref_proper_name END)"
)
_REF_FLAG = "CASE WHEN ref_proprietary_name IS NULL OR upper(ref_proprietary_name) = 'N/A' THEN 'Y' ELSE 'N' END"
_IC_FLAG = "CASE WHEN first_interchangeable_excl_date IS NOT NULL THEN 'Y' ELSE 'N' END"

COALESCE_SOURCES_SQL = f"SELECT ord, {_REF} AS ReferenceProductName, coalesce(licensure, marketing_status) AS Status FROM ({CLEAN_ROWS_SQL})"

DIM_PRODUCT_SQL = f"""
SELECT DISTINCT bla_number AS BLANumber, proper_name AS ProperName, proprietary_name AS ProprietaryName,
       applicant AS Applicant, dosage_form AS DosageForm, route AS Route, strength AS Strength,
       ref_proprietary_name AS ReferenceProductName, {_REF_FLAG} AS IsReferenceProductFlag,
       {_s.parse_dates('approval_date')} AS BLAApprovalDate
FROM {_DATA}
"""

DIM_BIOSIMILAR_SQL = f"""
SELECT DISTINCT bla_number AS BLANumber, proprietary_name AS BiosimilarProprietaryName,
       proper_name AS BiosimilarProperName, {_REF} AS ReferenceProductName,
       CAST(NULL AS VARCHAR) AS ReferenceBLANumber, {_IC_FLAG} AS InterchangeabilityFlag,
       {_s.parse_dates('coalesce(first_licensure_date, approval_date)')} AS LicensureDate
FROM {_DATA} WHERE {_REF} IS NOT NULL
"""

FACT_EXCLUSIVITY_SQL = " UNION ".join(
    f"""SELECT bla_number AS BLANumber,
       CASE WHEN upper(ref_proprietary_name) = 'N/A' THEN NULL ELSE ref_proprietary_name END AS ReferenceProductName,
       '{label}' AS ExclusivityType, {_s.parse_dates(column)} AS ExclusivityEndDate, CAST(NULL AS VARCHAR) AS Notes
    FROM {_DATA} WHERE {column} IS NOT NULL AND upper({column}) <> 'N/A'"""
    for column, label in EXCLUSIVITY_COLUMNS
)

_ORIGINAL = (
    f"CASE WHEN (SELECT count({_s.parse_dates('first_licensure_date')}) FROM {_DATA}) > 0 "
    f"THEN {_s.parse_dates('first_licensure_date')} ELSE {_s.parse_dates('approval_date')} END"
)

FALLBACK_EMPTY_COLUMN_SQL = f"SELECT ord, {_ORIGINAL} AS OriginalLicensureDate FROM {_DATA}"

DIM_APPLICATION_SQL = f"""
SELECT bla_number AS BLANumber,
       arg_min_null(applicant, ord) AS Applicant,
       arg_min_null(coalesce(licensure, marketing_status), ord) AS Status,
       arg_min_null({_ORIGINAL}, ord) AS OriginalLicensureDate,
       arg_min_null({_s.parse_dates("approval_date")}, ord) AS LastUpdateDate
FROM {_DATA} GROUP BY bla_number
"""

DERIVE_PRESENCE_FLAGS_SQL = f"SELECT ord, {_REF_FLAG} AS IsReferenceProductFlag, {_IC_FLAG} AS InterchangeabilityFlag FROM {_DATA}"

FILTER_ANY_POPULATED_SQL = (
    f"SELECT ord, 'biosimilar' AS kind FROM {_DATA} WHERE {_REF} IS NOT NULL UNION ALL "
    f"SELECT ord, 'exclusivity' AS kind FROM {_DATA} WHERE "
    + " OR ".join(f"{c} IS NOT NULL" for c, _ in EXCLUSIVITY_COLUMNS)
)

DEDUPE_KEEP_FIRST_SQL = f"SELECT bla_number, min(ord) AS ord FROM {_DATA} GROUP BY bla_number"
