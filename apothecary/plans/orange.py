"""Approved-drug (Orange Book) tables from monthly snapshot rows.

Builders take the raw snapshot DataFrames (all-string cells, exactly as delivered) and return
curated DataFrames; the ``*_job`` functions read the delivered tables from a folder.

Scale notes: products are the largest input and one application may hold a large share of
rows. The roll-up to applications uses only partially aggregatable functions (``min_by``,
``min``, ``bool_or``), so a hot application costs one partial row per map task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.contracts import conform
from apothecary.functions import sql as _s
from apothecary.functions import (
    clean_all,
    parse_dates,
    split_code_list,
    split_form_route,
    yes_no,
)
from apothecary.session import read_input

PRODUCT_FILE_COLUMNS = (
    "ingredient", "df_route", "trade_name", "applicant", "strength", "appl_type", "appl_no",
    "product_no", "te_code", "approval_date", "rld", "rs", "type", "applicant_full_name",
)
POSITION_COLUMNS = ("ord", "src_file", "line_no")


def cleaned(df: DataFrame) -> DataFrame:
    """Every delivered text cell trimmed, blanks to null; position columns untouched."""
    return clean_all(df, keep=POSITION_COLUMNS)


def product_columns() -> dict[str, Column]:
    """The product dimension's columns from cleaned product rows, by name."""
    form, route = split_form_route("df_route")
    return {
        "ApplNo": F.col("appl_no"),
        "ProductNo": F.col("product_no"),
        "TradeName": F.col("trade_name"),
        "ActiveIngredient": F.col("ingredient"),
        "Strength": F.col("strength"),
        "DosageForm": form,
        "Route": route,
        "ReferenceListedDrugFlag": yes_no("rld"),
        "ReferenceStandardFlag": yes_no("rs"),
        "MarketingStatus": F.col("type"),
        "TECode": F.get(split_code_list("te_code"), 0),
    }


def dim_product(products: DataFrame) -> DataFrame:
    """One conformed row per product row; repeats across snapshots are kept."""
    return conform(cleaned(products).select(*[c.alias(name) for name, c in product_columns().items()]), "ob_dim_product")


def _first_filled(value: str):
    """The value of the earliest row (by ``ord``) where it is not null."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col("ord")))


def dim_application(products: DataFrame) -> DataFrame:
    """Roll product rows up to one row per application number."""
    p = cleaned(products).where(F.col("appl_no").isNotNull())
    active = F.upper(F.col("type")).isin("RX", "OTC")
    rolled = p.groupBy(F.col("appl_no").alias("ApplNo")).agg(
        _first_filled("appl_type").alias("ApplType"),
        _first_filled("applicant_full_name").alias("ApplicantName"),
        F.when(F.bool_or(active), F.lit("Active")).otherwise(F.lit("Discontinued")).alias("ApplStatus"),
        F.min(parse_dates("approval_date")).alias("FirstApprovalDate"),
    )
    return conform(rolled, "ob_dim_application")


def dim_tecode(products: DataFrame) -> DataFrame:
    """Sorted vocabulary of equivalence codes over all product rows (case kept)."""
    codes = products.select("te_code").distinct().select(F.explode(split_code_list("te_code")).alias("TECode")).distinct()
    return conform(codes, "ob_dim_tecode").orderBy("TECode")


def dim_product_te(products: DataFrame) -> DataFrame:
    """Distinct bridge rows from each product to each of its codes."""
    p = cleaned(products.select("appl_no", "product_no", "te_code").distinct()).where(
        F.col("appl_no").isNotNull() & F.col("product_no").isNotNull() & F.col("te_code").isNotNull()
    )
    bridge = p.select(
        F.col("appl_no").alias("ApplNo"),
        F.col("product_no").alias("ProductNo"),
        F.explode(split_code_list("te_code")).alias("TECode"),
    )
    return conform(bridge, "ob_dim_product_te").distinct()


def fact_exclusivity(exclusivity: DataFrame) -> DataFrame:
    """Distinct conformed exclusivity rows with parsed dates; orphans kept."""
    e = cleaned(exclusivity)
    return conform(
        e.select(
            F.col("appl_no").alias("ApplNo"),
            F.col("product_no").alias("ProductNo"),
            F.col("exclusivity_code").alias("ExclusivityCode"),
            parse_dates("exclusivity_date").alias("ExclusivityEndDate"),
            F.col("notes").alias("Notes"),
            parse_dates("file_date").alias("FileDate"),
        ),
        "ob_fact_exclusivity",
    ).distinct()


def _patent_rows(patents: DataFrame, *extra: str) -> DataFrame:
    p = cleaned(patents)
    return p.select(
        *[F.col(c) for c in extra],
        F.col("appl_no").alias("ApplNo"),
        F.col("product_no").alias("ProductNo"),
        F.col("patent_no").alias("PatentNo"),
        parse_dates("patent_expire_date_text").alias("PatentExpiration"),
        yes_no("drug_substance_flag").alias("DrugSubstanceFlag"),
        yes_no("drug_product_flag").alias("DrugProductFlag"),
        F.col("patent_use_code").alias("PatentUseCode"),
        yes_no("delist_flag").alias("DelistRequested"),
        yes_no("pediatric_extension").alias("PediatricExtension"),
        parse_dates("submission_date").alias("FileDate"),
    )


def fact_patent(patents: DataFrame) -> DataFrame:
    """Distinct conformed patent rows with Y/N flags and parsed dates; orphans kept."""
    return conform(_patent_rows(patents), "ob_fact_patent").distinct()


def fact_patent_by_delivery(patents: DataFrame) -> DataFrame:
    """Patent facts made distinct within each delivered file (``src_file``), not across files."""
    return _patent_rows(patents, "src_file").distinct()


def application_from_listing(applications: DataFrame) -> DataFrame:
    """Application dimension from a standalone application listing (numbers kept as written)."""
    a = clean_all(applications, keep=("ord",))
    return conform(
        a.select(
            F.col("application_number").alias("ApplNo"),
            F.col("application_type").alias("ApplType"),
            F.col("sponsor").alias("ApplicantName"),
            F.col("status").alias("ApplStatus"),
            parse_dates("original_approval_date").alias("FirstApprovalDate"),
            parse_dates("update_date").alias("LastUpdateDate"),
        ),
        "ob_dim_application",
    ).distinct()


def distinct_product_cells(products: DataFrame) -> DataFrame:
    """Whole-row distinct of the 14 cleaned file columns, ignoring file position."""
    return cleaned(products).select(*PRODUCT_FILE_COLUMNS).distinct()


def build_tables(
    products: DataFrame,
    patents: DataFrame,
    exclusivity: DataFrame,
    applications: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The six curated approved-drug tables.

    A delivered application listing takes precedence over the roll-up from products when it
    yields any row.
    """
    application = dim_application(products)
    if applications is not None:
        listed = application_from_listing(applications)
        if not listed.isEmpty():
            application = listed
    return {
        "ob_dim_application": application,
        "ob_dim_product": dim_product(products),
        "ob_dim_tecode": dim_tecode(products),
        "ob_dim_product_te": dim_product_te(products),
        "ob_fact_exclusivity": fact_exclusivity(exclusivity),
        "ob_fact_patent": fact_patent(patents),
    }


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "products": read_input(spark, data_dir, "ob_products"),
        "patents": read_input(spark, data_dir, "ob_patents"),
        "exclusivity": read_input(spark, data_dir, "ob_exclusivity"),
    }


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ob_products")


def dim_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_product(_products(spark, data_dir))


def dim_application_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_application(_products(spark, data_dir))


def dim_tecode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_tecode(_products(spark, data_dir))


def dim_product_te_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_product_te(_products(spark, data_dir))


def fact_exclusivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_exclusivity(read_input(spark, data_dir, "ob_exclusivity"))


def fact_patent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_patent(read_input(spark, data_dir, "ob_patents"))


def application_from_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return application_from_listing(read_input(spark, data_dir, "ob_applications"))


def distinct_product_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_product_cells(_products(spark, data_dir))


def parse_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed approval dates of every product row, beside the raw text."""
    p = _products(spark, data_dir)
    return p.select("ord", F.col("approval_date").alias("raw"), parse_dates("approval_date").alias("parsed"))


def yes_no_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference-listed and reference-standard flags of every product row as Y, N or null."""
    p = _products(spark, data_dir)
    return p.select("ord", yes_no("rld").alias("rld_flag"), yes_no("rs").alias("rs_flag"))


def split_form_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dosage form and route of every product row."""
    p = _products(spark, data_dir)
    form, route = split_form_route("df_route")
    return p.select("ord", form.alias("DosageForm"), route.alias("Route"))


def split_code_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equivalence-code list and primary code of every product row."""
    p = _products(spark, data_dir)
    codes = split_code_list("te_code")
    return p.select("ord", codes.alias("codes"), F.get(codes, 0).alias("primary"))


# Reference SQL (DuckDB, over views named like the delivered tables) stating what each
# builder returns; the tests compare the DataFrame results with these.

_P = ", ".join(f"{_s.clean(c)} AS {c}" for c in PRODUCT_FILE_COLUMNS)

DIM_PRODUCT_SQL = f"""
SELECT {_s.clean('appl_no')} AS ApplNo, {_s.clean('product_no')} AS ProductNo,
       {_s.clean('trade_name')} AS TradeName, {_s.clean('ingredient')} AS ActiveIngredient,
       {_s.clean('strength')} AS Strength, {_s.form('df_route')} AS DosageForm, {_s.route('df_route')} AS Route,
       {_s.yes_no('rld')} AS ReferenceListedDrugFlag, {_s.yes_no('rs')} AS ReferenceStandardFlag,
       {_s.clean('type')} AS MarketingStatus, {_s.split_code_list('te_code')}[1] AS TECode,
       CAST(NULL AS VARCHAR) AS RxCUI_Ingredient, CAST(NULL AS VARCHAR) AS RxCUI_Product,
       CAST(NULL AS DATE) AS LastUpdateDate
FROM ob_products
"""

DIM_APPLICATION_SQL = f"""
WITH p AS (SELECT ord, {_P} FROM ob_products)
SELECT appl_no AS ApplNo,
       arg_min(appl_type, ord) FILTER (WHERE appl_type IS NOT NULL) AS ApplType,
       arg_min(applicant_full_name, ord) FILTER (WHERE applicant_full_name IS NOT NULL) AS ApplicantName,
       CASE WHEN bool_or(upper(type) IN ('RX', 'OTC')) THEN 'Active' ELSE 'Discontinued' END AS ApplStatus,
       min({_s.parse_dates('approval_date')}) AS FirstApprovalDate,
       CAST(NULL AS DATE) AS LastUpdateDate
FROM p WHERE appl_no IS NOT NULL GROUP BY appl_no
"""

DIM_TECODE_SQL = f"""
SELECT DISTINCT unnest({_s.split_code_list('te_code')}) AS TECode, CAST(NULL AS VARCHAR) AS TEDescription
FROM ob_products
"""

DIM_PRODUCT_TE_SQL = f"""
WITH p AS (SELECT {_P} FROM ob_products)
SELECT DISTINCT appl_no AS ApplNo, product_no AS ProductNo, unnest({_s.split_code_list('te_code')}) AS TECode
FROM p WHERE appl_no IS NOT NULL AND product_no IS NOT NULL AND te_code IS NOT NULL
"""

FACT_EXCLUSIVITY_SQL = f"""
SELECT DISTINCT {_s.clean('appl_no')} AS ApplNo, {_s.clean('product_no')} AS ProductNo,
       {_s.clean('exclusivity_code')} AS ExclusivityCode, {_s.parse_dates('exclusivity_date')} AS ExclusivityEndDate,
       {_s.clean('notes')} AS Notes, {_s.parse_dates('file_date')} AS FileDate
FROM ob_exclusivity
"""

FACT_PATENT_SQL = f"""
SELECT DISTINCT {_s.clean('appl_no')} AS ApplNo, {_s.clean('product_no')} AS ProductNo,
       {_s.clean('patent_no')} AS PatentNo, {_s.parse_dates('patent_expire_date_text')} AS PatentExpiration,
       {_s.yes_no('drug_substance_flag')} AS DrugSubstanceFlag, {_s.yes_no('drug_product_flag')} AS DrugProductFlag,
       {_s.clean('patent_use_code')} AS PatentUseCode, {_s.yes_no('delist_flag')} AS DelistRequested,
       {_s.yes_no('pediatric_extension')} AS PediatricExtension, {_s.parse_dates('submission_date')} AS FileDate
FROM ob_patents
"""

APPLICATION_FROM_LISTING_SQL = f"""
SELECT DISTINCT {_s.clean('application_number')} AS ApplNo, {_s.clean('application_type')} AS ApplType,
       {_s.clean('sponsor')} AS ApplicantName, {_s.clean('status')} AS ApplStatus,
       {_s.parse_dates('original_approval_date')} AS FirstApprovalDate,
       {_s.parse_dates('update_date')} AS LastUpdateDate
FROM ob_applications
"""

DISTINCT_PRODUCT_CELLS_SQL = f"SELECT DISTINCT {_P} FROM ob_products"

PARSE_DATES_SQL = f"SELECT ord, approval_date AS raw, {_s.parse_dates('approval_date')} AS parsed FROM ob_products"

YES_NO_SQL = f"SELECT ord, {_s.yes_no('rld')} AS rld_flag, {_s.yes_no('rs')} AS rs_flag FROM ob_products"

SPLIT_FORM_ROUTE_SQL = f"SELECT ord, {_s.form('df_route')} AS DosageForm, {_s.route('df_route')} AS Route FROM ob_products"

SPLIT_CODE_LIST_SQL = f"""
SELECT ord, {_s.split_code_list('te_code')} AS codes, {_s.split_code_list('te_code')}[1] AS "primary"
FROM ob_products
"""
