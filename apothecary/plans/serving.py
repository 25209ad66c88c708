"""Serving tables for the front end: products with their application, protections, biologics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.plans import orange, purple
from apothecary.session import read_input

PRODUCT_COLUMNS = [
    "ApplNo", "ProductNo", "TradeName", "ActiveIngredient", "Strength", "DosageForm", "Route",
    "ReferenceListedDrugFlag", "ReferenceStandardFlag", "MarketingStatus", "TECode",
]
APPLICATION_COLUMNS = ["ApplicantName", "ApplType", "ApplStatus", "FirstApprovalDate"]
PATENT_COLUMNS = [
    "ApplNo", "ProductNo", "PatentNo", "PatentExpiration", "DrugSubstanceFlag", "DrugProductFlag",
    "PatentUseCode", "DelistRequested",
]
EXCLUSIVITY_COLUMNS = ["ApplNo", "ProductNo", "ExclusivityCode", "ExclusivityEndDate"]
PROTECTION_SCHEMA = (
    "kind string, ApplNo string, ProductNo string, PatentNo string, PatentExpiration date, "
    "DrugSubstanceFlag string, DrugProductFlag string, PatentUseCode string, DelistRequested string, "
    "ExclusivityCode string, ExclusivityEndDate date"
)
PB_PRODUCT_COLUMNS = [
    "BLANumber", "ProperName", "ProprietaryName", "Applicant", "DosageForm", "Route", "Strength",
    "IsReferenceProductFlag", "BLAApprovalDate",
]
PB_BIOSIMILAR_COLUMNS = [
    "BLANumber", "BiosimilarProprietaryName", "BiosimilarProperName", "ReferenceProductName",
    "InterchangeabilityFlag", "LicensureDate",
]
CATALOG_SCHEMA = (
    "kind string, BLANumber string, ProperName string, ProprietaryName string, Applicant string, "
    "DosageForm string, Route string, Strength string, IsReferenceProductFlag string, "
    "BLAApprovalDate date, BiosimilarProprietaryName string, BiosimilarProperName string, "
    "ReferenceProductName string, InterchangeabilityFlag string, LicensureDate date"
)


def ob_products(dim_product: DataFrame, dim_application: DataFrame) -> DataFrame:
    """Product rows with their application's holder, type, status and first approval.

    The application side has one row per number; adaptive execution broadcasts it when its
    measured size allows and otherwise splits a hot application's product rows (skew join).
    """
    app = dim_application.select("ApplNo", *APPLICATION_COLUMNS)
    return dim_product.select(*PRODUCT_COLUMNS).join(app, "ApplNo", "left").select(*PRODUCT_COLUMNS, *APPLICATION_COLUMNS)


def ob_patents(fact_patent: DataFrame) -> DataFrame:
    return fact_patent.where(F.col("PatentExpiration").isNotNull()).select(*PATENT_COLUMNS)


def ob_exclusivities(fact_exclusivity: DataFrame) -> DataFrame:
    return fact_exclusivity.where(F.col("ExclusivityEndDate").isNotNull()).select(*EXCLUSIVITY_COLUMNS)


def _stack(kind_parts: list[tuple[str, DataFrame]], schema: str) -> DataFrame:
    from pyspark.sql.types import _parse_datatype_string

    fields = _parse_datatype_string(schema).fields
    out = None
    for kind, df in kind_parts:
        cols = [
            (F.lit(kind) if f.name == "kind" else (F.col(f.name) if f.name in df.columns else F.lit(None)))
            .cast(f.dataType).alias(f.name)
            for f in fields
        ]
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def ob_protections(fact_patent: DataFrame, fact_exclusivity: DataFrame) -> DataFrame:
    return _stack(
        [("patent", ob_patents(fact_patent)), ("exclusivity", ob_exclusivities(fact_exclusivity))],
        PROTECTION_SCHEMA,
    )


def pb_products(dim_product: DataFrame) -> DataFrame:
    return dim_product.select(*PB_PRODUCT_COLUMNS)


def pb_biosimilars(dim_biosimilar: DataFrame) -> DataFrame:
    return dim_biosimilar.where(F.col("ReferenceProductName").isNotNull()).select(*PB_BIOSIMILAR_COLUMNS)


def pb_catalog(dim_product: DataFrame, dim_biosimilar: DataFrame) -> DataFrame:
    return _stack(
        [("product", pb_products(dim_product)), ("biosimilar", pb_biosimilars(dim_biosimilar))],
        CATALOG_SCHEMA,
    )


def serving_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five serving tables, keyed by their published names."""
    products = read_input(spark, data_dir, "ob_products")
    patents = read_input(spark, data_dir, "ob_patents")
    exclusivity = read_input(spark, data_dir, "ob_exclusivity")
    rows = read_input(spark, data_dir, "pb_rows")
    pb_product = purple.dim_product(rows)
    pb_biosimilar = purple.dim_biosimilar(rows)
    return {
        "ob_products_serving": ob_products(orange.dim_product(products), orange.dim_application(products)),
        "ob_patents_serving": ob_patents(orange.fact_patent(patents)),
        "ob_exclusivity_serving": ob_exclusivities(orange.fact_exclusivity(exclusivity)),
        "pb_products_serving": pb_products(pb_product),
        "pb_biosimilars_serving": pb_biosimilars(pb_biosimilar),
    }


def ob_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_input(spark, data_dir, "ob_products")
    return ob_products(orange.dim_product(products), orange.dim_application(products))


def ob_protections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob_protections(
        orange.fact_patent(read_input(spark, data_dir, "ob_patents")),
        orange.fact_exclusivity(read_input(spark, data_dir, "ob_exclusivity")),
    )


def pb_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_input(spark, data_dir, "pb_rows")
    return pb_catalog(purple.dim_product(rows), purple.dim_biosimilar(rows))


# Reference SQL (DuckDB) for the product serving table.

OB_PRODUCTS_SQL = f"""
WITH p AS ({orange.DIM_PRODUCT_SQL}), a AS ({orange.DIM_APPLICATION_SQL})
SELECT {", ".join("p." + c for c in PRODUCT_COLUMNS)},
       a.ApplicantName, a.ApplType, a.ApplStatus, a.FirstApprovalDate
FROM p LEFT JOIN a ON p.ApplNo = a.ApplNo
"""
