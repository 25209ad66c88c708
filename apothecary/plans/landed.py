"""Approved-drug source rows from the members of landed archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecary.plans.orange import PRODUCT_FILE_COLUMNS
from apothecary.sources import landing

#: Header names of the products member, in the order of ``PRODUCT_FILE_COLUMNS``.
PRODUCT_HEADERS = (
    "Ingredient", "DF;Route", "Trade_Name", "Applicant", "Strength", "Appl_Type", "Appl_No", "Product_No",
    "TE_Code", "Approval_Date", "RLD", "RS", "Type", "Applicant_Full_Name",
)
#: Source columns of patent and exclusivity rows, with the contract column that each is taken from.
PATENT_COLUMNS = {
    "appl_no": "ApplNo",
    "product_no": "ProductNo",
    "patent_no": "PatentNo",
    "patent_expire_date_text": "PatentExpiration",
    "drug_substance_flag": "DrugSubstanceFlag",
    "drug_product_flag": "DrugProductFlag",
    "patent_use_code": "PatentUseCode",
    "delist_flag": "DelistRequested",
    "submission_date": "FileDate",
    "pediatric_extension": "PediatricExtension",
}
EXCLUSIVITY_COLUMNS = {
    "appl_no": "ApplNo",
    "product_no": "ProductNo",
    "exclusivity_code": "ExclusivityCode",
    "exclusivity_date": "ExclusivityEndDate",
    "notes": "Notes",
    "file_date": "FileDate",
}


def _lacks_product_headers() -> Column:
    """Whether a products member lacks a header name; one without any line lacks them all."""
    wanted = F.array(*map(F.lit, PRODUCT_HEADERS))
    return (F.col("source") == "products") & (F.size(F.array_except(wanted, F.coalesce("header", F.array().cast("array<string>")))) > 0)


def left_out(headers: DataFrame, missing: DataFrame) -> DataFrame:
    """(path, reason) of archives that cannot be used: a member is missing, or product headers are."""
    no_member = missing.select("path", F.concat(F.lit("no "), "role", F.lit(" member")).alias("reason"))
    return no_member.unionByName(
        headers.where(_lacks_product_headers()).select("path", F.lit("product headers missing").alias("reason")))


def drug_rows(records: DataFrame, headers: DataFrame) -> dict[str, DataFrame]:
    """Products, patents and exclusivity rows of all complete archives, ordered by path and record.

    ``records`` are those of ``landing.tilde_tables``, ``headers`` those of ``landing.tilde_headers``.
    Product cells are taken by their exact header, the others by the header that fits best.
    """
    usable = headers.groupBy("path").agg(
        F.count_distinct("source").alias("members"), F.bool_or(_lacks_product_headers()).alias("lacking"),
    ).where((F.col("members") == len(landing.ROLES)) & ~F.col("lacking")).select("path")
    given = records.join(usable, "path", "left_semi")
    picks = landing.fuzzy_picks(headers)
    position = [F.struct("path", "rec_no").alias("ord"), F.col("path").alias("src_file")]

    def taken(role: str, columns: dict[str, str]) -> DataFrame:
        rows = landing.project_members(given.where(F.col("role") == role), picks, tuple(columns.values()))
        return rows.select(*position, *[F.col(target).alias(name) for name, target in columns.items()])

    products = given.where(F.col("role") == "products").select(*position, F.col("rec_no").alias("line_no"), *[
        F.get("cells", F.array_position("header", F.lit(header)).cast("int") - 1).alias(name)
        for name, header in zip(PRODUCT_FILE_COLUMNS, PRODUCT_HEADERS, strict=True)])
    return {"products": products, "patents": taken("patent", PATENT_COLUMNS), "exclusivity": taken("exclusivity", EXCLUSIVITY_COLUMNS)}
