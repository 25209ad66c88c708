"""What the curated tables say about competition, substitution and companies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apothecary.functions import extract_strength, normalize_ndc, split_code_list
from apothecary.functions.text import trim_space
from apothecary.plans import history, orange, purple
from apothecary.session import read_input
from apothecary.sources import concepts
from apothecary.streaming.products import newest

BRAND, GENERIC = "N", "A"
LISTING = ("ApplNo", "ProductNo", "PatentNo")


def generic_competition(products: DataFrame, patents: DataFrame, exclusivity: DataFrame) -> DataFrame:
    """Per ingredient, when brands and generics were first approved, how many generics are active, and until when its
    brand products are protected. Ingredients are compared without case; a combination is one of its own."""
    listed = orange.dim_product(products).select(F.upper("ActiveIngredient").alias("Ingredient"), "ApplNo", "ProductNo").dropna(
        subset=["Ingredient", "ApplNo"]).distinct()
    kind = F.upper("ApplType")
    applications = orange.dim_application(products).select("ApplNo", "ApplStatus", "FirstApprovalDate", kind.alias("kind"))
    approved = listed.select("Ingredient", "ApplNo").distinct().join(applications, "ApplNo").groupBy("Ingredient").agg(
        F.min(F.when(F.col("kind") == BRAND, F.col("FirstApprovalDate"))).alias("FirstBrandApproval"),
        F.min(F.when(F.col("kind") == GENERIC, F.col("FirstApprovalDate"))).alias("FirstGenericApproval"),
        F.count_if((F.col("kind") == GENERIC) & (F.col("ApplStatus") == "Active")).alias("ActiveGenerics"))
    protection = history.protection_end(products, patents, exclusivity).select(*history.KEYS, "ProtectedUntil").where("ProtectedUntil is not null")
    protected = listed.join(applications.where(F.col("kind") == BRAND).select("ApplNo"), "ApplNo").join(protection, history.KEYS).groupBy(
        "Ingredient").agg(F.max("ProtectedUntil").alias("BrandProtectedUntil"))
    return approved.join(protected, "Ingredient", "left")


def therapeutic_equivalents(products: DataFrame) -> DataFrame:
    """Products that can replace one another: same ingredient, form, route, strength and equivalence code, without case.

    Each product counts with its row in the newest file. Codes that do not start with ``A`` deny equivalence.
    """
    columns = orange.product_columns()
    same = ("ActiveIngredient", "DosageForm", "Route", "Strength")
    rows = orange.cleaned(products).select(
        *[columns[k].alias(k) for k in history.KEYS], "src_file", "ord", *[F.upper(columns[c]).alias(c) for c in same],
        split_code_list(F.upper("te_code")).alias("codes")).dropna(subset=history.KEYS)
    coded = newest(rows).where("ActiveIngredient is not null").select(
        *same, F.concat_ws("-", *history.KEYS).alias("product"), F.explode("codes").alias("TECode")).where(F.col("TECode").startswith("A"))
    return coded.groupBy(*same, "TECode").agg(F.array_sort(F.collect_set("product")).alias("Products"))


def patent_listing_changes(patents: DataFrame) -> DataFrame:
    """The patent listings that each delivery adds or drops, compared with the delivery before it."""
    in_order = Window.orderBy("src_file")  # one row for each delivery
    deliveries = patents.select("src_file").distinct().select(
        "src_file", F.lag("src_file").over(in_order).alias("previous"), F.lead("src_file").over(in_order).alias("next"))
    listed = orange.fact_patent_by_delivery(patents).select("src_file", *LISTING).dropna().distinct()
    by_listing = Window.partitionBy(*LISTING).orderBy("src_file")
    seen = listed.join(deliveries, "src_file").withColumns({
        "before": F.lag("src_file").over(by_listing), "after": F.lead("src_file").over(by_listing)})
    added = F.when(F.col("previous").isNull() | ~F.col("before").eqNullSafe(F.col("previous")), F.struct("src_file", F.lit("listed").alias("change")))
    gone = F.when(F.col("next").isNotNull() & ~F.col("after").eqNullSafe(F.col("next")),
                  F.struct(F.col("next").alias("src_file"), F.lit("dropped").alias("change")))
    changes = seen.select(*LISTING, F.explode(F.array_compact(F.array(added, gone))).alias("x"))
    return changes.select("x.src_file", *LISTING, "x.change")


def _bare(text: Column) -> Column:
    """A text without white space and case, for comparison."""
    return F.upper(F.regexp_replace(text, r"(?U)\s+", ""))


def product_package_codes(products: DataFrame, responses: DataFrame) -> DataFrame:
    """Current package codes of approved brand products, by the branded concepts of the same brand and strength.

    A concept without current codes gives a null code, a product without a concept gives nothing.
    """
    listed = orange.dim_product(products).select(*history.KEYS, "TradeName", "Strength").dropna().distinct().select(
        *history.KEYS, _bare(F.col("TradeName")).alias("brand"), _bare(extract_strength("Strength")).alias("strength")).distinct()
    first_brand = concepts.edges(responses).where("tty = 'BN'").groupBy(F.col("src").alias("rxcui")).agg(
        F.min_by(trim_space("name"), F.struct("group_pos", "item_pos")).alias("brand"))
    source = F.when(trim_space("rxstring") != "", F.col("rxstring")).otherwise(F.col("name"))
    branded = concepts.properties(responses).where("tty = 'SBD'").select("rxcui", extract_strength(source).alias("strength")).join(
        first_brand, "rxcui").select(F.col("rxcui").alias("RxCUI_Product"), _bare(F.col("brand")).alias("brand"), _bare(F.col("strength")).alias("strength"))
    current = concepts.ndc_lists(responses).where("list = 'current' and ndc is not null").select(
        F.col("rxcui").alias("RxCUI_Product"), normalize_ndc("ndc").alias("NDC11")).distinct()
    matched = listed.join(branded, ["brand", "strength"]).select(*history.KEYS, "RxCUI_Product").distinct()
    return matched.join(current, "RxCUI_Product", "left").select(*history.KEYS, "RxCUI_Product", "NDC11")


def company(name: str) -> Column:
    """A company's name upper-cased, with only its letters and digits; null if none is left."""
    return F.nullif(F.regexp_replace(F.upper(name), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def company_portfolio(products: DataFrame, patents: DataFrame, biologics: DataFrame) -> DataFrame:
    """Applications, active applications, patents and biologic licences of every company in either registry."""
    applications = orange.dim_application(products).select("ApplNo", "ApplStatus", company("ApplicantName").alias("Company")).where("Company is not null")
    patented = orange.fact_patent(patents).select("ApplNo", "PatentNo").dropna().distinct().join(applications, "ApplNo").select("Company", "PatentNo").distinct()
    licences = purple.build_tables(biologics)["pb_dim_application"].select(company("Applicant").alias("Company"), "BLANumber").where("Company is not null")
    zero = F.lit(0)
    held = applications.select("Company", F.lit(1).alias("a"), (F.col("ApplStatus") == "Active").cast("int").alias("b"), zero.alias("c"), zero.alias("d")).union(
        patented.select("Company", zero, zero, F.lit(1), zero)).union(
        licences.select("Company", zero, zero, zero, F.col("BLANumber").isNotNull().cast("int")))
    return held.groupBy("Company").agg(*[F.coalesce(F.sum(c), zero).cast("bigint").alias(name) for c, name in (
        ("a", "Applications"), ("b", "ActiveApplications"), ("c", "Patents"), ("d", "BiologicLicences"))])


def generic_competition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return generic_competition(**orange.read_sources(spark, data_dir))


def therapeutic_equivalents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapeutic_equivalents(read_input(spark, data_dir, "ob_products"))


def patent_listing_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patent_listing_changes(read_input(spark, data_dir, "ob_patents"))


def product_package_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_package_codes(read_input(spark, data_dir, "ob_products"), read_input(spark, data_dir, "concept_responses"))


def company_portfolio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_portfolio(*(read_input(spark, data_dir, t) for t in ("ob_products", "ob_patents", "pb_rows")))
