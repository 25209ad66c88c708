"""Drug-concept expansion: seed names to ingredient, product and package tables.

The service's answers are landed data (see ``sources.concepts``); every lookup of the original
per-name loop becomes a join over the flattened answers:

* seeds resolve through the name index (smallest rank wins);
* each resolved seed collects clinical (SCD) and branded (SBD) drug ids through four tiers of
  search, ordered by ``(tier, sub-rank, group_pos, item_pos)``; an id keeps its first occurrence;
* a product shared by several seeds belongs to its first discovery (smallest seed order, then
  position), and its packages follow it.

"First" is always a partially aggregated ``min_by`` over an explicit order struct, never a
row order that depends on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apothecary.contracts import conform
from apothecary.functions import clean, extract_strength, normalize_ndc
from apothecary.session import read_input
from apothecary.sources import concepts as answers

PRESCRIBABLE = ("SCD", "SBD")
INGREDIENT = ("IN", "PIN")
BRAND = "BN"
DOSE_FORM = "DF"
BRAND_SEARCHES = 3
SUMMARY_ROWS = 25


def _valid_id(c: Column) -> Column:
    return c.isNotNull() & (c != "")


@dataclass
class ConceptAnswers:
    """The flattened answers one expansion works from."""

    name_index: DataFrame
    properties: DataFrame
    edges: DataFrame
    name_hits: DataFrame
    ndc_lists: DataFrame

    @classmethod
    def from_responses(cls, responses: DataFrame, persist: bool = False) -> "ConceptAnswers":
        """Flatten every endpoint from one pass that keeps each request's latest answer."""
        latest = answers.counted_answers(responses, *answers.ENDPOINTS)
        if persist:
            latest = latest.persist()
        return cls(
            name_index=answers.name_index(latest, counted=True),
            properties=answers.properties(latest, counted=True),
            edges=answers.edges(latest, counted=True),
            name_hits=answers.name_hits(latest, counted=True),
            ndc_lists=answers.ndc_lists(latest, counted=True),
        )

    def persist(self) -> "ConceptAnswers":
        for df in (self.name_index, self.properties, self.edges, self.name_hits, self.ndc_lists):
            df.persist()
        return self


def resolve_seeds(seeds: DataFrame, name_index: DataFrame) -> DataFrame:
    """(seed_ord, name, rxcui): each non-blank trimmed seed name with its best-ranked id."""
    s = seeds.select("seed_ord", clean("name").alias("name")).where(F.col("name").isNotNull())
    best = (
        name_index.where(_valid_id(F.col("rxcui")))
        .groupBy("name")
        .agg(F.min_by("rxcui", "rank").alias("rxcui"))
    )
    return s.join(best, "name").select("seed_ord", "name", "rxcui")


def prescribable_hits(name_hits: DataFrame) -> DataFrame:
    """Drug-search hits in SCD or SBD groups with a usable id."""
    return name_hits.where(F.col("tty").isin(*PRESCRIBABLE) & _valid_id(F.col("rxcui")))


def union_first_seen(name_hits: DataFrame) -> DataFrame:
    """(name, rxcui, pos): per searched name, distinct prescribable ids in first-seen order."""
    first = prescribable_hits(name_hits).groupBy("name", "rxcui").agg(
        F.min(F.struct("group_pos", "item_pos")).alias("k")
    )
    w = Window.partitionBy("name").orderBy("k")
    return first.select("name", "rxcui", F.row_number().over(w).cast("int").alias("pos"))


def first_brands(edges: DataFrame) -> DataFrame:
    """(src, brand_rank, brand_name): the first three brand neighbours of each concept."""
    w = Window.partitionBy("src").orderBy("group_pos", "item_pos")
    ranked = edges.where(F.col("tty") == BRAND).select(
        "src", F.col("name").alias("brand_name"), F.row_number().over(w).alias("brand_rank")
    )
    return ranked.where(F.col("brand_rank") <= BRAND_SEARCHES)


def candidates(resolved: DataFrame, edges: DataFrame, name_hits: DataFrame) -> DataFrame:
    """(name, seed_id, rxcui, tier, k): first occurrence of every candidate id per (name, seed id).

    ``k`` orders candidates: tier, then the brand or case variant searched, then answer position.
    """
    pairs = resolved.select("name", F.col("rxcui").alias("seed_id")).distinct()
    hits = prescribable_hits(name_hits).select(
        F.col("name").alias("hit_name"), "group_pos", "item_pos", F.col("rxcui").alias("id")
    )

    def tagged(df: DataFrame, tier: int, sub: Column) -> DataFrame:
        return df.select(
            "name", "seed_id", "id", F.lit(tier).alias("tier"),
            F.struct(F.lit(tier).alias("tier"), sub.cast("int").alias("sub"), "group_pos", "item_pos").alias("k"),
        )

    by_name = tagged(pairs.join(hits, F.col("name") == F.col("hit_name")), 1, F.lit(0))
    related = edges.where(F.col("tty").isin(*PRESCRIBABLE) & _valid_id(F.col("rxcui"))).select(
        "src", "group_pos", "item_pos", F.col("rxcui").alias("id")
    )
    by_edge = tagged(pairs.join(related, F.col("seed_id") == F.col("src")), 2, F.lit(0))
    brands = first_brands(edges)
    by_brand = tagged(
        pairs.join(brands, F.col("seed_id") == F.col("src")).join(hits, F.col("brand_name") == F.col("hit_name")),
        3,
        F.col("brand_rank"),
    )
    first_three = by_name.unionByName(by_edge).unionByName(by_brand)

    unfound = pairs.join(first_three.select("name", "seed_id"), ["name", "seed_id"], "left_anti")
    variants = unfound.select(
        "name", "seed_id",
        F.explode(F.array(
            F.struct(F.lit(1).alias("sub"), F.lower("name").alias("variant")),
            F.struct(F.lit(2).alias("sub"), F.upper("name").alias("variant")),
        )).alias("v"),
    )
    by_case = tagged(
        variants.join(hits, F.col("v.variant") == F.col("hit_name")), 4, F.col("v.sub")
    )

    every = first_three.unionByName(by_case)
    first = every.groupBy("name", "seed_id", "id").agg(F.min("k").alias("k"))
    return first.select("name", "seed_id", F.col("id").alias("rxcui"), F.col("k.tier").alias("tier"), "k")


def expand_prescribables(resolved: DataFrame, edges: DataFrame, name_hits: DataFrame) -> DataFrame:
    """(seed_ord, rxcui, tier, pos): each resolved seed's candidate ids in first-seen order."""
    cand = candidates(resolved, edges, name_hits)
    per_seed = resolved.join(
        cand.withColumnRenamed("rxcui", "id"),
        (resolved["name"] == cand["name"]) & (resolved["rxcui"] == cand["seed_id"]),
    ).select("seed_ord", F.col("seed_id"), F.col("id").alias("rxcui"), "tier", "k")
    w = Window.partitionBy("seed_ord").orderBy("k")
    return per_seed.select(
        "seed_ord", "seed_id", "rxcui", F.col("tier").cast("int").alias("tier"),
        F.row_number().over(w).cast("int").alias("pos"),
    )


def edge_summary(edges: DataFrame) -> DataFrame:
    """Per concept: first ingredient, brand and dose-form neighbours, and its ingredient names."""
    pos = F.struct("group_pos", "item_pos")
    is_ing = F.col("tty").isin(*INGREDIENT)
    is_brand = F.col("tty") == BRAND
    is_form = F.col("tty") == DOSE_FORM
    return edges.groupBy("src").agg(
        F.coalesce(F.bool_or(is_ing), F.lit(False)).alias("has_ingredient"),
        F.min_by("name", F.when(is_ing, pos)).alias("first_ingredient"),
        F.coalesce(F.bool_or(is_brand), F.lit(False)).alias("has_brand"),
        F.min_by("name", F.when(is_brand, pos)).alias("first_brand"),
        F.coalesce(F.bool_or(is_form), F.lit(False)).alias("has_form"),
        F.min_by("name", F.when(is_form, pos)).alias("first_form"),
        F.nullif(
            F.array_join(F.array_sort(F.collect_set(F.when(is_ing, clean("name")))), "; "), F.lit("")
        ).alias("ingredient_names"),
    )


def agg_ingredient_names(edges: DataFrame) -> DataFrame:
    """(src, names): distinct trimmed ingredient names of each answer, sorted and joined."""
    return edge_summary(edges).select("src", F.col("ingredient_names").alias("names"))


def _clean_properties(props: DataFrame) -> DataFrame:
    return props.select(
        F.col("rxcui").alias("pid"),
        clean("tty").alias("p_tty"),
        clean("name").alias("p_name"),
        clean("rxstring").alias("p_rxstring"),
    )


def dim_ingredient(resolved: DataFrame, props: DataFrame, summary: DataFrame) -> DataFrame:
    ids = resolved.select(F.col("rxcui").alias("IngredientRxCUI")).distinct()
    p = _clean_properties(props)
    j = ids.join(p, ids["IngredientRxCUI"] == p["pid"], "left").join(
        summary, ids["IngredientRxCUI"] == summary["src"], "left"
    )
    generic = (
        F.when(F.col("p_tty") == "IN", F.col("p_name"))
        .when(F.coalesce(F.col("has_ingredient"), F.lit(False)), clean("first_ingredient"))
        .otherwise(F.col("p_name"))
    )
    return conform(
        j.select(
            "IngredientRxCUI",
            generic.alias("GenericName"),
            F.lit(0).alias("OrphanFlag"),
            F.lit(0).alias("SpecialtyFlag"),
        ),
        "rxnorm_dim_ingredient",
    )


def owned_products(expanded: DataFrame) -> DataFrame:
    """(ProductRxCUI, IngredientRxCUI, seed_ord, pos): each product with its first discovery."""
    owner = expanded.groupBy(F.col("rxcui").alias("ProductRxCUI")).agg(
        F.min(F.struct("seed_ord", "pos", "seed_id")).alias("o")
    )
    return owner.select(
        "ProductRxCUI",
        F.col("o.seed_id").alias("IngredientRxCUI"),
        F.col("o.seed_ord").alias("seed_ord"),
        F.col("o.pos").alias("pos"),
    )


def dim_product_with_order(owned: DataFrame, props: DataFrame, summary: DataFrame) -> DataFrame:
    p = _clean_properties(props)
    j = owned.join(p, owned["ProductRxCUI"] == p["pid"], "left").join(
        summary, owned["ProductRxCUI"] == summary["src"], "left"
    )
    branded = F.col("p_tty") == "SBD"

    def has(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(False))

    brand = F.when(branded, F.when(has("has_brand"), clean("first_brand")).otherwise(F.col("p_name")))
    generic = F.when(branded, F.col("ingredient_names")).otherwise(F.col("p_name"))
    form = F.when(has("has_form"), clean("first_form"))
    strength = extract_strength(F.coalesce(F.col("p_rxstring"), F.col("p_name")))
    return j.select(
        "ProductRxCUI",
        "IngredientRxCUI",
        F.col("p_tty").alias("RxTTY"),
        F.col("p_name").alias("PreferredName"),
        brand.alias("BrandName"),
        generic.alias("GenericName"),
        form.alias("DosageForm"),
        F.lit(None).cast("string").alias("Route"),
        strength.alias("Strength"),
        "seed_ord",
        "pos",
    )


def dim_productpack(products: DataFrame, ndc_lists: DataFrame) -> DataFrame:
    """One row per (product, NDC11); current when any current code of the product gives it."""
    codes = ndc_lists.where(_valid_id(F.col("ndc"))).select("rxcui", "list", "ndc")
    current = codes.where(F.col("list") == "current").select("rxcui", "ndc")
    historical = (
        codes.where(F.col("list") == "all").select("rxcui", "ndc").join(current, ["rxcui", "ndc"], "left_anti")
    )
    marked = current.withColumn("IsCurrent", F.lit(1)).unionByName(historical.withColumn("IsCurrent", F.lit(0)))
    owners = products.select("ProductRxCUI", "IngredientRxCUI")
    packs = (
        marked.join(owners, marked["rxcui"] == owners["ProductRxCUI"])
        .groupBy("ProductRxCUI", "IngredientRxCUI", normalize_ndc("ndc").alias("NDC11"))
        .agg(F.max("IsCurrent").alias("IsCurrent"))
    )
    return conform(packs.withColumn("RefrigeratedFlag", F.lit(0)), "rxnorm_dim_productpack")


def ndc_counts(ingredients: DataFrame, packs: DataFrame) -> DataFrame:
    counts = packs.groupBy("IngredientRxCUI").agg(F.countDistinct("NDC11").alias("NDC_Count"))
    return (
        ingredients.select("IngredientRxCUI")
        .join(counts, "IngredientRxCUI", "left")
        .select("IngredientRxCUI", F.coalesce(F.col("NDC_Count"), F.lit(0)).cast("bigint").alias("NDC_Count"))
        .orderBy(F.col("NDC_Count").desc(), F.col("IngredientRxCUI").asc())
    )


def summary(products_with_order: DataFrame, packs: DataFrame) -> DataFrame:
    """The first products in discovery order, with their ingredient's package-code count."""
    counts = packs.groupBy("IngredientRxCUI").agg(F.countDistinct("NDC11").cast("bigint").alias("NDC_Count"))
    first = products_with_order.orderBy("seed_ord", "pos").limit(SUMMARY_ROWS)
    cols = TABLE_PRODUCT_COLUMNS + ["NDC_Count"]
    return first.join(counts, "IngredientRxCUI", "left").select(*cols)


TABLE_PRODUCT_COLUMNS = [
    "ProductRxCUI", "IngredientRxCUI", "RxTTY", "PreferredName", "BrandName", "GenericName",
    "DosageForm", "Route", "Strength",
]


@dataclass
class Expansion:
    """Every intermediate and output table of one expansion run."""

    answers: ConceptAnswers
    resolved: DataFrame
    expanded: DataFrame
    edge_summary: DataFrame
    ingredients: DataFrame
    products_with_order: DataFrame
    packs: DataFrame

    @property
    def products(self) -> DataFrame:
        return conform(self.products_with_order, "rxnorm_dim_product")

    def ndc_counts(self) -> DataFrame:
        return ndc_counts(self.ingredients, self.packs)

    def summary(self) -> DataFrame:
        return summary(self.products_with_order, self.packs)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "rxnorm_dim_ingredient": self.ingredients,
            "rxnorm_dim_product": self.products,
            "rxnorm_dim_productpack": self.packs,
        }


def expand(seeds: DataFrame, responses: DataFrame, persist: bool = True) -> Expansion:
    """Run the whole expansion lazily; the flattened answers are persisted since every stage reuses them."""
    a = ConceptAnswers.from_responses(responses, persist)
    if persist:
        a.persist()
    resolved = resolve_seeds(seeds, a.name_index)
    if persist:
        resolved = resolved.persist()
    expanded = expand_prescribables(resolved, a.edges, a.name_hits)
    es = edge_summary(a.edges)
    ingredients = dim_ingredient(resolved, a.properties, es)
    owned = owned_products(expanded)
    products_with_order = dim_product_with_order(owned, a.properties, es)
    packs = dim_productpack(products_with_order, a.ndc_lists)
    return Expansion(a, resolved, expanded, es, ingredients, products_with_order, packs)


# Jobs over a folder of delivered tables.

def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "seed_names"), read_input(spark, data_dir, "concept_responses")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "concept_responses")


def name_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.name_index(_responses(spark, data_dir))


def properties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.properties(_responses(spark, data_dir))


def edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.edges(_responses(spark, data_dir))


def name_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.name_hits(_responses(spark, data_dir))


def ndc_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.ndc_lists(_responses(spark, data_dir))


def normalize_ndc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = answers.ndc_lists(_responses(spark, data_dir))
    return lists.select("rxcui", "list", "pos", "ndc", normalize_ndc("ndc").alias("ndc11"))


def extract_strength_job(spark: SparkSession, data_dir: str) -> DataFrame:
    props = answers.properties(_responses(spark, data_dir))
    source = F.when(clean("rxstring").isNotNull(), F.col("rxstring")).otherwise(F.col("name"))
    return props.select("rxcui", source.alias("source"), extract_strength(source).alias("Strength"))


def agg_ingredient_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg_ingredient_names(answers.edges(_responses(spark, data_dir)))


def union_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_first_seen(answers.name_hits(_responses(spark, data_dir)))


def resolve_seed_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds, responses = _inputs(spark, data_dir)
    return resolve_seeds(seeds, answers.name_index(responses))


def expand_prescribables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds, responses = _inputs(spark, data_dir)
    return expand(seeds, responses).expanded.drop("seed_id")


def dim_ingredient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand(*_inputs(spark, data_dir)).ingredients


def dim_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand(*_inputs(spark, data_dir)).products


def dim_productpack_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand(*_inputs(spark, data_dir)).packs


def ndc_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand(*_inputs(spark, data_dir)).ndc_counts()


def summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand(*_inputs(spark, data_dir)).summary()
