"""Judging URLs by an explicit rule list and by association rules mined from labelled URLs."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.llm.storage import materialise, read_table

ALLOW, BLOCK = "allow", "block"
#: Explicit rules, host and path prefix: the longest that fits a URL decides.
RULES = [
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
]
#: The item that marks an unwanted URL in a transaction. URL tokens have a prefix, so none equals it.
UNWANTED = "unwanted"
#: A mined rule must hold in at least this share of labelled URLs, and this share of the URLs it fits must be
#: unwanted; it must also make that likelier than among all URLs by this factor.
MIN_SUPPORT, MIN_CONFIDENCE, MIN_LIFT = 0.002, 0.6, 1.5
#: A mined rule needs at least so many labelled URLs, both to be found and to be confirmed.
MIN_URLS = 20


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, upper, upper.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def explicit_rule(host_col: Column, path_col: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The text and verdict of the longest rule that fits; null if none does."""
    chosen = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda rule: len(rule[1])):  # later and longer ones go first
        domain, slash, prefix = text.partition("/")
        fits = ((host_col == domain) | host_col.endswith("." + domain)) & path_col.startswith(slash + prefix)
        chosen = F.when(fits, F.lit(text)).otherwise(chosen)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return chosen, verdict


def url_tokens(url: Column) -> Column:
    """The distinct parts of a URL: scheme, each domain suffix, path segments and query keys, by kind."""
    labels = F.split(host(url), r"\.")
    suffixes = F.transform(labels, lambda _, i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))
    segments = F.transform(F.split(path(url), "/"), lambda part: F.concat(F.lit("path:"), part))
    keys = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), 1), lambda key: F.concat(F.lit("query:"), key))
    scheme = F.array(F.concat(F.lit("scheme:"), F.lower(F.substring_index(url, "://", 1))))
    return F.array_distinct(F.concat(scheme, suffixes, segments, keys))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
               min_lift: float = MIN_LIFT, min_urls: int = MIN_URLS) -> DataFrame:
    """(antecedent, confidence): token combinations of unwanted URLs among ``labelled(url, unwanted)``.

    One half of the distinct URLs gives the rules; only those that reach the same confidence and lift on
    the other half are returned, so that chance alone blocks nothing. A rule goes if it still is one with
    a token less. Tokens below the support, such as page numbers, are dropped before combinations are formed.
    """
    known = materialise(labelled.where("url is not null and unwanted is not null").groupBy("url").agg(
        F.max("unwanted").alias("unwanted"), (F.pmod(F.xxhash64("url"), F.lit(2)) == 1).alias("held_back")), "labelled-urls")
    sizes = {r["held_back"]: r for r in known.groupBy("held_back").agg(F.count("*").alias("urls"), F.avg(F.col("unwanted").cast("int")).alias("share")).collect()}
    if any(half not in sizes or sizes[half]["urls"] < min_urls for half in (False, True)):
        return known.sparkSession.createDataFrame([], "antecedent array<string>, confidence double")
    baskets = known.where("not held_back").select(F.concat(
        url_tokens(F.col("url")), F.when(F.col("unwanted"), F.array(F.lit(UNWANTED))).otherwise(F.array().cast("array<string>"))
    ).alias("items"))
    support = max(min_support, min_urls * min_confidence / sizes[False]["urls"])
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, support), minConfidence=min_confidence).fit(baskets)
    found = materialise(model.associationRules.where((F.element_at("consequent", 1) == UNWANTED) & (F.col("lift") >= min_lift)).select(
        F.array_sort("antecedent").alias("antecedent"), "confidence"), "found-rules")
    shorter = found.select("antecedent", F.explode(F.transform("antecedent", lambda t: F.array_remove("antecedent", t))).alias("less"))
    longer = shorter.join(found.select(F.col("antecedent").alias("less")), "less", "left_semi").select("antecedent")
    rules = materialise(found.join(longer, "antecedent", "left_anti"), "short-rules")
    held_back = known.where("held_back").select("url", "unwanted")
    confirmed = fitting_rules(held_back, rules, "url").join(held_back.withColumnRenamed("url", "id"), "id").groupBy("rule").agg(
        F.count("*").alias("urls"), F.avg(F.col("unwanted").cast("int")).alias("share"))
    least = max(min_confidence, min_lift * sizes[True]["share"])
    confirmed = confirmed.where((F.col("urls") >= min_urls) & (F.col("share") >= least))
    return rules.withColumn("rule", F.xxhash64("antecedent")).join(confirmed, "rule", "left_semi").drop("rule")


def fitting_rules(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, url_hash, rule, confidence): each page with each rule of which its URL holds all tokens.

    The rules form an inverted index from token to rule; a rule matches where all its tokens do. Their
    number is bounded by the support, not by the pages.
    """
    index = rules.select(F.xxhash64("antecedent").alias("rule"), F.size("antecedent").alias("needed"), "confidence",
                         F.explode("antecedent").alias("token"))
    tokens = pages.select(F.col(id_col).alias("id"), F.xxhash64(url_col).alias("url_hash"),
                          F.explode_outer(url_tokens(F.col(url_col))).alias("token"))
    whole = tokens.join(index, "token").groupBy("id", "url_hash", "rule", "needed", "confidence").agg(
        F.countDistinct("token").alias("found")).where("found = needed")
    return whole.select("id", "url_hash", "rule", "confidence")


def matched_rules(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, url_hash, confidence): the pages that some rule fits, with the highest confidence among those rules."""
    return fitting_rules(pages, rules, id_col, url_col).groupBy("id", "url_hash").agg(F.max("confidence").alias("confidence"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str]] = RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the explicit ``rule`` that fits and the ``verdict``.

    Where no explicit rule fits, a URL is blocked if a mined rule matches it, else allowed. A null URL
    or one without ``://`` has an empty host and path and is allowed.
    """
    mined = materialise(mine_rules(labelled), "url-rules")
    matches = matched_rules(pages, mined, id_col, url_col).select(
        F.col("id").alias("match_id"), F.col("url_hash").alias("match_hash"), "confidence")
    parts = pages.select(F.col(id_col), F.xxhash64(url_col).alias("own_hash"), host(F.col(url_col)).alias("host"),
                         path(F.col(url_col)).alias("path"))
    rule, decision = explicit_rule(F.col("host"), F.col("path"), rules)
    same = parts[id_col].eqNullSafe(matches["match_id"]) & (parts["own_hash"] == matches["match_hash"])
    by_method = F.when(F.col("confidence").isNotNull(), BLOCK).otherwise(ALLOW)
    return parts.join(matches, same, "left").select(
        id_col, "host", "path", rule.alias("rule"), F.coalesce(decision, by_method).alias("verdict"), "confidence")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL, allowed or blocked.

    A page's address ends in the number of the document it shows; where that document is labelled as
    poor or toxic, the URL counts as unwanted.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.greatest(F.col("quality") == 0, F.col("toxic") == 1)).alias("unwanted"))
    shown = F.expr("try_cast(nullif(regexp_extract(url, '/([0-9]+)[^/?#0-9]*(?:[?#].*)?$', 1), '') as bigint)")
    labelled = pages.withColumn("doc_id", shown).join(labels, "doc_id").select("url", "unwanted")
    return judge_urls(pages, labelled).select("page_id", "host", "path", "rule", "verdict", "confidence")
