"""Mined URL rules: they block what they have learned, and chance teaches nothing. All URLs are made up for the tests."""

import random

from apothecary.llm import urls


def labelled(spark, unwanted):
    draw = random.Random(5)
    rows = {f"https://{draw.choice('abcdef')}.example.org/{draw.choice(['offers', 'news', 'wiki'])}/{draw.choice('xyz')}/{i}" for i in range(600)}
    return spark.createDataFrame([(url, unwanted(url, draw)) for url in sorted(rows)], "url string, unwanted boolean")


def test_a_learned_rule_blocks(spark):
    known = labelled(spark, lambda url, draw: "/offers/" in url and draw.random() < 0.9)
    assert [r["antecedent"] for r in urls.mine_rules(known).collect()] == [["path:offers"]]  # no longer ones beside it
    pages = [(1, "https://new.example.net/offers/1"), (2, "https://a.example.org/news/x/1"), (3, None), (4, "offers"),
             (5, "https://new.example.com/offers/1")]
    found = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), known).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow"}  # com/ is allowed


def test_random_labels_give_no_rule(spark):
    assert urls.mine_rules(labelled(spark, lambda url, draw: draw.random() < 0.25)).count() == 0


def test_too_few_labelled_urls_give_no_rule(spark):
    few = spark.createDataFrame([("https://a.example.org/x", True), (None, True), ("https://b.example.org/", None)], "url string, unwanted boolean")
    assert urls.mine_rules(few).count() == urls.mine_rules(few.limit(0)).count() == 0
