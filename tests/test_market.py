"""Market jobs equal plain loops over the curated tables, on regular and on odd rows."""

import os
import re
from collections import defaultdict

import pytest

from apothecary.functions import split_code_list
from apothecary.plans import concepts, history, market, orange, purple
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _found(df):
    rows = [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()]
    assert len(rows) == len(set(rows)) > 0
    return set(rows)


def test_generic_competition(spark, folder):
    listed, apps = orange.dim_product_job(spark, folder).collect(), {r.ApplNo: r for r in orange.dim_application_job(spark, folder).collect()}
    ends = {(r.ApplNo, r.ProductNo): r.ProtectedUntil for r in history.protection_end_job(spark, folder).collect()}
    by_name = defaultdict(set)
    for r in listed:
        if r.ActiveIngredient and r.ApplNo:
            by_name[r.ActiveIngredient.upper()].add((r.ApplNo, r.ProductNo))
    expected = set()
    for name, own in by_name.items():
        kinds = {k: [apps[a] for a in {a for a, _ in own} if (apps[a].ApplType or "").upper() == k] for k in "NA"}
        first = {k: min((a.FirstApprovalDate for a in found if a.FirstApprovalDate), default=None) for k, found in kinds.items()}
        brands = {a.ApplNo for a in kinds["N"]}
        until = max((d for key in own if key[0] in brands and (d := ends.get(key))), default=None)
        expected.add((name, first["N"], first["A"], sum(a.ApplStatus == "Active" for a in kinds["A"]), until))
    assert _found(market.generic_competition_job(spark, folder)) == expected


def test_therapeutic_equivalents(spark, folder):
    rows = orange.cleaned(spark.read.parquet(f"{folder}/ob_products.parquet")).withColumn("codes", split_code_list("te_code")).collect()
    newest = {}
    for r in sorted((r for r in rows if r.appl_no and r.product_no), key=lambda r: (r.src_file, r.ord)):
        newest[r.appl_no, r.product_no] = r
    groups = defaultdict(set)
    for key, r in newest.items():
        form, _, route = (r.df_route or "").partition(";")
        same = [(x or "").strip().upper() or None for x in (r.ingredient, form, route, r.strength)]
        for code in r.codes or []:
            if same[0] and code.upper().startswith("A"):
                groups[*same, code.upper()].add("-".join(key))
    assert _found(market.therapeutic_equivalents_job(spark, folder)) == {(*k, tuple(sorted(v))) for k, v in groups.items()}


def test_patent_listing_changes(spark, folder):
    patents = spark.read.parquet(f"{folder}/ob_patents.parquet")
    files = {r.src_file: set() for r in patents.select("src_file").distinct().collect()}
    for r in orange.fact_patent_by_delivery(patents).collect():
        if r.ApplNo and r.ProductNo and r.PatentNo:
            files[r.src_file].add((r.ApplNo, r.ProductNo, r.PatentNo))
    expected, before = set(), set()
    for name in sorted(files):
        expected |= {(name, *x, "listed") for x in files[name] - before} | {(name, *x, "dropped") for x in before - files[name]}
        before = files[name]
    assert _found(market.patent_listing_changes_job(spark, folder)) == expected


def _bare(text):
    return re.sub(r"\s+", "", text or "").upper()


def test_product_package_codes(spark, folder):
    strengths = {r.rxcui: _bare(r.Strength) for r in concepts.extract_strength_job(spark, folder).collect()}
    brands = {}
    for r in sorted((r for r in concepts.edges_job(spark, folder).collect() if r.tty == "BN"), key=lambda r: (r.src, r.group_pos, r.item_pos)):
        brands.setdefault(r.src, _bare(r.name))
    by_name = defaultdict(set)
    for r in concepts.properties_job(spark, folder).collect():
        if r.tty == "SBD" and brands.get(r.rxcui) and strengths[r.rxcui]:
            by_name[brands[r.rxcui], strengths[r.rxcui]].add(r.rxcui)
    codes = defaultdict(set)
    for r in concepts.normalize_ndc_job(spark, folder).collect():
        if r["list"] == "current" and r.ndc11 is not None:
            codes[r.rxcui].add(r.ndc11)
    pattern = re.compile(r"\d+(\.\d+)?\s*(mg|mcg|g|units|ml|mg/ml|mcg/ml|g/ml|%)", re.I)
    expected = {(r.ApplNo, r.ProductNo, concept, code) for r in orange.dim_product_job(spark, folder).collect()
                if r.ApplNo and r.ProductNo and (quantity := pattern.search(r.Strength or ""))
                for concept in by_name[_bare(r.TradeName), _bare(quantity[0])] for code in codes[concept] or [None]}
    found = market.product_package_codes_job(spark, folder).collect()
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_company_portfolio(spark, folder):
    def name(text):
        return "".join(c for c in (text or "").upper() if c.isalpha() or c.isdecimal())

    held, owner, patents = defaultdict(lambda: [0, 0, 0, 0]), {}, set()
    for r in orange.dim_application_job(spark, folder).collect():
        owner[r.ApplNo] = name(r.ApplicantName)
        held[name(r.ApplicantName)][0] += 1
        held[name(r.ApplicantName)][1] += r.ApplStatus == "Active"
    for r in orange.fact_patent_job(spark, folder).collect():
        if r.PatentNo and r.ApplNo in owner:
            patents.add((owner[r.ApplNo], r.PatentNo))
    for company, _ in patents:
        held[company][2] += 1
    for r in purple.dim_application_job(spark, folder).collect():
        held[name(r.Applicant)][3] += r.BLANumber is not None
    held.pop("", None)
    assert _found(market.company_portfolio_job(spark, folder)) == {(k, *v) for k, v in held.items()}
