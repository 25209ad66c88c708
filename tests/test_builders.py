"""Table builders on small hand-made snapshot rows."""

import datetime as dt

from apothecary.plans import concepts, orange, purple

PRODUCT_COLUMNS = (
    "ord bigint, src_file string, line_no bigint, ingredient string, df_route string, trade_name string, "
    "applicant string, strength string, appl_type string, appl_no string, product_no string, te_code string, "
    "approval_date string, rld string, rs string, type string, applicant_full_name string"
)


def _product(ord_, appl_no, product_no="001", te="AB", date="Mar 4, 2020", type_="RX", full=None, appl_type="N"):
    return (ord_, "f", ord_, "ING", "TABLET;ORAL", "T", "A", "1MG", appl_type, appl_no, product_no, te, date,
            "Yes", "No", type_, full)


def test_application_rollup_first_filled_values(spark):
    rows = [
        _product(1, "000123", full=None, type_="DISCN", date="Unknown", appl_type=None),
        _product(2, "000123", full="SECOND LABS", type_="otc", date="3/4/82"),
        _product(3, "000123", full="THIRD LABS", type_="DISCN", date="2020-01-01", appl_type="A"),
        _product(4, " 000124", full="X", type_="DISCN"),
        _product(5, None, full="NOKEY"),
    ]
    df = spark.createDataFrame(rows, PRODUCT_COLUMNS)
    got = {r["ApplNo"]: r for r in orange.dim_application(df).collect()}
    assert set(got) == {"000123", "000124"}
    a = got["000123"]
    assert (a.ApplType, a.ApplicantName, a.ApplStatus, a.FirstApprovalDate) == (
        "N", "SECOND LABS", "Active", dt.date(1982, 3, 4)
    )
    assert got["000124"].ApplStatus == "Discontinued"


def test_tecode_bridge_and_vocabulary(spark):
    rows = [_product(1, "000123", "001", "AB1, AB2;AB1"), _product(2, "000123", "001", None),
            _product(3, "000124", "002", "ab"), _product(4, None, "003", "ZZ")]
    df = spark.createDataFrame(rows, PRODUCT_COLUMNS)
    bridge = sorted(tuple(r) for r in orange.dim_product_te(df).collect())
    assert bridge == [("000123", "001", "AB1"), ("000123", "001", "AB2"), ("000124", "002", "ab")]
    assert [r.TECode for r in orange.dim_tecode(df).collect()] == ["AB1", "AB2", "ZZ", "ab"]
    assert [r.TECode for r in orange.dim_product(df).orderBy("ApplNo").collect()].count("AB1") == 1


PB_COLUMNS = (
    "ord bigint, src_file string, nru string, bla_number string, applicant string, proprietary_name string, "
    "proper_name string, strength string, dosage_form string, route string, approval_date string, "
    "ref_proprietary_name string, ref_proper_name string, licensure string, marketing_status string, "
    "first_licensure_date string, exclusivity_exp_date string, first_interchangeable_excl_date string, "
    "ref_product_excl_date string, orphan_excl_date string"
)


def _pb(ord_, bla, ref_brand=None, ref_proper=None, first_lic=None, approval="2020-01-01", excl=(None,) * 4,
        licensure=None, marketing="Rx", nru="N"):
    return (ord_, "f", nru, bla, "App", "Brand", "proper", "1 mg", "Injection", "IV", approval, ref_brand,
            ref_proper, licensure, marketing, first_lic, *excl)


def test_biologic_flags_and_biosimilars(spark):
    rows = [
        _pb(1, "100", ref_brand="N/A", ref_proper="refname"),
        _pb(2, "100", ref_brand=" Brandref "),
        _pb(3, "101"),
        _pb(4, "BLA Number", nru="N/R/U"),
    ]
    df = spark.createDataFrame(rows, PB_COLUMNS)
    products = purple.dim_product(df).collect()
    assert sorted(r.IsReferenceProductFlag for r in products) == ["N", "Y", "Y"]
    bios = sorted((r.BLANumber, r.ReferenceProductName) for r in purple.dim_biosimilar(df).collect())
    assert bios == [("100", "Brandref"), ("100", "refname")]


def test_biologic_exclusivity_unpivot(spark):
    rows = [_pb(1, "100", excl=("N/A", " ", "TBD", "2030-01-01"), ref_brand="n/a")]
    df = spark.createDataFrame(rows, PB_COLUMNS)
    got = sorted((r.ExclusivityType, r.ExclusivityEndDate, r.ReferenceProductName) for r in purple.fact_exclusivity(df).collect())
    assert got == [("OrphanExclusivityExpDate", dt.date(2030, 1, 1), None), ("RefProductExclusivityExpDate", None, None)]


def test_licensure_fallback_is_decided_over_all_rows(spark):
    some = spark.createDataFrame([_pb(1, "100", first_lic="2019-01-01"), _pb(2, "101", approval="2018-05-05")], PB_COLUMNS)
    none = spark.createDataFrame([_pb(1, "100", approval="2017-01-01"), _pb(2, "101", approval="2018-05-05")], PB_COLUMNS)
    a = {r.BLANumber: r.OriginalLicensureDate for r in purple.dim_application(some).collect()}
    b = {r.BLANumber: r.OriginalLicensureDate for r in purple.dim_application(none).collect()}
    assert a == {"100": dt.date(2019, 1, 1), "101": None}
    assert b == {"100": dt.date(2017, 1, 1), "101": dt.date(2018, 5, 5)}


def test_first_row_per_licence_ignores_partitioning(spark):
    rows = [_pb(i, "100" if i % 3 else None, licensure=f"L{i}") for i in range(1, 40)]
    df = spark.createDataFrame(rows, PB_COLUMNS)
    a = {r.BLANumber: tuple(r) for r in purple.dim_application(df.repartition(7)).collect()}
    b = {r.BLANumber: tuple(r) for r in purple.dim_application(df.coalesce(1)).collect()}
    assert a == b
    assert {k: v[2] for k, v in a.items()} == {"100": "L1", None: "L3"}


RESPONSES = "response_id bigint, endpoint string, request_key string, fetched_at timestamp, body string"


def _answers(spark, rows):
    stamped = [(i, e, k, dt.datetime(2026, 1, 1, 0, 0, i % 60), b) for i, (e, k, b) in enumerate(rows)]
    return spark.createDataFrame(stamped, RESPONSES)


def test_concept_tiers_and_ownership(spark):
    # made-up concept-service answers
    rows = [
        ("rxcui", "alpha", '{"idGroup": {"rxnormId": ["1"]}}'),
        ("rxcui", "Brandy", '{"idGroup": {"rxnormId": ["", "2"]}}'),
        ("properties", "1", '{"properties": {"name": " alpha ", "tty": "IN"}}'),
        ("properties", "2", '{"properties": {"name": "Brandy", "tty": "BN"}}'),
        ("properties", "10", '{"properties": {"name": "alpha 5 MG Oral Tablet", "tty": "SCD", "rxstring": ""}}'),
        ("properties", "11", '{"properties": {"name": "alpha 5 MG Oral Tablet [Brandy]", "tty": "SBD"}}'),
        ("allrelated", "1", '{"allRelatedGroup": {"conceptGroup": [{"tty": "BN", "conceptProperties": '
                            '[{"rxcui": "2", "name": "Brandy", "tty": "BN"}]}, {"tty": "SCD", "conceptProperties": '
                            '[{"rxcui": "10", "name": "x", "tty": "SCD"}]}, {"tty": "SBD"}]}}'),
        ("allrelated", "2", '{"allRelatedGroup": {"conceptGroup": [{"tty": "IN", "conceptProperties": '
                            '[{"rxcui": "1", "name": "alpha", "tty": "IN"}]}]}}'),
        ("allrelated", "11", '{"allRelatedGroup": {"conceptGroup": [{"tty": "IN", "conceptProperties": '
                             '[{"rxcui": "1", "name": "alpha ", "tty": "IN"}, {"rxcui": "3", "name": "Beta", "tty": "PIN"}]}, '
                             '{"tty": "BN", "conceptProperties": [{"rxcui": "2", "name": "Brandy", "tty": "BN"}]}, '
                             '{"tty": "DF", "conceptProperties": [{"rxcui": "9", "name": "Oral Tablet", "tty": "DF"}]}]}}'),
        ("drugs", "Brandy", '{"drugGroup": {"conceptGroup": [{"tty": "SBD", "conceptProperties": [{"rxcui": "11"}]}]}}'),
        ("drugs", "BRANDY", '{"drugGroup": {"conceptGroup": [{"tty": "SBD", "conceptProperties": [{"rxcui": "11"}]}]}}'),
        ("ndcs", "11", '{"ndcGroup": {"ndcList": {"ndc": ["00001-0002-03"]}}}'),
        ("allndcs", "11", '{"ndcGroup": {"ndcList": {"ndc": ["00001000203", "00001-0002-04"]}}}'),
        ("drugs", "broken", '{"drugGroup": '),
        ("properties", "99", "<html>nope</html>"),
    ]
    responses = _answers(spark, rows)
    seeds = spark.createDataFrame([(0, " alpha"), (1, "Brandy"), (2, ""), (3, None), (4, "unknown")], "seed_ord bigint, name string")
    e = concepts.expand(seeds, responses, persist=False)
    expanded = sorted((r.seed_ord, r.rxcui, r.tier, r.pos) for r in e.expanded.collect())
    # seed 0: SCD neighbour (tier 2), then the brand's search hit (tier 3); seed 1: name hit (tier 1)
    assert expanded == [(0, "10", 2, 1), (0, "11", 3, 2), (1, "11", 1, 1)]
    ingredients = {r.IngredientRxCUI: r.GenericName for r in e.ingredients.collect()}
    assert ingredients == {"1": "alpha", "2": "alpha"}
    products = {r.ProductRxCUI: r for r in e.products.collect()}
    assert products["11"].IngredientRxCUI == "1"
    assert (products["11"].BrandName, products["11"].GenericName, products["11"].DosageForm) == ("Brandy", "Beta; alpha", "Oral Tablet")
    assert (products["10"].BrandName, products["10"].GenericName, products["10"].Strength) == (None, "alpha 5 MG Oral Tablet", "5 MG")
    packs = sorted((r.ProductRxCUI, r.NDC11, r.IsCurrent) for r in e.packs.collect())
    assert packs == [("11", "00001000203", 1), ("11", "00001000204", 0)]
    counts = {r.IngredientRxCUI: r.NDC_Count for r in e.ndc_counts().collect()}
    assert counts == {"1": 2, "2": 0}
