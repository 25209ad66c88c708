"""Product histories and patent members on small made-up rows."""

import datetime as dt

from apothecary.operators import quality
from apothecary.plans import history, orange
from apothecary.sources import landing
from tests.test_landing import _files, _zip


def _products(spark, rows):
    columns = [*orange.POSITION_COLUMNS, *orange.PRODUCT_FILE_COLUMNS]
    schema = ", ".join(f"{c} {'bigint' if c in ('ord', 'line_no') else 'string'}" for c in columns)
    return spark.createDataFrame([tuple({"line_no": 1, **row}.get(c) for c in columns) for row in rows], schema)


def test_status_periods(spark):
    given = [("2024-01", 1, "RX"), ("2024-01", 2, " rx "), ("2024-03", 5, " "), ("2024-02", 3, "Rx"), ("2024-04", 6, None), ("2024-05", 7, "DISCN")]
    rows = [{"src_file": f, "ord": o, "type": t, "appl_no": "1", "product_no": "001"} for f, o, t in given]
    got = history.status_history(_products(spark, [*rows, {"src_file": "2024-01", "ord": 9, "type": "RX", "appl_no": "2"}]))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [
        ("2024-01", "2024-02", "RX", 2, False), ("2024-03", "2024-04", None, 2, False), ("2024-05", "2024-05", "DISCN", 1, True)]


def test_protection_end(spark):
    products = _products(spark, [{"src_file": "f", "ord": i, "appl_no": a, "product_no": "001"} for i, a in enumerate("1123")])
    names = ("appl_no", "product_no", "patent_no", "patent_expire_date_text", "drug_substance_flag", "drug_product_flag",
             "patent_use_code", "delist_flag", "pediatric_extension", "submission_date")
    patents = spark.createDataFrame([(a, "001", "9", day, *[None] * 6) for a, day in [("1", "Jan 2, 2030"), ("1", None), ("4", "Jan 2, 2031")]],
                                    ", ".join(f"{n} string" for n in names))
    exclusivity = spark.createDataFrame([("1", "001", "NCE", "Mar 1, 2031", None, None), ("2", "001", "NCE", "Mar 1, 2029", None, None)],
                                        "appl_no string, product_no string, exclusivity_code string, exclusivity_date string, notes string, file_date string")
    got = {r[0]: tuple(r)[2:] for r in history.protection_end(products, patents, exclusivity).collect()}
    first, second = dt.date(2031, 3, 1), dt.date(2029, 3, 1)
    assert got == {"1": (dt.date(2030, 1, 2), first, first), "2": (None, second, second), "3": (None, None, None)}


def test_each_patent_header_serves_one_column(spark):
    text = "Appl_No~Prod No.~Patent Number (US)~Patent Exp Date~Product~Other\n1~001~99~2030~Y~x\n2~~98~~~\n"
    files = _files(spark, [("a.zip", _zip([("patent.txt", text.encode())]))])
    picks = [r["position"] for r in landing.conform_fuzzy(files).collect()]
    assert len(picks) == len(set(picks))
    rows = landing.conform_patent_members(files).orderBy("rec_no").collect()
    assert [tuple(r)[2:9] for r in rows] == [(1, "1", "001", "99", "2030", None, "Y"), (2, "2", None, "98", None, None, None)]
    assert {r["role"] for r in landing.missing_members(files).collect()} == {"products", "exclusivity"}


def test_only_errors_fail_a_run(spark):
    warnings = spark.createDataFrame([("WARN",), ("WARN",)], "severity string")
    assert quality.passes(warnings)
    assert not quality.passes(warnings.union(spark.createDataFrame([("ERROR",)], "severity string")))
