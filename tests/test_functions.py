"""Column rules on small hand-made cells, including awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from apothecary.functions import (
    clean,
    extract_strength,
    normalize_ndc,
    parse_dates,
    split_code_list,
    split_form_route,
    yes_no,
)
from apothecary.functions.text import normalise_header_text


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_parse_dates_spellings(spark):
    values = [
        "Approved Prior to Jan 1, 1982", "3/4/82", "02/30/2020", "06/31/2011", "Mar 4, 2020", "2020-03-04",
        "03/04/2020", "20200304", "3/4/20", "4-Mar-20", "2020-03-04 10:11:12", "Unknown", None, "  ",
        "MARCH 4, 2020", "approved prior to   jan 1, 1982", "4-MAR-69", "1/1/68", "2020-02-29", "2019-02-29",
    ]
    got = _one(spark, values, parse_dates("v"))
    d = dt.date
    assert got == [
        d(1982, 1, 1), d(1982, 3, 4), None, None, d(2020, 3, 4), d(2020, 3, 4),
        d(2020, 3, 4), d(2020, 3, 4), d(2020, 3, 4), d(2020, 3, 4), d(2020, 3, 4), None, None, None,
        d(2020, 3, 4), d(1982, 1, 1), d(1969, 3, 4), d(2068, 1, 1), d(2020, 2, 29), None,
    ]


def test_yes_no(spark):
    assert _one(spark, [" yes ", "0", "t", "TRUE", "No", None, "", "1", "n"], yes_no("v")) == [
        "Y", "N", None, "Y", "N", None, None, "Y", "N"
    ]


def test_clean_trims_any_white_space(spark):
    # made-up cells with tabs, no-break and ideographic spaces around text
    assert _one(spark, ["\t a b  ", "　", None, "N/A ", "x "], clean("v")) == [
        "a b", None, None, "N/A", "x"
    ]


def test_split_form_route(spark):
    df = spark.createDataFrame([(0, "A; B;C"), (1, "TABLET"), (2, None), (3, " ; ORAL"), (4, "GEL ;")], "i int, v string")
    form, route = split_form_route("v")
    rows = [tuple(r) for r in df.orderBy("i").select(form, route).collect()]
    assert rows == [("A", "B;C"), ("TABLET", None), (None, None), (None, "ORAL"), ("GEL", None)]


def test_split_code_list(spark):
    got = _one(spark, ["AB1, AB2;AB1", None, " ", "ab AB"], split_code_list("v"))
    assert got == [["AB1", "AB2", "AB1"], [], [], ["ab", "AB"]]
    assert _one(spark, ["AB1, AB2;AB1", None], F.get(split_code_list("v"), 0)) == ["AB1", None]


def test_extract_strength(spark):
    got = _one(spark, ["0.5 ML x 20 MG/ML", "x 20 MG/ML", "x", None, "10mcg/mL", "5 %"], extract_strength("v"))
    assert got == ["0.5 ML", "20 MG", None, None, "10mcg", "5 %"]


def test_normalize_ndc(spark):
    assert _one(spark, ["00001-0002-03", "00001000203", None, "--"], normalize_ndc("v")) == [
        "00001000203", "00001000203", None, ""
    ]


def test_normalise_header_text():
    assert normalise_header_text(" Patént No. ") == "patentno"
    assert normalise_header_text("N/R/U") == "nru"
    assert normalise_header_text(None) == ""


def test_cells_are_cleaned_once_for_all_spellings(spark):
    assert str(parse_dates("v")).count("approved prior to") == 1
