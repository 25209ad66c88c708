"""Dropping shared lines equals plain loops, on delivered tables and on odd rows."""

import os

import pytest

from apothecary.llm import lines
from tests.conftest import data_root
from tests.llm import brute

SHARED = "  This line stands in many of the documents, with White Space.\t"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_delivered_documents(spark, folder):
    given = os.path.join(data_root(), folder)
    documents = [tuple(r) for r in spark.read.parquet(f"{given}/documents.parquet").select("doc_id", "text").collect()]
    found = {tuple(r) for r in lines.document_lines(spark, given).collect()}
    assert found == set(brute.shared_lines(documents))
    assert any(r[2] for r in found)


def test_odd_rows(spark):
    texts = {1: SHARED + "\nown\n" + SHARED.upper(), 2: SHARED.strip(), 3: SHARED, 4: "\n" + SHARED, 5: f"a\n{SHARED}\n{SHARED}\nb",
             6: None, 7: "", 8: "short\nshort", 9: "x" * 39, 10: "\n\n"}
    rows = [(doc, text, doc * 10) for doc, text in texts.items()] + [(4, texts[4], 40), (None, SHARED, 0)]
    found = lines.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines int"))
    assert found.columns == ["doc_id", "text", "n_lines", "n_lines_", "n_dropped"]
    kept = sorted(((r["doc_id"] or 0, r["text"], r["n_lines"], r["n_lines_"], r["n_dropped"]) for r in found.collect()))
    assert kept == [
        (0, SHARED, 0, 1, 0), (1, "own", 10, 3, 2), (2, "", 20, 1, 1), (3, "", 30, 1, 1), (4, "", 40, 2, 1), (4, "", 40, 2, 1),
        (5, texts[5], 50, 4, 0), (6, "", 60, 1, 0), (7, "", 70, 1, 0), (8, "short\nshort", 80, 2, 0), (9, "x" * 39, 90, 1, 0), (10, "\n\n", 100, 3, 0)]


def test_repeated_rows_are_one_document(spark):
    rows = [(1, SHARED)] * 3 + [(2, SHARED), (3, SHARED), (4, SHARED)]
    found = lines.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["n_dropped"] for r in found.collect()} == {0}


def test_long_text_and_no_documents(spark):
    long = "\n".join(f"{SHARED}{i % 2_000}" for i in range(100_000))
    found = lines.drop_shared_lines(spark.createDataFrame([(i, long) for i in range(5)], "doc_id long, text string"))
    assert {(r["doc_id"], r["text"] == long, r["n_dropped"]) for r in found.collect()} == {*((i, False, 100_000) for i in range(4)), (4, True, 0)}
    assert lines.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
