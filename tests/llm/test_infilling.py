"""Texts rearranged for infilling equal a plain version and are restored exactly."""

import os

import pytest

from apothecary.llm import infilling
from tests.conftest import data_root
from tests.llm import brute


def expected(documents):
    for doc, text in documents:
        form, prefix, middle, output = brute.infilled(doc, text)
        yield doc, len(text or ""), form, prefix, middle, brute.sha(output), brute.sha(text or "")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_documents(spark, folder, monkeypatch):
    monkeypatch.setattr(infilling, "PIECE", 700)
    given = os.path.join(data_root(), folder)
    documents = [tuple(r) for r in spark.read.parquet(f"{given}/documents.parquet").select("doc_id", "text").collect()]
    found = {tuple(r) for r in infilling.document_infilling(spark, given).collect()}
    assert found == set(expected(documents))
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_odd_rows(spark):
    texts = ["", None, "a", "<P", "holds <M> itself", "é😀" * 50_000, "<" * 20, "ab\ncd"]
    rows = [(i, t) for i, t in enumerate(texts * 5)] + [(5, texts[5])] * 2 + [(5, "another text of that id")]
    given = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, form string")
    assert sorted(map(tuple, infilling.transformation_digests(given).collect())) == sorted(expected(rows))
    texts = sorted((r["doc_id"], r["form"], r["text"]) for r in infilling.transformed_texts(given).collect())
    assert texts == sorted((doc, form, output) for doc, text in rows for form, _, _, output in [brute.infilled(doc, text)])


def test_no_documents_and_no_id(spark):
    assert infilling.transformation_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    found = infilling.transformation_digests(spark.createDataFrame([(None, "some text")], "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(None, *next(expected([("", "some text")]))[1:])]
