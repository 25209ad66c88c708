"""Every stage of the corpus pipeline takes effect and keeps the documents' columns."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from apothecary.llm import quality, simhash, toxicity
from tests.conftest import data_root

FOLDER = os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{FOLDER}/documents.parquet").withColumn("score", F.lit(1)).cache()  # a name that stages use too


def stage(spark, number, documents, folder=FOLDER):
    name, function = corpus_pipeline.STAGES[number]
    return function(spark, documents, folder)


def ids(df):
    return {r["doc_id"] for r in df.select("doc_id").collect()}


@pytest.mark.parametrize("number, job", [(0, quality.document_quality), (1, toxicity.document_toxicity)])
def test_classifier_stages_drop_what_they_predict(spark, documents, number, job):
    kept = stage(spark, number, documents)
    assert kept.columns == documents.columns
    predicted = job(spark, FOLDER).where(F.col("predicted") == (1 if number == 0 else 0))
    assert ids(kept) == ids(predicted) != ids(documents)


def test_one_document_of_each_group_of_near_copies_stays(spark, documents):
    kept = stage(spark, 2, documents)
    assert kept.columns == documents.columns
    assert ids(kept) == {r["component_id"] for r in simhash.document_duplicates(spark, FOLDER).collect()}


def test_contaminated_documents_go(spark, documents):
    passage = spark.read.parquet(f"{FOLDER}/benchmark.parquet").where("length(text) > 200").first()["text"]
    clean = "a text of some words that no benchmark holds"
    given = spark.createDataFrame([(1, passage), (2, clean), (3, None), (4, "")], "doc_id long, text string")
    assert ids(stage(spark, 3, given)) == {2, 3, 4}


def test_tokens_decode_to_the_text(spark, documents):
    found = stage(spark, 4, documents)
    assert found.columns == [*documents.columns, "token_ids", "decoded_text"]
    assert found.where(~F.coalesce("text", F.lit("")).eqNullSafe(F.col("decoded_text"))).count() == 0


def test_no_documents(spark, documents):
    for number in range(5):
        assert stage(spark, number, documents.limit(0)).count() == 0
