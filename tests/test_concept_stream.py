"""The maintained concept tables equal a batch expansion over all answers, whatever arrives when."""

import json
import os
from collections import Counter

import pytest

from apothecary.plans import concepts
from apothecary.streaming import buckets
from apothecary.streaming import concepts as stream
from tests.conftest import data_root


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_answers_in_any_order(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    seeds, responses = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("seed_names", "concept_responses"))
    responses = responses.select("response_id", "endpoint", "request_key", "fetched_at", "body")
    root = str(tmp_path / "root")
    for part in (1, 0):
        stream.merge(seeds, responses.where(f"pmod(xxhash64(response_id), 2) = {part}"), root)
    for name, table in concepts.expand(seeds, responses).tables().items():
        assert 0 < table.count() and rows(stream.current_table(spark, root, name)) == rows(table), name


def made_up(spark, *answers):
    """Made-up service answers: (number and time, endpoint, request, body)."""
    return spark.createDataFrame([(n, e, k, json.dumps(b)) for n, e, k, b in answers], "n bigint, endpoint string, request_key string, body string").selectExpr(
        "n as response_id", "endpoint", "request_key", "timestamp_seconds(n) as fetched_at", "body")


def drugs(*ids):
    return {"drugGroup": {"conceptGroup": [{"tty": "SCD", "conceptProperties": [{"rxcui": i} for i in ids]}]}}


def named(number, name):
    return {"properties": {"rxcui": number, "name": name, "tty": "SCD"}}


FIRST = [
    (1, "rxcui", "one", {"idGroup": {"rxnormId": ["1"]}}), (2, "rxcui", "two", {"idGroup": {"rxnormId": ["2"]}}),
    (3, "drugs", "one", drugs("10", "11")), (4, "drugs", "two", drugs("11", "12")),
    (5, "properties", "10", named("10", "ten 10 MG")), (6, "properties", "11", named("11", "eleven")),
    (7, "drugs", "Brand", drugs("13")),
]


def owners(spark, root):
    return {r["ProductRxCUI"]: (r["IngredientRxCUI"], r["PreferredName"]) for r in stream.current_table(spark, root).collect()}


def test_changed_answers_and_a_stopped_batch(spark, tmp_path, monkeypatch):
    seeds, root = spark.createDataFrame([(1, "one"), (2, "two")], "seed_ord bigint, name string"), str(tmp_path / "root")
    stream.merge(seeds, made_up(spark, *FIRST), root)
    before = {"10": ("1", "ten 10 MG"), "11": ("1", "eleven"), "12": ("2", None)}
    assert owners(spark, root) == before
    brand = {"tty": "BN", "conceptProperties": [{"rxcui": "5", "name": "Brand", "tty": "BN"}]}
    later = made_up(spark, (8, "drugs", "one", drugs("10")), (9, "drugs", "two", drugs("11")), (0, "properties", "10", named("10", "too old")),
                    (10, "allrelated", "2", {"allRelatedGroup": {"conceptGroup": [brand]}}))

    def stop(self):
        raise RuntimeError("stopped")

    monkeypatch.setattr(buckets.BucketedTables, "commit", stop)
    with pytest.raises(RuntimeError):
        stream.merge(seeds, later, root)
    monkeypatch.undo()
    assert owners(spark, root) == before
    stream.merge(seeds, later, root)  # 11 changes its owner, 12 is found no more, and 13 is found by the brand name
    assert owners(spark, root) == {"10": ("1", "ten 10 MG"), "11": ("2", "eleven"), "13": ("2", None)}


def test_only_touched_buckets_are_written(spark, tmp_path):
    tables = {"t": ("k bigint, v string", ("k",))}
    first = buckets.BucketedTables(spark, str(tmp_path), tables)
    rows_of = lambda *pairs: spark.createDataFrame(pairs, tables["t"][0])
    first.replace("t", spark.range(100).toDF("k"), rows_of(*((i, "old") for i in range(100))))
    first.commit()
    second = buckets.BucketedTables(spark, str(tmp_path), tables)
    second.replace("t", rows_of((1, ""), (2, "")).select("k"), rows_of((1, "new")))
    second.commit()
    assert 1 <= len([name for name in os.listdir(tmp_path / "t" / f"run={second.run}") if name.startswith("bucket=")]) <= 2
    found = {r["k"]: r["v"] for r in buckets.BucketedTables(spark, str(tmp_path), tables).read("t").collect()}
    assert found == {i: "old" for i in range(100) if i != 2} | {1: "new"}


def test_small_files_share_a_batch(spark, tmp_path, monkeypatch):
    batches = []
    monkeypatch.setattr(stream, "merge", lambda seeds, batch, root: batches.append(batch.count()))
    for answer in FIRST:
        made_up(spark, answer).coalesce(1).write.parquet(str(tmp_path / "source" / f"arrival={answer[0]}"))
    stream.start(spark, None, str(tmp_path / "source"), str(tmp_path / "root"), str(tmp_path / "checkpoint")).awaitTermination()
    assert batches == [len(FIRST)]
