"""The jobs on delivered tables equal plain-Python versions, on regular and on odd rows."""

import os
import random
import textwrap
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from apothecary.llm import byte_bpe, chat, decontamination, embeddings, licences, simhash, suffix_tree, urls
from tests.conftest import data_root
from tests.llm import brute


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def rows(spark, folder, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def test_simhash_groups(spark, folder):
    got = {tuple(r) for r in simhash.document_duplicates(spark, folder).collect()}
    assert got == brute.simhash(rows(spark, folder, "documents", "doc_id", "text"))


def test_different_texts_under_one_id_stay(spark):
    copied, other, third = "one text that is copied", "quite another text without a copy", "a third text of its own"
    documents = [(1, copied), (2, copied), (2, other), (2, other), (3, third), (3, "and a fourth one"), (None, copied)]
    kept = simhash.keep_one_each(spark.createDataFrame(documents, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted({*documents} - {(2, copied)}, key=str)


def test_embedding_groups(spark, folder):
    got = {tuple(r) for r in embeddings.embedding_duplicates(spark, folder).collect()}
    assert got == brute.cosine_links(rows(spark, folder, "embeddings", "vec_id", "embedding"))


def test_embedding_links_of_mixed_lengths(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 4)
    vectors = [(i, [1.0, i / 4, (i % 3) / 2]) for i in range(12)] + [(20 + i, [1.0, i / 100]) for i in range(3)]
    found = embeddings.near_duplicates(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).collect()
    assert {(*r, r[0] == r[2]) for r in found} == brute.cosine_links(vectors)


def test_contamination(spark, folder):
    got = {tuple(r) for r in decontamination.document_contamination(spark, folder).collect()}
    assert got == brute.contamination(rows(spark, folder, "documents", "doc_id", "text"), rows(spark, folder, "benchmark", "item_id", "text"))
    assert any(r[5] for r in got)


def test_phrases(spark, folder):
    found = licences.document_licences(spark, folder).collect()
    assert {tuple(r)[:6] for r in found} == set(brute.phrases(rows(spark, folder, "documents", "doc_id", "text")))
    assert all(set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in found)
    texts = dict(rows(spark, folder, "documents", "doc_id", "text"))
    notice = "This work is licensed under the GNU General Public License, version 3."
    assert all(("gpl-3" in r["labels"]) == (notice in (texts[r["doc_id"]] or "")) for r in found)


def licence_labels(spark, texts):
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r["labels"] for r in sorted(found)]


def test_licence_notices_with_other_words(spark):
    notices = {label: text for label, _, text in licences.TEMPLATES}
    assert licence_labels(spark, [
        "Licensed under the GNU General Public License v3",
        notices["gpl-2"].replace("program", "library").replace("hope", "belief"),
        notices["lgpl-3"].replace("useful, ", ""),
        notices["mit"].replace("hereby ", "").replace("furnished", "given"),
        "Any person may use a copy of the software without restriction",
    ]) == [["gpl-3"], ["gpl-2"], ["lgpl-3"], ["mit"], []]


def test_licence_notices_over_several_lines(spark):
    wrapped = [textwrap.fill(text, 60, initial_indent="# ", subsequent_indent="# ") for *_, text in licences.TEMPLATES]
    texts = ["word " * before + text.replace("Public License, v", "Public Licence, v") for before in (0, 150) for text in wrapped]
    assert licence_labels(spark, texts) == [[label] for label, *_ in licences.TEMPLATES] * 2


def test_word_baseline_and_suffix_tree(spark, folder):
    expected = brute.base_scores(rows(spark, folder, "documents", "doc_id", "text"))
    found = suffix_tree.document_scores(spark, folder).collect()
    assert len(found) == len(expected)
    for r in found:
        *exact, base = expected[r["doc_id"]]
        assert [r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]] == exact
        assert r["base_score"] == pytest.approx(base, rel=1e-9)


def test_suffix_tree_beats_the_word_baseline(spark, folder):
    """On held-out texts of known words: the baseline prices an unknown word without spelling it."""
    documents = rows(spark, folder, "documents", "doc_id", "text")
    learned = [suffix_tree.split_words(text) for doc, text in documents if zlib.crc32(str(doc).encode()) % 10]
    known = {word for text in learned for word in text}
    given = [(doc, text if zlib.crc32(str(doc).encode()) % 10 else b" ".join(w for w in suffix_tree.split_words(text) if w in known).decode())
             for doc, text in documents]
    given = spark.createDataFrame(given, "doc_id long, text string")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    base, score = suffix_tree.score_texts(given, ~held_out).where(held_out).agg(F.sum("base_score"), F.sum("score")).first()
    assert base < score < 0


def test_suffix_tree_keeps_rare_contexts_of_large_corpora(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "CHUNK", 1 << 20)
    passage = "zyx qwv jkp " * 2
    filler = [(i, f"{i} the same few words again " * 2_000) for i in range(100)]  # 6 MB
    texts = [*((-i, passage) for i in range(1, 6)), (-6, passage), *filler]
    found = suffix_tree.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") != -6)
    score = {r["doc_id"]: r["score"] for r in found.collect()}[-6]
    assert score / len(passage) > -0.35  # five occurrences make each byte likely


def test_grams_are_counted_alike_in_one_sort_and_in_many(monkeypatch):
    lines = [b"a tablet a day", b"", "ein Stück".encode(), b"a tablet a day", b"day a"] * 3
    wholes = [b"\n" * 7 + line + b"\n" for line in lines]
    for size in (3, 8):
        plain = Counter(int.from_bytes(w[i - size:i], "little") for w in wholes for i in range(8, len(w) + 1))
        for block, held in ((1 << 20, 1 << 20), (20, 1), (20, 50)):
            monkeypatch.setattr(suffix_tree, "BLOCK", block)
            monkeypatch.setattr(suffix_tree, "SORTED", held)
            codes, counts = suffix_tree.count_grams(lines, size)
            assert list(zip(codes.tolist(), counts.tolist(), strict=True)) == sorted(plain.items())


def test_lines_give_words_and_grams_in_blocks(monkeypatch):
    texts = [b"", b" \n ", b"  a tablet\ta  day\r\n", "\vein Stück".encode(), b"day\x1ca", b"\n\na"]
    plain = [text.split() for text in texts]
    for block in (1 << 20, 5):
        monkeypatch.setattr(suffix_tree, "BLOCK", block)
        lines = suffix_tree.Lines(texts)
        words, n_words = lines.words()
        assert lines.data.tobytes() == b"".join(b"\n" * 7 + b" ".join(own) + b"\n" for own in plain)
        assert [w.as_py() for w in words] == [word + b" " for own in plain for word in own]
        assert n_words.tolist() == [len(own) for own in plain]
        codes, _ = suffix_tree.count_grams(lines)
        ones = suffix_tree.Lookup(codes, codes * 0 + 1)
        assert suffix_tree._line_scores(lines, ones).tolist() == [len(b" ".join(own)) + 1 for own in plain]


def test_suffix_tree_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "CHUNK", 20_000)
    documents = rows(spark, os.path.join(data_root(), "sf0.001"), "documents", "doc_id", "text")[:60]
    expected = brute.tree_scores(documents, lambda doc: doc % 3 > 0)
    found = suffix_tree.score_texts(spark.createDataFrame(documents, "doc_id long, text string"), F.col("doc_id") % 3 > 0)
    assert {r["doc_id"]: r["score"] for r in found.collect()} == pytest.approx(expected, rel=1e-5)


def test_url_rules(spark, folder):
    given = dict(rows(spark, folder, "pages", "page_id", "url"))
    for r in urls.page_verdicts(spark, folder).collect():
        host, path, rule, decision = brute.verdict(given[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == decision or decision is None and r["verdict"] in ("allow", "block")


def test_tokens(spark, folder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(path))}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    vocabulary = byte_bpe.default_vocabulary()
    text = documents["text"]
    ids = byte_bpe.encode(text, vocabulary)
    for r in documents.select("text", ids.alias("ids"), byte_bpe.decode(ids, vocabulary.tokens).alias("back"),
                              byte_bpe.round_trip(text, vocabulary).alias("both")).collect():
        assert list(memoryview(r["ids"]).cast("I")) == library.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]).decode() == (r["text"] or "")
        assert (r["both"]["token_ids"], r["both"]["decoded"]) == (r["ids"], r["back"])


def test_conversations(spark, folder):
    expected = defaultdict(list)
    for conv, *turn in rows(spark, folder, "conversations", "conv_id", "turn", "role", "text"):
        expected[conv].append(turn)
    found = chat.formatting_summary(spark.read.parquet(f"{folder}/conversations.parquet")).collect()
    assert len(found) == len(expected)
    for r in found:
        turns = sorted(expected[r["conv_id"]], key=lambda t: [(x is not None, x) if i == 0 else x or "" for i, x in enumerate(t)])
        assert tuple(r)[1:5] == brute.conversation(turns)


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_large_groups_of_near_fingerprints(spark, max_bits):
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(3)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(500)}
    prints |= {c ^ (1 << b) for c in centres[:1] for b in range(64)} | {rng.getrandbits(64) for _ in range(500)} | {0, 3}
    signed = [simhash._signed(p) for p in prints]
    links = [(r["a"], r["b"]) for r in simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), max_bits).collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits for a, b in links)
    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    assert brute.groups(signed, links) == brute.groups(signed, near)
    assert len(links) < 200 * len(signed)
