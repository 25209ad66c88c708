"""Toxicity of texts by a bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.llm.sampling import consistent_labels, sampled_texts, some_ids
from apothecary.llm.storage import fold, free_name, limit_batches, materialise, read_table

#: Most toxic and other documents that training uses.
TOXIC, OTHER = 800, 1_200
#: Training reads texts of up to so many characters whole, and of longer ones so many spans of so many words.
LONGEST, SPANS, SPAN = 10_000, 12, 128
FOLDS, HELD_OUT_FOLD = 5, 0
#: Words in a window, and from one window's start to the next.
WINDOW, STRIDE = 32, 16
#: Sizes: hidden units a direction, word and character inputs, attention, character n-gram buckets.
HIDDEN, WORD, CHARS, ATTENTION, BUCKETS = 8, 8, 8, 8, 1 << 15
GRAMS = (3, 5)
#: Words a task remembers before it starts anew, and windows scored at a time.
KNOWN_WORDS, BLOCK = 200_000, 4_096
#: Windows in a training step, and the fewest rounds over the texts and steps in all.
STEP, EPOCHS, STEPS = 256, 8, 100

find_words = re.compile(r"[^\W\d_]+").findall


def split_words(text: str | None) -> list[str]:
    return find_words((text or "").lower())


def character_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' n-grams, word by word, and where each word's begin. Words have borders."""
    coded = [f"<{w}>".encode("utf-8", "surrogatepass") for w in words]
    data = np.frombuffer(b"".join(coded), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(coded)), sizes)
    left = (starts + sizes)[owner] - np.arange(len(data))  # bytes from here to the word's end
    found, owners = [], []
    for n in GRAMS:
        at = np.flatnonzero(left >= n)
        code = np.full(len(at), n, np.uint64)
        for i in range(n):
            code = (code ^ data[at + i]) * np.uint64(0x100000001B3)
        found.append((code ^ (code >> np.uint64(29))) % np.uint64(BUCKETS))
        owners.append(owner[at])
    order = np.argsort(np.concatenate(owners), kind="stable")
    counts = np.bincount(np.concatenate(owners), minlength=len(coded))
    return np.concatenate(found)[order].astype(np.int64), np.cumsum(counts) - counts


def window_starts(n_words: int) -> range | list[int]:
    """Starts of the overlapping windows that together cover all words; one for a short text."""
    last = max(0, n_words - WINDOW)
    starts = range(0, last + 1, STRIDE)
    return starts if starts[-1] == last else [*starts, last]


def windows(ids: np.ndarray) -> np.ndarray:
    """A row of word numbers for each window; 0 stands after the end of a short text."""
    if len(ids) < WINDOW:
        return np.pad(ids, (0, WINDOW - len(ids)))[None]
    return np.lib.stride_tricks.sliding_window_view(ids, WINDOW)[window_starts(len(ids))]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sum_rows(values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Rows added up by their number."""
    return np.stack([np.bincount(at, column, size) for column in values.T], axis=1).astype(np.float32)


class Network:
    """Parameters by name, the forward pass over windows and its gradient."""

    def __init__(self, vocabulary: list[str], evidence: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.number = {w: i + 1 for i, w in enumerate(vocabulary)}  # 0: any other word
        self.offset, self.scale = 0.0, 1.0
        sizes = {
            "words": (len(vocabulary) + 1, WORD), "chars": (BUCKETS, CHARS),
            "inputs": (2, WORD + CHARS, 3 * HIDDEN), "states": (2, HIDDEN, 3 * HIDDEN), "bias": (2, 3 * HIDDEN),
            "attend": (2 * HIDDEN, ATTENTION), "focus": (ATTENTION,), "out": (2 * HIDDEN,), "level": (1,),
        }
        self.p = {k: rng.normal(0, 0.05 if k in ("words", "chars") else 0.3, s).astype(np.float32) for k, s in sizes.items()}
        self.p["chars"][:, 0] = evidence
        self.p["bias"][:] = 0
        self.p["level"][:] = 0

    def word_inputs(self, words: list[str]) -> np.ndarray:
        """What each word brings in: its own vector and the mean of its character n-grams' vectors."""
        grams, starts = character_grams(words)
        sums = np.add.reduceat(self.p["chars"][grams], starts)
        counts = np.diff(np.append(starts, len(grams)))
        own = self.p["words"][[self.number.get(w, 0) for w in words]]
        return np.hstack([own, sums / counts[:, None]])

    def run(self, projected: np.ndarray, there: np.ndarray, keep: bool = False):
        """Logits of windows from projected inputs (windows, places, direction, gates) and which places hold words."""
        size, places = there.shape
        hidden, steps = np.zeros((size, places, 2 * HIDDEN), np.float32), []
        for way in (0, 1):
            h, u = np.zeros((size, HIDDEN), np.float32), self.p["states"][way]
            for t in range(places) if way == 0 else range(places - 1, -1, -1):
                x, s = projected[:, t, way], h @ u
                gates = _logistic(x[:, :2 * HIDDEN] + s[:, :2 * HIDDEN])
                update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                update = np.where(there[:, t, None], update, 1)
                new = np.tanh(x[:, 2 * HIDDEN:] + reset * s[:, 2 * HIDDEN:])
                if keep:
                    steps.append((way, t, h, update, reset, new, s[:, 2 * HIDDEN:]))
                h = new + update * (h - new)
                hidden[:, t, way * HIDDEN:(way + 1) * HIDDEN] = h
        seen = np.tanh(hidden @ self.p["attend"])
        weight = np.exp(np.clip(seen @ self.p["focus"], -30, 30)) * there + 1e-9
        weight /= weight.sum(axis=1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", weight, hidden)
        logits = pooled @ self.p["out"] + self.p["level"]
        return (logits, hidden, steps, seen, weight, pooled) if keep else logits

    def gradient(self, inputs: np.ndarray, there: np.ndarray, wanted: np.ndarray, share: np.ndarray):
        """Gradients of the weighted logistic loss for all parameters but the vectors, and for the inputs."""
        p = self.p
        projected = np.einsum("btx,wxg->btwg", inputs, p["inputs"], optimize=True) + p["bias"]
        logits, hidden, steps, seen, weight, pooled = self.run(projected, there, keep=True)
        slope = (share * (_logistic(logits) - wanted)).astype(np.float32)
        g = {"out": pooled.T @ slope, "level": np.array([slope.sum()])}
        d_pooled = slope[:, None] * p["out"]
        d_weight = np.einsum("bth,bh->bt", hidden, d_pooled)
        d_hidden = weight[:, :, None] * d_pooled[:, None]
        d_focus = weight * (d_weight - (weight * d_weight).sum(axis=1, keepdims=True))
        g["focus"] = np.einsum("bt,bta->a", d_focus, seen)
        d_seen = d_focus[:, :, None] * p["focus"] * (1 - seen**2)
        g["attend"] = np.einsum("bth,bta->ha", hidden, d_seen, optimize=True)
        d_hidden += d_seen @ p["attend"].T
        d_projected, g["states"] = np.zeros_like(projected), np.zeros_like(p["states"])
        carried = [np.zeros((len(there), HIDDEN), np.float32) for _ in (0, 1)]
        for way, t, h, update, reset, new, inner in reversed(steps):
            dh = carried[way] + d_hidden[:, t, way * HIDDEN:(way + 1) * HIDDEN]
            d_new = dh * (1 - update) * (1 - new**2)
            d_update = dh * (h - new) * update * (1 - update)
            d_reset = d_new * inner * reset * (1 - reset)
            d_projected[:, t, way] = np.hstack([d_update, d_reset, d_new])
            d_state = np.hstack([d_update, d_reset, d_new * reset])
            g["states"][way] += h.T @ d_state
            carried[way] = dh * update + d_state @ p["states"][way].T
        g["bias"] = d_projected.sum(axis=(0, 1))
        g["inputs"] = np.einsum("btx,btwg->wxg", inputs, d_projected, optimize=True)
        return g, np.einsum("btwg,wxg->btx", d_projected, p["inputs"], optimize=True)


def _count_buckets(seen: np.ndarray, words: list[str], label: int) -> None:
    """Add a text to ``seen``: a row for each label, a column for each n-gram bucket and a last one for all texts."""
    seen[label, -1] += 1
    if words:
        seen[label, np.unique(character_grams(list(set(words)))[0])] += 1


def _log_odds(seen: np.ndarray) -> np.ndarray:
    """How much likelier each n-gram bucket is to occur in a toxic text than in another, as log odds above 0."""
    share = (seen[:, :-1] + 0.5) / (seen[:, -1:] + 1)
    return np.clip(np.log(share[1] / share[0]) - 1, 0, 4).astype(np.float32)


def _evidence(texts: list[list[str]], toxic: np.ndarray) -> np.ndarray:
    seen = np.zeros((2, BUCKETS + 1))
    for label, words in zip(toxic, texts, strict=True):
        _count_buckets(seen, words, int(label))
    return _log_odds(seen)


def sample_evidence(sample: DataFrame) -> np.ndarray:
    """The evidence of ``sample(text, label)``, counted over whole texts where they are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                _count_buckets(seen, split_words(text), int(label))
        yield pd.DataFrame({"at": np.arange(seen.size), "count": seen.ravel()})

    sums = sample.select("text", "label").mapInPandas(count, "at long, count long").groupBy("at").agg(F.sum("count").alias("count"))
    found, seen = sums.toArrow(), np.zeros(2 * (BUCKETS + 1))
    seen[found["at"].to_numpy()] = found["count"].to_numpy()
    return _log_odds(seen.reshape(2, -1))


def excerpt(text: str | None, evidence: np.ndarray) -> str:
    """A text as training sees it: a long one as its spans with the strongest evidence, in their order."""
    if len(text or "") <= LONGEST:
        return text or ""
    words = split_words(text)
    distinct = list(dict.fromkeys(words))
    if len(words) <= SPANS * SPAN:
        return " ".join(words)
    grams, starts = character_grams(distinct)
    level = dict(zip(distinct, np.maximum.reduceat(evidence[grams], starts).tolist(), strict=True))
    borders = range(0, len(words), SPAN)
    strength = np.add.reduceat([level[w] for w in words], borders)
    chosen = np.sort(np.argsort(-strength, kind="stable")[:SPANS])
    return " ".join(w for i in chosen for w in words[i * SPAN:(i + 1) * SPAN])


def train(texts: list[str], toxic: np.ndarray, seed: int = 7) -> Network:
    """A network trained on labelled texts.

    A label says that some window of a text is toxic, not which. So toxic texts first teach with the
    window of the strongest n-gram evidence, later with the one that the network scores highest; other
    texts teach with their highest-scored window and random ones.
    """
    rng = np.random.default_rng(seed)
    split = [split_words(t) for t in texts]
    evidence = _evidence(split, toxic)
    words = sorted({w for text in split for w in text})
    counts = dict.fromkeys(words, 0)
    for text in split:
        for w in set(text):
            counts[w] += 1
    net = Network([w for w in words if counts[w] >= 3], evidence, seed)
    index = {w: i + 1 for i, w in enumerate(words)}
    rows = [windows(np.array([index[w] for w in text], np.int64)) for text in split]
    owner, rows = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
    grams, starts = character_grams(words)
    sizes = np.diff(np.append(starts, len(grams)))
    own = np.array([0] + [net.number.get(w, 0) for w in words])
    strongest = np.append(0, np.maximum.reduceat(evidence[grams], starts) + np.add.reduceat(evidence[grams], starts) / sizes)
    level = strongest[rows].max(axis=1)
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.p.items()}
    step, epochs = 0, max(EPOCHS, -(-STEPS * STEP // (3 * len(texts))))
    for epoch in range(epochs):
        if epoch in (epochs // 2, epochs - 2):
            level = _window_logits(net, words, rows)
        best = np.lexsort((level, owner))[np.searchsorted(owner, np.arange(len(texts)), side="right") - 1]
        clean = np.flatnonzero(toxic[owner] == 0)
        chosen = np.concatenate([best, rng.choice(clean, min(len(clean), 2 * len(texts)), replace=False)])
        rng.shuffle(chosen)
        for part in np.array_split(chosen, max(1, len(chosen) // STEP)):
            ids, wanted = rows[part], toxic[owner[part]].astype(np.float32)
            used, place = np.unique(ids, return_inverse=True)
            place = place.reshape(ids.shape)
            real = np.maximum(used - 1, 0)
            flat = np.repeat(starts[real] - (np.cumsum(sizes[real]) - sizes[real]), sizes[real]) + np.arange(sizes[real].sum())
            of_word = np.repeat(np.arange(len(used)), sizes[real])
            chars = np.add.reduceat(net.p["chars"][grams[flat]], np.cumsum(sizes[real]) - sizes[real]) / sizes[real][:, None]
            inputs = np.hstack([net.p["words"][own[used]], chars]).astype(np.float32)[place]
            g, back = net.gradient(inputs, ids > 0, wanted, np.full(len(part), 1 / len(part), np.float32))
            by_word = _sum_rows((back * (ids > 0)[:, :, None]).reshape(-1, WORD + CHARS), place.ravel(), len(used))
            g["words"] = _sum_rows(by_word[:, :WORD], own[used], len(net.p["words"]))
            g["chars"] = _sum_rows((by_word[:, WORD:] / sizes[real][:, None])[of_word], grams[flat], BUCKETS)
            step += 1
            for k, value in net.p.items():
                first, second = moment[k]
                first += 0.1 * (g[k] - first)
                second += 0.01 * (g[k]**2 - second)
                value -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    highest = np.full(len(texts), -np.inf)
    np.maximum.at(highest, owner, _window_logits(net, words, rows))
    net.offset = _best_cut(highest, toxic)
    return net


def _window_logits(net: Network, words: list[str], rows: np.ndarray) -> np.ndarray:
    table = _project(net, np.vstack([np.zeros((1, WORD + CHARS), np.float32), net.word_inputs(words)]))
    return np.concatenate([net.run(table[part], part > 0) for part in np.array_split(rows, len(rows) // BLOCK + 1)])


def _project(net: Network, inputs: np.ndarray) -> np.ndarray:
    return (np.einsum("nx,wxg->nwg", inputs, net.p["inputs"], optimize=True) + net.p["bias"]).astype(np.float32)


def _best_cut(highest: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the range of logits that separates toxic texts from others with the fewest errors."""
    order = np.argsort(highest)
    errors = np.cumsum(np.append(0, toxic[order] == 1)) + np.cumsum(np.append(0, toxic[order][::-1] == 0))[::-1]
    best = np.flatnonzero(errors == errors.min())
    level = np.concatenate([[highest[order[0]] - 1], highest[order], [highest[order[-1]] + 1]])
    return float((level[best[0]] + level[best[-1] + 1]) / 2)


class Scorer:
    """Scores texts in batches, remembering the projected inputs of words it has met."""

    def __init__(self, net: Network):
        self.net = net
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.table = np.zeros((1, 2, 3 * HIDDEN), np.float32)

    def ids(self, words: list[str]) -> np.ndarray:
        new = [w for w in dict.fromkeys(words) if w not in self.number]
        if new:
            self.number.update(zip(new, range(len(self.number) + 1, len(self.number) + len(new) + 1), strict=True))
            self.fresh += new
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def scores(self, texts: list[str | None]) -> list[float]:
        """Each text's score: the logistic of its highest window's logit above the cut; about 0 without words."""
        out: list[float] = []
        pending: list[np.ndarray] = []
        self.fresh: list[str] = []
        for text in texts:
            pending.append(windows(self.ids(split_words(text))))
            if sum(map(len, pending[-64:])) >= BLOCK or len(pending) >= 2_000:
                out += self._flush(pending)
                pending = []
        return out + self._flush(pending) if pending else out

    def _flush(self, pending: list[np.ndarray]) -> list[float]:
        if self.fresh:
            self.table = np.concatenate([self.table, _project(self.net, self.net.word_inputs(self.fresh))])
            self.fresh = []
        rows, sizes = np.concatenate(pending), np.array([len(p) for p in pending])
        logits = np.concatenate([self.net.run(self.table[rows[i:i + BLOCK]], rows[i:i + BLOCK] > 0) for i in range(0, len(rows), BLOCK)])
        if len(self.number) > KNOWN_WORDS:
            self.forget()
        logits[rows[:, 0] == 0] = -np.inf  # without words
        highest = np.maximum.reduceat(logits, np.cumsum(sizes) - sizes)
        return _logistic(highest.astype(float) - self.net.offset).tolist()


def toxicity_score(text: Column, net: Network | None) -> Column:
    """The toxicity, from 0 to 1, of each whole text. Without a network (no labels) it is 0."""

    limit_batches()
    @F.pandas_udf("double")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(net) if net else None
        for texts in batches:
            yield pd.Series(scorer.scores(list(texts)) if scorer else [0.0] * len(texts), dtype="float64")

    return of_batch(text)


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> Network | None:
    """A network learned from ``documents(doc_id, text)`` and ``labels(doc_id, toxic)``; None if a class is missing."""
    usable = consistent_labels(labels, "toxic").where(fold("doc_id", FOLDS) != HELD_OUT_FOLD)
    usable = usable.join(documents.select("doc_id"), "doc_id", "left_semi")
    chosen = some_ids(usable.where("label = 1"), TOXIC).union(some_ids(usable.where("label = 0"), OTHER))
    texts = materialise(sampled_texts(documents, materialise(chosen, "toxicity-sample")), "toxicity-texts")
    evidence = sample_evidence(texts)
    limit_batches()

    @F.pandas_udf("string")
    def excerpts(given: pd.Series) -> pd.Series:
        return given.map(lambda text: excerpt(text, evidence))

    sample = texts.select("doc_id", excerpts("text").alias("text"), "label").toArrow().to_pandas()  # bounded in rows and in their length
    sample = sample.drop_duplicates("doc_id").sort_values("doc_id")
    toxic = sample["label"].to_numpy(int)
    return train(list(sample["text"]), toxic) if len(set(toxic)) == 2 else None


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half, columns unchanged."""
    score = free_name(documents, "score")
    scored = documents.select("*", toxicity_score(F.col("text"), learn_toxicity(documents, labels)).alias(score))
    return scored.where(F.col(score) < 0.5).drop(score)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, with the held-out fold marked."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    net = learn_toxicity(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), toxicity_score(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
