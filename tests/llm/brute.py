"""Plain-Python versions of the text operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

LOWER = {i: i + 32 for i in range(65, 91)}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def groups(ids, links):
    """The smallest id reachable from each."""
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def fingerprint(text) -> int:
    words = TOKEN.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def simhash(rows):
    prints = {i: fingerprint(t) for i, t in rows}
    ids = sorted(prints)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[:k] if (prints[a] ^ prints[b]).bit_count() <= 2]
    found = groups(ids, links)
    return {(i, f"{prints[i]:016x}", found[i]) for i in ids}


def cosine_links(rows, threshold=0.95):
    good = {i: np.array(v, float) for i, v in rows if v is not None and len(v) and None not in list(v)}
    good = {i: v for i, v in good.items() if np.isfinite(v).all() and v.any()}
    links = [(a, b) for a in good for b in good if b < a and len(good[a]) == len(good[b])
             and good[a] @ good[b] / math.sqrt(good[a] @ good[a]) / math.sqrt(good[b] @ good[b]) >= threshold]
    count, found = Counter(i for pair in links for i in pair), groups([i for i, _ in rows], links)
    return {(i, count[i], found[i], found[i] == i) for i, _ in rows}


def contamination(documents, benchmark):
    windows = defaultdict(set)
    for item, text in benchmark:
        words = WORD.findall((text or "").translate(LOWER))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i:i + size])].add(str(item))
    sizes, out = {len(w) for w in windows}, set()
    for doc, text in documents:
        words, hit, items = WORD.findall((text or "").translate(LOWER)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[i:i + size]))):
                    hit |= set(range(i, i + size))
                    items |= found
        out.add((doc, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words)))
    return out


def phrases(documents):
    names = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for doc, text in documents:
        words = WORD.findall((text or "").translate(LOWER))
        found = [(i, label) for p, label in names.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        places = [i for i, _ in found] or [None]
        yield doc, len(words), len(found), min(places), max(places), ",".join(sorted({label for _, label in found}))


def base_scores(documents):
    tokens = {doc: [*TOKEN.findall((text or "").translate(LOWER)), ""] for doc, text in documents}
    known = Counter(t for doc, own in tokens.items() if zlib.crc32(str(doc).encode()) % 10 for t in own)
    below = sum(known.values()) + 0.1 * (len(known) + 1)
    return {doc: (zlib.crc32(str(doc).encode()) % 10 == 0, len(own), sum(t in known for t in own), sum(known.values()),
                  math.fsum(math.log10((known[t] + 0.1) / below) for t in own)) for doc, own in tokens.items()}


def tree_scores(documents, learned):
    """By (id, text): the log10 probability under a suffix tree with contexts of up to 7 bytes, seen twice or more."""
    after, whole = defaultdict(Counter), {}
    for doc, text in documents:
        whole[doc] = b"\n" * 7 + " ".join(TOKEN.findall((text or "").translate(LOWER))).encode() + b"\n"
        for i in range(7, len(whole[doc]) if learned(doc) else 0):
            for depth in range(8):
                after[whole[doc][i - depth:i]][whole[doc][i]] += 1
    tree = {}

    def probability(context, byte):
        while context not in tree:
            if not context:
                return 1 / 256
            context = context[1:]
        return tree[context].get(byte) or tree[context][None] * probability(context[1:], byte) if context else tree[b""].get(
            byte) or tree[b""][None] / 256

    for context in sorted(after, key=len):
        seen, total = after[context], after[context].total()
        if total < 2 and context:
            continue
        weight = 4 * len(seen)
        before = {b: probability(context[1:], b) if context else 1 / 256 for b in seen}
        smooth = {b: (n + weight * before[b]) / (total + weight) for b, n in seen.items()}
        if not context or sum(n * math.log(smooth[b] / before[b]) for b, n in seen.items()) >= 2:
            tree[context] = smooth | {None: weight / (total + weight)}
    return {doc: math.fsum(math.log10(probability(w[i - 7:i], w[i])) for i in range(7, len(w))) for doc, w in whole.items()}


def verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate(LOWER), found[2]) if found else ("", "")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    fits = [r for r in rules if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith(r[r.index("/"):])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule)


def conversation(turns):
    """From (turn, role, text) in order."""
    loss = "".join(t or "" for _, role, t in turns if role == "assistant")
    return len(turns), sha("".join(f"{role or ''}\n{t or ''}\n" for _, role, t in turns)), len(loss), sha(loss)


def shared_lines(documents):
    """By plain loops: lines, dropped lines and the hash of what is left of each (id, text)."""
    lines = {doc: (text or "").split("\n") for doc, text in documents}
    keys = {doc: [line.strip(" \t\n\x0b\f\r").translate(LOWER) for line in own] for doc, own in lines.items()}
    holders = defaultdict(set)
    for doc, own in keys.items():
        for key in own:
            holders[key].add(doc)
    for doc, own in lines.items():
        kept = [line for line, key in zip(own, keys[doc], strict=True)
                if len(key) < 40 or len(holders[key]) < 5 or doc == max(holders[key])]
        yield doc, len(own), len(own) - len(kept), sha("\n".join(kept))


def infilled(doc, text):
    """Form, parts and the transformed text of one document."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", None, None, text
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if h4 % 100 < 20:
        return "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def clusters(vectors):
    """(id, cluster, squared distance) and the centroids after ten rounds, in plain integers."""
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors
             if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(whole, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:8]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(10):
        members = defaultdict(list)
        for _, v in whole:
            members[nearest(v)[1]].append(v)
        for k, own in members.items():
            centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return {(i, k, distance) for i, v in whole for distance, k in [nearest(v)]}, centroids
