"""Licence notices in documents: fixed phrases, and a similarity join with notice templates."""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.llm.storage import materialise, read_table
from apothecary.llm.words import words

#: Phrases whose words name a licence wherever they stand consecutively, with the licence's label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
_GNU = {"gpl": "gnu general public license", "lgpl": "gnu lesser general public license", "agpl": "gnu affero general public license"}
#: Other names of licences, whose words also stand consecutively.
NAMES = {
    "apache license 2 0": "apache-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "mozilla public license v 2 0": "mpl-2",
    "mozilla public license version 2": "mpl-2",
    "mozilla public license 2 0": "mpl-2",
    "bsd style license": "bsd",
    "bsd license": "bsd",
    "free and unencumbered software released into the public domain": "unlicense",
} | {
    name: f"{short}-{version}"
    for short, version in (("gpl", 2), ("gpl", 3), ("lgpl", 3), ("agpl", 3))
    for name in (f"{_GNU[short]} version {version}", f"{_GNU[short]} v{version}", f"{short} version {version}", f"{short} v{version}", f"{short}v{version}")
}
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by the "
    "Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is "
    "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details.")
#: Licence notices: the label that a text block containing one gets, the words by which it differs from similar
#: notices and which must stand there consecutively, and its text.
TEMPLATES = [
    ("mit", [], "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights "
     "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
     "whom the Software is furnished to do so, subject to the following conditions"),
    ("apache-2", ["apache"], "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
     "required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
     "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
     "governing permissions and limitations under the License."),
    *((f"{short}-{version}", [_GNU[short], f"version {version}"], _GNU_NOTICE.format(_GNU[short], version))
      for short, version in (("gpl", 2), ("gpl", 3), ("lgpl", 3), ("agpl", 3))),
    ("mpl-2", ["mozilla"], "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
     "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("bsd", [], "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
     "conditions and the following disclaimer."),
    ("unlicense", [], "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
     "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
     "purpose, commercial or non-commercial, and by any means."),
]
#: The share of a template's distinct words that a block must hold.
CONTAINMENT = 0.95


def phrase_places(tokens: Column, phrase: str) -> Column:
    """The word positions, from 0, at which the phrase's words stand consecutively."""
    first, *rest = phrase.split(" ")

    def stands(at: Column) -> Column:
        fits = F.get(tokens, at) == first
        for i, word in enumerate(rest, 1):
            fits = fits & F.coalesce(F.get(tokens, at + i) == word, F.lit(False))
        return fits

    rarest = max([first, *rest], key=len)
    return F.when(F.array_contains(tokens, rarest), F.filter(F.sequence(F.lit(0), F.size(tokens) - 1), stands)).otherwise(
        F.array().cast("array<int>"))


def spaced(tokens: Column) -> Column:
    """The words with a blank before and after each."""
    return F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))


def _template_words(templates: list[tuple[str, list[str], str]]) -> list[tuple[str, list[str], list[str]]]:
    return [(label, own, sorted(set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())))) for label, own, text in templates]


def _needed(size: int, containment: float) -> int:
    return math.ceil(containment * size - 1e-9)


def template_blocks(documents: DataFrame, frequency: dict[str, int], id_col: str = "doc_id", text_col: str = "text",
                    templates: list[tuple[str, list[str], str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """(id, text_hash, start, label, contained): every block that holds enough of a template's words.

    Blocks are runs of words, whatever lines they stand on. They overlap so that any run as long as the
    longest template lies within one.

    An exact containment join. Words are ordered by ``frequency``, the number of documents that hold
    them, rarest first. A block that holds ``needed`` of a template's words must hold one of its rarest
    ``size - needed + 1`` (prefix filter), must have that many words (length filter), and the places of
    a common word in both orders must leave room for the rest (positional filter). What passes is
    verified, with the words that tell it from similar templates. Only blocks' words that occur in templates take part, since no other can be shared.
    """
    vocabulary = sorted({w for *_, tokens in _template_words(templates) for w in tokens},
                        key=lambda w: (frequency.get(w, 0), w))
    rank = {w: i for i, w in enumerate(vocabulary)}
    entries = []
    for label, own, tokens in _template_words(templates):
        ordered = sorted(tokens, key=rank.__getitem__)
        needed = _needed(len(ordered), containment)
        entries += [(w, i, label, own, needed, ordered) for i, w in enumerate(ordered[:len(ordered) - needed + 1])]
    index = documents.sparkSession.createDataFrame(
        entries, "token string, place int, label string, own array<string>, needed int, template array<string>")
    # a cheap test that whole texts must pass before they are cut into blocks
    rare = "(?i)" + "|".join(sorted({re.escape(e[0]) for e in entries}))
    length = max(len(re.findall(r"\w+", text)) for *_, text in templates)
    texts = documents.where(F.col(text_col).rlike(rare)).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), words(F.col(text_col)).alias("tokens"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("tokens"), F.lit(1)), F.lit(length))
    blocks = texts.select("id", "text_hash", F.explode(F.transform(starts, lambda start: F.struct(
        start.alias("start"), F.slice("tokens", start, 2 * length).alias("tokens")))).alias("block"))
    shared = F.array_intersect(F.array(*map(F.lit, vocabulary)), F.col("block.tokens"))  # keeps the first array's order
    blocks = blocks.select("id", "text_hash", "block.start", shared.alias("shared"), spaced(F.col("block.tokens")).alias("block"))
    fewest = min(e[4] for e in entries)
    tokens = blocks.where(F.size("shared") >= fewest).select("*", F.posexplode_outer("shared").alias("at", "token"))
    common = F.size(F.array_intersect("template", "shared"))
    room = F.least("at", "place") + 1 + F.least(F.size("shared") - F.col("at") - 1, F.size("template") - F.col("place") - 1)
    return (
        tokens.join(F.broadcast(index), "token")  # at most all words of the templates
        .where(F.size("shared") >= F.col("needed")).where(room >= F.col("needed"))
        .where(common >= F.col("needed"))
        .where(F.forall("own", lambda phrase: F.col("block").contains(F.concat(F.lit(" "), phrase, F.lit(" ")))))
        .select("id", "text_hash", "start", "label", (common / F.size("template")).alias("contained")).distinct()
    )


def scan_licences(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: list[tuple[str, list[str], str]] = TEMPLATES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """One row per document with the licences it names.

    ``n_words``; ``n_base``, the places of all phrases, with ``first_word`` and ``last_word``, the
    smallest and largest word position among them (null without any); ``base_labels`` and ``labels``,
    sorted arrays, the latter with those of other names and matching templates; ``score``, 1 where a phrase or name stands, else
    the largest share of a template found in one block, else 0. Null and blank texts have none.
    """
    vocabulary = sorted({w for *_, tokens in _template_words(templates) for w in tokens})
    tokens = F.col("tokens")
    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), words(F.col(text_col)).alias("tokens"))
    places = [phrase_places(tokens, phrase) for phrase in phrases]
    by_label: dict[str, list[str]] = {}
    for name, label in NAMES.items():
        by_label.setdefault(label, []).append(name)
    text = F.col("spaced")
    named = F.array_compact(F.array(*(
        F.when(reduce(or_, (text.contains(f" {name} ") for name in names)), F.lit(label)) for label, names in by_label.items())))
    profile = materialise(texts.withColumn("spaced", spaced(tokens)).select(
        "id", "text_hash", F.size(tokens).cast("bigint").alias("n_words"), F.array(*places).alias("places"),
        F.array_intersect(F.array(*map(F.lit, vocabulary)), tokens).alias("present"),
        named.alias("named")), "licence-words")
    counted = profile.select(F.explode("present").alias("word")).groupBy("word").count().collect()  # template words only
    blocks = template_blocks(documents, {r["word"]: r["count"] for r in counted}, id_col, text_col, templates, containment)
    found = blocks.groupBy(F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        F.collect_set("label").alias("found"), F.max("contained").alias("contained"))
    labels = F.filter(F.array(*(F.when(F.size(F.col("places")[i]) > 0, F.lit(label)) for i, label in enumerate(phrases.values()))),
                      lambda label: label.isNotNull())
    none = F.array().cast("array<string>")
    same = profile["id"].eqNullSafe(found["found_id"]) & (profile["text_hash"] == found["found_hash"])
    return profile.withColumn("base", F.array_sort(F.array_distinct(labels))).withColumn("all", F.flatten("places")).join(
        found, same, "left").select(
        F.col("id").alias(id_col), "n_words", F.size("all").cast("bigint").alias("n_base"),
        F.array_min("all").cast("bigint").alias("first_word"), F.array_max("all").cast("bigint").alias("last_word"),
        F.col("base").alias("base_labels"),
        F.array_sort(F.array_union(F.array_union("base", "named"), F.coalesce("found", none))).alias("labels"),
        F.when((F.size("all") > 0) | (F.size("named") > 0), 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, as comma-joined labels."""
    found = scan_licences(read_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
