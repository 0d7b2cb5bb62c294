"""Find licence texts and licence notes in documents.

Each template is a run of words.  Its rarest word, by the number of documents
that hold it, is the key under which it is looked up.  Where a document has that
word, the template's other words are looked for at their places relative to it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.tables import read_documents, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: A longer template counts from this share of its words on, weighted by their rarity.
MIN_SHARE = 0.8


class Template(NamedTuple):
    label: str
    text: str
    key_phrase: str = ""  # words that must stand in a match; empty: the whole template
    base: bool = False


TEMPLATES = [
    Template("mit", "under the mit license", base=True),
    Template("apache-2", "apache license version 2", base=True),
    Template("cc-by-nc", "cc by nc", base=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person"),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance", "apache license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    Template("cc0", "dedicated to the public domain under cc0", "cc0"),
    Template("agpl", "gnu affero general public license"),
    Template("bsd", "bsd 2 clause license"),
    Template("bsd", "bsd 3 clause license"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-sa", "creative commons attribution sharealike"),
    Template("epl", "eclipse public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]
#: Labels of short identifiers, as they stand in a source file's licence line.
IDENTIFIERS = {
    "agpl 3 0": "agpl", "apache 2 0": "apache-2", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "cc by 4 0": "cc-by", "cc by sa 4 0": "cc-by-sa",
    "cc0 1 0": "cc0", "epl 2 0": "epl", "gpl 2 0": "gpl", "gpl 3 0": "gpl", "isc": "isc", "lgpl 2 1": "lgpl", "lgpl 3 0": "lgpl", "mit": "mit",
    "mpl 2 0": "mpl-2", "unlicense": "unlicense",
}
TEMPLATES += [Template(label, f"spdx license identifier {name}") for name, label in IDENTIFIERS.items()]


def words_of(text: str) -> list[str]:
    return WORD.findall(text.translate(CAPITALS) if not text.isascii() else text.lower())


def word_rarity(documents: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each template word over all documents."""
    vocabulary = frozenset(w for t in TEMPLATES for w in t.text.split())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = dict.fromkeys(vocabulary, 0) | {"": 0}
        for batch in batches:
            total[""] += len(batch)
            for text in batch.column(1):
                for w in vocabulary.intersection(words_of(text.as_py())):
                    total[w] += 1
        yield pa.RecordBatch.from_arrays([pa.array(total.keys()), pa.array(total.values(), pa.int64())], ["word", "n"])

    rows = documents.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()  # one row for each template word
    n = {r["word"]: r["n"] for r in rows}
    return {w: math.log((1 + n.get("", 0)) / (1 + n.get(w, 0))) + 1 for w in vocabulary}


class Match(NamedTuple):
    label: str
    start: int  # in words
    score: float
    base: bool


class LicenseIndex:
    """Templates by their rarest word and its place in them."""

    def __init__(self, rarity: dict[str, float]):
        self.rarity, self.entries = rarity, {}
        for t in TEMPLATES:
            words = t.text.split()
            # A long template has three keys, so that one changed word does not hide it.
            places = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))[: 1 if t.base else 3]
            for at in places:
                self.entries.setdefault(words[at], []).append((at, words, t))

    def matches(self, words: list[str]) -> list[Match]:
        found = {}
        for i, word in enumerate(words):
            for at, wanted, t in self.entries.get(word, ()):
                start = i - at
                here = words[max(0, start) : start + len(wanted)]
                if t.base:
                    if start >= 0 and here == wanted:
                        found[t, start] = Match(t.label, start, 1.0, True)
                    continue
                agreeing = sum(self.rarity[w] for k, w in enumerate(wanted) if 0 <= start + k < len(words) and words[start + k] == w)
                share = agreeing / sum(self.rarity[w] for w in wanted)
                if share >= MIN_SHARE and f" {t.key_phrase or t.text} " in f" {' '.join(here)} ":
                    found[t, start] = Match(t.label, max(0, start), share, False)
        return sorted(found.values(), key=lambda m: (m.start, m.label))


def find_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, matches``: every place of a template, by its start in words. Null and empty texts have none."""
    docs = texts(documents)
    rarity = word_rarity(docs)
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("score", pa.float64()), ("base", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(rarity)
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                sizes.append(len(words))
                found.append([m._asdict() for m in index.matches(words)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "matches"])

    return docs.mapInArrow(scan, "doc_id long, n_words long, matches array<struct<label: string, start: long, score: double, base: boolean>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or holds."""
    base = "filter(matches, m -> m.base)"
    return find_licenses(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        f"cast(size({base}) as long) as n_base",
        f"array_min({base}.start) as first_word",
        f"array_max({base}.start) as last_word",
        f"array_join(array_sort(array_distinct({base}.label)), ',') as base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') as labels",
        "coalesce(array_max(matches.score), 0D) as score",
    )
