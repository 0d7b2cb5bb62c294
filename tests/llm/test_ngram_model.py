"""The n-gram model and the counts of the quality rules against plain-Python versions.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopmetrics.llm import ngram_model, quality_rules

SCHEMA = "doc_id long, text string, lang string, chars long, loss string, block int"


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    long = " ".join(rnd.choices(["the", "cat", "sat", "été", "漢字", "on", "😀", "MAT.", "a#b", "x|y"], k=3000))
    odd = [None, "", " \n\t ", "a", "a a a a", "one two three\none two three\n\none two three ", "x\vy\fz\x1cw\x85q", "#*$%&|<>"]
    return odd + [" ".join(rnd.choices(long.split(), k=rnd.randint(1, 200))) for _ in range(60)] + [long, long, "a a a a"]


def plain_loss(text, learned):
    """The loss of ``text`` by a modified Kneser-Ney model of ``learned``, straight from its definition."""
    order, gap = ngram_model.ORDER, "\n" * ngram_model.ORDER
    counts = {order: Counter((gap + t)[i - order + 1 : i + 1] for t in learned for i in range(order, order + len(t)))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])
    cut, total, left = {}, defaultdict(int), defaultdict(float)
    for k, grams in counts.items():
        n1, n2, n3, n4 = (max(1, sum(n == i for n in grams.values())) for i in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        cut[k] = [0, *(min(max(d, 0.1), i) for i, d in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3), 1))]
        for gram, n in grams.items():
            total[gram[:-1]] += n
            left[gram[:-1]] += min(cut[k][min(n, 3)], n)

    def chance(gram):
        if not gram:
            return 1 / ngram_model.CHARACTERS
        shorter, before, n = chance(gram[1:]), gram[:-1], counts[len(gram)][gram]
        return (max(n - cut[len(gram)][min(n, 3)], 0) + left[before] * shorter) / total[before] if total[before] else shorter

    padded = gap + text
    return -sum(np.log(chance(padded[i - order + 1 : i + 1])) for i in range(order, len(padded)))


def test_losses_match_the_definition(spark, texts, monkeypatch):
    monkeypatch.setattr(ngram_model, "BLOCK_CHARS", 5000)
    monkeypatch.setattr(ngram_model, "SHARD_NGRAMS", 300)
    docs = spark.createDataFrame([(i % 50, t, "en", 3, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    learned = [t for t in texts if t][:50]
    model = ngram_model.ngram_model(spark.createDataFrame([(t,) for t in learned], "text string"))
    got = ngram_model.with_loss(docs.select("doc_id", "text"), model, ngram_model.all_chars(docs)).collect()
    want = [(i % 50, len(t or ""), plain_loss(t or "", [x for x in learned if ngram_model.half_of(x) != ngram_model.half_of(t or "")])) for i, t in enumerate(texts)]
    assert len(got) == len(want) and model.count() > 3
    for row, (doc_id, chars, loss) in zip(sorted(got), sorted(want)):
        assert (row["doc_id"], row["chars"]) == (doc_id, chars) and row["loss"] == pytest.approx(loss, rel=0.003, abs=0.01)


def test_rules_match_the_definition(spark, texts):
    rows = quality_rules.judge_documents(spark.createDataFrame([(i, t, "en" if i % 3 else None, 3, "x", 1) for i, t in enumerate(texts)], SCHEMA), spark.range(40).withColumnRenamed("id", "doc_id")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        times = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if times[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in quality_rules.COUNTS) == want
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (row["base_failed"] and row["kept"])


def test_rules_on_an_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert quality_rules.judge_documents(none, none).count() == 0


def test_a_block_is_scored_in_little_memory():
    rnd = np.random.default_rng(3)
    words = ["".join(map(chr, rnd.integers(97, 123, n))) for n in rnd.integers(2, 9, 3000)]
    texts = [" ".join(rnd.choice(words, 2000)) for _ in range(500)]
    tracemalloc.start()
    block = ngram_model.Block(texts, 5)
    grams, places = block.questions(30)
    losses = block.losses(np.zeros(len(grams), np.float32), np.ones(len(grams), np.float32))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert losses == pytest.approx([len(t) * np.log(ngram_model.CHARACTERS) for t in texts])
    assert peak < 40 * sum(map(len, texts)) and sorted(places) == list(range(len(grams)))


def test_places_are_sent_in_few_bytes():
    hashes = np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64)
    places = np.sort(ngram_model._places(hashes, 1))
    packed = ngram_model._packed_places(places)
    assert len(packed) < 4 * len(places) and (ngram_model._numbers(packed, np.uint64).cumsum() == places).all()
    assert len(ngram_model._numbers(ngram_model._packed_places(places[:0]), np.uint64)) == 0
