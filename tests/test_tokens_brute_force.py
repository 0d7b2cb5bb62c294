"""Token matching and highlighting against a plain-Python brute force over
every title and product name of the sf0.01 tables."""

from __future__ import annotations

import pytest
import regex
from pyspark.sql import functions as F

from shopmetrics.functions import text as TX
from shopmetrics.sources.tables import read_table

# A Han character, or a run of letters and digits that are not Han.
TOKEN = regex.compile(r"\p{Han}|[[\p{L}\p{N}]--\p{Han}]+", regex.V1)


def py_tokens(text):
    return [] if text is None else [t.lower() for t in TOKEN.findall(text)]


def py_highlight(text, q):
    wanted = set(py_tokens(q))
    out, end = [], 0
    for m in TOKEN.finditer(text):
        out.append(text[end : m.start()])
        tok = m.group(0)
        out.append(f"<em>{tok}</em>" if tok.lower() in wanted else tok)
        end = m.end()
    out.append(text[end:])
    return "".join(out)


@pytest.mark.parametrize("q", ["red", "Blue", "花", "night 花", "storm-harbor", "2"])
def test_movie_titles(spark, sf01, q):
    docs = read_table(spark, sf01, "movie_docs").select("id", "name")
    got = {
        r.id: r.h
        for r in docs.where(TX.shares_token(F.col("name"), q)).select("id", TX.highlight(F.col("name"), q).alias("h")).collect()
    }
    qs = set(py_tokens(q))
    want = {r.id: py_highlight(r.name, q) for r in docs.collect() if qs & set(py_tokens(r.name))}
    assert got == want


@pytest.mark.parametrize("q", ["red", "Phone", "超长款", "serum 120"])
def test_product_names(spark, sf01, q):
    skus = read_table(spark, sf01, "skus").select("sku_id", "sku_name")
    got = {r.sku_id for r in skus.where(TX.shares_token(F.col("sku_name"), q)).collect()}
    qs = set(py_tokens(q))
    want = {r.sku_id for r in skus.collect() if qs & set(py_tokens(r.sku_name))}
    assert got == want
