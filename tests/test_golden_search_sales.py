"""Hand-worked answers for document search, sales breakdowns, map bands and
read positions.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopmetrics.functions import text as TX
from shopmetrics.operators import offsets as OF
from shopmetrics.operators import sales as SA
from shopmetrics.operators import search as S
from shopmetrics.sources.tables import SCHEMAS

ANN, BO = (1, "ann lee"), (2, "bo chen")
DOCS = [
    (1, "Red Harbor", 8.5, [ANN, BO]),
    (2, "the red-red line", 8.5, [ANN]),
    (3, "bored at sea", 9.0, [ANN]),
    (4, "red dust", 7.0, [(1, "Ann Lee")]),
    (5, "red moon", None, [ANN]),
    (6, "red sky", 6.0, []),
    (7, None, 5.0, None),
]


def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMAS["movie_docs"])


def test_search_ranks_pages_and_highlights(spark):
    got = [tuple(r) for r in S.search(docs(spark), "red", "ann lee").collect()]
    assert got == [
        (1, 1, "Red Harbor", 8.5, "<em>Red</em> Harbor"),
        (2, 2, "the red-red line", 8.5, "the <em>red</em>-<em>red</em> line"),
        (3, 5, "red moon", None, "<em>red</em> moon"),
    ]
    page = [(r.rank, r.id) for r in S.search(docs(spark), "red", "ann lee", offset=1, size=1).collect()]
    assert page == [(2, 2)]
    assert S.search_total(docs(spark), "red", "ann lee").collect()[0].hits == 3


def test_tokens_not_substrings(spark):
    rows = [(1, "bored"), (2, "redder"), (3, "reds"), (4, "Red"), (5, "RED"), (6, "red-red"), (7, None), (8, "花red")]
    df = spark.createDataFrame(rows, "id long, name string")
    hits = sorted(r.id for r in df.where(TX.shares_token(F.col("name"), " RED ")).collect())
    assert hits == [4, 5, 6, 8]
    assert df.where(TX.shares_token(F.col("name"), "--")).count() == 0


def test_han_characters_are_single_tokens(spark):
    df = spark.createDataFrame([(1, "花山花花"), (2, "城山")], "id long, name string")
    assert sorted(r.id for r in df.where(TX.shares_token(F.col("name"), "花")).collect()) == [1]
    got = df.select(TX.highlight(F.col("name"), "花").alias("h")).orderBy("h").collect()
    assert [r.h for r in got] == ["<em>花</em>山<em>花</em><em>花</em>", "城山"]


def test_term_filter_is_exact(spark):
    assert sorted(r.id for r in S.term_filter(docs(spark), "ann lee").collect()) == [1, 2, 3, 5]


def test_sort_hits_is_a_total_order(spark):
    ranked = [(r["rank"], r.id) for r in S.sort_hits(docs(spark)).orderBy("rank").collect()]
    assert ranked == [(1, 3), (2, 1), (3, 2), (4, 4), (5, 6), (6, 7), (7, 5)]


def test_pages_neither_overlap_nor_skip(spark):
    pages = [S.paginate(docs(spark), o, 3).collect() for o in (0, 3, 6)]
    ids = [r.id for p in pages for r in p]
    assert ids == [3, 1, 2, 4, 6, 7, 5]


def test_upsert_takes_latest_change_whole(spark):
    at = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    changes = spark.createDataFrame(
        [
            (10, 3, "red sea", 9.5, [ANN], at),
            (11, 3, "old title", 1.0, [ANN], at - dt.timedelta(minutes=1)),
            (12, 8, "new red", None, None, at),
            (13, 8, "new red", None, None, at),
        ],
        SCHEMAS["movie_doc_changes"],
    )
    snap = S.upsert(docs(spark), changes)
    assert snap.count() == 8
    top = S.search(snap, "red", "ann lee").collect()
    assert [r.id for r in top][:1] == [3]
    again = S.upsert(snap, changes)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, snap.collect()))
    asked = S.get_documents(docs(spark), changes)
    assert sorted(r.id for r in asked.collect()) == [3]


def test_age_bands_and_shares(spark):
    rows = [(19,), (20,), (30,), (31,), (None,)]
    m = spark.createDataFrame(rows, "user_age int")
    got = {r.name: (r.value, r.share) for r in SA.by_age(m).collect()}
    assert got == {"under 20": (1, 0.2), "20 to 30": (2, 0.4), "over 30": (1, 0.2), "unknown": (1, 0.2)}
    empty = {r.name: (r.value, r.share) for r in SA.by_age(m.where("false")).collect()}
    assert empty == {"under 20": (0, None), "20 to 30": (0, None), "over 30": (0, None)}


def test_gender_split(spark):
    m = spark.createDataFrame([("M",), ("F",), ("F",), (None,), ("x",)], "user_gender string")
    got = {r.name: r.value for r in SA.by_gender(m).collect()}
    assert got == {"male": 1, "female": 2, "unknown": 2}


def test_leap_day_birthday(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2021, 2, 28)), (dt.date(2000, 2, 29), dt.date(2024, 2, 28)),
         (dt.date(2000, 3, 1), dt.date(2021, 2, 28))],
        "b date, d date",
    )
    assert [r.a for r in df.select(SA.age_on(F.col("b"), F.col("d")).alias("a")).collect()] == [21, 23, 20]


def test_region_bands(spark):
    df = spark.createDataFrame([(i, str(i), v) for i, v in enumerate([0, 99, 100, 599, 600])], "province_id long, name string, value long")
    assert [r.band for r in SA.region_bands(df).orderBy("province_id").collect()] == [1, 1, 2, 6, 7]


def test_sale_detail_drops_orphans_and_copies(spark):
    t = dt.datetime(2026, 6, 2, 10, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame(
        [(1, 100, 7, Decimal("2.50"), 3, t), (1, 100, 7, Decimal("2.50"), 3, t), (2, 999, 7, Decimal("1.00"), 1, t),
         (3, 100, 999, Decimal("1.00"), 1, t)],
        SCHEMAS["order_details"],
    )
    orders = spark.createDataFrame([(100, 5, 11, "1002", t, None)], SCHEMAS["shop_orders"])
    users = spark.createDataFrame([(5, 2, dt.date(2000, 6, 3), "F", t)], SCHEMAS["shop_users"])
    skus = spark.createDataFrame([(7, 1, "Red kettle", Decimal("3.00"), 9, "home", "c2", None)], SCHEMAS["skus"])
    rows = SA.sale_detail(lines, orders, users, skus).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.order_amount, r.user_age, r.dt, r.region_id) == (Decimal("7.50"), 25, "2026-06-02", 11)


def test_offsets_read_and_commit(spark):
    t = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    recs = spark.createDataFrame([("t", 0, i, None, "{}", t) for i in range(5)], SCHEMAS["log_records"])
    marks = spark.createDataFrame([("t", 0, 3), ("stale", 0, 9)], SCHEMAS["offset_marks"])
    assert sorted(r.offset for r in OF.read_from_offsets(recs, marks).collect()) == [3, 4]
    nxt = {(r.topic, r.partition): r.next_offset for r in OF.next_marks(recs, marks).collect()}
    assert nxt == {("t", 0): 5, ("stale", 0): 9}
    after = spark.createDataFrame([(t_, p, o) for (t_, p), o in nxt.items()], SCHEMAS["offset_marks"])
    assert OF.read_from_offsets(recs, after).count() == 0
    no_marks = spark.createDataFrame([], SCHEMAS["offset_marks"])
    assert OF.read_from_offsets(recs, no_marks).count() == 5


def test_salted_join_equals_plain_join(spark):
    from shopmetrics.operators.joins import salted_join, top_keys

    # Made-up lines where key 1 holds most rows, plus a key with no match.
    lines = spark.createDataFrame([(i, 1 if i % 3 else (i % 7) + 2) for i in range(600)] + [(999, 42)], "line long, k long")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(1, 10)], "k long, name string")
    hot = top_keys(lines, "k", k=2)
    assert {r.k for r in hot.collect()} <= {1, 2, 3, 4, 5, 6, 7, 8}
    salted = salted_join(lines, dim, "k", hot, salt_from=["line"], salts=8)
    plain = lines.join(dim, "k")
    assert sorted(map(tuple, salted.select("line", "k", "name").collect())) == sorted(
        map(tuple, plain.select("line", "k", "name").collect())
    )


def test_deep_pages_come_from_the_global_ranking(spark, monkeypatch):
    from shopmetrics.operators import ranking

    shallow = [(r["rank"], r.id) for r in S.paginate(docs(spark), 2, 3).orderBy("rank").collect()]
    monkeypatch.setattr(ranking, "TOP_K_ROWS", 2)
    deep = [(r["rank"], r.id) for r in S.paginate(docs(spark), 2, 3).orderBy("rank").collect()]
    assert deep == shallow == [(3, 2), (4, 4), (5, 6)]


def test_global_rank_matches_a_python_sort(spark):
    import random

    from shopmetrics.operators.ranking import global_rank

    rnd = random.Random(11)
    # Made-up scores with many ties and some nulls, spread over several partitions.
    rows = [(i, rnd.choice([None, 1.0, 2.5, 2.5, 7.0, 9.9])) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, doubanScore double").repartition(7)
    got = {r.id: r["rank"] for r in global_rank(df, S.score_order()).collect()}
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert got == {row[0]: i + 1 for i, row in enumerate(ordered)}
