"""Visits, page steps, product views and returning users against reference SQL and plain Python."""

from __future__ import annotations

import json
import random

import pytest

from shopmetrics.operators import accounts
from shopmetrics.operators import behaviour as OB
from shopmetrics.operators import forecast
from shopmetrics.plans import behaviour as PB
from shopmetrics.plans import orders as PO
from shopmetrics.sources.tables import SCHEMAS
from tests import logs_fixture
from tests.conftest import assert_same_rows

CASES = [
    (PB.app_sessions, PB.APP_SESSIONS_SQL),
    (PB.page_flow, PB.PAGE_FLOW_SQL),
    (PB.sku_views_to_sales, PB.SKU_VIEWS_TO_SALES_SQL),
    (PB.user_retention, PB.USER_RETENTION_SQL),
    (PB.purchase_funnel, PB.PURCHASE_FUNNEL_SQL),
    (PO.bought_together, PO.BOUGHT_TOGETHER_SQL),
    (PO.sales_by_channel, PO.SALES_BY_CHANNEL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("gap_minutes", [1, 30, 90])
def test_visits_follow_their_definition(spark, gap_minutes):
    rnd, gap = random.Random(gap_minutes), gap_minutes * 60_000
    # Made-up records: a busy device and quiet ones, with equal times, pauses of just the gap and repeats.
    start = logs_fixture.ms(7, 9, 0)
    steps = [0, 1000, gap, gap + 1, gap - 1, 3_600_000, 7_200_000 + gap]
    rows, seen = [], {}
    for mid, n in (("a", 300), ("b", 20), ("c", 1)):
        at = start
        for _ in range(n):
            at += rnd.choice(steps)
            launch = rnd.random() < 0.2
            seen.setdefault((mid, at), [0, 0])[0 if launch else 1] += 1
            log = {"common": {"mid": mid}, "ts": at, **({"start": {}} if launch else {"page": {}})}
            rows.append(("app-log", 0, len(rows), None, json.dumps(log), logs_fixture.ARRIVAL.replace(year=2022)))
    want = []
    for (mid, at), (launches, events) in sorted(seen.items()):
        if launches or not want or want[-1][0] != mid or at - want[-1][2] > gap:
            want.append([mid, at, at, 0, 0])
        want[-1][2:] = at, want[-1][3] + launches, want[-1][4] + events
    rnd.shuffle(rows)
    got = OB.app_sessions(spark.createDataFrame(rows + rows[:50], SCHEMAS["log_records"]), gap).collect()
    assert sorted(map(list, got)) == want


def test_linked_accounts_follow_chains_of_any_length(spark):
    rnd = random.Random(3)
    # Made-up launches: a long chain in random order, random ties, a user with many devices, and devices without users.
    names = rnd.sample(range(1000, 2000), 60)
    rows = [(f"m{names[i + k]}", f"c{i}") for i in range(59) for k in (0, 1)]
    rows += [(f"r{rnd.randrange(80)}", f"u{rnd.randrange(70)}") for _ in range(90)] + [(f"h{i}", "hot") for i in range(50)]
    rows += [("alone", None), ("empty", ""), ("other", ""), ("u1", "m1000"), ("h1", None)]
    group = {mid: mid for mid, _ in rows}
    for a, b in [(a, b) for a, u in rows if u for b, v in rows if u == v]:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {m: new if g == old else g for m, g in group.items()}
    want = {
        (m, g, sum(x == g for x in group.values()), len({u for d, u in rows if u and group[d] == g}))
        for m, g in group.items()
    }
    got = accounts.linked_accounts(spark.createDataFrame(rows + rows[:40], "mid string, uid string")).collect()
    assert len(got) == len(group) and set(map(tuple, got)) == want


def test_forecast_beats_a_constant_guess(spark, sf01):
    rows = PB.return_forecast(spark, sf01).collect()
    q = sum(r["returned"] for r in rows) / len(rows)
    error = sum((r["score"] - r["returned"]) ** 2 for r in rows) / len(rows)
    assert len({r["mid"] for r in rows}) == len(rows) >= 300 and error <= 0.85 * q * (1 - q)


def test_forecast_ignores_what_arrives_later(spark):
    rnd = random.Random(8)
    # Made-up launches; the late ones tell of earlier days but arrive after the day of the forecast.
    known = [(f"m{rnd.randrange(90)}", day := f"2026-06-{rnd.randint(1, 21):02}", day) for _ in range(600)]
    late = [(f"m{rnd.randrange(120)}", f"2026-06-{rnd.randint(10, 28):02}", "2026-06-29") for _ in range(300)]
    before, after = (
        {r["mid"]: r for r in forecast.return_forecast(spark.createDataFrame(rows, "mid string, dt string, arrived string"), "2026-06-21").collect()}
        for rows in (known, known + late)
    )
    assert {m: r["score"] for m, r in before.items()} == {m: r["score"] for m, r in after.items()}
    again = {m for m, dt, _ in late if "2026-06-22" <= dt <= "2026-06-28"}
    assert {m for m, r in after.items() if r["returned"]} == again & set(after) and not any(r["returned"] for r in before.values())
