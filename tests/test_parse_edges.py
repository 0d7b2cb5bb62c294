"""How odd log texts are parsed and routed.  Every value here is made up for the test."""

from __future__ import annotations

import datetime as dt

from shopmetrics.operators import logs as L
from shopmetrics.sources.tables import SCHEMAS

ARRIVAL = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)

# (value, route, reason, mid, ts)
CASES = [
    ('{"common":{"mid":"m","uid":"u"},"start":{},"ts":1}', "start", None, "m", 1),
    ('{"common":{"mid":"m"},"start":{},"ts":"42"}', "start", None, "m", 42),
    ('{"common":{"mid":"m"},"start":{},"ts":"-5"}', "start", None, "m", -5),
    ('{"common":{"mid":"m"},"start":{},"ts":1.5}', "start", "no_ts", "m", None),
    ('{"common":{"mid":"m"},"start":{},"ts":true}', "start", "no_ts", "m", None),
    ('{"common":{"mid":"m"},"start":{},"ts":"12a"}', "start", "no_ts", "m", None),
    ('{"common":{"mid":"m"},"start":{},"ts":99999999999999999999}', "start", "no_ts", "m", None),
    ('{"common":{"mid":"m"},"start":{}}', "start", "no_ts", "m", None),
    ('{"common":{"mid":""},"start":{},"ts":1}', "start", "no_mid", "", 1),
    ('{"common":{"mid":null},"start":{},"ts":1}', "start", "no_mid", None, 1),
    ('{"common":"not an object","start":{},"ts":1}', "start", "no_mid", None, 1),
    ('{"common":[1,2],"start":{},"ts":1}', "start", "no_mid", None, 1),
    ('{"common":{"mid":7},"start":{},"ts":1}', "start", None, "7", 1),
    ('{"common":{"mid":"m "},"start":{},"ts":1}', "start", None, "m ", 1),
    ('{"common":{"mid":"m"},"start":null,"ts":1}', "event", None, "m", 1),
    ('{"common":{"mid":"m"},"page":"odd","ts":1}', "event", None, "m", 1),
    ('{"ts":1,"start":{},"common":{"mid":"m"}}', "start", None, "m", 1),
    ('  {"common":{"mid":"m"},"start":{},"ts":1}  ', "start", None, "m", 1),
    ("{}", "event", None, None, None),
    ("{'common':{'mid':'m'},'start':{},'ts':1}", "reject", "bad_json", None, None),
    ('{"common":{"mid":"m"},"start":{},"ts":1', "reject", "bad_json", None, None),
    ('{"start":{}} trailing', "reject", "bad_json", None, None),
    ('{"a":1}{"b":2}', "reject", "bad_json", None, None),
    ('{"start":{}}]', "reject", "bad_json", None, None),
    ('{"a":1},{"b":2}', "reject", "bad_json", None, None),
    ('{"a":1},{"b":2}]', "reject", "bad_json", None, None),
    ('{"a":1}],[{"b":2}', "reject", "bad_json", None, None),
    ('{"common":{"mid":"m"},"start":{},"ts":9223372036854775807}', "start", "future_ts", "m", 2**63 - 1),
    ('{"common":{"mid":"m"},"start":{},"ts":-9223372036854775807}', "start", "no_ts", "m", 1 - 2**63),
    ('{"common":{"mid":"m"},"start":{},"ts":-100000000000000000}', "start", "no_ts", "m", -(10**17)),
    ("[]", "reject", "bad_json", None, None),
    ("null", "reject", "bad_json", None, None),
    ("", "reject", "bad_json", None, None),
    ("ping", "reject", "bad_json", None, None),
    ("<html>502 Bad Gateway</html>", "reject", "bad_json", None, None),
    (None, "reject", "bad_json", None, None),
]


def test_odd_texts_route_and_parse(spark):
    rows = [("t", 0, i, None, value, ARRIVAL) for i, (value, *_rest) in enumerate(CASES)]
    parsed = L.parse_records(spark.createDataFrame(rows, SCHEMAS["log_records"])).orderBy("offset").collect()
    got = [(r.route, r.reason, r.mid, r.ts) for r in parsed]
    assert got == [tuple(c[1:]) for c in CASES]


def test_launches_with_odd_texts_have_days(spark):
    rows = [("t", 0, i, None, value, ARRIVAL) for i, (value, *_rest) in enumerate(CASES)]
    records = spark.createDataFrame(rows, SCHEMAS["log_records"])
    valid = sum(route == "start" and reason is None for _, route, reason, *_ in CASES)
    assert sum(r.dt.startswith(("1970", "1969")) for r in L.launches(records).collect()) == valid
    times = L.with_launch_times(L.parse_records(records)).collect()
    assert sum(r.dt is not None for r in times) == valid


def test_text_is_kept_exactly(spark):
    value = '{"common":{"mid":"m","md":"Lumo Ｘ3 Pro","ba":"é\\u00e9"},"start":{},"ts":1}'
    recs = spark.createDataFrame([("t", 0, 0, None, value, ARRIVAL)], SCHEMAS["log_records"])
    row = L.parse_logs(recs).collect()[0]
    assert (row.md, row.ba, row.has_start) == ("Lumo Ｘ3 Pro", "éé", True)


def test_only_texts_that_can_have_a_start_member_are_parsed_for_launches(spark):
    values = [
        '{"common":{"mid":"m"},"page":{"page_id":"home"},"ts":1}',
        '{"common":{"mid":"m"},"start":{},"ts":1}',
        '{"common":{"mid":"m"},"\\u0073tart":{},"ts":1}',
        '{"common":{"mid":"m"},"page":{"page_id":"start"},"ts":1}',
        None,
    ]
    records = spark.createDataFrame([("t", 0, i, None, v, ARRIVAL) for i, v in enumerate(values)], SCHEMAS["log_records"])
    assert sorted(r.offset for r in L.may_be_launches(records).collect()) == [1, 2, 3]
    assert sorted(r.offset for r in L.launches(records).collect()) == [1, 2]
