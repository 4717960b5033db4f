"""Ingest API validation against a plain-Python model of the rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd
import pytest

from sessionflow.operators import api

CLOCK = dt.datetime(2026, 6, 1, 12, 0, 0, 123000, tzinfo=dt.timezone.utc)
CLOCK_MS = 1780315200123
ALLOWED = {"view", "addtocart", "transaction"}


def _whole(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and v == math.floor(v) and abs(v) < 9.2e18 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if -(2**63) <= n < 2**63 else None
    return None


def model_event(obj, clock_ms):
    """Python model: (normalized event, reasons) for one parsed event object."""
    if not isinstance(obj, dict):
        return None, ["not an object"]
    reasons = []
    user, item = _whole(obj.get("user_id")), _whole(obj.get("item_id"))
    if user is None:
        reasons.append("user")
    if item is None:
        reasons.append("item")
    et = obj.get("event_type")
    if not (isinstance(et, str) and et in ALLOWED):
        reasons.append("type")
    ts = obj.get("timestamp")
    if ts is None or ts is False or ts == "" or (not isinstance(ts, bool) and isinstance(ts, (int, float)) and ts == 0):
        ts = clock_ms
    else:
        ts = _whole(ts)
        if ts is None:
            reasons.append("time")
    sid = obj.get("session_id")
    if sid is not None and not isinstance(sid, str):
        reasons.append("session")
    return (user, item, et if isinstance(et, str) else None, ts, sid if isinstance(sid, str) else None), reasons


def parse(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def requests_df(spark, bodies, route="/ingest"):
    rows = [(i, CLOCK, route, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp, route string, body string")


BASE_EVENT = {"user_id": 1, "item_id": 2, "event_type": "view", "timestamp": 1700000000000}


def variant(**change):
    body = dict(BASE_EVENT)
    for k, v in change.items():
        if v is KeyError:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


# Request bodies below are made up for the test, each breaking one rule of the event contract.
CASES = [
    (variant(), True, 1700000000000),
    (variant(timestamp=KeyError), True, CLOCK_MS),
    (variant(timestamp=None), True, CLOCK_MS),
    (variant(timestamp=0), True, CLOCK_MS),
    (variant(timestamp=-1), True, -1),
    (variant(event_type="VIEW"), False, None),
    (variant(event_type="page_view"), False, None),
    (variant(event_type=" view"), False, None),
    (variant(user_id=KeyError), False, None),
    (variant(user_id=None), False, None),
    (variant(user_id="7"), True, None),
    (variant(user_id=7.0), True, None),
    (variant(user_id=7.5), False, None),
    (variant(user_id="abc"), False, None),
    (variant(user_id=3000000000), True, None),
    (variant(session_id=5), False, None),
    (variant(session_id="abc"), True, None),
    (variant(referrer="x"), True, None),
    ("not json", False, None),
    ("", False, None),
    ("[1, 2]", False, None),
]


@pytest.mark.parametrize("body,accepted,ts", CASES)
def test_single_event_rules(spark, body, accepted, ts):
    req = requests_df(spark, [body])
    verdict = api.validate_schema(req).first()
    assert verdict.accepted is accepted
    assert (len(verdict.reasons) == 0) is accepted
    result = api.ingest_events(req)
    assert result.accepted.count() == int(accepted)
    assert result.rejected.count() == int(not accepted)
    if accepted and ts is not None:
        assert result.accepted.first().timestamp == ts


def test_bulk_all_or_nothing(spark):
    # Made-up envelopes: valid, one bad event, empty, missing list, null list, truncated, not an object.
    good = json.dumps({"events": [BASE_EVENT, dict(BASE_EVENT, user_id=9)]})
    mixed = json.dumps({"events": [BASE_EVENT, dict(BASE_EVENT, event_type="VIEW")]})
    bodies = [good, mixed, '{"events": []}', "{}", '{"events": null}', '{"events": [1', "[]"]
    out = api.ingest_bulk(requests_df(spark, bodies, "/ingest/bulk"))
    rows = sorted((r.request_id, r.position, r.user_id) for r in out.accepted.collect())
    assert rows == [(0, 0, 1), (0, 1, 9)]
    assert sorted(tuple(r) for r in out.counts.collect()) == [(0, 2), (2, 0)]
    assert sorted(r.request_id for r in out.rejected.collect()) == [1, 3, 4, 5, 6]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_python_model(spark, data_root, folder):
    reqs = spark.read.parquet(f"{data_root}/{folder}/ingest_requests.parquet")
    pdf = reqs.toPandas()
    expected_single, expected_bulk, expected_reject = {}, {}, set()
    for r in pdf.itertuples(index=False):
        clock = None if pd.isna(r.received_at) else int(pd.Timestamp(r.received_at).value // 1_000_000)
        doc = parse(r.body)
        if r.route == "/ingest":
            ev, reasons = model_event(doc, clock)
            if reasons:
                expected_reject.add(r.request_id)
            else:
                expected_single[r.request_id] = ev
        elif r.route == "/ingest/bulk":
            items = doc.get("events") if isinstance(doc, dict) else None
            if not isinstance(items, list):
                continue
            checked = [model_event(e, clock) for e in items]
            if all(not reasons for _, reasons in checked):
                for pos, (ev, _) in enumerate(checked):
                    expected_bulk[(r.request_id, pos)] = ev
    single = api.ingest_events(reqs)
    got_single = {r.request_id: (r.user_id, r.item_id, r.event_type, r.timestamp, r.session_id)
                  for r in single.accepted.collect()}
    assert got_single == expected_single
    assert {r.request_id for r in single.rejected.collect()} == expected_reject
    verdicts = {r.request_id: (r.accepted, len(r.reasons)) for r in api.validate_schema(reqs).collect()}
    assert {k for k, (ok, _) in verdicts.items() if ok} == set(expected_single)
    assert {k for k, (ok, n) in verdicts.items() if not ok and n > 0} == expected_reject
    got_bulk = {(r.request_id, r.position): (r.user_id, r.item_id, r.event_type, r.timestamp, r.session_id)
                for r in api.ingest_bulk(reqs).accepted.collect()}
    assert got_bulk == expected_bulk


def test_outcomes_add_up(spark, sf001):
    reqs = spark.read.parquet(f"{sf001}/ingest_requests.parquet")
    out = {(r.route, r.accepted): (r.requests, r.events) for r in api.ingest_outcomes(reqs).collect()}
    assert sum(v[0] for v in out.values()) == reqs.count()
    assert out[("/ingest", True)][1] == api.ingest_events(reqs).accepted.count()
    assert out[("/ingest/bulk", True)][1] == api.ingest_bulk(reqs).accepted.count()
    assert out[("/ingest", False)][1] == 0


def test_type_and_time_views(spark):
    bodies = [variant(), variant(event_type="VIEW"), variant(event_type=3), variant(timestamp=False),
              variant(timestamp=""), variant(timestamp="abc"), variant(timestamp="17"), "oops"]
    req = requests_df(spark, bodies)
    assert [r.type_ok for r in api.validate_event_type(req).orderBy("request_id").collect()] == [
        True, False, False, True, True, True, True]
    assert [r.timestamp for r in api.default_timestamp(req).orderBy("request_id").collect()] == [
        1700000000000, 1700000000000, 1700000000000, CLOCK_MS, CLOCK_MS, None, 17]
