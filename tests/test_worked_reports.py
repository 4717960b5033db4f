"""Reports on one small lake whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from sessionflow.operators import reports, sessions
from sessionflow.schema import WAREHOUSE_SCHEMA

START = 1_780_272_000_000  # Monday, 1 June 2026, 00:00 UTC
MINUTE, DAY = 60_000, 1440
EVENTS = "user_id BIGINT, item_id BIGINT, timestamp BIGINT, session_id STRING, event_type STRING"

# User, item, minute and type. User 1 buys once before the cart addition and once after it.
ROWS = [
    (1, 10, 0, "view"), (1, 10, 0, "view"), (1, 10, 1, "transaction"), (1, 10, 2, "addtocart"), (1, 10, 4, "transaction"),
    (2, 20, 61, "view"), (2, 20, 62, "addtocart"), (1, 20, DAY, "view"), (1, 20, DAY + 1, "transaction"),
    (None, 30, 0, "view"), (3, 10, None, "View"),
]
JUNE_1, JUNE_2 = dt.date(2026, 6, 1), dt.date(2026, 6, 2)


@pytest.fixture(scope="module")
def lake(spark):
    rows = [(u, i, None if m is None else START + m * MINUTE, None, t) for u, i, m, t in ROWS]
    return spark.createDataFrame(rows, EVENTS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def at(minute):
    return dt.datetime(2026, 6, 1) + dt.timedelta(minutes=minute)


def test_flags_match_exact_types(lake):
    flags = sessions.event_flags(lake).where("item_id = 10 AND (user_id = 3 OR timestamp >= 1780272120000)")
    assert rows(flags.select("event_type", "view_flag", "cart_flag", "purchase_flag")) == [
        ("View", 0, 0, 0), ("addtocart", 0, 1, 0), ("transaction", 0, 0, 1)]


def test_incomplete_events(lake):
    assert rows(sessions.incomplete_events(lake).select("user_id", "item_id")) == [(3, 10), (None, 30)]


def test_panels(lake):
    assert [tuple(r) for r in reports.top_items(lake, 2).collect()] == [(10, 2), (20, 2)]
    assert rows(reports.event_type_breakdown(lake)) == [
        ("View", 1, 1 / 11), ("addtocart", 2, 2 / 11), ("transaction", 3, 3 / 11), ("view", 5, 5 / 11)]
    buckets = reports.events_over_time(lake).selectExpr("unix_millis(bucket_start)", "events")
    minutes = {(ms - START) // MINUTE: n for ms, n in buckets.collect()}
    assert minutes == {0: 3, 1: 1, 2: 1, 4: 1, 61: 1, 62: 1, DAY: 1, DAY + 1: 1}
    hours = reports.hourly_traffic_by_type(lake).selectExpr("unix_millis(hour_start)", "event_type", "events")
    assert {((ms - START) // (60 * MINUTE), t): n for ms, t, n in hours.collect()} == {
        (0, "view"): 3, (0, "addtocart"): 1, (0, "transaction"): 2, (1, "view"): 1, (1, "addtocart"): 1,
        (24, "view"): 1, (24, "transaction"): 1}


def test_users(lake):
    assert [tuple(r) for r in reports.busiest_users(lake).collect()] == [(1, 7, 2, 3.5), (2, 2, 1, 2.0)]
    assert rows(reports.repeat_visitors(sessions.session_metrics(lake))) == [(JUNE_1, 2, 1, 3, 3, 1.0)]


def test_days(lake):
    built = sessions.session_metrics(lake)
    assert rows(reports.sessions_per_day(built)) == [(JUNE_1, 2, 7, 3, 2, 2, 66.67), (JUNE_2, 1, 2, 1, 0, 1, 100.0)]
    assert rows(reports.cart_abandonment(built)) == [(JUNE_1, 2, 1, 0.5)]


def test_items_and_checkout(lake):
    assert rows(sessions.item_funnel(lake)) == [(10, 1, 1, 1, 1.0), (20, 2, 1, 1, 0.5)]
    assert rows(sessions.checkout_latency(lake)) == [("1-5 min", 1)]


def test_checkout_over_cells(spark):
    # The purchase before the cart addition does not count, also where it lies in an earlier cell.
    steps = [(0, "transaction"), (29, "view"), (31, "transaction"), (32, "addtocart"), (33, "view"), (61, "transaction"), (62, "addtocart")]
    events = spark.createDataFrame([(1, 1, m * MINUTE, None, t) for m, t in steps], EVENTS)
    assert rows(sessions.checkout_latency(events)) == [("5-30 min", 1)]


def test_stored_sessions(spark):
    stored = [("1_1", 1, at(0), at(1), 60.0, 2, 1, 0, 3), ("1_1", 1, at(0), at(1), 60.0, 2, 1, 0, 3),
              ("1_1", 1, at(0), at(2), 120.0, 3, 1, 0, 4), ("2_1", 2, None, None, None, 1, 0, 1, 2)]
    table = spark.createDataFrame(stored, WAREHOUSE_SCHEMA)
    assert rows(reports.user_summary(table)) == [(1, 3, 80.0, 0, 3, 7), (2, 1, None, 1, 0, 1)]
    assert rows(reports.duplicate_sessions(table)) == [("1_1", 3, 2)]


def test_lateness(spark):
    seconds = [-1, 0, 59, 60, 3599, 86_400, None]
    late = [(None if s is None else START - s * 1000, START) for s in seconds]
    found = reports.lateness_distribution(spark.createDataFrame(late, "timestamp BIGINT, broker_ms BIGINT"))
    assert {r["bucket"]: r["records"] for r in found.collect()} == {"early": 1, "< 1 min": 2, "1-10 min": 1, "10-60 min": 1, "1-7 d": 1}
