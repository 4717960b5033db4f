"""Sessionization semantics on hand-built rows, a brute-force model and the lake tables."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionflow.operators import reports, sessions
from sessionflow.schema import EVENT_SCHEMA
from tests.helpers import assert_same_rows, duck

BASE = 1_700_000_000_000
# Boundary cases: exact 1800 s gap stays, 1800.001 s opens, ties, duplicates, bucket edges.
BOUNDARY_ROWS = [
    (1, 10, "view", 0),
    (1, 10, "addtocart", 30_000),
    (1, 10, "transaction", 1_830_000),
    (1, 11, "view", 3_630_001),
    (2, 10, "view", 0),
    (2, 10, "view", 0),
    (2, 12, "addtocart", 60_000),
    (3, 11, "view", 0),
    (3, 10, "view", 300_000),
    (4, 12, "addtocart", 0),
    (4, 12, "transaction", 1_800_000),
]


def events(spark, rows):
    shaped = [(u, i, None if t is None else BASE + t, s, e) for u, i, e, t, *rest in rows for s in [rest[0] if rest else None]]
    random.Random(7).shuffle(shaped)
    return spark.createDataFrame(shaped, EVENT_SCHEMA)


def brute_sessions(rows, gap=1_800_000):
    """Plain Python model: sort each user's complete rows, cut at gaps over the limit."""
    by_user = {}
    for u, i, e, t, *_ in rows:
        if u is None or t is None:
            continue
        by_user.setdefault(u, []).append((t, e))
    out = {}
    for u, evs in by_user.items():
        evs.sort()
        n, prev = 0, None
        for t, e in evs:
            if prev is None or t - prev > gap:
                n += 1
            prev = t
            s = out.setdefault((u, f"{u}_{n}"), [t, t, 0, 0, 0, 0])
            s[0], s[1] = min(s[0], t), max(s[1], t)
            s[2] += 1
            s[3] += e == "view"
            s[4] += e == "addtocart"
            s[5] += e == "transaction"
    return out


def test_boundaries_and_scores(spark):
    got = {r.session_id: r for r in sessions.session_metrics(events(spark, BOUNDARY_ROWS)).collect()}
    assert sorted(got) == ["1_1", "1_2", "2_1", "3_1", "4_1"]
    s = got["1_1"]
    assert (s.session_end - s.session_start, s.total_events, s.view_count, s.addtocart_count, s.transaction_count) == (
        1_830_000, 3, 1, 1, 1)
    assert s.session_duration_seconds == 1830.0 and s.engagement_score == 9.0
    assert got["1_2"].session_duration_seconds == 0.0 and got["1_2"].engagement_score == 1.0
    assert got["2_1"].total_events == 3 and got["2_1"].engagement_score == 5.0
    assert got["4_1"].engagement_score == 8.0


def test_engagement_rate_and_buckets(spark):
    built = sessions.session_metrics(events(spark, BOUNDARY_ROWS))
    rate = {r.session_id: r.engagement_rate for r in sessions.engagement_rate(built).collect()}
    assert rate["1_2"] is None
    assert rate["2_1"] == pytest.approx(5.0)
    assert rate["1_1"] == pytest.approx(0.459016, rel=1e-5)
    assert rate["4_1"] == pytest.approx(0.433333, rel=1e-5)
    buckets = {r.bucket: r.sessions for r in reports.duration_distribution(built).collect()}
    assert buckets == {"> 30 min": 2, "< 1 min": 1, "1-5 min": 1, "5-30 min": 1}
    funnel = reports.conversion_funnel(built).first()
    assert (funnel.total_views, funnel.total_atc, funnel.total_purchases, funnel.conversion_rate) == (6, 3, 2, 33.33)
    top = reports.top_users(reports.user_summary_from_sessions(built)).collect()
    assert [r.user_id for r in top] == [1, 4, 2, 3]
    assert top[0].total_sessions == 2 and top[0].avg_duration == 915.0


def test_late_event_merges_sessions(spark):
    rows = BOUNDARY_ROWS + [(1, 11, "view", 2_700_000)]
    got = [r for r in sessions.session_metrics(events(spark, rows)).collect() if r.user_id == 1]
    assert len(got) == 1 and got[0].total_events == 5


def test_empty_input(spark):
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    assert sessions.session_metrics(empty).count() == 0
    funnel = reports.conversion_funnel(sessions.session_metrics(empty)).first()
    assert funnel.asDict() == {"total_views": None, "total_atc": None, "total_purchases": None, "conversion_rate": None}


def test_event_level_nulls(spark):
    # NULL times sort first and each opens a session; NULL users share one group.
    rows = [
        (5, 1, "view", None), (5, 1, "view", None), (5, 1, "view", 0), (5, 1, "view", 10),
        (None, 1, "view", 0), (None, 2, "view", 5_000_000), (None, 3, "view", None),
    ]
    df = events(spark, rows)
    nums = sorted((r.user_id or -1, r.timestamp or -1, r.session_number, r.session_id)
                  for r in sessions.sessionize(df).collect())
    assert nums == sorted([
        (5, -1, 2, "5_2"), (5, -1, 2, "5_2"), (5, BASE, 3, "5_3"), (5, BASE + 10, 3, "5_3"),
        (-1, -1, 1, "1"), (-1, BASE, 2, "2"), (-1, BASE + 5_000_000, 3, "3"),
    ])
    prev = sorted((r.user_id or -1, r.timestamp or -1, r.prev_timestamp) for r in sessions.previous_event_time(df).collect())
    assert (5, BASE, None) in prev and (5, BASE + 10, BASE) in prev
    flags = [r.new_session for r in sessions.session_boundaries(df).collect() if r.timestamp is None]
    assert flags == [1, 1, 1]


def test_ties_give_previous_time_once(spark):
    rows = [(7, 1, "view", 0), (7, 2, "view", 100), (7, 3, "view", 100), (7, 4, "view", 100)]
    prev = sorted((r.prev_timestamp or 0) - BASE for r in sessions.previous_event_time(events(spark, rows)).collect())
    assert prev == sorted([-BASE, 0, 100, 100])
    gaps = sorted(r.time_diff for r in sessions.event_gaps(events(spark, rows)).collect() if r.time_diff is not None)
    assert gaps == [0.0, 0.0, 0.1]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["view", "addtocart", "transaction", "other"]),
                          st.integers(0, 12_000_000)), min_size=1, max_size=40))
def test_matches_brute_force(spark_session_for_hypothesis, draws):
    rows = [(u, 1, e, t) for u, e, t in draws]
    got = {(r.user_id, r.session_id): [r.session_start - BASE, r.session_end - BASE, r.total_events, r.view_count,
                                       r.addtocart_count, r.transaction_count]
           for r in sessions.session_metrics(events(spark_session_for_hypothesis, rows)).collect()}
    assert got == brute_sessions(rows)
    assert sum(v[2] for v in got.values()) == len(rows)


@pytest.fixture(scope="session")
def spark_session_for_hypothesis(spark):
    return spark


def test_six_hour_gap_counts(spark, data_root):
    lake = spark.read.parquet(f"{data_root}/sf0.01/lake_events.parquet")
    con = duck(f"{data_root}/sf0.01")
    from sessionflow.plans.lake_sessions import sessions_sql

    six_hours = sessions_sql("lake_events").replace("1800000", str(6 * 3_600_000))
    expected = con.execute(six_hours + "SELECT COUNT(*) FROM sessions").fetchone()[0]
    assert sessions.session_metrics(lake, gap_ms=6 * 3_600_000).count() == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name",
    ["session_metrics", "sessionize", "session_numbers", "previous_event_time", "event_gaps", "session_boundaries",
     "top_users_from_events", "user_summary_from_events", "conversion_funnel_from_events",
     "duration_distribution_from_events", "engaged_sessions", "event_flags",
     "quarantine_incomplete_events", "engagement_rate", "sessions_per_day", "item_funnel", "repeat_visitors",
     "cart_abandonment", "checkout_latency"],
)
def test_lake_queries_match_sql(spark, data_root, folder, name):
    from sessionflow.plans import lake_sessions

    tables = f"{data_root}/{folder}"
    expected = duck(tables).execute(getattr(lake_sessions, name.upper() + "_SQL")).df()
    cols = ["user_id", "timestamp", expected.columns[-1]] if name in (
        "previous_event_time", "event_gaps", "session_boundaries") else None
    assert_same_rows(getattr(lake_sessions, name)(spark, tables), expected, cols)


def test_hot_user_and_copy_block(spark):
    # A made-up crawler: one event every 2 s for 6 hours, a 40-minute pause, then 3 more
    # hours, plus 20,000 exact copies of one event and two ordinary users.
    crawler = [(42, i % 50, "view", i * 2000) for i in range(6 * 1800)]
    crawler += [(42, 7, "addtocart", 6 * 3_600_000 + 2_400_000 + i * 2000) for i in range(3 * 1800)]
    copies = [(43, 1, "transaction", 5_000)] * 20_000
    others = [(44, 1, "view", 0), (44, 1, "view", 1_800_001), (45, 2, "view", 10)]
    rows = crawler + copies + others
    df = spark.createDataFrame([(u, i, BASE + t, None, e) for u, i, e, t in rows], EVENT_SCHEMA)
    got = {(r.user_id, r.session_id): [r.session_start - BASE, r.session_end - BASE, r.total_events, r.view_count,
                                       r.addtocart_count, r.transaction_count]
           for r in sessions.session_metrics(df).collect()}
    assert got == brute_sessions(rows)
    assert got[(42, "42_1")][2] == 6 * 1800 and got[(42, "42_2")][2] == 3 * 1800
    assert got[(43, "43_1")][2] == 20_000
    cells = sessions.cells_of(sessions.complete_events(df), 1_800_000).where("user_id = 42").count()
    assert cells <= 20
    numbers = sessions.session_numbers(df).where("user_id = 43").select("session_number").distinct().collect()
    assert [r.session_number for r in numbers] == [1]
    prev = sessions.previous_event_time(df).where("user_id = 43").groupBy("prev_timestamp").count().collect()
    assert sorted((r.prev_timestamp is None, r["count"]) for r in prev) == [(False, 19_999), (True, 1)]


def test_extreme_times_do_not_overflow(spark):
    # Made-up rows with times at the ends of the BIGINT range, which the lake does not rule out.
    lo, hi = -(2**63), 2**63 - 1
    rows = [(1, 1, lo, None, "view"), (1, 1, -1, None, "view"), (1, 1, 0, None, "addtocart"), (1, 1, hi, None, "view"),
            (2, 1, hi, None, "transaction"), (2, 1, hi - 1, None, "view"), (None, 1, lo, None, "view")]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = {(r.user_id, r.session_id): (r.session_start, r.session_end, r.total_events)
           for r in sessions.session_metrics(df).collect()}
    assert got == {(1, "1_1"): (lo, lo, 1), (1, "1_2"): (-1, 0, 2), (1, "1_3"): (hi, hi, 1), (2, "2_1"): (hi - 1, hi, 2)}
    numbers = sorted((r.user_id or 0, r.timestamp, r.session_number) for r in sessions.session_numbers(df).collect())
    assert numbers == sorted([(1, lo, 1), (1, -1, 2), (1, 0, 2), (1, hi, 3), (2, hi - 1, 1), (2, hi, 1), (0, lo, 1)])
    flags = sorted((r.user_id or 0, r.timestamp, r.new_session) for r in sessions.session_boundaries(df).collect())
    assert (1, hi, 1) in flags and (1, 0, 0) in flags and (2, hi, 0) in flags
    gaps = {(r.user_id, r.timestamp): r.time_diff for r in sessions.event_gaps(df).collect()}
    assert gaps[(1, 0)] == 0.001 and gaps[(1, -1)] > 9e15
    for report in (reports.events_over_time, reports.busiest_users):
        report(df).collect()
    built = sessions.session_metrics(df)
    for report in (reports.sessions_per_day, reports.repeat_visitors, reports.cart_abandonment,
                   reports.duration_distribution, reports.conversion_funnel):
        report(built).collect()
    assert sessions.warehouse_projection(built).where("session_start IS NULL").count() == 3
    sessions.item_funnel(df).collect()


def test_crowded_cells_give_the_same_times(spark, odd):
    rows = spark.read.schema(EVENT_SCHEMA).parquet(f"{odd}/lake_events.parquet").limit(3000).withColumn("row_id", F.monotonically_increasing_id()).cache()

    def times(crowded):
        prev = sessions._previous_times(rows, 1_800_000, "row_id", crowded)
        return sorted(map(repr, prev.select("user_id", "timestamp", "prev_timestamp").collect()))

    usual = times(sessions.CROWDED_ROWS)
    assert len(usual) == 3000
    assert times(1) == times(0) == usual
