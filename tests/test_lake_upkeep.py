"""Compaction, resent events, attribution, traffic checks and stored user summaries."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sessionflow.operators import attribution, traffic
from sessionflow.plans import behaviour, lake_panels, topic
from sessionflow.plans.active_users import HourlyUsers, users_by_period
from sessionflow.schema import EVENT_SCHEMA, RECORD_SCHEMA
from sessionflow.sources.compaction import FILE_ROWS
from sessionflow.sources.lake import read_event_lake
from tests.helpers import assert_same_rows, duck

CATCH_UP = {"availableNow": True}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("module,name", [
    (behaviour, "purchase_attribution"), (lake_panels, "traffic_anomalies"), (topic, "offset_gaps")])
def test_matches_sql(spark, request, folder, module, name):
    tables = request.getfixturevalue(folder)
    assert_same_rows(getattr(module, name)(spark, tables), duck(tables).execute(getattr(module, name.upper() + "_SQL")).df())


def test_default_files_are_sorted_within_a_gigabyte():
    session_id, event_type = 40, 16
    row = 8 + 5 * 8 + session_id + event_type  # NULL marks, five fields and the texts
    assert FILE_ROWS * row < 10**9


def test_attribution_equals_brute_force(spark):
    rng = random.Random(8)
    rows = [(rng.randint(1, 3), rng.randint(1, 3), rng.randint(0, 60) * 500_000, None, rng.choice(["view", "transaction"])) for _ in range(400)]
    got = attribution.purchase_attribution(spark.createDataFrame(rows, EVENT_SCHEMA), look_back_ms=3_000_000).collect()
    expected = []
    for user, item, at, _, kind in rows:
        if kind == "transaction":
            views = [t for u, i, t, _, k in rows if (u, i, k) == (user, item, "view") and at - 3_000_000 <= t <= at]
            expected.append((user, item, at, max(views, default=None)))
    assert sorted(map(repr, (tuple(r)[:4] for r in got))) == sorted(map(repr, expected))


def test_offset_ranges_cross_blocks(spark):
    offsets = [0, 1, 2, 3, 9, 10, 11, 12, 13, 25]
    records = spark.createDataFrame([(None, None, "t", 0, k, dt.datetime(2026, 6, 1)) for k in offsets], RECORD_SCHEMA)
    got = sorted((r.first_offset, r.last_offset, r.missing_before) for r in traffic.offset_gaps(records, block=5).collect())
    assert got == [(0, 3, 0), (9, 13, 5), (25, 25, 11)]


def test_user_estimates_within_bound(spark, sf001, odd, tmp_path):
    for tables in (sf001, odd):
        exact = duck(tables).execute("""
            WITH seen AS (SELECT DISTINCT CAST(floor("timestamp" / 86400000) AS BIGINT) AS d, user_id FROM lake_events
                          WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL)
            SELECT a.d, COUNT(DISTINCT b.user_id) FILTER (WHERE b.d = a.d), COUNT(DISTINCT b.user_id) FILTER (WHERE b.d > a.d - 7), COUNT(DISTINCT b.user_id)
            FROM (SELECT DISTINCT d FROM seen) a JOIN seen b ON b.d BETWEEN a.d - 27 AND a.d GROUP BY a.d""").fetchall()
        got = {(r.day - dt.date(1970, 1, 1)).days: tuple(r)[1:] for r in users_by_period(spark, tables).collect()}
        assert set(got) == {d for d, *_ in exact}
        assert all(abs(a - b) <= 0.05 * b for d, *counts in exact for a, b in zip(got[d], counts, strict=True))
    events = read_event_lake(spark, f"{sf001}/lake_events.parquet")
    stored = HourlyUsers(spark, str(tmp_path / "users"))
    stored.add(events.where("item_id % 2 = 0"), "a")
    stored.add(events.where("item_id % 2 = 1 OR item_id IS NULL"), "b")
    stored.add(events.where("item_id % 2 = 1 OR item_id IS NULL"), "b")
    hours = (1780272000000 // 3_600_000, 1780272000000 // 3_600_000 + 49)
    users = events.where(F.col("timestamp").between(hours[0] * 3_600_000, (hours[1] + 1) * 3_600_000 - 1)).select("user_id").distinct().dropna().count()
    assert abs(stored.between(*hours) - users) <= 0.05 * users
