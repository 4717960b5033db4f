"""Paths, baskets, retention and crawler reports, on hand-worked rows and against their SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from sessionflow.operators import behaviour, reports, sessions
from sessionflow.plans import behaviour as plans
from tests.helpers import assert_same_rows, duck

MINUTE = 60_000
EVENTS = "user_id BIGINT, item_id BIGINT, timestamp BIGINT, session_id STRING, event_type STRING"

QUERIES = {
    plans.session_path_patterns: plans.SESSION_PATH_PATTERNS_SQL,
    plans.bought_together: plans.BOUGHT_TOGETHER_SQL,
    plans.weekly_retention: plans.WEEKLY_RETENTION_SQL,
    plans.crawler_exclusion: plans.CRAWLER_EXCLUSION_SQL,
}


def lake_of(spark, rows):
    """Events from (user, item, time, type)."""
    return spark.createDataFrame([(u, i, t, None, e) for u, i, t, e in rows], EVENTS)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, query, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), duck(tables).execute(QUERIES[query]).df())


def test_paths_cross_cells_and_order_ties(spark):
    rows = [
        (1, 5, 0, "transaction"), (1, 5, 0, "view"), (1, 5, 29 * MINUTE, "transaction"), (1, 6, 31 * MINUTE, "transaction"),
        (1, 6, 32 * MINUTE, "Search"), (1, 6, 33 * MINUTE, "transaction"), (1, 6, 34 * MINUTE, "addtocart"),
        (2, 5, 7, None), (3, None, -1, "view"), (3, None, -1, "view"), (None, 5, 3, "view"), (4, 5, None, "view"),
    ]
    found = {r["path"]: tuple(r)[1:] for r in behaviour.session_path_patterns(lake_of(spark, rows)).collect()}
    assert found == {
        "view>transaction>addtocart": (1, 1, 4, 400.0),
        "": (1, 0, 0, None),
        "view": (1, 2, 0, 0.0),
    }


def test_baskets_count_once_and_keep_the_best(spark):
    bought = [(1, 10, 0), (1, 20, 1), (1, 20, 2), (1, 30, 3), (2, 10, 0), (2, 30, 9), (3, 40, 0), (1, 40, 90 * MINUTE)]
    related = behaviour.bought_together(lake_of(spark, [(*b, "transaction") for b in bought]), k=1)
    assert sorted(map(tuple, related.collect())) == [(10, 30, 2, 1), (20, 10, 1, 1), (30, 10, 2, 1)]


def test_retention_weeks_start_on_monday(spark):
    week = 7 * 24 * 60 * MINUTE
    monday = 4 * 24 * 60 * MINUTE  # 5 January 1970
    rows = [(1, 1, monday - 1, "view"), (1, 1, monday, None), (2, 1, -1, "view"), (3, 1, monday, "x"), (3, 1, monday + 2 * week, "x")]
    found = sorted(map(tuple, behaviour.weekly_retention(lake_of(spark, rows)).collect()))
    first, second = dt.date(1969, 12, 29), dt.date(1970, 1, 5)
    assert found == [(first, 0, 2, 1.0), (first, 1, 1, 0.5), (second, 0, 1, 1.0), (second, 2, 1, 1.0)]


def test_reports_without_anyone_left(spark):
    events = lake_of(spark, [(1, 1, 0, "view"), (1, 1, 60_000, "transaction")])
    totals = behaviour.user_totals(sessions.session_metrics(events))
    rows = behaviour.reports_without(totals, reports.busiest_users(events, 1)).collect()
    assert [tuple(r) for r in rows] == [
        ("all", 1, 1, 60.0, 1, 0, 1, 100.0, 0, 1, 0, 0),
        ("without_flagged", 0, 0, None, None, None, None, None, 0, 0, 0, 0),
    ]


def test_top_users_without_flagged_are_stored(spark, tmp_path):
    rows = [(1, 1, k, "transaction") for k in range(5)] + [(2, 1, 0, "transaction"), (3, 1, 0, "transaction"), (3, 1, 1, "transaction")]
    plans.crawler_impact(lake_of(spark, rows), str(tmp_path), flag=1)
    assert [r.user_id for r in spark.read.parquet(f"{tmp_path}/top_users").collect()] == [3, 2]


def test_empty_lake(spark):
    empty = lake_of(spark, [])
    for report in (behaviour.session_path_patterns, behaviour.bought_together, behaviour.weekly_retention):
        assert report(empty).count() == 0
