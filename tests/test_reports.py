"""Warehouse reports, lake panels and the data-quality reports."""

from __future__ import annotations

import datetime as dt

import pytest

from sessionflow.operators import reports, sessions
from sessionflow.plans import api_ingest, lake_panels, topic
from sessionflow.schema import EVENT_SCHEMA, WAREHOUSE_SCHEMA
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "module,name",
    [
     
     
     (lake_panels, "event_type_breakdown"),
     (lake_panels, "events_over_time"), (lake_panels, "unique_users"), (lake_panels, "top_items"),
     (lake_panels, "busiest_users"), (lake_panels, "hourly_traffic_by_type"), (topic, "lateness_distribution"), (topic, "decode_events"),
     (topic, "topic_sessions"),
     
      (api_ingest, "validate_event_type"), (api_ingest, "validate_schema"),
     (api_ingest, "default_timestamp"), (api_ingest, "ingest_events"), (api_ingest, "ingest_bulk"),
     (api_ingest, "ingest_outcomes"), (topic, "encode_events"), (topic, "ingest_to_topic")],
)
def test_matches_sql(spark, data_root, folder, module, name):
    tables = f"{data_root}/{folder}"
    expected = duck(tables).execute(getattr(module, name.upper() + "_SQL")).df()
    assert_same_rows(getattr(module, name)(spark, tables), expected)


def test_approx_users_within_bound(spark, data_root):
    for folder in ("sf0.01", "odd", "sf0.1"):
        exact = lake_panels.unique_users(spark, f"{data_root}/{folder}").first().users
        approx = lake_panels.unique_users_approx(spark, f"{data_root}/{folder}").first().users
        assert abs(approx - exact) <= 0.05 * exact


def test_half_up_rate_on_ties(spark):
    # 1 purchase in 8 views is 12.5 exactly; 2 in 3 is 66.666...; none without views.
    rows = [("a", 1, None, None, 0.0, 8, 0, 1, 9), ("b", 2, None, None, 0.0, 3, 0, 2, 5)]
    table = spark.createDataFrame(rows, WAREHOUSE_SCHEMA)
    assert reports.conversion_funnel(table.where("session_id = 'a'")).first().conversion_rate == 12.5
    assert reports.conversion_funnel(table.where("session_id = 'b'")).first().conversion_rate == 66.67
    assert reports.conversion_funnel(table).first().conversion_rate == 27.27
    tie = spark.createDataFrame([("c", 3, None, None, 0.0, 400, 0, 1, 401)], WAREHOUSE_SCHEMA)
    assert reports.conversion_funnel(tie).first().conversion_rate == 0.25
    tie = spark.createDataFrame([("c", 3, None, None, 0.0, 800, 0, 1, 801)], WAREHOUSE_SCHEMA)
    assert reports.conversion_funnel(tie).first().conversion_rate == 0.13


def test_duration_buckets_edges(spark):
    rows = [(f"s{i}", 1, None, None, d, 0, 0, 0, 1) for i, d in enumerate([59.999, 60.0, 299.9, 300.0, 1799.0, 1800.0, None])]
    table = spark.createDataFrame(rows, WAREHOUSE_SCHEMA)
    got = {r.bucket: r.sessions for r in reports.duration_distribution(table).collect()}
    assert got == {"< 1 min": 1, "1-5 min": 2, "5-30 min": 2, "> 30 min": 2}
    ranked = [(r.rank, r.bucket) for r in reports.rank_buckets(reports.duration_distribution(table)).collect()]
    assert ranked == [(1, "1-5 min"), (2, "5-30 min"), (3, "> 30 min"), (4, "< 1 min")]


def test_reconciliation_statuses(spark):
    base = 1_780_272_000_000
    events = spark.createDataFrame(
        [(1, 1, base, None, "view"), (2, 1, base, None, "view"), (3, 1, base, None, "view"), (4, 1, base, None, "view")],
        EVENT_SCHEMA,
    )
    rebuilt = sessions.warehouse_projection(sessions.session_metrics(events))
    fresh = {r.session_id: r for r in rebuilt.collect()}
    at = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)

    def stored_row(sid, user, views):
        return (sid, user, at, at, 0.0, views, 0, 0, views)

    stored = spark.createDataFrame(
        [stored_row("1_1", 1, 1), stored_row("2_1", 2, 1), stored_row("2_1", 2, 2), stored_row("3_1", 3, 5),
         stored_row("9_1", 9, 1)],
        WAREHOUSE_SCHEMA,
    )
    assert set(fresh) == {"1_1", "2_1", "3_1", "4_1"}
    got = {r.status: r.sessions for r in reports.reconcile_sessions(stored, rebuilt).collect()}
    assert got == {"match": 1, "stale_copies": 1, "differs": 1, "only_stored": 1, "only_rebuilt": 1}
