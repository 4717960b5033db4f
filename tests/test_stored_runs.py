"""Jobs that store what they took in, repaired or delivered, against their SQL and on odd rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sessionflow.operators import api
from sessionflow.plans import api_ingest, jobs, topic
from sessionflow.schema import WAREHOUSE_SCHEMA
from tests.helpers import assert_same_rows, duck

QUERIES = {
    api_ingest.ingest_and_store: api_ingest.INGEST_AND_STORE_SQL,
    api_ingest.recover_rejected_requests: api_ingest.RECOVER_REJECTED_REQUESTS_SQL,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, query, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), duck(tables).execute(QUERIES[query]).df())


def test_every_request_is_stored_on_one_side(spark, tmp_path):
    good, bad = '{"user_id": 1, "item_id": 2, "event_type": "view"}', '{"user_id": "x", "event_type": "View"}'
    # Made-up request bodies.
    bodies = {
        1: ("/ingest", good), 2: ("/ingest", bad), 3: ("/ingest", "{"), 4: ("/ingest/bulk", '{"events": []}'),
        5: ("/ingest/bulk", f'{{"events": [{good}, {good}]}}'), 6: ("/ingest/bulk", f'{{"events": [{good}, 7, {bad}]}}'),
        7: ("/ingest/bulk", "{}"), 8: ("/other", good), 9: ("/ingest/bulk", "[]"),
    }
    rows = [(k, dt.datetime(2026, 6, 1), *v) for k, v in bodies.items()]
    requests = spark.createDataFrame(rows, "request_id BIGINT, received_at TIMESTAMP, route STRING, body STRING")
    run = jobs.ingest_requests(requests, str(tmp_path / "ingest"))
    assert (run.accepted, run.rejected) == (3, 5)
    fields = ["event_type", "item_id", "user_id"]
    rejected = {r.request_id: r for r in run.requests.where("NOT accepted").collect()}
    assert {k: r.reasons for k, r in rejected.items()} == {2: fields, 3: ["body"], 6: [fields[0], "events", *fields[1:]], 7: ["events"], 9: ["body"]}
    assert all(r.body == bodies[k][1] for k, r in rejected.items())
    assert sorted((r.request_id, r.position) for r in run.events.collect()) == [(1, 0), (5, 0), (5, 1)]


def test_rejected_requests_are_set_aside_when_publishing(spark, tmp_path):
    # Made-up request bodies.
    rows = [(1, "/ingest", '{"user_id": 1, "item_id": 2, "event_type": "view"}'), (2, "/ingest", "{")]
    received = spark.createDataFrame([(k, dt.datetime(2026, 6, 1), *v) for k, *v in rows], "request_id BIGINT, received_at TIMESTAMP, route STRING, body STRING")
    assert [r.request_id for r in topic.publish_requests(received, str(tmp_path)).collect()] == [1]
    aside = spark.read.parquet(f"{tmp_path}/ingest/requests").where("NOT accepted").collect()
    assert [(r.request_id, r.body, r.reasons) for r in aside] == [(2, "{", ["body"])]


def test_repair_keeps_the_fullest_copy_and_is_stable(spark, tmp_path):
    start = dt.datetime(2026, 6, 1)
    row = ("7_1", 7, start, start, 0.0, 1, 0, 0, 1)
    fuller = ("7_1", 7, start, start + dt.timedelta(seconds=9), 9.0, 2, 0, 0, 2)
    rows = [row, row, fuller, ("7_1 ", 7, None, None, None, 1, 0, 0, 1), ("1", None, start, start, 0.0, 1, 0, 0, 1)]
    spark.createDataFrame(rows, WAREHOUSE_SCHEMA).write.parquet(str(tmp_path / "old"))
    spark.catalog.createTable("repair_test", path=str(tmp_path / "old"), source="parquet")
    first = jobs.repair_session_table(spark, "repair_test", str(tmp_path / "first"))
    assert (first.copies_removed, first.rows_without_user) == (2, 1)
    kept = {tuple(r) for r in first.table.collect()}
    assert kept == {fuller, rows[3]}
    again = jobs.repair_session_table(spark, "repair_test", str(tmp_path / "again"))
    assert (again.copies_removed, again.rows_without_user) == (0, 0)
    assert {tuple(r) for r in again.table.collect()} == kept
    assert spark.read.parquet(str(tmp_path / "old")).count() == len(rows)
    spark.sql("DROP TABLE repair_test")


def test_recovery_repairs_types_only_and_runs_once(spark, tmp_path):
    def event(kind, **more):
        return json.dumps({"user_id": 1, "item_id": 2, "event_type": kind, "timestamp": 5, **more})

    # Made-up request bodies.
    bodies = {
        1: ("/ingest", event(" Page_View\r\n")), 2: ("/ingest", event("view")), 3: ("/ingest", event("purchase", user_id="x")),
        4: ("/ingest", event("v\u0456ew")), 5: ("/ingest", event(7)), 6: ("/ingest/bulk", f'{{"events": [{event("view")}, {event("ADD_TO_CART")}]}}'),
        7: ("/ingest/bulk", f'{{"events": [{event("VIEW")}, {event("page view")}]}}'), 8: ("/ingest/bulk", '{"events": []}'),
        9: ("/ingest", event("\u00a0view")),
    }
    rows = [(k, dt.datetime(2026, 6, 1), *v) for k, v in bodies.items()]
    received = spark.createDataFrame(rows, "request_id BIGINT, received_at TIMESTAMP, route STRING, body STRING")
    rejected = api.rejected_requests(received)
    first = jobs.recover_requests(rejected.where("request_id < 9"), str(tmp_path))
    assert (first.recovered, first.still_rejected) == (2, 4)
    expected = [(1, 0, "view"), (6, 0, "view"), (6, 1, "addtocart")]
    assert sorted((r.request_id, r.position, r.event_type) for r in first.events.collect()) == expected
    again = jobs.recover_requests(rejected, str(tmp_path))
    assert (again.recovered, again.still_rejected) == (0, 1)
    assert sorted((r.request_id, r.position, r.event_type) for r in again.events.collect()) == expected
    third = jobs.recover_requests(rejected, str(tmp_path))
    assert (third.recovered, third.still_rejected) == (0, 0)
    kept = jobs.recover_requests(rejected, str(tmp_path)).rejected.collect()
    assert {r.request_id: r.reasons for r in kept} == {3: ["user_id"], 4: ["event_type"], 5: ["event_type"], 7: ["event_type"], 9: ["event_type"]}
    assert all(r.body == bodies[r.request_id][1] for r in kept)
