"""The incremental session load equals a full rebuild, however events arrive."""

from __future__ import annotations

import pytest

from sessionflow.operators import sessions
from sessionflow.plans import incremental
from tests.helpers import assert_same_rows, duck, rows_of

MINUTE = 60_000
EVENTS = "user_id BIGINT, item_id BIGINT, timestamp BIGINT, session_id STRING, event_type STRING"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    expected = duck(tables).execute(incremental.INCREMENTAL_SESSION_LOAD_SQL).df()
    assert_same_rows(incremental.incremental_session_load(spark, tables), expected)


def test_late_event_joins_sessions_once(spark, tmp_path):
    def events(*rows):
        return spark.createDataFrame([(u, 1, t, None, "view") for u, t in rows], EVENTS)

    first = events((1, 0), (1, 50 * MINUTE), (1, 200 * MINUTE), (2, 0), (None, 5))
    late = events((1, 25 * MINUTE), (3, 0), (3, None))
    table = incremental.SessionTable(spark, str(tmp_path / "table"), buckets=2)
    assert table.load(first, "a").set_aside == 1
    run = table.load(late, "b")
    changes = {(r.session_id, r.change, r.total_events) for r in run.changes.collect()}
    assert changes == {("1_1", "update", 3), ("1_2", "update", 1), ("1_3", "delete", None), ("3_1", "insert", 1)}
    assert run.set_aside == 1
    whole = rows_of(sessions.session_metrics(first.unionByName(late)).toPandas())
    assert rows_of(table.read().toPandas()) == whole
    assert table.load(late, "b").changes.count() == 0
    assert table.load(events(), "c").changes.count() == 0
    assert rows_of(table.read().toPandas()) == whole


def test_load_repeated_with_fewer_events(spark, tmp_path):
    def events(*rows):
        return spark.createDataFrame([(u, 1, t, None, "view") for u, t in rows], EVENTS)

    table = incremental.SessionTable(spark, str(tmp_path / "table"), buckets=2)
    table.load(events((1, 0), (2, 0)), "a")
    table.load(events((2, 10), (3, 0)), "b")
    gone = {(r.session_id, r.change, r.total_events) for r in table.load(events((2, 10)), "b").changes.collect()}
    assert gone == {("3_1", "delete", None)}
    assert rows_of(table.read().toPandas()) == rows_of(sessions.session_metrics(events((1, 0), (2, 0), (2, 10))).toPandas())
