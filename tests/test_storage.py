"""Round trips through the lake, the search index, the topic folder and the session table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionflow.operators import sessions
from sessionflow.plans import jobs
from sessionflow.schema import EVENT_COLUMNS, EVENT_SCHEMA, SESSION_COLUMNS
from sessionflow.sources.lake import read_event_lake, write_event_lake
from sessionflow.sources.search_index import read_index, write_index_batch
from sessionflow.sources.topic import publish_events, read_records
from tests.helpers import rows_of


@pytest.fixture
def lake_rows(spark, odd):
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{odd}/lake_events.parquet").select(*EVENT_COLUMNS)


def test_lake_round_trip_and_append(spark, lake_rows, tmp_path):
    path = str(tmp_path / "lake")
    write_event_lake(lake_rows, path)
    back = read_event_lake(spark, path)
    assert back.columns == list(EVENT_COLUMNS)
    assert rows_of(back.toPandas()) == rows_of(lake_rows.toPandas())
    assert back.where(F.col("event_type").isNull()).count() == lake_rows.where(F.col("event_type").isNull()).count()
    write_event_lake(lake_rows, path)
    assert read_event_lake(spark, path).count() == 2 * lake_rows.count()


def test_index_replay_replaces(spark, lake_rows, tmp_path):
    path = str(tmp_path / "index")
    assert write_index_batch(lake_rows, 3, path)
    assert write_index_batch(lake_rows, 3, path)
    assert not write_index_batch(lake_rows.limit(0), 4, path)
    assert read_index(spark, path).count() == lake_rows.count()


def test_topic_keeps_key_order(spark, lake_rows, tmp_path):
    path = str(tmp_path / "topic")
    with_user = lake_rows.where(F.col("user_id").isNotNull())
    publish_events(with_user, path=path, partitions=4)
    rec = read_records(spark, path).toPandas()
    assert len(rec) == with_user.count()
    assert rec.groupby("key")["partition"].nunique().max() == 1
    rec["ts"] = [__import__("json").loads(bytes(v))["timestamp"] for v in rec["value"]]
    for _, part in rec.sort_values("offset").groupby("key"):
        times = [t for t in part["ts"] if t is not None]
        assert times == sorted(times)
        assert all(t is None for t in part["ts"][: len(part) - len(times)])


def test_backfill_replaces_only_its_dates(spark, tmp_path):
    day = 86_400_000
    june1 = 1_780_272_000_000
    rows = [(1, 1, june1 + 1000, None, "view"), (1, 1, june1 + 2 * day, None, "view"), (2, 1, june1 + 4 * day, None, "view")]
    lake = str(tmp_path / "lake")
    write_event_lake(spark.createDataFrame(rows, EVENT_SCHEMA), lake)
    jobs.ensure_dated_table(spark, "backfill_test", str(tmp_path / "table"))
    built = sessions.session_metrics(read_event_lake(spark, lake))
    jobs.sessions_starting_between(built, dt.date(2026, 1, 1), dt.date(2027, 1, 1)).select(
        *SESSION_COLUMNS, "session_date").write.insertInto("backfill_test", overwrite=True)
    # Late history: the day-3 session disappears (its event moves to day 2) and day 5 is untouched.
    late = [(1, 1, june1 + 1000, None, "view"), (1, 1, june1 + day + 5, None, "addtocart"), (2, 1, june1 + 4 * day, None, "view")]
    write_event_lake(spark.createDataFrame(late, EVENT_SCHEMA), str(tmp_path / "lake2"))
    out = jobs.session_backfill(spark, str(tmp_path / "lake2"), "backfill_test", dt.date(2026, 6, 1), dt.date(2026, 6, 4))
    assert sorted(r.session_id for r in out.collect()) == ["1_1", "1_2"]
    table = spark.table("backfill_test")
    dates = sorted(str(r.session_date) for r in table.select("session_date").collect())
    assert dates == ["2026-06-01", "2026-06-02", "2026-06-05"]
