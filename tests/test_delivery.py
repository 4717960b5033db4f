"""What jobs must not lose: records of many files, documents of two streams, order and counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionflow.operators import api, codec
from sessionflow.plans import jobs
from sessionflow.sources.search_index import read_index, write_index_batch
from sessionflow.sources.topic import publish_events, read_records

EVENT = '{"user_id": 1, "item_id": 2, "event_type": "view"}'


def test_body_must_be_one_object_and_nothing_more(spark):
    # Made-up bodies; only the first four are complete objects.
    bodies = [EVENT, f" {EVENT}\n", '{"user_id": 9, "user_id": 1, "item_id": 2, "event_type": "view"}',
              '{"user_id": 1, "item_id": 2, "event_type": "view", "timestamp": true}',
              EVENT + " junk", EVENT + "}", f"{EVENT} {EVENT}", f"{EVENT},{EVENT}", EVENT + '], "x"', EVENT + ',"#end"', EVENT[:-1], "",
              EVENT.replace("1", '"12\\n"'), EVENT + ',"#end"]', EVENT + ',"x"]']
    rows = [(k, "2026-06-01 00:00:00", "/ingest", b) for k, b in enumerate(bodies)]
    requests = spark.createDataFrame(rows, "request_id long, received_at string, route string, body string").withColumn(
        "received_at", F.to_timestamp("received_at"))
    accepted = {r.request_id: r for r in api.ingest_events(requests).accepted.collect()}
    assert sorted(accepted) == [0, 1, 2, 3] and accepted[2].user_id == 1 and accepted[3].timestamp == 1
    times = {r.request_id: r.timestamp for r in api.default_timestamp(requests).collect()}
    assert times[3] is None and sorted(times) == [0, 1, 2, 3, 12]
    records = requests.select(F.col("body").cast("binary").alias("value"))
    assert codec.decode_events(records).where("item_id = 2").count() == 5


def test_second_stream_keeps_the_first_ones_documents(spark, tmp_path):
    docs = spark.createDataFrame([(1, 2, "view", 3, None)], "user_id long, item_id long, event_type string, timestamp long, session_id string")
    index = str(tmp_path / "index")
    assert read_index(spark, index).count() == 0
    for writer in ("first", "second", "second"):
        write_index_batch(docs, 0, index, writer=writer)
    assert read_index(spark, index).count() == 2


def test_publishing_orders_records_and_continues_offsets(spark, tmp_path):
    events = spark.range(600).select(
        (F.col("id") % 3).alias("user_id"), F.lit(1).alias("item_id"), F.lit("view").alias("event_type"),
        (600 - F.col("id")).alias("timestamp"), F.lit(None).cast("string").alias("session_id"))
    path = str(tmp_path / "topic")
    publish_events(events, path=path, extra_columns=("item_id",))
    first = read_records(spark, path).agg(F.max("offset")).first()[0]
    publish_events(events, path=path)
    rows = read_records(spark, path).select("partition", "offset", F.get_json_object(F.col("value").cast("string"), "$.timestamp").cast("int").alias("t")).orderBy("partition", "offset").collect()
    assert len({(r.partition, r.offset) for r in rows}) == 1200
    for run in ([r for r in rows if r.offset <= first], [r for r in rows if r.offset > first]):
        assert len(run) == 600
        assert all(a.t <= b.t for a, b in zip(run, run[1:], strict=False) if a.partition == b.partition)
