"""Live sessions equal a batch rebuild, however records arrive and however often the job stops."""

from __future__ import annotations

import json
import random
import shutil

import pytest
from pyspark.sql import functions as F

from sessionflow.operators import sessions
from sessionflow.schema import RECORD_SCHEMA
from sessionflow.streaming.live_sessions import read_live_sessions, start_live_sessions

MINUTE = 60_000
CATCH_UP = {"availableNow": True}


def records(spark, rows):
    """Made-up records of (user, event minute, broker minute)."""
    values = [
        (str(user).encode(), json.dumps({"user_id": user, "item_id": 1, "event_type": "view", "timestamp": None if at is None else at * MINUTE}).encode(), "t", 0, k, broker * 60)
        for k, (user, at, broker) in enumerate(rows)
    ]
    df = spark.createDataFrame(values, "key binary, value binary, topic string, partition int, offset long, timestamp long")
    return df.withColumn("timestamp", F.timestamp_seconds("timestamp")).select(*RECORD_SCHEMA.names)


def test_a_trigger_updates_each_user_once(spark, tmp_path):
    records(spark, [(user, 5 * at, 100) for user in range(20) for at in range(3)]).write.parquet(str(tmp_path / "topic"))
    stream = spark.readStream.schema(RECORD_SCHEMA).parquet(str(tmp_path / "topic"))
    query = start_live_sessions(stream, str(tmp_path / "out"), str(tmp_path / "ck"), CATCH_UP)
    query.awaitTermination()
    assert sum(progress["stateOperators"][0]["numRowsUpdated"] for progress in query.recentProgress) == 20
    assert read_live_sessions(spark, str(tmp_path / "out")).count() == 20
