"""Message encoding and decoding."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sessionflow.operators import codec
from sessionflow.schema import EVENT_COLUMNS, EVENT_SCHEMA, MESSAGE_FIELDS
from tests.helpers import rows_of


def test_round_trip_on_lake(spark, odd):
    lake = spark.read.schema(EVENT_SCHEMA).parquet(f"{odd}/lake_events.parquet").select(*EVENT_COLUMNS)
    encoded = codec.encode_events(lake)
    back = codec.decode_events(encoded).select(*EVENT_COLUMNS)
    assert rows_of(back.toPandas()) == rows_of(lake.toPandas())
    keys = encoded.select(F.col("key").cast("string").alias("k")).toPandas()["k"]
    users = lake.select(F.col("user_id").cast("string")).toPandas()["user_id"]
    assert sorted(map(str, keys)) == sorted(map(str, users))


def test_value_writes_nulls(spark):
    df = spark.createDataFrame([(1, None, None, 'a "q" é', None)], EVENT_SCHEMA)
    value = json.loads(bytes(codec.encode_events(df).first().value).decode("utf-8"))
    assert value == {"user_id": 1, "item_id": None, "event_type": None, "timestamp": None, "session_id": 'a "q" é'}
    assert sorted(value) == sorted(MESSAGE_FIELDS)


def test_decode_edge_values(spark):
    # Made-up record values: broken bytes, wrong types and non-JSON text.
    values = [
        b'{"user_id": 3000000000, "item_id": 2, "event_type": "page_view", "timestamp": 5, "session_id": null}',
        b'{"item_id": 2, "user_id": "7", "event_type": 3, "extra": {"deep": [1, 2]}}',
        b'{"user_id": 1, "event_type": "vi\xffew"}',
        b"not json",
        b"",
        None,
        b"[1, 2]",
        b'{"user_id": 1.0, "session_id": 5}',
    ]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [tuple(r) for r in codec.decode_events(df).collect()]
    assert got[0] == (3000000000, 2, "page_view", 5, None)
    assert got[1] == (None, 2, None, None, None)
    assert got[2] == (1, None, "vi�ew", None, None)
    assert got[3:7] == [(None,) * 5] * 4
    assert got[7] == (None,) * 5


def test_other_kinds_as_text(spark):
    # Made-up record values with types and sessions that are not strings.
    kinds = {"5": "5", "7.0": "7.0", "true": "true", '{"a":1}': '{"a":1}', "[1,null]": "[1,null]", "null": None, '"x\\"y"': 'x"y', '"5"': "5"}
    values = [f'{{"user_id": 1, "event_type": {k}, "session_id": {k}}}'.encode() for k in kinds]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [(r.event_type, r.session_id) for r in codec.decode_events(df, any_text=True).collect()]
    assert got == [(text, text) for text in kinds.values()]
    strict = [r.session_id for r in codec.decode_events(df).collect()]
    assert strict == [None] * 6 + ['x"y', "5"]


@pytest.mark.parametrize("any_text", [True, False])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python(spark, data_root, folder, any_text):
    records = spark.read.parquet(f"{data_root}/{folder}/topic_records.parquet")
    got = codec.decode_events(records, any_text).toPandas()

    def decode(raw):
        try:
            doc = json.loads(bytes(raw).decode("utf-8", errors="replace")) if raw is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            return (None,) * 5

        def integer(v):
            return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None

        def text(v):
            return v if isinstance(v, str) else json.dumps(v) if any_text and v is not None else None

        return (integer(doc.get("user_id")), integer(doc.get("item_id")), text(doc.get("event_type")),
                integer(doc.get("timestamp")), text(doc.get("session_id")))

    import pandas as pd

    expected = pd.DataFrame([decode(v) for v in records.select("value").toPandas()["value"]], columns=list(MESSAGE_FIELDS))
    assert rows_of(got) == rows_of(expected)
