"""Schemas, vocabulary and default parameters shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The three event types the shop emits; matching is exact and case-sensitive.
EVENT_TYPES = ("view", "addtocart", "transaction")
VIEW, ADDTOCART, TRANSACTION = EVENT_TYPES
# Names that older clients still send, and what they are called now.
OLD_EVENT_TYPES = {"page_view": VIEW, "add_to_cart": ADDTOCART, "purchase": TRANSACTION}

# A user's session ends after a silence strictly longer than this (30 minutes).
SESSION_GAP_MS = 1_800_000

# Engagement score weights: views, cart additions, purchases.
SCORE_WEIGHTS = (1.0, 3.0, 5.0)
# Documented per-minute engagement rate weights: views, cart additions, purchases.
RATE_WEIGHTS = (1.0, 3.0, 10.0)

# Session length buckets: upper bounds in seconds and their labels; the last is open.
DURATION_BUCKETS = ((60, "< 1 min"), (300, "1-5 min"), (1800, "5-30 min"))
LONGEST_BUCKET = "> 30 min"

# Width of the live traffic panel's tumbling buckets.
TRAFFIC_BUCKET_MS = 10_000

# Lake column order: the partition column comes back last.
EVENT_COLUMNS = ("user_id", "item_id", "timestamp", "session_id", "event_type")
# Order of the fields inside an encoded message.
MESSAGE_FIELDS = ("user_id", "item_id", "event_type", "timestamp", "session_id")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.StructType([EVENT_SCHEMA[name] for name in MESSAGE_FIELDS])

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Header fields of the historical CSV log and their canonical event names.
RAW_LOG_RENAMES = {"visitorid": "user_id", "itemid": "item_id", "event": "event_type", "timestamp": "timestamp"}
RAW_EVENT_COLUMNS = ("user_id", "item_id", "event_type", "timestamp")

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("session_start", T.LongType()),
        T.StructField("session_end", T.LongType()),
        T.StructField("total_events", T.LongType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("addtocart_count", T.LongType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("session_duration_seconds", T.DoubleType()),
        T.StructField("engagement_score", T.DoubleType()),
    ]
)
SESSION_COLUMNS = tuple(f.name for f in SESSION_SCHEMA)

# The documented warehouse table: column order and SQL types.
WAREHOUSE_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("session_duration_seconds", T.DoubleType()),
        T.StructField("view_count", T.IntegerType()),
        T.StructField("addtocart_count", T.IntegerType()),
        T.StructField("transaction_count", T.IntegerType()),
        T.StructField("total_events", T.IntegerType()),
    ]
)
WAREHOUSE_COLUMNS = tuple(f.name for f in WAREHOUSE_SCHEMA)
# Column types of the documented warehouse table, in Spark SQL type names that each JDBC dialect
# maps to its own. The documented FLOAT is an 8-byte float, so it is given as DOUBLE: a FLOAT
# column would come back through JDBC as a 4-byte float.
WAREHOUSE_DDL_TYPES = (
    "session_id VARCHAR(36), user_id INTEGER, session_start TIMESTAMP, session_end TIMESTAMP, "
    "session_duration_seconds DOUBLE, view_count INTEGER, addtocart_count INTEGER, "
    "transaction_count INTEGER, total_events INTEGER"
)

# Topic the shop's events are published to.
DEFAULT_TOPIC = "web-events"
