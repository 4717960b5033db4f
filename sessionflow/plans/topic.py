"""Batch jobs on the event topic: encoding, decoding, publishing and sessions from the topic."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.metrics import observation, observed
from sessionflow.operators import codec, reports, sessions, traffic
from sessionflow.plans.api_ingest import INGEST_BULK_SQL, INGEST_EVENTS_SQL, requests
from sessionflow.plans.jobs import ingest_requests
from sessionflow.plans.lake_sessions import lake, sessions_sql
from sessionflow.schema import EVENT_COLUMNS, RECORD_SCHEMA
from sessionflow.sources.lake import read_event_lake, write_event_lake
from sessionflow.sources.tables import read_table, spread
from sessionflow.sources.topic import publish_events as publish
from sessionflow.sources.topic import read_records
from sessionflow.sources.workspace import run_folder


def records(spark: SparkSession, tables: str) -> DataFrame:
    """The topic's records, spread for decoding where the session asks for it."""
    return spread(read_table(spark, tables, "topic_records", RECORD_SCHEMA), "topic", "partition", "offset")


def decode_events(spark: SparkSession, tables: str) -> DataFrame:
    """Every topic record decoded into the five event fields.

    A type or session that is not a string is kept as its JSON text, so that nothing is lost.
    """
    return codec.decode_events(records(spark, tables), any_text=True)


def encode_events(spark: SparkSession, tables: str) -> DataFrame:
    """Every lake row encoded as a keyed topic message."""
    return codec.encode_events(lake(spark, tables))


@dataclass
class Published:
    """A topic's records after a run, and how many events were left out for lack of a user."""

    records: DataFrame
    without_user: int


def publish_with_users(events: DataFrame, topic_path: str) -> Published:
    """Publishes the events that have a user; the others have no key to be ordered by and are counted."""
    publish(events.where(F.col("user_id").isNotNull()), path=topic_path)
    return Published(read_records(events.sparkSession, topic_path), events.where(F.col("user_id").isNull()).count())


def publish_events(spark: SparkSession, tables: str) -> DataFrame:
    """Publishes the lake's events with a user to a new topic folder; returns what it holds."""
    published = publish_with_users(lake(spark, tables), run_folder(spark, "topic"))
    return published.records.select("key", "value", "partition")


def ingest_to_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Validates both API routes and publishes accepted events keyed by user."""
    return publish_requests(requests(spark, tables), run_folder(spark, "api-topic"))


def publish_requests(received: DataFrame, folder: str) -> DataFrame:
    """Publishes the events of accepted requests to ``<folder>/topic`` and returns its records.

    Per key, records go out in request order and, within a request, in array order. Rejected
    requests publish nothing; they are set aside with their reasons in ``<folder>/ingest/requests``.
    """
    run = ingest_requests(received, f"{folder}/ingest")
    publish(
        run.events,
        path=f"{folder}/topic",
        order_by=("request_id", "position"),
        extra_columns=("request_id", "position"),
    )
    return received.sparkSession.read.parquet(f"{folder}/topic").select("request_id", "position", "key", "value")


def land_records(topic_records: DataFrame, lake_path: str) -> int:
    """Decodes records into an event lake and returns how many were not a JSON object.

    Those land too, as all-NULL rows.
    """
    undecodable = observation("undecodable_records")
    decoded = codec.decode_with_status(topic_records).observe(
        undecodable, F.count_if(~F.col("decodable")).alias("records")
    )
    write_event_lake(decoded.select(*EVENT_COLUMNS), lake_path)
    return observed(undecodable, "records")


def topic_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Decodes every record into a new lake folder, then builds scored sessions from that lake."""
    lake_path = run_folder(spark, "topic-lake")
    land_records(records(spark, tables), lake_path)
    return sessions.session_metrics(read_event_lake(spark, lake_path))


def lateness_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """How late events reach the topic, bucketed, to choose a watermark for live panels."""
    decoded = codec.decode_with_broker_time(records(spark, tables))
    return reports.lateness_distribution(decoded).select("bucket_order", "bucket", "records")


def offset_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """The offset ranges that arrived from each topic partition, and the records missing between them."""
    return traffic.offset_gaps(read_table(spark, tables, "topic_records", RECORD_SCHEMA))


OFFSET_GAPS_SQL = """
WITH held AS (
  SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS island FROM topic_records
),
ranges AS (
  SELECT topic, "partition", MIN("offset") AS first_offset, MAX("offset") AS last_offset,
         MIN("timestamp") AS first_time, MAX("timestamp") AS last_time
  FROM held GROUP BY topic, "partition", island
)
SELECT topic, "partition", first_offset, last_offset,
       COALESCE(first_offset - 1 - LAG(last_offset) OVER (PARTITION BY topic, "partition" ORDER BY first_offset), 0) AS missing_before,
       first_time, last_time
FROM ranges"""

LATENESS_DISTRIBUTION_SQL = """
WITH late AS (
  SELECT epoch_us("timestamp") // 1000 - TRY_CAST(json_extract(doc, '$.timestamp') AS BIGINT) AS ms,
         json_type(doc, '$.timestamp') AS kind
  FROM (SELECT "timestamp", TRY_CAST(try(decode(value)) AS JSON) AS doc FROM topic_records)
)
SELECT CAST(CASE WHEN ms < 0 THEN 0 WHEN ms < 60000 THEN 1 WHEN ms < 600000 THEN 2 WHEN ms < 3600000 THEN 3
                 WHEN ms < 21600000 THEN 4 WHEN ms < 86400000 THEN 5 WHEN ms < 604800000 THEN 6 ELSE 7 END AS INTEGER)
         AS bucket_order,
       CASE WHEN ms < 0 THEN 'early' WHEN ms < 60000 THEN '< 1 min' WHEN ms < 600000 THEN '1-10 min'
            WHEN ms < 3600000 THEN '10-60 min' WHEN ms < 21600000 THEN '1-6 h' WHEN ms < 86400000 THEN '6-24 h'
            WHEN ms < 604800000 THEN '1-7 d' ELSE '>= 7 d' END AS bucket,
       COUNT(*) AS records
FROM late WHERE kind IN ('BIGINT', 'UBIGINT') AND ms IS NOT NULL GROUP BY 1, 2"""


# Topic records decoded: a JSON object's integer ids and time, and its string type and session;
# anything else, and any value that is not valid UTF-8 JSON object text, gives NULLs.
STRICT_EVENTS_SQL = """
WITH docs AS (
  SELECT CASE WHEN json_type(j) = 'OBJECT' THEN j END AS doc
  FROM (SELECT TRY_CAST(try(decode(value)) AS JSON) AS j FROM topic_records)
)
SELECT CASE WHEN json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(doc, '$.user_id') AS BIGINT) END AS user_id,
       CASE WHEN json_type(doc, '$.item_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(doc, '$.item_id') AS BIGINT) END AS item_id,
       CASE WHEN json_type(doc, '$.event_type') = 'VARCHAR' THEN json_extract_string(doc, '$.event_type') END AS event_type,
       CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(doc, '$.timestamp') AS BIGINT) END AS "timestamp",
       CASE WHEN json_type(doc, '$.session_id') = 'VARCHAR' THEN json_extract_string(doc, '$.session_id') END AS session_id
FROM docs"""

# The same, but a type or session of another kind becomes its JSON text.
DECODE_EVENTS_SQL = re.sub(
    r"CASE WHEN json_type\(doc, ('\$\.\w+')\) = 'VARCHAR' THEN (\S+ \S+) END",
    r"CASE WHEN json_type(doc, \1) <> 'NULL' THEN \2 END",
    STRICT_EVENTS_SQL,
)

TOPIC_SESSIONS_SQL = sessions_sql(f"({STRICT_EVENTS_SQL})") + "SELECT * FROM sessions"


# Messages for every lake row: the user id as text, and the event as compact JSON, nulls kept.
ENCODE_EVENTS_SQL = """
SELECT encode(CAST(user_id AS VARCHAR)) AS key,
       encode(CAST(json_object('user_id', user_id, 'item_id', item_id, 'event_type', event_type,
                               'timestamp', "timestamp", 'session_id', session_id) AS VARCHAR)) AS value
FROM lake_events"""

# Records published for accepted API events of both routes; single events have position 0.
INGEST_TO_TOPIC_SQL = f"""
WITH accepted AS (
  SELECT request_id, 0 AS position, user_id, item_id, event_type, "timestamp", session_id
  FROM ({INGEST_EVENTS_SQL})
  UNION ALL
  SELECT request_id, position, user_id, item_id, event_type, "timestamp", session_id
  FROM ({INGEST_BULK_SQL})
)
SELECT request_id, CAST(position AS INTEGER) AS position, encode(CAST(user_id AS VARCHAR)) AS key,
       encode(CAST(json_object('user_id', user_id, 'item_id', item_id, 'event_type', event_type,
                               'timestamp', "timestamp", 'session_id', session_id) AS VARCHAR)) AS value
FROM accepted"""
