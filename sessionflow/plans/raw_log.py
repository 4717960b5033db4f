"""The historical text event log (``raw_events``): import steps and sessions built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import raw_log, sessions
from sessionflow.plans.jobs import import_raw_log
from sessionflow.plans.lake_sessions import sessions_sql
from sessionflow.sources.tables import read_table
from sessionflow.sources.workspace import run_folder


def raw_events(spark: SparkSession, tables: str) -> DataFrame:
    """The historical log as text columns."""
    return read_table(spark, tables, "raw_events")


def normalize_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The log with canonical column names and only the four event fields."""
    return raw_log.normalize_columns(raw_events(spark, tables))


def normalize_event_type(spark: SparkSession, tables: str) -> DataFrame:
    """The renamed log with event types lower-cased, not trimmed."""
    return raw_log.normalize_event_type(raw_log.normalize_columns(raw_events(spark, tables)))


def filter_event_types(spark: SparkSession, tables: str) -> DataFrame:
    """The renamed log without rows whose type is not exactly a known type."""
    return raw_log.filter_event_types(raw_log.normalize_columns(raw_events(spark, tables)))


def sessions_from_raw_log(spark: SparkSession, tables: str) -> DataFrame:
    """Scored sessions of the imported log's complete rows."""
    return sessions.session_metrics(raw_log.import_raw_events(raw_events(spark, tables)))


NORMALIZE_COLUMNS_SQL = """
SELECT visitorid AS user_id, itemid AS item_id, event AS event_type, "timestamp" FROM raw_events"""

FILTER_EVENT_TYPES_SQL = """
SELECT visitorid AS user_id, itemid AS item_id, event AS event_type, "timestamp" FROM raw_events
WHERE event IN ('view', 'addtocart', 'transaction')"""

# Imported events: lower-cased known types, ids and times parsed when they are signed integers.
# Full Unicode lower-casing never maps a non-ASCII letter onto the letters of the three type
# names, so a type passes exactly when it is ASCII and its ASCII lower case is a known type.
IMPORT_RAW_EVENTS_SQL = """
SELECT CASE WHEN regexp_full_match(visitorid, '[+-]?[0-9]+') THEN TRY_CAST(visitorid AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(itemid, '[+-]?[0-9]+') THEN TRY_CAST(itemid AS BIGINT) END AS item_id,
       lower(event) AS event_type,
       CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN TRY_CAST("timestamp" AS BIGINT) END AS "timestamp"
FROM raw_events
WHERE regexp_full_match(event, '[\\x00-\\x7f]*') AND lower(event) IN ('view', 'addtocart', 'transaction')"""

SESSIONS_FROM_RAW_LOG_SQL = sessions_sql(f"({IMPORT_RAW_EVENTS_SQL})") + "SELECT * FROM sessions"


def import_raw_events(spark: SparkSession, tables: str) -> DataFrame:
    """Imports the log into its own event folder and returns the stored events."""
    result = import_raw_log(raw_events(spark, tables), run_folder(spark, "raw-import"))
    return result.events
