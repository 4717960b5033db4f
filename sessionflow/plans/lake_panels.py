"""The live dashboard's panels computed in batch over the event lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import reports, traffic
from sessionflow.plans.lake_sessions import lake


def event_type_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Lake rows and share per event type (the pie panel)."""
    return reports.event_type_breakdown(lake(spark, tables))


def events_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """Lake rows per 10-second bucket of event time (the line panel)."""
    return reports.events_over_time(lake(spark, tables))


def unique_users(spark: SparkSession, tables: str) -> DataFrame:
    """Exact number of distinct users in the lake (the metric panel)."""
    return reports.unique_users(lake(spark, tables))


def unique_users_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct users, within 5% (the panel's sketch)."""
    return reports.unique_users_approx(lake(spark, tables))


def top_items(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most-viewed items (the bar panel)."""
    return reports.top_items(lake(spark, tables), 10)


EVENT_TYPE_BREAKDOWN_SQL = """
SELECT event_type, COUNT(*) AS events, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM lake_events GROUP BY event_type"""

EVENTS_OVER_TIME_SQL = """
SELECT make_timestamp(CAST(floor("timestamp" / 10000) AS BIGINT) * 10000 * 1000) AS bucket_start,
       COUNT(*) AS events
FROM lake_events WHERE "timestamp" IS NOT NULL GROUP BY 1"""

UNIQUE_USERS_SQL = "SELECT COUNT(DISTINCT user_id) AS users FROM lake_events"

TOP_ITEMS_SQL = """
SELECT item_id, COUNT(*) AS views FROM lake_events
WHERE event_type = 'view' AND item_id IS NOT NULL
GROUP BY item_id ORDER BY views DESC, item_id LIMIT 10"""


def busiest_users(spark: SparkSession, tables: str) -> DataFrame:
    """Users with most events per active hour: crawler candidates."""
    return reports.busiest_users(lake(spark, tables), 10)


BUSIEST_USERS_SQL = """
WITH hourly AS (
  SELECT user_id, CAST(floor("timestamp" / 3600000) AS BIGINT) AS h, COUNT(*) AS n FROM lake_events
  WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, CAST(SUM(n) AS BIGINT) AS events, COUNT(*) AS active_hours,
       CAST(SUM(n) AS DOUBLE) / COUNT(*) AS events_per_active_hour
FROM hourly GROUP BY user_id ORDER BY events_per_active_hour DESC, user_id LIMIT 10"""


def hourly_traffic_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Lake rows per UTC hour and event type: the line panel split by type, in batch."""
    return reports.hourly_traffic_by_type(lake(spark, tables))


HOURLY_TRAFFIC_BY_TYPE_SQL = """
SELECT make_timestamp(CAST(floor("timestamp" / 3600000) AS BIGINT) * 3600000 * 1000) AS hour_start,
       event_type, COUNT(*) AS events
FROM lake_events WHERE "timestamp" IS NOT NULL GROUP BY 1, 2"""


# The first of the four weeks that the anomaly report compares by default.
FIRST_WEEK = dt.date(2026, 6, 1)


def traffic_anomalies(spark: SparkSession, tables: str, start: dt.date = FIRST_WEEK, weeks: int = 4) -> DataFrame:
    """Every hour of the period with far more or fewer events than that hour of the week usually has."""
    return traffic.traffic_anomalies(lake(spark, tables), start, weeks)


TRAFFIC_ANOMALIES_SQL = """
WITH hours AS (SELECT range AS h FROM range(1780272000000 // 3600000, 1780272000000 // 3600000 + 672)),
counts AS (
  SELECT h, COUNT("timestamp") AS events
  FROM hours LEFT JOIN lake_events ON "timestamp" >= h * 3600000 AND "timestamp" < (h + 1) * 3600000 GROUP BY h
),
judged AS (
  SELECT a.h, ANY_VALUE(a.events) AS events, CAST(median(b.events) AS DOUBLE) AS usual
  FROM counts a JOIN counts b ON a.h % 168 = b.h % 168 AND a.h <> b.h GROUP BY a.h
)
SELECT make_timestamp(h * 3600000000) AS hour_start, events, usual,
       CASE WHEN events > 2 * usual THEN 'high' WHEN events < usual / 2 THEN 'low' ELSE 'normal' END AS verdict
FROM judged"""
