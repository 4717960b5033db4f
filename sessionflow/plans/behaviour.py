"""Visitor behaviour over the event lake: session paths, baskets, retention and crawlers' weight."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import attribution, behaviour, recommendations, reports, sessions
from sessionflow.plans.lake_panels import BUSIEST_USERS_SQL
from sessionflow.plans.lake_sessions import LAKE_SESSIONS_SQL, lake
from sessionflow.sources.workspace import run_folder


def session_path_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions and conversion per order of views, cart additions and purchases."""
    return behaviour.session_path_patterns(lake(spark, tables))


def bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """For every item the ten items most often bought in the same session."""
    return behaviour.bought_together(lake(spark, tables))


def weekly_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Per week of first appearance, the users that came back in each later week."""
    return behaviour.weekly_retention(lake(spark, tables))


@dataclass
class CrawlerImpact:
    """The session reports with and without the busiest users, and what they rest on."""

    reports: DataFrame
    flagged: DataFrame
    top_users: DataFrame


def crawler_impact(events: DataFrame, folder: str, flag: int = 10) -> CrawlerImpact:
    """Recomputes the session reports without the ``flag`` users with most events per active hour.

    Users' totals, the flagged users and the new top ten are stored under ``folder``, so that
    the reports read small tables instead of building all sessions again.
    """
    spark = events.sparkSession
    behaviour.user_totals(sessions.session_metrics(events)).write.parquet(f"{folder}/user_totals")
    reports.busiest_users(events, flag).write.parquet(f"{folder}/flagged_users")
    totals, flagged = spark.read.parquet(f"{folder}/user_totals"), spark.read.parquet(f"{folder}/flagged_users")
    others = totals.join(flagged, "user_id", "left_anti")
    reports.top_users(others).write.parquet(f"{folder}/top_users")
    return CrawlerImpact(behaviour.reports_without(totals, flagged), flagged, spark.read.parquet(f"{folder}/top_users"))


def crawler_exclusion(spark: SparkSession, tables: str) -> DataFrame:
    """The session reports over all users and without the ten busiest."""
    return crawler_impact(lake(spark, tables), run_folder(spark, "crawler-impact")).reports


def recommend_items(events: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """Stores what users showed interest in and how items relate, and recommends from these tables."""
    spark = events.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    seen = stored(recommendations.interests(events), "interests")
    users = stored(recommendations.item_users(seen), "item_users")
    related = stored(recommendations.related_items(seen, users), "related_items")
    found = stored(recommendations.recommended_items(seen, users, related, k), "recommended_items")
    return found.unionByName(stored(recommendations.popular_others(seen, users, found, k), "popular_items"))


def recommended_items(spark: SparkSession, tables: str) -> DataFrame:
    """Ten items to recommend to every visitor."""
    return recommend_items(lake(spark, tables), run_folder(spark, "recommendations"))


# Each session's known event types in time order, runs of one type written once.
SESSION_PATH_PATTERNS_SQL = LAKE_SESSIONS_SQL + """
, steps AS (
  SELECT user_id, n, ts, CASE event_type WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 ELSE 3 END AS step, event_type
  FROM numbered WHERE event_type IN ('view', 'addtocart', 'transaction')
), turns AS (
  SELECT *, LAG(step) OVER (PARTITION BY user_id, n ORDER BY ts, step) AS before FROM steps
), paths AS (
  SELECT CAST(user_id AS VARCHAR) || '_' || CAST(n AS VARCHAR) AS session_id,
         string_agg(event_type, '>' ORDER BY ts, step) AS path
  FROM turns WHERE before IS DISTINCT FROM step GROUP BY user_id, n
)
SELECT COALESCE(path, '') AS path, COUNT(*) AS sessions, CAST(SUM(view_count) AS BIGINT) AS total_views,
       CAST(SUM(transaction_count) AS BIGINT) AS total_purchases,
       CAST((20000 * SUM(transaction_count) + SUM(view_count)) // NULLIF(2 * SUM(view_count), 0) AS DOUBLE)
         / 100 AS conversion_rate
FROM sessions LEFT JOIN paths USING (session_id) GROUP BY 1"""

# Items that share a session's basket, the ten most frequent of each item.
BOUGHT_TOGETHER_SQL = LAKE_SESSIONS_SQL.replace("event_type FROM lake_events", "event_type, item_id FROM lake_events") + """
, baskets AS (
  SELECT DISTINCT user_id, n, item_id FROM numbered WHERE event_type = 'transaction' AND item_id IS NOT NULL
), pairs AS (
  SELECT a.item_id, b.item_id AS related_item_id, COUNT(*) AS sessions
  FROM baskets a JOIN baskets b ON a.user_id = b.user_id AND a.n = b.n AND a.item_id <> b.item_id GROUP BY 1, 2
)
SELECT item_id, related_item_id, sessions,
       CAST(ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY sessions DESC, related_item_id) AS INTEGER) AS rank
FROM pairs QUALIFY rank <= 10"""

# Users per week of first appearance and week of activity.
WEEKLY_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp("timestamp" * 1000)) AS DATE) AS week
  FROM lake_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
), cohorts AS (
  SELECT *, MIN(week) OVER (PARTITION BY user_id) AS cohort_week FROM active
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, COUNT(*) AS users,
       COUNT(*) / CAST(FIRST_VALUE(COUNT(*)) OVER (PARTITION BY cohort_week ORDER BY week) AS DOUBLE) AS retained
FROM cohorts GROUP BY cohort_week, week"""

# The session reports over all users and over those that are not among the ten busiest.
CRAWLER_EXCLUSION_SQL = LAKE_SESSIONS_SQL + f"""
, flagged AS (SELECT user_id FROM ({BUSIEST_USERS_SQL})), scopes AS (
  SELECT 'all' AS scope, * FROM sessions
  UNION ALL SELECT 'without_flagged', * FROM sessions WHERE user_id NOT IN (SELECT user_id FROM flagged)
)
SELECT scope, COUNT(DISTINCT user_id) AS users, COUNT(*) AS sessions,
       CAST(SUM(session_end - session_start) AS DOUBLE) / (1000 * COUNT(*)) AS avg_duration,
       CAST(SUM(view_count) AS BIGINT) AS total_views, CAST(SUM(addtocart_count) AS BIGINT) AS total_atc,
       CAST(SUM(transaction_count) AS BIGINT) AS total_purchases,
       CAST((20000 * SUM(transaction_count) + SUM(view_count)) // NULLIF(2 * SUM(view_count), 0) AS DOUBLE)
         / 100 AS conversion_rate,
       COUNT(*) FILTER (WHERE session_duration_seconds < 60) AS under_1_min,
       COUNT(*) FILTER (WHERE session_duration_seconds >= 60 AND session_duration_seconds < 300) AS from_1_to_5_min,
       COUNT(*) FILTER (WHERE session_duration_seconds >= 300 AND session_duration_seconds < 1800) AS from_5_to_30_min,
       COUNT(*) FILTER (WHERE session_duration_seconds >= 1800) AS over_30_min
FROM scopes GROUP BY scope"""


def purchase_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Every purchase with the buyer's last view of that item in the week before it."""
    return attribution.purchase_attribution(lake(spark, tables))


# The last view by a correlated maximum, and both sessions by their bounds.
PURCHASE_ATTRIBUTION_SQL = (
    LAKE_SESSIONS_SQL
    + """,
known AS (SELECT * FROM lake_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND "timestamp" IS NOT NULL),
views AS (SELECT DISTINCT user_id, item_id, "timestamp" AS seen FROM known WHERE event_type = 'view'),
bought AS (SELECT row_number() OVER () AS n, user_id, item_id, "timestamp" AS purchased_at FROM known WHERE event_type = 'transaction'),
matched AS (
  SELECT n, ANY_VALUE(b.user_id) AS user_id, ANY_VALUE(b.item_id) AS item_id, ANY_VALUE(purchased_at) AS purchased_at, MAX(seen) AS viewed_at
  FROM bought b LEFT JOIN views v
    ON v.user_id = b.user_id AND v.item_id = b.item_id AND seen BETWEEN purchased_at - 604800000 AND purchased_at
  GROUP BY n
)
SELECT m.user_id, item_id, purchased_at, viewed_at, (purchased_at - viewed_at) / 1000.0::DOUBLE AS seconds_to_purchase,
       CASE WHEN viewed_at IS NOT NULL THEN viewed_at >= s.session_start END AS same_session
FROM matched m JOIN sessions s ON s.user_id = m.user_id AND purchased_at BETWEEN s.session_start AND s.session_end"""
)
