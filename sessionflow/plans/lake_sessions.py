"""Sessions and session reports built straight from the event lake (``lake_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import reports, sessions
from sessionflow.plans.jobs import write_counted
from sessionflow.sources.lake import read_event_lake, read_event_lake_with_row_ids
from sessionflow.sources.tables import table_path
from sessionflow.sources.workspace import run_folder

# Last week of June 2026 in UTC epoch ms, the default period of the engaged-sessions report.
LAST_WEEK_START_MS = 1782086400000
LAST_WEEK_END_MS = 1782691200000


def lake(spark: SparkSession, tables: str) -> DataFrame:
    """The event lake table of the folder, read with the declared event schema."""
    return read_event_lake(spark, table_path(tables, "lake_events"))


def built_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Scored sessions of the lake's complete rows."""
    return sessions.session_metrics(lake(spark, tables))


def session_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """One scored row per session of the lake's complete rows."""
    return built_sessions(spark, tables)


def session_duration(spark: SparkSession, tables: str) -> DataFrame:
    """Per session, its length in fractional seconds."""
    return sessions.session_duration(built_sessions(spark, tables))


def engagement_score(spark: SparkSession, tables: str) -> DataFrame:
    """Per session, views + 3 * cart additions + 5 * purchases."""
    return sessions.engagement_score(built_sessions(spark, tables))


def engagement_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Per session, (views + 3 * carts + 10 * purchases) per minute; NULL for zero-length sessions."""
    return sessions.engagement_rate(built_sessions(spark, tables))


def engaged_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions of the data's last week whose per-minute engagement rate is above 0.8."""
    scored = sessions.with_engagement_rate(built_sessions(spark, tables))
    return sessions.engaged_sessions(scored, LAST_WEEK_START_MS, LAST_WEEK_END_MS, threshold=0.8)


def user_summary_from_events(spark: SparkSession, tables: str) -> DataFrame:
    """Per user of freshly built sessions: count, mean length, purchases, cart additions, views."""
    return reports.user_summary_from_sessions(built_sessions(spark, tables))


def top_users_from_events(spark: SparkSession, tables: str) -> DataFrame:
    """The ten users with most purchases in sessions built from the lake."""
    return reports.top_users(reports.user_summary_from_sessions(built_sessions(spark, tables)), 10)


def duration_distribution_from_events(spark: SparkSession, tables: str) -> DataFrame:
    """Freshly built sessions per length bucket."""
    return reports.duration_distribution(built_sessions(spark, tables))


def conversion_funnel_from_events(spark: SparkSession, tables: str) -> DataFrame:
    """Views, cart additions, purchases and purchases per hundred views over freshly built sessions."""
    return reports.conversion_funnel(built_sessions(spark, tables))


def quarantine_incomplete_events(spark: SparkSession, tables: str) -> DataFrame:
    """Lake rows without a user or a time, which sessionizing sets aside, written to their own table."""
    path = run_folder(spark, "incomplete-events")
    write_counted(sessions.incomplete_events(lake(spark, tables)), path)
    return read_event_lake(spark, path)


def event_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Every lake row with 0/1 view, cart and purchase flags."""
    return sessions.event_flags(lake(spark, tables))


def lake_with_row_ids(spark: SparkSession, tables: str) -> DataFrame:
    """The lake with a ``row_id`` that is stable across scans and task retries."""
    return read_event_lake_with_row_ids(spark, table_path(tables, "lake_events"))


def previous_event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Every lake row with its user's previous event time."""
    return sessions.previous_event_time(lake_with_row_ids(spark, tables), row_id="row_id")


def event_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Every lake row with the fractional seconds since its user's previous event."""
    return sessions.event_gaps(lake_with_row_ids(spark, tables), row_id="row_id")


def session_boundaries(spark: SparkSession, tables: str) -> DataFrame:
    """Every lake row flagged 1 when it opens a session."""
    return sessions.session_boundaries(lake_with_row_ids(spark, tables), row_id="row_id")


def session_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Every lake row with its user's running session number."""
    return sessions.session_numbers(lake(spark, tables))


def sessionize(spark: SparkSession, tables: str) -> DataFrame:
    """Every lake row stamped with its session number and ``<user_id>_<number>`` id."""
    return sessions.sessionize(lake(spark, tables))


def sessions_sql(source: str) -> str:
    """SQL defining a ``sessions`` view over the complete rows of ``source`` (a table or subquery)."""
    return _SESSIONS_TEMPLATE.replace("{source}", source)


# Sessions of complete rows, gap 30 minutes, in plain SQL window functions.
_SESSIONS_TEMPLATE = """
WITH ev AS (
  SELECT user_id, "timestamp" AS ts, event_type FROM {source}
  WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN LAG(ts) OVER w IS NULL OR ts - LAG(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS opens
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY ts
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM marked
), grouped AS (
  SELECT user_id, CAST(user_id AS VARCHAR) || '_' || CAST(n AS VARCHAR) AS session_id,
         MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS total_events,
         COUNT(*) FILTER (WHERE event_type = 'view') AS view_count,
         COUNT(*) FILTER (WHERE event_type = 'addtocart') AS addtocart_count,
         COUNT(*) FILTER (WHERE event_type = 'transaction') AS transaction_count
  FROM numbered GROUP BY user_id, n
), sessions AS (
  SELECT user_id, session_id, session_start, session_end,
         CAST(total_events AS BIGINT) AS total_events, CAST(view_count AS BIGINT) AS view_count,
         CAST(addtocart_count AS BIGINT) AS addtocart_count,
         CAST(transaction_count AS BIGINT) AS transaction_count,
         CAST(session_end - session_start AS DOUBLE) / 1000 AS session_duration_seconds,
         CAST(view_count + 3 * addtocart_count + 5 * transaction_count AS DOUBLE) AS engagement_score
  FROM grouped
)
"""

LAKE_SESSIONS_SQL = sessions_sql("lake_events")

SESSION_METRICS_SQL = LAKE_SESSIONS_SQL + "SELECT * FROM sessions"

SESSION_DURATION_SQL = LAKE_SESSIONS_SQL + "SELECT user_id, session_id, session_duration_seconds FROM sessions"

ENGAGEMENT_SCORE_SQL = LAKE_SESSIONS_SQL + "SELECT user_id, session_id, engagement_score FROM sessions"

ENGAGEMENT_RATE_SQL = (
    LAKE_SESSIONS_SQL
    + """
SELECT user_id, session_id,
       CASE WHEN session_duration_seconds > 0
            THEN CAST(view_count + 3 * addtocart_count + 10 * transaction_count AS DOUBLE)
                 / (session_duration_seconds / 60) END AS engagement_rate
FROM sessions"""
)

ENGAGED_SESSIONS_SQL = (
    LAKE_SESSIONS_SQL
    + """
SELECT * FROM (
  SELECT *, CASE WHEN session_duration_seconds > 0
                 THEN CAST(view_count + 3 * addtocart_count + 10 * transaction_count AS DOUBLE)
                      / (session_duration_seconds / 60) END AS engagement_rate
  FROM sessions)
WHERE engagement_rate > 0.8 AND session_start >= 1782086400000 AND session_start < 1782691200000"""
)

USER_SUMMARY_FROM_EVENTS_SQL = (
    LAKE_SESSIONS_SQL
    + """
SELECT user_id, COUNT(*) AS total_sessions,
       CAST(SUM(session_end - session_start) AS DOUBLE) / (1000 * COUNT(*)) AS avg_duration,
       CAST(SUM(transaction_count) AS BIGINT) AS total_purchases,
       CAST(SUM(addtocart_count) AS BIGINT) AS total_atc,
       CAST(SUM(view_count) AS BIGINT) AS total_views
FROM sessions GROUP BY user_id"""
)

TOP_USERS_FROM_EVENTS_SQL = USER_SUMMARY_FROM_EVENTS_SQL + "\nORDER BY total_purchases DESC, user_id LIMIT 10"

DURATION_DISTRIBUTION_FROM_EVENTS_SQL = (
    LAKE_SESSIONS_SQL
    + """
SELECT CASE WHEN session_duration_seconds < 60 THEN '< 1 min'
            WHEN session_duration_seconds < 300 THEN '1-5 min'
            WHEN session_duration_seconds < 1800 THEN '5-30 min'
            ELSE '> 30 min' END AS bucket,
       COUNT(*) AS sessions
FROM sessions GROUP BY 1"""
)

CONVERSION_FUNNEL_FROM_EVENTS_SQL = (
    LAKE_SESSIONS_SQL
    + """
SELECT CAST(SUM(view_count) AS BIGINT) AS total_views,
       CAST(SUM(addtocart_count) AS BIGINT) AS total_atc,
       CAST(SUM(transaction_count) AS BIGINT) AS total_purchases,
       CAST((20000 * SUM(transaction_count) + SUM(view_count)) // NULLIF(2 * SUM(view_count), 0) AS DOUBLE)
         / 100 AS conversion_rate
FROM sessions"""
)

QUARANTINE_INCOMPLETE_EVENTS_SQL = """
SELECT user_id, item_id, "timestamp", session_id, event_type FROM lake_events
WHERE user_id IS NULL OR "timestamp" IS NULL"""

EVENT_FLAGS_SQL = """
SELECT user_id, item_id, "timestamp", session_id, event_type,
       CASE WHEN event_type = 'view' THEN 1 ELSE 0 END AS view_flag,
       CASE WHEN event_type = 'addtocart' THEN 1 ELSE 0 END AS cart_flag,
       CASE WHEN event_type = 'transaction' THEN 1 ELSE 0 END AS purchase_flag
FROM lake_events"""

# Every lake row with its user's previous row time: NULL users are one group, NULL times first.
PREVIOUS_EVENT_TIME_SQL = """
SELECT user_id, item_id, "timestamp", session_id, event_type,
       LAG("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp" ASC NULLS FIRST) AS prev_timestamp
FROM lake_events"""

EVENT_GAPS_SQL = f"""
SELECT *, CAST("timestamp" - prev_timestamp AS DOUBLE) / 1000 AS time_diff
FROM ({PREVIOUS_EVENT_TIME_SQL})"""

SESSION_BOUNDARIES_SQL = f"""
SELECT user_id, item_id, "timestamp", session_id, event_type,
       CASE WHEN prev_timestamp IS NULL OR "timestamp" - prev_timestamp > 1800000 THEN 1 ELSE 0 END AS new_session
FROM ({PREVIOUS_EVENT_TIME_SQL})"""

SESSION_NUMBERS_SQL = f"""
SELECT user_id, item_id, "timestamp", session_id, event_type,
       CAST(SUM(CASE WHEN "timestamp" IS NULL OR prev_timestamp IS NULL
                          OR "timestamp" - prev_timestamp > 1800000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY "timestamp" ASC NULLS FIRST
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_number
FROM ({PREVIOUS_EVENT_TIME_SQL})"""

SESSIONIZE_SQL = f"""
SELECT user_id, item_id, "timestamp",
       concat_ws('_', CAST(user_id AS VARCHAR), CAST(session_number AS VARCHAR)) AS session_id,
       event_type, session_number
FROM ({SESSION_NUMBERS_SQL})"""


def sessions_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions, events, type counts and conversion per UTC day of session start."""
    return reports.sessions_per_day(built_sessions(spark, tables))


def item_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Per item: sessions that viewed, carted and bought it, and bought per viewed."""
    return sessions.item_funnel(lake(spark, tables))


SESSIONS_PER_DAY_SQL = (
    LAKE_SESSIONS_SQL
    + """
SELECT CAST(make_timestamp(CAST(floor(session_start / 86400000) AS BIGINT) * 86400000000) AS DATE) AS session_date,
       COUNT(*) AS sessions, CAST(SUM(total_events) AS BIGINT) AS events,
       CAST(SUM(view_count) AS BIGINT) AS total_views, CAST(SUM(addtocart_count) AS BIGINT) AS total_atc,
       CAST(SUM(transaction_count) AS BIGINT) AS total_purchases,
       CAST((20000 * SUM(transaction_count) + SUM(view_count)) // NULLIF(2 * SUM(view_count), 0) AS DOUBLE)
         / 100 AS conversion_rate
FROM sessions GROUP BY 1"""
)

ITEM_FUNNEL_SQL = f"""
WITH stamped AS (
  SELECT * FROM ({SESSION_NUMBERS_SQL.replace("FROM lake_events", 'FROM lake_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL')})
  WHERE item_id IS NOT NULL
), per_session AS (
  SELECT item_id, user_id, session_number,
         MAX(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS v,
         MAX(CASE WHEN event_type = 'addtocart' THEN 1 ELSE 0 END) AS c,
         MAX(CASE WHEN event_type = 'transaction' THEN 1 ELSE 0 END) AS b
  FROM stamped GROUP BY 1, 2, 3
)
SELECT item_id, CAST(SUM(v) AS BIGINT) AS sessions_viewed, CAST(SUM(c) AS BIGINT) AS sessions_carted,
       CAST(SUM(b) AS BIGINT) AS sessions_bought,
       CASE WHEN SUM(v) > 0 THEN CAST(SUM(b) AS DOUBLE) / SUM(v) END AS bought_per_viewed
FROM per_session GROUP BY item_id"""


def repeat_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Per week: active users, users back on a second day, and their share of purchases."""
    return reports.repeat_visitors(built_sessions(spark, tables))


def cart_abandonment(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: sessions with a cart addition, those without a purchase, and the abandoned fraction."""
    return reports.cart_abandonment(built_sessions(spark, tables))


REPEAT_VISITORS_SQL = (
    LAKE_SESSIONS_SQL
    + """, daily AS (
  SELECT user_id, CAST(make_timestamp(CAST(floor(session_start / 86400000) AS BIGINT) * 86400000000) AS DATE) AS d,
         SUM(transaction_count) AS bought
  FROM sessions GROUP BY 1, 2
), weekly AS (
  SELECT user_id, CAST(date_trunc('week', d) AS DATE) AS week_start, COUNT(*) AS days, SUM(bought) AS bought
  FROM daily GROUP BY 1, 2
)
SELECT week_start, COUNT(*) AS active_users, COUNT(*) FILTER (WHERE days >= 2) AS returning_users,
       CAST(SUM(bought) AS BIGINT) AS purchases,
       CAST(COALESCE(SUM(bought) FILTER (WHERE days >= 2), 0) AS BIGINT) AS returning_purchases,
       CASE WHEN SUM(bought) > 0
            THEN CAST(COALESCE(SUM(bought) FILTER (WHERE days >= 2), 0) AS DOUBLE) / SUM(bought) END
         AS returning_purchase_share
FROM weekly GROUP BY 1"""
)

CART_ABANDONMENT_SQL = (
    LAKE_SESSIONS_SQL
    + """
SELECT CAST(make_timestamp(CAST(floor(session_start / 86400000) AS BIGINT) * 86400000000) AS DATE) AS session_date,
       COUNT(*) AS cart_sessions, COUNT(*) FILTER (WHERE transaction_count = 0) AS abandoned_sessions,
       CAST(COUNT(*) FILTER (WHERE transaction_count = 0) AS DOUBLE) / COUNT(*) AS abandonment_rate
FROM sessions WHERE addtocart_count > 0 GROUP BY 1"""
)


def checkout_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions per bucket of time from first cart addition to first purchase."""
    return sessions.checkout_latency(lake(spark, tables))


CHECKOUT_LATENCY_SQL = (
    LAKE_SESSIONS_SQL
    + """, carts AS (
  SELECT user_id, n, MIN(ts) AS c FROM numbered WHERE event_type = 'addtocart' GROUP BY 1, 2
), latency AS (
  SELECT user_id, n, c, MIN(ts) AS p FROM numbered JOIN carts USING (user_id, n)
  WHERE event_type = 'transaction' AND ts >= c GROUP BY 1, 2, 3
)
SELECT CASE WHEN (p - c) / 1000.0 < 60 THEN '< 1 min' WHEN (p - c) / 1000.0 < 300 THEN '1-5 min'
            WHEN (p - c) / 1000.0 < 1800 THEN '5-30 min' ELSE '> 30 min' END AS bucket,
       COUNT(*) AS sessions
FROM latency GROUP BY 1"""
)
