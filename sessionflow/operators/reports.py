"""Reports over sessions and events: the analyst SQL reports and the live dashboard panels.

Every report is an aggregate with map-side partial aggregation, so hot users, items or types
are combined before the shuffle. Top-k reports end in ``orderBy().limit()``, which Spark
plans as a per-partition top-k merged on one task, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.events import duration_bucket, percent_half_up
from sessionflow.functions.time import floor_to, to_instant, utc_date
from sessionflow.schema import TRAFFIC_BUCKET_MS, VIEW, WAREHOUSE_COLUMNS


def user_summary_from_sessions(sessions: DataFrame) -> DataFrame:
    """Per user of freshly built sessions: count, mean length in seconds and summed type counts.

    The mean is the summed integer milliseconds divided once, so it does not depend on the
    order in which partial sums arrive.
    """
    agg = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum(F.col("session_end") - F.col("session_start")).alias("_span_ms"),
        F.sum("transaction_count").cast("long").alias("total_purchases"),
        F.sum("addtocart_count").cast("long").alias("total_atc"),
        F.sum("view_count").cast("long").alias("total_views"),
    )
    return agg.select(
        "user_id",
        "total_sessions",
        (F.col("_span_ms").cast("double") / (F.lit(1000.0) * F.col("total_sessions"))).alias("avg_duration"),
        "total_purchases",
        "total_atc",
        "total_views",
    )


def user_summary(table: DataFrame) -> DataFrame:
    """Per user of the stored session table (NULL user is one group), every stored row counted."""
    return table.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.avg("session_duration_seconds").alias("avg_duration"),
        F.sum("transaction_count").cast("long").alias("total_purchases"),
        F.sum("addtocart_count").cast("long").alias("total_atc"),
        F.sum("view_count").cast("long").alias("total_views"),
    )


def top_users(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most purchases; ties by user id ascending, NULL first."""
    return summary.orderBy(F.col("total_purchases").desc_nulls_last(), F.col("user_id").asc_nulls_first()).limit(k)


def duration_distribution(sessions: DataFrame) -> DataFrame:
    """Sessions per length bucket; buckets without sessions are absent."""
    return (
        sessions.groupBy(duration_bucket("session_duration_seconds").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def rank_buckets(distribution: DataFrame) -> DataFrame:
    """Buckets from most to least populated, ties by label, with a 1-based ``rank``.

    The window has no partition key, but it runs after the aggregate, over at most four rows.
    """
    order = Window.orderBy(F.col("sessions").desc(), F.col("bucket").asc())
    ranked = distribution.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "bucket", "sessions").orderBy("rank")


def conversion_funnel(sessions: DataFrame) -> DataFrame:
    """One row: summed views, cart additions and purchases and purchases per hundred views.

    The rate is rounded half up to 2 places, NULL without views, and may exceed 100 because it
    counts events and ignores their order.
    """
    totals = sessions.agg(
        F.sum("view_count").cast("long").alias("total_views"),
        F.sum("addtocart_count").cast("long").alias("total_atc"),
        F.sum("transaction_count").cast("long").alias("total_purchases"),
    )
    return totals.withColumn("conversion_rate", percent_half_up("total_purchases", "total_views"))


def event_type_breakdown(events: DataFrame) -> DataFrame:
    """Rows and share of all rows per event type; NULL is a group and case matters.

    The share's denominator is a window over the aggregated rows, one per distinct type.
    """
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    return with_shares(counts)


def with_shares(counts: DataFrame) -> DataFrame:
    """Adds ``share = events / sum(events)`` over an already aggregated, small result."""
    everything = Window.partitionBy()
    return counts.withColumn("share", F.col("events").cast("double") / F.sum("events").over(everything))


def traffic_bucket(ms_column: str = "timestamp", width_ms: int = TRAFFIC_BUCKET_MS):
    """Start of the epoch-aligned traffic bucket as a TIMESTAMP; -1 ms falls 10 s before the epoch."""
    return to_instant(floor_to(ms_column, width_ms))


def events_over_time(events: DataFrame, width_ms: int = TRAFFIC_BUCKET_MS) -> DataFrame:
    """Rows per 10-second bucket of event time; rows without a time and empty buckets are absent."""
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(traffic_bucket("timestamp", width_ms).alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def unique_users(events: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL user ids (a two-phase distinct aggregate)."""
    return events.agg(F.count_distinct("user_id").alias("users"))


def unique_users_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL user ids.

    At ``rsd=0.01`` the sketch keeps 2^14 registers per partial aggregate, a fixed few KB
    whatever the input, and the estimate stays well within 5% of the exact count.
    """
    return events.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users"))


def top_items(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with most ``view`` events; ties by item id ascending."""
    views = (
        events.where((F.col("event_type") == F.lit(VIEW)) & F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    return views.orderBy(F.col("views").desc(), F.col("item_id").asc()).limit(k)


def duplicate_sessions(table: DataFrame) -> DataFrame:
    """Session ids stored in more than one row: ``copies`` rows and ``variants`` distinct rows.

    Identical rows are collapsed first by grouping on all nine columns (NULLs compare equal),
    so a session loaded thousands of times costs one partial row per task.
    """
    versions = table.groupBy(*WAREHOUSE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_session = versions.groupBy("session_id").agg(
        F.sum("_copies").cast("long").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    return per_session.where(F.col("copies") > 1)


def verify_load(table: DataFrame) -> DataFrame:
    """Quality gate: ``row_count`` of the table and ``passed`` when it is not empty."""
    return table.agg(F.count(F.lit(1)).alias("row_count")).withColumn("passed", F.col("row_count") > 0)


# Lateness buckets: upper bounds in milliseconds and labels; the last bucket is open.
LATENESS_BUCKETS = (
    (0, "early"),
    (60_000, "< 1 min"),
    (600_000, "1-10 min"),
    (3_600_000, "10-60 min"),
    (21_600_000, "1-6 h"),
    (86_400_000, "6-24 h"),
    (604_800_000, "1-7 d"),
)
LATEST_BUCKET = ">= 7 d"


def lateness_distribution(events: DataFrame) -> DataFrame:
    """Records per lateness bucket: broker append time minus event time.

    ``events`` are decoded records with ``broker_ms`` (see ``codec.decode_with_broker_time``).
    Records without an event time are left out. ``early`` holds events stamped after the
    broker received them (client clock skew).
    """
    difference = F.try_subtract(F.col("broker_ms"), F.col("timestamp"))
    # A difference too large for BIGINT is only possible for absurd times; its sign decides.
    lateness = F.coalesce(
        difference,
        F.when(F.col("timestamp") > F.col("broker_ms"), F.lit(-1)).otherwise(F.lit(2**62)),
    )
    label, order = None, None
    for i, (bound, text) in enumerate(LATENESS_BUCKETS):
        cond = lateness < F.lit(bound)
        label = F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    label = label.otherwise(F.lit(LATEST_BUCKET))
    order = order.otherwise(F.lit(len(LATENESS_BUCKETS)))
    counts = (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(order.alias("bucket_order"), label.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return counts.withColumn("bucket_order", F.col("bucket_order").cast("int"))


def busiest_users(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most events per active clock hour, from complete rows.

    Two partial aggregates (per user and hour, then per user) keep a crawler's millions of
    events to one row per hour before the per-user step.
    """
    hourly = (
        events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("user_id", floor_to("timestamp", 3_600_000).alias("_hour"))
        .agg(F.count(F.lit(1)).alias("_events"))
    )
    per_user = hourly.groupBy("user_id").agg(
        F.sum("_events").cast("long").alias("events"), F.count(F.lit(1)).alias("active_hours")
    )
    ranked = per_user.withColumn("events_per_active_hour", F.col("events") / F.col("active_hours"))
    return ranked.orderBy(F.col("events_per_active_hour").desc(), F.col("user_id").asc()).limit(k)


# What makes one stored version of a session fuller than another, the weightiest first.
_FULLNESS = (
    "total_events",
    "session_end",
    "session_start",
    "view_count",
    "addtocart_count",
    "transaction_count",
    "session_duration_seconds",
)


def fullest_versions(table: DataFrame) -> DataFrame:
    """One stored row per user and session, the fullest, and ``copies``, how many there were.

    Rows without a user name no session and are left out. No stored column tells which load
    is newest, but later loads of a session only add events to it.
    """
    versions = table.where(F.col("user_id").isNotNull()).groupBy("user_id", "session_id")
    best = versions.agg(F.max(F.struct(*_FULLNESS)).alias("_best"), F.count(F.lit(1)).alias("copies"))
    return best.select("user_id", "session_id", "_best.*", "copies").select(*WAREHOUSE_COLUMNS, "copies")


def reconcile_sessions(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per status, how many session ids the stored warehouse table and a rebuild agree on.

    ``rebuilt`` is in the warehouse shape (see ``sessions.warehouse_projection``). Stored
    rows are first collapsed to distinct versions. Statuses: ``match`` (one stored version,
    equal to the rebuild), ``stale_copies`` (the rebuild is stored along with other versions),
    ``differs`` (no stored version equals it), ``only_stored``, ``only_rebuilt``.
    """
    versions = stored.select(*WAREHOUSE_COLUMNS).distinct()
    fresh = rebuilt.select(*WAREHOUSE_COLUMNS).withColumn("_fresh", F.lit(True))
    compared = versions.alias("s").join(
        fresh.alias("r"),
        [F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in WAREHOUSE_COLUMNS],
        "left",
    )
    per_id = compared.groupBy(F.col("s.session_id").alias("session_id")).agg(
        F.count(F.lit(1)).alias("_versions"), F.max(F.col("r._fresh").isNotNull()).alias("_has_fresh")
    )
    ids = rebuilt.select("session_id", F.lit(True).alias("_rebuilt"))
    both = per_id.join(ids, "session_id", "full")
    status = (
        F.when(F.col("_versions").isNull(), F.lit("only_rebuilt"))
        .when(F.col("_rebuilt").isNull(), F.lit("only_stored"))
        .when(F.col("_has_fresh") & (F.col("_versions") == 1), F.lit("match"))
        .when(F.col("_has_fresh"), F.lit("stale_copies"))
        .otherwise(F.lit("differs"))
    )
    return both.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("sessions"))


def sessions_per_day(sessions: DataFrame) -> DataFrame:
    """Per UTC day of session start: sessions, events, type counts and the conversion rate."""
    daily = sessions.groupBy(_session_date().alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("total_events").cast("long").alias("events"),
        F.sum("view_count").cast("long").alias("total_views"),
        F.sum("addtocart_count").cast("long").alias("total_atc"),
        F.sum("transaction_count").cast("long").alias("total_purchases"),
    )
    return daily.withColumn("conversion_rate", percent_half_up("total_purchases", "total_views"))


def _session_date() -> Column:
    return utc_date("session_start")


def repeat_visitors(sessions: DataFrame) -> DataFrame:
    """Per ISO week (starting Monday, UTC) of session start: active users, users with sessions on
    two or more days, and the share of the week's purchases those returning users made.

    Rolled up per (user, day) and then per (user, week) before the weekly totals, each step
    a partial aggregate.
    """
    day = _session_date()
    week = F.date_sub(F.col("_day"), (F.dayofweek("_day") + F.lit(5)) % F.lit(7))
    daily = sessions.groupBy("user_id", day.alias("_day")).agg(F.sum("transaction_count").alias("_bought"))
    weekly = daily.groupBy("user_id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("_days"), F.sum("_bought").alias("_bought")
    )
    returning = F.col("_days") >= 2
    totals = weekly.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(returning).alias("returning_users"),
        F.sum("_bought").cast("long").alias("purchases"),
        F.coalesce(F.sum(F.when(returning, F.col("_bought"))), F.lit(0)).cast("long").alias("returning_purchases"),
    )
    return totals.withColumn(
        "returning_purchase_share",
        F.when(F.col("purchases") > 0, F.col("returning_purchases") / F.col("purchases")),
    )


def cart_abandonment(sessions: DataFrame) -> DataFrame:
    """Per UTC day of session start: sessions with a cart addition, those without a purchase,
    and the abandoned fraction."""
    carted = sessions.where(F.col("addtocart_count") > 0)
    daily = carted.groupBy(_session_date().alias("session_date")).agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count_if(F.col("transaction_count") == 0).alias("abandoned_sessions"),
    )
    return daily.withColumn("abandonment_rate", F.col("abandoned_sessions") / F.col("cart_sessions"))


def hourly_traffic_by_type(events: DataFrame) -> DataFrame:
    """Rows per UTC hour of event time and event type (NULL type is a group); no-time rows left out."""
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(to_instant(floor_to("timestamp", 3_600_000)).alias("hour_start"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


__all__ = [
    "busiest_users",
    "cart_abandonment",
    "conversion_funnel",
    "duplicate_sessions",
    "duration_distribution",
    "event_type_breakdown",
    "events_over_time",
    "fullest_versions",
    "hourly_traffic_by_type",
    "lateness_distribution",
    "rank_buckets",
    "reconcile_sessions",
    "repeat_visitors",
    "sessions_per_day",
    "top_items",
    "top_users",
    "traffic_bucket",
    "unique_users",
    "unique_users_approx",
    "user_summary",
    "user_summary_from_sessions",
    "verify_load",
    "with_shares",
]
