"""How visitors behave across and within sessions: paths, baskets, retention, and crawlers' weight.

All of it starts from the per-(user, cell) roll-up of ``sessionflow.operators.sessions``, so a
crawler's events are combined before they meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.events import count_type, percent_half_up
from sessionflow.functions.time import bucket_index
from sessionflow.operators.sessions import cell_of, cells_of, complete_events, numbered_cells
from sessionflow.schema import ADDTOCART, SESSION_GAP_MS, TRANSACTION, VIEW

DAY_MS = 86_400_000
# Epoch day 0 is a Thursday, so Mondays are the days d with (d + 3) % 7 = 0.
_DAYS_SINCE_MONDAY = 3

# One digit per step while paths are built, in the order that steps at equal times take.
_STEP_DIGITS = {VIEW: "1", ADDTOCART: "2", TRANSACTION: "3"}


def _steps_at_one_time() -> Column:
    """The distinct known types among a group's rows, as digits."""
    return F.concat(
        *[F.when(F.count_if(F.col("event_type") == t) > 0, F.lit(d)).otherwise("") for t, d in _STEP_DIGITS.items()]
    )


def _without_repeats(digits: Column) -> Column:
    return F.regexp_replace(digits, r"(.)\1+", "$1")


def _named_steps(digits: Column) -> Column:
    for name, digit in _STEP_DIGITS.items():
        digits = F.replace(digits, F.lit(digit), F.lit(f"{name}>"))
    return F.rtrim(digits, F.lit(">"))


def session_path_patterns(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions, views, purchases and conversion per path, such as ``view>addtocart>transaction``.

    A path names the known event types of a session in time order, a type that follows itself
    once. At equal times views come before cart additions and these before purchases. Sessions
    without a known type have the empty path.

    Events are first rolled up per user and time. Within a cell, times that only repeat the
    step before them are dropped before the cell's steps are gathered, so what a session
    gathers is about as long as its path.
    """
    times = complete_events(events).groupBy("user_id", cell_of(gap_ms).alias("_cell"), "timestamp").agg(
        _steps_at_one_time().alias("_steps"),
        F.count(F.lit(1)).alias("_n"),
        count_type(VIEW).alias("_v"),
        count_type(TRANSACTION).alias("_p"),
    )
    in_cell = Window.partitionBy("user_id", "_cell").orderBy("timestamp")
    changed = F.when(~F.col("_steps").eqNullSafe(F.right(F.lag("_steps").over(in_cell), F.lit(1))), F.col("_steps"))
    cells = times.withColumn("_change", changed).groupBy("user_id", "_cell").agg(
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.sum("_n").alias("_rows"),
        F.sum("_v").alias("_views"),
        F.sum("_p").alias("_purchases"),
        F.sort_array(F.collect_list(F.when(F.col("_change") != "", F.struct("timestamp", "_change")))).alias("_path"),
    )
    in_order = F.sort_array(F.collect_list(F.struct("_cell", F.array_join("_path._change", "").alias("steps"))))
    per_session = numbered_cells(cells, gap_ms).groupBy("user_id", "session_number").agg(
        in_order.alias("_path"), F.sum("_views").alias("_views"), F.sum("_purchases").alias("_purchases")
    )
    paths = per_session.groupBy(_without_repeats(F.array_join("_path.steps", "")).alias("_digits")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("_views").cast("long").alias("total_views"),
        F.sum("_purchases").cast("long").alias("total_purchases"),
    )
    return paths.select(
        _named_steps(F.col("_digits")).alias("path"),
        "sessions",
        "total_views",
        "total_purchases",
        percent_half_up("total_purchases", "total_views").alias("conversion_rate"),
    )


def baskets(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``user_id``, ``session_number`` and ``item_id`` of every item bought in a session, once each."""
    complete = complete_events(events)
    numbered = numbered_cells(cells_of(complete, gap_ms), gap_ms).select("user_id", "_cell", "session_number")
    bought = complete.where((F.col("event_type") == TRANSACTION) & F.col("item_id").isNotNull())
    per_cell = bought.select("user_id", cell_of(gap_ms).alias("_cell"), "item_id").distinct()
    return per_cell.join(numbered, ["user_id", "_cell"]).select("user_id", "session_number", "item_id").distinct()


def bought_together(events: DataFrame, k: int = 10, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per item, the ``k`` items found in most baskets with it, ties by the smaller related id.

    Baskets join themselves on the session, each pair once and mirrored only after counting.
    Best sellers' pairs are counted before the shuffle. The work is the sum of squared basket
    sizes; no basket is ever gathered into one row.
    """
    left = baskets(events, gap_ms)
    right = left.withColumnRenamed("item_id", "other_id")
    pairs = (
        left.join(right, ["user_id", "session_number"])
        .where(F.col("item_id") < F.col("other_id"))
        .groupBy("item_id", "other_id")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    ways = F.array(
        F.struct(F.col("item_id").alias("item_id"), F.col("other_id").alias("related_item_id")),
        F.struct(F.col("other_id").alias("item_id"), F.col("item_id").alias("related_item_id")),
    )
    related = pairs.select(F.explode(ways).alias("pair"), "sessions").select("pair.*", "sessions")
    best_first = Window.partitionBy("item_id").orderBy(F.col("sessions").desc(), "related_item_id")
    return related.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def weekly_retention(events: DataFrame) -> DataFrame:
    """Per week of first appearance, how many of its users were active in each later week.

    Weeks start on Monday, 00:00 UTC. Events are rolled up to one row per user and week
    before users' first weeks are looked up. A week outside the range of DATE has a NULL date.
    """
    day = bucket_index("timestamp", DAY_MS)
    week = F.floor((day + _DAYS_SINCE_MONDAY) / 7).alias("week")
    active = complete_events(events).select("user_id", week).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    counts = active.withColumn("cohort", first).groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("week") == F.col("cohort"), F.col("users"))).over(Window.partitionBy("cohort"))
    monday = (F.col("cohort") * 7 - _DAYS_SINCE_MONDAY).try_cast("int")
    return counts.withColumn("size", size).select(
        F.date_from_unix_date(monday).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).try_cast("int").alias("weeks_later"),
        "users",
        (F.col("users") / F.col("size")).alias("retained"),
    )


_LENGTHS = {"under_1_min": (None, 60), "from_1_to_5_min": (60, 300), "from_5_to_30_min": (300, 1800), "over_30_min": (1800, None)}


def user_totals(sessions: DataFrame) -> DataFrame:
    """Per user, everything that the session reports add up: counts, length and sessions per length."""
    seconds = F.col("session_duration_seconds")
    within = {
        name: (F.lit(True) if low is None else seconds >= low) & (F.lit(True) if high is None else seconds < high)
        for name, (low, high) in _LENGTHS.items()
    }
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("session_end") - F.col("session_start")).alias("span_ms"),
        F.sum("view_count").alias("total_views"),
        F.sum("addtocart_count").alias("total_atc"),
        F.sum("transaction_count").alias("total_purchases"),
        *[F.count_if(condition).alias(name) for name, condition in within.items()],
    )


def reports_without(totals: DataFrame, flagged: DataFrame) -> DataFrame:
    """The session reports over all users and over those that are not ``flagged``: two rows.

    ``totals`` come from ``user_totals``. ``flagged`` is a top-k list, so it is small. A scope
    without sessions has zero counts and NULL means, sums and rates.
    """
    marks = flagged.select("user_id", F.lit(True).alias("is_flagged"))
    marked = totals.join(F.broadcast(marks), "user_id", "left")
    summed = ["sessions", "span_ms", "total_views", "total_atc", "total_purchases", *_LENGTHS]
    scopes = {"all": F.lit(True), "without_flagged": F.col("is_flagged").isNull()}
    one_row = marked.agg(
        *[
            F.struct(
                F.lit(scope).alias("scope"),
                F.count_if(chosen).alias("users"),
                *[F.sum(F.when(chosen, F.col(c))).cast("long").alias(c) for c in summed],
            ).alias(scope)
            for scope, chosen in scopes.items()
        ]
    )
    rows = one_row.select(F.explode(F.array(*scopes)).alias("s")).select("s.*")
    return rows.select(
        "scope",
        "users",
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
        (F.col("span_ms") / (F.lit(1000.0) * F.col("sessions"))).alias("avg_duration"),
        "total_views",
        "total_atc",
        "total_purchases",
        percent_half_up("total_purchases", "total_views").alias("conversion_rate"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in _LENGTHS],
    )
