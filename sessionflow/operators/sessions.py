"""Sessionization and per-session metrics.

A user's session ends after a silence strictly longer than the gap (30 minutes by default):
a gap of exactly 1,800,000 ms stays in the session, 1,800,001 ms opens a new one. Sessions
are numbered per user from 1 in time order and named ``<user_id>_<number>``.

How the work is spread. A plain ``Window.partitionBy("user_id")`` puts every event of a user
in one task, so a single crawler can hold a large share of all rows in one sort. Instead the
events are first rolled up into *cells*: epoch-aligned slices of the gap's width, per user.
Two events in one cell are less than a gap apart, so a cell never splits a session, and a
session is a run of consecutive non-empty cells joined when the next cell's first event
follows the previous cell's last event by at most the gap. The roll-up is an ordinary
``groupBy`` with map-side partial aggregation, so a hot user or a block of repeated rows is
combined before the shuffle. The window then runs over cells, of which a user has at most one
per gap of elapsed time (48 a day) whatever the event volume. Event-level outputs join the
numbered cells back to the events on ``(user_id, cell)``; adaptive execution splits a hot
join key.

NULL handling follows the lake's contents. Session tables use complete rows only (see
``complete_events``). Event-level operators keep every row: NULL user ids form one group and
NULL times sort first, each opening its own session, so a user's n NULL-time rows all carry
number n and the first timed session is n + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from sessionflow.functions.events import EVENT_FLAGS, count_type, duration_bucket, type_flag, weighted
from sessionflow.functions.time import bucket_index, gap_exceeds, ms_to_seconds, seconds_between, to_instant
from sessionflow.schema import (
    ADDTOCART,
    EVENT_COLUMNS,
    RATE_WEIGHTS,
    SCORE_WEIGHTS,
    SESSION_GAP_MS,
    TRANSACTION,
    VIEW,
)

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def complete_events(events: DataFrame) -> DataFrame:
    """Rows that can be sessionized: both ``user_id`` and ``timestamp`` are set."""
    return events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())


def incomplete_events(events: DataFrame) -> DataFrame:
    """Rows set aside before sessionizing: ``user_id`` or ``timestamp`` is NULL (-1 is a time)."""
    return events.where(F.col("user_id").isNull() | F.col("timestamp").isNull())


def event_flags(events: DataFrame) -> DataFrame:
    """Adds 0/1 ``view_flag``, ``cart_flag`` and ``purchase_flag``; exact, case-sensitive match."""
    return events.select(*events.columns, *[type_flag(t).alias(name) for name, t in EVENT_FLAGS.items()])


def cell_of(gap_ms: int) -> Column:
    return bucket_index("timestamp", gap_ms)


def cells_of(events: DataFrame, gap_ms: int) -> DataFrame:
    """One row per (user_id, cell) with the cell's first and last time and its counts.

    NULL times form the cell NULL of their user; NULL users form one user.
    """
    return events.groupBy("user_id", cell_of(gap_ms).alias("_cell")).agg(
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
        count_type(VIEW).alias("_views"),
        count_type(ADDTOCART).alias("_carts"),
        count_type(TRANSACTION).alias("_purchases"),
    )


def merged_cells(cells: DataFrame) -> DataFrame:
    """Cells that were rolled up from parts of the events, as if from all of them at once."""
    counts = [F.sum(c).cast("long").alias(c) for c in ("_rows", "_views", "_carts", "_purchases")]
    return cells.groupBy("user_id", "_cell").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), *counts)


def sessions_from_cells(
    cells: DataFrame, gap_ms: int = SESSION_GAP_MS, weights: tuple[float, float, float] = SCORE_WEIGHTS
) -> DataFrame:
    """``session_metrics`` of events that are already rolled up into cells."""
    return _sessions_from_cells(numbered_cells(cells, gap_ms), weights)


def numbered_cells(cells: DataFrame, gap_ms: int, null_times_open: bool = True) -> DataFrame:
    """Numbers sessions along each user's cells.

    A timed cell opens a session when it is the user's first timed cell or its first event
    follows the previous cell's last event by more than the gap. The NULL-time cell sorts
    first and opens one session per row, or none with ``null_times_open=False``, for callers
    that drop those rows afterwards.
    """
    by_time = Window.partitionBy("user_id").orderBy(F.col("_cell").asc_nulls_first())
    prev_last = F.lag("_last").over(by_time)
    null_weight = F.col("_rows") if null_times_open else F.lit(0)
    opens = (
        F.when(F.col("_cell").isNull(), null_weight)
        .when(gap_exceeds(F.col("_first"), prev_last, gap_ms), F.lit(1))
        .otherwise(F.lit(0))
        .cast("long")
    )
    running = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cells.withColumn("_opens", opens).withColumn("session_number", F.sum("_opens").over(running))


def _session_id(user_id: Column, number: Column) -> Column:
    """``<user_id>_<number>``; with a NULL user the id is the bare number."""
    return F.concat_ws("_", user_id.cast("string"), number.cast("string"))


def _sessions_from_cells(numbered: DataFrame, weights: tuple[float, float, float]) -> DataFrame:
    sessions = numbered.groupBy("user_id", "session_number").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_rows").cast("long").alias("total_events"),
        F.sum("_views").cast("long").alias("view_count"),
        F.sum("_carts").cast("long").alias("addtocart_count"),
        F.sum("_purchases").cast("long").alias("transaction_count"),
    )
    return _scored(sessions, weights)


def scored_sessions(rolled_up: DataFrame, weights: tuple[float, float, float] = SCORE_WEIGHTS) -> DataFrame:
    """``session_metrics`` of rows that hold the cell columns of whole numbered sessions, beside
    their other columns."""
    names = ("session_start", "session_end", "total_events", "view_count", "addtocart_count", "transaction_count")
    cell = ("_first", "_last", "_rows", "_views", "_carts", "_purchases")
    return _scored(rolled_up.withColumnsRenamed(dict(zip(cell, names))), weights)


def _scored(sessions: DataFrame, weights: tuple[float, float, float]) -> DataFrame:
    counted = ("session_start", "session_end", "total_events", "view_count", "addtocart_count", "transaction_count")
    return sessions.select(
        "user_id",
        _session_id(F.col("user_id"), F.col("session_number")).alias("session_id"),
        *counted,
        *[c for c in sessions.columns if c not in ("user_id", "session_number", *counted)],
        ms_to_seconds(F.col("session_end") - F.col("session_start")).alias("session_duration_seconds"),
        weighted(F.col("view_count"), F.col("addtocart_count"), F.col("transaction_count"), weights).alias(
            "engagement_score"
        ),
    )


def session_metrics(
    events: DataFrame,
    gap_ms: int = SESSION_GAP_MS,
    weights: tuple[float, float, float] = SCORE_WEIGHTS,
) -> DataFrame:
    """One row per session of the complete rows of ``events``.

    Columns: user_id, session_id, session_start, session_end (epoch ms), total_events (any
    type), view_count, addtocart_count, transaction_count (exact type matches),
    session_duration_seconds ((end - start) / 1000) and engagement_score (weighted counts,
    1/3/5 by default, not normalized by length). Repeated rows all count; a client-sent
    session id is ignored.
    """
    return sessions_from_cells(cells_of(complete_events(events), gap_ms), gap_ms, weights)


def counted_session_metrics(
    events: DataFrame,
    observation: Observation,
    gap_ms: int = SESSION_GAP_MS,
    weights: tuple[float, float, float] = SCORE_WEIGHTS,
) -> DataFrame:
    """``session_metrics`` that also counts, into ``observation``, ``events_read`` and
    ``events_set_aside`` (rows without a user or a time).

    Incomplete rows travel as cells of their own, at most one per user plus the NULL user's
    cells, and are dropped just before the session roll-up. So the counts are taken in the
    last stage of whatever action computes the sessions, where Spark applies each task's
    metrics exactly once even when lost executors force earlier stages to rerun.
    """
    numbered = numbered_cells(cells_of(events, gap_ms), gap_ms, null_times_open=False)
    incomplete = F.col("user_id").isNull() | F.col("_cell").isNull()
    counted = numbered.observe(
        observation,
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("events_read"),
        F.coalesce(F.sum(F.when(incomplete, F.col("_rows"))), F.lit(0)).cast("long").alias("events_set_aside"),
    )
    return _sessions_from_cells(counted.where(~incomplete), weights)


def session_duration(sessions: DataFrame) -> DataFrame:
    """Per session, its length in fractional seconds."""
    return sessions.select("user_id", "session_id", "session_duration_seconds")


def engagement_score(sessions: DataFrame) -> DataFrame:
    """Per session, the weighted event-count score."""
    return sessions.select("user_id", "session_id", "engagement_score")


def with_engagement_rate(sessions: DataFrame, weights: tuple[float, float, float] = RATE_WEIGHTS) -> DataFrame:
    """Adds ``engagement_rate``: weighted counts (1/3/10) per minute of session; NULL at zero length."""
    minutes = F.col("session_duration_seconds") / F.lit(60.0)
    score = weighted(F.col("view_count"), F.col("addtocart_count"), F.col("transaction_count"), weights)
    return sessions.withColumn(
        "engagement_rate", F.when(F.col("session_duration_seconds") > 0, score / minutes).cast("double")
    )


def engagement_rate(sessions: DataFrame, weights: tuple[float, float, float] = RATE_WEIGHTS) -> DataFrame:
    """Per session, the per-minute engagement rate."""
    return with_engagement_rate(sessions, weights).select("user_id", "session_id", "engagement_rate")


def engaged_sessions(
    sessions: DataFrame,
    start_ms: int,
    end_ms: int,
    threshold: float = 0.8,
    score_column: str = "engagement_rate",
) -> DataFrame:
    """Sessions starting in ``[start_ms, end_ms)`` whose score is strictly above ``threshold``."""
    if score_column not in sessions.columns:
        sessions = with_engagement_rate(sessions)
    return sessions.where(
        (F.col(score_column) > F.lit(threshold))
        & (F.col("session_start") >= F.lit(start_ms))
        & (F.col("session_start") < F.lit(end_ms))
    )


def user_fits_int() -> Column:
    """True when ``user_id`` fits the warehouse's 32-bit INTEGER column."""
    return F.col("user_id").between(_INT_MIN, _INT_MAX)


def warehouse_projection(sessions: DataFrame) -> DataFrame:
    """Shapes sessions to the documented nine-column warehouse table with real timestamps.

    Sessions whose user id does not fit a 32-bit integer are left out; callers count them
    with ``user_fits_int``. The engagement score is not carried.
    """
    return sessions.where(user_fits_int()).select(
        "session_id",
        F.col("user_id").cast("int").alias("user_id"),
        to_instant("session_start").alias("session_start"),
        to_instant("session_end").alias("session_end"),
        "session_duration_seconds",
        F.col("view_count").cast("int").alias("view_count"),
        F.col("addtocart_count").cast("int").alias("addtocart_count"),
        F.col("transaction_count").cast("int").alias("transaction_count"),
        F.col("total_events").cast("int").alias("total_events"),
    )


# Rows of one user and cell beyond which the cell is not ordered in a single task.
CROWDED_ROWS = 2_000_000
# The key of a user's cell, see ``_with_keys``.
_CELL = ["_u", "_nu", "_c"]
# No cell index reaches this value, so it can stand for "no time" in a join key.
_NO_CELL = -(2**63)


def _with_keys(events: DataFrame, gap_ms: int) -> DataFrame:
    """Adds plain join keys: ``_u``/``_nu`` for the user (NULL users as one group) and ``_c``,
    the cell with NULL times as ``_NO_CELL``.

    Plain keys let the joins below be ordinary equi-joins, where NULL-safe comparisons would
    add two keys per column.
    """
    return events.select(
        "*",
        F.col("user_id").isNull().alias("_nu"),
        F.coalesce(F.col("user_id"), F.lit(0).cast("long")).alias("_u"),
        F.coalesce(cell_of(gap_ms), F.lit(_NO_CELL)).alias("_c"),
    )


def session_numbers(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Every event with ``session_number``: the user's count of session openings up to its time.

    All rows are kept. Tied times share a number; NULL times count as equal to each other and
    before all others.
    """
    keyed = _with_keys(events, gap_ms)
    cells = keyed.groupBy("_u", "_nu", "_c").agg(
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
    )
    by_time = Window.partitionBy("_u", "_nu").orderBy("_c")
    prev_last = F.lag("_last").over(by_time)
    opens = (
        F.when(F.col("_c") == F.lit(_NO_CELL), F.col("_rows"))
        .when(gap_exceeds(F.col("_first"), prev_last, gap_ms), F.lit(1))
        .otherwise(F.lit(0))
        .cast("long")
    )
    running = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (
        cells.withColumn("_opens", opens)
        .withColumn("session_number", F.sum("_opens").over(running))
        .select("_u", "_nu", "_c", "session_number")
    )
    joined = keyed.join(numbered, ["_u", "_nu", "_c"])
    return joined.select(*EVENT_COLUMNS, "session_number")


def sessionize(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Every event stamped with ``session_number`` and ``session_id``, which replaces the client's id."""
    numbered = session_numbers(events, gap_ms)
    return numbered.withColumn("session_id", _session_id(F.col("user_id"), F.col("session_number"))).select(
        *EVENT_COLUMNS, "session_number"
    )


def _previous_times(events: DataFrame, gap_ms: int, row_id: str | None = None, crowded: int = CROWDED_ROWS) -> DataFrame:
    """Every event with ``prev_timestamp``, the time of the row just before it in its user's order.

    Events are shuffled once, by user and cell. A window inside each cell gives all rows but a
    cell's first their predecessor; that row's is the last time of the user's previous cell, from
    the small table of cells. Among k rows tied at time t after a row at p, one row (the lowest
    row id) gets p and the others t. Rows without a time sort first, so their predecessor's time
    is always NULL.

    Only repeated rows can give a cell more than ``crowded`` rows. Such cells would keep one task
    busy, so their rows go through ``_previous_in_crowded_cells`` instead.

    ``row_id`` names a column that identifies rows and is stable across scans, such as the
    one ``read_event_lake_with_row_ids`` adds; without it, ids come from
    ``monotonically_increasing_id``, which is stable only while the input's partitioning is.
    """
    rid = F.col(row_id) if row_id else F.monotonically_increasing_id()
    untimed = events.where(F.col("timestamp").isNull()).select(
        *EVENT_COLUMNS, F.lit(None).cast("long").alias("prev_timestamp")
    )
    timed = _with_keys(events.where(F.col("timestamp").isNotNull()), gap_ms).withColumn("_rid", rid)
    along_cells = Window.partitionBy("_u", "_nu").orderBy("_c")
    cells = timed.groupBy("_u", "_nu", "_c").agg(F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("_rows"))
    cells = cells.withColumn("_prev_cell_last", F.lag("_last").over(along_cells)).drop("_last")
    # At most one crowded cell per ``crowded`` events, so the list is small enough to broadcast.
    full = cells.where(F.col("_rows") > crowded)
    keys = F.broadcast(full.select(*_CELL))
    in_cell = Window.partitionBy(*_CELL).orderBy("timestamp", "_rid")
    ordered = timed.join(keys, _CELL, "left_anti").withColumn("_prev_in_cell", F.lag("timestamp").over(in_cell))
    prev = F.coalesce("_prev_in_cell", "_prev_cell_last")
    normal = ordered.join(cells.drop("_rows"), _CELL).select(*EVENT_COLUMNS, prev.alias("prev_timestamp"))
    repeated = _previous_in_crowded_cells(timed.join(keys, _CELL, "left_semi"), full.drop("_rows"))
    return normal.unionByName(repeated).unionByName(untimed)


def _previous_in_crowded_cells(timed: DataFrame, cells: DataFrame) -> DataFrame:
    """``prev_timestamp`` for cells with many repeated rows, without ordering a cell in one task.

    Rows are first reduced to one per distinct time, by partial aggregates, and those are ordered.
    The joins back to the rows are ordinary ones, of which adaptive execution splits hot keys.
    """
    in_cell = Window.partitionBy(*_CELL).orderBy("timestamp")
    times = timed.groupBy(*_CELL, "timestamp").agg(F.min("_rid").alias("_first_rid"))
    times = times.withColumn("_prev_in_cell", F.lag("timestamp").over(in_cell)).join(cells, _CELL)
    timeline = times.select(*_CELL, "timestamp", "_first_rid", F.coalesce("_prev_in_cell", "_prev_cell_last").alias("_prev"))
    prev = F.when(F.col("_rid") == F.col("_first_rid"), F.col("_prev")).otherwise(F.col("timestamp"))
    return timed.join(timeline, [*_CELL, "timestamp"]).select(*EVENT_COLUMNS, prev.alias("prev_timestamp"))


def previous_event_time(events: DataFrame, gap_ms: int = SESSION_GAP_MS, row_id: str | None = None) -> DataFrame:
    """Every event with the time of the same user's previous event (NULL for the first).

    ``gap_ms`` only sets the width of the cells the work is split by; the result does not
    depend on it. ``row_id`` is as in ``_previous_times``.
    """
    return _previous_times(events, gap_ms, row_id)


def event_gaps(events: DataFrame, gap_ms: int = SESSION_GAP_MS, row_id: str | None = None) -> DataFrame:
    """Every event with ``prev_timestamp`` and ``time_diff``, the fractional seconds since it."""
    prev = _previous_times(events, gap_ms, row_id)
    return prev.withColumn("time_diff", seconds_between("timestamp", "prev_timestamp"))


def session_boundaries(events: DataFrame, gap_ms: int = SESSION_GAP_MS, row_id: str | None = None) -> DataFrame:
    """Every event with ``new_session``: 1 for a user's first event, a NULL time or a gap over the limit."""
    prev = _previous_times(events, gap_ms, row_id)
    opens = gap_exceeds("timestamp", "prev_timestamp", gap_ms)
    return prev.select(*EVENT_COLUMNS, opens.cast("int").alias("new_session"))


def item_funnel(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per item, the sessions that viewed, carted and bought it, and bought-per-viewed.

    Complete rows only. Events are rolled up per (user, cell, item) and joined to the
    numbered cells, not to the events, so a best-selling item's events are combined before
    any shuffle.
    """
    complete = complete_events(events).where(F.col("item_id").isNotNull())
    numbered = numbered_cells(cells_of(complete_events(events), gap_ms), gap_ms).select(
        "user_id", "_cell", "session_number"
    )
    per_cell = complete.groupBy("user_id", cell_of(gap_ms).alias("_cell"), "item_id").agg(
        F.max(type_flag(VIEW)).alias("_viewed"),
        F.max(type_flag(ADDTOCART)).alias("_carted"),
        F.max(type_flag(TRANSACTION)).alias("_bought"),
    )
    per_session = (
        per_cell.join(numbered, ["user_id", "_cell"])
        .groupBy("item_id", "user_id", "session_number")
        .agg(F.max("_viewed").alias("_viewed"), F.max("_carted").alias("_carted"), F.max("_bought").alias("_bought"))
    )
    funnel = per_session.groupBy("item_id").agg(
        F.sum("_viewed").cast("long").alias("sessions_viewed"),
        F.sum("_carted").cast("long").alias("sessions_carted"),
        F.sum("_bought").cast("long").alias("sessions_bought"),
    )
    return funnel.withColumn(
        "bought_per_viewed",
        F.when(F.col("sessions_viewed") > 0, F.col("sessions_bought") / F.col("sessions_viewed")),
    )


def checkout_latency(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions per bucket of time from their first cart addition to the next purchase.

    Complete rows only. A session counts when it has a purchase at or after its first cart
    addition; earlier purchases do not matter. Buckets are the session-length buckets. Per cell
    two purchases are enough: its first, and its first since the cell's first cart addition.
    """
    added, bought = F.col("event_type") == F.lit(ADDTOCART), F.col("event_type") == F.lit(TRANSACTION)
    times = complete_events(events).groupBy("user_id", cell_of(gap_ms).alias("_cell"), "timestamp").agg(
        F.count(F.lit(1)).alias("_n"), F.max(added).alias("_added"), F.max(bought).alias("_bought")
    )
    cart = F.min(F.when(F.col("_added"), F.col("timestamp"))).over(Window.partitionBy("user_id", "_cell"))
    purchase = F.when(F.col("_bought"), F.col("timestamp"))
    cells = times.withColumn("_cart", cart).groupBy("user_id", "_cell").agg(
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.sum("_n").alias("_rows"),
        F.min("_cart").alias("_cart"),
        F.min(purchase).alias("_purchase"),
        F.min(F.when(F.col("timestamp") >= F.col("_cart"), purchase)).alias("_purchase_after"),
    )
    session = Window.partitionBy("user_id", "session_number")
    placed = numbered_cells(cells, gap_ms).withColumn("_first_cart", F.min("_cart").over(session))
    later = F.when(F.col("_purchase") >= F.col("_first_cart"), F.col("_purchase"))
    per_session = placed.groupBy("user_id", "session_number").agg(
        F.min("_first_cart").alias("_cart"), F.min(F.least(later, "_purchase_after")).alias("_purchase")
    )
    latency = seconds_between("_purchase", "_cart")
    checked_out = per_session.where(F.col("_purchase").isNotNull())
    return checked_out.groupBy(duration_bucket(latency).alias("bucket")).agg(F.count(F.lit(1)).alias("sessions"))


__all__ = [
    "checkout_latency",
    "complete_events",
    "counted_session_metrics",
    "engaged_sessions",
    "engagement_rate",
    "engagement_score",
    "event_flags",
    "event_gaps",
    "incomplete_events",
    "item_funnel",
    "previous_event_time",
    "session_boundaries",
    "session_duration",
    "session_metrics",
    "session_numbers",
    "sessionize",
    "user_fits_int",
    "warehouse_projection",
    "with_engagement_rate",
]
