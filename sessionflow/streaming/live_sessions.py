"""Sessions from the event stream, delivered as they close and corrected by late events.

Each user's state is their *cells* (see ``sessionflow.operators.sessions``), which hold all that
sessions need and are far fewer than events. Every task first rolls its own records up into
cells, so that a busy user's events are combined before they move to that user's state. A trigger
compares the user's sessions before and after its cells and hands on only what changed.

The changes go to one folder per trigger, which a replayed trigger replaces. Every
``MERGE_EVERY`` triggers they are merged into one table. A session is closed once the newest
record read, by broker time, is more than the gap younger than the session's end; readers see
closed sessions only.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sessionflow.functions.events import type_flag
from sessionflow.operators import sessions
from sessionflow.operators.codec import decode_with_broker_time
from sessionflow.schema import ADDTOCART, SESSION_COLUMNS, SESSION_GAP_MS, SESSION_SCHEMA, TRANSACTION, VIEW
from sessionflow.sources.workspace import finished_folders

SESSIONS_TRIGGER = {"processingTime": "30 seconds"}
MERGE_EVERY = 100

_COUNTS = ["_rows", "_views", "_carts", "_purchases"]
_CELL = ["_cell", "_first", "_last", *_COUNTS]
_BY_CELL = {"_first": "min", "_last": "max", **dict.fromkeys(_COUNTS, "sum")}
# ``whole`` is false in the rows of events without a user or a time, which only tell the time.
# Both kinds of rows cross the state packed: for each user Spark handles every column apart.
_PACKED_CELLS = "user_id BIGINT, whole BOOLEAN, cells BINARY"
_CHANGED = ["user_id", "whole", "newest", "session_number", "gone", *_CELL[1:]]
_CHANGES = ", ".join(f"{c} BIGINT" for c in _CHANGED)
_STATE = "cells BINARY, sessions_before BIGINT, newest BIGINT"
_LOG = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SESSION_SCHEMA) + ", newest BIGINT, batch_id BIGINT"
_KEY = ["user_id", "session_id"]


def _rolled_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per user of each batch of events, with the user's cells."""
    for batch in batches:
        rolled = batch.groupby(["user_id", "whole", "_cell"], as_index=False).agg({"newest": "max"} | _BY_CELL)
        users = rolled[["user_id", "whole"]].drop_duplicates()
        cells = np.split(rolled[["newest", *_CELL]].to_numpy(np.int64), users.index[1:])
        yield users.assign(cells=[c.tobytes() for c in cells])


def _unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The changed sessions of many users as rows."""
    for batch in batches:
        rows = np.frombuffer(b"".join(batch["changes"]), np.int64)
        yield pd.DataFrame(rows.reshape(-1, len(_CHANGED)), columns=_CHANGED)


def _merged(rows: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Rows of cell columns combined by ``groups``, whose equal values stand together."""
    if not len(rows):
        return rows
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    first, last = np.minimum.reduceat(rows[:, 1], starts), np.maximum.reduceat(rows[:, 2], starts)
    return np.column_stack([rows[starts, 0], first, last, np.add.reduceat(rows[:, 3:], starts)])


def _sessions(cells: np.ndarray, gap_ms: int) -> np.ndarray:
    """One user's sessions in order, from cells in order."""
    # The next cell begins later, so that its distance fits an unsigned number, however large.
    silent = (cells[1:, 1] - cells[:-1, 2]).view(np.uint64) > np.uint64(gap_ms)
    return _merged(cells, np.r_[0, np.cumsum(silent)][: len(cells)])


def _changed_sessions(
    key: tuple[int, bool], batches: Iterator[pd.DataFrame], state: GroupState, gap_ms: int, lateness_ms: int | None
) -> Iterator[pd.DataFrame]:
    """The sessions of one user that a trigger's cells add, change or remove (``gone``).

    Most users bring a few cells, so that any work on data frames would cost more than the sessions.
    """
    new = np.frombuffer(b"".join(cells for batch in batches for cells in batch["cells"]), np.int64).reshape(-1, 1 + len(_CELL))
    newest, new = int(new[:, 0].max()), new[:, 1:]
    if not key[1]:
        yield _packed(key, newest, np.zeros(1, np.int64), np.ones(1, np.int64), np.zeros((1, len(_CELL)), np.int64))
        return
    stored, before, seen = state.get if state.exists else (b"", 0, None)
    old = np.frombuffer(bytes(stored), np.int64).reshape(-1, len(_CELL))
    if lateness_ms is not None and seen is not None:
        new = new[new[:, 2] >= seen - lateness_ms]
    cells = np.concatenate([old, new])
    cells = cells[np.argsort(cells[:, 0], kind="stable")]
    cells = _merged(cells, cells[:, 0])
    was, now = _sessions(old, gap_ms), _sessions(cells, gap_ms)
    both = min(len(was), len(now))
    differs = np.ones(len(now), bool)
    differs[:both] = (now[:both, 1:] != was[:both, 1:]).any(axis=1)
    changed = np.flatnonzero(differs)
    numbers = before + 1 + np.r_[changed, np.arange(both, len(was))]
    gone = np.r_[np.zeros(len(changed), np.int64), np.ones(len(was) - both, np.int64)]
    newest = max(newest, seen or newest)
    if lateness_ms is not None:
        # Cells that may still come begin more than a gap after the end of these sessions.
        done = np.flatnonzero(now[:, 2] < newest - lateness_ms - 2 * gap_ms)
        if len(done):
            cells = cells[cells[:, 1] > now[done[-1], 2]]
            before += int(done[-1]) + 1
    state.update((cells.tobytes(), before, newest))
    yield _packed(key, newest, numbers, gone, np.concatenate([now[changed], was[both:]]))


def _packed(key: tuple[int, bool], newest: int, numbers: np.ndarray, gone: np.ndarray, found: np.ndarray) -> pd.DataFrame:
    user = np.tile(np.array([key[0], key[1], newest], np.int64), (len(numbers), 1))
    return pd.DataFrame({"changes": [np.column_stack([user, numbers, gone, found[:, 1:]]).tobytes()]})


def session_changes(records: DataFrame, gap_ms: int = SESSION_GAP_MS, lateness_ms: int | None = None) -> DataFrame:
    """The record stream as a stream of changed sessions; parameters as in ``start_live_sessions``."""
    # Broker times are rounded up to whole milliseconds, so that later than a time stays later.
    rounded = records.withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 0.000999 SECOND"))
    time, user = F.col("timestamp"), F.col("user_id")
    flags = [type_flag(t).cast("long").alias(c) for t, c in zip((VIEW, ADDTOCART, TRANSACTION), _COUNTS[1:])]
    # Without NULLs pandas keeps whole numbers exact.
    rows = decode_with_broker_time(rounded).select(
        F.coalesce(user, F.lit(0)).alias("user_id"),
        (user.isNotNull() & time.isNotNull()).alias("whole"),
        F.col("broker_ms").alias("newest"),
        F.when(user.isNotNull() & time.isNotNull(), sessions.cell_of(gap_ms)).otherwise(0).alias("_cell"),
        F.coalesce(time, F.lit(0)).alias("_first"), F.coalesce(time, F.lit(0)).alias("_last"),
        F.lit(1).cast("long").alias("_rows"), *flags,
    )
    rows = rows.withColumn("user_id", F.when(F.col("whole"), F.col("user_id")).otherwise(0))
    update = functools.partial(_changed_sessions, gap_ms=gap_ms, lateness_ms=lateness_ms)
    packed = rows.mapInPandas(_rolled_up, _PACKED_CELLS).groupBy("user_id", "whole").applyInPandasWithState(
        update, "changes BINARY", _STATE, "update", GroupStateTimeout.NoTimeout
    )
    return packed.mapInPandas(_unpacked, _CHANGES).withColumns({c: F.col(c).cast("boolean") for c in ("whole", "gone")})


def start_live_sessions(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    gap_ms: int = SESSION_GAP_MS,
    lateness_ms: int | None = None,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Keeps the sessions of a record stream current under ``path``; ``read_live_sessions`` reads them.

    Late events correct what is stored, however late they are, so each user's cells are kept for
    good. With ``lateness_ms`` events are left out once they are that much older than the newest
    record of their user (give or take the width of a cell), and cells that can no longer change
    are dropped from the state.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        named = sessions.scored_sessions(batch)
        # A removed session has no times; the rows of no user only carry the newest time. One pass over
        # the batch, since each one updates the state anew.
        log = named.select(
            *[F.when(F.col("whole"), F.col(c)).alias(c) for c in _KEY],
            *[F.when(~F.col("gone"), F.col(c)).alias(c) for c in SESSION_COLUMNS if c not in _KEY],
            "newest", F.lit(batch_id).cast("long").alias("batch_id"),
        )
        log.write.mode("overwrite").parquet(f"{path}/changes-{batch_id:012d}")
        if (batch_id + 1) % merge_every == 0:
            _latest(batch.sparkSession, path).write.mode("overwrite").parquet(f"{path}/merged-{batch_id:012d}")

    stream = session_changes(records, gap_ms, lateness_ms)
    return (
        stream.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or SESSIONS_TRIGGER)).start()
    )


def _latest(spark: SparkSession, path: str) -> DataFrame:
    """The last change of every session, from the last merged table and the changes since."""
    merged = sorted(finished_folders(spark, path, "merged-"))[-1:]
    since = merged[0].rsplit("-", 1)[-1] if merged else ""
    found = [*merged, *(f for f in finished_folders(spark, path, "changes-") if f.rsplit("-", 1)[-1] > since)]
    log = spark.read.schema(_LOG).parquet(*found) if found else spark.createDataFrame([], _LOG)
    values = [c for c in SESSION_COLUMNS if c not in _KEY]
    last = log.groupBy(*_KEY).agg(
        F.max_by(F.struct(*values), "batch_id").alias("last"), F.max("newest").alias("newest"), F.max("batch_id").alias("batch_id")
    )
    return last.select(*_KEY, *[f"last.{c}" for c in values], "newest", "batch_id")


def read_live_sessions(spark: SparkSession, path: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """The closed sessions as of the last finished trigger, as ``session_metrics`` scores them."""
    latest = _latest(spark, path)
    newest = latest.agg(F.max("newest")).first()[0]
    closed = F.col("session_end") < F.lit(newest).cast("long") - gap_ms
    return latest.where(closed).select(*SESSION_COLUMNS)
