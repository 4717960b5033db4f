"""The hourly session load without a full rebuild.

Sessions depend on a user's whole history: a late event can join two sessions and renumber all
that follow. Kept beside the session table are therefore the users' *cells* (see
``sessionflow.operators.sessions``), which hold all that sessions need and are far fewer than
events. A load adds the cells of its new events and renumbers only the users who have some.

Cells are stored per load. Running a load again replaces its own cells, so it counts nothing
twice and, after a crash halfway, finishes the work. Sessions are stored in buckets of users, and
a load rewrites only buckets in which a session changed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators import sessions
from sessionflow.plans.jobs import write_counted
from sessionflow.plans.lake_sessions import sessions_sql
from sessionflow.plans.topic import STRICT_EVENTS_SQL, land_records, records
from sessionflow.schema import SESSION_COLUMNS, SESSION_GAP_MS, SESSION_SCHEMA
from sessionflow.sources.lake import read_event_lake
from sessionflow.sources.workspace import path_exists, run_folder

# Start of the hour from which records count as new: 22 June 2026, 00:00 UTC, in epoch ms.
SINCE_MS = 1782086400000
_KEY = ["user_id", "session_id"]
_VALUES = [c for c in SESSION_COLUMNS if c not in _KEY]


@dataclass
class LoadChanges:
    """The rows by which a load changed the session table, and how many events it set aside."""

    changes: DataFrame
    set_aside: int


class SessionTable:
    """Sessions under ``folder``, kept up to date load by load.

    ``buckets`` is fixed when the table is made. More buckets mean smaller rewrites and more
    files.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16, gap_ms: int = SESSION_GAP_MS):
        self.spark, self.folder, self.buckets, self.gap_ms = spark, folder, buckets, gap_ms

    def read(self) -> DataFrame:
        return self._stored().select(*SESSION_COLUMNS)

    def load(self, events: DataFrame, name: str) -> LoadChanges:
        """Folds in the events of load ``name`` and returns what changed.

        Changes have ``change`` (``insert``, ``update`` or ``delete``) and the new values, NULL for
        deleted sessions. Events without a user or a time are set aside. Loaded again with other
        events, a load also drops what its earlier events brought.
        """
        set_aside = write_counted(sessions.incomplete_events(events), f"{self.folder}/set_aside/load={name}")
        complete = sessions.complete_events(events)
        cells = sessions.cells_of(complete, self.gap_ms)
        # Noted before the cells are replaced: a run that breaks off in between must still find
        # the users whose cells are gone.
        touched = f"{self.folder}/users/load={name}"
        complete.select("user_id").distinct().write.mode("append").parquet(touched)
        cells.write.mode("overwrite").parquet(f"{self.folder}/cells/load={name}")
        users = self.spark.read.schema("user_id BIGINT").parquet(touched).distinct()
        history = self.spark.read.schema(cells.schema).parquet(f"{self.folder}/cells").join(users, "user_id", "left_semi")
        rebuilt = sessions.sessions_from_cells(sessions.merged_cells(history), self.gap_ms)
        path = f"{self.folder}/changes/{uuid.uuid4().hex}"
        changes = session_changes(self.read().join(users, "user_id", "left_semi"), rebuilt)
        changes.withColumn("bucket", self._bucket()).write.parquet(path)
        changes = self.spark.read.parquet(path)
        self._apply(changes)
        return LoadChanges(changes.drop("bucket"), set_aside)

    def _bucket(self):
        return F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int")

    def _stored(self) -> DataFrame:
        schema = SESSION_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " ") + ", bucket INT"
        path = f"{self.folder}/sessions"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _apply(self, changes: DataFrame) -> None:
        """Rewrites the buckets that changes fall into; at most ``buckets`` numbers reach the driver."""
        touched = [r["bucket"] for r in changes.select("bucket").distinct().collect()]
        if not touched:
            return
        columns = [*SESSION_COLUMNS, "bucket"]
        kept = self._stored().where(F.col("bucket").isin(touched)).join(changes.select(*_KEY), _KEY, "left_anti")
        now = kept.select(*columns).unionByName(changes.where("change != 'delete'").select(*columns))
        now.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket"
        ).parquet(f"{self.folder}/sessions")


def session_changes(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """One row per session that must change for ``stored`` to equal ``rebuilt``."""
    old = stored.select(*_KEY, F.struct(*_VALUES).alias("old"))
    new = rebuilt.select(*_KEY, F.struct(*_VALUES).alias("new"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    differing = old.join(new, _KEY, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return differing.select(*_KEY, change.alias("change"), "new.*")


def incremental_session_load(spark: SparkSession, tables: str, since_ms: int = SINCE_MS) -> DataFrame:
    """The changes that records appended to the topic from ``since_ms`` on make to the session table.

    The table is first filled with all earlier records.
    """
    folder = run_folder(spark, "incremental-sessions")
    table = SessionTable(spark, f"{folder}/table")
    is_new = F.col("timestamp") >= F.timestamp_millis(F.lit(since_ms))

    def load(part: DataFrame, name: str) -> LoadChanges:
        # Landed first, so that each record is decoded once.
        land_records(part, f"{folder}/events/{name}")
        return table.load(read_event_lake(spark, f"{folder}/events/{name}"), name)

    load(records(spark, tables).where(~is_new), "history")
    return load(records(spark, tables).where(is_new), f"from-{since_ms}").changes


def _decoded_sql(condition: str) -> str:
    return "(" + STRICT_EVENTS_SQL.replace("FROM topic_records", f"FROM topic_records WHERE {condition}") + ")"


# Sessions of the earlier records compared with those of all records.
INCREMENTAL_SESSION_LOAD_SQL = f"""
WITH old AS ({sessions_sql(_decoded_sql(f'epoch_us("timestamp") < {SINCE_MS}000'))} SELECT * FROM sessions),
new AS ({sessions_sql(_decoded_sql("TRUE"))} SELECT * FROM sessions)
SELECT user_id, session_id,
       CASE WHEN old.session_start IS NULL THEN 'insert' WHEN new.session_start IS NULL THEN 'delete' ELSE 'update' END AS change,
       {", ".join(f"new.{c}" for c in _VALUES)}
FROM old FULL JOIN new USING (user_id, session_id)
WHERE ({", ".join(f"old.{c}" for c in _VALUES)}) IS DISTINCT FROM ({", ".join(f"new.{c}" for c in _VALUES)})"""
