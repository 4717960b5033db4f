"""Batch jobs: importing the raw log, the hourly session load, its gate and backfills.

Every count a job reports is gathered with ``DataFrame.observe`` while the job writes, so no
count needs a second pass over the input.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionflow.functions.metrics import observation, observed
from sessionflow.functions.time import utc_date
from sessionflow.operators import api, raw_log, reports, sessions
from sessionflow.schema import (
    EVENT_SCHEMA,
    RAW_EVENT_COLUMNS,
    SESSION_COLUMNS,
    SESSION_GAP_MS,
    SESSION_SCHEMA,
    WAREHOUSE_COLUMNS,
    WAREHOUSE_DDL_TYPES,
)
from sessionflow.sources.lake import read_event_lake
from sessionflow.sources.session_table import CatalogSessionTable, JdbcSessionTable, ParquetSessionTable
from sessionflow.sources.workspace import finished_folders


class LoadVerificationError(RuntimeError):
    """The session table is empty after a load."""


@dataclass
class ImportResult:
    events: DataFrame
    rows_read: int
    rows_kept: int


def import_raw_log(raw: DataFrame, out_path: str) -> ImportResult:
    """Imports raw log rows into their own event folder, partitioned by ``event_type``.

    Keep this folder apart from a lake written by the streaming job: that lake only shows
    files listed in the stream's commit log.
    """
    spark = raw.sparkSession
    read_obs, kept_obs = observation("raw_rows_read"), observation("raw_rows_kept")
    counted = raw.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    events = raw_log.import_raw_events(counted).observe(kept_obs, F.count(F.lit(1)).alias("rows"))
    events.write.mode("errorifexists").partitionBy("event_type").parquet(out_path)
    schema = StructType([EVENT_SCHEMA[n] for n in RAW_EVENT_COLUMNS])
    stored = spark.read.schema(schema).parquet(out_path).select(*RAW_EVENT_COLUMNS)
    return ImportResult(stored, observed(read_obs, "rows"), observed(kept_obs, "rows"))


def write_counted(rows: DataFrame, path: str) -> int:
    """Writes rows that need no shuffle to a new or replaced table and returns their number."""
    written = observation("rows_written")
    rows.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return observed(written, "rows")


@dataclass
class IngestRun:
    """What one run over the API's requests stored, and how many requests it accepted and rejected."""

    requests: DataFrame
    events: DataFrame
    accepted: int
    rejected: int


def ingest_requests(requests: DataFrame, folder: str) -> IngestRun:
    """Validates every API request once and stores what became of it.

    ``<folder>/requests`` holds each request's verdict, in one partition per outcome; rejected
    ones keep their body and reasons. ``<folder>/events`` holds the accepted events with their
    request and position (0 for single events).
    """
    spark = requests.sparkSession
    checked, verdicts = api.checked_requests(requests)
    checked.write.partitionBy("accepted").parquet(f"{folder}/requests")
    stored = spark.read.schema(checked.schema).parquet(f"{folder}/requests")
    events = stored.where("accepted").select("request_id", "route", F.posexplode("events").alias("position", "event"))
    events.select("request_id", "route", "position", "event.*").write.parquet(f"{folder}/events")
    accepted, rejected = observed(verdicts, "accepted"), observed(verdicts, "rejected")
    return IngestRun(stored, spark.read.parquet(f"{folder}/events"), accepted, rejected)


@dataclass
class Recovery:
    """What all runs so far recovered and rejected again, and how many requests this run did."""

    events: DataFrame
    rejected: DataFrame
    recovered: int
    still_rejected: int


def recover_requests(rejected: DataFrame, folder: str) -> Recovery:
    """Judges rejected requests again with their event types repaired, and stores what came of it.

    Every run writes one new table ``<folder>/run-...`` in one partition per outcome: requests that
    now pass with their events, the others with body and reasons. A request that a finished run
    holds is not judged again, so a repeated run stores nothing twice, and one that broke off
    counts as if it had never started.
    """
    spark = rejected.sparkSession

    def judged(runs: list[str], schema: StructType) -> DataFrame:
        return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(run).select(*schema.names) for run in runs])

    earlier = finished_folders(spark, folder, "run-")
    if earlier:
        known = judged(earlier, rejected.select("request_id").schema)
        rejected = rejected.join(known, "request_id", "left_anti")
    checked, verdicts = api.checked_requests(rejected, api.repaired_type)
    run = f"{folder}/run-{uuid.uuid4().hex[:12]}"
    checked.write.partitionBy("accepted").parquet(run)
    requests = judged([*earlier, run], checked.schema)
    events = requests.where("accepted").select("request_id", F.posexplode("events").alias("position", "event"))
    return Recovery(
        events=events.select("request_id", "position", "event.*"),
        rejected=requests.where("NOT accepted").select("request_id", "route", "reasons", "body"),
        recovered=observed(verdicts, "accepted"),
        still_rejected=observed(verdicts, "rejected"),
    )


@dataclass
class LoadRun:
    """What one session load did."""

    table: DataFrame
    events_read: int
    events_set_aside: int
    sessions_built: int
    rows_stored: int

    def counts(self, spark: SparkSession) -> DataFrame:
        """The run's counts as a one-row DataFrame."""
        return spark.createDataFrame(
            [(self.events_read, self.events_set_aside, self.sessions_built)],
            "events_read BIGINT, events_set_aside BIGINT, sessions_built BIGINT",
        )


def check_loaded(store: ParquetSessionTable | JdbcSessionTable, spark: SparkSession) -> int:
    """Counts the stored rows and raises ``LoadVerificationError`` when there are none."""
    rows = store.count(spark)
    if not rows:
        raise LoadVerificationError("session table is empty after the load")
    return rows


def load_sessions(
    events: DataFrame,
    store: ParquetSessionTable | JdbcSessionTable,
    mode: str = "overwrite",
    set_aside_path: str | None = None,
    gap_ms: int = SESSION_GAP_MS,
    may_be_empty: bool = False,
) -> LoadRun:
    """Sessionizes ``events``, stores the sessions and, unless ``may_be_empty``, gates on a non-empty table.

    Rows without a user or a time are set aside: counted during the load and, with
    ``set_aside_path``, written there by a second scan of the lake. The counts come from the stage that writes the sessions, so a
    rerun of earlier stages after an executor loss cannot inflate them. The default mode
    replaces the table, so a rerun over the same history adds no rows; ``mode="append"`` adds
    every session again.
    """
    spark = events.sparkSession
    input_obs, built_obs = observation("load_input"), observation("load_sessions")
    built = sessions.counted_session_metrics(events, input_obs, gap_ms).observe(
        built_obs, F.count(F.lit(1)).alias("sessions")
    )
    store.write(built, mode)
    if set_aside_path is not None:
        write_counted(sessions.incomplete_events(events), set_aside_path)
    stored = store.count(spark) if may_be_empty else check_loaded(store, spark)
    table = store.read_ranges(spark)
    return LoadRun(
        table=table,
        events_read=observed(input_obs, "events_read"),
        events_set_aside=observed(input_obs, "events_set_aside"),
        sessions_built=observed(built_obs, "sessions"),
        rows_stored=stored,
    )


def session_etl(
    spark: SparkSession,
    lake_path: str,
    store: ParquetSessionTable | JdbcSessionTable,
    mode: str = "overwrite",
    set_aside_path: str | None = None,
    gap_ms: int = SESSION_GAP_MS,
) -> LoadRun:
    """The hourly job: read the whole lake, build and score sessions, store them, gate the load."""
    return load_sessions(read_event_lake(spark, lake_path), store, mode, set_aside_path, gap_ms)


def session_day(start_ms_column: str = "session_start"):
    """UTC calendar date of an epoch-ms instant, independent of the session time zone."""
    return utc_date(start_ms_column)


def sessions_starting_between(built: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Sessions whose start falls on a UTC date in ``[lo, hi)``, with that ``session_date``."""
    day = session_day()
    return built.where((day >= F.lit(lo)) & (day < F.lit(hi))).withColumn("session_date", day)


def ensure_dated_table(spark: SparkSession, name: str, location: str) -> None:
    """Declares the date-partitioned session table ``name`` stored at ``location``."""
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SESSION_SCHEMA)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}, session_date DATE) "
        f"USING parquet PARTITIONED BY (session_date) LOCATION '{location}'"
    )
    location_path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = location_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(location_path):
        spark.catalog.recoverPartitions(name)


def session_backfill(
    spark: SparkSession,
    lake_path: str,
    table: str,
    lo: dt.date,
    hi: dt.date,
    gap_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Rebuilds the stored sessions that start on UTC dates ``[lo, hi)``.

    Sessions are built from all history first and filtered second, because one late event can
    merge or renumber sessions. Dates in the range are replaced in ``table`` (a date-partitioned
    table, see ``ensure_dated_table``) by dynamic partition overwrite; a date of the range left
    without sessions is cleared by overwriting its partition with no rows; other dates are
    untouched. Returns the rebuilt sessions.
    """
    built = sessions.session_metrics(read_event_lake(spark, lake_path), gap_ms)
    dates_obs = observation("backfill_dates")
    chosen = sessions_starting_between(built, lo, hi).observe(
        dates_obs, F.collect_set("session_date").alias("dates")
    )
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        chosen.hint("rebalance", "session_date").select(*SESSION_COLUMNS, "session_date").write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    filled = set(dates_obs.get["dates"] or [])
    empty = spark.createDataFrame([], SESSION_SCHEMA)
    view = f"_no_sessions_{abs(hash(table))}"
    empty.createOrReplaceTempView(view)
    day = lo
    while day < hi:
        if day not in filled:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (session_date = DATE'{day.isoformat()}') "
                f"SELECT {', '.join(SESSION_COLUMNS)} FROM {view}"
            )
        day += dt.timedelta(days=1)
    spark.catalog.dropTempView(view)
    return spark.table(table).where((F.col("session_date") >= F.lit(lo)) & (F.col("session_date") < F.lit(hi)))


@dataclass
class WarehouseLoad:
    """What one load of the documented warehouse table did."""

    table: DataFrame
    rows_stored: int
    sessions_left_out: int


def load_warehouse_table(
    built: DataFrame, store: JdbcSessionTable | CatalogSessionTable, mode: str = "overwrite"
) -> WarehouseLoad:
    """Stores sessions in the documented nine-column warehouse shape.

    The table is declared with the documented SQL types (``WAREHOUSE_DDL_TYPES``). Sessions
    whose user id does not fit a 32-bit INTEGER are left out and counted in the writing stage;
    without any session that fits, the table is empty.
    """
    left_out = observation("warehouse_left_out")
    counted = built.observe(left_out, F.count_if(~sessions.user_fits_int()).alias("sessions"))
    store.column_types = WAREHOUSE_DDL_TYPES
    store.write(sessions.warehouse_projection(counted), mode)
    stored = store.count(built.sparkSession)
    return WarehouseLoad(store.read_ranges(built.sparkSession), stored, observed(left_out, "sessions"))


@dataclass
class Repair:
    """What a repair of the warehouse table kept, removed and set aside."""

    table: DataFrame
    copies_removed: int
    rows_without_user: int


def repair_session_table(spark: SparkSession, table: str, folder: str) -> Repair:
    """Replaces the catalog table ``table`` by its fullest row per user and session.

    The repaired rows go to ``<folder>/sessions`` and the table is then pointed there, so
    readers see either the old rows or the new ones, and the old files stay as a backup. Rows
    without a user are set aside in ``<folder>/without_user``.
    """
    stored = spark.table(table).select(*WAREHOUSE_COLUMNS)
    without_user = write_counted(stored.where(F.col("user_id").isNull()), f"{folder}/without_user")
    removed = observation("copies_removed")
    kept = reports.fullest_versions(stored).observe(removed, F.sum(F.col("copies") - 1).alias("rows"))
    kept.select(*WAREHOUSE_COLUMNS).write.parquet(f"{folder}/sessions")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}/sessions'")
    spark.catalog.refreshTable(table)
    return Repair(spark.table(table), observed(removed, "rows"), without_user)
