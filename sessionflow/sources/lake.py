"""The event lake: append-only Parquet, one directory per ``event_type``."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.schema import EVENT_COLUMNS, EVENT_SCHEMA
from sessionflow.sources.workspace import finished_folders


@dataclass
class LakeFiles:
    """What readers of a lake read: the latest compaction's ``merged`` files and those ``added`` since.

    ``replaced`` are the files whose rows the compaction holds; ``generation`` counts compactions.
    """

    compacted: str | None
    merged: list[str]
    added: list[str]
    replaced: list[str]

    @property
    def number(self) -> int:
        return len(self.merged) + len(self.added)

    @property
    def generation(self) -> int:
        return int(self.compacted.rsplit("/", 1)[-1].split("-")[0]) if self.compacted else 0


def _files(df: DataFrame) -> list[str]:
    # Spark names files by encoded URIs but takes plain paths.
    return [unquote(f) for f in df.inputFiles()]


def latest_compaction(spark: SparkSession, path: str) -> str | None:
    """The folder of the lake's last finished compaction (see ``sources.compaction``)."""
    finished = finished_folders(spark, f"{path.rstrip('/')}/_compacted/*", "replaced")
    return max((unquote(f).rsplit("/", 1)[0] for f in finished), key=lambda f: f.rsplit("/", 1)[-1], default=None)


def lake_files(spark: SparkSession, path: str) -> LakeFiles:
    """Lists the files that hold the lake's rows now."""
    compacted = latest_compaction(spark, path)
    every = _files(spark.read.schema(EVENT_SCHEMA).parquet(path))
    if compacted is None:
        return LakeFiles(None, [], every, [])
    replaced = {r["file"] for r in spark.read.schema("file string").parquet(f"{compacted}/replaced").collect()}
    merged = _files(spark.read.schema(EVENT_SCHEMA).parquet(f"{compacted}/rows"))
    return LakeFiles(compacted, merged, [f for f in every if f not in replaced], sorted(replaced))


def read_files(spark: SparkSession, path: str, files: LakeFiles, extra: list[Column] | None = None) -> DataFrame:
    """The rows of these files, with ``extra`` columns."""
    columns = [*EVENT_COLUMNS, *(extra or [])]
    reader = spark.read.schema(EVENT_SCHEMA)
    if files.compacted is None:
        return reader.parquet(path).select(*columns)
    rows = reader.parquet(f"{files.compacted}/rows").select(*columns)
    if files.added:
        since = spark.read.schema(EVENT_SCHEMA).option("basePath", path).parquet(*files.added)
        rows = rows.unionAll(since.select(*columns))
    return rows


def read_event_lake(spark: SparkSession, path: str) -> DataFrame:
    """Scans the whole lake with the declared event schema; no schema inference.

    ``event_type`` comes back from the directory names and is the last column; a NULL type,
    stored in the default partition, reads back as NULL. When the lake was written by a
    streaming query, only files listed in its commit log are read. Of a compacted lake, the merged
    files are read in place of the small ones.
    """
    if latest_compaction(spark, path) is None:
        return spark.read.schema(EVENT_SCHEMA).parquet(path).select(*EVENT_COLUMNS)
    return read_files(spark, path, lake_files(spark, path))


def read_event_lake_with_row_ids(spark: SparkSession, path: str, column: str = "row_id") -> DataFrame:
    """The lake with a stable 64-bit ``row_id`` per stored row.

    The id hashes the row's file path and position in that file, so it is the same in every
    scan and every task retry, whatever the partitioning.
    """
    lake = spark.read.schema(EVENT_SCHEMA).parquet(path)
    rid = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return lake.select(*EVENT_COLUMNS, rid.alias(column))


def write_event_lake(events: DataFrame, path: str, mode: str = "append") -> None:
    """Appends events as Parquet partitioned by ``event_type``.

    There is no shuffle: each task writes its rows into one file per type, so a dominant type
    is still written by every task in parallel. Files appear only when the job commits, so
    readers never see a partial write. A lake fed by a streaming query lists its files in the
    query's commit log and hides files written here; give batch imports their own folder.
    """
    events.select(*EVENT_COLUMNS).write.mode(mode).partitionBy("event_type").parquet(path)
