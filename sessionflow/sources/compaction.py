"""Merging the small files that short stream triggers leave in the event lake.

A compaction writes the lake's rows again, as few large files per event type with each file's rows
in order of user and time, into a hidden folder of the lake. Beside them it lists the files whose
rows they hold. ``read_event_lake`` then reads the large files and whatever the stream has added
since. The list appears in one step, so a reader finds the old files or the new ones, never both,
and a compaction that breaks off changes nothing.

The small files stay where they are: the stream's commit log names them, and readers that started
earlier still use them. Expire them with the storage's own retention rules.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.metrics import observation, observed
from sessionflow.schema import EVENT_COLUMNS
from sessionflow.sources.lake import LakeFiles, lake_files, read_files

# One task sorts a file's rows in memory, where each takes about 100 bytes.
FILE_ROWS = 8_000_000


@dataclass
class Compaction:
    """Files and rows that readers of the lake had to read before a compaction, and after it."""

    files_before: int
    files_after: int
    rows_before: int
    rows_after: int


def compact_lake(spark: SparkSession, path: str, file_rows: int = FILE_ROWS) -> Compaction:
    """Merges the lake's files into files of up to about ``file_rows`` rows.

    Nothing is written when no file was added since the last compaction. One compaction at a time:
    of two that overlap, the later one to finish counts.
    """
    before = lake_files(spark, path)
    rows = read_files(spark, path, before)
    count = rows.count()
    if not before.added:
        return Compaction(before.number, before.number, count, count)
    place = [F.col("event_type"), F.col("user_id"), F.col("timestamp")]
    written = observation("rows_compacted")
    folder = f"{path.rstrip('/')}/_compacted/{before.generation + 1:012d}-{uuid.uuid4().hex[:8]}"
    ordered = rows.repartitionByRange(-(-count // file_rows) or 1, *place, F.xxhash64("item_id", "session_id")).sortWithinPartitions(*place)
    ordered.observe(written, F.count(F.lit(1)).alias("rows")).write.partitionBy("event_type").parquet(f"{folder}/rows")
    if observed(written, "rows") != count:
        raise RuntimeError(f"{path} changed while it was compacted; the lake is as before")
    replaced = spark.createDataFrame([(f,) for f in sorted({*before.replaced, *before.added})], "file string")
    replaced.coalesce(1).write.parquet(f"{folder}/replaced")
    after = lake_files(spark, path)
    return Compaction(before.number, after.number, count, read_files(spark, path, after).count())


def rows_by_file(spark: SparkSession, path: str) -> DataFrame:
    """The lake's rows with the ``file`` that readers find each in and its ``place`` there."""
    found: LakeFiles = lake_files(spark, path)
    at = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")]
    return read_files(spark, path, found, at).select(*EVENT_COLUMNS, "file", "place")
