"""Watching the flow of events: unusual hours, and gaps in what the topic delivered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.time import bucket_index, to_instant

HOUR_MS = 3_600_000
WEEK_HOURS = 168
OFFSET_BLOCK = 1_000_000


def traffic_anomalies(events: DataFrame, start: dt.date, weeks: int, factor: float = 2.0) -> DataFrame:
    """Every hour of ``weeks`` whole weeks from ``start`` (UTC) against the same hour of the other weeks.

    ``usual`` is the median of those, hours without events counting as 0. An hour is ``high`` above
    ``factor`` times that, ``low`` below a ``factor``-th of it, and ``normal`` otherwise.
    """
    if weeks < 2:
        raise ValueError("an hour needs the same hour of another week to compare with")
    first = int(dt.datetime.combine(start, dt.time(), dt.UTC).timestamp()) * 1000 // HOUR_MS
    hours = weeks * WEEK_HOURS
    period = F.col("timestamp").between(first * HOUR_MS, (first + hours) * HOUR_MS - 1)
    counts = events.where(period).groupBy(bucket_index("timestamp", HOUR_MS).alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    every = events.sparkSession.range(first, first + hours).select(F.col("id").alias("hour"))
    filled = every.join(counts, "hour", "left").select("hour", F.coalesce("events", F.lit(0)).cast("long").alias("events"))
    # One row per hour of the week, with its count in every week.
    slots = filled.groupBy(((F.col("hour") - first) % WEEK_HOURS).alias("slot")).agg(
        F.sort_array(F.collect_list(F.struct("hour", "events"))).alias("weeks")
    )
    each = slots.select("weeks", F.explode("weeks").alias("own"))
    others = F.sort_array(F.transform(F.filter("weeks", lambda w: w["hour"] != F.col("own.hour")), lambda w: w["events"]))
    middle = [F.get(F.col("others"), F.lit(k)) for k in ((weeks - 2) // 2, (weeks - 1) // 2)]
    usual = (middle[0] + middle[1]) / 2
    verdict = F.when(F.col("events") > factor * F.col("usual"), "high").when(F.col("events") < F.col("usual") / factor, "low").otherwise("normal")
    judged = each.select("own.*", others.alias("others")).withColumn("usual", usual.cast("double"))
    return judged.select(to_instant(F.col("hour") * HOUR_MS).alias("hour_start"), "events", "usual", verdict.alias("verdict"))


def offset_gaps(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """The ranges of offsets that arrived per topic partition, and how many are missing before each.

    Ranges are found in blocks of ``block`` offsets, so that a large partition is spread over many
    tasks, and those that meet at a block's end are then joined.
    """
    partition = ["topic", "partition"]
    along = Window.partitionBy(*partition, "block").orderBy("offset")
    opens = F.coalesce(F.col("offset") - F.lag("offset").over(along) > 1, F.lit(True)).cast("long")
    located = records.select(*partition, "offset", "timestamp", F.floor(F.col("offset") / block).alias("block"))
    pieces = located.withColumn("opens", opens).withColumn("piece", F.sum("opens").over(along))
    bounds = [
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
    ]
    twice = pieces.select(
        *partition, "block", "piece", F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"),
        F.col("timestamp").alias("first_time"), F.col("timestamp").alias("last_time"),
    )
    ranges = twice.groupBy(*partition, "block", "piece").agg(*bounds)
    in_order = Window.partitionBy(*partition).orderBy("first_offset")
    missing = F.col("first_offset") - F.lag("last_offset").over(in_order) - 1
    joined = ranges.withColumn("missing", missing).withColumn(
        "number", F.sum(F.when(F.col("missing") == 0, 0).otherwise(1)).over(in_order)
    )
    whole = joined.groupBy(*partition, "number").agg(*bounds, F.coalesce(F.max("missing"), F.lit(0)).cast("long").alias("missing_before"))
    return whole.select(*partition, "first_offset", "last_offset", "missing_before", "first_time", "last_time")
