"""Active users of any period, from hourly summaries instead of the events.

A summary is a HyperLogLog sketch of one hour's users: a few kilobytes, whatever the traffic, and
mergeable. Each load adds the sketches of its own events, so late events never touch what earlier
loads stored; readers merge an hour's sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.time import bucket_index, utc_date
from sessionflow.operators.sessions import complete_events
from sessionflow.operators.traffic import HOUR_MS
from sessionflow.plans.lake_sessions import lake
from sessionflow.sources.workspace import run_folder

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
PERIODS = (1, 7, 28)
_SUMMARIES = "hour BIGINT, users BINARY, load STRING"


class HourlyUsers:
    """The stored summaries under ``folder``, one folder per load."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, events: DataFrame, load: str) -> None:
        """Adds the users of new events; a repeated ``load`` replaces what it stored before."""
        hours = complete_events(events).groupBy(bucket_index("timestamp", HOUR_MS).alias("hour"))
        sketches = hours.agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))
        sketches.write.mode("overwrite").parquet(f"{self.folder}/load={load}")

    def summaries(self) -> DataFrame:
        return self.spark.read.schema(_SUMMARIES).parquet(self.folder).select("hour", "users")

    def between(self, first_hour: int, last_hour: int) -> float:
        """Estimated distinct users of a range of hours since the epoch, both ends included."""
        chosen = self.summaries().where(F.col("hour").between(first_hour, last_hour))
        return float(chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("users"))).first()[0] or 0)

    def by_day(self, periods: tuple[int, ...] = PERIODS) -> DataFrame:
        """Per UTC day with events, the estimated users of the periods of so many days that end with it."""
        days = self.summaries().groupBy(utc_date(F.col("hour") * HOUR_MS).alias("day")).agg(F.hll_union_agg("users").alias("users"))
        # Every day's sketch goes to each day whose period it belongs to.
        ahead = days.select(F.col("day").alias("seen"), "users", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("age"))
        reached = ahead.select(F.date_add("seen", F.col("age")).alias("day"), "users", "age")
        estimates = [
            F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))).cast("double").alias(f"users_{n}_day" + "s" * (n > 1))
            for n in periods
        ]
        return reached.join(days.select("day"), "day", "left_semi").groupBy("day").agg(*estimates)


def users_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Daily, weekly and monthly active users of every day, estimated from newly stored hourly summaries."""
    stored = HourlyUsers(spark, run_folder(spark, "hourly-users"))
    stored.add(lake(spark, tables), "history")
    return stored.by_day()
