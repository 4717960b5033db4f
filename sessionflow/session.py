"""A SparkSession with settings suited to these jobs.

Adaptive execution re-plans shuffles at run time: it coalesces small partitions, and it
splits a join partition that one hot key (a crawler, a block of repeated rows) makes far
larger than the rest. Event times are epoch milliseconds and every date these jobs derive is
a UTC date, so the session time zone is UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "sessionflow", master: str | None = None, **conf: str) -> SparkSession:
    """Gets or creates a session with ``DEFAULTS``; ``conf`` entries (dots as ``__``) override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULTS, **{k.replace("__", "."): v for k, v in conf.items()}}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
