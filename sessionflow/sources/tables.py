"""A folder of tables stored as ``<folder>/<name>.parquet``, the layout the jobs read from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


SPREAD_SETTING = "spark.sessionflow.inputTasks"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Reads table ``name``; a declared ``schema`` skips reading it from the file footers."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def spread(df: DataFrame, *key_columns: str) -> DataFrame:
    """Spreads the rows over as many tasks as the session setting ``SPREAD_SETTING`` says.

    For per-row CPU-heavy steps such as JSON parsing of a table that lies in a few large row
    groups. It costs a shuffle of the table, so nothing happens unless the session asks for it.
    ``key_columns`` identify a row (a request id, a record's topic position); hashing them
    spreads evenly and places rows alike when a task is repeated.
    """
    tasks = df.sparkSession.conf.get(SPREAD_SETTING, None)
    return df.repartition(int(tasks), *key_columns) if tasks else df
