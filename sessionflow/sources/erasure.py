"""Deletion requests: removing all rows of given users from stored tables.

A table that holds such rows is written again without them, into a new folder, and is pointed there
once all other rows have arrived. A run that breaks off therefore loses nothing and can simply be
repeated. A table without such rows is only read.

The files that a table was made of before are no longer part of it, but they still exist and still hold
the users' rows, because other readers may be using them. ``Erasure.former`` names their
folders: a deletion request is only fulfilled once these are deleted.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.metrics import observation, observed

_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class UserStore:
    """A catalog table of Parquet files and the expression for the user that a row belongs to."""

    name: str
    table: str
    user: Column


@dataclass
class Erasure:
    """Per store its rows before, erased and left, and where the files lie that it no longer uses."""

    counts: DataFrame
    former: dict[str, str]


def erase_users(spark: SparkSession, stores: list[UserStore], users: list[int], folder: str) -> Erasure:
    """Removes every row of ``users`` from ``stores``; new files go to ``<folder>/<store's name>``.

    All other rows stay as they are, with their repeats, and so do rows without a user. Nothing else may
    write to the tables meanwhile: rows added during the run stop it before the table is switched.
    """
    rows, former = [], {}
    for store in stores:
        stored = spark.table(store.table)
        theirs = F.coalesce(store.user.isin(users), F.lit(False)) if users else F.lit(False)
        before, erased = stored.agg(F.count(F.lit(1)), F.count_if(theirs)).first()
        if erased:
            former[store.name] = _location(spark, store.table)
            _replace(spark, store.table, stored.where(~theirs), before - erased, f"{folder}/{store.name}")
        rows.append((store.name, before, erased, spark.table(store.table).count()))
    return Erasure(spark.createDataFrame(rows, "store STRING, rows_before BIGINT, rows_erased BIGINT, rows_left BIGINT"), former)


def _location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()["data_type"]


def _replace(spark: SparkSession, table: str, rows: DataFrame, expected: int, path: str) -> None:
    """Writes ``rows`` to ``path`` and makes them the table's content, partition by partition if it has any."""
    by = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    written = observation("rows_left")
    rows.observe(written, F.count(F.lit(1)).alias("rows")).write.partitionBy(*by).parquet(path)
    if observed(written, "rows") != expected:
        raise RuntimeError(f"{table} changed during the run; it is as before")
    partitions = [r["partition"] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()] if by else []
    for name in partitions:
        values = [unquote(part.split("=", 1)[1]) for part in name.split("/")]
        spec = ", ".join(f"`{c}` = " + ("NULL" if v == _NO_VALUE else _quoted(v)) for c, v in zip(by, values))
        spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION {_quoted(f'{path}/{name}')}")
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_quoted(path)}")
    spark.catalog.refreshTable(table)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
