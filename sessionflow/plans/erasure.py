"""Deletion requests over the event lake, the historical log and the session table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators.raw_log import integer_text
from sessionflow.sources.erasure import UserStore
from sessionflow.sources.erasure import erase_users as erase
from sessionflow.sources.tables import read_table, table_path
from sessionflow.sources.workspace import run_folder

USERS = (4_242_424,)
# Each store with its table and the user that a row belongs to.
STORES = {
    "lake": ("lake_events", F.col, "user_id"),
    "log": ("raw_events", integer_text, "visitorid"),
    "sessions": ("warehouse_sessions", F.col, "user_id"),
}


def erase_users(spark: SparkSession, tables: str, users: tuple[int, ...] = USERS) -> DataFrame:
    """Rows before, erased and left per store after all rows of ``users`` are removed.

    The stores are declared as catalog tables over the given files, which stay as they are.
    """
    folder = run_folder(spark, "erasure")
    suffix = folder.rsplit("-", 1)[-1]
    stores = []
    for store, (name, read, column) in STORES.items():
        table = f"{name}_{suffix}"
        spark.catalog.createTable(table, path=table_path(tables, name), source="parquet", schema=read_table(spark, tables, name).schema)
        stores.append(UserStore(store, table, read(column)))
    counts = erase(spark, stores, list(users), folder).counts
    for store in stores:
        spark.sql(f"DROP TABLE {store.table}")
    return counts


ERASE_USERS_SQL = """
WITH owners AS (
  SELECT 'lake' AS store, user_id FROM lake_events
  UNION ALL SELECT 'log', CASE WHEN regexp_full_match(visitorid, '[+-]?[0-9]+') THEN TRY_CAST(visitorid AS BIGINT) END FROM raw_events
  UNION ALL SELECT 'sessions', user_id FROM warehouse_sessions
)
SELECT store, COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE user_id = 4242424) AS rows_erased,
       COUNT(*) FILTER (WHERE user_id IS DISTINCT FROM 4242424) AS rows_left
FROM owners GROUP BY store"""
