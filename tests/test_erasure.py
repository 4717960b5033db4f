"""Erasing users from stored tables, whole and partitioned ones."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from sessionflow.plans import erasure as plans
from sessionflow.sources.erasure import UserStore, erase_users
from tests.helpers import assert_same_rows, duck

ROWS = [
    (1, "view"), (1, "o'k %/="), (2, "view"), (2, "view"), (None, "view"), (None, None), (2, None), (1, None), (3, "o'k %/="), (1, "only")
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(plans.erase_users(spark, tables), duck(tables).execute(plans.ERASE_USERS_SQL).df())


@pytest.fixture(params=[[], ["event_type"]], ids=["whole", "partitioned"])
def table(spark, request, tmp_path):
    name = "erasure_test_" + uuid.uuid4().hex[:8]
    rows = spark.createDataFrame(ROWS, "user_id BIGINT, event_type STRING")
    rows.write.partitionBy(*request.param).option("path", f"{tmp_path}/old").saveAsTable(name)
    yield name
    spark.sql(f"DROP TABLE {name}")


def content(spark, table):
    return sorted((tuple(r) for r in spark.table(table).select("user_id", "event_type").collect()), key=str)


def test_all_other_rows_stay(spark, table, tmp_path):
    store = UserStore("events", table, F.col("user_id"))
    assert not erase_users(spark, [store], [], f"{tmp_path}/none").former
    assert content(spark, table) == sorted(ROWS, key=str)
    first = erase_users(spark, [store], [1, 7], f"{tmp_path}/first")
    assert [tuple(r) for r in first.counts.collect()] == [("events", 10, 4, 6)]
    assert first.former["events"].endswith("/old")
    left = sorted((r for r in ROWS if r[0] != 1), key=str)
    assert content(spark, table) == left
    assert all("/first/" in file for file in spark.table(table).inputFiles())
    again = erase_users(spark, [store], [1, 7], f"{tmp_path}/again")
    assert [tuple(r) for r in again.counts.collect()] == [("events", 6, 0, 6)] and not again.former
    second = erase_users(spark, [store], [2], f"{tmp_path}/second")
    assert second.former["events"].endswith("/first/events")
    assert content(spark, table) == [r for r in left if r[0] != 2]


def test_a_broken_run_changes_nothing(spark, table, tmp_path):
    store = UserStore("events", table, F.col("user_id"))
    spark.range(1).write.parquet(f"{tmp_path}/taken/events")
    with pytest.raises(Exception, match="already exists"):
        erase_users(spark, [store], [1], f"{tmp_path}/taken")
    assert content(spark, table) == sorted(ROWS, key=str)
