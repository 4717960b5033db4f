"""Physical plan shape: pruned scans, few shuffles, no Python evaluation in the hot path."""

from __future__ import annotations

import pytest

from sessionflow.plans import api_ingest, lake_panels, lake_sessions


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_exchanges(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") + plan.count(
        "Exchange SinglePartition")


@pytest.mark.parametrize(
    "fn",
    [lake_sessions.session_metrics, lake_sessions.top_users_from_events, lake_sessions.sessionize,
     lake_sessions.previous_event_time, api_ingest.ingest_events, api_ingest.ingest_bulk],
)
def test_no_python_evaluation(spark, sf001, fn):
    plan = physical(fn(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_sessions_shuffle_twice_and_prune(spark, sf001):
    df = lake_sessions.top_users_from_events(spark, sf001)
    plan = physical(df)
    assert plan.count("Exchange hashpartitioning") == 2
    assert "TakeOrderedAndProject" in plan
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<user_id:bigint,timestamp:bigint,event_type:string>" in formatted
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(timestamp)]" in formatted


def test_top_items_prunes_and_pushes(spark, sf001):
    formatted = lake_panels.top_items(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<item_id:bigint,event_type:string>" in formatted
    assert "EqualTo(event_type,view)" in formatted


def test_load_counts_taken_after_last_shuffle(spark, sf001):
    from pyspark.sql import Observation

    from sessionflow.operators import sessions
    from sessionflow.sources.lake import read_event_lake

    df = sessions.counted_session_metrics(read_event_lake(spark, f"{sf001}/lake_events.parquet"), Observation("t"))
    plan = physical(df)
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.index("CollectMetrics") < plan.index("Exchange")
