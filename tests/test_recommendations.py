"""Recommended items: visitors with a taste get more of it, the others what is popular."""

from __future__ import annotations

from collections import defaultdict

import pytest

from sessionflow.operators import recommendations
from sessionflow.plans.behaviour import recommend_items

HOUR = 3_600_000
EVENTS = "user_id BIGINT, item_id BIGINT, timestamp BIGINT, session_id STRING, event_type STRING"


def recommended(spark, folder, rows, k):
    events = spark.createDataFrame([(u, i, t, None, e) for u, i, t, e in rows], EVENTS)
    found = defaultdict(list)
    for r in sorted(recommend_items(events, str(folder), k).collect(), key=lambda r: (r.user_id, r.rank)):
        found[r.user_id].append((r.rank, r.item_id, r.score))
    return found


def test_left_out_purchases_come_first(spark, tmp_path):
    # Two groups of made-up users, each with its own ten items; every user skips one of them.
    rows, skipped = [], {}
    for user in range(60):
        first = 100 if user % 2 else 200
        skipped[user] = first + user // 2 % 10
        items = [i for i in range(first, first + 10) if i != skipped[user]]
        rows += [(user, i, HOUR * user + n, "transaction") for n, i in enumerate(items[user % 9:] + items[:user % 9])]
        rows.append((user, 7, HOUR * (user + 100), "view"))  # an item that everybody sees by itself
    found = recommended(spark, tmp_path, rows, 1)
    assert {user: best[0][1] for user, best in found.items()} == skipped


def test_popular_items_fill_up_and_odd_rows_teach_nothing(spark, tmp_path):
    rows = [(u, i, HOUR * i, "view") for i, users in ((1, 4), (2, 3), (3, 2)) for u in range(users)]
    rows += [(0, 1, HOUR, "transaction"), (9, 3, 0, "transaction"), (None, 5, 0, "view"), (8, None, 0, "view"), (8, 5, None, "view"), (8, 5, 0, "Search")]
    found = recommended(spark, tmp_path, rows * 2, 2)
    assert found == {
        0: [(1, 2, 0.0), (2, 3, 0.0)], 1: [(1, 1, 0.0), (2, 2, 0.0)], 2: [(1, 1, 0.0), (2, 2, 0.0)],
        3: [(1, 1, 0.0), (2, 2, 0.0)], 9: [(1, 1, 0.0), (2, 2, 0.0)],
    }


def test_empty_lake(spark, tmp_path):
    assert recommended(spark, tmp_path, [], 3) == {}


def test_every_visitor_gets_ten_different_items(spark, sf001, tmp_path):
    from sessionflow.plans.behaviour import recommended_items

    rows = recommended_items(spark, sf001).toPandas()
    per_user = rows.groupby("user_id")
    assert (per_user["rank"].apply(sorted).map(list) == per_user["rank"].size().map(lambda n: list(range(1, n + 1)))).all()
    assert (per_user.size() == 10).all() and not rows.duplicated(["user_id", "item_id"]).any()


def made_up_tastes(spark):
    # Made-up visits: every user opens 12 of 40 items, some twice, in an order of its own. Ids need all 64 bits.
    ids = [(n - 20) * 3_000_000_007 for n in range(40)]
    kinds = ("view", "view", "addtocart", "view", "transaction")
    rows = [(u, ids[(u * 7 + n * n) % 40], HOUR * (n // 5) + n, None, kinds[(u + n) % 5]) for u in range(60) for n in range(12)]
    return spark.createDataFrame([(u, i, t, s, e) for u, i, t, s, e in rows + rows[::3]], EVENTS)


def shuffled_rows(plan):
    """Rows that the shuffles of an executed plan wrote."""
    stages = dict.fromkeys(("ResultQueryStage", "ShuffleQueryStage", "BroadcastQueryStage"), "plan")
    inner = (stages | {"AdaptiveSparkPlan": "executedPlan"}).get(plan.nodeName())
    below = [getattr(plan, inner)()] if inner else [plan.children().apply(n) for n in range(plan.children().size())]
    written = plan.metrics().get("shuffleRecordsWritten")
    return (written.get().value() if written.isDefined() else 0) + sum(map(shuffled_rows, below))


def test_candidates_are_scored_where_the_user_is(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "KNOWN_LISTS", 5)
    seen = recommendations.interests(made_up_tastes(spark)).cache()
    users = recommendations.item_users(seen).cache()
    related = recommendations.related_items(seen, users).cache()
    found = recommendations.recommended_items(seen, users, related)
    assert len(found.collect()) == 600
    # An interest crosses to its item and back, with up to 20 candidates in one row; items cross once.
    assert 0 < shuffled_rows(found._jdf.queryExecution().executedPlan()) <= 2 * seen.count() + 3 * 40


@pytest.mark.parametrize("busy, known", [(5, 10_000), (10_000, 3), (14, 0)])
def test_busy_users_and_sent_lists_change_nothing(spark, tmp_path, monkeypatch, busy, known):
    events = made_up_tastes(spark)
    usual = recommend_items(events, str(tmp_path / "usual")).collect()
    monkeypatch.setattr(recommendations, "KNOWN_LISTS", known)
    monkeypatch.setattr(recommendations, "BUSY_EVENTS", busy)
    assert sorted(recommend_items(events, str(tmp_path / "other")).collect()) == sorted(usual)
    assert any(row.score > 0 for row in usual)
