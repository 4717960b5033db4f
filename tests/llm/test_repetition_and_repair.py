"""Periodic runs and conversation repair against brute force, and shards by their laws."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionflow.llm import chat_repair, periodic_runs, sharding


def runs_by_comparison(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for k, equal in enumerate(same):
            start = k if equal and start is None else start
            if not equal and start is not None:
                length, inner = k - start + period, {(s, n) for s, n, _ in found}
                if length >= max(6, 4 * period) and (start, length) not in inner:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng):
    words = []
    while len(words) < rng.choice([0, 5, 40, 300]):
        part = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(1, 20))]
        words += (part * rng.randint(1, 7))[: rng.randint(1, 120)]
    return words


def found_runs(texts):
    owner, runs = periodic_runs.runs_of_texts(periodic_runs.split_words(pa.array(texts, pa.string())))
    return sorted(zip(owner.tolist(), *(part.tolist() for part in runs)), key=lambda r: (r[0], r[1], r[3]))


def test_runs_equal_brute_force(monkeypatch):
    rng = random.Random(5)
    for order in (periodic_runs.MAX_ORDER, 16):  # 16: blocks shorter than the periods
        monkeypatch.setattr(periodic_runs, "MAX_ORDER", order)
        for _ in range(15):
            texts = [random_words(rng) for _ in range(12)]
            expected = [(k, *run) for k, words in enumerate(texts) for run in runs_by_comparison(words)]
            assert found_runs([" ".join(words) for words in texts]) == expected


def test_runs_of_long_texts():
    assert found_runs(["la " * 200_000, None, "", " \n"]) == [(0, 0, 200_000, 1)]
    assert found_runs([" ".join(str(k % 30_011) for k in range(150_000))]) == [(0, 0, 150_000, 30_011)]


def test_repeats_are_collapsed(spark):
    rows = [(1, "a b " * 6 + "c", 0), (1, "a  b\tc", 0), (None, None, 0), (2, "x x x x x x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.find(docs).collect())
    assert got == [(0, [], ""), (3, [], "a b c"), (6, [(0, 6, 1)], "x"), (13, [(0, 12, 2)], "a b c")]
    assert periodic_runs.find(docs.limit(0)).count() == 0


def cheapest_by_search(turns):
    """Tries every sequence of edits up to the price of deleting all turns."""
    best = (3 * len(turns), "D" * len(turns))

    def extend(read, roles, cost, audit):
        nonlocal best
        if cost > best[0]:
            return
        if read == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        if read < len(turns):
            turn = turns[read]
            extend(read + 1, roles, cost + 3, audit + "D")
            if turn != "-":
                extend(read + 1, roles + turn.lower(), cost + turn.isupper(), audit + "K")
                for role in "ua":
                    extend(read + 1, roles + role, cost + 2 + turn.isupper(), audit + "R")
        for role in "ua":
            extend(read, roles + role, cost + 2, audit + "I")

    extend(0, "", 0, "")
    return best


@settings(max_examples=60, deadline=None)
@given(st.text("-suaSUAO?", max_size=5))
def test_lightest_repair_equals_exhaustive_search(turns):
    assert chat_repair.lightest(turns) == cheapest_by_search(turns)


def test_blocks_do_not_change_the_repair(monkeypatch):
    rng = random.Random(2)
    for _ in range(20):
        turns = "".join(rng.choices("-suaSUA?", k=40))
        whole = chat_repair.lightest(turns)
        monkeypatch.setattr(chat_repair, "BLOCK_TURNS", 7)
        assert chat_repair.lightest(turns) == whole
        monkeypatch.undo()


def test_repaired_conversations(spark):
    # Made-up chat turns with faults.
    rows = [
        (1, 0, "system", "Be kind.", 0), (1, 1, "user", "what", 0), (1, 3, "assistant", "Yes.", 0), (1, 3, "assistant", "Yes.", 0),
        (1, 5, "user", "Why?", 0), (None, None, None, None, 0), (2, 7, "tool", "Ten.", 0), (2, None, "", "long " * 50_000, 0),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit int")
    got = {r.conv_id: r for r in chat_repair.repair(turns).collect()}
    assert got[1].repaired == "system:Be kind.\nuser:what\nassistant:Yes.\nuser:Why?\nassistant:"
    assert tuple(got[1])[1:8] == (2, 0, 1, 1, 1, 6, "KKKDKI")
    assert tuple(got[None])[1:] == (0, 1, 0, 0, 0, 3, "D", "")
    assert (got[2].cost, got[2].audit, got[2].gaps, got[2].truncated) == (5, "RR", 0, 1)
    assert chat_repair.repair(turns.limit(0)).count() == 0


def shards_of(df):
    return df.groupBy("shard").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"), F.min("slot").alias("first"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")
    ).collect()


def test_shards_are_equal_and_gapless(spark, monkeypatch):
    # A third of all rows are copies of one text, under one missing id.
    monkeypatch.setattr(sharding, "ROWS_PER_TASK", 500)
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("copies"), F.lit(None).cast("long").alias("doc_id"),
        (F.col("id") % 97 + 1).alias("size"), F.lit("x").alias("slot"),
    )
    placed = sharding.assign(rows, 20, group="copies").cache()
    shards = shards_of(placed)
    mean = sum(s["bytes"] for s in shards) / 20
    assert len(shards) == 20 and placed.count() == 60_000
    assert all(abs(s["bytes"] - mean) <= 0.01 * mean + 97 for s in shards)
    assert all((s["first"], s["last"] + 1, s["slots"]) == (0, s["n"], s["n"]) for s in shards)


def test_copies_share_a_shard(spark, data_root):
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", F.length(text).alias("size"), F.md5(text).alias("copies"))
    placed = sharding.assign(docs, 10, group="copies")
    split = placed.groupBy("copies").agg(F.countDistinct("shard").alias("n")).where("n > 1").count()
    assert split <= 2


def test_few_rows_and_none(spark):
    rows = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, 5, None)], "doc_id long, size long, copies string")
    assert sorted(r.slot for r in sharding.assign(rows, 4, group="copies").where("shard = 0").collect()) in ([], [0], [0, 1], [0, 1, 2])
    assert sharding.assign(rows.limit(0), 4, group="copies").count() == 0
    assert sharding.assign(rows.where("doc_id = 1"), 4, group="copies").count() == 2
