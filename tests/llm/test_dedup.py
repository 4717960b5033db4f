"""Exact, near-duplicate and line dedup against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionflow.llm import components, exact_dedup, line_dedup, simhash

SCHEMA = "doc_id long, text string, keep_id string, digest int"
# Made-up rows: NULLs, ties, repeated rows, a long text, and columns named like the results.
ROWS = [
    (1, "a b c d", "x", 1), (2, "a b c d", None, 2), (2, "a b c d", None, 2), (3, None, "x", 3), (4, "", "y", None),
    (None, "a b c d", "z", 5), (5, " \n", "", 0), (6, "word " * 30_000, "", 0), (7, "Footer\nown line\n", "", 0),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_duplicate_groups(docs):
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs).collect() if r.doc_id is not None}
    assert (got[1].keep_id, got[1].group_size, got[1].kept) == (2, 4, False)
    assert (got[3].keep_id, got[4].keep_id, got[4].kept) == (4, 4, True)
    assert got[6].digest == hashlib.sha256(ROWS[7][1].encode()).hexdigest()


def test_drop_duplicates_keeps_one_row_and_all_columns(docs):
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6, 7]


def test_rare_and_frequent_digests_agree(spark):
    texts = [f"t{k % 40}" if k % 3 else "hot" for k in range(900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    size, last = Counter(texts), {t: k for k, t in enumerate(texts)}
    for support in (0.2, 1e-4):
        got = exact_dedup.duplicate_groups(docs, support).collect()
        assert all((r.keep_id, r.group_size) == (last[texts[r.doc_id]], size[texts[r.doc_id]]) for r in got)
        assert sorted(r.doc_id for r in exact_dedup.drop_duplicates(docs, support).collect()) == sorted(last.values())


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_dedup.duplicate_groups(none).count() == exact_dedup.drop_duplicates(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == line_dedup.dedup_lines([none]).count() == 0


def test_lines_over_many_batches(spark):
    # Enough batches to merge runs twice; one line is in every document, one in just two.
    rows = [(k, f"  SHARED Line\t\nown {k}\n" + ("pair" if k in (3, 11) else "")) for k in range(18)] + [(90, None)]
    batches = [spark.createDataFrame(rows[k :: 9], "doc_id long, text string") for k in range(9)]
    got = {r.doc_id: r for r in line_dedup.dedup_lines(batches, min_docs=10).collect()}
    assert got[3].kept_text == "own 3\npair" and got[3].n_dropped == 1 and got[3].n_lines == 3
    assert got[4].kept_text == "own 4\n"
    assert (got[90].kept_text, got[90].n_lines, got[90].n_dropped) == ("", 1, 0)


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(6)
    lines = ["", " ", "A b", "a B\t", "é", "c", "d d", *(f"own {k}" for k in range(40))]
    texts = [None if k == 3 else "\n".join(rng.choices(lines, k=rng.randint(1, 12))) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = [[(line, re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t"))) for line in (t or "").split("\n")] for t in texts]
    seen = Counter(key for text in plain for key in {key for _, key in text if key})
    expected = {k: (len(text), "\n".join(line for line, key in text if seen[key] < 10)) for k, text in enumerate(plain)}
    for kept in (line_dedup.dedup_table(docs), line_dedup.dedup_lines([docs.where(f"doc_id % 6 = {k}") for k in range(6)])):
        assert {r.doc_id: (r.n_lines, r.kept_text) for r in kept.collect()} == expected
    assert line_dedup.dedup_table(docs.limit(0)).count() == 0


def test_runs_are_joined_without_a_shuffle(spark):
    runs = line_dedup.LineRuns(spark)
    docs = spark.createDataFrame([(k, f"line {k % 50}") for k in range(1000)], "doc_id long, text string")
    for _ in range(line_dedup.FAN_IN):
        runs.add(line_dedup.keyed_lines(docs))
    assert [len(level) for level in runs.levels] == [0, 1]
    new = spark.range(1000).select(F.xxhash64("id").alias("key")).repartition(8, "key")
    plan = new.join(runs.runs()[0].hint("merge"), "key", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_a_text_with_very_many_lines(spark):
    # Time must not grow with lines times length: hashing 8 MB for every line would take hours.
    text = "\n".join(f"line {k}" for k in range(600_000))
    docs = spark.createDataFrame([(1, text), (2, "x")], "doc_id long, text string")
    kept = {r.doc_id: (r.n_lines, r.n_dropped) for r in line_dedup.dedup_table(docs).select("doc_id", "n_lines", "n_dropped").collect()}
    assert kept == {1: (600_000, 0), 2: (1, 0)}


def test_line_dedup_with_repeated_and_missing_ids(docs):
    got = line_dedup.dedup_lines([docs, docs.where("doc_id = 7"), docs.where("doc_id = 7")], min_docs=3).collect()
    assert sorted(r.kept_text for r in got if r.doc_id == 7) == [""] * 3
    assert len(got) == len(ROWS) + 2


def test_near_duplicates_match_brute_force(spark, docs):
    base = "one two three four five six seven eight nine ten eleven twelve " * 20
    rows = [(k, base + f" tail{k % 7}" * (k % 3)) for k in range(60)] + [(k, f"other {k} text {k * k}") for k in range(60, 90)]
    many = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(many).collect()}
    marks = {k: simhash.fingerprint(t) & (2**64 - 1) for k, t in rows}
    group = {k: k for k in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
        if all(group[a] == got[a].component_id for a in marks):
            break
    assert {k: r.component_id for k, r in got.items()} == group
    assert all(int(r.fingerprint, 16) == marks[k] for k, r in got.items())
    assert {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}[5] == 3
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def test_large_shards_are_split_without_losing_links(spark):
    rng = np.random.default_rng(5)
    low = rng.choice(1 << 20, 400, replace=False).tolist()
    prints = spark.createDataFrame([(int(v),) for v in {*low, *(v ^ 5 for v in low)}], "fingerprint long")

    def groups(shard_rows):
        roots = components.representatives(simhash.fingerprint_links(prints, 3, shard_rows)).collect()
        members = {}
        for r in roots:
            members.setdefault(r.root, set()).add(r.node)
        return sorted(map(sorted, members.values()))

    assert groups(50) == groups(100_000)


@settings(max_examples=40, deadline=None)
@given(st.sets(st.integers(0, 2**12 - 1), min_size=1, max_size=60), st.integers(1, 3))
def test_tree_search_finds_every_pair(values, shards):
    marks = np.array(sorted(values), np.uint64)
    shard = np.sort(np.arange(len(marks)) % min(shards, len(marks)))
    found = {(int(a), int(b)) for x, y in simhash.near(marks, shard, 3) for a, b in zip(x, y, strict=True)}
    expected = {
        (a, b) for a in range(len(marks)) for b in range(a)
        if shard[a] == shard[b] and (int(marks[a]) ^ int(marks[b])).bit_count() <= 3
    }
    assert found == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components.representatives(links).collect()}
    assert len({roots[k] for k in range(201)}) == 1 and roots[500] == roots[501] != roots[0]
