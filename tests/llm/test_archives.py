"""Revisit resolution and chat formatting on small made-up logs."""

from __future__ import annotations

import datetime as dt
import random

from sessionflow.llm import chat, revisits

CAPTURES = "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, body string, url_key int"


def at(hour):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)


def test_revisit_outcomes(spark):
    # Made-up captures of one page and a few odd ones.
    rows = [
        (1, "http://www.Site.org:80/a/?b=2&a=1&utm_source=x#top", at(1), "response", {"ETag": '"1"', "Server": "s", "Content-Length": "4"}, "one", 0),
        (2, "https://site.org/a?a=1&b=2", at(2), "revisit", {"etag": 'W/"1"', "Date": "d", "Content-Length": "0"}, None, 0),
        (3, "site.org/a?a=1&b=2", at(3), "response", {"ETag": '"3"'}, "two", 0),
        (4, "https://site.org/a/?a=1&b=2", at(4), "revisit", {"etag": '"other"'}, None, 0),
        (5, "https://site.org/a?a=1&b=2", at(5), "revisit", None, None, 0),
        (6, "https://site.org/a?a=1&b=2", at(1), "revisit", {"etag": '"1"'}, None, 0),
        (7, None, at(9), "revisit", {}, None, 0),
    ]
    got = {r.record_id: r for r in revisits.resolve(spark.createDataFrame(rows, CAPTURES)).collect()}
    assert {k: (r.outcome, r.response_id, r.body) for k, r in got.items()} == {
        2: ("resolved", 1, "one"), 4: ("changed", 3, None), 5: ("unchecked", 3, "two"), 6: ("missing", None, None), 7: ("missing", None, None)}
    assert got[2].headers == {"etag": 'W/"1"', "server": "s", "content-length": "4", "date": "d"}
    assert revisits.resolve(spark.createDataFrame([], CAPTURES)).count() == 0


def test_repeated_responses_count_once(spark):
    # Made-up captures: a response stored three times, one without an id, and a revisit stored twice.
    response = (1, "a.org", at(1), "response", {"ETag": "1"}, "one", 0)
    revisit = (2, "a.org", at(3), "revisit", {"ETag": "1"}, None, 0)
    rows = [response] * 3 + [(None, "a.org", at(2), "response", {}, "lost", 0)] + [revisit] * 2
    got = revisits.resolve(spark.createDataFrame(rows, CAPTURES)).collect()
    assert [(r.record_id, r.response_id, r.body) for r in got] == [(2, 1, "one")] * 2


def test_hot_url_matches_brute_force(spark):
    rnd = random.Random(2)
    rows = [(k, "a.org" if rnd.random() < 0.7 else f"b.org/{rnd.randrange(9)}", at(rnd.randrange(500)),
             rnd.choice(["response", "revisit"]), {}, "x", 0) for k in range(600)]
    got = {r.record_id: r.response_id for r in revisits.resolve(spark.createDataFrame(rows, CAPTURES), slices=20).collect()}
    for k, url, time, kind, *_ in rows:
        if kind == "revisit":
            earlier = [(t, i) for i, u, t, other, *_ in rows if other == "response" and u == url and t < time]
            assert got[k] == (max(earlier)[1] if earlier else None)


TURNS = "conv_id long, turn long, role string, text string, mark string"


def test_only_maximal_conversations_stay(spark):
    # A made-up log: conversation 3 in full, two snapshots of it, a copy, and a fork.
    full = [("user", "hi"), ("assistant", "hello"), ("user", "more <|im_end|>"), ("assistant", None)]
    logs = {1: full[:2], 2: full[:3], 3: full, 4: full, 5: [*full[:2], ("user", "else")]}
    rows = [(c, t + 10 * (c == 2), role, text, "") for c, turns in logs.items() for t, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, None, None, "lost", "")]
    got = {r.conv_id: r for r in chat.formatted_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(got) == {3, 5, None} and (got[3].turns, got[3].copies) == (4, 2)
    assert got[3].rendered.startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")
    assert got[3].rendered.count("<|im_end|>") == 4
    assert chat.formatted_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_long_conversations_over_several_stretches(spark):
    rows = [(c, t, "user", f"turn {t}", "") for c, n in ((1, 2500), (2, 1700), (3, 1000)) for t in range(n)]
    got = chat.formatted_conversations(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.conv_id, r.part, r.rendered.count("<|im_start|>")) for r in got) == [(1, 0, 1000), (1, 1, 1000), (1, 2, 500)]
