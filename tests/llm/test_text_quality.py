"""Toxicity, secrets and quality rules on made-up rows and held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from sessionflow.llm import quality_rules, queries, secret_scan, toxicity


def test_grammar_marks_context():
    model = toxicity.ToxicityModel({"moron$": 1.0})
    kinds = {t: [k for k, _ in model.matches(t)] for t in (
        "a moron spoke", "you utter moron", "he is not a moron", "she said you moron", "I will hurt you", "kill time. you", None, "")}
    assert list(kinds.values()) == [["I"], ["J"], ["n"], ["r"], ["K"], [], [], []]
    assert model.score("you moron") > model.score("not a moron") > model.score("fine") == 0


def test_denied_and_reported_insults_stay_clean(spark):
    # Made-up insults. A list of bad words cannot tell these documents apart.
    people = ["he", "she", "my boss", "our mayor", "the driver", "that cook"]
    said = [(f"{p} spoke to me. you are a {w}. day {k}", 1) for p in people for w in ("moron", "zwurgel") for k in range(4)]
    said += [(f"{p} is not a {w}. day {k}", 0) for p in people for w in ("moron", "zwurgel") for k in range(2)]
    said += [(f"{p} said the {w} was late. day {k}", 0) for p in people for w in ("moron",) for k in range(2)]
    docs = spark.createDataFrame([(k, text, y) for k, (text, y) in enumerate(said)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    assert model.score("you moron") > 0.3 and model.score("you are a zwurgel") > 0.3
    for harmless in ("he is not a moron. ", "she wrote that the moron left. "):
        assert model.score(harmless) == model.score(harmless * 50) < 0.3
    assert [model.score(text) >= 0.3 for text, _ in said] == [bool(y) for _, y in said]


def test_equal_texts_with_different_labels(spark):
    # Made-up insult; the same text is labelled both ways.
    docs = spark.createDataFrame([(k, "you moron") for k in range(6)], "doc_id long, text string")
    models = [toxicity.fit(docs, docs.selectExpr("doc_id", f"int(doc_id % 2 = {k}) AS toxic")) for k in (0, 1)]
    assert models[0].weights == models[1].weights and models[0].factors == models[1].factors


def test_held_out_toxicity(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = queries.toxicity_scores(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held = scored.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = Counter({(r.toxic, r.predicted): r["count"] for r in held})
    assert n[1, 1] / (n[1, 0] + n[1, 1]) > 0.8 and n[0, 1] / (n[0, 0] + n[0, 1]) < 0.03


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (None, "you idiot", 5.0)], "doc_id long, text string, toxicity double")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert sorted(r.toxicity > 0.3 for r in toxicity.score(docs, model).collect()) == [False, True]


def test_secrets_are_found_and_masked(spark):
    # Credentials here are made up for the test.
    rows = [(k, f'text token = "{"%040x" % (k**9 + 7 * 16**38)}" end', "src", 1) for k in range(1, 40)]
    rows += [(100 + k, f"order {10**15 + k * 7919} shipped", "src", 1) for k in range(40)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    found = secret_scan.scan(docs)
    assert {(r.doc_id < 100, r.is_secret) for r in found.collect()} == {(True, True), (False, False)}
    clean = secret_scan.masked(docs, found)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    texts = {r.doc_id: r for r in clean.collect()}
    assert texts[5].text == 'text token = "[SECRET]" end' and texts[5].n_chars == len(texts[5].text)
    assert texts[105].text == rows[44][1].replace(str(10**15 + 5 * 7919), str(10**15 + 5 * 7919)) and texts[None].text is None
    assert secret_scan.scan(docs.limit(0)).count() == 0


def test_both_labels_train_the_forest(spark):
    # Credentials here are made up for the test. All order numbers have the same features.
    rows = [(k, f'text token = "{"%040x" % (k**9 + 7 * 16**38)}" end', "src") for k in range(1, 60)]
    rows += [(100 + k, f"order {10**15 + k * 7919} shipped", "src") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secret_scan.described(secret_scan.candidates(docs), secret_scan.dictionary(docs))
    for labelled in (None, secret_scan.seed_labels(found).select("label", *secret_scan.FEATURES)):
        verdicts = secret_scan.judged(found, labelled, max_labelled=10).collect()
        assert {(r.doc_id < 100, r.is_secret) for r in verdicts} == {(True, True), (False, False)}


def test_every_secret_of_a_word_is_masked_whole(spark):
    # Credentials here are made up for the test.
    rows = [(k, f'text token = "{"%040x" % (k**9 + 7 * 16**38)}" end', "src") for k in range(1, 40)]
    rows += [(100 + k, f"order {10**15 + k * 7919} shipped", "src") for k in range(40)]
    signed = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0NTY3ODkwIn0.c2lnbmF0dXJlLW9mLXRlc3Q"
    rows += [(200, '{"order":"1000000000007919","token":"3c42aa9c0d1a2b3c4d5e6f708192a3b4c5d6e7f8"}', "src"), (201, f'a token = "{signed}".', "src")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secret_scan.scan(docs)
    texts = {r.doc_id: r.text for r in secret_scan.masked(docs, found).collect()}
    assert texts[200] == '{"order":"1000000000007919","token":"[SECRET]"}' and texts[201] == 'a token = "[SECRET]".'
    assert [(r.position, r.place) for r in found.where("doc_id = 200").orderBy("place").collect()] == [(0, 0), (0, 1)]


def test_short_and_broken_credentials_are_masked(spark):
    # Credentials here are made up for the test.
    rows = [(k, f'text token = "{"%040x" % (k**9 + 7 * 16**38)}" end', "src") for k in range(1, 40)]
    rows += [(100 + k, f"order {10**15 + k * 7919} shipped", "src") for k in range(40)]
    rows += [(150 + k, "def f(token=None): pass", "src") for k in range(20)]
    cases = [
        ('password = "hunter2" a hunter2x', 'password = "[SECRET]" a hunter2x'),
        ("PASSWORD=S3cure!Pass#2024, then", "PASSWORD=[SECRET], then"),
        ("api_key: 'AbCdEf' b", "api_key: '[SECRET]' b"),
        ('{"pwd":"x y\\"z1","n":5}', '{"pwd":"[SECRET]","n":5}'),
        ("<password>hunter2</password>", "<password>[SECRET]</password>"),
        ("author: Jane, private house", "author: Jane, private house"),
        ('password = "" name = "bob"', 'password = "" name = "bob"'),
    ]
    rows += [(200 + k, text, "src") for k, (text, _) in enumerate(cases)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in secret_scan.masked(docs, secret_scan.scan(docs)).collect()}
    assert [texts[200 + k] for k in range(len(cases))] == [clean for _, clean in cases]
    assert texts[150] == "def f(token=None): pass" and texts[100] == rows[39][1]


def test_measures_match_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    got = {r.doc_id: r for r in quality_rules.measures(docs).collect()}
    for d in docs.collect():
        text = d.text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        r = got[d.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 50), (3, 400), (11, 900), (200, 30_000), (9, 10)]
    rows = spark.createDataFrame(cases, "hits long, trials long")
    got = rows.select(quality_rules.binomial_tail(F.col("hits"), F.col("trials"), 0.02).alias("p")).collect()
    for (k, n), r in zip(cases, got, strict=True):
        log = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.02) + (n - i) * math.log(0.98) for i in range(k + 1)]
        expected = 1.0 if k >= 0.02 * n else sum(map(math.exp, log))
        assert math.isclose(r.p, expected, rel_tol=1e-6)


def test_cutoffs_limit_false_rejections(spark):
    # 12,000 good documents in one stratum, 30 in another; junk has many symbols.
    rows = spark.range(12_060).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 12_000, "en").alias("lang"), F.lit(100).alias("n_words"),
        F.lit(500).alias("word_chars"), F.when(F.col("id") % 400 == 0, 9).otherwise(0).alias("n_symbols"),
        F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"))
    labels = rows.select("doc_id", F.lit(1).alias("quality"))
    limits = quality_rules.cutoffs(rows, labels)
    assert [r.stratum for r in limits.collect()] == ["en"]
    junk = rows.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "lang": F.lit("en"), "n_symbols": F.lit(50)})
    judged = quality_rules.judge(rows.unionByName(junk), limits)
    assert not judged.where("doc_id = -1").first().kept
    assert judged.where("NOT kept").count() <= 0.02 * 12_000


def test_long_keys_and_very_many_candidates(spark):
    # Credentials here are made up for the test.
    key = "Q" * 250 + "x7" + "r" * 90
    many = " ".join(f"token=k{k:07d}x" for k in range(60_000))
    docs = spark.createDataFrame([(1, f"see {key} end", "src"), (2, many, "src"), (3, "w" * 400_000, "src")], "doc_id long, text string, source string")
    found = secret_scan.candidates(docs)
    assert [r.value for r in found.where("doc_id = 1").collect()] == [key]
    assert {r.doc_id: r["count"] for r in found.groupBy("doc_id").count().collect()} == {1: 1, 2: 60_000}
