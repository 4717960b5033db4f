"""Quality rules whose cutoffs come with a proven limit on false rejections.

Each rule rejects documents whose measure lies above a cutoff. Candidate cutoffs are high
quantiles of one half of the labelled good documents. The other half, the holdout, tests
each: if a cutoff truly rejected more than its share of good documents, the chance of seeing
as few rejections as were seen is an exact binomial tail. The lowest cutoff whose tail is
below the error level is used, and the level is divided by the number of tests made over all
strata, rules and candidates (Bonferroni). The allowed share is divided by the number of
rules. So with probability ``1 - error`` no stratum loses more than ``max_loss`` of its good
documents, all rules together.

A stratum without enough labels to prove any cutoff gets none and loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LOSS = 0.02
ERROR = 0.05
ACCURACY = 10_000  # of the quantile sketch, whose size it bounds; the tests are exact for any cutoff
QUANTILES = (0.9, 0.95, 0.98, 0.99, 0.995, 0.999, 1.0)
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
_SPACE = " \t\n\x0b\f\r"
_SPACES = r"[\x20\x09-\x0D]+"

RULES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "chars_per_word": "try_divide(word_chars, n_words)",
    "duplicate_lines_per_word": "try_divide(n_dup_lines, n_words)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
}


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _covered(marks: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more; ``marks`` has one hash per window."""
    placed = F.sort_array(F.transform(marks, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))

    def repeated(rows: Column) -> Column:
        hits = F.filter(
            F.transform(
                rows,
                lambda r, k: F.when(
                    (r["hash"] == F.get(rows, k - 1)["hash"]) | (r["hash"] == F.get(rows, k + 1)["hash"]), r["at"]
                ),
            ),
            lambda at: at.isNotNull(),
        )
        return F.sort_array(hits)

    def length(hits: Column) -> Column:
        return F.aggregate(
            F.transform(hits, lambda at, k: F.least(F.lit(WINDOW_WORDS), F.get(hits, k + 1) - at)), F.lit(0), lambda a, b: a + b
        )

    return _let(_let(placed, repeated), length)


def _repeated_words(words: Column) -> Column:
    def of(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW_WORDS)
        marks = F.transform(starts, lambda k: F.xxhash64(*[F.get(w, k + j) for j in range(WINDOW_WORDS)]))
        counted = _let(marks, lambda m: F.when(F.size(F.array_distinct(m)) < F.size(m), _covered(m)).otherwise(0))
        return F.when(F.size(w) > WINDOW_WORDS, counted).otherwise(0)

    return _let(words, of)


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and the counts that the rules build on, over whole texts.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words
    in five-word windows that occur twice or more). NULL texts have no words.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    counted = _let(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    duplicates = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    rows = docs.select(
        "doc_id", "lang", counted.alias("w"), F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("s"), duplicates.alias("d")
    )
    return rows.select(
        "doc_id",
        "lang",
        F.col("w.n_words").cast("long").alias("n_words"),
        F.col("w.word_chars").cast("long").alias("word_chars"),
        F.col("s").cast("long").alias("n_symbols"),
        F.col("d").cast("long").alias("n_dup_lines"),
        F.col("w.n_repeat_words").cast("long").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """True for texts too short or too repetitive to judge further."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def binomial_tail(hits: Column, trials: Column, share: float) -> Column:
    """P(X <= hits) for X binomial with ``trials`` and ``share``, each term from the one before.

    Terms are kept as logarithms, since the first can be too small for a double. From the
    expected number of hits on the tail is no evidence, and 1 is returned.
    """
    odds = F.log(F.lit(share / (1 - share)))
    first = trials * F.log(F.lit(1 - share))
    start = F.struct(first.alias("term"), F.exp(first).alias("total"))

    def add(so_far: Column, k: Column) -> Column:
        term = so_far["term"] + F.log((trials - k + 1) / k) + odds
        return F.struct(term.alias("term"), (so_far["total"] + F.exp(term)).alias("total"))

    steps = F.when(hits > 0, F.sequence(F.lit(1).cast("long"), hits)).otherwise(F.array().cast("array<bigint>"))
    return F.when(hits >= trials * share, F.lit(1.0)).otherwise(F.aggregate(steps, start, add, lambda s: s["total"]))


def cutoffs(measured: DataFrame, labels: DataFrame, max_loss: float = MAX_LOSS, error: float = ERROR) -> DataFrame:
    """One row per stratum (``lang``) with ``limits``, a map from rule to its proven cutoff.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). Only good documents that pass the base
    rules are used. Which half a document falls in depends on its id alone.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    rules = F.explode(F.create_map(*[x for name, value in RULES.items() for x in (F.lit(name), F.expr(value))]))
    rows = (
        measured.where(~base_failed()).join(good, "doc_id", "left_semi")
        .select(F.coalesce("lang", F.lit("")).alias("stratum"), (F.xxhash64("doc_id") % 2 == 0).alias("fit"), rules.alias("rule", "value"))
    )
    candidates = (
        rows.where("fit").groupBy("stratum", "rule")
        .agg(F.percentile_approx("value", list(QUANTILES), ACCURACY).alias("cuts"))
        .select("stratum", "rule", F.array_distinct("cuts").alias("cuts"))
    )
    hits = F.transform(F.col("cuts"), lambda cut: F.struct(cut.alias("cut"), F.when(F.col("value") > cut, 1).otherwise(0).alias("hit")))
    tested = (
        rows.where("NOT fit").join(candidates, ["stratum", "rule"])
        .select("stratum", "rule", F.explode(hits).alias("c"))
        .groupBy("stratum", "rule", "c.cut")
        .agg(F.sum("c.hit").alias("hits"), F.count(F.lit(1)).alias("trials"))
    )
    tests = candidates.agg(F.sum(F.size("cuts"))).first()[0] or 1
    chance = binomial_tail(F.col("hits"), F.col("trials"), max_loss / len(RULES))
    return (
        tested.where(chance <= error / tests)
        .groupBy("stratum", "rule").agg(F.min("cut").alias("cut"))
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cut"))).alias("limits"))
    )


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``: false where a base rule or a cutoff rejects."""
    strata = limits.withColumnRenamed("stratum", "limit_stratum")
    joined = measured.join(strata, F.coalesce("lang", F.lit("")) == F.col("limit_stratum"), "left")
    above = F.lit(False)
    for name, value in RULES.items():
        above = above | F.coalesce(F.expr(value) > F.try_element_at("limits", F.lit(name)), F.lit(False))
    failed = base_failed()
    return joined.select(*measured.columns, failed.alias("base_failed"), F.when(failed, False).otherwise(~above).alias("kept"))
