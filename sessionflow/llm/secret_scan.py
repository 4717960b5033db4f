"""Finds secrets in texts, with a random forest to sort out false alarms.

A candidate is a run of ``MIN_CHARS`` or more key characters, at least one of them a digit, with
all that dots join to it, or any value assigned to a credential's name. A word can hold several.
The forest judges each by its length, its transitions between kinds of characters, how much of
it dictionary words cover, the document's path, and the neighbouring words. It is trained on
labelled findings. Where a team has none, ``seed_labels`` labels the clear cases
of the corpus itself: values assigned to a credential's name, against plain numbers, values that
their neighbours call a checksum or an id, and words like ``null`` in place of a value.

Everything runs as DataFrame operations and JVM-side ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.storage import stored

MIN_CHARS = 16
DICTIONARY_DOCS = 20
MAX_LABELLED = 20_000
NEAR_CHARS = 100
MASK = "[SECRET]"

# A run of key characters with a digit, and the parts that dots join to it, as in a JWT.
_RUN = rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{{{MIN_CHARS},}}(?:[A-Za-z0-9+/_.-]*[A-Za-z0-9+/_-])?={{0,2}}"
# Any value assigned to a credential's name: up to the closing quote or, without quotes, up to a
# blank, the next field or the next tag.
_NAME = r"(?i:token|secret(?!ar)|passw|pwd|api.?key|auth(?!or(?!iz))|bearer|credential|private)[\w.-]{0,60}"
_SIGN = r"[\"'`]?[ \t]{0,20}[=:>]{1,3}"
_QUOTED = "|".join(rf"(?<={q})[^\n]+?(?<!(?<!\\)\\)(?={q})" for q in "\"'`")
_BARE = r"\S+?(?=[,;:.)\]}>\"'`]{0,5}(?:\s|\z)|&[\w.-]{1,60}=|</|[,;][\"'`{\[])"
_OPENING = r"[ \t]{0,20}(?:(?i:bearer|basic)[ \t]{1,5})?[\"'`]?"
# The first two conditions are cheap and rule out most places.
_ASSIGNED = (
    rf"(?<=[=:>\s\"'`])(?<=[=:>]{_OPENING})(?<={_NAME}{_SIGN}{_OPENING})"
    rf"(?![\s\"'`=:>]|\[SECRET\]|(?i:bearer|basic)[ \t])(?:{_QUOTED}|{_BARE})"
)
_VALUE = f"(?:{_ASSIGNED}|{_RUN})"
# Stands for an earlier candidate in a candidate's surroundings.
_EARLIER = "\u241f"
_CREDENTIAL = _NAME
# What stands in place of a value in code and settings.
_NO_VALUE = r"(?i)^(null|none|nil|true|false|undefined|str|string|required|optional|\$.*|<.*|\{.*|\*+)$"
_HARMLESS = r"(?i)(sha|md5|checksum|digest|commit|uuid|etag|order|invoice|isbn|phone|card)"
_SAMPLE_PATH = r"(?i)(test|example|sample|fixture|mock|docs?/)"
PLACE = ("doc_id", "text_hash", "place")
FEATURES = (
    "length", "digit_share", "upper_share", "change_share", "vowel_share", "dictionary_share",
    "sample_path", "after_credential", "after_assignment", "quoted", "near_harmless", "no_value",
)


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate: ``doc_id``, ``text_hash``, ``position``, ``place``, ``value`` and its surroundings.

    ``position`` is the number of the word that holds the value (a value with blanks counts as one
    word), and ``place`` the value's number
    among the text's candidates. ``before`` is the text since the third word before it; what
    belongs to an earlier candidate with a name of its own is left out.
    """
    # The text as marks, each a candidate or a blank, and the parts between them.
    marks = F.regexp_extract_all("text", F.lit(rf"{_VALUE}|\s+"), F.lit(0))
    # The text's hash travels with them. A column beside the candidates would be computed for each.
    split = F.struct(F.xxhash64("text").alias("text_hash"), marks.alias("marks"), F.split("text", rf"{_VALUE}|\s+").alias("parts"))

    def around(text: Column, k: Column) -> Column:
        mark, part = (lambda n: F.get(text["marks"], n)), (lambda n: F.coalesce(F.get(text["parts"], n), F.lit("")))
        pieces = [F.right(part(k), F.lit(NEAR_CHARS))]
        for n in range(1, 7):
            gap = F.when(mark(k - n).rlike(r"^\S"), _EARLIER).when(mark(k - n).isNotNull(), " ").otherwise("")
            pieces[:0] = [F.right(part(k - n), F.lit(NEAR_CHARS)), gap]
        own = F.regexp_replace(F.concat(*pieces), f"(?s)^.*{_EARLIER}(?=[^{_EARLIER}]*[=:])", "")
        return F.regexp_extract(own, r"(?:\S*\s){0,3}\S*$", 0)

    def found(text: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(text["marks"]) - 1), lambda k: F.get(text["marks"], k).rlike(r"^\S"))
        return F.transform(places, lambda k, place: F.struct(
            text["text_hash"].alias("text_hash"),
            (k - place).alias("position"), place.alias("place"), F.get(text["marks"], k).alias("value"), around(text, k).alias("before"),
            F.when(F.get(text["parts"], k + 1).rlike(r"^\W*$"), F.get(text["parts"], k + 2)).otherwise("").alias("next"),
        ))

    hits = docs.select("doc_id", F.col(path).alias("path"), _text().alias("text")).where(F.col("text").rlike(_RUN) | F.col("text").rlike(rf"[=:>](?<={_NAME}{_SIGN})"))
    rows = hits.select(
        "doc_id", F.coalesce("path", F.lit("")).alias("path"),
        F.explode(F.transform(F.array(split), found)[0]).alias("c"),
    )
    return rows.select("doc_id", "path", "c.*").withColumn("next", F.coalesce("next", F.lit("")))


def dictionary(docs: DataFrame, min_docs: int = DICTIONARY_DOCS) -> DataFrame:
    """Words of 4 to 12 letters that stand alone in at least ``min_docs`` documents."""
    words = F.array_distinct(F.split(F.lower(_text()), r"[^\p{L}]+"))
    return (
        docs.select(F.explode(words).alias("term")).where(F.length("term").between(4, 12))
        .groupBy("term").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= min_docs).select("term")
    )


def described(found: DataFrame, terms: DataFrame) -> DataFrame:
    """``candidates`` with the forest's features."""
    value, n = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / n

    runs = found.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("([a-z]{4,12})"), 1)).alias("term"))
    covered = runs.join(terms, "term").groupBy("value").agg(F.sum(F.length("term")).alias("covered"))
    return found.join(covered, "value", "left").select(
        *found.columns,
        n.cast("double").alias("length"),
        share("[0-9]").alias("digit_share"),
        share("[A-Z]").alias("upper_share"),
        share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]").alias("change_share"),
        share("[AEIOUaeiou]").alias("vowel_share"),
        (F.coalesce("covered", F.lit(0)) / n).alias("dictionary_share"),
        F.col("path").rlike(_SAMPLE_PATH).cast("double").alias("sample_path"),
        F.col("before").rlike(_CREDENTIAL).cast("double").alias("after_credential"),
        F.col("before").rlike(r"[=:]\W*$").cast("double").alias("after_assignment"),
        F.col("before").rlike("[\"'`]$").cast("double").alias("quoted"),
        F.concat_ws(" ", "before", "next").rlike(_HARMLESS).cast("double").alias("near_harmless"),
        ((F.col("before").rlike("[^\"'`]$")) & value.rlike(_NO_VALUE)).cast("double").alias("no_value"),
    )


def seed_labels(findings: DataFrame) -> DataFrame:
    """The clear cases of ``described`` findings, with ``label`` 1 for a secret and 0 for a false alarm."""
    secret = (F.col("after_credential") == 1) & (F.col("after_assignment") == 1) & (F.col("dictionary_share") < 0.3) & (F.col("no_value") == 0)
    harmless = (F.col("no_value") == 1) | (F.col("after_credential") == 0) & (
        (F.col("near_harmless") == 1) | (F.col("digit_share") == 1) | (F.col("dictionary_share") > 0.5)
    )
    return findings.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label IS NOT NULL")


def judged(findings: DataFrame, labelled: DataFrame | None = None, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``described`` findings with ``probability`` and ``is_secret``.

    ``labelled`` findings carry the features and a ``label``; up to ``max_labelled`` of each
    label train the forest. They are drawn by a hash of their place, or at random where they
    have none, so that findings with equal features are not taken or left out together. Labels
    of one kind only leave nothing to learn: then every finding gets that label, and without
    any labels each counts as a secret.
    """
    known = seed_labels(findings) if labelled is None else labelled
    draw = F.xxhash64(*PLACE) if set(PLACE) <= set(known.columns) else F.rand(7)
    known = known.select("label", *FEATURES, draw.alias("draw"))
    secrets, harmless = (known.where(F.col("label") == k).orderBy("draw", *FEATURES).limit(max_labelled) for k in (1, 0))
    known = stored(secrets.unionByName(harmless).drop("draw"), "labelled-findings")
    kinds = [r.label for r in known.select("label").distinct().collect()]
    if len(kinds) < 2:
        return findings.withColumn("probability", F.lit(float((kinds or [1.0])[0]))).withColumn("is_secret", F.col("probability") >= 0.5)
    columns = VectorAssembler(inputCols=list(FEATURES), outputCol="forest_features")
    forest = RandomForestClassifier(
        featuresCol="forest_features", labelCol="label", probabilityCol="forest_probability",
        rawPredictionCol="forest_raw", predictionCol="forest_label", numTrees=20, maxDepth=6, seed=7,
    )
    # A copy leaves out the training summary, whose session cannot always be sent to tasks.
    model = forest.fit(columns.transform(known)).copy()
    chance = vector_to_array("forest_probability")[1]
    scored = model.transform(columns.transform(findings)).select(*findings.columns, chance.alias("probability"))
    return scored.withColumn("is_secret", F.col("probability") >= 0.5)


def scan(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source") -> DataFrame:
    """Every candidate of ``docs`` with its features and verdict. NULL texts have none.

    Verdicts are stored, so that later steps neither repeat the forest nor ship it with their tasks.
    """
    found = stored(candidates(docs, path), "secret-candidates")
    findings = stored(described(found, dictionary(docs)), "findings")
    return stored(judged(findings, labelled), "secret-verdicts")


def masked(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` with every value found to be a secret replaced by ``MASK`` in its text.

    Values of ``MIN_CHARS`` or more are replaced wherever the text repeats them. Shorter ones may
    also be parts of ordinary words, so they are replaced where they stand as a candidate.
    ``n_chars``, where ``docs`` has it, follows the new text. No document is dropped.
    """
    values = (
        verdicts.where("is_secret").groupBy(F.col("doc_id").alias("secret_id"), F.col("text_hash").alias("secret_hash"))
        .agg(F.collect_set("value").alias("secret_values"))
    )
    same = F.col("row.doc_id").eqNullSafe(F.col("secret_id")) & (F.xxhash64(F.coalesce("row.text", F.lit(""))) == F.col("secret_hash"))
    joined = docs.select(F.struct("*").alias("row")).join(values, same, "left")
    shown = F.transform(F.regexp_extract_all("row.text", F.lit(_VALUE), F.lit(0)), lambda v: F.when(F.array_contains("secret_values", v), MASK).otherwise(v))
    in_place = F.array_join(F.zip_with(F.split("row.text", _VALUE), shown, lambda part, v: F.concat(part, F.coalesce(v, F.lit("")))), "")
    # Longer values first, in case one contains another.
    long = F.filter("secret_values", lambda v: F.length(v) >= MIN_CHARS)
    longest_first = F.reverse(F.sort_array(F.transform(long, lambda v: F.struct(F.length(v).alias("n"), v.alias("v")))))
    clean = F.aggregate(longest_first, in_place, lambda text, s: F.replace(text, s["v"], F.lit(MASK)))
    text = F.when(F.col("secret_hash").isNull(), F.col("row.text")).otherwise(clean)
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("secret_hash").isNull(), columns["n_chars"]).otherwise(F.length(text)).cast(docs.schema["n_chars"].dataType)
    return joined.select(*[c.alias(name) for name, c in columns.items()])
