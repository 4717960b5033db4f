"""Drops lines that many documents share, from an index kept as levelled sorted runs.

The index holds, per line hash, the number of documents with that line. Every batch of
documents adds one run, a table bucketed and sorted by hash, to level 0. Joins with runs work bucket
by bucket, without shuffling the run. When a level has ``FAN_IN`` runs
they are merged into one run of the next level, so few runs exist at any time and each count
is rewritten once per level. A new batch is first merge-anti-joined with the runs: lines that
a run already proves frequent need no more counting and are left out of the batch's own run.

A line's key is the line without ASCII white space at its ends and with A-Z in lower case,
held as a 64-bit hash. Lines without a key are never dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.storage import stored
from sessionflow.sources.workspace import run_folder

MIN_DOCS = 10
FAN_IN = 4
BATCHES = 5
_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(text: Column) -> Column:
    """The hash of each line's key, in order; NULL for a line without a key."""
    lines = F.split(F.translate(text, _UPPER, _LOWER), "\n")
    keys = F.transform(lines, lambda line: F.btrim(line, F.lit(_SPACE)))
    return F.transform(keys, lambda key: F.when(key != "", F.xxhash64(key)))


def keyed_lines(docs: DataFrame) -> DataFrame:
    """One row per line that has a key: ``doc_id``, ``text_hash``, ``position`` and ``key``.

    ``doc_id`` and ``text_hash`` together name a row, so repeated or missing ids mix up no lines.
    """
    text = F.coalesce("text", F.lit(""))
    # The hash belongs to what is exploded. A column beside it would be computed for every line.
    whole = F.struct(F.xxhash64(text).alias("text_hash"), line_keys(text).alias("keys"))
    lines = F.transform(F.array(whole), lambda t: F.transform(t["keys"], lambda key, k: F.struct(t["text_hash"].alias("text_hash"), k.alias("position"), key.alias("key"))))
    return docs.select("doc_id", F.explode(F.filter(lines[0], lambda line: line["key"].isNotNull())).alias("line")).select("doc_id", "line.*")


@dataclass
class LineRuns:
    """The index: the stored runs of each level, oldest first. ``min_docs`` makes a line frequent."""

    spark: SparkSession
    min_docs: int = MIN_DOCS
    levels: list[list[DataFrame]] = field(default_factory=lambda: [[]])

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Counts one batch's ``keyed_lines`` into a new run. Fully repeated rows count once."""
        counts = (
            lines.select("doc_id", "text_hash", "key").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("docs"))
        )
        for run in self.runs():
            counts = counts.join(run.where(F.col("docs") >= self.min_docs).hint("merge"), "key", "left_anti")
        self.levels[0].append(_sorted_run(counts))
        self._compact()

    def _compact(self) -> None:
        for k, level in enumerate(self.levels):
            if len(level) < FAN_IN:
                return
            if k + 1 == len(self.levels):
                self.levels.append([])
            self.levels[k + 1].append(_sorted_run(_total(level)))
            level.clear()

    def frequent(self) -> DataFrame:
        """The keys found in at least ``min_docs`` documents of all batches."""
        return _total(self.runs()).where(F.col("docs") >= self.min_docs).select("key")


def _total(runs: list[DataFrame]) -> DataFrame:
    # Spark 4.1 takes a union of bucketed tables for bucketed and then adds up each one's rows
    # apart. A computed key has no buckets, so the counts are shuffled and meet.
    plain = [run.select(F.col("key").bitwiseXOR(0).alias("key"), "docs") for run in runs]
    merged = plain[0]
    for run in plain[1:]:
        merged = merged.unionAll(run)
    return merged.groupBy("key").agg(F.sum("docs").alias("docs"))


def _sorted_run(counts: DataFrame) -> DataFrame:
    """Stores a run as a table with one sorted file per bucket of keys."""
    spark = counts.sparkSession
    folder = run_folder(spark, "line-run")
    name = "line_run_" + folder.rsplit("-", 1)[-1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = counts.repartition(buckets, "key")
    dealt.write.bucketBy(buckets, "key").sortBy("key").option("path", folder).saveAsTable(name)
    return spark.table(name)


def drop_frequent_lines(docs: DataFrame, lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the ``kept_text`` of every document.

    ``lines`` are the ``keyed_lines`` of ``docs``. NULL counts as an empty text, which has one
    empty line. Other columns of ``docs`` are ignored.
    """
    drops = (
        lines.join(frequent, "key", "left_semi")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("drop"))
        .toDF("drop_id", "drop_hash", "drop")
    )
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    joined = texts.join(
        drops, F.col("doc_id").eqNullSafe(F.col("drop_id")) & (F.col("text_hash") == F.col("drop_hash")), "left"
    )
    split = F.split("text", "\n")
    every = F.sequence(F.lit(0), F.size(split) - 1)
    # A lambda argument is computed once; named columns could be inlined and split the text per line.
    rebuilt = F.transform(
        F.array(F.struct(split.alias("lines"), F.array_except(every, F.col("drop")).alias("keep"))),
        lambda s: F.array_join(F.transform(s["keep"], lambda k: F.get(s["lines"], k)), "\n"),
    )
    return joined.select(
        "doc_id",
        F.size(split).cast("long").alias("n_lines"),
        F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop")).cast("long").alias("n_dropped"),
        F.when(F.col("drop").isNull(), F.col("text")).otherwise(rebuilt[0]).alias("kept_text"),
    )


def dedup_lines(batches: list[DataFrame], min_docs: int = MIN_DOCS) -> DataFrame:
    """``drop_frequent_lines`` over all ``batches`` of documents, counted one after another."""
    runs = LineRuns(batches[0].sparkSession, min_docs)
    keyed = []
    for batch in batches:
        keyed.append(stored(keyed_lines(batch), "lines"))
        runs.add(keyed[-1])
    docs, lines = batches[0], keyed[0]
    for batch, more in zip(batches[1:], keyed[1:], strict=True):
        docs, lines = docs.unionByName(batch), lines.unionAll(more)
    return drop_frequent_lines(docs, lines, stored(runs.frequent(), "frequent-lines"))


def dedup_table(docs: DataFrame, batches: int = BATCHES, min_docs: int = MIN_DOCS) -> DataFrame:
    """``dedup_lines`` of one table, dealt into ``batches`` by document id.

    The texts are split into lines once, for all batches together.
    """
    runs = LineRuns(docs.sparkSession, min_docs)
    folder = run_folder(docs.sparkSession, "lines")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
    keyed = keyed_lines(docs).withColumn("batch", batch)
    keyed.write.partitionBy("batch").parquet(folder)
    lines = docs.sparkSession.read.schema(keyed.schema).parquet(folder)
    for k in range(batches):
        runs.add(lines.where(F.col("batch") == k))
    return drop_frequent_lines(docs, lines.drop("batch"), stored(runs.frequent(), "frequent-lines"))
