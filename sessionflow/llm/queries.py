"""The corpus operators applied to a folder of tables, each a function of ``(spark, tables)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import bpe, exact_dedup, line_dedup, packing, periodic_runs, quality_rules, secret_scan, sharding, simhash, toxicity
from sessionflow.llm.storage import stored
from sessionflow.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def frequent_lines_dropped(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's line counts and the digest of its text without lines that 10 documents share."""
    kept = line_dedup.dedup_table(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, learned from the labels that are not held out."""
    docs = read_table(spark, tables, "documents")
    model = toxicity.fit(docs, read_table(spark, tables, "labels").where(~held_out()))
    score = F.col("toxicity")
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), F.when(score >= toxicity.THRESHOLD, 1).otherwise(0).alias("predicted")
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    pieces = packing.token_pieces(read_table(spark, tables, "documents"), tokenizer_path())
    small = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(small)


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the id that stays of its group of equal texts."""
    groups = exact_dedup.duplicate_groups(read_table(spark, tables, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Every candidate for a secret with its place and verdict; its value only as a digest."""
    found = secret_scan.scan(read_table(spark, tables, "documents"))
    return found.select(
        "doc_id", "position", F.length("value").alias("n_chars"), F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret"
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's measures and whether the rules with proven cutoffs keep it."""
    measured = stored(quality_rules.measures(read_table(spark, tables, "documents")), "quality-measures")
    limits = stored(quality_rules.cutoffs(measured, read_table(spark, tables, "labels")), "quality-cutoffs")
    return quality_rules.judge(measured, limits).drop("lang")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_duplicate_groups(read_table(spark, tables, "documents"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = bpe.encode(read_table(spark, tables, "documents"), tokenizer_path())
    decoded = bpe.decode(encoded, tokenizer_path())
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Every document's number of periodic runs, its most repetitive run, and digests of all runs
    and of the text without their repeats."""
    found = periodic_runs.find(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length"), r["period"].alias("period"), r["start"].alias("start"))))
    written = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.select("doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(written, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


SHARDS = 40
ROW_BYTES = 16


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in one of 40 shards of nearly equal size, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("copies")
    )
    placed = sharding.assign(docs, SHARDS, group="copies")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
