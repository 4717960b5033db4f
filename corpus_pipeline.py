"""Prepares a ``documents`` table for training: five stages, each over all that the last one kept.

Toxic documents go, then exact and near duplicates; secrets are masked; the rest is packed
into sequences. A stage is a function of ``(spark, docs, tables)``, where ``tables`` is the
folder that also holds ``labels``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.llm import exact_dedup, packing, secret_scan, simhash, toxicity
from sessionflow.llm.queries import tokenizer_path
from sessionflow.llm.storage import stored
from sessionflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity is below the threshold."""
    model = toxicity.fit(docs, read_table(spark, tables, "labels"))
    return docs.where(toxicity.scorer(model)("text") < toxicity.THRESHOLD)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose three-word fingerprints differ in at most three bits."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=3, max_bits=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return secret_scan.masked(docs, secret_scan.scan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces with their ids and their place in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to ``documents``, each result stored before the next stage reads it."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"pipeline-{name}")
    return docs
