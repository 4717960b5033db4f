"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    for folder in ("odd", "sf0.001"):
        tables = f"{data_root}/{folder}"
        documents = docs = spark.read.parquet(f"{tables}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            before, docs = docs.count(), stage(spark, docs, tables).cache()
            assert docs.columns == documents.columns, name
            assert 0.75 * before < docs.count() <= before
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
        assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_accept_empty_documents(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0, name


def test_stages_leave_other_columns_alone(spark, data_root):
    # Columns named like those that the stages add themselves, and one with a dot.
    names = ["toxicity", "row", "digest", "id", "text_hash", "secret_id", "fingerprint", "group_size", "site.path"]
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("*", *[F.lit(n).alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables).select(*[F.col(f"`{n}`") for n in names]).distinct().collect()
        assert [tuple(r) for r in kept] == [tuple(names)], name
