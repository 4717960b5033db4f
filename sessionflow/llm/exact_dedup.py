"""Exact duplicates, with the most frequent texts handled apart from the rest.

One text may make up a third of a crawl, and grouping by digest would send all its rows to
one task. A Misra-Gries summary (``DataFrame.freqItems``) therefore first names every digest
that can hold more than ``support`` of the rows. Their exact sizes and winners are a table of
at most ``1 / support`` rows, which is broadcast, so rows of frequent texts are settled where
they lie. What remains is shuffled by digest, in groups that each hold less than ``support``
of the rows.

Texts count as equal when they are identical; NULL counts as empty. Of equal texts the row
with the largest ``doc_id`` stays, and a NULL id loses to any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.storage import stored

SUPPORT = 1e-4


def text_digest(text: str = "text"):
    """SHA-256 of a text's UTF-8 bytes in lowercase hex."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def frequent_groups(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Exact ``keep_id`` and ``group_size`` of the digests that may hold ``support`` of all rows.

    The summary misses no such digest. It can name rarer ones, whose figures are exact too.
    """
    named = digests.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    return (
        digests.join(F.broadcast(named), "digest")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )


def duplicate_groups(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """One row per document: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    Other columns of ``docs`` are ignored. Rows that repeat the winning ``doc_id`` as well as
    its text are all marked kept; ``drop_duplicates`` returns just one of them.
    """
    digests = stored(docs.select("doc_id", text_digest().alias("digest")), "digests")
    frequent = stored(frequent_groups(digests, support), "frequent-digests")
    marked = digests.join(F.broadcast(frequent), "digest", "left")
    same = Window.partitionBy("digest")
    rare = marked.where(F.col("group_size").isNull()).select(
        "doc_id", "digest", F.max("doc_id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size")
    )
    settled = marked.where(F.col("group_size").isNotNull()).select(*rare.columns)
    return settled.unionAll(rare).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """``docs`` with one row of each text, all columns as they were."""
    frequent = stored(
        frequent_groups(docs.select("doc_id", text_digest().alias("digest")), support), "frequent-digests"
    )
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_digest().alias("digest"))
    marked = rows.join(F.broadcast(frequent), "digest", "left")
    winners = (
        marked.where(F.col("group_size").isNotNull() & F.col("id").eqNullSafe(F.col("keep_id")))
        .groupBy("digest")
        .agg(F.first("row").alias("row"))
    )
    newest_first = Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last())
    rare = (
        marked.where(F.col("group_size").isNull())
        .withColumn("place", F.row_number().over(newest_first))
        .where(F.col("place") == 1)
    )
    return winners.select("row.*").unionAll(rare.select("row.*"))
