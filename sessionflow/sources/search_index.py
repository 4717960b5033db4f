"""The search index sink, one document per event.

``write_index_batch`` is the body of a ``foreachBatch`` sink. A batch id names a write: a
replayed micro-batch replaces the documents it wrote before instead of adding more. On a
file index each writer and batch id own one folder, overwritten on replay; a writer is one
stream with its own progress, so that another stream's batch 0 replaces nothing of it. Through a search-engine
connector (``fmt`` and ``options``), give documents an id column from the record's topic,
partition and offset so the engine upserts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from sessionflow.schema import MESSAGE_FIELDS, MESSAGE_SCHEMA
from sessionflow.sources.workspace import path_exists


def write_index_batch(
    batch: DataFrame,
    batch_id: int,
    index_path: str,
    fmt: str = "json",
    options: dict[str, str] | None = None,
    id_column: str | None = None,
    writer: str = "batch",
) -> bool:
    """Writes one micro-batch; empty batches write nothing. Returns whether anything was written.

    ``id_column`` keeps a document id column (see ``codec.decode_with_position``) for
    connectors that upsert by id; map it in ``options`` the way the connector expects.
    """
    if batch.isEmpty():
        return False
    keep = [c for c in MESSAGE_FIELDS if c in batch.columns] + ([id_column] if id_column else [])
    docs = batch.select(*keep)
    out = docs.write.format(fmt).options(**(options or {}))
    if fmt in ("json", "parquet", "orc"):
        out.mode("overwrite").save(f"{index_path.rstrip('/')}/writer={writer}/batch_id={batch_id}")
    else:
        out.mode("append").save(index_path)
    return True


def read_index(spark: SparkSession, index_path: str, id_column: str | None = None) -> DataFrame:
    """All documents of a file index: their id, if ``id_column`` names it, and the five event fields.

    None if nothing was ever written.
    """
    ids = [StructField(id_column, StringType())] if id_column else []
    schema = StructType(ids + MESSAGE_SCHEMA.fields)
    if not path_exists(spark, index_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(index_path).select(*schema.names)
