"""Encoding events as topic messages and decoding them back.

A message's key is the user id as UTF-8 decimal text; its value is the event as a UTF-8 JSON
object with exactly the fields user_id, item_id, event_type, timestamp and session_id, NULLs
written out as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.json_fields import (
    any_as_text,
    classify_fields,
    pick_fields,
    strict_long,
    strict_string,
    with_document,
)
from sessionflow.schema import EVENT_COLUMNS, MESSAGE_FIELDS


def message_key(user_id: Column | str = "user_id") -> Column:
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    return c.cast("string").cast("binary")


def message_value(*fields: str) -> Column:
    names = fields or MESSAGE_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"}).cast("binary")


def encode_events(events: DataFrame) -> DataFrame:
    """One ``(key, value)`` message per event, repeated events included; a NULL user gives a NULL key."""
    return events.select(message_key().alias("key"), message_value().alias("value"))


def _staged_decode(records: DataFrame, keep: tuple[str, ...] = (), any_text: bool = False) -> DataFrame:
    """Decodes ``value`` into ``_e``, a struct of the five event fields, plus ``decodable``.

    Bytes are read as UTF-8 with invalid sequences replaced, then parsed as one JSON object.
    A missing or wrong-typed field is NULL: ids and time must be JSON integers, type and
    session JSON strings. With ``any_text`` a type or session of another kind is kept as its
    JSON text. A NULL, empty or unparsable value, or one that is not an object,
    gives all NULLs. Extra fields are ignored and nothing is validated, so legacy type names
    pass through. Parsing, field lookup and kind checks are separate projections, so each
    runs once per record.
    """
    texts = records.withColumn("_text", F.make_valid_utf8(F.col("value").cast("string")))
    keep = (*keep, "_text") if any_text else keep
    parsed = with_document(texts, F.col("_text"), keep)
    picked = parsed.select(*keep, "_doc", pick_fields(F.col("_doc"), MESSAGE_FIELDS).alias("_f"))
    typed = picked.select(*keep, "_doc", classify_fields(F.col("_f"), MESSAGE_FIELDS).alias("_k"))
    k = F.col("_k")
    readers = dict.fromkeys(MESSAGE_FIELDS, strict_long)
    for n in ("event_type", "session_id"):
        readers[n] = any_as_text(F.col("_text"), n) if any_text else strict_string
    event = F.struct(*[readers[n](k[n], k[f"{n}_kind"]).alias(n) for n in MESSAGE_FIELDS])
    return typed.select(*keep, event.alias("_e"), F.col("_doc").isNotNull().alias("decodable"))


def decode_events(records: DataFrame, any_text: bool = False) -> DataFrame:
    """One event row per record; key, topic, partition, offset and broker time are dropped.

    ``any_text`` keeps a type or session that is not a string as its JSON text.
    """
    return _staged_decode(records, any_text=any_text).select(*[F.col(f"_e.{c}").alias(c) for c in MESSAGE_FIELDS])


def decode_to_lake_columns(records: DataFrame, any_text: bool = False) -> DataFrame:
    """Decoded events in the lake's column order (the partition column last)."""
    return decode_events(records, any_text).select(*EVENT_COLUMNS)


def decode_with_status(records: DataFrame) -> DataFrame:
    """Decoded events in lake column order plus ``decodable``: whether the value was a JSON object."""
    return _staged_decode(records).select(*[F.col(f"_e.{c}").alias(c) for c in EVENT_COLUMNS], "decodable")


def record_position() -> Column:
    """A record's place in the topic as text: ``topic_partition_offset``."""
    return F.concat_ws("_", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))


def decode_beside(records: DataFrame, columns: dict[str, Column], any_text: bool = False) -> DataFrame:
    """Decoded events in lake column order plus ``columns``, each an expression over the record."""
    hidden = {f"_{name}": column for name, column in columns.items()}
    decoded = _staged_decode(records.withColumns(hidden), tuple(hidden), any_text)
    return decoded.select(*[F.col(f"_e.{c}").alias(c) for c in EVENT_COLUMNS], *[F.col(f"_{name}").alias(name) for name in columns])


def decode_with_broker_time(records: DataFrame) -> DataFrame:
    """Decoded events in lake column order plus ``broker_ms``, the record's append time in epoch ms."""
    return decode_beside(records, {"broker_ms": F.unix_millis(F.col("timestamp"))})


def decode_with_position(records: DataFrame, id_column: str = "doc_id", any_text: bool = False) -> DataFrame:
    """Decoded events in lake column order plus ``id_column``: ``topic_partition_offset``."""
    return decode_beside(records, {id_column: record_position()}, any_text)
