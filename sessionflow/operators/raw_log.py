"""Importing the historical CSV event log: every value arrives as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.schema import EVENT_TYPES, RAW_EVENT_COLUMNS, RAW_LOG_RENAMES

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Renames every column to its lower-case form, dropping a byte-order mark before the first."""
    return df.toDF(*[c.lstrip("\ufeff").lower() for c in df.columns])


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Renames the log's columns to event names, matching names case-insensitively.

    ``visitorid``, ``itemid`` and ``event`` become ``user_id``, ``item_id`` and ``event_type``;
    ``timestamp`` stays. Every other column is dropped; values are unchanged.
    """
    by_lower = {c.lower(): c for c in raw.columns}
    missing = [name for name in RAW_LOG_RENAMES if name not in by_lower]
    if missing:
        raise ValueError(f"raw log lacks columns {missing}; it has {raw.columns}")
    return raw.select(*[F.col(f"`{by_lower[src]}`").alias(dst) for src, dst in RAW_LOG_RENAMES.items()]).select(
        *RAW_EVENT_COLUMNS
    )


def normalize_event_type(events: DataFrame) -> DataFrame:
    """Lower-cases ``event_type`` (full Unicode lower-casing) without trimming it."""
    return events.withColumn("event_type", F.lower("event_type"))


def filter_event_types(events: DataFrame, allowed: tuple[str, ...] = EVENT_TYPES) -> DataFrame:
    """Silently drops rows whose ``event_type`` is NULL or not exactly one of ``allowed``."""
    return events.where(F.col("event_type").isin(*allowed))


def integer_text(text: Column | str) -> Column:
    """Text that is an optionally signed decimal integer as BIGINT, else NULL (also on overflow)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("long"))


def import_raw_events(raw: DataFrame, allowed: tuple[str, ...] = EVENT_TYPES) -> DataFrame:
    """Raw log rows to canonical events: rename, lower-case the type, keep known types, type the ids.

    ``' view'`` and look-alike letters never pass; rows with unparsable ids or times stay with
    NULLs there, and are set aside later by sessionizing.
    """
    events = filter_event_types(normalize_event_type(normalize_columns(raw)), allowed)
    return events.select(
        integer_text("user_id").alias("user_id"),
        integer_text("item_id").alias("item_id"),
        "event_type",
        integer_text("timestamp").alias("timestamp"),
    )
