"""Epoch-millisecond helpers. Event times travel as BIGINT epoch ms.

The lake promises nothing about the range of its times, so nothing here may overflow: bucket
indexes use floor division without subtraction, differences use ``try_subtract``, and
instants and dates are only formed inside the range Spark can represent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of epoch ms that TIMESTAMP can hold (its microseconds fit a BIGINT).
_MAX_INSTANT_MS = 9_223_372_036_854_775
# Largest magnitude of epoch ms whose day number fits an INT.
_MAX_DAY_MS = 86_400_000 * (2**31 - 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ms: Column | str, width_ms: int) -> Column:
    """Start of the ``width_ms`` bucket holding ``ms``, aligned to the epoch; NULL if not a BIGINT."""
    c = _col(ms)
    return F.try_subtract(c, F.pmod(c, F.lit(width_ms)))


def bucket_index(ms: str, width_ms: int) -> Column:
    """Index of the epoch-aligned ``width_ms`` bucket holding column ``ms``; negative times floor
    downwards. Exact for any BIGINT time."""
    w = int(width_ms)
    return F.expr(f"(`{ms}` div {w}) - CASE WHEN `{ms}` < 0 AND `{ms}` % {w} != 0 THEN 1 ELSE 0 END")


def to_instant(ms: Column | str) -> Column:
    """Epoch ms as a TIMESTAMP (UTC instant); NULL outside the range TIMESTAMP can hold."""
    c = _col(ms)
    return F.when(c.between(-_MAX_INSTANT_MS, _MAX_INSTANT_MS), F.timestamp_millis(c))


def to_epoch_ms(ts: Column | str) -> Column:
    """A TIMESTAMP as epoch ms, floored."""
    return F.unix_millis(_col(ts))


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch ms, independent of the session time zone."""
    c = _col(ms)
    whole_days = (c - F.pmod(c, F.lit(86_400_000))) / F.lit(86_400_000)
    return F.when(c.between(-_MAX_DAY_MS, _MAX_DAY_MS), F.date_from_unix_date(F.round(whole_days).cast("int")))


def ms_to_seconds(ms: Column) -> Column:
    """Milliseconds as fractional seconds (double)."""
    return ms.cast("double") / F.lit(1000.0)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``(later - earlier) / 1000`` as a double, computed in doubles so it cannot overflow."""
    return (_col(later).cast("double") - _col(earlier).cast("double")) / F.lit(1000.0)


def gap_exceeds(later: Column | str, earlier: Column | str, gap_ms: int) -> Column:
    """True when ``later - earlier > gap_ms`` or the difference overflows; NULL never results."""
    return F.coalesce(F.try_subtract(_col(later), _col(earlier)) > F.lit(gap_ms), F.lit(True))
