"""Per-event and per-session column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionflow.schema import ADDTOCART, DURATION_BUCKETS, LONGEST_BUCKET, TRANSACTION, VIEW


def type_flag(event_type: str, column: str = "event_type") -> Column:
    """1 when the event type equals ``event_type`` exactly, else 0 (NULL gives 0)."""
    return F.col(column).eqNullSafe(F.lit(event_type)).cast("int")


def count_type(event_type: str, column: str = "event_type") -> Column:
    """Number of rows whose type equals ``event_type`` exactly, as BIGINT."""
    return F.count_if(F.col(column) == F.lit(event_type)).cast("long")


def weighted(views: Column, carts: Column, purchases: Column, weights: tuple[float, float, float]) -> Column:
    """``w0*views + w1*carts + w2*purchases`` as a double."""
    w_view, w_cart, w_purchase = weights
    return (
        views.cast("double") * F.lit(float(w_view))
        + carts.cast("double") * F.lit(float(w_cart))
        + purchases.cast("double") * F.lit(float(w_purchase))
    )


def duration_bucket(seconds: Column | str) -> Column:
    """Session length label; exactly 1800 s and NULL fall into the open last bucket."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    expr = None
    for bound, label in DURATION_BUCKETS:
        expr = F.when(c < F.lit(bound), F.lit(label)) if expr is None else expr.when(c < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(LONGEST_BUCKET))


def percent_half_up(numerator: str, denominator: str) -> Column:
    """``100 * numerator / denominator`` rounded half up to 2 places, for non-negative counts.

    Integer division keeps it exact, so a true tie such as 100.725 always rounds up, which
    ``round`` over a binary double cannot promise. NULL when the denominator is 0 or NULL.
    """
    n, d = f"CAST(`{numerator}` AS BIGINT)", f"CAST(`{denominator}` AS BIGINT)"
    hundredths = F.expr(f"({n} * 20000 + {d}) div (2 * {d})")
    return F.when(F.col(denominator) > 0, hundredths.cast("double") / F.lit(100.0))


EVENT_FLAGS = {"view_flag": VIEW, "cart_flag": ADDTOCART, "purchase_flag": TRANSACTION}
