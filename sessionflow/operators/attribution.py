"""Which view led to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.time import bucket_index, seconds_between
from sessionflow.operators.sessions import cells_of, complete_events, numbered_cells
from sessionflow.schema import SESSION_GAP_MS, TRANSACTION, VIEW

LOOK_BACK_MS = 7 * 86_400_000


def purchase_attribution(events: DataFrame, look_back_ms: int = LOOK_BACK_MS, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Every purchase with the buyer's last view of the item, at most ``look_back_ms`` before it.

    Rows without a user, an item or a time are left out. A view at the very time of the purchase
    counts, and ``same_session`` says whether the two fell into one session. Without a view,
    everything about it is NULL. Repeated purchases each give a row.

    Views and purchases are first reduced to one row per user, item and time, and these are cut
    into spans of ``look_back_ms``. The last view is found inside the purchase's span, or else it
    is the latest one of the span before. So neither repeated rows nor a user who keeps returning to
    an item make one task's work large.
    """
    known = complete_events(events).where(F.col("item_id").isNotNull() & F.col("event_type").isin(VIEW, TRANSACTION))
    viewed, bought = F.col("event_type") == VIEW, F.col("event_type") == TRANSACTION
    times = known.groupBy("user_id", "item_id", bucket_index("timestamp", look_back_ms).alias("span"), "timestamp").agg(
        F.max(F.when(viewed, F.col("timestamp"))).alias("view"), F.count_if(bought).alias("purchases")
    )
    in_span = Window.partitionBy("user_id", "item_id", "span").orderBy("timestamp")
    times = times.withColumn("near", F.max("view").over(in_span)).where("purchases > 0")
    spans = known.where(viewed).groupBy("user_id", "item_id", (bucket_index("timestamp", look_back_ms) + 1).alias("span")).agg(
        F.max("timestamp").alias("far")
    )
    last = F.coalesce("near", "far")
    in_reach = F.coalesce(F.try_subtract("timestamp", last) <= look_back_ms, F.lit(False))
    matched = times.join(spans, ["user_id", "item_id", "span"], "left").select(
        "user_id", "item_id", "purchases", F.col("timestamp").alias("purchased_at"), F.when(in_reach, last).alias("viewed_at")
    )
    sessions = numbered_cells(cells_of(complete_events(events), gap_ms), gap_ms).select("user_id", "_cell", "session_number")
    for at, name in (("purchased_at", "bought_in"), ("viewed_at", "viewed_in")):
        placed = matched.withColumn("_cell", bucket_index(at, gap_ms))
        matched = placed.join(sessions, ["user_id", "_cell"], "left").drop("_cell").withColumnRenamed("session_number", name)
    every = F.explode(F.sequence(F.lit(1).cast("long"), F.col("purchases")))
    return matched.select(
        "user_id", "item_id", "purchased_at", "viewed_at",
        seconds_between("purchased_at", "viewed_at").alias("seconds_to_purchase"),
        F.when(F.col("viewed_at").isNotNull(), F.col("bought_in") == F.col("viewed_in")).alias("same_session"),
        every.alias("copy"),
    ).drop("copy")
