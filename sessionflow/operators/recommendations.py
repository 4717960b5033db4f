"""Items to recommend to each visitor, learned from what all visitors looked at and bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.time import bucket_index
from sessionflow.operators.sessions import complete_events
from sessionflow.schema import ADDTOCART, EVENT_TYPES, SCORE_WEIGHTS, TRANSACTION

SPAN_MS = 3_600_000
NEXT_ITEMS = 5
RELATED = 20
PRIOR_VISITORS = 10.0
POPULAR = 100
BUSY_EVENTS = 10_000
KNOWN_LISTS = 10_000
INTERESTS_PER_TASK = 200_000


def interests(events: DataFrame, next_items: int = NEXT_ITEMS) -> DataFrame:
    """One row per user and item: its strongest event's ``weight``, whether it was ``chosen`` and the items ``near`` it.

    Two items are near when one is among the ``next_items`` items that a user turned to after the
    other within the hour; the item with the smaller id lists the other. So the pairs grow with the
    events, not with the square of a busy user's items. Repeated events add nothing, so neither
    resends nor a crawler's reloads count. Rows without a user, an item, a time or a known type are left out.

    All of a user's events meet in one task. Only users with more than ``BUSY_EVENTS`` events are spread
    by the hour: they have a row per item and hour, with the hour as ``busy_span``.
    """
    weight = F.create_map(*[F.lit(x) for pair in zip(EVENT_TYPES, SCORE_WEIGHTS) for x in pair])
    known = complete_events(events).where(F.col("item_id").isNotNull() & F.col("event_type").isin(*EVENT_TYPES))
    busy = known.groupBy("user_id").count().where(F.col("count") > BUSY_EVENTS).select("user_id", F.lit(True).alias("busy"))
    span = bucket_index("timestamp", SPAN_MS)
    dealt = (
        known.join(F.broadcast(busy), "user_id", "left")
        .select("user_id", F.when(F.col("busy"), span).alias("busy_span"), "item_id", "timestamp", F.try_element_at(weight, F.col("event_type")).alias("weight"),
                F.col("event_type").isin(ADDTOCART, TRANSACTION).alias("chosen"))
        .repartition("user_id", "busy_span")
    )
    seen = dealt.groupBy("user_id", "busy_span", span.alias("span"), "item_id").agg(
        F.max("weight").alias("weight"), F.min("timestamp").alias("at"), F.max("chosen").alias("chosen")
    )
    around = Window.partitionBy("user_id", "busy_span", "span").orderBy("at", "item_id").rowsBetween(-next_items, next_items)
    near = seen.withColumn("around", F.collect_list("item_id").over(around)).withColumn("near", F.filter("around", lambda other: other > F.col("item_id")))
    return near.groupBy("user_id", "busy_span", "item_id").agg(
        F.max("weight").alias("weight"), F.max("chosen").alias("chosen"), F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")
    )


def _busy_user() -> Column:
    """The user where its interests are spread by the hour, so that it has to be counted once over all hours."""
    return F.when(F.col("busy_span").isNotNull(), F.col("user_id")).alias("busy_user")


def _users(rows: DataFrame, *keys: str) -> DataFrame:
    """Users for each value of ``keys``, where only busy users may have several rows."""
    once = rows.groupBy(*keys, "busy_user").agg(F.count(F.lit(1)).alias("n"))
    return once.groupBy(*keys).agg(F.sum(F.when(F.col("busy_user").isNull(), F.col("n")).otherwise(1)).cast("int").alias("users"))


def item_users(seen: DataFrame) -> DataFrame:
    """The number of ``users`` with an interest in each item."""
    return _users(seen.select("item_id", _busy_user()), "item_id")


def _strength() -> Column:
    return F.col("together") / F.sqrt((F.col("users") + PRIOR_VISITORS) * (F.col("related_users") + PRIOR_VISITORS))


def _tasks(seen: DataFrame) -> int:
    """Tasks for work on interests, so that one task's share always fits its memory."""
    return max(int(seen.sparkSession.conf.get("spark.sql.shuffle.partitions")), seen.count() // INTERESTS_PER_TASK)


def related_items(seen: DataFrame, users: DataFrame, related: int = RELATED) -> DataFrame:
    """For every item the ``related`` items most typically met near it, strongest first.

    The users who joined two items count, not how often each did, and the count is divided by the
    root of both items' users, so that items everybody sees relate to nothing in particular.
    ``PRIOR_VISITORS`` keeps chance meetings of rare items low. A row holds the item's ``users`` and three
    lists of equal length: ``related_id``, ``together`` and ``related_users``.
    """
    # Dealt by the first item alone, so that counting pairs and adding that item's users take one shuffle.
    near = seen.select(F.col("item_id").alias("first"), F.explode("near").alias("second"), _busy_user()).repartition(_tasks(seen), "first")
    sized = (
        _users(near, "first", "second").withColumnRenamed("users", "together")
        .join(users.select(F.col("item_id").alias("first"), F.col("users").alias("first_users")), "first")
        .join(users.select(F.col("item_id").alias("second"), F.col("users").alias("second_users")), "second")
    )

    def strongest(item: str, other: str) -> DataFrame:
        pairs = sized.select(
            F.col(item).alias("item_id"), F.col(f"{item}_users").alias("users"),
            F.col(other).alias("related_id"), "together", F.col(f"{other}_users").alias("related_users"),
        )
        best = Window.partitionBy("item_id").orderBy(F.desc(_strength()), "related_id")
        entry = F.struct((-_strength()).alias("order"), "related_id", "together", "related_users")
        return pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= related).groupBy("item_id").agg(F.first("users").alias(f"{item}_users"), F.collect_list(entry).alias(item))

    # An item's pairs as the first and as the second are ranked apart: one of the two needs no shuffle.
    both = strongest("first", "second").join(strongest("second", "first"), "item_id", "full")
    none = F.array().cast("array<struct<order:double,related_id:bigint,together:int,related_users:int>>")
    ranked = F.slice(F.array_sort(F.concat(F.coalesce("first", none), F.coalesce("second", none))), 1, related)
    return both.select("item_id", F.coalesce("first_users", "second_users").alias("users"), ranked.alias("list")).select(
        "item_id", "users", "list.related_id", "list.together", "list.related_users"
    )


def _high(item: Column) -> Column:
    """The upper half of an id as INT. These halves are mostly equal, so lists of them compress to very little."""
    return F.shiftright(item, 32).cast("int")


def _low(item: Column) -> Column:
    """The lower half of an id as INT."""
    return F.shiftright(F.shiftleft(item, 32), 32).cast("int")


LISTS = ("high", "low", "together", "related_users")


def recommended_items(seen: DataFrame, users: DataFrame, related: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` items for the users in ``interests``: ``user_id``, ``rank``, ``item_id`` and ``score``.

    An item's score is the strength of its relation to the items that the user showed interest in,
    each weighted by the strongest thing the user did with it (view, cart addition, purchase).
    Items that the user put into the cart or bought are left out; viewed ones may return.
    Ties go to the smaller item id.

    Whole lists of related items go to the task that holds the user, and scores are added up there. The lists
    of the ``KNOWN_LISTS`` items with most users are sent to every task once instead of once for every user.
    """
    lists = related.select("item_id", "users", F.transform("related_id", _high).alias("high"), F.transform("related_id", _low).alias("low"), "together", "related_users")
    most = F.broadcast(users.orderBy(F.desc("users"), "item_id").limit(KNOWN_LISTS).select("item_id"))
    known = lists.join(most, "item_id", "left_semi").select("item_id", *[F.col(c).alias(f"known_{c}") for c in ("users", *LISTS)])
    liked = seen.where("busy_span IS NULL").select("user_id", "item_id", "weight", "chosen")
    tasks = _tasks(seen)
    sent = liked.join(most, "item_id", "left_anti").repartition(tasks, "item_id").join(lists, "item_id", "left")
    at_user = sent.unionByName(liked.join(most, "item_id", "left_semi"), allowMissingColumns=True).repartition(tasks, "user_id")
    listed = at_user.join(F.broadcast(known), "item_id", "left").select(
        "user_id", "item_id", "weight", "chosen", *[F.coalesce(c, f"known_{c}").alias(c) for c in ("users", *LISTS)]
    )
    busy = seen.where("busy_span IS NOT NULL").groupBy("user_id", "item_id").agg(F.max("weight").alias("weight"), F.max("chosen").alias("chosen"))
    return _best(listed, k).unionByName(_best(busy.join(lists, "item_id", "left"), k))


def _best(listed: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` best items from the lists of the items it showed interest in."""
    # A chosen item joins its own list, met by nobody together with itself, which marks it as taken.
    own = {"high": _high(F.col("item_id")), "low": _low(F.col("item_id")), "together": F.lit(0), "related_users": F.lit(0)}
    none = F.array().cast("array<int>")
    filled = [F.concat(F.coalesce(c, none), F.when(F.col("chosen"), F.array(own[c])).otherwise(none)).alias(c) for c in LISTS]
    candidates = listed.select("user_id", "weight", "users", F.arrays_zip(*filled).alias("list")).select("user_id", "weight", "users", F.inline("list"))
    item = F.shiftleft(F.col("high").cast("bigint"), 32) + F.col("low").cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    score = F.col("weight") * _strength()
    scores = candidates.groupBy("user_id", item.alias("item_id")).agg(F.round(F.sum(score), 9).alias("score"), F.min("together").alias("together"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return scores.where("together > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "item_id", "score")


def popular_others(seen: DataFrame, users: DataFrame, found: DataFrame, k: int = 10) -> DataFrame:
    """For users with fewer than ``k`` items ``found``, others of the ``POPULAR`` items with most users, with score 0.

    Items that they were offered, put into the cart or bought are left out.
    """
    popular = [r.item_id for r in users.orderBy(F.desc("users"), "item_id").limit(POPULAR).collect()]
    on_list = F.when(F.col("item_id").isin(popular), F.col("item_id"))
    taken = seen.select("user_id", F.when(F.col("chosen"), on_list).alias("taken"), F.lit(0).alias("rank")).unionByName(
        found.select("user_id", on_list.alias("taken"), "rank")
    )
    short = taken.groupBy("user_id").agg(F.collect_set("taken").alias("taken"), F.max("rank").alias("found")).where(F.col("found") < k)
    every = F.array(*[F.lit(item) for item in popular]).cast("array<bigint>")
    others = F.slice(F.array_except(every, "taken"), F.lit(1), k - F.col("found"))
    return short.select("user_id", "found", F.posexplode(others).alias("place", "item_id")).select(
        "user_id", (F.col("found") + F.col("place") + 1).alias("rank"), "item_id", F.lit(0.0).alias("score")
    )
