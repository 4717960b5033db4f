"""Formats logged conversations, each only once and at its full length.

Chat logs often store a conversation again after every turn, so most entries are beginnings
of longer ones. Every turn gets a hash of its number, role and text, and the rolling hash of
a prefix is the XOR of its turns' hashes. A conversation whose full hash appears as another's
shorter prefix is left out. Of equal conversations the one with the smallest id stays.

The rolling XOR runs within stretches of ``STRETCH`` turns and over the stretches of a
conversation, so no task gathers a whole conversation, however long.

Exact repeats of a row count once. Turns are numbered from each conversation's first. Turns
without a number come before all others, and rows without ``conv_id`` form one conversation.
NULL roles and texts are written as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.storage import stored

STRETCH = 1000
_PREFIX = ["turns", "mark", "check"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns with their ``number`` and two hashes, ``mark`` and ``check``."""
    turns = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    first = turns.groupBy("conv_id").agg(F.min("turn").alias("first")).withColumnRenamed("conv_id", "first_id")
    joined = turns.join(first, F.col("conv_id").eqNullSafe(F.col("first_id")))
    number = F.coalesce(F.col("turn") - F.col("first"), F.lit(-1)).cast("long")
    hashed = joined.select("conv_id", number.alias("number"), "role", "text")
    return hashed.select(
        "*",
        F.xxhash64("number", "role", "text").alias("mark"),
        F.xxhash64("text", "role", "number", F.lit(1)).alias("check"),
    ).dropDuplicates(["conv_id", "number", "mark", "check"])


def prefixes(turns: DataFrame) -> DataFrame:
    """The rolling hash after every turn number: ``conv_id``, ``turns``, ``mark``, ``check``, ``full``."""
    hashes = [F.bit_xor("mark").alias("mark"), F.bit_xor("check").alias("check")]
    stretch = F.floor(F.col("number") / STRETCH).alias("stretch")
    points = turns.groupBy("conv_id", stretch, "number").agg(F.count(F.lit(1)).alias("turns"), *hashes)
    whole = points.groupBy("conv_id", "stretch").agg(F.sum("turns").alias("turns"), *hashes)
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("conv_id")
    carried = whole.select(
        F.col("conv_id").alias("carried_id"),
        F.col("stretch").alias("carried_stretch"),
        F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("turns_before"),
        F.coalesce(F.bit_xor("mark").over(before), F.lit(0)).alias("mark_before"),
        F.coalesce(F.bit_xor("check").over(before), F.lit(0)).alias("check_before"),
        F.sum("turns").over(every).alias("all_turns"),
    )
    within = Window.partitionBy("conv_id", "stretch").orderBy("number")
    same = F.col("conv_id").eqNullSafe(F.col("carried_id")) & (F.col("stretch") == F.col("carried_stretch"))
    rolled = points.select(
        "conv_id",
        "stretch",
        F.sum("turns").over(within).alias("turns"),
        F.bit_xor("mark").over(within).alias("mark"),
        F.bit_xor("check").over(within).alias("check"),
    ).join(carried, same)
    turns_so_far = F.col("turns") + F.col("turns_before")
    return rolled.select(
        "conv_id",
        turns_so_far.alias("turns"),
        F.col("mark").bitwiseXOR(F.col("mark_before")).alias("mark"),
        F.col("check").bitwiseXOR(F.col("check_before")).alias("check"),
        (turns_so_far == F.col("all_turns")).alias("full"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` and ``snapshots`` (equal copies) of those that begin no longer conversation."""
    marks = stored(prefixes(turns), "conversation-prefixes")
    whole = marks.where("full").groupBy(*_PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    begun = marks.where("NOT full").select(*_PREFIX).distinct()
    return whole.join(begun, _PREFIX, "left_anti").select("conv_id", "turns", "copies")


def render_turn(role: Column, text: Column) -> Column:
    """One turn between markers; markers inside the text are broken up so that they end nothing."""
    safe = F.replace(text, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), F.replace(role, F.lit("<|"), F.lit("< |")), F.lit("\n"), safe, F.lit("<|im_end|>\n"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every maximal conversation as text: ``conv_id``, ``part``, ``turns``, ``copies``, ``rendered``.

    A part holds the turns of one stretch, so usual conversations have part 0 only.
    """
    turns = stored(numbered_turns(conversations), "conversation-turns")
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept_id")
    lines = turns.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id"))).select(
        "conv_id",
        F.greatest(F.floor(F.col("number") / STRETCH), F.lit(0)).alias("part"),
        "turns",
        "copies",
        F.struct("number", "mark", render_turn(F.col("role"), F.col("text")).alias("line")).alias("turn"),
    )
    parts = lines.groupBy("conv_id", "part", "turns", "copies").agg(F.sort_array(F.collect_list("turn")).alias("turn"))
    return parts.select("conv_id", "part", "turns", "copies", F.array_join("turn.line", "").alias("rendered"))
