"""Deals rows into shards of nearly equal size by a histogram sort.

Every row gets a 63-bit sort key, and a shard is a range of keys. The boundaries come from exact
counts: a job adds up the bytes below evenly spaced probes, and each boundary's range is probed
again, more finely, until the bytes below a probe are within ``tolerance`` of what the shards
before it should hold. Only then does each row move, once, to its shard.

A key starts with a hash of the row's group, so a group, such as all copies of a text, stays in
one shard. Only where that would break the tolerance does a boundary fall inside a group; the
rest of the key is a hash of the single row and makes that possible, however large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.storage import stored

GROUP_BITS, ID_BITS, ROW_BITS = 32, 19, 12
KEY_BITS = GROUP_BITS + ID_BITS + ROW_BITS
PROBE_BITS = 9
TOLERANCE = 0.005
ROWS_PER_TASK = 2_000_000


def sort_key(group: str, row_id: str, row: str) -> Column:
    """The key: bits of the group's hash, then of the row id's, then of the row number's."""

    def bits(column: str, n: int) -> Column:
        return F.shiftrightunsigned(F.xxhash64(column), 64 - n)

    high = F.shiftleft(bits(group, GROUP_BITS), ID_BITS + ROW_BITS)
    return high.bitwiseOR(F.shiftleft(bits(row_id, ID_BITS), ROW_BITS)).bitwiseOR(bits(row, ROW_BITS))


def boundaries(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The first key of every shard but the first, so that each shard's ``size`` is nearly the same.

    ``rows`` has ``key`` and ``size``. A round sends at most ``shards`` times 512 sums to the
    driver. A boundary is final once the bytes below it are within ``tolerance`` shards of the
    aim, or once its range is a single key; then the nearer end of that key is taken.
    """
    found: dict[int, int] = {}
    # Per open range of keys: the bytes below it and the boundaries that lie in it.
    ranges = {0: (0, list(range(1, shards)))}
    share = None
    for probe in range(KEY_BITS - PROBE_BITS, -1, -PROBE_BITS):
        inside = rows.where(F.shiftright("key", probe + PROBE_BITS).isin(list(ranges)))
        sums = inside.groupBy(F.shiftright("key", probe).alias("cell")).agg(F.sum("size").alias("size")).collect()
        share = share or sum(r["size"] for r in sums) / shards
        narrower: dict[int, tuple[int, list[int]]] = {}
        reached = {outer: below for outer, (below, _) in ranges.items()}
        for cell, size in sorted(sums):
            outer = cell >> PROBE_BITS
            low, high = reached[outer], reached[outer] + size
            reached[outer] = high
            for k in [k for k in ranges[outer][1] if k not in found and low <= k * share <= high]:
                near = min(k * share - low, high - k * share)
                if near <= tolerance * share or not probe:
                    found[k] = (cell if near == k * share - low else cell + 1) << probe
                else:
                    narrower.setdefault(cell, (low, []))[1].append(k)
        ranges = narrower
        if not ranges:
            break
    return [found.get(k, 0) for k in range(1, shards)]


def assign(rows: DataFrame, shards: int, group: str, row_id: str = "doc_id", tolerance: float = TOLERANCE) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's place in its shard, gapless from 0.

    ``rows`` has a ``size`` (NULL counts as 0), and columns named ``group`` and ``row_id``, in
    which NULLs are a value like any other. Columns called ``shard`` or ``slot`` are replaced.
    Sizes differ by twice the tolerance and the largest row at most. A shard's slots are dealt at
    random to many tasks, so no task has to order a whole shard.
    """
    kept = rows.drop("shard", "slot", "shard_row", "shard_key", "shard_part")
    numbered = kept.withColumn("shard_row", F.monotonically_increasing_id())
    keyed = stored(numbered.withColumn("shard_key", sort_key(group, row_id, "shard_row")), "rows-to-shard")
    sizes = keyed.select(F.col("shard_key").alias("key"), F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    starts = F.lit(boundaries(sizes, shards, tolerance)).cast("array<long>")
    placed = keyed.withColumn("shard", F.size(F.filter(starts, lambda start: start <= F.col("shard_key"))))
    counts = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    parts = F.lit([-(-counts.get(k, 1) // ROWS_PER_TASK) for k in range(shards)]).cast("array<long>")
    dealt = placed.withColumn("shard_part", F.pmod(F.xxhash64("shard_row"), F.get(parts, F.col("shard"))))
    in_part = Window.partitionBy("shard", "shard_part").orderBy("shard_key", "shard_row")
    before = Window.partitionBy("shard").orderBy("shard_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("shard", "shard_part").count().select(
        "shard", "shard_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shard_first")
    )
    slot = F.col("shard_first") + F.row_number().over(in_part) - 1
    slotted = dealt.join(firsts, ["shard", "shard_part"]).withColumn("slot", slot.cast("long"))
    return slotted.select(*[F.col(f"`{c}`") for c in kept.columns], "shard", "slot")
