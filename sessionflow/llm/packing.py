"""Packs token pieces into fixed-length training sequences by the sum-of-squares rule.

An open sequence is known by its residual gap. Each piece goes where the squared counts of
open sequences per gap add up to the least afterwards, a new sequence included. That keeps
many different gaps open, so that most later pieces find one they fill exactly.

The order of placement matters: long pieces at random with short ones last wins on many
pieces, longest first on few. Both are tried and the one with fewer sequences is kept.

Pieces are dealt into groups of about ``group_rows`` and each group is packed by one task.
Only lengths matter to the rule, so a task holds a group's lengths and small columns, and a
group ends with a few unfilled sequences among tens of thousands.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.bpe import encode
from sessionflow.llm.storage import stored

SEQUENCE_TOKENS = 2048
GROUP_ROWS = 200_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Every document's ids and ``end_id``, cut only where they exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (binary, little-endian unsigned 32-bit). NULL texts are empty and
    give one piece with just the end id.
    """
    end = F.lit(bytearray(int(end_id).to_bytes(4, "little")))
    whole = encode(docs, tokenizer).select("doc_id", (F.col("n_tokens") + 1).alias("n"), F.concat("ids", end).alias("ids"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(capacity).cast("long"))
    cut = F.transform(
        starts,
        lambda s: F.struct(
            s.alias("start"), F.substring(F.col("ids"), (s * 4 + 1).cast("int"), F.lit(capacity * 4)).alias("ids")
        ),
    )
    return whole.select("doc_id", F.posexplode(cut).alias("piece", "part")).select(
        "doc_id", "piece", "part.start", (F.length("part.ids") / 4).cast("long").alias("length"), "part.ids"
    )


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the order given."""
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1)
    made = 0
    for k, size in enumerate(lengths.tolist()):
        # Change of the sum of squares, halved, for gaps from size to capacity - 1.
        change = np.where(count[size:capacity] > 0, count[: capacity - size] - count[size:capacity] + 1, np.inf)
        if len(change):
            change[0] -= 0.5
        fresh = count[capacity - size] + 0.5
        best = int(change.argmin()) if len(change) else 0
        if len(change) and change[best] <= fresh:
            gap = size + best
            number = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, number = capacity, made
            made += 1
        sequence[k], offset[k] = number, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(number)
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 within each sequence.

    Columns of those two names are replaced. ``length`` lies between 1 and ``capacity``. The
    pieces are stored once with a row number; only the numbers and lengths are packed, and the
    result is joined back.
    """
    kept = pieces.drop("sequence_id", "offset", "pack_row")
    rows = stored(kept.withColumn("pack_row", F.monotonically_increasing_id()), "packed-pieces")
    groups = -(-rows.count() // group_rows) or 1
    dealt = rows.select("pack_row", "length", (F.col("pack_row") % groups).alias("pack_group"))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        # Both orders are the same in every attempt of this task.
        falling = group.sort_values(["length", "pack_row"], ascending=False, ignore_index=True)
        mixed = falling.sample(frac=1, random_state=0)
        short = mixed["length"] < capacity / 10
        fill = mixed[short].sort_values(["length", "pack_row"], ascending=False)
        mixed = pd.concat([mixed[~short], fill], ignore_index=True)
        tried = [(order, *place(order["length"].to_numpy(), capacity)) for order in (mixed, falling)]
        order, sequence, offset = min(tried, key=lambda t: t[1].max())
        return pd.DataFrame(
            {"pack_row": order["pack_row"], "sequence_id": sequence * groups + order["pack_group"], "offset": offset}
        )

    placed = dealt.groupBy("pack_group").applyInPandas(run, "pack_row long, sequence_id long, offset long")
    return rows.join(placed, "pack_row").drop("pack_row")
