"""Repairs the turn structure of damaged conversations at the least cost.

A repaired conversation has role initials ``s``, ``u`` and ``a`` in the form ``(s?(ua)+)?``: an
optional system turn, then pairs of user and assistant turns. Every turn is kept, given another
role or deleted, and empty turns can be inserted. The repair is a lightest derivation: an item
says that the first turns have been read and what the conversation now ends with, and each edit
deduces one item from another. Items wait in an agenda and are popped by cost, then by the
letters of their edits. An edit only adds to both, so the first derivation to be popped is an
item's best.

Long conversations are derived in blocks of turns. A block's items, from every ending to every
other, are deduced once per pattern of turns and then joined to those of the turns before it.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
TRUNCATED = 1
BLOCK_TURNS = 64
ROLES = {"u": "user", "a": "assistant"}
# What may follow each ending; "" is a conversation without turns.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
LEGAL_PAIRS = ("su", "ua", "au")

Weight = tuple[int, str]


def edits(turn: str, ending: str) -> Iterator[tuple[str, int, str]]:
    """New ending, cost and letter of every edit of a turn.

    ``turn`` is the role's initial, in upper case for a truncated text, or ``-`` for a turn that
    has to go.
    """
    yield ending, DELETE, "D"
    if turn != "-":
        flaw = TRUNCATED if turn.isupper() else 0
        for initial in FOLLOWS[ending]:
            if initial == turn.lower():
                yield initial, KEEP + flaw, "K"
            if initial in ROLES:
                yield initial, REROLE + flaw, "R"


@functools.lru_cache(maxsize=100_000)
def derive(turns: str) -> dict[tuple[str, str], Weight]:
    """The lightest edits that lead from each ending, over all ``turns``, to each other one."""
    best = {}
    for start in FOLLOWS:
        agenda: list[tuple[int, str, int, str]] = [(0, "", 0, start)]
        final: set[tuple[int, str]] = set()
        while agenda:
            cost, audit, read, ending = heapq.heappop(agenda)
            if (read, ending) in final:
                continue
            final.add((read, ending))
            if read == len(turns):
                best[start, ending] = cost, audit
            else:
                for after, price, letter in edits(turns[read], ending):
                    heapq.heappush(agenda, (cost + price, audit + letter, read + 1, after))
            for initial in FOLLOWS[ending]:
                if initial in ROLES:
                    heapq.heappush(agenda, (cost + INSERT, audit + "I", read, initial))
    return best


def lightest(turns: str) -> Weight:
    """Cost and letters of the best repair; equal costs go to the letters first in ASCII order."""
    items = {"": (0, "")}
    for at in range(0, max(len(turns), 1), BLOCK_TURNS):
        block = derive(turns[at : at + BLOCK_TURNS])
        joined: dict[str, Weight] = {}
        for (start, ending), (cost, audit) in block.items():
            if start in items:
                weight = items[start][0] + cost, items[start][1] + audit
                joined[ending] = min(joined.get(ending, weight), weight)
        items = joined
    return min(items[e] for e in COMPLETE if e in items)


def lines(initials: str, audit: str) -> tuple[list[int], list[str | None]]:
    """For each turn of the repaired conversation, the number of its old turn (-1: inserted) and
    its new role (None: as before)."""
    sources, roles = [], []
    read, ending = 0, ""
    for letter in audit:
        if letter != "D":
            kept = letter == "K"
            ending = initials[read] if kept else FOLLOWS[ending][-1]
            sources.append(-1 if letter == "I" else read)
            roles.append(None if kept else ROLES[ending])
        read += letter != "I"
    return sources, roles


_REPAIRED = "duplicate long, truncated long, illegal long, cost long, audit string, sources array<int>, roles array<string>"


def _repaired(initials: pd.Series, flaws: pd.Series, keys: pd.Series) -> pd.DataFrame:
    """Counts and the plan of each conversation, given as one character and one key per turn."""
    rows = []
    for roles, marks, digests in zip(initials, flaws, keys, strict=True):
        seen: set[int] = set()
        turns, duplicate, truncated = [], 0, 0
        for role, mark, digest in zip(roles, marks, digests.tolist(), strict=True):
            again = mark != "b" and digest in seen
            duplicate += again
            truncated += mark == "t" and not again
            seen.add(digest)
            role = role if role in FOLLOWS else "?"
            turns.append("-" if again or mark == "b" else (role.upper() if role != "?" else "O") if mark == "t" else role)
        illegal = sum(roles[k : k + 2] not in LEGAL_PAIRS for k in range(len(roles) - 1))
        cost, audit = lightest("".join(turns))
        rows.append((duplicate, truncated, illegal, cost, audit, *lines(roles, audit)))
    return pd.DataFrame(rows, columns=["duplicate", "truncated", "illegal", "cost", "audit", "sources", "roles"])


def _flaw(text: Column) -> Column:
    """``b`` for a text without printed characters, ``t`` for one that does not end a sentence."""
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return F.when(last == "", "b").when(last.isin(".", "!", "?"), ".").otherwise("t")


def repair(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken by number, those without one first; turns of one number by role and text. Each
    turn's first flaw counts: ``blank`` (no printed character), ``duplicate`` (role and text seen
    before) or ``truncated`` (no ``.``, ``!`` or ``?`` at its end). Blank and duplicate turns go.
    ``gaps`` counts missing numbers and ``illegal`` neighbours that break the role order. ``cost``
    and ``audit`` name the edits (K, R, D, I), and ``repaired`` has the new turns as
    ``role:text`` lines.

    NULL texts and roles count as a blank, and rows without ``conv_id`` as one conversation. Other
    columns are ignored. A conversation is one row of the result, so it has to fit into one.
    """
    turn = F.struct(
        F.col("turn").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    logs = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("log"))

    def joined(value) -> Column:
        return F.array_join(F.transform("log", value), "")

    facts = logs.select(
        "conv_id", "log",
        joined(lambda t: F.when(t["role"] == "", " ").otherwise(F.left(t["role"], F.lit(1)))).alias("initials"),
        joined(lambda t: _flaw(t["text"])).alias("flaws"),
        F.transform("log", lambda t: F.xxhash64(t["role"], t["text"])).alias("keys"),
    )
    numbers = F.filter(F.col("log.turn"), lambda n: n.isNotNull())
    missing = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    solved = facts.withColumn("r", F.pandas_udf(_repaired, _REPAIRED)("initials", "flaws", "keys"))

    def line(source: Column, role: Column) -> Column:
        old = F.get("log", source)
        return F.concat(F.coalesce(role, old["role"]), F.lit(":"), F.coalesce(old["text"], F.lit("")))

    return solved.select(
        "conv_id",
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        F.regexp_count("flaws", F.lit("b")).cast("long").alias("blank"),
        "r.duplicate", "r.truncated", "r.illegal", "r.cost", "r.audit",
        F.array_join(F.zip_with("r.sources", "r.roles", line), "\n").alias("repaired"),
    )
