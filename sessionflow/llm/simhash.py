"""Near duplicates by SimHash fingerprints, searched in Burkhard-Keller trees.

A fingerprint has a bit set where more than half of a text's shingle hashes have it. Texts
link when their fingerprints differ in at most ``max_bits`` bits, and linked texts form a
group.

Equal fingerprints are one node, so copies cost nothing further. Two fingerprints that differ
in at most k bits agree on at least one of k + 1 slices of their bits; each fingerprint goes
to one shard per slice, and every linked pair meets in a shard. A shard's fingerprints form a
BK-tree: children hang under their parent by integer Hamming distance, and a search follows
only edges within ``max_bits`` of its own distance to the parent. A shard that grows beyond
``shard_rows`` is split by slices of the bits not yet agreed on, so no task ever holds an
unbounded shard. A tree reaches all tasks' queries for its shard with the shard itself; it is
not sent through the driver, since trees over all documents have no size bound.

Each shard reports links along one tree per group, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.components import representatives
from sessionflow.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARD_ROWS = 50_000
TASK_ROWS = 200_000
_HASH_CHUNK = 1 << 16


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text; 0 for one without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer
    words than a shingle has one shingle, all of it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), _HASH_CHUNK):
        bits = np.unpackbits(hashes[k : k + _HASH_CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (BIGINT) of every document, whole texts read."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = [fingerprint(t, words_per_shingle) for t in batch.pop("text")]
            yield batch.assign(fingerprint=np.array(marks, np.int64))

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    marked = rows.mapInPandas(run, "doc_id string, fingerprint long")
    return marked.select(F.col("doc_id").cast(kind).alias("doc_id"), "fingerprint")


def _slices(mask: int, parts: int) -> list[int]:
    """The set bits of ``mask`` in ``parts`` slices of nearly equal width, as masks."""
    bits = [1 << k for k in range(64) if mask >> k & 1]
    return [sum(bits[k * len(bits) // parts : (k + 1) * len(bits) // parts]) for k in range(parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def shards(prints: DataFrame, max_bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``fingerprint`` with each shard it belongs to: the bits agreed on (``mask``) and their ``value``.

    Only shards of more than ``shard_rows`` are cut further. After four levels so few bits are
    open that their number bounds a shard.
    """
    parts = max_bits + 1
    masks = {0: _slices((1 << 64) - 1, parts)}
    value = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value")
    whole = F.explode(F.array(*[F.lit(_signed(m)) for m in masks[0]])).alias("mask")
    open_shards = prints.select("fingerprint", whole).select("fingerprint", "mask", value)
    done = None
    level = masks[0]
    for _ in range(3):
        large = stored(open_shards.groupBy("mask", "value").count().where(F.col("count") > shard_rows), "large-shards")
        if large.isEmpty():
            break
        small = open_shards.join(large, ["mask", "value"], "left_anti").select("fingerprint", "mask", "value")
        done = small if done is None else done.unionAll(small)
        finer = {m: [m | s for s in _slices(~m & ((1 << 64) - 1), parts)] for m in level}
        table = F.create_map(*[F.lit(x) for m, ms in finer.items() for x in (_signed(m), [_signed(s) for s in ms])])
        open_shards = (
            open_shards.join(large, ["mask", "value"], "left_semi")
            .select("fingerprint", F.explode(table[F.col("mask")]).alias("mask"))
            .select("fingerprint", "mask", value)
        )
        level = sorted({s for ms in finer.values() for s in ms})
    return open_shards if done is None else done.unionAll(open_shards)


def grow_trees(prints: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """One BK-tree per shard, all grown together, level by level.

    ``prints`` are unsigned, and ``shard`` numbers their shards from 0, in order. Returns each
    node's row, the sorted edge keys ``parent * 65 + distance`` of all nodes but the roots, and
    the number s of shards. Node k < s is shard k's root, and node s + k hangs at edge key k.
    """
    rows, place, nodes, keys, made = np.arange(len(prints)), shard, [], [], 0
    while len(rows):
        order = np.argsort(place, kind="stable")
        rows, place = rows[order], place[order]
        first = np.concatenate(([True], place[1:] != place[:-1]))
        nodes.append(rows[first])
        if made:
            keys.append(place[first])
        own = made + np.cumsum(first) - 1
        made += int(first.sum())
        rest, parent = rows[~first], own[~first]
        heads = np.concatenate(nodes)[parent]
        place = parent * 65 + np.bitwise_count(prints[rest] ^ prints[heads])
        rows = rest
    return np.concatenate(nodes), np.concatenate(keys) if keys else np.zeros(0, np.int64), int(shard[-1]) + 1


def near(prints: np.ndarray, shard: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one shard that differ in at most ``max_bits`` bits, found through its tree."""
    nodes, keys, roots = grow_trees(prints, shard)
    largest = int(np.bincount(shard).max())
    step = max(1, 2_000_000 // largest)
    for start in range(0, len(prints), step):
        query = np.arange(start, min(start + step, len(prints)))
        node = shard[query]
        while len(query):
            found = nodes[node]
            distance = np.bitwise_count(prints[query] ^ prints[found]).astype(np.int64)
            hit = (distance <= max_bits) & (found < query)
            if hit.any():
                yield query[hit], found[hit]
            low = np.searchsorted(keys, node * 65 + np.maximum(distance - max_bits, 1))
            high = np.searchsorted(keys, node * 65 + np.minimum(distance + max_bits, 64), side="right")
            count = high - low
            query = np.repeat(query, count)
            node = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()) + roots


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merges the groups of linked rows; ``root`` leads every row to its group's first row."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` of each other.

    Every row of a group links to the group's first row in that shard, so the number of links
    stays below the number of shard rows.
    """
    dealt = shards(prints, max_bits, shard_rows)
    tasks = -(-prints.count() * (max_bits + 1) // TASK_ROWS) or 1
    dealt = dealt.withColumn("task", F.pmod(F.xxhash64("mask", "value"), F.lit(tasks)))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["mask", "value", "fingerprint"], ignore_index=True)
        marks = group["fingerprint"].to_numpy()
        shard = group.groupby(["mask", "value"], sort=True).ngroup().to_numpy()
        root = np.arange(len(marks))
        for a, b in near(marks.view(np.uint64), shard, max_bits):
            root = _join(root, a, b)
        linked = np.flatnonzero(root != np.arange(len(marks)))
        return pd.DataFrame({"a": marks[linked], "b": marks[root[linked]]})

    return dealt.groupBy("task").applyInPandas(run, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, NULL only where a group
    has no id at all. NULL and blank texts share fingerprint 0. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    links = fingerprint_links(distinct.select("fingerprint"), max_bits)
    roots = representatives(links).toDF("fingerprint", "root")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    grouped = rooted.join(least, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return marked.join(grouped, "fingerprint").select("doc_id", digits, "component_id")


def drop_near_duplicates(
    docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows that share that id all stay, and so do rows without an id: they cannot be told apart.
    """
    groups = near_duplicate_groups(docs, words_per_shingle, max_bits)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
