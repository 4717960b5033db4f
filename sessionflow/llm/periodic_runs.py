"""Finds stretches of a text in which the same few words repeat over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are equal)
that holds its period at least ``MIN_REPEATS`` times, has ``MIN_WORDS`` words or more, and that
neither neighbouring word extends.

Runs are searched scale by scale. For periods from ``b`` to ``2b - 1`` the words are cut into
blocks of ``b``. Each run at that scale contains whole blocks, and each of them occurs again one
period later. The squared differences between a block and the words that follow it, added up for
every distance at once by a convolution, are zero exactly where the block occurs again. Two
neighbouring blocks that recur at the same distance are a seed, which is compared word by word to
find where the run begins and ends.

The convolutions are number-theoretic transforms, written as products of small matrices of whole
numbers below 2**53, which double precision holds exactly. They count modulo a prime, so they
miss no occurrence, and what they report in excess fails the comparison.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.bpe import blocks

MIN_WORDS = 6
MIN_REPEATS = 4

# 7 * 2**20 + 1 has roots of unity of every order up to 2**20; 3 generates them.
PRIME, GENERATOR, MAX_ORDER = 7_340_033, 3, 2**20
RADIX = 64
CHUNK_WORDS = 2**18

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _reduced(x: np.ndarray) -> np.ndarray:
    """Whole numbers below 2**53 modulo the prime, between plus and minus half of it."""
    return x - PRIME * np.rint(x * (1 / PRIME))


@functools.cache
def _powers(order: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """The root of unity of ``order``, or its inverse, to the power of row times column."""
    root = pow(GENERATOR, (PRIME - 1) // order * (-1 if inverse else 1), PRIME)
    table = np.ones(order, np.int64)
    for k in range(1, order):
        table[k] = table[k - 1] * root % PRIME
    return _reduced(table[np.outer(np.arange(rows), np.arange(columns)) % order].astype(float))


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The transform of each row of ``x``, whose length is a power of two; not scaled."""
    rows, n = x.shape
    if n <= RADIX:
        return _reduced(x @ _powers(n, n, n, inverse))
    inner = n // RADIX
    by_column = _reduced(np.matmul(_powers(RADIX, RADIX, RADIX, inverse), x.reshape(rows, RADIX, inner)))
    twisted = _reduced(by_column * _powers(n, RADIX, inner, inverse))
    done = transform(twisted.reshape(rows * RADIX, inner), inverse).reshape(rows, RADIX, inner)
    return done.transpose(0, 2, 1).reshape(rows, n)


def _recurrences(words: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks and distances from ``scale`` to ``2 * scale - 1`` at which each recurs.

    Blocks start at multiples of ``scale``. They are ``scale`` words long, or half the largest
    order, and the words after a long one are searched in several windows.
    """
    length = min(scale, MAX_ORDER // 2)
    values = np.concatenate((words, np.zeros(3 * scale, words.dtype))).astype(float)
    squares = np.concatenate(([0.0], np.cumsum(values * values % PRIME)))
    starts, distances = [], []
    per_chunk = max(CHUNK_WORDS // length, 1) * scale
    for chunk in range(0, len(words), per_chunk):
        first = np.arange(chunk, min(chunk + per_chunk, len(words)), scale)
        block = np.zeros((len(first), 2 * length))
        # Backwards, so that the product of the transforms correlates.
        block[:, 0] = values[first]
        block[:, : length : -1] = values[first[:, None] + np.arange(1, length)]
        block = transform(block)
        own = squares[first + length] - squares[first]
        for distance in range(scale, 2 * scale, length):
            window = transform(values[first[:, None] + distance + np.arange(2 * length)])
            products = transform(_reduced(block * window), inverse=True)[:, :length]
            at = first[:, None] + distance + np.arange(length)
            other = squares[at + length] - squares[at]
            scaled = _reduced((own[:, None] + other) % PRIME * length)
            row, shift = np.nonzero(_reduced(scaled - products) == 0)
            starts.append(first[row])
            distances.append(distance + shift)
    return np.concatenate(starts), np.concatenate(distances)


def _stretches(words: np.ndarray, left: np.ndarray, right: np.ndarray, period: np.ndarray) -> Runs:
    """The runs of each given period that begin and end between ``left`` and ``right``."""
    size = right - left
    seed = np.repeat(np.arange(len(size)), size)
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + left[seed]
    later = at + period[seed]
    same = (later < len(words)) & (words[at] == words[np.minimum(later, len(words) - 1)])
    # Stretches of equal words end where the next differs or belongs to another seed.
    edge = np.flatnonzero(np.diff(np.where(same, seed + 1, 0), prepend=0, append=0))
    begin, end = edge[:-1], edge[1:]
    begin, end = begin[same[begin]], end[same[begin]]
    q = period[seed[begin]]
    length = end - begin + q
    long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * q)
    return at[begin][long], length[long], q[long]


def find_runs(words: np.ndarray, lengths: np.ndarray) -> Runs:
    """Start, length and period of every run of ``words``, whole numbers from 0.

    The words of all texts follow one another, longest text first, each text closed by a number
    that occurs once. ``lengths`` are the texts' lengths with that number. Only texts long enough
    for a scale are searched at it.
    """
    ends = np.cumsum(lengths)
    # Up to where a run of a smaller scale covers the words from each place on.
    covered = np.zeros(len(words), np.int64)
    found: list[Runs] = []
    scale = 1
    while (texts := int(np.count_nonzero(lengths > max(MIN_WORDS, MIN_REPEATS * scale)))) > 0:
        part = words[: ends[texts - 1]]
        start, distance = _recurrences(part, scale)
        # A repetition inside a run with a smaller period is that run again.
        new = start + distance + scale > covered[start]
        start, distance = start[new], distance[new]
        order = np.lexsort((start, distance))
        start, distance = start[order], distance[order]
        joined = (np.diff(start) == scale) & (np.diff(distance) == 0)
        first = np.flatnonzero(np.diff(np.concatenate(([0], joined, [0]))) == 1)
        last = np.flatnonzero(np.diff(np.concatenate(([0], joined, [0]))) == -1)
        if len(first):
            left = np.maximum(start[first] - scale, 0)
            right = np.minimum(start[last] + 2 * scale, len(part))
            runs = _stretches(part, left, right, distance[first])
            found.append(runs)
            reach = np.zeros(len(words), np.int64)
            np.maximum.at(reach, runs[0], runs[0] + runs[1])
            covered = np.maximum(covered, np.maximum.accumulate(reach))
        scale *= 2
    empty = np.zeros(0, np.int64)
    return tuple(np.concatenate(parts) for parts in zip((empty,) * 3, *found, strict=True))


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, parted by ASCII white space; NULL has none."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    parts = pc.ascii_split_whitespace(trimmed)
    # An empty text splits into one empty word.
    sizes = np.where(pc.equal(trimmed, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(parts).to_numpy())
    values = parts.flatten()
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), values.filter(pc.not_equal(values, "")))


def runs_of_texts(words: pa.ListArray) -> tuple[np.ndarray, Runs]:
    """For all runs of all texts, in the order of text, start and period: the number of the text,
    and start (word number), length and period."""
    sizes = pc.list_value_length(words).to_numpy().astype(np.int64)
    order = np.argsort(-sizes, kind="stable")
    codes = words.flatten().dictionary_encode()
    # Each text moves to its place among the longest first, with a number of its own after it.
    lengths = sizes[order] + 1
    begins = np.cumsum(lengths) - lengths
    flat = np.empty(lengths.sum(), np.int64)
    place = np.empty_like(begins)
    place[order] = begins
    offsets = words.offsets.to_numpy().astype(np.int64)
    flat[np.arange(offsets[-1]) + np.repeat(place - offsets[:-1], sizes)] = codes.indices.to_numpy()
    flat[begins + lengths - 1] = len(codes.dictionary) + np.arange(len(lengths))
    start, length, period = find_runs(flat, lengths)
    rank = np.searchsorted(begins, start, side="right") - 1
    text, start = order[rank], start - begins[rank]
    sort = np.lexsort((period, start, text))
    return text[sort], (start[sort], length[sort], period[sort])


def without_repeats(words: pa.ListArray, text: np.ndarray, runs: Runs) -> pa.Array:
    """The words of each text, joined by blanks, with every run cut down to its first period."""
    start, length, period = runs
    offsets = words.offsets.to_numpy().astype(np.int64)
    change = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(change, offsets[text] + start + period, 1)
    np.add.at(change, offsets[text] + start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    ends = np.concatenate(([0], np.cumsum(kept)))[offsets]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.flatten().filter(pa.array(kept))), pa.scalar(" ", pa.large_string()))


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every document.

    ``runs`` are structs of ``start``, ``length`` and ``period`` in words, by start and period.
    ``collapsed`` is the text's words joined by blanks, without what a run repeats after its first
    period. A NULL or blank text has no words and no runs. Whole texts are read; a block of texts,
    or a single longer one, is in a task's memory at a time. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words = split_words(block.column("text"))
                owner, runs = runs_of_texts(words)
                listed = pa.StructArray.from_arrays([pa.array(part) for part in runs], ["start", "length", "period"])
                ends = np.searchsorted(owner, np.arange(block.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("doc_id"),
                        pc.list_value_length(words).cast(pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), listed),
                        without_repeats(words, owner, runs).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(run, schema)
