"""Byte-pair encoding of whole columns, many words at a time in numpy.

A tokenizer file of the ``tokenizers`` library with a word-end BPE model (lower case, white
space dropped) gives the vocabulary and the merges. Texts are cut at blanks and line breaks,
each distinct piece is encoded once, and the ids are gathered back. A task keeps the pieces it
has encoded for its next blocks of texts, up to ``KNOWN_PIECES`` and what one block adds.

The merges run in rounds over one flat array that holds the symbols of all distinct words.
Each round looks up every adjacent pair by binary search in the sorted pair keys, and each
word merges its lowest-ranked pair, the leftmost of equals, until no word has a pair left.
The result equals the library's, special tokens written out in a text included. Only characters
newer than Python's Unicode tables can be classed, and so split, differently.

Ids are returned as binary: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import functools
import json
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 4_000_000
KNOWN_PIECES = 200_000
_NO_RANK = np.int64(2**62)
# Letters of Latin-1, whose case and composition every Unicode version agrees on, and closing marks.
_PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,;:!?]*)$"


def _byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves, the rest for U+0100 upwards in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


@functools.cache
def _word_pattern() -> re.Pattern[str]:
    """Contractions, runs of letters, single digits, and runs of other printed characters.

    A line break is matched as well; ``WordBpe`` puts one after each piece of text.
    """
    kinds: dict[str, list[str]] = {"L": [], "N": []}
    start, before = 0, ""
    for code in range(sys.maxunicode + 2):
        kind = unicodedata.category(chr(code))[0] if code <= sys.maxunicode else ""
        if kind != before:
            if before in kinds:
                kinds[before].append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start, before = code, kind
    letters, digits = "".join(kinds["L"]), "".join(kinds["N"])
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(rf"\n|'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[^{space}{letters}{digits}]+")


class WordBpe:
    """The encoder and decoder of one tokenizer file."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.size = max(*vocab.values(), *self.special.values()) + 1
        words = [""] * self.size
        for token, i in (vocab | self.special).items():
            words[i] = token
        self.tokens = pa.array([w + " " for w in words], pa.large_string())
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + end] for c in letters], np.int64)
        pairs = [(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made[order]
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.large_list(pa.uint32()))

    def _words(self, pieces: list[str]) -> list[str]:
        """The words of all pieces in one list, with a line break after each piece.

        A special token is listed with a blank before it, which no other word has.
        """
        text = "\n".join([*pieces, ""])
        parts = self.special_pattern.split(text) if "<|" in text else [text]
        find = _word_pattern().findall
        return [w for k, p in enumerate(parts) for w in ([" " + p] if k % 2 else find(_normal(p)))]

    def _pairs(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and product of the pairs that begin at these places; no rank at a word's end."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = np.where((word[at] == word[after]) & (after > at), symbols[at] * self.size + symbols[after], -1)
        found = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[found] == pair, self.ranks[found], _NO_RANK), self.made[found]

    def _merge(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word's ids begin and end."""
        special = np.flatnonzero(pc.starts_with(words, " ").to_numpy(zero_copy_only=False))
        ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        count = np.diff(ends)
        flat = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        symbols = self.inner[flat]
        last = np.cumsum(count)[count > 0] - 1
        symbols[last] = self.last[flat[last]]
        word = np.repeat(np.arange(len(words)), count)
        rank, made = self._pairs(symbols, word, np.arange(len(symbols)))
        done_word, done_symbol = [], []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            length = np.diff(np.append(starts, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), length)
            stay = lowest < _NO_RANK
            done_word.append(word[~stay])
            done_symbol.append(symbols[~stay])
            hits = np.flatnonzero((rank == lowest) & stay)
            if not len(hits):
                symbols, word = symbols[:0], word[:0]
                break
            first = hits[np.concatenate(([True], word[hits][1:] != word[hits][:-1]))]
            symbols[first] = made[first]
            stay[first + 1] = False
            merged = np.cumsum(stay)[first] - 1
            symbols, word, rank, made = symbols[stay], word[stay], rank[stay], made[stay]
            # Only pairs with a merged symbol are new.
            changed = np.concatenate((merged, merged[merged > 0] - 1))
            rank[changed], made[changed] = self._pairs(symbols, word, changed)
        word, symbols = np.concatenate([*done_word, word]), np.concatenate([*done_symbol, symbols])
        order = np.argsort(word, kind="stable")
        ids = symbols[order].astype(np.uint32)
        bounds = np.concatenate(([0], np.cumsum(np.bincount(word, minlength=len(words)))))
        if len(special):
            kept = np.ones(len(ids), bool)
            for k in special:
                kept[bounds[k] + 1 : bounds[k + 1]] = False
            ids[bounds[special]] = [self.special[words[int(k)].as_py()[1:]] for k in special]
            ids, bounds = ids[kept], np.concatenate(([0], np.cumsum(kept)))[bounds]
        return ids, bounds

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """The ids of each text; NULL encodes like an empty text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        pieces = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        # Known pieces come first, so their numbers stay the same and the new ones follow.
        coded = pa.concat_arrays([self.known, pieces.flatten()]).dictionary_encode()
        new = coded.dictionary[len(self.known) :]
        before = len(self.known)
        if len(new):
            self.known_ids = pa.concat_arrays([self.known_ids, self._piece_ids(new)])
            self.known = coded.dictionary
        placed = self.known_ids.take(coded.indices[before:])
        ends = placed.offsets.to_numpy()[pieces.offsets.to_numpy()]
        return pa.LargeListArray.from_arrays(pa.array(ends), placed.values)

    def _piece_ids(self, pieces: pa.Array) -> pa.LargeListArray:
        # Most pieces are letters with a mark after them: two words that need no search, the second often empty.
        plain = pc.extract_regex(pieces, _PLAIN)
        found = plain.is_valid().to_numpy(zero_copy_only=False)
        letters, marks = (plain.filter(pa.array(found)).field(k) for k in range(2))
        others = self._words(pieces.filter(pa.array(~found)).to_pylist())
        breaks = np.fromiter((w == "\n" for w in others), bool, len(others))
        words = pa.array(others, pa.large_string()).filter(pa.array(~breaks))
        coded = pa.concat_arrays([pc.utf8_lower(letters), marks, words]).dictionary_encode()
        ids, ends = self._merge(coded.dictionary)
        n, codes = len(letters), coded.indices.to_numpy()
        in_turn = np.concatenate((np.column_stack((codes[:n], codes[n : 2 * n])).ravel(), codes[2 * n :]))
        by_word = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(ids)).take(pa.array(in_turn))
        piece_ends = np.concatenate((np.arange(n + 1) * 2, 2 * n + np.cumsum(~breaks)[breaks]))
        by_piece = pa.LargeListArray.from_arrays(pa.array(by_word.offsets.to_numpy()[piece_ends]), by_word.values)
        place = np.empty(len(pieces), np.int64)
        place[np.concatenate((np.flatnonzero(found), np.flatnonzero(~found)))] = np.arange(len(pieces))
        return by_piece.take(pa.array(place))

    def decode(self, ids: pa.LargeListArray) -> pa.Array:
        """The token texts of each row, joined by blanks: this kind of file names no decoder."""
        tokens = self.tokens.take(ids.values)
        ends = np.frombuffer(tokens.buffers()[1], np.int64, len(tokens) + 1)[ids.offsets.to_numpy()]
        joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.tobytes()), tokens.buffers()[2]])
        return pc.binary_slice(joined, 0, -1).cast(pa.large_string())


def _normal(piece: str) -> str:
    # Python lower-cases a word-final sigma differently, the tokenizer does not.
    return unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()


@functools.lru_cache(maxsize=2)
def _encoder(spec: str) -> WordBpe:
    return WordBpe(spec)


def blocks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``BLOCK_CHARS`` of text each, never less than a row."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, before + BLOCK_CHARS)))
        yield batch.slice(start, stop - start)
        start = stop


def as_binary(ids: pa.LargeListArray) -> pa.Array:
    """Each list of ids as its little-endian bytes."""
    data = pa.py_buffer(ids.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes())
    ends = pa.py_buffer((ids.offsets.to_numpy() * 4).astype(np.int64).tobytes())
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, ends, data])


def tokenizer_spec(path: str) -> str:
    """The text of a tokenizer file that the driver can read; tasks get it with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (binary) of every document; NULL encodes as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for block in blocks(batch, "text"):
                ids = encoder.encode(block.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pc.list_value_length(ids).cast(pa.int64()), as_binary(ids).cast(pa.binary())],
                    ["doc_id", "n_tokens", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (with ``ids``) and the ``decoded`` text of each row."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for block in blocks(batch, "ids"):
                raw = pc.fill_null(block.column("ids").cast(pa.large_binary()), b"")
                ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
                data = np.frombuffer(raw.buffers()[2] or b"", "<u4", (ends[-1] - ends[0]) // 4, ends[0])
                lists = pa.LargeListArray.from_arrays(pa.array((ends - ends[0]) // 4), pa.array(data, pa.uint32()))
                columns = [c for c, n in zip(block.columns, block.schema.names) if n != "decoded"]
                names = [n for n in block.schema.names if n != "decoded"]
                yield pa.RecordBatch.from_arrays([*columns, encoder.decode(lists).cast(pa.string())], [*names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "decoded")
    return encoded.mapInArrow(run, f"{schema}, decoded string")
