"""Encoding against the tokenizers library, and packing laws."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sessionflow.llm import bpe, packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
OWN = bpe.WordBpe(bpe.tokenizer_spec(PATH))


def agree(texts):
    ids = OWN.encode(pa.array(texts, pa.string()))
    expected = [LIBRARY.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.to_pylist() == expected
    assert OWN.decode(ids).to_pylist() == [LIBRARY.decode(e, skip_special_tokens=False) for e in expected]


def test_odd_texts():
    agree(["", None, "Don't WE'LL 42", "a<|endoftext|>b <|STARTOFTEXT|>", "ΑΣ İ é", "x" * 3000, "\x00\x1c\x85　", "日本 😀½"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=40), min_size=1, max_size=8))
def test_any_text(texts):
    agree(texts)


def test_real_documents(spark, data_root):
    agree([r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "some words here", 9), (2, None, 9), (2, "", 9), (None, "long text " * 5000, 9)]
    return spark.createDataFrame(rows, "doc_id long, text string, sequence_id int")


def test_encode_and_decode_tables(docs):
    rows = bpe.decode(bpe.encode(docs, PATH), PATH).collect()
    assert sorted((r.n_tokens, len(r.ids)) for r in rows) == [(0, 0), (0, 0), (3, 12), (10_000, 40_000)]
    assert {r.decoded for r in rows if r.doc_id == 1} == {"some</w> words</w> here</w>"}


def test_pieces_and_sequences(docs):
    rows = packing.pack(packing.token_pieces(docs, PATH)).collect()
    long = sorted((r for r in rows if r.doc_id is None), key=lambda r: r.piece)
    assert [r.length for r in long] == [2048] * 4 + [10_001 - 4 * 2048] and [r.start for r in long] == [2048 * k for k in range(5)]
    ids = np.frombuffer(b"".join(r.ids for r in long), "<u4")
    assert ids.tolist() == [*LIBRARY.encode("long text " * 5000, add_special_tokens=False).ids, 0]
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048 and len(sequences) == 5
    assert packing.pack(packing.token_pieces(docs.limit(0), PATH)).count() == 0


def test_placement_wastes_little():
    lengths = np.random.default_rng(3).integers(1, 1000, 20_000)
    sequence, offset = packing.place(lengths, 2048)
    filled = np.bincount(sequence, weights=lengths)
    assert filled.max() <= 2048 and len(filled) < 1.01 * lengths.sum() / 2048
    assert (offset + lengths <= 2048).all()
