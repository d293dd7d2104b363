"""Packing into sequences: ids against the tokenizer's own, places against every capacity."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from versync.llm import packing
from versync.llm.byte_tokens import ByteEncoder, default_tokenizer

DOCS = "doc_id long, text string"


def _check_places(rows, capacity):
    by_sequence: dict = {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    tokens, documents, attention = capacity.vector()
    for parts in by_sequence.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= tokens and len(parts) <= documents and sum(n * n for _, n in parts) <= attention
    return len(by_sequence)


def test_encoder_gives_the_tokenizers_ids():
    with open(default_tokenizer(), "rb") as file:
        encoder = ByteEncoder(file.read())
    own = Tokenizer.from_file(default_tokenizer())
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab 'st\n\t\x00é本😀1,.<|>") for _ in range(rng.randrange(60))) for _ in range(500)]
    texts += ["", "a" * 50_000, "x" + " " * 400_000 + "b", "one<|endoftext|> two", "     z"]
    for special in (True, False):
        own.encode_special_tokens = not special
        for text in texts:
            assert encoder.encode(text, special).tolist() == own.encode(text, add_special_tokens=False).ids


def test_pieces_cover_each_text(spark):
    own = Tokenizer.from_file(default_tokenizer())
    texts = [None, "", "short", "word " * 31, "word " * 32, "other " * 5_000, "short", "word " * 15]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], DOCS + ", piece string")
    docs = docs.union(docs.where("doc_id = 2"))
    capacity = packing.Capacity(16)
    rows = packing.pack(packing.cut(docs, default_tokenizer(), 16), capacity).collect()
    sequences = _check_places(rows, capacity)
    assert sequences == -(-sum(row.length for row in rows) // 16)
    for i, text in enumerate(texts):
        ids = own.encode(text or "", add_special_tokens=False).ids + [packing.SEPARATOR]
        parts = sorted({(r.piece, r.start, r.length, tuple(r.ids)) for r in rows if r.doc_id == i})
        assert [t for part in parts for t in part[3]] == ids
        assert [part[1] for part in parts] == [sum(p[2] for p in parts[:k]) for k in range(len(parts))]
        assert all(part[2] == 16 for part in parts[1:]) and 1 <= parts[0][2] <= 16
    assert sum(r.doc_id == 2 for r in rows) == 2
    whole = packing.sequences(packing.pack(packing.cut(docs, default_tokenizer(), 16), capacity)).collect()
    assert len(whole) == sequences and all(sum(r.lengths) == len(r.ids) <= 16 for r in whole)
    sums = packing.cut(docs, default_tokenizer(), 16, keep=["doc_id"], digests=True).where("doc_id = 3").orderBy("piece").collect()
    ids = np.array(own.encode(texts[3]).ids + [packing.SEPARATOR], "<u4")
    first = sums[0].length
    assert sums[0].ids_crc32 == zlib.crc32(ids[:first].tobytes()) and sums[1].ids_crc32 == zlib.crc32(ids[first:first + 16].tobytes())


@pytest.mark.parametrize("capacity", [packing.Capacity(100), packing.Capacity(100, documents=3), packing.Capacity(100, attention=3_000),
                                      packing.Capacity(60, documents=4, attention=1_500)])
def test_every_capacity_holds(spark, capacity):
    rng = random.Random(7)
    lengths = [rng.randint(1, capacity.longest()) for _ in range(600)] + [capacity.longest()] * 50 + [1] * 300
    pieces = spark.createDataFrame([(i, n, -1) for i, n in enumerate(lengths)], "id long, length long, offset long")
    rows = packing.pack(pieces, capacity).collect()
    assert sorted(row.id for row in rows) == list(range(len(lengths)))
    need = np.stack([lengths, np.ones(len(lengths)), np.square(lengths)]).sum(axis=1) / capacity.vector()
    assert _check_places(rows, capacity) <= np.ceil(need.max()) * 1.3


def test_empty_tables_and_wrong_lengths(spark):
    empty = spark.createDataFrame([], DOCS)
    assert packing.pack(packing.cut(empty, default_tokenizer(), 16), packing.Capacity(16)).collect() == []
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(17,)], "length long"), packing.Capacity(16))
