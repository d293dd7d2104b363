"""Tokenizer alignment against a plain walk over both token lists."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from versync.llm import alignment
from versync.llm.byte_tokens import default_tokenizer
from versync.llm.tokens import default_model


def _aligner() -> alignment.Aligner:
    files = []
    for path in (default_tokenizer(), default_model()):
        with open(path, "rb") as file:
            files.append(file.read())
    return alignment.Aligner(*files)


def _groups(aligner, text):
    """Groups of token ids, found by stepping through both lists."""
    a, b = (ids.tolist() for ids in aligner.encode(text or ""))
    groups, at_a, at_b = [], 0, 0
    while a or b:
        left, right = [], []
        while not left or at_a != at_b:
            if at_a <= at_b:
                left.append(a.pop(0))
                at_a += len(aligner.a_bytes[left[-1]])
            else:
                right.append(b.pop(0))
                at_b += len(aligner.b_bytes[right[-1]])
        groups.append((left, right))
    return groups


def test_galloping_finds_common_ends():
    rng = np.random.default_rng(4)
    for size in [0, 1, 2, 5, 40, 2_000] * 20:
        a, b = (np.unique(rng.integers(0, 3 * size + 2, rng.integers(0, size + 1))) for _ in "ab")
        assert (alignment.gallop(a, b) == np.searchsorted(b, a)).all()
        in_a, in_b = alignment.common_ends(a, b)
        assert (a[in_a] == np.intersect1d(a, b)).all() and (b[in_b] == a[in_a]).all()


def test_links_match_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_LETTERS", 300)
    rng = random.Random(6)
    texts = ["".join(rng.choice(["the ", "Straße", "本", "😀", " ", "\n", "x9", "<|endoftext|>", "</s>"]) for _ in range(rng.randrange(30)))
             for _ in range(200)]
    texts += [None, "", "holds ▁ a mark", "ab" * 5_000, "the the", "the the"]
    aligner = _aligner()
    groups = [_groups(aligner, text) for text in texts]
    links = [Counter((x, y) for left, right in found for x in left for y in right) for found in groups]
    docs = Counter(pair for found in links for pair in found)
    most: dict = {}
    for (x, _), n in docs.items():
        most[x] = max(n, most.get(x, 0))
    table = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_links string")
    rows = alignment.align(table, default_tokenizer(), default_model()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found, own = groups[row.doc_id], links[row.doc_id]
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found))
        assert row.n_links == sum(own.values()) and row.count_sum == sum(n * docs[pair] for pair, n in own.items())
        assert row.n_best == sum(n for pair, n in own.items() if docs[pair] == most[pair[0]])
    assert not groups[texts.index("holds ▁ a mark")] and groups[-1]


def test_tables_without_tokens(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(empty, default_tokenizer(), default_model()).collect() == []
    row = alignment.align(spark.createDataFrame([(1, None)], empty.schema), default_tokenizer(), default_model(), digests=True).first()
    assert (row.n_a, row.n_links, row.n_best, row.count_sum, row.groups_sha256) == (0, 0, 0, 0, "")
