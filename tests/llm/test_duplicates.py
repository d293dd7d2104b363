"""Near duplicates, repeated strings and their parts, against brute force on small built rows."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from versync.llm import near_duplicates
from versync.llm.components import connected_components

DOCS = "doc_id long, text string"


def _near_rows() -> list[tuple]:
    """Texts with copies, slightly changed copies and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = []
    for base in range(12):
        text = [word() for _ in range(rng.choice([4, 40, 90]))]
        for _ in range(rng.randint(1, 5)):
            copy = list(text)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows) * 3, " ".join(copy)))
    return [*rows, (900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "x " * 60_000), (906, "x " * 50_000),
            (0, rows[0][1]), (None, rows[0][1])]


def test_near_duplicates_match_all_pairs(spark):
    rows = _near_rows()
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS), 3, 80).collect()
    assert len(found) == len(rows)
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        if doc is not None:
            sets[doc] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for row in found:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id]), row


def test_copies_below_the_threshold_are_ruled_out_by_sketches(spark, monkeypatch):
    # Texts made up for the test: each changes 7 of 300 words, so that no two share 85 % of their shingles.
    rng = random.Random(3)
    first = [f"w{i}" for i in range(300)]
    rows = []
    for doc in range(40):
        copy = list(first)
        for at in rng.sample(range(300), 7):
            copy[at] = f"x{doc}-{at}"
        rows.append((doc, " ".join(copy)))
    rows.append((50, rows[7][1] + " end"))
    compared = []
    confirm = near_duplicates.confirm
    monkeypatch.setattr(near_duplicates, "confirm", lambda pairs, *rest: compared.append(pairs.count()) or confirm(pairs, *rest))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {**{doc: doc for doc in range(40)}, 50: 7}
    assert sum(compared) <= 5


def test_only_compared_texts_are_shuffled(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(-1000, 4000)] + [(None, "text"), (7, "again")], DOCS)
    nodes = spark.createDataFrame([(i,) for i in range(-70, 700, 7)], "node long")
    found = near_duplicates.texts_of(nodes, 110, docs)
    ids = [r.doc_id for r in found.collect()]
    assert set(range(-70, 700, 7)) <= set(ids) and ids.count(7) == 2 and len(ids) < 111 + 5000 // 8
    exchanges = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hash" in line]
    assert not any("doc_id" in line for line in exchanges)


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d e f g", "x"), (2, "A b c d e f g", "y"), (2, "A b c d e f g", "y"), (3, None, "z"), (5, "other words here", "q"),
            (5, "other words here", "q")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"))
    assert sorted((r.doc_id, r.component_id) for r in kept.collect()) == [(1, "x"), (3, "z"), (5, "q")]
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert near_duplicates.drop_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_different_texts_with_one_id_stay(spark):
    one, two, three = "a b c d e f g", "other words are in here now", "the third text is not like them"
    rows = [(1, one), (1, two), (2, three), (2, one), (3, two), (3, three), (4, one), (1, two), (5, None), (5, "fifth"), (None, one)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(str, kept)) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in [
        (1, one), (1, two), (2, three), (5, None), (5, "fifth"), (None, one)])


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(7, i) for i in range(100, 130)] + [(3, 7), (5, 5)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 20 for i in range(20, 61)}, **{i: 3 for i in [3, 7, *range(100, 130)]}}
