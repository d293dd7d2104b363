"""Tokens, benchmark passages, shards, preference pairs and the whole pipeline on small built rows."""

from __future__ import annotations

import os
import random
import re

import sentencepiece

import corpus_pipeline
from versync.llm import decontamination, preferences, sharding, tokens

DOCS = "doc_id long, text string"


def test_encoding_equals_the_library(spark):
    path = tokens.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    letters = " ▁aeinrst\n\t\x00é本😀|thing,.-0129_\\'\"=#ABCx²"
    texts = ["".join(rng.choice(letters[:rng.choice([4, 9, len(letters)])]) for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += ["", None, " ", "   two  spaces ", "a" * 30_000, "本" * 5_000, "Nothing comes from nothing, they say."]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], DOCS + ", ids string")
    for row in tokens.encode(docs, path).collect():
        expected = library.encode(row.text or "", add_eos=True)
        assert row.ids == expected and row.n_tokens == len(expected)
        assert row.decoded == library.decode(expected)


def _windows(items, text, size):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, ids = split(text), set(), set()
    for item, body in items:
        own = split(body)
        n = min(size, len(own))
        known = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in known:
                hit.update(range(i, i + n))
                ids.add(item)
    return len(words), hit, ids


def test_item_windows_match_brute_force(spark):
    rng = random.Random(5)
    for _ in range(1500):
        letters = "abc"[:rng.choice([1, 2, 3])]
        items = [(i, " ".join(rng.choice(letters) for _ in range(rng.randrange(9)))) for i in range(rng.randint(1, 5))]
        text, size = " ".join(rng.choice(letters + "x") for _ in range(rng.randrange(25))), rng.choice([2, 3, 4])
        found = decontamination.ItemAutomaton([(i, t.encode()) for i, t in items], size)
        runs, ids = found.matches(decontamination.normalise(text.encode()).split())
        _, hit, expected = _windows(items, text, size)
        assert {i for a, b in runs for i in range(a, b)} == hit and ids == expected
    items = [(1, "one two three four five six seven eight nine ten eleven"), (2, "Short ITEM"), (3, None), (4, ""), (2, "Short ITEM")]
    rows = [(1, "x. One, two three-four five six seven eight nine ten! y short item"), (2, None), (3, "é clean"), (3, "é clean")]
    docs, table = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (decontamination.PART_BYTES, 20):
        for row in decontamination.find_items(docs, table, part_bytes=part_bytes).collect():
            count, hit, ids = _windows(items, row.text, 10)
            assert (row.n_words, {i for r in row.hits for i in range(r.start, r.end)}, set(row.item_ids)) == (count, hit, set(map(str, ids)))
    cleaned = decontamination.decontaminate(docs.selectExpr("*", "'mine' AS hits"), table, coverage=1.0).collect()
    assert {r.hits for r in cleaned} == {"mine"}
    clean = {r.doc_id: r.text for r in cleaned}
    assert clean == {1: "x. ! y ", 2: None, 3: "é clean"}


def test_new_shards_only_take_rows(spark):
    keys = spark.range(3000).selectExpr("id AS doc_id").unionByName(spark.createDataFrame([(None,), (5,), (5,)], "doc_id long"))
    for shards in (1, 7, 24):
        moved = keys.select(sharding.shard_of(keys.doc_id, shards).alias("a"), sharding.shard_of(keys.doc_id, shards + 1).alias("b")).collect()
        assert all(r.a == r.b or r.b == shards for r in moved) and all(0 <= r.a < shards for r in moved)
        assert 0.5 < sum(r.a != r.b for r in moved) * (shards + 1) / len(moved) < 1.6
    rows = spark.createDataFrame([(i % 3, i % 5) for i in range(400)] + [(1, None)] * 30, "g int, v int")
    slots: dict = {}
    for row in sharding.numbered(rows, "g").collect():
        slots.setdefault(row.g, []).append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values()) and sum(map(len, slots.values())) == 430


def test_preferences_share_their_first_turns(spark):
    # Made-up conversations.
    shared = [(0, "system", "Be kind."), (1, "user", "Hi")]
    chosen, rejected = [*shared, (2, "assistant", "Hello!"), (3, "user", "é?"), (4, "assistant", "Yes")], [*shared, (2, "assistant", "No.")]
    rows = [(1, True, *t) for t in chosen] + [(1, False, *t) for t in rejected] + [(1, False, *rejected[0])]
    rows += [(2, True, 0, "user", "alone"), (3, True, 0, None, None), (3, False, 0, "user", ""), (None, True, 0, "user", "x")]
    found = {r.pair_id: r for r in preferences.format_preferences(
        spark.createDataFrame(rows, "pair_id long, chosen boolean, turn long, role string, text string")).collect()}
    assert set(found) == {1, 3}
    row = found[1]
    assert row.prompt == "<|system|>\nBe kind.<|end|>\n<|user|>\nHi<|end|>\n" and row.n_prompt_turns == 2
    assert [row.chosen.text[a:b] for a, b in row.chosen.loss] == ["Hello!<|end|>", "Yes<|end|>"]
    assert row.rejected.text == "<|assistant|>\nNo.<|end|>\n"
    assert found[3].chosen.text == found[3].rejected.text == ""


def test_pipeline_runs_over_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    found = corpus_pipeline.run(spark, odd)
    assert set(docs.columns) < set(found.columns)
    assert 0 < found.count() < docs.count()
