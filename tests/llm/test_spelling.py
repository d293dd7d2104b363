"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from versync.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_index_finds_one_error_in_the_first_half():
    rng = random.Random(1)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(1, 7)))
    for _ in range(150):
        words = list({word("aé😀"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 40))})
        queries = list({word("aé😀x") for _ in range(20)} | set(words[:10]))
        found = {(queries[q], words[w]) for q, w in zip(*spelling.WordIndex(words).search(queries))}
        halves = {q: (q[:(len(q) + 1) // 2], q[(len(q) + 1) // 2:]) for q in queries}
        assert found == {(q, w) for q, (first, second) in halves.items() for w in words
                         if w.endswith(second) and _near(first, w[:len(w) - len(second)])}


def test_variants_match_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    stems = ["".join(rng.choice("abc") for _ in range(rng.randint(5, 8))) for _ in range(60)] + ["endless" + "s" * 3_000]
    counts = {}
    for stem in stems:
        for _ in range(4):
            at = rng.randrange(len(stem))
            counts[stem[:at] + rng.choice(["", "a", "bé"]) + stem[at + 1:]] = rng.choice([1, 5, 6, 30, 200])
    rows = [(word, "extra") for word, n in counts.items() for _ in range(n)] + [(None, "extra"), ("", "extra")]
    known = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in known if abs(len(word) - len(other)) < 2 and other != word and _near(word, other)] for word in known}
    form = {}
    for word, others in near.items():
        top = min(others, key=lambda other: (-known[other], other), default=None)
        form[word] = top if top and known[top] >= 5 * known[word] else None
    # With few words to a part, crowded halves are dealt to several parts.
    for size in (spelling.PART_WORDS, 7):
        monkeypatch.setattr(spelling, "PART_WORDS", size)
        found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n string")).collect()}
        assert set(found) == set(known)
        for word, row in found.items():
            root = word
            while form[root]:
                root = form[root]
            assert (row.form, row.root, row.n, row.n_near, row.form_n) == (
                form[word], root, known[word], len(near[word]), known.get(form[word]))


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Café CAFÉ-x9y, Ünder_line"), (2, None), (3, ""), (3, "…")], "doc_id long, text string")
    assert [(r.doc_id, r.word) for r in spelling.letter_runs(docs).collect()] == [
        (1, w) for w in ["café", "cafÉ", "x", "y", "Ünder", "line"]]
    assert spelling.spelling_variants(spelling.letter_runs(docs.where("doc_id = 2"))).collect() == []
