"""Spelling variants: words of a corpus that differ from a more frequent word by one letter.

The search runs on FM-indexes over the vocabulary, each word between two delimiters.  One wrong letter lies in
one half of a word, so the other half matches exactly: the index of the words finds second halves, the
index of the reversed words finds first halves, and both go on across the rest with one error.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versync.llm.common import stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
# A form must occur this many times as often as its variant.
RATIO = 5
# Words that one task indexes at once.
PART_WORDS = 10_000


class WordIndex:
    """An FM-index of distinct words over the text ``$word$word...$``, read as a ring.

    A suffix-rank interval holds the places whose text starts with what was matched; ``_extend`` puts one more
    letter before it.  Letters are code points plus one, the delimiter is 0.
    """

    def __init__(self, words: list[str]):
        self.words = words
        text = _codes("\0" + "\0".join(words))
        text[_starts(words) - 1] = 0
        order = _ring_order(text)
        before = text[order - 1]
        self.size = len(text)
        self.letters, before = np.unique(before, return_inverse=True)
        self.before = before.astype(np.int64)
        # Every place by the letter before it: the rank of a key is where its letter's interval continues.
        self.keys = np.sort(self.before * self.size + np.arange(self.size))
        places = np.full(self.size, -1)
        places[_starts(words) - 1] = np.arange(len(words))
        self.word_at = places[order[:len(words)]]

    def _extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = letter * self.size
        return np.searchsorted(self.keys, key + low), np.searchsorted(self.keys, key + high)

    def _branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval number, letter) for the letters, delimiters left out, that stand before each interval's places.

        A narrow interval is read place by place; for a wide one every letter is tried.
        """
        width = high - low
        wide = width > len(self.letters)
        number = np.where(wide, len(self.letters), width)
        which = np.repeat(np.arange(len(low)), number)
        step = np.arange(len(which)) - np.repeat(np.cumsum(number) - number, number)
        letter = np.where(wide[which], step, self.before[np.where(wide[which], 0, low[which] + step)])
        both = np.unique(which * len(self.letters) + letter)
        both = both[both % len(self.letters) > 0]
        return both // len(self.letters), both % len(self.letters)

    def search(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) numbers of words with one letter more, less or other than the query in its first half.

        The first half is the longer one if the length is odd.  The second half matches exactly.
        """
        codes = _codes("\0".join(queries))
        # Letters that the index lacks get a number of their own that extends nothing.
        known = np.searchsorted(self.letters, codes)
        known[self.letters[np.minimum(known, len(self.letters) - 1)] != codes] = len(self.letters)
        start = _starts(queries) - 1
        length = np.array([len(q) for q in queries])
        first = (length + 1) // 2

        who = np.arange(len(queries))
        low, high = np.zeros(len(who), np.int64), np.full(len(who), len(self.words))
        left, clean = length.copy(), []
        while len(who):
            done = left == first[who]
            clean.append((who[done], low[done], high[done]))
            who, low, high, left = who[~done], low[~done], high[~done], left[~done] - 1
            low, high = self._extend(known[start[who] + left], low, high)
            alive = low < high
            who, low, high, left = who[alive], low[alive], high[alive], left[alive]

        who, low, high = (np.concatenate(column) for column in zip(*clean))
        left = first[who]
        wrong = [np.empty(0, np.int64)] * 4
        found = []
        while len(who) or len(wrong[0]):
            # One error here: a letter too few in the query, another letter, or a letter too many.
            which, letter = self._branches(low, high)
            new_low, new_high = self._extend(letter, low[which], high[which])
            more = left[which] > 0
            other = more & (letter != known[start[who[which]] + np.maximum(left[which] - 1, 0)])
            drop = left > 0
            errors = [(who[which], new_low, new_high, left[which]),
                      (who[which][other], new_low[other], new_high[other], left[which][other] - 1),
                      (who[drop], low[drop], high[drop], left[drop] - 1)]
            wrong = [np.concatenate(column) for column in zip(wrong, *errors)]
            ended = wrong[3] == 0
            ends = [column[ended] for column in wrong[:3]]
            at, end = self._extend(np.zeros(len(ends[0]), np.int64), ends[1], ends[2])
            found.append((ends[0][at < end], self.word_at[at[at < end]]))
            wrong = self._advance([column[~ended] for column in wrong], known, start)
            who, low, high, left = self._advance([column[drop] for column in (who, low, high, left)], known, start)
        pairs = np.unique(np.concatenate([query * len(self.words) + word for query, word in found] or [np.empty(0, np.int64)]))
        return pairs // len(self.words), pairs % len(self.words)

    def _advance(self, states: list[np.ndarray], known: np.ndarray, start: np.ndarray) -> list[np.ndarray]:
        """Matches one more letter of each query exactly; states that match nothing go."""
        who, low, high, left = states
        low, high = self._extend(known[start[who] + left - 1], low, high)
        alive = low < high
        return [who[alive], low[alive], high[alive], left[alive] - 1]


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1


def _starts(words: list[str]) -> np.ndarray:
    """Where each word starts in ``$word$word...``."""
    sizes = np.array([len(word) + 1 for word in words], np.int64)
    return np.cumsum(sizes) - sizes + 1


def _ring_order(text: np.ndarray) -> np.ndarray:
    """The order of all rotations of a text, by doubling the length that is compared."""
    _, rank = np.unique(text, return_inverse=True)
    size, step = len(text), 1
    while True:
        key = rank.astype(np.int64) * size + np.roll(rank, -step)
        order = np.argsort(key, kind="stable")
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if rank[order[-1]] == size - 1 or step >= size:
            return order
        step *= 2


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, n) for all pairs of ``words`` (distinct column word, column n) that differ by exactly one letter.

    A letter is a code point that is inserted, deleted or replaced; n belongs to ``near``.  Words meet in the
    parts that their halves name; a half shared by more words than one task indexes is dealt to several parts,
    and its queries go to each.  Null words are near nothing.
    """
    ways = (words.where("word IS NOT NULL").withColumn("turned", F.explode(F.array(F.lit(False), F.lit(True))))
            .select("turned", "word", "n", F.when(F.col("turned"), F.reverse("word")).otherwise(F.col("word")).alias("body"),
                    F.char_length("word").alias("size")))
    # A query's exact half, and the ends of a word that are the exact half of some query one letter off.
    queries = ways.withColumn("half", F.expr("right(body, size div 2)"))
    entries = ways.withColumn("half", F.explode(F.expr("array_distinct(transform(sequence(size - 1, size + 1), s -> right(body, s div 2)))")))
    crowded = (entries.groupBy("turned", "half").agg(F.ceil(F.count("*") / PART_WORDS).alias("spread")).where("spread > 1"))
    spread = F.coalesce("spread", F.lit(1))
    entries = entries.join(crowded, ["turned", "half"], "left").withColumn("share", F.pmod(F.xxhash64("word"), spread))
    queries = queries.join(crowded, ["turned", "half"], "left").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), spread - 1)))
    parts = max(1, 4 * words.count() // PART_WORDS)
    part = F.pmod(F.xxhash64("half", "share"), F.lit(parts)).alias("part")
    rows = entries.select("turned", part, F.lit(False).alias("asks"), "word", "n", "body").union(
        queries.select("turned", part, F.lit(True), "word", "n", "body"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asking = rows[rows.asks]
        held = rows[~rows.asks].drop_duplicates("word")
        if not len(asking) or not len(held):
            return rows[["word", "word", "n"]].head(0).set_axis(["word", "near", "n"], axis=1)
        query, word = WordIndex(held.body.tolist()).search(asking.body.tolist())
        return pd.DataFrame({"word": asking.word.to_numpy()[query], "near": held.word.to_numpy()[word],
                             "n": held.n.to_numpy()[word]})

    return rows.groupBy("turned", "part").applyInPandas(search, "word string, near string, n long").distinct()


def letter_runs(docs: DataFrame) -> DataFrame:
    """One row per unbroken run of letters in each text, as column word, with A-Z in lower case.

    The other columns of ``docs`` stay, but for one named word.  Null and empty texts have no runs.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", capitals, capitals.lower()), F.lit(f"[{LETTERS}]+"), F.lit(0))
    return docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in ("text", "word")], F.explode(runs).alias("word"))


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """Groups the words of a corpus under their usual spelling; ``occurrences`` has a row with column word for each.

    Words have at least 6 letters and 5 occurrences.  Columns: word; form, the most frequent word one letter off,
    if it is at least 5 times as frequent (of equals the first in code-point order), else null; root, where the
    forms lead; n, the occurrences; n_near, the number of words one letter off; form_n, the occurrences of form.
    Other columns are ignored, null words don't count, and an empty table gives an empty one.
    """
    words = stored(occurrences.where(F.char_length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= MIN_COUNT))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("minus"), "near")).alias("top"))
    usual = -F.col("top.minus") >= RATIO * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("top.minus")).alias("form_n")))
    # A form is RATIO times as frequent as its word, which bounds the number of steps to the root; each pass doubles them.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most, steps = words.agg(F.max("n")).first()[0] or 0, 1
    while MIN_COUNT * RATIO ** (steps + 1) <= most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        steps *= 2
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
