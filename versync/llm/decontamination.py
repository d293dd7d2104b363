"""Benchmark decontamination: a generalised suffix automaton of the test items, run over the documents' words."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.llm.common import map_texts, materialise, table

WINDOW = 10
# Text (bytes) of the items whose automaton one task holds; more items are matched part by part.
PART_BYTES = 4 << 20
# A document with this share of its words inside test items is left out as a whole.
COVERAGE = 0.8

# Words are runs of digits, letters and everything beyond ASCII; the rest becomes a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def normalise(text: bytes) -> bytes:
    """ASCII letters in lower case, every separator as one space; byte positions stay."""
    return text.translate(_LETTERS)


class ItemAutomaton:
    """Suffix automaton over the words of all items; tells which windows end at each word of a text.

    A window is ``window`` consecutive words of an item, or a whole item of fewer words.
    """

    def __init__(self, items: Iterable[tuple[object, bytes]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item, words) for item, text in items if (words := normalise(text or b"").split())]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.whole: dict[int, list[tuple[int, object]]] = {}
        self.owners: dict[int, set] = {}
        for item, words in texts:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i >= window - 1:
                    state = self._window_state(state)
                    self.owners.setdefault(state, set()).add(item)
            if len(words) < window:
                self.whole.setdefault(state, []).append((len(words), item))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            if above := self.whole.get(self.link[state]):
                self.whole[state] = self.whole.get(state, []) + above

    def _extend(self, last: int, word: bytes) -> int:
        if (known := self.next[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: bytes, known: int) -> int:
        copy = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = copy
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, following: dict, length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _window_state(self, state: int) -> int:
        """The state that stands for the last ``window`` words of ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged runs (start, end) of words inside windows, and the items that those windows belong to."""
        state = size = 0
        runs: list[tuple[int, int]] = []
        items: set = set()
        following, link, length, whole, window = self.next, self.link, self.length, self.whole, self.window
        for i, word in enumerate(words):
            to = following[state].get(word)
            while to is None and state:
                state = link[state]
                size = length[state]
                to = following[state].get(word)
            if to is None:
                continue
            state, size, reach = to, size + 1, 0
            if size >= window:
                reach = window
                items |= self.owners[self._window_state(state)]
            if state in whole:
                for count, item in whole[state]:
                    if count <= size:
                        reach = max(reach, count)
                        items.add(item)
            if reach:
                start = i + 1 - reach
                while runs and runs[-1][1] >= start:
                    start = min(start, runs.pop()[0])
                runs.append((start, i + 1))
        return runs, items


def _parts(items: DataFrame, limit: int) -> list[DataFrame]:
    """The items in groups of about ``limit`` bytes at most, to be held one group at a time."""
    sized = items.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).distinct()
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    if total <= limit:
        return [sized]
    count = -(-2 * total // limit)
    return [sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k) for k in range(count)]


def _automaton_step(docs: DataFrame, items: DataFrame, window: int, keep: list[str]) -> DataFrame:
    automaton = ItemAutomaton([(row["item_id"], bytes(row["text"])) for row in items.collect()], window)
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def make():
        def one(text: bytes) -> tuple:
            words = normalise(text).split()
            runs, ids = shared.value.matches(words)
            return len(words), [{"start": a, "end": b} for a, b in runs], [str(i) for i in ids if i is not None]

        return one

    return map_texts(docs, make, "n_words long, hits array<struct<start:int,end:int>>, item_ids array<string>", keep)


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES,
               keep: list[str] | None = None) -> DataFrame:
    """Adds to each document n_words, hits (runs of word positions inside windows) and item_ids (texts).

    ``items`` has item_id and text.  Null and empty texts have no words; items without words match
    nothing; an item without an id marks words but is not listed.  Columns of ``docs`` with the name
    of a result are replaced.  Item sets beyond ``part_bytes`` are matched part by part, each against
    the checkpointed rows of the last.
    """
    keep = list(docs.columns if keep is None else keep)
    parts = _parts(items, part_bytes)
    if len(parts) == 1:
        return _automaton_step(docs, parts[0], window, keep)
    found = _automaton_step(docs, parts[0], window, list(dict.fromkeys([*keep, "text"])))
    for part in parts[1:]:
        before = materialise(found.withColumnsRenamed({"hits": "_hits_", "item_ids": "_ids_"}))
        found = (_automaton_step(before, part, window, before.columns)
                 .withColumns({"hits": F.concat("_hits_", "hits"), "item_ids": F.concat("_ids_", "item_ids")})
                 .drop("_hits_", "_ids_"))
    found = found.withColumns({"hits": F.udf(lambda runs: _merged(runs), "array<struct<start:int,end:int>>")("hits"),
                               "item_ids": F.array_distinct("item_ids")})
    return found if "text" in keep else found.drop("text")


def _merged(runs: list) -> list[tuple[int, int]]:
    """Overlapping or touching runs as one."""
    out: list[list[int]] = []
    for start, end in sorted((run["start"], run["end"]) for run in runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(start, end) for start, end in out]


def cut(text: str | None, runs: list) -> str | None:
    """``text`` without the words of ``runs`` and what stands between them."""
    if text is None:
        return None
    raw = text.encode()
    words = [match.span() for match in _WORD.finditer(normalise(raw))]
    kept, at = [], 0
    for start, end in runs:
        kept.append(raw[at:words[start][0]])
        at = words[end - 1][1]
    return (b"".join(kept) + raw[at:]).decode()


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """Removes from each text the passages it shares with test items, and documents that are little else.

    A passage is every run of words inside windows of ``window`` item words (or a whole shorter
    item).  A document with at least ``coverage`` of its words in passages is dropped.  All other
    rows stay, with the columns of ``docs``; texts without a passage are unchanged.
    """
    # Columns of the documents that have the name of a result step aside meanwhile.
    aside = {c: f"_own_{c}" for c in docs.columns if c.lower() in ("n_words", "hits", "item_ids")}
    found = find_items(docs.withColumnsRenamed(aside), items, window)
    hit = F.size("hits") > 0
    share = F.expr("aggregate(hits, 0L, (n, run) -> n + run.end - run.start)") / F.col("n_words")
    kept = found.where(~hit | (share < coverage))
    # Only texts with a passage go through the function.
    shorter = F.udf(lambda text, runs: cut(text, runs), "string")(F.when(hit, F.col("text")), "hits")
    return kept.withColumn("text", F.coalesce(shorter, "text")).select(
        [F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Finds test items in every document, by windows of ten words.

    Columns: doc_id, n_words, n_hit (words inside windows), n_items, items_sha256 (of the items' ids,
    sorted as strings and joined by commas), contaminated.
    """
    found = find_items(table(spark, folder, "documents", "doc_id", "text"),
                       table(spark, folder, "benchmark", "item_id", "text"), keep=["doc_id"])
    ids = F.array_sort(F.array_distinct("item_ids"))
    hit = F.expr("aggregate(hits, 0L, (n, run) -> n + run.end - run.start)")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
