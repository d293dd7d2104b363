"""Packing of tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared lengths,
which is what attention within documents costs).  What a piece takes of each follows from its length
alone.  So the sequences are planned on the number of pieces of each length, a table with at most as
many rows as a sequence has tokens, and Spark then deals the pieces to the planned places.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.llm.byte_tokens import ByteEncoder, default_tokenizer
from versync.llm.common import map_texts, stored, table
from versync.llm.sharding import numbered

SEPARATOR = 2
# A piece's length and its number among its equals share one 64-bit key, with this many bits for the latter.
SLOT_BITS = 44


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds; ``documents`` and ``attention`` default to what ``tokens`` allows anyway."""

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens ** 2 if self.attention is None else self.attention
        return np.array([self.tokens, documents, attention], np.float64)

    def longest(self) -> int:
        """The length of the longest piece that fits an empty sequence."""
        tokens, documents, attention = self.vector()
        size = int(min(tokens, np.sqrt(attention)))
        if size < 1 or documents < 1:
            raise ValueError("a sequence must have room for one token")
        return size


def plan_sequences(counts: dict[int, int], capacity: Capacity, rule: str) -> list[tuple[int, dict[int, int]]]:
    """Kinds of sequences as (how many, pieces of each length), for ``counts`` pieces of each length.

    Fills one sequence at a time.  Of the lengths that fit every capacity left, it takes the one with the
    greatest weighted dot product with the capacities left (``rule`` "dot"), or the one that leaves the
    smallest weighted norm ("norm").  The weight of a capacity is the share of it that an average piece
    takes.  The same filling is repeated while pieces last, so each kind uses up at least one length.
    """
    lengths = np.array(sorted(counts), np.int64)
    left = np.array([counts[n] for n in lengths.tolist()], np.int64)
    limits = capacity.vector()
    takes = np.stack([lengths, np.ones_like(lengths), lengths ** 2], axis=1) / limits
    weights = (left[:, None] * takes).sum(axis=0) / max(left.sum(), 1)
    kinds = []
    while left.any():
        room, used = np.ones(3), np.zeros_like(left)
        while True:
            fits = np.flatnonzero((used < left) & (takes <= room + 1e-12).all(axis=1))
            if not len(fits):
                break
            if rule == "dot":
                best = fits[np.argmax(takes[fits] @ (weights * room))]
            else:
                best = fits[np.argmin(((room - takes[fits]) ** 2) @ weights)]
            used[best] += 1
            room = room - takes[best]
        taken = np.flatnonzero(used)
        times = int((left[taken] // used[taken]).min())
        left -= times * used
        kinds.append((times, {int(lengths[i]): int(used[i]) for i in taken[::-1]}))
    return kinds


def pack(pieces: DataFrame, capacity: Capacity) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` (place within the sequence) to pieces with an int column ``length``.

    Both rules of ``plan_sequences`` are tried, and the one that needs fewer sequences decides.  Equal rows are
    told apart by their place only.  An empty table stays empty; columns named like a result are replaced.
    Every length must lie between 1 and ``capacity.longest()``.
    """
    pieces = stored(pieces.drop("sequence_id", "offset", "slot"))
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().limit(capacity.tokens + 1).collect()}
    if any(n is None or not 1 <= n <= capacity.longest() for n in counts):
        raise ValueError(f"pieces must have 1 to {capacity.longest()} tokens")
    plans = [plan_sequences(counts, capacity, rule) for rule in ("dot", "norm")]
    places, sequence, placed = [], 0, dict.fromkeys(counts, 0)
    for times, kind in min(plans, key=lambda kinds: sum(times for times, _ in kinds)):
        offset = 0
        for length, number in kind.items():
            places.append(((length << SLOT_BITS) + placed[length], sequence, number, offset))
            placed[length] += times * number
            offset += length * number
        sequence += times
    starts, sequences, numbers, offsets = np.array(sorted(places), np.int64).reshape(-1, 4).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, slot: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy(np.int64) << SLOT_BITS) + slot.to_numpy(np.int64)
        at = np.searchsorted(starts, key, "right") - 1
        turn = key - starts[at]
        return pd.DataFrame({"sequence_id": sequences[at] + turn // numbers[at],
                             "offset": offsets[at] + turn % numbers[at] * length.to_numpy(np.int64)})

    found = numbered(pieces, "length").withColumn("_place_", place("length", "slot"))
    return found.select(*pieces.columns, "_place_.sequence_id", "_place_.offset")


def cut(docs: DataFrame, tokenizer_file: str, size: int, separator: int = SEPARATOR, keep: list[str] | None = None,
        digests: bool = False) -> DataFrame:
    """Encodes each text, ends it with ``separator`` and cuts what is longer than ``size`` tokens into pieces.

    One row per piece: the columns of ``docs`` except the text (or those of ``keep``), piece (from 0), start
    (tokens before it), length, and ids; with ``digests``, ids_crc32 (of little-endian 32-bit ids) takes the
    place of ids.  All pieces but a document's first have ``size`` tokens.  Null is read as empty text, which is one
    separator.  Columns named like a result are replaced.
    """
    with open(tokenizer_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        encoder = ByteEncoder(shared.value)

        def one(text: str) -> tuple:
            ids = np.append(encoder.encode(text), separator).astype("<u4")
            first = (len(ids) - 1) % size + 1
            parts = np.split(ids, range(first, len(ids), size))
            return first, [zlib.crc32(part.tobytes()) if digests else part.astype(np.int32) for part in parts]

        return one

    result, kind = ("ids_crc32", "long") if digests else ("ids", "array<int>")
    taken = {"piece", "start", "length", result, "text"}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    cuts = map_texts(docs, make, f"_first_ int, _parts_ array<{kind}>", kept, as_bytes=False)
    rows = cuts.select(*[f"`{c}`" for c in kept], "_first_", F.posexplode("_parts_").alias("piece", result))
    later = F.col("piece") > 0
    return rows.select(
        *[f"`{c}`" for c in kept], "piece",
        F.when(later, F.col("_first_") + (F.col("piece") - 1).cast("long") * size).otherwise(0).cast("long").alias("start"),
        F.when(later, size).otherwise(F.col("_first_")).cast("long").alias("length"), result)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, with the lengths of its pieces, from packed pieces that carry ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("_parts_"))
            .select("sequence_id", F.flatten("_parts_.ids").alias("ids"),
                    F.transform("_parts_.ids", F.size).alias("lengths")))


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Packs all documents into sequences of at most 1024 tokens.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    capacity = Capacity()
    docs = table(spark, folder, "documents", "doc_id", "text")
    return pack(cut(docs, tokenizer_file or default_tokenizer(), capacity.longest(), keep=["doc_id"], digests=True), capacity)
