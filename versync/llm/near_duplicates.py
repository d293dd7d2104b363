"""Near-duplicate documents: MinHash with tensored banding, confirmed on full shingle sets.

A table key is a pair of *half keys*, one from each of two small collections, so ``HALVES`` squared
tables cost only ``2 * HALVES`` half keys of minhashes.  Texts that share a table are candidates.
Candidates are compared on their full shingle sets, and linked documents form groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.llm.common import WordHashes, map_texts, materialise, mix, ngrams, small_batches, stored, table
from versync.llm.components import connected_components

# Minhashes per half key and half keys per collection: two texts at a similarity of 0.8 share a table
# with a probability of 0.998, at 0.85 of 0.9998, unrelated ones at 0.05 of 0.000002.
ROWS, HALVES = 3, 10
# A sketch has so many bits, in columns of 64.
SKETCH_BITS = 512
SKETCH = [f"sketch{i}" for i in range(SKETCH_BITS // 64)]
# Shingles of compared texts that one Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000
# Each round of comparisons has so many times the leaders of the last.
GROWTH = 16
# Bits per wanted document, and in all at most, of the bitmap that picks the documents whose texts are compared.
WANTED_BITS, MOST_BITS = 16, 1 << 26


def shingles(text: bytes, words: WordHashes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word windows (ASCII letters in lower case)."""
    return np.unique(ngrams(words.of(text.lower().split()), size))


def odd_sketch(found: np.ndarray) -> list[int]:
    """Whether the number of shingles that fall on each bit is odd.

    Shingles of both texts cancel out, so two sketches differ in at most as many bits as the sets in shingles.
    """
    bits = np.bincount((found % np.uint64(SKETCH_BITS)).view(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64).tolist()


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """Per document: doc_id, n_shingles, set_id (equal for equal sets), half keys, the sketch.

    Half keys of the first collection are positive, those of the second negative.
    """

    def make():
        words = WordHashes()
        seeds = (mix(np.arange(1, 2 * HALVES * ROWS + 1, dtype=np.uint64)) | np.uint64(1))[:, None]

        def one(text: bytes) -> tuple:
            found = shingles(text, words, size)
            if not len(found):
                return 0, None, None, *[None] * len(SKETCH)
            least = np.min([((found[i:i + 2048] ^ seeds) * seeds).min(axis=1) for i in range(0, len(found), 2048)], axis=0)
            keys = np.arange(2 * HALVES, dtype=np.uint64)
            for column in least.reshape(-1, ROWS).T:
                keys = mix(keys + column)
            keys = (keys >> np.uint64(1)).view(np.int64)
            keys[HALVES:] = ~keys[HALVES:]
            return len(found), xxhash.xxh3_128_digest(found.tobytes()), keys, *odd_sketch(found)

        return one

    sketch = "".join(f", {name} long" for name in SKETCH)
    return map_texts(docs, make, "n_shingles long, set_id binary, halves array<long>" + sketch, ["doc_id"])


def _shared(keys: DataFrame, key: str, *more) -> DataFrame:
    """The keys that several nodes have, with aggregates ``more``; reads no more columns than ``keys`` has."""
    return keys.groupBy(key).agg(F.min("node").alias("low"), F.max("node").alias("high"), *more).where("low < high")


def buckets(sets: DataFrame) -> DataFrame:
    """Members of every table key that several sets share: (bucket, members, node, rank).

    Half keys without a partner are dropped before the rest is combined into table keys.  Tables
    with the same members become one bucket.  ``rank`` is high for sets that share many tables, such
    as the text that all others of a bucket were copied from.

    Keys are dealt out once, and both their count and their join use that shuffle.
    """
    halves = sets.select("node", F.explode("halves").alias("half")).repartition("half")
    sides = halves.join(_shared(halves, "half").select("half"), "half").select("node", "half").repartition("node").groupBy("node").agg(
        F.collect_set(F.when(F.col("half") >= 0, F.col("half"))).alias("first"),
        F.collect_set(F.when(F.col("half") < 0, F.col("half"))).alias("second"))
    members = (sides.select("node", F.explode("first").alias("first"), "second").select("node", "first", F.explode("second").alias("second"))
               .select("node", F.xxhash64("first", "second").alias("key")).repartition("key"))
    tables = _shared(members, "key", F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("x"))
    # One table stands for all with the same members.
    groups = tables.groupBy(F.xxhash64("low", "high", "members", "x").alias("bucket")).agg(
        F.min("key").alias("key"), F.first("members").alias("members"), F.count("*").alias("tables"))
    shared = materialise(members.join(groups, "key").select("bucket", "members", "node", "tables"))
    ranks = shared.groupBy("node").agg(F.sum(F.col("tables") * F.col("members")).alias("rank"))
    return shared.drop("tables").join(ranks, "node")


def texts_of(nodes: DataFrame, count: int, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` (doc_id, text) whose doc_id is among about ``count`` nodes, and perhaps a few others.

    A bitmap of hashed ids picks them where they are read, so that no other texts need a shuffle.
    """
    bits = min(MOST_BITS, WANTED_BITS * count + 1)
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(bits)) + 1
    maps = nodes.groupBy(F.bitmap_bucket_number(place("node")).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place("node"))).alias("bitmap"))
    at = F.bitmap_bit_position(place("doc_id"))
    byte = F.conv(F.hex(F.col("bitmap").substr((at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    wanted = (F.bitmap_bucket_number(place("doc_id")) == F.col("part")) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return texts.join(F.broadcast(maps), wanted, "left_semi")


def confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by ``percent`` of their union or more."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    texts = texts_of(nodes, 2 * pairs.count(), texts).repartition("doc_id").dropDuplicates(["doc_id", "text"])
    both = (pairs.join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
            .join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a").select("a", "b", "text_a", "text_b"))

    def compare(batches):
        words, known, held = WordHashes(), {}, 0
        for batch in batches:
            keep = []
            for pair in zip(batch.column(2), batch.column(3), strict=True):
                sets = []
                for text in (pair[0].as_py(), pair[1].as_py()):
                    found = known.get(text)
                    if found is None:
                        if held > REMEMBERED:
                            known, held = {}, 0
                        found = known[text] = shingles(text, words, size)
                        held += len(found)
                    sets.append(found)
                both = np.concatenate(sets)
                both.sort()
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * shared >= percent * (len(both) - shared) > 0)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    small_batches(texts.sparkSession)
    return both.mapInArrow(compare, pairs.select("a", "b").schema).distinct()


def _may_be_similar(percent: int):
    """Whether set sizes and sketches of ``leader`` and ``member`` allow an overlap of ``percent``.

    Sets that overlap so much differ in ``most`` shingles at most, and their sketches in no more bits.  In
    long texts many differences fall on the same bits; there the limit lies 4.5 standard deviations above
    the mean of ``most`` differences.
    """
    sizes = F.col("leader.n_shingles"), F.col("member.n_shingles")
    most = (sizes[0] + sizes[1]) * (100 - percent) / (100 + percent)
    bits = sum(F.bit_count(F.col(f"leader.{name}").bitwiseXOR(F.col(f"member.{name}"))) for name in SKETCH)
    spared = F.exp(most * (-4 / SKETCH_BITS))
    spread = F.sqrt(F.greatest(SKETCH_BITS / 4 * (1 - spared) - most * spared, F.lit(0.0)))
    return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (bits <= most)
            & (bits <= SKETCH_BITS / 2 * (1 - F.sqrt(spared)) + 4.5 * spread + 1))


def _open_pairs(placed: DataFrame, sketches: DataFrame, percent: int, number: int) -> DataFrame:
    """The pairs (a, b) that round ``number`` compares.

    Only buckets that span several groups count.  Their highest-ranked set leads first, and each member meets
    the highest of its leaders only; later rounds have ``GROWTH`` times as many leaders, drawn by hash, until all
    members have led.  Leaders meet the members outside the first leader's group, so that a large group isn't
    compared with itself.
    """
    tops = placed.groupBy("bucket").agg(
        F.max_by(F.struct("node", "component"), F.struct("rank", "node")).alias("top"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket", "top")
    mixed = placed.join(tops, "bucket").join(sketches, "node")
    if number:
        draw = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / (1 << 30) * F.col("members")
        leads = (draw < GROWTH ** number) & (draw >= (GROWTH ** (number - 1) if number > 1 else 0))
    else:
        leads = F.col("node") == F.col("top.node")
    leaders = mixed.where(leads).alias("leader")
    others = mixed.where("component <> top.component").alias("member")
    pairs = (leaders.join(others, F.col("leader.bucket") == F.col("member.bucket"))
             .where((F.col("leader.component") != F.col("member.component")) & _may_be_similar(percent))
             .select(F.col("leader.node").alias("a"), F.col("member.node").alias("b"), "leader.rank"))
    if not number:
        pairs = pairs.groupBy("b").agg(F.max_by("a", F.struct("rank", "a")).alias("a"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of ``size``-word shingles overlap by ``percent`` of the union or more.

    Returns (doc_id, n_shingles, component_id) per row of ``docs`` (doc_id, text); component_id is
    the smallest doc_id of the group.  A text of fewer words is one shingle; a text without words
    (or null) is linked with nothing.  Rows without a doc_id take their text's group.

    Each round compares some leaders of every bucket with its members of other groups, first by sketch,
    then by full sets.  Buckets whose members are all in one group are done.  It ends when none is left
    or all members have led, so every pair of a bucket is either in one group or has been compared.
    """
    prints = materialise(fingerprints(docs, size))
    sets = prints.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.first("halves").alias("halves"), *[F.first(name).alias(name) for name in SKETCH])
    nodes = sets.select("set_id", "node")
    # Different sets of so few shingles can't be similar enough.
    least = -(-percent // (100 - percent)) if percent < 100 else 1
    sets = sets.where(F.col("node").isNotNull() & (F.col("n_shingles") >= least))
    found = stored(buckets(sets))
    sketches = stored(sets.select("node", "n_shingles", *SKETCH).join(found.select("node").distinct(), "node", "left_semi"))
    # Stored once for every round of comparisons.
    texts = stored(texts_of(found.select("node"), sketches.count(), docs.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))))
    largest = found.agg(F.max("members")).first()[0] or 0
    links, groups = None, found.select(F.col("node").alias("id"), F.col("node").alias("component")).limit(0)
    number = 0
    while largest and (number < 2 or GROWTH ** (number - 1) < largest):
        placed = found.join(groups.withColumnRenamed("id", "node"), "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
        # A stored table has a known size, so that few pairs are broadcast and the texts stay where they are.
        pairs = stored(_open_pairs(placed, sketches, percent, number))
        new = stored(confirm(pairs, texts, size, percent))
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            groups = stored(connected_components(links))
        number += 1
    named = nodes.join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component_id"))
    return (prints.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Keeps the row with the smallest doc_id of each group; other columns stay.

    Rows that repeat both id and text of a kept one are reduced to one.  Where different texts share an
    id, a hash of both tells them apart.  Rows without a doc_id, and texts without words, are in no group
    and stay.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    keys = docs.select("doc_id", key.alias("_key_")).where("doc_id is not null")
    shared = not keys.groupBy("doc_id").agg(F.min("_key_").alias("low"), F.max("_key_").alias("high")).where("low < high").isEmpty()
    keyed = docs.withColumn("_key_", key if shared else F.col("doc_id"))
    ids = near_duplicate_groups(keyed.select(F.col("_key_").alias("doc_id"), "text"), size, percent).select(
        F.col("doc_id").alias("_key_"), "component_id").where("_key_ is not null")
    if shared:
        first = ids.distinct().join(keys.distinct(), "_key_").groupBy("component_id").agg(F.min(F.struct("doc_id", "_key_")).alias("first"))
        copies = ids.join(first.select("first._key_"), "_key_", "left_anti")
    else:
        copies = ids.where("_key_ <> component_id")
    kept = keyed.join(materialise(copies.select("_key_").distinct()), "_key_", "left_anti")
    repeated = materialise(ids.groupBy("_key_").agg(F.count("*").alias("n")).where("n > 1").select("_key_"))
    if repeated.isEmpty():
        return kept.select(docs.columns)
    once = kept.join(repeated, "_key_", "left_semi").dropDuplicates(["_key_"])
    return kept.join(repeated, "_key_", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups all documents at 85 % overlap of their three-word shingles.

    Columns: doc_id, n_shingles, component_id (the group's smallest doc_id), kept (true for it).
    """
    groups = near_duplicate_groups(table(spark, folder, "documents", "doc_id", "text"), 3, 85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
