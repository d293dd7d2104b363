"""Alignment of two tokenizers' tokens on the same texts, and how often their tokens meet in a corpus.

Where tokens of both tokenizers end at the same byte, the text is cut into groups; tokens in one group
are linked.  The common ends are found by galloping: the shorter list of ends drives a search in the longer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versync.llm.byte_tokens import ByteEncoder, default_tokenizer
from versync.llm.common import small_batches, stored, table
from versync.llm.tokens import default_model

STRIDE = 32
# Linked token pairs of one block of documents; a block is what one task compares with the corpus counts at once.
BLOCK_PAIRS = 2_000_000
# Letters that are aligned at once.
CHUNK_LETTERS = 2_000_000


def gallop(wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of the ascending ``wanted``, the place in ascending ``ends`` of the first value not below it.

    Every 32nd value is placed first.  The others start where that one stands, double their step until they
    pass their value, and halve their way back.
    """
    if len(wanted) > STRIDE:
        low = np.repeat(gallop(wanted[::STRIDE], ends), STRIDE)[:len(wanted)]
    else:
        low = np.zeros(len(wanted), np.int64)
    high = np.full(len(wanted), len(ends), np.int64)
    moving, step = np.arange(len(wanted)), 1
    while len(moving):
        probe = low[moving] + step - 1
        inside = probe < len(ends)
        moving, probe = moving[inside], probe[inside]
        short = ends[probe] < wanted[moving]
        high[moving[~short]] = probe[~short]
        moving = moving[short]
        low[moving] = probe[short] + 1
        step *= 2
    moving = np.flatnonzero(low < high)
    while len(moving):
        middle = (low[moving] + high[moving]) // 2
        short = ends[middle] < wanted[moving]
        low[moving[short]] = middle[short] + 1
        high[moving[~short]] = middle[~short]
        moving = moving[low[moving] < high[moving]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in both ascending lists of the values that they share."""
    if len(a) > len(b):
        in_b, in_a = common_ends(b, a)
        return in_a, in_b
    at = gallop(a, b)
    shared = np.flatnonzero(at < len(b))
    shared = shared[b[at[shared]] == a[shared]]
    return shared, at[shared]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else values
    return values[first], np.diff(np.append(first, len(values)))


class Aligner:
    """Encodes texts with a byte-level tokenizer (A) and a SentencePiece model (B) and links their tokens."""

    def __init__(self, tokenizer: bytes, model: bytes):
        self.a = ByteEncoder(tokenizer)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_bytes = [self.a.tokens.get(i, b"") for i in range(max(self.a.tokens) + 1)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side], np.int64) for side in (self.a_bytes, self.b_bytes))
        # Ids as they are written: with more of their side after them, or last of their side in the group.
        a, b = range(len(self.a_bytes)), range(len(self.b_bytes))
        self.written = np.array([f"{i}," for i in a] + [f"{i}|" for i in a] + [f"{i}," for i in b] + [f"{i};" for i in b], object)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both id lists; none at all where a tokenizer doesn't give the text's bytes back."""
        body = " " + text
        a, b = self.a.encode(body, special=False), self.b.encode(text)
        raw = body.encode("utf-8", "replace")
        if not text or b"".join([self.a_bytes[i] for i in a.tolist()]) != raw or b"".join([self.b_bytes[i] for i in b]) != raw:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return a.astype(np.int64), np.array(b, np.int64)

    def link(self, texts: list[str]) -> dict[str, object]:
        """Counts and written groups per text, and its distinct linked pairs with their number of links.

        All texts are aligned at once, as one long text; the end of a text with tokens is a common end.
        ``pairs`` holds A's id times the size of B's vocabulary plus B's id; ``bounds`` cuts it by text.
        """
        both = [self.encode(text) for text in texts]
        a, b = (np.concatenate([ids[side] for ids in both]) for side in (0, 1))
        n_a, n_b = (np.array([len(ids[side]) for ids in both], np.int64) for side in (0, 1))
        in_a, in_b = common_ends(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        of_a, of_b = np.diff(in_a, prepend=-1), np.diff(in_b, prepend=-1)
        to_a, to_b = in_a + 1, in_b + 1
        # Groups before the end of each text.
        until = np.searchsorted(to_a, np.cumsum(n_a), "right")
        n_groups = np.diff(until, prepend=0)
        links = np.append(0, np.cumsum(of_a * of_b))[until]

        words = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[in_a], last_b[in_b] = len(self.a_bytes), len(self.b_bytes)
        words[np.arange(len(a)) + np.repeat(to_b - of_b, of_a)] = a + last_a
        words[np.arange(len(b)) + np.repeat(to_a, of_b)] = b + last_b + 2 * len(self.a_bytes)
        written = self.written[words].tolist()
        cuts = np.append(0, np.cumsum(n_a + n_b)).tolist()
        groups = ["".join(written[i:j])[:-1] for i, j in zip(cuts, cuts[1:])]

        group = np.arange(len(in_a))
        sides, size = [], len(self.b_bytes)
        for ids, number, vocabulary in ((a, of_a, len(self.a_bytes)), (b, of_b, size)):
            keys, times = _runs(np.repeat(group, number) * vocabulary + ids)
            sides.append((keys // vocabulary, keys % vocabulary, times))
        (group_a, ids_a, times_a), (group_b, ids_b, times_b) = sides
        width = np.bincount(group_b, minlength=len(group))
        repeat = width[group_a]
        first = (np.cumsum(width) - width)[group_a]
        at = np.arange(repeat.sum()) + np.repeat(first - np.cumsum(repeat) + repeat, repeat)
        text = np.repeat(np.arange(len(texts)), n_groups)[group_a]
        space = len(self.a_bytes) * size
        keys = np.repeat(text * space + ids_a * size, repeat) + ids_b[at]
        order = np.argsort(keys)
        keys, times = keys[order], (np.repeat(times_a, repeat) * times_b[at])[order]
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": np.diff(links, prepend=0), "groups": groups,
                "pairs": keys[new] % space, "times": np.add.reduceat(times, new) if len(new) else times,
                "bounds": np.searchsorted(keys[new] // space, np.arange(len(texts) + 1))}


def _chunks(texts: list[str]) -> Iterator[slice]:
    """Slices of a list of texts with about ``CHUNK_LETTERS`` letters each, so that long texts come one by one."""
    start = letters = 0
    for i, text in enumerate(texts):
        letters += len(text)
        if letters >= CHUNK_LETTERS or i == len(texts) - 1:
            yield slice(start, i + 1)
            start, letters = i + 1, 0


def align(docs: DataFrame, tokenizer_file: str, model_file: str, keep: list[str] | None = None,
          digests: bool = False) -> DataFrame:
    """Aligns two tokenizers' tokens in each text and rates its links by how many documents hold the same pair.

    Returns the columns of ``docs`` except the text (or those of ``keep``) with n_a and n_b (tokens), n_groups,
    n_links (linked occurrences), groups (``a1,a2|b1;a3|b2,b3``), n_best (links to the token that most documents
    link with their A token, ties included) and count_sum (documents holding the pair, summed over the links).
    With ``digests``, groups_sha256 takes the place of groups, '' where there are no tokens.  Texts that are null or
    empty, or that a tokenizer can't give back, have no tokens.  Columns named like a result are replaced.

    The links stay in blocks of documents.  Only the distinct pairs of each block are shuffled to be counted, and
    their counts come back to the block.
    """
    session = docs.sparkSession
    small_batches(session)
    files = []
    for path in (tokenizer_file, model_file):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = session.sparkContext.broadcast(files)
    groups = "groups_sha256" if digests else "groups"
    taken = {"text", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", groups}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce("text", F.lit("")).alias("_body_"))
    counts = [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")]
    named = [*source.schema.fields[:-1], *counts, T.StructField(groups, T.StringType())]
    schema = T.StructType([*named, T.StructField("_block_", T.LongType()), T.StructField("_pairs_", T.ArrayType(T.LongType())),
                           T.StructField("_times_", T.ArrayType(T.LongType()))])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            for part in _chunks(texts):
                found = aligner.link(texts[part])
                names = found["groups"]
                if digests:
                    names = [hashlib.sha256(name.encode()).hexdigest() if name else "" for name in names]
                lists = [pa.ListArray.from_arrays(found["bounds"].astype(np.int32), pa.array(found[c])) for c in ("pairs", "times")]
                columns = [column.slice(part.start, part.stop - part.start) for column in batch.columns[:-1]]
                columns += [pa.array(found[c.name]) for c in counts] + [pa.array(names, pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([block] * len(names), pa.int64()), *lists], names=schema.names)
                held += len(found["pairs"])
                if held >= BLOCK_PAIRS:
                    block, held = block + 1, 0

    links = stored(source.mapInArrow(linked, schema))
    size = sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    pairs = stored(links.select("_block_", F.explode("_pairs_").alias("pair")).groupBy("_block_", "pair").agg(F.count("*").alias("docs")))
    totals = pairs.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", F.expr(f"pair div {size}"))
    most = totals.groupBy("a").agg(F.max("docs").alias("most"))
    rated = totals.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).cast("long").alias("best"))
    rated = pairs.select("_block_", "pair").join(rated, "pair")
    result = T.StructType([*named, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def rate(texts: pa.Table, known: pa.Table) -> pa.Table:
        lists = texts.column("_pairs_").combine_chunks()
        times = texts.column("_times_").combine_chunks().flatten().to_numpy()
        ids = known.column("pair").to_numpy()
        order = np.argsort(ids)
        at = order[np.searchsorted(ids, lists.flatten().to_numpy(), sorter=order)]
        ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        sums = [np.diff(np.append(0, np.cumsum(known.column(c).to_numpy()[at] * times))[ends]) for c in ("best", "docs")]
        return pa.table([*texts.select([f.name for f in named]).columns, *map(pa.array, sums)], names=result.names)

    return links.groupBy("_block_").cogroup(rated.groupBy("_block_")).applyInArrow(rate, result)


def aligned_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None,
                      model_file: str | None = None) -> DataFrame:
    """Aligns a byte-level tokenizer with a SentencePiece model on all documents.

    Columns: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.
    """
    docs = table(spark, folder, "documents", "doc_id", "text")
    found = align(docs, tokenizer_file or default_tokenizer(), model_file or default_model(), ["doc_id"], digests=True)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
