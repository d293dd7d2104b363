"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-proximal updates."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.llm.common import CACHE_ENTRIES, map_texts, mix, table

BUCKETS = 1 << 20
# Labelled rows that the model is fitted on: enough for stable weights, few enough for one task.
TRAINING_ROWS = 12_000
KEEP_FROM = 0.3

# Letters and digits by kind; a run of one kind then becomes two of it.
_KINDS = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b > 127 else 48 if 48 <= b <= 57 else b for b in range(256))
_RUN = re.compile(rb"(.)\1\1+", re.DOTALL)


class _Features(dict):
    """Word -> its hash in the upper half and the hash of its shape (Aa, a., AA!!) in the lower half."""

    def __missing__(self, word: bytes) -> int:
        shape = _RUN.sub(rb"\1\1", word.translate(_KINDS))
        value = self[word] = xxhash.xxh32_intdigest(word) << 32 | xxhash.xxh32_intdigest(shape)
        return value

    def buckets(self, text: bytes) -> np.ndarray:
        """Weight positions of a text's words, shapes, pairs of each and repeated neighbours."""
        if len(self) > CACHE_ENTRIES:
            self.clear()
        words = text.split()
        both = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        word, shape = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
        pair = lambda x: x[:-1] * np.uint64(0x9E3779B97F4A7C15) + x[1:]
        parts = [word, shape + np.uint64(1 << 33), pair(word) + np.uint64(1), pair(shape) + np.uint64(2),
                 (word[:-1] == word[1:]).astype(np.uint64) + np.uint64(1 << 35)]
        return (mix(np.concatenate(parts)) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """Weights by bucket and the intercept; the score of a text is the logistic of their mean over its n-grams."""

    weights: bytes
    intercept: float


def _fit(texts: Iterable[tuple[int, bytes]], alpha: float = 0.5, beta: float = 0.02, l1: float = 1e-4,
         l2: float = 1e-3, passes: int = 3) -> tuple[np.ndarray, float]:
    """FTRL-proximal: per-coordinate learning rates, with L1 leaving rare n-grams at zero."""
    features = _Features()
    examples, seen, positive = [], 0, 0
    for label, text in texts:
        seen, positive = seen + 1, positive + label
        ids, counts = np.unique(features.buckets(text), return_counts=True)
        if len(ids):
            examples.append((label, ids.astype(np.int32), np.minimum(counts, 65535).astype(np.uint16)))
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    bias = float(np.log((positive + 1) / (seen - positive + 1)))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for label, ids, counts in examples:
            w, x = weights(ids), counts * (10 / counts.sum())
            gradient = (1 / (1 + np.exp(-np.clip(bias + w @ x, -35, 35))) - label) * x
            squared = gradient * gradient
            z[ids] += gradient - (np.sqrt(n[ids] + squared) - np.sqrt(n[ids])) / alpha * w
            n[ids] += squared
    return weights(slice(None)), bias


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fits the model on at most ``rows`` labelled texts, picked by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1; other values are left
    out).  Without labelled texts every score is 0.5.
    """
    picked = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("_label_"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
              .select("_label_", F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                      F.xxhash64("doc_id").alias("_order_"))
              .orderBy("_order_", "text").limit(rows).coalesce(1))

    def fit(batches):
        weights, bias = _fit((label.as_py(), text.as_py()) for batch in batches for label, text in zip(batch[0], batch[1]))
        if weights.any():
            yield pa.RecordBatch.from_pydict({"weights": [weights.astype(np.float32).tobytes()], "intercept": [bias]})

    fitted = sample.mapInArrow(fit, "weights binary, intercept double").collect()
    if not fitted:
        return QualityModel(np.zeros(BUCKETS, np.float32).tobytes(), 0.0)
    return QualityModel(bytes(fitted[0]["weights"]), fitted[0]["intercept"])


def score(docs: DataFrame, model: QualityModel, keep: list[str] | None = None, name: str = "score") -> DataFrame:
    """Adds the column ``name`` (0 to 1, higher is better) to every row.

    Texts without words get the intercept's score.  A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        weights, bias = np.frombuffer(shared.value.weights, np.float32), shared.value.intercept
        features = _Features()

        def one(text: bytes) -> tuple[float]:
            at = features.buckets(text)
            margin = bias + (10 * float(weights[at].mean(dtype=np.float64)) if len(at) else 0.0)
            return (float(1 / (1 + np.exp(-np.clip(margin, -35, 35)))),)

        return one

    return map_texts(docs, make, f"{name} double", keep)


def keep_good(docs: DataFrame, model: QualityModel, least: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` with a score of ``least`` or more, unchanged."""
    return score(docs, model, name="_score_").where(F.col("_score_") >= least).select(docs.columns)


def is_held_out(doc_id: str = "doc_id"):
    """Every fifth document by a checksum of its id, kept away from training; a missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document with a model that never saw the held-out fifth.

    Columns: doc_id, held_out, score, predicted (1 from a score of 0.3).
    """
    docs = table(spark, folder, "documents", "doc_id", "text")
    labels = table(spark, folder, "labels", "doc_id", "quality").where(~is_held_out())
    return (score(docs, train(docs, labels), ["doc_id"])
            .select("doc_id", is_held_out().alias("held_out"), "score",
                    (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")))
