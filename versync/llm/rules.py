"""Quality rules with host verdicts: failures by host, shrunk towards all hosts, joined back to the documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.llm.common import WordHashes, map_texts, materialise, ngrams, table

SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"
_CONTINUATION = bytes(range(0x80, 0xC0))
# A host is turned down when this share of its documents is expected to fail.
REJECTED_FROM = 0.8


def measure(text: bytes, words: WordHashes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text.

    Words are separated by ASCII white space.  A repeated line has a word and equals an earlier
    line; a repeated word lies in a three-word window that occurs twice or more.
    """
    found = text.split()
    inside = len(text.translate(None, _SPACES + _CONTINUATION))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(found) >= 3:
        windows = ngrams(words.of(found), 3)
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.zeros(len(found) + 1, np.int64)
        again = np.flatnonzero(counts[which] > 1)
        np.add.at(starts, again, 1)
        np.add.at(starts, again + 3, -1)
        repeated = int((np.cumsum(starts) > 0).sum())
    return len(found), inside, symbols, len(lines) - len(set(lines)), repeated


def with_measures(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds the counts of ``measure`` to each row; null texts have no words."""

    def make():
        words = WordHashes()
        return lambda text: measure(text, words)

    return map_texts(docs, make, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long", keep)


def fails() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


def many_symbols_or_lines() -> Column:
    """Signs of junk that count against a host, though not against the document alone."""
    return F.expr("n_symbols > 0.5 * n_words OR n_dup_lines > 20")


def host_verdicts(measured: DataFrame, host: str, failed: Column, least: float = REJECTED_FROM) -> DataFrame:
    """Per host: documents, failures, the shrunk failure rate and ``rejected``.

    The beta prior is fitted to the hosts' rates by their mean and variance, weighted by documents.
    A small host thus stays close to the mean of all.  Rows without a host form one host of their own.
    """
    hosts = materialise(measured.groupBy(host).agg(F.count("*").alias("n"), F.count_if(failed).alias("k")))
    mean, spread, inverse, total = hosts.agg(
        F.sum("k") / F.sum("n"), F.sum(F.col("k") * F.col("k") / F.col("n")) / F.sum("n"), F.count("*") / F.sum("n"), F.sum("n")).first()
    if not total:
        return hosts.select(host, "n", "k", F.lit(0.0).alias("rate"), F.lit(False).alias("rejected"))
    # Variance between hosts beyond what chance gives; without any, the prior outweighs every host.
    chance = mean * (1 - mean)
    between = (spread - mean * mean - chance * inverse) / max(1e-12, 1 - inverse)
    strength = min(1e9, max(1.0, chance / between - 1)) if between > 1e-12 else 1e9
    rate = (F.col("k") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength))
    return hosts.select(host, "n", "k", rate.alias("rate"), (rate >= least).alias("rejected"))


def judge(docs: DataFrame, host: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Adds the measures, ``base_failed`` and ``kept`` to each document.

    A document is kept if it passes the rules itself and its host isn't rejected.
    """
    measured = materialise(with_measures(docs, keep).withColumn("base_failed", fails()))
    verdicts = host_verdicts(measured, host, F.col("base_failed") | many_symbols_or_lines())
    # Only rejected hosts take part in the join; their documents are the rare case.
    rejected = verdicts.where("rejected").select(F.col(host).alias("_host_"), F.lit(True).alias("_rejected_"))
    return (measured.join(rejected, F.col(host).eqNullSafe(F.col("_host_")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("_rejected_").isNull()).drop("_host_", "_rejected_"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the rules to every document, with ``source`` as its host.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept.
    """
    docs = table(spark, folder, "documents", "doc_id", "source", "text")
    return judge(docs, keep=["doc_id", "source"]).drop("source")
