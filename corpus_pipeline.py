"""Cleans a document corpus for language-model training, one written table per stage.

``run(spark, folder)`` reads ``<folder>/documents.parquet`` and applies the stages in order: drop
low-quality texts, keep one document of each group of near copies, cut out benchmark passages,
replace personal data, and encode what is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from versync.llm import decontamination, near_duplicates, personal_data, quality, tokens
from versync.llm.common import shared_folder


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, doesn't reject."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of benchmark items; those that are little else go."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    return tokens.encode(docs, tokens.default_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmarks),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents; each stage's table is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
