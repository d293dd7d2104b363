"""Helpers shared by the text operators: per-row text functions, word hashes, shared checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Distinct words (or text pieces) that one Python worker remembers before it starts afresh.
CACHE_ENTRIES = 100_000
# Rows that go to a Python worker at once; texts are long, and both sides hold a whole batch.
BATCH_ROWS = 500


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that driver and executors share (``spark.checkpoint.dir``).

    Only a local session, whose driver and tasks share one disk, gets a temporary folder when the
    setting is missing.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="versync-checkpoints-"))
    return context.getCheckpointDir()


def materialise(df: DataFrame) -> DataFrame:
    """A copy of ``df`` in the shared checkpoint folder, so that a lost executor loses nothing."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``materialise``, as a compressed table: for rows that carry pieces of text."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Lowers the session's Arrow batch size to one that suits rows with whole texts."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def map_texts(docs: DataFrame, make: Callable[[], Callable[[object], tuple]], results: str,
              keep: list[str] | None = None, text: str = "text", as_bytes: bool = True) -> DataFrame:
    """Adds the columns ``results`` (DDL), computed from each row's text by one Python function.

    ``make`` runs once per task and returns the function; it gets the text as UTF-8 bytes (or as
    ``str``), with null read as empty, and returns one value per result column.  A column of
    ``docs`` that has the name of a result is replaced.  ``keep`` limits the columns carried along.
    """
    small_batches(docs.sparkSession)
    fields = T._parse_datatype_string(results).fields
    taken = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    source = docs.select(*[F.col(f"`{c}`") for c in kept], (body.cast("binary") if as_bytes else body).alias("_body_"))
    schema = T.StructType(source.schema.fields[:-1] + fields)
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            if batch.num_rows:
                rows = [compute(value.as_py()) for value in batch.column(batch.num_columns - 1)]
                added = [pa.array(column, kind) for column, kind in zip(zip(*rows), types, strict=True)]
                yield pa.RecordBatch.from_arrays(batch.columns[:-1] + added, names=schema.names)

    return source.mapInArrow(run, schema)


class WordHashes(dict):
    """Stable 64-bit hashes of words, remembered for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHE_ENTRIES:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range (the finaliser of a multiply-xorshift hash)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n``-word windows of a word sequence; a shorter sequence is one window."""
    if not len(hashes):
        return hashes
    size = min(n, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total = mix(total) + hashes[i:len(hashes) - size + 1 + i]
    return mix(total)
