"""Sharding by jump consistent hashing: no ring table, and a new shard takes rows only into itself."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.llm.common import materialise, table

SHARDS = 24
# Rows that one task numbers; larger shards are numbered in several pieces.
PIECE_ROWS = 200_000
_CHUNK = 10_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key.

    Each key jumps to ever later shards, as drawn from its own random sequence, and stays in the last
    one before ``shards``; with one shard more, a key either stays or jumps into the new one.
    """
    keys = keys.astype(np.uint64)
    shard, jump = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((keys[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump[moving] = np.minimum((shard[moving] + 1) * (float(1 << 31) / draw), shards).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of each row's key, the same in every run; null is a key like others."""

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards))

    return place(F.xxhash64(key))


def numbered(rows: DataFrame, group: str) -> DataFrame:
    """Adds ``slot``, which numbers the rows of each group from 0 without gaps.

    Equal rows are counted before the shuffle and unfolded at the end, and a group is dealt to
    pieces by a hash, numbered side by side: no task gets a whole group or all copies of a row.
    """
    columns = rows.columns
    counted = rows.groupBy(*columns).agg(F.count("*").alias("_n_"))
    pieces = max(1, rows.count() // PIECE_ROWS)
    counted = materialise(counted.withColumn("_piece_", F.pmod(F.xxhash64(*columns), F.lit(pieces))))
    sizes = counted.groupBy(group, "_piece_").agg(F.sum("_n_").alias("_rows_"))
    running = "sum({}) OVER (PARTITION BY {} ORDER BY {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    before = sizes.select(group, "_piece_", F.expr(f"coalesce({running.format('_rows_', group, '_piece_')}, 0)").alias("_before_"))
    order = ", ".join(f"`{c}`" for c in columns)
    placed = (counted.withColumn("_first_", F.expr(f"coalesce({running.format('_n_', f'{group}, _piece_', order)}, 0)"))
              .join(before, [group, "_piece_"]))
    chunks = placed.withColumn("_chunk_", F.explode(F.sequence(F.lit(0), F.col("_n_") - 1, F.lit(_CHUNK))))
    steps = F.sequence("_chunk_", F.least(F.col("_chunk_") + _CHUNK, F.col("_n_")) - 1)
    return (chunks.withColumn("_step_", F.explode(steps))
            .select(*columns, (F.col("_before_") + F.col("_first_") + F.col("_step_")).cast("long").alias("slot")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deals all documents to 24 shards by their id.

    Columns: doc_id, size (UTF-8 bytes and 8 more), text_crc32, law (``key``: only the id and the
    number of shards decide), shard, slot (place within the shard), grown_shard (with 25 shards).
    """
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = docs.withColumns({"shard": shard_of(F.col("doc_id"), SHARDS), "grown_shard": shard_of(F.col("doc_id"), SHARDS + 1)})
    return numbered(materialise(placed), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
