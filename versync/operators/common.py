"""Helpers shared by the operators: bounded broadcasts and top-1-per-key."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is shipped to every executor.  Code mappings,
# deal triggers and target listings are far below it; a larger side falls
# back to a shuffled join.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks ``df`` for broadcast only after counting it under ``limit`` rows.

    The count reads at most ``limit + 1`` rows, so the check stays cheap even
    when the side turns out to be large; then the join is left to a shuffle.
    It is made for every join, since a table can grow between two jobs.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def newest(df: DataFrame, key: Column | str, order: Column | str = "idd", cols: list[str] | None = None,
           key_name: str = "key") -> DataFrame:
    """The row with the highest ``order`` per ``key`` (one aggregation, partial before the shuffle).

    Returns ``key_name`` plus the requested columns of that row.  A hot key
    costs one row per map task before the shuffle, so skew does not pile up
    in one reducer.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    order_col = F.col(order) if isinstance(order, str) else order
    cols = cols or [c for c in df.columns]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), order_col).alias("_best")
    return df.groupBy(key_col.alias(key_name)).agg(best).select(key_name, "_best.*")


def pages(total: Column, per_page: int) -> Column:
    """Page count: total divided by the page size, rounded up."""
    return F.ceil(total / F.lit(per_page)).cast("int")


def page_of(rows: DataFrame, order: list[Column], page: int, per_page: int,
            total_name: str = "total", pages_name: str | None = "pages") -> DataFrame:
    """One page of ``rows`` in ``order`` plus the total row count (and page count).

    The page is a top-k (``TakeOrderedAndProject``) and the total a scalar
    subquery, so neither pulls the whole input into one task.
    """
    total = rows.agg(F.count(F.lit(1))).scalar()
    out = rows.orderBy(*order).offset((page - 1) * per_page).limit(per_page)
    out = out.withColumn(total_name, total.cast("bigint"))
    if pages_name:
        out = out.withColumn(pages_name, pages(F.col(total_name), per_page))
    return out


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` as a compressed table in the session's checkpoint folder.

    Later stages that use ``df`` more than once read the written copy, and of that only the columns they
    need, instead of recomputing (and rescanning) its whole plan; a lost executor costs only the work after
    it.  Without a checkpoint folder the DataFrame is returned as it is.
    """
    root = df.sparkSession.sparkContext.getCheckpointDir()
    if not root:
        return df
    path = f"{root}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
