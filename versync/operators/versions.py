"""Versioned-table operators: filters, newest versions, version floors and work units.

A source table appends a row per edit; ``idd`` orders the versions and an
entity key groups them.  Work planning collapses each entity's versions in
one aggregation (partial aggregation runs before the shuffle, so a hot
entity costs one row per map task) instead of sorting whole groups.
"""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versync.functions.keys import (
    guid,
    integer_text,
    is_exactly_pending,
    is_pending,
    loose,
    usable_target,
)
from versync.model import EntitySpec
from versync.operators.common import newest


def live_rows(df: DataFrame, delete_col: str = "isDelete") -> DataFrame:
    """Rows not soft-deleted: the delete flag IS NULL (a stored false counts as deleted)."""
    return df.filter(F.col(delete_col).isNull())


def pending_rows(df: DataFrame, status: str = "fetchStatus") -> DataFrame:
    """Rows still waiting to sync: status NULL or SKIPPED (case and trailing spaces ignored)."""
    return df.filter(is_pending(status))


def latest_version(df: DataFrame, key: str, cols: list[str], key_name: str = "key",
                   version: str = "idd") -> DataFrame:
    """The newest row per key (compared lower-cased; NULL keys form one group)."""
    return newest(df, guid(key), version, [version, *cols], key_name)


def pending_groups(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """All versions of every entity that has a pending version; NULL keys never match."""
    key = guid(spec.entity_key)
    pending_keys = df.filter(is_pending(spec.status) & key.isNotNull()).select(key.alias("_pk")).distinct()
    return df.join(pending_keys, key == F.col("_pk"), "left_semi")


def apply_version_floor(df: DataFrame, floor: int | None, version: str = "idd") -> DataFrame:
    """Rows at or above the floor (inclusive); no floor keeps all rows.  A literal, so it reaches the scan."""
    return df if floor is None else df.filter(F.col(version) >= F.lit(floor))


def floor_report(tables: dict[str, DataFrame], floors: dict[str, int | None]) -> DataFrame:
    """Per table: the floor, all rows and the rows at or above the floor."""
    parts = []
    for table, df in tables.items():
        floor = floors.get(table)
        kept = F.count(F.lit(1)) if floor is None else F.count_if(F.col("idd") >= F.lit(floor))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows_in"), kept.alias("rows_kept")).select(
                F.lit(table).alias("table"),
                F.lit(floor).cast("bigint").alias("floor"),
                F.col("rows_in").cast("bigint"),
                F.col("rows_kept").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def target_value(df: DataFrame, spec: EntitySpec) -> Column:
    """The stored target id as a number (text ids are read as trimmed signed integers)."""
    if spec.target_is_text and dict(df.dtypes).get(spec.target_id) == "string":
        return integer_text(spec.target_id, spec.target_type)
    return F.col(spec.target_id).cast(spec.target_type)


def plan_work_units(df: DataFrame, spec: EntitySpec, floor: int | None = None,
                    extra: dict[str, Column] | None = None) -> DataFrame:
    """Collapses each entity's versions into one CREATE or UPDATE work unit.

    Per entity (key lower-cased; NULL keys form no unit): planned when any
    row is pending and a row is at or above the floor; the send row is the
    newest visible row whose status is NULL or exactly 'SKIPPED'; the target
    id is the newest visible usable one (not NULL, 0 or 1); ``group_keys``
    are the visible row keys.  One aggregation, no batch limit.
    """
    key = guid(spec.entity_key)
    visible = F.lit(True) if floor is None else F.col(spec.version) >= F.lit(floor)
    target = target_value(df, spec)
    aggs = [
        F.max(is_pending(spec.status)).alias("_any_pending"),
        F.max(F.when(visible & is_exactly_pending(spec.status), F.col(spec.version))).alias("send_idd"),
        F.max_by(target, F.when(visible & usable_target(target), F.col(spec.version))).alias("target_id"),
        F.array_sort(F.collect_set(F.when(visible, guid(spec.row_key)))).alias("group_keys"),
    ]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    units = (
        df.filter(key.isNotNull())
        .groupBy(key.alias(spec.unit_column))
        .agg(*aggs)
        .filter(F.col("_any_pending") & F.col("send_idd").isNotNull())
    )
    action = F.when(F.col("target_id").isNotNull(), F.lit("UPDATE")).otherwise(F.lit("CREATE"))
    return units.select(
        spec.unit_column,
        action.alias("action"),
        F.col("target_id").cast(spec.target_type).alias("target_id"),
        F.col("send_idd").cast("bigint").alias("send_idd"),
        "group_keys",
        *(extra or {}).keys(),
    )


def with_send_rows(units: DataFrame, df: DataFrame, cols: list[str], version: str = "idd") -> DataFrame:
    """Joins each work unit to the columns of its send row (one row per ``idd``)."""
    rows = df.select(F.col(version).alias("send_idd"), *cols).dropDuplicates(["send_idd"])
    return units.join(rows, "send_idd", "left")


def next_batch(df: DataFrame, spec: EntitySpec, floor: int | None = None, n: int = 200) -> DataFrame:
    """The first ``n`` pending entity keys in key order, as one sync run would take them.

    A key qualifies when some row is pending and some row is at or above the
    floor.  The batch is a top-k, so only ``n`` keys per task reach the final
    sort.
    """
    key = guid(spec.entity_key)
    visible = F.lit(True) if floor is None else F.col(spec.version) >= F.lit(floor)
    keys = (
        df.filter(key.isNotNull())
        .groupBy(key.alias(spec.unit_column))
        .agg(F.max(is_pending(spec.status)).alias("_p"), F.max(visible).alias("_v"))
        .filter(F.col("_p") & F.col("_v"))
        .select(spec.unit_column)
    )
    top = keys.orderBy(spec.unit_column).limit(n)
    # Ranking a bounded batch of at most n rows.
    from pyspark.sql import Window

    return top.withColumn("rank", F.row_number().over(Window.orderBy(spec.unit_column)).cast("int"))


def _criterion(name: str, value: Any) -> Column:
    if name.endswith("__in"):
        field = F.col(name[:-4])
        if not isinstance(value, (list, tuple)) or len(value) == 0:
            return F.lit(False)
        if all(isinstance(v, str) for v in value):
            return loose(field).isin(*[v.rstrip(" ").lower() for v in value])
        return field.isin(*value)
    if name.endswith("__ne"):
        field = F.col(name[:-4])
        if isinstance(value, str):
            return loose(field) != value.rstrip(" ").lower()
        return field != F.lit(value)
    field = F.col(name)
    if value is None or value is False:
        return field.isNull()
    if value is True:
        return field == F.lit(True)
    if isinstance(value, str):
        return loose(field) == value.rstrip(" ").lower()
    return field == F.lit(value)


def filter_rows(df: DataFrame, criteria: dict[str, Any], order_by: str | None = "idd",
                descending: bool = True, limit: int | None = None) -> DataFrame:
    """Rows matching an AND of criteria.

    ``col: value`` is equality (text ignores case and trailing spaces);
    ``None`` and ``False`` mean IS NULL; ``col__in: [...]`` is list membership
    (an empty or non-list value matches nothing); ``col__ne: value`` is
    inequality, which also drops NULLs.
    """
    cond = reduce(lambda a, b: a & b, [_criterion(k, v) for k, v in criteria.items()], F.lit(True))
    out = df.filter(cond)
    if order_by:
        out = out.orderBy(F.col(order_by).desc() if descending else F.col(order_by).asc())
    if limit is not None:
        out = out.limit(limit)
    return out


def lookup_by_key(df: DataFrame, keys: DataFrame, row_key: str, cols: list[str],
                  version: str = "idd") -> DataFrame:
    """The newest row holding each requested key (keys compared lower-cased).

    ``keys`` has one column ``key``; keys without a match are absent.
    """
    wanted = keys.filter(F.col("key").isNotNull()).select(F.lower("key").alias("key")).distinct()
    matches = df.withColumn("key", guid(row_key)).join(wanted, "key", "left_semi")
    return newest(matches, "key", version, [version, *cols], "key")
