"""Sync-state transitions: writing outcomes back, retrying failures, ignoring skips.

Parquet tables are not updated in place: a transition returns the changed
rows (and :func:`apply_changes` the whole new table), which the caller
writes to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versync.functions.keys import guid, status_is, usable_target
from versync.model import SUPERSEDED_MESSAGE, EntitySpec

RETRY_ALL = "Retrying all as per user request"
RETRY_KEYS = "Retrying as per user request"
IGNORE_ALL = "Manually ignored all by user"
IGNORE_KEYS = "Manually ignored by user"


def _transition(df: DataFrame, spec: EntitySpec, from_status: str, to_status: str | None, message: str,
                keys: DataFrame | None) -> DataFrame:
    rows = df.filter(status_is(spec.status, from_status))
    if keys is not None:
        wanted = keys.select(F.lower(F.col("key")).alias("_key")).distinct()
        rows = rows.join(wanted, guid(spec.row_key) == F.col("_key"), "left_semi")
    return rows.select(
        spec.version,
        F.lit(to_status).cast("string").alias(spec.status),
        F.lit(message).alias(spec.message),
    )


def retry_failed(df: DataFrame, spec: EntitySpec, keys: DataFrame | None = None) -> DataFrame:
    """FAILED rows back to pending (status NULL): all of them, or those with the given row keys."""
    return _transition(df, spec, "FAILED", None, RETRY_ALL if keys is None else RETRY_KEYS, keys)


def ignore_skipped(df: DataFrame, spec: EntitySpec, keys: DataFrame | None = None) -> DataFrame:
    """SKIPPED rows to IGNORED, so no run sends them again: all of them, or those with the given row keys."""
    return _transition(df, spec, "SKIPPED", "IGNORED", IGNORE_ALL if keys is None else IGNORE_KEYS, keys)


def apply_changes(df: DataFrame, changes: DataFrame, version: str = "idd") -> DataFrame:
    """The whole table with the changed columns of ``changes`` (keyed by ``idd``) laid over it."""
    cols = [c for c in changes.columns if c != version]
    renamed = changes.select(version, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_changed"))
    out = df.join(renamed, version, "left")
    hit = F.coalesce(F.col("_changed"), F.lit(False))
    for c in cols:
        out = out.withColumn(c, F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)))
    return out.select(*df.columns)


def apply_outcomes(df: DataFrame, spec: EntitySpec, outcomes: DataFrame) -> DataFrame:
    """Writes classified outcomes back to the entity's rows.

    ``outcomes`` has ``row_key`` (lower-cased), ``outcome``, ``target_id``,
    ``reason``, ``received_at`` and ``response_id``.  Per entity only the
    latest answer applies: rows with the answered row key get SYNCED and the
    new id, or FAILED and the entity's known id (a failure that still carries
    a new id, such as a failed confirmation of an accepted invoice, keeps
    it, so a retry updates); the entity's other rows become SUPERSEDED with
    their ids intact.  Returns the changed rows:
    ``idd``, status, message and target id.
    """
    ent = guid(spec.entity_key)
    keyed = df.select(guid(spec.row_key).alias("_rk"), ent.alias("_ek")).filter(
        F.col("_rk").isNotNull() & F.col("_ek").isNotNull()
    ).distinct()
    answers = outcomes.join(keyed, outcomes["row_key"] == keyed["_rk"], "inner")
    latest = answers.groupBy("_ek").agg(
        F.max_by(F.struct("row_key", "outcome", "target_id", "reason"), F.struct("received_at", "response_id")).alias("_a")
    )
    from versync.operators.versions import target_value

    target = target_value(df, spec)
    stored_type = dict(df.dtypes)[spec.target_id]
    known = df.groupBy(ent.alias("_ek")).agg(
        F.max_by(target, F.when(usable_target(target), F.col(spec.version))).alias("_known")
    )
    rows = df.withColumn("_ek", ent).join(latest, "_ek", "inner").join(known, "_ek", "left")
    processed = guid(spec.row_key) == F.col("_a.row_key")
    success = F.col("_a.outcome") == "success"
    status: Column = (
        F.when(processed & success, F.lit("SYNCED")).when(processed, F.lit("FAILED")).otherwise(F.lit("SUPERSEDED"))
    )
    message = F.when(processed & success, F.lit(None).cast("string")).when(processed, F.col("_a.reason")).otherwise(
        F.lit(SUPERSEDED_MESSAGE)
    )
    new_target = (
        F.when(processed & success, F.col("_a.target_id"))
        .when(processed, F.coalesce(F.col("_a.target_id"), F.col("_known")))
        .otherwise(target)
    )
    new_target = F.when(processed, new_target.cast(stored_type)).otherwise(F.col(spec.target_id))
    return rows.select(
        spec.version, status.alias(spec.status), message.alias(spec.message), new_target.alias(spec.target_id)
    )
