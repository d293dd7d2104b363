"""What the answers to a run's requests mean for its work units, and what that changes in the source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versync.functions.keys import guid
from versync.model import FAILED, SKIPPED, SUPERSEDED, SUPERSEDED_MESSAGE, SYNCED, UNCHANGED, EntitySpec
from versync.operators.delivery import WRITE_STEPS, classify_responses, latest_per


def accepted_writes(answers: DataFrame) -> DataFrame:
    """Each unit version's answer that counts: of a create after a missed update, else of the only write.

    Columns: send_idd, step, outcome, new_id, reason, status_code and body.
    """
    writes = answers.where(F.col("step").isin(*WRITE_STEPS))
    judged = classify_responses(writes).select("response_id", "idd", "step", "outcome", "target_id", "reason")
    both = judged.join(writes.select("response_id", "idd", "step", "status_code", "body", "received_at"), ["response_id", "idd", "step"])
    found = latest_per(both.withColumn("again", F.col("step") == "create"), ["idd"], ["again", "received_at", "response_id"],
                       ["step", "outcome", "target_id", "reason", "status_code", "body"])
    return found.withColumnsRenamed({"idd": "send_idd", "target_id": "new_id"})


def unit_outcomes(units: DataFrame, spec: EntitySpec, writes: DataFrame, follow_ups: DataFrame | None = None,
                  update_needs_id: bool = True) -> DataFrame:
    """The outcome of each unit that has one: unit, send_idd, action, row_key, group_keys, status, failed_check,
    message, target_id.

    A unit that failed a local check takes the check's status, unless it was sent all the same: then the check
    counts after an accepted write.  A failed follow-up step fails its unit, which keeps the id it got.
    Units that wait for an answer have no outcome; those that a check leaves as they are, are UNCHANGED.
    """
    sent = units.join(writes, "send_idd", "left")
    if follow_ups is None:
        sent = sent.withColumn("_late", F.lit(None).cast("string"))
    else:
        failed = classify_responses(follow_ups.where(F.col("step") != "address")).where("outcome = 'failure'")
        sent = sent.join(failed.groupBy(F.col("idd").alias("send_idd")).agg(F.min_by("reason", "response_id").alias("_late")), "send_idd", "left")
    answered = F.col("outcome").isNotNull()
    accepted = F.col("outcome") == "success"
    if not update_needs_id:
        accepted = F.when(F.col("step") == "update", F.col("status_code") < 300).otherwise(accepted)
    known = F.col("target_id").cast("bigint")
    new = F.when(accepted & (F.col("step") == "create") | F.lit(update_needs_id), F.col("new_id"))
    check = F.col("check.status")
    status = (F.when(answered & ~accepted, F.lit(FAILED)).when(check.isNotNull(), check)
              .when(accepted & F.col("_late").isNull(), F.lit(SYNCED)).when(answered, F.lit(FAILED)))
    message = (F.when(answered & ~accepted, F.col("reason"))
               .when(check == SKIPPED, F.concat(F.lit("Missing mapping: "), F.col("check.failed_check")))
               .when(check.isNotNull(), F.concat(F.lit("Failed check: "), F.col("check.failed_check"))).otherwise(F.col("_late")))
    return sent.select(
        F.col(spec.unit_column).alias("unit"), "send_idd", "action", guid(spec.row_key).alias("row_key"), "group_keys",
        status.alias("status"), F.when(check == status, F.col("check.failed_check")).alias("failed_check"), message.alias("message"),
        F.coalesce(new, known).alias("target_id"),
    ).where("status IS NOT NULL")


def write_back(table: DataFrame, spec: EntitySpec, outcomes: DataFrame) -> DataFrame:
    """The rows of a source table that outcomes change: ``idd``, status, message and target id.

    SYNCED and FAILED set the status, message and id of the rows with the sent row key, and mark the unit's
    other row keys SUPERSEDED, whose ids stay; SKIPPED marks the sent row key alone.  Where units share a row
    key, they are written in the order of their keys.  UNCHANGED units write nothing.
    """
    outcomes = outcomes.where(F.col("status") != UNCHANGED)
    keys = F.when(F.col("status") == SKIPPED, F.array("row_key")).otherwise(F.array_union(F.array("row_key"), "group_keys"))
    marks = outcomes.select("unit", "status", "message", "target_id", "row_key", F.explode(F.array_distinct(keys)).alias("_rk"))
    own = F.col("_rk") == F.col("row_key")
    order = F.struct("unit")
    last = F.max_by(F.struct(F.when(own, F.col("status")).otherwise(F.lit(SUPERSEDED)).alias("status"),
                             F.when(own, F.col("message")).otherwise(F.lit(SUPERSEDED_MESSAGE)).alias("message")), order)
    # Only a sent row's id is written; it may be written as NULL.
    ident = F.max_by(F.struct("target_id"), F.when(own & (F.col("status") != SKIPPED), order))
    marked = marks.where("_rk IS NOT NULL").groupBy("_rk").agg(last.alias("_mark"), ident.alias("_id"))
    kind = dict(table.dtypes)[spec.target_id]
    return table.join(marked, guid(spec.row_key) == F.col("_rk")).select(
        spec.version, F.col("_mark.status").alias(spec.status), F.col("_mark.message").alias(spec.message),
        F.when(F.col("_id").isNotNull(), F.col("_id.target_id").cast(kind)).otherwise(F.col(spec.target_id)).alias(spec.target_id),
    ).dropDuplicates([spec.version])
