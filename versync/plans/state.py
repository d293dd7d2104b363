"""Jobs that change sync state: outcome write-back and the manual repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.model import MEMBERS, SOURCE_SPECS, STORE_INVOICES
from versync.operators import state as ops
from versync.operators.delivery import classify_responses
from versync.plans.delivery import CLASSIFY_RESPONSES_SQL
from versync.sources.sinks import stage_folder
from versync.sources.store import TableStore
from versync.sources.tables import Tables


def member_outcomes(responses: DataFrame) -> DataFrame:
    """Classified answers to contact create and update requests."""
    return classify_responses(responses).filter(
        (F.col("entity") == "membership") & F.col("step").isin("create", "update")
    )


def apply_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Contact outcomes written back: changed membership rows with status, message and target id."""
    t = Tables(spark, folder)
    return ops.apply_outcomes(t["membership"], MEMBERS, member_outcomes(t["crm_response"]))


APPLY_OUTCOMES_SQL = f"""
WITH c AS ({CLASSIFY_RESPONSES_SQL}),
o AS (SELECT c.*, r.received_at FROM c JOIN crm_response r USING (response_id)
      WHERE c.entity = 'membership' AND c.step IN ('create', 'update')),
keyed AS (SELECT DISTINCT lower(memberVId) AS rk, lower(personVId) AS ek FROM membership
          WHERE memberVId IS NOT NULL AND personVId IS NOT NULL),
latest AS (
  SELECT k.ek, o.row_key, o.outcome, o.target_id, o.reason FROM o JOIN keyed k ON o.row_key = k.rk
  QUALIFY row_number() OVER (PARTITION BY k.ek ORDER BY o.received_at DESC, o.response_id DESC) = 1
),
known AS (
  SELECT lower(personVId) AS ek, memberAid AS known FROM membership
  WHERE personVId IS NOT NULL AND memberAid IS NOT NULL AND memberAid NOT IN (0, 1)
  QUALIFY row_number() OVER (PARTITION BY lower(personVId) ORDER BY idd DESC) = 1
)
SELECT m.idd,
       CASE WHEN lower(m.memberVId) = l.row_key THEN (CASE WHEN l.outcome = 'success' THEN 'SYNCED' ELSE 'FAILED' END)
            ELSE 'SUPERSEDED' END AS fetchStatus,
       CASE WHEN lower(m.memberVId) = l.row_key THEN (CASE WHEN l.outcome = 'success' THEN NULL ELSE l.reason END)
            ELSE 'Superseded by a newer entry' END AS fetchMessage,
       CAST(CASE WHEN lower(m.memberVId) = l.row_key THEN (CASE WHEN l.outcome = 'success' THEN l.target_id ELSE k.known END)
            ELSE m.memberAid END AS INTEGER) AS memberAid
FROM membership m JOIN latest l ON lower(m.personVId) = l.ek
LEFT JOIN known k ON k.ek = l.ek
"""


def retry_failed(spark: SparkSession, folder: str) -> DataFrame:
    """Every FAILED store invoice header row reset to pending."""
    return ops.retry_failed(Tables(spark, folder)["invoice_hed"], STORE_INVOICES)


RETRY_FAILED_SQL = f"""
SELECT idd, NULL::VARCHAR AS fetchStatus, '{ops.RETRY_ALL}' AS fetchMessage FROM invoice_hed
WHERE upper(rtrim(fetchStatus, ' ')) = 'FAILED'
"""


def ignore_skipped(spark: SparkSession, folder: str) -> DataFrame:
    """Every SKIPPED membership row marked IGNORED."""
    return ops.ignore_skipped(Tables(spark, folder)["membership"], MEMBERS)


IGNORE_SKIPPED_SQL = f"""
SELECT idd, 'IGNORED' AS fetchStatus, '{ops.IGNORE_ALL}' AS fetchMessage FROM membership
WHERE upper(rtrim(fetchStatus, ' ')) = 'SKIPPED'
"""


def write_sync_state(spark: SparkSession, folder: str) -> DataFrame:
    """Sends all failures back to pending and ignores all skips; reports how many rows each write changed.

    The changed rows of every source table are stored in a store over ``folder``.
    """
    store = TableStore.over(spark, folder, stage_folder(spark, "sync-state"))
    written = []
    for label, transition in (("retry_failed", ops.retry_failed), ("ignore_skipped", ops.ignore_skipped)):
        t = store.tables()
        seen = store.change({name: transition(t[name], spec) for name, spec in SOURCE_SPECS.items()})
        written += [(name, label, counts["rows"]) for name, counts in seen.items()]
    return spark.createDataFrame(written, "table STRING, write STRING, rows_changed BIGINT")


def _write_sync_state_sql() -> str:
    parts = []
    for name in SOURCE_SPECS:
        for label, status in (("retry_failed", "FAILED"), ("ignore_skipped", "SKIPPED")):
            parts.append(
                f"""SELECT '{name}' AS "table", '{label}' AS "write", """
                f"""count(*) FILTER (WHERE upper(rtrim(fetchStatus, ' ')) = '{status}')::BIGINT AS rows_changed FROM {name}"""
            )
    return "\nUNION ALL\n".join(parts)


WRITE_SYNC_STATE_SQL = _write_sync_state_sql()


def repair(spark: SparkSession, folder: str, table: str, action: str, out_dir: str,
           keys: DataFrame | None = None) -> int:
    """Runs one manual repair on a source table and writes the table's next state.

    ``action`` is ``retry_failed`` or ``ignore_skipped``; ``keys`` (one column
    ``key``) limits it to those row keys.  The changed rows go to
    ``<out_dir>/<table>-changes.parquet`` and the whole updated table to
    ``<out_dir>/<table>.parquet``, so the output folder can feed the next
    job; the number of changed rows is returned.
    """
    from versync.sources.sinks import write_next_state

    spec = SOURCE_SPECS[table]
    df = Tables(spark, folder)[table]
    transition = {"retry_failed": ops.retry_failed, "ignore_skipped": ops.ignore_skipped}[action]
    return write_next_state(spark, df, transition(df, spec, keys), out_dir, table)


def write_contact_outcomes(spark: SparkSession, folder: str, out_dir: str) -> int:
    """Writes the contact outcomes back: changed membership rows and the membership table's next state.

    Applying the same answers to the written table changes nothing more.
    """
    from versync.sources.sinks import write_next_state

    t = Tables(spark, folder)
    changes = ops.apply_outcomes(t["membership"], MEMBERS, member_outcomes(t["crm_response"]))
    return write_next_state(spark, t["membership"], changes, out_dir, "membership")
