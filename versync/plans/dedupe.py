"""Jobs for member de-duplication and the contact plan that follows it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.model import MEMBERS
from versync.operators import dedupe as ops
from versync.operators.mappings import Settings
from versync.operators.common import cut_lineage
from versync.operators.versions import plan_work_units
from versync.sources.tables import Tables


def _activity(t: Tables) -> DataFrame:
    return ops.invoice_activity(t["invoice_hed"], t["service_invoice"])


def invoice_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Every store and service invoice as a (member key, invoice time) activity row."""
    return _activity(Tables(spark, folder)).select("member_key", "issued_at", "source", "idd")


INVOICE_ACTIVITY_SQL = """
SELECT PersonVID AS member_key, CAST(IssueDate AS TIMESTAMP) AS issued_at, 'invoice_hed' AS source, idd FROM invoice_hed
UNION ALL
SELECT personid, CAST(IssueDate AS TIMESTAMP), 'service_invoice', idd FROM service_invoice
"""

_ACTIVITY_SQL = """
activity AS (
  SELECT lower(k) AS mk, max(t) AS last_activity FROM (
    SELECT PersonVID AS k, CAST(IssueDate AS TIMESTAMP) AS t FROM invoice_hed
    UNION ALL SELECT personid, CAST(IssueDate AS TIMESTAMP) FROM service_invoice
  ) WHERE k IS NOT NULL AND t IS NOT NULL GROUP BY lower(k)
)"""


def last_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Every membership row with the time of its latest invoice over both invoice tables."""
    t = Tables(spark, folder)
    return ops.last_activity(t["membership"], _activity(t))


LAST_ACTIVITY_SQL = f"""
WITH {_ACTIVITY_SQL}
SELECT m.idd, lower(m.memberVId) AS member_vid, a.last_activity
FROM membership m LEFT JOIN activity a ON lower(m.memberVId) = a.mk
"""


def mark_phone_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One de-duplication pass on mobile phone: the member rows that lose become SKIPPED."""
    t = Tables(spark, folder)
    members = t["membership"]
    latest = ops.activity_by_member(_activity(t))
    marked = ops.mark_duplicates(members, latest, ops.PHONE)
    return members.join(marked, "idd", "left_semi").select(
        "idd", "memberVId", F.lit(ops.SKIPPED).alias("fetchStatus"), F.lit(ops.MESSAGES["phone"]).alias("fetchMessage")
    )


def _pass_sql(source: str, column: str) -> str:
    return f"""
SELECT lower(memberVId) AS lk FROM (
  SELECT c.idd, c.memberVId,
         row_number() OVER (PARTITION BY rtrim(c.{column}, ' ')
                            ORDER BY a.last_activity DESC NULLS LAST, c.idd DESC) AS rn
  FROM {source} c LEFT JOIN activity a ON lower(c.memberVId) = a.mk
  WHERE c.fetchStatus IS NULL AND rtrim(c.{column}, ' ') <> ''
) WHERE rn > 1 AND memberVId IS NOT NULL"""


MARK_PHONE_DUPLICATES_SQL = f"""
WITH {_ACTIVITY_SQL},
losers AS ({_pass_sql('membership', 'MobilePhoneNumber1')})
SELECT idd, memberVId, 'SKIPPED' AS fetchStatus, '{ops.MESSAGES['phone']}' AS fetchMessage
FROM membership WHERE lower(memberVId) IN (SELECT lk FROM losers)
"""


def dedupe_members(spark: SparkSession, folder: str) -> DataFrame:
    """Phone pass, then national-code pass: every marked member row with its pass and message."""
    t = Tables(spark, folder)
    return ops.dedupe_members(t["membership"], _activity(t))


DEDUPE_MEMBERS_SQL = f"""
WITH {_ACTIVITY_SQL},
losers1 AS ({_pass_sql('membership', 'MobilePhoneNumber1')}),
after1 AS (
  SELECT * REPLACE (CASE WHEN lower(memberVId) IN (SELECT lk FROM losers1) THEN 'SKIPPED' ELSE fetchStatus END AS fetchStatus)
  FROM membership
),
losers2 AS ({_pass_sql('after1', 'CodeMelli')}),
marks AS (
  SELECT idd, memberVId,
         CASE WHEN lower(memberVId) IN (SELECT lk FROM losers2) THEN 'national_code' ELSE 'phone' END AS pass
  FROM membership
  WHERE lower(memberVId) IN (SELECT lk FROM losers1) OR lower(memberVId) IN (SELECT lk FROM losers2)
)
SELECT idd, memberVId, pass, 'SKIPPED' AS fetchStatus,
       CASE WHEN pass = 'phone' THEN '{ops.MESSAGES['phone']}' ELSE '{ops.MESSAGES['national_code']}' END AS fetchMessage
FROM marks
"""


def member_plan_after_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Contact work units after de-duplication, flagging units whose send row is a marked duplicate."""
    t = Tables(spark, folder)
    members = t["membership"]
    marks = cut_lineage(ops.dedupe_members(members, _activity(t)))
    marked = ops.with_marks(members, marks.select("idd"), ops.SKIPPED)
    floor = Settings.read(t["code_mapping"]).floor("membership")
    units = plan_work_units(marked, MEMBERS, floor)
    flags = marks.select(F.col("idd").alias("send_idd"), F.lit(True).alias("send_is_duplicate"))
    return units.join(flags, "send_idd", "left").select(
        "person_vid", "action", "target_id", "send_idd", "group_keys",
        F.coalesce("send_is_duplicate", F.lit(False)).alias("send_is_duplicate"),
    )


def _member_plan_after_dedupe_sql() -> str:
    from versync.plans.versions import plan_units_sql

    marks = DEDUPE_MEMBERS_SQL
    plan = plan_units_sql("membership", "personVId", "memberVId", "memberAid", "person_vid", "INTEGER",
                          source="marked_members")
    return f"""
WITH marks AS ({marks}),
marked_members AS (
  SELECT m.* REPLACE (CASE WHEN k.idd IS NOT NULL THEN 'SKIPPED' ELSE m.fetchStatus END AS fetchStatus)
  FROM membership m LEFT JOIN marks k ON k.idd = m.idd
),
units AS ({plan})
SELECT u.*, EXISTS (SELECT 1 FROM marks k WHERE k.idd = u.send_idd) AS send_is_duplicate FROM units u
"""


MEMBER_PLAN_AFTER_DEDUPE_SQL = _member_plan_after_dedupe_sql()


def run_deduplication(spark: SparkSession, folder: str, out_dir: str) -> dict[str, int]:
    """The de-duplication job with its side effects: marks written back, run log appended.

    Writes the marked rows to ``<out_dir>/marks``, the membership table with
    the marks applied to ``<out_dir>/membership`` and the run log with a
    STARTED and a SUCCESS row to ``<out_dir>/sync_log``.  Returns the count
    of each pass and their sum.
    """
    import datetime as dt

    from versync.operators.state import apply_changes
    from versync.sources.sinks import run_log_rows

    started = dt.datetime.now(dt.timezone.utc)
    t = Tables(spark, folder)
    schema = "job_id STRING, status STRING, message STRING, details STRING"
    try:
        marks = ops.dedupe_members(t["membership"], _activity(t))
        marks.write.mode("errorifexists").parquet(f"{out_dir}/marks")
        stored = spark.read.parquet(f"{out_dir}/marks")
        apply_changes(t["membership"], stored.select("idd", "fetchStatus", "fetchMessage")).write.mode(
            "errorifexists").parquet(f"{out_dir}/membership")
        counts = stored.groupBy().agg(
            F.count_if(F.col("pass") == "phone").alias("phone"),
            F.count_if(F.col("pass") == "national_code").alias("national_code"),
        ).first()
    except Exception as error:
        failed = spark.createDataFrame(
            [("deduplicate_members", "FAILURE", f"Job failed: {type(error).__name__}", None)], schema)
        run_log_rows(t["sync_log"], failed, started, dt.datetime.now(dt.timezone.utc)).write.mode(
            "errorifexists").parquet(f"{out_dir}/sync_log")
        raise
    phone, national = int(counts["phone"]), int(counts["national_code"])
    summary = spark.createDataFrame(
        [("deduplicate_members", "SUCCESS", f"Marked {phone + national} duplicates",
          f'{{"phone": {phone}, "national_code": {national}, "total": {phone + national}}}')],
        schema,
    )
    run_log_rows(t["sync_log"], summary, started, dt.datetime.now(dt.timezone.utc)).write.mode(
        "errorifexists").parquet(f"{out_dir}/sync_log")
    return {"phone": phone, "national_code": national, "total": phone + national}
