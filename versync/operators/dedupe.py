"""Member de-duplication by recent invoice activity.

Unsynced member rows that share a mobile phone (then a national id) are
ranked by their latest invoice; every row but the best of each group is
marked SKIPPED.  The best row per group comes from one aggregation and the
losers are the remaining candidates, found by an anti join on ``idd`` — so
a placeholder phone shared by millions of rows never becomes a skewed join
key or a sorted window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versync.functions.keys import guid
from versync.operators.common import cut_lineage

PHONE = "MobilePhoneNumber1"
NATIONAL_CODE = "CodeMelli"
SKIPPED = "SKIPPED"
MESSAGES = {
    "phone": "Skipped: Marked as a duplicate. A different record with the same phone number has more recent invoice activity.",
    "national_code": "Skipped: Marked as a duplicate. A different record with the same national code has more recent invoice activity.",
}


def invoice_activity(store_headers: DataFrame, service_invoices: DataFrame) -> DataFrame:
    """Every invoice of both tables as (member_key, issued_at, source, idd); nothing filtered."""
    store = store_headers.select(
        F.col("PersonVID").alias("member_key"),
        F.col("IssueDate").cast("timestamp_ntz").alias("issued_at"),
        F.lit("invoice_hed").alias("source"),
        F.col("idd").cast("bigint").alias("idd"),
    )
    service = service_invoices.select(
        F.col("personid").alias("member_key"),
        F.col("IssueDate").cast("timestamp_ntz").alias("issued_at"),
        F.lit("service_invoice").alias("source"),
        F.col("idd").cast("bigint").alias("idd"),
    )
    return store.unionByName(service)


def activity_by_member(activity: DataFrame) -> DataFrame:
    """Latest invoice time per member key (lower-cased), NULL times ignored.

    Partial aggregation folds a member referred to by many invoices (a
    walk-in guest) before the shuffle.
    """
    return (
        activity.filter(F.col("member_key").isNotNull() & F.col("issued_at").isNotNull())
        .groupBy(guid("member_key").alias("_member"))
        .agg(F.max("issued_at").alias("last_activity"))
    )


def last_activity(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Every member row with the time of its latest invoice (NULL when none)."""
    latest = activity_by_member(activity)
    return (
        members.select("idd", guid("memberVId").alias("member_vid"))
        .join(latest, F.col("member_vid") == F.col("_member"), "left")
        .select("idd", "member_vid", "last_activity")
    )


def member_rows(members: DataFrame, latest: DataFrame) -> DataFrame:
    """The narrow member columns de-duplication reads, each row with its latest activity."""
    return members.select(
        "idd", "memberVId", guid("memberVId").alias("_member"), "fetchStatus", PHONE, NATIONAL_CODE
    ).join(latest, "_member", "left")


def _losing_rows(rows: DataFrame, match_col: str, exclude: DataFrame | None = None) -> DataFrame:
    """The ``idd`` of every row that shares a ``memberVId`` with a loser of one pass."""
    match = F.rtrim(F.col(match_col))
    candidates = rows.filter(F.col("fetchStatus").isNull() & match.isNotNull() & (match != ""))
    if exclude is not None:
        candidates = candidates.join(exclude, "idd", "left_anti")
    candidates = candidates.withColumn("_match", match)
    rank_key = F.struct(F.col("last_activity").isNotNull(), F.col("last_activity"), F.col("idd"))
    winners = candidates.groupBy("_match").agg(F.max(rank_key).getField("idd").alias("idd"))
    losers = candidates.join(winners, "idd", "left_anti")
    loser_keys = losers.filter(F.col("_member").isNotNull()).select("_member").distinct()
    return rows.join(loser_keys, "_member", "left_semi").select("idd")


def mark_duplicates(members: DataFrame, latest: DataFrame, match_col: str) -> DataFrame:
    """One de-duplication pass: the ``idd`` of every member row that loses.

    Candidates have status NULL and a non-empty match value (trailing spaces
    dropped, otherwise exact).  Per match value the row with the latest
    activity (NULL last), then the highest ``idd``, wins; every row sharing a
    loser's ``memberVId`` is marked.  ``latest`` comes from
    :func:`activity_by_member`.
    """
    return _losing_rows(member_rows(members, latest), match_col)


def with_marks(members: DataFrame, marked: DataFrame, status: str = SKIPPED, message: str | None = None) -> DataFrame:
    """Members with the marked rows' status (and message) replaced."""
    flag = marked.select("idd", F.lit(True).alias("_marked")).dropDuplicates(["idd"])
    out = members.join(flag, "idd", "left")
    hit = F.coalesce(F.col("_marked"), F.lit(False))
    out = out.withColumn("fetchStatus", F.when(hit, F.lit(status)).otherwise(F.col("fetchStatus")))
    if message is not None:
        out = out.withColumn("fetchMessage", F.when(hit, F.lit(message)).otherwise(F.col("fetchMessage")))
    return out.drop("_marked")


def dedupe_members(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Phone pass, then national-code pass over the rows still unsynced.

    Returns one row per marked member row: ``idd``, ``memberVId``, ``pass``
    (the later pass wins), ``fetchStatus`` and ``fetchMessage``.  Not a
    transitive closure: each pass groups on its own column.  The narrow
    member rows with their activity are checkpointed once, so both passes
    read that copy instead of rescanning the members and invoices.
    """
    rows = cut_lineage(member_rows(members, activity_by_member(activity)))
    phone = cut_lineage(_losing_rows(rows, PHONE))
    national = _losing_rows(rows, NATIONAL_CODE, exclude=phone)
    marks = phone.withColumn("pass", F.lit("phone")).unionByName(national.withColumn("pass", F.lit("national_code")))
    order = F.when(F.col("pass") == "phone", 1).otherwise(2)
    last = marks.groupBy("idd").agg(F.max_by("pass", order).alias("pass"))
    message = F.when(F.col("pass") == "phone", F.lit(MESSAGES["phone"])).otherwise(F.lit(MESSAGES["national_code"]))
    return rows.join(last, "idd", "inner").select(
        "idd",
        "memberVId",
        "pass",
        F.lit(SKIPPED).alias("fetchStatus"),
        message.alias("fetchMessage"),
    )
