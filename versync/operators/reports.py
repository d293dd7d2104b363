"""Inspection reports: status counts, pages of records, searches and the run log."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versync.functions.keys import guid, status_is
from versync.model import JOBS
from versync.operators.common import page_of

REPORTABLE_STATUSES = ("FAILED", "SKIPPED")

# Columns each table allows in a contains-search.
SEARCHABLE_COLUMNS = {
    "membership": ["personVId", "memberVId", "name", "lastname", "CodeMelli", "MobilePhoneNumber1", "fetchStatus",
                   "RecognitionMethods"],
    "services": ["serviceVid", "title", "code", "serviceGroup", "fetchStatus"],
    "invoice_hed": ["invoiceVID", "PersonVID", "CreatorUserVID", "OrganizationID", "Title", "fetchStatus"],
    "invoice_item": ["itemVID", "invoiceVID", "ProducVtID", "Title", "fetchStatus"],
    "service_invoice": ["id", "personid", "ProducVtID", "CreatorUser", "title", "ServiceTitle", "fetchStatus"],
    "receipt": ["vID", "personid", "fullname", "modeldaryaft", "BankName", "ChequeNumber", "fetchStatus"],
    "sync_log": ["job_id", "status", "message", "details"],
    "code_mapping": ["map_type", "source_id", "source_name", "target_id"],
}


def status_summary(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: entities by the status of their newest row, superseded rows and distinct entities.

    ``tables`` maps a name to (table, entity key).  One aggregation per
    entity, then one global aggregation; all NULL keys form one entity that
    is bucketed but not counted in ``total``.
    """
    parts = []
    for name, (df, key) in tables.items():
        per_entity = df.groupBy(guid(key).alias("_k")).agg(
            F.max_by("fetchStatus", "idd").alias("_newest"),
            F.count_if(status_is("fetchStatus", "SUPERSEDED")).alias("_sup"),
        )
        newest = F.col("_newest")
        parts.append(
            per_entity.agg(
                F.count("_k").alias("total"),
                F.count_if(status_is(newest, "SYNCED")).alias("synced"),
                F.count_if(newest.isNull()).alias("pending"),
                F.count_if(status_is(newest, "FAILED")).alias("failed"),
                F.count_if(status_is(newest, "SKIPPED")).alias("skipped"),
                F.coalesce(F.sum("_sup"), F.lit(0)).alias("superseded"),
            ).select(F.lit(name).alias("table"), *[F.col(c).cast("bigint") for c in
                                                   ("total", "synced", "pending", "failed", "skipped", "superseded")])
        )
    return reduce(DataFrame.unionByName, parts)


def _check_status(status: str) -> str:
    s = status.strip().upper()
    if s not in REPORTABLE_STATUSES:
        raise ValueError(f"status must be one of {REPORTABLE_STATUSES}, not {status!r}")
    return s


def rows_with_status(df: DataFrame, status: str) -> DataFrame:
    """Every row of any version whose status equals FAILED or SKIPPED (case and trailing spaces ignored)."""
    return df.filter(status_is("fetchStatus", _check_status(status)))


def records_by_status(df: DataFrame, status: str, page: int = 1, per_page: int = 15) -> DataFrame:
    """One page of FAILED or SKIPPED rows, newest first, with the total and page count."""
    return page_of(rows_with_status(df, status), [F.col("idd").desc()], page, per_page)


def search_table(df: DataFrame, table: str, column: str, value: str, page: int = 1, per_page: int = 20,
                 allowed: dict[str, list[str]] = SEARCHABLE_COLUMNS) -> DataFrame:
    """Contains-search on one allowed column cast to text, one page ordered by ``idd``.

    Case is ignored; '%' and '_' in the value match any run of characters
    and any one character.  Booleans are compared as 1 and 0.
    """
    if table not in allowed:
        raise ValueError(f"table {table!r} is not searchable")
    if column not in allowed[table]:
        raise ValueError(f"column {column!r} of {table!r} is not searchable")
    c = F.col(column)
    if dict(df.dtypes)[column] == "boolean":
        c = c.cast("int")
    text = c.cast("string")
    matches = df.filter(text.isNotNull() & text.ilike(f"%{value}%")).select("*", text.alias("_value"))
    order = "idd" if "idd" in df.columns else df.columns[0]
    return page_of(matches, [F.col(order).asc()], page, per_page)


def run_history(log: DataFrame, page: int = 1, per_page: int = 15) -> DataFrame:
    """One page of the run log, newest first, with the total and page count."""
    return page_of(log, [F.col("timestamp").desc(), F.col("id").desc()], page, per_page)


def last_run_status(log: DataFrame, jobs: tuple[str, ...] = JOBS) -> DataFrame:
    """The status of each job's newest log row, else UNKNOWN."""
    spark = log.sparkSession
    names = spark.createDataFrame([(j,) for j in jobs], "job_id STRING")
    newest = log.groupBy("job_id").agg(
        F.max_by(F.struct("status", "timestamp"), F.struct("timestamp", "id")).alias("_n")
    )
    return names.join(newest, "job_id", "left").select(
        "job_id",
        F.coalesce(F.col("_n.status"), F.lit("UNKNOWN")).alias("status"),
        F.col("_n.timestamp").alias("timestamp"),
    )


def localize_run_log(log: DataFrame, tz: str, as_of: dt.datetime) -> DataFrame:
    """Adds the display time in ``tz`` and the age in whole seconds at ``as_of`` (an aware instant)."""
    session_tz = log.sparkSession.conf.get("spark.sql.session.timeZone")
    ts = F.col("timestamp")
    local = F.convert_timezone(F.lit(session_tz), F.lit(tz), ts.cast("timestamp_ntz"))
    text = F.concat(F.date_format(local, "EEE, MMM dd, yyyy 'at' hh:mm a"), F.lit(" " + tz))
    as_of_micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    diff = F.lit(as_of_micros) - F.unix_micros(ts)
    age = ((diff - diff % F.lit(1_000_000)) / F.lit(1_000_000)).cast("bigint")
    return log.select(
        "*",
        F.when(ts.isNull(), F.lit("N/A")).otherwise(text).alias("local_time"),
        F.when(ts.isNotNull(), age).alias("age_s"),
    )


def run_summary(outcomes: DataFrame, job_id: str) -> DataFrame:
    """One summary row of a run's outcomes: counts, message and run status.

    ``outcomes`` has ``item`` and ``status`` (SYNCED, FAILED, or anything
    else, counted as skipped).  The run is FAILURE when any item failed; an
    empty run is SUCCESS.  The item lists stay in the outcomes table (one
    global aggregation of counts, no list gathered into one row).
    """
    status = F.upper(F.col("status"))
    summary = outcomes.agg(
        F.count_if(status == "SYNCED").alias("success"),
        F.count_if(status == "FAILED").alias("failed"),
        F.count_if(status.isNull() | ((status != "SYNCED") & (status != "FAILED"))).alias("skipped"),
    )
    total = F.col("success") + F.col("failed") + F.col("skipped")
    return summary.select(
        F.lit(job_id).alias("job_id"),
        F.when(F.col("failed") > 0, F.lit("FAILURE")).otherwise(F.lit("SUCCESS")).alias("status"),
        F.format_string("Processed %d: %d synced, %d failed, %d skipped", total, "success", "failed", "skipped").alias("message"),
        F.to_json(F.struct("success", "failed", "skipped")).alias("details"),
        "success", "failed", "skipped",
    )


def logged_runs(log: DataFrame) -> DataFrame:
    """Each ended run's counts and item lists, read from the details of its end row.

    A run with any failure is FAILURE, whatever its row says.  De-duplication counts its marked members as
    successes.  Lists that a row doesn't hold are empty.
    """
    ended = log.filter(F.upper("status") != "STARTED")
    kind = "success bigint, failed bigint, skipped bigint, total bigint, failed_items array<string>, skipped_items array<string>"
    runs = ended.select("id", "job_id", "timestamp", "status", "message", "duration_s", F.from_json("details", kind).alias("d"))
    none = F.array().cast("array<string>")
    count = lambda *names: F.coalesce(*[F.col(f"d.{name}") for name in names], F.lit(0).cast("bigint"))
    return runs.select(
        "id", "job_id", "timestamp", F.when(count("failed") > 0, F.lit("FAILURE")).otherwise(F.col("status")).alias("status"),
        F.coalesce("message", F.format_string("Processed %d: %d synced, %d failed, %d skipped",
                                              count("success", "total") + count("failed") + count("skipped"),
                                              count("success", "total"), count("failed"), count("skipped"))).alias("message"),
        "duration_s", count("success", "total").alias("success"), count("failed").alias("failed"), count("skipped").alias("skipped"),
        F.coalesce("d.failed_items", none).alias("failed_items"), F.coalesce("d.skipped_items", none).alias("skipped_items"))


def status_label(c: Column) -> Column:
    return F.upper(F.rtrim(c))
