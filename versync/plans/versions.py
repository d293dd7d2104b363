"""Jobs over versioned tables: newest versions, pending rows, floors, work units.

Each job takes a Spark session and the folder holding the tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over the tables (as views under their own names); the test suite
checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.model import MEMBERS, RECEIPTS, SERVICES, SOURCE_TABLES, STORE_INVOICES, FLOORED_TABLES
from versync.operators import versions as ops
from versync.operators.mappings import Settings
from versync.sources.tables import Tables, ingest_report, unique_versions

# Status tests written the way the source database evaluates them.
_PENDING = "(fetchStatus IS NULL OR upper(rtrim(fetchStatus, ' ')) = 'SKIPPED')"
_EXACT_PENDING = "(fetchStatus IS NULL OR fetchStatus = 'SKIPPED')"


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Newest row of each store invoice line key, whatever its status.

    Repeated rows need no separate pass: copies share their ``idd`` and the
    newest-row aggregation picks one of them.
    """
    items = Tables(spark, folder)["invoice_item"]
    out = ops.latest_version(items, "itemVID", ["fetchStatus"], key_name="item_vid")
    return out.select("item_vid", "idd", "fetchStatus")


LATEST_VERSION_SQL = """
SELECT lower(itemVID) AS item_vid, idd, fetchStatus
FROM (SELECT DISTINCT * FROM invoice_item)
QUALIFY row_number() OVER (PARTITION BY lower(itemVID) ORDER BY idd DESC) = 1
"""


def live_items(spark: SparkSession, folder: str) -> DataFrame:
    """Store invoice lines that are not soft-deleted (isDelete IS NULL)."""
    items = unique_versions(Tables(spark, folder)["invoice_item"])
    return ops.live_rows(items).select("idd", "invoiceVID", "itemVID")


LIVE_ITEMS_SQL = """
SELECT DISTINCT idd, invoiceVID, itemVID FROM invoice_item WHERE isDelete IS NULL
"""


def pending_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt rows still waiting to sync."""
    return ops.pending_rows(Tables(spark, folder)["receipt"]).select("idd", "vID", "fetchStatus")


PENDING_ROWS_SQL = f"""
SELECT idd, vID, fetchStatus FROM receipt WHERE {_PENDING}
"""


def pending_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of every service with at least one pending version."""
    services = Tables(spark, folder)["services"]
    return ops.pending_groups(services, SERVICES).select(
        "idd", F.lower("serviceVid").alias("serviceVid"), "fetchStatus"
    )


PENDING_GROUPS_SQL = f"""
SELECT idd, lower(serviceVid) AS serviceVid, fetchStatus FROM services
WHERE lower(serviceVid) IN (SELECT lower(serviceVid) FROM services WHERE {_PENDING} AND serviceVid IS NOT NULL)
"""


def apply_version_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per source table at or above the table's configured minimum idd."""
    t = Tables(spark, folder)
    settings = Settings.read(t["code_mapping"])
    frames = {name: t[name] for name in FLOORED_TABLES}
    return ops.floor_report(frames, {name: settings.floor(name) for name in FLOORED_TABLES})


def _floor_sql(table: str) -> str:
    return (
        "(SELECT max(CAST(target_id AS BIGINT)) FROM code_mapping WHERE map_type = 'MinimumIddFilter' "
        f"AND lower(rtrim(source_id, ' ')) = '{table.lower()}' AND regexp_full_match(target_id, '[0-9]+'))"
    )


APPLY_VERSION_FLOOR_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", {_floor_sql(t)} AS floor, count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE {_floor_sql(t)} IS NULL OR idd >= {_floor_sql(t)})::BIGINT AS rows_kept
FROM {t}"""
    for t in FLOORED_TABLES
)


def _plan(spark: SparkSession, folder: str, spec) -> DataFrame:
    t = Tables(spark, folder)
    floor = Settings.read(t["code_mapping"]).floor(spec.table)
    return ops.plan_work_units(t[spec.table], spec, floor)


def plan_member_work_units(spark: SparkSession, folder: str) -> DataFrame:
    """One CREATE or UPDATE unit per person with a pending member version."""
    return _plan(spark, folder, MEMBERS)


def plan_service_work_units(spark: SparkSession, folder: str) -> DataFrame:
    """One product unit per service with a pending version."""
    return _plan(spark, folder, SERVICES)


def plan_store_invoice_work_units(spark: SparkSession, folder: str) -> DataFrame:
    """One invoice unit per store invoice with a pending header version."""
    return _plan(spark, folder, STORE_INVOICES)


def plan_receipt_work_units(spark: SparkSession, folder: str) -> DataFrame:
    """One income unit per receipt with a pending version."""
    return _plan(spark, folder, RECEIPTS)


def plan_units_sql(table: str, entity: str, row_key: str, target: str, unit: str, target_type: str,
                   target_expr: str | None = None, source: str | None = None) -> str:
    """Work units of one table in SQL: the same rules as :func:`versync.operators.versions.plan_work_units`.

    ``source`` names the relation holding the rows when it is not the table itself.
    """
    floor = _floor_sql(table)
    tgt = target_expr or target
    return f"""
WITH src AS (
  SELECT *, lower({entity}) AS ek, CAST({tgt} AS {target_type}) AS tv,
         ({floor} IS NULL OR idd >= {floor}) AS visible
  FROM {source or table} WHERE {entity} IS NOT NULL
),
g AS (
  SELECT ek,
         bool_or({_PENDING}) AS any_pending,
         max(idd) FILTER (WHERE visible AND {_EXACT_PENDING}) AS send_idd,
         list_sort(list(DISTINCT lower({row_key})) FILTER (WHERE visible AND {row_key} IS NOT NULL)) AS group_keys
  FROM src GROUP BY ek
),
t AS (
  SELECT ek, tv FROM src WHERE visible AND tv IS NOT NULL AND tv NOT IN (0, 1)
  QUALIFY row_number() OVER (PARTITION BY ek ORDER BY idd DESC) = 1
)
SELECT g.ek AS {unit}, CASE WHEN t.tv IS NOT NULL THEN 'UPDATE' ELSE 'CREATE' END AS action,
       t.tv AS target_id, g.send_idd, coalesce(g.group_keys, []::VARCHAR[]) AS group_keys
FROM g LEFT JOIN t USING (ek)
WHERE g.any_pending AND g.send_idd IS NOT NULL
"""


PLAN_MEMBER_WORK_UNITS_SQL = plan_units_sql("membership", "personVId", "memberVId", "memberAid", "person_vid", "INTEGER")
PLAN_SERVICE_WORK_UNITS_SQL = plan_units_sql("services", "serviceVid", "serviceVid", "serviceAid", "service_vid", "INTEGER")
PLAN_STORE_INVOICE_WORK_UNITS_SQL = plan_units_sql(
    "invoice_hed", "invoiceVID", "invoiceVID", "invoiceAID", "invoice_vid", "INTEGER"
)
PLAN_RECEIPT_WORK_UNITS_SQL = plan_units_sql(
    "receipt", "vID", "vID", "aID", "receipt_vid", "BIGINT",
    target_expr="CASE WHEN regexp_full_match(aID, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(aID) AS BIGINT) END",
)


def next_batch(spark: SparkSession, folder: str, n: int = 200) -> DataFrame:
    """The first 200 pending person keys in key order: the batch one contact run takes."""
    t = Tables(spark, folder)
    floor = Settings.read(t["code_mapping"]).floor("membership")
    return ops.next_batch(t["membership"], MEMBERS, floor, n)


NEXT_BATCH_SQL = f"""
WITH k AS (
  SELECT lower(personVId) AS person_vid FROM membership WHERE personVId IS NOT NULL
  GROUP BY lower(personVId)
  HAVING bool_or({_PENDING}) AND bool_or({_floor_sql('membership')} IS NULL OR idd >= {_floor_sql('membership')})
)
SELECT person_vid, CAST(row_number() OVER (ORDER BY person_vid) AS INTEGER) AS rank
FROM k ORDER BY person_vid LIMIT 200
"""

# Criteria of the member selection report.
MEMBER_FILTER = {
    "gender": 1,
    "isChange": False,
    "RecognitionMethods__in": ["اینستاگرام", "پیامک"],
    "fetchStatus__ne": "SYNCED",
}


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Members selected by an AND of equality, null-as-false, list and not-equal criteria, newest first."""
    members = Tables(spark, folder)["membership"]
    return ops.filter_rows(members, MEMBER_FILTER).select("idd", "memberVId")


FILTER_ROWS_SQL = """
SELECT idd, memberVId FROM membership
WHERE gender = 1 AND isChange IS NULL
  AND lower(rtrim(RecognitionMethods, ' ')) IN ('اینستاگرام', 'پیامک')
  AND lower(rtrim(fetchStatus, ' ')) <> 'synced'
ORDER BY idd DESC
"""


def lookup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Newest membership row per member key that store invoices refer to."""
    t = Tables(spark, folder)
    keys = t["invoice_hed"].select(F.col("PersonVID").alias("key"))
    out = ops.lookup_by_key(t["membership"], keys, "memberVId", ["memberAid", "fetchStatus"])
    return out.select("key", "idd", "memberAid", "fetchStatus")


LOOKUP_BY_KEY_SQL = """
SELECT lower(m.memberVId) AS key, m.idd, m.memberAid, m.fetchStatus
FROM membership m
WHERE lower(m.memberVId) IN (SELECT lower(PersonVID) FROM invoice_hed WHERE PersonVID IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY lower(m.memberVId) ORDER BY m.idd DESC) = 1
"""


def ingest_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, kept, with unconvertible target ids and with NULL entity keys, per source table."""
    t = Tables(spark, folder)
    return ingest_report({name: t[name] for name in SOURCE_TABLES})


def _ingest_sql(table: str, key: str, bad: str) -> str:
    return f"""SELECT '{table}' AS "table", (SELECT count(*) FROM {table})::BIGINT AS rows_read,
       count(*)::BIGINT AS rows_kept, count(*) FILTER (WHERE {bad})::BIGINT AS bad_target_ids,
       count(*) FILTER (WHERE {key} IS NULL)::BIGINT AS null_entity_keys
FROM (SELECT DISTINCT * FROM {table})"""


INGEST_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    _ingest_sql(
        t,
        {"membership": "personVId", "services": "serviceVid", "invoice_hed": "invoiceVID",
         "invoice_item": "itemVID", "service_invoice": "id", "receipt": "vID"}[t],
        "aID IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(aID, ' *[+-]?[0-9]+ *') THEN trim(aID) END AS INTEGER) IS NULL"
        if t == "receipt" else "false",
    )
    for t in SOURCE_TABLES
)
