"""Jobs that compare the target's recorded answers with the source, and jobs that mend the source's sync state.

Jobs that change tables store the changed rows in a store over the given folder, whose own tables stay as they
are; run on that store again, they find nothing more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.functions.keys import guid, is_pending, loose, status_is, usable_target
from versync.model import MEMBERS, RECEIPTS, SERVICE_INVOICES, SERVICES, STORE_INVOICES, EntitySpec
from versync.operators.common import cut_lineage
from versync.operators.delivery import classify_responses
from versync.operators.versions import live_rows, target_value
from versync.plans.delivery import CLASSIFY_RESPONSES_SQL
from versync.sources.sinks import stage_folder
from versync.sources.store import TableStore
from versync.sources.tables import Tables

SPECS = (MEMBERS, SERVICES, STORE_INVOICES, SERVICE_INVOICES, RECEIPTS)
ENTITY = ["entity", "entity_key"]


def entity_rows(t: Tables, specs: tuple[EntitySpec, ...] = SPECS) -> DataFrame:
    """Every source row that belongs to an entity: entity, entity_key, idd, its usable target id, its status."""
    parts = []
    for spec in specs:
        target = target_value(t[spec.table], spec).cast("bigint")
        parts.append(t[spec.table].select(
            F.lit(spec.table).alias("entity"), guid(spec.entity_key).alias("entity_key"), F.col(spec.version).alias("idd"),
            F.when(usable_target(target), target).alias("target_id"), F.col(spec.status).alias("status")))
    return reduce(DataFrame.unionByName, parts).where("entity_key IS NOT NULL")


def standing_answers(t: Tables, rows: DataFrame, steps: tuple[str, ...]) -> DataFrame:
    """Accepted writes by entity; an update answered with 404 voids what the entity had accepted up to then."""
    keys = rows.select(*ENTITY, "idd")
    answers = t["crm_response"]
    accepted = classify_responses(answers).where((F.col("outcome") == "success") & F.col("step").isin(*steps))
    accepted = accepted.select("entity", "idd", F.col("target_id").alias("new_id"), "received_at", "response_id").join(keys, ["entity", "idd"])
    lost = (answers.where("step = 'update' AND status_code = 404").select("entity", "idd", "received_at").join(keys, ["entity", "idd"])
            .groupBy(*ENTITY).agg(F.max("received_at").alias("lost_at")))
    return accepted.join(lost, ENTITY, "left").where("lost_at IS NULL OR received_at > lost_at").drop("lost_at")


def recover_target_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that the target issued but the source never stored, written to each entity's newest row.

    The next run then updates those entities instead of creating them twice.  Their status stays as it is.
    """
    store = TableStore.over(spark, folder, stage_folder(spark, "recover-ids"))
    t = store.tables()
    rows = entity_rows(t)
    issued = standing_answers(t, rows, ("create",)).groupBy(*ENTITY).agg(
        F.max_by("new_id", F.struct("received_at", "response_id")).alias("target_id"))
    unknown = rows.groupBy(*ENTITY).agg(F.max("idd").alias("idd"), F.max("target_id").alias("known")).where("known IS NULL")
    found = cut_lineage(issued.join(unknown, ENTITY).select(*ENTITY, "target_id", "idd"))
    store.change({spec.table: found.where(F.col("entity") == spec.table).select("idd", F.col("target_id").alias(spec.target_id))
                  for spec in SPECS})
    return found


def _entities_sql() -> str:
    parts = []
    for spec in SPECS:
        target = spec.target_id if not spec.target_is_text else (
            f"CASE WHEN regexp_full_match({spec.target_id}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({spec.target_id}) AS BIGINT) END")
        parts.append(f"SELECT '{spec.table}' AS entity, lower({spec.entity_key}) AS entity_key, idd, fetchStatus AS status, "
                     f"CASE WHEN {target} NOT IN (0, 1) THEN CAST({target} AS BIGINT) END AS target_id "
                     f"FROM {spec.table} WHERE {spec.entity_key} IS NOT NULL")
    return f"""
ents AS ({' UNION ALL '.join(parts)}),
classified AS ({CLASSIFY_RESPONSES_SQL}),
lost AS (SELECT e.entity, e.entity_key, max(received_at) AS lost_at FROM crm_response r JOIN ents e ON e.entity = r.entity AND e.idd = r.idd
         WHERE r.step = 'update' AND r.status_code = 404 GROUP BY 1, 2),
standing AS (
  SELECT e.entity, e.entity_key, c.idd, c.step, c.target_id AS new_id, r.received_at, r.response_id
  FROM classified c JOIN crm_response r USING (response_id) JOIN ents e ON e.entity = c.entity AND e.idd = c.idd
  LEFT JOIN lost l ON l.entity = e.entity AND l.entity_key = e.entity_key
  WHERE c.outcome = 'success' AND c.step IN ('create', 'update') AND (lost_at IS NULL OR r.received_at > lost_at)
)"""


RECOVER_TARGET_IDS_SQL = f"""
WITH {_entities_sql()},
unknown AS (SELECT entity, entity_key, max(idd) AS idd FROM ents GROUP BY 1, 2 HAVING max(target_id) IS NULL)
SELECT entity, entity_key, new_id AS target_id, u.idd FROM standing s JOIN unknown u USING (entity, entity_key) WHERE s.step = 'create'
QUALIFY row_number() OVER (PARTITION BY entity, entity_key ORDER BY received_at DESC, response_id DESC) = 1
"""


def duplicate_target_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that repeated creates left in the target, each with the one to keep.

    The id that the source knows is kept if the target issued it, else the one issued last.
    """
    t = Tables(spark, folder)
    rows = entity_rows(t)
    issued = standing_answers(t, rows, ("create",)).groupBy(*ENTITY, "new_id").agg(
        F.min("received_at").alias("created_at"), F.max(F.struct("received_at", "response_id")).alias("last"))
    known = rows.groupBy(*ENTITY).agg(F.max_by("target_id", F.when(F.col("target_id").isNotNull(), F.col("idd"))).alias("known"))
    issued = cut_lineage(issued.join(known, ENTITY))
    kept = issued.groupBy(*ENTITY).agg(
        F.max_by("new_id", F.struct(F.coalesce(F.col("new_id") == F.col("known"), F.lit(False)), "last")).alias("kept_id"))
    return issued.join(kept, ENTITY).where("new_id <> kept_id").select(*ENTITY, F.col("new_id").alias("duplicate_id"), "kept_id", "created_at")


DUPLICATE_TARGET_RECORDS_SQL = f"""
WITH {_entities_sql()},
issued AS (SELECT entity, entity_key, new_id, min(received_at) AS created_at, max(received_at) AS last_at,
                  arg_max(response_id, (received_at, response_id)) AS last_response
           FROM standing WHERE step = 'create' GROUP BY 1, 2, 3),
known AS (SELECT entity, entity_key, arg_max(target_id, idd) AS known FROM ents WHERE target_id IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT i.*, first_value(new_id) OVER (PARTITION BY i.entity, i.entity_key
           ORDER BY coalesce(new_id = known, false) DESC, last_at DESC, last_response DESC) AS kept_id
  FROM issued i LEFT JOIN known k ON k.entity = i.entity AND k.entity_key = i.entity_key
)
SELECT entity, entity_key, new_id AS duplicate_id, kept_id, created_at FROM ranked WHERE new_id <> kept_id
"""


def outdated_target_records(spark: SparkSession, folder: str) -> DataFrame:
    """Entities whose target record shows an older version than the source holds, though nothing waits to be sent."""
    t = Tables(spark, folder)
    rows = entity_rows(t)
    shown = standing_answers(t, rows, ("create", "update")).groupBy(*ENTITY).agg(
        F.max_by("idd", F.struct("received_at", "response_id")).alias("sent_idd"))
    return (rows.join(shown, ENTITY).groupBy(*ENTITY, "sent_idd").agg(
        F.max("idd").alias("newest_idd"), F.count_if(F.col("idd") > F.col("sent_idd")).alias("versions_behind"),
        F.max_by("status", "idd").alias("newest_status"), F.max(is_pending("status")).alias("_waits"))
        .where("newest_idd > sent_idd AND NOT _waits").drop("_waits"))


OUTDATED_TARGET_RECORDS_SQL = f"""
WITH {_entities_sql()},
shown AS (SELECT entity, entity_key, arg_max(idd, (received_at, response_id)) AS sent_idd FROM standing GROUP BY 1, 2)
SELECT e.entity, e.entity_key, sent_idd, max(e.idd) AS newest_idd, count(*) FILTER (WHERE e.idd > sent_idd) AS versions_behind,
       (array_agg(e.status ORDER BY e.idd DESC))[1] AS newest_status
FROM ents e JOIN shown s ON s.entity = e.entity AND s.entity_key = e.entity_key GROUP BY 1, 2, 3
HAVING max(e.idd) > sent_idd AND NOT bool_or(e.status IS NULL OR upper(rtrim(e.status, ' ')) = 'SKIPPED')
"""


# ------------------------------------------------------------------ repairs of the source


def repair_receipt_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts that name a membership row instead of a person get that row's person, and the newest are sent again."""
    store = TableStore.over(spark, folder, stage_folder(spark, "receipt-payers"))
    t = store.tables()
    members = t["membership"].where("personVId IS NOT NULL")
    people = members.select(guid("personVId").alias("_payer")).distinct()
    owners = members.where("memberVId IS NOT NULL").groupBy(guid("memberVId").alias("_payer")).agg(
        F.max_by(guid("personVId"), "idd").alias("_person"))
    newest = t["receipt"].where("vID IS NOT NULL").groupBy(guid("vID").alias("_v")).agg(F.max("idd").alias("idd"), F.lit(True).alias("_newest"))
    wrong = t["receipt"].withColumn("_payer", guid("personid")).join(people, "_payer", "left_anti").join(owners, "_payer")
    again = status_is("fetchStatus", "FAILED") & F.col("_newest").isNotNull()
    found = cut_lineage(wrong.join(newest.select("idd", "_newest"), "idd", "left").select(
        "idd", F.col("_person").alias("personid"), F.when(~F.coalesce(again, F.lit(False)), F.col("fetchStatus")).alias("fetchStatus")))
    store.change({"receipt": found})
    return found


REPAIR_RECEIPT_PAYERS_SQL = """
WITH owners AS (SELECT lower(memberVId) AS m, arg_max(lower(personVId), idd) AS person FROM membership
                WHERE personVId IS NOT NULL AND memberVId IS NOT NULL GROUP BY 1),
r AS (SELECT *, max(idd) OVER (PARTITION BY lower(vID)) AS newest FROM receipt)
SELECT r.idd, o.person AS personid,
       CASE WHEN upper(rtrim(fetchStatus, ' ')) = 'FAILED' AND vID IS NOT NULL AND idd = newest THEN NULL ELSE fetchStatus END AS fetchStatus
FROM r JOIN owners o ON lower(r.personid) = o.m
WHERE NOT EXISTS (SELECT 1 FROM membership p WHERE lower(p.personVId) = lower(r.personid))
"""

# Source columns that each type of mapping translates.
CODE_COLUMNS = {
    "Gender": {"membership": "gender"}, "RecognitionMethods": {"membership": "RecognitionMethods"}, "ProductType": {"services": "type"},
    "ProductUnit": {"services": "unitref", "invoice_item": "ProductUnitVID", "service_invoice": "ProductUnitVID"},
    "Organization": {"invoice_hed": "OrganizationID", "service_invoice": "OrganizationID"},
    "CreatorUser": {"invoice_hed": "CreatorUserVID", "service_invoice": "CreatorUser"},
}
CHANGED_CODES = [("Gender", "0"), ("ProductType", "2"), ("ProductUnit", "3")]


def resend_after_mapping_change(spark: SparkSession, folder: str, changes: list[tuple[str, str]] | None = None) -> DataFrame:
    """Queues the synced records whose newest version, or an invoice line, uses a changed code.

    ``changes`` are (map_type, source_id) pairs.  Receipts are never queued, since they would be created twice.
    """
    store = TableStore.over(spark, folder, stage_folder(spark, "resend"))
    t = store.tables()
    changes = CHANGED_CODES if changes is None else changes

    def uses(table: str):
        """Whether a row of the table has one of the changed codes."""
        hits = [loose(F.col(columns[table]).cast("string")).isin([code.rstrip(" ").lower() for kind_, code in changes if kind_ == kind])
                for kind, columns in CODE_COLUMNS.items() if table in columns and any(kind == kind_ for kind_, _ in changes)]
        return reduce(lambda a, b: a | b, [F.coalesce(hit, F.lit(False)) for hit in hits], F.lit(False))

    parts = []
    for spec in SPECS[:-1]:
        newest = t[spec.table].where(F.col(spec.entity_key).isNotNull()).groupBy(guid(spec.entity_key).alias("entity_key")).agg(
            F.max("idd").alias("idd"), F.max_by(F.struct(spec.status, uses(spec.table).alias("uses")), "idd").alias("_n"))
        newest = newest.where(status_is(F.col(f"_n.{spec.status}"), "SYNCED"))
        if spec is STORE_INVOICES:
            lines = live_rows(t["invoice_item"]).where(uses("invoice_item")).select(guid("invoiceVID").alias("entity_key")).distinct()
            newest = newest.join(lines.withColumn("_line", F.lit(True)), "entity_key", "left").where("_n.uses OR _line")
        else:
            newest = newest.where("_n.uses")
        parts.append(newest.select(F.lit(spec.table).alias("entity"), "entity_key", "idd"))
    found = cut_lineage(reduce(DataFrame.unionByName, parts))
    store.change({spec.table: found.where(F.col("entity") == spec.table).select("idd", F.lit(None).cast("string").alias(spec.status))
                  for spec in SPECS[:-1]})
    return found


def _resend_sql() -> str:
    uses = {}
    for kind, code in CHANGED_CODES:
        for table, column in CODE_COLUMNS[kind].items():
            uses.setdefault(table, []).append(f"coalesce(lower(rtrim(CAST({column} AS VARCHAR), ' ')) = '{code}', false)")
    line_uses = " OR ".join(uses.pop("invoice_item"))
    parts = []
    for spec in SPECS[:-1]:
        own = " OR ".join(uses.get(spec.table, ["false"]))
        if spec is STORE_INVOICES:
            own += f" OR lower({spec.entity_key}) IN (SELECT lower(invoiceVID) FROM invoice_item WHERE isDelete IS NULL AND invoiceVID IS NOT NULL AND ({line_uses}))"
        parts.append(f"""SELECT '{spec.table}' AS entity, lower({spec.entity_key}) AS entity_key, idd FROM (
  SELECT * FROM {spec.table} WHERE {spec.entity_key} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower({spec.entity_key}) ORDER BY idd DESC) = 1)
WHERE upper(rtrim(fetchStatus, ' ')) = 'SYNCED' AND ({own})""")
    return "\nUNION ALL\n".join(parts)


RESEND_AFTER_MAPPING_CHANGE_SQL = _resend_sql()


def retract_deleted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices and receipts deleted in the source: pending rows are held back, sent ones listed with their deals."""
    store = TableStore.over(spark, folder, stage_folder(spark, "retract"))
    t = store.tables()
    specs = (STORE_INVOICES, SERVICE_INVOICES, RECEIPTS)
    flags = {STORE_INVOICES.table: "isDelete", SERVICE_INVOICES.table: "isdelete", RECEIPTS.table: "isDelete"}
    deleted = [t[spec.table].groupBy(guid(spec.entity_key).alias("entity_key")).agg(F.max_by(flags[spec.table], "idd").alias("_gone"))
               .where("_gone AND entity_key IS NOT NULL").select(F.lit(spec.table).alias("entity"), "entity_key") for spec in specs]
    rows = cut_lineage(entity_rows(t, specs).join(reduce(DataFrame.unionByName, deleted), ENTITY))
    deals = t["invoice_deal_link"].groupBy(guid("source_invoice_vid").alias("entity_key")).agg(F.sort_array(F.collect_set("deal_id")).alias("_deals"))
    found = rows.groupBy(*ENTITY).agg(
        F.max("idd").alias("idd"), F.max_by("target_id", F.when(F.col("target_id").isNotNull(), F.col("idd"))).alias("target_id"),
        F.count_if(is_pending("status")).alias("held_rows")).join(deals, "entity_key", "left")
    own = F.when(F.col("entity") != RECEIPTS.table, F.col("_deals"))
    found = cut_lineage(found.select(*ENTITY, "idd", "target_id", "held_rows", F.coalesce(own, F.array().cast("array<int>")).alias("deal_ids"))
                        .where("target_id IS NOT NULL OR held_rows > 0 OR size(deal_ids) > 0"))
    held = rows.where(is_pending("status"))
    store.change({spec.table: held.where(F.col("entity") == spec.table).select(
        "idd", F.lit("IGNORED").alias(spec.status), F.lit("Deleted in the source").alias(spec.message)) for spec in specs})
    return found


def _retract_sql() -> str:
    deleted = " UNION ALL ".join(
        f"SELECT '{spec.table}' AS entity, lower({spec.entity_key}) AS entity_key FROM {spec.table} WHERE {spec.entity_key} IS NOT NULL "
        f"GROUP BY 2 HAVING (array_agg(isDelete ORDER BY idd DESC))[1]" for spec in (STORE_INVOICES, SERVICE_INVOICES, RECEIPTS))
    return f"""
WITH {_entities_sql()}, gone AS ({deleted}),
links AS (SELECT lower(source_invoice_vid) AS k, list_sort(list(DISTINCT deal_id)) AS ids FROM invoice_deal_link GROUP BY 1),
g AS (SELECT e.entity, e.entity_key, max(idd) AS idd, arg_max(target_id, idd) FILTER (WHERE target_id IS NOT NULL) AS target_id,
             count(*) FILTER (WHERE status IS NULL OR upper(rtrim(status, ' ')) = 'SKIPPED') AS held_rows
      FROM ents e JOIN gone USING (entity, entity_key) GROUP BY 1, 2)
SELECT g.*, CASE WHEN entity <> 'receipt' AND ids IS NOT NULL THEN ids ELSE []::INTEGER[] END AS deal_ids
FROM g LEFT JOIN links ON k = entity_key
WHERE target_id IS NOT NULL OR held_rows > 0 OR (entity <> 'receipt' AND ids IS NOT NULL)
"""


RETRACT_DELETED_RECORDS_SQL = _retract_sql()
