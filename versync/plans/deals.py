"""Jobs that derive sales deals from synced invoices and keep the deal ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.functions.keys import guid
from versync.model import STORE_INVOICES, EntitySpec
from versync.operators import deals as ops
from versync.operators.common import cut_lineage
from versync.operators.mappings import Settings
from versync.operators.versions import live_rows
from versync.sources.tables import Tables


def _store_matches(t: Tables, settings: Settings) -> DataFrame:
    lines = live_rows(t["invoice_item"])
    return ops.match_deal_triggers(t["invoice_hed"], lines, t["services"], t["deal_trigger_product"], settings.deals_on)


def match_deal_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Live lines of synced store invoices whose product is a deal trigger with a funnel level."""
    t = Tables(spark, folder)
    return _store_matches(t, Settings.read(t["code_mapping"]))


_SWITCH = (
    "coalesce((SELECT min(target_id) FROM code_mapping WHERE map_type = 'SystemSettings' "
    "AND lower(rtrim(source_id, ' ')) = 'dealcreationenabled') = '1', false)"
)

_COMMON = """
newest_service AS (
  SELECT lower(serviceVid) AS sk, serviceAid FROM services WHERE serviceVid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(serviceVid) ORDER BY idd DESC) = 1
),
trig AS (SELECT target_product_id, min(funnel_level_id) AS funnel_level_id FROM deal_trigger_product
         WHERE funnel_level_id IS NOT NULL AND funnel_level_id <> 0 GROUP BY 1),
synced_hed AS (
  SELECT lower(invoiceVID) AS inv, * FROM invoice_hed WHERE invoiceVID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(invoiceVID) ORDER BY idd DESC) = 1
),
store_matches AS (
  SELECT h.inv AS invoice_vid, lower(i.itemVID) AS item_vid, i.idd AS item_idd,
         s.serviceAid AS product_id, t.funnel_level_id
  FROM (SELECT DISTINCT * FROM invoice_item) i
  JOIN synced_hed h ON lower(i.invoiceVID) = h.inv AND upper(rtrim(h.fetchStatus, ' ')) = 'SYNCED'
  JOIN newest_service s ON lower(i.ProducVtID) = s.sk AND s.serviceAid IS NOT NULL AND s.serviceAid <> 0
  JOIN trig t ON t.target_product_id = s.serviceAid
  WHERE i.isDelete IS NULL
)"""

MATCH_DEAL_TRIGGERS_SQL = f"""
WITH {_COMMON}
SELECT * FROM store_matches WHERE {_SWITCH}
"""

_LINKED = "linked AS (SELECT DISTINCT lower(source_invoice_vid) AS li, lower(source_item_pk) AS lp FROM invoice_deal_link)"


def exclude_linked_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Store deal candidates without a deal yet, one per (invoice, line), the lowest line idd."""
    t = Tables(spark, folder)
    matches = _store_matches(t, Settings.read(t["code_mapping"]))
    return ops.exclude_linked(matches, t["invoice_deal_link"], "invoice_vid", "item_vid", "item_idd")


EXCLUDE_LINKED_DEALS_SQL = f"""
WITH {_COMMON}, {_LINKED}
SELECT invoice_vid, item_vid, item_idd, product_id, funnel_level_id FROM store_matches m
WHERE {_SWITCH} AND NOT EXISTS (SELECT 1 FROM linked l WHERE l.li = m.invoice_vid AND l.lp = m.item_vid)
QUALIFY row_number() OVER (PARTITION BY invoice_vid, item_vid ORDER BY item_idd) = 1
"""


def candidates(t: Tables, ledger: DataFrame | None = None) -> DataFrame:
    """All deals that synced invoices call for and the ledger (by default the stored one) doesn't have."""
    settings = Settings.read(t["code_mapping"])
    store = _store_matches(t, settings)
    service = ops.service_candidates(t["service_invoice"], t["services"], t["deal_trigger_product"], settings.deals_on)
    return ops.deal_candidates(store, service, t["invoice_deal_link"] if ledger is None else ledger)


def deal_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every store line and service invoice that should get a sales deal and has none yet."""
    return candidates(Tables(spark, folder))


_CANDIDATES = f"""
{_LINKED},
synced_si AS (
  SELECT lower(id) AS inv, * FROM service_invoice WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(id) ORDER BY idd DESC) = 1
),
both_kinds AS (
  SELECT invoice_vid AS source_invoice_vid, item_vid AS source_item_pk, 'store' AS kind, item_idd AS source_idd,
         product_id, funnel_level_id FROM store_matches
  UNION ALL
  SELECT si.inv, si.inv, 'service', si.idd, s.serviceAid, t.funnel_level_id
  FROM synced_si si
  JOIN newest_service s ON lower(si.ProducVtID) = s.sk AND s.serviceAid IS NOT NULL AND s.serviceAid <> 0
  JOIN trig t ON t.target_product_id = s.serviceAid
  WHERE upper(rtrim(si.fetchStatus, ' ')) = 'SYNCED'
),
candidates AS (
  SELECT * FROM both_kinds b
  WHERE {_SWITCH} AND NOT EXISTS (SELECT 1 FROM linked l WHERE l.li = b.source_invoice_vid AND l.lp = b.source_item_pk)
  QUALIFY row_number() OVER (PARTITION BY source_invoice_vid, source_item_pk ORDER BY source_idd) = 1
)"""

DEAL_CANDIDATES_SQL = f"""
WITH {_COMMON}, {_CANDIDATES}
SELECT * FROM candidates
"""


def deal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The deal document fields of every deal candidate."""
    t = Tables(spark, folder)
    settings = Settings.read(t["code_mapping"])
    # Candidates are few (trigger lines without a deal); materialising them keeps the
    # document stage from recomputing the matching over the invoice tables.
    return ops.deal_documents(
        cut_lineage(candidates(t)), t["invoice_hed"], t["invoice_item"], t["service_invoice"],
        t["membership"], t["code_mapping"], settings.lookup_key,
    )


def documents_of(t: Tables, spec: EntitySpec, invoices: DataFrame) -> DataFrame:
    """The deal documents, with ``source_idd``, that the given invoices (``unit``, lower-cased keys) still call for."""
    settings = Settings.read(t["code_mapping"])
    headers = t[spec.table].join(invoices, guid(spec.entity_key) == F.col("unit"), "left_semi")
    empty = t["service_invoice"].limit(0)
    store, service = (headers, empty) if spec is STORE_INVOICES else (t["invoice_hed"].limit(0), headers)
    lines = live_rows(t["invoice_item"])
    matches = ops.match_deal_triggers(store, lines, t["services"], t["deal_trigger_product"], settings.deals_on)
    services = ops.service_candidates(service, t["services"], t["deal_trigger_product"], settings.deals_on)
    wanted = cut_lineage(ops.deal_candidates(matches, services, t["invoice_deal_link"]))
    documents = ops.deal_documents(wanted, t["invoice_hed"], t["invoice_item"], t["service_invoice"], t["membership"],
                                   t["code_mapping"], settings.lookup_key)
    pair = ["source_invoice_vid", "source_item_pk"]
    return documents.join(wanted.select(*pair, "source_idd"), pair)


_LOOKUP_COL = (
    "coalesce(nullif((SELECT min(target_id) FROM code_mapping WHERE map_type = 'SystemSettings' "
    "AND lower(rtrim(source_id, ' ')) = 'invoicepersonlookupkey'), ''), 'memberVId')"
)

DEAL_DOCUMENTS_SQL = f"""
WITH {_COMMON}, {_CANDIDATES},
newest_member AS (
  SELECT lower(CASE WHEN {_LOOKUP_COL} = 'personVId' THEN personVId ELSE memberVId END) AS mk, memberAid FROM membership
  WHERE (CASE WHEN {_LOOKUP_COL} = 'personVId' THEN personVId ELSE memberVId END) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(CASE WHEN {_LOOKUP_COL} = 'personVId' THEN personVId ELSE memberVId END) ORDER BY idd DESC) = 1
),
owners AS (SELECT lower(rtrim(source_id, ' ')) AS k, min(target_id) AS target_id FROM code_mapping WHERE map_type = 'CreatorUser' GROUP BY 1),
items AS (SELECT DISTINCT * FROM invoice_item),
parts AS (
  SELECT c.*, i.Title AS item_title, CAST(i.UnitPrice AS DECIMAL(38,2)) AS price, i."count" AS cnt,
         h.Title AS invoice_title, h.PersonVID AS person, h.CreatorUserVID AS creator
  FROM candidates c JOIN items i ON i.idd = c.source_idd
  LEFT JOIN synced_hed h ON h.inv = c.source_invoice_vid
  WHERE c.kind = 'store'
  UNION ALL
  SELECT c.*, si.ServiceTitle, CAST(si.UnitPrice AS DECIMAL(38,2)), si."count", NULL, si.personid, si.CreatorUser
  FROM candidates c JOIN service_invoice si ON si.idd = c.source_idd
  WHERE c.kind = 'service'
)
SELECT p.source_invoice_vid, p.source_item_pk,
       '{ops.TITLE_PREFIX}' || CASE WHEN coalesce(p.item_title, '') = '' THEN '{ops.UNKNOWN_ITEM}' ELSE p.item_title END
         || '{ops.TITLE_MIDDLE}' || CASE WHEN coalesce(p.invoice_title, '') = '' THEN '{ops.SERVICES_TITLE}' ELSE p.invoice_title END AS title,
       CASE WHEN p.price IS NOT NULL AND p.cnt IS NOT NULL THEN CAST(trunc(p.price) AS BIGINT) * p.cnt END AS amount,
       p.funnel_level_id,
       CASE WHEN m.memberAid IS NOT NULL AND m.memberAid <> 0 THEN m.memberAid END AS contact_id,
       p.product_id,
       CAST(CASE WHEN regexp_full_match(o.target_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(o.target_id) AS INTEGER) END AS INTEGER) AS owner_user_id,
       CASE WHEN p.price IS NULL OR p.cnt IS NULL THEN 'bad_amount' END AS error
FROM parts p
LEFT JOIN newest_member m ON lower(p.person) = m.mk
LEFT JOIN owners o ON lower(rtrim(p.creator, ' ')) = o.k
"""


def _links(t: Tables) -> DataFrame:
    answers = ops.deal_answers(t["crm_response"])
    return ops.deal_links(answers, t["invoice_item"])


def record_deal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows to append: accepted deals whose (invoice, line) pair has no ledger row yet."""
    t = Tables(spark, folder)
    return ops.record_deal_links(_links(t), t["invoice_deal_link"])


RECORD_DEAL_LINKS_SQL = f"""
WITH {_LINKED},
answers AS (
  SELECT *, TRY_CAST(trim(body) AS BIGINT) AS deal_id FROM crm_response
  WHERE step = 'deal' AND status_code < 300 AND regexp_full_match(coalesce(body, ''), '\\s*-?[0-9]+\\s*')
    AND TRY_CAST(trim(body) AS BIGINT) > 0
),
items AS (SELECT DISTINCT idd, lower(invoiceVID) AS inv FROM invoice_item),
pairs AS (
  SELECT i.inv AS source_invoice_vid, lower(a.row_key) AS source_item_pk, a.deal_id, a.received_at, a.response_id
  FROM answers a LEFT JOIN items i ON i.idd = a.idd WHERE a.entity = 'invoice_item'
  UNION ALL
  SELECT lower(row_key), lower(row_key), deal_id, received_at, response_id FROM answers WHERE entity = 'service_invoice'
)
SELECT source_invoice_vid, source_item_pk, CAST(deal_id AS INTEGER) AS deal_id, received_at AS created_on FROM pairs p
WHERE source_invoice_vid IS NOT NULL AND source_item_pk IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM linked l WHERE l.li = p.source_invoice_vid AND l.lp = p.source_item_pk)
QUALIFY row_number() OVER (PARTITION BY source_invoice_vid, source_item_pk ORDER BY received_at, response_id) = 1
"""


def list_deal_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """The deal trigger products ordered by title, each with its category and funnel."""
    return ops.list_deal_triggers(Tables(spark, folder)["deal_trigger_product"])


LIST_DEAL_TRIGGERS_SQL = """
SELECT target_product_id, product_title,
       CASE WHEN product_category IS NOT NULL THEN {'title': product_category} END AS category,
       funnel_id, funnel_level_id, added_on
FROM deal_trigger_product ORDER BY product_title, target_product_id
"""


def append_deal_links(spark: SparkSession, folder: str, ledger_dir: str) -> int:
    """Appends the new deal links to the ledger folder ``ledger_dir`` and returns how many were added.

    The ledger is the table's rows plus everything appended before; pairs
    already in it are skipped, so a rerun appends nothing twice.
    """
    from versync.sources.sinks import write_state

    t = Tables(spark, folder)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(ledger_dir)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        ledger = spark.read.schema("source_invoice_vid STRING, source_item_pk STRING, deal_id INT, created_on TIMESTAMP").parquet(ledger_dir)
    else:
        t["invoice_deal_link"].write.mode("errorifexists").parquet(ledger_dir)
        ledger = spark.read.parquet(ledger_dir)
    new = ops.record_deal_links(_links(t), ledger)
    import uuid

    staged = f"{ledger_dir}.new-{uuid.uuid4().hex}"
    added = write_state(new, staged)
    spark.read.parquet(staged).write.mode("append").parquet(ledger_dir)
    return added
