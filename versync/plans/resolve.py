"""Jobs that resolve dependencies and validate work units before documents are built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.functions.keys import blank, guid, is_exactly_pending, is_pending
from versync.model import MEMBERS, RECEIPTS, SERVICE_INVOICES, SERVICES, STORE_INVOICES
from versync.operators import resolve as ops
from versync.operators.mappings import Settings
from versync.operators.versions import live_rows, plan_work_units, with_send_rows
from versync.plans.versions import plan_units_sql
from versync.sources.tables import Tables, unique_versions


def _lookup_key(t: Tables) -> str:
    return Settings.read(t["code_mapping"]).lookup_key


def resolve_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Each store invoice header's contact: the newest member row for its person key."""
    t = Tables(spark, folder)
    out = ops.resolve_contact(t["invoice_hed"], t["membership"], "PersonVID", _lookup_key(t))
    return out.select(
        "idd", "member_idd", "contact_id", F.col("contact_status").alias("status"),
        F.when(F.col("contact_status").isNotNull(), F.lit("contact")).alias("error"),
    )


# SQL pieces shared by the statements below.
_LOOKUP_COL = (
    "coalesce(nullif((SELECT min(target_id) FROM code_mapping WHERE map_type = 'SystemSettings' "
    "AND lower(rtrim(source_id, ' ')) = 'invoicepersonlookupkey'), ''), 'memberVId')"
)


def _newest_member_sql() -> str:
    # The lookup column is a setting; both choices are spelled out and picked by it.
    return f"""newest_member AS (
  SELECT lower(CASE WHEN {_LOOKUP_COL} = 'personVId' THEN personVId ELSE memberVId END) AS mk, idd AS member_idd, memberAid
  FROM membership
  WHERE (CASE WHEN {_LOOKUP_COL} = 'personVId' THEN personVId ELSE memberVId END) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(CASE WHEN {_LOOKUP_COL} = 'personVId' THEN personVId ELSE memberVId END) ORDER BY idd DESC) = 1
)"""


_NEWEST_SERVICE = """newest_service AS (
  SELECT lower(serviceVid) AS sk, idd AS service_idd, serviceAid FROM services WHERE serviceVid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(serviceVid) ORDER BY idd DESC) = 1
)"""


def mapping_sql(name: str, map_type: str) -> str:
    return f"""{name} AS (
  SELECT lower(rtrim(source_id, ' ')) AS k, min(target_id) AS target_id FROM code_mapping
  WHERE map_type = '{map_type}' GROUP BY 1
)"""


_INT = "(CASE WHEN regexp_full_match({x}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


def _int(x: str) -> str:
    return _INT.format(x=x)


def _map_status(code: str, alias: str) -> str:
    """SQL: SKIPPED when the code is NULL or unmapped, FAILED when the target is not an integer."""
    return f"(CASE WHEN {code} IS NULL OR {alias}.k IS NULL THEN 'SKIPPED' WHEN {_int(alias + '.target_id')} IS NULL THEN 'FAILED' END)"


def _setting_status(name: str) -> str:
    v = f"(SELECT min(target_id) FROM code_mapping WHERE map_type = 'Defaults' AND lower(rtrim(source_id, ' ')) = '{name.lower()}')"
    return f"(CASE WHEN {v} IS NULL THEN 'SKIPPED' WHEN {_int(v)} IS NULL THEN 'FAILED' END)"


RESOLVE_CONTACT_SQL = f"""
WITH {_newest_member_sql()}
SELECT h.idd, m.member_idd,
       CASE WHEN m.memberAid IS NOT NULL AND m.memberAid <> 0 THEN m.memberAid END AS contact_id,
       CASE WHEN m.memberAid IS NULL OR m.memberAid = 0 THEN 'FAILED' END AS status,
       CASE WHEN m.memberAid IS NULL OR m.memberAid = 0 THEN 'contact' END AS error
FROM invoice_hed h LEFT JOIN newest_member m ON lower(h.PersonVID) = m.mk
"""


def resolve_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each store invoice line's target product: the newest service version for its key."""
    t = Tables(spark, folder)
    out = ops.resolve_product(unique_versions(t["invoice_item"]), t["services"])
    return out.select(
        "idd", "service_idd", "product_id", F.col("product_status").alias("status"),
        F.when(F.col("product_status").isNotNull(), F.lit("product")).alias("error"),
    )


RESOLVE_PRODUCT_SQL = f"""
WITH {_NEWEST_SERVICE}
SELECT i.idd, s.service_idd,
       CASE WHEN s.serviceAid IS NOT NULL AND s.serviceAid <> 0 THEN s.serviceAid END AS product_id,
       CASE WHEN s.serviceAid IS NULL OR s.serviceAid = 0 THEN 'FAILED' END AS status,
       CASE WHEN s.serviceAid IS NULL OR s.serviceAid = 0 THEN 'product' END AS error
FROM (SELECT DISTINCT * FROM invoice_item) i LEFT JOIN newest_service s ON lower(i.ProducVtID) = s.sk
"""


def attach_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each store invoice header with its live line idds; a header without lines fails."""
    t = Tables(spark, folder)
    out = ops.attach_items(t["invoice_hed"], live_rows(t["invoice_item"]))
    return out.select(
        "idd", F.lower("invoiceVID").alias("invoice_vid"), "item_idds", "line_count",
        F.col("items_status").alias("status"),
        F.when(F.col("items_status").isNotNull(), F.lit("no_items")).alias("error"),
    )


ATTACH_ITEMS_SQL = """
WITH lines AS (
  SELECT lower(invoiceVID) AS ik, list_sort(list(idd)) AS idds
  FROM (SELECT DISTINCT * FROM invoice_item) WHERE isDelete IS NULL AND invoiceVID IS NOT NULL GROUP BY 1
)
SELECT h.idd, lower(h.invoiceVID) AS invoice_vid, coalesce(l.idds, []::BIGINT[]) AS item_idds,
       CAST(len(coalesce(l.idds, []::BIGINT[])) AS INTEGER) AS line_count,
       CASE WHEN l.idds IS NULL THEN 'FAILED' END AS status,
       CASE WHEN l.idds IS NULL THEN 'no_items' END AS error
FROM invoice_hed h LEFT JOIN lines l ON lower(h.invoiceVID) = l.ik
"""


def resolve_bank_account(spark: SparkSession, folder: str) -> DataFrame:
    """Each store invoice header's default bank account through its mapped organisation."""
    t = Tables(spark, folder)
    out = ops.resolve_bank_account(t["invoice_hed"], t["code_mapping"], t["crm_response"])
    return out.select(
        "idd", F.col("org_id").cast("int"), "bank_account_id", F.col("bank_status").alias("status"),
        F.when(F.col("bank_status").isNotNull(), F.lit("bank_account")).alias("error"),
    )


_BANKS = f"""banks AS (
  SELECT row_key AS org,
         CASE WHEN status_code < 300 AND json_valid(body) AND json_type(body) = 'OBJECT'
                   AND TRY_CAST(json_extract_string(body, '$.defaultBankAccountID') AS BIGINT) > 0
              THEN TRY_CAST(json_extract_string(body, '$.defaultBankAccountID') AS INTEGER) END AS bank
  FROM crm_response WHERE step = 'bank_accounts' AND row_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY received_at DESC, response_id DESC) = 1
)"""


RESOLVE_BANK_ACCOUNT_SQL = f"""
WITH {mapping_sql('org', 'Organization')}, {_BANKS},
h AS (SELECT h.idd, CAST({_int('org.target_id')} AS INTEGER) AS org_id
      FROM invoice_hed h LEFT JOIN org ON lower(rtrim(h.OrganizationID, ' ')) = org.k)
SELECT h.idd, h.org_id, b.bank AS bank_account_id,
       CASE WHEN h.org_id IS NOT NULL AND b.bank IS NULL THEN 'FAILED' END AS status,
       CASE WHEN h.org_id IS NOT NULL AND b.bank IS NULL THEN 'bank_account' END AS error
FROM h LEFT JOIN banks b ON CAST(h.org_id AS VARCHAR) = b.org
"""


def resolve_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each service row's group matched to a known root category, or marked for creation."""
    t = Tables(spark, folder)
    out = ops.resolve_categories(t["services"], t["crm_response"])
    return out.select(
        "idd", F.col("serviceGroup").alias("group_title"), "category_id",
        F.col("category_action").alias("action"), F.col("category_status").alias("status"),
    )


def known_categories_sql() -> str:
    from versync.plans.delivery import LOAD_TARGET_DIMENSIONS_SQL

    return f"""known AS (SELECT key AS title, target_id AS cid FROM ({LOAD_TARGET_DIMENSIONS_SQL}) WHERE kind = 'category')"""


RESOLVE_CATEGORIES_SQL = f"""
WITH {known_categories_sql()}
SELECT s.idd, s.serviceGroup AS group_title,
       CASE WHEN coalesce(s.serviceGroup, '') <> '' THEN k.cid END AS category_id,
       CASE WHEN coalesce(s.serviceGroup, '') = '' THEN 'fail' WHEN k.cid IS NOT NULL THEN 'existing' ELSE 'create' END AS action,
       CASE WHEN coalesce(s.serviceGroup, '') = '' THEN 'FAILED' END AS status
FROM services s LEFT JOIN known k ON s.serviceGroup = k.title
"""


def route_receipt_account(spark: SparkSession, folder: str) -> DataFrame:
    """Each receipt's target account from its payment method, else the default, else skipped."""
    t = Tables(spark, folder)
    settings = Settings.read(t["code_mapping"])
    out = ops.route_receipt_account(t["receipt"], t["code_mapping"], settings)
    return out.select(
        "idd", "route_key", "account_id", F.col("account_source").alias("source"), F.col("account_status").alias("status")
    )


_DEFAULT_ACCOUNT = (
    "(SELECT nullif(min(target_id), '') FROM code_mapping WHERE map_type = 'Defaults' "
    "AND lower(rtrim(source_id, ' ')) = 'defaultreceiptaccountid')"
)


def _routes_sql(source: str = "receipt") -> str:
    key = (
        "CASE WHEN modeldaryaft = 'حواله' THEN BankAccount WHEN modeldaryaft = 'چک' THEN BankName "
        "WHEN modeldaryaft = 'نقد' THEN ReceiveType END"
    )
    return f"""{mapping_sql('ra', 'ReceiptAccount')},
routed AS (SELECT r.*, nullif({key}, '') AS route_key FROM {source} r),
routes AS (
  SELECT r.idd, r.route_key,
         coalesce(CASE WHEN r.route_key IS NOT NULL THEN nullif(ra.target_id, '') END, {_DEFAULT_ACCOUNT}) AS account_id,
         CASE WHEN r.route_key IS NOT NULL AND nullif(ra.target_id, '') IS NOT NULL THEN 'mapped'
              WHEN {_DEFAULT_ACCOUNT} IS NOT NULL THEN 'default' END AS source
  FROM routed r LEFT JOIN ra ON lower(rtrim(r.route_key, ' ')) = ra.k
)"""


ROUTE_RECEIPT_ACCOUNT_SQL = f"""
WITH {_routes_sql()}
SELECT idd, route_key, account_id, source,
       CASE WHEN account_id IS NULL THEN 'SKIPPED' WHEN {_int('account_id')} IS NULL THEN 'FAILED' END AS status
FROM routes
"""

# ------------------------------------------------------------------ validations


def _units(t: Tables, spec, cols: list[str] | None = None, planned: DataFrame | None = None,
           rows: DataFrame | None = None) -> DataFrame:
    """Work units of a table with the columns of their send rows (all columns by default).

    ``planned`` units and the ``rows`` holding their send rows can be given,
    as a stream does for the entities one micro-batch touched.
    """
    df = t[spec.table] if rows is None else rows
    if planned is None:
        planned = plan_work_units(df, spec, Settings.read(t["code_mapping"]).floor(spec.table))
    # Only pending rows are ever sent, so the filter spares the scan the rest of the history.
    return with_send_rows(planned, df.filter(is_exactly_pending(spec.status)), cols or [c for c in df.columns if c != "idd"])


def contact_units(t: Tables, planned: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Member units with their send rows, the mapped gender and the ``check`` result."""
    settings = Settings.read(t["code_mapping"])
    units = _units(t, MEMBERS, planned=planned, rows=rows)
    units = ops.mapping_status(units, t["code_mapping"], "Gender", "gender", "g_", stringify_null=True)
    city = ops.setting_status(settings, "DefaultCityID")
    needs_city = (F.col("action") == "CREATE") | ~blank("Address1")
    return units.withColumn("check", ops.first_failure([("gender", F.col("g_status")), ("city", F.when(needs_city, city))]))


def check_columns(units: DataFrame, *keys: str) -> DataFrame:
    return units.select(*keys, F.col("check.status").alias("status"), F.col("check.failed_check").alias("failed_check"))


def validate_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Each member unit's first failing local check: gender, then the default city."""
    return check_columns(contact_units(Tables(spark, folder)), "person_vid", "action")


def units_sql(spec, target_expr: str | None = None) -> str:
    return plan_units_sql(spec.table, spec.entity_key, spec.row_key, spec.target_id, spec.unit_column,
                          "BIGINT" if spec.target_type == "bigint" else "INTEGER", target_expr=target_expr)


VALIDATE_CONTACTS_SQL = f"""
WITH units AS ({units_sql(MEMBERS)}), {mapping_sql('g', 'Gender')},
u AS (
  SELECT u.person_vid, u.action,
         {_map_status("coalesce(CAST(m.gender AS VARCHAR), 'None')", 'g')} AS g_status,
         CASE WHEN u.action = 'CREATE' OR coalesce(m.Address1, '') <> '' THEN {_setting_status('DefaultCityID')} END AS c_status
  FROM units u JOIN membership m ON m.idd = u.send_idd
  LEFT JOIN g ON g.k = lower(rtrim(coalesce(CAST(m.gender AS VARCHAR), 'None'), ' '))
)
SELECT person_vid, action, coalesce(g_status, c_status) AS status,
       CASE WHEN g_status IS NOT NULL THEN 'gender' WHEN c_status IS NOT NULL THEN 'city' END AS failed_check
FROM u
"""


def product_units(t: Tables, planned: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Service units with their send rows, mapped type and unit and the ``check`` result."""
    units = _units(t, SERVICES, planned=planned, rows=rows)
    units = ops.mapping_status(units, t["code_mapping"], "ProductType", "type", "t_", stringify_null=True)
    units = ops.mapping_status(units, t["code_mapping"], "ProductUnit", "unitref", "u_", stringify_null=True)
    category = F.when(blank("serviceGroup"), F.lit(ops.FAILED))
    return units.withColumn(
        "check", ops.first_failure([("category", category), ("type", F.col("t_status")), ("unit", F.col("u_status"))])
    )


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each service unit's first failing check: category group, product type, unit."""
    return check_columns(product_units(Tables(spark, folder)), "service_vid", "send_idd")


VALIDATE_PRODUCTS_SQL = f"""
WITH units AS ({units_sql(SERVICES)}), {mapping_sql('pt', 'ProductType')}, {mapping_sql('pu', 'ProductUnit')},
u AS (
  SELECT u.service_vid, u.send_idd,
         CASE WHEN coalesce(s.serviceGroup, '') = '' THEN 'FAILED' END AS c_status,
         {_map_status("coalesce(CAST(s.type AS VARCHAR), 'None')", 'pt')} AS t_status,
         {_map_status("coalesce(CAST(s.unitref AS VARCHAR), 'None')", 'pu')} AS u_status
  FROM units u JOIN services s ON s.idd = u.send_idd
  LEFT JOIN pt ON pt.k = lower(rtrim(coalesce(CAST(s.type AS VARCHAR), 'None'), ' '))
  LEFT JOIN pu ON pu.k = lower(rtrim(coalesce(CAST(s.unitref AS VARCHAR), 'None'), ' '))
)
SELECT service_vid, send_idd, coalesce(c_status, t_status, u_status) AS status,
       CASE WHEN c_status IS NOT NULL THEN 'category' WHEN t_status IS NOT NULL THEN 'type'
            WHEN u_status IS NOT NULL THEN 'unit' END AS failed_check
FROM u
"""


def receipt_units(t: Tables, planned: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Receipt units with their send rows, contact, routed account and the ``check`` result."""
    settings = Settings.read(t["code_mapping"])
    units = _units(t, RECEIPTS, planned=planned, rows=rows)
    units = ops.resolve_contact(units, t["membership"], "personid", "personVId")
    units = ops.route_receipt_account(units, t["code_mapping"], settings)
    amount = F.when(F.col("Amount").isNull(), F.lit(ops.UNCHANGED))
    return units.withColumn("check", ops.first_failure(
        [("contact", F.col("contact_status")), ("account", F.col("account_status")), ("amount", amount)]
    ))


def validate_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Each receipt unit's first failing check: contact, account, then a missing amount."""
    return check_columns(receipt_units(Tables(spark, folder)), "receipt_vid", "send_idd")


_RECEIPT_TARGET = "CASE WHEN regexp_full_match(aID, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(aID) AS BIGINT) END"

VALIDATE_RECEIPTS_SQL = f"""
WITH units AS ({units_sql(RECEIPTS, _RECEIPT_TARGET)}),
person AS (
  SELECT lower(personVId) AS pk, memberAid FROM membership WHERE personVId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(personVId) ORDER BY idd DESC) = 1
),
sent AS (SELECT r.* FROM receipt r WHERE r.idd IN (SELECT send_idd FROM units)),
{_routes_sql('sent')},
u AS (
  SELECT u.receipt_vid, u.send_idd,
         CASE WHEN p.memberAid IS NULL OR p.memberAid = 0 THEN 'FAILED' END AS c_status,
         CASE WHEN rt.account_id IS NULL THEN 'SKIPPED' WHEN {_int('rt.account_id')} IS NULL THEN 'FAILED' END AS a_status,
         CASE WHEN r.Amount IS NULL THEN 'UNCHANGED' END AS m_status
  FROM units u JOIN receipt r ON r.idd = u.send_idd
  LEFT JOIN person p ON lower(r.personid) = p.pk
  LEFT JOIN routes rt ON rt.idd = u.send_idd
)
SELECT receipt_vid, send_idd, coalesce(c_status, a_status, m_status) AS status,
       CASE WHEN c_status IS NOT NULL THEN 'contact' WHEN a_status IS NOT NULL THEN 'account'
            WHEN m_status IS NOT NULL THEN 'amount' END AS failed_check
FROM u
"""


def invoice_checks(units: DataFrame, t: Tables, creator_col: str) -> DataFrame:
    """Header checks shared by both invoice kinds: organisation, creator and bank account statuses."""
    m = t["code_mapping"]
    units = ops.mapping_status(units, m, "Organization", "OrganizationID", "o_")
    units = ops.mapping_status(units, m, "CreatorUser", creator_col, "cr_")
    units = ops.resolve_bank_account(units, m, t["crm_response"])
    return units


def pending_invoice_lines(t: Tables, headers: DataFrame | None = None) -> DataFrame:
    """Live lines of the store invoices that have a pending version; no others can be sent."""
    headers = t[STORE_INVOICES.table] if headers is None else headers
    pending = headers.filter(is_pending(STORE_INVOICES.status)).select(guid("invoiceVID").alias("_pending_ik"))
    return live_rows(t["invoice_item"]).join(pending, guid("invoiceVID") == F.col("_pending_ik"), "left_semi")


def store_invoice_units(t: Tables,planned: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Store invoice units with their send rows, resolved dependencies and the ``check`` result:
    header checks first, then the live lines by ascending idd."""
    settings = Settings.read(t["code_mapping"])
    m = t["code_mapping"]
    units = _units(t, STORE_INVOICES, planned=planned, rows=rows)
    # Repeated line rows are harmless here: only the first failing line per invoice is kept.
    lines = ops.resolve_product(pending_invoice_lines(t, rows), t["services"])
    lines = ops.mapping_status(lines, m, "ProductUnit", "ProductUnitVID", "pu_", stringify_null=True)
    lines = lines.withColumn("unit_status", F.col("pu_status"))
    line_fail = ops.first_line_failure(lines)
    units = units.join(line_fail, guid("invoiceVID") == F.col("_ik"), "left")
    units = ops.resolve_contact(units, t["membership"], "PersonVID", settings.lookup_key)
    units = invoice_checks(units, t, "CreatorUserVID")
    header = ops.first_failure([
        ("items", F.when(F.col("_ik").isNull(), F.lit(ops.FAILED))),
        ("contact", F.col("contact_status")),
        ("organisation", F.col("o_status")),
        ("creator", F.col("cr_status")),
        ("warehouse", ops.setting_status(settings, "HostWarehouseID")),
        ("bank_account", F.col("bank_status")),
    ])
    return units.withColumn(
        "check", F.coalesce(F.when(header.getField("status").isNotNull(), header), F.col("_line_fail"), header)
    )


def validate_store_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Each store invoice unit's first failing check, headers first, then lines by ascending idd."""
    return check_columns(store_invoice_units(Tables(spark, folder)), "invoice_vid", "send_idd")


def _header_checks_sql(alias: str, person: str, creator: str) -> str:
    return f"""
         CASE WHEN nm.memberAid IS NULL OR nm.memberAid = 0 THEN 'FAILED' END AS c_contact,
         {_map_status(f'{alias}.OrganizationID', 'org')} AS c_org,
         {_map_status(f'{alias}.{creator}', 'cu')} AS c_creator,
         {_setting_status('HostWarehouseID')} AS c_wh,
         CASE WHEN {_int('org.target_id')} IS NOT NULL AND b.bank IS NULL THEN 'FAILED' END AS c_bank"""


def _header_joins_sql(alias: str, person: str, creator: str) -> str:
    return f"""
  LEFT JOIN newest_member nm ON lower({alias}.{person}) = nm.mk
  LEFT JOIN org ON lower(rtrim({alias}.OrganizationID, ' ')) = org.k
  LEFT JOIN cu ON lower(rtrim({alias}.{creator}, ' ')) = cu.k
  LEFT JOIN banks b ON CAST(CAST({_int('org.target_id')} AS INTEGER) AS VARCHAR) = b.org"""


VALIDATE_STORE_INVOICES_SQL = f"""
WITH units AS ({units_sql(STORE_INVOICES)}), {_newest_member_sql()}, {_NEWEST_SERVICE},
{mapping_sql('org', 'Organization')}, {mapping_sql('cu', 'CreatorUser')}, {mapping_sql('pu', 'ProductUnit')}, {_BANKS},
lines AS (
  SELECT i.idd, lower(i.invoiceVID) AS ik,
         CASE WHEN s.serviceAid IS NULL OR s.serviceAid = 0 THEN 'FAILED' END AS l_product,
         {_map_status("coalesce(CAST(i.ProductUnitVID AS VARCHAR), 'None')", 'pu')} AS l_unit
  FROM (SELECT DISTINCT * FROM invoice_item) i
  LEFT JOIN newest_service s ON lower(i.ProducVtID) = s.sk
  LEFT JOIN pu ON pu.k = lower(rtrim(coalesce(CAST(i.ProductUnitVID AS VARCHAR), 'None'), ' '))
  WHERE i.isDelete IS NULL AND i.invoiceVID IS NOT NULL
),
line_fail AS (
  SELECT ik, coalesce(l_product, l_unit) AS l_status, CASE WHEN l_product IS NOT NULL THEN 'product' ELSE 'unit' END AS l_check
  FROM lines WHERE coalesce(l_product, l_unit) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ik ORDER BY idd) = 1
),
u AS (
  SELECT u.invoice_vid, u.send_idd,
         CASE WHEN NOT EXISTS (SELECT 1 FROM lines l WHERE l.ik = lower(h.invoiceVID)) THEN 'FAILED' END AS c_items,
         {_header_checks_sql('h', 'PersonVID', 'CreatorUserVID')},
         lf.l_status, lf.l_check
  FROM units u JOIN invoice_hed h ON h.idd = u.send_idd
  {_header_joins_sql('h', 'PersonVID', 'CreatorUserVID')}
  LEFT JOIN line_fail lf ON lf.ik = lower(h.invoiceVID)
)
SELECT invoice_vid, send_idd,
       coalesce(c_items, c_contact, c_org, c_creator, c_wh, c_bank, l_status) AS status,
       CASE WHEN c_items IS NOT NULL THEN 'items' WHEN c_contact IS NOT NULL THEN 'contact'
            WHEN c_org IS NOT NULL THEN 'organisation' WHEN c_creator IS NOT NULL THEN 'creator'
            WHEN c_wh IS NOT NULL THEN 'warehouse' WHEN c_bank IS NOT NULL THEN 'bank_account'
            ELSE l_check END AS failed_check
FROM u
"""


# The first line of each store invoice that fails its product or unit check.
FIRST_FAILING_LINES_SQL = f"""
WITH {_NEWEST_SERVICE}, {mapping_sql('pu', 'ProductUnit')}
SELECT lower(i.invoiceVID) AS ik, i.ProducVtID, i.ProductUnitVID FROM (SELECT DISTINCT * FROM invoice_item) i
LEFT JOIN newest_service s ON lower(i.ProducVtID) = s.sk
LEFT JOIN pu ON pu.k = lower(rtrim(coalesce(CAST(i.ProductUnitVID AS VARCHAR), 'None'), ' '))
WHERE i.isDelete IS NULL AND i.invoiceVID IS NOT NULL
  AND (coalesce(s.serviceAid, 0) = 0 OR {_map_status("coalesce(CAST(i.ProductUnitVID AS VARCHAR), 'None')", 'pu')} IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY lower(i.invoiceVID) ORDER BY i.idd) = 1
"""


def service_invoice_units(t: Tables, planned: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Service invoice units with their send rows, resolved dependencies and the ``check`` result."""
    settings = Settings.read(t["code_mapping"])
    m = t["code_mapping"]
    units = _units(t, SERVICE_INVOICES, planned=planned, rows=rows)
    units = ops.resolve_contact(units, t["membership"], "personid", settings.lookup_key)
    units = ops.resolve_product(units, t["services"], "ProducVtID")
    units = invoice_checks(units, t, "CreatorUser")
    units = ops.mapping_status(units, m, "ProductUnit", "ProductUnitVID", "pu_", stringify_null=True)
    return units.withColumn("check", ops.first_failure([
        ("contact", F.col("contact_status")),
        ("product", F.col("product_status")),
        ("organisation", F.col("o_status")),
        ("creator", F.col("cr_status")),
        ("unit", F.col("pu_status")),
        ("warehouse", ops.setting_status(settings, "HostWarehouseID")),
        ("bank_account", F.col("bank_status")),
    ]))


def validate_service_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Each service invoice unit's first failing check in the source's order."""
    return check_columns(service_invoice_units(Tables(spark, folder)), "unit_id", "send_idd")


VALIDATE_SERVICE_INVOICES_SQL = f"""
WITH units AS ({units_sql(SERVICE_INVOICES)}), {_newest_member_sql()}, {_NEWEST_SERVICE},
{mapping_sql('org', 'Organization')}, {mapping_sql('cu', 'CreatorUser')}, {mapping_sql('pu', 'ProductUnit')}, {_BANKS},
u AS (
  SELECT u.unit_id, u.send_idd,
         {_header_checks_sql('h', 'personid', 'CreatorUser')},
         CASE WHEN s.serviceAid IS NULL OR s.serviceAid = 0 THEN 'FAILED' END AS c_product,
         {_map_status("coalesce(CAST(h.ProductUnitVID AS VARCHAR), 'None')", 'pu')} AS c_unit
  FROM units u JOIN service_invoice h ON h.idd = u.send_idd
  {_header_joins_sql('h', 'personid', 'CreatorUser')}
  LEFT JOIN newest_service s ON lower(h.ProducVtID) = s.sk
  LEFT JOIN pu ON pu.k = lower(rtrim(coalesce(CAST(h.ProductUnitVID AS VARCHAR), 'None'), ' '))
)
SELECT unit_id, send_idd, coalesce(c_contact, c_product, c_org, c_creator, c_unit, c_wh, c_bank) AS status,
       CASE WHEN c_contact IS NOT NULL THEN 'contact' WHEN c_product IS NOT NULL THEN 'product'
            WHEN c_org IS NOT NULL THEN 'organisation' WHEN c_creator IS NOT NULL THEN 'creator'
            WHEN c_unit IS NOT NULL THEN 'unit' WHEN c_wh IS NOT NULL THEN 'warehouse'
            WHEN c_bank IS NOT NULL THEN 'bank_account' END AS failed_check
FROM u
"""
