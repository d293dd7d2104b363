"""Jobs that build the request documents of each entity kind."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.functions.keys import guid
from versync.model import SERVICES
from versync.operators import documents as docs
from versync.operators import resolve
from versync.operators.common import cut_lineage
from versync.operators.delivery import request_key, to_requests
from versync.operators.mappings import Settings, map_codes, setting_int
from versync.plans.resolve import (
    VALIDATE_PRODUCTS_SQL,
    contact_units,
    pending_invoice_lines,
    product_units,
    receipt_units,
    service_invoice_units,
    store_invoice_units,
)
from versync.sources.tables import Tables


# What the requests that create product categories are about.
CATEGORY = "product_category"


def exact_json(document: Column) -> Column:
    """The JSON text of a request body; NULL fields are sent, so that an update can clear them."""
    return F.to_json(document, {"ignoreNullFields": "false"})


def _passing(units: DataFrame) -> DataFrame:
    """Units whose every check passed."""
    return units.filter(F.col("check.status").isNull())


def member_documents(t: Tables, units: DataFrame | None = None) -> DataFrame:
    """Member units passing local checks with the mapped gender, city and acquaintance ids attached.

    ``units`` are :func:`versync.plans.resolve.contact_units`, computed here when not given.
    """
    settings = Settings.read(t["code_mapping"])
    units = _passing(contact_units(t) if units is None else units)
    units = map_codes(units, t["code_mapping"], "RecognitionMethods", "RecognitionMethods", prefix="_r_")
    return (
        units.withColumn("gender_id", F.col("g_int"))
        .withColumn("city_id", F.lit(setting_int(settings.default("DefaultCityID"))).cast("int"))
        .withColumn("acquaintance_id", F.when(F.col("_r_int") != 0, F.col("_r_int")))
    )


def member_bodies(t: Tables, units: DataFrame | None = None, owner_id: int | None = None) -> DataFrame:
    """Create and core-update request bodies of the member units: ``send_idd``, ``row_key``, ``action``, ``body``.

    ``owner_id`` is the target's id of the user that owns the contacts.
    """
    members = member_documents(t, units)
    create = exact_json(docs.contact_create_document(members, owner_id))
    core = exact_json(docs.contact_update_steps(members, owner_id)["update"])
    return members.select("send_idd", F.col("memberVId").alias("row_key"), "action",
                          F.when(F.col("action") == "CREATE", create).otherwise(core).alias("body"))


def member_follow_ups(t: Tables, units: DataFrame) -> DataFrame:
    """The steps that follow the core update of member units: ``send_idd``, ``row_key``, ``step``, ``body``.

    The address needs ``existing_address_id``, the id of an address the target holds; custom fields go out if
    the member has any.
    """
    updates = member_documents(t, units).filter(F.col("action") == "UPDATE")
    if "existing_address_id" not in updates.columns:
        updates = updates.withColumn("existing_address_id", F.lit(None).cast("bigint"))
    steps = docs.contact_update_steps(updates)
    bodies = F.array(*[F.struct(F.lit(step).alias("step"), exact_json(steps[step]).alias("body")) for step in ("address", "custom_fields")])
    return updates.select("send_idd", F.col("memberVId").alias("row_key"), F.inline(bodies)).filter(F.col("body").isNotNull())


def contact_create_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The nested contact document of every CREATE member unit that passes its checks."""
    units = member_documents(Tables(spark, folder)).filter(F.col("action") == "CREATE")
    return units.select("person_vid", "send_idd", docs.contact_create_document(units).alias("document"))


def contact_update_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three update steps per UPDATE member unit, one row per step that is sent.

    The first existing address id comes from the newest successful core-step
    answer recorded for the unit.
    """
    t = Tables(spark, folder)
    units = member_documents(t).filter(F.col("action") == "UPDATE")
    answers = t["crm_response"].filter(
        (F.col("entity") == "membership") & (F.col("step") == "update") & (F.col("status_code") < 300)
    )
    address = F.try_variant_get(F.try_parse_json("body"), "$.addresses[0].id", "bigint")
    latest = answers.groupBy(guid("row_key").alias("_rk")).agg(
        F.max_by(address, F.struct("received_at", "response_id")).alias("existing_address_id")
    )
    units = units.join(latest, guid("memberVId") == F.col("_rk"), "left")
    steps = docs.contact_update_steps(units)
    rows = [
        units.select("person_vid", "send_idd", F.lit(name).alias("step"), exact_json(doc).alias("body"))
        .filter(doc.isNotNull())
        for name, doc in steps.items()
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def product_fields(t: Tables, units: DataFrame) -> DataFrame:
    """Product document fields of the passing service units whose category is known."""
    units = _passing(units)
    units = resolve.resolve_categories(units, t["crm_response"]).filter(F.col("category_action") == "existing")
    code = F.col("code")
    return units.select(
        "service_vid",
        "send_idd",
        F.col("serviceVid").alias("row_key"),
        F.when(F.col("action") == "UPDATE", F.col("target_id")).cast("int").alias("id"),
        "title",
        F.col("price").cast("bigint").alias("sell_price"),
        F.col("category_id").cast("bigint"),
        F.col("t_int").cast("int").alias("type_id"),
        F.col("u_int").cast("int").alias("unit_id"),
        F.when(code.isNotNull() & (code != 0), code.cast("string")).alias("code"),
        F.lit(0).cast("bigint").alias("initial_buy_price"),
        F.lit(0).cast("bigint").alias("end_price"),
    )


def missing_categories(t: Tables, units: DataFrame) -> DataFrame:
    """The root categories that service units need and the target lacks: title, parent_id (0) and waiting_units.

    A title counts whether or not its units pass their other checks, since the category comes first.
    """
    units = resolve.resolve_categories(units, t["crm_response"])
    missing = units.filter(F.col("category_id").isNull() & (F.col("serviceGroup") != ""))
    return missing.groupBy(F.col("serviceGroup").alias("title")).agg(
        F.lit(0).alias("parent_id"), F.count(F.lit(1)).alias("waiting_units"))


def category_requests(missing: DataFrame, run_id: int, job_id: str) -> DataFrame:
    """One create request per missing category; its row key is the exact title."""
    body = exact_json(F.struct("title", F.col("parent_id").alias("parentId")))
    rows = missing.select(F.col("title").alias("row_key"), F.lit(None).cast("bigint").alias("idd"), body.alias("body"))
    return to_requests(rows, run_id, job_id, CATEGORY, route(CATEGORY, "create"), "POST", "create")


def create_missing_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Product categories to create before any product is sent; :func:`versync.plans.sync.sync_products` sends them."""
    t = Tables(spark, folder)
    return missing_categories(t, product_units(t))


def product_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Product document fields of every service unit that passes its checks and has a known category."""
    t = Tables(spark, folder)
    return product_fields(t, product_units(t)).drop("send_idd", "row_key")


def _product_documents_sql() -> str:
    from versync.plans.resolve import known_categories_sql, mapping_sql, units_sql

    return f"""
WITH checks AS ({VALIDATE_PRODUCTS_SQL}),
units AS ({units_sql(SERVICES)}),
{known_categories_sql()}, {mapping_sql('pt', 'ProductType')}, {mapping_sql('pu', 'ProductUnit')}
SELECT u.service_vid, CAST(CASE WHEN u.action = 'UPDATE' THEN u.target_id END AS INTEGER) AS id,
       s.title, s.price AS sell_price, k.cid AS category_id,
       CAST(TRY_CAST(trim(pt.target_id) AS BIGINT) AS INTEGER) AS type_id,
       CAST(TRY_CAST(trim(pu.target_id) AS BIGINT) AS INTEGER) AS unit_id,
       CASE WHEN s.code IS NOT NULL AND s.code <> 0 THEN CAST(s.code AS VARCHAR) END AS code,
       0::BIGINT AS initial_buy_price, 0::BIGINT AS end_price
FROM units u JOIN checks c ON c.service_vid = u.service_vid AND c.status IS NULL
JOIN services s ON s.idd = u.send_idd
JOIN known k ON k.title = s.serviceGroup
LEFT JOIN pt ON pt.k = lower(rtrim(coalesce(CAST(s.type AS VARCHAR), 'None'), ' '))
LEFT JOIN pu ON pu.k = lower(rtrim(coalesce(CAST(s.unitref AS VARCHAR), 'None'), ' '))
"""


PRODUCT_DOCUMENTS_SQL = _product_documents_sql()


def store_invoice_lines(t: Tables, settings: Settings) -> DataFrame:
    """Priced, numbered lines of every pending store invoice, each as a document element, grouped per invoice."""
    lines = resolve.resolve_product(pending_invoice_lines(t), t["services"])
    lines = map_codes(lines, t["code_mapping"], "ProductUnit", "ProductUnitVID", prefix="_pu_", stringify_null=True)
    # Lines are dealt out by invoice once; folding repeats, numbering and nesting all work on that.
    lines = lines.withColumn("_items_ik", guid("invoiceVID")).repartition("_items_ik").dropDuplicates(["_items_ik", "idd"])
    lines = docs.number_lines(docs.price_lines(lines.withColumn("product_unit_id", F.col("_pu_int"))), F.col("_items_ik"))
    warehouse = setting_int(settings.default("HostWarehouseID"))
    element = docs.invoice_line_item(lines, warehouse)
    return lines.groupBy("_items_ik").agg(
        F.transform(
            F.array_sort(
                F.collect_list(F.struct(F.col("idd"), element.alias("e"))),
                lambda a, b: F.when(a["idd"] < b["idd"], -1).when(a["idd"] > b["idd"], 1).otherwise(0),
            ),
            lambda x: x["e"],
        ).alias("items")
    )


def store_invoice_bodies(t: Tables, units: DataFrame) -> DataFrame:
    """Request bodies of the passing store invoice units: edit documents for updates, with the create
    document (``create_body``) for those the target turns out to have lost."""
    settings = Settings.read(t["code_mapping"])
    units = _passing(units)
    units = units.withColumn("owner_id", F.col("cr_int")).withColumn("additions", docs.adjustment_values(units))
    units = units.join(store_invoice_lines(t, settings), F.col("invoice_vid") == F.col("_items_ik"), "left")
    doc = docs.invoice_document("IssueDate")
    body = F.when(F.col("action") == "UPDATE", exact_json(docs.invoice_edit(doc, F.col("target_id")))).otherwise(exact_json(doc))
    return units.select("invoice_vid", "send_idd", F.col("invoiceVID").alias("row_key"), "action", body.alias("body"),
                        exact_json(doc).alias("create_body"))


def store_invoice_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The nested store invoice document of every unit that passes every check."""
    t = Tables(spark, folder)
    return store_invoice_bodies(t, store_invoice_units(t)).drop("row_key", "create_body")


def invoice_edit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Edit documents of UPDATE store and service invoice units."""
    store = store_invoice_documents(spark, folder).filter(F.col("action") == "UPDATE")
    service = service_invoice_documents(spark, folder).filter(F.col("action") == "UPDATE")
    return store.select(F.lit("invoice_hed").alias("entity"), F.col("invoice_vid").alias("unit"), "send_idd", "body").unionByName(
        service.select(F.lit("service_invoice").alias("entity"), F.col("unit_id").alias("unit"), "send_idd", "body")
    )


def service_invoice_bodies(t: Tables, units: DataFrame) -> DataFrame:
    """Request bodies of the passing service invoice units: one line from the flat row."""
    settings = Settings.read(t["code_mapping"])
    units = _passing(units)
    lines = docs.price_lines(
        units.withColumn("DiscountAmount", F.col("discount")).withColumn("product_unit_id", F.col("pu_int"))
        .withColumn("invoice_title", F.col("title")).withColumn("Title", F.col("ServiceTitle"))
    ).withColumn("line_no", F.coalesce(F.when(F.col("index") != 0, F.col("index").cast("bigint")), F.lit(1).cast("bigint")))
    warehouse = setting_int(settings.default("HostWarehouseID"))
    lines = lines.withColumn("items", F.array(docs.invoice_line_item(lines, warehouse)))
    lines = lines.withColumn("owner_id", F.col("cr_int")).withColumn("additions", docs.adjustment_values(lines, with_amount=False))
    lines = lines.withColumn("Title", F.col("invoice_title"))
    doc = docs.invoice_document("IssueDate")
    body = F.when(F.col("action") == "UPDATE", exact_json(docs.invoice_edit(doc, F.col("target_id")))).otherwise(exact_json(doc))
    return lines.select("unit_id", "send_idd", F.col("id").alias("row_key"), "action", body.alias("body"),
                        exact_json(doc).alias("create_body"))


def service_invoice_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice document built from one flat service invoice row."""
    t = Tables(spark, folder)
    return service_invoice_bodies(t, service_invoice_units(t)).drop("row_key", "create_body")


def receipt_bodies(units: DataFrame) -> DataFrame:
    """Wallet-charge request bodies of the passing receipt units (always created)."""
    units = _passing(units).withColumn("account_int", F.trim("account_id").try_cast("int"))
    return units.select("receipt_vid", "send_idd", F.col("vID").alias("row_key"), F.lit("CREATE").alias("action"),
                        exact_json(docs.receipt_document(units)).alias("body"))


def receipt_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A wallet-charge income document per receipt unit that passes its checks."""
    return receipt_bodies(receipt_units(Tables(spark, folder))).drop("row_key", "action")


# Last part of a request's path where it isn't the name of the step.
STEP_PATHS = {"address": "address", "custom_fields": "fields", "confirm": "status"}


def route(entity: str, step: str) -> str:
    """The target's path for one step of an entity's requests."""
    return f"/api/{entity}/{STEP_PATHS.get(step, step)}"


def product_bodies(t: Tables, units: DataFrame) -> DataFrame:
    """Request bodies of the passing service units whose category is known, as for invoices."""
    fields = product_fields(t, units)
    body = lambda ident: exact_json(F.struct(
        F.col("title"), F.col("category_id").alias("categoryID"), F.col("type_id").alias("type"),
        F.col("unit_id").alias("unitID"), F.col("sell_price").alias("sellPrice"), F.col("code").alias("abbreviationCode"),
        F.col("initial_buy_price").alias("initialBuyPrice"), F.col("end_price").alias("endPrice"), ident.alias("id"),
    ))
    action = F.when(F.col("id").isNotNull(), F.lit("UPDATE")).otherwise(F.lit("CREATE"))
    return fields.select("send_idd", "row_key", action.alias("action"), body(F.col("id")).alias("body"),
                         body(F.lit(None).cast("int")).alias("create_body"))


def outbox(bodies: DataFrame, entity: str, run_id: int, job_id: str) -> DataFrame:
    """Outbox rows of request bodies (``send_idd``, ``row_key``, ``body`` and ``action`` or ``step``), in one pass."""
    step = F.col("step") if "step" in bodies.columns else F.lower("action")
    path = F.lit(None).cast("string")
    for name in ("create", "update", *STEP_PATHS, "deal"):
        path = F.when(step == name, F.lit(route(entity, name))).otherwise(path)
    idd = F.col("send_idd").cast("bigint")
    return bodies.select(
        request_key(F.lit(run_id), F.lit(entity), F.col("row_key"), idd, step).alias("request_key"),
        F.lit(run_id).cast("bigint").alias("run_id"), F.lit(job_id).alias("job_id"), F.lit(entity).alias("entity"), "row_key",
        idd.alias("idd"), step.alias("step"), F.when(step.isin("create", "deal"), F.lit("POST")).otherwise(F.lit("PUT")).alias("http_method"),
        path.alias("path"), "body")


def build_requests(spark: SparkSession, folder: str, run_id: int = 0) -> DataFrame:
    """The outbox of one run over every entity kind: request key, step, method, path and exact JSON body.

    Confirmations, addresses and repeated creates follow from answers; a run adds them as the answers come.
    """
    t = Tables(spark, folder)
    members = cut_lineage(contact_units(t))
    parts = [
        outbox(member_bodies(t, members), "membership", run_id, "sync_contacts"),
        outbox(member_follow_ups(t, members), "membership", run_id, "sync_contacts"),
        outbox(product_bodies(t, product_units(t)), "services", run_id, "sync_products"),
        outbox(store_invoice_bodies(t, store_invoice_units(t)), "invoice_hed", run_id, "sync_store_invoices"),
        outbox(service_invoice_bodies(t, service_invoice_units(t)), "service_invoice", run_id, "sync_service_invoices"),
        outbox(receipt_bodies(receipt_units(t)), "receipt", run_id, "sync_receipts"),
    ]
    return reduce(DataFrame.unionByName, parts)
