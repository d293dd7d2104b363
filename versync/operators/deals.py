"""Sales deals derived from synced invoice lines, at most one per (invoice, line).

Trigger products are a small dimension (broadcast after a size check);
synced invoices are the newest header version per invoice; the ledger of
deals already made is an anti join, so a line is never offered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versync.functions.keys import blank, guid, status_is
from versync.operators.common import bounded_broadcast
from versync.operators.resolve import newest_by, resolve_contact, resolve_product
from versync.operators.mappings import map_codes

# Deal title parts and the fallbacks for a missing line or invoice title.
TITLE_PREFIX = "فرصت فروش برای محصول: "
TITLE_MIDDLE = " - از فاکتور شماره: "
UNKNOWN_ITEM = "نامشخص"
SERVICES_TITLE = "خدمات"


def synced_invoices(headers: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The given columns of each invoice's newest version (lower-cased key ``_inv``), if its status is SYNCED."""
    best = F.max_by(F.struct("fetchStatus", *[c for c in cols if c != "fetchStatus"]), "idd")
    newest = headers.filter(F.col(key).isNotNull()).groupBy(guid(key).alias("_inv")).agg(best.alias("_h"))
    return newest.filter(status_is(F.col("_h.fetchStatus"), "SYNCED")).select("_inv", *[f"_h.{c}" for c in cols])


def active_triggers(triggers: DataFrame) -> DataFrame:
    """Trigger products with a funnel level (neither NULL nor 0), one row per product."""
    t = triggers.filter(F.col("funnel_level_id").isNotNull() & (F.col("funnel_level_id") != 0))
    t = t.groupBy("target_product_id").agg(F.min("funnel_level_id").alias("funnel_level_id"))
    return bounded_broadcast(t)


def match_deal_triggers(headers: DataFrame, live_lines: DataFrame, services: DataFrame, triggers: DataFrame,
                        deals_on: bool) -> DataFrame:
    """Live lines of synced store invoices whose product is a deal trigger with a funnel level.

    Returns ``invoice_vid``, ``item_vid``, ``item_idd``, ``product_id`` and
    ``funnel_level_id``, once per line version; nothing when deal creation is switched off.
    """
    # Few products are triggers, so most lines go before the invoices come in and repeats are folded.
    lines = resolve_product(live_lines.select("idd", "invoiceVID", "itemVID", "ProducVtID"), services, "ProducVtID")
    lines = lines.join(active_triggers(triggers), F.col("product_id") == F.col("target_product_id"), "inner")
    matched = lines.join(synced_invoices(headers, "invoiceVID", []), guid("invoiceVID") == F.col("_inv"), "inner")
    out = matched.select(
        F.col("_inv").alias("invoice_vid"),
        guid("itemVID").alias("item_vid"),
        F.col("idd").alias("item_idd"),
        F.col("product_id").cast("int"),
        F.col("funnel_level_id").cast("int"),
    ).dropDuplicates(["item_idd"])
    return out if deals_on else out.limit(0)


def exclude_linked(candidates: DataFrame, ledger: DataFrame, invoice_col: str, item_col: str, order_col: str) -> DataFrame:
    """Drops candidates whose (invoice, item) pair is in the ledger; keeps the lowest ``order_col`` per pair."""
    linked = ledger.select(
        F.lower("source_invoice_vid").alias("_li"), F.lower("source_item_pk").alias("_lp")
    ).distinct()
    fresh = candidates.join(
        linked, (F.col(invoice_col) == F.col("_li")) & (F.col(item_col) == F.col("_lp")), "left_anti"
    )
    others = [c for c in candidates.columns if c not in (invoice_col, item_col)]
    best = F.min_by(F.struct(*others), order_col).alias("_c")
    return fresh.groupBy(invoice_col, item_col).agg(best).select(invoice_col, item_col, *[F.col(f"_c.{c}").alias(c) for c in others])


def service_candidates(service_invoices: DataFrame, services: DataFrame, triggers: DataFrame, deals_on: bool) -> DataFrame:
    """Synced service invoices whose product is a trigger: pair (id, id)."""
    inv = synced_invoices(service_invoices, "id", ["idd", "ProducVtID"])
    inv = resolve_product(inv, services, "ProducVtID").filter(F.col("product_id").isNotNull())
    matched = inv.join(active_triggers(triggers), F.col("product_id") == F.col("target_product_id"), "inner")
    out = matched.select(
        F.col("_inv").alias("source_invoice_vid"),
        F.col("_inv").alias("source_item_pk"),
        F.lit("service").alias("kind"),
        F.col("idd").alias("source_idd"),
        F.col("product_id").cast("int"),
        F.col("funnel_level_id").cast("int"),
    )
    return out if deals_on else out.limit(0)


def deal_candidates(store_matches: DataFrame, service_matches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every store line and service invoice that should get a deal and has none yet."""
    store = store_matches.select(
        F.col("invoice_vid").alias("source_invoice_vid"),
        F.col("item_vid").alias("source_item_pk"),
        F.lit("store").alias("kind"),
        F.col("item_idd").alias("source_idd"),
        "product_id",
        "funnel_level_id",
    )
    both = store.unionByName(service_matches)
    return exclude_linked(both, ledger, "source_invoice_vid", "source_item_pk", "source_idd")


def deal_documents(candidates: DataFrame, headers: DataFrame, lines: DataFrame, service_invoices: DataFrame,
                   members: DataFrame, mappings: DataFrame, lookup_key: str) -> DataFrame:
    """The deal for each candidate: title, amount before discount and tax, funnel level, contact, product, owner.

    Store candidates read their line (by ``idd``) and newest header; service
    candidates read their service invoice row.  A NULL price or count gives
    amount NULL and the error ``bad_amount`` for that candidate only.
    """
    store_candidates = candidates.filter(F.col("kind") == "store")
    # Only the candidates' own line versions are read; repeats of a line are folded after that cut.
    wanted = store_candidates.select(F.col("source_idd").alias("idd")).distinct()
    line_rows = lines.join(wanted, "idd", "left_semi").dropDuplicates(["idd"])
    store = store_candidates.join(
        line_rows.select(F.col("idd").alias("source_idd"), F.col("Title").alias("_item_title"),
                         F.col("UnitPrice").cast("decimal(38,2)").alias("_price"), F.col("count").alias("_count")),
        "source_idd", "left",
    )
    invoices = store_candidates.select(F.col("source_invoice_vid").alias("_inv")).distinct()
    own_headers = headers.join(invoices, guid("invoiceVID") == F.col("_inv"), "left_semi")
    newest_headers = newest_by(own_headers, "invoiceVID", ["Title", "PersonVID", "CreatorUserVID"], "_h")
    store = store.join(newest_headers, F.col("source_invoice_vid") == F.col("_hkey"), "left").select(
        *candidates.columns, "_item_title", "_price", "_count",
        F.col("_hTitle").alias("_invoice_title"), F.col("_hPersonVID").alias("_person"),
        F.col("_hCreatorUserVID").alias("_creator"),
    )
    service = candidates.filter(F.col("kind") == "service").join(
        service_invoices.select(
            F.col("idd").alias("source_idd"), F.col("ServiceTitle").alias("_item_title"),
            F.col("UnitPrice").cast("decimal(38,2)").alias("_price"), F.col("count").alias("_count"),
            F.lit(None).cast("string").alias("_invoice_title"), F.col("personid").alias("_person"),
            F.col("CreatorUser").alias("_creator"),
        ),
        "source_idd", "left",
    )
    docs = store.unionByName(service)
    docs = resolve_contact(docs, members, "_person", lookup_key)
    docs = map_codes(docs, mappings, "CreatorUser", "_creator", prefix="_own_")
    item_title = F.when(blank("_item_title"), F.lit(UNKNOWN_ITEM)).otherwise(F.col("_item_title"))
    invoice_title = F.when(blank("_invoice_title"), F.lit(SERVICES_TITLE)).otherwise(F.col("_invoice_title"))
    price = F.col("_price").cast("bigint")
    bad = F.col("_price").isNull() | F.col("_count").isNull()
    amount = F.when(~bad, F.try_multiply(price, F.col("_count").cast("bigint")))
    return docs.select(
        "source_invoice_vid",
        "source_item_pk",
        F.concat(F.lit(TITLE_PREFIX), item_title, F.lit(TITLE_MIDDLE), invoice_title).alias("title"),
        amount.cast("bigint").alias("amount"),
        "funnel_level_id",
        F.col("contact_id").cast("int"),
        "product_id",
        F.col("_own_int").cast("int").alias("owner_user_id"),
        F.when(bad, F.lit("bad_amount")).alias("error"),
    )


def deal_answers(responses: DataFrame) -> DataFrame:
    """Successful deal answers: a code below 300 and a bare positive integer body (the deal id)."""
    ok = responses.filter((F.col("step") == "deal") & (F.col("status_code") < 300))
    deal_id = F.when(F.col("body").rlike(r"^\s*-?[0-9]+\s*$"), F.trim("body").try_cast("bigint"))
    return ok.withColumn("deal_id", deal_id).filter(F.col("deal_id") > 0)


def deal_links(answers: DataFrame, lines: DataFrame) -> DataFrame:
    """(invoice, item) pairs of deal answers with deal id and time; earliest answer per pair wins.

    Store lines find their invoice through the answered line version
    (``idd``); a service invoice is its own pair.  Pairs with no invoice part
    are dropped.
    """
    store_answers = answers.filter(F.col("entity") == "invoice_item")
    # Only the answered line versions are read; repeats of a line are folded after that cut.
    answered = store_answers.select("idd").distinct()
    line_inv = (
        lines.join(answered, "idd", "left_semi")
        .select(F.col("idd").alias("_lidd"), guid("invoiceVID").alias("_linv"))
        .dropDuplicates(["_lidd"])
    )
    store = store_answers.join(line_inv, F.col("idd") == F.col("_lidd"), "left")
    store = store.select(
        F.col("_linv").alias("source_invoice_vid"), guid("row_key").alias("source_item_pk"),
        "deal_id", "received_at", "response_id",
    )
    service = answers.filter(F.col("entity") == "service_invoice").select(
        guid("row_key").alias("source_invoice_vid"), guid("row_key").alias("source_item_pk"),
        "deal_id", "received_at", "response_id",
    )
    pairs = store.unionByName(service).filter(
        F.col("source_invoice_vid").isNotNull() & F.col("source_item_pk").isNotNull()
    )
    first = F.min_by(F.struct("deal_id", "received_at"), F.struct("received_at", "response_id")).alias("_f")
    return pairs.groupBy("source_invoice_vid", "source_item_pk").agg(first).select(
        "source_invoice_vid", "source_item_pk", F.col("_f.deal_id").cast("int").alias("deal_id"),
        F.col("_f.received_at").alias("created_on"),
    )


def record_deal_links(links: DataFrame, ledger: DataFrame) -> DataFrame:
    """The links whose pair is not in the ledger yet (compared ignoring case): the rows to append."""
    linked = ledger.select(F.lower("source_invoice_vid").alias("_li"), F.lower("source_item_pk").alias("_lp")).distinct()
    return links.join(
        linked, (F.col("source_invoice_vid") == F.col("_li")) & (F.col("source_item_pk") == F.col("_lp")), "left_anti"
    )


def list_deal_triggers(triggers: DataFrame) -> DataFrame:
    """Trigger products ordered by title, each with a nested category."""
    return triggers.select(
        "target_product_id",
        "product_title",
        F.when(F.col("product_category").isNotNull(), F.struct(F.col("product_category").alias("title"))).alias("category"),
        "funnel_id",
        "funnel_level_id",
        "added_on",
    ).orderBy("product_title", "target_product_id")


def replace_deal_triggers(selection: DataFrame, added_on) -> DataFrame:
    """A new trigger list from a user's product selection.

    ``selection`` has ``id``, ``title``, ``category`` (a struct with
    ``title``), ``funnel_id`` and ``funnel_level_id`` as text; the category
    title is flattened and funnel ids that are empty or not integers become
    NULL.
    """
    def int_or_null(c: str):
        return F.when(F.col(c).cast("string").rlike(r"^\s*-?[0-9]+\s*$"), F.trim(F.col(c).cast("string")).try_cast("int"))

    return selection.select(
        F.col("id").cast("int").alias("target_product_id"),
        F.col("title").alias("product_title"),
        F.col("category.title").alias("product_category"),
        F.lit(added_on).cast("timestamp").alias("added_on"),
        int_or_null("funnel_id").alias("funnel_id"),
        int_or_null("funnel_level_id").alias("funnel_level_id"),
    ).dropDuplicates(["target_product_id"])
