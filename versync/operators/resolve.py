"""Dependency resolution and validation of work units.

Each resolver attaches a target id (or an error) to rows by joining a
one-row-per-key side: the newest member or service version per key, a
broadcast mapping, or the latest recorded target answer.  A validation is
then an ordered list of checks; the first failing check gives the unit its
status and name, as one ``coalesce`` over ``when`` expressions — errors are
columns, never exceptions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versync.functions.keys import blank, guid, integer_text, present_target
from versync.operators.common import bounded_broadcast
from versync.operators.delivery import integer_at, load_target_dimensions
from versync.operators.mappings import Settings, check_mapping, check_setting, map_codes

FAILED = "FAILED"
SKIPPED = "SKIPPED"
UNCHANGED = "UNCHANGED"

# The payment method picks the receipt column holding the account key:
# transfer uses the bank account, cheque the bank name, cash the cash desk.
RECEIPT_ROUTES = [("حواله", "BankAccount"), ("چک", "BankName"), ("نقد", "ReceiveType")]


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """``struct(status, failed_check)`` of the first check whose status is not NULL."""
    return F.coalesce(
        *[F.when(status.isNotNull(), F.struct(status.alias("status"), F.lit(name).alias("failed_check"))) for name, status in checks],
        F.struct(F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("failed_check")),
    )


def newest_by(df: DataFrame, key_col: str, cols: list[str], prefix: str) -> DataFrame:
    """The newest row per lower-cased key: ``<prefix>key`` plus ``<prefix>idd`` and the columns."""
    best = F.max_by(F.struct("idd", *cols), "idd")
    out = df.filter(F.col(key_col).isNotNull()).groupBy(guid(key_col).alias(f"{prefix}key")).agg(best.alias("_b"))
    return out.select(
        f"{prefix}key", F.col("_b.idd").alias(f"{prefix}idd"), *[F.col(f"_b.{c}").alias(f"{prefix}{c}") for c in cols]
    )


def resolve_contact(df: DataFrame, members: DataFrame, fk: str, lookup_key: str = "memberVId") -> DataFrame:
    """The newest member row whose ``lookup_key`` equals ``fk`` (ignoring case) must carry a target id.

    Adds ``member_idd``, ``contact_id`` (NULL on failure) and ``contact_status``.
    The newest row decides even when an older version holds an id; the
    placeholder 1 passes.  A member referred to by many rows (a walk-in
    guest) is a skewed key here; adaptive execution splits that partition.
    """
    side = newest_by(members, lookup_key, ["memberAid"], "_m")
    out = df.join(side, guid(fk) == F.col("_mkey"), "left")
    ok = F.coalesce(present_target(F.col("_mmemberAid")), F.lit(False))
    return (
        out.withColumn("member_idd", F.col("_midd"))
        .withColumn("contact_id", F.when(ok, F.col("_mmemberAid")))
        .withColumn("contact_status", F.when(~ok, F.lit(FAILED)))
        .drop("_mkey", "_midd", "_mmemberAid")
    )


def resolve_product(df: DataFrame, services: DataFrame, fk: str = "ProducVtID") -> DataFrame:
    """The newest service version for ``fk`` must carry a target id.

    Adds ``service_idd``, ``product_id`` and ``product_status``.  The newest
    version per service is a catalogue-sized side, broadcast after a size
    check, so a service on a tenth of all lines never skews a shuffle.
    """
    side = bounded_broadcast(newest_by(services, "serviceVid", ["serviceAid"], "_s"))
    out = df.join(side, guid(fk) == F.col("_skey"), "left")
    ok = F.coalesce(present_target(F.col("_sserviceAid")), F.lit(False))
    return (
        out.withColumn("service_idd", F.col("_sidd"))
        .withColumn("product_id", F.when(ok, F.col("_sserviceAid")))
        .withColumn("product_status", F.when(~ok, F.lit(FAILED)))
        .drop("_skey", "_sidd", "_sserviceAid")
    )


def attach_items(headers: DataFrame, live_lines: DataFrame) -> DataFrame:
    """Nests each header's live line ``idd`` list under it (joined on invoiceVID ignoring case).

    Adds ``item_idds`` (ascending, empty when none), ``line_count`` and
    ``items_status`` (FAILED without lines).  A line delivered twice shares
    its ``idd``, so collecting a set folds repeats inside the same
    aggregation, with no separate de-duplication shuffle.
    """
    per_invoice = (
        live_lines.filter(F.col("invoiceVID").isNotNull())
        .groupBy(guid("invoiceVID").alias("_ik"))
        .agg(F.array_sort(F.collect_set("idd")).alias("_idds"))
    )
    out = headers.join(per_invoice, guid("invoiceVID") == F.col("_ik"), "left")
    idds = F.coalesce(F.col("_idds"), F.array().cast("array<bigint>"))
    return (
        out.withColumn("item_idds", idds)
        .withColumn("line_count", F.size(idds).cast("int"))
        .withColumn("items_status", F.when(F.size(idds) == 0, F.lit(FAILED)))
        .drop("_ik", "_idds")
    )


def latest_bank_answers(responses: DataFrame) -> DataFrame:
    """Per organisation target id: the default bank account of the latest bank-account answer, if usable."""
    answers = responses.filter((F.col("step") == "bank_accounts") & F.col("row_key").isNotNull())
    latest = answers.groupBy(F.col("row_key").alias("_org")).agg(
        F.max_by(F.struct("status_code", "body"), F.struct("received_at", "response_id")).alias("_a")
    )
    account = integer_at(F.try_parse_json(F.col("_a.body")), "$.defaultBankAccountID")
    usable = (F.col("_a.status_code") < 300) & (account > 0)
    return bounded_broadcast(latest.select("_org", F.when(usable, account).cast("int").alias("_bank")))


def resolve_bank_account(df: DataFrame, mappings: DataFrame, responses: DataFrame,
                         org_col: str = "OrganizationID") -> DataFrame:
    """The default bank account of the row's mapped organisation, from recorded answers.

    Adds ``org_id`` (the Organization mapping target when an integer),
    ``bank_account_id`` and ``bank_status`` (FAILED when an organisation has
    no usable account).
    """
    mapped = map_codes(df, mappings, "Organization", org_col, prefix="_bo_")
    banks = latest_bank_answers(responses)
    out = mapped.withColumn("org_id", F.col("_bo_int")).join(
        banks, F.col("org_id").cast("string") == F.col("_org"), "left"
    )
    return (
        out.withColumn("bank_account_id", F.col("_bank"))
        .withColumn("bank_status", F.when(F.col("org_id").isNotNull() & F.col("_bank").isNull(), F.lit(FAILED)))
        .drop("_org", "_bank", "_bo_target", "_bo_error", "_bo_int")
    )


def resolve_categories(services: DataFrame, responses: DataFrame) -> DataFrame:
    """Matches each service's group to a known root category by exact title.

    Adds ``category_id``, ``category_action`` ('existing', 'create' or
    'fail' for a NULL or empty group) and ``category_status``.
    """
    known = load_target_dimensions(responses).filter(F.col("kind") == "category").select(
        F.col("key").alias("_title"), F.col("target_id").alias("_cid")
    )
    out = services.join(bounded_broadcast(known), F.col("serviceGroup") == F.col("_title"), "left")
    action = (
        F.when(blank("serviceGroup"), F.lit("fail"))
        .when(F.col("_cid").isNotNull(), F.lit("existing"))
        .otherwise(F.lit("create"))
    )
    return (
        out.withColumn("category_id", F.when(~blank("serviceGroup"), F.col("_cid")))
        .withColumn("category_action", action)
        .withColumn("category_status", F.when(action == "fail", F.lit(FAILED)))
        .drop("_title", "_cid")
    )


def route_receipt_account(receipts: DataFrame, mappings: DataFrame, settings: Settings) -> DataFrame:
    """Picks each receipt's target account from its payment method, else the default account.

    Adds ``route_key``, ``account_id`` (text as stored), ``account_source``
    ('mapped' or 'default') and ``account_status`` (SKIPPED with no account,
    FAILED when it is not an integer).
    """
    method = F.col("modeldaryaft")
    key = F.lit(None).cast("string")
    for value, column in reversed(RECEIPT_ROUTES):
        key = F.when(method == value, F.col(column)).otherwise(key)
    key = F.when(~blank(key), key)
    routed = map_codes(receipts.withColumn("route_key", key), mappings, "ReceiptAccount", "route_key", prefix="_ra_")
    mapped = F.when(F.col("route_key").isNotNull() & ~blank(F.col("_ra_target")), F.col("_ra_target"))
    default = settings.default("DefaultReceiptAccountID")
    has_default = default is not None and default != ""
    account = F.coalesce(mapped, F.lit(default if has_default else None).cast("string"))
    source = F.when(mapped.isNotNull(), F.lit("mapped")).when(account.isNotNull(), F.lit("default"))
    status = F.when(account.isNull(), F.lit(SKIPPED)).when(integer_text(account).isNull(), F.lit(FAILED))
    return (
        routed.withColumn("account_id", account)
        .withColumn("account_source", source)
        .withColumn("account_status", status)
        .drop("_ra_target", "_ra_error", "_ra_int")
    )


def setting_status(settings: Settings, name: str) -> Column:
    return F.lit(check_setting(settings.default(name))).cast("string")


def mapping_status(df: DataFrame, mappings: DataFrame, map_type: str, code: str | Column, prefix: str,
                   stringify_null: bool = False) -> DataFrame:
    """Adds ``<prefix>status`` (SKIPPED when unmapped, FAILED when not an integer) and ``<prefix>int``."""
    out = map_codes(df, mappings, map_type, code, prefix=prefix, stringify_null=stringify_null)
    return out.withColumn(f"{prefix}status", check_mapping(F.col(f"{prefix}error"), F.col(f"{prefix}int"))).drop(
        f"{prefix}error"
    )


def first_line_failure(lines: DataFrame) -> DataFrame:
    """Per invoice (lower-cased key), the first failing line check by ascending line ``idd``.

    ``lines`` carries ``product_status`` and ``unit_status``.  The result has
    ``_ik``, ``_line_fail`` (a ``struct(status, failed_check)``) and
    ``_line_idd``, the failing line; one aggregation, partial before the shuffle.
    """
    per_line = first_failure([("product", F.col("product_status")), ("unit", F.col("unit_status"))])
    flagged = lines.withColumn("_lf", per_line)
    failing = F.when(F.col("_lf.status").isNotNull(), F.col("idd"))
    return flagged.groupBy(guid("invoiceVID").alias("_ik")).agg(
        F.min_by("_lf", failing).alias("_line_fail"), F.min(failing).alias("_line_idd")
    )
