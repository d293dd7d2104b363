"""Entity descriptors, sync statuses and declared table schemas."""

from __future__ import annotations

from dataclasses import dataclass

# Sync states written to ``fetchStatus``.
SYNCED = "SYNCED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
IGNORED = "IGNORED"
SUPERSEDED = "SUPERSEDED"
UNCHANGED = "UNCHANGED"

SUPERSEDED_MESSAGE = "Superseded by a newer entry"


@dataclass(frozen=True)
class EntitySpec:
    """Describes one versioned source table.

    ``row_key`` names a version row (written back to), ``entity_key`` groups
    the versions of one business entity, ``target_id`` holds the id the CRM
    gave the entity and ``unit_column`` is the output name of the entity key
    in work-unit tables.
    """

    table: str
    row_key: str
    entity_key: str
    target_id: str
    target_type: str
    unit_column: str
    version: str = "idd"
    status: str = "fetchStatus"
    message: str = "fetchMessage"
    target_is_text: bool = False


MEMBERS = EntitySpec("membership", "memberVId", "personVId", "memberAid", "int", "person_vid")
SERVICES = EntitySpec("services", "serviceVid", "serviceVid", "serviceAid", "int", "service_vid")
STORE_INVOICES = EntitySpec("invoice_hed", "invoiceVID", "invoiceVID", "invoiceAID", "int", "invoice_vid")
INVOICE_LINES = EntitySpec("invoice_item", "itemVID", "itemVID", "ItemAID", "int", "item_vid")
SERVICE_INVOICES = EntitySpec("service_invoice", "id", "id", "invoiceAID", "int", "unit_id")
RECEIPTS = EntitySpec("receipt", "vID", "vID", "aID", "bigint", "receipt_vid", target_is_text=True)

SOURCE_SPECS = {s.table: s for s in (MEMBERS, SERVICES, STORE_INVOICES, INVOICE_LINES, SERVICE_INVOICES, RECEIPTS)}

# Declared column types of every table the jobs read.
SCHEMAS: dict[str, str] = {
    "membership": (
        "idd BIGINT, memberAid INT, personVId STRING, memberVId STRING, Creator INT, modifier INT, "
        "MembershipCode BIGINT, FinancialAccountCode BIGINT, name STRING, lastname STRING, CodeMelli STRING, "
        "Address1 STRING, TelNumber1 STRING, MobilePhoneNumber1 STRING, DebtorAmount BIGINT, Description STRING, "
        "gender INT, jobpost STRING, Birthday STRING, PersianMembershipDate STRING, RecognitionMethods STRING, "
        "isChange BOOLEAN, wallet INT, fetchStatus STRING, fetchMessage STRING"
    ),
    "services": (
        "idd BIGINT, serviceAid INT, serviceVid STRING, type INT, code BIGINT, title STRING, unitref INT, "
        "serviceGroup STRING, price BIGINT, isChange BOOLEAN, fetchStatus STRING, fetchMessage STRING"
    ),
    "invoice_hed": (
        "idd BIGINT, invoiceVID STRING, invoiceAID INT, Title STRING, OrganizationID STRING, IssueDate DATE, "
        "SellDate DATE, PersonVID STRING, TaxPercent DECIMAL(38,2), AdditionDeductionAmount DECIMAL(38,2), "
        "CreatorUserVID STRING, isDelete BOOLEAN, isChange BOOLEAN, fetchStatus STRING, fetchMessage STRING"
    ),
    "invoice_item": (
        "idd BIGINT, invoiceVID STRING, Title STRING, ItemAID INT, itemVID STRING, ProducVtID STRING, count BIGINT, "
        "UnitPrice BIGINT, DiscountAmount DECIMAL(38,2), ProductUnitVID INT, ProductType INT, index BIGINT, "
        "isDelete BOOLEAN, isChange BOOLEAN, fetchStatus STRING, fetchMessage STRING"
    ),
    "service_invoice": (
        "idd BIGINT, id STRING, invoiceAID INT, title STRING, OrganizationID STRING, IssueDate TIMESTAMP_NTZ, "
        "SellDat TIMESTAMP_NTZ, personid STRING, TaxPercent DECIMAL(38,2), discount DECIMAL(38,2), "
        "CreatorUser STRING, UnitPrice DECIMAL(38,2), count BIGINT, selTypeId INT, ProducVtID STRING, "
        "ServiceTitle STRING, ProductUnitVID INT, ProductType INT, index INT, isdelete BOOLEAN, ischange BOOLEAN, "
        "fetchStatus STRING, fetchMessage STRING"
    ),
    "receipt": (
        "idd BIGINT, aID STRING, vID STRING, tarikh DATE, personid STRING, fullname STRING, title STRING, "
        "Amount BIGINT, modeldaryaft STRING, ReceiveType STRING, BankName STRING, ChequeNumber STRING, "
        "sarresidcheck DATE, BankAccount STRING, Creator INT, modifier INT, isChange BOOLEAN, isDelete BOOLEAN, "
        "fetchStatus STRING, fetchMessage STRING"
    ),
    "code_mapping": "map_type STRING, source_id STRING, source_name STRING, target_id STRING",
    "deal_trigger_product": (
        "target_product_id INT, product_title STRING, product_category STRING, added_on TIMESTAMP, "
        "funnel_id INT, funnel_level_id INT"
    ),
    "invoice_deal_link": "source_invoice_vid STRING, source_item_pk STRING, deal_id INT, created_on TIMESTAMP",
    "sync_log": (
        "id BIGINT, job_id STRING, timestamp TIMESTAMP, status STRING, message STRING, duration_s DOUBLE, "
        "details STRING"
    ),
    "crm_response": (
        "response_id BIGINT, run_id BIGINT, job_id STRING, entity STRING, row_key STRING, idd BIGINT, "
        "step STRING, http_method STRING, path STRING, status_code INT, body STRING, received_at TIMESTAMP"
    ),
}

# GUID-valued text columns per source table: compared and conformed lower-cased.
GUID_COLUMNS: dict[str, tuple[str, ...]] = {
    "membership": ("personVId", "memberVId"),
    "services": ("serviceVid",),
    "invoice_hed": ("invoiceVID", "OrganizationID", "PersonVID", "CreatorUserVID"),
    "invoice_item": ("invoiceVID", "itemVID", "ProducVtID"),
    "service_invoice": ("id", "OrganizationID", "personid", "CreatorUser", "ProducVtID"),
    "receipt": ("vID", "personid", "ReceiveType", "BankAccount"),
}

SOURCE_TABLES = ("membership", "services", "invoice_hed", "invoice_item", "service_invoice", "receipt")

# Tables that carry a per-table minimum version ("floor") setting.
FLOORED_TABLES = ("membership", "services", "invoice_hed", "service_invoice", "receipt")

JOBS = (
    "deduplicate_members",
    "sync_contacts",
    "sync_products",
    "sync_store_invoices",
    "sync_service_invoices",
    "sync_receipts",
)
