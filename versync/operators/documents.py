"""Document parts and builders: line numbers, prices, adjustments, custom fields, descriptions.

Every builder is a projection (and, for invoice lines, one grouping) over
work units; the nested request bodies are typed ``struct`` / ``array``
columns, serialised only when the outbox is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versync.functions.jalali import parse_jalali_text
from versync.functions.keys import blank, col, guid

# Titles of the invoice adjustments: tax, addition, deduction.
TAX_TITLE = "مالیات"
ADDITION_TITLE = "اضافات"
DEDUCTION_TITLE = "کسورات"

# Custom fields sent with a contact, in order: (key, display name, source column, kind).
CUSTOM_FIELDS = [
    ("MembershipCode", "کد عضویت", "MembershipCode", "long"),
    ("FinancialAccountCode", "شناسه حساب مالی", "FinancialAccountCode", "long"),
    ("DebtorAmount", "مانده حساب در ورزش سافت", "DebtorAmount", "long"),
    ("wallet", "موجودی کیف پول در ورزش سافت", "wallet", "long"),
    ("VSdescription", "توضیحات ورزش سافت", "Description", "string"),
    ("jobpost", "عنوان شغلی", "jobpost", "string"),
    ("registerationDate", "تاریخ عضویت", "PersianMembershipDate", "date"),
]


def iso_midnight(day: Column) -> Column:
    """A DATE as 'yyyy-MM-ddT00:00:00' text."""
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T00:00:00"))


def number_lines(lines: DataFrame, invoice_key: str | Column = "invoiceVID") -> DataFrame:
    """Line numbers per invoice: the stored ``index`` unless NULL or 0, else the 1-based position by ``idd``.

    A window partitioned by the invoice: one invoice's lines are a bounded,
    small group, sorted in one task.  The key is a column name, compared lower-cased, or an expression.
    """
    w = Window.partitionBy(guid(invoice_key) if isinstance(invoice_key, str) else invoice_key).orderBy("idd")
    position = F.row_number().over(w)
    idx = F.col("index").cast("bigint")
    return lines.withColumn("position", position.cast("int")).withColumn(
        "line_no", F.when(idx.isNotNull() & (idx != 0), idx).otherwise(F.col("position").cast("bigint"))
    )


def price_lines(lines: DataFrame) -> DataFrame:
    """Price fields of each line: truncated integers, discount type and amount.

    NULL or 0 price is 0; NULL or 0 count is 1; a positive discount sends
    ``discountType=false`` and the amount as text, otherwise ``true`` and the
    number 0; the discount percent is always '0'.
    """
    price = F.col("UnitPrice").cast("decimal(38,2)").cast("bigint")
    count = F.col("count").cast("bigint")
    discount = F.coalesce(F.col("DiscountAmount").cast("decimal(38,2)").cast("bigint"), F.lit(0))
    positive = discount > 0
    return lines.select(
        "*",
        F.coalesce(F.when(price != 0, price), F.lit(0)).cast("bigint").alias("unit_price"),
        F.coalesce(F.when(count != 0, count), F.lit(1)).cast("bigint").alias("unit_count"),
        (~positive).alias("discount_type"),
        F.when(positive, discount.cast("string")).otherwise(F.lit("0")).alias("discount_amount"),
        positive.alias("discount_is_text"),
        F.lit("0").alias("discount_percent"),
    )


def adjustments(headers: DataFrame, with_amount: bool = True) -> Column:
    """The ordered adjustment list of an invoice header (tax, then addition or deduction)."""
    tax = F.coalesce(F.col("TaxPercent").cast("decimal(38,2)").cast("bigint"), F.lit(0))
    items = [
        F.when(
            tax > 0,
            F.struct(
                F.lit(3).alias("type"), F.lit(True).alias("calc_type"), tax.alias("percent"),
                F.lit(None).cast("bigint").alias("amount"), F.lit(TAX_TITLE).alias("title"),
            ),
        )
    ]
    if with_amount:
        amount = F.coalesce(F.col("AdditionDeductionAmount").cast("decimal(38,2)").cast("bigint"), F.lit(0))
        items.append(
            F.when(
                amount != 0,
                F.struct(
                    F.when(amount > 0, 1).otherwise(2).alias("type"), F.lit(False).alias("calc_type"),
                    F.lit(None).cast("bigint").alias("percent"), F.abs(amount).alias("amount"),
                    F.when(amount > 0, F.lit(ADDITION_TITLE)).otherwise(F.lit(DEDUCTION_TITLE)).alias("title"),
                ),
            )
        )
    return F.array_compact(F.array(*items))


def custom_fields(members: DataFrame) -> Column:
    """The ordered, typed custom-field list of a member row.

    Numbers are present when not NULL (0 kept); text when neither NULL nor
    empty; the membership date when it converts from Jalali.
    """
    items = []
    for key, name, source, kind in CUSTOM_FIELDS:
        c = F.col(source)
        if kind == "long":
            present = c.isNotNull()
            number, text = c.cast("bigint"), F.lit(None).cast("string")
        elif kind == "string":
            present = ~blank(c)
            number, text = F.lit(None).cast("bigint"), c.cast("string")
        else:
            day = parse_jalali_text(c)
            present = day.isNotNull()
            number, text = F.lit(None).cast("bigint"), iso_midnight(day)
        items.append(
            F.when(
                present,
                F.struct(
                    F.lit(key).alias("field"), F.lit(name).alias("custom_name"), F.lit(kind).alias("kind"),
                    number.alias("number_value"), text.alias("text_value"),
                ),
            )
        )
    return F.array_compact(F.array(*items))


def payment_description(receipts: DataFrame) -> Column:
    """Receipt payment description: title, method, then bank, cheque number and cheque date when set."""
    title = F.concat(F.lit("Title: "), F.coalesce(F.col("title"), F.lit("None")))
    method = F.concat(
        F.lit("Payment Method: "),
        F.when(blank("modeldaryaft"), F.lit("N/A")).otherwise(F.col("modeldaryaft")),
    )

    def optional(label: str, c: Column) -> Column:
        return F.when(~blank(c), F.concat(F.lit(label), c))

    bank = optional("Bank: ", F.col("BankName"))
    cheque = optional("Cheque No: ", F.col("ChequeNumber"))
    due = F.when(F.col("sarresidcheck").isNotNull(), F.concat(F.lit("Cheque Date: "), F.date_format("sarresidcheck", "yyyy-MM-dd")))
    return F.concat_ws(" | ", title, method, bank, cheque, due)


def explode_positions(df: DataFrame, list_col: str, keys: list[str]) -> DataFrame:
    """One row per list element with its 1-based position."""
    return df.select(*keys, F.posexplode(col(list_col)).alias("_pos", "_item")).select(
        *keys, (F.col("_pos") + 1).cast("int").alias("position"), "_item.*"
    )


# ------------------------------------------------------------------ builders


def _variant_list(items: list[Column]) -> Column:
    """A JSON list whose elements have different shapes, kept exact by carrying each as a variant."""
    return F.array_compact(F.array(*items))


def custom_field_values(members: DataFrame) -> Column:
    """The custom-field list as the target expects it: one differently shaped object per kind."""
    items = []
    for key, name, source, kind in CUSTOM_FIELDS:
        c = F.col(source)
        base = [F.lit("PersonCustomField").alias("discriminator"), F.lit(key).alias("key"),
                F.lit(name).alias("customName"), F.lit(False).alias("delete")]
        if kind == "long":
            body = F.struct(F.lit("LongCustomField").alias("$type"), F.lit("LongCustomField").alias("customFieldType"),
                            *base, c.cast("bigint").alias("longValue"))
            present = c.isNotNull()
        elif kind == "string":
            body = F.struct(F.lit("StringFieldSetting").alias("$type"), F.lit("StringCustomField").alias("customFieldType"),
                            *base, c.cast("string").alias("stringValue"))
            present = ~blank(c)
        else:
            day = parse_jalali_text(c)
            body = F.struct(F.lit("DateTimeFieldSetting").alias("$type"), F.lit("DateTimeCustomField").alias("customFieldType"),
                            *base, iso_midnight(day).alias("dateValue"))
            present = day.isNotNull()
        items.append(F.when(present, F.parse_json(F.to_json(body))))
    return _variant_list(items)


def contact_create_document(units: DataFrame, owner_id: int | None = None) -> Column:
    """The nested contact document of a CREATE unit (``gender_id``, ``city_id``, ``acquaintance_id`` attached)."""
    mobile = F.col("MobilePhoneNumber1")
    phone = F.col("TelNumber1")
    address = F.col("Address1")
    empty = F.array().cast("array<string>")
    return F.struct(
        F.col("name").alias("name"),
        F.col("lastname").alias("lastName"),
        F.col("gender_id").alias("genderID"),
        F.when(~blank(mobile), F.array(mobile)).otherwise(empty).alias("mobiles"),
        F.when(~blank(phone), F.array(phone)).otherwise(empty).alias("phones"),
        F.when(~blank(address), F.array(F.struct(F.col("city_id").alias("cityID"), address.alias("address"))))
        .otherwise(F.array().cast("array<struct<cityID:int,address:string>>")).alias("addresses"),
        iso_midnight(parse_jalali_text("Birthday")).alias("birthDate"),
        F.lit(owner_id).cast("int").alias("ownerUserID"),
        F.col("CodeMelli").alias("nationalCode"),
        F.col("acquaintance_id").alias("acquaintionTypeID"),
        F.lit(False).alias("isMinData"),
        custom_field_values(units).alias("customFields"),
        *[empty.alias(n) for n in ("relatedCompanies", "emails", "webs", "faxes", "companyPartners",
                                     "personPartners", "workFieldIDs", "interactionTypeIDs")],
        F.lit("").alias("introducerName"),
    )


def contact_update_steps(units: DataFrame, owner_id: int | None = None) -> dict[str, Column]:
    """The up-to-three update steps of an UPDATE unit: core fields, address, custom fields.

    The address step needs the target's first existing address id
    (``existing_address_id``, from the core step's answer); the custom-field
    step is sent only when the list is not empty.
    """
    empty = F.array().cast("array<string>")
    core = F.struct(
        F.col("target_id").alias("id"), F.col("name").alias("name"), F.col("lastname").alias("lastName"),
        F.col("gender_id").alias("genderID"), F.lit(owner_id).cast("int").alias("ownerUserID"),
        F.col("CodeMelli").alias("nationalCode"), iso_midnight(parse_jalali_text("Birthday")).alias("birthDate"),
        F.col("acquaintance_id").alias("acquaintionTypeID"), F.lit(1).alias("contactLabelPriority"),
        F.lit(None).cast("int").alias("supportLevelID"), empty.alias("interactionTypeIDs"),
        empty.alias("workFieldIDs"), F.lit("").alias("introducerName"),
    )
    address = F.when(
        ~blank("Address1") & F.col("existing_address_id").isNotNull(),
        F.struct(F.col("existing_address_id").alias("id"), F.col("city_id").alias("cityID"), F.col("Address1").alias("address")),
    )
    fields = custom_field_values(units)
    custom = F.when(F.size(fields) > 0, F.struct(
        F.col("target_id").alias("entityId"), F.lit(1).alias("fieldType"), F.lit(4).alias("place"),
        fields.alias("customFieldDtos"),
    ))
    return {"update": core, "address": address, "custom_fields": custom}


def product_document(units: DataFrame) -> Column:
    """The product document of a service unit (``category_id``, ``type_id``, ``unit_id`` attached)."""
    code = F.col("code")
    return F.struct(
        F.col("title").alias("title"), F.col("category_id").alias("categoryID"), F.col("type_id").alias("type"),
        F.col("unit_id").alias("unitID"), F.col("price").alias("sellPrice"),
        F.when(code.isNotNull() & (code != 0), code.cast("string")).alias("abbreviationCode"),
        F.lit(0).cast("bigint").alias("initialBuyPrice"), F.lit(0).cast("bigint").alias("endPrice"),
        F.when(F.col("action") == "UPDATE", F.col("target_id")).alias("id"),
    )


def invoice_line_item(lines: DataFrame, warehouse_id: int | None) -> Column:
    """One invoice line as the target expects it; the discount amount is text or the number 0."""
    quoted = F.concat(F.lit('"'), F.col("discount_amount"), F.lit('"'))
    discount = F.when(F.col("discount_is_text"), F.parse_json(quoted)).otherwise(
        F.parse_json(F.lit("0"))
    )
    return F.struct(
        F.col("product_id").alias("productID"), F.col("Title").alias("title"), F.col("unit_count").alias("count"),
        F.col("unit_price").alias("unitPrice"), F.col("product_unit_id").alias("productUnitID"),
        F.lit(warehouse_id).cast("int").alias("hostWarehouseID"), F.col("ProductType").alias("productType"),
        F.col("line_no").alias("index"), F.col("discount_type").alias("discountType"),
        discount.alias("discountAmount"), F.col("discount_percent").alias("discountPercent"),
    )


def adjustment_values(headers: DataFrame, with_amount: bool = True) -> Column:
    """The adjustment list with each element shaped as the target expects (percent or amount)."""
    listed = adjustments(headers, with_amount)
    return F.transform(
        listed,
        lambda a: F.parse_json(F.to_json(F.when(
            a["type"] == 3,
            F.struct(a["title"].alias("title"), a["type"].alias("type"), a["calc_type"].alias("calcType"),
                     a["percent"].alias("percent"), F.lit(None).cast("bigint").alias("amount")),
        ).otherwise(
            F.struct(a["title"].alias("title"), a["type"].alias("type"), a["calc_type"].alias("calcType"),
                     F.lit(None).cast("bigint").alias("percent"), a["amount"].alias("amount")),
        ), {"ignoreNullFields": "true"})),
    )


def invoice_document(date_col: str) -> Column:
    """The invoice header document (``contact_id``, ``org_id``, ``owner_id``, ``bank_account_id``,
    ``items`` and ``additions`` attached)."""
    from versync.functions.jalali import jalali_stamp

    return F.struct(
        F.col("Title").alias("title"), F.col("org_id").alias("organizationID"), F.lit(1).alias("invoiceType"),
        jalali_stamp(date_col).alias("date"), F.col("contact_id").alias("personID"),
        F.array().cast("array<int>").alias("personIDs"), F.array().cast("array<int>").alias("companyIDs"),
        F.col("items").alias("items"), F.col("additions").alias("additionDeductions"),
        F.lit(False).alias("onlinePayment"), F.col("owner_id").alias("ownerUserID"),
        F.col("bank_account_id").alias("bankAccountID"),
    )


def invoice_edit(document: Column, target_id: Column) -> Column:
    """An update's edit document: adds ``id``, drops ``personIDs``, moves ``items`` to ``EditedItems``
    and adds empty ``DeletedItemIDs`` and ``NewItems``."""
    return (
        document.withField("id", target_id)
        .withField("DeletedItemIDs", F.array().cast("array<int>"))
        .withField("EditedItems", document.getField("items"))
        .withField("NewItems", F.array().cast("array<int>"))
        .dropFields("personIDs", "items")
    )


def receipt_document(receipts: DataFrame) -> Column:
    """A wallet charge with exactly one cash payment (``contact_id`` and ``account_int`` attached)."""
    from versync.functions.jalali import jalali_stamp
    from versync.functions.words import amount_words

    return F.struct(
        F.col("contact_id").alias("personID"), F.col("title").alias("description"), F.lit(True).alias("paymentType"),
        F.lit(True).alias("walletCharge"), F.array().cast("array<int>").alias("invoices"),
        F.array(F.struct(
            payment_description(receipts).alias("description"), jalali_stamp("tarikh").alias("date"),
            F.col("Amount").cast("bigint").alias("amount"), F.col("account_int").alias("accountID"),
            amount_words("Amount").alias("amountInWord"),
        )).alias("cashPayments"),
        F.array().cast("array<int>").alias("checkPayments"),
    )
