"""Code mappings and settings: lookups, settings, discovery, worksheets and edits.

The mapping table is ``(map_type, source_id, source_name, target_id)``,
unique on the pair, and also stores settings (``SystemSettings``,
``Defaults``, ``MinimumIddFilter``).  Settings shape plans (a version floor
becomes a literal filter that reaches the Parquet scan), so they are read
once, as a handful of rows; code lookups stay DataFrames and join as
broadcast dimensions behind a size check.
"""

from __future__ import annotations

from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versync.functions.keys import DIGITS_ONLY, col, integer_text, loose
from versync.operators.common import bounded_broadcast, page_of

SETTING_TYPES = ("SystemSettings", "Defaults", "MinimumIddFilter")

# The default settings and mappings every installation starts with, as
# (map_type, source_id, display name, target_id).
DEFAULT_MAPPINGS = [
    ("SystemSettings", "InvoicePersonLookupKey", "Member column that invoices refer to", "memberVId"),
    ("SystemSettings", "DealCreationEnabled", "Create deals from invoices (1 = yes)", "0"),
    ("Defaults", "HostWarehouseID", "Warehouse of invoice lines", "2082"),
    ("Defaults", "DefaultCityID", "City of contact addresses", "82"),
    ("Defaults", "DefaultReceiptAccountID", "Account of receipts without a mapping", "1"),
    ("MinimumIddFilter", "membership", "First idd of membership", ""),
    ("MinimumIddFilter", "services", "First idd of services", ""),
    ("MinimumIddFilter", "invoice_hed", "First idd of invoice_hed", ""),
    ("MinimumIddFilter", "service_invoice", "First idd of service_invoice", ""),
    ("MinimumIddFilter", "receipt", "First idd of receipt", ""),
    ("Gender", "0", "Male", "1"),
    ("Gender", "1", "Female", "2"),
    ("ProductType", "1", "Goods", "1"),
    ("ProductType", "2", "Service", "3"),
]


# Settings of the mapping tables that jobs hold open; a job that opens the table anew reads them anew.
_SETTINGS: WeakKeyDictionary[DataFrame, "Settings"] = WeakKeyDictionary()


class Settings:
    """Setting values read from the mapping table (``SystemSettings``, ``Defaults``, floors)."""

    def __init__(self, values: dict[tuple[str, str], str]):
        self.values = values

    @classmethod
    def read(cls, mappings: DataFrame) -> "Settings":
        """Reads the named settings once for each opened mapping table, so that one job sees one state."""
        if mappings not in _SETTINGS:
            _SETTINGS[mappings] = cls._read(mappings)
        return _SETTINGS[mappings]

    @classmethod
    def _read(cls, mappings: DataFrame) -> "Settings":
        names = [name.lower() for kind, name, _, _ in DEFAULT_MAPPINGS if kind in SETTING_TYPES]
        rows = (
            mappings.filter(F.col("map_type").isin(*SETTING_TYPES) & F.lower(F.rtrim("source_id")).isin(names))
            .groupBy("map_type", "source_id").agg(F.min(F.coalesce("target_id", F.lit(""))).alias("target_id"))
            .collect()
        )
        values: dict[tuple[str, str], str] = {}
        for r in sorted(rows, key=lambda r: (r.map_type, r.source_id or "", r.target_id or "")):
            if r.source_id is None:
                continue
            values.setdefault((r.map_type, r.source_id.rstrip(" ").lower()), r.target_id)
        return cls(values)

    def get(self, map_type: str, name: str) -> str | None:
        return self.values.get((map_type, name.lower()))

    def floor(self, table: str) -> int | None:
        """Minimum ``idd`` of a table: only a non-empty string of ASCII digits counts."""
        v = self.get("MinimumIddFilter", table)
        if v is not None and v != "" and all("0" <= ch <= "9" for ch in v):
            return int(v)
        return None

    @property
    def lookup_key(self) -> str:
        v = self.get("SystemSettings", "InvoicePersonLookupKey")
        return v if v else "memberVId"

    @property
    def deals_on(self) -> bool:
        return self.get("SystemSettings", "DealCreationEnabled") == "1"

    def default(self, name: str) -> str | None:
        return self.get("Defaults", name)


def mapping_lookup(mappings: DataFrame, map_type: str) -> DataFrame:
    """One row per loosely-compared source id of a mapping type: ``map_key``, ``map_target``.

    The result is a dimension bounded by the mapping table and is broadcast
    after a size check.
    """
    m = (
        mappings.filter(F.col("map_type") == map_type)
        .groupBy(loose("source_id").alias("map_key"))
        .agg(F.min("target_id").alias("map_target"))
    )
    return bounded_broadcast(m)


def map_codes(df: DataFrame, mappings: DataFrame, map_type: str, code: str | Column,
              prefix: str = "", stringify_null: bool = False) -> DataFrame:
    """Translates a code through one mapping type.

    Adds ``<prefix>target`` (the stored target text), ``<prefix>error``
    (``null_key`` for a NULL code, ``unknown_key`` when no mapping row has
    it) and ``<prefix>int`` (the target as an integer, NULL when it is not
    one).  With ``stringify_null`` a NULL code looks up the text ``'None'``
    the way a stringified NULL does in the source application.
    """
    code_col = col(code).cast("string")
    if stringify_null:
        code_col = F.coalesce(code_col, F.lit("None"))
    lk = mapping_lookup(mappings, map_type)
    key = f"_{prefix}mkey"
    joined = df.withColumn(key, loose(code_col)).join(
        lk.withColumnRenamed("map_key", key), on=key, how="left"
    )
    target = F.col("map_target")
    error = (
        F.when(code_col.isNull(), F.lit("null_key"))
        .when(target.isNull(), F.lit("unknown_key"))
    )
    return (
        joined.withColumn(f"{prefix}target", target)
        .withColumn(f"{prefix}error", error)
        .withColumn(f"{prefix}int", integer_text(target, "int"))
        .drop(key, "map_target")
    )


def check_mapping(error: Column, as_int: Column) -> Column:
    """Status of a required mapping: SKIPPED when missing, FAILED when not an integer."""
    return F.when(error.isNotNull(), F.lit("SKIPPED")).when(as_int.isNull(), F.lit("FAILED"))


def check_setting(value: str | None) -> str | None:
    """Status of a required default: SKIPPED when absent, FAILED when not an integer."""
    if value is None:
        return "SKIPPED"
    v = value.strip(" ")
    body = v[1:] if v[:1] in "+-" else v
    if body == "" or not all("0" <= ch <= "9" for ch in body):
        return "FAILED"
    return None


def setting_int(value: str | None) -> int | None:
    return int(value.strip(" ")) if value is not None and check_setting(value) is None else None


def discover_codes(sources: list[tuple[DataFrame, str, str | None]]) -> DataFrame:
    """Distinct codes over several (table, code column, name column) sources.

    Codes are the non-NULL values as text, compared ignoring case and
    trailing spaces and returned that way; the name defaults to the code and
    the smallest name wins.
    """
    parts = []
    for df, code, name in sources:
        c = F.col(code).cast("string")
        n = F.col(name).cast("string") if name else c
        parts.append(df.filter(c.isNotNull()).select(loose(c).alias("source_id"), n.alias("source_name")))
    return reduce(DataFrame.unionByName, parts).groupBy("source_id").agg(F.min("source_name").alias("source_name"))


def mapping_worksheet(discovered: DataFrame, mappings: DataFrame, map_type: str, page: int = 1,
                      per_page: int = 20) -> DataFrame:
    """Discovered codes overlaid with saved mappings, one page of the editing list.

    ``discovered`` has one column ``code``; codes compare without case and
    their name defaults to the (lower-cased) code.  Saved rows match without
    case and trailing spaces, win for their code and keep their spelling;
    saved-only rows stay; unsaved codes get target ''.  Sorted by lower-cased
    name, then id, with the total and page count.
    """
    disc = discovered.filter(F.col("code").isNotNull()).select(F.lower("code").alias("_k")).distinct()
    saved = (
        mappings.filter(F.col("map_type") == map_type)
        .groupBy(loose("source_id").alias("_sk"))
        .agg(F.min_by(F.struct("source_id", "source_name", "target_id"), "source_id").alias("_s"))
    )
    both = disc.join(saved, F.rtrim(disc["_k"]) == saved["_sk"], "full_outer")
    is_saved = F.col("_s").isNotNull()
    rows = both.select(
        F.when(is_saved, F.col("_s.source_id")).otherwise(F.col("_k")).alias("source_id"),
        F.when(is_saved, F.coalesce(F.col("_s.source_name"), F.col("_s.source_id")))
        .otherwise(F.col("_k"))
        .alias("source_name"),
        F.when(is_saved, F.col("_s.target_id")).otherwise(F.lit("")).alias("target_id"),
        is_saved.alias("saved"),
    ).distinct()
    return page_of(rows, [F.lower("source_name"), F.col("source_id")], page, per_page)


def seed_default_mappings(mappings: DataFrame,
                          defaults: list[tuple[str, str, str, str]] = DEFAULT_MAPPINGS) -> DataFrame:
    """Adds each default whose (map_type, source_id) is absent; never overwrites saved rows.

    Pairs compare without case and trailing spaces; seeding twice equals
    seeding once.
    """
    spark = mappings.sparkSession
    seeds = spark.createDataFrame(
        list(defaults),
        "map_type STRING, source_id STRING, source_name STRING, target_id STRING",
    )
    existing = mappings.select(loose("map_type").alias("_t"), loose("source_id").alias("_s")).distinct()
    missing = seeds.join(
        bounded_broadcast(existing),
        (loose(seeds["map_type"]) == existing["_t"]) & (loose(seeds["source_id"]) == existing["_s"]),
        "left_anti",
    )
    return mappings.distinct().unionByName(missing)


def merge_mappings(mappings: DataFrame, map_type: str, changes: DataFrame) -> DataFrame:
    """Applies a user's edits to one mapping type.

    ``changes`` has ``source_id``, ``source_name`` and ``target_id``: a
    non-empty target upserts id and name, an empty target deletes the row,
    and an empty source id is ignored.  Other types are untouched.
    """
    edits = changes.filter(F.col("source_id").isNotNull() & (F.trim("source_id") != ""))
    keys = edits.select(loose("source_id").alias("_k")).distinct()
    kept = mappings.join(
        keys,
        (F.col("map_type") == map_type) & (loose(mappings["source_id"]) == F.col("_k")),
        "left_anti",
    )
    upserts = edits.filter(F.coalesce(F.col("target_id"), F.lit("")) != "").select(
        F.lit(map_type).alias("map_type"),
        F.trim("source_id").alias("source_id"),
        F.coalesce(F.col("source_name"), F.trim("source_id")).alias("source_name"),
        F.trim("target_id").alias("target_id"),
    )
    return kept.unionByName(upserts)


def digits_only(c: str | Column) -> Column:
    return col(c).rlike(DIGITS_ONLY)
