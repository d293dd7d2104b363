"""Jobs over code mappings and settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.operators import mappings as ops
from versync.sources.tables import Tables


def _setting_sql(map_type: str, name: str) -> str:
    return (
        f"(SELECT min(target_id) FROM code_mapping WHERE map_type = '{map_type}' "
        f"AND lower(rtrim(source_id, ' ')) = '{name.lower()}')"
    )


def with_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Every store invoice header with the lookup key, deal switch and default ids from settings."""
    t = Tables(spark, folder)
    s = ops.Settings.read(t["code_mapping"])
    return t["invoice_hed"].select(
        "idd",
        F.lit(s.lookup_key).alias("lookup_key"),
        F.lit(s.deals_on).alias("deals_on"),
        F.lit(s.default("HostWarehouseID")).cast("string").alias("warehouse_id"),
        F.lit(s.default("DefaultCityID")).cast("string").alias("city_id"),
        F.lit(s.default("DefaultReceiptAccountID")).cast("string").alias("receipt_account_id"),
    )


WITH_SETTINGS_SQL = f"""
SELECT idd,
       coalesce(nullif({_setting_sql('SystemSettings', 'InvoicePersonLookupKey')}, ''), 'memberVId') AS lookup_key,
       coalesce({_setting_sql('SystemSettings', 'DealCreationEnabled')} = '1', false) AS deals_on,
       {_setting_sql('Defaults', 'HostWarehouseID')} AS warehouse_id,
       {_setting_sql('Defaults', 'DefaultCityID')} AS city_id,
       {_setting_sql('Defaults', 'DefaultReceiptAccountID')} AS receipt_account_id
FROM invoice_hed
"""


def map_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each store invoice header's organisation code through the Organization mapping."""
    t = Tables(spark, folder)
    mapped = ops.map_codes(t["invoice_hed"], t["code_mapping"], "Organization", "OrganizationID", prefix="org_")
    return mapped.select(
        "idd",
        F.col("OrganizationID").alias("code"),
        F.col("org_target").alias("target_id"),
        F.col("org_error").alias("error"),
        F.when(F.col("org_error").isNotNull(), F.lit("SKIPPED")).alias("status"),
    )


MAP_CODES_SQL = """
WITH m AS (
  SELECT lower(rtrim(source_id, ' ')) AS k, min(target_id) AS target_id FROM code_mapping
  WHERE map_type = 'Organization' GROUP BY 1
)
SELECT h.idd, h.OrganizationID AS code, m.target_id,
       CASE WHEN h.OrganizationID IS NULL THEN 'null_key' WHEN m.k IS NULL THEN 'unknown_key' END AS error,
       CASE WHEN h.OrganizationID IS NULL OR m.k IS NULL THEN 'SKIPPED' END AS status
FROM invoice_hed h LEFT JOIN m ON lower(rtrim(h.OrganizationID, ' ')) = m.k
"""


def discover_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct receipt account codes that need a ReceiptAccount mapping, each with a display name."""
    r = Tables(spark, folder)["receipt"]
    return ops.discover_codes([(r, "BankAccount", None), (r, "BankName", "BankName"), (r, "ReceiveType", None)])


DISCOVER_CODES_SQL = """
SELECT lower(rtrim(code, ' ')) AS source_id, min(name) AS source_name FROM (
  SELECT BankAccount AS code, BankAccount AS name FROM receipt
  UNION ALL SELECT BankName, BankName FROM receipt
  UNION ALL SELECT ReceiveType, ReceiveType FROM receipt
) WHERE code IS NOT NULL GROUP BY 1
"""


def manual_mapping_worksheet(spark: SparkSession, folder: str) -> DataFrame:
    """The settings and mappings that users fill in by hand: saved or default value, and the allowed values."""
    defaults = spark.createDataFrame([(kind, key, value) for kind, key, _, value in ops.DEFAULT_MAPPINGS],
                                     "map_type STRING, source_id STRING, preset STRING")
    saved = (Tables(spark, folder)["code_mapping"].groupBy("map_type", "source_id")
             .agg(F.min(F.struct("target_id")).alias("row")))
    choices = (F.when(F.col("source_id") == "InvoicePersonLookupKey", F.array(F.lit("memberVId"), F.lit("personVId")))
               .when(F.col("source_id") == "DealCreationEnabled", F.array(F.lit("1"), F.lit("0")))
               .otherwise(F.expr("CAST(array() AS ARRAY<STRING>)")))
    found = F.col("row").isNotNull()
    return saved.join(F.broadcast(defaults), ["map_type", "source_id"], "right").select(
        "map_type", "source_id", F.when(found, F.col("row.target_id")).otherwise(F.col("preset")).alias("target_id"),
        found.alias("saved"), choices.alias("options"))


def mapping_worksheet(spark: SparkSession, folder: str) -> DataFrame:
    """Page 1 of the Organization mapping worksheet: discovered codes overlaid with saved rows."""
    t = Tables(spark, folder)
    codes = t["invoice_hed"].select(F.col("OrganizationID").alias("code")).unionByName(
        t["service_invoice"].select(F.col("OrganizationID").alias("code"))
    )
    return ops.mapping_worksheet(codes, t["code_mapping"], "Organization", page=1, per_page=20)


MAPPING_WORKSHEET_SQL = """
WITH disc AS (
  SELECT DISTINCT lower(OrganizationID) AS k FROM (
    SELECT OrganizationID FROM invoice_hed UNION ALL SELECT OrganizationID FROM service_invoice
  ) WHERE OrganizationID IS NOT NULL
),
saved AS (
  SELECT lower(rtrim(source_id, ' ')) AS sk, source_id, source_name, target_id FROM code_mapping
  WHERE map_type = 'Organization'
  QUALIFY row_number() OVER (PARTITION BY lower(rtrim(source_id, ' ')) ORDER BY source_id) = 1
),
rows AS (
  SELECT DISTINCT
    CASE WHEN s.sk IS NOT NULL THEN s.source_id ELSE d.k END AS source_id,
    CASE WHEN s.sk IS NOT NULL THEN coalesce(s.source_name, s.source_id) ELSE d.k END AS source_name,
    CASE WHEN s.sk IS NOT NULL THEN s.target_id ELSE '' END AS target_id,
    s.sk IS NOT NULL AS saved
  FROM disc d FULL OUTER JOIN saved s ON rtrim(d.k, ' ') = s.sk
)
SELECT source_id, source_name, target_id, saved, (SELECT count(*) FROM rows)::BIGINT AS total,
       CAST(ceil((SELECT count(*) FROM rows) / 20) AS INTEGER) AS pages
FROM rows ORDER BY lower(source_name), source_id LIMIT 20
"""


def seed_default_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """The mapping table after adding every default setting or mapping that is absent."""
    return ops.seed_default_mappings(Tables(spark, folder)["code_mapping"])


def _defaults_values() -> str:
    rows = []
    for t, s, n, v in ops.DEFAULT_MAPPINGS:
        rows.append(f"('{t}', '{s}', '{n}', '{v}')")
    return ", ".join(rows)


SEED_DEFAULT_MAPPINGS_SQL = f"""
WITH d(map_type, source_id, source_name, target_id) AS (VALUES {_defaults_values()})
SELECT DISTINCT map_type, source_id, source_name, target_id FROM code_mapping
UNION ALL
SELECT * FROM d WHERE NOT EXISTS (
  SELECT 1 FROM code_mapping c
  WHERE lower(rtrim(c.map_type, ' ')) = lower(rtrim(d.map_type, ' ')) AND lower(rtrim(c.source_id, ' ')) = lower(rtrim(d.source_id, ' '))
)
"""

# A user's edits to the Organization mappings, applied by the merge job: an
# upsert of a known code, a deletion, a new code, and an ignored empty key.
ORGANIZATION_EDITS = [
    ("new-branch-code", "شعبه تازه", "799"),
    ("", "ignored", "1"),
]


def merge_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """The mapping table after applying a user's edits to the Organization mappings.

    The edits re-target the first saved code, delete the second and add a
    new one, taking the saved codes from the table itself.
    """
    t = Tables(spark, folder)
    m = t["code_mapping"]
    org = m.filter(F.col("map_type") == "Organization").select("source_id", "source_name")
    ranked = org.orderBy("source_id").limit(2)
    first_two = ranked.withColumn(
        "target_id", F.when(F.col("source_id") == ranked.agg(F.min("source_id")).scalar(), F.lit("798")).otherwise(F.lit(""))
    )
    extra = spark.createDataFrame(ORGANIZATION_EDITS, "source_id STRING, source_name STRING, target_id STRING")
    return ops.merge_mappings(m, "Organization", first_two.unionByName(extra))


def write_seeded_mappings(spark: SparkSession, folder: str, out_dir: str) -> str:
    """Writes the mapping table with the absent defaults added to ``<out_dir>/code_mapping.parquet``."""
    path = f"{out_dir}/code_mapping.parquet"
    ops.seed_default_mappings(Tables(spark, folder)["code_mapping"]).write.mode("errorifexists").parquet(path)
    return path
