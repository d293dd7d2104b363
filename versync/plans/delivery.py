"""Jobs over the target's recorded answers: classification, listings, retries and confirmations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.functions.jalali import jalali_literal_stamp
from versync.operators import delivery as ops
from versync.operators.common import page_of
from versync.sources.tables import Tables

# Wall clock of the run that builds confirmation requests.
RUN_CLOCK = dt.datetime(2027, 1, 1, 0, 0)

_MESSAGE = "(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract_string(body, '$.message') END)"
_ERROR = "(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract_string(body, '$.error') END)"
_RAW = "(CASE WHEN body IS NOT NULL AND body <> '' AND NOT json_valid(body) THEN left(body, 200) END)"
_OBJ_ID = "(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) END)"


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded answer to a sync request as a success with a target id or a failure with a reason."""
    out = ops.classify_responses(Tables(spark, folder)["crm_response"])
    return out.select("response_id", "entity", "row_key", "idd", "step", "outcome", "target_id", "reason")


CLASSIFY_RESPONSES_SQL = f"""
WITH r AS (
  SELECT *,
    CASE
      WHEN step = 'deal' THEN (CASE WHEN regexp_full_match(coalesce(body, ''), '\\s*-?[0-9]+\\s*')
                                    AND TRY_CAST(trim(body) AS BIGINT) > 0 THEN TRY_CAST(trim(body) AS BIGINT) END)
      WHEN step IN ('create', 'update') AND entity = 'receipt' THEN
        (CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND {_ERROR} IS NULL
              THEN TRY_CAST(json_extract_string(body, '$.addedIncomes[0].id') AS BIGINT) END)
      WHEN step IN ('create', 'update') THEN {_OBJ_ID}
    END AS ident
  FROM crm_response WHERE step IN ('create', 'update', 'address', 'custom_fields', 'confirm', 'deal')
),
c AS (
  SELECT *, (status_code < 300 AND (step NOT IN ('create', 'update', 'deal') OR (ident IS NOT NULL AND ident <> 0))) AS ok
  FROM r
)
SELECT response_id, entity, lower(row_key) AS row_key, idd, step,
       CASE WHEN ok THEN 'success' ELSE 'failure' END AS outcome,
       CASE WHEN ok AND step IN ('create', 'update', 'deal') THEN ident END AS target_id,
       CASE WHEN NOT ok THEN coalesce({_MESSAGE}, {_ERROR}, {_RAW},
            CASE WHEN status_code < 300 THEN 'invalid_id' ELSE 'HTTP ' || status_code END) END AS reason
FROM c
"""


def load_target_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Root categories, default bank accounts and catalogue products from recorded listings."""
    return ops.load_target_dimensions(Tables(spark, folder)["crm_response"])


LOAD_TARGET_DIMENSIONS_SQL = """
WITH ok AS (
  SELECT * FROM crm_response
  WHERE status_code < 300 AND step IN ('categories', 'bank_accounts', 'catalogue_page') AND json_valid(body)
),
cat_lists AS (
  SELECT received_at, response_id, CAST(json_extract(body, '$[*]') AS JSON[]) AS arr
  FROM ok WHERE step = 'categories' AND json_type(body) = 'ARRAY'
),
cats AS (
  SELECT 'category' AS kind, json_extract_string(e, '$.title') AS key, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS target_id,
         json_extract_string(e, '$.title') AS title, NULL::VARCHAR AS category, received_at, response_id, pos
  FROM (SELECT received_at, response_id, unnest(arr) AS e, generate_subscripts(arr, 1) AS pos FROM cat_lists)
  WHERE TRY_CAST(json_extract_string(e, '$.parentId') AS BIGINT) = 0 AND coalesce(json_extract_string(e, '$.title'), '') <> ''
),
banks AS (
  SELECT 'bank_account' AS kind, row_key AS key,
         TRY_CAST(json_extract_string(body, '$.defaultBankAccountID') AS BIGINT) AS target_id,
         NULL::VARCHAR AS title, NULL::VARCHAR AS category, received_at, response_id, 0 AS pos
  FROM ok WHERE step = 'bank_accounts' AND row_key IS NOT NULL AND json_type(body) = 'OBJECT'
    AND TRY_CAST(json_extract_string(body, '$.defaultBankAccountID') AS BIGINT) > 0
),
pages AS (
  SELECT received_at, response_id, CAST(json_extract(body, '$.resultList[*]') AS JSON[]) AS arr
  FROM ok WHERE step = 'catalogue_page' AND json_type(body) = 'OBJECT' AND json_type(body, '$.resultList') = 'ARRAY'
),
products AS (
  SELECT 'product' AS kind, CAST(TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS VARCHAR) AS key,
         TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS target_id,
         json_extract_string(e, '$.title') AS title, json_extract_string(e, '$.category.title') AS category,
         received_at, response_id, pos
  FROM (SELECT received_at, response_id, unnest(arr) AS e, generate_subscripts(arr, 1) AS pos FROM pages)
  WHERE TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) IS NOT NULL
),
alls AS (SELECT * FROM cats UNION ALL SELECT * FROM banks UNION ALL SELECT * FROM products)
SELECT kind, key, target_id, title, category FROM alls
QUALIFY row_number() OVER (PARTITION BY kind, key ORDER BY received_at DESC, response_id DESC, pos DESC) = 1
"""


def recreate_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Product and invoice updates answered with 404, as create requests for a second pass."""
    return ops.recreate_missing(Tables(spark, folder)["crm_response"])


RECREATE_MISSING_SQL = """
SELECT DISTINCT entity, lower(row_key) AS row_key, idd, 'CREATE' AS action FROM crm_response
WHERE step = 'update' AND status_code = 404 AND entity IN ('services', 'invoice_hed', 'service_invoice')
"""


def invoice_confirmations(spark: SparkSession, folder: str) -> DataFrame:
    """One status-change request per store invoice the target accepted, with the Jalali run time."""
    return ops.invoice_confirmations(Tables(spark, folder)["crm_response"], RUN_CLOCK)


INVOICE_CONFIRMATIONS_SQL = f"""
SELECT response_id, {_OBJ_ID} AS invoice_id, 3 AS status, '{jalali_literal_stamp(RUN_CLOCK)}' AS sell_date
FROM crm_response
WHERE entity = 'invoice_hed' AND step IN ('create', 'update') AND status_code < 300
  AND {_OBJ_ID} IS NOT NULL AND {_OBJ_ID} <> 0
"""

# Catalogue search of the deals screen: title term, page and page size.
CATALOGUE_TERM = "اشتراک"


def search_catalogue(spark: SparkSession, folder: str, term: str = CATALOGUE_TERM, page: int = 1,
                     per_page: int = 20) -> DataFrame:
    """One page of recorded catalogue products whose title contains the term, highest id first."""
    dims = ops.load_target_dimensions(Tables(spark, folder)["crm_response"])
    products = dims.filter((F.col("kind") == "product") & F.col("title").isNotNull()).filter(
        F.instr(F.lower("title"), term.lower()) > 0
    )
    rows = products.select(F.col("target_id").alias("product_id"), "title", "category")
    return page_of(rows, [F.col("product_id").desc()], page, per_page, pages_name=None)


SEARCH_CATALOGUE_SQL = f"""
WITH dims AS ({LOAD_TARGET_DIMENSIONS_SQL}),
m AS (SELECT target_id AS product_id, title, category FROM dims
      WHERE kind = 'product' AND title IS NOT NULL AND contains(lower(title), lower('{CATALOGUE_TERM}')))
SELECT product_id, title, category, (SELECT count(*) FROM m)::BIGINT AS total FROM m
ORDER BY product_id DESC LIMIT 20
"""


def write_target_dimensions(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Writes one dimension table per kind (category, bank_account, product) under ``out_dir``."""
    dims = ops.load_target_dimensions(Tables(spark, folder)["crm_response"])
    path = f"{out_dir}/target_dimensions"
    dims.write.mode("errorifexists").partitionBy("kind").parquet(path)
    return {kind: f"{path}/kind={kind}" for kind in ("category", "bank_account", "product")}
