"""Talking to the target: outbox requests, delivery, answers and listings.

Requests are rows of an outbox table keyed by (run, entity, row key, idd,
step).  Delivery is the one place Python runs per row: each partition
opens one transport and sends its requests (``mapInPandas``), and the
answers are written before anything reads them, so a retried task or a
recomputed plan never sends twice what is already answered.  Answers are
parsed with Spark's JSON and variant expressions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versync.functions.jalali import jalali_literal_stamp
from versync.functions.keys import guid
from versync.operators.common import cut_lineage

WRITE_STEPS = ("create", "update")
FOLLOW_UP_STEPS = ("address", "custom_fields", "confirm")
CLASSIFIED_STEPS = WRITE_STEPS + FOLLOW_UP_STEPS + ("deal",)
LISTING_STEPS = ("categories", "bank_accounts", "catalogue_page")
BARE_INTEGER = r"^\s*-?[0-9]+\s*$"

RESPONSE_SCHEMA = (
    "request_key STRING, run_id BIGINT, job_id STRING, entity STRING, row_key STRING, idd BIGINT, "
    "step STRING, http_method STRING, path STRING, status_code INT, body STRING, received_at TIMESTAMP"
)


def _body_json(body: Column) -> Column:
    return F.try_parse_json(body)


def error_text(body: Column, status_code: Column) -> Column:
    """Why an answer failed: the JSON message, else its error, else up to 200 characters of
    a non-JSON, non-empty body; NULL when none of these exists."""
    v = _body_json(body)
    message = F.try_variant_get(v, "$.message", "string")
    error = F.try_variant_get(v, "$.error", "string")
    raw = F.when(v.isNull() & body.isNotNull() & (body != ""), F.substring(body, 1, 200))
    return F.coalesce(message, error, raw)


def integer_at(v: Column, path: str) -> Column:
    """The integer at a path; NULL for booleans, fractions and anything else."""
    return F.when(F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "BIGINT", F.try_variant_get(v, path, "bigint"))


def answer_id(entity: Column, step: Column, body: Column) -> Column:
    """The target id an answer carries, NULL when it carries no usable one."""
    v = _body_json(body)
    object_id = integer_at(v, "$.id")
    # A receipt's answer with an "error" key failed, even if its value is null.
    income_id = F.when(F.try_variant_get(v, "$.error", "variant").isNull(), integer_at(v, "$.addedIncomes[0].id"))
    deal_id = F.when(body.rlike(BARE_INTEGER), F.trim(body).try_cast("bigint"))
    return (
        F.when(step == "deal", F.when(deal_id > 0, deal_id))
        .when(step.isin(*WRITE_STEPS), F.when(entity == "receipt", income_id).otherwise(object_id))
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every answer to a write or follow-up request as a success with a target id or a failure with a reason.

    Writes need a code below 300 and a non-zero integer id (for receipts the
    first added income's id, with no error); deals need a bare positive
    integer; follow-ups only the code.
    """
    r = responses.filter(F.col("step").isin(*CLASSIFIED_STEPS))
    code = F.col("status_code")
    ident = answer_id(F.col("entity"), F.col("step"), F.col("body"))
    needs_id = F.col("step").isin(*WRITE_STEPS, "deal")
    valid_id = ident.isNotNull() & (ident != 0)
    ok = (code < 300) & (~needs_id | valid_id)
    reason = F.coalesce(
        error_text(F.col("body"), code),
        F.when(code < 300, F.lit("invalid_id")).otherwise(F.concat(F.lit("HTTP "), code.cast("string"))),
    )
    return r.select(
        "response_id",
        "entity",
        guid("row_key").alias("row_key"),
        "idd",
        "step",
        F.when(ok, F.lit("success")).otherwise(F.lit("failure")).alias("outcome"),
        F.when(ok & needs_id, ident).cast("bigint").alias("target_id"),
        F.when(~ok, reason).alias("reason"),
        *[c for c in ("received_at", "run_id", "job_id") if c in responses.columns],
    )


def latest_per(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, in one aggregation."""
    best = F.max_by(F.struct(*cols), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*")


CATEGORY_LIST = "array<struct<id:bigint,title:string,parentId:bigint>>"
CATALOGUE_PAGE = "struct<resultList:array<struct<id:bigint,title:string,category:struct<title:string>>>>"


def load_target_dimensions(responses: DataFrame) -> DataFrame:
    """Target listings as dimension rows ``(kind, key, target_id, title, category)``.

    Root categories (parent 0, non-empty title, keyed by exact title), each
    organisation's default bank account (keyed by the organisation's target
    id) and catalogue products (keyed by id).  Per (kind, key) the latest
    answer wins, then the higher response id, then the later element.
    """
    ok = responses.filter((F.col("status_code") < 300) & F.col("step").isin(*LISTING_STEPS))
    base = ["received_at", "response_id"]
    cats = (
        ok.filter((F.col("step") == "categories") & F.ltrim("body").startswith("["))
        .select(*base, F.posexplode(F.from_json("body", CATEGORY_LIST)).alias("pos", "e"))
        .filter((F.col("e.parentId") == 0) & F.col("e.title").isNotNull() & (F.col("e.title") != ""))
        .select(
            F.lit("category").alias("kind"), F.col("e.title").alias("key"), F.col("e.id").alias("target_id"),
            F.col("e.title").alias("title"), F.lit(None).cast("string").alias("category"), *base, "pos",
        )
    )
    bank_id = integer_at(F.try_parse_json("body"), "$.defaultBankAccountID")
    banks = (
        ok.filter((F.col("step") == "bank_accounts") & F.col("row_key").isNotNull())
        .select(*base, F.col("row_key").alias("key"), bank_id.alias("target_id"))
        .filter(F.col("target_id") > 0)
        .select(
            F.lit("bank_account").alias("kind"), "key", "target_id", F.lit(None).cast("string").alias("title"),
            F.lit(None).cast("string").alias("category"), *base, F.lit(0).alias("pos"),
        )
    )
    products = (
        ok.filter(F.col("step") == "catalogue_page")
        .select(*base, F.posexplode(F.from_json("body", CATALOGUE_PAGE).getField("resultList")).alias("pos", "e"))
        .filter(F.col("e.id").isNotNull())
        .select(
            F.lit("product").alias("kind"), F.col("e.id").cast("string").alias("key"), F.col("e.id").alias("target_id"),
            F.col("e.title").alias("title"), F.col("e.category.title").alias("category"), *base, "pos",
        )
    )
    rows = cats.unionByName(banks).unionByName(products)
    return latest_per(rows, ["kind", "key"], ["received_at", "response_id", "pos"], ["target_id", "title", "category"]).select(
        "kind", "key", F.col("target_id").cast("bigint"), "title", "category"
    )


def recreate_missing(responses: DataFrame, entities: tuple[str, ...] = ("services", "invoice_hed", "service_invoice")) -> DataFrame:
    """Updates the target answered with 404, as create requests for a second pass (one per unit version).

    Contacts are not included: their 404 stays a failure.
    """
    return (
        responses.filter((F.col("step") == "update") & (F.col("status_code") == 404) & F.col("entity").isin(*entities))
        .select("entity", guid("row_key").alias("row_key"), "idd")
        .distinct()
        .withColumn("action", F.lit("CREATE"))
    )


def invoice_confirmations(responses: DataFrame, as_of, entity: str = "invoice_hed") -> DataFrame:
    """One status-change request per accepted invoice: status 3 and the Jalali run time."""
    ident = integer_at(F.try_parse_json("body"), "$.id")
    accepted = responses.filter(
        (F.col("entity") == entity) & F.col("step").isin(*WRITE_STEPS) & (F.col("status_code") < 300)
    ).withColumn("invoice_id", ident)
    return accepted.filter(F.col("invoice_id").isNotNull() & (F.col("invoice_id") != 0)).select(
        "response_id",
        F.col("invoice_id").cast("bigint"),
        F.lit(3).alias("status"),
        F.lit(jalali_literal_stamp(as_of)).alias("sell_date"),
    )


# ---------------------------------------------------------------- delivery


class Transport(Protocol):
    """Sends one request and returns (status_code, body text).

    A transport may also have ``renew_login()``, which is called when an answer has status 401.
    """

    def send(self, method: str, path: str, body: str | None) -> tuple[int, str | None]: ...


def _send(transport: Transport, method: str, path: str, body: str | None) -> tuple[int, str | None]:
    """The answer to one request; after a 401 the login is renewed and the request sent once more."""
    code, text = transport.send(method, path, body)
    if code == 401 and hasattr(transport, "renew_login"):
        transport.renew_login()
        code, text = transport.send(method, path, body)
    return code, text


def _deliver_partition(factory: Callable[[], Transport], clock: Callable[[], Any]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = factory()
        for batch in batches:
            codes, bodies, times = [], [], []
            for method, path, body in zip(batch["http_method"], batch["path"], batch["body"]):
                try:
                    code, text = _send(transport, method, path, body)
                except TimeoutError:
                    code, text = 504, json.dumps({"error": "no answer within the time limit"})
                except ConnectionError:
                    code, text = 503, json.dumps({"error": "target not reached"})
                except Exception:
                    code, text = 500, json.dumps({"error": "transport failed"})
                codes.append(int(code))
                bodies.append(text)
                times.append(clock())
            out = batch[["request_key", "run_id", "job_id", "entity", "row_key", "idd", "step", "http_method", "path"]].copy()
            out["status_code"] = codes
            out["body"] = bodies
            out["received_at"] = pd.to_datetime(times, utc=True)
            yield out

    return run


def deliver(outbox: DataFrame, transport_factory: Callable[[], Transport], clock: Callable[[], Any],
            answered: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Sends every outbox request without a stored answer and returns one answer row per request.

    ``transport_factory`` builds one transport per partition on the
    executors; ``answered`` (stored answers with ``request_key``) makes a
    restarted run skip what was already answered.  The caller writes the
    result before reading it, so each request is sent once per run.
    """
    todo = outbox
    if answered is not None:
        todo = todo.join(answered.select("request_key").distinct(), "request_key", "left_anti")
    if partitions:
        todo = todo.repartition(partitions, "request_key")
    cols = ["request_key", "run_id", "job_id", "entity", "row_key", "idd", "step", "http_method", "path", "body"]
    _ship_by_value(transport_factory)
    return todo.select(*cols).mapInPandas(_deliver_partition(transport_factory, clock), RESPONSE_SCHEMA)


def _ship_by_value(factory: Callable) -> None:
    """Sends this module and the transport's module to Python workers with the task itself,
    so delivery works where the package is not installed on the executors."""
    import sys

    from pyspark import cloudpickle

    factory = getattr(factory, "func", factory)  # what a functools.partial calls
    for name in {__name__, getattr(factory, "__module__", None)}:
        module = sys.modules.get(name) if name else None
        if module is not None and name != "__main__":
            cloudpickle.register_pickle_by_value(module)


def deliver_and_store(outbox: DataFrame, transport_factory: Callable[[], Transport], clock: Callable[[], Any],
                      answers_path: str, partitions: int | None = None, wave: int = 100_000) -> DataFrame:
    """Sends what has no stored answer yet, appends the answers to ``answers_path`` and reads them back.

    Requests go out in waves of about ``wave``, and each wave's answers are
    stored before the next starts: a call that is stopped has to repeat one
    wave at most, and running it again sends only what is still unanswered.
    Speculative execution must be off: a speculative copy of a delivery task
    would send its requests twice.
    """
    spark = outbox.sparkSession
    if spark.conf.get("spark.speculation", "false").lower() == "true":
        raise RuntimeError("turn spark.speculation off before delivering requests")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(answers_path)
    exists = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
    if exists:
        answered = spark.read.schema(RESPONSE_SCHEMA).parquet(answers_path).select("request_key").distinct()
        outbox = outbox.join(answered, "request_key", "left_anti")
    todo = cut_lineage(outbox)
    waves = max(1, -(-todo.count() // wave))
    for number in range(waves):
        part = todo.filter(F.pmod(F.xxhash64("request_key"), F.lit(waves)) == number)
        deliver(part, transport_factory, clock, partitions=partitions).write.mode("append").parquet(answers_path)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(answers_path)


def request_key(run_id: Column, entity: Column, row_key: Column, idd: Column, step: Column) -> Column:
    """A stable request identity: the same unit version and step in one run is one request."""
    return F.sha2(F.concat_ws("|", run_id.cast("string"), entity, row_key, idd.cast("string"), step), 256)


def to_requests(docs: DataFrame, run_id: int, job_id: str, entity: str, path: str, method: str,
                step: str, doc_col: str = "document", query: dict[str, Column] | None = None) -> DataFrame:
    """Serialises typed documents into outbox rows of key, step, method, path and exact JSON body.

    Explicit nulls are kept in the JSON; without a document column, ``body`` is taken as it is.  ``query`` parameters drop NULLs,
    print booleans lower-case and are URL-encoded onto the path.
    """
    full_path = F.lit(path)
    if query:
        parts = []
        for name, value in query.items():
            text = F.when(value.isNotNull(), F.lower(value.cast("string")))
            if dict(docs.select(value.alias("_v")).dtypes)["_v"] != "boolean":
                text = F.when(value.isNotNull(), value.cast("string"))
            parts.append(F.when(text.isNotNull(), F.concat(F.lit(f"{name}="), F.url_encode(text))))
        qs = F.concat_ws("&", *parts)
        full_path = F.when(qs != "", F.concat(full_path, F.lit("?"), qs)).otherwise(full_path)
    given = "body" in docs.columns and doc_col not in docs.columns
    body = F.col("body") if given else F.to_json(F.col(doc_col), {"ignoreNullFields": "false"})
    return docs.select(
        request_key(F.lit(run_id), F.lit(entity), F.col("row_key"), F.col("idd"), F.lit(step)).alias("request_key"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(job_id).alias("job_id"),
        F.lit(entity).alias("entity"),
        F.col("row_key"),
        F.col("idd").cast("bigint").alias("idd"),
        F.lit(step).alias("step"),
        F.lit(method).alias("http_method"),
        full_path.alias("path"),
        body.alias("body"),
    )
