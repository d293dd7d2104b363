"""Sync jobs: plan work units, send them to the target, store what came of it.

A job runs on a :class:`~versync.sources.store.TableStore` and in waves: each wave's answers are stored before
they decide the next one.  Products wait for their new categories, updates the target has lost are created
again, follow-up steps (addresses, custom fields, confirmations) need an accepted write, and deals need a
synced invoice.  At the end the changed rows, the new deal links and the log rows are in the store.

With a :class:`~versync.operators.targets.LiveTarget` requests are sent; without a target, a job uses the
answers on record in ``crm_response``.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from versync.functions.jalali import jalali_literal_stamp
from versync.functions.keys import guid
from versync.model import (
    FAILED, MEMBERS, RECEIPTS, SCHEMAS, SERVICE_INVOICES, SERVICES, SKIPPED, STORE_INVOICES, SYNCED, UNCHANGED, EntitySpec,
)
from versync.operators import deals as deal_ops
from versync.operators import delivery as dlv
from versync.operators import reports
from versync.operators.common import cut_lineage
from versync.operators.dedupe import dedupe_members, invoice_activity
from versync.operators.mappings import Settings
from versync.operators.outcomes import accepted_writes, unit_outcomes, write_back
from versync.operators.targets import AcceptingTarget, RecordedTarget, ResumedTarget, Target
from versync.operators.versions import plan_work_units
from versync.plans import deals as deal_plans
from versync.plans import documents as docs
from versync.plans import resolve as checks
from versync.sources.sinks import stage_folder
from versync.sources.store import TableStore
from versync.sources.tables import Tables

RUN_CLOCK = dt.datetime(2027, 1, 1, 0, 0)
# The store's table of what became of each unit, by run.
OUTCOMES = "run_outcome"
# Longer item lists are left to that table, which the log row then names.
LISTED_ITEMS = 10_000


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class Run:
    """One run of a job on a store: sends its waves and writes its log rows."""

    def __init__(self, store: TableStore, job_id: str, target: Target | None = None, owner_id: int | None = None,
                 run_id: int | None = None, clock: Callable[[], dt.datetime] = now):
        self.store, self.job_id, self.owner_id, self.clock = store, job_id, owner_id, clock
        self.started = clock()
        responses = store.tables()["crm_response"]
        self.target = target or RecordedTarget(responses)
        if run_id is None:
            self.run_id = self._log("STARTED", f"{job_id} started")
        else:
            self.run_id = run_id
            self.target = ResumedTarget(self.target, responses.where(F.col("run_id") == run_id))

    def send(self, requests: DataFrame, wave: str) -> DataFrame:
        """The answers to one wave of requests; new ones are added to the table of answers."""
        answers = self.target.answer(requests, f"{self.store.folder}/answers-{self.run_id}-{wave}.parquet")
        if not self.target.stored:
            known = self.store.tables()["crm_response"].select("response_id")
            self.store.change(rows={"crm_response": answers.join(known, "response_id", "left_anti")})
        return answers

    def _log(self, status: str, message: str, duration: float | None = None, details: str | None = None) -> int:
        log = self.store.tables()["sync_log"]
        number = (log.agg(F.max("id")).first()[0] or 0) + 1
        row = [(number, self.job_id, self.clock(), status, message, duration, details)]
        self.store.change(rows={"sync_log": log.sparkSession.createDataFrame(row, SCHEMAS["sync_log"])})
        return number

    def end(self, status: str, message: str, details: dict) -> None:
        """Adds the run's end row."""
        self._log(status, message, (self.clock() - self.started).total_seconds(), json.dumps(details, ensure_ascii=False))

    def logged(self, work: Callable[[Run], tuple[str, dict]]) -> None:
        """Does the run's work and logs the message and the details it returns, or the error that ended it."""
        try:
            message, details = work(self)
        except Exception as error:
            self.end("FAILURE", f"{self.job_id} broke off: {type(error).__name__}", {"error": str(error)[:2000]})
            raise
        self.end("FAILURE" if details.get("failed") else "SUCCESS", message, details)


@dataclass(frozen=True)
class SyncJob:
    """What sets one entity's job apart: its checked units, request bodies and follow-up steps."""

    job_id: str
    spec: EntitySpec
    units: Callable[..., DataFrame]
    bodies: Callable[[Tables, DataFrame, Run], DataFrame]
    follow_ups: Callable[[Tables, DataFrame, DataFrame, Run], DataFrame] | None = None
    update_needs_id: bool = True
    # Work before the first wave; returns the units, some of them perhaps failed by it.
    prepare: Callable[[Run, DataFrame], DataFrame] | None = None
    deals: bool = False


def _sync(run: Run, job: SyncJob, stage: str, entities: DataFrame | None) -> tuple[str, dict]:
    """All waves of one job; the end state is stored in one change."""
    t = run.store.tables()
    units = cut_lineage(job.units(t) if entities is None else _units_of(t, job, entities))
    if job.prepare:
        units = job.prepare(run, units)
        t = run.store.tables()
    bodies = cut_lineage(job.bodies(t, units, run))
    answers = run.send(docs.outbox(bodies, job.spec.table, run.run_id, run.job_id), "writes")
    if "create_body" in bodies.columns:
        lost = answers.where("step = 'update' AND status_code = 404").select(F.col("idd").alias("send_idd")).distinct()
        again = bodies.join(lost, "send_idd", "left_semi").select(
            "send_idd", "row_key", F.lit("CREATE").alias("action"), F.col("create_body").alias("body"))
        answers = answers.unionByName(run.send(docs.outbox(again, job.spec.table, run.run_id, run.job_id), "repeated"))
    writes = cut_lineage(accepted_writes(answers))
    later = None
    if job.follow_ups:
        steps = job.follow_ups(t, units, writes, run)
        later = run.send(docs.outbox(steps, job.spec.table, run.run_id, run.job_id), "follow-ups")
    outcomes = cut_lineage(unit_outcomes(units, job.spec, writes, later, job.update_needs_id))
    listed = outcomes.select(F.lit(run.run_id).cast("bigint").alias("run_id"), F.lit(job.spec.table).alias("entity"),
                             *[c for c in outcomes.columns if c != "group_keys"])
    written = run.store.change({job.spec.table: write_back(t[job.spec.table], job.spec, outcomes)}, {OUTCOMES: listed}, done=stage)
    message, details = _summary(run, outcomes)
    details["rows_written"] = written[job.spec.table]["rows"]
    if job.deals:
        synced = outcomes.where(F.col("status") == SYNCED).select("unit")
        _, details["deals"] = send_deals(run, job.spec, synced)
    return message, details


def _units_of(t: Tables, job: SyncJob, entities: DataFrame) -> DataFrame:
    """The job's units of the given entities (column ``key``, lower-cased), planned from their rows alone."""
    rows = cut_lineage(t[job.spec.table].join(entities, guid(job.spec.entity_key) == F.col("key"), "left_semi"))
    planned = plan_work_units(rows, job.spec, Settings.read(t["code_mapping"]).floor(job.spec.table))
    return job.units(t, planned=planned, rows=rows)


def _summary(run: Run, outcomes: DataFrame) -> tuple[str, dict]:
    """The message, counts and item lists of a run's units."""
    items = outcomes.select(F.col("row_key").alias("item"), "status", F.col("message").alias("reason"))
    summary = reports.run_summary(items, run.job_id).first()
    details = {name: summary[name] for name in ("success", "failed", "skipped")}
    if sum(details.values()) > LISTED_ITEMS:
        return summary.message, details | {"items": OUTCOMES}
    lists: dict = {SYNCED: [], FAILED: [], SKIPPED: [], UNCHANGED: []}
    for row in items.orderBy("item").collect():
        lists[row.status].append(row.item)
    return summary.message, details | {f"{status.lower()}_items": found for status, found in lists.items()}


# ------------------------------------------------------------------ steps of single jobs


def _contact_bodies(t: Tables, units: DataFrame, run: Run) -> DataFrame:
    """An update goes out even without a default city, which only its address step needs."""
    late = (F.col("action") == "UPDATE") & (F.col("check.failed_check") == "city")
    passed = F.when(~F.coalesce(late, F.lit(False)), F.col("check"))
    return docs.member_bodies(t, units.withColumn("check", passed), run.owner_id)


def _contact_steps(t: Tables, units: DataFrame, writes: DataFrame, run: Run) -> DataFrame:
    """The address and custom fields of updated contacts; the address replaces the first that the target holds."""
    held = writes.where("step = 'update' AND status_code < 300").select(
        "send_idd", F.try_variant_get(F.try_parse_json("body"), "$.addresses[0].id", "bigint").alias("existing_address_id"))
    return docs.member_follow_ups(t, units.join(held, "send_idd"))


def _confirm(writes: DataFrame, keys: DataFrame, started: dt.datetime) -> DataFrame:
    """The status change that follows each accepted invoice: its target id, status 3 and the Jalali run time."""
    body = F.to_json(F.struct(F.array("new_id").alias("invoiceIDs"), F.lit(3).alias("status"),
                              F.lit(jalali_literal_stamp(started.replace(tzinfo=None))).alias("sellDate")))
    return writes.where("outcome = 'success'").join(keys, "send_idd").select(
        "send_idd", "row_key", F.lit("confirm").alias("step"), body.alias("body"))


def _confirmations(t: Tables, units: DataFrame, writes: DataFrame, run: Run) -> DataFrame:
    key = "invoiceVID" if "invoiceVID" in units.columns else "id"
    return _confirm(writes, units.select("send_idd", F.col(key).alias("row_key")), run.started)


def confirmations(bodies: DataFrame, responses: DataFrame, entity: str, started: dt.datetime | None = None) -> DataFrame:
    """The confirmations that the answers on record call for, of the invoices that ``bodies`` were sent for."""
    writes = accepted_writes(responses.where(F.col("entity") == entity))
    return _confirm(writes, bodies.select("send_idd", "row_key").distinct(), started or now())


def _create_categories(run: Run, units: DataFrame) -> DataFrame:
    """Creates the categories that the target lacks; a category that can't be created fails its own products only.

    New categories join the listings on record, where this run and later ones find them.
    """
    missing = docs.missing_categories(run.store.tables(), units)
    answers = run.send(docs.category_requests(missing, run.run_id, run.job_id), "categories")
    judged = dlv.classify_responses(answers).select("response_id", "outcome", "target_id")
    titles = cut_lineage(answers.join(judged, "response_id").withColumnRenamed("row_key", "title"))
    entry = F.array(F.struct(F.col("target_id").alias("id"), "title", F.lit(0).alias("parentId")))
    listed = titles.where("outcome = 'success'").select(
        (F.col("response_id") + 1).alias("response_id"), "run_id", "job_id", F.lit(None).cast("string").alias("entity"),
        F.lit(None).cast("string").alias("row_key"), F.lit(None).cast("bigint").alias("idd"), F.lit("categories").alias("step"),
        "http_method", "path", "status_code", F.to_json(entry).alias("body"), "received_at")
    run.store.change(rows={"crm_response": listed})
    failed = titles.where("outcome = 'failure'").select(F.col("title").alias("serviceGroup"), F.lit(True).alias("_failed"))
    bad = F.struct(F.lit(FAILED).alias("status"), F.lit("category").alias("failed_check"))
    return units.join(failed, "serviceGroup", "left").withColumn(
        "check", F.when(F.col("_failed"), bad).otherwise(F.col("check"))).drop("_failed")


def send_deals(run: Run, spec: EntitySpec, synced: DataFrame) -> tuple[DataFrame, int]:
    """Creates the deals that the given invoices call for and records each in the ledger once.

    Returns the deal documents, with ``deal_id`` and ``created_on`` where the target accepted them, and the
    number of new deals.
    """
    t = run.store.tables()
    documents = cut_lineage(deal_plans.documents_of(t, spec, synced))
    body = docs.exact_json(F.struct(
        "title", "amount", F.col("funnel_level_id").alias("funnelLevelID"), F.array("contact_id").alias("personIDs"),
        F.array("product_id").alias("productIDs"), F.col("owner_user_id").alias("ownerUserID")))
    entity = "invoice_item" if spec is STORE_INVOICES else spec.table
    rows = documents.where("error IS NULL").select(
        F.col("source_idd").alias("send_idd"), F.col("source_item_pk").alias("row_key"), F.lit("deal").alias("step"), body.alias("body"))
    answers = run.send(docs.outbox(rows, entity, run.run_id, run.job_id), f"{entity}-deals")
    links = deal_ops.deal_links(deal_ops.deal_answers(answers), t["invoice_item"])
    new = cut_lineage(deal_ops.record_deal_links(links, t["invoice_deal_link"]))
    made = run.store.change(rows={"invoice_deal_link": new})["invoice_deal_link"]["rows"]
    return documents.drop("source_idd").join(new, ["source_invoice_vid", "source_item_pk"], "left"), made


CONTACTS = SyncJob("sync_contacts", MEMBERS, checks.contact_units, _contact_bodies, _contact_steps, update_needs_id=False)
PRODUCTS = SyncJob("sync_products", SERVICES, checks.product_units, lambda t, units, run: docs.product_bodies(t, units),
                   prepare=_create_categories)
STORE = SyncJob("sync_store_invoices", STORE_INVOICES, checks.store_invoice_units,
                lambda t, units, run: docs.store_invoice_bodies(t, units), _confirmations, deals=True)
SERVICE = SyncJob("sync_service_invoices", SERVICE_INVOICES, checks.service_invoice_units,
                  lambda t, units, run: docs.service_invoice_bodies(t, units), _confirmations, deals=True)
INCOMES = SyncJob("sync_receipts", RECEIPTS, checks.receipt_units, lambda t, units, run: docs.receipt_bodies(units))
SYNC_JOBS = {job.job_id: job for job in (CONTACTS, PRODUCTS, STORE, SERVICE, INCOMES)}


def run_job(store: TableStore, job: SyncJob, target: Target | None = None, owner_id: int | None = None,
            run_id: int | None = None, clock: Callable[[], dt.datetime] = now, stage: str | None = None,
            entities: DataFrame | None = None) -> DataFrame:
    """Runs one job on a store and returns the source rows it changed, as stored.

    ``run_id`` goes on with a run that broke off: requests it has an answer for are not sent again.  ``stage`` is
    the mark that the store keeps with the changes (default: the job's id); ``entities`` limits the run to the
    entities with these keys.
    """
    Run(store, job.job_id, target, owner_id, run_id, clock).logged(lambda run: _sync(run, job, stage or job.job_id, entities))
    return changed_rows(store, job.spec.table)


def changed_rows(store: TableStore, table: str) -> DataFrame:
    """The last set of changes stored for a table."""
    return store.spark.read.parquet(store.tables().manifest.changes[table][-1])


def _on_copy(spark: SparkSession, folder: str, job: SyncJob) -> DataFrame:
    """Runs a job on a store of its own over the tables of ``folder``, which stay as they are."""
    return run_job(TableStore.over(spark, folder, stage_folder(spark, job.job_id)), job)


def sync_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Member units to contacts; returns the changed membership rows."""
    return _on_copy(spark, folder, CONTACTS)


def sync_products(spark: SparkSession, folder: str) -> DataFrame:
    """Service units to products, new categories first; returns the changed service rows."""
    return _on_copy(spark, folder, PRODUCTS)


def sync_store_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Store invoice units to confirmed invoices, then their deals; returns the changed header rows."""
    return _on_copy(spark, folder, STORE)


def sync_service_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Service invoice units to confirmed invoices, then their deals; returns the changed rows."""
    return _on_copy(spark, folder, SERVICE)


def sync_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt units to wallet-charge incomes, always created; returns the changed receipt rows."""
    return _on_copy(spark, folder, INCOMES)


def sync_all(spark: SparkSession, folder: str, work: str | None = None, target: Target | None = None) -> DataFrame:
    """De-duplication, then contacts, products, store invoices, service invoices and receipts.

    All stages work on one store, so each sees what the ones before it stored.  A stage is marked as ended in the
    same change that stores its rows: called again with the same ``work`` folder, a run that stopped goes on with the
    stage it stopped in, and that stage sends only what it has no answer for.  Returns the changed rows by stage.
    """
    store = TableStore.over(spark, folder, work or stage_folder(spark, "sync-all"))
    if "deduplicate_members" not in store.tables().manifest.done:
        Run(store, "deduplicate_members").logged(_deduplicate)
    for job in SYNC_JOBS.values():
        if job.job_id not in store.tables().manifest.done:
            run_job(store, job, target, run_id=broken_run(store, job.job_id))
    parts = []
    for table, paths in store.tables().manifest.changes.items():
        ident = next((job.spec.target_id for job in SYNC_JOBS.values() if job.spec.table == table))
        for number, path in enumerate(paths):
            rows = spark.read.parquet(path)
            given = F.col(ident).try_cast("bigint") if ident in rows.columns else F.lit(None).cast("bigint")
            parts.append(rows.select(F.lit(table).alias("table"), F.lit(number).alias("change"), "idd", "fetchStatus", "fetchMessage",
                                     given.alias("target_id")))
    return reduce(DataFrame.unionByName, parts)


def rehearse_nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """What the nightly run would make of each pending record if the target accepted everything.

    All stages run on a store of their own, so that no table of ``folder`` changes.  One row per unit: entity,
    entity_key, send_idd, action, status, failed_check, and the number of deals its invoice would open.
    """
    work = stage_folder(spark, "rehearsal")
    sync_all(spark, folder, work, AcceptingTarget())
    t = Tables(spark, work)
    kinds = F.when(F.col("kind") == "store", STORE_INVOICES.table).otherwise(SERVICE_INVOICES.table)
    deals = deal_plans.candidates(t, Tables(spark, folder)["invoice_deal_link"]).groupBy(
        kinds.alias("entity"), F.col("source_invoice_vid").alias("unit")).agg(F.count("*").alias("deals"))
    action = F.when(F.col("entity") == RECEIPTS.table, F.lit("CREATE")).otherwise(F.col("action"))
    return t[OUTCOMES].join(deals, ["entity", "unit"], "left").select(
        "entity", F.col("unit").alias("entity_key"), "send_idd", action.alias("action"), "status", "failed_check",
        F.when(F.col("status") == SYNCED, F.coalesce("deals", F.lit(0))).otherwise(0).cast("bigint").alias("deals"))


def _deduplicate(run: Run) -> tuple[str, dict]:
    """Marks duplicate members; the counts come from the write itself."""
    t = run.store.tables()
    marks = dedupe_members(t["membership"], invoice_activity(t["invoice_hed"], t["service_invoice"]))
    passes = {"phone_duplicates": "phone", "national_code_duplicates": "national_code"}
    counts = {name: F.count_if(F.col("pass") == which) for name, which in passes.items()}
    seen = run.store.change({"membership": marks.select("idd", "fetchStatus", "fetchMessage", "pass")}, done=run.job_id,
                            counts=counts)["membership"]
    return f"Marked {seen['rows']} duplicate members", {name: seen.get(name, 0) for name in passes} | {"total": seen["rows"]}


# ------------------------------------------------------------------ single steps and reports


def create_invoice_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Sends the deals that synced invoices still call for; returns their documents and the recorded deal ids."""
    store = TableStore.over(spark, folder, stage_folder(spark, "invoice-deals"))
    t = store.tables()
    parts = []

    def work(run: Run) -> tuple[str, dict]:
        made = 0
        for spec in (STORE_INVOICES, SERVICE_INVOICES):
            invoices = t[spec.table].select(guid(spec.entity_key).alias("unit")).where("unit IS NOT NULL").distinct()
            documents, new = send_deals(run, spec, invoices)
            parts.append(documents)
            made += new
        return f"Created {made} deals", {"deals": made}

    Run(store, "create_invoice_deals").logged(work)
    return parts[0].unionByName(parts[1])


def deliver_outbox(spark: SparkSession, folder: str, target: Target | None = None) -> DataFrame:
    """Sends the outbox of all entities to a target and returns the stored answers, one row per answered request."""
    store = TableStore.over(spark, folder, stage_folder(spark, "outbox"))
    path = f"{store.folder}/delivered.parquet"

    def work(run: Run) -> tuple[str, dict]:
        run.send(docs.build_requests(spark, folder, run.run_id), "writes").write.parquet(path)
        answered = spark.read.parquet(path).count()
        return f"Received {answered} answers", {"answered": answered}

    Run(store, "deliver_outbox", target).logged(work)
    return spark.read.parquet(path)


def open_runs(log: DataFrame) -> DataFrame:
    """Runs of sync jobs without an end row: their job's next log row, if any, starts another run.

    Log order is by id, since an end row's clock can be earlier than its start.
    """
    following = F.lead("status").over(Window.partitionBy("job_id").orderBy("id"))
    runs = log.filter(F.col("job_id").startswith("sync_")).select("id", "job_id", "status", following.alias("following"))
    return runs.filter((F.col("status") == "STARTED") & F.coalesce(F.col("following") == "STARTED", F.lit(True)))


def interrupted_run(log: DataFrame) -> Row | None:
    """The newest run of a sync job that broke off."""
    return open_runs(log).orderBy(F.desc("id")).first()


def broken_run(store: TableStore, job_id: str) -> int | None:
    """The last run that the job began on this store; called while the job's stage has not ended."""
    own = [path for path in store.tables().manifest.rows.get("sync_log", []) if path.startswith(f"{store.folder}/")]
    if not own:
        return None
    log = store.spark.read.schema(SCHEMAS["sync_log"]).parquet(*own)
    return log.where((F.col("job_id") == job_id) & (F.col("status") == "STARTED")).agg(F.max("id")).first()[0]


def resume_delivery_run(spark: SparkSession, folder: str, target: Target | None = None) -> DataFrame:
    """Goes on with the newest sync run that broke off, under its run id, and returns the rows it changed.

    Requests that the run has an answer for are not sent again.  No rows if every run has ended.
    """
    store = TableStore.over(spark, folder, stage_folder(spark, "resumed"))
    run = interrupted_run(store.tables()["sync_log"])
    job = SYNC_JOBS[run.job_id] if run else CONTACTS
    if run is None:
        return spark.createDataFrame([], f"table STRING, run_id BIGINT, {job.spec.version} BIGINT, fetchStatus STRING, fetchMessage STRING, target_id BIGINT")
    changed = run_job(store, job, target, run_id=run.id)
    return changed.select(F.lit(job.spec.table).alias("table"), F.lit(run.id).alias("run_id"), job.spec.version, job.spec.status,
                          job.spec.message, F.col(job.spec.target_id).try_cast("bigint").alias("target_id"))


def append_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log rows of one contact run: STARTED, then its end with duration, counts and item lists."""
    store = TableStore.over(spark, folder, stage_folder(spark, "run-log"))
    run_job(store, CONTACTS)
    return spark.read.schema(SCHEMAS["sync_log"]).parquet(*store.tables().manifest.rows["sync_log"])


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each ended run of the log with its success, failure and skip counts, message and item lists."""
    return reports.logged_runs(Tables(spark, folder)["sync_log"])


def replace_deal_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """A new trigger list from a product selection: the current triggers as a user would resubmit them."""
    trig = Tables(spark, folder)["deal_trigger_product"]
    selection = trig.select(
        F.col("target_product_id").alias("id"), F.col("product_title").alias("title"),
        F.struct(F.col("product_category").alias("title")).alias("category"),
        F.col("funnel_id").cast("string").alias("funnel_id"), F.col("funnel_level_id").cast("string").alias("funnel_level_id"),
    )
    return deal_ops.replace_deal_triggers(selection, RUN_CLOCK)
