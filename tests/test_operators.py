"""Operators on small rows built here, including odd rows: repeats, NULL keys, mixed case."""

from __future__ import annotations

import functools
import json
import os

import pytest
from pyspark.sql import functions as F

from versync.model import MEMBERS, SCHEMAS
from versync.operators import deals, dedupe, delivery, state, versions
from versync.sources.sinks import BOM, export_by_status


def members(spark, rows):
    cols = [c.split()[0] for c in SCHEMAS["membership"].split(", ")]
    full = [{c: r.get(c) for c in cols} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], SCHEMAS["membership"])


def test_plan_work_units_rules(spark):
    df = members(spark, [
        {"idd": 1, "personVId": "P1", "memberVId": "M1", "memberAid": 500, "fetchStatus": "SYNCED"},
        {"idd": 2, "personVId": "p1", "memberVId": "M2", "memberAid": None, "fetchStatus": None},
        {"idd": 3, "personVId": "P2", "memberVId": "M3", "memberAid": 1, "fetchStatus": "skipped "},
        {"idd": 4, "personVId": None, "memberVId": "M4", "fetchStatus": None},
        {"idd": 5, "personVId": "P3", "memberVId": "M5", "fetchStatus": "SKIPPED"},
    ])
    units = {r.person_vid: r for r in versions.plan_work_units(df, MEMBERS).collect()}
    assert set(units) == {"p1", "p3"}
    assert units["p1"].action == "UPDATE" and units["p1"].target_id == 500 and units["p1"].send_idd == 2
    assert units["p1"].group_keys == ["m1", "m2"]
    assert units["p3"].action == "CREATE"
    # A floor above every version of p1 hides it; p3 stays.
    floored = {r.person_vid for r in versions.plan_work_units(df, MEMBERS, floor=5).collect()}
    assert floored == {"p3"}


def test_dedupe_prefers_recent_activity(spark):
    df = members(spark, [
        {"idd": 1, "personVId": "a", "memberVId": "m1", "MobilePhoneNumber1": "0912 "},
        {"idd": 2, "personVId": "b", "memberVId": "m2", "MobilePhoneNumber1": "0912"},
        {"idd": 3, "personVId": "c", "memberVId": "m3", "MobilePhoneNumber1": ""},
        {"idd": 4, "personVId": "d", "memberVId": "m4", "MobilePhoneNumber1": "0912", "fetchStatus": "SYNCED"},
    ])
    activity = spark.createDataFrame([("M1", "2024-01-01 00:00:00")], "member_key STRING, t STRING").select(
        "member_key", F.col("t").cast("timestamp_ntz").alias("issued_at"))
    marks = dedupe.dedupe_members(df, activity)
    assert [(r.idd, r["pass"]) for r in marks.collect()] == [(2, "phone")]


def test_outcomes_supersede_and_rerun(spark):
    df = members(spark, [
        {"idd": 1, "personVId": "p", "memberVId": "m1", "memberAid": 77, "fetchStatus": "SYNCED"},
        {"idd": 2, "personVId": "p", "memberVId": "m2", "fetchStatus": None},
    ])
    outcomes = spark.createDataFrame(
        [("m2", "failure", None, "Entity not found", "2024-01-01 00:00:00", 9)],
        "row_key STRING, outcome STRING, target_id BIGINT, reason STRING, received_at STRING, response_id BIGINT",
    ).withColumn("received_at", F.col("received_at").cast("timestamp"))
    changed = {r.idd: r for r in state.apply_outcomes(df, MEMBERS, outcomes).collect()}
    assert changed[2].fetchStatus == "FAILED" and changed[2].memberAid == 77
    assert changed[1].fetchStatus == "SUPERSEDED" and changed[1].memberAid == 77
    again = state.apply_outcomes(state.apply_changes(df, state.apply_outcomes(df, MEMBERS, outcomes)), MEMBERS, outcomes)
    assert {r.idd: tuple(r) for r in again.collect()} == {k: tuple(v) for k, v in changed.items()}


class ScriptedTransport:
    """A transport answering from a script: made-up answers for the test."""

    def send(self, method, path, body):
        if path.endswith("timeout"):
            raise TimeoutError()
        if path.endswith("missing"):
            return 404, json.dumps({"message": "Entity not found"})
        return 200, json.dumps({"id": 42})


def test_delivery_skips_answered_requests(spark):
    outbox = spark.createDataFrame(
        [("k1", 1, "j", "services", "s1", 1, "create", "POST", "/x/ok", "{}"),
         ("k2", 1, "j", "services", "s2", 2, "update", "PUT", "/x/missing", "{}"),
         ("k3", 1, "j", "services", "s3", 3, "create", "POST", "/x/timeout", "{}"),
         ("k4", 1, "j", "services", "s4", 4, "create", "POST", "/x/ok", "{}")],
        "request_key STRING, run_id BIGINT, job_id STRING, entity STRING, row_key STRING, idd BIGINT, step STRING, "
        "http_method STRING, path STRING, body STRING",
    )
    answered = spark.createDataFrame([("k4",)], "request_key STRING")
    got = {r.request_key: r.status_code for r in delivery.deliver(outbox, ScriptedTransport, lambda: None, answered).collect()}
    assert got == {"k1": 200, "k2": 404, "k3": 504}
    classified = {r.row_key: (r.outcome, r.target_id) for r in delivery.classify_responses(
        delivery.deliver(outbox, ScriptedTransport, lambda: None, answered).withColumn("response_id", F.lit(1))).collect()}
    assert classified["s1"] == ("success", 42) and classified["s2"][0] == "failure"


def test_export_csv_has_bom_header_and_order(spark, scratch_dir):
    df = spark.createDataFrame(
        [(1, "a,b", "FAILED"), (3, 'q"x', "failed "), (2, "n", "SYNCED")], "idd BIGINT, Title STRING, fetchStatus STRING"
    )
    path = export_by_status(df, "failed", os.path.join(scratch_dir, "failed.csv"))
    raw = open(path, "rb").read().decode("utf-8")
    assert raw.startswith(BOM + "idd,Title,fetchStatus\r\n")
    lines = raw[len(BOM):].split("\r\n")
    assert lines[1].startswith("3,") and lines[2].startswith("1,")
    assert '"q""x"' in lines[1] and '"a,b"' in lines[2]
    empty = export_by_status(df.filter("false"), "SKIPPED", os.path.join(scratch_dir, "none.csv"))
    assert open(empty, "rb").read().decode("utf-8") == BOM


def test_repair_and_dedup_jobs_write_state(spark, sf001, scratch_dir):
    from versync.plans.dedupe import run_deduplication
    from versync.plans.state import repair

    n = repair(spark, sf001, "invoice_hed", "retry_failed", os.path.join(scratch_dir, "retry"))
    table = spark.read.parquet(os.path.join(scratch_dir, "retry", "invoice_hed.parquet"))
    assert n > 0
    assert table.filter(F.upper(F.rtrim("fetchStatus")) == "FAILED").count() == 0
    # Running the repair again on the repaired table changes nothing.
    again = repair(spark, os.path.join(scratch_dir, "retry"), "invoice_hed", "retry_failed", os.path.join(scratch_dir, "retry2"))
    assert again == 0
    counts = run_deduplication(spark, sf001, os.path.join(scratch_dir, "dedupe"))
    log = spark.read.parquet(os.path.join(scratch_dir, "dedupe", "sync_log"))
    assert counts["total"] == counts["phone"] + counts["national_code"] > 0
    assert [r.status for r in log.orderBy(F.col("id").desc()).limit(2).collect()] == ["SUCCESS", "STARTED"]


class CountingTransport:
    """Answers every request with a made-up id and counts what it sent (test only)."""

    def send(self, method, path, body):
        return 201, json.dumps({"id": 7})


def test_stored_delivery_resumes_without_resending(spark, scratch_dir):
    outbox = spark.createDataFrame(
        [(f"k{i}", 1, "j", "receipt", f"r{i}", i, "create", "POST", "/x", "{}") for i in range(6)],
        "request_key STRING, run_id BIGINT, job_id STRING, entity STRING, row_key STRING, idd BIGINT, step STRING, "
        "http_method STRING, path STRING, body STRING",
    )
    path = os.path.join(scratch_dir, "answers")
    first = delivery.deliver_and_store(outbox.filter("idd < 3"), CountingTransport, lambda: None, path)
    assert first.count() == 3
    second = delivery.deliver_and_store(outbox, CountingTransport, lambda: None, path)
    assert second.count() == 6
    assert second.select("request_key").distinct().count() == 6


class StoppingTransport:
    """Notes every request as a file; the seventh ends its task while the file "stop" exists (test only)."""

    def __init__(self, folder):
        self.folder = folder

    def send(self, method, path, body):
        seen = os.listdir(self.folder)
        if "stop" in seen and sum(name.startswith("sent-") for name in seen) > 5:
            raise KeyboardInterrupt
        with open(os.path.join(self.folder, f"sent-{path}"), "a", encoding="utf-8") as sent:
            sent.write("x")
        return 201, json.dumps({"id": 7})


def test_answers_of_finished_waves_survive_a_stop(spark, scratch_dir):
    outbox = spark.createDataFrame(
        [(f"k{i}", 1, "j", "receipt", f"r{i}", i, "create", "POST", f"k{i}", "{}") for i in range(12)],
        "request_key STRING, run_id BIGINT, job_id STRING, entity STRING, row_key STRING, idd BIGINT, step STRING, "
        "http_method STRING, path STRING, body STRING",
    )
    path, stop = os.path.join(scratch_dir, "answers"), os.path.join(scratch_dir, "stop")
    open(stop, "w", encoding="utf-8").close()
    send = functools.partial(StoppingTransport, scratch_dir)
    with pytest.raises(Exception):
        delivery.deliver_and_store(outbox, send, lambda: None, path, wave=1)
    stored = {r.request_key for r in spark.read.schema(delivery.RESPONSE_SCHEMA).parquet(path).collect()}
    assert 0 < len(stored) < 12
    os.remove(stop)
    keys = [r.request_key for r in delivery.deliver_and_store(outbox, send, lambda: None, path, wave=1).collect()]
    assert sorted(keys) == sorted(f"k{i}" for i in range(12))
    assert all(os.path.getsize(os.path.join(scratch_dir, f"sent-{key}")) == 1 for key in stored)


class ExpiringTransport:
    """Refuses requests until its login is renewed (test only)."""

    renewed = 0

    def send(self, method, path, body):
        return (200, json.dumps({"id": self.renewed})) if self.renewed and path != "/refused" else (401, None)

    def renew_login(self):
        self.renewed += 1


def test_refused_login_is_renewed_and_the_request_sent_once_more(spark):
    outbox = spark.createDataFrame(
        [("a", 1, "j", "services", "a", 1, "create", "POST", "/x", "{}"), ("b", 1, "j", "services", "b", 2, "create", "POST", "/refused", "{}")],
        "request_key STRING, run_id BIGINT, job_id STRING, entity STRING, row_key STRING, idd BIGINT, step STRING, "
        "http_method STRING, path STRING, body STRING",
    ).coalesce(1)
    got = {r.request_key: (r.status_code, r.body) for r in delivery.deliver(outbox, ExpiringTransport, lambda: None).collect()}
    assert got == {"a": (200, '{"id": 1}'), "b": (401, None)}


def test_confirmation_names_the_accepted_invoice(spark):
    from versync.plans.sync import confirmations

    bodies = spark.createDataFrame(
        [(1, "INV-1", "UPDATE", "{}"), (1, "INV-1", "CREATE", "{}"), (2, "INV-2", "CREATE", "{}"), (3, "INV-3", "CREATE", "{}")],
        "send_idd BIGINT, row_key STRING, action STRING, body STRING")
    responses = spark.createDataFrame(
        [(1, "invoice_hed", "inv-1", 1, "update", 404, None), (2, "invoice_hed", "inv-1", 1, "create", 200, '{"id": 31}'),
         (3, "invoice_hed", "inv-1", 1, "create", 200, '{"id": 32}'), (4, "invoice_hed", "inv-2", 2, "create", 500, None)],
        "response_id BIGINT, entity STRING, row_key STRING, idd BIGINT, step STRING, status_code INT, body STRING",
    ).withColumn("received_at", F.timestamp_seconds("response_id"))
    rows = confirmations(bodies, responses, "invoice_hed").collect()
    assert [(r.send_idd, r.row_key, r.step) for r in rows] == [(1, "INV-1", "confirm")]
    document = json.loads(rows[0].body)
    assert document["invoiceIDs"] == [32] and document["status"] == 3 and document["sellDate"]


def test_interrupted_run_is_the_newest_without_an_end(spark):
    from versync.plans.sync import interrupted_run

    def newest(rows):
        run = interrupted_run(spark.createDataFrame(rows, "id BIGINT, job_id STRING, status STRING"))
        return run and (run.id, run.job_id)

    log = [(1, "sync_products", "STARTED"), (2, "sync_contacts", "STARTED"), (3, "sync_products", "SUCCESS"),
           (4, "sync_contacts", "STARTED"), (5, "sync_contacts", "FAILURE"), (6, "deduplicate_members", "STARTED")]
    assert newest(log) == (2, "sync_contacts")
    assert newest([*log, (7, "sync_receipts", "STARTED")]) == (7, "sync_receipts")
    assert newest([log[0], log[2]]) is None


def test_conformed_snapshot_is_idempotent(spark, sf001, scratch_dir):
    from oracle import rows_of_spark
    from versync.sources.tables import Tables, conform, write_conformed

    out = os.path.join(scratch_dir, "conformed")
    write_conformed(spark, sf001, out, ("receipt", "invoice_item"))
    receipts = spark.read.parquet(os.path.join(out, "receipt.parquet"))
    assert dict(receipts.dtypes)["aID"] == "int"
    assert rows_of_spark(conform(receipts, "receipt")) == rows_of_spark(receipts)
    items = spark.read.parquet(os.path.join(out, "invoice_item.parquet"))
    assert items.count() == items.select("idd").distinct().count()
    assert Tables(spark, sf001)["invoice_item"].count() >= items.count()


def test_ledger_append_is_idempotent(spark, sf001, scratch_dir):
    from versync.plans.deals import append_deal_links

    ledger = os.path.join(scratch_dir, "ledger")
    first = append_deal_links(spark, sf001, ledger)
    before = spark.read.parquet(ledger).count()
    second = append_deal_links(spark, sf001, os.path.join(scratch_dir, "ledger"))
    stored = spark.read.parquet(ledger)
    assert first > 0 and second == 0
    assert stored.count() == before
    pairs = stored.select(F.lower("source_invoice_vid"), F.lower("source_item_pk"))
    assert pairs.count() == pairs.distinct().count()


def test_outcome_write_back_is_stable(spark, sf001, scratch_dir):
    from versync.plans.state import member_outcomes, write_contact_outcomes
    from versync.sources.tables import Tables

    out = os.path.join(scratch_dir, "out")
    assert write_contact_outcomes(spark, sf001, out) > 0
    # The written folder holds the next membership state; the same answers applied again change nothing.
    written = spark.read.parquet(os.path.join(out, "membership.parquet"))
    again = state.apply_outcomes(written, MEMBERS, member_outcomes(Tables(spark, sf001)["crm_response"]))
    joined = again.join(written.select("idd", F.col("fetchStatus").alias("s0"), F.col("memberAid").alias("a0")), "idd")
    changed = ~F.col("fetchStatus").eqNullSafe(F.col("s0")) | ~F.col("memberAid").eqNullSafe(F.col("a0"))
    assert joined.filter(changed).count() == 0


def test_failed_follow_up_fails_the_unit_but_keeps_the_new_id(spark):
    from versync.model import STORE_INVOICES
    from versync.operators.outcomes import accepted_writes, unit_outcomes, write_back

    answers = spark.createDataFrame(
        [(1, "invoice_hed", "inv-1", 10, "create", 201, '{"id": 555}'), (2, "invoice_hed", "inv-1", 10, "confirm", 400, '{"error": "Entity not found"}'),
         (3, "invoice_hed", "inv-2", 20, "create", 201, '{"id": 777}'), (4, "invoice_hed", "inv-3", 30, "update", 404, None),
         (5, "invoice_hed", "inv-3", 30, "create", 201, '{"id": 888}')],
        "response_id BIGINT, entity STRING, row_key STRING, idd BIGINT, step STRING, status_code INT, body STRING",
    ).withColumn("received_at", F.lit("2024-01-01 00:00:00").cast("timestamp"))
    headers = spark.createDataFrame(
        [(10, "INV-1", None, None, None), (20, "inv-2", None, None, None), (29, "inv-3", 3, "SYNCED", None), (30, "inv-3", None, None, None),
         (40, "inv-4", None, None, None)],
        "idd BIGINT, invoiceVID STRING, invoiceAID INT, fetchStatus STRING, fetchMessage STRING",
    )
    check = "CAST(NULL AS STRUCT<status: STRING, failed_check: STRING>) AS check"
    units = headers.where("idd <> 29").selectExpr(
        "lower(invoiceVID) AS invoice_vid", "idd AS send_idd", "invoiceVID", "array(lower(invoiceVID)) AS group_keys",
        "if(idd = 30, 'UPDATE', 'CREATE') AS action", "if(idd = 30, 3, NULL) AS target_id", check)
    outcomes = unit_outcomes(units, STORE_INVOICES, accepted_writes(answers), answers.where("step = 'confirm'"))
    merged = {r.unit: (r.status, r.target_id, r.message) for r in outcomes.collect()}
    assert merged == {"inv-1": ("FAILED", 555, "Entity not found"), "inv-2": ("SYNCED", 777, None), "inv-3": ("SYNCED", 888, None)}
    changed = {r.idd: (r.fetchStatus, r.invoiceAID) for r in write_back(headers, STORE_INVOICES, outcomes).collect()}
    assert changed == {10: ("FAILED", 555), 20: ("SYNCED", 777), 29: ("SYNCED", 888), 30: ("SYNCED", 888)}


def test_requests_keep_nulls_and_encode_query(spark):
    docs = spark.createDataFrame(
        [("r1", 1, "a b&c", True, None), ("r2", 2, None, False, 5)],
        "row_key STRING, idd BIGINT, q STRING, flag BOOLEAN, n INT",
    ).withColumn("document", F.struct(F.col("q").alias("title"), F.col("n").alias("count")))
    out = delivery.to_requests(docs, 9, "job", "services", "/api/x", "GET", "create", "document",
                               query={"q": F.col("q"), "flag": F.col("flag")})
    rows = {r.row_key: r for r in out.collect()}
    assert json.loads(rows["r1"].body) == {"title": "a b&c", "count": None}
    assert rows["r1"].path == "/api/x?q=a+b%26c&flag=true"
    assert rows["r2"].path == "/api/x?flag=false"
    assert rows["r1"].request_key != rows["r2"].request_key


def test_reports_reject_what_is_not_allowed(spark):
    from versync.operators import reports

    df = spark.createDataFrame([(1, "x", "FAILED")], "idd BIGINT, name STRING, fetchStatus STRING")
    with pytest.raises(ValueError):
        reports.records_by_status(df, "SYNCED")
    with pytest.raises(ValueError):
        reports.search_table(df, "membership", "Address1", "x")
    with pytest.raises(ValueError):
        reports.search_table(df, "unknown_table", "name", "x")
    assert reports.records_by_status(df, " failed ").count() == 1


def test_repeated_lines_match_a_trigger_once(spark):
    headers = spark.createDataFrame([(1, "INV-1", "SYNCED")], "idd BIGINT, invoiceVID STRING, fetchStatus STRING")
    lines = spark.createDataFrame([(5, "inv-1", "L-1", "S-1"), (5, "inv-1", "L-1", "S-1"), (6, "inv-1", "L-1", "S-1"), (7, "inv-1", "L-2", "S-2")],
                                  "idd BIGINT, invoiceVID STRING, itemVID STRING, ProducVtID STRING")
    services = spark.createDataFrame([(1, "s-1", 70), (2, "s-2", 80)], "idd BIGINT, serviceVid STRING, serviceAid INT")
    triggers = spark.createDataFrame([(70, 3)], "target_product_id INT, funnel_level_id INT")
    found = deals.match_deal_triggers(headers, lines, services, triggers, True).collect()
    assert sorted(tuple(row) for row in found) == [("inv-1", "l-1", 5, 70, 3), ("inv-1", "l-1", 6, 70, 3)]
