"""Jobs without a SQL statement of their result, checked by round trips, brute force and properties."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from versync.functions.keys import guid
from versync.plans import delivery, documents, mappings, resolve, sync, versions
from versync.sources.tables import Tables


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_each_request_gets_its_latest_recorded_answer(spark, folder):
    delivered = sync.deliver_outbox(spark, folder).collect()
    asked = {(r.entity, r.idd, r.step) for r in documents.build_requests(spark, folder).select("entity", "idd", "step").collect()}
    latest = {}
    for r in Tables(spark, folder)["crm_response"].collect():
        key = (r.entity, r.idd, r.step)
        if key in asked and (key not in latest or (latest[key].received_at, latest[key].response_id) < (r.received_at, r.response_id)):
            latest[key] = r
    assert delivered and len(delivered) == len(latest)
    assert all(latest[r.entity, r.idd, r.step].response_id == r.response_id and latest[r.entity, r.idd, r.step].body == r.body for r in delivered)


def test_receipt_bodies_round_trip(spark, folder):
    bodies = documents.receipt_documents(spark, folder)
    schema = "struct<personID:int,walletCharge:boolean,cashPayments:array<struct<amount:bigint,amountInWord:string,accountID:int,date:string>>,checkPayments:array<int>>"
    parsed = bodies.select("send_idd", F.from_json("body", schema).alias("d"))
    receipts = Tables(spark, folder)["receipt"].select(F.col("idd").alias("send_idd"), "Amount")
    rows = parsed.join(receipts, "send_idd").collect()
    assert rows
    for r in rows:
        assert r.d.walletCharge is True and len(r.d.cashPayments) == 1 and r.d.checkPayments == []
        assert r.d.cashPayments[0].amount == r.Amount
        assert r.d.cashPayments[0].accountID is not None
    words = {r.send_idd: r.d.cashPayments[0].amountInWord for r in rows}
    assert all(w for w in words.values())


def test_store_invoice_items_match_live_lines(spark, folder):
    bodies = documents.store_invoice_documents(spark, folder)
    counted = bodies.select("invoice_vid", F.size(F.from_json("body", "struct<items:array<string>,EditedItems:array<string>>")
                                                   .getField("items")).alias("n_items"),
                            F.size(F.from_json("body", "struct<EditedItems:array<string>>").getField("EditedItems")).alias("n_edit"),
                            "action")
    lines = Tables(spark, folder)["invoice_item"].dropDuplicates(["idd"]).filter(F.col("isDelete").isNull())
    per_invoice = lines.groupBy(guid("invoiceVID").alias("invoice_vid")).agg(F.count(F.lit(1)).alias("n_lines"))
    rows = counted.join(per_invoice, "invoice_vid", "left").collect()
    assert rows
    for r in rows:
        expected = r.n_lines
        assert (r.n_items if r.action == "CREATE" else r.n_edit) == expected


def test_edit_documents_shape(spark, folder):
    for r in documents.invoice_edit_documents(spark, folder).limit(50).collect():
        doc = json.loads(r.body)
        assert "id" in doc and "EditedItems" in doc and doc["DeletedItemIDs"] == [] and doc["NewItems"] == []
        assert "personIDs" not in doc and "items" not in doc


def test_contact_update_steps(spark, folder):
    rows = documents.contact_update_documents(spark, folder).collect()
    assert {r.step for r in rows} <= {"update", "address", "custom_fields"}
    per_unit = {}
    for r in rows:
        per_unit.setdefault(r.person_vid, set()).add(r.step)
    assert all("update" in steps for steps in per_unit.values())


def test_merge_mappings_against_python(spark, folder):
    before = [r.asDict() for r in Tables(spark, folder)["code_mapping"].collect()]
    after = {(r.map_type, r.source_id): r.target_id for r in mappings.merge_mappings(spark, folder).collect()}
    orgs = sorted(r["source_id"] for r in before if r["map_type"] == "Organization")
    assert after[("Organization", orgs[0])] == "798"
    assert ("Organization", orgs[1]) not in after
    assert after[("Organization", "new-branch-code")] == "799"
    others = {(r["map_type"], r["source_id"]): r["target_id"] for r in before if r["map_type"] != "Organization"}
    assert all(after[k] == v for k, v in others.items())


def test_sync_changes_are_well_formed(spark, folder):
    changed = sync.sync_store_invoices(spark, folder)
    table = Tables(spark, folder)["invoice_hed"]
    assert changed.join(table, "idd", "left_anti").count() == 0
    assert changed.select("idd").distinct().count() == changed.count()
    statuses = {r.fetchStatus for r in changed.select("fetchStatus").distinct().collect()}
    assert statuses <= {"SYNCED", "FAILED", "SKIPPED", "SUPERSEDED"}
    synced = changed.filter(F.col("fetchStatus") == "SYNCED")
    assert synced.filter(F.col("invoiceAID").isNull() | (F.col("invoiceAID") == 0)).count() == 0


def test_run_summary_reads_the_log(spark, folder):
    rows = {r.id: r for r in Tables(spark, folder)["sync_log"].where("status <> 'STARTED'").collect()}
    found = sync.run_summary(spark, folder).collect()
    assert {r.id for r in found} == set(rows)
    for r in found:
        details = json.loads(rows[r.id].details or "{}")
        assert r.success == details.get("success", details.get("total", 0))
        assert (r.failed, r.skipped) == (details.get("failed", 0), details.get("skipped", 0))
        assert (r.failed_items, r.skipped_items) == (details.get("failed_items", []), details.get("skipped_items", []))
        assert r.message and (r.status == "FAILURE" or not r.failed)


def test_contact_run_writes_each_outcome_in_unit_order(spark, folder):
    """Replays the run unit by unit, as the target's recorded answers say."""
    t = Tables(spark, folder)
    rows = {r.idd: r for r in t["membership"].select("idd", "memberVId", "memberAid").collect()}
    checks = {r.person_vid: r for r in resolve.validate_contacts(spark, folder).collect()}
    success = {r.response_id: r.target_id for r in delivery.classify_responses(spark, folder).where("outcome = 'success'").collect()}
    answers: dict = {}
    for r in t["crm_response"].where("entity = 'membership'").orderBy("received_at", "response_id").collect():
        answers[r.idd, r.step] = r
    state = {}

    def write(keys, status, own, target=None):
        for idd, row in rows.items():
            if row.memberVId and row.memberVId.lower() in keys:
                ident = state.get(idd, (None, row.memberAid))[1]
                mine = own and row.memberVId.lower() == own
                state[idd] = (status if mine else "SUPERSEDED", target if mine and status != "SKIPPED" else ident)

    for unit in versions.plan_member_work_units(spark, folder).orderBy("person_vid").collect():
        own = (rows[unit.send_idd].memberVId or "").lower()
        check = checks[unit.person_vid]
        if check.status and not (unit.action == "UPDATE" and check.failed_check == "city"):
            status, target = check.status, unit.target_id
        else:
            answer = answers.get((unit.send_idd, unit.action.lower()))
            if answer is None:
                continue
            if unit.action == "CREATE":
                ok, target = answer.response_id in success, success.get(answer.response_id)
            else:
                fields = answers.get((unit.send_idd, "custom_fields"))
                ok, target = answer.status_code < 300 and not (fields and fields.status_code >= 300), unit.target_id
            status = "SYNCED" if ok else "FAILED"
        write({own} if status == "SKIPPED" else {own, *unit.group_keys}, status, own, target)
    found = {r.idd: (r.fetchStatus, r.memberAid) for r in sync.sync_contacts(spark, folder).collect()}
    assert found == state
