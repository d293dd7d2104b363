"""Sync jobs against a scripted target: what is sent, in which order, and the state that is left."""

from __future__ import annotations

import datetime as dt
import functools
import json
import os

import pytest
from pyspark.sql import types as T

from versync.model import SCHEMAS
from versync.operators.targets import LiveTarget
from versync.plans import sync
from versync.sources.store import TableStore
from versync.sources.tables import Tables
from versync.streaming.sync import sync_streams


class ScriptedTarget:
    """Answers by the text of a request and notes each request in a file; ids come from the names sent."""

    IDS = {"Ada": 501, "New group": 61, "Yoga": 901, "Boxing": 902, "Lost": 903}

    def __init__(self, notes: str):
        self.notes = notes

    def send(self, method: str, path: str, body: str | None) -> tuple[int, str | None]:
        with open(self.notes, "a") as file:
            file.write(json.dumps([path, json.loads(body)]) + "\n")
        sent, step = json.loads(body), path.rsplit("/", 1)[1]
        if step == "create":
            name = sent.get("name") or sent.get("title")
            if name == "Broken group":
                return 400, json.dumps({"message": "no such parent"})
            if "cashPayments" in sent:
                return 200, json.dumps({"addedIncomes": [{"id": 77}]})
            if "items" in sent:
                return 201, json.dumps({"id": 1000 + len(sent["items"]) + (10 if name == "Unconfirmed" else 0)})
            return 201, json.dumps({"id": self.IDS[name]})
        if step == "update":
            if sent["id"] == 800:
                return 404, json.dumps({"message": "gone"})
            return 200, json.dumps({"id": sent["id"], "addresses": [{"id": 9}]})
        if step == "deal":
            return 200, "4242" if "Yoga" in sent["title"] else "4343"
        if step == "fields" and sent["entityId"] == 702:
            return 500, "<html>"
        if step == "status" and sent["invoiceIDs"] == [1011]:
            return 400, json.dumps({"error": "closed"})
        return 200, "{}"


def _tables(spark, folder: str) -> None:
    """A made-up gym with one case of each kind."""
    mappings = [("Gender", "0", "1"), ("Defaults", "DefaultCityID", "82"), ("Defaults", "HostWarehouseID", "2082"),
                ("Defaults", "DefaultReceiptAccountID", "3"), ("Organization", "org", "40"), ("CreatorUser", "user", "50"),
                ("ProductType", "1", "1"), ("ProductUnit", "7", "70"), ("SystemSettings", "DealCreationEnabled", "1")]
    header = {"OrganizationID": "org", "CreatorUserVID": "user", "IssueDate": dt.date(2024, 3, 20)}
    flat = {"OrganizationID": "org", "CreatorUser": "user", "IssueDate": dt.datetime(2024, 3, 20), "ProductUnitVID": 7}
    line = {"ProducVtID": "s1", "count": 2, "UnitPrice": 100, "ProductUnitVID": 7, "ProductType": 1}
    rows = {
        "membership": [
            {"idd": 1, "personVId": "P1", "memberVId": "M1", "name": "Ada", "gender": 0},
            {"idd": 2, "personVId": "p2", "memberVId": "m2", "name": "Ben", "gender": 0, "memberAid": 700, "fetchStatus": "SYNCED"},
            {"idd": 3, "personVId": "p2", "memberVId": "m3", "name": "Ben", "gender": 0, "Address1": "Here 1", "wallet": 5},
            {"idd": 4, "personVId": "p3", "memberVId": "m4", "name": "Cat", "gender": 9},
            {"idd": 5, "personVId": "p4", "memberVId": "m5", "name": "Dan", "gender": 0, "memberAid": 702, "wallet": 1}],
        "services": [
            {"idd": 1, "serviceVid": "s1", "title": "Yoga", "type": 1, "unitref": 7, "serviceGroup": "Known group"},
            {"idd": 2, "serviceVid": "s2", "title": "Boxing", "type": 1, "unitref": 7, "serviceGroup": "New group"},
            {"idd": 3, "serviceVid": "s3", "title": "Chess", "type": 1, "unitref": 7, "serviceGroup": "Broken group"},
            {"idd": 4, "serviceVid": "s4", "title": "Lost", "type": 1, "unitref": 7, "serviceGroup": "Known group", "serviceAid": 800}],
        "invoice_hed": [{"idd": 1, "invoiceVID": "I1", "Title": "First", "PersonVID": "m1", **header},
                        {"idd": 2, "invoiceVID": "i2", "Title": "Unconfirmed", "PersonVID": "m1", **header},
                        {"idd": 3, "invoiceVID": "i3", "Title": "No lines", "PersonVID": "m1", **header}],
        "invoice_item": [{"idd": 1, "invoiceVID": "i1", "itemVID": "L1", "Title": "Yoga", **line},
                         {"idd": 2, "invoiceVID": "i1", "itemVID": "l2", "Title": "Boxing", **line, "ProducVtID": "s2"},
                         {"idd": 3, "invoiceVID": "i2", "itemVID": "l3", "Title": "Yoga", **line}],
        "service_invoice": [{"idd": 1, "id": "v1", "personid": "m1", "ProducVtID": "s1", "ServiceTitle": "Class", "count": 1,
                             "UnitPrice": 30, "title": "One", **flat}],
        "receipt": [{"idd": 1, "vID": "r1", "personid": "p1", "Amount": 1000, "title": "Paid", "tarikh": dt.date(2024, 3, 20)}],
        "code_mapping": [{"map_type": a, "source_id": b, "source_name": b, "target_id": c} for a, b, c in mappings],
        "deal_trigger_product": [{"target_product_id": 901, "product_title": "Yoga", "funnel_level_id": 5}],
        "invoice_deal_link": [], "sync_log": [],
        "crm_response": [
            {"response_id": 1, "run_id": 0, "step": "categories", "status_code": 200, "received_at": dt.datetime(2024, 1, 1),
             "body": '[{"id": 60, "title": "Known group", "parentId": 0}]'},
            {"response_id": 2, "run_id": 0, "step": "bank_accounts", "row_key": "40", "status_code": 200,
             "received_at": dt.datetime(2024, 1, 1), "body": '{"defaultBankAccountID": 12}'}],
    }
    for name, values in rows.items():
        schema = T._parse_datatype_string(SCHEMAS[name])
        decimals = {f.name for f in schema if isinstance(f.dataType, T.DecimalType)}
        from decimal import Decimal
        data = [tuple(Decimal(v[c]) if c in decimals and v.get(c) is not None else v.get(c) for c in schema.names) for v in values]
        spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module", autouse=True)
def small_plans(spark):
    """The jobs' plans are long and these tables tiny: compiling code for them would take most of the time."""
    settings = {"spark.sql.codegen.wholeStage": "false", "spark.sql.codegen.factoryMode": "NO_CODEGEN",
                "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="module")
def gym(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("gym"))
    _tables(spark, folder)
    return folder


def _sent(notes: str) -> list:
    with open(notes) as file:
        return sorted(file.read().splitlines())


def _check_end_state(spark, work: str) -> None:
    t = Tables(spark, work)
    state = lambda name, ident: {r.idd: (r.fetchStatus, r[ident]) for r in t[name].select("idd", "fetchStatus", ident).collect()}
    assert state("membership", "memberAid") == {1: ("SYNCED", 501), 2: ("SUPERSEDED", 700), 3: ("SYNCED", 700),
                                                4: ("SKIPPED", None), 5: ("FAILED", 702)}
    assert state("services", "serviceAid") == {1: ("SYNCED", 901), 2: ("SYNCED", 902), 3: ("FAILED", None), 4: ("SYNCED", 903)}
    assert state("invoice_hed", "invoiceAID") == {1: ("SYNCED", 1002), 2: ("FAILED", 1011), 3: ("FAILED", None)}
    assert state("service_invoice", "invoiceAID") == {1: ("SYNCED", 1001)}
    assert state("receipt", "aID") == {1: ("SYNCED", "77")}
    links = {(r.source_invoice_vid, r.source_item_pk, r.deal_id) for r in t["invoice_deal_link"].collect()}
    assert links == {("i1", "l1", 4242), ("v1", "v1", 4343)}


def test_a_stopped_run_goes_on_and_ends_in_a_fixed_state(spark, gym, tmp_path, monkeypatch):
    notes, work = str(tmp_path / "sent"), str(tmp_path / "work")
    target = LiveTarget(functools.partial(ScriptedTarget, notes))
    whole = sync.write_back

    def broken(table, spec, outcomes):
        if spec.table == "invoice_hed":
            raise RuntimeError("the cluster went away")
        return whole(table, spec, outcomes)

    monkeypatch.setattr(sync, "write_back", broken)
    with pytest.raises(RuntimeError):
        sync.sync_all(spark, gym, work, target)
    assert Tables(spark, work).manifest.done == ["deduplicate_members", "sync_contacts", "sync_products"]
    monkeypatch.setattr(sync, "write_back", whole)
    changed = sync.sync_all(spark, gym, work, target)
    _check_end_state(spark, work)
    assert changed.where("table = 'services'").count() == 4

    sent = [json.loads(line) for line in _sent(notes)]
    steps: dict = {}
    for path, _ in sent:
        steps[path] = steps.get(path, 0) + 1
    # What had an answer was not sent again, in no stage.
    assert steps == {
        "/api/membership/create": 1, "/api/membership/update": 2, "/api/membership/address": 1, "/api/membership/fields": 2,
        "/api/product_category/create": 2, "/api/services/create": 3, "/api/services/update": 1, "/api/invoice_hed/create": 2,
        "/api/invoice_hed/status": 2, "/api/invoice_item/deal": 1, "/api/service_invoice/create": 1,
        "/api/service_invoice/status": 1, "/api/service_invoice/deal": 1, "/api/receipt/create": 1}
    bodies = dict((path, body) for path, body in sent)
    assert bodies["/api/membership/address"] == {"id": 9, "cityID": 82, "address": "Here 1"}
    assert bodies["/api/invoice_item/deal"]["amount"] == 200 and bodies["/api/invoice_item/deal"]["funnelLevelID"] == 5
    log = Tables(spark, work)["sync_log"].orderBy("id").collect()
    assert [(r.job_id, r.status) for r in log] == [
        ("deduplicate_members", "STARTED"), ("deduplicate_members", "SUCCESS"), ("sync_contacts", "STARTED"), ("sync_contacts", "FAILURE"),
        ("sync_products", "STARTED"), ("sync_products", "FAILURE"), ("sync_store_invoices", "STARTED"), ("sync_store_invoices", "FAILURE"),
        ("sync_store_invoices", "FAILURE"), ("sync_service_invoices", "STARTED"), ("sync_service_invoices", "SUCCESS"),
        ("sync_receipts", "STARTED"), ("sync_receipts", "SUCCESS")]
    assert all(r.duration_s > 0 for r in log if r.status != "STARTED") and "went away" in log[7].details
    contacts = json.loads(log[3].details)
    assert (contacts["success"], contacts["failed_items"], contacts["skipped_items"]) == (2, ["m5"], ["m4"])
    # Run again, all stages have ended.
    sync.sync_all(spark, gym, work, target)
    assert len(_sent(notes)) == len(sent)


def test_streams_end_in_the_state_of_the_jobs_also_after_a_crash(spark, gym, tmp_path, monkeypatch):
    notes, work = str(tmp_path / "sent"), str(tmp_path / "work")
    target = LiveTarget(functools.partial(ScriptedTarget, notes))
    whole = sync.write_back

    def broken(table, spec, outcomes):
        if spec.table == "services":
            raise RuntimeError("the cluster went away")
        return whole(table, spec, outcomes)

    monkeypatch.setattr(sync, "write_back", broken)
    with pytest.raises(Exception, match="went away"):
        sync_streams(spark, gym, work, target)
    monkeypatch.setattr(sync, "write_back", whole)
    store = sync_streams(spark, gym, work, target)
    _check_end_state(spark, store.folder)
    assert store.tables()["services"].count() == 4
    sent = _sent(notes)
    assert len(sent) == len(set(sent)) == 21


def test_rehearsal_accepts_what_passes_its_checks(spark, gym):
    found = {(r.entity, r.entity_key): (r.action, r.status, r.failed_check, r.deals) for r in sync.rehearse_nightly_run(spark, gym).collect()}
    synced = lambda action: (action, "SYNCED", None, 0)
    assert found == {
        ("membership", "p1"): synced("CREATE"), ("membership", "p2"): synced("UPDATE"), ("membership", "p4"): synced("UPDATE"),
        ("membership", "p3"): ("CREATE", "SKIPPED", "gender", 0), ("services", "s1"): synced("CREATE"), ("services", "s2"): synced("CREATE"),
        ("services", "s3"): synced("CREATE"), ("services", "s4"): synced("UPDATE"), ("invoice_hed", "i1"): synced("CREATE"),
        ("invoice_hed", "i2"): synced("CREATE"), ("invoice_hed", "i3"): ("CREATE", "FAILED", "items", 0),
        ("service_invoice", "v1"): synced("CREATE"), ("receipt", "r1"): synced("CREATE")}


def test_changes_are_laid_over_tables(spark, gym, tmp_path):
    store = TableStore.over(spark, gym, str(tmp_path / "store"))
    change = lambda rows, schema: spark.createDataFrame(rows, schema)
    written = store.change({"membership": change([(1, "FAILED", "x")], "idd long, fetchStatus string, fetchMessage string")})
    assert written["membership"]["rows"] == 1
    store.change({"membership": change([(1, None), (2, "IGNORED")], "idd long, fetchStatus string")})
    store.change({"membership": change([(2, 5)], "idd long, memberAid int")})
    expected = {1: (None, "x", None), 2: ("IGNORED", None, 5), 3: (None, None, None), 4: (None, None, None), 5: (None, None, 702)}
    for _ in range(2):
        table = store.tables()["membership"]
        assert {r.idd: (r.fetchStatus, r.fetchMessage, r.memberAid) for r in table.collect()} == expected
        assert table.columns == Tables(spark, gym)["membership"].columns
        store.compact("membership")
    assert not store.tables().manifest.changes and Tables(spark, gym)["membership"].where("idd = 1").first().fetchMessage is None
    stale = store.tables().manifest
    store.change(done="one")
    with pytest.raises(RuntimeError):
        store._write(stale)
