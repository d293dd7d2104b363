"""The streaming jobs agree with their batch counterparts and tolerate replays and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oracle import rows_of_spark
from versync.model import MEMBERS
from versync.operators import deals
from versync.operators.versions import plan_work_units
from versync.plans.streams import stream_member_work_units
from versync.plans.versions import plan_member_work_units
from versync.sources.tables import Tables, unique_versions
from versync.streaming import incremental as inc


def test_member_stream_equals_batch_plan_after_restart(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    source = inc.split_for_stream(t["membership"], os.path.join(scratch_dir, "src"), 3)
    state_dir, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    first = inc.stream_member_units(spark, source, state_dir, ckpt, None)
    # A restart on the same checkpoint reads nothing new and leaves the result unchanged.
    again = inc.stream_member_units(spark, source, state_dir, ckpt, None)
    batch = plan_member_work_units(spark, sf001)
    assert rows_of_spark(first) == rows_of_spark(batch) == rows_of_spark(again)


def test_replayed_batch_adds_nothing(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    state = inc.StreamState(spark, os.path.join(scratch_dir, "state"))
    handle = inc.member_unit_batch(state, None)
    rows = t["membership"]
    handle(rows, 0)
    handle(rows, 0)
    handle(rows, 1)
    units = inc._read_all(spark, os.path.join(scratch_dir, "state", "units"), inc.UNIT_SCHEMA)
    assert rows_of_spark(units) == rows_of_spark(plan_work_units(rows, MEMBERS))


def test_deal_link_stream_pairs_equal_batch(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    lines = unique_versions(t["invoice_item"])
    source = inc.split_for_stream(t["crm_response"], os.path.join(scratch_dir, "src"), 3, order="response_id")
    links = inc.stream_deal_links(spark, source, lines, t["invoice_deal_link"], os.path.join(scratch_dir, "state"),
                                  os.path.join(scratch_dir, "ckpt"))
    batch = deals.record_deal_links(deals.deal_links(deals.deal_answers(t["crm_response"]), lines), t["invoice_deal_link"])
    def pairs(df):
        return sorted((r.source_invoice_vid, r.source_item_pk) for r in df.collect())

    assert pairs(links) == pairs(batch)
    assert len(pairs(links)) == len(set(pairs(links)))


def test_receipt_stream_equals_batch_plan(spark, sf001, scratch_dir):
    from versync.model import RECEIPTS
    from versync.operators.mappings import Settings
    from versync.plans.versions import plan_receipt_work_units

    t = Tables(spark, sf001)
    source = inc.split_for_stream(t["receipt"], os.path.join(scratch_dir, "src"), 2)
    floor_plan = plan_receipt_work_units(spark, sf001)
    floor = Settings.read(t["code_mapping"]).floor("receipt")
    streamed = inc.stream_units(spark, RECEIPTS, source, os.path.join(scratch_dir, "state"),
                                os.path.join(scratch_dir, "ckpt"), floor)
    assert rows_of_spark(streamed) == rows_of_spark(floor_plan)


def test_long_parts_of_a_replayed_table_are_split_into_files(spark, sf001, monkeypatch):
    monkeypatch.setattr(inc, "FILE_ROWS", 500)
    split, folders = inc.split_for_stream, []

    def remember(*args, **options):
        folders.append(split(*args, **options))
        return folders[-1]

    monkeypatch.setattr(inc, "split_for_stream", remember)
    streamed = stream_member_work_units(spark, sf001)
    assert rows_of_spark(streamed) == rows_of_spark(plan_member_work_units(spark, sf001))
    files = spark.read.parquet(folders[0]).groupBy(F.input_file_name()).count().collect()
    assert len(files) > 2 and max(row["count"] for row in files) < 1000
