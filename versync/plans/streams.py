"""Streaming jobs: the incremental plans kept up to date as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from versync.operators.mappings import Settings
from versync.plans.sync import OUTCOMES
from versync.sources.sinks import stage_folder
from versync.sources.tables import Tables
from versync.streaming import incremental as inc
from versync.streaming.sync import sync_streams

# Micro-batches the replayed tables are split into.
STREAM_PARTS = 2


def stream_member_work_units(spark: SparkSession, folder: str) -> DataFrame:
    """Member work units maintained from a stream of membership versions; equals the batch plan once drained."""
    t = Tables(spark, folder)
    floor = Settings.read(t["code_mapping"]).floor("membership")
    work = stage_folder(spark, "stream-members")
    files = inc.files_per_part(t["membership"], STREAM_PARTS)
    source = inc.split_for_stream(t["membership"], f"{work}/source", STREAM_PARTS * files)
    return inc.stream_member_units(spark, source, f"{work}/state", f"{work}/checkpoint", floor, files)


def stream_deal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Deal links recorded from a stream of target answers, each pair exactly once."""
    t = Tables(spark, folder)
    work = stage_folder(spark, "stream-deals")
    files = inc.files_per_part(t["crm_response"], STREAM_PARTS)
    source = inc.split_for_stream(t["crm_response"], f"{work}/source", STREAM_PARTS * files, order="response_id")
    return inc.stream_deal_links(
        spark, source, t["invoice_item"], t["invoice_deal_link"], f"{work}/state", f"{work}/checkpoint", files
    )


def sync_stream(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each unit when the source tables came in as streams, from the recorded answers."""
    store = sync_streams(spark, folder, stage_folder(spark, "sync-stream"))
    return store.tables()[OUTCOMES]
