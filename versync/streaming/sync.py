"""The sync jobs driven by streams of source row versions.

Each micro-batch adds its versions to a store and syncs the entities they belong to, against all that the store
holds.  Versions, outcomes and the mark that a batch has ended are stored as whole changes, so a batch that is
replayed after a crash adds no version twice and sends only what has no answer yet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.functions.keys import guid
from versync.model import SCHEMAS
from versync.operators.targets import Target
from versync.plans.sync import SYNC_JOBS, SyncJob, broken_run, run_job
from versync.sources.store import TableStore
from versync.sources.tables import Tables


def sync_batch(store: TableStore, job: SyncJob, target: Target | None = None) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` handler of one entity's stream."""
    table = job.spec.table

    def handle(batch: DataFrame, batch_id: int) -> None:
        mark, done = f"{table} batch {batch_id}", store.tables().manifest.done
        if mark in done:
            return
        again = f"{mark} stored" in done
        # In a table without rows so far, all rows will be this batch's: none have to be picked out.
        whole = not again and store.tables()[table].isEmpty()
        if not again:
            store.change(rows={table: batch}, done=f"{mark} stored")
        entities = batch.select(guid(job.spec.entity_key).alias("key")).where("key IS NOT NULL").distinct()
        run_job(store, job, target, run_id=broken_run(store, job.job_id) if again else None, stage=mark,
                entities=None if whole else entities)

    return handle


def sync_streams(spark: SparkSession, folder: str, work: str, target: Target | None = None, files_per_batch: int = 100) -> TableStore:
    """Streams the row versions of each entity's table through its sync job until none is left.

    ``folder`` holds the tables; new files in them are what arrives.  Called again with the same ``work`` folder, it
    goes on after the last batch that ended.
    """
    tables = {job.spec.table for job in SYNC_JOBS.values()}
    store = TableStore.over(spark, folder, f"{work}/store", without=tables)
    for job in SYNC_JOBS.values():
        path = Tables(spark, folder).path(job.spec.table)
        # A pattern that only the table's own name fits: a stream takes a single file no other way.
        stream = spark.readStream.schema(SCHEMAS[job.spec.table]).option("maxFilesPerTrigger", files_per_batch).parquet(f"{path[:-1]}[{path[-1]}]")
        query = (stream.writeStream.foreachBatch(sync_batch(store, job, target))
                 .option("checkpointLocation", f"{work}/{job.spec.table}-offsets").trigger(availableNow=True).start())
        query.awaitTermination()
    return store
