"""Structured Streaming versions of the incremental jobs.

Source row versions (or target answers) arrive as an append-only stream.
Each micro-batch is handled in ``foreachBatch`` against state stored in
Parquet folders hash-partitioned on the entity key: the batch's rows are
appended to the stored rows (rows already stored are skipped, so a replayed
batch adds nothing), and the results of the buckets that the batch touched are
computed anew from their stored rows.  A batch that died half-way is simply
redone: whatever it left of those buckets' results is replaced as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.functions.keys import guid
from versync.model import MEMBERS, SCHEMAS, EntitySpec
from versync.operators import deals as deal_ops
from versync.operators.versions import plan_work_units


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


class StreamState:
    """The state folder of one streaming job, which holds its stored tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")


UNIT_SCHEMA = "person_vid STRING, action STRING, target_id INT, send_idd BIGINT, group_keys ARRAY<STRING>"
LINK_SCHEMA = "source_invoice_vid STRING, source_item_pk STRING, deal_id INT, created_on TIMESTAMP"

# Stored state is hash-partitioned on the entity key: a micro-batch reads and
# rewrites only the buckets its rows fall in, so its cost follows the batch,
# not the whole history.  Raise the count with the size of the history.
BUCKETS = 32
BUCKET = "_bucket"

# Rows in one file of a replayed table: one task writes and reads a file as a whole.
FILE_ROWS = 50_000


def bucket_of(key: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _touched(df: DataFrame) -> list[int]:
    # At most ``BUCKETS`` small integers reach the driver.
    return sorted(r[0] for r in df.select(BUCKET).distinct().collect())


def _read_buckets(spark: SparkSession, path: str, schema: str, buckets: list[int]) -> DataFrame:
    full = f"{schema}, {BUCKET} INT"
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path).filter(F.col(BUCKET).isin(buckets))


def _overwrite_buckets(df: DataFrame, path: str) -> None:
    """Replaces the written buckets of ``df`` and leaves the others (dynamic partition overwrite).

    ``df`` reads the same folder, so it is first cut from its lineage with a
    reliable checkpoint in the session's checkpoint folder.
    """
    staged = df.checkpoint(eager=True)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def unit_schema(spec: EntitySpec) -> str:
    """Schema of the maintained work-unit table of one entity kind."""
    return (f"{spec.unit_column} STRING, action STRING, target_id {spec.target_type.upper()}, send_idd BIGINT, "
            "group_keys ARRAY<STRING>")


def unit_batch(state: StreamState, spec: EntitySpec, floor: int | None, buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` handler that keeps one entity kind's work-unit table up to date.

    New versions are appended to the stored versions (rows already stored
    are skipped, so a replayed batch adds nothing).  The units of every bucket
    the batch touched are planned from its stored versions and replace it.
    """
    schema = SCHEMAS[spec.table]
    key = spec.unit_column
    versions_path, units_path = f"{state.root}/versions", f"{state.root}/units"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates([spec.version]).withColumn(BUCKET, bucket_of(guid(spec.entity_key), buckets))
        touched = _touched(fresh)
        if not touched:
            return
        stored = _read_buckets(spark, versions_path, schema, touched)
        new = fresh.join(stored.select(spec.version), spec.version, "left_anti")
        new.write.mode("append").partitionBy(BUCKET).parquet(versions_path)
        versions = _read_buckets(spark, versions_path, schema, touched)
        _overwrite_buckets(plan_work_units(versions, spec, floor).withColumn(BUCKET, bucket_of(F.col(key), buckets)), units_path)

    return handle


def member_unit_batch(state: StreamState, floor: int | None, buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    """:func:`unit_batch` for members."""
    return unit_batch(state, MEMBERS, floor, buckets)


def _read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, {BUCKET} INT").parquet(path).drop(BUCKET)


def stream_units(spark: SparkSession, spec: EntitySpec, source_dir: str, state_dir: str, checkpoint_dir: str,
                 floor: int | None, files_per_trigger: int = 1) -> DataFrame:
    """Plans one entity kind's work units from a stream of its version files until the stream is drained."""
    state = StreamState(spark, state_dir)
    stream = spark.readStream.schema(SCHEMAS[spec.table]).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(unit_batch(state, spec, floor))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _read_all(spark, f"{state.root}/units", unit_schema(spec))


def stream_member_units(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                        floor: int | None, files_per_trigger: int = 1) -> DataFrame:
    """:func:`stream_units` for members."""
    return stream_units(spark, MEMBERS, source_dir, state_dir, checkpoint_dir, floor, files_per_trigger)


def deal_link_batch(state: StreamState, lines: DataFrame, ledger: DataFrame,
                    buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` handler that appends each new (invoice, line) deal pair once.

    A pair already in the ledger or written by an earlier batch is skipped;
    written pairs are never changed by later answers.
    """
    links_path = f"{state.root}/links"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        links = deal_ops.deal_links(deal_ops.deal_answers(batch), lines).withColumn(
            BUCKET, bucket_of(F.concat_ws("|", "source_invoice_vid", "source_item_pk"), buckets))
        touched = _touched(links)
        if touched:
            written = _read_buckets(spark, links_path, LINK_SCHEMA, touched)
            known = ledger.select("source_invoice_vid", "source_item_pk").unionByName(
                written.select("source_invoice_vid", "source_item_pk"))
            deal_ops.record_deal_links(links, known).write.mode("append").partitionBy(BUCKET).parquet(links_path)

    return handle


def stream_deal_links(spark: SparkSession, source_dir: str, lines: DataFrame, ledger: DataFrame, state_dir: str,
                      checkpoint_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Records deal links from a stream of target-answer files until the stream is drained."""
    state = StreamState(spark, state_dir)
    stream = spark.readStream.schema(SCHEMAS["crm_response"]).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(deal_link_batch(state, lines, ledger))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _read_all(spark, f"{state.root}/links", LINK_SCHEMA)


def files_per_part(df: DataFrame, parts: int) -> int:
    """Files that each of ``parts`` equal parts of a table needs so that none holds much more than ``FILE_ROWS`` rows."""
    return max(1, -(-df.count() // (parts * FILE_ROWS)))


def split_for_stream(df: DataFrame, folder: str, parts: int, order: str = "idd") -> str:
    """Writes a table as ``parts`` files in ``order`` ranges, the arrival order a stream replays."""
    df.repartitionByRange(parts, order).write.mode("overwrite").parquet(folder)
    return folder
