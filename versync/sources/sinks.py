"""Writing results: state snapshots, status exports, run-log rows and scratch folders.

Tables are immutable Parquet folders: a state change is written as a new
folder and never updates rows in place.  Scratch folders for multi-stage
jobs live under the session's checkpoint folder, which on a cluster is a
shared file system every executor can reach.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.operators.reports import rows_with_status

BOM = "﻿"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir`` (required)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running multi-stage jobs")
    return root.rstrip("/")


def stage_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a multi-stage job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/versync/{job}-{uuid.uuid4().hex}"


def write_state(changes: DataFrame, path: str) -> int:
    """Writes changed sync-state rows to a new folder and returns how many rows the write affected.

    The count comes from an observation on the write itself, so the rows
    are computed once.
    """
    from pyspark.sql import Observation

    obs = Observation("rows_written")
    changes.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])


def _csv_text(df: DataFrame) -> DataFrame:
    """Columns as the CSV shows them: booleans as True/False, everything else as text."""
    cols = []
    for name, kind in df.dtypes:
        c = F.col(name)
        if kind == "boolean":
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        cols.append(c.cast("string").alias(name))
    return df.select(*cols)


def _quote(value: str) -> str:
    if any(ch in value for ch in ',"\r\n'):
        return '"' + value.replace('"', '""') + '"'
    return value


def export_by_status(df: DataFrame, status: str, path: str, order_by: str = "idd") -> str:
    """Writes every FAILED or SKIPPED row, newest first, as one UTF-8 CSV file with header and BOM.

    Spark writes the sorted rows as ordered part files (each task writes its
    own range of the sort); the parts are then concatenated in order behind
    the byte-order mark and the header through the cluster's file system
    (Hadoop ``FileSystem``), copying bytes without reading rows into the
    driver.  With no rows the file holds only the byte-order mark.  Returns
    the file path.
    """
    spark = df.sparkSession
    rows = rows_with_status(df, status).orderBy(F.col(order_by).desc())
    parts_dir = path + ".parts"
    (
        _csv_text(rows).write.mode("errorifexists")
        .option("header", "false").option("escape", '"').option("quote", '"')
        .option("emptyValue", "").option("nullValue", "").option("lineSep", "\r\n").option("encoding", "UTF-8")
        .csv(parts_dir)
    )
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts_path = jvm.org.apache.hadoop.fs.Path(parts_dir)
    fs = parts_path.getFileSystem(conf)
    parts = sorted(
        (st.getPath() for st in fs.listStatus(parts_path) if st.getPath().getName().startswith("part-")),
        key=lambda p: p.getName(),
    )
    header = ",".join(_quote(c) for c in df.columns) + "\r\n"
    out = fs.create(jvm.org.apache.hadoop.fs.Path(path), False)
    try:
        out.write(bytearray(BOM.encode("utf-8")))
        wrote_header = False
        for part in parts:
            if fs.getFileStatus(part).getLen() == 0:
                continue
            if not wrote_header:
                out.write(bytearray(header.encode("utf-8")))
                wrote_header = True
            stream = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
            finally:
                stream.close()
    finally:
        out.close()
    return path


def run_log_rows(log: DataFrame, summary: DataFrame, started_at: dt.datetime, finished_at: dt.datetime) -> DataFrame:
    """The run log with one run appended: a STARTED row, then the summary's SUCCESS or FAILURE row.

    New ids continue after the highest stored id; the end row carries the
    duration in seconds.
    """
    next_id = log.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    job = summary.select("job_id")
    started = job.select(
        (next_id + 1).cast("bigint").alias("id"), "job_id", F.lit(started_at).cast("timestamp").alias("timestamp"),
        F.lit("STARTED").alias("status"), F.concat(F.lit("Job "), F.col("job_id"), F.lit(" started")).alias("message"),
        F.lit(None).cast("double").alias("duration_s"), F.lit(None).cast("string").alias("details"),
    )
    ended = summary.select(
        (next_id + 2).cast("bigint").alias("id"), "job_id", F.lit(finished_at).cast("timestamp").alias("timestamp"),
        "status", "message", F.lit((finished_at - started_at).total_seconds()).alias("duration_s"), "details",
    )
    return log.unionByName(started).unionByName(ended)


def write_next_state(spark: SparkSession, table: DataFrame, changes: DataFrame, out_dir: str, name: str) -> int:
    """Writes ``changes`` (keyed by ``idd``) to ``<out_dir>/<name>-changes.parquet`` and the table with
    them applied to ``<out_dir>/<name>.parquet``; returns the number of changed rows.

    The table is rewritten from the stored changes, so the changes are
    computed once even when the write is retried.
    """
    from versync.operators.state import apply_changes

    changes_path = f"{out_dir}/{name}-changes.parquet"
    count = write_state(changes, changes_path)
    apply_changes(table, spark.read.parquet(changes_path)).write.mode("errorifexists").parquet(f"{out_dir}/{name}.parquet")
    return count
