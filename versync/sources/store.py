"""A folder of tables that jobs change: changed rows are stored, never whole tables.

A change is written to a folder of its own and then named in the folder's next manifest; readers
(:class:`versync.sources.tables.Tables`) lay it over the table.  A job that stops in between leaves files
that nothing names.  When a table has gathered many changes, it is written anew with all of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from copy import deepcopy

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from versync.model import SCHEMAS
from versync.sources.tables import Manifest, Tables, filesystem

# Sets of changes that readers lay over a table before it is written anew.
MOST_CHANGES = 20


class TableStore:
    """Reads and changes the tables of one folder; only one job at a time may change a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @classmethod
    def over(cls, spark: SparkSession, source: str, folder: str, without: Iterable[str] = ()) -> TableStore:
        """A store whose tables start as those of ``source``, which is only read; one that exists goes on as it is.

        The tables named in ``without`` start with no rows.
        """
        store = cls(spark, folder)
        if not store.tables().manifest.number:
            tables = Tables(spark, source)
            start = Manifest(0, {name: tables.path(name) for name in SCHEMAS}, tables.manifest.rows, tables.manifest.changes)
            for name in without:
                start.rows.pop(name, None)
                start.changes.pop(name, None)
                start.base[name] = f"{store.folder}/{name}-none.parquet"
                spark.createDataFrame([], SCHEMAS[name]).write.mode("overwrite").parquet(start.base[name])
            store._write(start)
        return store

    def tables(self) -> Tables:
        """The tables as they are now; take it anew after a change."""
        return Tables(self.spark, self.folder)

    def change(self, changes: dict[str, DataFrame] | None = None, rows: dict[str, DataFrame] | None = None,
               done: str | None = None, counts: dict[str, Column] | None = None) -> dict[str, dict[str, int]]:
        """Stores changes (``idd`` and new values) and appended rows by table, and that a stage has ended, at once.

        Returns for each table the number of rows written and the ``counts`` asked for, observed in the write.
        """
        manifest = deepcopy(self.tables().manifest)
        written = {}
        for kind, parts in (("changes", changes or {}), ("rows", rows or {})):
            for name, part in parts.items():
                path = f"{self.folder}/{name}-{kind}-{uuid.uuid4().hex}.parquet"
                seen = Observation()
                asked = [value.alias(label) for label, value in (counts or {}).items()] if kind == "changes" else []
                part.observe(seen, F.count(F.lit(1)).alias("rows"), *asked).write.parquet(path)
                written[name] = {"rows": 0, **seen.get}
                getattr(manifest, kind).setdefault(name, []).append(path)
        if done:
            manifest.done.append(done)
        self._write(manifest)
        for name in changes or {}:
            if len(manifest.changes[name]) > MOST_CHANGES:
                self.compact(name)
        return written

    def compact(self, name: str) -> None:
        """Writes a table anew with its changes and appended rows, as its next base."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex}.parquet"
        tables = self.tables()
        tables[name].write.parquet(path)
        manifest = deepcopy(tables.manifest)
        manifest.base[name] = path
        manifest.rows.pop(name, None)
        manifest.changes.pop(name, None)
        self._write(manifest)

    def _write(self, manifest: Manifest) -> None:
        """Adds a manifest after the one that ``manifest`` was read from."""
        name = f"{self.folder}/_tables-{manifest.number + 1:08d}.tsv"
        fs, final = filesystem(self.spark, name)
        draft = filesystem(self.spark, f"{self.folder}/_draft-{uuid.uuid4().hex}")[1]
        out = fs.create(draft, False)
        try:
            out.write(bytearray(manifest.text(), "utf-8"))
        finally:
            out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another job changed {self.folder}")
