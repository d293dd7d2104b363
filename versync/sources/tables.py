"""Reading the source and application tables, and conforming source tables.

Tables are Parquet files ``<folder>/<name>.parquet`` read with their
declared schema, so a file whose physical types drift still yields the
types the operators expect.  Filters and projections written later push
down into these scans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.functions.keys import INTEGER_TEXT, integer_text
from versync.model import GUID_COLUMNS, SCHEMAS, SOURCE_SPECS, SOURCE_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scans one table with its declared schema (falls back to the file's own schema)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


# A folder may hold a manifest that says what each of its tables is made of, one part per line
# ("name<TAB>kind<TAB>path").  Each change of the folder adds a manifest with a higher number, so
# readers see a change as a whole or not at all.
MANIFEST = re.compile(r"_tables-([0-9]{8})\.tsv")


@dataclass
class Manifest:
    """What the tables of a folder are made of, and the stages that have ended in it."""

    number: int = 0
    base: dict[str, str] = field(default_factory=dict)
    rows: dict[str, list[str]] = field(default_factory=dict)
    changes: dict[str, list[str]] = field(default_factory=dict)
    done: list[str] = field(default_factory=list)

    def text(self) -> str:
        lines = [f"{name}\tbase\t{path}" for name, path in self.base.items()]
        for kind in ("rows", "changes"):
            lines += [f"{name}\t{kind}\t{path}" for name, paths in getattr(self, kind).items() for path in paths]
        return "".join(f"{line}\n" for line in lines + [f"{stage}\tdone\t" for stage in self.done])

    @classmethod
    def parse(cls, number: int, text: str) -> Manifest:
        out = cls(number)
        for line in text.splitlines():
            name, kind, path = line.split("\t")
            if kind == "base":
                out.base[name] = path
            elif kind == "done":
                out.done.append(name)
            else:
                getattr(out, kind).setdefault(name, []).append(path)
        return out


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as its own type."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """The newest manifest of a folder; an empty one if it has none."""
    fs, p = filesystem(spark, folder.rstrip("/"))
    if not fs.exists(p):
        return Manifest()
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    newest = max((name for name in names if MANIFEST.fullmatch(name)), default=None)
    if newest is None:
        return Manifest()
    stream = fs.open(filesystem(spark, f"{folder.rstrip('/')}/{newest}")[1])
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Manifest.parse(int(MANIFEST.fullmatch(newest)[1]), text)


class Tables:
    """Lazily opened tables of one folder: ``Tables(spark, folder)["membership"]``.

    Where the folder has a manifest, a table is what that names: its base, the rows appended to it, and
    the changes laid over both.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}
        self._manifest: Manifest | None = None

    @property
    def manifest(self) -> Manifest:
        if self._manifest is None:
            self._manifest = read_manifest(self.spark, self.folder)
        return self._manifest

    def path(self, name: str) -> str:
        return self.manifest.base.get(name, table_path(self.folder, name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            rows = self.manifest.rows.get(name, [])
            # A table that jobs began in this folder consists of appended rows alone.
            base = [self.path(name)] if name in self.manifest.base or not rows else []
            table = reader.parquet(*base, *rows)
            changes = [self.spark.read.parquet(path) for path in self.manifest.changes.get(name, [])]
            self._cache[name] = lay_over(table, changes) if changes else table
        return self._cache[name]


def lay_over(table: DataFrame, changes: list[DataFrame], version: str = "idd") -> DataFrame:
    """The table with sets of changes laid over it, the last one on top.

    A set has ``idd``, once each, and new values for some columns; a row that no set names stays as it is.
    """
    types = dict(table.dtypes)
    changed = [c for c in table.columns if c != version and any(c in part.columns for part in changes)]
    parts = []
    for number, part in enumerate(changes):
        values = [F.struct(F.col(c).cast(types[c]).alias("new")) if c in part.columns
                  else F.lit(None).cast(f"struct<new:{types[c]}>") for c in changed]
        parts.append(part.select(version, F.lit(number).alias("_set"), *[v.alias(f"_{c}") for v, c in zip(values, changed)]))
    newest = [F.max_by(f"_{c}", F.when(F.col(f"_{c}").isNotNull(), F.col("_set"))).alias(f"_{c}") for c in changed]
    merged = reduce(DataFrame.unionByName, parts).groupBy(version).agg(*newest)
    out = table.join(merged, version, "left")
    value = lambda c: F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.new")).otherwise(F.col(c)).alias(c)
    return out.select(*[value(c) if c in changed else F.col(f"`{c}`") for c in table.columns])


def unique_versions(df: DataFrame, version: str = "idd") -> DataFrame:
    """Keeps one copy of rows delivered more than once.

    ``idd`` is an identity column: two rows with the same ``idd`` are the
    same row read twice, so de-duplicating on it equals dropping exact
    repeats while shuffling only the 8-byte key.
    """
    return df.dropDuplicates([version])


def _find(df: DataFrame, name: str) -> str | None:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def conform(df: DataFrame, table: str) -> DataFrame:
    """Conforms a source table: GUID text lower-cased and trimmed, tracking
    columns present (matched without case), ``receipt.aID`` as an integer.

    Applying it twice gives the same result as applying it once.
    """
    out = df
    for name in GUID_COLUMNS.get(table, ()):
        c = _find(out, name)
        if c is not None:
            out = out.withColumn(c, F.lower(F.trim(F.col(c))))
    for name in ("fetchStatus", "fetchMessage"):
        if _find(out, name) is None:
            out = out.withColumn(name, F.lit(None).cast("string"))
    if table == "receipt":
        c = _find(out, "aID")
        if c is not None:
            out = out.withColumn(c, _as_int(out, c))
    return out


def _as_int(df: DataFrame, c: str) -> Column:
    if dict(df.dtypes)[c] == "string":
        return integer_text(c, "int")
    return F.col(c).cast("int")


def ingest_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows read, kept after dropping repeats, unconvertible target ids and NULL entity keys per table.

    One aggregation per table: rows are first grouped on ``idd`` (which folds
    repeated deliveries), then the groups are counted.
    """
    reports = []
    for table in SOURCE_TABLES:
        if table not in tables:
            continue
        df = tables[table]
        spec = SOURCE_SPECS[table]
        if table == "receipt":
            raw = F.col("aID")
            bad = raw.isNotNull() & ~raw.rlike(INTEGER_TEXT)
            bad = bad | (raw.isNotNull() & raw.rlike(INTEGER_TEXT) & integer_text(raw, "int").isNull())
        else:
            bad = F.lit(False)
        per_row = df.groupBy("idd").agg(
            F.count(F.lit(1)).alias("copies"),
            F.max(bad.cast("int")).alias("bad"),
            F.max(F.col(spec.entity_key).isNull().cast("int")).alias("null_key"),
        )
        reports.append(
            per_row.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_read"),
                F.count(F.lit(1)).cast("bigint").alias("rows_kept"),
                F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("bad_target_ids"),
                F.coalesce(F.sum("null_key"), F.lit(0)).cast("bigint").alias("null_entity_keys"),
            ).select(F.lit(table).alias("table"), "*")
        )
    return reduce(DataFrame.unionByName, reports)


def read_source(spark: SparkSession, table: str, location: str, partitions: int = 64,
                properties: dict[str, str] | None = None) -> DataFrame:
    """Scans a source table from a folder of Parquet snapshots or from a database over JDBC.

    A ``jdbc:`` location reads ``table`` in ``partitions`` parallel slices of
    the identity column ``idd``, with bounds taken from the table itself, so
    no single connection reads the whole table.  Anything else is a folder.
    """
    if not location.startswith("jdbc:"):
        return read_table(spark, location, table)
    props = dict(properties or {})
    bounds = spark.read.jdbc(location, f"(SELECT MIN(idd) AS lo, MAX(idd) AS hi FROM {table}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(location, table, properties=props)
    return spark.read.jdbc(
        location, table, column="idd", lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions, properties=props,
    )


def write_conformed(spark: SparkSession, folder: str, out_dir: str,
                    tables: tuple[str, ...] = SOURCE_TABLES) -> dict[str, str]:
    """Writes a conformed snapshot of each source table to ``<out_dir>/<table>.parquet``.

    Repeated deliveries are dropped (one row per ``idd``).  Returns the
    written paths.  The snapshots carry conformed types (``receipt.aID`` is an
    integer), so read them with their own schema (``spark.read.parquet``).
    """
    source = Tables(spark, folder)
    written = {}
    for name in tables:
        path = table_path(out_dir, name)
        conform(unique_versions(source[name]), name).write.mode("errorifexists").parquet(path)
        written[name] = path
    return written
