"""Parquet tables with a load commit log.

A table is a folder on shared storage:

* ``_load_id=<n>/`` partitions hold the rows of one load each (Parquet);
* ``_commits/`` is a Parquet log of committed loads;
* ``_revisions/``, once there are any, is a log of what compactions merged and
  what restores took back;
* ``_meta/`` holds one JSON line per metadata version: name, stable id,
  creation time, description, properties and the ordered column list.

Readers see only committed loads, so a load that crashed between writing its
rows and committing is invisible; the next load takes the same load number and
Spark's dynamic partition overwrite replaces the leftover rows.  A load never
rewrites other loads, and adding a column only appends a metadata version:
older files read null in it.  The bookkeeping column ``_load_id`` is never
shown to readers.

``compact`` merges the rows of many small loads into one new partition, and
``restore`` takes the table back to an earlier moment.  Each takes effect by
appending one file to the revision log, and neither touches existing data
files or commits, so a crash before that file is written changes nothing.

Everything the table needs to be reopened is stored beside its data, so a
fresh session can re-attach it from its location alone (``Table.open``), and
``register`` exposes it in Spark's catalog for SQL users.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.session import small_frame

LOAD_ID = "_load_id"
# In merged partitions, which have negative ids: the load that each row came with.
MERGED_LOAD = "_merged_load"
MERGED_FILE_BYTES = 128_000_000

COMMITS_SCHEMA = "load_id INT, batch_id INT, run_id BIGINT, rows BIGINT, committed_at TIMESTAMP_NTZ"


class TableExistsError(RuntimeError):
    """Raised when creating a table whose location already holds one."""


class SchemaMismatchError(RuntimeError):
    """Raised when a sink is asked to write columns the table does not have."""


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("text").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet folder with a fixed schema; an absent folder reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return small_frame(spark, [], schema)


def _ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n.replace('`', '``')}` {t}" for n, t in columns)


@dataclass
class TableMeta:
    name: str
    table_id: str
    created_at: dt.datetime
    columns: list[tuple[str, str]]
    properties: dict[str, str] = field(default_factory=dict)
    description: str | None = None
    version: int = 0
    modified_at: dt.datetime | None = None

    def to_json(self) -> str:
        return json.dumps(
            {
                "name": self.name,
                "id": self.table_id,
                "created_at": self.created_at.isoformat(),
                "columns": [list(c) for c in self.columns],
                "properties": self.properties,
                "description": self.description,
                "version": self.version,
                "modified_at": (self.modified_at or self.created_at).isoformat(),
            }
        )

    @staticmethod
    def from_json(text: str) -> TableMeta:
        d = json.loads(text)
        return TableMeta(
            name=d["name"],
            table_id=d["id"],
            created_at=dt.datetime.fromisoformat(d["created_at"]),
            columns=[(c[0], c[1]) for c in d["columns"]],
            properties=dict(d.get("properties") or {}),
            description=d.get("description"),
            version=int(d.get("version", 0)),
            modified_at=dt.datetime.fromisoformat(d["modified_at"]) if d.get("modified_at") else None,
        )


class Table:
    """A Parquet table folder with committed loads and versioned metadata."""

    def __init__(self, spark: SparkSession, location: str, meta: TableMeta):
        self.spark = spark
        self.location = location.rstrip("/")
        self.meta = meta

    # -- paths -------------------------------------------------------------
    @property
    def meta_dir(self) -> str:
        return f"{self.location}/_meta"

    @property
    def commits_dir(self) -> str:
        return f"{self.location}/_commits"

    # -- lifecycle ---------------------------------------------------------
    @staticmethod
    def exists(spark: SparkSession, location: str) -> bool:
        return _exists(spark, f"{location.rstrip('/')}/_meta")

    @staticmethod
    def create(
        spark: SparkSession,
        location: str,
        name: str,
        columns: list[tuple[str, str]],
        properties: dict[str, str] | None = None,
        description: str | None = None,
        created_at: dt.datetime | None = None,
        table_id: str | None = None,
    ) -> Table:
        """Create an empty table; fails, changing nothing, if one is already there."""
        if Table.exists(spark, location):
            raise TableExistsError(f"table {name} already exists at {location}")
        meta = TableMeta(
            name=name,
            table_id=table_id or str(uuid.uuid4()),
            created_at=created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            columns=list(columns),
            properties=dict(properties or {}),
            description=description,
        )
        t = Table(spark, location, meta)
        t._write_meta()
        return t

    @staticmethod
    def open(spark: SparkSession, location: str) -> Table:
        """Re-attach a table from its location, reading only what is stored there."""
        rows = spark.read.text(f"{location.rstrip('/')}/_meta").collect()
        metas = [TableMeta.from_json(r.value) for r in rows]
        return Table(spark, location, max(metas, key=lambda m: m.version))

    def _write_meta(self) -> None:
        (
            small_frame(self.spark, [(self.meta.to_json(),)], "value string")
            .coalesce(1)
            .write.mode("append")
            .text(self.meta_dir)
        )

    # -- schema ------------------------------------------------------------
    @property
    def columns(self) -> list[tuple[str, str]]:
        return list(self.meta.columns)

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.meta.columns]

    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(_ddl(self.meta.columns)) if self.meta.columns else T.StructType([])

    def widen(self, new_columns: list[tuple[str, str]], modified_at: dt.datetime | None = None) -> None:
        """Append columns at the end of the table; existing rows read null in them."""
        have = set(self.column_names)
        add = [c for c in new_columns if c[0] not in have]
        if not add:
            return
        self.meta = TableMeta(**{**self.meta.__dict__, "columns": self.columns + add, "version": self.meta.version + 1, "modified_at": modified_at})
        self._write_meta()

    # -- loads -------------------------------------------------------------
    def _commit_log(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.commits_dir, COMMITS_SCHEMA)

    def _revisions(self) -> DataFrame | None:
        """Which loads were merged into which partition, and, without a partition, which were taken back."""
        try:
            return self.spark.read.schema(REVISIONS_SCHEMA).parquet(f"{self.location}/_revisions")
        except AnalysisException:
            return None

    def commits(self) -> DataFrame:
        """The committed loads that no restore has taken back."""
        revisions = self._revisions()
        if revisions is None:
            return self._commit_log()
        return self._commit_log().join(revisions.where(F.col("merged_into").isNull()), "load_id", "left_anti")

    def is_committed(self, load: int) -> bool:
        return not self.commits().where(F.col("load_id") == load).isEmpty()

    def reserve(self, loads: list[int]) -> None:
        """Record load ids before rows are written under them, so that no later load meets rows that a crash left."""
        rows = small_frame(self.spark, [(i,) for i in loads], RESERVED_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{self.location}/_reserved")

    def next_load_id(self) -> int:
        """The first id that no load has used, committed or not."""
        reserved = read_parquet_or_empty(self.spark, f"{self.location}/_reserved", RESERVED_SCHEMA)
        last = reserved.union(self._commit_log().select("load_id")).agg(F.max("load_id")).first()[0]
        return 0 if last is None else last + 1

    def write_loads(self, df: DataFrame, columns: list[tuple[str, str]] | None = None) -> None:
        """Write rows carrying ``_load_id``; each load id present replaces that load's partition.

        Data columns are matched by name; table columns missing from ``df``
        are written as null, and a column the table lacks is refused.  With
        ``columns``, those are written instead: they show once the table has them.
        """
        columns = self.columns if columns is None else columns
        extra = [c for c in df.columns if c != LOAD_ID and c not in {n for n, _ in columns}]
        if extra:
            raise SchemaMismatchError(f"table {self.meta.name} has no columns {sorted(extra)}; enable schema merging to add them")
        # Parquet cannot hold rows without any column.
        cols = [(F.col(f"`{n}`") if n in df.columns else F.lit(None)).cast(t).alias(n) for n, t in columns] or [F.lit(None).cast("boolean").alias("_no_columns")]
        out = df.select(*cols, F.col(LOAD_ID).cast("int").alias(LOAD_ID))
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_ID)
        codec = self.meta.properties.get("compression")
        if codec:
            writer = writer.option("compression", codec)
        writer.parquet(self.location)

    def row_counts(self, loads: list[int]) -> dict[int, int]:
        """Rows written for each load, committed or not; no column is read for it."""
        written = self._scan().where(F.col(LOAD_ID).isin(loads)).groupBy(LOAD_ID).agg(F.count(F.lit(1)).alias("rows"))
        return {r[LOAD_ID]: r["rows"] for r in written.collect()}

    def commit(self, rows: list[tuple[int, int, int | None, int, dt.datetime]]) -> None:
        """Record loads as committed: (load_id, batch_id, run_id, rows, committed_at)."""
        if not rows:
            return
        small_frame(self.spark, rows, COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits_dir)

    # -- upkeep ------------------------------------------------------------
    def compact(self, before_commit: Callable[[list[int]], None] | None = None) -> None:
        """Merge small data files, without changing any row, column, commit or ledger entry.

        A table of at most 128 MB becomes one file.  In a larger one only the
        partitions with files under 64 MB on average are merged, so that no row
        is written again each time.  A table without columns stays as it is, as
        its rows are not settled yet.  The merged files stay on disk for
        ``restore``.  ``before_commit`` is called once the rows are written.
        """
        if not self.columns:
            return
        sizes = self._live_files().groupBy(LOAD_ID).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
        total = sizes.agg(F.sum("bytes")).first()[0] or 0
        if total > MERGED_FILE_BYTES:
            sizes = sizes.where(F.col("bytes") < F.col("files") * (MERGED_FILE_BYTES // 2))
        small = sizes.agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes")).first()
        merged_files = -(-(small.bytes or 0) // MERGED_FILE_BYTES)
        if (small.files or 0) <= merged_files:
            return
        revisions = self._revisions()
        last = revisions.agg(F.min("merged_into")).first()[0] if revisions is not None else None
        merged = (last or 0) - 1
        rows = self._scan([MERGED_LOAD]).join(sizes.select(LOAD_ID), LOAD_ID, "left_semi")
        names = [F.col(f"`{n}`") for n in self.column_names]
        rows = rows.select(*names, F.coalesce(MERGED_LOAD, LOAD_ID).alias(MERGED_LOAD), F.lit(merged).alias(LOAD_ID))
        self.write_loads(rows.coalesce(merged_files), self.columns + [(MERGED_LOAD, "int")])
        if before_commit:
            before_commit([merged])
        loads = self._places().join(sizes.select(LOAD_ID), LOAD_ID, "left_semi")
        self._revise(loads.select("load_id", F.lit(merged).alias("merged_into")))

    def restore(self, moment: dt.datetime) -> None:
        """Take back every load committed at or after ``moment``; the rows of earlier ones stay as they were loaded.

        A ledger that is joined to the commits goes back with them.  Columns
        added since stay, and read null.  Spark's own checkpoint of a stream does
        not go back, so a stream would not load the files again.
        """
        undone = self.commits().where(F.col("committed_at") >= F.lit(moment))
        self._revise(undone.select("load_id", F.lit(None).cast("int").alias("merged_into")))

    def _revise(self, rows: DataFrame) -> None:
        rows.coalesce(1).write.mode("append").parquet(f"{self.location}/_revisions")

    def _places(self) -> DataFrame:
        """Each committed load and the partition that holds its rows now.

        That is the newest one it was merged into, unless that also holds a load that was taken back.
        """
        # Spark only prunes partitions by this log if it is filtered, which the condition is for.
        log = self.commits().where(F.col("load_id") >= 0).select("load_id")
        revisions = self._revisions()
        if revisions is None:
            return log.withColumn(LOAD_ID, F.col("load_id"))
        merges = revisions.where(F.col("merged_into").isNotNull())
        spoilt = merges.join(revisions.where(F.col("merged_into").isNull()).select("load_id"), "load_id", "left_semi").select("merged_into")
        newest = merges.join(spoilt, "merged_into", "left_anti").groupBy("load_id").agg(F.min("merged_into").alias("merged_into"))
        return log.join(newest, "load_id", "left").select("load_id", F.coalesce("merged_into", "load_id").alias(LOAD_ID))

    # -- reading -----------------------------------------------------------
    def _scan(self, extra: Sequence[str] = ()) -> DataFrame:
        """All rows in the table's folder, with their partition and the integer columns ``extra``."""
        schema = T.StructType(list(self.schema().fields) + [T.StructField(c, T.IntegerType()) for c in (*extra, LOAD_ID)])
        try:
            return self.spark.read.schema(schema).option("basePath", self.location).parquet(self.location)
        except AnalysisException:
            return small_frame(self.spark, [], schema)

    def scan_load(self, load_id: int) -> DataFrame:
        """Rows written for one load, committed or not."""
        return self._scan().where(F.col(LOAD_ID) == load_id)

    def _committed(self, df: DataFrame) -> DataFrame:
        """The rows of committed loads.

        The join with the log prunes the partitions that are read, so
        uncommitted ones are not opened.
        """
        return df.join(self._places().select(LOAD_ID), LOAD_ID, "left_semi")

    def read(self, with_load_id: bool = False) -> DataFrame:
        """Rows of committed loads, in table column order; ``with_load_id`` adds the load that each row came with."""
        names = [f"`{n}`" for n in self.column_names]
        if with_load_id and self._revisions() is not None:
            load = F.coalesce(MERGED_LOAD, LOAD_ID).alias(LOAD_ID)
            return self._committed(self._scan([MERGED_LOAD])).select(*names, load)
        return self._committed(self._scan()).select(*names, *([LOAD_ID] if with_load_id else []))

    def data_files(self) -> DataFrame:
        """Data files of committed loads: path and length, without reading contents."""
        return self._live_files().drop(LOAD_ID)

    def _live_files(self) -> DataFrame:
        schema = f"path STRING, length BIGINT, modificationTime TIMESTAMP, {LOAD_ID} INT"
        try:
            files = (
                self.spark.read.format("binaryFile")
                .option("pathGlobFilter", "*.parquet")
                .option("basePath", self.location)
                .load(self.location)
            )
        except AnalysisException:
            return small_frame(self.spark, [], schema)
        if LOAD_ID not in files.columns:
            return small_frame(self.spark, [], schema)
        return self._committed(files.select("path", "length", "modificationTime", LOAD_ID))

    def last_modified(self) -> dt.datetime:
        c = self.commits().agg(F.max("committed_at").alias("m")).first()
        times = [t for t in (self.meta.created_at, self.meta.modified_at, c.m if c else None) if t is not None]
        return max(times)

    def detail(self) -> DataFrame:
        """One row describing the table: identity, times, layout, file count, bytes, properties."""
        stats = self.data_files().agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("b")).first()
        row = (
            "parquet",
            self.meta.table_id,
            self.meta.name,
            self.meta.description,
            self.location,
            self.meta.created_at,
            self.last_modified(),
            [],
            int(stats.n),
            int(stats.b),
            dict(self.meta.properties),
        )
        return small_frame(self.spark, [row], DETAIL_SCHEMA)

    def register(self, name: str) -> None:
        """Expose the committed rows in Spark's catalog as a temporary view."""
        self.read().createOrReplaceTempView(name)


RESERVED_SCHEMA = "load_id INT"
REVISIONS_SCHEMA = "load_id INT, merged_into INT"
DETAIL_SCHEMA = (
    "format STRING, id STRING, name STRING, description STRING, location STRING, createdAt TIMESTAMP, "
    "lastModified TIMESTAMP, partitionColumns ARRAY<STRING>, numFiles BIGINT, sizeInBytes BIGINT, "
    "properties MAP<STRING,STRING>"
)
