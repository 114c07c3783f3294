"""Schema inference and the drift policies, decided from counts of the JSON types under each key.

A pass over the lines (``operators.ingest.key_counts``) reduces each load to one
row for each of its top-level keys: how many values it had, and how many of them
were JSON nulls, 64-bit integers, numbers and booleans.  The rules below are
DataFrame operations on these rows, so keys that are ids, of which there may be
as many as lines, never gather anywhere.  Only the columns that a load adds reach
the driver, which has to know them anyway.

Inference rules (shared by every stream):

* candidates are a load's top-level keys of valid JSON objects, compared
  case-sensitively, except keys starting with ``_`` and keys with an
  upper-case letter whose lower-case form is another key or an existing
  column;
* a key's type is BIGINT if all its non-null values are 64-bit integers,
  DOUBLE if all are numbers, BOOLEAN if all are true/false, else STRING
  (also for keys with only nulls); STRING for all when type inference is off;
* the first columns are the candidates in code-point order, then
  ``_rescued_data``; later columns are appended, sorted by name.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.config import FAIL_ON_NEW_COLUMNS, NONE, RESCUE
from quayside.functions.json_lines import BIGINT, BOOLEAN, DOUBLE, RESCUE_COLUMN, STRING

OK = "ok"
STOPPED = "stopped"
FAILED = "failed"
IDLE = "idle"

Columns = list[tuple[str, str]]


@dataclass
class SchemaVersion:
    version: int
    run_id: int | None
    columns: Columns


@dataclass
class RunOutcome:
    run_id: int
    started_at: object
    status: str = IDLE
    read: list[int] = field(default_factory=list)
    committed: list[int] = field(default_factory=list)
    rows: int = 0
    files: int = 0
    message: str | None = None


@dataclass
class Stop:
    """Why a load is not written; with ``columns``, the wider schema that a restart goes on with."""

    load: int
    message: str
    columns: Columns | None = None

    @property
    def status(self) -> str:
        return STOPPED if self.columns else FAILED


def _inferred(infer_types: bool) -> Column:
    if not infer_types:
        return F.lit(STRING)
    every = lambda kind: (F.col("nonnull") > 0) & (F.col(kind) == F.col("nonnull"))
    return F.when(every("bigint"), BIGINT).when(every("number"), DOUBLE).when(every("boolean"), BOOLEAN).otherwise(STRING)


def _in(value: Column, names: list[str]) -> Column:
    return value.isin(*names) if names else F.lit(False)


def new_columns(keys: DataFrame, group: str, existing: list[str], infer_types: bool = True) -> DataFrame:
    """The columns that each group's keys add to ``existing``: ``group, name, type``."""
    low = F.lower("_key")
    spelled_low = F.max((F.col("_key") == low).cast("int")).over(Window.partitionBy(group, low)) == 1
    named = keys.where(F.col("_key").isNotNull() & ~F.col("_key").startswith("_"))
    named = named.withColumn("_taken", (F.col("_key") != low) & (spelled_low | _in(low, existing)))
    return named.where(~F.col("_taken") & ~_in(F.col("_key"), existing)).select(group, F.col("_key").alias("name"), _inferred(infer_types).alias("type"))


def misfits(keys: DataFrame, group: str, columns: Columns) -> DataFrame:
    """The keys of each group without a column, or with values that do not fit theirs: ``group, name, known``."""
    known = _in(F.col("_key"), [n for n, _ in columns])
    unfit = F.lit(False)
    for kind, dtype in (("bigint", BIGINT), ("number", DOUBLE), ("boolean", BOOLEAN)):
        unfit = unfit | (_in(F.col("_key"), [n for n, t in columns if t == dtype]) & (F.col(kind) < F.col("nonnull")))
    return keys.where(F.col("_key").isNotNull() & (~known | unfit)).select(group, F.col("_key").alias("name"), known.alias("known"))


def _first(found: DataFrame, group: str) -> tuple[int, list] | None:
    """The first group that ``found`` has rows of, with these rows sorted by name."""
    rows = F.sort_array(F.collect_list(F.struct(*[c for c in found.columns if c != group]))).alias("rows")
    first = found.groupBy(group).agg(rows).orderBy(group).limit(1).collect()
    return (first[0][group], first[0]["rows"]) if first else None


class DriftPolicy:
    """One schema evolution mode: which columns a stream starts with, and which loads it does not accept."""

    def __init__(self, mode: str, merge: bool, infer_types: bool = True):
        self.mode = mode
        self.merge = merge
        self.infer_types = infer_types

    @property
    def rescue_column(self) -> Columns:
        return [] if self.mode == NONE else [(RESCUE_COLUMN, STRING)]

    def first_columns(self, keys: DataFrame, group: str) -> tuple[int, Columns] | None:
        """The first load that holds a JSON object, and the columns that it gives the table."""
        load = keys.where("objects > 0").agg(F.min(group)).first()[0]
        if load is None:
            return None
        found = _first(new_columns(keys.where(F.col(group) == load), group, [], self.infer_types), group)
        return load, [(r["name"], r["type"]) for r in (found[1] if found else [])] + self.rescue_column

    def first_stop(self, keys: DataFrame | None, group: str, loads: list[int], columns: Columns, table_columns: Columns) -> Stop | None:
        """The first of ``loads`` that a stream with ``columns`` does not accept.

        ``keys`` may be None in the mode ``rescue``, which accepts every key.
        """
        missing = sorted({n for n, _ in columns} - {n for n, _ in table_columns}) if table_columns else []
        if missing and not self.merge:
            return Stop(loads[0], f"[SINK_SCHEMA_MISMATCH] the table has no columns {missing} and the sink does not merge schemas")
        if self.mode == RESCUE:
            return None
        if self.mode == NONE:
            found = _first(misfits(keys, group, columns), group)
            if found is None:
                return None
            unknown, mistyped = ([r["name"] for r in found[1] if r["known"] == known] for known in (False, True))
            return Stop(found[0], f"[SCHEMA_CHANGED] unknown keys {unknown}, mistyped keys {mistyped} with schema evolution mode none")
        found = _first(new_columns(keys, group, [n for n, _ in columns], self.infer_types), group)
        if found is None:
            return None
        added = [(r["name"], r["type"]) for r in found[1]]
        if self.mode == FAIL_ON_NEW_COLUMNS:
            return Stop(found[0], f"[NEW_COLUMNS_REFUSED] new columns {[n for n, _ in added]} with failOnNewColumns")
        text = ", ".join(f"{n} {t}" for n, t in added)
        return Stop(found[0], f"[NEW_COLUMNS_STORED] new columns {text}; schema stored, restart the stream", columns + added)
