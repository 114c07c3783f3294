"""What all loads share, and the batch loads.

A load writes its rows into its own ``_load_id`` partition, and then commits:
one row in the table's commit log makes both the rows and the load's ledger
entries visible.  So a crash at any point neither loses nor doubles rows.

The runs of a schedule load together.  One job writes the files of all of them,
so work grows with the data and not with the number of runs, and a scheduler
that calls ``run`` once for each run gets the same tables and logs as one that
catches up on a whole schedule.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import Run, TargetSpec
from quayside.functions import csv_lines as C
from quayside.functions import json_lines as J
from quayside.operators.tables import LOAD_ID, Table, read_parquet_or_empty
from quayside.plans.evolution import FAILED, IDLE, OK, Columns, RunOutcome, SchemaVersion
from quayside.plans.schedule import (
    RUN_IDX,
    assign_every_version,
    assign_runs,
    current_versions,
    int_map,
)
from quayside.session import small_frame
from quayside.sources.landing import LandingZone

READS_SCHEMA = (
    "batch_id INT, run_id BIGINT, file_id BIGINT, path STRING, name STRING, size BIGINT, "
    "modification_time BIGINT, landed_at TIMESTAMP_NTZ"
)
SCHEMAS_SCHEMA = "version INT, run_id BIGINT, columns STRING"
RUNS_SCHEMA = (
    "run_id BIGINT, started_at TIMESTAMP_NTZ, status STRING, read ARRAY<INT>, committed ARRAY<INT>, "
    "files BIGINT, rows BIGINT, message STRING"
)
GUARD_SCHEMA = "value STRING"
CAST_ERRORS = ("CAST_INVALID_INPUT", "CAST_OVERFLOW", "ARITHMETIC_OVERFLOW", "NUMERIC_VALUE_OUT_OF_RANGE", "DATETIME_OVERFLOW", "CANNOT_PARSE_TIMESTAMP")
# A select list's cast of one field.
PLAIN_CAST = re.compile(r"\s*cast\s*\(\s*(?P<field>\w+|`[^`]+`)\s+as\s+(?P<type>[\w ]+(?:\([\d, ]+\))?)\s*\)(?P<alias>.*)", re.IGNORECASE | re.DOTALL)
PLAIN_FIELD = re.compile(r"\s*(\w+|`[^`]+`)(\s+as\s+\S+)?\s*", re.IGNORECASE)
TASK_BYTES = 128_000_000

# Called with a load's ids after its rows are written and before they are committed.
BeforeCommit = Callable[[list[int]], None]


class CheckpointMismatchError(RuntimeError):
    """A job was started with a checkpoint that belongs to another source or table."""


def _ts(x) -> dt.datetime:
    return x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x


class LoadState:
    """The folder where a target keeps its guard, the files that its runs read, its schema versions and run log.

    The schema versions may have a folder of their own, which outlives a lost checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str, schema_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema_dir = schema_dir or f"{self.root}/schemas"

    def _p(self, name: str) -> str:
        return self.schema_dir if name == "schemas" else f"{self.root}/{name}"

    def guard(self, source_dir: str, target: str) -> None:
        """Bind the folder to one source and one table; refuse any other pairing."""
        try:
            rows = self.spark.read.text(self._p("metadata")).collect()
        except AnalysisException:
            rows = []
        if rows:
            meta = json.loads(rows[0].value)
            if meta.get("source_dir") != source_dir or meta.get("target") != target:
                raise CheckpointMismatchError(
                    f"[CHECKPOINT_MISMATCH] checkpoint {self.root} belongs to table {meta.get('target')} "
                    f"reading {meta.get('source_dir')}; refusing to start table {target} reading {source_dir}"
                )
            return
        text = json.dumps({"source_dir": source_dir, "target": target})
        small_frame(self.spark, [(text,)], GUARD_SCHEMA).coalesce(1).write.mode("append").text(self._p("metadata"))

    def reads(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self._p("reads"), READS_SCHEMA)

    def schemas(self) -> list[SchemaVersion]:
        rows = read_parquet_or_empty(self.spark, self._p("schemas"), SCHEMAS_SCHEMA).collect()
        out = [SchemaVersion(r.version, r.run_id, [tuple(c) for c in json.loads(r.columns)]) for r in rows]
        return sorted(out, key=lambda v: v.version)

    def add_schema(self, version: int, run_id: int, columns: Columns) -> None:
        self.append_rows("schemas", [(version, run_id, json.dumps([list(c) for c in columns]))], SCHEMAS_SCHEMA)

    def schema_log(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self._p("schemas"), SCHEMAS_SCHEMA)

    def runs(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self._p("runs"), RUNS_SCHEMA)

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._p(name))

    def append_rows(self, name: str, rows: list, schema: str) -> None:
        if rows:
            small_frame(self.spark, rows, schema).coalesce(1).write.mode("append").parquet(self._p(name))


# -- per-format parsing ---------------------------------------------------------


def parse_lines(lines: DataFrame, file_format: str) -> DataFrame:
    """Add ``_kind`` and ``_obj`` (name -> value map) to lines of one format."""
    if file_format == "csv":
        return C.with_parsed_lines(lines)
    return J.with_parsed_lines(lines)


def is_row(kind: F.Column) -> F.Column:
    """Lines that become table rows: non-blank, and not a CSV header."""
    return ~kind.isin(J.BLANK, C.HEADER)


def row_filter(file_format: str) -> F.Column:
    """``is_row`` as a filter; for JSON on the text alone, so that pushing it down does not parse the lines again."""
    return ~J.is_blank("value") if file_format == "json" else is_row(F.col("_kind"))


def key_stat_columns(file_format: str, v: F.Column) -> list[F.Column]:
    if file_format == "csv":
        kind = C.value_kind(v)
        nonnull = v.isNotNull()
    else:
        kind = J.value_kind(v)
        nonnull = v.isNotNull() & ~F.is_variant_null(v)
    num = kind.isin(J.BIGINT, J.DOUBLE, "FLOAT") | kind.startswith("DECIMAL")
    return [
        nonnull.cast("int").alias("_nonnull"),
        (nonnull & (kind == F.lit(J.BIGINT))).cast("int").alias("_bigint"),
        (nonnull & num).cast("int").alias("_number"),
        (nonnull & (kind == F.lit(J.BOOLEAN))).cast("int").alias("_bool"),
    ]


def key_counts(parsed: DataFrame, file_format: str, group: str) -> DataFrame:
    """One row per (group, key) with counts of the values' types, plus line counts attributed to each line's first key.

    A single pass: each line explodes into its entries (or one empty entry),
    and partial aggregation runs before the shuffle, so a hot key or batch
    never concentrates rows in one task.
    """
    ex = parsed.select(
        group,
        "file_id",
        "_kind",
        F.posexplode_outer(F.col("_obj")).alias("_pos", "_key", "_v"),
    )
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    ex = ex.select(
        group,
        "_key",
        (first & is_row(F.col("_kind"))).cast("int").alias("_row"),
        (first & (F.col("_kind") == F.lit(J.OBJECT))).cast("int").alias("_object"),
        F.col("_key").isNotNull().cast("int").alias("_present"),
        *key_stat_columns(file_format, F.col("_v")),
    )
    return ex.groupBy(group, "_key").agg(
        F.sum("_row").alias("rows"),
        F.sum("_object").alias("objects"),
        F.sum("_present").alias("present"),
        F.sum("_nonnull").alias("nonnull"),
        F.sum("_bigint").alias("bigint"),
        F.sum("_number").alias("number"),
        F.sum("_bool").alias("boolean"),
    )


def typed_rows(parsed: DataFrame, file_format: str, columns: list[tuple[str, str]], path: str = "path") -> DataFrame:
    """Table rows of parsed lines under ``columns`` (which may include ``_rescued_data``)."""
    data = {n: t for n, t in columns if n != J.RESCUE_COLUMN}
    fmt = C if file_format == "csv" else J
    cols = fmt.typed_columns(F.col("_obj"), data)
    if any(n == J.RESCUE_COLUMN for n, _ in columns):
        payload = fmt.rescue_payload(F.col("value"), F.col("_obj"), F.col("_kind"), F.col(path), data)
        cols.append(payload.alias(J.RESCUE_COLUMN))
    return parsed.where(row_filter(file_format)).select(*cols, *[c for c in (LOAD_ID,) if c in parsed.columns])


def dealt_by_load(lines: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Deal lines to tasks by load, so that each load is written to few files; ``sizes`` are the loads' bytes.

    A load that is too large for one task is dealt to as many as it needs.
    """
    tasks = {load: -(-size // TASK_BYTES) or 1 for load, size in sizes.items()}
    piece = F.pmod(F.xxhash64("file_id", "line_no"), F.element_at(int_map(tasks), F.col(LOAD_ID).cast("int")))
    # A piece stays whole, so spare partitions make no more files; they keep large loads from meeting in one task.
    partitions = max(4 * lines.sparkSession.sparkContext.defaultParallelism, 2 * sum(tasks.values()))
    return lines.repartition(partitions, LOAD_ID, piece)


def _db_and_name(target: str) -> tuple[str, str]:
    return tuple(target.split(".", 1)) if "." in target else ("default", target)


class TargetJob:
    """Common locations and the table of one target in a workspace."""

    def __init__(self, spark: SparkSession, spec: TargetSpec, landing: LandingZone, workspace: str, state_dir: str | None = None, schema_dir: str | None = None):
        self.spark = spark
        self.spec = spec
        self.landing = landing
        self.workspace = workspace.rstrip("/")
        db, name = _db_and_name(spec.target)
        self.table_location = f"{self.workspace}/warehouse/{db}.db/{name}"
        if state_dir is None:
            state_dir = (
                f"{self.workspace}/checkpoints/{spec.target}"
                if spec.is_stream
                else f"{self.workspace}/warehouse/{db}.db/{name}__loads"
            )
        self.state = LoadState(spark, state_dir, schema_dir)

    def table(self) -> Table:
        return Table.open(self.spark, self.table_location)

    def ensure_table(self, columns: list[tuple[str, str]]) -> Table:
        if Table.exists(self.spark, self.table_location):
            return self.table()
        return Table.create(
            self.spark,
            self.table_location,
            self.spec.target,
            columns,
            properties=self.spec.props,
            description=self.spec.description,
            created_at=_ts(self.spec.created_at),
            table_id=self.spec.target_uuid,
        )

    def ledger(self) -> DataFrame:
        """Files whose rows are committed: the files that were read, joined to the commit log."""
        t = self.table()
        commits = t.commits().select("batch_id", F.col("run_id").alias("commit_run_id"), F.col("committed_at").alias("loaded_at"), "load_id")
        return self.state.reads().join(commits, "batch_id")

    def _batch_ids(self) -> int:
        r = self.state.reads().agg(F.max("batch_id").alias("m")).first()
        return (int(r.m) + 1) if r and r.m is not None else 0


class CopyInto(TargetJob):
    """Batch loads into a declared table, each landed path at most once (COPY INTO semantics).

    With ``replace_rewritten``, a path that lands again is loaded again: its new
    version's rows take the place of the old ones.  The table then also keeps the
    ``file_id`` of the version that each row came from.
    """

    def __init__(self, spark, spec, landing, workspace, state_dir: str | None = None, replace_rewritten: bool = False, before_commit: BeforeCommit | None = None):
        super().__init__(spark, spec, landing, workspace, state_dir)
        self.replace_rewritten = replace_rewritten
        self.before_commit = before_commit

    def create(self) -> Table:
        """Create the empty declared table; fails, changing nothing, if it exists."""
        from pyspark.sql.types import StructType

        schema = StructType.fromDDL(self.spec.declared_schema)
        cols = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        if self.replace_rewritten:
            cols.append(("file_id", "bigint"))
        return Table.create(
            self.spark,
            self.table_location,
            self.spec.target,
            cols,
            properties=self.spec.props,
            description=self.spec.description,
            created_at=_ts(self.spec.created_at),
            table_id=self.spec.target_uuid,
        )

    def _source_rows(self, parsed: DataFrame, table: Table, kept: list[str]) -> DataFrame:
        """Rows as the select list sees them: every field as text, then the select list, then the table's columns."""
        names, select_list = sorted(set(table.column_names) - set(kept)), list(self.spec.select_list or ["*"])
        # Each pass adds a name or raises, so this ends.
        while True:
            try:
                self.spark.range(0).select(*[F.lit("").alias(n) for n in names]).selectExpr(*select_list)
                break
            except AnalysisException as e:
                # A field of the select list that the table does not have.
                params = e.getMessageParameters() or {}
                missing = params.get("objectName", "").strip("`")
                if e.getCondition() != "UNRESOLVED_COLUMN.WITH_SUGGESTION" or not missing or missing in names:
                    raise
                names.append(missing)
        rows = parsed.where(row_filter("json")).select(*J.text_columns(F.col("_obj"), names), *kept)
        star = [F.col(f"`{n}`") for n in names] if select_list == ["*"] else [F.expr(e) for e in select_list]
        selected = rows.select(*star, *kept)
        keep = [c for c in selected.columns if c in set(table.column_names)]
        return selected.select(*[F.col(f"`{c}`") for c in keep if c not in kept], *kept)

    def run(self, runs: list[Run]) -> list[RunOutcome]:
        """Execute ``runs`` in order; one whose files hold a value that will not cast loads nothing, and its files wait."""
        return self._run(self._open(), runs, self.landing.folder_files(self.spec.source_dir))

    def load_path(self, path: str, run: Run) -> RunOutcome:
        """Load the file at ``path``, or all files below it if it ends with ``/``, except those loaded before.

        A file counts as loaded whatever path named it.
        """
        named = F.col("path").startswith(path) if path.endswith("/") else F.col("path") == path
        return self._run(self._open(), [run], self.landing.files.where(named))[0]

    def read(self) -> DataFrame:
        """The table's rows, without those of versions that a later one has replaced."""
        table = self.table()
        if not self.replace_rewritten:
            return table.read()
        loaded = self.ledger().groupBy("path").agg(F.max_by("file_id", "load_id").alias("file_id")).select("file_id")
        return table.read().join(loaded, "file_id", "left_semi").select(*table.column_names)

    def _open(self) -> Table:
        table = self.table() if Table.exists(self.spark, self.table_location) else self.create()
        self.state.guard(self.spec.source_dir, self.spec.target)
        return table

    def _run(self, table: Table, runs: list[Run], files: DataFrame) -> list[RunOutcome]:
        """Load all runs together; if a value will not cast, find out which runs fail, and load the others together."""
        try:
            return self._load(table, runs, files, list(range(len(runs))))
        except _DataError as e:
            if len(runs) == 1:
                outcomes = [RunOutcome(runs[0].run_id, runs[0].started_at, FAILED, message=str(e))]
                log_runs(self.state, outcomes)
                return outcomes
            if self._plain_casts():
                return self._load(table, runs, files, self._sound_runs(table, runs, files))
        # What an expression makes of a value only shows when it runs.
        half = len(runs) // 2
        return self._run(table, runs[:half], files) + self._run(table, runs[half:], files)

    def _plain_casts(self) -> bool:
        return all(PLAIN_CAST.fullmatch(e) or PLAIN_FIELD.fullmatch(e) or e == "*" for e in self.spec.select_list or ["*"])

    def _sound_runs(self, table: Table, runs: list[Run], files: DataFrame) -> list[int]:
        """The positions of the runs whose files all cast, found in one pass over the lines.

        A version with a bad value fails every run in which it is current and its
        path is still to be taken.  So of each run's bad versions, the one whose
        path was seen last decides, and at most one row for each run comes back.
        """
        waiting = files if self.replace_rewritten else files.join(self.ledger().select("path").distinct(), "path", "left_anti")
        current = current_versions(waiting, runs)
        casts = [m for m in map(PLAIN_CAST.fullmatch, self.spec.select_list or []) if m]
        parsed = parse_lines(self.landing.lines_of(current, []).repartition("file_id", "line_no"), "json")
        names = sorted({m["field"].strip("`") for m in casts})
        texts = parsed.select("file_id", *J.text_columns(F.col("_obj"), names))
        bad = F.lit(False)
        for m in casts:
            bad = bad | F.expr(f"{m['field']} IS NOT NULL AND try_cast({m['field']} AS {m['type']}) IS NULL")
        spoilt = current.join(texts.where(bad).select("file_id").distinct(), "file_id", "left_semi")
        run = F.explode(F.sequence("_from", F.col("_until") - 1)).alias("run")
        seen = {r.run: r.seen for r in spoilt.select(run, "_seen").groupBy("run").agg(F.max("_seen").alias("seen")).collect()}
        sound, last = [], -1
        for i in range(len(runs)):
            if i not in seen or (not self.replace_rewritten and seen[i] <= last):
                sound.append(i)
                last = i
        return sound

    def _load(self, table: Table, runs: list[Run], files: DataFrame, running: list[int]) -> list[RunOutcome]:
        """Plan and load the runs at the positions ``running`` as one job; the others fail."""
        if self.replace_rewritten:
            assigned = assign_every_version(files, runs, running).join(self.ledger().select("file_id"), "file_id", "left_anti")
        else:
            assigned = assign_runs(files, runs, self.ledger().select("path"), running)
        taking = {int(r[RUN_IDX]): r for r in assigned.groupBy(RUN_IDX).agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()}
        outcomes = [RunOutcome(r.run_id, r.started_at, IDLE if i in set(running) else FAILED) for i, r in enumerate(runs)]
        for o in outcomes:
            o.message = "a value in the run's files will not cast" if o.status == FAILED else None
        if taking:
            next_batch, next_load = self._batch_ids(), table.next_load_id()
            batch_of = {idx: next_batch + i for i, idx in enumerate(sorted(taking))}
            load_of = {idx: next_load + i for i, idx in enumerate(sorted(taking))}
            number = lambda pairs, kind: F.element_at(int_map(pairs), F.col(RUN_IDX)).cast(kind)
            assigned = assigned.withColumn("batch_id", number(batch_of, "int")).withColumn(LOAD_ID, number(load_of, "int"))
            table.reserve(list(load_of.values()))
            lines = dealt_by_load(self.landing.lines_of(assigned, [LOAD_ID]), {load_of[i]: int(r["size"] or 0) for i, r in taking.items()})
            kept = [LOAD_ID, "file_id"] if self.replace_rewritten else [LOAD_ID]
            try:
                table.write_loads(self._source_rows(parse_lines(lines, "json"), table, kept))
            except Exception as e:
                if not _is_data_error(e):
                    raise
                raise _DataError(str(e).strip()) from e
            run_id = number({i: r.run_id for i, r in enumerate(runs)}, "bigint").alias("run_id")
            self.state.append("reads", assigned.select("batch_id", run_id, "file_id", "path", "name", "size", "modification_time", F.col("landed_at").cast("timestamp_ntz")))
            rows = table.row_counts(list(load_of.values()))
            if self.before_commit:
                self.before_commit(list(load_of.values()))
            for idx, r in taking.items():
                o = outcomes[idx]
                o.status, o.read, o.committed, o.files, o.rows = OK, [batch_of[idx]], [batch_of[idx]], r["n"], rows.get(load_of[idx], 0)
            table.commit([(load_of[i], batch_of[i], runs[i].run_id, outcomes[i].rows, _ts(runs[i].started_at)) for i in sorted(taking)])
        log_runs(self.state, outcomes)
        return outcomes


class _DataError(RuntimeError):
    """A value in the loaded files did not cast."""


def log_runs(state: LoadState, outcomes: list[RunOutcome]) -> None:
    state.append_rows(
        "runs",
        [(o.run_id, _ts(o.started_at), o.status, o.read, o.committed, o.files, o.rows, o.message) for o in outcomes],
        RUNS_SCHEMA,
    )


def _is_data_error(e: Exception) -> bool:
    """Whether a value did not cast; the failed task's error condition stands in brackets within the job's error."""
    return re.search(rf"\[({'|'.join(CAST_ERRORS)})[.\]]", str(e)) is not None
