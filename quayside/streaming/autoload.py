"""Structured Streaming into tables whose schema follows the files.

``start_stream`` reads what arrives in batches and does the rest in
``foreachBatch``: it counts the lines' keys, lets the schema evolution mode
decide how far the table's columns suffice, writes the loads up to there into
``_load_id`` partitions of their own, and commits them.  If a mode stops the
stream for new columns, the wider schema is stored first.  Spark's checkpoint then
replays the unfinished batch with the same files; loads that are committed by then
are passed over, and a load that was only written is overwritten.

There are two sources.  ``Folder`` streams the text files of a folder, with one
load for each batch.  ``ScheduledArrivals`` streams the files of a landing zone,
and one batch can hold the files of many scheduled runs, each a load of its own:
catching up on a year of runs takes as many restarts as there were new columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.config import RESCUE, Run, TargetSpec
from quayside.operators.ingest import (
    READS_SCHEMA,
    BeforeCommit,
    LoadState,
    TargetJob,
    dealt_by_load,
    key_counts,
    log_runs,
    parse_lines,
    typed_rows,
)
from quayside.operators.tables import LOAD_ID, Table, read_parquet_or_empty
from quayside.plans.evolution import FAILED, IDLE, OK, DriftPolicy, RunOutcome, Stop
from quayside.plans.schedule import RUN_IDX, assign_runs, int_map
from quayside.session import merge_schema_default, small_frame
from quayside.sources.landing import LandingZone


class StreamStopped(RuntimeError):
    """The stream does not accept what a batch brought; the message says whether a restart continues."""


class FilesWait(RuntimeError):
    """All runs are done, and the batch holds files that landed after them."""


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class Batch:
    """A micro-batch as loads: lines with ``_load_id``, and for each pending load its bytes and the run that loads it."""

    lines: DataFrame
    sizes: dict[int, int]
    run_of: Callable[[int], Run]
    unfinished: bool = False


@dataclass
class StreamSink:
    """A table that streams are loaded into under a schema evolution mode."""

    table: Table
    state: LoadState
    policy: DriftPolicy
    file_format: str
    before_commit: BeforeCommit | None = None

    def load(self, batch: Batch) -> Stop | None:
        """Write and commit the batch's loads, up to the first that the mode does not accept."""
        loads = sorted(batch.sizes)
        if not loads:
            return None
        versions = self.state.schemas()
        columns = versions[-1].columns if versions else None
        stop = None
        for judged in self._stretches(batch.sizes):
            keys = self._keys(batch, judged) if columns is None or self.policy.mode != RESCUE else None
            if columns is None:
                first = self.policy.first_columns(keys, LOAD_ID)
                if first is not None:
                    columns = first[1]
                    self.state.add_schema(0, batch.run_of(first[0]).run_id, columns)
            stop = None if columns is None else self.policy.first_stop(keys, LOAD_ID, judged, columns, self.table.columns)
            if stop:
                break
        accepted = {load: size for load, size in batch.sizes.items() if not stop or load < stop.load}
        if accepted:
            self._write(batch, accepted, columns)
        if stop and stop.columns:
            self.state.add_schema(len(self.state.schemas()), batch.run_of(stop.load).run_id, stop.columns)
        return stop

    def _stretches(self, sizes: dict[int, int]) -> list[list[int]]:
        """The loads up to ever later ones, and at last all: what follows a stop need not be parsed to find it.

        Each stretch is at least twice as large as the one before, and the first keeps all cores busy.
        """
        stretches, total, enough = [], 0, STRETCH_BYTES * self.state.spark.sparkContext.defaultParallelism
        loads = sorted(sizes)
        for i, load in enumerate(loads):
            total += sizes[load] or 0
            if total >= enough and self.policy.mode != RESCUE:
                stretches.append(loads[: i + 1])
                enough = 2 * total
        return stretches if stretches and stretches[-1] == loads else [*stretches, loads]

    def _keys(self, batch: Batch, loads: list[int]) -> DataFrame:
        """The counts of each load's keys, kept beside the checkpoint so that a restart need not parse the lines again."""
        folder = f"{self.state.root}/keys"
        known = read_parquet_or_empty(self.state.spark, folder, KEYS_SCHEMA)
        have = {r[LOAD_ID] for r in known.where(F.col(LOAD_ID).isin(loads)).select(LOAD_ID).distinct().collect()}
        sizes = {load: size for load, size in batch.sizes.items() if load in set(loads) - have}
        # In the mode `rescue` the first load settles the schema, if it holds an object.
        cut = 1 if self.policy.mode == RESCUE else 0
        for part in (dict(sorted(sizes.items())[:cut]), dict(sorted(sizes.items())[cut:])):
            if part:
                lines = dealt_by_load(batch.lines.where(F.col(LOAD_ID).isin(list(part))), part)
                counts = key_counts(parse_lines(lines, self.file_format), self.file_format, LOAD_ID)
                # An empty load has no counts, so a row says that it was looked at.
                seen = small_frame(self.state.spark, [(load,) for load in part], f"{LOAD_ID} int")
                counts.unionByName(seen, allowMissingColumns=True).write.mode("overwrite").parquet(f"{folder}/first={min(part)}-{len(part)}")
                known = read_parquet_or_empty(self.state.spark, folder, KEYS_SCHEMA)
                if cut and not known.where(F.col(LOAD_ID).isin(loads) & (F.col("objects") > 0)).isEmpty():
                    break
        return known.where(F.col(LOAD_ID).isin(loads))

    def _write(self, batch: Batch, sizes: dict[int, int], columns: list[tuple[str, str]] | None) -> None:
        loads = sorted(sizes)
        lines = dealt_by_load(batch.lines.where(F.col(LOAD_ID).isin(loads)), sizes)
        # Before any object there are no columns; what is rescued shows once there are.
        written = self.policy.rescue_column if columns is None else columns
        if columns is not None and columns != self.table.columns:
            self.table.widen(columns, batch.run_of(loads[-1]).started_at)
        self.table.write_loads(typed_rows(parse_lines(lines, self.file_format), self.file_format, written), written)
        rows = self.table.row_counts(loads)
        if self.before_commit:
            self.before_commit(loads)
        run_of = batch.run_of
        self.table.commit([(load, load, run_of(load).run_id, rows.get(load, 0), run_of(load).started_at) for load in loads])


STRETCH_BYTES = 8_000_000
KEYS_SCHEMA = f"{LOAD_ID} INT, _key STRING, rows BIGINT, objects BIGINT, present BIGINT, nonnull BIGINT, bigint BIGINT, number BIGINT, boolean BIGINT"


@dataclass
class Folder:
    """The text files of a folder, as they arrive."""

    path: str

    @property
    def source_dir(self) -> str:
        return self.path

    def stream(self, spark: SparkSession) -> DataFrame:
        text = spark.readStream.format("text").option("maxFileAge", "36500d").load(self.path)
        return text.select("value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"), F.col("_metadata.file_size").alias("_size"))

    def batch(self, arrived: DataFrame, batch_id: int, sink: StreamSink) -> Batch:
        """All lines as one load.  A file's lines may come in several parts, which their places in the file put in order."""
        run = Run(batch_id, _now())
        path = F.regexp_replace(F.try_url_decode(F.col("_path")), r"^file:(//)?", "")
        place = F.struct("_block", F.monotonically_increasing_id()).alias("line_no")
        lines = arrived.select(F.xxhash64(path).alias("file_id"), place, "value", path.alias("path"), F.lit(batch_id).alias(LOAD_ID))
        if sink.table.is_committed(batch_id):
            return Batch(lines, {}, lambda _: run)
        size = arrived.groupBy("_path").agg(F.max("_size").alias("size")).agg(F.sum("size")).first()[0]
        return Batch(lines, {batch_id: size or 0}, lambda _: run)


class PlannedState(LoadState):
    """The state of a scheduled stream, which knows the files of each load from its plan."""

    def planned(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, f"{self.root}/planned", READS_SCHEMA)

    def reads(self) -> DataFrame:
        """The files that runs have read, each with the first run that read it."""
        read = self.runs().select("run_id", F.explode("read").alias("batch_id"))
        return self.planned().drop("run_id").join(read, "batch_id").select(*[c.split()[0] for c in READS_SCHEMA.split(", ")])


@dataclass
class ScheduledArrivals:
    """The files of a landing zone as a stream, with the scheduled runs that take them.

    The files that one run takes are one load.  A load that an earlier start left
    uncommitted is taken by the first of ``runs``.
    """

    landing: LandingZone
    source_dir: str
    runs: list[Run]
    taken: dict[int, tuple[int, int]] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.landing.arrivals(self.source_dir)

    def batch(self, arrived: DataFrame, batch_id: int, sink: StreamSink) -> Batch:
        state = sink.state
        known = state.planned()
        assigned = assign_runs(arrived, self.runs, known.select("path"))
        due = [r[RUN_IDX] for r in assigned.select(RUN_IDX).distinct().collect()]
        if due:
            first = known.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
            load = F.element_at(int_map({idx: first + i for i, idx in enumerate(sorted(due))}), F.col(RUN_IDX)).cast("int")
            run_id = F.element_at(int_map({i: r.run_id for i, r in enumerate(self.runs)}), F.col(RUN_IDX))
            columns = ["file_id", "path", "name", "size", "modification_time", F.col("landed_at").cast("timestamp_ntz")]
            state.append("planned", assigned.select(load.alias("batch_id"), run_id.alias("run_id"), *columns))
        planned = state.planned()
        pending = planned.join(sink.table.commits().select("batch_id"), "batch_id", "left_anti")
        loads = pending.groupBy("batch_id", "run_id").agg(F.count("*").alias("files"), F.sum("size").alias("size")).collect()
        place = {r.run_id: i for i, r in enumerate(self.runs)}
        self.taken = {r.batch_id: (place.get(r.run_id, 0), r.files) for r in loads}
        later = arrived.join(planned.select("path"), "path", "left_anti")
        lines = self.landing.lines_of(pending.withColumnRenamed("batch_id", LOAD_ID), ["path", LOAD_ID])
        return Batch(lines, {r.batch_id: r["size"] for r in loads}, lambda load: self.runs[self.taken[load][0]], not later.isEmpty())


def start_stream(
    spark: SparkSession,
    source: str | Folder | ScheduledArrivals,
    table_name: str,
    table_location: str,
    checkpoint: str,
    mode: str = "addNewColumns",
    merge_schema: bool | None = None,
    infer_types: bool = True,
    file_format: str = "json",
    trigger: dict | None = None,
    properties: dict[str, str] | None = None,
    schema_dir: str | None = None,
    before_commit: BeforeCommit | None = None,
    on_stop: Callable[[Stop], None] | None = None,
) -> StreamingQuery:
    """Start a stream from ``source`` (a folder, if it is a path) into the table at ``table_location``.

    ``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``,
    e.g. ``{"availableNow": True}`` or ``{"processingTime": "10 seconds"}``.
    ``schema_dir`` keeps the schema apart from the checkpoint, for a rebuilt
    table to start with.  ``before_commit`` is called with the loads that are
    written and not yet committed, ``on_stop`` with the reason for a stop.
    """
    source = Folder(source) if isinstance(source, str) else source
    state = PlannedState(spark, f"{checkpoint.rstrip('/')}/_quayside", schema_dir)
    state.guard(source.source_dir, table_name)
    merge = merge_schema if merge_schema is not None else merge_schema_default(spark)
    if not Table.exists(spark, table_location):
        Table.create(spark, table_location, table_name, [], properties=properties)

    def handle(arrived: DataFrame, batch_id: int) -> None:
        sink = StreamSink(Table.open(spark, table_location), state, DriftPolicy(mode, merge, infer_types), file_format, before_commit)
        batch = source.batch(arrived, batch_id, sink)
        stop = sink.load(batch)
        if stop:
            if on_stop:
                on_stop(stop)
            raise StreamStopped(stop.message)
        if batch.unfinished:
            raise FilesWait("[FILES_WAIT] files that landed after the last run wait for a later one")

    writer = source.stream(spark).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


class ScheduledStream(TargetJob):
    """A target's stream, started by the runs of a schedule."""

    def __init__(self, spark: SparkSession, spec: TargetSpec, landing: LandingZone, workspace: str, merge_schema: bool | None = None, state_dir: str | None = None, schema_dir: str | None = None, before_commit: BeforeCommit | None = None):
        super().__init__(spark, spec, landing, workspace, state_dir)
        self.checkpoint, self.schema_dir, self.before_commit = self.state.root, schema_dir, before_commit
        self.state = PlannedState(spark, f"{self.checkpoint}/_quayside", schema_dir)
        explicit = merge_schema if merge_schema is not None else spec.merge_schema
        self.merge = explicit if explicit is not None else merge_schema_default(spark)

    def run(self, runs: list[Run]) -> list[RunOutcome]:
        """Execute ``runs`` in order.

        One start takes the files of all runs up to the next stop; the run after
        it restarts the stream.  A stop that no restart mends fails all later runs.
        """
        outcomes: list[RunOutcome] = []
        while len(outcomes) < len(runs):
            outcomes += self._start(runs[len(outcomes) :])
        return outcomes

    def poll(self, runs: list[Run], interval: str) -> None:
        """Keep the stream polling until everything that has arrived is loaded; only new columns restart it."""
        while True:
            query, stops = self._query(ScheduledArrivals(self.landing, self.spec.source_dir, runs), {"processingTime": interval})
            try:
                query.processAllAvailable()
                return
            except StreamingQueryException:
                if not stops or stops[0].status == FAILED:
                    raise
            finally:
                query.stop()

    def _query(self, source: ScheduledArrivals, trigger: dict) -> tuple[StreamingQuery, list[Stop]]:
        """The started stream, and a list that its stop, if any, is added to."""
        spec, stops = self.spec, []
        self.state.guard(spec.source_dir, spec.target)
        self.ensure_table([])
        query = start_stream(
            self.spark, source, spec.target, self.table_location, self.checkpoint, mode=spec.mode, merge_schema=self.merge, infer_types=spec.infer_column_types,
            file_format=spec.file_format, trigger=trigger, schema_dir=self.schema_dir, before_commit=self.before_commit, on_stop=stops.append,
        )
        return query, stops

    def _start(self, runs: list[Run]) -> list[RunOutcome]:
        source = ScheduledArrivals(self.landing, self.spec.source_dir, runs)
        query, stops = self._query(source, {"availableNow": True})
        try:
            query.awaitTermination()
        except StreamingQueryException as e:
            if not stops and "[FILES_WAIT]" not in str(e):
                raise
        outcomes = self._outcomes(runs, source, stops[0] if stops else None)
        log_runs(self.state, outcomes)
        return outcomes

    def _outcomes(self, runs: list[Run], source: ScheduledArrivals, stop: Stop | None) -> list[RunOutcome]:
        """What each run did: up to the stopping one, or all of them if no restart mends the stop."""
        rows = {r.batch_id: r.rows for r in self.table().commits().where(F.col("batch_id").isin(list(source.taken))).collect()}
        last = source.taken[stop.load][0] if stop else len(runs) - 1
        before = {r.load for r in self.state.runs().select(F.explode("read").alias("load")).collect()}
        outcomes = [RunOutcome(r.run_id, r.started_at, IDLE) for r in runs]
        for load, (at, files) in sorted(source.taken.items()):
            if stop and load > stop.load:
                continue
            o = outcomes[at]
            if load not in before:
                o.read.append(load)
                o.files += files
            if load in rows:
                o.committed.append(load)
                o.rows, o.status = o.rows + rows[load], OK
        if stop is None:
            return outcomes
        outcomes[last].status, outcomes[last].message = stop.status, stop.message
        for o in outcomes[last + 1 :]:
            o.status, o.message = FAILED, stop.message
        return outcomes if stop.status == FAILED else outcomes[: last + 1]
