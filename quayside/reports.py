"""Named jobs over a folder of landing and configuration tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds
``ingest_targets``, ``ingest_runs``, ``landing_files`` and ``landing_lines``,
and returns a DataFrame.  Jobs that need the targets loaded share one load per
session and folder (``loaded_workspace``); jobs that change state (reruns,
crash drills, a session-wide setting, a fresh backfill) use a workspace of
their own so they never disturb the shared one.
"""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.config import Run, TargetSpec
from quayside.functions import json_lines as J
from quayside.functions.render import as_text
from quayside.jobs import Workspace
from quayside.operators import ingest_reports as IR
from quayside.operators import landing_reports as LR
from quayside.operators import parsing as P
from quayside.operators.ingest import CheckpointMismatchError, CopyInto
from quayside.operators.order_history import status_history
from quayside.operators.promotion import promote_rescued
from quayside.operators.tables import LOAD_ID, Table
from quayside.session import MERGE_SCHEMA_DEFAULT_CONF, new_workspace
from quayside.sources.landing import LandingZone
from quayside.streaming.autoload import ScheduledStream
from quayside.streaming.cleaned import REJECTED, pass_on
from quayside.streaming.newest import current_rows, keep_newest

BATCH_FOLDER = "/landing/retail/orders_batch/"
JSON_FOLDER = "/landing/retail/orders_json/"
CSV_FOLDER = "/landing/retail/orders_csv/"
PARTNER_FOLDER = "/landing/retail/orders_partner/"

# The first moment whose batch loads are taken back in ``copy_restore_and_reload``.
BAD_LOAD = dt.datetime(2026, 4, 5)
RUNS_BETWEEN_COMPACTIONS = 30
RUNS_BETWEEN_CLEANING = 61
TARGETS_AT_ONCE = 6

ORDER_TEXT_COLUMNS = [
    "order_id", "order_date", "customer_id", "order_status", "order_amount",
    "channel", "discount", "shipping", "note", J.RESCUE_COLUMN,
]
# The fixed schema rescue parsing is reported under.
FIXED_ORDER_SCHEMA = [("order_id", J.BIGINT), ("order_date", J.STRING), ("customer_id", J.BIGINT), ("order_status", J.STRING)]

_LOADED: dict[tuple[str, str], Workspace] = {}
_LOCK = threading.Lock()


def loaded_workspace(spark: SparkSession, data_dir: str, *targets: str) -> Workspace:
    """A workspace in which ``targets`` (all, if none is named) have run their whole schedules.

    Each target runs once per session and folder.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    with _LOCK:
        ws = _LOADED.get(key)
        if ws is None:
            ws = _LOADED[key] = Workspace.from_tables(spark, data_dir, label="all")
        waiting = [t for t in targets or [t.target for t in ws.targets] if t not in ws.outcomes]
        # Targets share nothing, so they run side by side.
        with ThreadPoolExecutor(TARGETS_AT_ONCE) as pool:
            list(pool.map(ws.run_target, waiting))
        return ws


def _stream_text(ws: Workspace, target: str) -> DataFrame:
    return as_text(ws.read(target), ORDER_TEXT_COLUMNS)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the widening order stream met new columns, and in how many files."""
    target = "retail.orders_evolving"
    return IR.schema_drift(loaded_workspace(spark, data_dir, target), target)


# -- batch loads -------------------------------------------------------------


def copy_into_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch-loaded orders table after its whole schedule."""
    return loaded_workspace(spark, data_dir, "retail.orders_copy").read("retail.orders_copy")


def copy_fixed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch table whose select list names a column it lacks; that column is dropped."""
    return loaded_workspace(spark, data_dir, "retail.orders_copy_wide").read("retail.orders_copy_wide")


def copy_into_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch table, then repeat every run: the counters of the repeats."""
    ws = Workspace.from_tables(spark, data_dir, label="rerun")
    ws.run_target("retail.orders_copy")
    again = ws.job("retail.orders_copy").run(ws.runs("retail.orders_copy"))
    rows = [(o.run_id, o.rows, o.rows, 0) for o in again]
    return spark.createDataFrame(rows, "run_id BIGINT, num_affected_rows BIGINT, num_inserted_rows BIGINT, num_skipped_corrupt_files BIGINT")


def copy_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files taken and rows inserted by each batch load that did not fail."""
    ws = loaded_workspace(spark, data_dir)
    log = IR.run_log(ws).where(F.col("status") != F.lit("failed"))
    batch = [t.target for t in ws.targets if not t.is_stream]
    return log.where(F.col("target").isin(*batch)).select(
        "target", "run_id", F.col("files").cast("bigint").alias("files"),
        F.col("rows").alias("num_affected_rows"), F.col("rows").alias("num_inserted_rows"),
        F.lit(0).cast("bigint").alias("num_skipped_corrupt_files"),
    )


def copy_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the batch table held more than once: loads append repeated lines and copied files in full."""
    df = copy_into_orders(spark, data_dir)
    cols = ["order_id", "order_date", "customer_id", "order_status"]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids the batch table holds more than once, with their number of distinct statuses."""
    df = copy_into_orders(spark, data_dir).where(F.col("order_id").isNotNull())
    return (
        df.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("order_status").alias("statuses"))
        .where(F.col("row_count") >= 2)
    )


class CrashDrill(RuntimeError):
    """Ends a run after its rows are written and before they are committed."""


def _crash(loads: list[int]) -> None:
    raise CrashDrill(f"[CRASH_DRILL] loads {loads} end before they are committed")


def _run_with_crashes(ws: Workspace, target: str, crashing: range) -> None:
    """Run the schedule of ``target``; the runs at the positions ``crashing`` end abruptly, and the next ones recover."""
    runs, start = ws.runs(target), 0
    for at in crashing:
        ws.job(target).run(runs[start:at])
        try:
            ws.job(target, before_commit=_crash).run(runs[at : at + 1])
        except (CrashDrill, StreamingQueryException) as e:
            if "[CRASH_DRILL]" not in str(e):
                raise
        start = at + 1
    ws.job(target).run(runs[start:])


def copy_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch table after a schedule in which some runs crash between writing rows and recording files."""
    ws = Workspace.from_tables(spark, data_dir, label="copy-crash")
    _run_with_crashes(ws, "retail.orders_copy", range(7, len(ws.runs("retail.orders_copy")), 19))
    return ws.read("retail.orders_copy")


def copy_retry_after_cast_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """A partner's files, some of which hold values that will not cast until they land again corrected.

    A run that meets such a value loads nothing, and its files wait for the next run.
    """
    ws = Workspace.from_tables(spark, data_dir, label="partner")
    spec = replace(ws.spec("retail.orders_copy"), target="retail.orders_partner", source_dir=PARTNER_FOLDER)
    job = CopyInto(spark, spec, _partner_landing(spark, data_dir), ws.root)
    job.run(ws.runs("retail.orders_copy"))
    commits = job.table().commits().select(F.col("load_id").alias(LOAD_ID), "run_id")
    return job.table().read(with_load_id=True).join(commits, LOAD_ID).drop(LOAD_ID)


def copy_replace_rewritten(spark: SparkSession, data_dir: str) -> DataFrame:
    """A partner's files, where a path that lands again with new content replaces its old rows."""
    ws = Workspace.from_tables(spark, data_dir, label="replaced")
    spec = replace(ws.spec("retail.orders_copy"), target="retail.orders_partner_latest", source_dir=PARTNER_FOLDER)
    job = CopyInto(spark, spec, _partner_landing(spark, data_dir), ws.root, replace_rewritten=True)
    job.run(ws.runs("retail.orders_copy"))
    return job.read()


def copy_restore_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch table taken back to before ``BAD_LOAD``, after which one more run loads the undone runs' files again.

    ``reloaded`` tells which rows that run loaded.
    """
    ws = Workspace.from_tables(spark, data_dir, label="restored")
    job, runs = ws.job("retail.orders_copy"), ws.runs("retail.orders_copy")
    job.run(runs)
    if Table.exists(spark, job.table_location):
        job.table().restore(BAD_LOAD)
    again = Run(max((r.run_id for r in runs), default=0) + 1, _after_last_landing(ws.landing.folder_files(BATCH_FOLDER)))
    job.run([again])
    loads = job.table().commits().select(F.col("load_id").alias(LOAD_ID), (F.col("run_id") == again.run_id).alias("reloaded"))
    return job.table().read(with_load_id=True).join(loads, LOAD_ID).drop(LOAD_ID)


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every target, with its small files merged after each 30 runs and after the last: its rows, and the files left."""
    ws = Workspace.from_tables(spark, data_dir, label="compacted")

    def fill(spec: TargetSpec) -> DataFrame:
        runs = ws.runs(spec.target)
        for start in range(0, len(runs), RUNS_BETWEEN_COMPACTIONS) or [0]:
            ws.job(spec).run(runs[start : start + RUNS_BETWEEN_COMPACTIONS])
            if Table.exists(spark, ws.job(spec).table_location):
                ws.table(spec.target).compact()
        table = ws.table(spec.target)
        rows = table.read()
        orders = F.countDistinct("order_id") if "order_id" in rows.columns else F.lit(0)
        rescued = F.count(J.RESCUE_COLUMN) if J.RESCUE_COLUMN in rows.columns else F.lit(0)
        counts = rows.agg(F.count(F.lit(1)).alias("row_count"), orders.cast("bigint").alias("orders"), rescued.cast("bigint").alias("rescued_rows"))
        return counts.select(F.lit(spec.target).alias("target"), "*", F.lit(table.data_files().count()).cast("bigint").alias("data_files"))

    # Targets share nothing, so they run side by side.
    with ThreadPoolExecutor(TARGETS_AT_ONCE) as pool:
        return IR._union(list(pool.map(fill, ws.targets)))


def _partner_landing(spark: SparkSession, data_dir: str) -> LandingZone:
    return LandingZone(spark.read.parquet(f"{data_dir}/partner_files.parquet"), spark.read.parquet(f"{data_dir}/partner_lines.parquet"))


def copy_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch folder loaded by naming one file, the same file again, each month's folder and the whole folder."""
    ws = Workspace.from_tables(spark, data_dir, label="by-path")
    job = CopyInto(spark, replace(ws.spec("retail.orders_copy"), target="retail.orders_by_path"), ws.landing, ws.root)
    files = ws.landing.folder_files(BATCH_FOLDER)
    first = files.agg(F.min("path")).first()[0]
    month = F.regexp_extract("path", f"^{BATCH_FOLDER}[0-9]{{4}}/[0-9]{{2}}/", 0).alias("month")
    months = sorted(r.month for r in files.select(month).where("month <> ''").distinct().collect())
    named = list(enumerate([first, first, *months, BATCH_FOLDER])) if first else []
    start = _after_last_landing(files)
    for run_id, path in named:
        job.load_path(path, Run(run_id, start))
    commits = job.table().commits().select(F.col("load_id").alias(LOAD_ID), "run_id")
    loads = commits.join(spark.createDataFrame(named, "run_id BIGINT, loaded_from STRING"), "run_id").drop("run_id")
    return job.table().read(with_load_id=True).join(loads, LOAD_ID).drop(LOAD_ID)


def ledger_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of paths each batch target has taken, with the run that recorded each."""
    ws = loaded_workspace(spark, data_dir)
    frames = []
    for spec in ws.targets:
        if spec.is_stream:
            continue
        led = ws.job(spec).ledger()
        frames.append(led.select(F.lit(spec.target).alias("target"), "path", F.col("commit_run_id").alias("run_id"), F.col("loaded_at").cast("timestamp").alias("loaded_at")))
    return IR._union(frames)


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create every batch target empty, as declared, and describe it before any load."""
    ws = Workspace.from_tables(spark, data_dir, label="create")
    frames = []
    for spec in ws.targets:
        if spec.is_stream:
            continue
        t = ws.job(spec).create()
        d = t.detail()
        names = F.array(*[F.lit(n) for n in t.column_names])
        frames.append(
            d.select(
                "name", "format", F.col("numFiles").alias("num_files"), F.col("sizeInBytes").alias("size_in_bytes"),
                F.col("partitionColumns").alias("partition_columns"), "properties", names.alias("column_names"),
            )
        )
    return IR._union(frames)


# -- inspection ----------------------------------------------------------------


def table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per target table after its schedule: identity, times, layout, files, bytes, properties."""
    ws = loaded_workspace(spark, data_dir)
    return IR._union([ws.table(t.target).detail() for t in ws.targets])


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed version per target: the first run that read it and whether its rows are committed."""
    return IR.audit(loaded_workspace(spark, data_dir))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows out against non-blank lines in, over each target's committed files."""
    return IR.reconciliation(loaded_workspace(spark, data_dir))


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files landed long after their modification time, and whether every reader still loaded them."""
    return IR.late_file_report(loaded_workspace(spark, data_dir))


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target, the mean and largest wait from landing to the committing run."""
    return IR.load_latency(loaded_workspace(spark, data_dir))


def run_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and lines waiting for every scheduled run."""
    return IR.run_backlog(loaded_workspace(spark, data_dir))


def table_growth_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each run added and the running table size."""
    return IR.table_growth(loaded_workspace(spark, data_dir))


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every schema version each stream target stored, with the run that stored it."""
    return IR.schema_history(loaded_workspace(spark, data_dir))


def rescued_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the rescue-mode stream put into its rescue column, key by key."""
    return IR.rescued_keys(loaded_workspace(spark, data_dir, "retail.orders_rescued"), "retail.orders_rescued")


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct order ids per target table (HyperLogLog++, about 1% error)."""
    ws = loaded_workspace(spark, data_dir)
    frames = []
    for spec in ws.targets:
        rows = ws.read(spec.target)
        # A stream that its first load stopped has no columns.
        orders = F.approx_count_distinct("order_id", 0.01) if "order_id" in rows.columns else F.lit(0)
        frames.append(rows.agg(orders.cast("double").alias("distinct_orders_estimate")).select(F.lit(spec.target).alias("target"), "distinct_orders_estimate"))
    return IR._union(frames)


def table_reattach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-open every target in a fresh session from its stored location and compare."""
    return IR.fresh_session_reattach(loaded_workspace(spark, data_dir))


def evolution_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the JSON stream targets' evolution modes treated the same files."""
    ws = loaded_workspace(spark, data_dir)
    halted = {r.target: r.halted_run_id for r in IR.halted_runs(ws).collect()}
    frames = []
    for spec in ws.targets:
        if not spec.is_stream or spec.file_format != "json":
            continue
        t = ws.table(spec.target)
        c = IR.rescue_counts(t.read(), t.column_names)
        frames.append(
            c.select(
                F.lit(spec.target).alias("target"), F.lit(spec.mode).alias("evolution_mode"),
                F.lit(bool(ws.job(spec).merge)).alias("merge_schema"), "row_count", "mistyped_rows", "unknown_rows", "invalid_rows",
                F.lit(halted.get(spec.target)).cast("bigint").alias("halted_run_id"),
            )
        )
    return IR._union(frames)


def ingest_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every configured target over its schedule and summarise each table."""
    ws = loaded_workspace(spark, data_dir)
    halted = {r.target: r.halted_run_id for r in IR.halted_runs(ws).collect()}
    frames = []
    for spec in ws.targets:
        t = ws.table(spec.target)
        df = t.read()
        rescued = F.sum(F.col(J.RESCUE_COLUMN).isNotNull().cast("int")) if J.RESCUE_COLUMN in df.columns else F.lit(0)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(rescued, F.lit(0)).cast("bigint").alias("rescued_rows")).select(
                F.lit(spec.target).alias("target"), "row_count", "rescued_rows",
                F.lit(len(t.column_names)).cast("bigint").alias("column_count"),
                F.lit(halted.get(spec.target) is not None).alias("halted"),
            )
        )
    return IR._union(frames)


def checkpoint_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start every stream target on every other stream target's checkpoint; each start must be refused."""
    ws = loaded_workspace(spark, data_dir)
    streams = [t for t in ws.targets if t.is_stream]
    before = {t.target: IR.fingerprint(ws.read(t.target)) for t in streams}
    refused = {}
    for a in streams:
        for b in streams:
            if a.target == b.target:
                continue
            job = ScheduledStream(spark, b, ws.landing, ws.root, state_dir=ws.job(a).checkpoint)
            try:
                job.run(ws.runs(b.target))
                refused[(a.target, b.target)] = False
            except CheckpointMismatchError as e:
                refused[(a.target, b.target)] = a.target in str(e) and b.target in str(e)
    after = {t.target: IR.fingerprint(ws.read(t.target)) for t in streams}
    rows = [(a, b, ok, before[a] == after[a] and before[b] == after[b]) for (a, b), ok in refused.items()]
    return spark.createDataFrame(rows, "target_a STRING, target_b STRING, refused BOOLEAN, unchanged BOOLEAN")


# -- streams -----------------------------------------------------------------


def stream_add_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The widening JSON stream's table, as text."""
    return _stream_text(loaded_workspace(spark, data_dir, "retail.orders_evolving"), "retail.orders_evolving")


def stream_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rescue-mode JSON stream's table, as text."""
    return _stream_text(loaded_workspace(spark, data_dir, "retail.orders_rescued"), "retail.orders_rescued")


def stream_no_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON stream whose sink refuses new columns, as text."""
    return _stream_text(loaded_workspace(spark, data_dir, "retail.orders_stream"), "retail.orders_stream")


def stream_fail_on_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON stream that fails on the first new column, as text."""
    return _stream_text(loaded_workspace(spark, data_dir, "retail.orders_strict"), "retail.orders_strict")


def stream_no_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON stream with no schema evolution, as text."""
    return _stream_text(loaded_workspace(spark, data_dir, "retail.orders_frozen"), "retail.orders_frozen")


def stream_untyped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON stream with type inference off, as text."""
    return _stream_text(loaded_workspace(spark, data_dir, "retail.orders_text"), "retail.orders_text")


def stream_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV stream, fields bound by header name, as text."""
    ws = loaded_workspace(spark, data_dir, "retail.orders_csv")
    return as_text(ws.read("retail.orders_csv"), ["order_id", "order_date", "customer_id", "order_status", "order_amount", J.RESCUE_COLUMN])


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The widening stream after a schedule in which some runs crash between writing and committing a batch."""
    ws = Workspace.from_tables(spark, data_dir, label="resume")
    _run_with_crashes(ws, "retail.orders_evolving", range(11, len(ws.runs("retail.orders_evolving")), 57))
    return _stream_text(ws, "retail.orders_evolving")


def stream_session_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-merging JSON stream run with schema merging switched on for the whole session."""
    ws = Workspace.from_tables(spark, data_dir, label="session-merge")
    old = spark.conf.get(MERGE_SCHEMA_DEFAULT_CONF, None)
    spark.conf.set(MERGE_SCHEMA_DEFAULT_CONF, "true")
    try:
        ws.run_target("retail.orders_stream")
    finally:
        if old is None:
            spark.conf.unset(MERGE_SCHEMA_DEFAULT_CONF)
        else:
            spark.conf.set(MERGE_SCHEMA_DEFAULT_CONF, old)
    return _stream_text(ws, "retail.orders_stream")


def stream_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh widening stream started once after the last file landed: one batch of every path."""
    ws = Workspace.from_tables(spark, data_dir, label="backfill")
    base = ws.spec("retail.orders_evolving")
    spec = TargetSpec(**{**base.__dict__, "target": "retail.orders_backfill", "merge_schema": True})
    job = ScheduledStream(spark, spec, ws.landing, ws.root)
    job.run([Run(0, _after_last_landing(ws.landing.folder_files(JSON_FOLDER)))])
    return as_text(job.table().read(), ORDER_TEXT_COLUMNS)


def _after_last_landing(files: DataFrame) -> dt.datetime:
    last = files.agg(F.max("landed_at").alias("m")).first().m
    return (last or dt.datetime(1970, 1, 1)) + dt.timedelta(seconds=1)


def rebuild_with_stored_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rescue stream's table after its checkpoint and rows were lost: all files in one batch, under the first schema.

    The schema has a folder of its own, so the new start does not infer another one.
    """
    ws = Workspace.from_tables(spark, data_dir, label="stored-schema")
    spec, runs = ws.spec("retail.orders_rescued"), ws.runs("retail.orders_rescued")
    schema_dir = f"{ws.root}/schemas/{spec.target}"
    ScheduledStream(spark, spec, ws.landing, ws.root, schema_dir=schema_dir).run(runs)
    rebuilt = ScheduledStream(spark, spec, ws.landing, new_workspace(spark, "rebuilt"), schema_dir=schema_dir)
    next_id = max((r.run_id for r in runs), default=0) + 1
    rebuilt.run([Run(next_id, _after_last_landing(ws.landing.folder_files(JSON_FOLDER)))])
    return as_text(rebuilt.table().read(), ORDER_TEXT_COLUMNS)


def promote_rescued_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rescue stream's rows in a wider table, in which the keys that it rescued have columns."""
    narrow = loaded_workspace(spark, data_dir, "retail.orders_rescued").table("retail.orders_rescued")
    wide = promote_rescued(narrow, f"{new_workspace(spark, 'promoted')}/orders_promoted", "retail.orders_promoted")
    return as_text(wide.read(), ORDER_TEXT_COLUMNS)


def stream_interval_polling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The widening stream kept running with a fixed polling interval, restarted only when new columns stop it."""
    ws = Workspace.from_tables(spark, data_dir, label="polling")
    spec = replace(ws.spec("retail.orders_evolving"), target="retail.orders_polled")
    job = ScheduledStream(spark, spec, ws.landing, ws.root)
    job.poll([Run(0, _after_last_landing(ws.landing.folder_files(JSON_FOLDER)))], "1 second")
    return as_text(job.table().read(), ORDER_TEXT_COLUMNS)


def orders_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The widening stream's rows under the declared order types, passed on while its runs go on.

    ``rejected`` names the values that would not cast; those rows come from the quarantine table.
    """
    ws = Workspace.from_tables(spark, data_dir, label="silver")
    bronze, runs = ws.job("retail.orders_evolving"), ws.runs("retail.orders_evolving")
    types = {f.name: f.dataType.simpleString() for f in StructType.fromDDL(ws.spec("retail.orders_copy").declared_schema).fields}
    accepted, quarantine = f"{ws.root}/silver/orders", f"{ws.root}/silver/orders_rejected"
    for start in range(0, len(runs), RUNS_BETWEEN_CLEANING) or [0]:
        bronze.run(runs[start : start + RUNS_BETWEEN_CLEANING])
        pass_on(bronze.ensure_table([]), types, accepted, quarantine, f"{ws.root}/checkpoints/silver").awaitTermination()
    good, rejected = Table.open(spark, accepted).read(), Table.open(spark, quarantine).read()
    return good.withColumn(REJECTED, F.lit(None).cast("string")).unionByName(rejected.drop(J.RESCUE_COLUMN))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which status each order had from when until when, over all order folders."""
    return status_history([_landing(spark, data_dir), _partner_landing(spark, data_dir)])


def orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's newest record, from a stream of order lines that repeats orders with later statuses."""
    # A stream source takes a folder or a pattern, so this also reads a table that is one file.
    lines = f"{data_dir.rstrip('/')}/{{landing_lines}}.parquet"
    arriving = spark.readStream.schema(spark.read.parquet(lines).schema).parquet(lines)
    landing = LandingZone(_landing(spark, data_dir).folder_files(JSON_FOLDER), arriving)
    parsed = J.with_parsed_lines(landing.lines_of(landing.files, ["path", "landed_at"]))
    orders = P.parse_with_rescue(parsed, FIXED_ORDER_SCHEMA, keep=["landed_at", "file_id", "line_no"]).where(F.col("order_id").isNotNull())
    root = new_workspace(spark, "current")
    keep_newest(orders, "order_id", ["landed_at", "file_id", "line_no"], f"{root}/table", f"{root}/checkpoint").awaitTermination()
    names = [n for n, _ in FIXED_ORDER_SCHEMA]
    return current_rows(Table.open(spark, f"{root}/table")).select(*names, J.RESCUE_COLUMN, "file_id", "line_no")


def sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, customers and amounts by day and channel, each order counted by its newest record only.

    Amount and channel are in the records' rescue column.
    """
    parsed = J.with_parsed_lines(orders_current(spark, data_dir), J.RESCUE_COLUMN)
    amount, channel = F.col("_obj")["order_amount"], F.col("_obj")["channel"]
    day = F.when(F.col("order_date").rlike(r"^\d{4}-\d{2}-\d{2}"), F.substring("order_date", 1, 10).try_cast("date"))
    text = F.when(J.value_kind(channel) == J.STRING, F.variant_get(channel, "$", "string"))
    sales = parsed.select(day.alias("order_day"), text.alias("channel"), "customer_id", J.typed_value(amount, J.DOUBLE, F.lit(None)).alias("amount"))
    return sales.groupBy("order_day", "channel").agg(
        F.count("*").alias("orders"), F.countDistinct("customer_id").alias("customers"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")
    )


# -- landing and parsing -------------------------------------------------------------


def _landing(spark: SparkSession, data_dir: str) -> LandingZone:
    return LandingZone.from_tables(spark, data_dir)


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every path in the landing folders."""
    return LR.landing_listing(_landing(spark, data_dir))


def landing_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes, lines and late files per folder and landing day."""
    return LR.landing_volume_by_day(_landing(spark, data_dir))


def rewritten_path_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths that landed more than once."""
    return LR.rewritten_paths(_landing(spark, data_dir))


def duplicate_file_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose content exactly repeats an earlier file."""
    return LR.duplicate_file_content(_landing(spark, data_dir))


def json_malformed_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch-folder file, the lines that load as all-null rows."""
    return LR.malformed_lines(_landing(spark, data_dir), BATCH_FOLDER)


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid JSON order line, with its reason, written to a quarantine table and read back."""
    ws = Workspace.from_tables(spark, data_dir, label="quarantine")
    bad = LR.invalid_json_lines(ws.landing, [JSON_FOLDER, BATCH_FOLDER])
    loc = f"{ws.root}/warehouse/retail.db/quarantined_lines"
    bad.write.mode("errorifexists").parquet(loc)
    return spark.read.parquet(loc)


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-length percentiles per landing folder."""
    return LR.line_length_quantiles(_landing(spark, data_dir))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CSV file's header against the previous file's."""
    return LR.csv_header_drift(_landing(spark, data_dir), CSV_FOLDER)


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column list a first start stores for the JSON order folder (latest version of each path)."""
    parsed = LR.parsed_json_lines(_landing(spark, data_dir), [JSON_FOLDER], latest_only=True)
    return P.schema_frame(spark, P.infer_schema(parsed))


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch folder read with an inferred schema and no rescue column, as text."""
    parsed = LR.parsed_json_lines(_landing(spark, data_dir), [BATCH_FOLDER], latest_only=True)
    cols = P.infer_schema(parsed, rescue_column=False)
    return as_text(P.json_scan(parsed, cols), ["order_id", "order_date", "customer_id", "order_status", "order_amount"])


def rescue_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON order line under a fixed schema, with its rescue column."""
    parsed = LR.parsed_json_lines(_landing(spark, data_dir), [JSON_FOLDER])
    return P.parse_with_rescue(parsed, FIXED_ORDER_SCHEMA, keep=["file_id", "line_no"])


def rescue_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value with the wrong type for its column under the fixed schema."""
    parsed = LR.parsed_json_lines(_landing(spark, data_dir), [JSON_FOLDER])
    return P.type_mismatches(parsed, FIXED_ORDER_SCHEMA, keep=["file_id", "line_no"])


def landing_table(spark: SparkSession, data_dir: str, target: str) -> Table:
    return loaded_workspace(spark, data_dir, target).table(target)
