"""Reports on what the targets loaded: audit, latency, backlog, growth and reconciliation.

They read the logs each target keeps (offsets, commits, run log, schema
versions) together with the landing tables.  Logs are one row per file or per
run, so every join here is on file or run keys; the largest input, the line
table, only enters through per-file counts aggregated first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import json_lines as J
from quayside.jobs import Workspace
from quayside.operators.ingest import parse_lines
from quayside.operators.landing_reports import late_files
from quayside.plans.evolution import FAILED, STOPPED
from quayside.plans.schedule import RUN_IDX, run_index


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def nonblank_counts(ws: Workspace) -> DataFrame:
    """Non-blank lines per file version."""
    return ws.landing.lines.where(~J.is_blank("value")).groupBy("file_id").agg(F.count(F.lit(1)).alias("nonblank"))


def all_line_counts(ws: Workspace) -> DataFrame:
    return ws.landing.lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))


def audit(ws: Workspace, targets: list[str] | None = None) -> DataFrame:
    """Every landed version in each target's folder: the first run that read it and whether it is committed."""
    frames = []
    for spec in ws.targets:
        if targets is not None and spec.target not in targets:
            continue
        job = ws.job(spec)
        reads = job.state.reads().groupBy("file_id").agg(F.min("run_id").alias("run_id"))
        committed = job.ledger().select("file_id").distinct().withColumn("committed", F.lit(True))
        files = ws.landing.folder_files(spec.source_dir)
        frames.append(
            files.join(reads, "file_id", "left")
            .join(committed, "file_id", "left")
            .select(
                F.lit(spec.target).alias("target"), "file_id", "path", "name", "size", "modification_time",
                "run_id", F.coalesce("committed", F.lit(False)).alias("committed"),
            )
        )
    return _union(frames)


def late_file_report(ws: Workspace, days: int = 30) -> DataFrame:
    """Files with old modification times, and whether every target reading their folder committed them."""
    a = audit(ws).join(ws.landing.files.select("file_id", "source_dir"), "file_id")
    loaded = a.groupBy("file_id").agg(F.min(F.col("committed").cast("int")).alias("all_committed"))
    late = late_files(ws.landing, days)
    return late.join(loaded, "file_id", "left").select(
        "file_id", "path", "source_dir", "age_days", F.coalesce(F.col("all_committed") == 1, F.lit(False)).alias("loaded")
    )


def reconciliation(ws: Workspace) -> DataFrame:
    """Per target: committed files, their non-blank lines (less CSV headers), table rows, and whether they balance."""
    counts = nonblank_counts(ws)
    frames = []
    for spec in ws.targets:
        job = ws.job(spec)
        files = job.ledger().select("file_id").distinct().join(counts, "file_id", "left")
        header = 1 if spec.file_format == "csv" else 0
        lines_in = F.coalesce(F.sum(F.when(F.col("nonblank") > 0, F.col("nonblank") - F.lit(header)).otherwise(0)), F.lit(0))
        agg = files.agg(F.count(F.lit(1)).alias("files_committed"), lines_in.cast("bigint").alias("lines_in"))
        rows = job.table().read().agg(F.count(F.lit(1)).alias("rows_out"))
        frames.append(agg.crossJoin(rows).select(F.lit(spec.target).alias("target"), "files_committed", "lines_in", "rows_out"))
    out = _union(frames)
    return out.withColumn("balanced", F.col("rows_out") == F.col("lines_in"))


def load_latency(ws: Workspace) -> DataFrame:
    """Seconds each committed file waited between landing and the run that committed it."""
    frames = []
    for spec in ws.targets:
        led = ws.job(spec).ledger().select("file_id", "landed_at", "loaded_at")
        wait = (F.unix_micros(F.col("loaded_at").cast("timestamp")) - F.unix_micros(F.col("landed_at").cast("timestamp"))) / 1e6
        frames.append(
            led.groupBy().agg(F.count(F.lit(1)).alias("files"), F.avg(wait).alias("avg_seconds"), F.max(wait).cast("double").alias("max_seconds"))
            .where(F.col("files") > 0)
            .select(F.lit(spec.target).alias("target"), "files", "avg_seconds", "max_seconds")
        )
    return _union(frames)


def run_log(ws: Workspace) -> DataFrame:
    frames = [ws.job(spec).state.runs().withColumn("target", F.lit(spec.target)) for spec in ws.targets]
    return _union(frames)


def table_growth(ws: Workspace) -> DataFrame:
    """Rows each run committed and the table's running total, in run order."""
    runs = run_log(ws)
    w = Window.partitionBy("target").orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    return runs.select(
        "target", "run_id", F.col("rows").alias("rows_added"), F.sum("rows").over(w).cast("bigint").alias("rows_total")
    )


def halted_runs(ws: Workspace) -> DataFrame:
    """Per target, the first run of the final unbroken stretch of failing runs (null if the last run succeeds)."""
    runs = run_log(ws)
    fails = F.col("status").isin(FAILED, STOPPED)
    w = Window.partitionBy("target").orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    ranked = runs.withColumn("_ok_seen", F.max((~fails).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    suffix = ranked.where(F.col("_ok_seen") == 0)
    return (
        runs.select("target").distinct()
        .join(suffix.groupBy("target").agg(F.min_by("run_id", F.struct("started_at", "run_id")).alias("halted_run_id")), "target", "left")
    )


def run_backlog(ws: Workspace) -> DataFrame:
    """For every run, the files waiting for it: landed by its start, latest version per path, path not yet committed.

    Each file version is waiting over a contiguous range of its target's runs:
    from the first run after it lands until a newer version of its path lands
    or the run that commits the path.  Range ends become +1/-1 events per run,
    and a running sum over each target's runs (a few hundred rows) gives the
    backlog, so no file is ever paired with every run.
    """
    counts = all_line_counts(ws)
    frames = []
    for spec in ws.targets:
        runs = ws.runs(spec.target)
        n = len(runs)
        job = ws.job(spec)
        files = ws.landing.folder_files(spec.source_dir).join(counts, "file_id", "left").fillna(0, ["lines"])
        files = files.withColumn("_a", run_index(F.col("landed_at"), runs))
        nxt = Window.partitionBy("path").orderBy("landed_at", "file_id").rowsBetween(1, 1)
        files = files.withColumn("_next_a", F.first("_a").over(nxt))
        run_pos = {r.run_id: i for i, r in enumerate(runs)}
        from quayside.plans.schedule import int_map

        commit_idx = job.ledger().select("path", F.element_at(int_map(run_pos), F.col("commit_run_id").cast("int")).alias("_c"))
        commit_idx = commit_idx.groupBy("path").agg(F.min("_c").alias("_c"))
        files = files.join(commit_idx, "path", "left")
        end = F.least(F.coalesce(F.col("_next_a"), F.lit(n)), F.coalesce(F.col("_c") + 1, F.lit(n)))
        files = files.withColumn("_b", end).where(F.col("_a") < F.col("_b"))
        ev = files.select(F.col("_a").alias(RUN_IDX), F.lit(1).alias("df"), F.col("size").alias("db"), F.col("lines").alias("dl")).unionByName(
            files.select(F.col("_b").alias(RUN_IDX), F.lit(-1).alias("df"), (-F.col("size")).alias("db"), (-F.col("lines")).alias("dl"))
        )
        ev = ev.groupBy(RUN_IDX).agg(F.sum("df").alias("df"), F.sum("db").alias("db"), F.sum("dl").alias("dl"))
        spark = ws.spark
        grid = spark.createDataFrame([(i, r.run_id) for i, r in enumerate(runs)], f"{RUN_IDX} INT, run_id BIGINT")
        w = Window.orderBy(RUN_IDX).rowsBetween(Window.unboundedPreceding, 0)
        g = grid.join(ev, RUN_IDX, "left").fillna(0)
        frames.append(
            g.select(
                F.lit(spec.target).alias("target"), "run_id",
                F.sum("df").over(w).cast("bigint").alias("files"),
                F.sum("db").over(w).cast("bigint").alias("bytes"),
                F.sum("dl").over(w).cast("bigint").alias("lines"),
            )
        )
    return _union(frames)


def schema_history(ws: Workspace) -> DataFrame:
    frames = []
    for spec in ws.targets:
        if not spec.is_stream:
            continue
        log = ws.job(spec).state.schema_log()
        cols = F.from_json("columns", "array<array<string>>")
        frames.append(
            log.select(
                F.lit(spec.target).alias("target"), "version", "run_id",
                F.transform(cols, lambda c: F.concat_ws(" ", c[0], c[1])).alias("column_list"),
            )
        )
    return _union(frames)


def rescued_keys(ws: Workspace, target: str) -> DataFrame:
    """Per key found in the rescue column: rows holding it, distinct source files, and whether it names a column."""
    t = ws.table(target)
    df = t.read().where(F.col(J.RESCUE_COLUMN).isNotNull())
    m = F.from_json(J.RESCUE_COLUMN, "map<string,string>")
    ex = df.select(F.explode(F.map_keys(m)).alias("rescued_key"), m.getItem(J.FILE_PATH_KEY).alias("_path"))
    ex = ex.where(F.col("rescued_key") != F.lit(J.FILE_PATH_KEY))
    per_file = ex.groupBy("rescued_key", "_path").agg(F.count(F.lit(1)).alias("n"))
    cols = [c for c in t.column_names]
    return per_file.groupBy("rescued_key").agg(
        F.sum("n").cast("bigint").alias("row_count"), F.count("_path").alias("files")
    ).withColumn("is_column", F.col("rescued_key").isin(*cols) if cols else F.lit(False))


def schema_drift(ws: Workspace, target: str) -> DataFrame:
    """Each batch that brought a stream new columns: the run that read it first, the columns, and how many files held them."""
    job, known, rows = ws.job(target), {J.RESCUE_COLUMN}, []
    for version in job.state.schemas():
        new = sorted((n, t) for n, t in version.columns if n not in known)
        known |= {n for n, _ in new}
        rows.append((version.run_id, [n for n, _ in new], [f"{n} {t}" for n, t in new]))
    drift = ws.spark.createDataFrame(rows, "run_id BIGINT, names ARRAY<STRING>, new_columns ARRAY<STRING>")
    files = job.state.reads().select("run_id", "file_id").join(drift, "run_id")
    lines = parse_lines(ws.landing.lines_of(files, ["run_id", "names", "new_columns"]), job.spec.file_format)
    holds = F.bool_or(F.arrays_overlap(F.map_keys("_obj"), "names")).alias("holds")
    per_file = lines.groupBy("run_id", "new_columns", "file_id").agg(holds)
    return per_file.where("holds").groupBy("run_id", "new_columns").agg(F.count(F.lit(1)).alias("files"))


def rescue_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose rescue column holds a table column's key, an unknown key, or a whole invalid line."""
    if J.RESCUE_COLUMN not in df.columns:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            "row_count", F.lit(0).cast("bigint").alias("mistyped_rows"), F.lit(0).cast("bigint").alias("unknown_rows"), F.lit(0).cast("bigint").alias("invalid_rows")
        )
    keys = F.map_keys(F.from_json(J.RESCUE_COLUMN, "map<string,string>"))
    data_cols = [c for c in columns if c != J.RESCUE_COLUMN]
    col_arr = F.array(*[F.lit(c) for c in data_cols]) if data_cols else F.array().cast("array<string>")
    mistyped = F.size(F.array_intersect(keys, col_arr)) > 0
    other = F.size(F.array_except(keys, F.array_union(col_arr, F.array(F.lit(J.FILE_PATH_KEY), F.lit(J.CORRUPT_KEY))))) > 0
    invalid = F.array_contains(keys, J.CORRUPT_KEY)
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(mistyped.cast("int")), F.lit(0)).cast("bigint").alias("mistyped_rows"),
        F.coalesce(F.sum(other.cast("int")), F.lit(0)).cast("bigint").alias("unknown_rows"),
        F.coalesce(F.sum(invalid.cast("int")), F.lit(0)).cast("bigint").alias("invalid_rows"),
    )


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Row count and an order-independent hash sum: equal for frames equal as bags (up to hash collisions)."""
    if not df.columns:
        return (df.count(), 0)
    columns = [F.col(f"`{c}`") for c in df.columns]
    # The hash passes over nulls, so their places are hashed as well.
    h = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(38,0)")
    r = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(h), F.lit(0)).alias("s")).first()
    return int(r.n), int(r.s)


def fresh_session_reattach(ws: Workspace) -> DataFrame:
    """Re-open every target table from its location in a new session and compare with the loading session."""
    spark: SparkSession = ws.spark
    fresh = spark.newSession()
    rows = []
    from quayside.operators.tables import Table

    for spec in ws.targets:
        before_t = ws.table(spec.target)
        before = before_t.read()
        nb, hb = fingerprint(before)
        after_t = Table.open(fresh, before_t.location)
        after = after_t.read()
        na, ha = fingerprint(after)
        same_rows = (nb, hb) == (na, ha) and before.columns == after.columns
        same_id = before_t.meta.table_id == after_t.meta.table_id and before_t.meta.created_at == after_t.meta.created_at
        rows.append((spec.target, nb, na, same_rows, same_id))
    return spark.createDataFrame(rows, "target STRING, rows_before BIGINT, rows_after BIGINT, same_rows BOOLEAN, same_id BOOLEAN")
