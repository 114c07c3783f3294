"""Which landed file version each scheduled run takes.

A run sees every file landed at or before its start, and of a path that landed
more than once by then, only the latest version: the one actually on disk.  So
each version is current for a stretch of the runs, from the first one after its
landing until a newer version of its path lands.

This is computed for a whole schedule at once: the schedule is configuration
(a few hundred start times per target, independent of data volume), so it is
shipped to the executors as a literal array, and each file version finds its
runs by counting the starts before its landing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.config import Run

RUN_IDX = "_run_idx"


def run_index(landed_at, runs: list[Run]):
    """0-based index of the first run starting at or after ``landed_at``; len(runs) if none."""
    if not runs:
        return F.lit(0)
    starts = F.expr("array(" + ", ".join(f"TIMESTAMP_NTZ'{r.started_at.isoformat(sep=' ')}'" for r in runs) + ")")
    return F.size(F.filter(starts, lambda s: s < landed_at))


def int_map(pairs: dict[int, int]):
    """A literal ``map<int, bigint>`` built as one SQL expression."""
    if not pairs:
        return F.expr("map()").cast("map<int,bigint>")
    return F.expr("map(" + ", ".join(f"{int(k)}, {int(v)}L" for k, v in pairs.items()) + ")")


def current_versions(files: DataFrame, runs: list[Run]) -> DataFrame:
    """The file versions that are current in some run, with the first (``_from``) and the one after the last (``_until``).

    ``_seen`` is the first run that sees the path at all.
    """
    path = Window.partitionBy("path").orderBy("landed_at", "file_id")
    seen = files.withColumn("_from", run_index(F.col("landed_at"), runs))
    seen = seen.withColumn("_until", F.lead("_from", 1, len(runs)).over(path)).withColumn("_seen", F.first("_from").over(path))
    return seen.where(F.col("_from") < F.col("_until"))


def _next_run(position: Column, running: list[int]) -> Column:
    """The first of the runs ``running`` at or after ``position``; null if there is none."""
    listed = F.expr("array(" + ", ".join(map(str, running)) + ")") if running else F.expr("array()").cast("array<int>")
    return F.get(F.filter(listed, lambda r: r >= position), F.lit(0))


def assign_runs(files: DataFrame, runs: list[Run], taken_paths: DataFrame | None = None, running: list[int] | None = None) -> DataFrame:
    """Mark, for each file version, the run that takes it, when every path is taken once.

    Returns ``files`` plus ``_run_idx`` (index into ``runs``), restricted to
    the versions that are taken: of each path, the one that is current in the
    first run that sees the path.  Paths in ``taken_paths`` (a frame with a
    ``path`` column) were taken before and are skipped.  With ``running``, only
    those runs take files.
    """
    if taken_paths is not None:
        files = files.join(taken_paths.select("path").distinct(), "path", "left_anti")
    running = list(range(len(runs))) if running is None else running
    current = current_versions(files, runs).withColumn(RUN_IDX, _next_run(F.col("_seen"), running))
    taken = current.where((F.col("_from") <= F.col(RUN_IDX)) & (F.col(RUN_IDX) < F.col("_until")))
    return taken.drop("_from", "_until", "_seen")


def assign_every_version(files: DataFrame, runs: list[Run], running: list[int] | None = None) -> DataFrame:
    """As ``assign_runs``, when a path is taken again with each new version: every version that some run finds current."""
    running = list(range(len(runs))) if running is None else running
    current = current_versions(files, runs).withColumn(RUN_IDX, _next_run(F.col("_from"), running))
    return current.where(F.col(RUN_IDX) < F.col("_until")).drop("_from", "_until", "_seen")


def latest_versions(files: DataFrame) -> DataFrame:
    """The latest landed version of each path (largest landed_at, ties by larger file_id)."""
    last = F.max_by(F.struct(*files.columns), F.struct("landed_at", "file_id")).alias("f")
    return files.groupBy(F.col("path").alias("_path")).agg(last).select("f.*")
