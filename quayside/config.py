"""Target and schedule configuration, read from the two configuration tables.

``ingest_targets`` holds one row per target table (what it loads, how, and
under which schema policy); ``ingest_runs`` holds the run schedule.  Both are
configuration: they stay small however much data lands, so they are read to
the driver, where the runs are sequenced.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession

ADD_NEW_COLUMNS = "addNewColumns"
RESCUE = "rescue"
FAIL_ON_NEW_COLUMNS = "failOnNewColumns"
NONE = "none"
# Spellings accepted for the default mode.
MODE_ALIASES = {"addOnNewColumns": ADD_NEW_COLUMNS}
MODES = (ADD_NEW_COLUMNS, RESCUE, FAIL_ON_NEW_COLUMNS, NONE)


@dataclass(frozen=True)
class TargetSpec:
    target: str
    target_uuid: str
    source_dir: str
    file_format: str
    load_kind: str
    evolution_mode: str | None
    merge_schema: bool | None
    infer_column_types: bool
    declared_schema: str | None
    select_list: tuple[str, ...] | None
    properties: tuple[tuple[str, str], ...]
    created_at: dt.datetime
    description: str | None

    @property
    def props(self) -> dict[str, str]:
        return dict(self.properties)

    @property
    def mode(self) -> str:
        m = self.evolution_mode or ADD_NEW_COLUMNS
        m = MODE_ALIASES.get(m, m)
        if m not in MODES:
            raise ValueError(f"unknown schema evolution mode {self.evolution_mode!r}")
        return m

    @property
    def is_stream(self) -> bool:
        return self.load_kind == "stream"


@dataclass(frozen=True)
class Run:
    run_id: int
    started_at: dt.datetime
    trigger_kind: str = "availableNow"


def load_targets(spark: SparkSession, config_dir: str) -> list[TargetSpec]:
    rows = spark.read.parquet(f"{config_dir.rstrip('/')}/ingest_targets.parquet").collect()
    out = []
    for r in rows:
        out.append(
            TargetSpec(
                target=r.target,
                target_uuid=r.target_uuid,
                source_dir=r.source_dir,
                file_format=r.file_format,
                load_kind=r.load_kind,
                evolution_mode=r.evolution_mode,
                # A writer that does not merge simply leaves the option unset, so the
                # session-wide default can still apply to it.
                merge_schema=True if r.merge_schema else None,
                infer_column_types=bool(r.infer_column_types),
                declared_schema=r.declared_schema,
                select_list=tuple(r.select_list) if r.select_list is not None else None,
                properties=tuple(sorted((r.properties or {}).items())),
                created_at=r.created_at,
                description=r.description,
            )
        )
    return sorted(out, key=lambda t: t.target)


def load_schedule(spark: SparkSession, config_dir: str) -> dict[str, list[Run]]:
    rows = spark.read.parquet(f"{config_dir.rstrip('/')}/ingest_runs.parquet").collect()
    out: dict[str, list[Run]] = {}
    for r in rows:
        out.setdefault(r.target, []).append(Run(int(r.run_id), r.started_at, r.trigger_kind))
    for runs in out.values():
        runs.sort(key=lambda x: (x.started_at, x.run_id))
    return out


def target_by_name(targets: list[TargetSpec], name: str) -> TargetSpec:
    for t in targets:
        if t.target == name:
            return t
    raise KeyError(name)
