"""Run configured targets over their schedules, in one workspace.

``Workspace`` ties a landing zone, the target configuration and the run
schedule to one folder on shared storage.  ``run_target`` executes one
target's runs with the job its configuration names (a batch copy or a
stream); ``run_all`` executes every target.  Targets never share a table,
checkpoint, schema store or ledger, and one target halting does not stop
the others.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quayside.config import Run, TargetSpec, load_schedule, load_targets, target_by_name
from quayside.operators.ingest import BeforeCommit, CopyInto, TargetJob
from quayside.operators.tables import Table
from quayside.plans.evolution import RunOutcome
from quayside.session import new_workspace
from quayside.sources.landing import LandingZone
from quayside.streaming.autoload import ScheduledStream


@dataclass
class Workspace:
    spark: SparkSession
    landing: LandingZone
    targets: list[TargetSpec]
    schedule: dict[str, list[Run]]
    root: str
    outcomes: dict[str, list[RunOutcome]] = field(default_factory=dict)

    @staticmethod
    def from_tables(spark: SparkSession, data_dir: str, root: str | None = None, label: str = "ingest") -> Workspace:
        """A workspace over the landing and configuration tables in ``data_dir``."""
        return Workspace(
            spark,
            LandingZone.from_tables(spark, data_dir),
            load_targets(spark, data_dir),
            load_schedule(spark, data_dir),
            root or new_workspace(spark, label),
        )

    def spec(self, target: str) -> TargetSpec:
        return target_by_name(self.targets, target)

    def job(self, target: str | TargetSpec, merge_schema: bool | None = None, before_commit: BeforeCommit | None = None) -> TargetJob:
        spec = target if isinstance(target, TargetSpec) else self.spec(target)
        if spec.is_stream:
            return ScheduledStream(self.spark, spec, self.landing, self.root, merge_schema=merge_schema, before_commit=before_commit)
        return CopyInto(self.spark, spec, self.landing, self.root, before_commit=before_commit)

    def runs(self, target: str) -> list[Run]:
        return list(self.schedule.get(target, []))

    def run_target(self, target: str) -> list[RunOutcome]:
        """Run every scheduled run of ``target`` in order."""
        self.outcomes[target] = self.job(target).run(self.runs(target))
        return self.outcomes[target]

    def run_all(self) -> dict[str, list[RunOutcome]]:
        for spec in self.targets:
            self.run_target(spec.target)
        return self.outcomes

    def table(self, target: str) -> Table:
        return self.job(target).table()

    def read(self, target: str) -> DataFrame:
        return self.table(target).read()
