"""Reports on loads, against a plain-Python reading of the landing tables and the run schedule."""

from collections import defaultdict

import pytest

from quayside import reports
from quayside.jobs import Workspace
from quayside.operators import ingest_reports as IR

TARGETS = ("retail.orders_copy", "retail.orders_rescued")


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    """A workspace with a batch target and a stream that never stops, and what each of their runs takes."""
    data_dir = f"{data_root}/sf0.001"
    ws = Workspace.from_tables(spark, data_dir)
    ws.targets = [t for t in ws.targets if t.target in TARGETS]
    ws.run_all()
    files, lines = ws.landing.files.collect(), defaultdict(list)
    for r in ws.landing.lines.collect():
        lines[r.file_id].append(r.value)
    history = {}
    for spec in ws.targets:
        taken, history[spec.target] = set(), []
        for run in ws.runs(spec.target):
            waiting = {}
            for f in sorted(files, key=lambda f: (f.landed_at, f.file_id)):
                if f.source_dir == spec.source_dir and f.landed_at <= run.started_at and f.path not in taken:
                    waiting[f.path] = f
            taken |= waiting.keys()
            history[spec.target].append((run, list(waiting.values())))
    return ws, files, lines, history


def _rows(files, lines):
    return sum(bool(v.strip()) for f in files for v in lines[f.file_id])


def test_audit_names_the_run_that_read_each_file(loaded):
    ws, files, _, history = loaded
    expected = {}
    for spec in ws.targets:
        run_of = {f.file_id: run.run_id for run, taken in history[spec.target] for f in taken}
        expected |= {(spec.target, f.file_id): (run_of.get(f.file_id), f.file_id in run_of) for f in files if f.source_dir == spec.source_dir}
    assert {(r.target, r.file_id): (r.run_id, r.committed) for r in IR.audit(ws).collect()} == expected


def test_backlog_counts_what_waits_for_each_run(loaded):
    ws, _, lines, history = loaded
    expected = {
        (target, run.run_id): (len(waiting), sum(f.size for f in waiting), sum(len(lines[f.file_id]) for f in waiting))
        for target, runs in history.items()
        for run, waiting in runs
    }
    assert {(r.target, r.run_id): (r.files, r.bytes, r.lines) for r in IR.run_backlog(ws).collect()} == expected


def test_growth_and_reconciliation_follow_the_lines(loaded):
    ws, _, lines, history = loaded
    expected, total = {}, {}
    for target, runs in history.items():
        total[target] = 0
        for run, taken in runs:
            added = _rows(taken, lines)
            total[target] += added
            expected[target, run.run_id] = (added, total[target])
    assert {(r.target, r.run_id): (r.rows_added, r.rows_total) for r in IR.table_growth(ws).collect()} == expected
    assert {r.target: (r.lines_in, r.rows_out, r.balanced) for r in IR.reconciliation(ws).collect()} == {t: (n, n, True) for t, n in total.items()}


def test_detail_of_loaded_tables(loaded):
    ws, _, lines, history = loaded
    for spec in ws.targets:
        detail = ws.table(spec.target).detail().first()
        last = max(run.started_at for run, taken in history[spec.target] if taken)
        assert (detail.id, detail.name, detail.createdAt, detail.lastModified) == (spec.target_uuid, spec.target, spec.created_at, last)
        loads_with_rows = sum(_rows(taken, lines) > 0 for _, taken in history[spec.target])
        assert detail.numFiles >= loads_with_rows and detail.sizeInBytes > 0 and detail.properties == spec.props


def test_replaced_paths_leave_the_latest_versions(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    latest = {}
    for f in sorted(spark.read.parquet(f"{data_dir}/partner_files.parquet").collect(), key=lambda f: (f.landed_at, f.file_id)):
        latest[f.path] = f.file_id
    expected = defaultdict(int)
    for r in spark.read.parquet(f"{data_dir}/partner_lines.parquet").collect():
        if r.file_id in latest.values() and r.value.strip():
            expected[r.file_id] += 1
    assert {r.file_id: r["count"] for r in reports.copy_replace_rewritten(spark, data_dir).groupBy("file_id").count().collect()} == expected
