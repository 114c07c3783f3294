"""The four-file order story: batch loads, streams in every evolution mode, crashes and reruns.

The files are small versions of those in the landing folders:
file 3 adds ``order_amount``, file 4 has one mistyped (streams) or malformed
(batch) ``customer_id``.
"""

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException

from quayside.config import Run, TargetSpec
from quayside.operators.ingest import CheckpointMismatchError, CopyInto
from quayside.operators.tables import Table, TableExistsError
from quayside.session import MERGE_SCHEMA_DEFAULT_CONF, new_workspace
from quayside.sources.landing import LandingZone
from quayside.streaming.autoload import ScheduledStream

DIR = "/landing/test/orders/"
T0 = dt.datetime(2026, 1, 1)


def _order(i, customer=None, amount=None, bad=None):
    customers = [11599, 256, 12111, 8827]
    statuses = ["CLOSED", "PENDING_PAYMENT", "COMPLETE", "CLOSED"]
    rec = {"order_id": i, "order_date": "2013-07-25 00:00:00.0", "customer_id": customers[(i - 1) % 4], "order_status": statuses[(i - 1) % 4]}
    if i == 9:
        rec["order_status"] = "COMPLETE"
    if customer is not None:
        rec["customer_id"] = customer
    if amount is not None:
        rec["order_amount"] = amount
    text = json.dumps(rec)
    if bad:
        text = text.replace('"customer_id": "COMPLETE"', '"customer_id": COMPLETE')
    return text


def landing(spark, mistyped=True):
    files = {
        1: [_order(i) for i in range(1, 5)],
        2: [_order(i) for i in range(5, 9)],
        3: [_order(i, amount=10 * (i - 4)) for i in range(5, 9)],
        4: [_order(9, customer="COMPLETE", amount=10, bad=not mistyped)] + [_order(i, amount=10 * (i - 8)) for i in range(10, 13)],
    }
    frows, lrows = [], []
    for fid, lines in files.items():
        landed = T0 + dt.timedelta(days=fid)
        size = sum(len(x.encode()) + 1 for x in lines)
        frows.append((fid, f"{DIR}file{fid}.json", f"file{fid}.json", DIR, "json", size, int(landed.timestamp() * 1000), landed))
        lrows += [(fid, n + 1, x) for n, x in enumerate(lines)]
    f = spark.createDataFrame(frows, "file_id BIGINT, path STRING, name STRING, source_dir STRING, file_format STRING, size BIGINT, modification_time BIGINT, landed_at TIMESTAMP_NTZ")
    lines = spark.createDataFrame(lrows, "file_id BIGINT, line_no INT, value STRING")
    return stored(f, lines)


def stored(files, lines):
    """The frames as tables, which a stream can read."""
    folder = new_workspace(files.sparkSession, "landing")
    files.write.parquet(f"{folder}/landing_files.parquet")
    lines.write.parquet(f"{folder}/landing_lines.parquet")
    return LandingZone.from_tables(files.sparkSession, folder)


class Crash(RuntimeError):
    pass


def crash(loads):
    """Ends a run after it has written its rows."""
    raise Crash("ended before the commit")


def runs(n=4):
    return [Run(k, T0 + dt.timedelta(days=k, hours=1)) for k in range(1, n + 1)]


def spec(name, load_kind="stream", mode="addNewColumns", merge=True, infer=True):
    return TargetSpec(
        target=name, target_uuid=f"id-{name}", source_dir=DIR, file_format="json", load_kind=load_kind,
        evolution_mode=mode if load_kind == "stream" else None, merge_schema=merge or None, infer_column_types=infer,
        declared_schema="order_id INT, order_date DATE, customer_id INT, order_status STRING" if load_kind == "batch" else None,
        select_list=("CAST(order_id AS INT) AS order_id", "CAST(order_date AS DATE) AS order_date", "CAST(customer_id AS INT) AS customer_id", "order_status", "order_amount")
        if load_kind == "batch" else None,
        properties=(("compression", "zstd"),), created_at=T0, description=None,
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_batch_load_takes_each_file_once(spark):
    ws = new_workspace(spark, "test")
    job = CopyInto(spark, spec("t.copy", "batch"), landing(spark, mistyped=False), ws)
    job.create()
    assert job.table().detail().first().numFiles == 0
    with pytest.raises(TableExistsError):
        job.create()
    out = job.run(runs())
    assert [(o.files, o.rows) for o in out] == [(1, 4)] * 4
    again = job.run(runs())
    assert [o.rows for o in again] == [0, 0, 0, 0]
    t = job.table()
    assert t.column_names == ["order_id", "order_date", "customer_id", "order_status"]
    got = rows(t.read())
    assert len(got) == 16
    assert (None, None, None, None) in got
    assert sum(1 for r in got if r[0] in (5, 6, 7, 8)) == 8
    assert job.ledger().count() == 4


def test_batch_crash_between_rows_and_ledger_loses_and_doubles_nothing(spark):
    ws = new_workspace(spark, "test")
    zone = landing(spark, mistyped=False)
    job = CopyInto(spark, spec("t.copy", "batch"), zone, ws)
    job.run(runs()[:1])
    with pytest.raises(Crash):
        CopyInto(spark, job.spec, zone, ws, before_commit=crash).run(runs()[1:2])
    assert job.table().read().count() == 4
    job.run(runs()[2:])
    assert job.table().read().count() == 16
    assert job.ledger().select("path").distinct().count() == job.ledger().count() == 4


def test_batch_cast_failure_loads_nothing(spark):
    ws = new_workspace(spark, "test")
    # A mistyped value that cannot be cast to INT.
    job = CopyInto(spark, spec("t.copy", "batch"), landing(spark, mistyped=True), ws)
    out = job.run(runs())
    assert [o.status for o in out] == ["ok", "ok", "ok", "failed"]
    assert job.table().read().count() == 12
    assert job.ledger().count() == 3


def test_stream_add_new_columns_widens_after_a_stop(spark):
    ws = new_workspace(spark, "test")
    job = ScheduledStream(spark, spec("t.evolving"), landing(spark), ws)
    out = job.run(runs(3))
    assert [o.status for o in out] == ["ok", "ok", "stopped"]
    out = job.run([Run(5, T0 + dt.timedelta(days=4, hours=2))])
    t = job.table()
    assert t.column_names == ["customer_id", "order_date", "order_id", "order_status", "_rescued_data", "order_amount"]
    df = t.read()
    assert df.count() == 16
    r9 = df.where("order_id = 9").first()
    assert r9.customer_id is None and r9.order_amount == 10
    assert json.loads(r9._rescued_data) == {"customer_id": "COMPLETE", "_file_path": f"{DIR}file4.json"}
    assert df.where("order_amount IS NULL").count() == 8


def test_stream_rescue_keeps_schema_and_rescues(spark):
    ws = new_workspace(spark, "test")
    job = ScheduledStream(spark, spec("t.rescued", mode="rescue"), landing(spark), ws)
    job.run(runs())
    df = job.table().read()
    assert df.columns == ["customer_id", "order_date", "order_id", "order_status", "_rescued_data"]
    payloads = [json.loads(r._rescued_data) for r in df.where("_rescued_data IS NOT NULL").collect()]
    assert len(payloads) == 8
    assert {"customer_id": "COMPLETE", "order_amount": 10, "_file_path": f"{DIR}file4.json"} in payloads


def test_stream_without_merge_halts_and_session_default_merges(spark):
    ws = new_workspace(spark, "test")
    job = ScheduledStream(spark, spec("t.stream", merge=False), landing(spark), ws)
    out = job.run(runs())
    assert [o.status for o in out] == ["ok", "ok", "stopped", "failed"]
    assert job.table().read().count() == 8
    ws2 = new_workspace(spark, "test")
    spark.conf.set(MERGE_SCHEMA_DEFAULT_CONF, "true")
    try:
        job2 = ScheduledStream(spark, spec("t.stream", merge=False), landing(spark), ws2)
        job2.run(runs())
        job2.run([Run(5, T0 + dt.timedelta(days=5))])
    finally:
        spark.conf.unset(MERGE_SCHEMA_DEFAULT_CONF)
    assert job2.table().read().count() == 16


def test_stream_crash_replays_the_same_batch(spark):
    ws = new_workspace(spark, "test")
    zone = landing(spark)
    job = ScheduledStream(spark, spec("t.resume", mode="rescue"), zone, ws)
    job.run(runs()[:1])
    with pytest.raises(StreamingQueryException, match="ended before the commit"):
        ScheduledStream(spark, job.spec, zone, ws, before_commit=crash).run(runs()[1:2])
    assert job.table().read().count() == 4
    job.run(runs()[2:])
    assert job.table().read().count() == 16


def test_checkpoint_belongs_to_one_table(spark):
    ws = new_workspace(spark, "test")
    a = ScheduledStream(spark, spec("t.a"), landing(spark), ws)
    a.run(runs(1))
    b = ScheduledStream(spark, spec("t.b"), landing(spark), ws, state_dir=a.checkpoint)
    with pytest.raises(CheckpointMismatchError, match="t.a"):
        b.run(runs(1))


def test_table_reopens_in_a_fresh_session(spark):
    ws = new_workspace(spark, "test")
    job = ScheduledStream(spark, spec("t.reopen", mode="rescue"), landing(spark), ws)
    job.run(runs())
    t = job.table()
    fresh = Table.open(spark.newSession(), t.location)
    assert fresh.meta.table_id == t.meta.table_id
    assert rows(fresh.read()) == rows(t.read())


def test_crash_while_replaying_a_stopped_batch_loses_nothing(spark):
    ws = new_workspace(spark, "test")
    zone = landing(spark)
    job = ScheduledStream(spark, spec("t.replayed"), zone, ws)
    # Run 3 stops on the new column; run 4 replays its load, takes file 4 and crashes.
    assert [o.status for o in job.run(runs(3))] == ["ok", "ok", "stopped"]
    with pytest.raises(StreamingQueryException, match="ended before the commit"):
        ScheduledStream(spark, job.spec, zone, ws, before_commit=crash).run(runs()[3:])
    assert job.table().read().count() == 8
    job.run([Run(5, T0 + dt.timedelta(days=5))])
    assert job.table().read().count() == 16


def test_rows_of_a_crashed_copy_stay_hidden_if_its_file_is_replaced(spark):
    ws = new_workspace(spark, "test")
    first = landing(spark, mistyped=False)
    CopyInto(spark, spec("t.replaced", "batch"), first, ws).run(runs(1))
    with pytest.raises(Crash):
        CopyInto(spark, spec("t.replaced", "batch"), first, ws, before_commit=crash).run(runs(2)[1:])
    # The path of file 2 lands again with a blank line only.
    columns = "file_id BIGINT, path STRING, name STRING, source_dir STRING, file_format STRING, size BIGINT, modification_time BIGINT, landed_at TIMESTAMP_NTZ"
    again = [(9, f"{DIR}file2.json", "file2.json", DIR, "json", 1, 0, T0 + dt.timedelta(days=2, hours=2))]
    files = first.files.where("file_id <= 2").union(spark.createDataFrame(again, columns))
    lines = first.lines.union(spark.createDataFrame([(9, 1, "")], "file_id BIGINT, line_no INT, value STRING"))
    job = CopyInto(spark, spec("t.replaced", "batch"), LandingZone(files, lines), ws)
    job.run([Run(3, T0 + dt.timedelta(days=3))])
    assert job.table().read().count() == 4


def test_select_list_with_many_absent_fields(spark):
    base = spec("t.absent", "batch")
    wide = TargetSpec(**{**base.__dict__, "select_list": (*base.select_list, *[f"absent_{i}" for i in range(100)])})
    job = CopyInto(spark, wide, landing(spark, mistyped=False), new_workspace(spark, "test"))
    job.run(runs(1))
    assert job.table().read().count() == 4


def test_first_batch_without_an_object_loads_alike_run_by_run(spark):
    base = landing(spark)
    # The first file holds no object, only a bare word and a blank line.
    odd = spark.createDataFrame([(1, 1, "guest"), (1, 2, "")], "file_id BIGINT, line_no INT, value STRING")
    zone = stored(base.files, base.lines.where("file_id <> 1").union(odd))
    together = ScheduledStream(spark, spec("t.together", mode="rescue"), zone, new_workspace(spark, "test"))
    together.run(runs(3))
    apart = ScheduledStream(spark, spec("t.apart", mode="rescue"), zone, new_workspace(spark, "test"))
    for run in runs(3):
        apart.run([run])
    assert apart.table().columns == together.table().columns
    assert rows(apart.table().read()) == rows(together.table().read())
    assert apart.table().read().where("_rescued_data like '%guest%' and order_id is null").count() == 1


def test_a_stream_without_evolution_keeps_rows_that_come_before_any_column(spark):
    base = landing(spark)
    odd = spark.createDataFrame([(1, 1, "guest"), (1, 2, "[]"), (1, 3, "")], "file_id BIGINT, line_no INT, value STRING")
    zone = stored(base.files, base.lines.where("file_id <> 1").union(odd))
    job = ScheduledStream(spark, spec("t.frozen", mode="none"), zone, new_workspace(spark, "test"))
    job.run(runs(1))
    assert job.table().column_names == [] and job.table().read().count() == 2
    out = job.run(runs(4)[1:])
    assert [o.status for o in out] == ["ok", "failed", "failed"]
    assert job.table().read().count() == 6
    assert job.table().read().where("order_id is null").count() == 2


def test_rewritten_paths_replace_their_rows(spark):
    columns = "file_id BIGINT, path STRING, name STRING, source_dir STRING, file_format STRING, size BIGINT, modification_time BIGINT, landed_at TIMESTAMP_NTZ"
    # Made-up versions of two paths: 1 is replaced by 3, which holds a bad value, and then by 4; 2 is emptied by 5.
    contents = {1: (1, "a", ["1", "2"]), 2: (1, "b", ["3"]), 3: (2, "a", ["4", '"x"']), 4: (3, "a", ["5", "5", "6"]), 5: (4, "b", [])}
    files = [(i, f"{DIR}{name}.json", f"{name}.json", DIR, "json", 9, 0, T0 + dt.timedelta(days=day)) for i, (day, name, _) in contents.items()]
    lines = [(i, n, f'{{"order_id": {v}}}') for i, (_, _, values) in contents.items() for n, v in enumerate(values)]
    zone = LandingZone(spark.createDataFrame(files, columns), spark.createDataFrame(lines, "file_id BIGINT, line_no INT, value STRING"))
    ws, kind = new_workspace(spark, "test"), spec("t.latest", "batch")
    job = CopyInto(spark, kind, zone, ws, replace_rewritten=True)
    found = lambda: sorted((r.order_id, r.file_id) for r in job.read().collect())
    assert [o.status for o in job.run(runs(2))] == ["ok", "failed"]
    assert found() == [(1, 1), (2, 1), (3, 2)]
    with pytest.raises(Crash):
        CopyInto(spark, kind, zone, ws, replace_rewritten=True, before_commit=crash).run(runs()[2:3])
    assert found() == [(1, 1), (2, 1), (3, 2)]
    assert [o.status for o in job.run(runs()[2:])] == ["ok", "ok"]
    assert found() == [(5, 4), (5, 4), (6, 4)]
    together = CopyInto(spark, kind, zone, new_workspace(spark, "test"), replace_rewritten=True)
    assert [o.status for o in together.run(runs())] == ["ok", "failed", "ok", "ok"]
    assert sorted((r.order_id, r.file_id) for r in together.read().collect()) == found()


def test_loads_that_are_not_committed_are_not_read(spark):
    job = CopyInto(spark, spec("t.pruned", "batch"), landing(spark, mistyped=False), new_workspace(spark, "test"))
    job.run(runs())
    plan = job.table().read()._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan
