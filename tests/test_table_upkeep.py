"""Compacted and restored tables against the same tables left alone."""

import datetime as dt
from collections import Counter

import pytest

from quayside import reports
from quayside.operators.tables import LOAD_ID, Table
from quayside.session import new_workspace

DAY = dt.datetime(2024, 1, 1)


def _load(table, load, values):
    rows = table.spark.createDataFrame([(v, load) for v in values], f"n INT, {LOAD_ID} INT")
    table.write_loads(rows.coalesce(1))
    table.commit([(load, load, load, len(values), DAY + dt.timedelta(days=load))])


def _stop(partitions):
    raise RuntimeError("stopped for the test")


@pytest.fixture
def table(spark):
    t = Table.create(spark, f"{new_workspace(spark, 'test')}/t", "t", [("n", "int")])
    for load, values in enumerate([[1, 1, None], [2], [], [3, 4]]):
        _load(t, load, values)
    return t


def test_compaction_keeps_rows_loads_and_commits(table):
    before, commits = Counter(map(tuple, table.read(with_load_id=True).collect())), table.commits().count()
    with pytest.raises(RuntimeError, match="stopped"):
        table.compact(before_commit=_stop)
    assert Counter(map(tuple, table.read(with_load_id=True).collect())) == before
    for _ in range(2):
        table.compact()
        assert table.data_files().count() == 1
        assert Counter(map(tuple, table.read(with_load_id=True).collect())) == before
    assert table.commits().count() == commits and table.is_committed(1) and table.next_load_id() == 4
    table.widen([("m", "string")])
    _load(table, 4, [5])
    assert table.data_files().count() == 2
    table.compact()
    assert table.data_files().count() == 1
    assert Counter((r.n, r.m) for r in table.read().collect()) == Counter([(n, None) for n in (1, 1, None, 2, 3, 4, 5)])


def test_large_tables_merge_only_small_files(table, monkeypatch):
    small = {f.path for f in table.data_files().collect()}
    _load(table, 4, list(range(5000)))
    large = {f.path: f.length for f in table.data_files().collect() if f.path not in small}
    monkeypatch.setattr("quayside.operators.tables.MERGED_FILE_BYTES", sum(large.values()) + 1)
    rows = table.read().count()
    table.compact()
    left = {f.path for f in table.data_files().collect()}
    assert len(left) == 2 and left > large.keys() and table.read().count() == rows


def test_restore_splits_what_was_merged_since(table):
    table.restore(DAY + dt.timedelta(days=9))
    table.compact()
    _load(table, 4, [5])
    table.compact()
    table.restore(DAY + dt.timedelta(days=4))
    assert table.data_files().count() == 1 and table.read().count() == 6
    table.restore(DAY + dt.timedelta(days=1))
    assert [(r[LOAD_ID], r.n) for r in table.read(with_load_id=True).dropna().collect()] == [(0, 1), (0, 1)]
    assert table.next_load_id() == 5
    _load(table, 5, [6])
    table.compact()
    assert sorted(r.n for r in table.read().dropna().collect()) == [1, 1, 6] and table.data_files().count() == 1
    table.restore(DAY)
    table.compact()
    assert table.read().isEmpty() and table.data_files().isEmpty()


def test_restored_batch_table_loads_the_undone_files_again(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = reports.copy_restore_and_reload(spark, data_dir).collect()
    ws = reports.loaded_workspace(spark, data_dir, "retail.orders_copy")
    commits = {r.load_id: r.committed_at for r in ws.table("retail.orders_copy").commits().collect()}
    loaded = ws.table("retail.orders_copy").read(with_load_id=True).collect()
    kept = Counter(tuple(r)[:4] for r in loaded if commits[r[LOAD_ID]] < reports.BAD_LOAD)
    assert Counter(tuple(r)[:4] for r in got if not r.reloaded) == kept
    # The undone paths load in their latest versions.
    files = ws.landing.folder_files(reports.BATCH_FOLDER).collect()
    before = {r.path for r in ws.job("retail.orders_copy").ledger().collect() if r.loaded_at < reports.BAD_LOAD}
    latest = {f.path: f.file_id for f in sorted(files, key=lambda f: (f.landed_at, f.file_id)) if f.path not in before}
    lines = spark.read.parquet(f"{data_dir}/landing_lines.parquet").collect()
    assert sum(r.reloaded for r in got) == sum(1 for r in lines if r.file_id in set(latest.values()) and r.value.strip())


def test_compacted_targets_equal_the_plain_ones(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = {r.target: tuple(r)[1:] for r in reports.table_compaction(spark, data_dir).collect()}
    ws = reports.loaded_workspace(spark, data_dir)
    expected = {}
    for target in got:
        rows = ws.read(target).toPandas()
        rescued = int(rows["_rescued_data"].notna().sum()) if "_rescued_data" in rows else 0
        expected[target] = (len(rows), rows["order_id"].nunique(), rescued, 1)
    assert got == expected and set(got) == {t.target for t in ws.targets}
