"""Loads by path, a stored schema, promoted columns and newest records, against plain-Python readings."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quayside import reports
from quayside.config import Run
from quayside.functions import json_lines as J
from quayside.operators.ingest import CopyInto
from quayside.session import new_workspace
from quayside.sources.landing import LandingZone
from test_goldens import T0, spec


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def _landed(spark, data_dir, folder):
    """Files of a folder in landing order, and every file's lines."""
    lines = defaultdict(list)
    for r in spark.read.parquet(f"{data_dir}/landing_lines.parquet").orderBy("file_id", "line_no").collect():
        lines[r.file_id].append((r.line_no, r.value))
    files = [f for f in spark.read.parquet(f"{data_dir}/landing_files.parquet").collect() if f.source_dir == folder]
    return sorted(files, key=lambda f: (f.landed_at, f.file_id)), lines


def _object(line):
    """The line's object, or None if it is not exactly one with distinct keys."""
    try:
        pairs = json.loads(line, object_pairs_hook=lambda p: ("object", p))
    except ValueError:
        return None
    if not isinstance(pairs, tuple) or len({k for k, _ in pairs[1]}) < len(pairs[1]):
        return None
    return json.loads(line)


def test_real_files_load_once_however_they_are_named(spark, tmp_path):
    # Made-up orders for the test.
    for month, n in (("01", 2), ("02", 3)):
        (tmp_path / month).mkdir()
        (tmp_path / month / "orders.json").write_text("".join(f'{{"order_id": {i}, "order_status": "NEW"}}\n' for i in range(n)))
    job = CopyInto(spark, spec("t.by_path", "batch"), LandingZone.from_directory(spark, str(tmp_path)), new_workspace(spark, "test"))
    now = T0.replace(year=T0.year + 100)
    named = [f"{tmp_path}/01/orders.json", f"{tmp_path}/01/orders.json", f"{tmp_path}/02/", f"{tmp_path}/"]
    assert [job.load_path(path, Run(i, now)).rows for i, path in enumerate(named)] == [2, 0, 3, 0]
    assert job.table().read().count() == 5


def test_copy_from_path_names_the_load_of_every_row(spark, data_dir):
    files, lines = _landed(spark, data_dir, reports.BATCH_FOLDER)
    latest = {f.path: f.file_id for f in files}
    expected = Counter()
    for path, file_id in latest.items():
        month = path[: len(reports.BATCH_FOLDER) + len("2024/01/")]
        expected[path if path == min(latest) else month] += sum(1 for _, v in lines[file_id] if v.strip())
    got = {r.loaded_from: r["count"] for r in reports.copy_from_path(spark, data_dir).groupBy("loaded_from").count().collect()}
    assert got == {k: n for k, n in expected.items() if n}


def test_rebuilt_table_keeps_the_first_schema(spark, data_dir):
    rebuilt = reports.rebuild_with_stored_schema(spark, data_dir)
    files, lines = _landed(spark, data_dir, reports.JSON_FOLDER)
    versions = Counter(f.path for f in files)
    assert rebuilt.count() == sum(1 for f in {f.path: f for f in files}.values() for _, v in lines[f.file_id] if v.strip())
    # Paths that landed once give the same rows as the scheduled stream.
    if max(versions.values()) == 1:
        assert Counter(map(tuple, rebuilt.collect())) == Counter(map(tuple, reports.stream_rescue(spark, data_dir).collect()))
    widest = reports.stream_backfill(spark, data_dir)
    filled = lambda df: {c for c in df.columns if df.where(F.col(c).isNotNull()).limit(1).count()}
    assert filled(rebuilt) < filled(widest)


def _text(value, kind):
    """A payload's value as the text of a column of ``kind``; None if it does not fit."""
    if value is None or kind is not str and type(value) is not kind and (kind, type(value)) != (float, int):
        return None
    return value if isinstance(value, str) else str(float(value)) if kind is float else json.dumps(value, separators=(",", ":"))


def _kind(values):
    found = {type(v) for v in values if v is not None}
    return next((kind for kind, types in ((int, {int}), (float, {int, float}), (bool, {bool})) if found and found <= types), str)


def test_promoted_keys_fill_the_wider_table(spark, data_dir):
    narrow = reports.stream_rescue(spark, data_dir).collect()
    payloads = [json.loads(r[J.RESCUE_COLUMN] or "{}") for r in narrow]
    existing = set(reports.landing_table(spark, data_dir, "retail.orders_rescued").column_names)
    keys = {k for p in payloads for k in p}
    new = {k for k in keys - existing if k[0] != "_" and (k == k.lower() or k.lower() not in keys | existing)}
    kinds = {k: _kind([p.get(k) for p in payloads]) for k in new}
    expected = Counter()
    for r, p in zip(narrow, payloads):
        values = {k: _text(p.get(k), kinds[k]) for k in new}
        left = {k: v for k, v in p.items() if k not in new or (v is not None and values[k] is None)}
        left = json.dumps(left, sort_keys=True) if left.keys() - {"_file_path"} else None
        expected[tuple(left if c == J.RESCUE_COLUMN else values.get(c, r[c]) for c in r.__fields__)] += 1
    got = Counter()
    for r in reports.promote_rescued_columns(spark, data_dir).collect():
        left = r[J.RESCUE_COLUMN] and json.dumps(json.loads(r[J.RESCUE_COLUMN]), sort_keys=True)
        got[tuple(left if c == J.RESCUE_COLUMN else r[c] for c in r.__fields__)] += 1
    assert new and got == expected
    assert Counter(reports.stream_rescue(spark, data_dir).collect()) == Counter(narrow)


def test_newest_record_of_each_order(spark, data_dir):
    files, lines = _landed(spark, data_dir, reports.JSON_FOLDER)
    expected = {}
    for f in files:
        for line_no, value in lines[f.file_id]:
            order = _object(value) or {}
            if type(order.get("order_id")) is int:
                expected[order["order_id"]] = (f.file_id, line_no, order.get("order_status"))
    rows = reports.orders_current(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {r.order_id: (r.file_id, r.line_no, r.order_status) for r in rows} == expected
