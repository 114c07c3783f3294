"""Retried batch loads against a plain-Python reading of the same files and runs."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

from quayside import reports


class WillNotCast(ValueError):
    pass


def _whole(v):
    if v is None:
        return None
    if isinstance(v, bool) or not re.fullmatch(r"[+-]?\d+", str(v)) or not -(2**31) <= int(v) < 2**31:
        raise WillNotCast(v)
    return int(v)


def _day(v):
    try:
        return None if v is None else dt.date.fromisoformat(str(v)[:10])
    except ValueError:
        raise WillNotCast(v) from None


def _row(line):
    try:
        pairs = json.loads(line, object_pairs_hook=list)
    except ValueError:
        return (None,) * 4
    if not line.strip().startswith("{") or len({k for k, _ in pairs}) < len(pairs):
        return (None,) * 4
    r = dict(pairs)
    return _whole(r.get("order_id")), _day(r.get("order_date")), _whole(r.get("customer_id")), r.get("order_status")


def test_failed_runs_wait_for_corrected_files(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet").collect()
    lines = defaultdict(list)
    for r in read("partner_lines"):
        lines[r.file_id].append(r.value)
    files, loaded, expected = read("partner_files"), set(), Counter()
    for run in sorted((r for r in read("ingest_runs") if r.target == "retail.orders_copy"), key=lambda r: r.started_at):
        latest = {}
        for f in sorted((f for f in files if f.landed_at <= run.started_at and f.path not in loaded), key=lambda f: (f.landed_at, f.file_id)):
            latest[f.path] = f.file_id
        try:
            rows = [(*_row(v), run.run_id) for i in latest.values() for v in lines[i] if v.strip()]
        except WillNotCast:
            continue
        loaded |= latest.keys()
        expected.update(rows)
    assert Counter(map(tuple, reports.copy_retry_after_cast_failure(spark, data_dir).collect())) == expected
