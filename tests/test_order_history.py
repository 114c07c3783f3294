"""Status histories and daily sales against plain-Python readings."""

import csv
import datetime as dt
import json
from collections import defaultdict
from itertools import groupby

from quayside import reports


def _pairs(value):
    try:
        pairs = json.loads(value, object_pairs_hook=lambda p: ("object", p))
    except ValueError:
        return None
    ok = isinstance(pairs, tuple) and len({k for k, _ in pairs[1]}) == len(pairs[1])
    return dict(pairs[1]) if ok else None


def _records(file, lines):
    header = None
    for line_no, value in lines:
        if file.file_format == "json":
            record = _pairs(value) or {}
            order = record.get("order_id") if type(record.get("order_id")) is int else None
        elif not value.strip():
            continue
        elif header is None:
            header = [h.strip() for h in next(csv.reader([value]))]
            continue
        else:
            record = dict(zip(header, next(csv.reader([value]))))
            order = int(record["order_id"]) if record.get("order_id", "").strip().isdigit() else None
        status = record.get("order_status")
        if order is not None and isinstance(status, str) and status:
            yield order, (file.landed_at, file.file_id, line_no), status, file.source_dir


def test_history_of_every_order(spark, data_root):
    data_dir, records = f"{data_root}/sf0.001", defaultdict(list)
    for name in ("landing", "partner"):
        lines = defaultdict(list)
        for r in spark.read.parquet(f"{data_dir}/{name}_lines.parquet").orderBy("file_id", "line_no").collect():
            lines[r.file_id].append((r.line_no, r.value))
        for file in spark.read.parquet(f"{data_dir}/{name}_files.parquet").collect():
            for order, *record in _records(file, lines[file.file_id]):
                records[order].append(record)
    expected = set()
    for order, found in records.items():
        spells = [list(g) for _, g in groupby(sorted(found), key=lambda r: r[1])]
        for n, spell in enumerate(spells):
            ends = spells[n + 1][0][0][0] if n + 1 < len(spells) else None
            expected.add((order, n + 1, spell[0][1], spell[0][0][0], ends, len(spell), spell[0][2]))
    rows = [tuple(r) for r in reports.order_status_history(spark, data_dir).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def _day(text):
    try:
        return dt.date.fromisoformat((text or "")[:10])
    except ValueError:
        return None


def test_sales_count_each_order_once(spark, data_root):
    data_dir, sales = f"{data_root}/sf0.001", defaultdict(list)
    for r in reports.orders_current(spark, data_dir).collect():
        rest = json.loads(r["_rescued_data"] or "{}")
        channel, amount = rest.get("channel"), rest.get("order_amount")
        number = amount if isinstance(amount, (int, float)) and not isinstance(amount, bool) else 0
        sales[_day(r.order_date), channel if isinstance(channel, str) else None].append((r.customer_id, number))
    expected = {k: (len(v), len({c for c, _ in v} - {None}), float(sum(a for _, a in v))) for k, v in sales.items()}
    got = {(r.order_day, r.channel): (r.orders, r.customers, r.amount) for r in reports.sales_by_day(spark, data_dir).collect()}
    assert len(got) > 10 and got.keys() == expected.keys()
    assert all(got[k][:2] == expected[k][:2] and abs(got[k][2] - expected[k][2]) < 1e-6 for k in got)
