"""Rows passed on to a clean table, against a plain-Python reading of the source table."""

import datetime as dt
import json
import re
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from quayside import reports
from quayside.operators.tables import LOAD_ID, Table
from quayside.session import new_workspace
from quayside.streaming.cleaned import pass_on

TYPES = {"order_id": "int", "order_date": "date", "customer_id": "int", "order_status": "string"}


def _cast(text, dtype):
    if dtype == "int":
        return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31 else None
    if dtype == "date":
        try:
            return dt.date.fromisoformat(text[:10]) if re.match(r"\d{4}-\d\d-\d\d", text) else None
        except ValueError:
            return None
    return text


def _expected(row):
    payload = json.loads(row.get("_rescued_data") or "{}", parse_float=str)
    values, failed = [], []
    for name, dtype in TYPES.items():
        found = row[name] if row.get(name) is not None else payload.get(name)
        text = found if found is None or isinstance(found, str) else json.dumps(found, separators=(",", ":"))
        values.append(None if text is None else _cast(text, dtype))
        if text is not None and values[-1] is None:
            failed.append(name)
    return (*values, "_corrupt_record" if "_corrupt_record" in payload else ",".join(failed) or None)


def _stop(loads):
    raise RuntimeError("stopped for the test")


def test_each_row_passes_once_through_stops_widening_and_compaction(spark):
    root = new_workspace(spark, "test")
    source = Table.create(spark, f"{root}/source", "source", [("order_id", "bigint"), ("_rescued_data", "string")])
    accepted, quarantine = f"{root}/accepted", f"{root}/quarantine"

    def load(number, rows, columns):
        source.write_loads(spark.createDataFrame([(*r, number) for r in rows], f"{columns}, {LOAD_ID} INT"))
        source.commit([(number, number, number, len(rows), dt.datetime(2024, 1, 1 + number))])

    def run(**hook):
        pass_on(source, TYPES, accepted, quarantine, f"{root}/checkpoint", **hook).awaitTermination()

    run()
    assert Table.open(spark, accepted).read().isEmpty()
    # Made-up orders for the test, some deliberately with values that will not cast.
    load(0, [(1, None), (1, None), (2**40, '{"customer_id":"x1","order_status":7}'), (None, '{"order_id":"12","order_date":"2024-02-30"}'), (None, '{"_corrupt_record":"{"}')], "order_id BIGINT, _rescued_data STRING")
    with pytest.raises(StreamingQueryException, match="stopped"):
        run(before_commit=_stop)
    run()
    source.widen([("order_date", "string")])
    load(1, [(3, None, "2024-02-29T10:00"), (None, None, None)], "order_id BIGINT, _rescued_data STRING, order_date STRING")
    source.compact()
    run()
    run()
    day = dt.date(2024, 2, 29)
    assert Counter(map(tuple, Table.open(spark, accepted).read().collect())) == Counter([(1, None, None, None)] * 2 + [(3, day, None, None), (None,) * 4])
    rejected = {(r.order_id, r.order_status, r.rejected) for r in Table.open(spark, quarantine).read().collect()}
    assert rejected == {(None, "7", "order_id,customer_id"), (12, None, "order_date"), (None, None, "_corrupt_record")}


def test_silver_orders_equal_a_plain_reading(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    source = reports.loaded_workspace(spark, data_dir, "retail.orders_evolving").read("retail.orders_evolving").collect()
    got = Counter(map(tuple, reports.orders_silver(spark, data_dir).collect()))
    assert got == Counter(_expected(r.asDict()) for r in source)
    assert {r[4] for r in got} > {None, "_corrupt_record"}
