"""A real Structured Streaming query over a folder: stop on a new column, widen on restart."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from quayside import reports
from quayside.operators.tables import LOAD_ID, Table
from quayside.session import new_workspace
from quayside.streaming import autoload
from quayside.streaming.autoload import ScheduledStream, start_stream
from test_goldens import DIR, T0, runs, spec, stored


def _write(folder, name, records):
    with open(os.path.join(folder, name), "w") as f:
        for r in records:
            f.write((r if isinstance(r, str) else json.dumps(r)) + "\n")


def test_stream_stops_on_new_column_then_widens(spark):
    root = tempfile.mkdtemp(prefix="run-stream-")
    src = os.path.join(root, "in")
    os.makedirs(src)
    # Made-up order records for the test.
    _write(src, "file1.json", [{"order_id": i, "customer_id": i * 10, "order_status": "OK"} for i in range(1, 5)] + ["guest"])
    kw = dict(table_name="t.orders", table_location=os.path.join(root, "table"), checkpoint=os.path.join(root, "ckpt"), merge_schema=True)
    q = start_stream(spark, src, **kw)
    q.awaitTermination(120)
    t = Table.open(spark, kw["table_location"])
    assert t.column_names == ["customer_id", "order_id", "order_status", "_rescued_data"]
    assert t.read().count() == 5
    _write(src, "file2.json", [{"order_id": 5, "customer_id": "guest", "order_status": "OK", "order_amount": 7}])
    q = start_stream(spark, src, **kw)
    with pytest.raises(StreamingQueryException, match="order_amount"):
        q.awaitTermination(120)
    q = start_stream(spark, src, **kw)
    q.awaitTermination(120)
    t = Table.open(spark, kw["table_location"])
    assert t.column_names[-1] == "order_amount"
    df = t.read()
    assert df.count() == 6
    r = df.where("order_id = 5").first()
    assert r.customer_id is None and r.order_amount == 7
    assert json.loads(r._rescued_data)["customer_id"] == "guest"


def _landed(spark, folder, contents):
    """One file of made-up lines for each day."""
    files = [(i, f"{folder}{i}.json", f"{i}.json", folder, "json", sum(len(x) + 1 for x in lines), 0, T0 + dt.timedelta(days=i)) for i, lines in enumerate(contents, 1)]
    schema = "file_id BIGINT, path STRING, name STRING, source_dir STRING, file_format STRING, size BIGINT, modification_time BIGINT, landed_at TIMESTAMP_NTZ"
    lines = [(i, n, x) for i, own in enumerate(contents, 1) for n, x in enumerate(own, 1)]
    return stored(spark.createDataFrame(files, schema), spark.createDataFrame(lines, "file_id BIGINT, line_no INT, value STRING"))


def test_files_far_behind_a_stop_are_not_parsed(spark, monkeypatch):
    monkeypatch.setattr(autoload, "STRETCH_BYTES", 1)
    narrow = '{"order_id": 1, "order_status": "A made-up order with a long status, for the test"}'
    landing = _landed(spark, DIR, [[narrow], [narrow[:-1] + ', "order_amount": 5}']] + [[narrow]] * 6)
    job = ScheduledStream(spark, spec("t.strict", mode="failOnNewColumns"), landing, new_workspace(spark, "test"))
    assert [(o.status, o.rows) for o in job.run(runs(8))] == [("ok", 1)] + [("failed", 0)] * 7
    counted = spark.read.parquet(f"{job.state.root}/keys").select(LOAD_ID).distinct().collect()
    assert {r[LOAD_ID] for r in counted} == {0, 1}


def test_a_stream_stopped_by_its_first_load_has_no_orders(spark, data_root):
    folder = _landed(spark, reports.JSON_FOLDER, [['{"order_id": 1, "_rescued_data": "x"}']]).folder
    for table in ("ingest_targets", "ingest_runs"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").where("target = 'retail.orders_frozen'").write.parquet(f"{folder}/{table}.parquet")
    assert [tuple(r) for r in reports.approx_distinct_orders(spark, folder).collect()] == [("retail.orders_frozen", 0.0)]
