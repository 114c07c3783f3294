"""CSV lines bound to their file's header, and the CSV stream against Python's own CSV reader."""

import csv

from pyspark.sql import functions as F

from quayside import reports
from quayside.functions import csv_lines as C
from quayside.functions import json_lines as J


def test_odd_headers_and_fields(spark):
    # Made-up lines: an empty and a repeated name, extra fields, an open quote and a number beyond 64 bits.
    lines = [
        (1, 1, " "), (1, 2, "a, b\t,,a,c"), (1, 3, '1,"x, ""y""",3,4,5,6'), (1, 4, ',"",,"open'),
        (2, 1, '"q""r",z'), (2, 2, "99999999999999999999,7"),
    ]
    parsed = C.with_parsed_lines(spark.createDataFrame(lines, "file_id INT, line_no INT, value STRING"))
    found = {(r.file_id, r.line_no): r._obj for r in parsed.where(F.col("_kind") == J.OBJECT).collect()}
    assert found == {
        (1, 3): {"a": "1", "b": 'x, "y"', "_c2": "3", "_c3": "4", "c": "5", "_c5": "6"},
        (1, 4): {"a": None, "b": None, "_c2": None, "_c3": '"open', "c": None},
        (2, 2): {'q"r': "99999999999999999999", "z": "7"},
    }
    kinds = parsed.where("line_no = 2 and file_id = 2").select(C.value_kind(F.col("_obj").getItem('q"r')).alias("k"))
    assert kinds.first().k == J.DOUBLE


def test_csv_stream_holds_every_record(spark, data_root):
    folder = f"{data_root}/sf0.001"
    files = spark.read.parquet(f"{folder}/landing_files.parquet").where(F.col("source_dir") == reports.CSV_FOLDER).collect()
    runs = spark.read.parquet(f"{folder}/ingest_runs.parquet").where("target = 'retail.orders_csv'").collect()
    lines = {}
    for r in spark.read.parquet(f"{folder}/landing_lines.parquet").orderBy("file_id", "line_no").collect():
        lines.setdefault(r.file_id, []).append(r.value)
    taken = {}
    for run in sorted(runs, key=lambda r: r.started_at):
        there = {}
        for f in sorted(files, key=lambda f: (f.landed_at, f.file_id)):
            if f.landed_at <= run.started_at and f.path not in taken:
                there[f.path] = f.file_id
        taken |= there
    names = ["order_id", "order_date", "order_status"]
    expected = []
    for file_id in taken.values():
        rows = list(csv.reader(x for x in lines.get(file_id, []) if x.strip()))
        for row in rows[1:]:
            record = dict(zip([n.strip() for n in rows[0]], row))
            expected.append(tuple(record.get(n) or None for n in names))
    found = [tuple(r) for r in reports.stream_csv(spark, folder).select(*names).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_drift_report_names_the_new_columns(spark, data_root):
    rows = reports.schema_drift_report(spark, f"{data_root}/sf0.001").orderBy("run_id").collect()
    assert "order_id BIGINT" in rows[0].new_columns
    assert "order_amount" in " ".join(c for r in rows[1:] for c in r.new_columns)
    assert all(r.files > 0 and r.new_columns == sorted(r.new_columns) for r in rows)
