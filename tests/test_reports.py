"""Landing reports against SQL run by DuckDB over the same tables."""

import duckdb
import pandas as pd
import pytest

from quayside import reports


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in ("landing_files", "landing_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _same(spark_df, duck_df, key):
    a = spark_df.toPandas().sort_values(key).reset_index(drop=True)
    b = duck_df[a.columns].sort_values(key).reset_index(drop=True)
    for c in a.columns:
        left, right = a[c], b[c]
        if pd.api.types.is_datetime64_any_dtype(right) or c == "day":
            left, right = pd.to_datetime(left), pd.to_datetime(right)
        assert list(left.astype(str)) == list(right.astype(str)), c


def test_duplicate_content_matches_brute_force(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {(r.file_id, r.original_file_id, r.same_folder) for r in reports.duplicate_file_content(spark, d).collect()}
    files = pd.read_parquet(f"{d}/landing_files.parquet")
    lines = pd.read_parquet(f"{d}/landing_lines.parquet").sort_values(["file_id", "line_no"])
    content = lines.groupby("file_id")["value"].apply(tuple)
    files = files[files.file_id.isin(content.index)].sort_values(["landed_at", "file_id"])
    first, want = {}, set()
    for r in files.itertuples():
        c = content[r.file_id]
        if c in first:
            o = first[c]
            want.add((r.file_id, o.file_id, o.source_dir == r.source_dir))
        else:
            first[c] = r
    assert got == want


def test_line_quantiles_within_tolerance(spark, data_root):
    d = f"{data_root}/sf0.01"
    res = {r.source_dir: r for r in reports.approx_line_length_quantiles(spark, d).collect()}
    files = pd.read_parquet(f"{d}/landing_files.parquet")[["file_id", "source_dir"]]
    lines = pd.read_parquet(f"{d}/landing_lines.parquet").merge(files, on="file_id")
    lines = lines[lines.value.str.strip() != ""]
    import math

    for folder, g in lines.groupby("source_dir"):
        lens = sorted(len(v.encode()) for v in g.value)
        n = len(lens)
        r = res[folder]
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(lens) if v == got]
            assert any(abs(i - target) <= 0.01 * n for i in ok)
