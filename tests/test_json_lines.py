"""Line classification, typing and rescue, checked against a plain-Python reading of the same lines."""

import json

from pyspark.sql import functions as F

from quayside.functions import json_lines as J

# Made-up order lines for the test, including odd ones: duplicate keys,
# non-objects, cut-off text, padding, reserved key names and mixed case.
LINES = [
    '{"order_id": 1, "order_date": "2026-01-01 00:00:00.0", "customer_id": 7, "order_status": "OK"}',
    '{"order_id": 2, "customer_id": "guest", "_file_path": 3, "Customer_ID": 4, "extra": null}',
    '{"order_id": 3, "order_id": 4}',
    "[1]",
    "3",
    "null",
    "{}",
    '{"order_id": 5, "cust',
    "guest",
    "   ",
    '  {"order_id": 6, "customer_id": 1.5}\r',
    '{"order_id": 7, "customer_id": true, "order_status": 12}',
    '{"order_id": 3000000000, "customer_id": "12", "order_status": {"a": 1}}',
]
COLUMNS = {"customer_id": J.BIGINT, "order_date": J.STRING, "order_id": J.BIGINT, "order_status": J.STRING}


def _pairs(text):
    return json.loads(text, object_pairs_hook=lambda p: ("obj", p))


def brute_kind(line):
    t = line.strip()
    if not t:
        return J.BLANK
    try:
        v = _pairs(t)
    except ValueError:
        return J.NOT_JSON
    if not (isinstance(v, tuple) and v[0] == "obj"):
        return J.NOT_OBJECT
    keys = [k for k, _ in v[1]]
    return J.OBJECT if len(keys) == len(set(keys)) else J.DUPLICATE_KEY


def brute_fits(value, dtype):
    if dtype == J.BIGINT:
        return isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63
    return True


def brute_row(line, path):
    kind = brute_kind(line)
    if kind == J.BLANK:
        return None
    if kind != J.OBJECT:
        return {c: None for c in COLUMNS}, {"_corrupt_record": line, "_file_path": path}
    obj = json.loads(line.strip())
    row, rescued = {}, {}
    for c, t in COLUMNS.items():
        v = obj.get(c)
        if v is None:
            row[c] = None
        elif brute_fits(v, t):
            row[c] = v if t == J.BIGINT else (v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
        else:
            row[c] = None
    for k, v in obj.items():
        if k not in COLUMNS or (v is not None and not brute_fits(v, COLUMNS[k])):
            rescued[("_" + k) if k.startswith("_") else k] = v
    return row, (dict(rescued, _file_path=path) if rescued else None)


def test_kinds_typing_and_rescue_match_brute_force(spark):
    path = "/landing/made up/a.json"
    df = spark.createDataFrame([(i, line, path) for i, line in enumerate(LINES)], "n INT, value STRING, path STRING")
    p = J.with_parsed_lines(df)
    out = p.select(
        "n", "value", "_kind", *J.typed_columns(F.col("_obj"), COLUMNS),
        J.rescue_payload(F.col("value"), F.col("_obj"), F.col("_kind"), F.col("path"), COLUMNS).alias("r"),
    ).orderBy("n").collect()
    for r in out:
        assert r["_kind"] == brute_kind(r["value"]), r["value"]
        expected = brute_row(r["value"], path)
        if expected is None:
            continue
        row, rescued = expected
        for c in COLUMNS:
            assert r[c] == row[c], (r["value"], c)
        assert (json.loads(r["r"]) if r["r"] else None) == rescued, r["value"]


def test_payload_keeps_input_order_and_escapes_reserved_keys(spark):
    df = spark.createDataFrame([('{"zeta": 1, "_load_id": 2, "alpha": "x"}', "p")], "value STRING, path STRING")
    p = J.with_parsed_lines(df)
    r = p.select(J.rescue_payload(F.col("value"), F.col("_obj"), F.col("_kind"), F.col("path"), {"alpha": J.STRING}).alias("r")).first().r
    assert r == '{"zeta":1,"__load_id":2,"_file_path":"p"}'


def test_parse_runs_once_per_line(spark):
    df = spark.createDataFrame([(LINES[0],)], "value STRING")
    plan = J.with_parsed_lines(df).select(*J.typed_columns(F.col("_obj"), COLUMNS))._jdf.queryExecution().executedPlan().toString()
    # Once as values, and once more as texts, only for lines whose spelling the values forget.
    assert plan.count("from_json") == 2 and plan.count(" AS _raw") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_only_one_whole_object_is_valid(spark):
    # Corrupt lines made up for the test.
    bad = ['{"a": 1}{"a": 2}', '{"a": 1} rest', "{'a': 1}", '{"a": NaN}', '{"a": 1}, {"a": 2}', '[{"a": 1}]']
    df = J.with_parsed_lines(spark.createDataFrame([(x,) for x in [*bad, '{"a": 1}', ' {"a": {"b": [1]}} ']], "value string"))
    kinds = [r["_kind"] for r in df.select("_kind").collect()]
    assert J.OBJECT not in kinds[: len(bad)]
    assert kinds[len(bad) :] == [J.OBJECT, J.OBJECT]


def test_lines_are_parsed_in_compiled_code(spark):
    df = spark.createDataFrame([(LINES[0],)], "value STRING")
    plan = J.with_parsed_lines(df)._jdf.queryExecution().executedPlan().toString()
    # Spark interprets what is within a lambda.
    assert "lambda" not in plan


def test_text_columns_keep_spelling_that_values_forget(spark):
    written = ["-0", "0", "0.10", "-5", "1E3", "12345678901234567890", '{"b":1.50,"a":[0.0]}', "true"]
    df = spark.createDataFrame([(i, f'{{"at": "20:01:26.0", "a" :\t{w}}}') for i, w in enumerate(written)], "n INT, value STRING")
    rows = J.with_parsed_lines(df).select("n", "_text", *J.typed_columns(F.col("_obj"), {"a": J.STRING, "at": J.STRING})).orderBy("n").collect()
    assert [r["a"] for r in rows] == written and {r["at"] for r in rows} == {"20:01:26.0"}
    # Plain integers, texts and booleans need no second reading.
    assert [r["_text"] is None for r in rows] == [w in ("0", "-5", "true") for w in written]
