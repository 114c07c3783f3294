"""The drift policies, run on counts of the values under each key."""

import pytest

from quayside.config import ADD_NEW_COLUMNS, FAIL_ON_NEW_COLUMNS, NONE, RESCUE
from quayside.plans.evolution import FAILED, STOPPED, DriftPolicy, new_columns

KEYS = "load INT, _key STRING, rows BIGINT, objects BIGINT, present BIGINT, nonnull BIGINT, bigint BIGINT, number BIGINT, boolean BIGINT"


def _keys(spark, *loads):
    """Counts of four objects in each load, whose keys are given with their types."""
    rows = []
    for load, keys in enumerate(loads):
        for at, (key, kind) in enumerate(keys.items()):
            n = 0 if kind == "null" else 4
            rows.append((load, key, 4 * (at == 0), 4 * (at == 0), 4, n, n * (kind == "int"), n * (kind in ("int", "num")), n * (kind == "bool")))
    return spark.createDataFrame(rows, KEYS)


def _names(spark, keys, existing):
    return [r["name"] for r in new_columns(_keys(spark, dict.fromkeys(keys, "int")), "load", existing).orderBy("name").collect()]


def test_new_columns_follow_naming_rules(spark):
    assert _names(spark, ["order_id", "Customer_ID", "customer_id", "_file_path", "Channel"], []) == ["Channel", "customer_id", "order_id"]
    assert _names(spark, ["Channel", "b"], ["channel", "b"]) == []


def test_types_of_new_columns(spark):
    kinds = {"i": "int", "n": "num", "b": "bool", "s": "str", "e": "null"}
    types = lambda infer: {r["name"]: r["type"] for r in new_columns(_keys(spark, kinds), "load", [], infer).collect()}
    assert types(True) == {"i": "BIGINT", "n": "DOUBLE", "b": "BOOLEAN", "s": "STRING", "e": "STRING"}
    assert types(False) == dict.fromkeys(kinds, "STRING")


def test_keys_that_are_ids_stay_off_the_driver(spark):
    counts = [f"{c} BIGINT" for c in ("rows", "objects", "present", "nonnull", "bigint", "number", "boolean")]
    ids = spark.range(100_000).selectExpr("0 AS load", "concat('_id', id) AS _key", *[f"1L AS {c.split()[0]}" for c in counts])
    keys = ids.union(_keys(spark, {"a": "int", "b": "int"}))
    stop = DriftPolicy(ADD_NEW_COLUMNS, merge=True).first_stop(keys, "load", [0], [("a", "BIGINT")], [("a", "BIGINT")])
    assert stop.columns == [("a", "BIGINT"), ("b", "BIGINT")]


def test_new_columns_stop_the_first_load_that_has_them(spark):
    policy = DriftPolicy(ADD_NEW_COLUMNS, merge=True)
    keys = _keys(spark, {"a": "int", "s": "str"}, {"s": "str"}, {"a": "int", "z": "num", "m": "int"}, {"q": "int"})
    load, columns = policy.first_columns(keys, "load")
    assert load == 0 and columns == [("a", "BIGINT"), ("s", "STRING"), ("_rescued_data", "STRING")]
    stop = policy.first_stop(keys, "load", [0, 1, 2, 3], columns, columns)
    assert (stop.load, stop.status, stop.columns) == (2, STOPPED, columns + [("m", "BIGINT"), ("z", "DOUBLE")])
    wider = stop.columns
    assert policy.first_stop(keys.where("load = 2"), "load", [2], wider, columns) is None
    refused = DriftPolicy(ADD_NEW_COLUMNS, merge=False).first_stop(keys.where("load = 2"), "load", [2], wider, columns)
    assert (refused.load, refused.status) == (2, FAILED) and "'m', 'z'" in refused.message


@pytest.mark.parametrize(("mode", "stops_at"), [(RESCUE, None), (FAIL_ON_NEW_COLUMNS, 2), (NONE, 1)])
def test_other_modes_never_change_the_schema(spark, mode, stops_at):
    keys = _keys(spark, {"a": "int"}, {"a": "str"}, {"a": "int", "b": "int"})
    policy = DriftPolicy(mode, merge=True)
    _, columns = policy.first_columns(keys, "load")
    stop = policy.first_stop(keys, "load", [0, 1, 2], columns, columns)
    assert (stop and stop.load) == stops_at
    assert stop is None or (stop.status, stop.columns) == (FAILED, None)
