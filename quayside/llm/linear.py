"""Sparse logistic regression over hashed features, and the labelled sample it learns from.

Features are 64-bit hashes.  Training follows the regularised leader per
coordinate (FTRL-proximal), whose L1 term leaves most weights at exactly zero,
so a fitted model is a short sorted list of hashes with their weights.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Model = TypeVar("Model")

_INDEX_BITS = 20


@dataclass
class Examples:
    """Training rows in compressed form: row ``i`` has ``keys[first[i]:first[i + 1]]`` and their values."""

    first: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    label: np.ndarray
    weight: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.label)


class HashedWeights:
    """Weights by feature hash; features without a weight count as 0."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray, bias: float):
        order = np.argsort(keys)
        self.keys, self.weights, self.bias = keys[order], weights[order], float(bias)
        self.index = np.zeros(1 << _INDEX_BITS, dtype=bool)
        self.index[(self.keys >> np.uint64(64 - _INDEX_BITS)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that have a weight, and the place of each weight."""
        maybe = np.flatnonzero(self.index[(hashes >> np.uint64(64 - _INDEX_BITS)).astype(np.int64)])
        if not len(maybe):
            return maybe, maybe
        place = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
        hit = self.keys[place] == hashes[maybe]
        return maybe[hit], place[hit]


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40.0, 40.0)))


def fit_ftrl(x: Examples, *, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.3, l2: float = 0.01, epochs: int = 4, least: float = -np.inf, seed: int = 7) -> HashedWeights:
    """Logistic regression by follow-the-regularised-leader updates, one row at a time.

    With ``least=0`` a feature can only speak for the label.  With one class
    only, the model gives that class; with no rows, 0.5.
    """
    keys, column = np.unique(x.keys, return_inverse=True)
    z, n = np.zeros(len(keys)), np.zeros(len(keys))
    bias_z = bias_n = 0.0

    def weights(zc, nc, shrink):
        w = np.where(np.abs(zc) <= shrink, 0.0, (np.sign(zc) * shrink - zc) / ((beta + np.sqrt(nc)) / alpha + l2))
        return np.maximum(w, least)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(x.rows):
            part = slice(x.first[i], x.first[i + 1])
            c, v = column[part], x.values[part]
            zc, nc = z[c], n[c]
            w = weights(zc, nc, l1)
            bias = -bias_z / ((beta + np.sqrt(bias_n)) / alpha)
            error = (sigmoid(w @ v + bias) - x.label[i]) * x.weight[i]
            g = error * v
            root = np.sqrt(nc + g * g)
            z[c] = zc + g - (root - np.sqrt(nc)) / alpha * w
            n[c] = nc + g * g
            bias_z += error - (np.sqrt(bias_n + error * error) - np.sqrt(bias_n)) / alpha * bias
            bias_n += error * error
    w = weights(z, n, l1)
    used = w != 0
    return HashedWeights(keys[used], w[used], -bias_z / ((beta + np.sqrt(bias_n)) / alpha))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict]:
    """At most ``per_class`` labelled documents of each class, and each class's share of all labels.

    ``labels`` has ``doc_id`` and the label column; rows with a null in either
    are left out.  The choice is by a hash of the id, so it repeats.  Only ids
    are sorted; texts are read for the chosen documents alone.  Returns
    ``doc_id, text, label``, one row per document.
    """
    labels = labels.select("doc_id", F.col(label).alias("label")).dropna()
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    chosen = None
    for value in sorted(counts):
        part = labels.where(F.col("label") == F.lit(value)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        chosen = labels.limit(0)
    total = sum(counts.values())
    # At most per_class ids for each class, so this side always fits.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")
    return sample, {k: v / total for k, v in counts.items()}


def fit_in_task(sample: DataFrame, features: Callable, fit: Callable[[Examples], Model]) -> Model:
    """Fit a model to the features of a bounded sample in one task, and return the model alone.

    ``features`` is a column function from text to ``FEATURE_TYPE``.  A text
    under a repeated ``doc_id`` is taken once.
    """
    rows = sample.select("doc_id", "label", features("text").alias("f")).dropDuplicates(["doc_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.dumps(fit(_examples(list(batches))))
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    fitted = rows.select("doc_id", "label", "f.keys", "f.values").repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(fitted[0]["model"]) if fitted else fit(_examples([]))


def _examples(batches: list[pa.RecordBatch]) -> Examples:
    if not sum(b.num_rows for b in batches):
        return Examples(np.zeros(1, np.int64), np.zeros(0, np.uint64), np.zeros(0), np.zeros(0), np.zeros(0))
    table = pa.Table.from_batches(batches).sort_by("doc_id")
    keys, values = table["keys"].combine_chunks(), table["values"].combine_chunks()
    label = np.array(table["label"].to_pylist())
    first = np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return Examples(first, keys.flatten().to_numpy().view(np.uint64), values.flatten().to_numpy().astype(np.float64), label, np.ones(len(label)))


def against_rest(x: Examples, positive, shares: dict) -> Examples:
    """The same rows with labels 1 and 0, each class weighing as much as its share of all labels."""
    label = (x.label == positive).astype(np.float64)
    weight = np.ones(len(label))
    for part, share in ((label == 1, shares.get(positive, 0.0)), (label == 0, 1.0 - shares.get(positive, 0.0))):
        if part.any():
            weight[part] = share / part.mean()
    return replace(x, label=label, weight=weight)


def feature_struct(first: np.ndarray, keys: np.ndarray, values: np.ndarray) -> pa.StructArray:
    """Features of a batch in the form that ``fit_in_task`` reads."""
    at = pa.array(first, pa.int32())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(at, pa.array(keys.view(np.int64))), pa.ListArray.from_arrays(at, pa.array(values.astype(np.float32)))],
        ["keys", "values"],
    )


FEATURE_TYPE = T.StructType([T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("values", T.ArrayType(T.FloatType()))])
