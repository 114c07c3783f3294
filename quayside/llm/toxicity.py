"""Toxicity by a chain of linear classifiers.

The categories are predicted in order, and each model sees the probabilities of
the categories before it.  While training, those come from models that had not
seen the row (out-of-fold), so a later model learns how far to trust them.  The
overall category comes last, so that it draws on all others.

A text's features are its distinct words and word beginnings of four to six
bytes, which also meet inflected forms.  Weights are never negative: no word
makes an insult harmless, however long the text around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.linear import (
    FEATURE_TYPE,
    Examples,
    HashedWeights,
    against_rest,
    feature_struct,
    fit_ftrl,
    fit_in_task,
    labelled_sample,
    sigmoid,
)
from quayside.llm.text_arrays import Words, blocks, mixed, words_of

SAMPLE_PER_CLASS = 1_000
CATEGORIES = ("severe", "repeated", "toxic")
FOLDS = 3
# A text is toxic from this probability on: one telling word gives more, and texts without one stay below 0.02.
THRESHOLD = 0.1

_PREFIXES = (4, 5, 6)


def terms(words: Words) -> Iterator[np.ndarray]:
    """Hashes of every word and of its beginnings; 0 where a word is too short."""
    yield words.hashes()
    length = words.ends - words.starts
    for n in _PREFIXES:
        yield np.where(length >= n, mixed(words.prefix_hashes(n) + np.uint64(n)), np.uint64(0))


def _distinct(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    return text[new], key[new]


@F.arrow_udf(FEATURE_TYPE)
def term_features(texts: pa.Array) -> pa.Array:
    parts = []
    for _, block in blocks(texts):
        words = words_of(block)
        found = list(terms(words))
        key, text = np.concatenate(found), np.tile(words.text_of_word(), len(found))
        text, key = _distinct(text[key != 0], key[key != 0])
        parts.append(feature_struct(np.searchsorted(text, np.arange(words.texts + 1)), key, np.ones(len(key))))
    return pa.concat_arrays(parts) if parts else feature_struct(np.zeros(1), np.zeros(0, np.uint64), np.zeros(0))


@dataclass
class Chain:
    """``weights[k, c]``: term ``k`` in category ``c``; ``links[e, c]``: the earlier category ``e`` in ``c``."""

    categories: tuple[str, ...]
    terms: HashedWeights
    weights: np.ndarray
    links: np.ndarray
    biases: np.ndarray


def grades(x: Examples) -> np.ndarray:
    """Labels of the three categories for rows labelled only as toxic or not.

    Toxic texts are graded by how many telling terms they hold, that is terms
    found in several toxic texts of the sample and in no other: the upper two
    thirds are ``repeated``, the upper third ``severe``.
    """
    toxic = x.label == 1
    row = np.repeat(np.arange(x.rows), np.diff(x.first))
    keys, column = np.unique(x.keys, return_inverse=True)
    inside = np.bincount(column, weights=toxic[row], minlength=len(keys))
    outside = np.bincount(column, weights=~toxic[row], minlength=len(keys))
    telling = (inside >= 4) & (outside == 0)
    held = np.bincount(row, weights=telling[column], minlength=x.rows)
    lower, upper = np.quantile(held[toxic], [1 / 3, 2 / 3]) if toxic.any() else (0, 0)
    return np.stack([toxic & (held > upper), toxic & (held > lower), toxic], axis=1).astype(np.float64)


def _common_terms(x: Examples, least: int = 3) -> Examples:
    """Leave out terms of fewer than ``least`` rows, which say nothing about other texts."""
    _, column, count = np.unique(x.keys, return_inverse=True, return_counts=True)
    keep = count[column] >= least
    at = np.concatenate([[0], np.cumsum(keep)])
    return replace(x, first=at[x.first], keys=x.keys[keep], values=x.values[keep])


def _with_feature(x: Examples, key: np.uint64, values: np.ndarray) -> Examples:
    """Every row with one more feature at its end."""
    at = x.first[1:]
    return replace(x, first=x.first + np.arange(x.rows + 1), keys=np.insert(x.keys, at, key), values=np.insert(x.values, at, values))


def _rows(x: Examples, rows: np.ndarray) -> Examples:
    size = np.diff(x.first)[rows]
    at = np.concatenate([np.arange(x.first[i], x.first[i + 1]) for i in rows] or [np.zeros(0, np.int64)]).astype(np.int64)
    return Examples(np.concatenate([[0], np.cumsum(size)]), x.keys[at], x.values[at], x.label[rows], x.weight[rows])


def _probabilities(model: HashedWeights, x: Examples) -> np.ndarray:
    row = np.repeat(np.arange(x.rows), np.diff(x.first))
    at, place = model.find(x.keys)
    return sigmoid(np.bincount(row[at], weights=model.weights[place] * x.values[at], minlength=x.rows) + model.bias)


def fit_chain(x: Examples, labels: np.ndarray, categories: tuple[str, ...] = CATEGORIES) -> Chain:
    """Train the models of ``categories`` in order; ``labels`` has a column for each."""
    options = {"alpha": 1.0, "l1": 0.5, "epochs": 6, "least": 0.0}
    models, fold = [], np.arange(x.rows) % FOLDS
    link_keys = [np.uint64(k + 1) for k in range(len(categories))]
    for k in range(len(categories)):
        own = replace(x, label=labels[:, k])
        models.append(fit_ftrl(own, **options))
        if k + 1 < len(categories):
            unseen = np.zeros(x.rows)
            for f in range(FOLDS):
                rest = np.flatnonzero(fold == f)
                unseen[rest] = _probabilities(fit_ftrl(_rows(own, np.flatnonzero(fold != f)), **options), _rows(own, rest))
            x = _with_feature(x, link_keys[k], unseen)
    keys = np.unique(np.concatenate([m.keys for m in models]))
    weights = np.zeros((len(keys), len(models)))
    for k, m in enumerate(models):
        weights[np.searchsorted(keys, m.keys), k] = m.weights
    link = np.isin(keys, link_keys)
    links = np.zeros((len(models), len(models)))
    links[(keys[link] - np.uint64(1)).astype(np.int64)] = weights[link]
    return Chain(tuple(categories), HashedWeights(keys[~link], np.zeros(int((~link).sum())), 0.0), weights[~link], links, np.array([m.bias for m in models]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Chain:
    """Learn from ``labels`` (``doc_id, toxic``; 1 is toxic) on at most ``per_class`` documents of each class."""
    sample, shares = labelled_sample(documents, labels, "toxic", per_class)

    def fit(x: Examples) -> Chain:
        x = _common_terms(x)
        return fit_chain(against_rest(x, 1, shares), grades(x))

    return fit_in_task(sample, term_features, fit)


def toxicity(model: Chain, text: str = "text") -> Column:
    """A struct with the probability of each category for a whole text.

    Null, empty and blank texts get probability 0 in all of them.
    """
    kind = T.StructType([T.StructField(c, T.DoubleType()) for c in model.categories])

    @F.arrow_udf(kind)
    def score(texts: pa.Array) -> pa.Array:
        out = np.zeros((len(texts), len(model.categories)))
        for start, block in blocks(texts):
            words = words_of(block)
            text_of, hits = words.text_of_word(), []
            for term in terms(words):
                at, place = model.terms.find(term)
                hits.append((text_of[at], place))
            row, place = _distinct(*(np.concatenate(x) for x in zip(*hits)))
            part = out[start : start + len(block)]
            for c in range(len(model.categories)):
                logit = np.bincount(row, weights=model.weights[place, c], minlength=len(block)) + model.biases[c]
                part[:, c] = sigmoid(logit + part[:, :c] @ model.links[:c, c])
            part[words.counts() == 0] = 0.0
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in out.T], list(model.categories))

    return score(text)
