"""Text quality by logistic regression on hashed word n-grams.

Two views of a text's words are hashed into n-grams: the words themselves (one
and two words), and their shapes (one to three words), where a word equal to
its predecessor counts as a repeat.  Words tell boilerplate; shapes tell
shouting, symbol noise, tables and repetition in any language.  A text's value
for an n-gram is the share of its words that start one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.linear import (
    FEATURE_TYPE,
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

_REPEAT = np.uint64(0x5EED)


def ngrams(words: Words) -> Iterator[np.ndarray]:
    """Hashes of the n-grams that start at each word; those that reach past their text are 0."""
    h, n = words.hashes(), len(words.starts)
    left = np.repeat(words.first[1:], words.counts()) - np.arange(n)
    shape = words.shapes()
    again = np.zeros(n, dtype=bool)
    again[1:] = h[1:] == h[:-1]
    again[words.first[:-1][words.counts() > 0]] = False
    shape[again] = _REPEAT
    for salt, unit, longest in ((1, h, 2), (101, shape, 3)):
        gram = np.zeros(n, dtype=np.uint64)
        for k in range(longest):
            gram[: n - k] = mixed(gram[: n - k] * np.uint64(3) + unit[k:] + np.uint64(salt + k))
            yield np.where(left > k, gram, np.uint64(0))


@F.arrow_udf(FEATURE_TYPE)
def quality_features(texts: pa.Array) -> pa.Array:
    parts = []
    for _, block in blocks(texts):
        words = words_of(block)
        grams = list(ngrams(words))
        key, text = np.concatenate(grams), np.tile(words.text_of_word(), len(grams))
        text, key = text[key != 0], key[key != 0]
        order = np.lexsort((key, text))
        key, text = key[order], text[order]
        new = np.ones(len(key), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
        at = np.flatnonzero(new)
        count = np.diff(np.append(at, len(key)))
        parts.append(feature_struct(np.searchsorted(text[at], np.arange(words.texts + 1)), key[at], count / words.counts()[text[at]]))
    return pa.concat_arrays(parts) if parts else feature_struct(np.zeros(1), np.zeros(0, np.uint64), np.zeros(0))


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> HashedWeights:
    """Learn from ``labels`` (``doc_id, quality``; 1 is good) on at most ``per_class`` documents of each class."""
    sample, shares = labelled_sample(documents, labels, "quality", per_class)
    return fit_in_task(sample, quality_features, lambda x: fit_ftrl(against_rest(x, 1, shares), alpha=2.0, l1=0.02))


def quality_score(model: HashedWeights, text: str = "text") -> Column:
    """The probability that a text is good: a sparse dot product over the whole text.

    Null, empty and blank texts get the model's prior.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for start, block in blocks(texts):
            words = words_of(block)
            text_of, total = words.text_of_word(), np.zeros(words.texts)
            for gram in ngrams(words):
                at, place = model.find(gram)
                total += np.bincount(text_of[at], weights=model.weights[place], minlength=words.texts)
            out[start : start + len(block)] = total / np.maximum(words.counts(), 1)
        return pa.array(sigmoid(out + model.bias))

    return score(text)
