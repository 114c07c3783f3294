"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its subwords (runs of two to four
bytes, hashed into buckets), and a linear softmax names the language.  Both are
trained together by stochastic gradient descent.  As everything after the
lookup is linear, prediction needs only each bucket's scores per language.

Probabilities are tempered on rows kept out of the training, and so is the
threshold below which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.linear import FEATURE_TYPE, Examples, feature_struct, fit_in_task, labelled_sample
from quayside.llm.text_arrays import blocks, words_of

SAMPLE_PER_LANGUAGE = 400
UNDETERMINED = "und"

_BUCKET_BITS = 16
_SIZES = (2, 3, 4)
_HAS_LETTER = r"\p{L}"

# Everything but letters reads as a space.
_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """``scores[l, b]``: what bucket ``b`` says for language ``l``; ``threshold``: the least accepted probability."""

    languages: list[str]
    scores: np.ndarray
    threshold: float


def subwords(texts: pa.Array):
    """For each subword size, the bucket at every byte, with the first byte and the number of subwords of each text."""
    words = words_of(texts)
    letters = _LETTERS[words.raw]
    length = np.diff(words.offsets)
    hashed = np.zeros(len(letters), dtype=np.uint32)
    for n in range(1, max(_SIZES) + 1):
        end = len(letters) - n + 1
        if end <= 0:
            return
        hashed[:end] = hashed[:end] * np.uint32(0x01000193) + letters[n - 1 :]
        if n in _SIZES:
            bucket = (hashed * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BUCKET_BITS)
            yield bucket, words.offsets[:-1], np.maximum(length - n + 1, 0)


def text_sums(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The sum of ``values[first:first + count]`` for every text."""
    out = np.zeros(len(first))
    some = np.flatnonzero(count)
    if len(some):
        edges = np.stack([first[some], first[some] + count[some]], axis=1).ravel()
        out[some] = np.add.reduceat(np.append(values, np.float32(0)), edges)[::2]
    return out


@F.arrow_udf(FEATURE_TYPE)
def subword_features(texts: pa.Array) -> pa.Array:
    """Each text's buckets with the share of its subwords that fall into them."""
    first, keys, values = [0], [], []
    for _, block in blocks(texts):
        parts = list(subwords(block))
        for i in range(len(block)):
            own = [bucket[at[i] : at[i] + n[i]] for bucket, at, n in parts]
            key, count = np.unique(np.concatenate(own) if own else np.zeros(0, np.uint32), return_counts=True)
            keys.append(key.astype(np.uint64))
            values.append(count / max(count.sum(), 1))
            first.append(first[-1] + len(key))
    empty = [np.zeros(0)]
    return feature_struct(np.array(first), np.concatenate(keys or empty).astype(np.uint64), np.concatenate(values or empty))


def fit_language(documents: DataFrame, labels: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labels`` (``doc_id, lang``) on at most ``per_language`` documents of each language.

    Each document teaches twice: as a whole, and by its last line alone, so
    that the model also meets short texts.
    """
    sample, _ = labelled_sample(documents, labels, "lang", per_language)
    last_line = F.substring_index(F.rtrim("text"), "\n", -1)
    pieces = sample.select(
        "label", F.posexplode(F.array("text", last_line)).alias("piece", "text"), "doc_id"
    ).select(F.xxhash64("doc_id", "piece").alias("doc_id"), "label", "text").where(F.col("text").rlike(_HAS_LETTER))
    return fit_in_task(pieces, subword_features, _train)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _train(x: Examples, dimensions: int = 12, epochs: int = 6, rate: float = 4.0, seed: int = 11) -> LanguageModel:
    languages, target = np.unique(x.label, return_inverse=True)
    if not len(languages):
        return LanguageModel([UNDETERMINED], np.zeros((1, 1 << _BUCKET_BITS), np.float32), 0.0)
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.3, (1 << _BUCKET_BITS, dimensions))
    softmax = rng.normal(0, 0.3, (dimensions, len(languages)))
    order = rng.permutation(x.rows)
    held, taught = order[: x.rows // 5], order[x.rows // 5 :]
    keys = x.keys.astype(np.int64)
    truth = np.eye(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(taught):
            part = slice(x.first[i], x.first[i + 1])
            own, share = keys[part], x.values[part]
            average = share @ embedding[own]
            error = _softmax(average @ softmax) - truth[target[i]]
            back = softmax @ error
            softmax -= 0.1 * step * np.outer(average, error)
            embedding[own] -= step * share[:, None] * back
    scores = (embedding @ softmax).T
    logits = np.array([scores[:, keys[x.first[i] : x.first[i + 1]]] @ x.values[x.first[i] : x.first[i + 1]] for i in held])
    temper, threshold = 1.0, 0.0
    if len(held):
        row = np.arange(len(held))
        temper = min((0.25, 0.5, 1.0, 1.5, 2.0, 3.0, 4.0), key=lambda t: -np.log(_softmax(logits * t)[row, target[held]] + 1e-9).mean())
        # At most one labelled text in a thousand is rejected.
        threshold = float(np.quantile(_softmax(logits * temper).max(axis=1), 0.001, method="lower"))
    return LanguageModel(languages.tolist(), np.ascontiguousarray(scores * temper, dtype=np.float32), min(threshold, 0.5))


def predict_language(model: LanguageModel, text: str = "text") -> Column:
    """``struct<lang, score, accepted>`` of a text.

    Null texts and texts without a letter are ``und`` with score 0 and not accepted.
    """

    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])

    @F.arrow_udf(kind)
    def predict(texts: pa.Array) -> pa.Array:
        logits = np.zeros((len(texts), len(model.languages)))
        for start, block in blocks(texts):
            total = np.zeros(len(block))
            part = logits[start : start + len(block)]
            for bucket, first, count in subwords(block):
                total += count
                for k, scores in enumerate(model.scores):
                    part[:, k] += text_sums(scores[bucket], first, count)
            part /= np.maximum(total, 1)[:, None]
        p = _softmax(logits)
        best = p.argmax(axis=1)
        score = p[np.arange(len(p)), best] if len(p) else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(np.array(model.languages, dtype=object)[best], pa.string()), pa.array(score), pa.array(score >= model.threshold)], ["lang", "score", "accepted"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return F.when(F.col(text).rlike(_HAS_LETTER), predict(text)).otherwise(none)
