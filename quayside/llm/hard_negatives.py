"""Hard negatives for contrastive training, by coordinate pruning in length buckets.

Vectors are sorted into buckets of like length.  A bucket has a list for every
coordinate, in which its vectors' directions are sorted.  An anchor that needs a
score of at least ``t`` passes over a bucket whose longest vector cannot reach
it.  In the others, the angle that ``t`` allows bounds the values that a match can
have in each coordinate.  These ranges are cut out of the lists of the anchor's
heaviest coordinates, its focus, and only vectors within all of them are scored.

Two searches run over the same buckets.  The first finds each anchor's positives,
the nearest rows of its own label; its bound comes from the anchor's own bucket.
The second finds the negatives: the nearest rows of other labels whose scores lie
within a share of a positive's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.graph import cut_lineage

BUCKET_ROWS = 1_024
ANCHOR_BLOCK = 512
FOCUS = 4
# Anchors that take up to so many bytes are sent to all tasks; more are dealt out in pairs of blocks and buckets.
BROADCAST_BYTES = 64_000_000
# Scores up to this size are exact in floating point; larger ones are summed as whole numbers.
EXACT = 2.0**53
# Room for rounding in the bounds.
SLACK = 1e-9
LOWEST, HIGHEST = -(2**62), 2**62

_BUCKET = "longest double, width int, ids binary, labels binary, anchors binary, vectors binary, places binary"
_ANCHOR = "id long, label long, vector array<long>, low array<long>, high array<long>"


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of whole numbers as rows; shorter ones end in zeros."""
    size = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), int(size.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = vectors.flatten().to_numpy()
    return out


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(_lengths(vectors), 1)[:, None]


def _as_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets of rows that come sorted by length."""
    for batch in batches:
        for start in range(0, batch.num_rows, BUCKET_ROWS):
            part = batch.slice(start, BUCKET_ROWS)
            vectors = _matrix(part["vector"])
            places = np.argsort(_directions(vectors), axis=0, kind="stable").T.astype(np.int16)
            anchors = part["anchor"].to_numpy(zero_copy_only=False)
            arrays = [part["id"].to_numpy(), part["label"].to_numpy(), anchors.astype(np.int8), vectors, places]
            columns = [[_lengths(vectors).max()], [vectors.shape[1]], *([a.tobytes()] for a in arrays)]
            types = [pa.float64(), pa.int32(), *[pa.binary()] * 5]
            names = [c.split()[0] for c in _BUCKET.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def length_buckets(rows: DataFrame) -> DataFrame:
    """Buckets of up to ``BUCKET_ROWS`` rows of like length, with a sorted list for every coordinate."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda n, x: n + x.cast("double") * x))
    by_length = rows.withColumn("length", length).repartitionByRange("length", "id").sortWithinPartitions("length", "id")
    return by_length.mapInArrow(_as_buckets, _BUCKET)


class Bucket:
    """One bucket's rows, and the candidates that they offer an anchor."""

    def __init__(self, batch: pa.RecordBatch, at: int):
        read = lambda name, kind: np.frombuffer(batch[name][at].as_py(), dtype=kind)
        self.longest = batch["longest"][at].as_py()
        self.ids, self.labels, self.anchors = read("ids", np.int64), read("labels", np.int64), read("anchors", np.int8)
        shape = len(self.ids), batch["width"][at].as_py()
        self.vectors, self.places = read("vectors", np.int64).reshape(shape), read("places", np.int16).reshape(shape[::-1])
        self.sorted_values = np.take_along_axis(_directions(self.vectors).T, self.places.astype(np.int64), axis=1)

    def candidates(self, anchor: np.ndarray, least: int) -> np.ndarray:
        """Rows that may reach the score ``least``, by the ranges of the focus coordinates."""
        every, length = np.arange(len(self.ids)), float(np.linalg.norm(anchor))
        if least <= 0:
            return every
        if length * self.longest * (1 + SLACK) < least:
            return every[:0]
        room = np.arccos(min(least / (length * self.longest), 1.0))
        towards = anchor[: len(self.places)] / length
        focus = np.argsort(-np.abs(towards))[:FOCUS]
        hits = np.zeros(len(every), dtype=np.int64)
        for k in focus:
            # A match is at most `room` away from the anchor, and the anchor is `angle` away from the coordinate's axis.
            angle = np.arccos(np.clip(towards[k], -1, 1))
            low, high = np.cos(min(angle + room, np.pi)) - SLACK, np.cos(max(angle - room, 0)) + SLACK
            hits[self.places[k, np.searchsorted(self.sorted_values[k], low) : np.searchsorted(self.sorted_values[k], high, side="right")]] += 1
        return np.flatnonzero(hits == len(focus))

    def scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact inner products with the given rows."""
        width = min(len(anchor), self.vectors.shape[1])
        left, right = self.vectors[rows, :width], anchor[:width]
        if float(np.linalg.norm(anchor)) * self.longest < EXACT:
            return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
        return left @ right


def _anchors(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The anchors of each bucket, with the k-th best score among the bucket's rows of their label as a first bound."""
    for batch in batches:
        for n in range(batch.num_rows):
            bucket, low = Bucket(batch, n), []
            rows = np.flatnonzero(bucket.anchors)
            for at in rows:
                same = np.flatnonzero((bucket.labels == bucket.labels[at]) & (bucket.ids != bucket.ids[at]))
                best = np.sort(bucket.scores(bucket.vectors[at], same))[-k:]
                low.append([int(best[0]) if len(best) == k else LOWEST])
            columns = [bucket.ids[rows], bucket.labels[rows], list(bucket.vectors[rows]), low, [[HIGHEST]] * len(rows)]
            types = [pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "label", "vector", "low", "high"])


def _search(batches: Iterator[pa.RecordBatch], k: int, own_label: bool) -> Iterator[pa.RecordBatch]:
    """For pairs of a bucket and a block of anchors: the k best rows in each of an anchor's ranges of scores."""
    for batch in batches:
        for n in range(batch.num_rows):
            bucket, found = Bucket(batch, n), [np.zeros((4, 0), dtype=np.int64)]
            for a in batch["block"][n].as_py():
                anchor = np.array(a["vector"], dtype=np.int64)
                rows = bucket.candidates(anchor, min(a["low"]))
                rows = rows[((bucket.labels[rows] == a["label"]) == own_label) & (bucket.ids[rows] != a["id"])]
                scores, ids = bucket.scores(anchor, rows), bucket.ids[rows]
                order = np.lexsort((ids, -scores))
                scores, ids = scores[order], ids[order]
                for place, (low, high) in enumerate(zip(a["low"], a["high"])):
                    best = np.flatnonzero((scores >= low) & (scores <= high))[:k]
                    found.append(np.stack([np.full(len(best), a["id"]), np.full(len(best), place), ids[best], scores[best]]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], ["anchor_id", "place", "id", "score"])


def _best(buckets: DataFrame, anchors: DataFrame, k: int, own_label: bool) -> DataFrame:
    """The k best rows for each anchor and range of scores: ``anchor_id, place, id, score, rank``."""
    size = anchors.agg(F.count("*").alias("n"), F.sum(F.size("vector")).alias("numbers")).first()
    block = F.pmod(F.xxhash64("id"), F.lit(-(-size.n // ANCHOR_BLOCK) or 1)).alias("block_no")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda n, x: n + x.cast("double") * x))
    blocks = anchors.groupBy(block).agg(
        F.collect_list(F.struct(*anchors.columns)).alias("block"), F.max(length).alias("reach"), F.min(F.array_min("low")).alias("least")
    )
    if 8 * (size.numbers or 0) <= BROADCAST_BYTES:
        blocks = F.broadcast(blocks)
    # The anchors are met by every bucket that is long enough for one of them.
    pairs = buckets.join(blocks, F.col("longest") * F.col("reach") * (1 + SLACK) >= F.col("least"))
    found = pairs.drop("block_no", "reach", "least").mapInArrow(lambda batches: _search(batches, k, own_label), "anchor_id long, place long, id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives of each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``id`` (long), ``label`` and ``vector`` (whole numbers);
    ``is_anchor`` marks the anchors among them.  A row's score is its inner
    product with the anchor; higher scores come first, ties by smaller id.  An
    anchor's positives are its first ``positives`` other rows of the same label.
    Its negatives for each of them are the first ``negatives`` rows of other
    labels with a score from ``least_percent`` of the positive's up to all of it,
    so positives below zero have none.

    Rows with a null id, label or vector take no part.  Of rows that share an id,
    the one with the smallest label and vector counts.  Vectors may differ in
    length; short ones end in zeros.
    """
    known = rows.select("id", F.col("label").cast("long").alias("label"), "vector").dropna()
    known = known.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")
    buckets = cut_lineage(spark, length_buckets(known.withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))))
    anchors = cut_lineage(spark, buckets.mapInArrow(lambda batches: _anchors(batches, positives), _ANCHOR))

    nearest = cut_lineage(spark, _best(buckets, anchors, positives, own_label=True))
    low = F.ceil(F.col("score") * least_percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    wanted = nearest.where("score >= 0").groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", low.alias("low"), F.col("score").alias("high")))).alias("w"))
    wanted = anchors.select("id", "label", "vector").join(wanted, F.col("id") == F.col("anchor_id"))
    wanted = cut_lineage(spark, wanted.select("id", "label", "vector", F.col("w.low").alias("low"), F.col("w.high").alias("high")))

    found = _best(buckets, wanted, negatives, own_label=False).select("anchor_id", (F.col("place") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    paired = nearest.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return found.join(paired, ["anchor_id", "place"]).select(*columns)
