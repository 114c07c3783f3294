"""Exact top-k inner products by a three-phase uniform threshold.

A vector's components are dealt to a few lists, and its score for a query is
the sum of its scores in the lists.

1. Each task gathers the best entries of every list and their full scores; the
   k-th best of them all is a cutoff that no result can lie below.
2. The cutoff is sent to all tasks.  A vector that reaches it must reach an even
   share of it in one list at least, so only such entries are collected.
3. The full scores of the collected entries decide.

Queries are worked off in blocks, each against all vectors.  Every task passes
on at most k results for each query, however many vectors tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LISTS = 2
QUERY_BLOCK = 2_048
ROWS = 1_024


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null if any is null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers as a matrix of ``width`` columns; short rows end in zeros, which add nothing to a score."""
    size = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    column = np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size)
    out = np.zeros((len(lists), width), dtype=np.float64)
    keep = column < width
    out[np.repeat(np.arange(len(lists)), size)[keep], column[keep]] = values[keep]
    return out


def _list_scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For parts of the vectors: their ids, and their scores in each list for each query (the query's own row: -inf)."""
    cuts = np.array_split(np.arange(queries.shape[1]), LISTS)
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            own = part["id"].to_numpy()
            vectors = _matrix(part["vector"], queries.shape[1])
            scores = np.stack([vectors[:, c] @ queries[:, c].T for c in cuts])
            scores[:, own[:, None] == ids[None, :]] = -np.inf
            yield own, scores


def exact_top_k(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id, rank, id, score``.

    Both frames have ``id`` (long) and ``vector`` (long components, whose scores
    must stay below 2**53).  A vector with the query's id is no result; ties go
    to the smaller id.  Rows with a null id or vector take no part.
    """
    vectors = vectors.select("id", "vector").dropna()
    found = None
    for ids, block in _query_blocks(queries.select("id", "vector").dropna().distinct()):
        part = _search(spark, vectors, ids, block, k)
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _query_blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows = []
    for row in queries.toLocalIterator():
        rows.append(row)
        if len(rows) == QUERY_BLOCK:
            yield _as_block(rows)
            rows = []
    if rows:
        yield _as_block(rows)


def _as_block(rows: list) -> tuple[np.ndarray, np.ndarray]:
    vectors = pa.array([r["vector"] for r in rows], pa.list_(pa.int64()))
    return np.array([r["id"] for r in rows]), _matrix(vectors, max(len(r["vector"]) for r in rows))


def _search(spark: SparkSession, vectors: DataFrame, ids: np.ndarray, block: np.ndarray, k: int) -> DataFrame:
    # A block has at most QUERY_BLOCK queries.
    shared = spark.sparkContext.broadcast((ids, block))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        best = np.full((k, len(ids)), -np.inf)
        for _, scores in _list_scores(batches, ids, queries):
            top = min(k, scores.shape[1])
            rows = np.sort(np.concatenate([np.argpartition(s, -top, axis=0)[-top:] for s in scores]), axis=0)
            full = np.take_along_axis(scores.sum(axis=0), rows, axis=0)
            # A vector on several lists counts once.
            full[1:][rows[1:] == rows[:-1]] = -np.inf
            best = np.sort(np.concatenate([best, full]), axis=0)[-k:]
        at, query = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best[at, query].astype(np.int64))], ["query", "score"])

    listed = vectors.mapInArrow(gather, "query long, score long")
    kth = F.sort_array(F.collect_list("score"), asc=False)
    cutoff = np.full(len(ids), -np.inf)
    for row in listed.groupBy("query").agg(F.get(kth, F.lit(k - 1)).alias("kth")).dropna().collect():
        cutoff[row["query"]] = row["kth"]
    cutoffs = spark.sparkContext.broadcast(cutoff)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        least = cutoffs.value
        held = [np.zeros(0, np.int64)] * 3
        for own, scores in _list_scores(batches, ids, queries):
            row, query = np.nonzero((scores >= least / LISTS).any(axis=0) & (scores[0] > -np.inf))
            full = scores[:, row, query].sum(axis=0)
            enough = full >= least[query]
            new = (query[enough], full[enough].astype(np.int64), own[row[enough]])
            query, score, vector = (np.concatenate(x) for x in zip(held, new))
            order = np.lexsort((vector, -score, query))
            query, score, vector = query[order], score[order], vector[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            held = [x[place < k] for x in (query, score, vector)]
        yield pa.RecordBatch.from_arrays([pa.array(ids[held[0]]), pa.array(held[2]), pa.array(held[1])], ["query_id", "id", "score"])

    return vectors.mapInArrow(collect, "query_id long, id long, score long")
