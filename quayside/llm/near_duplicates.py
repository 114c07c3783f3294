"""Near-duplicate documents by a chosen-path similarity join.

A text is the set of its distinct five-word shingles, and two texts are linked
when their sets' Jaccard similarity reaches a threshold.  Equal sets are one
item from the start, so copies cost nothing further.

Every item enters a few trees by its minwise shingles: items that share the
chosen shingle meet in a node.  A small node is compared exhaustively on
sketches; a large one branches again by further minwise shingles of its items,
until its parts are small or so deep that all their items must be alike.  The
lower the threshold, the more trees an item enters: a pair at the threshold
misses all of them with a probability below one in five thousand where all its
nodes branch to the full depth, and far more rarely where nodes are small.

Nodes only propose clusters.  Within each cluster, links are confirmed on the
full shingle sets of the texts, and the documents' components follow from the
confirmed links alone.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.graph import connected_components, cut_lineage, free_name, local_components, whole_groups
from quayside.llm.text_arrays import blocks, mixed, ragged, shingle_sets, words_of

SHINGLE_WORDS = 5
SIMILARITY = 85  # percent, unless told otherwise
LEAST_SIMILARITY = 60  # below, an item would need more entries than its sketch has places
# A sketch keeps one byte of each of so many minwise shingles.  It travels with every tree entry,
# and unlike texts agree in one place of 256 by chance, far below any threshold.
SKETCH = 64
SMALL_NODE = 2_000
DEPTH = 3
MISSED = 1 / 5_000
# A cluster is confirmed in parts of about so many items and shingles.
PART_ITEMS = 1_500
PART_SHINGLES = 1_000_000

_FACTORS = mixed(np.arange(1, SKETCH + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_SKETCH_TYPE = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("item", T.BinaryType()),
        T.StructField("sketch", T.BinaryType()),
        T.StructField("entries", T.ArrayType(T.LongType())),
    ]
)


def tree_entries(similarity: int) -> int:
    """The trees that an item enters, so that pairs at the threshold meet in large nodes too."""
    return math.ceil(math.log(MISSED) / math.log1p(-((similarity / 100) ** (DEPTH + 1))))


def sketch_matches(similarity: int) -> int:
    """Sketches agree this often, or the pair is no candidate: 4.5 standard deviations below the threshold."""
    share = similarity / 100
    return int(SKETCH * share - 4.5 * (SKETCH * share * (1 - share)) ** 0.5)


def _digests(keys: np.ndarray, first: np.ndarray) -> list[bytes]:
    """A 128-bit digest of every shingle set."""
    return [hashlib.blake2b(keys[a:b].tobytes(), digest_size=16).digest() for a, b in zip(first[:-1], first[1:])]


def sketched(text: str, n_entries: int) -> Column:
    """Set size, set digest, sketch and tree entries of each text."""

    @F.arrow_udf(_SKETCH_TYPE)
    def sketch(texts: pa.Array) -> pa.Array:
        parts = []
        for _, block in blocks(texts):
            keys, first = shingle_sets(words_of(block), SHINGLE_WORDS)
            size = np.diff(first)
            some = np.flatnonzero(size)
            least = np.zeros((len(block), SKETCH), dtype=np.uint64)
            if len(some):
                for k, factor in enumerate(_FACTORS):
                    least[some, k] = np.minimum.reduceat(keys * factor, first[some])
            least = mixed(least)
            places = (least & np.uint64(0xFF)).astype(np.uint8)
            entries = pa.ListArray.from_arrays(
                pa.array(np.arange(len(block) + 1) * n_entries, pa.int32()), pa.array(np.ascontiguousarray(least[:, :n_entries]).view(np.int64).ravel())
            )
            columns = [pa.array(size), pa.array(_digests(keys, first), pa.binary()), pa.array([r.tobytes() for r in places], pa.binary()), entries]
            parts.append(pa.StructArray.from_arrays(columns, _SKETCH_TYPE.names))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n_shingles", pa.int64()), ("item", pa.binary()), ("sketch", pa.binary()), ("entries", pa.list_(pa.int64()))]))

    return sketch(text)


def _rooted(item: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    """A link from each item to its component's first item."""
    other = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(item[other], pa.binary()), pa.array(item[root[other]], pa.binary())], ["a", "b"])


def _compare_nodes(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Compare the sketches of all items of each node, and link those that may be similar."""
    matches = sketch_matches(similarity)
    for table in whole_groups(batches, "node"):
        node, size = table["node"].to_numpy(), table["n_shingles"].to_numpy()
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint8).reshape(len(node), SKETCH)
        left, right, at = [], [], np.arange(len(node))
        for step in range(1, len(node)):
            at = at[at + step < len(node)]
            at = at[node[at] == node[at + step]]
            if not len(at):
                break
            near = at[100 * np.minimum(size[at], size[at + step]) >= similarity * np.maximum(size[at], size[at + step])]
            near = near[np.count_nonzero(sketch[near] == sketch[near + step], axis=1) >= matches]
            left.append(near)
            right.append(near + step)
        if left:
            yield _rooted(table["item"].to_numpy(), local_components(len(node), np.concatenate(left), np.concatenate(right)))


def _confirm(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Link the texts of each part of a cluster whose full sets reach the threshold."""
    for table in whole_groups(batches, "part"):
        part, item = table["part"].to_numpy(), table["item"].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]])
        for start, end in zip(cuts[:-1], cuts[1:]):
            sets = [shingle_sets(words_of(b), SHINGLE_WORDS) for _, b in blocks(table["text"].slice(start, end - start).combine_chunks())]
            keys = np.concatenate([k for k, _ in sets])
            size = np.concatenate([np.diff(f) for _, f in sets])
            a, b = similar_pairs(keys, size, similarity)
            yield _rooted(item[start:end], local_components(end - start, a, b))


def similar_pairs(keys: np.ndarray, size: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets that reach the threshold, by counting shared members.

    ``keys`` holds the members of one set after another, ``size`` their numbers.
    """
    owner = np.repeat(np.arange(len(size)), size)
    _, column, count = np.unique(keys, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    holders = owner[order]
    start = np.cumsum(count * (count > 1)) - count * (count > 1)
    first = np.searchsorted(owner, np.arange(len(size) + 1))
    left, right = [], []
    for i in range(len(size)):
        own = column[first[i] : first[i + 1]]
        common = np.bincount(holders[ragged(start[own], count[own])], minlength=len(size))
        match = np.flatnonzero((100 * common >= similarity * (size[i] + size - common)) & (common > 0))
        match = match[match > i]
        left.append(np.full(len(match), i))
        right.append(match)
    return np.concatenate(left), np.concatenate(right)


def _nodes(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trees' small nodes with their items' sketches, and links for large nodes at full depth."""
    sketches = items.select("item", "n_shingles", "sketch")
    entry = F.posexplode("entries").alias("k", "least")
    level = items.select("item", entry).select("item", F.xxhash64("k", "least").alias("node"))
    small, deep = None, None
    for depth in range(DEPTH + 1):
        counted = level.groupBy("node").agg(F.count("*").alias("items"), F.min("item").alias("b")).where("items > 1")
        sized = level.join(counted, "node")
        leaves = sized.where(F.col("items") <= SMALL_NODE).select("node", "item")
        small = leaves if small is None else small.union(leaves)
        large = sized.where(F.col("items") > SMALL_NODE)
        if depth == DEPTH:
            deep = large.select(F.col("item").alias("a"), "b")
            break
        # Each node draws the place of the sketch by which its items branch.
        place = F.pmod(F.xxhash64("node", F.lit(depth)), F.lit(SKETCH))
        branch = large.select("node", "item").join(items.select("item", "sketch"), "item").withColumn("place", place)
        token = F.expr("substring(sketch, cast(place + 1 as int), 1)")
        level = branch.select("item", F.xxhash64("node", "place", token).alias("node"))
    return small.join(sketches, "item"), deep


def near_duplicates(spark: SparkSession, documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept, text_key, component``.

    Texts are linked from ``similarity`` percent on.
    ``component_id`` is the smallest ``doc_id`` that links lead to, and
    ``kept`` marks the document that bears it.  Null, empty and blank texts have
    no shingles and stand alone.  Rows with a null id take part; such a row is
    kept only if its whole component has no id.  ``text_key`` is a hash of the
    text, and ``component`` names the component also where ids are null.
    """
    if not LEAST_SIMILARITY <= similarity < 100:
        raise ValueError(f"similarity must be from {LEAST_SIMILARITY} to 99 percent, not {similarity}")
    text_key = F.xxhash64("text").alias("text_key")
    sets = cut_lineage(spark, documents.select("doc_id", text_key, sketched("text", tree_entries(similarity)).alias("s")).select("doc_id", "text_key", "s.*"))
    items = sets.where("n_shingles > 0").groupBy("item").agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "sketch", "entries")).alias("s"), F.min("doc_id").alias("least_id"))
    items = cut_lineage(spark, items.select("item", "least_id", "s.*"))

    nodes, deep = _nodes(items)
    proposed = nodes.repartition("node").sortWithinPartitions("node").mapInArrow(lambda batches: _compare_nodes(batches, similarity), "a binary, b binary")
    clusters = connected_components(spark, proposed.union(deep))

    member = clusters.join(items.select("item", "doc_id", "text_key", "n_shingles"), F.col("node") == F.col("item"))
    weight = F.greatest(F.count("*") / PART_ITEMS, F.sum("n_shingles") / PART_SHINGLES)
    parts = member.groupBy("root").agg(F.ceil(weight).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("item"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    member = member.join(parts, "root").select("root", "item", "doc_id", "text_key", own.alias("own"), other)
    part = F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other"))
    member = member.select("item", F.col("doc_id").alias("id"), F.col("text_key").alias("key"), part.alias("part"))
    texts = documents.select("doc_id", "text", text_key)
    texts = texts.join(member, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))).select("part", "item", "text")
    links = texts.repartition("part").sortWithinPartitions("part").mapInArrow(lambda batches: _confirm(batches, similarity), "a binary, b binary")

    linked = connected_components(spark, links).withColumnRenamed("node", "item")
    rooted = items.select("item", "least_id").join(linked, "item", "left").withColumn("root", F.coalesce("root", "item"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    # Rows without shingles must not meet in the join, however many there are.
    full = sets.where("n_shingles > 0").join(named.select("item", "component_id", F.col("root").alias("component")), "item")
    alone = sets.where("n_shingles = 0").withColumn("component_id", F.col("doc_id")).withColumn("component", F.lit(None).cast("binary"))
    columns = ["doc_id", "n_shingles", "component_id"], ["text_key", "component"]
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return full.unionByName(alone, allowMissingColumns=True).select(*columns[0], kept, *columns[1])


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The documents without their near copies: of each component, the row with the smallest id stays.

    Of rows that repeat both id and text, one stays.  Texts without words all stay.
    """
    groups = near_duplicates(spark, documents, similarity).where(F.col("component").isNotNull())
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("f"))
    own_id, own_text, key = (free_name(documents, n) for n in ("_id", "_text", "_key"))
    first = first.select(F.col("f.doc_id").alias(own_id), F.col("f.text_key").alias(own_text))
    keyed = documents.withColumn(key, F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.col(key) == F.col(own_text))
    wordy = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    chosen = keyed.where(wordy).join(first, same, "left_semi").dropDuplicates(["doc_id", key])
    return chosen.drop(key).unionByName(documents.where(~wordy))
