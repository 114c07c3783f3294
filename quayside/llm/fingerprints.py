"""Near-duplicate documents by SimHash, with an exact comparison of all fingerprints in tiles.

A text's fingerprint takes the majority of the hash bits of its four-word
shingles, and fingerprints that differ in few bits are linked.  Distinct
fingerprints are dealt to tiles by the population counts of their four 16-bit
quarters.  Fingerprints differ in at least as many bits as their counts do, so a
tile only meets the tiles whose counts are within the radius: no pair is missed,
and most are never looked at.  Two tiles are compared whole, by exclusive-or and
bit counts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.graph import connected_components, cut_lineage, local_components
from quayside.llm.text_arrays import Words, blocks, ragged, words_of

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
QUARTERS = 4
TILE = 2_048
# Rows of a tile compared with the other tile at a time.
STRIP = 256
# Shingles hashed at a time.
HASHED = 250_000
# Documents with one fingerprint are spread over so many parts when they look up their component.
SALTS = 16


def _joined(words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The lower-case words with one space after each, and where each starts and ends."""
    size = words.ends - words.starts
    starts = np.cumsum(size + 1) - size - 1
    data = np.full(int((size + 1).sum()), ord(" "), dtype=np.uint8)
    data[ragged(starts, size)] = words.data[ragged(words.starts, size)]
    return data.tobytes(), starts, starts + size


def _fingerprints(words: Words) -> np.ndarray:
    """The fingerprint of each text of a block; zero for texts without words."""
    data, starts, ends = _joined(words)
    count = words.counts()
    runs = np.where(count >= SHINGLE_WORDS, count - SHINGLE_WORDS + 1, (count > 0).astype(np.int64))
    first = ragged(words.first[:-1], runs)
    text = np.repeat(np.arange(words.texts), runs)
    last = first + np.minimum(count, SHINGLE_WORDS)[text] - 1
    votes = np.zeros((words.texts, 64), dtype=np.int64)
    for at in range(0, len(first), HASHED):
        part = slice(at, at + HASHED)
        spans = zip(starts[first[part]].tolist(), ends[last[part]].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        owner, begin = np.unique(text[part], return_index=True)
        votes[owner] += np.add.reduceat(bits, begin, axis=0, dtype=np.int64)
    majority = (2 * votes > runs[:, None]).astype(np.uint8)
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def fingerprint(text: str) -> Column:
    """The 64-bit SimHash of each text's four-word shingles, repeats included.

    Words are split at spaces and the control characters 9 to 13, and A-Z are
    lower-cased.  A text with fewer words is one shingle; null, empty and blank
    texts have the fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = [_fingerprints(words_of(block)).view(np.int64) for _, block in blocks(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64))

    return simhash(text)


def _tile(bits: str | Column) -> Column:
    """The population counts of a fingerprint's quarters, as one number with a byte for each."""
    quarter = lambda k: F.bit_count(F.shiftrightunsigned(bits, 16 * k).bitwiseAND(F.lit(0xFFFF)))
    return sum((quarter(k).cast("long") * (1 << (8 * k)) for k in range(1, QUARTERS)), quarter(0).cast("long"))


def _near_counts(radius: int) -> list[int]:
    """What to add to a tile's number to reach each tile within the radius, one of every two opposite steps only."""
    steps = itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
    near = [s for s in steps if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS]
    return [sum(n << (8 * k) for k, n in enumerate(s)) for s in near]


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of each pair of tiles, each to the first of those that it leads to."""
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            left, right = (np.asarray(x.values).view(np.uint64) for x in (left, right))
            pairs = [np.zeros((2, 0), np.int64)]
            for at in range(0, len(left), STRIP):
                apart = np.bitwise_count(left[at : at + STRIP, None] ^ right[None, :])
                pairs.append(np.stack(np.nonzero(apart <= radius)) + [[at], [len(left)]])
            a, b = np.concatenate(pairs, axis=1)
            both = np.concatenate([left, right]).view(np.int64)
            root = local_components(len(both), a, b)
            linked = np.flatnonzero(both != both[root])
            yield pa.RecordBatch.from_arrays([pa.array(both[linked]), pa.array(both[root[linked]])], ["a", "b"])


def similar_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct fingerprints in ``bits``.  A chain of links leads
    from each to all that it is linked with, but not every pair has a link of its own.
    """
    tiled = prints.select("bits", _tile(F.col("bits")).alias("tile"))
    # There are at most 17 ** 4 tiles, so their sizes can be sent to all tasks.
    parts = tiled.groupBy("tile").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).alias("part")
    tiles = tiled.join(F.broadcast(parts), "tile").groupBy("tile", part).agg(F.collect_list("bits").alias("prints"))
    tiles = cut_lineage(prints.sparkSession, tiles)
    near = F.explode(F.array(*[F.col("tile") + n for n in _near_counts(radius)])).alias("tile")
    left = tiles.select(near, F.col("tile").alias("own"), F.col("part").alias("own_part"), F.col("prints").alias("left"))
    pairs = left.join(tiles.withColumnRenamed("prints", "right"), "tile")
    once = (F.col("own") != F.col("tile")) | (F.col("own_part") <= F.col("part"))
    return pairs.where(once).select("left", "right").mapInArrow(lambda batches: _compare(batches, radius), "a long, b long")


def fingerprint_groups(spark: SparkSession, documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id, bits, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links between fingerprints
    lead to.  Texts without words share the fingerprint 0 and are linked like
    any others.  Rows that repeat an id are documents of their own; null ids
    take part, and a component without any id has a null ``component_id``.
    """
    marked = cut_lineage(spark, documents.select("doc_id", fingerprint("text").alias("bits")))
    prints = cut_lineage(spark, marked.groupBy("bits").agg(F.min("doc_id").alias("least")))
    roots = connected_components(spark, similar_fingerprints(prints, radius)).withColumnRenamed("node", "bits")
    rooted = prints.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("bits", "component_id")
    salted = named.withColumn("salt", F.explode(F.array(*[F.lit(n) for n in range(SALTS)])))
    marked = marked.withColumn("salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
    return marked.join(salted, ["bits", "salt"]).select("doc_id", "bits", "component_id")
