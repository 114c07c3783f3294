"""Find passages of a benchmark in documents, with DataFrame operations only.

An item is searched for in windows of its own length in words.  Windows start
wherever a document shares a five-word shingle with the item, since nothing
similar can start elsewhere.  A window and an item are compared in two steps:

* SimHash: both have a 64-bit fingerprint of their words, and fingerprints are
  matched on each of their sixteen 4-bit blocks.  Two fingerprints that differ
  in at most 15 bits agree in one block at least, so none within that radius is
  missed.
* Shingles: candidates within the radius are kept if the similarity of their
  five-word shingles, weighted by occurrence, reaches the threshold.

Words are runs of letters and digits in lower case, so changes of case,
punctuation or line breaks hide nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.graph import free_name

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 15
BLOCKS = RADIUS + 1

# Benchmark rows (shingles or fingerprint blocks) up to this number are sent to all executors; more are shuffled.
BROADCAST_ROWS = 500_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it in ``body``, also inside functions over arrays."""
    return F.transform(F.array(value), body)[0]


def word_hashes(text: str | Column) -> Column:
    """Hashes of a text's words, in order; empty for null."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingles(hashes: Column, words: int) -> Column:
    """Hashes of every run of ``words`` words; empty for shorter texts."""

    def runs(h: Column) -> Column:
        from_each = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, words)]))
        return F.slice(from_each, F.lit(1), F.greatest(F.size(h) - (words - 1), F.lit(0)))

    return let(hashes, runs)


def simhash(hashes: Column) -> Column:
    """The 64-bit fingerprint whose bits are the majority of the words' hash bits."""

    def bit(h: Column, k: Column) -> Column:
        votes = F.aggregate(h, F.lit(0), lambda n, x: n + 1 - 2 * F.getbit(x, k).cast("int"))
        return F.when(votes < 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), k)).otherwise(F.lit(0).cast("bigint"))

    return let(hashes, lambda h: F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda n, k: n.bitwiseOR(bit(h, k))))


def _block(fingerprint: str) -> Column:
    """One row for each 4-bit block of a fingerprint: its place and value, packed."""
    return F.explode(F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda b: b * 16 + F.call_function("shiftrightunsigned", F.col(fingerprint), b * 4).bitwiseAND(F.lit(15))))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared occurrences of shingles over all occurrences, 0 to 1."""
    times = lambda xs, x: F.size(F.filter(xs, lambda y: y == x))
    shared = lambda p: F.aggregate(F.array_distinct(p["a"]), F.lit(0), lambda n, x: n + F.least(times(p["a"], x), times(p["b"], x)))
    return let(F.struct(a.alias("a"), b.alias("b")), lambda p: let(shared(p), lambda n: n / (F.size(p["a"]) + F.size(p["b"]) - n)))


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, position, similarity``, one row per pair.

    ``position`` is the word at which the best window starts, from 0.  Items
    with fewer than five words are one shingle.  Null and empty texts match
    nothing; rows that repeat an id count as one document of that id.
    """
    items = benchmark.select("item_id", word_hashes("text").alias("item")).where(F.size("item") > 0)
    items = items.withColumn("length", F.size("item"))
    width = F.least("length", F.lit(SHINGLE_WORDS)).alias("width")
    words = {r["width"]: r["words"] for r in items.groupBy(width).agg(F.sum("length").alias("words")).collect()}
    hint = F.broadcast if BLOCKS * sum(words.values()) <= BROADCAST_ROWS else (lambda df: df)
    matches = _matches(documents, items.where(F.col("length") >= SHINGLE_WORDS), SHINGLE_WORDS, hint)
    for short in sorted(words.keys() - {SHINGLE_WORDS}):
        matches = matches.union(_matches(documents, items.where(F.col("length") == short), short, hint))
    best = matches.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("position")).alias("p"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.p")).alias("position"), "best.similarity")


def _matches(documents: DataFrame, items: DataFrame, width: int, hint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Windows that match an item in shingles of ``width`` words: ``doc_id, item_id, position, similarity``."""
    # A row is known by its id and its text, as ids may be null or repeat.
    key = ["doc_id", F.xxhash64("text").alias("text_key")]
    sought = items.select("length", F.posexplode(shingles(F.col("item"), width)).alias("offset", "shingle")).distinct()
    runs = documents.select(*key, F.posexplode(shingles(word_hashes("text"), width)).alias("at", "shingle"))
    position = F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("position")
    starts = runs.join(hint(sought), "shingle").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.struct(position, "length").alias("w"))
    starts = starts.groupBy("id", "key").agg(F.collect_set("w").alias("windows"))

    def cut(h: Column) -> Column:
        return F.transform("windows", lambda w: F.struct(w["position"].alias("position"), w["length"].alias("length"), F.slice(h, w["position"] + 1, w["length"]).alias("words")))

    texts = documents.select(*key, "text").join(starts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    windows = texts.select("doc_id", F.explode(let(word_hashes("text"), cut)).alias("w")).select("doc_id", "w.*")
    windows = windows.withColumn("window_print", simhash(F.col("words"))).withColumn("block", _block("window_print"))
    prints = items.withColumn("item_print", simhash(F.col("item"))).withColumn("block", _block("item_print"))

    near = F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    pairs = windows.join(hint(prints), ["length", "block"]).where(near)
    similarity = weighted_similarity(shingles(F.col("words"), width), shingles(F.col("item"), width))
    return pairs.select("doc_id", "item_id", "position", similarity.alias("similarity")).where(F.col("similarity") >= SIMILARITY)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no item of the benchmark.

    A row is judged by its own text, also where other rows share its id or have
    no id either.  Rows that repeat id and text stay or go together; null and
    empty texts stay.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    leak = free_name(documents, "_leak")
    leaks = contaminated(documents.select(row.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(leak)).distinct()
    return documents.join(leaks, row.eqNullSafe(F.col(leak)), "left_anti")
