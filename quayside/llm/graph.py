"""Connected components of a large graph, and of many small ones in a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import shared_root

# A node's links are dealt to so many parts.
PARTS = 256


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Keep a result in the shared checkpoint folder, where it outlives lost executors."""
    shared_root(spark)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column; names are compared without case, as Spark does."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a, b``) to the smallest node of its component: ``node, root``.

    Alternates the two star operations: each node first hands its larger
    neighbours, then its smaller ones, to its smallest neighbour.  A hub's links
    are dealt to many parts, each with a copy of the hub's minimum, so none of
    them gathers in one task, and the number of steps grows with the logarithm
    of the graph's size.
    """
    a, b = F.col("a"), F.col("b")
    links = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links, state = cut_lineage(spark, links), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(a.alias("node"), b.alias("root")).union(links.select(b, b).distinct())
        state = now
        large = _with_least(links.union(links.select("b", "a"))).where(b > a)
        large = large.select(b.alias("a"), F.least("m", a).alias("b")).where(a != b).distinct()
        small = _with_least(large)
        handed = small.where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        links = cut_lineage(spark, handed.union(small.select("a", F.col("m").alias("b"))).distinct())


def _with_least(links: DataFrame) -> DataFrame:
    """The links with each node's smallest neighbour ``m``."""
    dealt = links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    least = dealt.groupBy("a", "part").agg(F.min("b").alias("m"))
    everywhere = least.select("a", "part").join(least.groupBy("a").agg(F.min("m").alias("m")), "a")
    return dealt.join(everywhere, ["a", "part"]).select("a", "b", "m")


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node of each node's component, for nodes ``0 .. size - 1``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all() and (root[a] == root[b]).all():
            return root
        root = new


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` so that no group is cut in two."""
    held = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            keys = held[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield held.slice(0, cut).combine_chunks()
                held = held.slice(cut)
    if held is not None:
        yield held.combine_chunks()
