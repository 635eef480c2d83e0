"""Connected components of a graph given as pairs of 64-bit nodes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources import files

#: Pairs that one task joins into components of its own.
PAIRS = 1_000_000


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (node, smallest node reached) of what a partition's pairs connect."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (parent := above.setdefault(node, node)) != node:
            above[node] = node = above[parent]
        return node

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            low, high = sorted((top(a), top(b)))
            above[high] = low
    nodes = [node for node in above if top(node) != node]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(top, nodes), pa.int64())], ["a", "b"])


def _least(pairs: DataFrame) -> DataFrame:
    """Each pair (a, b) with the smallest node among a and its partners."""
    low = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return pairs.join(low, "a")


def _star_round(pairs: DataFrame) -> DataFrame:
    """Hang larger partners, then smaller ones, on the smallest neighbour.

    These are the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014).
    """
    both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _least(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    large = large.filter("a > b").distinct()
    small = _least(large)
    small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", F.col("low").alias("b")))
    return small.filter("a > b").distinct()


def component_labels(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node of `pairs`, the smallest node naming its component.

    Takes any two 64-bit columns; order and repeats do not matter, and self-pairs
    are ignored.  Each task first joins a bounded number of pairs.  If that took
    more than one task, star rounds follow until nothing changes, a number that
    grows with the logarithm of the longest chain left; each round starts from a
    reliable checkpoint.
    """
    first, second = pairs.columns
    pairs = pairs.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    pairs = files.checkpointed(pairs.filter("a > b").distinct())
    parts = max(1, math.ceil(pairs.count() / PAIRS))
    dealt = pairs.coalesce(1) if parts == 1 else pairs.repartition(parts, "b")
    pairs = files.checkpointed(dealt.mapInArrow(_joined, "a long, b long"))
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, now = None, None
    while parts > 1 and (before is None or now != before):
        before = now or pairs.agg(mark).first()[0]
        pairs = files.checkpointed(_star_round(pairs))
        now = pairs.agg(mark).first()[0]
    members = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(pairs.select("b", "b").distinct())
