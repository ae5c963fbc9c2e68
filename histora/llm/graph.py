"""Connected components of a set of links, without gathering any component.

Each partition first replaces its links by a spanning star forest. Then large
and small stars alternate: every node hands its larger neighbours, and then its
smaller ones, to its smallest neighbour, until nothing changes and every node
points at the smallest node of its component. The number of rounds grows with
the logarithm of the component's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histora.llm.common import materialise

_LINK = "a long, b long"


def star_forest(pairs: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """(node, smallest node of its group) for all nodes of ``pairs`` but the smallest."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (above := parent.setdefault(top, top)) != top:
            top = above
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return [(x, root(x)) for x in parent if root(x) != x]


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:  # batch by batch, so that memory stays bounded
        stars = star_forest(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True))
        yield pa.RecordBatch.from_arrays([pa.array([s[i] for s in stars], pa.int64()) for i in (0, 1)], ["a", "b"])


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but each component's smallest.

    The component is the smallest node that can be reached.
    """
    links = links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long"))
    links = materialise(links.mapInArrow(_forest, _LINK).distinct())
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = materialise(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = materialise(large)
        lowest = materialise(large.groupBy("a").agg(F.min("b").alias("low")))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialise(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
