"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storing import stored


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of each batch, replaced by edges from every node to the smallest one they join it to."""
    for batch in batches:
        parent: dict[int, int] = {}

        def find(node: int) -> int:
            root = node
            while parent.setdefault(root, root) != root:
                root = parent[root]
            while parent[node] != root:
                parent[node], node = root, parent[node]
            return root

        for a, b in zip(batch["src"].to_pylist(), batch["dst"].to_pylist(), strict=True):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
        joined = [(node, find(node)) for node in parent]
        yield pa.RecordBatch.from_pydict({"src": pa.array([n for n, r in joined if n != r], pa.int64()),
                                          "dst": pa.array([r for n, r in joined if n != r], pa.int64())})


def _state(edges: DataFrame) -> tuple:
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest of them: the larger ones, or the smaller ones and the node."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) if larger else edges
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("root"))
    tied = both.join(least, "src")
    if larger:
        out = tied.where("dst > src").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    else:
        out = (tied.select(F.col("dst").alias("src"), F.col("root").alias("dst"))
               .unionByName(least.select("src", F.col("root").alias("dst"))))
    return out.where("src <> dst").distinct()


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """``(node, root)`` for every node of ``edges (src, dst)``; ``root`` is its component's smallest node.

    Alternates two contractions that keep the number of edges: each node ties its larger
    neighbours, then its smaller ones, to the smallest node it knows. The number of
    passes follows the logarithm of a component's size, and no component is gathered in
    one task. Edges that lie in one batch are contracted there first, which saves most
    passes. An edge table without rows gives no rows.
    """
    edges = stored(edges.select(F.col("src").cast("long"), F.col("dst").cast("long")).where("src <> dst")
                   .distinct().mapInArrow(_contracted, "src long, dst long").distinct(), job)
    before, now = None, _state(edges)
    while before != now:
        edges = stored(_star(_star(edges, larger=True), larger=False), job)
        before, now = now, _state(edges)
    return (edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
            .unionByName(edges.select(F.col("dst").alias("node"), F.col("dst").alias("root"))).distinct())
