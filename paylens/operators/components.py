"""Connected components of a table of links, wholly inside Spark."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.workspace import written


#: Nodes that a task joins up before it hands their links on.
MOST_NODES = 1_000_000


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's links, with each node linked to the smallest one that it hangs together with there."""
    above: dict = {}

    def top(node):
        while (up := above.get(node, node)) != node:
            above[node] = above.get(up, up)
            node = up
        return node

    def stars() -> pa.RecordBatch:
        nodes = [node for node, up in above.items() if node != up]
        return pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(map(top, nodes), kind)], ["node", "low"])

    kind = None
    for batch in batches:
        kind = batch.schema.field("node").type
        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            a, b = top(a), top(b)
            if a != b:
                above[max(a, b)] = min(a, b)
        if len(above) > MOST_NODES:
            yield stars()
            above.clear()
    if above:
        yield stars()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node that isn't its component's smallest.

    ``links`` has the columns a and b. Each task first joins up what it has, as
    most groups are small. Then every round hangs each node's neighbours
    under the smallest one that it sees, first the larger neighbours and then
    the smaller ones, so the longest path shrinks by a constant factor until
    all nodes hang directly under their component's smallest. Links are only
    ever joined on one node at a time and never gathered into a list.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    edges = written(edges.mapInArrow(_joined_up, edges.schema).distinct(), "links")
    state = None
    while (now := tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())) != state:
        state = now
        both = edges.union(edges.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("seen")).select("node", F.least("node", "seen").alias("top"))
        hung = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("top").alias("low"))
        edges = written(hung.distinct(), "links-up")
        least = edges.groupBy("node").agg(F.min("low").alias("top"))
        moved = edges.join(least, "node").where("low != top").select(F.col("low").alias("node"), F.col("top").alias("low"))
        edges = written(moved.union(least).distinct(), "links-down")
    return edges.select("node", F.col("low").alias("component"))
