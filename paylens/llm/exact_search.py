"""Exact search for the vectors with the largest inner products.

Candidates are dealt into shards of bounded size, and queries into blocks.
Each task has one shard and one block, and builds a KD-tree of the shard: every
node splits its rows at the median of their widest column and knows the tight
box around them. A query opens the node with the best possible score first and
stops when no box left can beat its k-th best so far. That score comes from a
first look at a single shard and travels with the query to all others.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from paylens.workspace import written


FOUND = "query_id long, vec_id long, score long"


class Tree(NamedTuple):
    """Nodes in the order they were made; a leaf has no children but rows."""

    low: np.ndarray
    high: np.ndarray
    children: list[tuple[int, int] | None]
    rows: list[np.ndarray | None]


def build_tree(vectors: np.ndarray, leaf_rows: int = 256) -> Tree:
    low, high, children, rows = [], [], [None], [np.arange(len(vectors))]
    node = 0
    while node < len(rows):
        own = vectors[rows[node]]
        low.append(own.min(0))
        high.append(own.max(0))
        width = high[-1] - low[-1]
        if len(own) > leaf_rows and width.max() > 0:
            order = np.argpartition(own[:, width.argmax()], len(own) // 2)
            children[node] = (len(rows), len(rows) + 1)
            rows += [rows[node][order[: len(own) // 2]], rows[node][order[len(own) // 2 :]]]
            children += [None, None]
            rows[node] = None
        node += 1
    return Tree(np.array(low), np.array(high), children, rows)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def search(
    tree: Tree, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, least: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the k best for each query, best first, ties by id.

    Leaves out what scores below ``least``, and the query's own id.
    """
    best = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T  # no row of a box scores more
    found = []
    for query, me, limit, most in zip(queries, own, least, best):
        top_ids, top_scores, heap = ids[:0], np.zeros(0), [(-most[0], 0)]
        while heap and -heap[0][0] >= limit:
            node = heapq.heappop(heap)[1]
            if tree.children[node]:
                for child in tree.children[node]:
                    heapq.heappush(heap, (-most[child], child))
                continue
            rows = tree.rows[node]
            scores = vectors[rows] @ query
            good = (scores >= limit) & (ids[rows] != me)
            top_ids = np.concatenate([top_ids, ids[rows[good]]])
            top_scores = np.concatenate([top_scores, scores[good]])
            order = np.lexsort((top_ids, -top_scores))[:k]
            top_ids, top_scores = top_ids[order], top_scores[order]
            if len(order) == k:
                limit = max(limit, top_scores[-1])
        found.append((top_ids, top_scores))
    return found


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite."""
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    return F.coalesce(F.forall(vector, finite) & (F.size(vector) > 0), F.lit(False))


def exact_top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 4_096, block_rows: int = 4_096
) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): each query's k best inner products.

    Both tables have vec_id and ``vector``, an array of doubles that hold whole
    numbers; a missing component at the end counts as 0. Scores are exact while
    they stay below 2 ** 53. A query is never its own result; equal scores go
    by the smaller vec_id; with fewer than k candidates, all are returned. Rows
    without an id take no part, and of repeated rows one counts.
    """
    vectors, queries = (
        written(t.where("vec_id IS NOT NULL").select("vec_id", "vector").dropDuplicates(["vec_id"]), "vectors")
        for t in (vectors, queries)
    )
    count, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    asked, asked_width = queries.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width, shards, blocks = max(width, asked_width), -(-count // shard_rows) or 1, -(-asked // block_rows) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def compare(shard: pa.Table, block: pa.Table) -> pa.Table:
        rows = []
        if shard.num_rows and block.num_rows:
            own, matrix = block["vec_id"].to_numpy(), _matrix(shard["vector"], width)
            found = search(
                build_tree(matrix), matrix, shard["vec_id"].to_numpy(), _matrix(block["vector"], width), own,
                block["least"].to_numpy(), k,
            )
            rows = [(np.full(len(i), q), i, s) for q, (i, s) in zip(own, found)]
        columns = [np.concatenate([np.zeros(0), *c]).astype(np.int64) for c in (zip(*rows) if rows else ((), (), ()))]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def in_shards(candidates: DataFrame, asking: DataFrame) -> DataFrame:
        candidates = candidates.select("*", every(blocks).alias("block"))
        pairs = candidates.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block"))
        return pairs.applyInArrow(compare, FOUND)

    sharded = vectors.withColumn("shard", part(shards))
    asking = queries.withColumn("block", part(blocks))
    unknown = F.lit(float("-inf")).alias("least")
    first = in_shards(sharded.where("shard = 0"), asking.select("*", F.lit(0).alias("shard"), unknown))
    kth = first.groupBy("query_id").agg(F.min("score").cast("double").alias("kth"), F.count(F.lit(1)).alias("n"))
    kth = kth.where(F.col("n") == k)
    limited = asking.join(kth, asking["vec_id"] == kth["query_id"], "left").select(
        "vec_id", "vector", "block", F.coalesce("kth", F.lit(float("-inf"))).alias("least"), every(shards).alias("shard")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = in_shards(sharded, limited).withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
