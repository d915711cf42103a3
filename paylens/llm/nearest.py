"""Approximate search for the vectors with the largest inner products.

Vectors are put into lists around centres, and a query looks into the lists
whose centres are nearest to it. Within a list it doesn't compute whole
distances: vectors are rotated, so that any block of columns is a fair sample
of them all, and after each block a test drops the candidates whose distance
so far is too large for one of the nearest.

An extra column turns the search for large inner products into one for small
distances: with it, all vectors have the same length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from paylens.workspace import written


_FOUND = "query_id long, vec_id long, score double"


class Index(NamedTuple):
    """Rotation, centres of the lists, the longest vector's length, lists to look into."""

    turn: np.ndarray
    centres: np.ndarray
    length: float
    probes: int


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def turned(vectors: np.ndarray, index: Index, query: bool = False) -> np.ndarray:
    """Vectors with their extra column (0 for queries), rotated."""
    rest = np.maximum(index.length**2 - (vectors * vectors).sum(1), 0)
    return np.hstack([vectors, (0 * rest if query else np.sqrt(rest))[:, None]]) @ index.turn


def fit(sample: np.ndarray, length: float, lists: int, k: int, recall: float, seed: int = 7) -> Index:
    """Centres by k-means, and as many probes as ``recall`` takes in the sample."""
    draw = np.random.default_rng(seed)
    turn, _ = np.linalg.qr(draw.normal(size=(sample.shape[1] + 1,) * 2))
    index = Index(turn, np.zeros((0, 0)), length, 0)
    rows, asking = turned(sample, index), turned(sample[:200], index, query=True)
    centres = rows[draw.choice(len(rows), min(lists, len(rows)), replace=False)]
    for _ in range(8):
        near = _distances(rows, centres).argmin(1)
        size = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    near = _distances(rows, centres).argmin(1)
    best = np.argsort(_distances(asking, rows), 1)[:, : k + 1]
    place = np.argsort(np.argsort(_distances(asking, centres), 1), 1)  # when a query would open each list
    opened = np.sort(np.take_along_axis(place, near[best], 1).ravel())
    return Index(turn, centres, length, int(opened[min(len(opened) - 1, int(recall * len(opened)))]) + 1)


def scan(
    rows: np.ndarray, query: np.ndarray, k: int, block: int = 16, doubt: float = 2.1
) -> np.ndarray:
    """Positions of the k rows nearest to a query, give or take the test's errors."""
    width = rows.shape[1]
    first = rows[: 2 * k] - query
    limit = np.partition((first * first).sum(1), k - 1)[k - 1] if len(first) >= k else np.inf
    at, partial = np.arange(len(rows)), np.zeros(len(rows))
    for start in range(0, width, block):
        part = rows[at, start : start + block] - query[start : start + block]
        partial = partial + (part * part).sum(1)
        seen = min(start + block, width)
        slack = 1.0 if seen == width else (1 + doubt / np.sqrt(seen)) ** 2
        open_ones = partial * (width / seen) <= limit * slack + 1e-9
        at, partial = at[open_ones], partial[open_ones]
    if len(at) <= k:
        return at
    kth = np.partition(partial, k - 1)[k - 1]
    return at[partial <= kth + 1e-9]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, lists: int = 64, sample_rows: int = 20_000,
    recall: float = 0.98, piece_rows: int = 4_096,
) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): k near-best inner products a query.

    Both tables have vec_id and ``vector``, arrays of doubles; those that don't
    have the most common length take no part, nor do rows without an id or of
    length 0. Every vector is in the index; only its centres and the number of
    lists to open are fitted on at most ``sample_rows`` vectors. Scores are
    exact. A query is never its own result; equal scores go by the smaller
    vec_id; so many lists are opened that they hold k candidates at least, if
    there are as many. Of repeated rows one counts.
    """
    spark = vectors.sparkSession
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    vectors = vectors.where("vec_id IS NOT NULL").select("vec_id", "vector", squares.alias("squares")).where("squares > 0")
    vectors = written(vectors.dropDuplicates(["vec_id"]), "vectors")
    common = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = common.width
    vectors = vectors.where(F.size("vector") == width)
    most = vectors.agg(F.max("squares")).first()[0]
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()
    few = max(1, min(lists, sample.num_rows // (4 * k)))
    index = fit(_matrix(sample["vector"], width), float(np.sqrt(most)), few, k, recall)
    shared = spark.sparkContext.broadcast(index)  # its size depends on the number of lists only

    def lists_of(vector: str, probes: int, query: bool):
        def near(column: pa.Array) -> pa.Array:
            rows = turned(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width), shared.value, query)
            chosen = np.argsort(_distances(rows, shared.value.centres), 1, kind="stable")[:, :probes]
            ends = np.arange(0, chosen.size + 1, probes, dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(chosen.ravel().astype(np.int32)))

        near.__annotations__ = {"column": pa.Array, "return": pa.Array}
        return F.arrow_udf(near, "array<int>")(vector)

    indexed = written(vectors.select("vec_id", "vector", F.get(lists_of("vector", 1, False), F.lit(0)).alias("list")), "lists")
    held = [row["count"] for row in indexed.groupBy("list").count().collect()]  # a row a list
    held, probes = sorted(held + [0] * (len(index.centres) - len(held))), index.probes
    while probes < len(held) and sum(held[:probes]) <= k:
        probes += 1
    pieces = indexed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / piece_rows).cast("int").alias("pieces"))
    rows = indexed.join(F.broadcast(pieces), "list").withColumn("piece", F.pmod(F.xxhash64("vec_id"), "pieces").cast("int"))
    rows = rows.select("list", "piece", "vec_id", "vector")
    asking = queries.select("vec_id").dropDuplicates().join(vectors, "vec_id").select(
        "vec_id", "vector", F.explode(lists_of("vector", probes, True)).alias("list")
    )
    asking = asking.join(F.broadcast(pieces.toDF("list", "parts")), "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("piece"), "vec_id", "vector"
    )

    def compare(piece: pa.Table, asked: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if piece.num_rows and asked.num_rows:
            ids, plain, wanted = piece["vec_id"].to_numpy(), _matrix(piece["vector"], width), _matrix(asked["vector"], width)
            flat, points = turned(plain, shared.value), turned(wanted, shared.value, query=True)
            for me, query, point in zip(asked["vec_id"].to_numpy(), wanted, points):
                at = scan(flat, point, k + 1)
                at = at[ids[at] != me]
                scores = plain[at] @ query
                order = np.lexsort((ids[at], -scores))[:k]
                for column, values in zip(found, (np.full(len(order), me), ids[at[order]], scores[order])):
                    column.append(values)
        return pa.table([np.concatenate(c) for c in found], ["query_id", "vec_id", "score"])

    pairs = rows.groupBy("list", "piece").cogroup(asking.groupBy("list", "piece")).applyInArrow(compare, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = pairs.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
