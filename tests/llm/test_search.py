"""Vector search against all inner products."""

import random

import numpy as np

from paylens.llm.exact_search import exact_top_k, usable, whole_numbers
from paylens.llm.nearest import nearest
from pyspark.sql import functions as F


def best(vectors, queries, k):
    """(query, rank, id, score) of the k highest inner products, ties by id."""
    out = []
    for q in sorted(queries):
        scores = [(-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def frame(spark, vectors, repeats=()):
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    rows += [rows[k] for k in repeats] + [(None, rows[0][1])]
    return spark.createDataFrame(rows, "vec_id long, vector array<double>").selectExpr("*", "1 AS score", "2 AS shard")


def test_exact_search_equals_brute_force(spark):
    pick = np.random.default_rng(3)
    vectors = {i: pick.integers(-4, 5, 6) for i in range(700)}  # small whole numbers, so that many scores tie
    vectors |= {1_000: np.zeros(6), 1_001: vectors[5], 1_002: vectors[5]}
    table = frame(spark, vectors, repeats=(5, 5, 9))
    asked = [i for i in vectors if i % 20 == 0]
    for shard, block in ((4_096, 4_096), (90, 11)):
        got = exact_top_k(table, table.where("vec_id % 20 = 0"), k=7, shard_rows=shard, block_rows=block)
        assert sorted(map(tuple, got.collect())) == best(vectors, asked, 7)
    few = {1: [1], 2: [2], 40: [3]}
    got = exact_top_k(frame(spark, few), frame(spark, few).where("vec_id = 40"))
    assert sorted(map(tuple, got.collect())) == [(40, 1, 2, 6), (40, 2, 1, 3)]
    assert exact_top_k(table.limit(0), table.limit(0)).count() == 0


def test_usable_vectors_and_rounding(spark):
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [1.0, None]), (4, [float("inf")]), (5, [float("nan")]), (6, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").where(usable(F.col("embedding")))
    assert [tuple(r) for r in table.select("vec_id", whole_numbers(F.col("embedding"))).collect()] == [(1, [512.0, -1.0])]


def test_near_search_finds_most_and_scores_exactly(spark):
    pick = np.random.default_rng(8)
    centres = pick.normal(size=(30, 12))
    vectors = {i: centres[i % 30] * 2 + pick.normal(size=12) for i in range(3_000)}
    vectors[3_001] = vectors[40]
    table = frame(spark, vectors, repeats=(7, 7))
    asked = [i for i in vectors if i % 50 == 0]
    got = [tuple(r) for r in nearest(table, table.where("vec_id % 50 = 0"), k=10).collect()]
    want = best(vectors, asked, 10)
    assert len(got) == len(want)
    assert len({(q, i) for q, _, i, _ in got} & {(q, i) for q, _, i, _ in want}) >= 0.9 * len(want)
    for q, _, i, score in got:
        assert q != i and np.isclose(score, vectors[q] @ vectors[i], rtol=1e-12)
    by_query = sorted(got)
    assert all(a[0] != b[0] or (a[1] + 1 == b[1] and (-a[3], a[2]) < (-b[3], b[2])) for a, b in zip(by_query, by_query[1:]))
    assert nearest(table.limit(0), table.limit(0)).count() == 0
    few = {random.Random(k).randrange(99): [k, 1] for k in range(1, 4)}
    assert nearest(frame(spark, few), frame(spark, few), k=5).count() == 6
