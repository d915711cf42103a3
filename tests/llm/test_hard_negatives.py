"""Hard negatives against all scores computed plainly."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from paylens.llm import hard_negatives as module
from paylens.llm.hard_negatives import hard_negatives, score_bounds


def expected(rows, anchors, scale=256):
    good = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and vector and all(x is not None and math.isfinite(x) for x in vector):
            good[i] = ([math.floor(scale * x) for x in vector], label)
    score = lambda a, b: sum(x * y for x, y in zip(good[a][0], good[b][0]))
    out = []
    for a in anchors & set(good):
        ranked = sorted((i for i in good if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in ranked if good[i][1] == good[a][1]][:5]:
            top = score(a, p)
            hard = [i for i in ranked if good[i][1] != good[a][1] and 50 * top <= 100 * score(a, i) <= 95 * top]
            out += [(a, p, k, i, top, score(a, i)) for k, i in enumerate(hard[:3], 1)]
    return sorted(out)


def test_triples_equal_brute_force(spark, monkeypatch):
    pick = random.Random(2)
    rows = []
    for k in range(400):  # ten directions, with whole-number components so that scores tie
        base = random.Random(k % 10)
        rows.append((k, [float(base.randint(-3, 3) + pick.randint(-1, 1)) * (1 + k % 3) for _ in range(8)], k % 3 if k % 4 else 0))
    rows += [(500, None, 1), (501, [1.0, None], 1), (502, [float("nan")] * 8, 1), (503, [1.0] * 8, None), (None, [1.0] * 8, 1),
             (504, [], 1), (505, [0.0] * 8, 1), (506, [2.0, -1.0], 1), (510, [1.0, 2.0] * 6, 7), (520, [1.0, 2.0] * 6, 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 AS score", "2 AS low")
    want = expected(rows, set(range(0, 600, 10)))
    assert len(want) > 200
    for shard in (4_096, 50):
        monkeypatch.setattr(module, "SHARD_ROWS", shard)
        monkeypatch.setattr(module, "BLOCK_ANCHORS", shard // 5)
        got = [tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
        assert sorted(got) == want


def test_bounds_hold_all_scores():
    random_state = np.random.default_rng(1)
    angle = lambda a, b: np.arccos(np.clip(a @ b.T / np.linalg.norm(a, axis=1)[:, None] / np.linalg.norm(b, axis=1), -1, 1))
    for spread in (0.01, 0.3, 3):
        anchors, references = random_state.normal(size=(30, 5)), random_state.normal(size=(4, 5))
        window = random_state.normal(size=5) + spread * random_state.normal(size=(20, 5))
        norms = [np.linalg.norm(x, axis=1) for x in (anchors, window)]
        low, high = score_bounds(angle(anchors, references), norms[0], angle(window, references), norms[1])
        scores = anchors @ window.T
        assert (low[:, None] <= scores).all() and (scores <= high[:, None]).all()
        assert spread > 0.1 or (high - low).mean() < 1.5 * np.outer(*norms).mean()


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(none, F.col("vec_id") > 0).count() == 0
