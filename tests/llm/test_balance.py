"""Source mixes and byte-balanced shards."""

import numpy as np
from pyspark.sql import functions as F

from paylens.llm.mixing import mix_sources
from paylens.llm.sharding import difference, shard_documents


def planned(sizes, weights=(1, 2, 3), most=3):
    """Targets by resharing the excess step by step."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    capped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        rest = total - sum(capped.values())
        part = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: most * sizes[s] for s in free if part[s] > most * sizes[s]}
        if not over:
            return capped | part
        capped |= over


def test_mix_meets_its_targets(spark):
    pick = np.random.default_rng(5)
    rows = [(k, s, int(n)) for k, (s, n) in enumerate(
        (s, n) for s, many in (("b", 5000), ("a", 300), ("é", 40), (None, 200), ("Z", 3)) for n in pick.integers(0, 400, many)
    )]
    rows += [(9999, "b", None), (None, "a", 5), (7, "b", 100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("TARGET", F.lit("old"))
    out = mix_sources(docs, block_rows=500).toPandas()
    assert len(out) == len(rows) and out.copies.between(0, 3).all()
    sizes = {}
    for _, source, n in rows:
        sizes[source] = sizes.get(source, 0) + (n or 0)
    targets = planned(sizes)
    for source, group in out.groupby("source", dropna=False):
        source = None if source != source else source
        assert np.allclose(group.target, targets[source]) and (group.source_size == sizes[source]).all()
        assert abs((group.copies * group["size"].fillna(0)).sum() - targets[source]) <= 800
    again = mix_sources(docs, block_rows=500).toPandas()
    key = ["doc_id", "source", "size", "copies"]
    assert out[key].sort_values(key).values.tolist().__repr__() == again[key].sort_values(key).values.tolist().__repr__()


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mix_sources(docs).count() == 0
    blank = spark.createDataFrame([(1, "a", 0), (2, "a", None)], docs.schema)
    assert [r.copies for r in mix_sources(blank).collect()] == [0, 0]


def test_differencing_permutes_and_balances():
    pick = np.random.default_rng(1)
    parts = np.zeros((400, 5))
    parts[:, 0] = pick.integers(1, 1000, 400)
    ends = difference(parts)
    assert (np.sort(ends, 1) == np.arange(5)).all()
    sums = np.bincount(ends.ravel(), parts.ravel())
    assert sums.max() - sums.min() <= 10


def test_shards_keep_copies_and_balance(spark):
    pick = np.random.default_rng(2)
    rows = [(k, f"t{k}", int(n)) for k, n in enumerate(pick.integers(8, 3000, 3000))]
    rows += [(10_000 + k, "copy", 700) for k in range(150)] + [(20_000, None, 8), (20_001, None, 8), (None, "x", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long").withColumn("Shard", F.lit("old"))
    out = shard_documents(docs, ["text", "size"], shards=8, block_units=400).toPandas()
    assert len(out) == len(rows) and out[out.text == "copy"].shard.nunique() == 1
    assert out[out.text.isna()].shard.nunique() == 1
    sums = out.groupby("shard")["size"].sum()
    assert len(sums) == 8 and sums.max() - sums.min() < 0.01 * sums.mean()
    for _, group in out.groupby("shard"):
        assert sorted(group.slot) == list(range(len(group)))
    assert shard_documents(docs.limit(0), ["text", "size"]).count() == 0
