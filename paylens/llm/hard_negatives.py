"""Mines hard negatives: vectors of other labels that score almost as high as positives.

Scores are inner products of whole numbers. An anchor's positives are the
highest-scoring vectors of its own label; negatives must score within a share
of a positive's score.

Every vector is stored with its angles to a few reference directions. The
angles between an anchor and a reference, and between the reference and a
vector, bound the angle between anchor and vector. Times both norms, that
bounds their score. Vectors with similar angles lie in one window, and a window
is scored only for anchors whose wanted scores overlap its bounds.

Vectors are dealt into shards and anchors into blocks, both of bounded size,
and each task has one of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.exact_search import usable, whole_numbers
from paylens.workspace import written

#: Most vectors in a shard and anchors in a block, on average; vectors in a window.
SHARD_ROWS, BLOCK_ANCHORS, WINDOW_ROWS = 4_096, 2_048, 128
#: Radians by which an angle may be off, and the share of both norms by which a score bound is widened.
SLACK = 1e-6


def _matrix(vectors: list[bytes], width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, and longer ones are cut to ``width``."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        values = np.frombuffer(vector)[:width]
        row[: len(values)] = values
    return out


def with_angles(rows: DataFrame, references: int = 16) -> DataFrame:
    """Turns ``vector`` into bytes and adds its ``norm`` and ``angles`` to reference directions.

    The directions are those of ``references`` vectors, chosen by the hash of
    their vec_id. Any choice gives the same results.
    """
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(references).select("vector").collect()
    chosen = [np.array(row[0]) for row in chosen]
    chosen = [(v / np.linalg.norm(v)).tobytes() for v in chosen if v.any()]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v).tobytes() for v in batch["vector"].to_pylist()]
            values = _matrix(vectors, max((len(v) // 8 for v in vectors), default=0))
            norm = np.linalg.norm(values, axis=1)
            cosine = values @ _matrix(chosen, values.shape[1]).T / np.maximum(norm, 1)[:, None]
            angles = pa.array(list(np.arccos(np.clip(cosine, -1, 1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(vectors, pa.binary()), pa.array(norm), angles],
                ["vec_id", "label", "vector", "norm", "angles"],
            )

    ids, label = rows.schema["vec_id"].dataType.simpleString(), rows.schema["label"].dataType.simpleString()
    return rows.select("vec_id", "label", "vector").mapInArrow(
        measure, f"vec_id {ids}, label {label}, vector binary, norm double, angles array<double>"
    )


def score_bounds(
    anchor: np.ndarray, anchor_norm: np.ndarray, angles: np.ndarray, norm: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Least and highest score that each anchor can have with any vector of a window.

    ``anchor`` and ``angles`` have a row of angles to the references for each
    anchor and each vector.
    """
    low, high = angles.min(0), angles.max(0)
    nearest = np.maximum(anchor - high, low - anchor).max(1, initial=0)
    around = np.where(anchor + low > np.pi, 2 * np.pi - anchor - low, np.where(anchor + high < np.pi, anchor + high, np.pi))
    most = np.cos(np.maximum(nearest - SLACK, 0))
    least = np.cos(np.minimum(around.min(1, initial=np.pi) + SLACK, np.pi))
    ends, spare = np.array([norm.min(), norm.max()]), SLACK * norm.max() + SLACK
    return (
        anchor_norm * (np.minimum(least * ends[0], least * ends[1]) - spare),
        anchor_norm * (np.maximum(most * ends[0], most * ends[1]) + spare),
    )


def best_in_shard(shard: pa.Table, asks: pa.Table, k: int, other_labels: bool) -> pa.Table:
    """Rows (anchor_id, place, vec_id, score): the k best scores in each wanted range.

    ``asks`` has a list of ranges from ``low`` to ``high`` for each anchor, and
    ``place`` is a range's position. An anchor never finds itself, nor, with
    ``other_labels``, its own label.
    """
    shard = shard.sort_by("vec_id")
    ids, own = shard["vec_id"].to_numpy(), asks["vec_id"].to_numpy()
    found = []
    if len(ids) and len(own):
        vectors = shard["vector"].to_pylist()
        width = max(len(v) // 8 for v in vectors)
        vectors, anchors = _matrix(vectors, width), _matrix(asks["vector"].to_pylist(), width)
        angles, asked_angles = np.array(shard["angles"].to_pylist()), np.array(asks["angles"].to_pylist())
        norm, asked_norm = shard["norm"].to_numpy(), asks["norm"].to_numpy()
        labels, own_labels = (np.array(t["label"].to_pylist()) for t in (shard, asks))
        low, high = (np.array(asks[c].to_pylist(), np.int64) for c in ("low", "high"))
        # One number stands for score and place, higher scores and smaller ids first.
        none = np.iinfo(np.int64).min
        best = np.full((*low.shape, k), none)
        order = np.arange(len(ids))
        if angles.shape[1]:
            order = np.lexsort((angles.min(1), angles.argmin(1)))
        for window in (order[a : a + WINDOW_ROWS] for a in range(0, len(order), WINDOW_ROWS)):
            least, most = score_bounds(asked_angles, asked_norm, angles[window], norm[window])
            kth = best[:, :, 0]
            floor = np.where(kth == none, low, np.maximum(low, kth // len(ids)))
            going = np.flatnonzero(((floor <= most[:, None]) & (high >= least[:, None])).any(1))
            if not len(going):
                continue
            scores = np.rint(anchors[going] @ vectors[window].T).astype(np.int64)
            wanted = ids[window] != own[going, None]
            if other_labels:
                wanted &= labels[window] != own_labels[going, None]
            marks = scores * len(ids) + (len(ids) - 1 - window)
            for place in range(low.shape[1]):
                fits = wanted & (scores >= low[going, place, None]) & (scores <= high[going, place, None])
                both = np.concatenate([best[going, place], np.where(fits, marks, none)], axis=1)
                best[going, place] = np.sort(np.partition(both, -k, axis=1)[:, -k:], axis=1)
        found = np.argwhere(best != none)
    if not len(found):
        return pa.table({"anchor_id": ids[:0], "place": np.zeros(0, np.int32), "vec_id": ids[:0], "score": np.zeros(0, np.int64)})
    marks = best[tuple(found.T)]
    return pa.table({
        "anchor_id": own[found[:, 0]], "place": found[:, 1].astype(np.int32),
        "vec_id": ids[len(ids) - 1 - marks % len(ids)], "score": marks // len(ids),
    })


def best_scores(rows: DataFrame, asks: DataFrame, k: int, other_labels: bool) -> DataFrame:
    """The k best of all ``rows`` for every range of every anchor: of the same label, or of all others."""
    shards = F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("shards")
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK_ANCHORS).alias("blocks")
    if other_labels:
        number = [F.lit(max(1, t.agg(n).first()[0])).alias(name) for t, n, name in ((rows, shards, "shards"), (asks, blocks, "blocks"))]
        rows, asks, cell = rows.select("*", *number), asks.select("*", *number), ["shard", "block"]
    else:
        grid = written(rows.groupBy("label").agg(shards).join(asks.groupBy("label").agg(blocks), "label"), "grid")
        rows, asks, cell = rows.join(grid, "label"), asks.join(grid, "label"), ["label", "shard", "block"]
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    rows = rows.select("*", own("shards").alias("shard"), every("blocks").alias("block")).drop("shards", "blocks")
    asks = asks.select("*", own("blocks").alias("block"), every("shards").alias("shard")).drop("shards", "blocks")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return best_in_shard(shard, block, k, other_labels)

    ids = rows.schema["vec_id"].dataType.simpleString()
    found = rows.groupBy(*cell).cogroup(asks.groupBy(*cell)).applyInArrow(
        search, f"anchor_id {ids}, place int, vec_id {ids}, score long"
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label. A component x counts as
    floor(``scale`` * x), and scores are exact below 2 ** 49. Every anchor gets
    its ``positives`` best others of the same label, and for each of them the
    ``negatives`` best of other labels that score ``low`` to ``high`` percent
    of the positive's score. Ties go to the smaller vec_id; where there are
    fewer, all are returned. Rows without an id, label or vector, or with a
    component that is NULL or not finite, take no part. Of rows with the same
    vec_id, one counts. Other columns play no role.
    """
    known = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(usable(F.col("embedding")))
    known = known.select("vec_id", "label", whole_numbers(F.col("embedding"), scale).alias("vector"), is_anchor.alias("anchor"))
    known = written(known.dropDuplicates(["vec_id"]), "whole-vectors")
    rows = written(with_angles(known), "angles")
    anchors = written(rows.join(known.where("anchor").select("vec_id"), "vec_id", "left_semi"), "anchors")

    ends = [F.array(F.lit(s * 2**62)).alias(name) for s, name in ((-1, "low"), (1, "high"))]
    near = best_scores(rows, anchors.select("*", *ends), positives, False)
    near = written(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"), "positives")

    # A score is a whole number, so its range ends at the whole numbers inside.
    least = F.expr(f"({low} * positive_score + pmod(-{low} * positive_score, 100)) div 100")
    most = F.expr(f"({high} * positive_score - pmod({high} * positive_score, 100)) div 100")
    ranges = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", least.alias("low"), most.alias("high")))).alias("r"))
    asks = anchors.join(ranges, anchors["vec_id"] == ranges["anchor_id"]).select(
        anchors["*"], F.col("r.low").alias("low"), F.col("r.high").alias("high")
    )
    hard = best_scores(rows, asks, negatives, True).select(
        "anchor_id", (F.col("place") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return near.withColumnRenamed("rank", "place").join(hard, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
