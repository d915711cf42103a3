"""Mixes sources to target weights by balanced sampling.

Every source gets a target number of words. Reaching it takes each of its
documents some number of times on average, say 1.3: once, and once more with
probability 0.3. Independent draws would miss the word total badly when
lengths vary, so the draws are balanced with the cube method: the fractional
probabilities of three documents at a time move along the one direction that
changes neither the expected documents nor the expected words, until each is
0 or 1. Only the last two documents of a source are left to a plain draw, and
what that misses is made up by few others.

The moves run in blocks of bounded size, many to a source, and what a block
leaves undecided goes to the next level; so a source that holds most of the
corpus is worked on by many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.sequence import global_index
from paylens.workspace import written


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0, most: float = 3.0
) -> DataFrame:
    """Adds ``target``, in words, to a table with a row a source and its ``source_size``.

    Sources in code-point order, NULL last, take the weights in turn and share
    ``share`` of all words by weight. No target exceeds ``most`` times what the
    source has; what is cut off there is shared again among the others.
    """
    ordered = global_index(sizes.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], "place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = written(
        ordered.select(*sizes.columns, F.get(cycle, F.col("place") % len(weights)).alias("weight")), "sources"
    )
    limit = F.col("source_size") * float(most)
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    per_weight, free = 0.0, sources.agg(F.sum("weight")).first()[0]
    at_limit = 0.0
    while free:
        raised = max(per_weight, (total - at_limit) / free)
        if raised == per_weight:
            break
        per_weight = raised
        full = limit <= F.col("weight") * per_weight
        at_limit, free = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
    target = F.least(limit, F.col("weight") * per_weight) if free else limit
    return sources.select(*sizes.columns, target.alias("target"))


def settle(chance: np.ndarray, size: np.ndarray, seed: int, last: bool) -> np.ndarray:
    """Moves chances to 0 or 1, keeping their sum and the sum of chance * size.

    Up to two stay between, unless this is the ``last`` level: then one draw
    settles them, each with its own chance, and where that misses the sum by
    more than some document's size, such documents change sides.
    """
    draw, out = np.random.default_rng(seed), chance.copy()
    order = np.lexsort((np.arange(len(size)), -size))
    tries, open_ones = draw.random(len(size) + 1).tolist(), []
    for step, k in enumerate(order.tolist()):
        if 0 < out[k] < 1:
            open_ones.append([k, float(out[k]), float(size[k])])
        if len(open_ones) < 3:
            continue
        (_, p, a), (_, q, b), (_, r, c) = open_ones
        way = (b - c, c - a, a - b)
        if way == (0.0, 0.0, 0.0):
            way = (1.0, -1.0, 0.0)
        up = min((1 - x if w > 0 else x) / abs(w) for x, w in zip((p, q, r), way) if w)
        down = min((x if w > 0 else 1 - x) / abs(w) for x, w in zip((p, q, r), way) if w)
        move = up if tries[step] * (up + down) < down else -down
        still = []
        for one, w in zip(open_ones, way):
            one[1] += move * w
            if one[1] < 1e-9 or one[1] > 1 - 1e-9:
                out[one[0]] = round(one[1])
            else:
                still.append(one)
        open_ones = still
    point, start = tries[-1], 0.0
    for k, p, _ in open_ones:
        if last:  # one point on a line of chances laid end to end
            out[k] = float(np.floor(start + p - point) - np.floor(start - point))
            start += p
        else:
            out[k] = p
    if last:
        off = float((out - chance) @ size)
        for k in order.tolist():
            change = float(size[k] * (1 - 2 * out[k]))
            if 0 < chance[k] < 1 and abs(off + change) < abs(off):
                out[k], off = 1 - out[k], off + change
    return out


def mix_sources(
    docs: DataFrame,
    size: str = "size",
    weights: tuple[float, ...] = (1, 2, 3),
    share: float = 1.0,
    most: float = 3.0,
    block_rows: int = 2_000,
) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` to every document.

    ``copies`` (a long, 0 to ``most`` rounded up) says how often the mix takes
    the document. Each source's taken words come near its target. Needs columns
    doc_id and source, and ``size``, the words of each document. Documents that
    share an id and a source are taken together. NULL is a source of its own, a
    NULL size counts as 0, and reruns give the same result. Columns that are
    called like the new ones are replaced.
    """
    words = F.coalesce(F.col(size), F.lit(0)).cast("long")
    units = written(docs.groupBy("doc_id", "source").agg(F.sum(words).alias("words")), "mix-units")
    by_source = units.groupBy("source").agg(F.sum("words").alias("source_size"), F.count(F.lit(1)).alias("units"))
    by_source = written(by_source, "mix-sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = written(source_targets(by_source, weights, share, most).withColumn("rate", rate), "mix-targets")
    todo = units.alias("u").join(sources.alias("s"), F.col("u.source").eqNullSafe(F.col("s.source"))).select(
        "u.*", "s.source_size", "s.target", "s.units", F.floor("rate").alias("whole"),
        (F.col("rate") - F.floor("rate")).alias("chance"),
    )

    left, level, done = by_source.agg(F.max("units")).first()[0] or 0, 0, None
    schema = todo.schema
    while True:
        last, seed = left <= block_rows, level

        def decide(key: tuple, rows: pa.Table) -> pa.Table:
            rows = rows.drop_columns(["block"]).sort_by([("words", "descending"), ("doc_id", "ascending")])
            chance = settle(
                rows["chance"].to_numpy(), rows["words"].to_numpy().astype(float), abs(key[1].as_py()) + seed, last
            )
            return rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(chance))

        blocks = F.ceil(F.col("units") / block_rows) if level == 0 else F.ceil(F.lit(left / block_rows))
        block = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.greatest(F.lit(1), blocks).cast("long"))
        result = written(
            todo.withColumn("block", block).groupBy("source", "block").applyInArrow(decide, schema), "mix-level"
        )
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done = result.where(~is_open) if done is None else done.unionByName(result.where(~is_open))
        if last:
            break
        todo, level = result.where(is_open), level + 1
        left = todo.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    taken = done.select(
        F.col("doc_id").alias("__id"), F.col("source").alias("__source"), "source_size", "target",
        (F.col("whole") + F.col("chance")).cast("long").alias("copies"),
    )
    kept = docs.drop("source_size", "target", "copies")
    same = kept["doc_id"].eqNullSafe(taken["__id"]) & kept["source"].eqNullSafe(taken["__source"])
    return kept.join(taken, same).drop("__id", "__source")
