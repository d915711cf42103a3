"""Spreads documents over shards of equal bytes; equal texts stay together.

Copies of one text form a unit that can't be split, so shards are balanced by
differencing (Karmarkar and Karp): every unit starts as a partial partition
with all its bytes in one shard, and the two partial partitions with the
largest spread are combined again and again, the fullest shard of one meeting
the emptiest of the other.

Units are dealt into blocks of bounded size that work side by side. The few
units too large for a block to even out are placed first, and every block
takes over its part of the imbalance that they leave.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from paylens.workspace import written



def difference(parts: np.ndarray) -> np.ndarray:
    """Combines n partial partitions, rows of k sums each, into one.

    Returns for each row where its k sums end up: n rows of k shard numbers.
    """
    n, k = parts.shape
    if n == 0:
        return np.zeros((0, k), np.int64)
    order = np.argsort(-parts, axis=1, kind="stable")
    sums = dict(enumerate(np.take_along_axis(parts, order, 1)))
    heap = [(float(s[-1] - s[0]), i) for i, s in sums.items()]
    heapq.heapify(heap)
    joined = []  # what became of two partitions: their ids, and where the new one has each place of the first
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        both = sums.pop(a) + sums.pop(b)[::-1]
        place = np.argsort(-both, kind="stable")
        new = n + len(joined)
        joined.append((a, b, place))
        sums[new] = both = both[place]
        heapq.heappush(heap, (float(both[-1] - both[0]), new))
    shard = np.empty((n + len(joined), k), np.int64)
    shard[-1] = np.arange(k)
    for new in range(len(joined) - 1, -1, -1):
        a, b, place = joined[new]
        shard[a][place] = shard[n + new]
        shard[b] = shard[a][::-1]
    out = np.empty((n, k), np.int64)
    np.put_along_axis(out, order, shard[:n], 1)
    return out


def place_units(sizes: np.ndarray, carried: np.ndarray) -> np.ndarray:
    """A shard for each size, evening out the sums that are ``carried`` over."""
    parts = np.zeros((len(sizes) + 1, len(carried)))
    parts[0], parts[1:, 0] = carried, sizes
    ends = difference(parts)
    name = np.empty(len(carried), np.int64)
    name[ends[0]] = np.arange(len(carried))  # the carried sums keep their shards
    return name[ends[1:, 0]]


def slots(df: DataFrame, group: str, order: Column, pieces: int, name: str = "slot") -> DataFrame:
    """Adds gapless positions from 0 within each ``group``, however large.

    A group is numbered in ``pieces`` that hash its rows apart; each piece
    starts where the sizes of the earlier ones add up to.
    """
    cut = written(df.withColumn("__piece", F.pmod(F.xxhash64(order), F.lit(pieces))), "slots")
    before = Window.partitionBy(group).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(group, "__piece").agg(F.count(F.lit(1)).alias("__rows"))
    starts = starts.select(group, "__piece", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    inside = F.row_number().over(Window.partitionBy(group, "__piece").orderBy(order)) - 1
    return (
        cut.withColumn("__inside", inside).join(starts, [group, "__piece"])
        .withColumn(name, (F.col("__start") + F.col("__inside")).cast("long"))
        .drop("__piece", "__inside", "__start")
    )


def shard_documents(
    docs: DataFrame, unit: list[str], size: str = "size", shards: int = 24, block_units: int = 2_500
) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless in a shard).

    Rows that are equal in all ``unit`` columns (NULL equals NULL) go to one
    shard. The shards' sums of ``size`` come out as equal as such units allow.
    Needs a column doc_id, which orders the slots. Columns that are called
    ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    spark = docs.sparkSession
    key = F.xxhash64(*unit)
    units = written(docs.groupBy(*unit).agg(F.sum(size).alias("__bytes")).withColumn("__key", key), "shard-units")
    count, total = units.agg(F.count(F.lit(1)), F.coalesce(F.sum("__bytes"), F.lit(0))).first()
    blocks = max(1, -(-count // block_units))
    # At most 4 * shards * blocks units are this large, as all units add up to the total.
    large = F.col("__bytes") * 4 * shards * blocks > F.lit(total)
    columns, schema = units.columns, units.withColumn("shard", F.lit(0)).schema

    def place(carried: np.ndarray):
        def one_block(rows: pa.Table) -> pa.Table:
            rows = rows.select(columns).sort_by([("__bytes", "descending"), ("__key", "ascending")])
            chosen = place_units(rows["__bytes"].to_numpy().astype(float), carried)
            return rows.append_column("shard", pa.array(chosen, pa.int32()))

        return one_block

    alone = units.where(large).withColumn("__block", F.lit(0)).groupBy("__block")
    first = written(alone.applyInArrow(place(np.zeros(shards)), schema), "shard-large")
    carried = np.zeros(shards)
    for row in first.groupBy("shard").agg(F.sum("__bytes").alias("bytes")).collect():  # a row a shard
        carried[row.shard] = row.bytes / blocks
    rest = units.where(~large).withColumn("__block", F.pmod(F.col("__key"), F.lit(blocks)))
    placed = written(
        first.unionByName(rest.groupBy("__block").applyInArrow(place(carried), schema)).drop("__bytes", "__key"),
        "shard-placed",
    )
    same = None
    for name in unit:
        equal = docs[name].eqNullSafe(placed[name])
        same = equal if same is None else same & equal
    sharded = docs.join(placed, same).select(*[docs[c] for c in docs.columns], placed["shard"])
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return slots(sharded, "shard", F.col("doc_id"), pieces)
