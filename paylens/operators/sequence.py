"""Ordered positions and running maxima over large ordered sets, computed
without sending the whole set through one task.

A window function with an ORDER BY and no PARTITION BY moves every row into a
single task. These helpers split the order into range partitions (or integer
buckets), work inside each piece, and combine one small summary row per
piece, so the work stays spread however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_index(df: DataFrame, order_cols: list[str], name: str = "idx") -> DataFrame:
    """Adds a 0-based consecutive position in ``order_cols`` order.

    Range-partitions on the order, numbers rows inside each range, and adds
    the row count of all earlier ranges (one row per range, so that prefix
    sum is tiny). Ties in ``order_cols`` get distinct, arbitrary positions.
    """
    ranged = df.repartitionByRange(*order_cols).withColumn("__range", F.spark_partition_id())
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__range").orderBy(*order_cols)) - 1
    )
    sizes = local.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__size").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__range", "__offset")
    out = local.join(F.broadcast(offsets), "__range")
    return out.withColumn(name, (F.col("__offset") + F.col("__local")).cast("bigint")).drop(
        "__range", "__local", "__offset"
    )


def prefix_max(
    df: DataFrame,
    index_col: str,
    value_col: str,
    name: str,
    exclusive: bool = True,
    bucket_size: int = 100_000,
) -> DataFrame:
    """Adds the running maximum of ``value_col`` in ``index_col`` order.

    With ``exclusive`` a row's value is the maximum over rows with a smaller
    index (NULL for the first). ``index_col`` is a non-negative integer;
    rows are grouped into buckets of ``bucket_size`` consecutive indexes, the
    running maximum is taken inside each bucket, and the maxima of earlier
    buckets (one row per bucket) are combined in.
    """
    bucketed = df.withColumn("__bucket", F.floor(F.col(index_col) / F.lit(bucket_size)))
    frame_end = -1 if exclusive else Window.currentRow
    inner = Window.partitionBy("__bucket").orderBy(index_col).rowsBetween(Window.unboundedPreceding, frame_end)
    local = bucketed.withColumn("__inner", F.max(value_col).over(inner))
    per_bucket = bucketed.groupBy("__bucket").agg(F.max(value_col).alias("__bmax"))
    earlier = per_bucket.withColumn(
        "__outer",
        F.max("__bmax").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("__bucket", "__outer")
    out = local.join(F.broadcast(earlier), "__bucket")
    # greatest() skips NULLs, so a missing side does not blank the result.
    return out.withColumn(name, F.greatest("__inner", "__outer")).drop("__bucket", "__inner", "__outer")


def neighbour(
    rows: DataFrame, keys: list[str], period: str, order: list[str], value: Column, name: str, ahead: bool = False
) -> DataFrame:
    """Adds ``value`` of the row before (``ahead``: after) in ``order`` among those with equal ``keys``.

    ``period`` is a column that grows with the order. Rows are compared inside
    their period, and one row per period carries the value over to the next,
    so that a key with a large share of all rows is spread over its periods.
    """
    rows = rows.repartition(*keys, period)  # one shuffle for all that follows
    by = (lambda c: F.desc(c)) if ahead else (lambda c: F.asc(c))
    last = (F.min_by if ahead else F.max_by)(value, F.struct(*order)).alias("__carried")
    ends = rows.groupBy(*keys, period).agg(last)
    carried = ends.withColumn("__carried", F.lag("__carried").over(Window.partitionBy(*keys).orderBy(by(period))))
    inside = F.lag(value).over(Window.partitionBy(*keys, period).orderBy(*map(by, order)))
    return rows.withColumn(name, inside).join(carried, [*keys, period]).withColumn(
        name, F.coalesce(name, "__carried")
    ).drop("__carried")


def running_max(rows: DataFrame, keys: list[str], period: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Adds the largest ``value`` up to each row (equal ones included), spread over periods like ``neighbour``."""
    rows = rows.repartition(*keys, period)
    ends = rows.groupBy(*keys, period).agg(F.max(value).alias("__carried"))
    before = Window.partitionBy(*keys).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("__carried", F.max("__carried").over(before))
    inside = F.max(value).over(Window.partitionBy(*keys, period).orderBy(*order))
    return rows.withColumn(name, inside).join(carried, [*keys, period]).withColumn(
        name, F.greatest(name, "__carried")
    ).drop("__carried")
