"""Velocity metrics: how much money an account moves per sliding time window.

``window(t, "1 hour", "15 minutes")`` places each row in four half-open,
epoch-aligned windows. Grouping by keys and window would shuffle each row once
per window. Where the keys include the date, rows are shuffled by the keys
first and placed in their windows afterwards, so each travels once; a hot
sender's rows still spread over dates and types. Without a date, or on a
stream, the window is part of what rows are shuffled by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.columns import event_time_from_step, is_suspicious, risk_score
from paylens.schema import ACCOUNT_VELOCITY_COLUMNS, VELOCITY_COLUMNS
from paylens.settings import DEFAULT_SETTINGS, Settings


def window_measures(settings: Settings = DEFAULT_SETTINGS) -> list:
    """The six velocity measures over the rows of one group."""
    return [
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
        F.count_if(F.col("isFraud") == F.lit(1)).alias("fraud_count"),
        F.count_if(F.col("amount") >= F.lit(settings.high_value_threshold)).alias("high_value_count"),
    ]


def _starts(time_col: str, size: str, slide: str) -> Column:
    """The starts of all windows that hold a time, as an array."""
    latest = F.window(time_col, slide)["start"]
    return F.sequence(latest, F.expr(f"`{time_col}` - INTERVAL {size} + INTERVAL 1 microsecond"), F.expr(f"-INTERVAL {slide}"))


def velocity_metrics(
    df: DataFrame,
    keys: list[str],
    time_col: str = "event_time",
    settings: Settings = DEFAULT_SETTINGS,
    window_duration: str | None = None,
    slide_duration: str | None = None,
    together: bool = False,
) -> DataFrame:
    """Aggregates the velocity measures per ``keys`` and time window.

    Rows with a NULL time fall in no window. On a streaming DataFrame the
    watermark must already be set on ``time_col``. The result keeps the
    window as flat ``window_start`` / ``window_end`` columns. ``together`` says
    that rows with equal keys lie in one partition, so nothing is shuffled.
    """
    size = window_duration or settings.window_duration
    slide = slide_duration or settings.slide_duration
    if together:
        placed = df.where(F.col(time_col).isNotNull()).select(
            *keys, "amount", "isFraud", F.explode(_starts(time_col, size, slide)).alias("start")
        )
        grouped = placed.groupBy(*keys, "start").agg(*window_measures(settings)).withColumn(
            "window", F.struct("start", (F.col("start") + F.expr(f"INTERVAL {size}")).alias("end"))
        )
    else:
        grouped = df.groupBy(*keys, F.window(time_col, size, slide).alias("window")).agg(*window_measures(settings))
    return grouped.select(
        *keys,
        "tx_count",
        "total_amount",
        "avg_amount",
        "max_amount",
        "fraud_count",
        "high_value_count",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    )


def score_windows(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Adds the tiered ``fraud_score`` and the ``is_suspicious`` flag."""
    scored = df.withColumn("fraud_score", risk_score("high_value_count", "fraud_count", settings))
    return scored.withColumn("is_suspicious", is_suspicious("fraud_score", settings.suspicious_threshold))


def scored_velocity(
    silver: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    time_col: str = "event_time",
    window_duration: str | None = None,
    slide_duration: str | None = None,
    cluster_by: tuple[str, ...] | None = None,
) -> DataFrame:
    """The gold velocity table: per masked sender, type and date and window,
    the velocity measures, the score and the suspicious flag.

    A window that crosses midnight gives one row per date, and transfers and
    cash-outs of one sender are scored apart. With ``cluster_by``, the same keys
    in any order, the result's partitions are ranges of them, sorted.
    """
    src = silver.where(F.col(time_col).isNotNull()).withColumnRenamed("type", "transaction_type")
    keys = ["nameOrig", "transaction_type", "transaction_date"]
    if not src.isStreaming:
        src = src.repartitionByRange(*cluster_by) if cluster_by else src.repartition(*keys)
    metrics = velocity_metrics(
        src,
        keys,
        time_col,
        settings,
        window_duration,
        slide_duration,
        together=not src.isStreaming,
    )
    if cluster_by:
        metrics = metrics.sortWithinPartitions(*cluster_by)
    return score_windows(metrics, settings).select(*VELOCITY_COLUMNS)


def account_velocity(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Prototype velocity on raw rows: per raw sender value and sliding
    window of the hour step, scored; type and date are not keys."""
    timed = raw.select(
        "nameOrig",
        "amount",
        "isFraud",
        event_time_from_step("step", settings.step_origin).alias("step_time"),
    )
    metrics = velocity_metrics(timed, ["nameOrig"], "step_time", settings)
    return score_windows(metrics, settings).select(*ACCOUNT_VELOCITY_COLUMNS)
