"""Aggregate reports: the daily fraud report, account roll-ups and the
exploratory summaries over raw rows.

Exploratory summaries run on raw rows, so NULL and stray type values form
their own groups. Sorted outputs add the group key as a tie-break so that a
result is repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.columns import exact_rate_rounded, hash_account, ratio
from paylens.schema import ACCOUNT_COLUMNS, COMPACT_REPORT_COLUMNS, DAILY_REPORT_COLUMNS


def daily_measures() -> list:
    """The additive measures of the daily report (everything but the rates
    and the distinct counts)."""
    fraud = F.col("isFraud") == F.lit(1)
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_volume"),
        F.avg("amount").alias("avg_transaction_amount"),
        F.count_if(fraud).alias("fraud_transactions"),
        F.count_if(F.col("isFraud") == F.lit(0)).alias("legitimate_transactions"),
        F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0.0)).alias("fraud_volume"),
        F.count_if(F.col("is_high_value")).alias("high_value_transactions"),
    ]


def with_rates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "fraud_rate": ratio("fraud_transactions", "total_transactions"),
            "fraud_volume_rate": ratio("fraud_volume", "total_volume"),
        }
    )


def daily_report(silver: DataFrame) -> DataFrame:
    """Per transaction date and type: counts, volumes, fraud and legitimate
    counts, exact distinct senders and recipients, and both fraud rates.

    Exact distinct counts cost Spark an Expand and a second aggregation
    level; the first level is keyed by (date, type, account), so it spreads
    evenly even when a few accounts hold most rows.
    """
    grouped = silver.withColumnRenamed("type", "transaction_type").groupBy("transaction_date", "transaction_type")
    agg = grouped.agg(
        *daily_measures(),
        F.count_distinct("nameOrig").alias("unique_originators"),
        F.count_distinct("nameDest").alias("unique_recipients"),
    )
    return with_rates(agg).select(*DAILY_REPORT_COLUMNS)


def compact_daily_report(silver: DataFrame) -> DataFrame:
    """The nine-column report of the batch runner; Catalyst prunes the
    measures it does not select, including the recipient distinct count."""
    grouped = silver.withColumnRenamed("type", "transaction_type").groupBy("transaction_date", "transaction_type")
    agg = grouped.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_volume"),
        F.avg("amount").alias("avg_transaction_amount"),
        F.count_if(F.col("isFraud") == F.lit(1)).alias("fraud_transactions"),
        F.count_if(F.col("is_high_value")).alias("high_value_transactions"),
        F.count_distinct("nameOrig").alias("unique_originators"),
    )
    return agg.withColumn("fraud_rate", ratio("fraud_transactions", "total_transactions")).select(
        *COMPACT_REPORT_COLUMNS
    )


def type_distribution(raw: DataFrame) -> DataFrame:
    """Rows per exact type value, most frequent first."""
    return raw.groupBy("type").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.desc("count"), F.asc_nulls_first("type")
    )


def label_distribution(raw: DataFrame) -> DataFrame:
    """Rows per fraud label value; NULL is a value of its own."""
    return raw.groupBy("isFraud").agg(F.count(F.lit(1)).alias("count")).orderBy(F.asc_nulls_first("isFraud"))


def amount_stats_by_type(raw: DataFrame) -> DataFrame:
    """Sum, mean and row count of amounts per type, largest total first."""
    agg = raw.groupBy("type").agg(
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.count(F.lit(1)).alias("count"),
    )
    return agg.orderBy(F.desc_nulls_last("total_amount"), F.asc_nulls_first("type"))


def fraud_rate_by_type(raw: DataFrame, places: int = 4) -> DataFrame:
    """Rows, fraud rows and the fraud rate rounded half up, highest rate first."""
    agg = raw.groupBy("type").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("isFraud") == F.lit(1)).alias("fraud_count"),
    )
    out = agg.withColumn("fraud_rate", exact_rate_rounded("fraud_count", "total", places))
    return out.orderBy(F.desc("fraud_rate"), F.asc_nulls_first("type"))


def high_value_by_label(raw: DataFrame, threshold: float = 10000.0) -> DataFrame:
    """High-value rows (amount at least ``threshold``) per fraud label."""
    return (
        raw.where(F.col("amount") >= F.lit(threshold))
        .groupBy("isFraud")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_first("isFraud"))
    )


def flag_vs_label(raw: DataFrame) -> DataFrame:
    """Confusion counts of the bank's flag against the label, ascending."""
    return (
        raw.groupBy("isFlaggedFraud", "isFraud")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_first("isFlaggedFraud"), F.asc_nulls_first("isFraud"))
    )


def suspicious_summary(scored: DataFrame) -> DataFrame:
    """Scored windows (not accounts) per suspicious flag value."""
    return scored.groupBy("is_suspicious").agg(F.count(F.lit(1)).alias("count")).orderBy("is_suspicious")


def distinct_scores(scored: DataFrame) -> DataFrame:
    """The score values that occur, ascending."""
    return scored.select("fraud_score").distinct().orderBy("fraud_score")


def preview(df: DataFrame, order: list, n: int = 10) -> DataFrame:
    """The first ``n`` rows in a total order, so the preview is repeatable.
    Spark plans this as a distributed top-k (TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)


def suspicious_accounts(scored: DataFrame) -> DataFrame:
    """Per masked sender with suspicious windows: how many (rows, so a window
    split by type or date counts once per row), how many held fraud, the top
    score and the first and last suspicious window bounds."""
    sus = scored.where(F.col("is_suspicious"))
    return sus.groupBy("nameOrig").agg(
        F.count(F.lit(1)).alias("suspicious_windows"),
        F.count_if(F.col("fraud_count") > F.lit(0)).alias("fraud_windows"),
        F.max("fraud_score").alias("max_score"),
        F.min("window_start").alias("first_suspicious_start"),
        F.max("window_end").alias("last_suspicious_end"),
    )


def masking_collisions(clean_raw: DataFrame, salt: str | None = None) -> DataFrame:
    """Digests reached by two or more distinct raw account IDs.

    Takes both ID columns of rows before masking, deduplicates the IDs (a
    shuffle keyed by the ID), hashes each distinct ID once, then groups by
    digest. A digest's list holds the spellings of one account number, so it
    stays short however many rows the account has.
    """
    ids = clean_raw.select(F.explode(F.array(*[F.col(c) for c in ACCOUNT_COLUMNS])).alias("raw_id"))
    distinct_ids = ids.where(F.col("raw_id").isNotNull()).distinct()
    hashed = distinct_ids.withColumn("account_digest", hash_account("raw_id", salt))
    grouped = hashed.groupBy("account_digest").agg(
        F.array_sort(F.collect_list("raw_id")).alias("raw_ids"),
        F.count(F.lit(1)).alias("n_ids"),
    )
    return grouped.where(F.col("n_ids") >= F.lit(2))


def redelivered_files(raw: DataFrame, content_cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Landing files delivered more than once under different names.

    Each file gets an order-independent fingerprint: its row count and two
    sums of 64-bit row hashes over ``content_cols`` (summed as decimals, so
    they never overflow). Files with equal fingerprints hold the same rows
    as multisets. One aggregation per file, then one per fingerprint; only
    groups of two or more files are kept, listed in landing order.
    """
    cols = [F.col(c) for c in content_cols]
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("fp1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("fp2"),
        F.min("file_time").alias("file_time"),
    )
    groups = per_file.groupBy("n_rows", "fp1", "fp2").agg(
        F.array_sort(F.collect_list(F.struct("file_time", "source_file"))).alias("deliveries"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )
    return groups.where(F.col("n_deliveries") >= F.lit(2)).select(
        F.col("deliveries")[0]["source_file"].alias("first_file"),
        F.col("deliveries")[0]["file_time"].alias("first_time"),
        F.transform(F.slice("deliveries", 2, F.size("deliveries")), lambda d: d["source_file"]).alias("repeat_files"),
        F.element_at("deliveries", -1)["file_time"].alias("last_time"),
        "n_rows",
        "n_deliveries",
    )
