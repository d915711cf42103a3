"""Runnable jobs over a data folder holding ``txn_landing`` and ``dq_rules``.

Each function takes ``(spark, data_dir)``, runs one job of the platform over
the whole tables in that folder, writes its tables into a fresh run folder
under the session's shared checkpoint directory, and returns the job's
result as a DataFrame (the stored table where the job writes one).
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import accounts, cleanse, fraud_model, history, investigation, merge, quality, reports, velocity
from paylens.plans import jobs, pseudonyms
from paylens.schema import (
    ACCOUNT_COLUMNS,
    ACCOUNT_VELOCITY_COLUMNS,
    COMPACT_REPORT_COLUMNS,
    DAILY_REPORT_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
    VELOCITY_COLUMNS,
)
from paylens.settings import DEFAULT_SETTINGS, Settings
from paylens.sources import tables
from paylens.sources.landing import lossy_lines
from paylens.streaming import replay
from paylens.workspace import Workspace

log = logging.getLogger(__name__)


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on: UTC dates and adaptive plans."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{data_dir}/txn_landing.parquet")


def rules(spark: SparkSession, data_dir: str) -> list[quality.Rule]:
    prepare(spark)
    return quality.rules_from_table(spark.read.parquet(f"{data_dir}/dq_rules.parquet"))


def clean_silver(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Silver rows (clean, masked, dated) derived in-plan from the landing rows."""
    return jobs.silver_rows(jobs.bronze_rows(landing(spark, data_dir)), settings)


# ---------------------------------------------------------------- exploration


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.type_distribution(landing(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_distribution(landing(spark, data_dir))


def amount_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_stats_by_type(landing(spark, data_dir))


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_rate_by_type(landing(spark, data_dir))


def high_value_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_value_by_label(landing(spark, data_dir), DEFAULT_SETTINGS.high_value_threshold)


def flag_vs_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flag_vs_label(landing(spark, data_dir))


def velocity_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.account_velocity(landing(spark, data_dir))


def velocity_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    scored = velocity_by_account(spark, data_dir)
    return reports.preview(scored, [F.asc_nulls_first("nameOrig"), F.asc("window_start")], n).select(
        *ACCOUNT_VELOCITY_COLUMNS
    )


def suspicious_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.suspicious_summary(velocity_by_account(spark, data_dir))


def distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_scores(velocity_by_account(spark, data_dir))


# ---------------------------------------------------------------- quality


def apply_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing rows that survive the rule table's rules, in order."""
    outcome = quality.apply_rules(landing(spark, data_dir), rules(spark, data_dir))
    log.info("removed per drop rule: %s", outcome.dropped())
    return outcome.rows


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows removed by the rule table's drop rules, each tagged with
    the rule that removed it, written to a quarantine table for review."""
    ws = Workspace(spark)
    table = ws.table("transactions_quarantine")
    rows = quality.quarantined(landing(spark, data_dir), rules(spark, data_dir))
    tables.write_table(rows, table, mode="overwrite", layer="bronze", comment="Rows removed by drop rules")
    return spark.table(table)


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rule_report(landing(spark, data_dir), rules(spark, data_dir))


def rule_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rule_profile(landing(spark, data_dir), rules(spark, data_dir))


def rule_report_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rule_report_by_group(landing(spark, data_dir), rules(spark, data_dir), "source_file").select(
        "source_file", "rule_seq", "name", "rows_seen", "false_count", "null_count"
    )


def fail_rule_check(spark: SparkSession, data_dir: str, raise_on_fail: bool = True) -> DataFrame:
    """Would-fail counts of the fail rules; raises on the first violated one."""
    rule_list = rules(spark, data_dir)
    counts = quality.fail_rule_counts(landing(spark, data_dir), rule_list)
    if raise_on_fail:
        rows = [r.asDict() for r in counts.collect()]
        for row in rows:
            log.info("fail rule check: %s", row)
        quality.raise_on_failures(
            [{"rule_seq": r["rule_seq"], "false_count": r["would_fail"]} for r in rows], rule_list
        )
        return spark.createDataFrame(rows, counts.schema) if rows else counts.limit(0)
    return counts


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing CSV lines that lose data when they are read, written to a quarantine table."""
    prepare(spark)
    table = Workspace(spark).table("csv_lines_quarantine")
    faulty = lossy_lines(spark.read.parquet(f"{data_dir}/csv_lines.parquet"))
    tables.write_table(faulty, table, mode="overwrite", layer="bronze", comment="CSV lines to be corrected and sent again")
    return spark.table(table)


# ---------------------------------------------------------------- layers


def bronze_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark)
    table = ws.table(DEFAULT_SETTINGS.bronze_table)
    jobs.bronze_batch_load(landing(spark, data_dir), table)
    return spark.table(table)


def silver_clean(spark: SparkSession, data_dir: str, full_rules: bool = False) -> DataFrame:
    ws = Workspace(spark)
    table = ws.table(DEFAULT_SETTINGS.silver_table)
    bronze = jobs.bronze_rows(landing(spark, data_dir))
    jobs.silver_clean(bronze, rules(spark, data_dir), table, full_rules=full_rules, staging_root=ws.path("staged"))
    return jobs.stored(spark, table, jobs.SILVER_STAMPED_COLUMNS)


def silver_clean_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_clean(spark, data_dir, full_rules=True)


def silver_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark)
    bronze_t = ws.table(DEFAULT_SETTINGS.bronze_table)
    silver_t = ws.table(DEFAULT_SETTINGS.silver_table)
    jobs.bronze_batch_load(landing(spark, data_dir), bronze_t)
    jobs.silver_batch_refresh(spark.table(bronze_t), silver_t)
    return jobs.stored(spark, silver_t, jobs.SILVER_COLUMNS)


def gold_compact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark)
    silver_t = ws.table(DEFAULT_SETTINGS.silver_table)
    gold_t = ws.table(DEFAULT_SETTINGS.compact_table)
    jobs.silver_batch_refresh(jobs.bronze_rows(landing(spark, data_dir)), silver_t)
    jobs.gold_compact(spark.table(silver_t), gold_t)
    return jobs.stored(spark, gold_t, COMPACT_REPORT_COLUMNS)


def medallion_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark)
    s = DEFAULT_SETTINGS
    jobs.medallion_batch(
        spark, landing(spark, data_dir), ws.table(s.bronze_table), ws.table(s.silver_table), ws.table(s.compact_table)
    )
    return jobs.stored(spark, ws.table(s.compact_table), COMPACT_REPORT_COLUMNS)


def gold_velocity_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark)
    table = ws.table(DEFAULT_SETTINGS.velocity_table)
    jobs.gold_velocity(clean_silver(spark, data_dir), table)
    return jobs.stored(spark, table, VELOCITY_COLUMNS)


def gold_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark)
    table = ws.table(DEFAULT_SETTINGS.daily_table)
    jobs.gold_daily(clean_silver(spark, data_dir), table)
    return jobs.stored(spark, table, DAILY_REPORT_COLUMNS)


def velocity_tumbling_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-to-back one-hour windows: each row counts once."""
    return velocity.scored_velocity(
        clean_silver(spark, data_dir), window_duration="1 hour", slide_duration="1 hour"
    )


def velocity_score_no_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from high-value counts alone; the fraud label is ignored."""
    settings = DEFAULT_SETTINGS.with_(score_uses_label=False)
    return velocity.scored_velocity(clean_silver(spark, data_dir, settings), settings)


def suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.suspicious_accounts(velocity.scored_velocity(clean_silver(spark, data_dir)))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files whose rows were delivered again under another name."""
    raw = landing(spark, data_dir)
    return reports.redelivered_files(raw, list(TRANSACTION_COLUMNS) + ["event_time"])


def masking_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_clean = cleanse.filter_clean(landing(spark, data_dir))
    return reports.masking_collisions(raw_clean).select("account_digest", "raw_ids", "n_ids")


def pseudonym_rotation(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Silver with account pseudonyms under ``secret``, after silver and gold had plain digests.

    Without a secret a new one is drawn and forgotten, so nobody can link the
    pseudonyms to accounts or to other runs.
    """
    ws, s = Workspace(spark), DEFAULT_SETTINGS
    jobs.bronze_batch_load(landing(spark, data_dir), ws.table(s.bronze_table))
    bronze = spark.table(ws.table(s.bronze_table))
    jobs.silver_clean(bronze, rules(spark, data_dir), ws.table(s.silver_table))
    pseudonyms.rotate_pseudonyms(bronze, secret or secrets.token_hex(32), ws.database)
    return jobs.stored(spark, ws.table(s.silver_table), jobs.SILVER_STAMPED_COLUMNS)


# ---------------------------------------------------------------- investigation


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped by the fraudulent transactions that link them."""
    return investigation.fraud_rings(clean_silver(spark, data_dir))


def cash_out_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers whose recipient cashes out within a day."""
    return investigation.cash_out_trails(clean_silver(spark, data_dir))


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What velocity alerts catch and miss at several score thresholds."""
    return investigation.alert_backtest(clean_silver(spark, data_dir))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances that don't follow from the amounts moved, per date and type."""
    clean = cleanse.enrich(cleanse.filter_clean(jobs.bronze_rows(landing(spark, data_dir))))
    return investigation.balance_reconciliation(clean)


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and stores the training table for fraud models."""
    table = Workspace(spark).table("fraud_features")
    tables.write_table(history.fraud_features(clean_silver(spark, data_dir)), table, layer="gold")
    return spark.table(table)


def fraud_model_scores(spark: SparkSession, data_dir: str, split: str = "2025-06-24 00:00:00") -> DataFrame:
    """Trains a fraud model on the transactions before ``split``, stores it,
    and scores the later ones with the stored model."""
    silver = clean_silver(spark, data_dir)
    path = Workspace(spark).path("models", "fraud")
    moment = F.lit(split).cast("timestamp")
    fraud_model.train(silver.where(F.col("event_time") < moment), path)
    scored = fraud_model.score(silver.where(F.col("event_time") >= moment), path)
    log.info("area under the ROC curve: %.4f", fraud_model.area_under_curve(scored))
    return scored.select(
        "nameOrig", "nameDest", F.col("type").alias("transaction_type"), "event_time", "amount", "isFraud", "fraud_probability"
    )


# ---------------------------------------------------------------- accounts over time


def activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of each sender's transactions at their full length."""
    clean = cleanse.filter_clean(jobs.bronze_rows(landing(spark, data_dir)))
    return cleanse.keyed_by_account(clean, accounts.activity_bursts, ("nameOrig",))


def account_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's balance over time, and where it doesn't continue."""
    bronze = jobs.bronze_rows(landing(spark, data_dir)).withColumn("to_merchant", investigation.is_merchant("nameDest"))
    return cleanse.keyed_by_account(cleanse.filter_clean(bronze), accounts.account_balance_history, ("account",))


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a day's amounts are high for their sender's last seven days."""
    return accounts.unusual_amounts(clean_silver(spark, data_dir))


def fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by the share of received money that stems from fraud."""
    return accounts.fraud_exposure(clean_silver(spark, data_dir))


def period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volumes, fraud and active accounts per day, week and month."""
    return accounts.period_report(clean_silver(spark, data_dir))


# ---------------------------------------------------------------- layers, counted


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds every layer and reports the row counts the writes observed."""
    ws = Workspace(spark)
    s = DEFAULT_SETTINGS
    counts = {"bronze": jobs.bronze_batch_load(landing(spark, data_dir), ws.table(s.bronze_table))}
    silver = jobs.silver_clean(spark.table(ws.table(s.bronze_table)), rules(spark, data_dir), ws.table(s.silver_table),
                               staging_root=ws.path("staged"))
    counts["silver"] = silver.rows_written
    stored_silver = spark.table(ws.table(s.silver_table))
    counts["velocity"] = jobs.gold_velocity(stored_silver, ws.table(s.velocity_table))
    counts["daily"] = jobs.gold_daily(stored_silver, ws.table(s.daily_table))
    return jobs.layer_counts(spark, counts)


# ---------------------------------------------------------------- merges


def merged_silver(rows: DataFrame, dedup: bool = False) -> DataFrame:
    """Silver rows that merging each batch of landing rows (equal ``file_time``), in order, leaves.

    What can be computed from a row, its digests above all, is added after the
    merge, so the shuffles don't carry it.
    """

    def merged(clean: DataFrame) -> DataFrame:
        return merge.replay_insert_only(
            clean, DEFAULT_SETTINGS.merge_keys, "file_time", null_safe=dedup, dedup=dedup, tie_break=["source_file"]
        )

    kept = cleanse.keyed_by_account(cleanse.filter_clean(cleanse.cast_flags(rows)), merged, ACCOUNT_COLUMNS)
    stamped = cleanse.stamp_processing(cleanse.enrich(cleanse.stamp_ingestion(kept)))
    return stamped.select(*jobs.SILVER_STAMPED_COLUMNS)


def silver_merge(spark: SparkSession, data_dir: str, dedup: bool = False) -> DataFrame:
    """Merges every landing batch (files sharing a ``file_time``), in order,
    into an empty silver table and returns the table.

    The batches are merged in one pass with ``replay_insert_only``, which
    leaves exactly what one insert-only merge per batch would.
    """
    ws = Workspace(spark)
    table = ws.table(DEFAULT_SETTINGS.silver_table)
    tables.write_table(merged_silver(landing(spark, data_dir), dedup), table, mode="append", layer="silver")
    return jobs.stored(spark, table, jobs.SILVER_STAMPED_COLUMNS)


def silver_merge_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_merge(spark, data_dir, dedup=True)


def csv_export_chunked(spark: SparkSession, data_dir: str, rows_per_file: int = 100) -> DataFrame:
    ws = Workspace(spark)
    folder = ws.path("landing", "export")
    tables.export_csv_chunks(landing(spark, data_dir), folder, rows_per_file)
    return tables.read_export(spark, folder, TRANSACTION_SCHEMA).select(*TRANSACTION_COLUMNS)


# ---------------------------------------------------------------- stream replays


def _stream_inputs(spark: SparkSession, data_dir: str, files_per_batch: int):
    raw = landing(spark, data_dir)
    batches = replay.file_batches(raw, files_per_batch)
    return jobs.silver_rows(jobs.bronze_rows(raw)), batches


def stream_velocity(spark: SparkSession, data_dir: str, files_per_batch: int = 1) -> DataFrame:
    """What the velocity stream appends once every landing file has been
    consumed, one file per micro-batch in landing order."""
    silver, batches = _stream_inputs(spark, data_dir, files_per_batch)
    return replay.replay_velocity(silver, batches)


def stream_velocity_batched(spark: SparkSession, data_dir: str, files_per_batch: int = 10) -> DataFrame:
    """The velocity stream as run with several landing files per micro-batch
    (10 in production, 5 in staging)."""
    return stream_velocity(spark, data_dir, files_per_batch)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_velocity(spark, data_dir).where(F.col("is_suspicious"))


def stream_late_drop_count(spark: SparkSession, data_dir: str, files_per_batch: int = 1) -> DataFrame:
    silver, batches = _stream_inputs(spark, data_dir, files_per_batch)
    return replay.late_data_counts(silver, batches)


def stream_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the streaming silver merge leaves after every landing file, one
    file per micro-batch in landing order, has been merged."""
    ws = Workspace(spark)
    table = ws.table(DEFAULT_SETTINGS.silver_table)
    raw = landing(spark, data_dir)
    rule_list = quality.select_rules(rules(spark, data_dir), DEFAULT_SETTINGS.silver_rules)
    batches = replay.file_batches(raw, 1).select("source_file", "batch")
    checked = quality.apply_rules(jobs.bronze_rows(raw), rule_list).rows
    rows = cleanse.stamp_processing(jobs.silver_rows(checked)).select(*jobs.SILVER_STAMPED_COLUMNS)
    kept = merge.replay_insert_only(rows.join(batches, "source_file"), DEFAULT_SETTINGS.merge_keys, "batch")
    tables.write_table(kept.drop("batch"), table, mode="append", layer="silver")
    return jobs.stored(spark, table, jobs.SILVER_STAMPED_COLUMNS)
