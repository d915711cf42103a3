"""Table-level jobs of the bronze, silver and gold layers.

Each job reads its input table (or DataFrame), transforms it with the
operators and replaces or appends its output table, returning the number of
rows written. Each can run alone on the stored table before it, so bronze
and gold can be refreshed on their own schedules.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylens.functions.columns import hash_account
from paylens.operators import cleanse, quality, reports, velocity
from paylens.settings import DEFAULT_SETTINGS, Settings
from paylens.sources.tables import publish_location, write_table

log = logging.getLogger(__name__)

SILVER_COLUMNS = (
    "step",
    "type",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
    "event_time",
    "file_time",
    "ingestion_timestamp",
    "source_file",
    "nameOrig",
    "nameDest",
    "transaction_date",
    "is_high_value",
)
SILVER_STAMPED_COLUMNS = SILVER_COLUMNS + ("processed_timestamp", "delta_operation")

# Gold tables are stored one folder per date and range-clustered on
# (date, type) so that readers filtering either column skip files.
GOLD_PARTITIONS = ("transaction_date",)
GOLD_CLUSTER = ("transaction_date", "transaction_type")
# The velocity table adds the sender, so the range partitioner can split a
# heavy (date, type) across tasks instead of giving it to one.
VELOCITY_CLUSTER = ("transaction_date", "transaction_type", "nameOrig")


def bronze_rows(landing: DataFrame, clock: Column | None = None) -> DataFrame:
    """Landing rows as bronze holds them: integer flags plus a load stamp."""
    return cleanse.stamp_ingestion(cleanse.cast_flags(landing), clock)


def bronze_batch_load(landing: DataFrame, table: str, clock: Column | None = None) -> int:
    """Replaces the bronze table with every landing row, stamped with the
    load time; returns the number of rows written."""
    n = write_table(bronze_rows(landing, clock), table, mode="overwrite", layer="bronze",
                    comment="Raw landing transactions with load stamps")
    log.info("bronze: %d rows", n)
    return n


def silver_rows(bronze: DataFrame, settings: Settings = DEFAULT_SETTINGS, salt: str | None = None) -> DataFrame:
    """Clean rows, masked and enriched, in silver column order (no stamps)."""
    cols = [c for c in SILVER_COLUMNS if c in bronze.columns or c in ("transaction_date", "is_high_value")]
    return cleanse.clean_and_mask(bronze, settings, salt).select(*cols)


@dataclass
class SilverResult:
    rows_written: int
    rule_report: list


def silver_clean(
    bronze: DataFrame,
    rules: list[quality.Rule],
    table: str,
    settings: Settings = DEFAULT_SETTINGS,
    full_rules: bool = False,
    clock: Column | None = None,
    mode: str = "overwrite",
    staging_root: str | None = None,
) -> SilverResult:
    """Builds the silver table: clean, mask, date, flag and stamp, then check
    the rules attached to silver on the output.

    The attached rules run in order; a fail rule stops the job and the table
    keeps its previous content. ``full_rules`` switches the optional rules
    on: a bank flag other than 0 or 1 is dropped and the warning rules are
    reported.

    With ``staging_root`` (and ``mode="overwrite"``) the job reads bronze
    once: the rows go to a new folder under ``staging_root`` while an
    observation gathers every rule count, and the table is pointed at that
    folder only when no fail rule fired. Without it, one aggregation checks
    the rules first and the write reads bronze a second time.
    """
    names = settings.silver_rules + (settings.optional_silver_rules if full_rules else ())
    attached = quality.select_rules(rules, names)
    out = cleanse.stamp_processing(silver_rows(bronze, settings), clock)
    comment = "Validated, pseudonymized transactions"
    if staging_root is None or mode != "overwrite":
        outcome = quality.apply_rules(out, attached)
        n = write_table(outcome.rows, table, mode=mode, layer="silver", comment=comment)
        return SilverResult(n, outcome.report)
    spark = bronze.sparkSession
    rule_obs = Observation("silver_rules")
    row_obs = Observation("silver_rows")
    observed = out.observe(rule_obs, *quality.observed_counts(attached))
    kept = quality.drop_filtered(observed, attached).observe(row_obs, F.count(F.lit(1)).alias("rows"))
    folder = f"{staging_root.rstrip('/')}/{table.replace('.', '_')}-{uuid.uuid4().hex[:12]}"
    kept.write.mode("errorifexists").parquet(folder)
    report = quality.report_from_counts(rule_obs.get, attached)
    for counts in report:
        log.info("rule counts: %s", counts)
    quality.raise_on_failures(report, attached)
    publish_location(spark, table, folder, layer="silver", comment=comment)
    return SilverResult(int(row_obs.get.get("rows", 0)), report)


def silver_batch_refresh(bronze: DataFrame, table: str, settings: Settings = DEFAULT_SETTINGS) -> int:
    """The batch runner's silver stage: same rows as ``silver_clean`` but no
    rules and no processing stamp; replaces the table."""
    n = write_table(silver_rows(bronze, settings), table, mode="overwrite", layer="silver")
    log.info("silver: %d rows", n)
    return n


def gold_velocity(silver: DataFrame, table: str, settings: Settings = DEFAULT_SETTINGS) -> int:
    """Builds the scored velocity table, one folder per date, clustered."""
    scored = velocity.scored_velocity(silver, settings, cluster_by=VELOCITY_CLUSTER)
    return write_table(scored, table, mode="overwrite", partition_by=GOLD_PARTITIONS, layer="gold",
                       comment="Per-sender sliding-window velocity with risk scores")


def gold_daily(silver: DataFrame, table: str) -> int:
    """Builds the daily fraud report table, one folder per date, clustered."""
    return write_table(reports.daily_report(silver), table, mode="overwrite", partition_by=GOLD_PARTITIONS,
                       cluster_by=GOLD_CLUSTER, layer="gold", comment="Daily fraud report by type")


def gold_compact(silver: DataFrame, table: str) -> int:
    """The batch runner's gold stage: the nine-column report, replaced."""
    n = write_table(reports.compact_daily_report(silver), table, mode="overwrite", layer="gold")
    log.info("gold: %d rows", n)
    return n


@dataclass
class BatchRunCounts:
    bronze: int
    silver: int
    gold: int


def medallion_batch(
    spark: SparkSession,
    landing: DataFrame,
    bronze_table: str,
    silver_table: str,
    gold_table: str,
    settings: Settings = DEFAULT_SETTINGS,
    clock: Column | None = None,
) -> BatchRunCounts:
    """Bronze, silver and compact gold in sequence; each stage reads the
    table the stage before it stored, so each can also run alone."""
    b = bronze_batch_load(landing, bronze_table, clock)
    s = silver_batch_refresh(spark.table(bronze_table), silver_table, settings)
    g = gold_compact(spark.table(silver_table), gold_table)
    return BatchRunCounts(b, s, g)


def layer_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The reported row counts of each layer as a small table."""
    return spark.createDataFrame(
        [(k, int(v)) for k, v in counts.items()], "layer string, row_count bigint"
    )


def stored(spark: SparkSession, table: str, columns) -> DataFrame:
    """A stored table with its columns in the given order."""
    return spark.table(table).select(*columns)


CSV_SILVER_COLUMNS = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
    "event_time",
    "transaction_date",
    "is_high_value",
)


def silver_from_csv(rows: DataFrame, settings: Settings = DEFAULT_SETTINGS, salt: str | None = None) -> DataFrame:
    """Silver rows for a feed that carries only the hour step: clean rows,
    IDs replaced in place by their digests, ``event_time`` the start of the
    hour step, then the UTC date and the high-value flag."""
    clean = cleanse.filter_clean(rows)
    masked = clean.withColumns({c: hash_account(c, salt) for c in ("nameOrig", "nameDest")})
    timed = cleanse.with_step_time(masked, settings)
    return cleanse.enrich(timed, settings).select(*CSV_SILVER_COLUMNS)


def csv_medallion_batch(
    spark: SparkSession,
    csv_rows: DataFrame,
    bronze_table: str,
    silver_table: str,
    gold_table: str,
    settings: Settings = DEFAULT_SETTINGS,
    clock: Column | None = None,
) -> BatchRunCounts:
    """The batch runner from landing CSV: bronze is the parsed rows with a
    load stamp, silver the step-dated clean rows, gold the compact report.
    Each stage replaces its table and reads the stored table before it."""
    b = write_table(cleanse.stamp_ingestion(csv_rows, clock), bronze_table, mode="overwrite", layer="bronze")
    s = write_table(silver_from_csv(spark.table(bronze_table), settings), silver_table, mode="overwrite",
                    layer="silver")
    g = gold_compact(spark.table(silver_table), gold_table)
    log.info("csv batch run: bronze %d, silver %d, gold %d", b, s, g)
    return BatchRunCounts(b, s, g)
