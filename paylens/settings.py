"""One frozen settings object for thresholds, windows, clock origin and tables.

Every job takes a ``Settings``; the defaults are the production values, so a
job called without one behaves as deployed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ScoreTier:
    """A window scores ``score`` when it holds at least ``min_high_value``
    high-value payments (and, for the top tier, also when it holds fraud)."""

    min_high_value: int
    score: float


@dataclass(frozen=True)
class Settings:
    # An amount at or above this is a high-value payment.
    high_value_threshold: float = 10000.0
    # Sliding velocity windows: length and slide, as Spark interval strings.
    window_duration: str = "1 hour"
    slide_duration: str = "15 minutes"
    # Allowed lateness of events on streams.
    watermark_delay: str = "2 hours"
    # Windows scoring at least this are suspicious.
    suspicious_threshold: float = 0.7
    # Score tiers, highest first; the first tier also fires on any fraud.
    score_tiers: tuple[ScoreTier, ...] = (
        ScoreTier(3, 0.9),
        ScoreTier(2, 0.7),
        ScoreTier(1, 0.4),
    )
    base_score: float = 0.1
    # Whether a known fraud label lifts a window to the top tier.
    score_uses_label: bool = True
    # Hour steps count from this UTC instant; step 1 is its first hour.
    step_origin: str = "2025-06-01 00:00:00"
    # Columns that identify one transaction when merging into silver.
    merge_keys: tuple[str, ...] = ("step", "nameOrig", "nameDest", "amount")
    # Rules attached to the silver table (by name), checked on its output.
    silver_rules: tuple[str, ...] = (
        "valid_amount",
        "valid_transaction_type",
        "non_null_origin",
        "non_null_destination",
        "valid_fraud_flag",
    )
    # Optional silver rules, switched on by the full-rules build.
    optional_silver_rules: tuple[str, ...] = (
        "valid_flagged_fraud",
        "valid_balance_non_negative",
        "high_value_flag_consistency",
    )
    # Table names of the layers.
    bronze_table: str = "transactions_raw"
    silver_table: str = "transactions_clean"
    velocity_table: str = "fraud_velocity_metrics"
    daily_table: str = "daily_fraud_report"
    compact_table: str = "daily_fraud_report_compact"
    # Streaming ingest: files per micro-batch and trigger interval.
    max_files_per_trigger: int = 1
    trigger_interval: str = "10 seconds"

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULT_SETTINGS = Settings()

# Ingest rate per environment: files per micro-batch and trigger.
# "once" runs every available file and stops.
ENVIRONMENT_TRIGGERS = {
    "dev": (1, "10 seconds"),
    "staging": (5, "5 seconds"),
    "prod": (10, "once"),
}


def settings_for(environment: str, base: Settings = DEFAULT_SETTINGS) -> Settings:
    """The settings of an environment: its files per micro-batch and trigger."""
    files, trigger = ENVIRONMENT_TRIGGERS[environment]
    return base.with_(max_files_per_trigger=files, trigger_interval=trigger)
