"""Row-level steps of the bronze and silver layers.

Each step is a ``DataFrame -> DataFrame`` transform with no shuffle, so the
whole silver build is one narrow plan that works the same on a batch and on
a streaming DataFrame. Filters come before hashing so that Catalyst can push
them into the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.columns import event_time_from_step, hash_account, hashed_text, high_value, utc_date
from paylens.schema import ACCOUNT_COLUMNS, TRANSACTION_TYPES
from paylens.settings import DEFAULT_SETTINGS, Settings


def stamp_ingestion(df: DataFrame, clock: Column | None = None, source_label: str | None = None) -> DataFrame:
    """Adds ``ingestion_timestamp`` (one value per query or micro-batch).

    ``clock`` defaults to ``current_timestamp()``; tests inject a literal.
    A ``source_label`` adds or replaces ``source_file`` with a constant.
    """
    cols = {"ingestion_timestamp": clock if clock is not None else F.current_timestamp()}
    if source_label is not None:
        cols["source_file"] = F.lit(source_label)
    return df.withColumns(cols)


def cast_flags(df: DataFrame) -> DataFrame:
    """Makes both fraud flags integers; a value that is not one becomes NULL."""
    return df.withColumns(
        {
            "isFraud": F.col("isFraud").try_cast("int"),
            "isFlaggedFraud": F.col("isFlaggedFraud").try_cast("int"),
        }
    )


def clean_condition(types: tuple[str, ...] = TRANSACTION_TYPES) -> Column:
    """A row is clean when the amount is positive, the type is one of the
    known kinds (exact text) and both parties are present; NULL fails."""
    return (
        (F.col("amount") > F.lit(0))
        & F.col("type").isin(*types)
        & F.col("nameOrig").isNotNull()
        & F.col("nameDest").isNotNull()
    )


def filter_clean(df: DataFrame) -> DataFrame:
    """Keeps the clean rows (see ``clean_condition``); repeats stay.

    A plain conjunction (``where`` drops NULL like false), so each part is
    pushed into the Parquet scan as its own filter.
    """
    return df.where(clean_condition())


def mask_accounts(df: DataFrame, salt: str | None = None) -> DataFrame:
    """Replaces both account IDs by their digests, moving them after the
    other columns as the silver layout has them."""
    rest = [c for c in df.columns if c not in ACCOUNT_COLUMNS]
    return df.select(*rest, *[hash_account(c, salt).alias(c) for c in ACCOUNT_COLUMNS])


def keyed_by_account(df: DataFrame, job: Callable[[DataFrame], DataFrame], columns: tuple[str, ...]) -> DataFrame:
    """What ``job`` gives for masked rows, with digests computed at its end.

    A digest has 64 characters, several times as many as what it is computed
    from, and both are equal for the same rows. So clean rows with raw IDs go
    through the job's shuffles with the text that is hashed, and ``columns`` of
    the result are masked. The job must not store accounts.
    """
    keyed = df.withColumns({c: hashed_text(c) for c in ACCOUNT_COLUMNS})
    return job(keyed).withColumns({c: hash_account(c) for c in columns})


def enrich(df: DataFrame, settings: Settings = DEFAULT_SETTINGS, time_col: str = "event_time") -> DataFrame:
    """Adds ``transaction_date`` (UTC date of ``time_col``) and ``is_high_value``."""
    return df.withColumns(
        {
            "transaction_date": utc_date(time_col),
            "is_high_value": high_value("amount", settings.high_value_threshold),
        }
    )


def stamp_processing(df: DataFrame, clock: Column | None = None, operation: str = "INSERT") -> DataFrame:
    """Adds ``processed_timestamp`` and the change tag ``delta_operation``."""
    return df.withColumns(
        {
            "processed_timestamp": clock if clock is not None else F.current_timestamp(),
            "delta_operation": F.lit(operation),
        }
    )


def with_step_time(df: DataFrame, settings: Settings = DEFAULT_SETTINGS, name: str = "event_time") -> DataFrame:
    """Adds the start of the row's hour step as a timestamp column."""
    return df.withColumn(name, event_time_from_step("step", settings.step_origin))


def clean_and_mask(df: DataFrame, settings: Settings = DEFAULT_SETTINGS, salt: str | None = None) -> DataFrame:
    """The silver row transform without stamps: filter, mask, date, flag."""
    return enrich(mask_accounts(filter_clean(df), salt), settings)
