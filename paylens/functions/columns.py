"""Column expressions shared by the jobs: masking, dating, flags and scores.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.settings import DEFAULT_SETTINGS, Settings


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hashed_text(account: str | Column) -> Column:
    """What of an account ID ``hash_account`` hashes: all but upper-case ``C`` and ``M``."""
    return F.translate(_col(account), "CM", "")


def hash_account(account: str | Column, salt: str | None = None) -> Column:
    """Pseudonymize an account ID.

    Deletes every upper-case ``C`` and ``M`` in the ID (not only the prefix,
    so ``C123`` and ``M123`` share a digest), then takes the lower-case hex
    SHA-256 of the UTF-8 text. NULL stays NULL. An optional secret ``salt``
    is prepended before hashing; without it the digest is repeatable across
    systems, which makes short numeric IDs enumerable.
    """
    digits = hashed_text(account)
    if salt:
        digits = F.concat(F.lit(salt), digits)
    return F.sha2(digits, 256)


def short_digest(account: str | Column) -> Column:
    """128 bits of the text's SHA-256: they tell accounts apart in a quarter of a masked ID's length."""
    return F.unhex(F.substring(F.sha2(_col(account), 256), 1, 32))


def event_time_from_step(step: str | Column, origin: str = DEFAULT_SETTINGS.step_origin) -> Column:
    """The start of hour ``step`` of the feed: ``origin + (step - 1)`` hours, UTC."""
    origin_ts = F.to_timestamp(F.lit(origin))
    return F.timestamp_add("HOUR", _col(step) - F.lit(1), origin_ts)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in the session time zone (UTC in every job)."""
    return F.to_date(_col(ts))


def high_value(amount: str | Column, threshold: float = DEFAULT_SETTINGS.high_value_threshold) -> Column:
    """True when the amount is at least ``threshold``; a NULL amount is false."""
    return F.coalesce(_col(amount) >= F.lit(threshold), F.lit(False))


def risk_score(
    high_value_count: str | Column,
    fraud_count: str | Column,
    settings: Settings = DEFAULT_SETTINGS,
) -> Column:
    """Tiered window score; the first tier that applies wins.

    With the default tiers: 0.9 when the window holds 3 or more high-value
    payments or any labelled fraud, 0.7 for 2, 0.4 for 1, otherwise 0.1.
    The label term is dropped when ``settings.score_uses_label`` is false.
    """
    hv = _col(high_value_count)
    tiers = list(settings.score_tiers)
    top = tiers[0]
    top_cond = hv >= F.lit(top.min_high_value)
    if settings.score_uses_label:
        top_cond = top_cond | (_col(fraud_count) > F.lit(0))
    expr = F.when(top_cond, F.lit(top.score).cast("double"))
    for tier in tiers[1:]:
        expr = expr.when(hv >= F.lit(tier.min_high_value), F.lit(tier.score).cast("double"))
    return expr.otherwise(F.lit(settings.base_score).cast("double"))


def is_suspicious(score: str | Column, threshold: float = DEFAULT_SETTINGS.suspicious_threshold) -> Column:
    """A window is suspicious when its score reaches ``threshold``."""
    return _col(score) >= F.lit(threshold)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Unrounded quotient that is NULL, not an error, on a zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def exact_rate_rounded(numerator: str | Column, denominator: str | Column, places: int = 4) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals.

    Divides as decimals, so 57/800 gives 0.0713 rather than the 0.0712 that
    rounding the nearest double of 0.07125 would give.
    """
    num = _col(numerator).cast("decimal(20,0)")
    den = _col(denominator).cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), places).cast("double")
