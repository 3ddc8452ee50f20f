"""Rule-based risk scoring and derived metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnan,
    least,
    lit,
    when,
)

# Risk rule parameters: conditions, points per condition and the score cap.
LARGE_AMOUNT = 1000.0
HOME_COUNTRY = "US"
ONLINE_CHANNEL = "ONLINE"
ANOMALY_PROBABILITY = 0.1
LARGE_AMOUNT_POINTS = 0.4
FOREIGN_COUNTRY_POINTS = 0.3
ONLINE_CHANNEL_POINTS = 0.2
ANOMALY_POINTS = 0.3
MAX_SCORE = 1.0
FRAUD_RATE = 0.03

# Thresholds for the silver risk levels and the gold flags.
MEDIUM_SCORE = 0.4
HIGH_SCORE = 0.8
EXTREME_SCORE = 0.9
HIGH_RISK_DAY_RATIO = 0.3

# Payments up to this amount are typical of card-testing fraud.
TINY_AMOUNT = 5.0

CHANNELS = ("POS", "ONLINE", "MOBILE")
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")


def is_large_amount() -> Column:
    """Check for an amount over ``LARGE_AMOUNT``, excluding NaN, which Spark sorts highest."""
    return coalesce((col("amount") > LARGE_AMOUNT) & ~isnan("amount"), lit(False))


def is_foreign() -> Column:
    """Check whether the card was used outside the home country; null counts as foreign."""
    return ~col("country").eqNullSafe(HOME_COUNTRY)


def is_online() -> Column:
    """Check whether the transaction used the online channel."""
    return col("channel").eqNullSafe(ONLINE_CHANNEL)


def is_flagged() -> Column:
    """Check whether the producer set ``is_high_risk`` to exactly 1; null if the flag is null."""
    return col("is_high_risk") == 1


def rule_score(is_anomalous: Column) -> Column:
    """Return the unrounded sum of points for matching conditions, capped at ``MAX_SCORE``."""
    rules = [
        (is_large_amount(), LARGE_AMOUNT_POINTS),
        (is_foreign(), FOREIGN_COUNTRY_POINTS),
        (is_online(), ONLINE_CHANNEL_POINTS),
        (is_anomalous, ANOMALY_POINTS),
    ]
    total = sum(when(condition, points).otherwise(0.0) for condition, points in rules)
    return least(total, lit(MAX_SCORE))


def rule_flag(score: Column, fraud_rate: float = FRAUD_RATE) -> Column:
    """Return 1 if the score exceeds ``MAX_SCORE - fraud_rate``, otherwise 0."""
    return indicator(score > MAX_SCORE - fraud_rate)


def risk_level(
    score: Column, medium: float = MEDIUM_SCORE, high: float = HIGH_SCORE
) -> Column:
    """Classify a score as HIGH, MEDIUM or LOW; a null score is LOW."""
    return when(score >= high, "HIGH").when(score >= medium, "MEDIUM").otherwise("LOW")


def amount_band() -> Column:
    """Bucket the amount: SMALL up to ``TINY_AMOUNT``, LARGE above ``LARGE_AMOUNT``, else MIDDLE."""
    is_tiny = col("amount") <= TINY_AMOUNT
    return when(is_tiny, "SMALL").when(is_large_amount(), "LARGE").otherwise("MIDDLE")


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def volume_aggregates() -> list[Column]:
    """Return the common aggregates: transaction count, total amount and high-risk count."""
    return [
        count("*").alias("tx_count"),
        F.sum("amount").alias("total_amount"),
        count_if(is_flagged()).alias("high_risk_tx_count"),
    ]


def volume_rollup_aggregates() -> list[Column]:
    """Roll up the results of :func:`volume_aggregates` to a coarser grain."""
    return [
        F.sum(name).alias(name)
        for name in ("tx_count", "total_amount", "high_risk_tx_count")
    ]


def amount_where(condition: Column) -> Column:
    """Sum the amount over a group's rows that match the condition, or return 0 if none match."""
    return coalesce(F.sum(when(condition, col("amount"))), lit(0.0))


def high_risk_ratio() -> Column:
    """Return the high-risk ratio of an aggregated row, rounded half up to three decimals.

    Scaling before dividing keeps rounding ties exact without per-row decimal arithmetic.
    """
    return floor(col("high_risk_tx_count") * 1000 / col("tx_count") + 0.5) / 1000
