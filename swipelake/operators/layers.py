"""Bronze, silver and gold transformations of raw transactions, shared by batch and streaming jobs.

Row-level transformations pass through any extra columns, such as source metadata.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from swipelake.functions import risk
from swipelake.functions.cleaning import has_amount, has_event_time, has_keys, is_clean
from swipelake.functions.times import parse_event_time, utc_date, utc_hour
from swipelake.operators.common import with_column_once
from swipelake.schemas import CARD_DAY_KEYS


def with_event_time(transactions: DataFrame) -> DataFrame:
    """Add ``event_time_utc_ts``, which is null where the event time is invalid."""
    event_time = parse_event_time(col("event_time_utc"))
    return with_column_once(transactions, "event_time_utc_ts", event_time)


def to_bronze(transactions: DataFrame) -> DataFrame:
    """Parse the event time and drop rows missing a transaction ID, card ID, amount or valid time."""
    return with_event_time(transactions).filter(
        has_keys() & has_amount() & has_event_time()
    )


def to_silver(
    bronze: DataFrame,
    medium_threshold: float = risk.MEDIUM_SCORE,
    high_threshold: float = risk.HIGH_SCORE,
) -> DataFrame:
    """Keep clean rows with a positive amount and add the UTC date, UTC hour and risk level."""
    return bronze.filter(is_clean()).withColumns(
        {
            "transaction_date": utc_date("event_time_utc_ts"),
            "transaction_hour": utc_hour("event_time_utc_ts"),
            "risk_level": risk.risk_level(
                col("risk_score"), medium_threshold, high_threshold
            ),
        }
    )


def raw_to_silver(transactions: DataFrame) -> DataFrame:
    """Transform raw transactions directly to silver, whose cleaning rules include bronze's."""
    return to_silver(with_event_time(transactions))


def card_daily_features(silver: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build gold spend and risk features per card and date in one partially aggregated shuffle."""
    totals = silver.groupBy(*CARD_DAY_KEYS).agg(
        count("*").alias("tx_count"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        (F.sum("amount") / count("*")).alias("avg_amount"),
        avg("risk_score").alias("avg_risk_score"),
        count_if(risk.is_flagged()).alias("high_risk_tx_count"),
        F.max("risk_score").alias("max_risk_score"),
        *extra_aggs,
    )
    return with_risk_flags(totals)


def combine_card_days(partial_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial gold aggregates computed from disjoint sets of a card-day's transactions.

    The input must include ``scored_tx_count``, the transaction count behind ``avg_risk_score``.
    """
    scored_count = col("scored_tx_count")
    score_total = F.sum(col("avg_risk_score") * scored_count)
    totals = partial_totals.groupBy(*CARD_DAY_KEYS).agg(
        *risk.volume_rollup_aggregates(),
        F.max("max_amount").alias("max_amount"),
        (F.sum("total_amount") / F.sum("tx_count")).alias("avg_amount"),
        try_divide(score_total, F.sum(scored_count)).alias("avg_risk_score"),
        F.max("max_risk_score").alias("max_risk_score"),
        F.sum(scored_count).alias("scored_tx_count"),
        *extra_aggs,
    )
    return with_risk_flags(totals)


def with_risk_flags(
    card_days: DataFrame,
    ratio_threshold: float = risk.HIGH_RISK_DAY_RATIO,
    extreme_threshold: float = risk.EXTREME_SCORE,
) -> DataFrame:
    """Add the high-risk ratio and both risk flags. The day flag uses the rounded ratio."""
    return card_days.withColumn("high_risk_ratio", risk.high_risk_ratio()).withColumns(
        {
            "is_card_high_risk_day": risk.indicator(
                col("high_risk_ratio") >= ratio_threshold
            ),
            "has_extreme_risk": risk.indicator(
                col("max_risk_score") >= extreme_threshold
            ),
        }
    )


def score_transactions(
    transactions: DataFrame,
    anomalous: Column | None = None,
    fraud_rate: float = risk.FRAUD_RATE,
) -> DataFrame:
    """Add the rule-based ``is_high_risk`` and ``risk_score`` columns.

    ``anomalous`` marks rows flagged by upstream anomaly detection and defaults to those with a low
    ``anomaly_draw``. Scoring is deterministic, so a retried task produces the same scores.
    """
    if anomalous is None:
        anomalous = col("anomaly_draw") < risk.ANOMALY_PROBABILITY
    score = risk.rule_score(anomalous)
    return transactions.withColumns(
        {
            "is_high_risk": risk.rule_flag(score, fraud_rate),
            "risk_score": F.round(score, 2),
        }
    )


def filter_high_risk(transactions: DataFrame) -> DataFrame:
    """Return the transactions that trigger an alert. They are deliberately not cleaned first."""
    return transactions.filter(risk.is_flagged())
