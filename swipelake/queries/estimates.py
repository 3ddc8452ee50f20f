"""Sketch-based approximate aggregations and machine learning queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from swipelake.models import anomalies, forecast, fraud, segments
from swipelake.operators import sketches
from swipelake.queries.inputs import (
    LABELLED_CTE,
    load_gold_rows,
    load_labelled_rows,
    load_live_rows,
    load_silver_rows,
)
from swipelake.sources.archive import read_feed

TRAINING_CUTOFF = datetime(2024, 3, 15, tzinfo=UTC)


def approx_active_cards(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate distinct card counts per date and over the trailing 7 and 30 days."""
    return sketches.estimate_active_cards(load_silver_rows(spark, archive))


def approx_amount_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile amounts by country and channel."""
    return sketches.estimate_amount_quantiles(load_silver_rows(spark, archive))


def approx_heavy_hitters(spark: SparkSession, archive: str) -> DataFrame:
    """Find cards, customers and merchants that account for at least 0.5% of the live feed."""
    return sketches.heavy_hitters(
        load_live_rows(spark, archive), ["card_id", "customer_id", "merchant"]
    )


def transaction_fraud_model(
    spark: SparkSession, archive: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on data known at the cutoff and predict fraud probability for later transactions."""
    chargebacks_df = read_feed(spark, archive, "chargebacks")
    return fraud.predict_transactions(
        load_silver_rows(spark, archive), chargebacks_df, cutoff
    )


def fraud_alert_reasons(
    spark: SparkSession, archive: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return transactions flagged by the model, with alert reasons for analyst review."""
    chargebacks_df = read_feed(spark, archive, "chargebacks")
    return fraud.explain_alerts(
        load_silver_rows(spark, archive), chargebacks_df, cutoff
    )


def fraud_capture_rates(
    spark: SparkSession, archive: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Compare fraud capture rates of the model and the risk rule at the same review volume."""
    chargebacks_df = read_feed(spark, archive, "chargebacks")
    return fraud.compare_with_rule(
        load_silver_rows(spark, archive), chargebacks_df, cutoff
    )


def card_day_fraud_model(
    spark: SparkSession, archive: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on gold features before the cutoff and predict fraud for later card-days."""
    chargebacks_df = read_feed(spark, archive, "chargebacks")
    return fraud.predict_card_days(
        load_silver_rows(spark, archive), chargebacks_df, cutoff
    )


def risk_rule_weight_fit(spark: SparkSession, archive: str) -> DataFrame:
    """Fit weights for the risk rule's conditions using confirmed fraud labels."""
    return fraud.fit_rule_weights(load_labelled_rows(spark, archive))


def risk_score_calibration(spark: SparkSession, archive: str) -> DataFrame:
    """Calibrate each risk score to a probability of confirmed fraud."""
    return fraud.calibrate_scores(load_labelled_rows(spark, archive))


# Isotonic regression via the max-min formula: among intervals containing a score, minimize the
# mean over upper bounds, then maximize over lower bounds.
RISK_SCORE_CALIBRATION_SQL = f"""
WITH {LABELLED_CTE},
scores AS (
    SELECT risk_score, count(*) AS tx_count, count(*) FILTER (is_fraud) AS fraud_count,
           sum(tx_count) OVER (ORDER BY risk_score) AS rows_so_far,
           sum(fraud_count) OVER (ORDER BY risk_score) AS frauds_so_far
    FROM labelled WHERE risk_score BETWEEN 0 AND 1 GROUP BY risk_score
),
least_means AS (
    SELECT s.risk_score, s.tx_count, s.fraud_count, lo.risk_score AS lower_end,
           min((hi.frauds_so_far - lo.frauds_so_far + lo.fraud_count)
               / (hi.rows_so_far - lo.rows_so_far + lo.tx_count)) AS mean
    FROM scores s
    JOIN scores lo ON lo.risk_score <= s.risk_score
    JOIN scores hi ON hi.risk_score >= s.risk_score
    GROUP BY ALL
)
SELECT risk_score, tx_count, fraud_count, max(mean) AS fraud_probability
FROM least_means GROUP BY ALL
"""


def card_segments(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster cards into five segments by usage pattern."""
    return segments.segment_cards(load_silver_rows(spark, archive))


def card_day_anomalies(spark: SparkSession, archive: str) -> DataFrame:
    """Compute an anomaly score for each card-day relative to all card-days."""
    return anomalies.score_card_days(load_gold_rows(spark, archive))


def category_spend_forecast(spark: SparkSession, archive: str) -> DataFrame:
    """Forecast spend per merchant category for the next seven days."""
    merchants_df = read_feed(spark, archive, "merchants")
    return forecast.forecast_category_spend(
        load_silver_rows(spark, archive), merchants_df
    )
