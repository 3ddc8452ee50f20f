"""Transaction-level and card-day-level fraud models trained on chargeback labels.

To prevent leakage, training only uses events and chargeback reports from before the cutoff.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    map_from_arrays,
    rint,
    when,
    zeroifnull,
)

from swipelake.functions import risk
from swipelake.functions.times import HOURS_PER_DAY, utc_date
from swipelake.models.isotonic import with_isotonic_rate
from swipelake.models.logistic import LogisticModel, FeatureColumns, fit_logistic
from swipelake.operators.card_history import (
    card_behaviour_baselines,
    prior_card_days_window,
)
from swipelake.operators.disputes import with_labels
from swipelake.operators.effectiveness import capture_rates
from swipelake.operators.layers import card_daily_features
from swipelake.schemas import CARD_DAY_KEYS, TRANSACTION_SUMMARY_COLUMNS
from swipelake.workspace import Workspace

AMOUNT_BAND_EDGES = (
    0,
    risk.TINY_AMOUNT,
    50,
    250,
    500,
    risk.LARGE_AMOUNT,
    2000,
    4000,
    float("inf"),
)
HOURS_PER_BAND = 3
L2_PENALTY = 1e-4
MAX_ALERT_REASONS = 3


def clamp_score(score: Column | str = "risk_score") -> Column:
    """Clamp an upstream risk score to [0, 1], treating null as 0."""
    return least(greatest(score, lit(0.0)), lit(risk.MAX_SCORE))


def label_as_of(
    silver: DataFrame, chargebacks: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return transactions before ``cutoff``, labelled using the chargebacks reported before it."""
    return with_labels(
        silver.filter(col("event_time_utc_ts") < cutoff),
        chargebacks.filter(col("reported_at") < cutoff),
    )


def transaction_features() -> FeatureColumns:
    """Return the transaction model's features. Each depends only on its row and is never null.

    Amounts are binned because fraud clusters at both ends: tiny test payments and large purchases.
    """
    amount = col("amount")
    hour_band = floor(col("transaction_hour") / HOURS_PER_BAND)
    is_online = risk.is_online()
    is_foreign = risk.is_foreign()
    is_large = risk.is_large_amount()
    return {
        **{
            f"amount_{low:g}_to_{high:g}": (amount > low) & (amount <= high)
            for low, high in pairwise(AMOUNT_BAND_EDGES)
        },
        **{
            f"hours_{band * HOURS_PER_BAND}_to_{(band + 1) * HOURS_PER_BAND}": hour_band
            == band
            for band in range(HOURS_PER_DAY // HOURS_PER_BAND)
        },
        "online": is_online,
        "foreign": is_foreign,
        "tiny_online": is_online & (amount <= risk.TINY_AMOUNT),
        "large_foreign": is_foreign & is_large,
        "online_foreign": is_online & is_foreign,
        "sender_saw_anomaly": clamp_score() - risk.rule_score(lit(False)) > 0.05,
    }


def train_transaction_model(labelled_df: DataFrame) -> LogisticModel:
    """Train a model on row-level features only, so it can be used in stateless streaming."""
    return fit_logistic(labelled_df, transaction_features(), L2_PENALTY)


def with_fraud_probability(silver: DataFrame, model: LogisticModel) -> DataFrame:
    """Add the transaction model's ``fraud_probability`` to a batch or streaming DataFrame."""
    return silver.withColumn(
        "fraud_probability", model.probability(transaction_features())
    )


def behaviour_features() -> FeatureColumns:
    """Return features for deviation from the card's baseline and for its typical daily activity.

    Values are discretised so that identical training examples can still be aggregated.
    """

    def discretise(value: Column, step: float) -> Column:
        return rint(zeroifnull(value) / step) * step

    def novelty_score(condition: Column, baseline_share_col: str) -> Column:
        return discretise(when(condition, 1 - col(baseline_share_col)), 0.25)

    excess_log_amount = least(
        greatest(log("amount") - col("usual_log_amount"), lit(0)), lit(5)
    )
    return {
        "amount_above_habit": discretise(excess_log_amount, 1.0),
        "rarely_foreign": novelty_score(risk.is_foreign(), "usual_foreign_share"),
        "rarely_online": novelty_score(risk.is_online(), "usual_online_share"),
        "usual_activity": discretise(log1p("usual_daily_count"), 0.5),
    }


def behaviour_model_features() -> FeatureColumns:
    """Return the batch model's features: transaction features plus card behaviour features."""
    return {**transaction_features(), **behaviour_features()}


def train_behaviour_model(
    silver: DataFrame, chargebacks: DataFrame, cutoff: datetime
) -> tuple[LogisticModel, DataFrame]:
    """Train on transaction and behaviour features before ``cutoff``; score rows at or after it.

    Returns the model and the scored rows, with their card baselines and ``fraud_probability``.
    """
    baselines = Workspace(silver.sparkSession, "habits").store(
        card_behaviour_baselines(silver)
    )
    enriched_df = silver.join(baselines, CARD_DAY_KEYS, "left")
    features = behaviour_model_features()
    model = fit_logistic(
        label_as_of(enriched_df, chargebacks, cutoff), features, L2_PENALTY
    )
    scoring_df = enriched_df.filter(col("event_time_utc_ts") >= cutoff)
    return model, scoring_df.withColumn(
        "fraud_probability", model.probability(features)
    )


def predict_transactions(
    silver: DataFrame, chargebacks: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict fraud probability per transaction from ``cutoff`` on, training on earlier data."""
    _, scored_df = train_behaviour_model(silver, chargebacks, cutoff)
    return scored_df.select(*TRANSACTION_SUMMARY_COLUMNS, "fraud_probability")


def explain_alerts(
    silver: DataFrame,
    chargebacks: DataFrame,
    cutoff: datetime,
    min_probability: float = 0.1,
) -> DataFrame:
    """Return likely frauds from ``cutoff`` on, each with its top contributing features."""
    model, scored_df = train_behaviour_model(silver, chargebacks, cutoff)
    alerts = scored_df.filter(col("fraud_probability") >= min_probability)
    reason_cols = [
        get("reasons", n).alias(f"reason_{n + 1}") for n in range(MAX_ALERT_REASONS)
    ]
    return alerts.withColumn(
        "reasons", model.reasons(behaviour_model_features(), MAX_ALERT_REASONS)
    ).select(*TRANSACTION_SUMMARY_COLUMNS, "fraud_probability", *reason_cols)


def compare_with_rule(
    silver: DataFrame, chargebacks: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compare model and rule fraud capture rates from ``cutoff`` on, at equal review volumes."""
    _, scored_df = train_behaviour_model(silver, chargebacks, cutoff)
    scores = {"model": col("fraud_probability"), "rule": clamp_score()}
    return capture_rates(with_labels(scored_df, chargebacks), scores)


def card_day_model_features() -> FeatureColumns:
    """Return the card-day model's features: daily gold features and deviations from baseline."""
    prior_days_window = prior_card_days_window()

    def capped_log1p(col_name: str) -> Column:
        return log1p(least(col(col_name), lit(1e12)))

    def deviation_from_baseline(value: Column) -> Column:
        return zeroifnull(value - avg(value).over(prior_days_window))

    log_count = capped_log1p("tx_count")
    mean_score = clamp_score("avg_risk_score")
    return {
        "count": log_count,
        "largest_amount": capped_log1p("max_amount"),
        "mean_amount": capped_log1p("avg_amount"),
        "only_tiny_amounts": col("max_amount") <= risk.TINY_AMOUNT,
        "has_large_amount": col("max_amount") > risk.LARGE_AMOUNT,
        "mean_score": mean_score,
        "highest_score": clamp_score("max_risk_score"),
        "flagged_share": col("high_risk_ratio"),
        "count_above_habit": deviation_from_baseline(log_count),
        "amount_above_habit": deviation_from_baseline(capped_log1p("max_amount")),
        "score_above_habit": deviation_from_baseline(mean_score),
    }


def predict_card_days(
    silver: DataFrame, chargebacks: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict fraud probability per card-day from the cutoff date on, training on earlier days."""
    labelled_df = with_labels(silver, chargebacks.filter(col("reported_at") < cutoff))
    gold = card_daily_features(labelled_df, bool_or("is_fraud").alias("is_fraud"))
    feature_exprs = {
        f"term_{name}": feature for name, feature in card_day_model_features().items()
    }
    card_days = Workspace(silver.sparkSession, "card-days").store(
        gold.withColumns(feature_exprs).select(
            *CARD_DAY_KEYS, "is_fraud", *feature_exprs
        )
    )
    features = {name: col(name) for name in feature_exprs}
    is_before_cutoff = col("transaction_date") < utc_date(lit(cutoff))
    model = fit_logistic(card_days.filter(is_before_cutoff), features, L2_PENALTY)
    scoring_df = card_days.filter(~is_before_cutoff)
    return scoring_df.select(
        *CARD_DAY_KEYS, model.probability(features).alias("fraud_probability")
    )


def fit_rule_weights(labelled_df: DataFrame) -> DataFrame:
    """Fit log-odds weights for the rule's three known conditions; empty for single-class input."""
    features = {
        "large_amount": risk.is_large_amount(),
        "foreign_country": risk.is_foreign(),
        "online_channel": risk.is_online(),
    }
    model = fit_logistic(labelled_df, features, L2_PENALTY, tolerance=1e-12)
    weights = {"intercept": model.intercept, **model.weights}
    weight_map = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
    base_df = labelled_df.sparkSession.range(
        0, 1 if model.weights else 0, numPartitions=1
    )
    return base_df.select(explode(weight_map).alias("term", "weight"))


def calibrate_scores(labelled_df: DataFrame) -> DataFrame:
    """Calibrate each risk score in [0, 1] to a fraud probability using isotonic regression."""
    score_counts = (
        labelled_df.filter(col("risk_score").between(0, risk.MAX_SCORE))
        .groupBy("risk_score")
        .agg(count("*").alias("tx_count"), count_if("is_fraud").alias("fraud_count"))
    )
    return with_isotonic_rate(
        score_counts, "fraud_probability", "risk_score", "tx_count", "fraud_count"
    )
