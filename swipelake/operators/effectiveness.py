"""Evaluate alert thresholds, risk scores, review queues and card blocks against confirmed fraud."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from swipelake.functions import risk
from swipelake.operators.card_profiles import UNUSABLE_STATUSES
from swipelake.operators.disputes import get_first_fraud_reports, with_labels
from swipelake.operators.layers import card_daily_features
from swipelake.operators.reports import build_review_queue
from swipelake.operators.skew import aggregate_after_join, skew_safe_join
from swipelake.schemas import CARD_DAY_KEYS
from swipelake.workspace import Workspace

SCORE_LEVELS = 10_000


def backtest_thresholds(labelled: DataFrame, step_pct: int = 10) -> DataFrame:
    """Compute alert precision and recall at each risk score threshold from 0% to 100%."""
    score_totals = labelled.groupBy("risk_score").agg(
        count("*").alias("rows"),
        count_if("is_fraud").alias("frauds"),
        risk.amount_where(col("is_fraud")).alias("fraud_amount"),
    )

    def build_metrics(threshold_pct: int) -> Column:
        def sum_flagged(measure: str) -> Column:
            return zeroifnull(
                F.sum(when(col("risk_score") >= threshold_pct / 100, col(measure)))
            )

        return struct(
            lit(threshold_pct).alias("threshold_pct"),
            sum_flagged("rows").alias("flagged_count"),
            sum_flagged("frauds").alias("caught_count"),
            sum_flagged("fraud_amount").alias("caught_amount"),
        )

    threshold_metrics = array(*(build_metrics(pct) for pct in range(0, 101, step_pct)))
    return (
        score_totals.agg(
            threshold_metrics.alias("outcomes"), F.sum("frauds").alias("all_frauds")
        )
        .select(inline("outcomes"), "all_frauds")
        .withColumns(
            {
                "alert_precision": try_divide("caught_count", "flagged_count"),
                "fraud_recall": try_divide("caught_count", "all_frauds"),
            }
        )
        .drop("all_frauds")
    )


def capture_rates(
    labelled: DataFrame,
    scores: Mapping[str, Column],
    percents: Sequence[int] = (1, 2, 5, 10, 20, 50),
) -> DataFrame:
    """Compute fraud precision and recall when reviewing the top k% of rows by each score.

    This compares scores at the same review budget. Scores must be between 0 and 1 and are binned
    into ``SCORE_LEVELS`` steps to avoid sorting individual rows. The bin that straddles the
    budget cutoff contributes pro rata.
    """
    score_bins = {name: rint(score * SCORE_LEVELS) for name, score in scores.items()}
    row_count = col("rows")
    fraud_count = col("frauds")
    score_window = Window.partitionBy("score_name")
    budget = col("all_rows") * col("reviewed_pct") / 100
    reviewed_share = least(
        greatest((budget - col("above")) / row_count, lit(0.0)), lit(1.0)
    )
    return (
        labelled.withColumns(score_bins)
        .unpivot("is_fraud", list(score_bins), "score_name", "level")
        .groupBy("score_name", "level")
        .agg(count("*").alias("rows"), count_if("is_fraud").alias("frauds"))
        .withColumns(
            {
                "above": F.sum(row_count).over(score_window.orderBy(desc("level")))
                - row_count,
                "all_rows": F.sum(row_count).over(score_window),
            }
        )
        .withColumn("reviewed_pct", explode(lit(list(percents))))
        .groupBy("score_name", "reviewed_pct")
        .agg(
            (F.sum(fraud_count * reviewed_share) / F.max(budget)).alias(
                "review_precision"
            ),
            try_divide(F.sum(fraud_count * reviewed_share), F.sum(fraud_count)).alias(
                "fraud_recall"
            ),
        )
    )


def queue_precision(labelled: DataFrame, cards_per_day: int = 10) -> DataFrame:
    """Compute the review queue's daily precision, along with caught and total fraud."""
    fraud_amount = risk.amount_where(col("is_fraud")).alias("fraud_amount")
    gold = Workspace(labelled.sparkSession, "queue").store(
        card_daily_features(labelled, fraud_amount)
    )
    review_queue = build_review_queue(gold, cards_per_day).select(
        *CARD_DAY_KEYS, "position"
    )
    is_queued = col("position").isNotNull()
    has_fraud = col("fraud_amount") > 0
    return (
        gold.join(review_queue, CARD_DAY_KEYS, "left")
        .groupBy("transaction_date")
        .agg(
            count_if(is_queued).alias("queued_cards"),
            count_if(has_fraud).alias("fraud_cards"),
            count_if(is_queued & has_fraud).alias("caught_cards"),
            F.sum("fraud_amount").alias("fraud_amount"),
            F.sum(when(is_queued, col("fraud_amount")).otherwise(0.0)).alias(
                "caught_amount"
            ),
        )
        .withColumn("card_precision", try_divide("caught_cards", "queued_cards"))
    )


def response_times(
    silver: DataFrame, chargebacks: DataFrame, card_updates: DataFrame
) -> DataFrame:
    """Return each fraud card's first report time, stop time and exposure between the two.

    ``stopped_at`` equals the report time if the card was already blocked or closed. It is null if
    the card has not been stopped since, in which case exposure runs to the end of the data.
    """
    reports = get_first_fraud_reports(chargebacks, "card_id").filter(
        col("card_id").isNotNull()
    )
    statuses = card_updates.groupBy("card_id", "changed_at").agg(
        max_by(col("card_status").isin(*UNUSABLE_STATUSES), "update_id").alias("stops")
    )
    changed_at = col("changed_at")
    reported_at = col("reported_at")
    was_stopped = max_by("stops", when(changed_at <= reported_at, changed_at))
    next_stop_time = F.min(when(col("stops") & (changed_at > reported_at), changed_at))
    stop_times = aggregate_after_join(
        skew_safe_join(statuses, reports, "card_id"),
        ["card_id"],
        when(was_stopped, F.min(reported_at))
        .otherwise(next_stop_time)
        .alias("stopped_at"),
    )
    workspace = Workspace(silver.sparkSession, "responses")
    exposure_periods = workspace.store(reports.join(stop_times, "card_id", "left"))

    event_time = col("event_time_utc_ts")
    stopped_at = col("stopped_at")
    in_period = (event_time > reported_at) & (
        stopped_at.isNull() | (event_time < stopped_at)
    )
    exposed_transactions = silver.join(exposure_periods, "card_id").filter(in_period)
    exposure = aggregate_after_join(
        with_labels(exposed_transactions, chargebacks),
        ["card_id"],
        count("*").alias("tx_count"),
        F.sum("amount").alias("total_amount"),
        count_if("is_fraud").alias("fraud_count"),
        risk.amount_where(col("is_fraud")).alias("fraud_amount"),
    )
    return exposure_periods.join(exposure, "card_id", "left").fillna(0)
