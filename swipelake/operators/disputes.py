"""Transaction labels from chargebacks, and analysis of where confirmed fraud is concentrated."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping,
    lit,
    log,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from swipelake.functions import risk
from swipelake.functions.times import DAY, seconds_between
from swipelake.operators.changes import AMOUNT_TOLERANCE
from swipelake.operators.merchants import with_category
from swipelake.operators.skew import aggregate_after_join, skew_safe_join
from swipelake.workspace import Workspace

FRAUD_REASON = "FRAUD"
RULE_FEATURES = ["merchant", "country", "channel", "amount_band"]
WOE_FEATURES = [
    "category",
    "country",
    "channel",
    "amount_band",
    "transaction_hour",
    "risk_level",
]

# Additive smoothing for both counts of a bucket, so the log stays finite when it has no fraud.
PSEUDO_COUNT = 0.5


def with_labels(transactions: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Add non-null ``is_disputed`` and ``is_fraud``; multiple chargebacks do not duplicate rows."""
    labels = chargebacks.groupBy("transaction_id").agg(
        bool_or(col("reason").eqNullSafe(FRAUD_REASON)).alias("is_fraud")
    )
    fraud_label = col("is_fraud")
    return skew_safe_join(transactions, labels, "transaction_id", "left").withColumns(
        {
            "is_disputed": fraud_label.isNotNull(),
            "is_fraud": fraud_label.eqNullSafe(True),
        }
    )


def fraud_cards(chargebacks: DataFrame) -> DataFrame:
    """Return the distinct cards with a fraud chargeback."""
    return (
        chargebacks.filter(col("reason") == FRAUD_REASON).select("card_id").distinct()
    )


def get_first_fraud_reports(chargebacks: DataFrame, key: str) -> DataFrame:
    """Return the earliest fraud report time per ``key`` (transaction or card)."""
    fraud_chargebacks = chargebacks.filter(col("reason") == FRAUD_REASON)
    return fraud_chargebacks.groupBy(key).agg(F.min("reported_at").alias("reported_at"))


def monthly_dispute_rates(labelled: DataFrame) -> DataFrame:
    """Aggregate dispute and fraud metrics by merchant and transaction month."""
    return (
        labelled.filter(col("merchant").isNotNull())
        .groupBy("merchant", trunc("transaction_date", "month").alias("month_start"))
        .agg(
            count("*").alias("tx_count"),
            F.sum("amount").alias("total_amount"),
            count_if("is_disputed").alias("disputed_count"),
            count_if("is_fraud").alias("fraud_count"),
            risk.amount_where(col("is_fraud")).alias("fraud_amount"),
        )
        .withColumn("dispute_rate", col("disputed_count") / col("tx_count"))
    )


def audit_chargebacks(transactions: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Return chargebacks inconsistent with their transaction, with the first ``finding`` for each.

    A transaction may have been delivered in several versions, so a chargeback fails a check only
    if no version satisfies it.
    """
    versions = transactions.groupBy("transaction_id", "card_id").agg(
        F.min("event_time_utc_ts").alias("paid_at"), F.max("amount").alias("paid")
    )
    disputed = Workspace(transactions.sparkSession, "disputes").store(
        skew_safe_join(
            versions, chargebacks.select("transaction_id").distinct(), "transaction_id"
        )
    )
    payments = disputed.groupBy("transaction_id").agg(
        F.min("paid_at").alias("paid_at"), F.max("paid").alias("paid")
    )
    payers = disputed.select("transaction_id", "card_id", lit(True).alias("is_payer"))
    finding = (
        when(col("paid").isNull(), "NO_TRANSACTION")
        .when(col("card_id").isNotNull() & col("is_payer").isNull(), "OTHER_CARD")
        .when(col("reported_at") < col("paid_at"), "BEFORE_TRANSACTION")
        .when(col("disputed_amount") - col("paid") > AMOUNT_TOLERANCE, "ABOVE_AMOUNT")
    )
    columns = [
        "chargeback_id",
        "transaction_id",
        "card_id",
        "reported_at",
        "disputed_amount",
    ]
    return (
        skew_safe_join(
            chargebacks.select(*columns).distinct(), payments, "transaction_id", "left"
        )
        .join(payers, ["transaction_id", "card_id"], "left")
        .select(*columns, finding.alias("finding"))
        .filter(col("finding").isNotNull())
    )


def find_points_of_compromise(
    silver: DataFrame,
    chargebacks: DataFrame,
    lookback: timedelta = 7 * DAY,
    min_exposed_cards: int = 3,
) -> DataFrame:
    """Find merchants where several cards were used within ``lookback`` before their first fraud."""
    first_frauds = (
        with_labels(silver, chargebacks)
        .filter("is_fraud")
        .groupBy("card_id")
        .agg(F.min("event_time_utc_ts").alias("first_fraud"))
    )
    lead_time = seconds_between("event_time_utc_ts", "first_fraud")
    is_exposed = bool_or((lead_time > 0) & (lead_time <= lookback.total_seconds()))
    merchant_transactions = silver.filter(col("merchant").isNotNull())
    joined = skew_safe_join(merchant_transactions, first_frauds, "card_id", "left")
    return (
        aggregate_after_join(
            joined, ["merchant", "card_id"], is_exposed.alias("exposed")
        )
        .groupBy("merchant")
        .agg(count_if("exposed").alias("exposed_cards"), count("*").alias("card_count"))
        .filter(col("exposed_cards") >= min_exposed_cards)
        .withColumn("exposed_share", col("exposed_cards") / col("card_count"))
    )


def mine_rules(
    labelled: DataFrame, min_frauds: int = 10, min_lift: float = 3.0
) -> DataFrame:
    """Find feature combinations whose fraud rate is at least ``min_lift`` times the overall rate.

    A null feature in a rule is a wildcard. Rows are pre-aggregated by all features first, so the
    cube only expands those counts.
    """
    feature_counts = (
        labelled.withColumn("amount_band", risk.amount_band())
        .groupBy(*RULE_FEATURES)
        .agg(count("*").alias("tx_count"), count_if("is_fraud").alias("fraud_count"))
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("tx_count", "fraud_count")]
    has_null_group_key = greatest(
        *((grouping(name) == 0) & col(name).isNull() for name in RULE_FEATURES)
    )
    lift = try_divide(
        col("fraud_count").cast("double") * col("overall.tx_count"),
        col("tx_count").cast("double") * col("overall.fraud_count"),
    )
    return (
        feature_counts.cube(*RULE_FEATURES)
        .agg(*sum_aggs, has_null_group_key.alias("sets_a_null"))
        .filter(~col("sets_a_null") & coalesce(*RULE_FEATURES).isNotNull())
        .filter(col("fraud_count") >= min_frauds)
        .withColumn("overall", feature_counts.agg(struct(*sum_aggs)).scalar())
        .select(*RULE_FEATURES, "tx_count", "fraud_count", lift.alias("lift"))
        .filter(col("lift") >= min_lift)
    )


def compute_weight_of_evidence(labelled: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute the fraud weight of evidence (WoE) of each feature value, as used in scorecards.

    WoE is the log ratio of a value's share of fraud rows to its share of non-fraud rows.
    ``information_value`` rates a feature's predictive power: below 0.02 none, above 0.3 strong.
    """
    enriched = with_category(labelled, merchants).withColumn(
        "amount_band", risk.amount_band()
    )
    fraud_count = col("fraud_count")
    non_fraud_count = col("tx_count") - col("fraud_count")
    buckets, totals = Workspace(labelled.sparkSession, "signals").store_and_measure(
        enriched.groupBy(
            *(col(name).cast("string").alias(name) for name in WOE_FEATURES)
        )
        .agg(count("*").alias("tx_count"), count_if("is_fraud").alias("fraud_count"))
        .unpivot(["tx_count", "fraud_count"], WOE_FEATURES, "signal", "bucket")
        .groupBy("signal", "bucket")
        .agg(
            F.sum("tx_count").alias("tx_count"), F.sum(fraud_count).alias("fraud_count")
        ),
        frauds=zeroifnull(F.sum(fraud_count)) / len(WOE_FEATURES),
        others=zeroifnull(F.sum(non_fraud_count)) / len(WOE_FEATURES),
    )
    fraud_share = try_divide(fraud_count + PSEUDO_COUNT, lit(totals["frauds"]))
    non_fraud_share = try_divide(non_fraud_count + PSEUDO_COUNT, lit(totals["others"]))
    woe = log(fraud_share / non_fraud_share)
    information_values = buckets.groupBy("signal").agg(
        F.sum((fraud_share - non_fraud_share) * woe).alias("information_value")
    )
    return buckets.withColumn("evidence_weight", woe).join(information_values, "signal")
