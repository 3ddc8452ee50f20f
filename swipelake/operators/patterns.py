"""Detect transaction patterns that indicate card cloning, card testing, theft or duplicate charges."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lit,
    row_number,
    unix_date,
    when,
)

from swipelake.functions.risk import LARGE_AMOUNT, TINY_AMOUNT
from swipelake.functions.times import HOUR, MINUTE, seconds_between
from swipelake.operators.card_history import card_day_window, prior_card_days_window
from swipelake.operators.common import union_by_name
from swipelake.operators.timelines import with_previous, with_session_start
from swipelake.operators.trailing import with_trailing_sums
from swipelake.schemas import CARD_DAY_KEYS, TRANSACTION_SUMMARY_COLUMNS
from swipelake.workspace import Workspace

CARD_USE_COLUMNS = ["card_id", "transaction_id", "event_time_utc_ts"]
VISIT_COLUMNS = ["card_id", "event_time_utc_ts", "country"]
MIN_TRAVEL_TIME = 2 * HOUR


def get_pos_visits(silver: DataFrame) -> DataFrame:
    return silver.filter((col("channel") == "POS") & col("country").isNotNull()).select(
        *VISIT_COLUMNS
    )


def detect_country_hops(
    silver: DataFrame, max_gap: timedelta = MIN_TRAVEL_TIME
) -> DataFrame:
    """Find impossible travel: a card's consecutive POS visits in two countries within ``max_gap``."""
    workspace = Workspace(silver.sparkSession, "hops")
    visit_pairs = with_previous(
        get_pos_visits(silver), VISIT_COLUMNS[:1], VISIT_COLUMNS[1:], workspace
    )
    return _select_hop_columns(visit_pairs.filter(_is_country_hop(max_gap)))


def detect_incremental_hops(
    existing_visits: DataFrame,
    new_visits: DataFrame,
    max_gap: timedelta,
    workspace: Workspace,
) -> DataFrame:
    """Find country hops to or from new visits, given the existing visits within ``max_gap`` of them.

    An existing visit that now follows a new one without a hop is returned with a null origin.
    """
    all_visits = union_by_name(
        [existing_visits, new_visits.withColumn("is_new", lit(True))]
    ).fillna({"is_new": False})

    def deduplicate(visits: DataFrame) -> DataFrame:
        return visits.groupBy(*VISIT_COLUMNS).agg(bool_and("is_new").alias("is_new"))

    visit_pairs = with_previous(
        all_visits,
        VISIT_COLUMNS[:1],
        [*VISIT_COLUMNS[1:], "is_new"],
        workspace,
        deduplicate,
    )
    is_revised = when(col("is_new"), _is_country_hop(max_gap)).otherwise(
        col("previous.is_new") & _is_within_gap(max_gap)
    )
    origin = when(_is_country_hop(max_gap), col("previous"))
    return _select_hop_columns(
        visit_pairs.filter(is_revised).withColumn("previous", origin)
    )


def _is_within_gap(max_gap: timedelta) -> Column:
    gap_seconds = seconds_between("previous.event_time_utc_ts", "event_time_utc_ts")
    return gap_seconds <= max_gap.total_seconds()


def _is_country_hop(max_gap: timedelta) -> Column:
    return _is_within_gap(max_gap) & (col("country") != col("previous.country"))


def _select_hop_columns(visit_pairs: DataFrame) -> DataFrame:
    return visit_pairs.select(
        "card_id",
        col("previous.event_time_utc_ts").alias("from_time"),
        col("previous.country").alias("from_country"),
        col("event_time_utc_ts").alias("to_time"),
        col("country").alias("to_country"),
    ).withColumn("gap_seconds", seconds_between("from_time", "to_time"))


def detect_card_testing(
    silver: DataFrame,
    max_amount: float = TINY_AMOUNT,
    max_gap: timedelta = 5 * MINUTE,
    min_transactions: int = 5,
) -> DataFrame:
    """Find bursts of small payments on one card. Larger payments neither extend nor end a burst."""
    small_payments = (
        silver.filter(col("amount") <= max_amount)
        .select(*CARD_USE_COLUMNS, "merchant")
        .distinct()
    )
    return (
        with_session_start(small_payments, "card_id", "event_time_utc_ts", max_gap)
        .groupBy("card_id", col("session_start").alias("burst_start"))
        .agg(
            F.max("event_time_utc_ts").alias("burst_end"),
            count_distinct("transaction_id").alias("tx_count"),
            count_distinct("merchant").alias("merchant_count"),
        )
        .filter(col("tx_count") >= min_transactions)
    )


def detect_duplicate_charges(
    silver: DataFrame, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Find charges that repeat a prior transaction's card, merchant and amount within ``max_gap``.

    Redelivered rows share a transaction ID and count as a single charge.
    """
    match_keys = ["card_id", "merchant", "amount"]
    order_cols = ["event_time_utc_ts", "transaction_id"]

    def deduplicate(df: DataFrame) -> DataFrame:
        first_seen = F.min("event_time_utc_ts").alias("event_time_utc_ts")
        return df.groupBy(*match_keys, "transaction_id").agg(first_seen)

    sales = silver.filter(col("merchant").isNotNull()).select(*match_keys, *order_cols)
    return (
        with_previous(
            sales,
            match_keys,
            order_cols,
            Workspace(silver.sparkSession, "charges"),
            deduplicate,
        )
        .select(
            *TRANSACTION_SUMMARY_COLUMNS,
            "merchant",
            col("previous.transaction_id").alias("previous_transaction_id"),
            seconds_between("previous.event_time_utc_ts", "event_time_utc_ts").alias(
                "gap_seconds"
            ),
        )
        .filter(col("gap_seconds") <= max_gap.total_seconds())
    )


def detect_split_payments(silver: DataFrame, limit: float = LARGE_AMOUNT) -> DataFrame:
    """Find a card's same-day payments to one merchant that are each within ``limit`` but total more.

    Splitting a payment this way evades the amount component of the risk rule. Redelivered
    transactions are deduplicated by ID, keeping the largest amount.
    """
    group_keys = ["card_id", "merchant", "transaction_date"]
    return (
        silver.filter(col("merchant").isNotNull())
        .groupBy(*group_keys, "transaction_id")
        .agg(
            F.max("amount").alias("amount"), F.min("event_time_utc_ts").alias("paid_at")
        )
        .filter(col("amount") <= limit)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("part_count"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
            seconds_between(F.min("paid_at"), F.max("paid_at")).alias("span_seconds"),
        )
        .filter(F.round("total_amount", 2) > limit)
    )


def detect_reactivations(
    gold: DataFrame, min_idle_days: int = 10, min_factor: float = 2.0
) -> DataFrame:
    """Find days when a dormant card spends at least ``min_factor`` times its previous daily peak.

    Dormant cards are a fraud target because their owners no longer check the statements.
    """
    last_active_date = lag("transaction_date").over(card_day_window())
    return gold.select(
        *CARD_DAY_KEYS,
        (datediff("transaction_date", last_active_date) - 1).alias("idle_days"),
        "tx_count",
        "total_amount",
        "high_risk_tx_count",
        F.max("total_amount").over(prior_card_days_window()).alias("previous_peak"),
    ).filter(
        (col("idle_days") >= min_idle_days)
        & (F.round(col("total_amount") - min_factor * col("previous_peak"), 2) >= 0)
    )


def detect_risk_streaks(gold: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive dates on which a card is flagged as high risk."""
    # Gaps and islands: date minus row number is constant within a streak, so it serves as its ID.
    streak_id = unix_date("transaction_date") - row_number().over(card_day_window())
    return (
        gold.filter(col("is_card_high_risk_day") == 1)
        .withColumn("streak", streak_id)
        .groupBy("card_id", "streak")
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            count("*").cast("int").alias("streak_days"),
            F.sum("total_amount").alias("total_amount"),
            F.sum("high_risk_tx_count").alias("high_risk_tx_count"),
        )
        .filter(col("streak_days") >= min_days)
        .drop("streak")
    )


def detect_velocity_breaches(
    card_uses: DataFrame, lookback: timedelta, min_uses: int, workspace: Workspace
) -> DataFrame:
    """Return card uses whose trailing count over ``lookback`` reaches ``min_uses``, with that count.

    ``is_new`` marks rows that have not been evaluated before, and a use is returned only if its
    window contains at least one of them. Duplicate uses count once.
    """
    trailing_counts = with_trailing_sums(
        card_uses.groupBy(*CARD_USE_COLUMNS).agg(bool_and("is_new").alias("is_new")),
        "card_id",
        "event_time_utc_ts",
        measures={"uses": lit(1), "new": col("is_new").cast("int")},
        spans={"in_span": lookback},
        workspace=workspace,
        slice_width=lookback / 10,
    )
    is_breach = (col("uses_in_span") >= min_uses) & (col("new_in_span") > 0)
    return trailing_counts.filter(is_breach).select(*CARD_USE_COLUMNS, "uses_in_span")
