"""Card profiles from the issuer's change log: history, current state and point-in-time lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    unix_micros,
)

from swipelake.functions.times import end_of_day
from swipelake.operators.as_of import join_as_of
from swipelake.operators.common import union_by_name
from swipelake.operators.merchants import with_category
from swipelake.operators.skew import skew_safe_join
from swipelake.operators.timelines import (
    MAX,
    MIN,
    SUM,
    RunningAggregate,
    Timeline,
    find_hot_keys,
)
from swipelake.schemas import TRANSACTION_SUMMARY_COLUMNS
from swipelake.workspace import Workspace

PROFILE_COLUMNS = ["customer_id", "home_country", "credit_limit", "card_status"]
UPDATE_ORDER = ["changed_at", "update_id"]
UNUSABLE_STATUSES = ("BLOCKED", "CLOSED")


def profile_history(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one row per profile version, valid until the next one begins.

    Only the last update at each timestamp is kept, and no-op updates do not create a version.
    """
    deduplicated = updates.groupBy(
        "card_id", col("changed_at").alias("valid_from")
    ).agg(max_by(struct(*PROFILE_COLUMNS), "update_id").alias("profile"))
    workspace = Workspace(updates.sparkSession, "history")
    order_by = [unix_micros("valid_from")]
    hot_cards = find_hot_keys(deduplicated, "card_id", workspace)
    cold_df, hot_df = hot_cards.split(deduplicated)
    timelines = [Timeline.whole(cold_df, ["card_id"], order_by)]
    if hot_cards:
        timelines.append(Timeline.cut(hot_df, ["card_id"], order_by, workspace))
    versions = union_by_name(
        timeline.running(
            previous=RunningAggregate(
                MAX, struct("valid_from", "profile"), strictly=True
            )
        )
        .then(lambda df: df.filter(~col("profile").eqNullSafe(col("previous.profile"))))
        .running(
            version_no=RunningAggregate(SUM, lit(1)),
            valid_to=RunningAggregate(
                MIN, col("valid_from"), ahead=True, strictly=True
            ),
        )
        .rows
        for timeline in timelines
    )
    return versions.select(
        "card_id",
        col("version_no").cast("int"),
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        "profile.*",
    )


def closed_cards(updates: DataFrame) -> DataFrame:
    """Return the cards whose latest status is CLOSED."""
    return (
        updates.groupBy("card_id")
        .agg(max_by("card_status", struct(*UPDATE_ORDER)).alias("card_status"))
        .filter(col("card_status") == "CLOSED")
        .select("card_id")
    )


def with_profile_as_of(
    transactions: DataFrame,
    updates: DataFrame,
    columns: list[str],
    workspace: Workspace,
) -> DataFrame:
    """Add a ``profile`` struct with ``columns`` from the card's latest update as of event time."""
    versions = updates.select("card_id", *UPDATE_ORDER, *columns)
    return join_as_of(
        transactions, versions, "card_id", "event_time_utc_ts", UPDATE_ORDER, workspace
    ).withColumnRenamed("match", "profile")


def enrich_with_profile(
    silver: DataFrame, updates: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Enrich each transaction with its point-in-time card profile and its merchant category."""
    workspace = Workspace(silver.sparkSession, "profiles")
    transactions = silver.select(
        *TRANSACTION_SUMMARY_COLUMNS, "customer_id", "country", "merchant"
    )
    enriched = with_profile_as_of(transactions, updates, PROFILE_COLUMNS, workspace)
    return with_category(enriched, merchants).select(
        *TRANSACTION_SUMMARY_COLUMNS,
        "profile.card_status",
        "profile.home_country",
        "profile.credit_limit",
        (col("country") != col("profile.home_country")).alias("is_abroad"),
        (col("customer_id") == col("profile.customer_id")).alias("is_owner"),
        "category",
    )


def limit_breaches(gold: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the card-months in which month-to-date spend exceeded the effective credit limit.

    Each day with transactions is evaluated as of end of day. The returned amount and limit are
    those of ``breached_on``, the first day over the limit.
    """
    month_keys = ["card_id", "month_start"]
    month_to_date = F.sum("total_amount").over(
        Window.partitionBy(*month_keys).orderBy("transaction_date")
    )
    card_days = gold.withColumn(
        "month_start", trunc("transaction_date", "month")
    ).select(
        *month_keys,
        "transaction_date",
        month_to_date.alias("month_amount"),
        end_of_day("transaction_date").alias("event_time_utc_ts"),
    )
    workspace = Workspace(gold.sparkSession, "limits")
    return (
        with_profile_as_of(card_days, updates, ["credit_limit"], workspace)
        .filter(F.round("month_amount", 2) > col("profile.credit_limit"))
        .groupBy(*month_keys)
        .agg(
            F.min("transaction_date").alias("breached_on"),
            min_by("month_amount", "transaction_date").alias("month_amount"),
            min_by("profile.credit_limit", "transaction_date").alias("credit_limit"),
            count("*").alias("days_over_limit"),
        )
    )


def blocked_card_transactions(
    transactions: DataFrame, updates: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return transactions made while a card was blocked or closed, with status and update time."""
    return (
        with_profile_as_of(transactions, updates, ["card_status"], workspace)
        .filter(col("profile.card_status").isin(*UNUSABLE_STATUSES))
        .select(*transactions.columns, "profile.card_status", "profile.changed_at")
    )


def blocked_card_updates(updates: DataFrame) -> DataFrame:
    """Return all updates for cards that were ever blocked or closed."""
    ever_blocked = updates.filter(col("card_status").isin(*UNUSABLE_STATUSES)).select(
        "card_id"
    )
    return skew_safe_join(updates, ever_blocked.distinct(), "card_id", "left_semi")
