"""Deduplication, corrections, and reconciliation of the batch and live feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, struct, when

from swipelake.functions import risk
from swipelake.operators.common import union_by_name
from swipelake.operators.layers import raw_to_silver, to_silver
from swipelake.operators.messages import first_message_agg
from swipelake.operators.skew import skew_safe_join
from swipelake.schemas import (
    BRONZE_SCHEMA,
    CARD_DAY_KEYS,
    SILVER_SCHEMA,
    TRANSACTION_SCHEMA,
)

# Amounts within half a cent of each other are treated as equal.
AMOUNT_TOLERANCE = 0.005


def deduplicate_transactions(silver: DataFrame) -> DataFrame:
    """Keep the last delivered row per transaction, with the total row count in ``copies``.

    Ties on ``landed_at`` are broken by amount and then by the remaining columns, so the result
    does not depend on input order. Unlike a ranking window, an aggregation reduces duplicates
    before the shuffle.
    """
    other_columns = [
        name for name in BRONZE_SCHEMA.names if name not in ("transaction_id", "amount")
    ]
    latest_records = silver.groupBy("transaction_id").agg(
        F.max(struct("landed_at", "amount", *other_columns)).alias("kept"),
        count("*").alias("copies"),
    )
    deduplicated = to_silver(
        latest_records.select("transaction_id", "kept.*", "copies")
    )
    return deduplicated.select(*SILVER_SCHEMA.names, "landed_at", "copies")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest UPSERT or DELETE for each transaction, ignoring other change types."""
    change = struct(
        "changed_at", "correction_id", "change_type", *TRANSACTION_SCHEMA.names[1:]
    )
    return (
        corrections.filter(col("transaction_id").isNotNull())
        .filter(col("change_type").isin("UPSERT", "DELETE"))
        .groupBy("transaction_id")
        .agg(F.max(change).alias("change"))
        .select("transaction_id", "change.*")
    )


def get_upsert_rows(latest_corrections: DataFrame) -> DataFrame:
    """Return the silver rows the latest corrections insert. An invalid UPSERT acts as a delete."""
    return raw_to_silver(
        latest_corrections.filter(col("change_type") == "UPSERT").select(
            *TRANSACTION_SCHEMA.names
        )
    )


def restated_card_days(silver: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the card-days that corrections would change, with their totals before and after."""
    latest_corrections = get_latest_corrections(corrections)
    existing = skew_safe_join(
        silver,
        latest_corrections.select("transaction_id", "change_type"),
        "transaction_id",
        "left",
    ).withColumns({"old": lit(True), "new": col("change_type").isNull()})
    upserts = get_upsert_rows(latest_corrections).withColumns(
        {"old": lit(False), "new": lit(True)}
    )

    measures = {
        "tx_count": count_if,
        "total_amount": risk.amount_where,
        "high_risk_tx_count": lambda condition: count_if(condition & risk.is_flagged()),
    }
    totals = {
        f"{version}_{name}": agg_fn(col(version))
        for name, agg_fn in measures.items()
        for version in ("old", "new")
    }
    max_abs_diff = greatest(
        *(F.abs(col(f"new_{name}") - col(f"old_{name}")) for name in measures)
    )
    change_kind = (
        when(col("old_tx_count") == 0, "ADDED")
        .when(col("new_tx_count") == 0, "REMOVED")
        .otherwise("CHANGED")
    )
    return (
        union_by_name([existing, upserts])
        .groupBy(*CARD_DAY_KEYS)
        .agg(*(total.alias(name) for name, total in totals.items()))
        .filter(max_abs_diff > AMOUNT_TOLERANCE)
        .select(*CARD_DAY_KEYS, change_kind.alias("change_kind"), *totals)
    )


def unify_feeds(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Union all batch silver rows with the first valid message of each live-only transaction."""
    live_only = (
        live.groupBy("transaction_id")
        .agg(first_message_agg(live).alias("first"))
        .join(batch.select("transaction_id").distinct(), "transaction_id", "left_anti")
        .select("transaction_id", "first.*")
    )
    return union_by_name(
        df.select(*SILVER_SCHEMA.names, lit(feed).alias("feed"))
        for feed, df in {"BATCH": batch, "LIVE": live_only}.items()
    )


def reconcile_feeds(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Report whether each transaction is in both feeds with the same amount, using one shuffle."""
    amounts = union_by_name(
        df.select("transaction_id", col("amount").alias(feed))
        for feed, df in {"batch": batch, "live": live}.items()
    )
    outcome = (
        when(count("live") == 0, "BATCH_ONLY")
        .when(count("batch") == 0, "LIVE_ONLY")
        .when(
            F.abs(F.max("batch") - F.max("live")) > AMOUNT_TOLERANCE, "AMOUNT_DIFFERS"
        )
        .otherwise("MATCHED")
    )
    return amounts.groupBy("transaction_id").agg(
        outcome.alias("outcome"),
        count("batch").alias("batch_rows"),
        count("live").alias("live_rows"),
        F.max("batch").alias("batch_amount"),
        F.max("live").alias("live_amount"),
    )
