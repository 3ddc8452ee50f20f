"""Spend and risk aggregations over silver by risk level, country, channel, time and customer."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    floor,
    grouping_id,
    size,
    weekday,
)

from swipelake.functions import risk
from swipelake.functions.times import DAYS_PER_WEEK, HOURS_PER_DAY
from swipelake.operators.skew import split_by_group_size
from swipelake.operators.timelines import estimate_task_count
from swipelake.workspace import Workspace

BUSY_DAY_ROWS = 20_000


def risk_level_totals(silver: DataFrame, *keys: str) -> DataFrame:
    """Aggregate transaction count, spend and flagged count by ``keys`` and risk level."""
    return silver.groupBy(*keys, "risk_level").agg(*risk.volume_aggregates())


def daily_risk_levels(silver: DataFrame) -> DataFrame:
    """Return totals by date and risk level, with each level's share of that date's transactions."""
    daily_tx_count = F.sum("tx_count").over(Window.partitionBy("transaction_date"))
    totals = risk_level_totals(silver, "transaction_date")
    return totals.withColumn("share_of_day", col("tx_count") / daily_tx_count)


def country_channel_cube(silver: DataFrame) -> DataFrame:
    """Aggregate volume and risk by country, channel and risk level, including all subtotals.

    ``rolled_up`` is the grouping ID bitmask, which distinguishes subtotals from null dimension
    values. The cube expands its input eightfold, so rows are pre-aggregated per card.
    """
    dimensions = ["country", "channel", "risk_level"]
    return (
        silver.groupBy(*dimensions, "card_id")
        .agg(*risk.volume_aggregates())
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.count_distinct("card_id").alias("card_count"),
            *risk.volume_rollup_aggregates(),
        )
        .select(
            "rolled_up",
            *dimensions,
            "tx_count",
            "total_amount",
            "card_count",
            "high_risk_tx_count",
            (col("high_risk_tx_count") / col("tx_count")).alias("high_risk_rate"),
        )
    )


def weekly_profile(silver: DataFrame) -> DataFrame:
    """Return volume and risk per hour of the week, including empty hours. Monday is weekday 1."""
    level_conditions = {
        f"{level.lower()}_count": col("risk_level") == level
        for level in risk.RISK_LEVELS
    }
    hour_of_week = weekday("transaction_date") * HOURS_PER_DAY + col("transaction_hour")
    hourly_metrics = silver.groupBy(hour_of_week.cast("long").alias("id")).agg(
        *(
            count_if(has_level).alias(name)
            for name, has_level in level_conditions.items()
        ),
        F.sum("amount").alias("total_amount"),
        avg(risk.indicator(risk.is_flagged())).alias("high_risk_rate"),
    )
    return (
        silver.sparkSession.range(0, DAYS_PER_WEEK * HOURS_PER_DAY, numPartitions=1)
        .join(hourly_metrics, "id", "left")
        .fillna(0, [*level_conditions, "total_amount"])
        .select(
            (floor(col("id") / HOURS_PER_DAY) + 1).cast("int").alias("weekday"),
            (col("id") % HOURS_PER_DAY).cast("int").alias("transaction_hour"),
            *level_conditions,
            "total_amount",
            "high_risk_rate",
        )
    )


def customer_daily_metrics(silver: DataFrame) -> DataFrame:
    """Return daily spend, distinct counts and risk for each customer, across all of their cards.

    With three distinct counts, Spark expands each row into four and holds them in the scan task.
    To avoid that, small customer-day groups are shuffled first and counted with ``collect_set``.
    Only skewed groups use the costlier ``count_distinct``, which spreads them over many tasks.
    """
    group_keys = ["customer_id", "transaction_date"]

    def aggregate_metrics(
        df: DataFrame, count_distinct: Callable[[str], Column]
    ) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            count("*").alias("tx_count"),
            F.sum("amount").alias("total_amount"),
            count_distinct("card_id").alias("card_count"),
            count_distinct("merchant").alias("merchant_count"),
            count_distinct("country").alias("country_count"),
            risk.amount_where(risk.is_online()).alias("online_amount"),
            count_if(risk.is_flagged()).alias("high_risk_tx_count"),
            F.max("risk_score").alias("max_risk_score"),
        )

    valid_df = silver.filter(col("customer_id").isNotNull())
    regular_df, skewed_df = split_by_group_size(
        valid_df, group_keys, BUSY_DAY_ROWS, Workspace(silver.sparkSession, "days")
    )
    regular_df = regular_df.repartition(
        estimate_task_count(silver.sparkSession, valid_df.count()), *group_keys
    )
    regular_metrics = aggregate_metrics(
        regular_df, lambda col_name: size(collect_set(col_name)).cast("long")
    )
    return (
        regular_metrics
        if skewed_df is None
        else regular_metrics.unionByName(aggregate_metrics(skewed_df, F.count_distinct))
    )
