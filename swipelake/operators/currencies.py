"""Currency conversion to US dollars using daily exchange rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    least,
    max_by,
    sequence,
    struct,
    when,
)

from swipelake.functions.cleaning import finite_or_null
from swipelake.workspace import Workspace

USD_CURRENCY_CODE = "USD"


def forward_fill_daily_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill the rate and its date for each ``day`` from a currency's first rate to its last.

    Only finite, positive rates are used, keeping the latest such revision for each date.
    """
    valid_rates = rates.filter(
        (col("currency") != USD_CURRENCY_CODE)
        & col("rate_date").isNotNull()
        & (finite_or_null("usd_per_unit") > 0)
    )
    latest_rate = max_by("usd_per_unit", struct("published_at", "rate_id")).alias(
        "usd_per_unit"
    )
    next_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    return (
        valid_rates.groupBy("currency", "rate_date")
        .agg(latest_rate)
        .withColumn("until", coalesce(date_sub(next_date, 1), "rate_date"))
        .withColumn("day", explode(sequence("rate_date", "until")))
        .drop("until")
    )


def with_usd_amounts(
    silver: DataFrame, rates: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add ``rate_date``, ``usd_per_unit`` and ``amount_usd``; all null where there is no rate yet.

    Forward-filling the rates replaces an as-of join with two equi-joins. Both lookup tables are
    materialized, so Spark broadcasts them when they are small and avoids shuffling transactions.
    """
    daily_rates = workspace.store(forward_fill_daily_rates(rates))
    last_rate_dates = workspace.store(
        daily_rates.groupBy("currency").agg(F.max("day").alias("last_day"))
    )
    rate = when(col("currency") == USD_CURRENCY_CODE, 1.0).otherwise(
        col("usd_per_unit")
    )
    return (
        silver.join(last_rate_dates, "currency", "left")
        .withColumn("day", least("transaction_date", "last_day"))
        .join(daily_rates, ["currency", "day"], "left")
        .select(*silver.columns, "rate_date", rate.alias("usd_per_unit"))
        .withColumn("amount_usd", col("amount") * col("usd_per_unit"))
    )
