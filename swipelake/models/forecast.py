"""Seven-day spend forecast per merchant category, using a linear trend and weekly seasonality."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from swipelake.functions.times import DAYS_PER_WEEK
from swipelake.operators.merchants import with_category
from swipelake.workspace import Workspace

MIN_HISTORY_DAYS = 14


def forecast_category_spend(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Forecast spend per category for the seven days after the last event, floored at zero.

    Each category's daily totals are fitted by least squares with a shared slope and one intercept
    per weekday. The closed-form solution only needs per-weekday sums, so days without spend do
    not have to be zero-filled. The result is empty if there is less than two weeks of history.
    """
    daily_spend, day_range = Workspace(
        silver.sparkSession, "forecast"
    ).store_and_measure(
        with_category(silver, merchants)
        .groupBy(
            coalesce("category", lit("unknown")).alias("category"),
            unix_date("transaction_date").alias("day"),
        )
        .agg(F.sum("amount").alias("spend")),
        first=zeroifnull(F.min("day")),
        last=zeroifnull(F.max("day")),
    )
    history_days = np.arange(day_range["first"], day_range["last"] + 1)
    if len(history_days) < MIN_HISTORY_DAYS:
        return _format_forecast(daily_spend.limit(0))

    # Weekdays are indexed by their offset from the first forecast day.
    start_day = day_range["last"] + 1
    by_weekday = [
        history_days[(history_days - start_day) % DAYS_PER_WEEK == i]
        for i in range(DAYS_PER_WEEK)
    ]
    mean_days = [float(days.mean()) for days in by_weekday]
    sum_of_squares = float(sum(days.var() * len(days) for days in by_weekday))

    day, spend = col("day"), col("spend")
    weekday = pmod(day - start_day, lit(DAYS_PER_WEEK))
    slope = F.sum((day - lit(mean_days)[weekday]) * spend) / sum_of_squares
    daily_forecasts = []
    for i, (days, mean_day) in enumerate(zip(by_weekday, mean_days)):
        mean_spend = F.sum(when(weekday == i, spend).otherwise(0.0)) / len(days)
        prediction = mean_spend + slope * (start_day + i - mean_day)
        daily_forecasts.append(
            struct(lit(start_day + i).alias("day"), prediction.alias("spend"))
        )
    forecasts = daily_spend.groupBy("category").agg(
        array(*daily_forecasts).alias("week")
    )
    return _format_forecast(forecasts.select("category", inline("week")))


def _format_forecast(forecasts: DataFrame) -> DataFrame:
    return forecasts.select(
        "category",
        date_from_unix_date("day").alias("forecast_date"),
        greatest("spend", lit(0.0)).alias("forecast_amount"),
    )
