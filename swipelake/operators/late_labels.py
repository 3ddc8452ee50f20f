"""Measure and adjust for label delay, as fraud is reported days or weeks after the transaction."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    date_sub,
    datediff,
    desc,
    inline,
    isnull,
    lit,
    product,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from swipelake.functions.times import DAY, seconds_between, utc_date
from swipelake.operators.disputes import get_first_fraud_reports
from swipelake.operators.skew import skew_safe_join


def with_first_report(silver: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Add ``reported_at``, the time of the transaction's first fraud report, or null if none."""
    reports = get_first_fraud_reports(chargebacks, "transaction_id")
    return skew_safe_join(silver, reports, "transaction_id", "left")


def _days_until_report() -> Column:
    """Return the calendar days from transaction to fraud report, clamping negative values to 0."""
    days = datediff(utc_date("reported_at"), "transaction_date")
    return when(days < 0, 0).otherwise(days)


def compute_label_maturity(
    silver: DataFrame, chargebacks: DataFrame, horizons: Sequence[int] = (3, 7, 14, 28)
) -> DataFrame:
    """Count fraud per transaction week, in total and as reported within each horizon (in days).

    Recent weeks understate fraud because their chargebacks have not arrived yet. The result shows
    how long to wait before a week's fraud rate, or a model trained on it, is reliable.
    """
    delay_seconds = seconds_between("event_time_utc_ts", "reported_at")
    horizon_counts = [
        count_if(delay_seconds <= (days * DAY).total_seconds()).alias(
            f"reported_in_{days}d"
        )
        for days in horizons
    ]
    return (
        with_first_report(silver, chargebacks)
        .groupBy(trunc("transaction_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("tx_count"),
            F.count("reported_at").alias("fraud_count"),
            *horizon_counts,
        )
    )


def project_fraud(
    silver: DataFrame, chargebacks: DataFrame, as_of_date: date | None = None
) -> DataFrame:
    """Return reported and projected fraud counts per transaction date, as of ``as_of_date``.

    Uses the actuarial chain-ladder method: daily development factors estimated from older dates
    give the ``reported_share`` of more recent dates. The projection is null where that share is 0.
    A single pass over the input reduces it to one row per day of reporting lag.

    ``as_of_date`` defaults to the latest transaction or chargeback date, so all rows are included.
    """
    if as_of_date is None:
        dates = silver.select("transaction_date").union(
            chargebacks.select(utc_date("reported_at"))
        )
        as_of_date = dates.agg(F.max("transaction_date")).first()[0] or date.min
    age = datediff(lit(as_of_date), "transaction_date")
    delay = _days_until_report()
    age_delay_counts = (
        with_first_report(silver.filter(age >= 0), chargebacks)
        .groupBy(age.alias("age"), when(delay <= age, delay).alias("delay"))
        .count()
    )

    def count_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    is_age_axis = col("axis") == "age"
    is_reported = col("is_reported")
    lag_totals = (
        age_delay_counts.withColumn("is_reported", col("delay").isNotNull())
        .unpivot(["count", "is_reported"], ["age", "delay"], "axis", "days")
        .filter(col("days").isNotNull())
        .groupBy("days")
        .agg(
            count_where(is_age_axis).alias("tx_count"),
            count_where(is_age_axis & is_reported).alias("reported_count"),
            count_where(~is_age_axis).alias("arrivals"),
        )
    )
    # Cumulative reports at each lag, counting only transaction dates that are at least that old.
    arrivals = col("arrivals")
    reported_count = col("reported_count")
    cumulative_reports = (
        F.sum(arrivals - reported_count).over(Window.orderBy("days")) + reported_count
    )
    later_lags_window = Window.orderBy(desc("days")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        lag_totals.withColumn(
            "day_before", 1 - zeroifnull(try_divide(arrivals, cumulative_reports))
        )
        .withColumn(
            "share", coalesce(product("day_before").over(later_lags_window), lit(1.0))
        )
        .filter(col("tx_count") > 0)
        .select(
            date_sub(lit(as_of_date), "days").alias("transaction_date"),
            "tx_count",
            reported_count,
            col("share").alias("reported_share"),
            try_divide(reported_count, "share").alias("projected_count"),
        )
    )


def point_in_time_fraud_rates(
    silver: DataFrame, chargebacks: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Compute each merchant's trailing fraud rate as it was known at the start of each day.

    Unlike a rate over all chargebacks, this does not leak future labels into a model. A fraud
    counts from the day after its report until its transaction date leaves the lookback window.
    Each fraud emits a positive and a negative delta, which feed a running sum per merchant.
    """
    day, count = col("day"), col("count")
    delay = _days_until_report()
    delay_counts = (
        with_first_report(silver.filter(col("merchant").isNotNull()), chargebacks)
        .groupBy(
            "merchant",
            unix_date("transaction_date").alias("day"),
            when(delay < lookback_days, delay).alias("delay"),
        )
        .count()
    )

    def build_delta(
        effective_day: Column, tx_count: Column, fraud_count: Column
    ) -> Column:
        return struct(
            effective_day.alias("day"),
            tx_count.alias("sales"),
            fraud_count.alias("frauds"),
        )

    zero = lit(0).cast("long")
    sale = build_delta(day, count, zero)
    report = build_delta(day + col("delay") + 1, zero, count)
    expiry = build_delta(day + lookback_days + 1, zero, -count)
    deltas = when(isnull("delay"), array(sale)).otherwise(array(sale, report, expiry))
    merchant_window = Window.partitionBy("merchant").orderBy("day")
    lookback_window = merchant_window.rangeBetween(-lookback_days, -1)
    return (
        delay_counts.select("merchant", inline(deltas))
        .groupBy("merchant", "day")
        .agg(F.sum("sales").alias("tx_count"), F.sum("frauds").alias("frauds"))
        .select(
            "merchant",
            date_from_unix_date(day).alias("transaction_date"),
            "tx_count",
            zeroifnull(F.sum("tx_count").over(lookback_window)).alias(
                "recent_tx_count"
            ),
            F.sum("frauds").over(merchant_window).alias("known_fraud_count"),
        )
        .filter(col("tx_count") > 0)
        .withColumn(
            "known_fraud_rate", try_divide("known_fraud_count", "recent_tx_count")
        )
    )
