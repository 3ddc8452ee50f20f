"""Point-in-time features from a card's history. No feature uses data later than its own row.

Windows partitioned only by card run on daily aggregates, so even a hot card has one row per date.
"""

from functools import partial

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    first,
    greatest,
    isnan,
    isnotnull,
    isnull,
    lag,
    lit,
    log,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    var_pop,
    when,
    zeroifnull,
)

from swipelake.functions.risk import is_foreign, is_online
from swipelake.functions.times import DAY, HOUR, seconds_between
from swipelake.operators.common import union_by_name
from swipelake.operators.timelines import (
    SUM,
    RunningAggregate,
    Timeline,
    find_hot_keys,
    estimate_task_count,
)
from swipelake.operators.trailing import with_trailing_sums
from swipelake.schemas import CARD_DAY_KEYS, TRANSACTION_SUMMARY_COLUMNS
from swipelake.workspace import Workspace

# Output column names for each attribute's prior use count and prior distinct value count.
USE_COUNT_COLUMNS = {
    "merchant": "merchant_uses",
    "country": "country_uses",
    "channel": "channel_uses",
    "customer_id": "customer_uses",
}
DISTINCT_COUNT_COLUMNS = {"merchant": "known_merchants", "country": "known_countries"}


def card_day_window() -> WindowSpec:
    """Return a per-card window ordered by day number, so range frames count calendar days."""
    return Window.partitionBy("card_id").orderBy(unix_date("transaction_date"))


def prior_card_days_window() -> WindowSpec:
    """Return a window over all of a card's days before the current one."""
    return card_day_window().rowsBetween(Window.unboundedPreceding, -1)


def rolling_features(gold: DataFrame) -> DataFrame:
    """Compute activity over the trailing 7 and 30 calendar days, including each card-day itself."""
    day_window = card_day_window()
    trailing_windows = {days: day_window.rangeBetween(1 - days, 0) for days in (7, 30)}
    return gold.select(
        *CARD_DAY_KEYS,
        *(
            F.sum(measure).over(window).alias(f"{measure}_{days}d")
            for days, window in trailing_windows.items()
            for measure in ("tx_count", "total_amount", "high_risk_tx_count")
        ),
        F.count("*").over(trailing_windows[30]).cast("int").alias("active_days_30d"),
        datediff("transaction_date", lag("transaction_date").over(day_window)).alias(
            "days_since_previous"
        ),
    )


def velocity_features(silver: DataFrame) -> DataFrame:
    """Compute the card's trailing 1-hour and 24-hour count and spend for each transaction."""
    return with_trailing_sums(
        silver.select(*TRANSACTION_SUMMARY_COLUMNS),
        "card_id",
        "event_time_utc_ts",
        measures={"tx_count": lit(1), "amount": col("amount")},
        spans={"1h": HOUR, "24h": DAY},
        workspace=Workspace(silver.sparkSession, "velocity"),
    ).select(
        *TRANSACTION_SUMMARY_COLUMNS,
        "tx_count_1h",
        "amount_1h",
        "tx_count_24h",
        "amount_24h",
        seconds_between("previous_time", "event_time_utc_ts").alias(
            "seconds_since_previous"
        ),
    )


def first_use_features(silver: DataFrame) -> DataFrame:
    """Count the card's prior uses of each transaction's merchant, country, channel and customer.

    A count of 0 marks a first use. Only strictly earlier timestamps count. To handle skew, a hot
    card's rows are pre-aggregated to distinct uses, whose timeline is then range-partitioned.
    """
    spark = silver.sparkSession
    workspace = Workspace(spark, "uses")
    micros = {"micros": unix_micros("event_time_utc_ts")}
    usage_keys = [
        "card_id",
        "event_time_utc_ts",
        "customer_id",
        "merchant",
        "country",
        "channel",
    ]
    transactions = silver.select("transaction_id", *usage_keys)
    hot_cards = find_hot_keys(transactions, "card_id", workspace)
    cold_df, hot_df = hot_cards.split(transactions)
    cold_df, num_tasks = cold_df.withColumns(
        micros | {"count": lit(1)}
    ), estimate_task_count(spark, cold_df.count())
    feature_dfs = [
        _compute_prior_usage(
            Timeline.whole(cold_df, ["card_id"], ["micros"], num_tasks)
        )
    ]
    if hot_cards:
        hot_df, row_count = workspace.store_and_count(hot_df)
        usage = hot_df.groupBy(*usage_keys).count().withColumns(micros)
        num_tasks = estimate_task_count(spark, row_count)
        usage = _compute_prior_usage(
            Timeline.cut(usage, ["card_id"], ["micros"], workspace, num_tasks)
        )
        join_key = struct(*usage_keys).alias("use")
        feature_dfs.append(
            hot_df.select("transaction_id", join_key).join(
                usage.select("*", join_key), "use"
            )
        )
    return union_by_name(feature_dfs).select(
        *transactions.columns,
        "history_count",
        *USE_COUNT_COLUMNS.values(),
        *DISTINCT_COUNT_COLUMNS.values(),
    )


def _compute_prior_usage(timeline: Timeline) -> DataFrame:
    def flag_first_use(attribute: str, df: DataFrame) -> DataFrame:
        """Flag exactly one row at the timestamp of each value's first use."""
        is_first = (
            row_number().over(timeline.in_range(attribute).orderBy(*timeline.order))
            == 1
        )
        is_new = isnotnull(attribute) & isnull(USE_COUNT_COLUMNS[attribute]) & is_first
        return df.withColumn(f"new_{attribute}", is_new.cast("int"))

    prior_count = RunningAggregate(SUM, col("count"), strictly=True)
    for attribute, name in USE_COUNT_COLUMNS.items():
        timeline = timeline.running(attribute, **{name: prior_count})
        if attribute in DISTINCT_COUNT_COLUMNS:
            # At this point the rows are still sorted by the attribute.
            timeline = timeline.then(partial(flag_first_use, attribute))

    distinct_counts = {
        DISTINCT_COUNT_COLUMNS[attribute]: RunningAggregate(
            SUM, col(f"new_{attribute}"), strictly=True
        )
        for attribute in DISTINCT_COUNT_COLUMNS
    }
    use_counts = {
        name: when(isnotnull(attribute), zeroifnull(name))
        for attribute, name in USE_COUNT_COLUMNS.items()
    }
    return (
        timeline.running(history_count=prior_count, **distinct_counts)
        .rows.withColumns(use_counts)
        .fillna(0, ["history_count", *distinct_counts])
    )


def with_prior_features(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Join each transaction to the features of its card's previous active day.

    ``gold`` must contain the card-day of every transaction in ``silver``.
    """
    day_window = card_day_window()
    lag_columns = {"feature_date": lag("transaction_date").over(day_window)} | {
        f"prior_{name}": lag(name).over(day_window)
        for name in ("tx_count", "total_amount", "max_risk_score", "high_risk_ratio")
    }
    features = gold.withColumns(lag_columns).select(*CARD_DAY_KEYS, *lag_columns)
    return silver.join(features, CARD_DAY_KEYS, "left").select(
        *TRANSACTION_SUMMARY_COLUMNS, *lag_columns
    )


def card_behaviour_baselines(silver: DataFrame) -> DataFrame:
    """Compute each card-day's usage baselines from prior dates; all null on a card's first day."""
    numerators = {
        "usual_log_amount": F.sum(log("amount")),
        "usual_foreign_share": count_if(is_foreign()),
        "usual_online_share": count_if(is_online()),
    }
    daily_totals = silver.groupBy(*CARD_DAY_KEYS).agg(
        F.count("*").alias("rows"),
        *(total.alias(name) for name, total in numerators.items()),
    )
    prior_window = prior_card_days_window()
    prior_count = F.sum("rows").over(prior_window)
    history_days = datediff(
        "transaction_date", F.min("transaction_date").over(prior_window)
    )
    return daily_totals.select(
        *CARD_DAY_KEYS,
        (prior_count / history_days).alias("usual_daily_count"),
        *(
            (F.sum(name).over(prior_window) / prior_count).alias(name)
            for name in numerators
        ),
    )


def spending_history(silver: DataFrame) -> DataFrame:
    """Compute the count, mean and sample stddev of amounts on prior dates for each card-day.

    Also returns the current day's ``max_amount``. Daily moments are shifted by the card's first
    daily mean before summing, because raw sums of squares suffer catastrophic cancellation for
    large amounts with low variance.
    """
    daily_stats = silver.groupBy(*CARD_DAY_KEYS).agg(
        F.count("*").alias("size"),
        avg("amount").alias("mean"),
        var_pop("amount").alias("var"),
        F.max("amount").alias("max_amount"),
    )
    prior_window = prior_card_days_window()
    daily_count = col("size")
    shifted_mean = col("mean") - col("origin")
    running_sums = daily_stats.withColumn(
        "origin", first("mean").over(card_day_window())
    ).withColumns(
        {
            "history_count": F.sum(daily_count).over(prior_window),
            "linear": F.sum(daily_count * shifted_mean).over(prior_window),
            "squared": F.sum(
                daily_count * (col("var") + shifted_mean * shifted_mean)
            ).over(prior_window),
        }
    )
    count = col("history_count")
    shifted_sum = col("linear")
    sum_squared_deviations = greatest(
        col("squared") - shifted_sum * shifted_sum / count, lit(0.0)
    )
    return running_sums.select(
        *CARD_DAY_KEYS,
        "max_amount",
        count,
        (col("origin") + shifted_sum / count).alias("history_mean"),
        sqrt(try_divide(sum_squared_deviations, count - 1)).alias("history_stddev"),
    )


def amount_outliers(
    silver: DataFrame,
    min_history: int = 10,
    min_stddev: float = 0.01,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Return transactions with a high z-score relative to their card's amounts on prior dates.

    Only the few card-days whose maximum amount is an outlier are joined back to transactions.
    """

    def filter_outliers(df: DataFrame, amount_column: str) -> DataFrame:
        z_score = try_divide(col(amount_column) - col("history_mean"), "history_stddev")
        is_outlier = (z_score > min_z_score) & ~isnan(z_score)
        return df.filter(is_outlier).withColumn("z_score", z_score)

    baselines = spending_history(silver).filter(
        (col("history_count") >= min_history) & (col("history_stddev") > min_stddev)
    )
    outlier_days = Workspace(silver.sparkSession, "outliers").store(
        filter_outliers(baselines, "max_amount")
    )
    return filter_outliers(silver.join(outlier_days, CARD_DAY_KEYS), "amount").select(
        *TRANSACTION_SUMMARY_COLUMNS,
        "history_count",
        "history_mean",
        "history_stddev",
        "z_score",
    )
