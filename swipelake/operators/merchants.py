"""Merchant directory lookups, name resolution and daily transaction metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    sequence,
    size,
    split,
    sqrt,
    struct,
    trim,
    unix_date,
    when,
    zeroifnull,
)

from swipelake.functions import risk
from swipelake.operators.quantiles import medians
from swipelake.workspace import Workspace

MERCHANT_DAY_KEYS = ["merchant", "transaction_date"]


def with_category(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``category`` from the merchant directory, or null for unlisted merchants."""
    return df.join(merchants.select("merchant", "category"), "merchant", "left")


def resolve_merchant_names(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Match each distinct merchant name to its directory entry, if there is one.

    ``match`` is EXACT, RESPELLED if only case and spacing differ, EXTENDED if extra words such as a
    store number follow the listed name, or UNLISTED. The longest matching name is chosen. Names are
    joined on their word prefixes, which avoids a cross join with the directory.
    """
    directory = merchants.select(
        _split_words().alias("name"), col("merchant").alias("listed_as")
    )
    max_name_words = directory.agg(F.max(size("name"))).scalar()
    is_exact = col("merchant") == col("listed_as")
    match_type = (
        when(col("listed_as").isNull(), "UNLISTED")
        .when(is_exact, "EXACT")
        .when(_split_words() == _split_words("listed_as"), "RESPELLED")
        .otherwise("EXTENDED")
    )
    match_priority = struct(is_exact, "length", "listed_as")
    return (
        silver.filter(col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(count("*").alias("tx_count"))
        .withColumn("most_words", least(size(_split_words()), max_name_words))
        .withColumn("length", explode(sequence(lit(1), "most_words")))
        .withColumn("name", F.slice(_split_words(), 1, col("length")))
        .join(directory, "name", "left")
        .groupBy("merchant", "tx_count")
        .agg(F.max(match_priority)["listed_as"].alias("listed_as"))
        .select("merchant", "listed_as", match_type.alias("match"), "tx_count")
    )


def _split_words(col_name: str = "merchant") -> Column:
    return split(trim(lower(col_name)), " +")


def merchant_daily_features(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Build daily features for each merchant, including its exact median amount and category."""
    projected = silver.select(*MERCHANT_DAY_KEYS, "card_id", "amount", "is_high_risk")
    sales = Workspace(silver.sparkSession, "sales").store(
        projected.filter(isnotnull("merchant"))
    )
    totals = sales.groupBy(*MERCHANT_DAY_KEYS).agg(
        count_distinct("card_id").alias("card_count"), *risk.volume_aggregates()
    )
    daily_stats = totals.join(
        medians(sales, MERCHANT_DAY_KEYS, "amount", "median_amount"), MERCHANT_DAY_KEYS
    )
    return with_category(daily_stats, merchants).select(
        *MERCHANT_DAY_KEYS,
        "category",
        "tx_count",
        "card_count",
        "total_amount",
        "median_amount",
        "high_risk_tx_count",
        risk.high_risk_ratio().alias("high_risk_ratio"),
    )


def detect_traffic_spikes(
    silver: DataFrame, lookback_days: int = 14, min_z_score: float = 4.0
) -> DataFrame:
    """Find dates on which a merchant's transaction count far exceeds its trailing average.

    Days without transactions count as zero, and a merchant is only evaluated once it has
    ``lookback_days`` of history. Counts are modelled as Poisson, with the variance floored at 1 so
    that a few sales at a low-volume merchant do not register as a spike.
    """
    day = unix_date("transaction_date")
    merchant_window = Window.partitionBy("merchant").orderBy(day)
    trailing_count = zeroifnull(
        F.sum("tx_count").over(merchant_window.rangeBetween(-lookback_days, -1))
    )
    baseline = col("usual_count")
    return (
        silver.filter(col("merchant").isNotNull())
        .groupBy(*MERCHANT_DAY_KEYS)
        .agg(*risk.volume_aggregates())
        .withColumns(
            {
                "usual_count": trailing_count / lookback_days,
                "age": day - F.min(day).over(merchant_window),
            }
        )
        .withColumn(
            "z_score", (col("tx_count") - baseline) / sqrt(greatest(baseline, lit(1.0)))
        )
        .filter((col("age") >= lookback_days) & (col("z_score") >= min_z_score))
        .drop("age")
    )
