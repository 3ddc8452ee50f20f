"""Feature distribution drift of transactions relative to a baseline period."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, trunc, when

from swipelake.operators.common import union_by_name
from swipelake.workspace import Workspace

DRIFT_FEATURES = ("risk_level", "channel", "country")

# Lower bound on bucket shares, so that an empty bucket does not produce an infinite logarithm.
MIN_BUCKET_SHARE = 0.0001


def compute_weekly_psi(
    silver: DataFrame, baseline_start: date, baseline_end: date
) -> DataFrame:
    """Compute the population stability index (PSI) per feature for each week after the baseline."""
    tx_date = col("transaction_date")
    week_start = when(tx_date > baseline_end, trunc(tx_date, "week")).alias(
        "week_start"
    )
    counts = (
        silver.filter(tx_date >= baseline_start)
        .groupBy(week_start, *DRIFT_FEATURES)
        .count()
        .unpivot(["week_start", "count"], list(DRIFT_FEATURES), "feature", "bucket")
    )
    counts = Workspace(silver.sparkSession, "drift").store(counts)
    group_keys = ["week_start", "feature"]
    totals = counts.groupBy(*group_keys).agg(F.sum("count").alias("tx_count"))

    is_baseline = col("week_start").isNull()
    baseline_totals = totals.filter(is_baseline).select(
        "feature", col("tx_count").alias("base_size")
    )
    weekly_totals = totals.filter(~is_baseline).join(baseline_totals, "feature")
    baseline_counts = counts.filter(is_baseline).select(
        "feature", "bucket", col("count").alias("base")
    )
    buckets = (
        union_by_name(
            [
                counts.join(weekly_totals, group_keys),
                baseline_counts.join(weekly_totals, "feature"),
            ]
        )
        .groupBy(*group_keys, "tx_count", "base_size", "bucket")
        .agg(F.sum("count").alias("count"), F.sum("base").alias("base"))
    )
    actual_share = greatest(col("count") / col("tx_count"), lit(MIN_BUCKET_SHARE))
    expected_share = greatest(col("base") / col("base_size"), lit(MIN_BUCKET_SHARE))
    return buckets.groupBy(*group_keys, "tx_count").agg(
        F.sum(
            (actual_share - expected_share) * log(actual_share / expected_share)
        ).alias("psi")
    )
