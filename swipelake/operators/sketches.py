"""Single-pass estimates from mergeable sketches, with shuffle size independent of row count.

A scan with a million tasks produces a million sketches per group, too many to merge in one task.
Sketches are therefore merged in two stages: first by a salt (``_lane``) shared by adjacent
partitions, then across salts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    floor,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from swipelake.workspace import Workspace

TASKS_PER_LANE = 1000

# 2^14 retained hashes give a standard error below 0.8%, and exact counts up to that many cards.
SKETCH_SIZE_LOG2 = 14

# A KLL sketch of this size has a rank error within 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192


def _group_by_salted_keys(rows: DataFrame, *keys: str) -> GroupedData:
    salt = floor(spark_partition_id() / TASKS_PER_LANE)
    return rows.withColumn("_lane", salt).groupBy("_lane", *keys)


def estimate_active_cards(
    silver: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct cards over trailing windows of ``spans`` days for each date with data.

    Each date is sketched once and merged into every window that includes it. Theta sketches are
    used because their union is unaffected by row order and duplicates.
    """
    # Hash first so that empty IDs are counted; the sketch would otherwise skip them.
    sketch = theta_sketch_agg(xxhash64("card_id"), SKETCH_SIZE_LOG2)
    merged_sketch = theta_union_agg("cards", SKETCH_SIZE_LOG2)
    age_days = col("age")
    estimates = [
        theta_sketch_estimate(
            theta_union_agg(when(age_days < days, col("cards")), SKETCH_SIZE_LOG2)
        ).alias(f"cards_{days}d")
        for days in spans
    ]
    return (
        _group_by_salted_keys(silver, "transaction_date")
        .agg(count("*").alias("rows"), sketch.alias("cards"))
        .groupBy("transaction_date")
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("cards"))
        .withColumn("age", explode(sequence(lit(0), lit(max(spans) - 1))))
        .groupBy(date_add("transaction_date", age_days).alias("transaction_date"))
        .agg(F.sum(when(age_days == 0, col("rows"))).alias("tx_count"), *estimates)
        .filter(col("tx_count").isNotNull())
    )


def estimate_amount_quantiles(
    silver: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate amount quantiles by country and channel. Each estimate is an observed amount."""
    sketch = kll_sketch_agg_double("amount", QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_double(
        kll_merge_agg_double("amounts", QUANTILE_SKETCH_SIZE),
        lit([percent / 100 for percent in percents]),
    )
    return (
        _group_by_salted_keys(silver, "country", "channel")
        .agg(count("*").alias("rows"), sketch.alias("amounts"))
        .groupBy("country", "channel")
        .agg(F.sum("rows").alias("tx_count"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{pct}_amount": col("quantiles")[i] for i, pct in enumerate(percents)}
        )
        .drop("quantiles")
    )


def heavy_hitters(
    rows: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find the values in each string column that account for at least ``min_share`` of the rows.

    Each salt group emits every value with a local frequency of at least ``min_share / 20``, which
    bounds the frequency error at ``min_share / 10``. The reporting threshold is lowered to
    ``0.75 * min_share`` so that this error cannot cause false negatives.
    """
    top_k = math.ceil(20 / min_share)
    top_k_aggs = [
        call_function("approx_top_k", col(name), lit(top_k), lit(4 * top_k)).alias(name)
        for name in columns
    ]
    partial_top_k, metrics = Workspace(
        rows.sparkSession, "heavy-hitters"
    ).store_and_measure(
        _group_by_salted_keys(rows).agg(count("*").alias("rows"), *top_k_aggs),
        rows=zeroifnull(F.sum("rows")),
    )
    return (
        partial_top_k.unpivot([], list(columns), "key_type", "frequent")
        .select("key_type", inline("frequent").alias("key_value", "count"))
        .filter(col("key_value").isNotNull())
        .groupBy("key_type", "key_value")
        .agg(F.sum("count").alias("estimated_count"))
        .filter(col("estimated_count") >= 0.75 * min_share * metrics["rows"])
    )
