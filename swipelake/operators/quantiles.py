"""Exact order statistics for groups that are too large for a single task.

Spark's ``percentile`` collects all of a group's values in one task. This module instead uses a
histogram to locate the narrow bin containing each rank, then sorts only the distinct values in
those bins in a second pass. Keys and values must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    log1p,
    signum,
    when,
    zeroifnull,
)

from swipelake.operators.skew import aggregate_after_join
from swipelake.operators.timelines import SUM, RunningAggregate, Timeline
from swipelake.workspace import Workspace

# Log-scale bins are about 1% wide at every magnitude, so no min/max pass is needed.
_BINS_PER_LOG_UNIT = 100

# If a bin exceeds this row count, the sort is distributed across multiple tasks.
MAX_BIN_ROWS = 1_000_000


def _bin(value_col: str) -> Column:
    return floor(
        signum(value_col) * log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT
    ).alias("bin")


def histogram(
    rows: DataFrame, keys: Sequence[str], value_col: str, *measures: Column
) -> DataFrame:
    """Count rows per group and ``bin`` as ``in_bin``, computing ``measures`` in the same pass."""
    return rows.groupBy(*keys, _bin(value_col)).agg(
        count("*").alias("in_bin"), *measures
    )


def order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
    bins: DataFrame | None = None,
) -> DataFrame:
    """Return the values at the given ascending ranks for each group.

    ``rank_fns`` maps each output column to a function from group size to a 1-based rank. Pass a
    precomputed :func:`histogram` of ``rows`` as ``bins`` to reuse it.
    """
    group_window = Window.partitionBy(*keys)
    group_size = F.sum("in_bin").over(group_window)
    bin_offset = F.sum("in_bin").over(group_window.orderBy("bin")) - col("in_bin")
    # Materialize the target bins so Spark knows they are small and can avoid shuffling the input.
    workspace = Workspace(rows.sparkSession, "quantiles")
    target_bins, metrics = workspace.store_and_measure(
        (histogram(rows, keys, value_col) if bins is None else bins)
        .withColumns(
            {
                name: rank_fn(group_size) - bin_offset
                for name, rank_fn in rank_fns.items()
            }
        )
        .filter(exists(array(*rank_fns), lambda rank: rank.between(1, col("in_bin"))))
        .select(*keys, "bin", "in_bin", *rank_fns),
        fullest=zeroifnull(F.max("in_bin")),
    )
    candidates = rows.select(*keys, value_col, _bin(value_col)).join(
        target_bins.drop("in_bin"), [*keys, "bin"]
    )
    value_counts = aggregate_after_join(
        candidates, candidates.columns, count("*").alias("count")
    )
    if metrics["fullest"] <= MAX_BIN_ROWS:
        timeline = Timeline.whole(value_counts, [*keys, "bin"], [value_col])
    else:
        timeline = Timeline.cut(value_counts, [*keys, "bin"], [value_col], workspace)
    rank_aggs = [
        F.min(when(col(name).between(1, col("reached")), col(value_col))).alias(name)
        for name in rank_fns
    ]
    return (
        timeline.running(reached=RunningAggregate(SUM, col("count")))
        .rows.groupBy(*keys)
        .agg(*rank_aggs)
    )


def medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Return the exact median per group, averaging the two middle values for even counts."""
    rank_fns = {
        "lower": lambda size: ceil(size / 2),
        "upper": lambda size: floor(size / 2) + 1,
    }
    return order_statistics(rows, keys, value_col, rank_fns).select(
        *keys, ((col("lower") + col("upper")) / 2).alias(name)
    )


def percentile_rank(percent: int) -> Callable[[Column], Column]:
    """Return a function mapping group size to the percentile's rank (nearest-rank method)."""
    return lambda size: ceil(size * percent / 100)
