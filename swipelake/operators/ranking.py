"""Global ranking and prefix sums without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from swipelake.workspace import Workspace


def top_n_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows in ascending order, with a 1-based ``position`` column.

    Each task emits only its local top N, and only the global top N are collected for numbering.
    """
    sortable_row = struct(
        struct(*order_by).alias("rank"), struct(*df.columns).alias("row")
    )
    return (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(sortable_row)).alias("winners"))
        .select(posexplode("winners").alias("ahead", "winner"))
        .select((col("ahead") + 1).alias("position"), "winner.row.*")
    )


def with_range_id(
    df: DataFrame,
    order_by: Sequence[Column | str],
    workspace: Workspace,
    num_partitions: int | None = None,
) -> DataFrame:
    """Split rows into roughly equal range partitions and add the partition ID as ``_range``.

    Range boundaries are sampled and can differ between scans, so the result is materialized.
    If ``num_partitions`` is omitted, Spark chooses the number of partitions.
    """
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    return workspace.store(partitioned_df.withColumn("_range", spark_partition_id()))


def with_global_rank(
    df: DataFrame, rank_col: str, order_by: Sequence[Column | str], workspace: Workspace
) -> DataFrame:
    """Add a 1-based global row number by numbering each range partition and adding its offset."""
    partitioned_df = with_range_id(df, order_by, workspace)
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets_df = (
        partitioned_df.groupBy("_range")
        .count()
        .select("_range", offset.alias("_before"))
    )
    local_rank = row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    return partitioned_df.join(offsets_df, "_range").select(
        *df.columns, (col("_before") + local_rank).alias(rank_col)
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], workspace: Workspace, /, **value_cols: str
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum for each value column, and also return the grand totals.

    Rows are split into one range per shuffle partition. Only the per-range sums are combined, so
    the broadcast table has at most one row per shuffle partition.
    """
    partitioned_df = with_range_id(df, order_by, workspace)
    range_sums = partitioned_df.groupBy("_range").agg(
        *(F.sum(value_col).alias(name) for name, value_col in value_cols.items())
    )
    offset_exprs = [
        (F.sum(c).over(Window.orderBy("_range")) - col(c)).alias(c) for c in value_cols
    ]
    offsets_df, totals = workspace.store_and_measure(
        range_sums.withColumn("_shift", struct(*offset_exprs)),
        **{name: zeroifnull(F.sum(name)) for name in value_cols},
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = [
        (
            col("_shift")[name] + F.sum(value_col).over(running_window) - col(value_col)
        ).alias(name)
        for name, value_col in value_cols.items()
    ]
    joined_df = partitioned_df.join(
        broadcast(offsets_df.select("_range", "_shift")), "_range"
    )
    return joined_df.select(*df.columns, *prefix_sums), totals
