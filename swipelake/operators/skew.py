"""Data skew handling for hot keys, such as a corporate card with a third of all rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from swipelake.operators.common import with_column_once
from swipelake.workspace import Workspace

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
LOAD_BUCKETS = 1 << 16

# Per-entry overhead in a broadcast hash table, excluding the key's own bytes.
_ENTRY_BYTES = 64


def broadcast_size_agg(key: str) -> Column:
    """Return an aggregate bounding the broadcast size of a string key and a few numeric columns."""
    return zeroifnull(F.sum(octet_length(key) + _ENTRY_BYTES))


def skew_safe_join(
    rows: DataFrame,
    summary: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a summary just aggregated by the join keys, allowing AQE to split hot keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. The join would otherwise reuse the aggregate's partitioning and process each hot key
    in a single task, so that partitioning is hidden from the planner first. For the same reason,
    always use :func:`aggregate_after_join` to group the result by the join keys.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    return rows.join(_mask_partitioning(summary, join_keys[0]), join_keys, how)


def _mask_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Replace the key column with a copy to hide the existing partitioning from the planner.

    A round-robin repartition would also work, but it distributes rows with floating-point sums
    nondeterministically, so a task retry could drop some rows and duplicate others.
    """
    return with_column_once(rows, key, col(key))


def aggregate_after_join(
    joined_df: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Run a skew-safe ``groupBy(keys).agg(measures)`` after a join on some of the same keys.

    Grouping by the keys directly would reuse the join's partitioning, and Spark does not split a
    skewed partition that a downstream operator depends on. Wrapping the keys in a struct forces a
    separate shuffle.
    """
    aggregated_df = joined_df.groupBy(struct(*keys).alias("_keys")).agg(*measures)
    return aggregated_df.select("_keys.*", *aggregated_df.columns[1:])


@dataclass(frozen=True)
class BusyKeys:
    """The hot keys of a string column: values with too many rows for a single task.

    Nearly all cards have few rows. Identifying the hot keys lets an operator use a plain window or
    list for most of the data and reserve the more expensive skew handling for those keys. An
    instance is falsy if there are no hot keys.
    """

    key: str
    values: DataFrame
    size_in_bytes: int

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, max_rows: int, workspace: Workspace
    ) -> "BusyKeys":
        """Find hot keys using exact counts, so every other key has at most ``max_rows`` rows."""
        key_counts = rows.filter(col(key).isNotNull()).groupBy(key).count()
        hot_keys, metrics = workspace.store_and_measure(
            key_counts.filter(col("count") > max_rows).select(key),
            size=broadcast_size_agg(key),
        )
        return cls(key, hot_keys, metrics["size"])

    def __bool__(self) -> bool:
        return self.size_in_bytes > 0

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column indicating whether each row has a hot key."""
        if not self:
            return rows.withColumn(name, lit(False))
        hot_key_flags = self.values.withColumn(name, lit(True))
        if self.size_in_bytes <= MAX_BROADCAST_BYTES:
            flagged_df = rows.join(broadcast(hot_key_flags), self.key, "left")
        else:
            flagged_df = _mask_partitioning(
                rows.join(hot_key_flags, self.key, "left"), self.key
            )
        return flagged_df.select(*rows.columns, col(name).isNotNull().alias(name))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into (rows with regular keys, rows with hot keys)."""
        flagged_df = self.mark(rows, "_busy")
        is_hot = col("_busy")
        return flagged_df.filter(~is_hot).drop("_busy"), flagged_df.filter(is_hot).drop(
            "_busy"
        )


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], margin_rows: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows in groups known to be small, and the remaining rows (``None`` if empty).

    When most groups have a single row, counting each group would cost a full shuffle. Rows are
    counted per hash bucket instead, and a group is small if its bucket size is at most twice the
    mean plus ``margin_rows``.
    """
    bucketed_df = rows.withColumn("_bucket", pmod(xxhash64(*keys), lit(LOAD_BUCKETS)))
    bucket_counts, metrics = workspace.store_and_measure(
        bucketed_df.groupBy("_bucket").count(),
        rows=zeroifnull(F.sum("count")),
        peak=zeroifnull(F.max("count")),
    )
    threshold = 2 * metrics["rows"] / LOAD_BUCKETS + margin_rows
    if metrics["peak"] <= threshold:
        return rows, None
    hot_buckets = bucket_counts.filter(col("count") > threshold).select("_bucket")
    small_groups_df, remaining_df = BusyKeys(
        "_bucket", hot_buckets, LOAD_BUCKETS * _ENTRY_BYTES
    ).split(bucketed_df)
    return small_groups_df.drop("_bucket"), remaining_df.drop("_bucket")
