"""Skew-safe window operators over each key's time-ordered rows.

A plain window partitioned by card sends every row of the hottest card to a single task. These
operators split a key's rows into ranges, process each range independently, and carry one row per
range across the boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from swipelake.functions.times import seconds_between, time_bucket
from swipelake.operators.common import union_by_name
from swipelake.operators.ranking import with_range_id
from swipelake.operators.skew import BusyKeys, split_by_group_size
from swipelake.workspace import Workspace

BUSY_KEY_ROWS = 20_000
TASK_ROWS = 150_000


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate function paired with a null-safe function that merges two partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)
SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value`` from a key's first row to the current row.

    With ``ahead``, the frame runs from the current row to the last row instead. Rows tied in the
    ordering are all included, unless ``strictly`` excludes them or ``by_row`` selects a row frame.
    """

    fold: MergeableAggregate
    value: Column
    ahead: bool = False
    strictly: bool = False
    by_row: bool = False

    def directed(self, *order: Column | str) -> list[Column]:
        return [desc(column) if self.ahead else asc(column) for column in order]


@dataclass(frozen=True)
class Timeline:
    """A DataFrame partitioned for per-key running aggregates. Keys must not be null.

    Aggregates that set ``strictly`` require a single integer order column, such as microseconds.
    ``tasks`` sets the number of partitions for the windows; by default, Spark chooses.
    """

    ranged: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    workspace: Workspace | None = None
    is_stored: bool = True
    tasks: int | None = None

    @classmethod
    def whole(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        tasks: int | None = None,
    ) -> "Timeline":
        """Partition by key, with one shuffle for all aggregates. Only for keys with few rows."""
        partitioned_df = (
            rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)
        )
        return cls(
            partitioned_df.withColumn("_range", lit(0)), keys, order, tasks=tasks
        )

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        workspace: Workspace,
        tasks: int | None = None,
    ) -> "Timeline":
        """Split rows into equal-sized ranges, regardless of time span. Safe for hot keys."""
        ranged_df = with_range_id(rows, [*keys, *order], workspace, tasks)
        return cls(ranged_df, keys, order, workspace, tasks=tasks)

    def in_range(self, *group_cols: str) -> WindowSpec:
        """Return a window partitioned by the keys, the range ID and ``group_cols``."""
        return Window.partitionBy(*self.keys, "_range", *group_cols)

    def running(self, *group_cols: str, **aggregates: RunningAggregate) -> "Timeline":
        """Add running aggregates, partitioned by the keys and ``group_cols``.

        The result is undefined for rows with a null in any of ``group_cols``.
        """

        def aggregate_within_range(agg: RunningAggregate) -> Column:
            window = self.in_range(*group_cols).orderBy(*agg.directed(*self.order))
            between = window.rowsBetween if agg.by_row else window.rangeBetween
            frame = between(Window.unboundedPreceding, -1 if agg.strictly else 0)
            return agg.fold.aggregate(agg.value).over(frame)

        if self.workspace is None:
            totals = {
                name: aggregate_within_range(agg) for name, agg in aggregates.items()
            }
            return replace(self, ranged=self.ranged.withColumns(totals))

        def aggregate_prior_ranges(agg: RunningAggregate) -> Column:
            window = Window.partitionBy(*self.keys, *group_cols).orderBy(
                *agg.directed("_range")
            )
            range_total = agg.fold.aggregate(agg.value)
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            return agg.fold.aggregate(range_total).over(frame)

        ranged_df = self.ranged if self.is_stored else self.workspace.store(self.ranged)
        join_keys = [*self.keys, "_range", *group_cols]
        carry_df = ranged_df.groupBy(*join_keys).agg(
            *(
                aggregate_prior_ranges(agg).alias(name)
                for name, agg in aggregates.items()
            )
        )
        totals = {
            name: agg.fold.combine(col(name), aggregate_within_range(agg))
            for name, agg in aggregates.items()
        }
        if self.tasks:
            ranged_df, carry_df = (
                df.repartition(self.tasks, *join_keys) for df in (ranged_df, carry_df)
            )
        joined_df = ranged_df.join(carry_df, join_keys, "left").withColumns(totals)
        return replace(self, ranged=joined_df, is_stored=False)

    def then(self, step: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply a transformation that filters rows or adds columns."""
        return replace(self, ranged=step(self.ranged))

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop("_range")


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core, with at most about :data:`TASK_ROWS` rows per task.

    Spark sizes tasks by compressed bytes, which makes them too large for a chain of windows with
    different orderings, each of which sorts a copy of the task's rows.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))


def find_hot_keys(rows: DataFrame, key: str, workspace: Workspace) -> BusyKeys:
    """Return the keys with enough rows to require range partitioning."""
    return BusyKeys.of(rows, key, BUSY_KEY_ROWS, workspace)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    workspace: Workspace,
    deduplicate: Callable[[DataFrame], DataFrame] = lambda rows: rows.distinct(),
) -> DataFrame:
    """Add a ``previous`` struct with the ``order`` columns of the preceding row for the same keys.

    ``deduplicate`` runs first and must make rows unique on the key and order columns. Small groups
    need one shuffle for both steps. Large groups are split into equal-sized ranges, even if many
    rows share a timestamp, and each range receives a copy of the preceding range's last row.
    """
    previous = lag(struct(*order))
    regular_df, hot_df = split_by_group_size(rows, keys, BUSY_KEY_ROWS, workspace)
    lagged_df = deduplicate(regular_df.repartition(*keys)).withColumn(
        "previous", previous.over(Window.partitionBy(*keys).orderBy(*order))
    )
    if hot_df is None:
        return lagged_df

    ranged_df = with_range_id(deduplicate(hot_df), [*keys, *order], workspace)
    next_range = lead("_range").over(Window.orderBy("_range"))
    boundary_df = (
        ranged_df.groupBy("_range")
        .agg(F.max(struct(*keys, *order)).alias("last"))
        .select("last.*", next_range.alias("_range"), lit(True).alias("_lent"))
    )
    return lagged_df.unionByName(
        union_by_name([ranged_df, boundary_df])
        .withColumn(
            "previous",
            previous.over(Window.partitionBy(*keys, "_range").orderBy(*order)),
        )
        .filter(col("_lent").isNull())
        .drop("_range", "_lent")
    )


def with_session_start(
    rows: DataFrame, key: str, time_col: str, max_gap: timedelta
) -> DataFrame:
    """Sessionise rows by key and add ``session_start``. A gap over ``max_gap`` starts a session.

    A time bucket of width ``max_gap`` cannot contain a break between sessions, so only the first
    and last timestamp of each bucket are needed.
    """
    bucketed_df = rows.withColumn("_slice", time_bucket(time_col, max_gap))
    window = Window.partitionBy(key).orderBy("_slice")
    gap_seconds = seconds_between(lag("last").over(window), "first")
    session_starts_df = (
        bucketed_df.groupBy(key, "_slice")
        .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
        .withColumn("opens", coalesce(gap_seconds > max_gap.total_seconds(), lit(True)))
        .withColumn(
            "session_start", F.max(when(col("opens"), col("first"))).over(window)
        )
        .select(key, "_slice", "session_start")
    )
    return bucketed_df.join(session_starts_df, [key, "_slice"]).drop("_slice")
