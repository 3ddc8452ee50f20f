"""Exact sums over the span of time that ends with each row, such as a card's last 24 hours."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lit,
    pmod,
    unix_micros,
    when,
    zeroifnull,
)

from swipelake.functions.times import MINUTE, to_micros, time_bucket
from swipelake.operators.skew import BusyKeys
from swipelake.operators.timelines import MAX, SUM, RunningAggregate, Timeline
from swipelake.workspace import Workspace

# A sliding frame adds up its rows anew for every row, so it only suits keys with few of them.
MAX_SLIDING_ROWS = 2_000


def with_trailing_sums(
    rows: DataFrame,
    key: str,
    time: str,
    measures: Mapping[str, Column],
    spans: Mapping[str, timedelta],
    workspace: Workspace,
    slice_width: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Adds, for a row at time t, the sum of every measure over its key's rows in (t - span, t].

    The sums are named ``<measure>_<span>``, and ``previous_time`` is the key's last earlier
    instant. Keys, times and measures must not be null. Busy keys are cut into slices of time, of
    whose width every span must be a multiple.
    """
    if any(span % slice_width or span < slice_width for span in spans.values()):
        raise ValueError(f"Every span must be a positive multiple of {slice_width}.")
    busy_keys = BusyKeys.of(rows, key, MAX_SLIDING_ROWS, workspace)
    quiet, busy = busy_keys.split(rows)

    in_order = Window.partitionBy(key).orderBy("_micros")
    sums = {
        f"{name}_{label}": F.sum(value).over(
            in_order.rangeBetween(1 - to_micros(span), 0)
        )
        for label, span in spans.items()
        for name, value in measures.items()
    }
    previous = F.max(time).over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    summed = (
        quiet.withColumn("_micros", unix_micros(time))
        .withColumns(sums | {"previous_time": previous})
        .drop("_micros")
    )
    if not busy_keys:
        return summed

    busy = workspace.store(busy)
    instants = busy.groupBy(key, time).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    lengths = {label: span // slice_width for label, span in spans.items()}
    sliced = _sliced_sums(
        instants, key, time, list(measures), lengths, slice_width, workspace
    )
    return summed.unionByName(busy.join(sliced, [key, time]))


def _sliced_sums(
    instants: DataFrame,
    key: str,
    time: str,
    measures: list[str],
    lengths: Mapping[str, int],
    slice_width: timedelta,
    workspace: Workspace,
) -> DataFrame:
    """The trailing sums of each distinct instant, for spans of the given numbers of slices.

    The window of an instant consists of the head of its own slice, some whole slices, and the tail
    of the slice one span back. Head and tail are running sums, so the work is linear, and a burst
    within one slice is spread over many tasks. Nothing is subtracted, so a huge amount leaves no
    trace once it is out of reach.
    """
    instants = instants.withColumn("_slice", time_bucket(time, slice_width))
    whole = _sums_of_whole_slices(instants, key, time, measures, lengths)

    # Each instant is also shown to the slices one span later, for which it may lie in the tail.
    shown = (
        instants.withColumn("_shift", explode(lit(sorted({0, *lengths.values()}))))
        .withColumn("_slice", col("_slice") + col("_shift"))
        .join(whole, [key, "_slice"])
        .withColumn("_offset", pmod(unix_micros(time), lit(to_micros(slice_width))))
    )

    def from_shift(name: str, shift: int) -> Column:
        return when(col("_shift") == shift, col(name))

    heads = {
        f"_head_{name}": RunningAggregate(SUM, from_shift(name, 0)) for name in measures
    }
    tails = {
        f"_tail_{name}_{label}": RunningAggregate(
            SUM, from_shift(name, length), ahead=True, strictly=True
        )
        for label, length in lengths.items()
        for name in measures
    }
    sums = [
        (
            col(f"_head_{name}")
            + zeroifnull(f"{name}_{label}")
            + zeroifnull(f"_tail_{name}_{label}")
        ).alias(f"{name}_{label}")
        for label in lengths
        for name in measures
    ]
    return (
        Timeline.cut(shown, [key, "_slice"], ["_offset"], workspace)
        .running(
            **heads,
            **tails,
            _before=RunningAggregate(MAX, from_shift(time, 0), strictly=True),
        )
        .rows.filter(col("_shift") == 0)
        .select(
            key,
            time,
            *sums,
            coalesce("_before", "previous_time").alias("previous_time"),
        )
    )


def _sums_of_whole_slices(
    instants: DataFrame,
    key: str,
    time: str,
    measures: list[str],
    lengths: Mapping[str, int],
) -> DataFrame:
    """Per slice: the sums of the slices that all its windows cover, and the last time before it."""
    in_order = Window.partitionBy(key).orderBy("_slice")

    def covered(name: str, length: int) -> Column:
        return (
            F.sum(name).over(in_order.rangeBetween(1 - length, -1))
            if length > 1
            else lit(0)
        )

    return (
        instants.groupBy(key, "_slice")
        .agg(F.max(time).alias(time), *(F.sum(name).alias(name) for name in measures))
        .select(
            key,
            "_slice",
            lag(time).over(in_order).alias("previous_time"),
            *(
                covered(name, length).alias(f"{name}_{label}")
                for label, length in lengths.items()
                for name in measures
            ),
        )
    )
