"""Downstream alert processing: grouping alerts into cases and matching them to chargebacks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    try_element_at,
    when,
)

from swipelake.functions.times import seconds_between, shift_timestamp, time_bucket
from swipelake.operators.as_of import join_as_of
from swipelake.operators.common import union_by_name
from swipelake.operators.skew import BusyKeys
from swipelake.operators.timelines import MIN, RunningAggregate, Timeline
from swipelake.workspace import Workspace

CASE_KEY = ["card_id", "opened_at"]
MAX_LISTED_ALERTS = 5_000


def alerts_to_cases(alerts: DataFrame) -> DataFrame:
    """Convert each alert with a ``card_id`` to a single-alert case for :func:`merge_cases`."""
    return alerts.filter(col("card_id").isNotNull()).select(
        "card_id",
        col("msg_time").alias("opened_at"),
        col("msg_time").alias("last_alert_at"),
        lit(1).cast("long").alias("alert_count"),
        col("amount").alias("max_amount"),
    )


def merge_cases(
    cases: DataFrame, duration: timedelta, workspace: Workspace
) -> DataFrame:
    """Merge cases opened within ``duration`` of a card's earliest case, repeating for the rest."""
    partial_cases = workspace.store(
        _aggregate_cases(cases).withColumnRenamed("opened_at", "at")
    )
    case_starts = _find_case_starts(
        partial_cases.select("card_id", "at"), duration, workspace
    ).toDF(*CASE_KEY)

    # Case starts are at least one duration apart, so a bucket that wide overlaps at most two cases.
    first_bucket = time_bucket("opened_at", duration)
    bucketed_starts = case_starts.withColumn(
        "slice", explode(array(first_bucket, first_bucket + 1))
    )
    is_in_window = (col("at") >= col("opened_at")) & (
        col("at") < shift_timestamp("opened_at", duration)
    )
    bucketed_cases = partial_cases.withColumn("slice", time_bucket("at", duration))
    return _aggregate_cases(
        bucketed_cases.join(bucketed_starts, ["card_id", "slice"]).filter(is_in_window)
    )


def find_earliest_affected(
    cases: DataFrame, alerts: DataFrame, duration: timedelta
) -> DataFrame:
    """For each card with new alerts, return ``since``, the time from which its cases may change."""
    first_alerts = alerts.groupBy("card_id").agg(F.min("msg_time").alias("first"))
    first_time = col("first")
    is_in_window = (col("opened_at") <= first_time) & (
        first_time < shift_timestamp("opened_at", duration)
    )
    since = F.min(when(is_in_window, col("opened_at")).otherwise(first_time))
    return (
        first_alerts.join(cases, "card_id", "left")
        .groupBy("card_id")
        .agg(since.alias("since"))
    )


def revise_cases(
    existing_cases: DataFrame,
    affected_cards: DataFrame,
    alerts: DataFrame,
    duration: timedelta,
    workspace: Workspace,
) -> DataFrame:
    """Recompute cases, given all ``alerts`` from each affected card's ``since`` timestamp on.

    Existing cases in that range that no longer apply are returned with an ``alert_count`` of 0.
    """
    stale_cases = existing_cases.join(affected_cards, "card_id").filter(
        col("opened_at") >= col("since")
    )
    tombstones = stale_cases.select(*CASE_KEY, lit(0).cast("long").alias("alert_count"))
    return _aggregate_cases(
        union_by_name(
            [merge_cases(alerts_to_cases(alerts), duration, workspace), tombstones]
        )
    )


def _aggregate_cases(cases: DataFrame) -> DataFrame:
    return cases.groupBy(*CASE_KEY).agg(
        F.max("last_alert_at").alias("last_alert_at"),
        F.sum("alert_count").alias("alert_count"),
        F.max("max_amount").alias("max_amount"),
    )


def _find_case_starts(
    alert_times: DataFrame, duration: timedelta, workspace: Workspace
) -> DataFrame:
    """Return each card's case start times as ``at``. Each start depends on the previous one."""
    hot_keys = BusyKeys.of(alert_times, "card_id", MAX_LISTED_ALERTS, workspace)
    regular_df, skewed_df = hot_keys.split(alert_times)
    regular_starts = _find_case_starts_by_scan(regular_df, duration)
    return (
        regular_starts.union(
            _find_case_starts_by_pointer_doubling(skewed_df, duration, workspace)
        )
        if hot_keys
        else regular_starts
    )


def _find_case_starts_by_scan(alert_times: DataFrame, duration: timedelta) -> DataFrame:
    """Find case starts by scanning each card's sorted array of alert times, which must be small."""

    def append_if_new_case(starts: Column, alert_time: Column) -> Column:
        is_in_window = alert_time < shift_timestamp(
            try_element_at(starts, lit(-1)), duration
        )
        return when(is_in_window, starts).otherwise(array_append(starts, alert_time))

    empty_starts = array().cast("array<timestamp_ltz>")
    alerts_by_card = alert_times.groupBy("card_id").agg(
        sort_array(collect_list("at")).alias("alerts")
    )
    return alerts_by_card.select(
        "card_id",
        explode(aggregate("alerts", empty_starts, append_if_new_case)).alias("at"),
    )


def _find_case_starts_by_pointer_doubling(
    alert_times: DataFrame, duration: timedelta, workspace: Workspace
) -> DataFrame:
    """Find case starts for cards with any number of alerts, without collecting them in one task.

    Each alert points to the first alert at least ``duration`` later, the next candidate start.
    Pointer doubling lets joins traverse this chain from the card's first alert in O(log n) steps,
    where n is its number of cases. A live micro-batch needs at most one step.
    """
    jump_tables = []
    pointers, pointer_count = workspace.store_and_count(
        _find_next_case_starts(alert_times, duration, workspace)
    )
    while pointer_count:
        jump_tables.append(pointers)
        doubled_pointers = pointers.join(
            pointers.toDF("card_id", "next", "onward"), ["card_id", "next"]
        )
        pointers, pointer_count = workspace.store_and_count(
            doubled_pointers.select("card_id", "at", col("onward").alias("next"))
        )

    case_starts = alert_times.groupBy("card_id").agg(F.min("at").alias("at"))
    for jump_table in reversed(jump_tables):
        case_starts = (
            case_starts.join(jump_table, ["card_id", "at"], "left")
            .select("card_id", explode(array("at", "next")).alias("at"))
            .filter(col("at").isNotNull())
        )
    return case_starts


def _find_next_case_starts(
    alert_times: DataFrame, duration: timedelta, workspace: Workspace
) -> DataFrame:
    """Pair each alert with its card's ``next`` one at least ``duration`` later; drop if none."""
    window_ends = alert_times.withColumn("time", shift_timestamp("at", duration))
    alerts = alert_times.withColumnRenamed("at", "time")
    return (
        Timeline.cut(
            union_by_name([window_ends, alerts]), ["card_id"], ["time"], workspace
        )
        .running(
            next=RunningAggregate(
                MIN, when(col("at").isNull(), col("time")), ahead=True
            )
        )
        .rows.filter(col("at").isNotNull() & col("next").isNotNull())
        .select("card_id", "at", "next")
    )


def with_first_chargeback(
    alerts: DataFrame,
    chargebacks: DataFrame,
    max_delay: timedelta,
    workspace: Workspace,
) -> DataFrame:
    """Add the transaction's first chargeback within ``max_delay`` after each alert, if any."""
    order_cols = ["reported_at", "chargeback_id"]
    disputes = chargebacks.select("transaction_id", *order_cols, "reason")
    is_within_delay = (
        seconds_between("msg_time", "match.reported_at") <= max_delay.total_seconds()
    )
    return (
        join_as_of(
            alerts,
            disputes,
            "transaction_id",
            "msg_time",
            order_cols,
            workspace,
            ahead=True,
        )
        .withColumn("match", when(is_within_delay, col("match")))
        .select(
            *alerts.columns, "match.chargeback_id", "match.reported_at", "match.reason"
        )
    )
