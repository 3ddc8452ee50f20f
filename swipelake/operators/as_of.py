"""As-of join that matches each event to the nearest preceding or following version of its key.

Avoids a per-key cross join of events and versions, so the cost stays linear even when a hot key
has many of both.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, collect_list, struct

from swipelake.operators.common import union_by_name
from swipelake.operators.skew import BusyKeys, skew_safe_join
from swipelake.operators.timelines import MAX, MIN, RunningAggregate, Timeline
from swipelake.workspace import Workspace

MAX_LISTED_VERSIONS = 64


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    order_cols: Sequence[str],
    workspace: Workspace,
    *,
    ahead: bool = False,
) -> DataFrame:
    """Add a ``match`` struct holding the key's latest version at or before each event.

    ``order_cols`` is the versions' time column followed by tie-breakers. With ``ahead``, the
    match is the earliest version at or after the event. Null keys and timestamps never match.
    """
    payload_cols = [name for name in versions.columns if name not in (key, *order_cols)]
    version_structs = versions.select(
        key,
        col(order_cols[0]).alias(time_col),
        struct(*order_cols, *payload_cols).alias("_version"),
    ).filter(_has_key_and_time(key, time_col))

    def is_candidate(version: Column) -> Column:
        version_time = version[order_cols[0]]
        return version_time >= col(time_col) if ahead else version_time <= col(time_col)

    hot_keys = BusyKeys.of(version_structs, key, MAX_LISTED_VERSIONS, workspace)
    regular_versions, skewed_versions = hot_keys.split(version_structs)
    regular_events, skewed_events = hot_keys.split(events)

    histories = regular_versions.groupBy(key).agg(
        collect_list("_version").alias("_history")
    )
    nearest_version = (array_min if ahead else array_max)(
        F.filter("_history", is_candidate)
    )
    regular_matches = skew_safe_join(regular_events, histories, key, "left").select(
        *events.columns, nearest_version.alias("match")
    )
    if not hot_keys:
        return regular_matches
    skewed_matches = _match_on_timeline(
        skewed_events, skewed_versions, key, time_col, ahead, workspace
    )
    return regular_matches.unionByName(skewed_matches)


def _match_on_timeline(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    ahead: bool,
    workspace: Workspace,
) -> DataFrame:
    """Match events using a partitioned timeline of versions and distinct event timestamps."""
    events = workspace.store(events)
    aggregator = MIN if ahead else MAX
    event_times = (
        events.filter(_has_key_and_time(key, time_col)).select(key, time_col).distinct()
    )
    deduped_versions = versions.groupBy(key, time_col).agg(
        aggregator.aggregate("_version").alias("_version")
    )
    matches = (
        Timeline.cut(
            union_by_name([event_times, deduped_versions]), [key], [time_col], workspace
        )
        .running(match=RunningAggregate(aggregator, col("_version"), ahead=ahead))
        .rows.filter(col("_version").isNull())
        .drop("_version")
    )
    return events.join(matches, [key, time_col], "left")


def _has_key_and_time(key: str, time_col: str) -> Column:
    return col(key).isNotNull() & col(time_col).isNotNull()
