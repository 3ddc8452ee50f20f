"""Check that the range-partitioned operators match plain Python per-key implementations."""

import math
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, desc, lit

from swipelake.functions.times import DAY, HOUR, MINUTE
from swipelake.operators import as_of, quantiles, skew, timelines, trailing
from swipelake.operators.alerts import alerts_to_cases, merge_cases
from swipelake.operators.card_history import spending_history
from swipelake.operators.patterns import detect_duplicate_charges
from swipelake.operators.quantiles import medians, order_statistics, percentile_rank
from swipelake.operators.ranking import with_global_rank
from swipelake.queries import cards
from swipelake.queries.catalog import all_queries, get_reference_sql
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_rows,
)
from tests.samples import timestamp_at, make_df, silver, make_transaction

EVENT_SCHEMA = "key string, time timestamp, id int"


def generate_events(seed, count=300, step=MINUTE):
    """Generate skewed events on a time grid, so many tie or fall exactly one window apart."""
    rng = random.Random(seed)
    base_times = [timestamp_at(days=9), timestamp_at(days=-19783, hours=-1)]
    return [
        (
            rng.choice(["hot", "hot", "hot", "warm", f"cold{rng.randrange(20)}"]),
            rng.choice(base_times)
            + step * rng.randrange(150)
            + timedelta(microseconds=rng.randrange(2)),
            event_id,
        )
        for event_id in range(count)
    ]


@pytest.fixture(params=["no busy key", "busy keys", "too many busy keys to broadcast"])
def busy_keys(request, monkeypatch):
    if request.param != "no busy key":
        monkeypatch.setattr(timelines, "BUSY_KEY_ROWS", 5)
        monkeypatch.setattr(trailing, "MAX_SLIDING_ROWS", 5)
        monkeypatch.setattr(as_of, "MAX_LISTED_VERSIONS", 5)
        monkeypatch.setattr("swipelake.operators.alerts.MAX_LISTED_ALERTS", 5)
    if request.param.startswith("too many"):
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1)


@pytest.fixture
def many_ranges(configured):
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize("ahead", [False, True])
def test_join_as_of(spark, workspace, busy_keys, many_ranges, ahead):
    events = generate_events(1) + [
        (None, timestamp_at(), -1),
        ("hot", None, -2),
        ("unknown", timestamp_at(), -3),
    ]
    versions = generate_events(2, 80) + [(None, timestamp_at(), 0)]
    joined_df = as_of.join_as_of(
        make_df(spark, EVENT_SCHEMA, events),
        make_df(spark, "key string, since timestamp, version int", versions),
        "key",
        "time",
        ["since", "version"],
        workspace,
        ahead=ahead,
    )

    def find_version(key, time):
        candidates = [
            (since, n)
            for version_key, since, n in versions
            if key and time and version_key == key
        ]
        if ahead:
            return min(
                (version for version in candidates if version[0] >= time),
                default=(None, None),
            )[1]
        return max(
            (version for version in candidates if version[0] <= time),
            default=(None, None),
        )[1]

    assert_same_rows(
        joined_df.select("id", "match.version"),
        [(n, find_version(k, t)) for k, t, n in events],
    )


def test_profile_history_matches_sql_with_hot_keys(
    spark, awkward_archive, busy_keys, many_ranges
):
    history_df = cards.card_profile_history(spark, awkward_archive)
    assert_matches_sql(history_df, awkward_archive, cards.CARD_PROFILE_HISTORY_SQL)


@pytest.mark.parametrize("name", ["card_first_use_features", "fraud_case_timelines"])
def test_query_matches_sql_when_cards_span_partitions(
    spark, awkward_archive, monkeypatch, many_ranges, name
):
    monkeypatch.setattr(timelines, "BUSY_KEY_ROWS", 50)
    query = all_queries()[name]
    assert_matches_sql(
        query(spark, awkward_archive), awkward_archive, get_reference_sql(query)
    )


def test_sub_minute_burst_is_spread_across_partitions(
    spark, workspace, monkeypatch, many_ranges, stored_steps
):
    monkeypatch.setattr(trailing, "MAX_SLIDING_ROWS", 5)
    monkeypatch.setattr(quantiles, "MAX_BIN_ROWS", 5)
    events_df = make_df(
        spark,
        EVENT_SCHEMA,
        [("hot", timestamp_at(milliseconds=n), n) for n in range(800)],
    )

    measures, windows = {"n": lit(1)}, {"1h": HOUR}
    sums_df = trailing.with_trailing_sums(
        events_df, "key", "time", measures, windows, workspace
    )
    assert sums_df.filter("n_1h = id + 1").count() == 800
    joined_df = as_of.join_as_of(
        events_df, events_df.filter("id % 2 = 0"), "key", "time", ["time"], workspace
    )
    assert joined_df.filter("match.id = id - id % 2").count() == 800
    single_bin_df = events_df.withColumn("x", col("id") + 10**9)
    assert collect_rows(medians(single_bin_df, ["key"], "x", "median")) == [
        ("hot", 10**9 + 399.5)
    ]

    partitioned_steps = [step for step in stored_steps if "_range" in step.columns]
    assert len(partitioned_steps) == 3
    for step in partitioned_steps:
        partition_sizes = [
            size for _, size in collect_rows(step.groupBy("_range").count())
        ]
        assert max(partition_sizes) < sum(partition_sizes) / 4


def test_retry_storm_forms_single_duplicate_charge_chain(spark, busy_keys, many_ranges):
    timestamps = [timestamp_at()] * 60 + [
        timestamp_at(seconds=60),
        timestamp_at(seconds=120, microseconds=1),
    ]
    rows = [
        make_transaction(f"T{i:02}", timestamp)
        for i, timestamp in enumerate(timestamps)
    ]
    duplicates_df = detect_duplicate_charges(
        silver(spark, [*rows, *rows, make_transaction("other", amount=11.0)])
    )
    assert_same_rows(
        duplicates_df.select(
            "transaction_id", "previous_transaction_id", "gap_seconds"
        ),
        [(f"T{n:02}", f"T{n - 1:02}", 60.0 if n == 60 else 0.0) for n in range(1, 61)],
    )


def test_session_starts(spark):
    expected = []
    previous = (None, None)
    session_start = None
    for key, time, event_id in sorted(generate_events(4)):
        if key != previous[0] or time - previous[1] > 2 * MINUTE:
            session_start = time
        previous = (key, time)
        expected.append((event_id, session_start))
    sessions_df = timelines.with_session_start(
        make_df(spark, EVENT_SCHEMA, generate_events(4)), "key", "time", 2 * MINUTE
    )
    assert_same_rows(sessions_df.select("id", "session_start"), expected)


def test_with_previous_has_unbounded_lookback(spark, workspace, busy_keys, many_ranges):
    rows = generate_events(7, step=MINUTE / 10)
    expected, previous = [], (None, None, None)
    for row in sorted(rows):
        expected.append((row[2], previous[2] if previous[0] == row[0] else None))
        previous = row
    duplicated_df = make_df(spark, EVENT_SCHEMA, rows * 2)
    result_df = timelines.with_previous(
        duplicated_df, ["key"], ["time", "id"], workspace
    )
    assert_same_rows(result_df.select("id", "previous.id"), expected)


def test_trailing_sums(spark, workspace, busy_keys, many_ranges):
    rows = generate_events(5)
    windows = {"short": 5 * MINUTE, "middle": 10 * MINUTE, "long": HOUR}
    sums_df = trailing.with_trailing_sums(
        make_df(spark, EVENT_SCHEMA, rows),
        "key",
        "time",
        {"ids": col("id")},
        windows,
        workspace,
    )

    def build_expected_row(key, time, event_id):
        history = [(t, n) for k, t, n in rows if k == key and t <= time]
        totals = (
            sum(n for t, n in history if t > time - duration)
            for duration in windows.values()
        )
        return (
            key,
            time,
            event_id,
            *totals,
            max((t for t, _ in history if t < time), default=None),
        )

    assert_same_rows(sums_df, [build_expected_row(*row) for row in rows])


def test_trailing_sums_keep_precision_after_huge_amount_leaves_window(
    spark, workspace, busy_keys
):
    amounts_by_minute = {
        0: 1e300,
        30: 0.01,
        61: 0.02,
        **dict.fromkeys(range(200, 205), 1.0),
    }
    payments = [
        ("k", timestamp_at(minutes=minute), amount)
        for minute, amount in amounts_by_minute.items()
    ]
    payments_df = make_df(spark, "key string, time timestamp, amount double", payments)
    sums_df = trailing.with_trailing_sums(
        payments_df, "key", "time", {"spend": col("amount")}, {"1h": HOUR}, workspace
    )
    assert (
        dict(collect_rows(sums_df.select("time", "spend_1h")))[timestamp_at(minutes=61)]
        == 0.03
    )


def test_history_stddev_is_accurate_for_large_low_variance_amounts(spark):
    amounts = [1e9 + n % 3 for n in range(12)]
    rows = [
        make_transaction(when=timestamp_at(days=n // 4), amount=amount)
        for n, amount in enumerate(amounts)
    ]
    history = collect_dicts(
        spending_history(
            silver(spark, [*rows, make_transaction(when=timestamp_at(days=9))])
        )
    )
    latest_row = max(history, key=lambda row: row["transaction_date"])
    assert latest_row["history_stddev"] == pytest.approx(
        statistics.stdev(amounts), rel=1e-6
    )


def test_merge_cases_handles_long_alert_chains(spark, workspace, busy_keys):
    alerts = generate_events(6, step=8 * HOUR)
    cases = {}
    for card_id, time, amount in sorted(alerts):
        opened_at = max(
            (start for case_card_id, start in cases if case_card_id == card_id),
            default=None,
        )
        opened_at = time if opened_at is None or time >= opened_at + DAY else opened_at
        cases.setdefault((card_id, opened_at), []).append((time, amount))
    alerts_df = make_df(spark, "card_id string, msg_time timestamp, amount int", alerts)
    assert_same_rows(
        merge_cases(alerts_to_cases(alerts_df), DAY, workspace),
        [
            (*key, case_alerts[-1][0], len(case_alerts), max(n for _, n in case_alerts))
            for key, case_alerts in cases.items()
        ],
    )


def test_order_statistics(spark):
    rng = random.Random(8)
    groups = {
        "single": [4.0],
        "pair": [-1.0, 2.0],
        "equal": [7.5] * 100,
        "narrow": [1000 + rng.random() / 100 for _ in range(200)],
        "wide": [
            0.0,
            *(rng.uniform(-1, 1) * 10 ** rng.randrange(-3, 12) for _ in range(500)),
        ],
    }
    df = make_df(
        spark, "g string, x double", [(g, x) for g, xs in groups.items() for x in xs]
    )
    assert_same_rows(
        medians(df, ["g"], "x", "median"),
        [(g, statistics.median(xs)) for g, xs in groups.items()],
    )
    percentiles = (1, 50, 99, 100)
    assert_same_rows(
        order_statistics(
            df, ["g"], "x", {f"p{p}": percentile_rank(p) for p in percentiles}
        ),
        [
            (g, *(sorted(xs)[math.ceil(len(xs) * p / 100) - 1] for p in percentiles))
            for g, xs in groups.items()
        ],
    )


def test_global_rank_across_partitions(spark, workspace, many_ranges):
    ranked_df = with_global_rank(spark.range(1000), "rank", [desc("id")], workspace)
    assert_same_rows(ranked_df, [(n, 1000 - n) for n in range(1000)])
