"""Check that streaming output is unaffected by batch boundaries, restarts and batch retries."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, col, lit

from swipelake.models.registry import ModelRegistry
from swipelake.operators.layers import card_daily_features
from swipelake.operators.messages import get_valid_messages
from swipelake.plans.medallion import Lake, refresh_lake
from swipelake.queries import streams
from swipelake.queries.inputs import load_silver_rows
from swipelake.schemas import POSITION_SCHEMA, TRANSACTION_SCHEMA
from swipelake.sources.archive import FEED_SCHEMAS, feed_path, read_feed
from swipelake.sources.csv_files import export_transactions
from swipelake.sources.tables import (
    bronze_table,
    gold_table,
    silver_table,
    stream_parquet,
)
from swipelake.sources.topics import FolderTopic, StartAt
from swipelake.streaming import alerts, loading, logs, monitors, scoring
from swipelake.streaming.gold import LiveGold
from swipelake.streaming.replay import split_by_time
from swipelake.streaming.runtime import StreamRun
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_rows,
)
from tests.samples import (
    timestamp_at,
    list_data_files,
    make_feed_df,
    make_message,
    make_raw_df,
    silver,
    make_transaction,
)

# These fall inside transaction bursts in `awkward_archive`, so windows and alert cases span batches.
BATCH_BOUNDARIES = [
    timestamp_at(days=9, seconds=61),
    timestamp_at(days=14, seconds=300),
]


class StreamTestHarness:
    """A topic, checkpoint and output directory, with helpers to publish input and simulate crashes."""

    def __init__(self, spark, base_dir, archive):
        self.spark, self.archive = spark, archive
        self.topic = FolderTopic(str(base_dir / "topic")).create(spark)
        self.run = StreamRun(str(base_dir / "checkpoint"))
        self.output = str(base_dir / "output")
        self.side = str(base_dir / "side")
        self.messages = read_feed(spark, archive, "topic_messages")

    def deliver(self, *messages):
        self.topic.restore(make_feed_df(self.spark, "topic_messages", list(messages)))

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash after a batch wrote its output."""
        commits_dir = Path(self.run.checkpoint, "commits")
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for path in [last_commit, *commits_dir.glob(f".{last_commit.name}.crc")]:
            path.unlink()

    def replay(self, start_query, batches=None):
        """Run the query once per input batch, processing the second batch twice."""
        for i, batch_df in enumerate(
            batches or split_by_time(self.messages, "msg_time", BATCH_BOUNDARIES)
        ):
            self.topic.restore(batch_df)
            start_query(self.topic.stream(self.spark)).awaitTermination()
            if i == 1:
                self.forget_last_commit()
                start_query(self.topic.stream(self.spark)).awaitTermination()

    def by_partition(self):
        """Split messages into batches by topic partition to simulate partition lag."""
        groups = ([3], [1, 2], [0])
        return [
            self.messages.filter(col("msg_partition").isin(group)) for group in groups
        ]

    def check(self, result_df, sql):
        assert_matches_sql(result_df, self.archive, sql)


@pytest.fixture
def rig(spark, tmp_path, awkward_archive, configured):
    # Disable no-data micro-batches, or the retried batch would be an empty one that only evicts state.
    with configured({"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        yield StreamTestHarness(spark, tmp_path, awkward_archive)


def test_alerts_match_reference_sql(spark, rig):
    rig.replay(lambda _: alerts.start_alerts(spark, rig.topic, rig.output, rig.run))
    alerts_df = alerts.read_alerts(spark, rig.output).select(*TRANSACTION_SCHEMA.names)
    rig.check(alerts_df, streams.STREAM_HIGH_RISK_ALERTS_SQL)


@pytest.mark.parametrize("first_start", list(StartAt))
def test_latest_offsets_skip_no_messages_after_first_start_on_empty_topic(
    spark, rig, first_start
):
    alerts.start_alerts(
        spark, rig.topic, rig.output, rig.run, first_start
    ).awaitTermination()
    rig.deliver(make_message(1, make_transaction("while stopped", is_high_risk=1)))
    alerts.start_alerts(
        spark, rig.topic, rig.output, rig.run, StartAt.LATEST
    ).awaitTermination()
    alerts_df = alerts.read_alerts(spark, rig.output).select("transaction_id", "run_no")
    assert collect_rows(alerts_df) == [("while stopped", 2)]


def test_restart_after_skipping_backlog_does_not_skip_new_messages(spark, rig):
    for offset, transaction_id in enumerate(["backlog", "while stopped"]):
        rig.deliver(
            make_message(offset, make_transaction(transaction_id, is_high_risk=1))
        )
        query = alerts.start_alerts(
            spark, rig.topic, rig.output, rig.run, StartAt.LATEST
        )
        query.awaitTermination()
        Path(rig.run.checkpoint, "starts", "1").unlink()
    alerts_df = alerts.read_alerts(spark, rig.output).select("transaction_id")
    assert collect_rows(alerts_df) == [("while stopped",)]


def test_silver_deduplication_keeps_earliest_message_when_out_of_order(spark, rig):
    batches = rig.by_partition()
    rig.replay(
        lambda df: loading.start_silver_loading(df, rig.output, rig.run), batches
    )
    silver_df = silver_table(spark, rig.output, loading.LIVE_SILVER).read()
    rig.check(silver_df, streams.STREAM_MESSAGES_TO_SILVER_SQL)


def test_duplicate_message_does_not_rewrite_silver_files(spark, rig):
    files_per_run = []
    for day in (0, 400):
        rig.deliver(make_message(day, make_transaction(), timestamp_at(days=day)))
        stream_df = rig.topic.stream(spark)
        loading.start_silver_loading(stream_df, rig.output, rig.run).awaitTermination()
        files_per_run.append(list_data_files(rig.output))
    assert files_per_run[0] == files_per_run[1]


def test_gold_matches_reference_sql_and_rewrites_only_affected_partitions(spark, rig):
    def start_query(df):
        return loading.start_gold_loading(df, rig.output, rig.run)

    rig.replay(start_query, rig.by_partition())
    rig.check(
        gold_table(spark, rig.output).read(), streams.STREAM_CARD_DAILY_FEATURES_SQL
    )

    files_before = list_data_files(rig.output)
    rig.deliver(
        make_message(
            0,
            make_transaction(when=timestamp_at(days=2)),
            timestamp_at(days=90),
            partition=9,
        )
    )
    start_query(rig.topic.stream(spark)).awaitTermination()
    rewritten_partitions = {
        path.parent.name for path in files_before ^ list_data_files(rig.output)
    }
    assert rewritten_partitions == {"transaction_date=2024-03-03"}


def test_small_batch_does_not_rewrite_large_partition(
    spark, rig, workspace, monkeypatch
):
    monkeypatch.setattr("swipelake.streaming.gold.SMALL_DATE_BYTES", 0)
    live_gold = LiveGold(spark, rig.output).create_if_missing()
    large = [make_transaction(card_id=f"C{n**5}", amount=n + 0.5) for n in range(5000)]
    small = [
        make_transaction(card_id="C1", risk_score=None),
        make_transaction(card_id="new"),
    ]

    def add_batch(rows, batch_id):
        files_before = list_data_files(rig.output)
        live_gold.add(silver(spark, rows), batch_id, workspace)
        return list_data_files(rig.output) != files_before

    assert [add_batch(large, 0), add_batch(small, 1), add_batch(small, 1)] == [
        True,
        False,
        False,
    ]
    assert_same_rows(
        live_gold.read(), card_daily_features(silver(spark, large + small))
    )
    assert [
        add_batch(large, 2),
        add_batch(small, 3),
        add_batch(small, 3),
        add_batch(small, 4),
    ] == [False, True, False, False]
    live_gold.fold()
    expected = collect_rows(card_daily_features(silver(spark, large * 2 + small * 3)))
    assert_same_rows(gold_table(spark, rig.output).read(), expected)
    assert_same_rows(live_gold.read(), expected)


def test_every_message_is_routed_to_valid_or_dead_letter_output(spark, rig):
    rig.replay(
        lambda df: loading.start_dead_letter_routing(df, rig.side, rig.output, rig.run)
    )
    dead_letters_df = loading.read_dead_letters(spark, rig.output)
    rig.check(dead_letters_df, streams.STREAM_DEAD_LETTERS_SQL)
    valid_df = spark.read.parquet(rig.side)
    routed_df = dead_letters_df.select(*POSITION_SCHEMA.names).union(
        valid_df.select(*POSITION_SCHEMA.names)
    )
    assert_same_rows(routed_df, rig.messages.select(*POSITION_SCHEMA.names))


@pytest.mark.parametrize("in_order", [True, False])
def test_merchant_windows_match_reference_sql(spark, rig, in_order):
    batches = None if in_order else rig.by_partition()
    rig.replay(
        lambda df: monitors.start_merchant_windows(df, rig.output, rig.run), batches
    )
    windows_df = monitors.read_merchant_windows(spark, rig.output)
    rig.check(windows_df, streams.STREAM_MERCHANT_RISK_WINDOWS_SQL)
    assert not Path(rig.run.checkpoint, "state").exists()


def test_country_hops_with_lagging_partitions_and_compacted_logs(
    spark, rig, monkeypatch
):
    monkeypatch.setattr(logs, "COMPACT_EVERY", 1)
    batches = [rig.messages.filter(col("msg_partition") == n) for n in (3, 1, 0, 2)]

    def start_query(df):
        if Path(rig.output).exists():
            logs.compact_batches(spark, rig.output)
        return monitors.start_country_hops(df, rig.output, rig.run)

    rig.replay(start_query, batches)
    logs.compact_batches(spark, rig.output)
    rig.check(
        monitors.read_country_hops(spark, rig.output),
        streams.STREAM_CARD_COUNTRY_HOPS_SQL,
    )
    assert {path.parent.name for path in list_data_files(rig.output)} == {
        "batch_id=2",
        "batch_id=3",
    }
    *closed_partitions, _ = sorted(Path(rig.run.checkpoint, "memory").glob("day=*"))
    assert max(len(list_data_files(partition)) for partition in closed_partitions) <= 2


def test_late_transaction_updates_and_retracts_country_hops(spark, rig):
    def process_transaction(minute, country):
        rig.deliver(
            make_message(
                minute,
                make_transaction(when=timestamp_at(minutes=minute), country=country),
            )
        )
        monitors.start_country_hops(
            rig.topic.stream(spark), rig.output, rig.run
        ).awaitTermination()
        hops_df = monitors.read_country_hops(spark, rig.output)
        return collect_rows(hops_df.select("from_country", "to_country", "gap_seconds"))

    assert process_transaction(60, "DE") == []
    assert process_transaction(-60, "US") == [("US", "DE", 7200.0)]
    assert process_transaction(0, "DE") == [("US", "DE", 3600.0)]


@pytest.mark.parametrize("in_order", [True, False])
def test_velocity_alerts_match_reference_sql(spark, rig, in_order):
    batches = None if in_order else rig.by_partition()
    rig.replay(
        lambda df: monitors.start_velocity_alerts(df, rig.output, rig.run), batches
    )
    alerts_df = monitors.read_velocity_alerts(spark, rig.output)
    rig.check(alerts_df, streams.STREAM_CARD_VELOCITY_ALERTS_SQL)


@pytest.mark.parametrize("in_order", [True, False])
def test_alert_cases_match_reference_sql(spark, rig, in_order):
    batches = None if in_order else rig.by_partition()
    rig.replay(lambda df: alerts.start_alert_cases(df, rig.output, rig.run), batches)
    rig.check(
        alerts.read_alert_cases(spark, rig.output), streams.STREAM_ALERT_CASES_SQL
    )


def test_late_alert_backdates_and_splits_case(spark, rig):
    for partition, hour in enumerate([2, 24.5, 0]):
        rig.deliver(
            make_message(
                0, make_transaction(is_high_risk=1), timestamp_at(hours=hour), partition
            )
        )
        alerts.start_alert_cases(
            rig.topic.stream(spark), rig.output, rig.run
        ).awaitTermination()
    assert_same_rows(
        alerts.read_alert_cases(spark, rig.output),
        [
            ("C1", timestamp_at(), timestamp_at(hours=2), 2, 10.0),
            ("C1", timestamp_at(hours=24.5), timestamp_at(hours=24.5), 1, 10.0),
        ],
    )


@pytest.mark.parametrize("chargeback_order", [1, -1])
def test_alert_outcomes_are_independent_of_stream_arrival_order(
    spark, rig, chargeback_order
):
    chargebacks_df = read_feed(spark, rig.archive, "chargebacks")
    batches = split_by_time(
        chargebacks_df, "reported_at", [timestamp_at(days=-3), *BATCH_BOUNDARIES]
    )[::chargeback_order]

    def start_query(df):
        batches.pop(0).write.mode("append").parquet(rig.side)
        chargeback_stream_df = stream_parquet(
            spark, rig.side, FEED_SCHEMAS["chargebacks"]
        )
        return alerts.start_alert_outcomes(
            df, chargeback_stream_df, rig.output, rig.run
        )

    rig.replay(start_query)
    outcomes_df = alerts.read_alert_outcomes(spark, rig.output)
    rig.check(outcomes_df, streams.STREAM_ALERT_CHARGEBACK_MATCH_SQL)


def test_blocked_card_alerts_match_reference_sql(spark, rig):
    updates_path = feed_path(rig.archive, "card_updates")
    rig.replay(
        lambda df: alerts.start_blocked_card_alerts(
            df, updates_path, rig.output, rig.run
        )
    )
    alerts_df = alerts.read_blocked_card_alerts(spark, rig.output)
    rig.check(alerts_df, streams.STREAM_BLOCKED_CARD_USE_SQL)


def test_card_updates_are_reloaded_only_when_changed(spark, rig, stored_steps):
    for offset, blocked_card in enumerate(["C2", None, "C1"]):
        if blocked_card:
            update = {
                "card_id": blocked_card,
                "changed_at": timestamp_at(),
                "card_status": "BLOCKED",
            }
            make_feed_df(spark, "card_updates", [update]).write.mode("append").parquet(
                rig.side
            )
        if not offset:
            stream_run = StreamRun(rig.run.checkpoint, timedelta(0))
            stream_df = rig.topic.stream(spark)
            query = alerts.start_blocked_card_alerts(
                stream_df, rig.side, rig.output, stream_run
            )
        rig.deliver(make_message(offset, make_transaction()))
        query.processAllAvailable()
    query.stop()
    assert sum("update_id" in df.columns for df in stored_steps) == 2
    alerts_df = alerts.read_blocked_card_alerts(spark, rig.output)
    assert collect_rows(alerts_df.select("msg_offset")) == [(2,)]


def test_landed_files_are_loaded_to_bronze_exactly_once(spark, rig):
    landing_dir = Path(rig.topic.path)
    content = (
        ",".join(TRANSACTION_SCHEMA.names)
        + "\nT1,C1,U1,Shop,5,USD,US,POS,2024-03-01,0,0.0\n"
    )
    files = {
        "a[1]*.csv": content,
        "bad.csv": content[1:],
        "resent.csv": content,
        "empty.csv": "",
    }
    for name, text in files.items():
        (landing_dir / name).write_text(text)
        loading.start_bronze_loading(
            spark, str(landing_dir), rig.output, rig.run
        ).awaitTermination()
        rig.forget_last_commit()
    loaded_df = loading.read_landed_bronze(spark, rig.output).select("file_name")
    assert sorted(collect_rows(loaded_df)) == [("a[1]*.csv",), ("resent.csv",)]
    rejected_df = spark.read.parquet(f"{rig.output}_refused_files").select("file_name")
    assert collect_rows(rejected_df) == [("bad.csv",)]


def test_late_file_with_old_modification_time_is_loaded(spark, rig):
    content = (
        ",".join(TRANSACTION_SCHEMA.names)
        + "\nT1,C1,U1,Shop,5,USD,US,POS,2024-03-01,0,0.0\n"
    )
    for name, modified_at in {
        "fresh.csv": timestamp_at(days=90),
        "delayed.csv": timestamp_at(),
    }.items():
        Path(rig.topic.path, name).write_text(content)
        os.utime(Path(rig.topic.path, name), (modified_at.timestamp(),) * 2)
        loading.start_bronze_loading(
            spark, rig.topic.path, rig.output, rig.run
        ).awaitTermination()
    loaded_df = loading.read_landed_bronze(spark, rig.output).select("file_name")
    assert sorted(collect_rows(loaded_df)) == [("delayed.csv",), ("fresh.csv",)]


def test_streaming_lake_load_matches_full_refresh(spark, rig):
    stream_lake = Lake.under(rig.output)
    batch_lake = Lake.under(rig.side)
    batches = [
        [
            make_transaction("A", risk_score=None),
            make_transaction("B", timestamp_at(days=1)),
        ],
        [
            make_transaction("A", risk_score=0.9),
            make_transaction("C", timestamp_at(days=2)),
            make_transaction(amount=-1.0),
        ],
    ]
    for rows in batches:
        export_transactions(make_raw_df(spark, rows), rig.topic.path)
        loading.start_lake_loading(
            spark, rig.topic.path, stream_lake, rig.run
        ).awaitTermination()
    rig.forget_last_commit()
    loading.start_lake_loading(
        spark, rig.topic.path, stream_lake, rig.run
    ).awaitTermination()

    refresh_lake(spark, rig.topic.path, batch_lake)
    tables = {"bronze": bronze_table, "silver": silver_table, "gold": gold_table}
    for layer, table in tables.items():
        actual_df, expected_df = (
            table(spark, getattr(lake, layer)).read()
            for lake in (stream_lake, batch_lake)
        )
        assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("in_order", [True, False])
def test_feed_health_matches_reference_sql(spark, rig, in_order):
    batches = None if in_order else rig.by_partition()
    rig.replay(lambda df: monitors.start_feed_health(df, rig.output, rig.run), batches)
    rig.check(
        monitors.read_feed_health(spark, rig.output), streams.STREAM_FEED_HEALTH_SQL
    )


def test_only_better_model_is_promoted_and_stream_scores_match_batch(
    spark, rig, large_archive
):
    silver_df = load_silver_rows(spark, large_archive)
    chargebacks_df = read_feed(spark, large_archive, "chargebacks")
    registry = ModelRegistry(spark, rig.side)
    as_of = timestamp_at(days=20)
    recent_df = silver_df.filter(col("event_time_utc_ts") >= as_of - timedelta(days=10))
    recent_chargebacks_df = chargebacks_df.join(
        recent_df, "transaction_id", "left_semi"
    )
    trials = [
        registry.challenge(1, silver_df, chargebacks_df.limit(0), as_of),
        registry.challenge(2, silver_df, chargebacks_df, as_of),
        registry.challenge(3, silver_df, recent_chargebacks_df, as_of),
    ]
    assert [trial.promoted for trial in trials] == [False, True, False]
    assert (trials[0].auc, trials[2].auc) == (None, 0.5)
    assert registry.challenge(2, silver_df, recent_chargebacks_df, as_of) == trials[1]

    rig.topic.restore(rig.messages)
    stream_df = rig.topic.stream(spark)
    scoring.start_live_model_scoring(
        stream_df, rig.side, rig.output, rig.run
    ).awaitTermination()
    scores_df = scoring.read_versioned_scores(spark, rig.output, rig.side)
    assert_same_rows(
        scores_df.select(*POSITION_SCHEMA.names, "fraud_probability", "model_version"),
        get_valid_messages(rig.messages).select(
            *POSITION_SCHEMA.names, registry.probability(2), lit(2)
        ),
    )


def test_model_refresh_scores_all_valid_messages_and_receives_all_chargebacks(
    spark, archive, monkeypatch
):
    original_challenge = ModelRegistry.challenge
    chargeback_counts = []

    def spy_on_challenge(registry, version, df, chargebacks_df, as_of):
        chargeback_counts.append(chargebacks_df.count())
        return original_challenge(registry, version, df, chargebacks_df, as_of)

    monkeypatch.setattr(ModelRegistry, "challenge", spy_on_challenge)
    scores_df = streams.stream_model_refresh(spark, archive)
    assert chargeback_counts[-1] == read_feed(spark, archive, "chargebacks").count()
    assert (
        scores_df.filter("model_version = 0").agg(avg("fraud_probability")).first()[0]
        < 0.05
    )
    valid_df = get_valid_messages(read_feed(spark, archive, "topic_messages"))
    assert_same_rows(
        scores_df.select(*POSITION_SCHEMA.names),
        valid_df.select(*POSITION_SCHEMA.names),
    )
    for row in collect_dicts(scores_df):
        assert 0 <= row["fraud_probability"] <= 1
        assert row["model_version"] == 0 or row["holdout_auc"] > row["replaced_auc"]
