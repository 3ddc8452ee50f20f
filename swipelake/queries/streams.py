"""Queries that run the streaming jobs over the archived feeds until all input is processed.

Where a job must recover from a restart, its feed is replayed in chunks and the job is restarted
between them.
"""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from swipelake.models.fraud import label_as_of, train_transaction_model
from swipelake.plans.medallion import Lake
from swipelake.queries.cards import EFFECTIVE_UPDATES
from swipelake.queries.estimates import TRAINING_CUTOFF
from swipelake.queries.feeds import RISK_SCORE_RULES_SQL
from swipelake.queries.inputs import (
    BRONZE_COLUMNS_SQL,
    BRONZE_FILTER_SQL,
    CSV_RECORDS_CTE,
    DECODED_MESSAGES_CTE,
    FLAGGED_COUNT_SQL,
    LIVE_CTE,
    SILVER_COLUMNS_SQL,
    TRANSACTION_COLUMNS_SQL,
    event_time_sql,
    gold_sql,
    load_silver_rows,
    utc_sql,
)
from swipelake.queries.layers import MEDALLION_FULL_REFRESH_SQL
from swipelake.schemas import TRANSACTION_SCHEMA
from swipelake.sources.archive import feed_path, read_feed, stream_feed
from swipelake.sources.csv_files import restore_files
from swipelake.sources.tables import silver_table, stream_parquet
from swipelake.sources.topics import FolderTopic, StartAt
from swipelake.streaming import alerts, loading, monitors, scoring
from swipelake.streaming.gold import LiveGold
from swipelake.streaming.replay import compute_time_boundaries, split_by_time
from swipelake.streaming.runtime import StreamRun
from swipelake.workspace import Workspace

MID_MARCH = datetime(2024, 3, 15, tzinfo=UTC)
LATE_MARCH = datetime(2024, 3, 25, tzinfo=UTC)

ALERT_ROWS = f"{DECODED_MESSAGES_CTE}, alerts AS (FROM decoded WHERE is_high_risk = 1)"
TIMELY_ROWS = f"""{LIVE_CTE},
timely AS (FROM live WHERE msg_time <= event_time_utc_ts + INTERVAL 10 MINUTE)"""


def _create_stream_run(
    spark: SparkSession, label: str
) -> tuple[Workspace, StreamRun, str]:
    """Return a new workspace, a stream run checkpointed in it, and the job's output path."""
    workspace = Workspace(spark, label)
    return workspace, StreamRun(workspace.path("checkpoint")), workspace.path("output")


def _replay_with_restart(
    workspace: Workspace, archive: str, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Run a job on the first half of the archived topic, then append the rest and restart it."""
    spark = workspace.spark
    topic = FolderTopic(workspace.path("topic"))
    messages = read_feed(spark, archive, "topic_messages")
    for chunk in split_by_time(
        messages, "msg_time", compute_time_boundaries(messages, "msg_time", parts=2)
    ):
        topic.restore(chunk)
        start(topic.stream(spark)).awaitTermination()


def _land_with_restart(
    workspace: Workspace, archive: str, start: Callable[[str], StreamingQuery]
) -> None:
    """Run a job on the first half of the CSV files, then land the rest and restart it."""
    landing_path = workspace.path("landing")
    lines = read_feed(workspace.spark, archive, "raw_csv_lines")
    files = workspace.store(
        lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    )
    for chunk in split_by_time(
        files, "landed_at", compute_time_boundaries(files, "landed_at", parts=2)
    ):
        restore_files(lines.join(chunk, "file_name", "left_semi"), landing_path)
        start(landing_path).awaitTermination()


def stream_high_risk_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Consume the topic from the earliest offsets and return one alert per flagged message."""
    _, run, output_path = _create_stream_run(spark, "alerts")
    topic = FolderTopic(feed_path(archive, "topic_messages"))
    alerts.start_alerts(spark, topic, output_path, run).awaitTermination()
    return alerts.read_alerts(spark, output_path).select(*TRANSACTION_SCHEMA.names)


STREAM_HIGH_RISK_ALERTS_SQL = (
    f"WITH {ALERT_ROWS} SELECT {TRANSACTION_COLUMNS_SQL} FROM alerts"
)


def stream_alerts_restart(
    spark: SparkSession, archive: str, stop_at: datetime = MID_MARCH
) -> DataFrame:
    """Return the alerts after three runs: up to ``stop_at``, on the rest, and with no new input."""
    workspace, run, output_path = _create_stream_run(spark, "alerts")
    topic = FolderTopic(workspace.path("topic"))
    for chunk in split_by_time(
        read_feed(spark, archive, "topic_messages"), "msg_time", [stop_at]
    ):
        topic.restore(chunk)
        alerts.start_alerts(spark, topic, output_path, run).awaitTermination()
    alerts.start_alerts(spark, topic, output_path, run).awaitTermination()
    return alerts.read_alerts(spark, output_path)


STREAM_ALERTS_RESTART_SQL = f"""
WITH {ALERT_ROWS}
SELECT msg_partition, msg_offset, {TRANSACTION_COLUMNS_SQL}, if(msg_time < '2024-03-15', 1, 2) AS run_no
FROM alerts
"""


def stream_alerts_from_latest(
    spark: SparkSession,
    archive: str,
    start_at: datetime = MID_MARCH,
    stop_at: datetime = LATE_MARCH,
) -> DataFrame:
    """Return the alerts of a job that starts at the latest offsets and resumes from its checkpoint.

    The initial backlog is skipped, but messages that arrive while the job is stopped are processed.
    """
    workspace, run, output_path = _create_stream_run(spark, "alerts")
    topic = FolderTopic(workspace.path("topic"))
    messages = read_feed(spark, archive, "topic_messages")
    backlog, live_messages, downtime_messages = split_by_time(
        messages, "msg_time", [start_at, stop_at]
    )

    topic.restore(backlog)
    live_run = StreamRun(run.checkpoint, interval=timedelta(0))
    query = alerts.start_alerts(spark, topic, output_path, live_run, StartAt.LATEST)
    try:
        topic.restore(live_messages)
        query.processAllAvailable()
    finally:
        query.stop()
    topic.restore(downtime_messages)
    alerts.start_alerts(
        spark, topic, output_path, run, StartAt.LATEST
    ).awaitTermination()
    return alerts.read_alerts(spark, output_path).drop("run_no")


STREAM_ALERTS_FROM_LATEST_SQL = f"""
WITH {ALERT_ROWS}
SELECT msg_partition, msg_offset, {TRANSACTION_COLUMNS_SQL} FROM alerts WHERE msg_time >= '2024-03-15'
"""


def stream_score_and_alert(spark: SparkSession, archive: str) -> DataFrame:
    """Score and publish the unscored feed in one stream, then raise its alerts in another."""
    workspace, run, output_path = _create_stream_run(spark, "scored")
    topic = FolderTopic(workspace.path("topic"))
    payments = stream_feed(spark, archive, "unscored_transactions")
    publisher_run = StreamRun(workspace.path("publisher-checkpoint"))
    alerts.start_scoring_publisher(payments, topic, publisher_run).awaitTermination()
    alerts.start_alerts(spark, topic, output_path, run).awaitTermination()
    return alerts.read_alerts(spark, output_path).select(*TRANSACTION_SCHEMA.names)


STREAM_SCORE_AND_ALERT_SQL = f"FROM ({RISK_SCORE_RULES_SQL}) WHERE is_high_risk = 1"


def stream_csv_to_bronze(spark: SparkSession, archive: str) -> DataFrame:
    """Load bronze from the landing folder as files arrive, restarting halfway."""
    workspace, run, bronze_path = _create_stream_run(spark, "landing")
    _land_with_restart(
        workspace,
        archive,
        lambda folder: loading.start_bronze_loading(spark, folder, bronze_path, run),
    )
    return loading.read_landed_bronze(spark, bronze_path)


STREAM_CSV_TO_BRONZE_SQL = f"""
WITH {CSV_RECORDS_CTE}
SELECT file_name, {BRONZE_COLUMNS_SQL} FROM timed_records WHERE has_standard_header AND {BRONZE_FILTER_SQL}
"""


def stream_lake_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the landing folder through all three layers, restarting halfway, and return gold."""
    workspace, run, lake_root = _create_stream_run(spark, "lake")
    lake = Lake.under(lake_root)
    _land_with_restart(
        workspace,
        archive,
        lambda folder: loading.start_lake_loading(spark, folder, lake, run),
    )
    return LiveGold(spark, lake.gold).read()


STREAM_LAKE_REFRESH_SQL = MEDALLION_FULL_REFRESH_SQL


def stream_messages_to_silver(spark: SparkSession, archive: str) -> DataFrame:
    """Load silver from the live feed, deduplicating by transaction ID and restarting halfway."""
    workspace, run, silver_path = _create_stream_run(spark, "live-silver")
    _replay_with_restart(
        workspace,
        archive,
        lambda messages: loading.start_silver_loading(messages, silver_path, run),
    )
    return silver_table(spark, silver_path, loading.LIVE_SILVER).read()


STREAM_MESSAGES_TO_SILVER_SQL = f"""
WITH {LIVE_CTE}
SELECT msg_partition, msg_offset, {SILVER_COLUMNS_SQL} FROM live
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id ORDER BY msg_time, msg_partition, msg_offset)
"""


def stream_card_daily_features(spark: SparkSession, archive: str) -> DataFrame:
    """Update gold incrementally from the live feed, restarting halfway."""
    workspace, run, gold_path = _create_stream_run(spark, "live-gold")
    _replay_with_restart(
        workspace,
        archive,
        lambda messages: loading.start_gold_loading(messages, gold_path, run),
    )
    return LiveGold(spark, gold_path).read()


STREAM_CARD_DAILY_FEATURES_SQL = f"WITH {LIVE_CTE} {gold_sql('live')}"


def stream_dead_letters(spark: SparkSession, archive: str) -> DataFrame:
    """Return the live feed's dead letters with their rejection reasons, restarting halfway."""
    workspace, run, dead_letter_path = _create_stream_run(spark, "dead-letters")
    valid_path = workspace.path("passed")
    _replay_with_restart(
        workspace,
        archive,
        lambda messages: loading.start_dead_letter_routing(
            messages, valid_path, dead_letter_path, run
        ),
    )
    return loading.read_dead_letters(spark, dead_letter_path)


STREAM_DEAD_LETTERS_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT msg_partition, msg_offset, msg_time,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'EMPTY'
            WHEN body IS NULL THEN 'MALFORMED'
            WHEN transaction_id IS NULL OR card_id IS NULL THEN 'MISSING_KEY'
            WHEN amount IS NULL OR amount <= 0 THEN 'BAD_AMOUNT'
            WHEN {event_time_sql("event_time_utc")} IS NULL THEN 'BAD_TIME' END AS reason,
       msg_value
FROM decoded WHERE reason IS NOT NULL
"""


def stream_feed_health(spark: SparkSession, archive: str) -> DataFrame:
    """Count the live feed's invalid, late and flagged messages per hour, restarting halfway."""
    workspace, run, output_path = _create_stream_run(spark, "health")
    _replay_with_restart(
        workspace,
        archive,
        lambda messages: monitors.start_feed_health(messages, output_path, run),
    )
    return monitors.read_feed_health(spark, output_path)


STREAM_FEED_HEALTH_SQL = f"""
WITH {LIVE_CTE},
delays AS (
    SELECT msg_partition, msg_offset,
           (epoch_us(msg_time) - epoch_us(event_time_utc_ts)) / 1e6 AS delay
    FROM live
)
SELECT date_trunc('hour', msg_time) AS hour_start, count(*) AS message_count,
       count(*) - count(delay) AS unusable_count, count(*) FILTER (delay > 600) AS late_count,
       {FLAGGED_COUNT_SQL} AS high_risk_count, max(delay) AS max_delay_seconds
FROM decoded LEFT JOIN delays USING (msg_partition, msg_offset) GROUP BY hour_start
"""


def stream_merchant_risk_windows(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate volume and risk per merchant over one-hour windows sliding every 15 minutes."""
    workspace, run, output_path = _create_stream_run(spark, "windows")
    _replay_with_restart(
        workspace,
        archive,
        lambda messages: monitors.start_merchant_windows(messages, output_path, run),
    )
    return monitors.read_merchant_windows(spark, output_path)


STREAM_MERCHANT_RISK_WINDOWS_SQL = f"""
WITH {TIMELY_ROWS},
placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time_utc_ts)
              - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM timely WHERE merchant IS NOT NULL
)
SELECT merchant, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS tx_count,
       sum(amount) AS total_amount, {FLAGGED_COUNT_SQL} AS high_risk_tx_count,
       max(risk_score) AS max_risk_score
FROM placed GROUP BY merchant, window_start
"""


def stream_card_velocity_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Return live transactions that are at least the fifth on their card within ten minutes."""
    _, run, output_path = _create_stream_run(spark, "velocity")
    messages = stream_feed(spark, archive, "topic_messages")
    monitors.start_velocity_alerts(messages, output_path, run).awaitTermination()
    return monitors.read_velocity_alerts(spark, output_path)


STREAM_CARD_VELOCITY_ALERTS_SQL = f"""
WITH {TIMELY_ROWS}
SELECT *, count(*) OVER (PARTITION BY card_id ORDER BY epoch_us(event_time_utc_ts)
                         RANGE 599999999 PRECEDING) AS tx_count_10m
FROM (SELECT DISTINCT card_id, transaction_id, event_time_utc_ts FROM timely)
QUALIFY tx_count_10m >= 5
"""


def stream_card_country_hops(spark: SparkSession, archive: str) -> DataFrame:
    """Return cloned-card alerts from the live feed, restarting halfway."""
    workspace, run, output_path = _create_stream_run(spark, "hops")
    _replay_with_restart(
        workspace,
        archive,
        lambda messages: monitors.start_country_hops(messages, output_path, run),
    )
    return monitors.read_country_hops(spark, output_path)


STREAM_CARD_COUNTRY_HOPS_SQL = f"""
WITH {LIVE_CTE}
SELECT card_id, lag(event_time_utc_ts) OVER visits AS from_time,
       lag(country) OVER visits AS from_country, event_time_utc_ts AS to_time,
       country AS to_country, (epoch_us(to_time) - epoch_us(from_time)) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT card_id, event_time_utc_ts, country FROM live
      WHERE channel = 'POS' AND country IS NOT NULL)
WINDOW visits AS (PARTITION BY card_id ORDER BY event_time_utc_ts, country)
QUALIFY from_country <> to_country AND gap_seconds <= 7200
"""


def stream_alert_cases(spark: SparkSession, archive: str) -> DataFrame:
    """Group each card's live alerts into 24-hour cases."""
    _, run, output_path = _create_stream_run(spark, "cases")
    messages = stream_feed(spark, archive, "topic_messages")
    alerts.start_alert_cases(messages, output_path, run).awaitTermination()
    return alerts.read_alert_cases(spark, output_path)


STREAM_ALERT_CASES_SQL = f"""
WITH RECURSIVE {ALERT_ROWS},
openings(card_id, opened_at) AS (
    SELECT card_id, min(msg_time) FROM alerts WHERE card_id IS NOT NULL GROUP BY card_id
    UNION ALL
    SELECT card_id, min(msg_time) FROM openings JOIN alerts USING (card_id)
    WHERE msg_time >= opened_at + INTERVAL 24 HOUR GROUP BY card_id
)
SELECT card_id, opened_at, max(msg_time) AS last_alert_at, count(*) AS alert_count,
       max(amount) AS max_amount
FROM openings JOIN alerts USING (card_id)
WHERE msg_time >= opened_at AND msg_time < opened_at + INTERVAL 24 HOUR GROUP BY ALL
"""


def stream_alert_chargeback_match(spark: SparkSession, archive: str) -> DataFrame:
    """Left join each live alert to its first matching chargeback within two weeks."""
    _, run, output_path = _create_stream_run(spark, "outcomes")
    messages = stream_feed(spark, archive, "topic_messages")
    chargebacks = stream_feed(spark, archive, "chargebacks")
    alerts.start_alert_outcomes(
        messages, chargebacks, output_path, run
    ).awaitTermination()
    return alerts.read_alert_outcomes(spark, output_path)


STREAM_ALERT_CHARGEBACK_MATCH_SQL = f"""
WITH {ALERT_ROWS},
disputes AS (SELECT * REPLACE ({utc_sql("reported_at")} AS reported_at) FROM chargebacks)
SELECT msg_partition, msg_offset, a.transaction_id, msg_time, chargeback_id, reported_at, reason
FROM alerts a LEFT JOIN disputes d
  ON d.transaction_id = a.transaction_id
 AND reported_at BETWEEN msg_time AND msg_time + INTERVAL 14 DAY
QUALIFY 1 = row_number() OVER (
    PARTITION BY msg_partition, msg_offset ORDER BY reported_at, chargeback_id)
"""


def stream_blocked_card_use(spark: SparkSession, archive: str) -> DataFrame:
    """Return live transactions made while their card was blocked or closed."""
    _, run, output_path = _create_stream_run(spark, "blocked")
    messages = stream_feed(spark, archive, "topic_messages")
    updates_path = feed_path(archive, "card_updates")
    alerts.start_blocked_card_alerts(
        messages, updates_path, output_path, run
    ).awaitTermination()
    return alerts.read_blocked_card_alerts(spark, output_path)


STREAM_BLOCKED_CARD_USE_SQL = f"""
WITH {LIVE_CTE}, {EFFECTIVE_UPDATES}
SELECT msg_partition, msg_offset, transaction_id, l.card_id, event_time_utc_ts, amount,
       card_status, changed_at
FROM live l JOIN updates u ON u.card_id = l.card_id AND changed_at <= event_time_utc_ts
QUALIFY changed_at = max(changed_at) OVER (PARTITION BY msg_partition, msg_offset)
    AND card_status IN ('BLOCKED', 'CLOSED')
"""


def stream_model_scoring(
    spark: SparkSession, archive: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a model on the batch feed, then score the live feed from ``cutoff`` onward."""
    workspace, run, output_path = _create_stream_run(spark, "scores")
    model_path = workspace.path("model.json")
    chargebacks = read_feed(spark, archive, "chargebacks")
    labeled_df = label_as_of(load_silver_rows(spark, archive), chargebacks, cutoff)
    train_transaction_model(labeled_df).save(spark, model_path)
    messages = stream_feed(spark, archive, "topic_messages").filter(
        col("msg_time") >= cutoff
    )
    scoring.start_model_scoring(
        messages, model_path, output_path, run
    ).awaitTermination()
    return scoring.read_scores(spark, output_path)


def stream_model_refresh(
    spark: SparkSession, archive: str, periods: int = 3
) -> DataFrame:
    """Score the live feed period by period, evaluating a new challenger model after each period.

    Returns every valid message with its probability, the ``model_version`` that scored it, and the
    holdout metrics that led to that version's promotion. The final evaluation uses every
    chargeback; the model it selects would score the next message.
    """
    workspace, run, output_path = _create_stream_run(spark, "refresh")
    registry_path = workspace.path("registry")
    chargebacks_path = workspace.path("chargebacks")
    topic = FolderTopic(workspace.path("topic"))
    retraining_run = StreamRun(workspace.path("retraining-checkpoint"))
    messages = read_feed(spark, archive, "topic_messages")
    chargebacks = read_feed(spark, archive, "chargebacks")
    boundaries = compute_time_boundaries(messages, "msg_time", periods)

    def score(message_chunk: DataFrame) -> None:
        topic.restore(message_chunk)
        stream_df = topic.stream(spark)
        scoring.start_live_model_scoring(
            stream_df, registry_path, output_path, run
        ).awaitTermination()

    def retrain(chargeback_chunk: DataFrame) -> None:
        chargeback_chunk.write.mode("append").parquet(chargebacks_path)
        scoring.start_retraining(
            stream_parquet(spark, chargebacks_path, chargebacks.schema),
            lambda session: load_silver_rows(session, archive),
            registry_path,
            retraining_run,
        ).awaitTermination()

    chunks = split_by_time(messages, "msg_time", boundaries), split_by_time(
        chargebacks, "reported_at", boundaries
    )
    for message_chunk, chargeback_chunk in zip(*chunks, strict=True):
        score(message_chunk)
        retrain(chargeback_chunk)
    return scoring.read_versioned_scores(spark, output_path, registry_path)
