"""Streaming queries that generate alerts and track their cases and outcomes."""

from dataclasses import replace
from datetime import timedelta
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from swipelake.functions.times import DAY, shift_timestamp
from swipelake.operators.alerts import (
    CASE_KEY,
    find_earliest_affected,
    revise_cases,
    with_first_chargeback,
)
from swipelake.operators.card_profiles import (
    blocked_card_transactions,
    blocked_card_updates,
)
from swipelake.operators.common import set_fingerprint_aggs, union_by_name
from swipelake.operators.layers import score_transactions
from swipelake.operators.messages import (
    get_alert_messages,
    encode_messages,
    get_valid_messages,
)
from swipelake.schemas import (
    POSITION_SCHEMA,
    SILVER_SCHEMA,
    TRANSACTION_SCHEMA,
    TRANSACTION_SUMMARY_COLUMNS,
    build_schema,
)
from swipelake.sources.archive import FEED_SCHEMAS
from swipelake.sources.filesystem import Location
from swipelake.sources.topics import StartAt, Topic
from swipelake.streaming.logs import BatchLog, DailyLog, get_latest_versions
from swipelake.streaming.runtime import StreamRun
from swipelake.workspace import Workspace

ALERT_SCHEMA = build_schema(*POSITION_SCHEMA, *TRANSACTION_SCHEMA, run_no=IntegerType())

CASE_SCHEMA = build_schema(
    card_id=StringType(),
    opened_at=TimestampType(),
    last_alert_at=TimestampType(),
    alert_count=LongType(),
    max_amount=DoubleType(),
)

ALERT_OUTCOME_SCHEMA = build_schema(
    *POSITION_SCHEMA,
    transaction_id=StringType(),
    msg_time=TimestampType(),
    chargeback_id=LongType(),
    reported_at=TimestampType(),
    reason=StringType(),
)

BLOCKED_USE_SCHEMA = build_schema(
    *POSITION_SCHEMA,
    *(SILVER_SCHEMA[name] for name in TRANSACTION_SUMMARY_COLUMNS),
    card_status=StringType(),
    changed_at=TimestampType(),
)


def start_alerts(
    spark: SparkSession,
    topic: Topic,
    output_path: str | None,
    run: StreamRun,
    starting_offsets: StartAt = StartAt.EARLIEST,
) -> StreamingQuery:
    """Append the topic's flagged transactions to Parquet, or to the console if no path is given.

    ``starting_offsets`` only applies to a new checkpoint. Each row includes ``run_no``, the
    sequence number of the job run that wrote it.
    """
    run_markers_dir = Location(spark, run.checkpoint) / "starts"
    run_no = len(run_markers_dir.names()) + 1

    def start_query(messages_df: DataFrame, query_run: StreamRun) -> StreamingQuery:
        alerts_df = (
            get_alert_messages(messages_df)
            .withColumn("run_no", lit(run_no))
            .select(*ALERT_SCHEMA.names)
        )
        return (
            query_run.to_parquet(alerts_df, output_path)
            if output_path
            else query_run.to_console(alerts_df)
        )

    messages_df = topic.stream(spark, starting_offsets)
    is_new_checkpoint = (
        run_no == 1 and not Location(spark, f"{run.checkpoint}/commits/0").exists()
    )
    if (
        is_new_checkpoint
        and starting_offsets == StartAt.LATEST
        and not topic.skips_backlog
    ):
        # A file source cannot seek to the latest offset, so mark the existing files as processed.
        # msg_time is never null, so Parquet statistics let Spark skip reading their data.
        backlog_df = messages_df.filter(col("msg_time").isNull())
        start_query(backlog_df, replace(run, one_batch=True)).awaitTermination()
    (run_markers_dir / str(run_no)).touch()
    return start_query(messages_df, run)


def read_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the alerts committed by :func:`start_alerts`."""
    return spark.read.schema(ALERT_SCHEMA).parquet(output_path)


def start_scoring_publisher(
    payments_df: DataFrame, topic: Topic, run: StreamRun
) -> StreamingQuery:
    """Apply the risk rule to incoming unscored payments and publish them to the topic."""
    return run.to_topic(encode_messages(score_transactions(payments_df)), topic)


def start_alert_cases(
    messages_df: DataFrame,
    output_path: str,
    run: StreamRun,
    case_duration: timedelta = DAY,
) -> StreamingQuery:
    """Group each card's alerts into cases that span ``case_duration`` from their first alert.

    Alert history is persisted, and a card's cases are recomputed starting from the one containing
    its earliest new alert. Alerts can therefore arrive arbitrarily late. A late alert may shift the
    opening times of all later cases, and the cases keyed by the old times are then retracted.
    """
    spark = messages_df.sparkSession
    alerts_df = get_alert_messages(messages_df).filter(col("card_id").isNotNull())
    alerts_df = alerts_df.select(
        *POSITION_SCHEMA.names, "card_id", "msg_time", "amount"
    )
    alert_log = DailyLog(
        spark, f"{run.checkpoint}/memory", alerts_df.schema, "card_id", "msg_time"
    )
    alert_log.create_if_missing()
    case_log = DailyLog(spark, output_path, CASE_SCHEMA, *CASE_KEY).create_if_missing()

    def update_cases(batch_df: DataFrame, batch_id: int, workspace: Workspace) -> None:
        new_df, alert_count = workspace.store_and_count(batch_df)
        if not alert_count:
            return
        case_versions_df = case_log.recall(
            new_df, batch_id, shift_timestamp("msg_time", -case_duration)
        )
        cases_df = workspace.store(
            _drop_retracted_cases(get_latest_versions(case_versions_df, CASE_KEY))
        )
        affected_df = workspace.store(
            find_earliest_affected(cases_df, new_df, case_duration)
        )
        history_df = alert_log.recall(affected_df, batch_id, col("since")).distinct()
        revised_df = revise_cases(
            cases_df,
            affected_df,
            union_by_name([new_df, history_df]),
            case_duration,
            workspace,
        )
        case_log.append(revised_df, batch_id)
        alert_log.append(new_df, batch_id)

    return run.for_each_batch(alerts_df, update_cases)


def read_alert_cases(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest version of each non-retracted case, including open cases."""
    return _drop_retracted_cases(
        DailyLog(spark, output_path, CASE_SCHEMA, *CASE_KEY).latest(CASE_KEY)
    )


def _drop_retracted_cases(cases_df: DataFrame) -> DataFrame:
    return cases_df.filter(col("alert_count") > 0)


def start_alert_outcomes(
    messages_df: DataFrame,
    chargebacks_df: DataFrame,
    output_path: str,
    run: StreamRun,
    match_window: timedelta = 14 * DAY,
) -> StreamingQuery:
    """Write each alert immediately, and again whenever a chargeback for its transaction arrives.

    A stream-stream join would pair every alert for a transaction with each of its chargebacks and
    delay unmatched alerts for the whole match window. Instead, both streams feed one log of recent
    events, so either can lag behind the other and each alert gets only its first match.
    """
    alert_columns = [*POSITION_SCHEMA.names, "transaction_id", "msg_time"]
    events_df = union_by_name(
        [
            get_alert_messages(messages_df).select(*alert_columns),
            chargebacks_df.select(
                "transaction_id", "chargeback_id", "reported_at", "reason"
            ),
        ]
    ).withColumn("seen_at", coalesce("msg_time", "reported_at"))
    is_alert = col("msg_time").isNotNull()
    # Only chargebacks need a lookback, so a batch of new alerts does not scan earlier dates.
    window_start = coalesce("msg_time", shift_timestamp("reported_at", -match_window))
    spark = messages_df.sparkSession
    join_key = "transaction_id"
    event_log = DailyLog(
        spark, f"{run.checkpoint}/memory", events_df.schema, join_key, "seen_at"
    )
    event_log.create_if_missing()
    outcome_log = BatchLog(spark, output_path, ALERT_OUTCOME_SCHEMA).create_if_missing()

    def match_chargebacks(
        batch_df: DataFrame, batch_id: int, workspace: Workspace
    ) -> None:
        batch_df = workspace.store(batch_df)
        history_df = workspace.store(
            event_log.recall(
                batch_df,
                batch_id,
                window_start,
                shift_timestamp(window_start, match_window),
            )
        )
        related_df = union_by_name([batch_df, history_df])
        alerts_df = related_df.filter(is_alert).select(
            *alert_columns, isnull("batch_id").alias("new")
        )
        matched_df = with_first_chargeback(
            alerts_df, related_df.filter(~is_alert), match_window, workspace
        )
        outcome_log.write(
            matched_df.filter(col("new") | isnotnull("chargeback_id")), batch_id
        )
        event_log.append(batch_df, batch_id)

    return run.for_each_batch(events_df, match_chargebacks)


def read_alert_outcomes(spark: SparkSession, output_path: str) -> DataFrame:
    """Read one row per alert, with its earliest chargeback received so far, if any."""
    return BatchLog(spark, output_path, ALERT_OUTCOME_SCHEMA).latest(
        POSITION_SCHEMA.names
    )


def start_blocked_card_alerts(
    messages_df: DataFrame, card_updates_path: str, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Record live transactions made while the card was blocked or closed, including late arrivals.

    The status history of every card that was ever blocked is cached across micro-batches. The cache
    is refreshed when the card update files change, so new blocks take effect without a restart.
    """
    spark = messages_df.sparkSession
    transactions_df = get_valid_messages(messages_df).select(
        *POSITION_SCHEMA.names, *TRANSACTION_SUMMARY_COLUMNS
    )
    alert_log = BatchLog(spark, output_path, BLOCKED_USE_SCHEMA).create_if_missing()
    cache_workspace = Workspace(spark, "blocked-cards")

    @lru_cache(maxsize=1)
    def load_status_history(fingerprint: tuple) -> DataFrame:
        cache_workspace.clear()
        updates_df = spark.read.schema(FEED_SCHEMAS["card_updates"]).parquet(
            card_updates_path
        )
        statuses_df = updates_df.select(
            "card_id", "changed_at", "update_id", "card_status"
        )
        return cache_workspace.store(blocked_card_updates(statuses_df))

    def detect_blocked_card_use(
        batch_df: DataFrame, batch_id: int, workspace: Workspace
    ) -> None:
        files_df = spark.read.format("binaryFile").load(card_updates_path)
        updates_df = load_status_history(
            files_df.agg(
                *set_fingerprint_aggs("path", "length", "modificationTime")
            ).first()
        )
        candidates_df = workspace.store(
            batch_df.join(updates_df, "card_id", "left_semi")
        )
        alert_log.write(
            blocked_card_transactions(candidates_df, updates_df, workspace), batch_id
        )

    return run.for_each_batch(transactions_df, detect_blocked_card_use)


def read_blocked_card_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all recorded transactions on blocked or closed cards."""
    return BatchLog(spark, output_path, BLOCKED_USE_SCHEMA).read()
