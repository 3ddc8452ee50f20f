"""Streaming queries that monitor the live feed over time windows.

Lateness is determined by each message's broker timestamp rather than by processing time, so
results do not depend on batch boundaries or consumer lag.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, timestamp_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from swipelake.functions import risk
from swipelake.functions.times import (
    HOUR,
    MINUTE,
    format_interval,
    to_micros,
    seconds_between,
    time_bucket,
)
from swipelake.operators.common import union_by_name
from swipelake.operators.messages import (
    get_on_time_messages,
    get_valid_messages,
    with_rejection_reason,
)
from swipelake.operators.patterns import (
    MIN_TRAVEL_TIME,
    CARD_USE_COLUMNS,
    get_pos_visits,
    detect_velocity_breaches,
    detect_incremental_hops,
)
from swipelake.schemas import SILVER_SCHEMA, build_schema
from swipelake.streaming.logs import BatchLog, DailyLog
from swipelake.streaming.runtime import StreamRun
from swipelake.workspace import Workspace

MAX_DELAY = 10 * MINUTE
VELOCITY_WINDOW = 10 * MINUTE

MERCHANT_WINDOW = build_schema(
    merchant=StringType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
    tx_count=LongType(),
    total_amount=DoubleType(),
    high_risk_tx_count=LongType(),
    max_risk_score=DoubleType(),
)

VELOCITY_ALERT = build_schema(
    *(SILVER_SCHEMA[name] for name in CARD_USE_COLUMNS), tx_count_10m=LongType()
)

COUNTRY_HOP = build_schema(
    card_id=StringType(),
    from_time=TimestampType(),
    from_country=StringType(),
    to_time=TimestampType(),
    to_country=StringType(),
    gap_seconds=DoubleType(),
)

FEED_HEALTH = build_schema(
    hour_start=TimestampType(),
    message_count=LongType(),
    unusable_count=LongType(),
    late_count=LongType(),
    high_risk_count=LongType(),
    max_delay_seconds=DoubleType(),
)


def start_merchant_windows(
    messages: DataFrame,
    output_path: str,
    run: StreamRun,
    window_duration: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
) -> StreamingQuery:
    """Write partial volume and risk aggregates per merchant and sliding window for each batch.

    The query is stateless and has no watermark, so topic partitions may lag by any amount.
    """
    transactions = get_on_time_messages(messages, MAX_DELAY).filter(
        col("merchant").isNotNull()
    )
    window = F.window(
        "event_time_utc_ts", format_interval(window_duration), format_interval(slide)
    )
    window_bounds = {
        "window_start": col("window.start"),
        "window_end": col("window.end"),
    }
    sink = BatchLog(
        messages.sparkSession, output_path, MERCHANT_WINDOW
    ).create_if_missing()

    def process_batch(batch: DataFrame, batch_id: int, _: Workspace) -> None:
        partial_aggs = batch.groupBy("merchant", window).agg(
            *risk.volume_aggregates(), F.max("risk_score").alias("max_risk_score")
        )
        sink.write(partial_aggs.withColumns(window_bounds), batch_id)

    required_cols = [
        "merchant",
        "event_time_utc_ts",
        "amount",
        "is_high_risk",
        "risk_score",
    ]
    return run.for_each_batch(transactions.select(*required_cols), process_batch)


def read_merchant_windows(spark: SparkSession, output_path: str) -> DataFrame:
    """Return current totals for all windows, including open ones. Time filters are pushed down."""
    partial_aggs = BatchLog(spark, output_path, MERCHANT_WINDOW).read()
    return partial_aggs.groupBy("merchant", "window_start", "window_end").agg(
        *risk.volume_rollup_aggregates(),
        F.max("max_risk_score").alias("max_risk_score"),
    )


def start_velocity_alerts(
    messages: DataFrame, output_path: str, run: StreamRun, min_uses: int = 5
) -> StreamingQuery:
    """Alert on each transaction that brings a card's ten-minute count to at least ``min_uses``.

    An out-of-order transaction also counts toward later ones, raising new alerts or re-emitting
    existing ones with a higher count. Duplicate messages are counted once.
    """
    spark = messages.sparkSession
    time_col = "event_time_utc_ts"
    card_uses = get_on_time_messages(messages, MAX_DELAY).select(*CARD_USE_COLUMNS)
    state = DailyLog(
        spark, f"{run.checkpoint}/memory", card_uses.schema, "card_id", time_col
    )
    state.create_if_missing()
    sink = BatchLog(spark, output_path, VELOCITY_ALERT).create_if_missing()

    def process_batch(batch: DataFrame, batch_id: int, workspace: Workspace) -> None:
        batch = workspace.store(batch.distinct())
        history = state.recall_around(batch, batch_id, VELOCITY_WINDOW)
        combined = union_by_name([batch, history]).select(
            *CARD_USE_COLUMNS, isnull("batch_id").alias("is_new")
        )
        breaches = detect_velocity_breaches(
            combined, VELOCITY_WINDOW, min_uses, workspace
        )
        sink.write(breaches.toDF(*VELOCITY_ALERT.names), batch_id)
        state.append(batch, batch_id)

    return run.for_each_batch(card_uses, process_batch)


def read_velocity_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """Return one row per alerted transaction, with its latest count."""
    return BatchLog(spark, output_path, VELOCITY_ALERT).latest(CARD_USE_COLUMNS)


def start_country_hops(
    messages: DataFrame,
    output_path: str,
    run: StreamRun,
    within: timedelta = MIN_TRAVEL_TIME,
) -> StreamingQuery:
    """Alert on impossible travel: POS visits by one card in two countries ``within`` an interval.

    Visits may arrive arbitrarily late. A late visit is evaluated together with the next visit,
    whose alert is then re-emitted, or retracted by a row with a null ``from_time``.
    """
    spark = messages.sparkSession
    time_col = "event_time_utc_ts"
    visits = get_pos_visits(get_valid_messages(messages))
    state = DailyLog(
        spark, f"{run.checkpoint}/memory", visits.schema, "card_id", time_col
    )
    state.create_if_missing()
    sink = BatchLog(spark, output_path, COUNTRY_HOP).create_if_missing()

    def process_batch(batch: DataFrame, batch_id: int, workspace: Workspace) -> None:
        batch = workspace.store(batch.distinct())
        history = workspace.store(state.recall_around(batch, batch_id, within))
        sink.write(detect_incremental_hops(history, batch, within, workspace), batch_id)
        state.append(batch, batch_id)

    return run.for_each_batch(visits, process_batch)


def read_country_hops(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the latest version of each alert, excluding retracted ones."""
    latest = BatchLog(spark, output_path, COUNTRY_HOP).latest(
        ["card_id", "to_time", "to_country"]
    )
    return latest.filter(col("from_time").isNotNull())


def start_feed_health(
    messages: DataFrame, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Count invalid, late and flagged messages per hour to detect faulty producers.

    Messages are bucketed by broker timestamp, so unparseable ones are included. Each micro-batch
    writes its own partial counts, so a message is counted no matter how late it is consumed.
    """
    is_usable = col("is_usable")
    delay = col("delay")
    classified = with_rejection_reason(messages).select(
        timestamp_micros(time_bucket("msg_time", HOUR) * to_micros(HOUR)).alias(
            "hour_start"
        ),
        col("reason").isNull().alias("is_usable"),
        seconds_between("event_time_utc_ts", "msg_time").alias("delay"),
        "is_high_risk",
    )
    sink = BatchLog(messages.sparkSession, output_path, FEED_HEALTH).create_if_missing()

    def process_batch(batch: DataFrame, batch_id: int, _: Workspace) -> None:
        counts = batch.groupBy("hour_start").agg(
            count("*").alias("message_count"),
            count_if(~is_usable).alias("unusable_count"),
            count_if(is_usable & (delay > MAX_DELAY.total_seconds())).alias(
                "late_count"
            ),
            count_if(risk.is_flagged()).alias("high_risk_count"),
            F.max(when(is_usable, delay)).alias("max_delay_seconds"),
        )
        sink.write(counts, batch_id)

    return run.for_each_batch(classified, process_batch)


def read_feed_health(spark: SparkSession, output_path: str) -> DataFrame:
    """Return up-to-date metrics for every hour with messages, including the current hour."""
    counts = [
        F.sum(name).alias(name) for name in FEED_HEALTH.names if name.endswith("_count")
    ]
    by_hour = BatchLog(spark, output_path, FEED_HEALTH).read().groupBy("hour_start")
    return by_hour.agg(*counts, F.max("max_delay_seconds").alias("max_delay_seconds"))
