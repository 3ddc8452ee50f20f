"""Streaming queries that incrementally load the bronze, silver and gold tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from swipelake.operators.common import union_by_name
from swipelake.operators.csv_lines import parse_csv_lines
from swipelake.operators.layers import to_bronze, to_silver
from swipelake.operators.messages import (
    first_message_agg,
    get_valid_messages,
    with_rejection_reason,
)
from swipelake.plans.ingest import rejected_files_path
from swipelake.plans.medallion import Lake
from swipelake.schemas import (
    BRONZE_SCHEMA,
    CARD_DAY_KEYS,
    MESSAGE_SCHEMA,
    MESSAGE_ORDER_COLUMNS,
    POSITION_SCHEMA,
    SILVER_SCHEMA,
    build_schema,
)
from swipelake.sources import csv_files
from swipelake.sources.filesystem import Location
from swipelake.sources.tables import Table, silver_table
from swipelake.streaming.gold import LiveGold
from swipelake.streaming.logs import BatchLog
from swipelake.streaming.runtime import StreamRun
from swipelake.workspace import Workspace

log = logging.getLogger(__name__)

LANDED_BRONZE = build_schema(*build_schema(file_name=StringType()), *BRONZE_SCHEMA)
LANDED_SILVER = build_schema(*SILVER_SCHEMA, batch_id=LongType())
LIVE_SILVER = build_schema(*POSITION_SCHEMA, *SILVER_SCHEMA)
VALID_MESSAGE = build_schema(
    *POSITION_SCHEMA, MESSAGE_SCHEMA["msg_time"], *BRONZE_SCHEMA
)
DEAD_LETTER = build_schema(
    *POSITION_SCHEMA,
    MESSAGE_SCHEMA["msg_time"],
    *build_schema(reason=StringType()),
    MESSAGE_SCHEMA["msg_value"],
)


def start_bronze_loading(
    spark: SparkSession, landing_path: str, bronze_path: str, run: StreamRun
) -> StreamingQuery:
    """Append each new CSV file in the landing directory to bronze exactly once.

    Files must be moved into the directory atomically. Files without the standard header are
    rejected and recorded in a table next to bronze.
    """
    bronze = BatchLog(spark, bronze_path, LANDED_BRONZE).create_if_missing()
    return run.for_each_batch(
        csv_files.stream_files(spark, landing_path), partial(_load_bronze, bronze)
    )


def _load_bronze(
    bronze: BatchLog, files: DataFrame, batch_id: int, workspace: Workspace
) -> None:
    spark = workspace.spark
    paths = csv_files.collect_escaped_paths(files)
    lines_df = csv_files.read_lines(spark, paths)
    rejected_df = csv_files.odd_headers(spark, paths)
    if rejected_count := rejected_df.count():
        rejection_log = BatchLog(
            spark, rejected_files_path(bronze.path), rejected_df.schema
        )
        rejection_log.write(rejected_df, batch_id)
        log.warning(
            "Refused %d file(s) for their header; see %s.",
            rejected_count,
            rejection_log.path,
        )
    accepted_df = lines_df.join(rejected_df, "file_path", "left_anti")
    with_file_name_df = accepted_df.withColumn(
        "file_name", csv_files.source_file_name(col("file_path"))
    )
    bronze.write(to_bronze(parse_csv_lines(with_file_name_df)), batch_id)


def read_landed_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read the rows loaded by :func:`start_bronze_loading`, with their source file names."""
    return BatchLog(spark, bronze_path, LANDED_BRONZE).read()


def start_lake_loading(
    spark: SparkSession, landing_path: str, lake: Lake, run: StreamRun
) -> StreamingQuery:
    """Load each new CSV file into the bronze, silver and gold tables of a dedicated lake.

    The result matches a full refresh, but each micro-batch processes only its new files. Silver
    rows record their batch ID so that a replayed batch can delete the rows appended by its
    previous attempt.
    """
    bronze = BatchLog(spark, lake.bronze, LANDED_BRONZE).create_if_missing()
    silver = silver_table(spark, lake.silver, LANDED_SILVER).create_if_missing()
    gold = LiveGold(spark, lake.gold).create_if_missing()

    def load_batch(files: DataFrame, batch_id: int, workspace: Workspace) -> None:
        _load_bronze(bronze, files, batch_id, workspace)
        cleaned_df = to_silver(bronze.read_batch(batch_id))
        if _check_and_mark_batch_attempt(spark, run, batch_id) and (
            dates := silver.partitions_of(cleaned_df)
        ):
            silver.open_for_maintenance(dates).delete(
                cleaned_df.select("batch_id").distinct(), dates
            )
        silver.append(cleaned_df)
        gold.add(cleaned_df, batch_id, workspace)

    return run.for_each_batch(csv_files.stream_files(spark, landing_path), load_batch)


def start_silver_loading(
    messages_df: DataFrame, silver_path: str, run: StreamRun
) -> StreamingQuery:
    """Load the first valid message for each transaction into a date-partitioned silver table.

    Duplicates can arrive at any time, so the state store keeps a small entry per transaction ID
    with no watermark; use the RocksDB state store. In exchange, deduplication never scans silver
    and a micro-batch normally just appends. Existing rows are only replaced when a batch is
    replayed, or when a lagging partition delivers a message older than the one already loaded.
    """
    spark = messages_df.sparkSession
    silver = silver_table(spark, silver_path, LIVE_SILVER).create_if_missing()
    valid_df = get_valid_messages(messages_df)
    dedup_state_df = valid_df.groupBy("transaction_id").agg(
        count("*").alias("copies_ever"),
        F.min(struct(*MESSAGE_ORDER_COLUMNS)).alias("first_ever"),
        F.min("transaction_date").alias("earliest_date"),
        F.max("transaction_date").alias("latest_date"),
    )

    def load_batch(batch_df: DataFrame, batch_id: int, workspace: Workspace) -> None:
        first_messages_df, metrics = workspace.store_and_measure(
            batch_df.groupBy("transaction_id")
            .agg(
                first_message_agg(valid_df).alias("first"),
                (F.max("copies_ever") > count("msg_time")).alias("is_loaded"),
                *(F.max(name).alias(name) for name in dedup_state_df.columns[1:]),
            )
            .select("*", "first.*")
            .filter(struct(*MESSAGE_ORDER_COLUMNS) == col("first_ever"))
            .select(*LIVE_SILVER.names, "is_loaded", "earliest_date", "latest_date"),
            loaded=count_if("is_loaded"),
        )
        if _check_and_mark_batch_attempt(spark, run, batch_id):
            _delete_transactions(silver, first_messages_df)
        elif metrics["loaded"]:
            _delete_transactions(silver, first_messages_df.filter("is_loaded"))
        silver.append(first_messages_df)

    return run.for_each_batch(
        union_by_name([valid_df, dedup_state_df]), load_batch, mode="update"
    )


def _delete_transactions(silver: Table, transactions_df: DataFrame) -> None:
    """Delete transactions from silver, scanning only the date ranges their messages cover."""
    silver.recover()
    dates_df = (
        transactions_df.select("earliest_date", "latest_date")
        .distinct()
        .withColumn(
            "transaction_date", explode(lit(silver.partitions()).cast("array<date>"))
        )
        .filter(
            col("transaction_date").between(col("earliest_date"), col("latest_date"))
        )
    )
    candidates_df = silver.read_partitions(silver.partitions_of(dates_df))
    ids_df = transactions_df.select("transaction_id")
    if affected_partitions := silver.partitions_of(
        candidates_df.join(ids_df, "transaction_id", "left_semi")
    ):
        silver.open_for_maintenance(affected_partitions).delete(
            ids_df, affected_partitions
        )


def _check_and_mark_batch_attempt(
    spark: SparkSession, run: StreamRun, batch_id: int
) -> bool:
    """Record a batch's write attempt and return whether an earlier one may have written data."""
    marker = Location(spark, run.checkpoint) / "writing"
    last_attempted_id = marker.read_text() if marker.exists() else "-1"
    marker.write_text(str(batch_id))
    return not last_attempted_id or int(last_attempted_id) >= batch_id


def start_gold_loading(
    messages_df: DataFrame, gold_path: str, run: StreamRun
) -> StreamingQuery:
    """Merge each micro-batch of valid messages into a dedicated gold table of card-day aggregates.

    The table is the only state, so messages can arrive arbitrarily late. Read it through
    :class:`LiveGold` to include the deltas not yet compacted into large date partitions.
    """
    gold = LiveGold(messages_df.sparkSession, gold_path).create_if_missing()
    required_columns = [*CARD_DAY_KEYS, "amount", "is_high_risk", "risk_score"]
    return run.for_each_batch(
        get_valid_messages(messages_df).select(*required_columns), gold.add
    )


def start_dead_letter_routing(
    messages_df: DataFrame, valid_path: str, dead_letter_path: str, run: StreamRun
) -> StreamingQuery:
    """Write decoded valid messages, and dead-letter the rest with their raw value and a reason."""
    valid_log = BatchLog(
        messages_df.sparkSession, valid_path, VALID_MESSAGE
    ).create_if_missing()
    dead_letter_log = BatchLog(
        messages_df.sparkSession, dead_letter_path, DEAD_LETTER
    ).create_if_missing()
    is_valid = col("reason").isNull()

    def route_batch(batch_df: DataFrame, batch_id: int, _: Workspace) -> None:
        batch_df.persist()
        try:
            valid_log.write(batch_df.filter(is_valid), batch_id)
            dead_letter_log.write(batch_df.filter(~is_valid), batch_id)
        finally:
            batch_df.unpersist()

    rejected_payload = when(~is_valid, col("msg_value"))
    validated_df = with_rejection_reason(messages_df).withColumn(
        "msg_value", rejected_payload
    )
    return run.for_each_batch(validated_df, route_batch)


def read_dead_letters(spark: SparkSession, dead_letter_path: str) -> DataFrame:
    """Read all dead-lettered messages with their rejection reasons."""
    return BatchLog(spark, dead_letter_path, DEAD_LETTER).read()
