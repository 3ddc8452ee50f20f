"""Jobs that ingest transactions from files and feeds, or publish them to a topic."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from swipelake.functions.times import utc_date
from swipelake.operators.changes import unify_feeds
from swipelake.operators.csv_lines import (
    validate_lines,
    has_required_columns,
    parse_lines_by_header,
    parse_csv_lines,
)
from swipelake.operators.layers import raw_to_silver, to_bronze
from swipelake.operators.messages import encode_messages, get_valid_messages
from swipelake.operators.quality import MAX_REJECTED_SHARE, validate_daily_loads
from swipelake.schemas import BRONZE_SCHEMA
from swipelake.sources import csv_files
from swipelake.sources.tables import Table, bronze_table, silver_table
from swipelake.sources.topics import Topic, send_messages
from swipelake.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The bronze table and rejected-files table written by an ingest job, with their row counts."""

    bronze: Table
    rows: int
    refused_files: Table
    refused_count: int


def rejected_files_path(bronze_path: str) -> str:
    return f"{bronze_path.rstrip('/')}_refused_files"


def ingest_csv(spark: SparkSession, landing: str, bronze_path: str) -> IngestResult:
    """Overwrite bronze with the records from all CSV files in the landing directory.

    Fields are parsed by position, so any file with a non-standard header is rejected entirely
    rather than loaded into the wrong columns.
    """
    # List the files to load first, so a file that lands mid-run cannot bypass header validation.
    lines_df = csv_files.read_lines(spark, landing)
    nonstandard_headers_df = csv_files.odd_headers(spark, landing)
    rejected_files, rejected_count = _report_rejected_files(
        nonstandard_headers_df, bronze_path
    )
    records_df = parse_csv_lines(
        lines_df.join(nonstandard_headers_df, "file_path", "left_anti")
    )
    bronze = bronze_table(spark, bronze_path)
    return IngestResult(
        bronze, bronze.overwrite(to_bronze(records_df)), rejected_files, rejected_count
    )


def ingest_csv_by_header(
    spark: SparkSession, landing: str, bronze_path: str
) -> IngestResult:
    """Overwrite bronze, matching each file's columns by name and recording each row's source file.

    A file is rejected only if its header is missing a required column.
    """
    lines_df = csv_files.read_lines(spark, landing)
    nonstandard_headers_df = csv_files.odd_headers(spark, landing)
    incomplete_headers_df = nonstandard_headers_df.filter(
        ~has_required_columns(col("header"))
    )
    rejected_files, rejected_count = _report_rejected_files(
        incomplete_headers_df, bronze_path
    )
    records_df = to_bronze(
        parse_lines_by_header(lines_df, nonstandard_headers_df)
    ).select(
        csv_files.source_file_name(col("file_path")).alias("file_name"),
        *BRONZE_SCHEMA.names,
    )
    bronze = bronze_table(spark, bronze_path, records_df.schema)
    return IngestResult(
        bronze, bronze.overwrite(records_df), rejected_files, rejected_count
    )


def _report_rejected_files(
    rejected_df: DataFrame, bronze_path: str
) -> tuple[Table, int]:
    report = Table(
        rejected_df.sparkSession, rejected_files_path(bronze_path), rejected_df.schema
    )
    if count := report.overwrite(rejected_df):
        log.warning("Refused %d file(s) for their header; see %s.", count, report.path)
    return report, count


def ingest_with_quarantine(
    numbered_lines_df: DataFrame, bronze_path: str, quarantine_path: str
) -> Table:
    """Overwrite bronze like :func:`ingest_csv`; return the quarantine table of rejected lines."""
    spark = numbered_lines_df.sparkSession
    is_rejected = col("reason").isNotNull()
    validated_df = validate_lines(numbered_lines_df)
    with Workspace(spark, "diagnosis") as workspace:
        rejected_text = when(is_rejected, col("line_text"))
        lines_df = workspace.store(validated_df.withColumn("line_text", rejected_text))
        bronze_table(spark, bronze_path).overwrite(lines_df.filter(~is_rejected))
        rejected_df = lines_df.filter(is_rejected).select(
            "file_name", "line_no", "reason", "line_text"
        )
        quarantine = Table(spark, quarantine_path, rejected_df.schema)
        log.info(
            "Quarantined %d line(s) in %s.",
            quarantine.overwrite(rejected_df),
            quarantine_path,
        )
    return quarantine


def load_with_quality_gate(
    raw_df: DataFrame,
    silver_path: str,
    holding_path: str,
    max_rejected_share: float = MAX_REJECTED_SHARE,
) -> DataFrame:
    """Build silver from the daily loads that pass the quality gate; return the validation results.

    A failed load goes to the holding table in full, since its valid rows are also suspect.
    """
    spark = raw_df.sparkSession
    validation_df = Workspace(spark, "gate").store(
        validate_daily_loads(raw_df, max_rejected_share)
    )
    failed_days_df = validation_df.filter(~col("passed"))
    dated_df = raw_df.withColumn("landed_date", utc_date("landed_at"))
    silver_table(spark, silver_path).overwrite(
        raw_to_silver(dated_df.join(failed_days_df, "landed_date", "left_anti"))
    )
    holding_table = Table(spark, holding_path, dated_df.schema, "landed_date")
    if held_count := holding_table.overwrite(
        dated_df.join(failed_days_df, "landed_date", "left_semi")
    ):
        log.warning(
            "Held back %d row(s) of failed days in %s.", held_count, holding_path
        )
    return validation_df


def load_batch_and_live_feeds(
    raw_df: DataFrame, messages_df: DataFrame, silver_path: str
) -> Table:
    """Overwrite silver with the batch feed plus any live transactions missing from that feed."""
    unified_df = unify_feeds(raw_to_silver(raw_df), get_valid_messages(messages_df))
    silver = silver_table(raw_df.sparkSession, silver_path, unified_df.schema)
    silver.overwrite(unified_df)
    return silver


def publish_transactions(transactions_df: DataFrame, topic: Topic) -> int:
    """Publish each row to the topic as a JSON message and return the number sent."""
    sent_count = send_messages(encode_messages(transactions_df), topic)
    log.info("Sent %d message(s) to %s.", sent_count, topic)
    return sent_count
