"""Readers for the archive, a folder with one Parquet table per feed, named ``<feed>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, TimestampType

from swipelake.schemas import (
    MESSAGE_SCHEMA,
    PAYMENT_SCHEMA,
    TRANSACTION_SCHEMA,
    build_schema,
)
from swipelake.sources.tables import stream_parquet

FEED_SCHEMAS = {
    "raw_transactions": build_schema(*TRANSACTION_SCHEMA, landed_at=TimestampType()),
    "raw_csv_lines": build_schema(
        file_name=StringType(),
        line_no=LongType(),
        line_text=StringType(),
        landed_at=TimestampType(),
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "unscored_transactions": build_schema(*PAYMENT_SCHEMA, anomaly_draw=DoubleType()),
    "transaction_corrections": build_schema(
        *TRANSACTION_SCHEMA,
        correction_id=LongType(),
        changed_at=TimestampType(),
        change_type=StringType(),
    ),
    "chargebacks": build_schema(
        chargeback_id=LongType(),
        transaction_id=StringType(),
        card_id=StringType(),
        reported_at=TimestampType(),
        reason=StringType(),
        disputed_amount=DoubleType(),
        remark=StringType(),
    ),
    "card_updates": build_schema(
        update_id=LongType(),
        card_id=StringType(),
        changed_at=TimestampType(),
        customer_id=StringType(),
        home_country=StringType(),
        credit_limit=DoubleType(),
        card_status=StringType(),
    ),
    "merchants": build_schema(
        merchant=StringType(), category=StringType(), merchant_country=StringType()
    ),
    "multi_currency_transactions": build_schema(
        *TRANSACTION_SCHEMA, landed_at=TimestampType()
    ),
    "exchange_rates": build_schema(
        rate_id=LongType(),
        currency=StringType(),
        rate_date=DateType(),
        usd_per_unit=DoubleType(),
        published_at=TimestampType(),
    ),
}


def feed_path(archive: str, feed: str) -> str:
    return f"{archive.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, archive: str, feed: str) -> DataFrame:
    """Read an archived feed, using an explicit schema to avoid a schema inference job."""
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(feed_path(archive, feed))


def stream_feed(spark: SparkSession, archive: str, feed: str) -> DataFrame:
    """Read an archived feed as a streaming DataFrame."""
    return stream_parquet(spark, feed_path(archive, feed), FEED_SCHEMAS[feed])
