"""Schemas for the feeds and the bronze, silver and gold tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the base fields followed by the given nullable columns."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


PAYMENT_SCHEMA = build_schema(
    transaction_id=StringType(),
    card_id=StringType(),
    customer_id=StringType(),
    merchant=StringType(),
    amount=DoubleType(),
    currency=StringType(),
    country=StringType(),
    channel=StringType(),
    event_time_utc=StringType(),
)

TRANSACTION_SCHEMA = build_schema(
    *PAYMENT_SCHEMA, is_high_risk=IntegerType(), risk_score=DoubleType()
)

BRONZE_SCHEMA = build_schema(*TRANSACTION_SCHEMA, event_time_utc_ts=TimestampType())

SILVER_SCHEMA = build_schema(
    *BRONZE_SCHEMA,
    transaction_date=DateType(),
    transaction_hour=IntegerType(),
    risk_level=StringType(),
)

GOLD_SCHEMA = build_schema(
    card_id=StringType(),
    transaction_date=DateType(),
    tx_count=LongType(),
    total_amount=DoubleType(),
    max_amount=DoubleType(),
    avg_amount=DoubleType(),
    avg_risk_score=DoubleType(),
    high_risk_tx_count=LongType(),
    max_risk_score=DoubleType(),
    high_risk_ratio=DoubleType(),
    is_card_high_risk_day=IntegerType(),
    has_extreme_risk=IntegerType(),
)

POSITION_SCHEMA = build_schema(msg_partition=LongType(), msg_offset=LongType())

MESSAGE_SCHEMA = build_schema(
    *POSITION_SCHEMA,
    msg_topic=StringType(),
    msg_time=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

CARD_DAY_KEYS = ["card_id", "transaction_date"]
MESSAGE_ORDER_COLUMNS = ["msg_time", *POSITION_SCHEMA.names]

# The columns that identify a transaction in per-transaction feature and alert tables.
TRANSACTION_SUMMARY_COLUMNS = [
    "transaction_id",
    "card_id",
    "event_time_utc_ts",
    "amount",
]
