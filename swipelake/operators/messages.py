"""Encode transactions as topic messages and decode them, in both batch and streaming jobs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct, when, zeroifnull

from swipelake.functions.cleaning import has_event_time, has_keys, has_positive_amount
from swipelake.functions.json_messages import (
    encode_transaction,
    extract_transaction,
    may_be_flagged,
    parse_envelope,
)
from swipelake.functions.times import seconds_between
from swipelake.operators.common import with_column_once
from swipelake.operators.layers import filter_high_risk, raw_to_silver, with_event_time
from swipelake.schemas import MESSAGE_ORDER_COLUMNS


def encode_messages(transactions: DataFrame) -> DataFrame:
    """Serialize each transaction to a ``msg_value``."""
    return transactions.select(encode_transaction().alias("msg_value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the transaction columns and ``is_readable``, which is true for JSON object payloads.

    Malformed messages never fail the job: an unreadable payload decodes to all nulls, and a field
    of the wrong type sets only its own column to null.
    """
    parsed = with_column_once(messages, "frame", parse_envelope(col("msg_value")))
    return with_column_once(
        parsed, "decoded", extract_transaction(col("frame"))
    ).select(
        *messages.columns, "decoded.*", col("decoded").isNotNull().alias("is_readable")
    )


def get_alert_messages(messages: DataFrame) -> DataFrame:
    """Return the decoded messages that the producer flagged as high risk."""
    return filter_high_risk(
        decode_messages(messages.filter(may_be_flagged(col("msg_value"))))
    )


def get_valid_messages(messages: DataFrame) -> DataFrame:
    """Return messages that pass the cleaning rules as silver rows with broker time and position."""
    decoded = decode_messages(messages.select(*MESSAGE_ORDER_COLUMNS, "msg_value"))
    return raw_to_silver(decoded.drop("msg_value", "is_readable"))


def get_on_time_messages(messages: DataFrame, max_delay: timedelta) -> DataFrame:
    """Return valid messages that reached the broker at most ``max_delay`` after their event time."""
    delay_seconds = seconds_between("event_time_utc_ts", "msg_time")
    return get_valid_messages(messages).filter(
        delay_seconds <= max_delay.total_seconds()
    )


def first_message_agg(valid_df: DataFrame) -> Column:
    """Build an aggregate that selects a transaction's earliest message at the broker as a struct."""
    value_cols = [
        name
        for name in valid_df.columns
        if name not in (*MESSAGE_ORDER_COLUMNS, "transaction_id")
    ]
    return F.min(
        when(col("msg_time").isNotNull(), struct(*MESSAGE_ORDER_COLUMNS, *value_cols))
    )


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Decode messages and add ``reason``, the first failed validation check, or null if valid."""
    reason = (
        when(zeroifnull(length("msg_value")) == 0, "EMPTY")
        .when(~col("is_readable"), "MALFORMED")
        .when(~has_keys(), "MISSING_KEY")
        .when(~has_positive_amount(), "BAD_AMOUNT")
        .when(~has_event_time(), "BAD_TIME")
    )
    return with_event_time(decode_messages(messages)).withColumn("reason", reason)
