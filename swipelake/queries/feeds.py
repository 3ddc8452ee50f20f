"""Queries that score, filter, export, publish and decode transactions without cleaning them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipelake.operators.layers import filter_high_risk, score_transactions
from swipelake.operators.messages import decode_messages
from swipelake.plans.ingest import publish_transactions
from swipelake.queries.inputs import (
    DECODED_MESSAGES_CTE,
    PAYMENT_COLUMNS_SQL,
    TRANSACTION_COLUMNS_SQL,
    is_nan_sql,
)
from swipelake.schemas import POSITION_SCHEMA, TRANSACTION_SCHEMA
from swipelake.sources.archive import read_feed
from swipelake.sources.csv_files import export_transactions, read_export
from swipelake.sources.topics import FolderTopic
from swipelake.workspace import Workspace


def risk_score_rules(spark: SparkSession, archive: str) -> DataFrame:
    """Add a rule-based risk score and high-risk flag to each unscored transaction."""
    unscored_df = read_feed(spark, archive, "unscored_transactions")
    return score_transactions(unscored_df).select(*TRANSACTION_SCHEMA.names)


RISK_SCORE_RULES_SQL = f"""
SELECT {PAYMENT_COLUMNS_SQL}, (tenths = 10)::INT AS is_high_risk, tenths / 10 AS risk_score
FROM (
    SELECT *, least(10, if(amount > 1000 AND NOT {is_nan_sql("amount")}, 4, 0)
                        + if(country = 'US', 0, 3) + if(channel = 'ONLINE', 2, 0)
                        + if(anomaly_draw < 0.1, 3, 0)) AS tenths
    FROM unscored_transactions
)
"""


def high_risk_transactions(spark: SparkSession, archive: str) -> DataFrame:
    """Apply the alert stream's high-risk filter to the batch feed to backfill alerts."""
    return filter_high_risk(read_feed(spark, archive, "raw_transactions")).select(
        *TRANSACTION_SCHEMA.names
    )


HIGH_RISK_TRANSACTIONS_SQL = f"""
SELECT {TRANSACTION_COLUMNS_SQL} FROM raw_transactions WHERE is_high_risk = 1
"""


def export_raw_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Export the batch feed to CSV files and read them back."""
    export_dir = Workspace(spark, "export").path("csv")
    export_transactions(read_feed(spark, archive, "raw_transactions"), export_dir)
    return read_export(spark, export_dir)


EXPORT_RAW_CSV_SQL = f"""
SELECT nullif(transaction_id, '') AS transaction_id, nullif(card_id, '') AS card_id,
       nullif(customer_id, '') AS customer_id, nullif(merchant, '') AS merchant,
       if({is_nan_sql("amount")}, NULL, amount) AS amount, nullif(currency, '') AS currency,
       nullif(country, '') AS country, nullif(channel, '') AS channel,
       nullif(event_time_utc, '') AS event_time_utc, is_high_risk,
       if({is_nan_sql("risk_score")}, NULL, risk_score) AS risk_score
FROM raw_transactions
"""


def publish_transaction_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the batch feed to a topic and return each message as text and decoded fields."""
    topic = FolderTopic(Workspace(spark, "publish").path("topic"))
    publish_transactions(read_feed(spark, archive, "raw_transactions"), topic)
    return decode_messages(topic.read(spark)).select(
        "msg_topic",
        "msg_key",
        col("msg_value").cast("string"),
        *TRANSACTION_SCHEMA.names,
    )


def parse_message_envelopes(spark: SparkSession, archive: str) -> DataFrame:
    """Parse each stored message into typed transaction columns, all null if it is malformed."""
    messages_df = read_feed(spark, archive, "topic_messages")
    return decode_messages(messages_df).select(
        *POSITION_SCHEMA.names, *TRANSACTION_SCHEMA.names
    )


PARSE_MESSAGE_ENVELOPES_SQL = f"""
WITH {DECODED_MESSAGES_CTE} SELECT msg_partition, msg_offset, {TRANSACTION_COLUMNS_SQL} FROM decoded
"""
