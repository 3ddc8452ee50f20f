"""Builders for small inputs. All cards, customers and merchants here are made up for the tests."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipelake.operators.layers import raw_to_silver
from swipelake.schemas import TRANSACTION_SCHEMA
from swipelake.sources.archive import FEED_SCHEMAS, feed_path

START = datetime(2024, 3, 1, tzinfo=UTC)
NAN = float("nan")


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-03-01 00:00 UTC."""
    return START + timedelta(**offset)


def make_transaction(
    transaction_id: str | None = "T1", when: datetime = START, **overrides
) -> dict:
    """Build a low-risk transaction with default values, applying any field overrides."""
    return {
        "transaction_id": transaction_id,
        "card_id": "C1",
        "customer_id": "U1",
        "merchant": "Corner Shop",
        "amount": 10.0,
        "currency": "USD",
        "country": "US",
        "channel": "POS",
        "event_time_utc": when.isoformat(),
        "is_high_risk": 0,
        "risk_score": 0.0,
        "landed_at": when,
    } | overrides


def make_message(
    offset: int, value: dict | bytes | None, when: datetime = START, partition: int = 0
):
    """Build a broker message whose payload is a JSON-encoded transaction or the given bytes."""
    if isinstance(value, dict):
        value = json.dumps(
            {name: value[name] for name in TRANSACTION_SCHEMA.names}
        ).encode()
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_topic": "transactions",
        "msg_time": when,
        "msg_value": value,
    }


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_feed_df(spark: SparkSession, feed_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the given archive feed. Omitted fields are null."""
    return spark.createDataFrame(
        make_arrow_table(FEED_SCHEMAS[feed_name], rows), FEED_SCHEMAS[feed_name]
    )


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows]), schema
    )


def make_raw_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_feed_df(spark, "raw_transactions", rows)


def silver(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return raw_to_silver(make_raw_df(spark, rows))


def write_archive(directory: Path, **feeds: list[dict]) -> str:
    """Write an archive and return its path. Omitted feeds are written as empty tables."""
    for name, schema in FEED_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, feeds.get(name, [])),
            feed_path(str(directory), name),
        )
    return str(directory)


def list_data_files(directory: Path | str) -> set[Path]:
    """Recursively list the Parquet files in a directory. Each write produces new file names."""
    return set(Path(directory).rglob("*.parquet"))
