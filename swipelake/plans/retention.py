"""Archive expired transactions from bronze and silver while retaining their gold aggregates."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from swipelake.functions import risk
from swipelake.functions.times import start_of_day, utc_date
from swipelake.operators.common import union_by_name
from swipelake.plans.medallion import Lake, build_gold, close_dates_before
from swipelake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, build_schema
from swipelake.sources.filesystem import Location
from swipelake.sources.tables import (
    Table,
    bronze_table,
    empty_dataframe,
    gold_table,
    silver_table,
)

_ARCHIVE_SCHEMAS = {
    "bronze": build_schema(*BRONZE_SCHEMA, SILVER_SCHEMA["transaction_date"]),
    "silver": SILVER_SCHEMA,
}


def apply_retention(
    spark: SparkSession, lake: Lake, archive_path: str, cutoff: date
) -> None:
    """Move bronze and silver rows dated before ``cutoff`` to the archive, then refresh gold.

    Each move writes to its own directory, ``<archive_path>/<layer>/move=<id>``, as part of the live
    table's rewrite. An interrupted move is therefore completed by the next job, and later moves
    append to the archive.
    """
    close_dates_before(spark, lake.gold, cutoff)

    def prepare_archive_write(layer: str, df: DataFrame) -> tuple[DataFrame, Table]:
        return df, silver_table(
            spark, f"{archive_path}/{layer}/move={uuid.uuid4()}", df.schema
        )

    bronze = bronze_table(spark, lake.bronze).open_for_maintenance()
    is_expired = col("event_time_utc_ts") < start_of_day(cutoff)
    expired_df = _with_transaction_date(bronze.read().filter(is_expired))
    if not expired_df.isEmpty():
        affected_partitions = (
            bronze.partitions_of(expired_df) if bronze.partition_by else None
        )
        df = (
            bronze.read_partitions(affected_partitions)
            if affected_partitions
            else bronze.read()
        )
        bronze.rewrite(
            df.filter(~is_expired),
            affected_partitions,
            handed_over=prepare_archive_write("bronze", expired_df),
        )

    silver = silver_table(spark, lake.silver)
    silver.recover()
    dates = [day for day in silver.partitions() if day < str(cutoff)]
    if dates := silver.partitions_of(silver.read_partitions(dates)):
        silver = silver.open_for_maintenance(dates)
        expired_df = silver.read_partitions(dates)
        silver.rewrite(
            expired_df.limit(0),
            dates,
            handed_over=prepare_archive_write("silver", expired_df),
        )
    build_gold(spark, lake.silver, lake.gold)


def read_archived(spark: SparkSession, archive_path: str, layer: str) -> DataFrame:
    """Read the archived ``bronze`` or ``silver`` rows. Filtering on the date prunes partitions."""
    schema = _ARCHIVE_SCHEMAS[layer]
    layer_dir = Location(spark, archive_path) / layer
    if not layer_dir.exists():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(layer_dir.path).select(*schema.names)


def summarise_storage(spark: SparkSession, lake: Lake, archive_path: str) -> DataFrame:
    """Return the current row count, spend and high-risk count by ``layer``, ``store`` and date."""
    transaction_dfs = {
        ("bronze", "LIVE"): _with_transaction_date(
            bronze_table(spark, lake.bronze).read()
        ),
        ("silver", "LIVE"): silver_table(spark, lake.silver).read(),
        **{
            (layer, "ARCHIVE"): read_archived(spark, archive_path, layer)
            for layer in _ARCHIVE_SCHEMAS
        },
    }
    high_risk_flag = risk.indicator(risk.is_flagged())
    measures = {"total_amount": col("amount"), "high_risk_tx_count": high_risk_flag}
    store_dfs = {key: df.withColumns(measures) for key, df in transaction_dfs.items()}
    store_dfs["gold", "LIVE"] = gold_table(spark, lake.gold).read()
    labelled_df = union_by_name(
        df.withColumns({"layer": lit(layer), "store": lit(store)})
        for (layer, store), df in store_dfs.items()
    )
    return labelled_df.groupBy("layer", "store", "transaction_date").agg(
        count("*").alias("row_count"), *(F.sum(name).alias(name) for name in measures)
    )


def _with_transaction_date(bronze_df: DataFrame) -> DataFrame:
    return bronze_df.withColumn("transaction_date", utc_date("event_time_utc_ts"))
