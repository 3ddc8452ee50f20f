"""Queries that load the bronze, silver and gold tables."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators.changes import deduplicate_transactions
from swipelake.operators.layers import raw_to_silver, to_bronze
from swipelake.plans import exports, ingest, medallion
from swipelake.queries.inputs import (
    BRONZE_COLUMNS_SQL,
    BRONZE_FILTER_SQL,
    CSV_RECORDS_CTE,
    GOLD_CTE,
    LIVE_CTE,
    SILVER_COLUMNS_SQL,
    SILVER_CTE,
    event_time_sql,
    gold_sql,
    is_nan_sql,
    restore_landing_folder,
    load_silver_rows,
    silver_sql,
    write_silver_table,
    utc_sql,
)
from swipelake.schemas import BRONZE_SCHEMA
from swipelake.sources.archive import read_feed
from swipelake.sources.tables import bronze_table, gold_table, silver_table
from swipelake.workspace import Workspace


def bronze_ingest(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the landed CSV files that have the standard header and return the bronze table."""
    workspace = Workspace(spark, "bronze")
    result = ingest.ingest_csv(
        spark, restore_landing_folder(workspace, archive), workspace.path("bronze")
    )
    return result.bronze.read()


BRONZE_INGEST_SQL = f"""
WITH {CSV_RECORDS_CTE}
SELECT {BRONZE_COLUMNS_SQL} FROM timed_records WHERE has_standard_header AND {BRONZE_FILTER_SQL}
"""


def csv_ingest_by_header(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the landed CSV files, mapping columns by header name, and return the bronze table."""
    workspace = Workspace(spark, "bronze")
    landing_dir = restore_landing_folder(workspace, archive)
    return ingest.ingest_csv_by_header(
        spark, landing_dir, workspace.path("bronze")
    ).bronze.read()


CSV_INGEST_BY_HEADER_SQL = f"""
WITH {CSV_RECORDS_CTE}
SELECT file_name, {BRONZE_COLUMNS_SQL} FROM timed_records WHERE line_no > 1 AND {BRONZE_FILTER_SQL}
"""


def bronze_quarantine(spark: SparkSession, archive: str) -> DataFrame:
    """Load bronze and return the quarantined CSV lines with their rejection reasons."""
    workspace = Workspace(spark, "quarantine")
    lines = read_feed(spark, archive, "raw_csv_lines")
    quarantine = ingest.ingest_with_quarantine(
        lines, workspace.path("bronze"), workspace.path("quarantine")
    )
    return quarantine.read()


BRONZE_QUARANTINE_SQL = f"""
WITH {CSV_RECORDS_CTE}
SELECT file_name, line_no,
       CASE WHEN has_standard_header IS NOT TRUE THEN 'BAD_HEADER'
            WHEN line_no = 1 THEN NULL
            WHEN transaction_id IS NULL THEN 'NO_TRANSACTION_ID'
            WHEN card_id IS NULL THEN 'NO_CARD_ID'
            WHEN amount IS NULL OR isnan(amount) THEN 'BAD_AMOUNT'
            WHEN event_time_utc_ts IS NULL THEN 'BAD_TIME' END AS reason,
       line_text
FROM timed_records WHERE line_text <> '' AND reason IS NOT NULL
"""


def bronze_transactions(spark: SparkSession, archive: str) -> DataFrame:
    """Return bronze rows from the typed batch feed, which needs no CSV parsing."""
    return to_bronze(read_feed(spark, archive, "raw_transactions")).select(
        *BRONZE_SCHEMA.names
    )


BRONZE_TRANSACTIONS_SQL = f"""
SELECT {BRONZE_COLUMNS_SQL}
FROM (SELECT *, {event_time_sql("event_time_utc")} AS event_time_utc_ts FROM raw_transactions)
WHERE {BRONZE_FILTER_SQL}
"""


def silver_transform(spark: SparkSession, archive: str) -> DataFrame:
    """Write the batch feed to bronze, build silver from that table, and return silver."""
    lake = medallion.Lake.under(Workspace(spark, "silver").path("lake"))
    bronze_table(spark, lake.bronze).overwrite(bronze_transactions(spark, archive))
    medallion.build_silver(spark, lake.bronze, lake.silver)
    return silver_table(spark, lake.silver).read()


SILVER_TRANSFORM_SQL = f"WITH {SILVER_CTE} SELECT {SILVER_COLUMNS_SQL} FROM silver"


def silver_deduplicate(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate silver, returning each transaction's latest record and occurrence count."""
    return deduplicate_transactions(load_silver_rows(spark, archive))


SILVER_DEDUPLICATE_SQL = f"""
WITH {SILVER_CTE}
SELECT {SILVER_COLUMNS_SQL}, {utc_sql("landed_at")} AS landed_at,
       count(*) OVER (PARTITION BY transaction_id) AS copies
FROM silver
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY landed_at DESC, amount DESC, card_id DESC, customer_id DESC NULLS LAST,
             merchant DESC NULLS LAST, currency DESC NULLS LAST, country DESC NULLS LAST,
             channel DESC NULLS LAST, event_time_utc DESC, is_high_risk DESC NULLS LAST,
             risk_score DESC NULLS LAST)
"""


def silver_unify_feeds(spark: SparkSession, archive: str) -> DataFrame:
    """Write and return a silver table combining the batch feed with live-only transactions."""
    silver = ingest.load_batch_and_live_feeds(
        read_feed(spark, archive, "raw_transactions"),
        read_feed(spark, archive, "topic_messages"),
        Workspace(spark, "unified").path("silver"),
    )
    return silver.read()


SILVER_UNIFY_FEEDS_SQL = f"""
WITH {SILVER_CTE}, {LIVE_CTE}
SELECT {SILVER_COLUMNS_SQL}, 'BATCH' AS feed FROM silver
UNION ALL
SELECT {SILVER_COLUMNS_SQL}, 'LIVE' FROM live ANTI JOIN silver USING (transaction_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id ORDER BY msg_time, msg_partition, msg_offset)
"""


def silver_amounts_in_usd(spark: SparkSession, archive: str) -> DataFrame:
    """Write and return the multi-currency feed as silver, with amounts converted to USD."""
    silver = raw_to_silver(read_feed(spark, archive, "multi_currency_transactions"))
    rates = read_feed(spark, archive, "exchange_rates")
    output_path = Workspace(spark, "usd").path("usd")
    return exports.convert_to_usd(silver, rates, output_path).table.read()


SILVER_AMOUNTS_IN_USD_SQL = f"""
WITH rates AS (
    SELECT currency, rate_date, usd_per_unit AS rate FROM exchange_rates
    WHERE currency <> 'USD' AND rate > 0 AND rate < 'inf' AND NOT {is_nan_sql("rate")}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY currency, rate_date ORDER BY published_at DESC, rate_id DESC)
),
dated AS (
    SELECT *, (SELECT max(r.rate_date) FROM rates r
               WHERE r.currency = s.currency AND r.rate_date <= s.transaction_date) AS rate_date
    FROM ({silver_sql("multi_currency_transactions")}) s
)
SELECT {SILVER_COLUMNS_SQL}, rate_date, if(currency = 'USD', 1, rate) AS usd_per_unit,
       amount * usd_per_unit AS amount_usd
FROM dated LEFT JOIN rates USING (currency, rate_date)
"""


def silver_tokenised_export(
    spark: SparkSession, archive: str, secret: str = "example-secret"
) -> DataFrame:
    """Write silver and return an export with the three ID columns replaced by keyed tokens."""
    workspace = Workspace(spark, "tokenised")
    silver = write_silver_table(workspace, archive)
    return exports.export_tokenised(
        spark, silver.path, workspace.path("export"), secret
    ).read()


def gold_card_daily_features(spark: SparkSession, archive: str) -> DataFrame:
    """Write the batch feed to silver, build the daily card features from it, and return gold."""
    workspace = Workspace(spark, "gold")
    medallion.build_gold(
        spark, write_silver_table(workspace, archive).path, workspace.path("gold")
    )
    return gold_table(spark, workspace.path("gold")).read()


GOLD_CARD_DAILY_FEATURES_SQL = f"WITH {GOLD_CTE} FROM gold"


def medallion_full_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Rebuild all three layers from the landed CSV files and return gold."""
    workspace = Workspace(spark, "refresh")
    lake = medallion.Lake.under(workspace.path("lake"))
    medallion.refresh_lake(spark, restore_landing_folder(workspace, archive), lake)
    return gold_table(spark, lake.gold).read()


MEDALLION_FULL_REFRESH_SQL = f"""
WITH {CSV_RECORDS_CTE}, silver AS ({silver_sql("records WHERE has_standard_header")})
{gold_sql("silver")}
"""
