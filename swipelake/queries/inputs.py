"""Shared query input loaders and their equivalent SQL fragments."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators.disputes import with_labels
from swipelake.operators.layers import card_daily_features, raw_to_silver
from swipelake.operators.messages import get_valid_messages
from swipelake.sources.archive import read_feed
from swipelake.sources.csv_files import restore_files
from swipelake.sources.tables import Table, silver_table
from swipelake.workspace import Workspace


def load_silver_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Load the cleaned batch feed, including each row's ``landed_at``."""
    return raw_to_silver(read_feed(spark, archive, "raw_transactions"))


def load_live_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Load the cleaned live feed, including each message's timestamp, partition and offset."""
    return get_valid_messages(read_feed(spark, archive, "topic_messages"))


def load_gold_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily card features from the batch feed."""
    return card_daily_features(load_silver_rows(spark, archive))


def load_labelled_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Load the cleaned batch feed with dispute and fraud labels from all chargebacks."""
    return with_labels(
        load_silver_rows(spark, archive), read_feed(spark, archive, "chargebacks")
    )


def write_silver_table(workspace: Workspace, archive: str) -> Table:
    """Write the cleaned batch feed to a date-partitioned silver table and return the table."""
    silver = silver_table(workspace.spark, workspace.path("silver"))
    silver.overwrite(load_silver_rows(workspace.spark, archive))
    return silver


def restore_landing_folder(workspace: Workspace, archive: str) -> str:
    """Restore the original CSV files from the archive to a landing folder and return its path."""
    landing_dir = workspace.path("landing")
    restore_files(read_feed(workspace.spark, archive, "raw_csv_lines"), landing_dir)
    return landing_dir


def utc_sql(expr: str) -> str:
    """Build SQL to convert a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({expr}))"


def is_nan_sql(expr: str) -> str:
    """Build a SQL NaN check. DuckDB folds ``isnan`` to false if Parquet statistics omit NaNs."""
    return f"({expr}::VARCHAR LIKE '%nan')"


def event_time_sql(expr: str) -> str:
    """Build SQL to parse an ISO-8601 string as a UTC timestamp, or null if it is invalid."""
    date_pattern = r"\d{4}-\d\d-\d\d"
    datetime_pattern = date_pattern + r"[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    trimmed = f"trim({expr}, ' ')"
    return utc_sql(rf"""try_cast(CASE
        WHEN regexp_full_match({trimmed}, '{date_pattern}') THEN {trimmed} || 'T00:00:00Z'
        WHEN regexp_full_match({trimmed}, '{datetime_pattern}') THEN {trimmed} || 'Z'
        WHEN regexp_full_match({trimmed}, '{datetime_pattern}(Z|[+-]\d\d:\d\d)') THEN {trimmed}
    END AS TIMESTAMPTZ)""")


def silver_sql(source: str) -> str:
    """Build SQL to derive silver rows from a relation with the transaction columns."""
    return f"""
    SELECT *, event_time_utc_ts::DATE AS transaction_date,
           hour(event_time_utc_ts)::INT AS transaction_hour,
           CASE WHEN risk_score >= 0.8 THEN 'HIGH' WHEN risk_score >= 0.4 THEN 'MEDIUM'
                ELSE 'LOW' END AS risk_level
    FROM (SELECT *, {event_time_sql("event_time_utc")} AS event_time_utc_ts FROM {source})
    WHERE {BRONZE_FILTER_SQL} AND amount > 0"""


def gold_sql(source: str) -> str:
    """Build SQL to aggregate a relation of silver rows into gold rows."""
    return f"""
    SELECT *, (high_risk_ratio >= 0.3)::INT AS is_card_high_risk_day,
           coalesce(max_risk_score >= 0.9, false)::INT AS has_extreme_risk
    FROM (
        SELECT card_id, transaction_date, count(*) AS tx_count, sum(amount) AS total_amount,
               max(amount) AS max_amount, avg(amount) AS avg_amount,
               avg(risk_score) AS avg_risk_score, {FLAGGED_COUNT_SQL} AS high_risk_tx_count,
               max(risk_score) AS max_risk_score, {FLAGGED_RATIO_SQL} AS high_risk_ratio
        FROM {source} GROUP BY card_id, transaction_date
    )"""


def _json_number_sql(field: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(body ->> '$.{field}' AS DOUBLE) END AS {field}"""


def _csv_number_sql(column: str) -> str:
    cell_expr = f"cells[list_position(names, '{column}')]"
    pattern = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"
    return f"try_cast(regexp_extract({cell_expr}, '{pattern}') AS DOUBLE) AS {column}"


PAYMENT_COLUMNS_SQL = """transaction_id, card_id, customer_id, merchant, amount, currency, country,
       channel, event_time_utc"""
TRANSACTION_COLUMNS_SQL = f"{PAYMENT_COLUMNS_SQL}, is_high_risk, risk_score"
BRONZE_COLUMNS_SQL = f"{TRANSACTION_COLUMNS_SQL}, event_time_utc_ts"
SILVER_COLUMNS_SQL = (
    f"{BRONZE_COLUMNS_SQL}, transaction_date, transaction_hour, risk_level"
)

BRONZE_FILTER_SQL = f"""transaction_id IS NOT NULL AND card_id IS NOT NULL
      AND NOT {is_nan_sql("amount")} AND event_time_utc_ts IS NOT NULL"""
FLAGGED_COUNT_SQL = "count(*) FILTER (is_high_risk = 1)"
FLAGGED_RATIO_SQL = (
    f"((2000 * {FLAGGED_COUNT_SQL} + count(*)) // (2 * count(*))) / 1000"
)

SILVER_CTE = f"silver AS ({silver_sql('raw_transactions')})"
GOLD_CTE = f"{SILVER_CTE}, gold AS ({gold_sql('silver')})"

LABELLED_CTE = f"""{SILVER_CTE},
labelled AS (
    SELECT *,
           EXISTS (FROM chargebacks c WHERE c.transaction_id = s.transaction_id) AS is_disputed,
           EXISTS (FROM chargebacks c
                   WHERE c.transaction_id = s.transaction_id AND reason = 'FRAUD') AS is_fraud
    FROM silver s
)"""

DECODED_MESSAGES_CTE = f"""
bodies AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END AS body
    FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)
),
decoded AS (
    SELECT msg_partition, msg_offset, {utc_sql("msg_time")} AS msg_time, msg_value, body,
           body ->> '$.transaction_id' AS transaction_id, body ->> '$.card_id' AS card_id,
           body ->> '$.customer_id' AS customer_id, body ->> '$.merchant' AS merchant,
           body ->> '$.currency' AS currency, body ->> '$.country' AS country,
           body ->> '$.channel' AS channel, body ->> '$.event_time_utc' AS event_time_utc,
           {_json_number_sql("amount")}, {_json_number_sql("risk_score")},
           CASE WHEN json_type(body, '$.is_high_risk') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.is_high_risk' AS INT) END AS is_high_risk
    FROM bodies
)"""
LIVE_CTE = f"{DECODED_MESSAGES_CTE}, live AS ({silver_sql('decoded')})"

CSV_CELLS_CTE = r"""
cells AS (
    SELECT *, [
        nullif(CASE WHEN cell LIKE '"%'
                    THEN replace(regexp_replace(cell, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                    ELSE cell END, '')
        FOR cell IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
    ] AS cells
    FROM raw_csv_lines
)"""

CSV_RECORDS_CTE = f"""{CSV_CELLS_CTE},
named_cells AS (
    SELECT l.*, coalesce(h.cells, []) AS names
    FROM cells l LEFT JOIN cells h ON h.file_name = l.file_name AND h.line_no = 1
),
records AS (
    SELECT file_name, line_no, line_text,
           names = regexp_extract_all('{TRANSACTION_COLUMNS_SQL}', '[a-z_]+') AS has_standard_header,
           cells[list_position(names, 'transaction_id')] AS transaction_id,
           cells[list_position(names, 'card_id')] AS card_id,
           cells[list_position(names, 'customer_id')] AS customer_id,
           cells[list_position(names, 'merchant')] AS merchant,
           {_csv_number_sql("amount")},
           cells[list_position(names, 'currency')] AS currency,
           cells[list_position(names, 'country')] AS country,
           cells[list_position(names, 'channel')] AS channel,
           cells[list_position(names, 'event_time_utc')] AS event_time_utc,
           try_cast(regexp_extract(cells[list_position(names, 'is_high_risk')], '^[+-]?[0-9]+$')
                    AS INT) AS is_high_risk,
           {_csv_number_sql("risk_score")}
    FROM named_cells
),
timed_records AS (SELECT *, {event_time_sql("event_time_utc")} AS event_time_utc_ts FROM records)"""
