"""Data quality checks for the input feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import drift, message_faults, offsets, quality
from swipelake.operators.changes import reconcile_feeds
from swipelake.operators.csv_lines import infer_column_types, find_duplicate_files
from swipelake.plans.ingest import load_with_quality_gate
from swipelake.queries.inputs import (
    BRONZE_FILTER_SQL,
    CSV_CELLS_CTE,
    DECODED_MESSAGES_CTE,
    GOLD_CTE,
    LIVE_CTE,
    SILVER_CTE,
    TRANSACTION_COLUMNS_SQL,
    event_time_sql,
    is_nan_sql,
    load_live_rows,
    load_silver_rows,
    utc_sql,
)
from swipelake.schemas import TRANSACTION_SCHEMA
from swipelake.sources.archive import read_feed
from swipelake.workspace import Workspace


def layer_row_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile the batch feed's transaction counts across layers, from raw to gold."""
    return quality.reconcile_layers(read_feed(spark, archive, "raw_transactions"))


LAYER_ROW_COUNTS_SQL = f"""
WITH {GOLD_CTE},
raw AS (SELECT *, {event_time_sql("event_time_utc")} AS event_time_utc_ts FROM raw_transactions),
contents(step, transactions, amount, flagged) AS (
    SELECT 1, 1, if({is_nan_sql("amount")}, NULL, amount), (is_high_risk = 1)::INT FROM raw
    UNION ALL SELECT 2, 1, amount, (is_high_risk = 1)::INT FROM raw WHERE {BRONZE_FILTER_SQL}
    UNION ALL SELECT 3, 1, amount, (is_high_risk = 1)::INT FROM silver
    UNION ALL SELECT 4, tx_count, total_amount, high_risk_tx_count FROM gold
)
SELECT layer, count(transactions) AS row_count, coalesce(sum(transactions), 0)::BIGINT AS tx_count,
       coalesce(lag(tx_count) OVER (ORDER BY step) - tx_count, 0) AS dropped_count,
       coalesce(sum(amount), 0) AS total_amount,
       coalesce(sum(flagged), 0)::BIGINT AS high_risk_tx_count
FROM (VALUES (1, 'raw'), (2, 'bronze'), (3, 'silver'), (4, 'gold')) layers(step, layer)
LEFT JOIN contents USING (step) GROUP BY step, layer
"""


def raw_column_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile each batch feed column: null and distinct counts, range and most frequent value."""
    raw = read_feed(spark, archive, "raw_transactions")
    return quality.profile_columns(raw.select(*TRANSACTION_SCHEMA.names))


_TEXT_PROFILE = """
SELECT '{0}' AS column_name, count(*) AS row_count, count(*) - count({0}) AS null_count,
       count(DISTINCT {0}) AS distinct_count, count(*) FILTER ({0} = '') AS empty_count,
       max(length({0}))::INT AS max_length,
       (SELECT {0} FROM raw_transactions WHERE {0} IS NOT NULL
        GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1) AS top_value,
       (SELECT count(*) FROM raw_transactions WHERE {0} IS NOT NULL
        GROUP BY {0} ORDER BY count(*) DESC LIMIT 1) AS top_count,
       NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean_value
FROM raw_transactions
"""
_NUMBER_PROFILE = """
SELECT '{0}', count(*), count(*) - count(x), count(DISTINCT x), NULL, NULL, NULL, NULL,
       min(x), max(x), avg(x)
FROM (SELECT if({1}, NULL, {0}::DOUBLE) AS x FROM raw_transactions)
"""
RAW_COLUMN_PROFILE_SQL = "UNION ALL".join(
    (
        _TEXT_PROFILE if field.dataType.typeName() == "string" else _NUMBER_PROFILE
    ).format(field.name, is_nan_sql(field.name))
    for field in TRANSACTION_SCHEMA
)


def csv_infer_column_types(spark: SparkSession, archive: str) -> DataFrame:
    """Infer the column types of each landed CSV file from its values."""
    return infer_column_types(read_feed(spark, archive, "raw_csv_lines"))


CSV_INFER_COLUMN_TYPES_SQL = rf"""
WITH {CSV_CELLS_CTE},
grid AS (
    SELECT file_name, line_no, unnest(cells) AS cell,
           generate_subscripts(cells, 1)::INT AS column_position
    FROM cells WHERE line_text <> ''
),
headings AS (SELECT file_name, column_position, cell AS column_name FROM grid WHERE line_no = 1),
filled AS (
    SELECT *, regexp_full_match(cell, '[+-]?\d+') AS is_whole,
           is_whole AND try_cast(cell AS INT) IS NOT NULL AS is_int,
           is_whole AND try_cast(cell AS BIGINT) IS NOT NULL AS is_bigint,
           regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') AS is_double,
           {event_time_sql("cell")} IS NOT NULL AS is_timestamp
    FROM grid WHERE line_no > 1 AND cell IS NOT NULL
)
SELECT file_name, column_position, column_name, count(cell) AS filled_cells,
       CASE WHEN bool_and(is_int) THEN 'int' WHEN bool_and(is_bigint) THEN 'bigint'
            WHEN bool_and(is_double) THEN 'double' WHEN bool_and(is_timestamp) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM headings LEFT JOIN filled USING (file_name, column_position) GROUP BY ALL
"""


def csv_resent_files(spark: SparkSession, archive: str) -> DataFrame:
    """Find landed files that duplicate an earlier one under a new name, causing double counting."""
    return find_duplicate_files(read_feed(spark, archive, "raw_csv_lines"))


CSV_RESENT_FILES_SQL = f"""
WITH files AS (
    SELECT file_name, {utc_sql("max(landed_at)")} AS landed_at, count(*) AS line_count,
           list((line_no, line_text) ORDER BY line_no) AS content
    FROM raw_csv_lines GROUP BY file_name HAVING line_count > 1
)
SELECT file_name, landed_at, line_count,
       first(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS original_file
FROM files QUALIFY original_file <> file_name
"""


def daily_quality_gate(spark: SparkSession, archive: str) -> DataFrame:
    """Load passing days into silver, quarantine the rest, and return the quality gate results."""
    workspace = Workspace(spark, "gated")
    raw = read_feed(spark, archive, "raw_transactions")
    return load_with_quality_gate(
        raw, workspace.path("silver"), workspace.path("holding")
    )


DAILY_QUALITY_GATE_SQL = f"""
WITH judged AS (
    SELECT *, transaction_id IS NULL OR card_id IS NULL AS no_key,
           amount IS NULL OR {is_nan_sql("amount")} OR amount <= 0 AS no_amount,
           {event_time_sql("event_time_utc")} IS NULL AS no_time
    FROM raw_transactions
)
SELECT {utc_sql("landed_at")}::DATE AS landed_date, count(*) AS row_count,
       count(*) FILTER (no_key) AS missing_key, count(*) FILTER (no_amount) AS bad_amount,
       count(*) FILTER (no_time) AS bad_time,
       count(*) FILTER (no_key OR no_amount OR no_time) AS rejected,
       count(*) FILTER (risk_score < 0 OR risk_score > 1) AS bad_score,
       count(*) FILTER (is_high_risk NOT IN (0, 1)) AS bad_flag,
       count(*) FILTER (channel NOT IN ('POS', 'ONLINE', 'MOBILE')) AS unknown_channel,
       rejected * 20 <= row_count AS passed
FROM judged GROUP BY landed_date
"""


def risk_score_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Return transactions whose upstream score or flag is missing or violates the risk rule."""
    return quality.audit_scores(load_silver_rows(spark, archive))


RISK_SCORE_AUDIT_SQL = f"""
WITH {SILVER_CTE}
SELECT transaction_id, card_id, risk_score, is_high_risk,
       (if(amount > 1000, 4, 0) + if(country = 'US', 0, 3) + if(channel = 'ONLINE', 2, 0)) / 10
           AS base_score,
       CASE WHEN risk_score IS NULL THEN 'MISSING_SCORE'
            WHEN abs(risk_score - base_score) > 0.001
                 AND abs(risk_score - least(base_score + 0.3, 1)) > 0.001 THEN 'WRONG_SCORE'
            WHEN is_high_risk IS NULL THEN 'MISSING_FLAG'
            WHEN is_high_risk <> (risk_score > 0.97)::INT THEN 'WRONG_FLAG' END AS finding
FROM silver WHERE finding IS NOT NULL
"""


def feed_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Report whether each transaction is in both the batch and live feeds with matching amounts."""
    return reconcile_feeds(
        load_silver_rows(spark, archive), load_live_rows(spark, archive)
    )


FEED_RECONCILIATION_SQL = f"""
WITH {SILVER_CTE}, {LIVE_CTE},
b AS (SELECT transaction_id, count(*) AS n, max(amount) AS amount FROM silver GROUP BY ALL),
l AS (SELECT transaction_id, count(*) AS n, max(amount) AS amount FROM live GROUP BY ALL)
SELECT transaction_id,
       CASE WHEN l.n IS NULL THEN 'BATCH_ONLY' WHEN b.n IS NULL THEN 'LIVE_ONLY'
            WHEN abs(b.amount - l.amount) > 0.005 THEN 'AMOUNT_DIFFERS'
            ELSE 'MATCHED' END AS outcome,
       coalesce(b.n, 0) AS batch_rows, coalesce(l.n, 0) AS live_rows,
       b.amount AS batch_amount, l.amount AS live_amount
FROM b FULL JOIN l USING (transaction_id)
"""


def arrival_lag_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report arrival lag per transaction date, used to size the refresh lookback window."""
    return quality.compute_arrival_lags(load_silver_rows(spark, archive))


ARRIVAL_LAG_REPORT_SQL = f"""
WITH {SILVER_CTE},
lags AS (
    SELECT *, (epoch_us(landed_at) - epoch_us(event_time_utc_ts)) / 1e6 AS delay,
           row_number() OVER (PARTITION BY transaction_date ORDER BY delay) AS place,
           count(*) OVER (PARTITION BY transaction_date) AS size
    FROM silver
)
SELECT transaction_date, count(*) AS tx_count, count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay > 86400) AS late_count,
       coalesce(sum(amount) FILTER (delay > 86400), 0) AS late_amount,
       min(delay) FILTER (100 * place >= 50 * size) AS p50_lag,
       min(delay) FILTER (100 * place >= 99 * size) AS p99_lag,
       max(delay) AS max_lag, {utc_sql("max(landed_at)")} AS last_landed_at
FROM lags GROUP BY transaction_date
"""


def topic_offset_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Report offset gaps and duplicate messages in each partition of the stored topic."""
    return offsets.audit_offsets(read_feed(spark, archive, "topic_messages"))


TOPIC_OFFSET_AUDIT_SQL = """
WITH judged AS (
    SELECT *,
           msg_offset - 1 - lag(msg_offset, 1, msg_offset - 1)
               OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS gap,
           row_number()
               OVER (PARTITION BY msg_value ORDER BY msg_time, msg_partition, msg_offset) AS sending
    FROM topic_messages
)
SELECT msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) FILTER (gap > 0) AS gap_count,
       sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap,
       count(msg_value) FILTER (sending > 1) AS resent_count
FROM judged GROUP BY msg_partition
"""


def message_field_types(spark: SparkSession, archive: str) -> DataFrame:
    """Profile the fields and JSON types in the live feed to detect producer schema drift."""
    return message_faults.profile_field_types(
        read_feed(spark, archive, "topic_messages")
    )


MESSAGE_FIELD_TYPES_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
fields AS (
    SELECT msg_time, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind
    FROM decoded
),
seen AS (
    SELECT field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind LIKE '%BIGINT' THEN 'integer'
                WHEN kind = 'DOUBLE' THEN 'number' ELSE lower(kind) END AS json_type,
           count(*) AS message_count, min(msg_time) AS first_seen_at, max(msg_time) AS last_seen_at
    FROM fields GROUP BY ALL
)
SELECT *,
       CASE WHEN field_name NOT IN regexp_extract_all('{TRANSACTION_COLUMNS_SQL}', '[a-z_]+')
                THEN 'UNKNOWN_FIELD'
            WHEN json_type = 'null'
              OR CASE WHEN field_name = 'is_high_risk' THEN json_type = 'integer'
                      WHEN field_name IN ('amount', 'risk_score')
                          THEN json_type IN ('integer', 'number')
                      ELSE json_type = 'string' END THEN 'EXPECTED'
            ELSE 'WRONG_TYPE' END AS status
FROM seen
"""


def mistyped_message_repair(spark: SparkSession, archive: str) -> DataFrame:
    """Repair and return live transactions whose amount, score or flag has the wrong JSON type."""
    return message_faults.repair_mistyped(read_feed(spark, archive, "topic_messages"))


def _repaired_number_sql(field: str) -> str:
    numeric_text = (
        f"regexp_extract(trim(body ->> '$.{field}', ' '), '^-?[0-9]+([.][0-9]+)?$')"
    )
    return f"if({field} IS NULL, try_cast({numeric_text} AS DOUBLE), NULL)"


MISTYPED_MESSAGE_REPAIR_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
meant AS (
    SELECT *, {_repaired_number_sql("amount")} AS a, {_repaired_number_sql("risk_score")} AS s,
           if(is_high_risk IS NULL, trim(body ->> '$.is_high_risk', ' '), NULL) AS flag,
           CASE WHEN flag IN ('1', '1.0', 'true') THEN 1
                WHEN flag IN ('0', '0.0', 'false') THEN 0 END AS f
    FROM decoded
),
repaired AS (
    SELECT * REPLACE (ifnull(amount, a) AS amount, ifnull(is_high_risk, f) AS is_high_risk,
                      ifnull(risk_score, s) AS risk_score)
    FROM meant
)
SELECT msg_partition, msg_offset, {TRANSACTION_COLUMNS_SQL},
       concat_ws(',', if(a IS NULL, NULL, 'amount'), if(f IS NULL, NULL, 'is_high_risk'),
                 if(s IS NULL, NULL, 'risk_score')) AS repaired_fields
FROM repaired WHERE repaired_fields <> ''
"""


def risk_score_drift(
    spark: SparkSession,
    archive: str,
    baseline_first: date = date(2024, 2, 1),
    baseline_last: date = date(2024, 2, 14),
) -> DataFrame:
    """Measure weekly drift (PSI) in risk level, channel and country against a baseline period."""
    return drift.compute_weekly_psi(
        load_silver_rows(spark, archive), baseline_first, baseline_last
    )


RISK_SCORE_DRIFT_SQL = f"""
WITH {SILVER_CTE},
observed AS (
    SELECT transaction_date, unnest(['risk_level', 'channel', 'country']) AS feature,
           unnest([risk_level, channel, country]) AS bucket
    FROM silver WHERE transaction_date >= '2024-02-01'
),
weeks AS (
    SELECT DISTINCT date_trunc('week', transaction_date)::DATE AS week_start
    FROM observed WHERE transaction_date > '2024-02-14'
),
counts AS (
    SELECT week_start, feature, bucket,
           count(*) FILTER (transaction_date > '2024-02-14') AS recent,
           count(*) FILTER (transaction_date <= '2024-02-14') AS base
    FROM weeks JOIN observed
      ON transaction_date <= '2024-02-14' OR date_trunc('week', transaction_date) = week_start
    GROUP BY ALL
),
shares AS (
    SELECT *, greatest(recent / sum(recent) OVER period, 0.0001) AS p,
           greatest(base / sum(base) OVER period, 0.0001) AS b
    FROM counts WINDOW period AS (PARTITION BY week_start, feature)
    QUALIFY sum(base) OVER period > 0
)
SELECT week_start, feature, sum(recent)::BIGINT AS tx_count, sum((p - b) * ln(p / b)) AS psi
FROM shares GROUP BY ALL
"""
