"""Reports on the gold layer and breakdowns of the silver layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from swipelake.operators import breakdowns, merchants, reports
from swipelake.operators.common import union_by_name
from swipelake.plans.medallion import report_on_gold, run_report
from swipelake.queries.inputs import (
    FLAGGED_COUNT_SQL,
    FLAGGED_RATIO_SQL,
    GOLD_CTE,
    SILVER_CTE,
    load_gold_rows,
    load_silver_rows,
    write_silver_table,
)
from swipelake.schemas import GOLD_SCHEMA
from swipelake.sources.archive import read_feed
from swipelake.sources.tables import date_range, gold_table
from swipelake.workspace import Workspace


def _load_spend_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Load silver in place of gold for sum-only reports, avoiding the card-day aggregation."""
    return load_silver_rows(spark, archive).withColumnRenamed("amount", "total_amount")


def top_cards_by_total_amount(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten cards by total spend."""
    return reports.top_cards_by_total(_load_spend_rows(spark, archive))


TOP_CARDS_BY_TOTAL_AMOUNT_SQL = f"""
WITH {GOLD_CTE}
SELECT row_number() OVER (ORDER BY round(sum(total_amount), 2) DESC, card_id)::INT AS position,
       card_id, sum(total_amount) AS total_amount_sum
FROM gold GROUP BY card_id QUALIFY position <= 10
"""


def top_high_risk_card_days(spark: SparkSession, archive: str) -> DataFrame:
    """Return the ten card-days with the most flagged transactions, including all features."""
    return reports.top_card_days(load_gold_rows(spark, archive))


TOP_HIGH_RISK_CARD_DAYS_SQL = f"""
WITH {GOLD_CTE}
SELECT row_number() OVER (ORDER BY high_risk_tx_count DESC, card_id, transaction_date)::INT
           AS position, *
FROM gold QUALIFY position <= 10
"""


def high_risk_day_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Count flagged and unflagged card-days."""
    return reports.count_card_days_by_flag(load_gold_rows(spark, archive))


HIGH_RISK_DAY_COUNTS_SQL = f"""
WITH {GOLD_CTE} SELECT is_card_high_risk_day, count(*) AS card_day_count FROM gold GROUP BY ALL
"""


def top_cards_by_avg_high_risk_ratio(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top five cards by average daily ratio of flagged transactions."""
    return reports.top_cards_by_ratio(load_gold_rows(spark, archive))


TOP_CARDS_BY_AVG_HIGH_RISK_RATIO_SQL = f"""
WITH {GOLD_CTE}
SELECT row_number() OVER (ORDER BY round(avg(high_risk_ratio), 6) DESC, card_id)::INT AS position,
       card_id, avg(high_risk_ratio) AS avg_high_risk_ratio
FROM gold GROUP BY card_id QUALIFY position <= 5
"""


def daily_total_amount_last7(spark: SparkSession, archive: str) -> DataFrame:
    """Return total spend for each of the seven latest dates that have transactions."""
    return reports.latest_daily_totals(_load_spend_rows(spark, archive))


DAILY_TOTAL_AMOUNT_LAST7_SQL = f"""
WITH {GOLD_CTE}
SELECT row_number() OVER (ORDER BY transaction_date DESC)::INT AS position, transaction_date,
       sum(total_amount) AS daily_total_amount
FROM gold GROUP BY transaction_date QUALIFY position <= 7
"""


def gold_exploration_reports(spark: SparkSession, archive: str) -> DataFrame:
    """Write gold, run the five reports above against the table, and union the results."""
    gold = gold_table(spark, Workspace(spark, "reports").path("gold"))
    gold.overwrite(load_gold_rows(spark, archive))
    return report_on_gold(spark, gold.path)


GOLD_EXPLORATION_REPORTS_SQL = f"""
SELECT 'top_cards' AS report, position, card_id, NULL::DATE AS transaction_date,
       NULL::INT AS is_card_high_risk_day, total_amount_sum AS report_value
FROM ({TOP_CARDS_BY_TOTAL_AMOUNT_SQL})
UNION ALL
SELECT 'top_card_days', position, card_id, transaction_date, NULL, high_risk_tx_count
FROM ({TOP_HIGH_RISK_CARD_DAYS_SQL})
UNION ALL
SELECT 'day_counts', row_number() OVER (ORDER BY is_card_high_risk_day)::INT, NULL, NULL,
       is_card_high_risk_day, card_day_count
FROM ({HIGH_RISK_DAY_COUNTS_SQL})
UNION ALL
SELECT 'top_ratio_cards', position, card_id, NULL, NULL, avg_high_risk_ratio
FROM ({TOP_CARDS_BY_AVG_HIGH_RISK_RATIO_SQL})
UNION ALL
SELECT 'daily_trend', position, NULL, transaction_date, NULL, daily_total_amount
FROM ({DAILY_TOTAL_AMOUNT_LAST7_SQL})
"""


def gold_report_by_name(spark: SparkSession, archive: str) -> DataFrame:
    """Write gold and run each named report using only that table, preserving all report columns."""
    gold = gold_table(spark, Workspace(spark, "reports").path("gold"))
    gold.overwrite(load_gold_rows(spark, archive))
    combined_reports = union_by_name(
        run_report(spark, gold.path, name).withColumn("report", lit(name))
        for name in reports.NAMED_REPORTS
    )
    leading_cols = ["report", "position", *GOLD_SCHEMA.names]
    return combined_reports.select(
        *leading_cols, *combined_reports.drop(*leading_cols).columns
    )


GOLD_REPORT_BY_NAME_SQL = f"""
SELECT 'top_high_risk_card_days' AS report, * FROM ({TOP_HIGH_RISK_CARD_DAYS_SQL})
UNION ALL BY NAME
SELECT 'top_cards_by_total_amount' AS report, * FROM ({TOP_CARDS_BY_TOTAL_AMOUNT_SQL})
UNION ALL BY NAME
SELECT 'high_risk_day_counts' AS report,
       row_number() OVER (ORDER BY is_card_high_risk_day)::INT AS position, *
FROM ({HIGH_RISK_DAY_COUNTS_SQL})
UNION ALL BY NAME
SELECT 'top_cards_by_avg_high_risk_ratio' AS report, * FROM ({TOP_CARDS_BY_AVG_HIGH_RISK_RATIO_SQL})
UNION ALL BY NAME
SELECT 'daily_total_amount_last7' AS report, * FROM ({DAILY_TOTAL_AMOUNT_LAST7_SQL})
"""


def daily_review_queue(spark: SparkSession, archive: str) -> DataFrame:
    """Return the ten highest-priority flagged cards to review for each date."""
    return reports.build_review_queue(load_gold_rows(spark, archive))


DAILY_REVIEW_QUEUE_SQL = f"""
WITH {GOLD_CTE}
SELECT transaction_date,
       row_number() OVER (
           PARTITION BY transaction_date
           ORDER BY high_risk_tx_count DESC, round(total_amount, 2) DESC, card_id)::INT AS position,
       card_id, tx_count, total_amount, high_risk_tx_count, high_risk_ratio, max_risk_score
FROM gold WHERE high_risk_ratio >= 0.3 OR max_risk_score >= 0.9 QUALIFY position <= 10
"""


def risk_level_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate transaction count, spend and flagged count by risk level across all of silver."""
    return breakdowns.risk_level_totals(load_silver_rows(spark, archive))


RISK_LEVEL_COUNTS_SQL = f"""
WITH {SILVER_CTE}
SELECT risk_level, count(*) AS tx_count, sum(amount) AS total_amount,
       {FLAGGED_COUNT_SQL} AS high_risk_tx_count
FROM silver GROUP BY risk_level
"""


def silver_range_risk_levels(
    spark: SparkSession,
    archive: str,
    first: date = date(2024, 2, 26),
    last: date = date(2024, 3, 3),
) -> DataFrame:
    """Write silver and report daily risk levels for a date range, reading only those partitions."""
    silver = write_silver_table(Workspace(spark, "range"), archive)
    return breakdowns.daily_risk_levels(silver.read_partitions(date_range(first, last)))


SILVER_RANGE_RISK_LEVELS_SQL = f"""
WITH {SILVER_CTE}
SELECT transaction_date, risk_level, count(*) AS tx_count, sum(amount) AS total_amount,
       {FLAGGED_COUNT_SQL} AS high_risk_tx_count,
       count(*) / sum(count(*)) OVER (PARTITION BY transaction_date) AS share_of_day
FROM silver WHERE transaction_date BETWEEN '2024-02-26' AND '2024-03-03'
GROUP BY transaction_date, risk_level
"""


def risk_cube(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate volume and risk by country, channel and risk level, with all subtotals."""
    return breakdowns.country_channel_cube(load_silver_rows(spark, archive))


RISK_CUBE_SQL = f"""
WITH {SILVER_CTE}
SELECT grouping(country, channel, risk_level)::INT AS rolled_up, country, channel, risk_level,
       count(*) AS tx_count, sum(amount) AS total_amount, count(DISTINCT card_id) AS card_count,
       {FLAGGED_COUNT_SQL} AS high_risk_tx_count, {FLAGGED_COUNT_SQL} / count(*) AS high_risk_rate
FROM silver GROUP BY CUBE (country, channel, risk_level) HAVING count(*) > 0
"""


def hourly_risk_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Return transaction volume and risk for each of the 168 hours of the week."""
    return breakdowns.weekly_profile(load_silver_rows(spark, archive))


HOURLY_RISK_PROFILE_SQL = f"""
WITH {SILVER_CTE}
SELECT (n // 24 + 1)::INT AS weekday, (n % 24)::INT AS transaction_hour,
       count(*) FILTER (risk_level = 'LOW') AS low_count,
       count(*) FILTER (risk_level = 'MEDIUM') AS medium_count,
       count(*) FILTER (risk_level = 'HIGH') AS high_count,
       coalesce(sum(amount), 0) AS total_amount,
       {FLAGGED_COUNT_SQL} / nullif(count(amount), 0) AS high_risk_rate
FROM range(168) hours(n)
LEFT JOIN silver s ON n = (isodow(transaction_date) - 1) * 24 + s.transaction_hour
GROUP BY n
"""


def merchant_daily_risk(spark: SparkSession, archive: str) -> DataFrame:
    """Return daily spend and risk features for each merchant, with its category."""
    merchant_lookup = read_feed(spark, archive, "merchants")
    return merchants.merchant_daily_features(
        load_silver_rows(spark, archive), merchant_lookup
    )


MERCHANT_DAILY_RISK_SQL = f"""
WITH {SILVER_CTE}
SELECT merchant, transaction_date, category, count(*) AS tx_count,
       count(DISTINCT card_id) AS card_count, sum(amount) AS total_amount,
       median(amount) AS median_amount, {FLAGGED_COUNT_SQL} AS high_risk_tx_count,
       {FLAGGED_RATIO_SQL} AS high_risk_ratio
FROM silver LEFT JOIN merchants USING (merchant) WHERE merchant IS NOT NULL GROUP BY ALL
"""


def merchant_traffic_spikes(spark: SparkSession, archive: str) -> DataFrame:
    """Detect daily merchant traffic spikes, which can indicate card testing or cash-out fraud."""
    return merchants.detect_traffic_spikes(load_silver_rows(spark, archive))


MERCHANT_TRAFFIC_SPIKES_SQL = f"""
WITH {SILVER_CTE},
days AS (
    SELECT merchant, transaction_date, count(*) AS tx_count, sum(amount) AS total_amount,
           {FLAGGED_COUNT_SQL} AS high_risk_tx_count
    FROM silver WHERE merchant IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT d.*, sum(if(d.transaction_date - p.transaction_date <= 14, p.tx_count, 0)) / 14
                    AS usual_count
    FROM days d JOIN days p ON p.merchant = d.merchant AND p.transaction_date < d.transaction_date
    GROUP BY ALL HAVING max(d.transaction_date - p.transaction_date) >= 14
)
SELECT *, (tx_count - usual_count) / sqrt(greatest(usual_count, 1)) AS z_score
FROM judged WHERE z_score >= 4
"""


def merchant_name_resolution(spark: SparkSession, archive: str) -> DataFrame:
    """Map each merchant name variant in the batch feed to its canonical name."""
    merchant_lookup = read_feed(spark, archive, "merchants")
    return merchants.resolve_merchant_names(
        load_silver_rows(spark, archive), merchant_lookup
    )


_PLAIN_NAME = (
    "regexp_replace(trim(lower(merchant), ' '), ' +', ' ', 'g') || ' ' AS plain"
)

MERCHANT_NAME_RESOLUTION_SQL = f"""
WITH {SILVER_CTE},
spellings AS (
    SELECT merchant, {_PLAIN_NAME}, count(*) AS tx_count
    FROM silver WHERE merchant IS NOT NULL GROUP BY ALL
),
directory AS (SELECT merchant AS listed_as, {_PLAIN_NAME} FROM merchants)
SELECT merchant, listed_as,
       CASE WHEN listed_as IS NULL THEN 'UNLISTED' WHEN listed_as = merchant THEN 'EXACT'
            WHEN s.plain = d.plain THEN 'RESPELLED' ELSE 'EXTENDED' END AS match,
       tx_count
FROM spellings s LEFT JOIN directory d ON starts_with(s.plain, d.plain)
QUALIFY 1 = row_number() OVER (
    PARTITION BY merchant ORDER BY listed_as <> merchant, length(d.plain) DESC, listed_as DESC)
"""


def customer_daily_features(spark: SparkSession, archive: str) -> DataFrame:
    """Return daily spend, distinct-count and risk features for each customer."""
    return breakdowns.customer_daily_metrics(load_silver_rows(spark, archive))


CUSTOMER_DAILY_FEATURES_SQL = f"""
WITH {SILVER_CTE}
SELECT customer_id, transaction_date, count(*) AS tx_count, sum(amount) AS total_amount,
       count(DISTINCT card_id) AS card_count, count(DISTINCT merchant) AS merchant_count,
       count(DISTINCT country) AS country_count,
       coalesce(sum(amount) FILTER (channel = 'ONLINE'), 0) AS online_amount,
       {FLAGGED_COUNT_SQL} AS high_risk_tx_count, max(risk_score) AS max_risk_score
FROM silver WHERE customer_id IS NOT NULL GROUP BY ALL
"""
