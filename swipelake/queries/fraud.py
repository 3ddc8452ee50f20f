"""Queries on confirmed fraud: detection performance, concentration and reporting delays."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import disputes, effectiveness, late_labels
from swipelake.operators.case_files import case_timelines
from swipelake.operators.common import union_by_name
from swipelake.queries.cards import EFFECTIVE_UPDATES
from swipelake.queries.inputs import (
    LABELLED_CTE,
    LIVE_CTE,
    SILVER_CTE,
    load_labelled_rows,
    load_live_rows,
    load_silver_rows,
    utc_sql,
)
from swipelake.queries.reports import DAILY_REVIEW_QUEUE_SQL
from swipelake.sources.archive import read_feed


def risk_threshold_backtest(spark: SparkSession, archive: str) -> DataFrame:
    """Compute precision and recall against confirmed fraud at 11 risk score thresholds."""
    return effectiveness.backtest_thresholds(load_labelled_rows(spark, archive))


RISK_THRESHOLD_BACKTEST_SQL = f"""
WITH {LABELLED_CTE}
SELECT pct::INT AS threshold_pct, count(amount) AS flagged_count,
       count(*) FILTER (is_fraud) AS caught_count,
       coalesce(sum(amount) FILTER (is_fraud), 0) AS caught_amount,
       caught_count / nullif(flagged_count, 0) AS alert_precision,
       caught_count / (SELECT nullif(count(*), 0) FROM labelled WHERE is_fraud) AS fraud_recall
FROM range(0, 101, 10) thresholds(pct) LEFT JOIN labelled ON risk_score >= pct / 100 GROUP BY pct
"""


def review_queue_precision(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the daily review queue's precision and its captured versus total fraud."""
    return effectiveness.queue_precision(load_labelled_rows(spark, archive))


REVIEW_QUEUE_PRECISION_SQL = f"""
WITH {LABELLED_CTE},
queued AS (SELECT card_id, transaction_date, true AS is_queued FROM ({DAILY_REVIEW_QUEUE_SQL}))
SELECT transaction_date, count(DISTINCT card_id) FILTER (is_queued) AS queued_cards,
       count(DISTINCT card_id) FILTER (is_fraud) AS fraud_cards,
       count(DISTINCT card_id) FILTER (is_fraud AND is_queued) AS caught_cards,
       sum(if(is_fraud, amount, 0)) AS fraud_amount,
       sum(if(is_fraud AND is_queued, amount, 0)) AS caught_amount,
       caught_cards / nullif(queued_cards, 0) AS card_precision
FROM labelled LEFT JOIN queued USING (card_id, transaction_date) GROUP BY transaction_date
"""


def fraud_response_times(spark: SparkSession, archive: str) -> DataFrame:
    """Return each card's block or closure time after its first fraud report, and interim spend."""
    return effectiveness.response_times(
        load_silver_rows(spark, archive),
        read_feed(spark, archive, "chargebacks"),
        read_feed(spark, archive, "card_updates"),
    )


FRAUD_RESPONSE_TIMES_SQL = f"""
WITH {LABELLED_CTE}, {EFFECTIVE_UPDATES},
reports AS (
    SELECT card_id, {utc_sql("min(reported_at)")} AS reported_at
    FROM chargebacks WHERE reason = 'FRAUD' AND card_id IS NOT NULL GROUP BY card_id
),
stops AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY card_id ORDER BY changed_at) AS lifted_at
    FROM updates QUALIFY card_status IN ('BLOCKED', 'CLOSED')
),
periods AS (
    SELECT *, (SELECT min(greatest(changed_at, reported_at)) FROM stops s
               WHERE s.card_id = r.card_id AND ifnull(lifted_at > reported_at, true)) AS stopped_at
    FROM reports r
)
SELECT p.*, count(amount) AS tx_count, coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (is_fraud) AS fraud_count, sum(if(is_fraud, amount, 0)) AS fraud_amount
FROM periods p LEFT JOIN labelled l
  ON l.card_id = p.card_id AND event_time_utc_ts > reported_at
 AND coalesce(event_time_utc_ts < stopped_at, true)
GROUP BY ALL
"""


def merchant_chargeback_rates(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate dispute and fraud metrics by merchant and month."""
    return disputes.monthly_dispute_rates(load_labelled_rows(spark, archive))


MERCHANT_CHARGEBACK_RATES_SQL = f"""
WITH {LABELLED_CTE}
SELECT merchant, date_trunc('month', transaction_date)::DATE AS month_start, count(*) AS tx_count,
       sum(amount) AS total_amount, count(*) FILTER (is_disputed) AS disputed_count,
       count(*) FILTER (is_fraud) AS fraud_count,
       coalesce(sum(amount) FILTER (is_fraud), 0) AS fraud_amount,
       count(*) FILTER (is_disputed) / count(*) AS dispute_rate
FROM labelled WHERE merchant IS NOT NULL GROUP BY ALL
"""


def fraud_label_maturity(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize fraud reporting delays by transaction week to show when labels are complete."""
    chargebacks_df = read_feed(spark, archive, "chargebacks")
    return late_labels.compute_label_maturity(
        load_silver_rows(spark, archive), chargebacks_df
    )


FRAUD_LABEL_MATURITY_SQL = f"""
WITH {SILVER_CTE},
delays AS (
    SELECT date_trunc('week', transaction_date)::DATE AS week_start,
           (SELECT min(epoch_us(reported_at)) FROM chargebacks c
            WHERE c.transaction_id = s.transaction_id AND reason = 'FRAUD')
               - epoch_us(event_time_utc_ts) AS delay
    FROM silver s
)
SELECT week_start, count(*) AS tx_count, count(delay) AS fraud_count,
       count(*) FILTER (delay <= 3 * 86400e6) AS reported_in_3d,
       count(*) FILTER (delay <= 7 * 86400e6) AS reported_in_7d,
       count(*) FILTER (delay <= 14 * 86400e6) AS reported_in_14d,
       count(*) FILTER (delay <= 28 * 86400e6) AS reported_in_28d
FROM delays GROUP BY week_start
"""


def fraud_count_projection(
    spark: SparkSession, archive: str, last_day: date | None = None
) -> DataFrame:
    """Project each date's final fraud count from reports received so far, or by ``last_day``."""
    chargebacks_df = read_feed(spark, archive, "chargebacks")
    return late_labels.project_fraud(
        load_silver_rows(spark, archive), chargebacks_df, last_day
    )


REPORTED_ROWS = f"""{SILVER_CTE},
reported AS (
    SELECT *, (SELECT min({utc_sql("reported_at")})::DATE FROM chargebacks c
               WHERE c.transaction_id = s.transaction_id AND reason = 'FRAUD') AS reported_on
    FROM silver s
)"""

FRAUD_COUNT_PROJECTION_SQL = f"""
WITH {REPORTED_ROWS},
last_day AS (
    SELECT greatest((SELECT max(transaction_date) FROM silver), max({utc_sql("reported_at")})::DATE)
    FROM chargebacks
),
aged AS (
    SELECT transaction_date, (FROM last_day) - transaction_date AS age,
           CASE WHEN reported_on IS NOT NULL
                THEN greatest(reported_on - transaction_date, 0) END AS delay
    FROM reported
),
factors AS (
    SELECT wait, count(*) FILTER (delay < wait) / count(*) AS factor
    FROM (SELECT DISTINCT delay AS wait FROM aged) JOIN aged ON wait BETWEEN delay AND age
    GROUP BY wait
),
dates AS (
    SELECT transaction_date, count(*) AS tx_count, count(delay) AS reported_count,
           (SELECT coalesce(product(factor), 1) FROM factors WHERE wait > age) AS reported_share
    FROM aged GROUP BY transaction_date, age
)
SELECT *, reported_count / nullif(reported_share, 0) AS projected_count FROM dates
"""


def merchant_known_fraud_rates(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the point-in-time fraud rate over the prior 28 days for each merchant and date."""
    chargebacks_df = read_feed(spark, archive, "chargebacks")
    return late_labels.point_in_time_fraud_rates(
        load_silver_rows(spark, archive), chargebacks_df
    )


MERCHANT_KNOWN_FRAUD_RATES_SQL = f"""
WITH {REPORTED_ROWS},
days AS (
    SELECT merchant, transaction_date, count(*) AS tx_count
    FROM silver WHERE merchant IS NOT NULL GROUP BY ALL
)
SELECT d.*, count(r.amount) AS recent_tx_count,
       count(*) FILTER (reported_on < d.transaction_date) AS known_fraud_count,
       known_fraud_count / nullif(recent_tx_count, 0) AS known_fraud_rate
FROM days d LEFT JOIN reported r
  ON r.merchant = d.merchant AND r.transaction_date < d.transaction_date
 AND r.transaction_date >= d.transaction_date - 28
GROUP BY d.merchant, d.transaction_date, d.tx_count
"""


def chargeback_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Find chargebacks that reconcile with neither feed, risking wrong labels or overpayment."""
    transactions_df = union_by_name(
        [load_silver_rows(spark, archive), load_live_rows(spark, archive)]
    )
    return disputes.audit_chargebacks(
        transactions_df, read_feed(spark, archive, "chargebacks")
    )


CHARGEBACK_AUDIT_SQL = f"""
WITH {SILVER_CTE}, {LIVE_CTE},
paid AS (FROM silver UNION ALL BY NAME FROM live),
disputes AS (SELECT * REPLACE ({utc_sql("reported_at")} AS reported_at) FROM chargebacks)
SELECT chargeback_id, d.transaction_id, d.card_id, reported_at, disputed_amount,
       CASE WHEN count(amount) = 0 THEN 'NO_TRANSACTION'
            WHEN bool_and(d.card_id <> p.card_id) THEN 'OTHER_CARD'
            WHEN bool_and(reported_at < event_time_utc_ts) THEN 'BEFORE_TRANSACTION'
            WHEN bool_and(disputed_amount - amount > 0.005) THEN 'ABOVE_AMOUNT' END AS finding
FROM disputes d LEFT JOIN paid p ON p.transaction_id = d.transaction_id
GROUP BY ALL HAVING finding IS NOT NULL
"""


def fraud_case_timelines(spark: SparkSession, archive: str) -> DataFrame:
    """Build a timeline of profile changes, transactions and disputes for each card with fraud."""
    chargebacks_df, updates_df = (
        read_feed(spark, archive, feed) for feed in ("chargebacks", "card_updates")
    )
    return case_timelines(load_silver_rows(spark, archive), chargebacks_df, updates_df)


FRAUD_CASE_TIMELINES_SQL = f"""
WITH {SILVER_CTE},
entries AS (
    SELECT card_id, {utc_sql("changed_at")} AS entry_time, 1 AS kind, update_id AS source_id,
           [card_status] AS status
    FROM card_updates
    UNION ALL BY NAME
    SELECT card_id, event_time_utc_ts AS entry_time, 2 AS kind, transaction_id, amount, merchant,
           country, channel
    FROM silver
    UNION ALL BY NAME
    SELECT DISTINCT card_id, {utc_sql("reported_at")} AS entry_time, 3 AS kind,
           chargeback_id AS source_id, transaction_id, disputed_amount AS amount, reason
    FROM chargebacks
)
SELECT card_id, row_number() OVER so_far AS position, entry_time,
       ['PROFILE', 'TRANSACTION', 'CHARGEBACK'][kind] AS entry_type, source_id, transaction_id,
       amount, merchant, country, channel, reason,
       (last_value(status IGNORE NULLS) OVER so_far)[1] AS card_status
FROM entries WHERE card_id IN (SELECT card_id FROM chargebacks WHERE reason = 'FRAUD')
WINDOW so_far AS (
    PARTITION BY card_id
    ORDER BY entry_time, kind, source_id, transaction_id, amount, merchant NULLS FIRST,
             country NULLS FIRST, channel NULLS FIRST)
"""


def compromised_merchants(spark: SparkSession, archive: str) -> DataFrame:
    """Find merchants where several cards were used in the week before their first fraud."""
    chargebacks_df = read_feed(spark, archive, "chargebacks")
    return disputes.find_points_of_compromise(
        load_silver_rows(spark, archive), chargebacks_df
    )


COMPROMISED_MERCHANTS_SQL = f"""
WITH {LABELLED_CTE},
visits AS (
    SELECT *, min(event_time_utc_ts) FILTER (is_fraud) OVER (PARTITION BY card_id) AS first_fraud
    FROM labelled
)
SELECT merchant,
       count(DISTINCT card_id) FILTER (
           event_time_utc_ts < first_fraud AND event_time_utc_ts >= first_fraud - INTERVAL 7 DAY
       ) AS exposed_cards,
       count(DISTINCT card_id) AS card_count, exposed_cards / card_count AS exposed_share
FROM visits WHERE merchant IS NOT NULL GROUP BY merchant HAVING exposed_cards >= 3
"""


def fraud_rule_mining(spark: SparkSession, archive: str) -> DataFrame:
    """Find feature combinations with at least three times the baseline fraud rate."""
    return disputes.mine_rules(load_labelled_rows(spark, archive))


FRAUD_RULE_MINING_SQL = f"""
WITH {LABELLED_CTE},
covered AS (
    SELECT traits, is_fraud, if(traits & 1 > 0, merchant, NULL) AS merchant,
           if(traits & 2 > 0, country, NULL) AS country,
           if(traits & 4 > 0, channel, NULL) AS channel,
           CASE WHEN traits & 8 = 0 THEN NULL WHEN amount <= 5 THEN 'SMALL'
                WHEN amount > 1000 THEN 'LARGE' ELSE 'MIDDLE' END AS amount_band
    FROM (SELECT *, unnest(range(1, 16)) AS traits FROM labelled)
)
SELECT merchant, country, channel, amount_band, count(*) AS tx_count,
       count(*) FILTER (is_fraud) AS fraud_count,
       fraud_count * (SELECT count(*) FROM labelled)
           / (tx_count * (SELECT count(*) FROM labelled WHERE is_fraud)) AS lift
FROM covered WHERE list_count([merchant, country, channel, amount_band]) = bit_count(traits)
GROUP BY merchant, country, channel, amount_band HAVING fraud_count >= 10 AND lift >= 3
"""


def fraud_signal_strength(spark: SparkSession, archive: str) -> DataFrame:
    """Compute fraud weight of evidence and information value for each transaction feature."""
    merchants_df = read_feed(spark, archive, "merchants")
    return disputes.compute_weight_of_evidence(
        load_labelled_rows(spark, archive), merchants_df
    )


FRAUD_SIGNAL_STRENGTH_SQL = f"""
WITH {LABELLED_CTE},
signals AS (
    SELECT is_fraud,
           unnest(['category', 'country', 'channel', 'amount_band', 'transaction_hour',
                   'risk_level']) AS signal,
           unnest([category, country, channel,
                   if(amount <= 5, 'SMALL', if(amount > 1000, 'LARGE', 'MIDDLE')),
                   transaction_hour::VARCHAR, risk_level]) AS bucket
    FROM labelled LEFT JOIN merchants USING (merchant)
),
shares AS (
    SELECT signal, bucket, count(*) AS tx_count, count(*) FILTER (is_fraud) AS fraud_count,
           (fraud_count + 0.5) / nullif(sum(fraud_count) OVER own, 0) AS of_fraud,
           (tx_count - fraud_count + 0.5) / nullif(sum(tx_count - fraud_count) OVER own, 0)
               AS of_others
    FROM signals GROUP BY signal, bucket WINDOW own AS (PARTITION BY signal)
)
SELECT signal, bucket, tx_count, fraud_count, ln(of_fraud / of_others) AS evidence_weight,
       sum((of_fraud - of_others) * evidence_weight) OVER (PARTITION BY signal) AS information_value
FROM shares
"""
