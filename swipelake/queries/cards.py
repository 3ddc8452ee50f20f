"""Card-level feature engineering and fraud pattern detection queries."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import card_history, card_profiles, patterns
from swipelake.queries.inputs import (
    GOLD_CTE,
    SILVER_CTE,
    load_gold_rows,
    load_silver_rows,
    utc_sql,
)
from swipelake.sources.archive import read_feed


def card_rolling_features(spark: SparkSession, archive: str) -> DataFrame:
    """Compute rolling 7-day and 30-day spend and risk features for each card-day."""
    return card_history.rolling_features(load_gold_rows(spark, archive))


CARD_ROLLING_FEATURES_SQL = f"""
WITH {GOLD_CTE},
past AS (
    SELECT g.card_id, g.transaction_date, g.transaction_date - p.transaction_date AS age,
           p.tx_count, p.total_amount, p.high_risk_tx_count
    FROM gold g JOIN gold p ON p.card_id = g.card_id AND p.transaction_date <= g.transaction_date
)
SELECT card_id, transaction_date,
       (sum(tx_count) FILTER (age < 7))::BIGINT AS tx_count_7d,
       sum(total_amount) FILTER (age < 7) AS total_amount_7d,
       (sum(high_risk_tx_count) FILTER (age < 7))::BIGINT AS high_risk_tx_count_7d,
       (sum(tx_count) FILTER (age < 30))::BIGINT AS tx_count_30d,
       sum(total_amount) FILTER (age < 30) AS total_amount_30d,
       (sum(high_risk_tx_count) FILTER (age < 30))::BIGINT AS high_risk_tx_count_30d,
       (count(*) FILTER (age < 30))::INT AS active_days_30d,
       (min(age) FILTER (age > 0))::INT AS days_since_previous
FROM past GROUP BY ALL
"""


def card_velocity_features(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the card's trailing 1-hour and 24-hour count and spend for each transaction."""
    return card_history.velocity_features(load_silver_rows(spark, archive))


CARD_VELOCITY_FEATURES_SQL = f"""
WITH {SILVER_CTE}
SELECT transaction_id, card_id, event_time_utc_ts, amount,
       count(*) OVER last_hour AS tx_count_1h, sum(amount) OVER last_hour AS amount_1h,
       count(*) OVER last_day AS tx_count_24h, sum(amount) OVER last_day AS amount_24h,
       (t - max(t) OVER earlier) / 1e6 AS seconds_since_previous
FROM (SELECT *, epoch_us(event_time_utc_ts) AS t FROM silver)
WINDOW last_hour AS (PARTITION BY card_id ORDER BY t RANGE 3599999999 PRECEDING),
       last_day AS (PARTITION BY card_id ORDER BY t RANGE 86399999999 PRECEDING),
       earlier AS (PARTITION BY card_id ORDER BY t
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def card_first_use_features(spark: SparkSession, archive: str) -> DataFrame:
    """Count prior card uses with each transaction's merchant, country, channel and customer."""
    return card_history.first_use_features(load_silver_rows(spark, archive))


def _prior_use_count_sql(column: str) -> str:
    return f"""CASE WHEN {column} IS NOT NULL
        THEN rank() OVER (PARTITION BY card_id, {column} ORDER BY event_time_utc_ts) - 1 END"""


CARD_FIRST_USE_FEATURES_SQL = f"""
WITH {SILVER_CTE}
SELECT transaction_id, card_id, event_time_utc_ts, customer_id, merchant, country, channel,
       count(*) OVER history AS history_count,
       {", ".join(f"{_prior_use_count_sql(column)} AS {alias}" for column, alias in card_history.USE_COUNT_COLUMNS.items())},
       count(DISTINCT merchant) OVER history AS known_merchants,
       count(DISTINCT country) OVER history AS known_countries
FROM silver
WINDOW history AS (PARTITION BY card_id ORDER BY epoch_us(event_time_utc_ts)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def card_amount_outliers(spark: SparkSession, archive: str) -> DataFrame:
    """Find transactions more than three standard deviations above the card's historical mean."""
    return card_history.amount_outliers(load_silver_rows(spark, archive))


CARD_AMOUNT_OUTLIERS_SQL = f"""
WITH {SILVER_CTE}
SELECT transaction_id, card_id, event_time_utc_ts, amount,
       count(*) OVER history AS history_count, avg(amount) OVER history AS history_mean,
       stddev_samp(amount) OVER history AS history_stddev,
       (amount - history_mean) / history_stddev AS z_score
FROM silver
WINDOW history AS (PARTITION BY card_id ORDER BY transaction_date
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY history_count >= 10 AND history_stddev > 0.01 AND z_score > 3
"""


def transactions_with_prior_features(spark: SparkSession, archive: str) -> DataFrame:
    """As-of join each transaction to its card's latest gold features from an earlier date."""
    return card_history.with_prior_features(
        load_silver_rows(spark, archive), load_gold_rows(spark, archive)
    )


TRANSACTIONS_WITH_PRIOR_FEATURES_SQL = f"""
WITH {GOLD_CTE}
SELECT transaction_id, s.card_id, event_time_utc_ts, amount, g.transaction_date AS feature_date,
       tx_count AS prior_tx_count, total_amount AS prior_total_amount,
       max_risk_score AS prior_max_risk_score, high_risk_ratio AS prior_high_risk_ratio
FROM silver s ASOF LEFT JOIN gold g
  ON g.card_id = s.card_id AND g.transaction_date < s.transaction_date
"""


def card_profile_history(spark: SparkSession, archive: str) -> DataFrame:
    """Build an SCD Type 2 history of card profiles from the card change log."""
    return card_profiles.profile_history(read_feed(spark, archive, "card_updates"))


EFFECTIVE_UPDATES = f"""
updates AS (
    SELECT * REPLACE ({utc_sql("changed_at")} AS changed_at) FROM card_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY card_id, changed_at)
)"""

CARD_PROFILE_HISTORY_SQL = f"""
WITH {EFFECTIVE_UPDATES},
versions AS (
    FROM (SELECT *, to_json((customer_id, home_country, credit_limit, card_status)) AS profile
          FROM updates)
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY card_id ORDER BY changed_at)
)
SELECT card_id, (row_number() OVER card)::INT AS version_no, changed_at AS valid_from,
       lead(changed_at) OVER card AS valid_to, valid_to IS NULL AS is_current,
       customer_id, home_country, credit_limit, card_status
FROM versions WINDOW card AS (PARTITION BY card_id ORDER BY changed_at)
"""


def transactions_with_card_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Enrich each transaction with its point-in-time card profile and its merchant category."""
    return card_profiles.enrich_with_profile(
        load_silver_rows(spark, archive),
        read_feed(spark, archive, "card_updates"),
        read_feed(spark, archive, "merchants"),
    )


TRANSACTIONS_WITH_CARD_PROFILE_SQL = f"""
WITH {SILVER_CTE}, {EFFECTIVE_UPDATES}
SELECT transaction_id, s.card_id, event_time_utc_ts, amount, card_status, home_country,
       credit_limit, country <> home_country AS is_abroad,
       s.customer_id = u.customer_id AS is_owner, category
FROM silver s
ASOF LEFT JOIN updates u ON u.card_id = s.card_id AND changed_at <= event_time_utc_ts
LEFT JOIN merchants USING (merchant)
"""


def credit_limit_breaches(spark: SparkSession, archive: str) -> DataFrame:
    """Find card-months where month-to-date spend exceeded the credit limit then in effect."""
    updates_df = read_feed(spark, archive, "card_updates")
    return card_profiles.limit_breaches(load_gold_rows(spark, archive), updates_df)


CREDIT_LIMIT_BREACHES_SQL = f"""
WITH {GOLD_CTE}, {EFFECTIVE_UPDATES},
days AS (
    SELECT card_id, transaction_date, date_trunc('month', transaction_date)::DATE AS month_start,
           sum(total_amount) OVER (PARTITION BY card_id, month_start ORDER BY transaction_date)
               AS so_far
    FROM gold
)
SELECT d.card_id, month_start, min(transaction_date) AS breached_on,
       arg_min(so_far, transaction_date) AS month_amount,
       arg_min(credit_limit, transaction_date) AS credit_limit, count(*) AS days_over_limit
FROM days d ASOF JOIN updates u
  ON u.card_id = d.card_id AND changed_at < (transaction_date + 1)::TIMESTAMP
WHERE round(so_far, 2) > u.credit_limit GROUP BY ALL
"""


def card_country_hops(spark: SparkSession, archive: str) -> DataFrame:
    """Detect possible card cloning: POS transactions in two countries within two hours."""
    return patterns.detect_country_hops(load_silver_rows(spark, archive))


CARD_COUNTRY_HOPS_SQL = f"""
WITH {SILVER_CTE},
visits AS (
    SELECT DISTINCT card_id, event_time_utc_ts AS to_time, country AS to_country
    FROM silver WHERE channel = 'POS' AND country IS NOT NULL
)
SELECT card_id, lag(to_time) OVER card AS from_time, lag(to_country) OVER card AS from_country,
       to_time, to_country, (epoch_us(to_time) - epoch_us(from_time)) / 1e6 AS gap_seconds
FROM visits WINDOW card AS (PARTITION BY card_id ORDER BY to_time, to_country)
QUALIFY from_country <> to_country AND gap_seconds <= 7200
"""


def card_testing_bursts(spark: SparkSession, archive: str) -> DataFrame:
    """Detect possible card testing: bursts of at least five low-value transactions."""
    return patterns.detect_card_testing(load_silver_rows(spark, archive))


CARD_TESTING_BURSTS_SQL = f"""
WITH {SILVER_CTE},
tiny AS (
    SELECT *, event_time_utc_ts AS t,
           epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY card_id ORDER BY t)) AS pause
    FROM silver WHERE amount <= 5
),
runs AS (
    SELECT *, count(*) FILTER (pause > 300e6) OVER (PARTITION BY card_id ORDER BY t) AS run
    FROM tiny
)
SELECT card_id, min(t) AS burst_start, max(t) AS burst_end,
       count(DISTINCT transaction_id) AS tx_count, count(DISTINCT merchant) AS merchant_count
FROM runs GROUP BY card_id, run HAVING tx_count >= 5
"""


def duplicate_charges(spark: SparkSession, archive: str) -> DataFrame:
    """Detect charges repeating a card, merchant and amount within a minute under another ID."""
    return patterns.detect_duplicate_charges(load_silver_rows(spark, archive))


DUPLICATE_CHARGES_SQL = f"""
WITH {SILVER_CTE},
charges AS (
    SELECT transaction_id, card_id, min(event_time_utc_ts) AS event_time_utc_ts, amount, merchant
    FROM silver WHERE merchant IS NOT NULL GROUP BY ALL
)
SELECT *, lag(transaction_id) OVER alike AS previous_transaction_id,
       (epoch_us(event_time_utc_ts) - epoch_us(lag(event_time_utc_ts) OVER alike)) / 1e6
           AS gap_seconds
FROM charges
WINDOW alike AS (PARTITION BY card_id, merchant, amount ORDER BY event_time_utc_ts, transaction_id)
QUALIFY gap_seconds <= 60
"""


def high_risk_day_streaks(spark: SparkSession, archive: str) -> DataFrame:
    """Find streaks of two or more consecutive high-risk days for each card."""
    return patterns.detect_risk_streaks(load_gold_rows(spark, archive))


HIGH_RISK_DAY_STREAKS_SQL = f"""
WITH {GOLD_CTE},
flagged AS (FROM gold WHERE is_card_high_risk_day = 1),
starts AS (
    SELECT f.card_id, f.transaction_date AS first_date
    FROM flagged f ANTI JOIN flagged p
      ON p.card_id = f.card_id AND p.transaction_date = f.transaction_date - 1
)
SELECT f.card_id, first_date, max(transaction_date) AS last_date, count(*)::INT AS streak_days,
       sum(total_amount) AS total_amount, sum(high_risk_tx_count)::BIGINT AS high_risk_tx_count
FROM flagged f ASOF JOIN starts s ON s.card_id = f.card_id AND first_date <= transaction_date
GROUP BY ALL HAVING count(*) >= 2
"""


def split_payments(spark: SparkSession, archive: str) -> DataFrame:
    """Detect large purchases split into payments too small to trigger the amount rule."""
    return patterns.detect_split_payments(load_silver_rows(spark, archive))


SPLIT_PAYMENTS_SQL = f"""
WITH {SILVER_CTE},
parts AS (
    SELECT card_id, merchant, transaction_date, transaction_id, max(amount) AS part,
           min(epoch_us(event_time_utc_ts)) AS paid_at
    FROM silver WHERE merchant IS NOT NULL GROUP BY ALL HAVING part <= 1000
)
SELECT card_id, merchant, transaction_date, count(*) AS part_count, sum(part) AS total_amount,
       max(part) AS max_amount, (max(paid_at) - min(paid_at)) / 1e6 AS span_seconds
FROM parts GROUP BY ALL HAVING total_amount > 1000.005
"""


def dormant_card_reactivations(spark: SparkSession, archive: str) -> DataFrame:
    """Detect cards that spend at least twice their prior daily peak after 10+ inactive days."""
    return patterns.detect_reactivations(load_gold_rows(spark, archive))


DORMANT_CARD_REACTIVATIONS_SQL = f"""
WITH {GOLD_CTE}
SELECT g.card_id, g.transaction_date,
       (min(g.transaction_date - p.transaction_date) - 1)::INT AS idle_days, g.tx_count,
       g.total_amount, g.high_risk_tx_count, max(p.total_amount) AS previous_peak
FROM gold g JOIN gold p ON p.card_id = g.card_id AND p.transaction_date < g.transaction_date
GROUP BY ALL HAVING idle_days >= 10 AND min(g.total_amount - 2 * p.total_amount) > -0.005
"""
