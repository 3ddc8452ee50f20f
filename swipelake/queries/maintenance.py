"""Table maintenance queries. Each builds its tables, modifies them, and returns the result."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipelake.functions.risk import volume_aggregates
from swipelake.operators.card_profiles import closed_cards
from swipelake.operators.changes import restated_card_days
from swipelake.operators.layers import card_daily_features, to_bronze
from swipelake.plans import maintenance, medallion, retention
from swipelake.queries.inputs import (
    BRONZE_FILTER_SQL,
    FLAGGED_COUNT_SQL,
    GOLD_CTE,
    SILVER_COLUMNS_SQL,
    SILVER_CTE,
    event_time_sql,
    gold_sql,
    load_silver_rows,
    silver_sql,
    write_silver_table,
)
from swipelake.schemas import CARD_DAY_KEYS
from swipelake.sources.archive import read_feed
from swipelake.sources.tables import Table, bronze_table, gold_table, silver_table
from swipelake.workspace import Workspace

FIRST_BUILD = datetime(2024, 3, 15, 12, tzinfo=UTC)


def _build_gold_as_of(
    built_at: datetime, silver: DataFrame, workspace: Workspace
) -> Table:
    gold = gold_table(workspace.spark, workspace.path("gold"))
    gold.overwrite(card_daily_features(silver.filter(col("landed_at") < built_at)))
    return gold


def gold_date_range_refresh(
    spark: SparkSession,
    archive: str,
    first: date = date(2024, 3, 13),
    last: date = date(2024, 3, 19),
    built_at: datetime = FIRST_BUILD,
) -> DataFrame:
    """Build gold from rows landed before ``built_at``, then refresh the given date range."""
    workspace = Workspace(spark, "range-refresh")
    gold = _build_gold_as_of(built_at, load_silver_rows(spark, archive), workspace)
    silver = write_silver_table(workspace, archive)
    medallion.refresh_gold_dates(spark, silver.path, gold.path, first, last)
    return gold.read()


GOLD_DATE_RANGE_REFRESH_SQL = f"""
WITH {SILVER_CTE},
counted AS (
    FROM silver
    WHERE landed_at < TIMESTAMPTZ '2024-03-15 12:00:00Z'
       OR transaction_date BETWEEN '2024-03-13' AND '2024-03-19'
)
{gold_sql("counted")}
"""


def gold_late_arrival_merge(
    spark: SparkSession, archive: str, built_at: datetime = FIRST_BUILD
) -> DataFrame:
    """Build gold from rows landed before ``built_at``, then merge in the late-arriving rows."""
    workspace = Workspace(spark, "late-merge")
    silver_df = load_silver_rows(spark, archive)
    gold = _build_gold_as_of(built_at, silver_df, workspace)
    silver = write_silver_table(workspace, archive)
    late_arrivals = silver_df.filter(col("landed_at") >= built_at)
    merge_actions = maintenance.merge_late_arrivals(
        late_arrivals, silver.path, gold.path
    )
    return (
        gold.read()
        .join(merge_actions, CARD_DAY_KEYS, "left")
        .fillna({"merge_action": "KEPT"})
    )


GOLD_LATE_ARRIVAL_MERGE_SQL = f"""
WITH {GOLD_CTE},
actions AS (
    SELECT card_id, transaction_date,
           CASE WHEN max(landed_at) < TIMESTAMPTZ '2024-03-15 12:00:00Z' THEN 'KEPT'
                WHEN min(landed_at) < TIMESTAMPTZ '2024-03-15 12:00:00Z' THEN 'UPDATED'
                ELSE 'INSERTED' END AS merge_action
    FROM silver GROUP BY card_id, transaction_date
)
FROM gold JOIN actions USING (card_id, transaction_date)
"""


def gold_stale_date_repair(
    spark: SparkSession, archive: str, built_at: datetime = FIRST_BUILD
) -> DataFrame:
    """Build gold from rows landed before ``built_at``, then detect and repair stale dates."""
    silver = load_silver_rows(spark, archive)
    gold = _build_gold_as_of(built_at, silver, Workspace(spark, "stale-dates"))
    return maintenance.repair_stale_dates(silver, gold.path)


GOLD_STALE_DATE_REPAIR_SQL = f"""
WITH {SILVER_CTE}
SELECT transaction_date, count(*) FILTER (is_late) AS missing_tx_count,
       round(sum(if(is_late, amount, 0)), 2) AS missing_total_amount,
       count(*) FILTER (is_late AND is_high_risk = 1) AS missing_high_risk_tx_count,
       bool_or(is_late) AS is_stale
FROM (SELECT *, landed_at >= TIMESTAMPTZ '2024-03-15 12:00:00Z' AS is_late FROM silver)
GROUP BY transaction_date
"""


def silver_apply_corrections(spark: SparkSession, archive: str) -> DataFrame:
    """Write silver, apply the corrections feed, and return the corrected table."""
    silver = write_silver_table(Workspace(spark, "corrected"), archive)
    corrections = read_feed(spark, archive, "transaction_corrections")
    return maintenance.apply_corrections(corrections, silver.path)


CORRECTED_ROWS = f"""
winners AS (
    FROM transaction_corrections
    WHERE transaction_id IS NOT NULL AND change_type IN ('UPSERT', 'DELETE')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id ORDER BY changed_at DESC, correction_id DESC)
),
corrected AS (
    SELECT {SILVER_COLUMNS_SQL}, false AS corrected FROM silver ANTI JOIN winners USING (transaction_id)
    UNION ALL
    SELECT {SILVER_COLUMNS_SQL}, true FROM ({silver_sql("winners WHERE change_type = 'UPSERT'")})
)"""

SILVER_APPLY_CORRECTIONS_SQL = f"WITH {SILVER_CTE}, {CORRECTED_ROWS} FROM corrected"


def gold_restatement(spark: SparkSession, archive: str) -> DataFrame:
    """Return the card-days changed by corrections, with their totals before and after."""
    corrections = read_feed(spark, archive, "transaction_corrections")
    return restated_card_days(load_silver_rows(spark, archive), corrections)


GOLD_RESTATEMENT_SQL = f"""
WITH {GOLD_CTE}, {CORRECTED_ROWS}, restated AS ({gold_sql("corrected")})
SELECT card_id, transaction_date,
       CASE WHEN o.tx_count IS NULL THEN 'ADDED' WHEN n.tx_count IS NULL THEN 'REMOVED'
            ELSE 'CHANGED' END AS change_kind,
       coalesce(o.tx_count, 0) AS old_tx_count, coalesce(n.tx_count, 0) AS new_tx_count,
       coalesce(o.total_amount, 0) AS old_total_amount,
       coalesce(n.total_amount, 0) AS new_total_amount,
       coalesce(o.high_risk_tx_count, 0) AS old_high_risk_tx_count,
       coalesce(n.high_risk_tx_count, 0) AS new_high_risk_tx_count
FROM gold o FULL JOIN restated n USING (card_id, transaction_date)
WHERE old_tx_count <> new_tx_count OR old_high_risk_tx_count <> new_high_risk_tx_count
   OR abs(old_total_amount - new_total_amount) > 0.005
"""


def silver_compaction(spark: SparkSession, archive: str) -> DataFrame:
    """Write silver in daily loads, compact it, and return totals and file counts per date."""
    silver = silver_table(spark, Workspace(spark, "loads").path("silver"))
    maintenance.append_daily_loads(load_silver_rows(spark, archive), silver.path)
    file_counts = maintenance.compact(silver)
    totals = silver.read().groupBy("transaction_date").agg(*volume_aggregates())
    return totals.join(file_counts, "transaction_date")


SILVER_DAILY_TOTALS_SQL = f"""
WITH {SILVER_CTE}
SELECT transaction_date, count(*) AS tx_count, sum(amount) AS total_amount,
       {FLAGGED_COUNT_SQL} AS high_risk_tx_count
FROM silver GROUP BY transaction_date
"""


def _build_lake(workspace: Workspace, archive: str) -> medallion.Lake:
    spark = workspace.spark
    lake = medallion.Lake.under(workspace.path("lake"))
    raw = read_feed(spark, archive, "raw_transactions")
    bronze_table(spark, lake.bronze).overwrite(to_bronze(raw))
    medallion.build_silver(spark, lake.bronze, lake.silver)
    medallion.build_gold(spark, lake.silver, lake.gold)
    return lake


def purge_closed_cards(spark: SparkSession, archive: str) -> DataFrame:
    """Build all three layers, purge closed cards, and return the deleted row counts per card."""
    lake = _build_lake(Workspace(spark, "purged"), archive)
    return maintenance.purge_cards(
        closed_cards(read_feed(spark, archive, "card_updates")), lake
    )


LAKE_ROWS = f"""{GOLD_CTE},
bronze AS (
    FROM (SELECT *, {event_time_sql("event_time_utc")} AS event_time_utc_ts FROM raw_transactions)
    WHERE {BRONZE_FILTER_SQL}
)"""

PURGE_CLOSED_CARDS_SQL = f"""
WITH {LAKE_ROWS},
latest AS (
    FROM card_updates
    QUALIFY 1 = row_number() OVER (PARTITION BY card_id ORDER BY changed_at DESC, update_id DESC)
)
SELECT card_id,
       (SELECT count(*) FROM bronze b WHERE b.card_id = c.card_id) AS bronze_rows,
       (SELECT count(*) FROM silver s WHERE s.card_id = c.card_id) AS silver_rows,
       (SELECT count(*) FROM gold g WHERE g.card_id = c.card_id) AS gold_rows
FROM latest c WHERE card_status = 'CLOSED'
"""


def lake_retention(
    spark: SparkSession, archive: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Build the lake, archive bronze and silver rows before ``cutoff``, and summarise storage."""
    workspace = Workspace(spark, "retention")
    lake = _build_lake(workspace, archive)
    expired_path = workspace.path("expired")
    retention.apply_retention(spark, lake, expired_path, cutoff)
    return retention.summarise_storage(spark, lake, expired_path)


LAKE_RETENTION_SQL = f"""
WITH {LAKE_ROWS},
stored(layer, transaction_date, amount, flags) AS (
    SELECT 'bronze', event_time_utc_ts::DATE, amount, if(is_high_risk = 1, 1, 0) FROM bronze
    UNION ALL SELECT 'silver', transaction_date, amount, if(is_high_risk = 1, 1, 0) FROM silver
    UNION ALL SELECT 'gold', transaction_date, total_amount, high_risk_tx_count FROM gold
)
SELECT layer, if(layer <> 'gold' AND transaction_date < '2024-03-01', 'ARCHIVE', 'LIVE') AS store,
       transaction_date, count(*) AS row_count, sum(amount) AS total_amount,
       sum(flags)::BIGINT AS high_risk_tx_count
FROM stored GROUP BY ALL
"""
