"""Reports over the gold table.

Floating-point sums vary slightly with summation order. To stay deterministic, rankings compare
rounded values and break ties by card and date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, row_number, unix_date

from swipelake.operators.common import union_by_name
from swipelake.operators.ranking import top_n_rows

TREND_DAYS = 7


def top_cards_by_total(gold: DataFrame, count: int = 10) -> DataFrame:
    """Return the cards with the highest total spend across all dates."""
    card_totals = gold.groupBy("card_id").agg(
        F.sum("total_amount").alias("total_amount_sum")
    )
    return top_n_rows(card_totals, count, -F.round("total_amount_sum", 2), "card_id")


def top_card_days(gold: DataFrame, count: int = 10) -> DataFrame:
    """Return the card-days with the most high-risk transactions."""
    return top_n_rows(
        gold, count, -col("high_risk_tx_count"), "card_id", "transaction_date"
    )


def count_card_days_by_flag(gold: DataFrame) -> DataFrame:
    """Count card-days by high-risk flag."""
    return gold.groupBy("is_card_high_risk_day").agg(
        F.count("*").alias("card_day_count")
    )


def top_cards_by_ratio(gold: DataFrame, count: int = 5) -> DataFrame:
    """Return the cards with the highest average daily high-risk ratio, unweighted by volume."""
    avg_ratios = gold.groupBy("card_id").agg(
        avg("high_risk_ratio").alias("avg_high_risk_ratio")
    )
    return top_n_rows(avg_ratios, count, -F.round("avg_high_risk_ratio", 6), "card_id")


def latest_daily_totals(gold: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Return daily spend for the most recent dates with data, newest first."""
    daily_totals = gold.groupBy("transaction_date").agg(
        F.sum("total_amount").alias("daily_total_amount")
    )
    return top_n_rows(daily_totals, days, -unix_date("transaction_date"))


def numbered_day_counts(gold: DataFrame) -> DataFrame:
    return top_n_rows(count_card_days_by_flag(gold), 2, "is_card_high_risk_day")


NAMED_REPORTS = {
    "top_cards_by_total_amount": top_cards_by_total,
    "top_high_risk_card_days": top_card_days,
    "high_risk_day_counts": numbered_day_counts,
    "top_cards_by_avg_high_risk_ratio": top_cards_by_ratio,
    "daily_total_amount_last7": latest_daily_totals,
}


def standard_reports(
    gold: DataFrame, recent_gold: DataFrame | None = None
) -> DataFrame:
    """Union the five standard reports into one table with ``report`` and ``report_value`` columns.

    Pass ``recent_gold`` to restrict the daily trend's input to the dates it reports on.
    """
    recent_gold = gold if recent_gold is None else recent_gold
    card_days = gold.select("card_id", "transaction_date", "high_risk_tx_count")
    reports = {
        "top_cards": (top_cards_by_total(gold), "total_amount_sum"),
        "top_card_days": (top_card_days(card_days), "high_risk_tx_count"),
        "day_counts": (numbered_day_counts(gold), "card_day_count"),
        "top_ratio_cards": (top_cards_by_ratio(gold), "avg_high_risk_ratio"),
        "daily_trend": (latest_daily_totals(recent_gold), "daily_total_amount"),
    }
    combined_df = union_by_name(
        report_df.withColumns(
            {"report": lit(name), "report_value": col(value_col).cast("double")}
        )
        for name, (report_df, value_col) in reports.items()
    )
    return combined_df.select(
        "report",
        "position",
        "card_id",
        "transaction_date",
        "is_card_high_risk_day",
        "report_value",
    )


def build_review_queue(gold: DataFrame, cards_per_day: int = 10) -> DataFrame:
    """Return the highest-priority flagged cards per date for analyst review.

    Spark applies the limit within each task before the shuffle, so high-volume dates stay cheap.
    """
    priority_window = Window.partitionBy("transaction_date").orderBy(
        desc("high_risk_tx_count"), F.round("total_amount", 2).desc(), "card_id"
    )
    return (
        gold.filter(
            (col("is_card_high_risk_day") == 1) | (col("has_extreme_risk") == 1)
        )
        .select(
            "transaction_date",
            row_number().over(priority_window).alias("position"),
            "card_id",
            "tx_count",
            "total_amount",
            "high_risk_tx_count",
            "high_risk_ratio",
            "max_risk_score",
        )
        .filter(col("position") <= cards_per_day)
    )
