"""Data quality checks for dropped, invalid and late-arriving records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from swipelake.functions import cleaning, risk
from swipelake.functions.times import DAY, seconds_between, utc_date
from swipelake.operators.changes import AMOUNT_TOLERANCE
from swipelake.operators.layers import with_event_time
from swipelake.operators.quantiles import histogram, order_statistics, percentile_rank
from swipelake.workspace import Workspace

MAX_REJECTED_SHARE = 0.05
SCORE_TOLERANCE = 0.001

# Relative tolerance for floating-point error caused by summation order in large sums.
SUMMATION_TOLERANCE = 1e-13


def reconcile_layers(raw: DataFrame) -> DataFrame:
    """Return row counts, transaction totals and dropped counts for raw, bronze, silver and gold.

    All four layers are computed in one scan by grouping on card-day and layer membership flags.
    """
    layer_flags = {
        "in_bronze": cleaning.has_keys()
        & cleaning.has_amount()
        & cleaning.has_event_time(),
        "in_silver": cleaning.is_clean(),
    }
    card_day_totals = (
        with_event_time(raw.withColumn("amount", cleaning.nan_to_null("amount")))
        .withColumns(layer_flags)
        .groupBy("card_id", utc_date("event_time_utc_ts"), *layer_flags)
        .agg(*risk.volume_aggregates())
    )

    def sum_where(name: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(name))))

    def summarize_layer(
        name: str,
        in_layer: Column,
        in_upstream: Column,
        row_count: Column | None = None,
    ) -> Column:
        tx_count = sum_where("tx_count", in_layer)
        return struct(
            lit(name).alias("layer"),
            (tx_count if row_count is None else row_count).alias("row_count"),
            tx_count.alias("tx_count"),
            (sum_where("tx_count", in_upstream) - tx_count).alias("dropped_count"),
            sum_where("total_amount", in_layer).alias("total_amount"),
            sum_where("high_risk_tx_count", in_layer).alias("high_risk_tx_count"),
        )

    in_raw = lit(True)
    in_bronze = col("in_bronze")
    in_silver = col("in_silver")
    layer_summaries = array(
        summarize_layer("raw", in_raw, in_raw),
        summarize_layer("bronze", in_bronze, in_raw),
        summarize_layer("silver", in_silver, in_bronze),
        summarize_layer("gold", in_silver, in_silver, row_count=count_if(in_silver)),
    )
    return card_day_totals.agg(layer_summaries.alias("layers")).select(inline("layers"))


def reconcile_control_totals(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Compare daily control totals between silver and gold, and flag stale dates.

    Differences in transaction count, amount and high-risk count are silver minus gold, so a
    negative value means gold is overstated. Both sides are partially aggregated by date during the
    scan, making this far cheaper than a rebuild. Changes that preserve all three totals are not
    detected.
    """
    silver_totals = silver.groupBy("transaction_date").agg(*risk.volume_aggregates())
    gold_totals = gold.groupBy("transaction_date").agg(*risk.volume_rollup_aggregates())
    diffs = {
        f"missing_{name}": zeroifnull(f"silver.{name}") - zeroifnull(f"gold.{name}")
        for name in silver_totals.columns[1:]
    }
    tolerance = greatest(
        col("silver.total_amount") * SUMMATION_TOLERANCE, lit(AMOUNT_TOLERANCE)
    )
    amount_diff = diffs["missing_total_amount"]
    amounts_match = (col("silver.total_amount") == col("gold.total_amount")) | (
        F.abs(amount_diff) < tolerance
    )
    diffs["missing_total_amount"] = when(amounts_match, 0.0).otherwise(
        F.round(amount_diff, 2)
    )
    return (
        silver_totals.alias("silver")
        .join(gold_totals.alias("gold"), "transaction_date", "full")
        .select("transaction_date", *(diff.alias(name) for name, diff in diffs.items()))
        .withColumn("is_stale", greatest(*(col(name) != 0 for name in diffs)))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile string and numeric columns: null counts, exact distinct counts, ranges and top values.

    Value frequencies are computed in a single scan, and all metrics are derived from them.
    """
    is_string_by_column = {
        field.name: isinstance(field.dataType, StringType) for field in df.schema
    }
    value_structs = [
        struct(
            lit(name).alias("column_name"),
            (col(name) if is_string else lit(None)).cast("string").alias("text"),
            (lit(None) if is_string else cleaning.nan_to_null(name))
            .cast("double")
            .alias("number"),
        )
        for name, is_string in is_string_by_column.items()
    ]
    text = col("text")
    number = col("number")
    count = col("count")
    is_null = text.isNull() & number.isNull()
    most_frequent = F.min(
        when(text.isNotNull(), struct((-count).alias("rarity"), text))
    )
    column_stats = (
        df.select(inline(array(*value_structs)))
        .groupBy("column_name", "text", "number")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(is_null, count)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.sum(when(text == "", count)).alias("empty_count"),
            F.max(length(text)).alias("max_length"),
            most_frequent["text"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            (F.sum(number * count) / F.sum(when(number.isNotNull(), count))).alias(
                "mean_value"
            ),
        )
    )
    column_names_df = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    is_string_column = col("column_name").isin(
        [name for name, is_string in is_string_by_column.items() if is_string]
    )
    return (
        column_names_df.join(column_stats, "column_name", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .withColumn("empty_count", when(is_string_column, zeroifnull("empty_count")))
    )


def validate_daily_loads(
    raw: DataFrame, max_rejected_share: float = MAX_REJECTED_SHARE
) -> DataFrame:
    """Count rule violations per landing date and check the rejection rate against the threshold."""
    violations = {
        "missing_key": ~cleaning.has_keys(),
        "bad_amount": ~cleaning.has_positive_amount(),
        "bad_time": ~cleaning.has_event_time(),
        "rejected": ~cleaning.is_clean(),
        "bad_score": ~col("risk_score").between(0, risk.MAX_SCORE),
        "bad_flag": ~col("is_high_risk").isin(0, 1),
        "unknown_channel": ~col("channel").isin(*risk.CHANNELS),
    }
    return (
        with_event_time(raw)
        .groupBy(utc_date("landed_at").alias("landed_date"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        .withColumn("passed", col("rejected") / col("row_count") <= max_rejected_share)
    )


def audit_scores(silver: DataFrame) -> DataFrame:
    """Return rows whose score or flag is missing or inconsistent with the risk rule.

    A score is valid if it matches the rule either with or without the anomaly points.
    """
    score = col("risk_score")
    flag = col("is_high_risk")
    base_score = F.round(risk.rule_score(lit(False)), 2)
    anomaly_score = least(base_score + risk.ANOMALY_POINTS, lit(risk.MAX_SCORE))
    finding = (
        when(score.isNull(), "MISSING_SCORE")
        .when(
            least(F.abs(score - base_score), F.abs(score - anomaly_score))
            > SCORE_TOLERANCE,
            "WRONG_SCORE",
        )
        .when(flag.isNull(), "MISSING_FLAG")
        .when(flag != risk.rule_flag(score), "WRONG_FLAG")
    )
    return silver.select(
        "transaction_id",
        "card_id",
        score,
        flag,
        base_score.alias("base_score"),
        finding.alias("finding"),
    ).filter(col("finding").isNotNull())


def compute_arrival_lags(silver: DataFrame) -> DataFrame:
    """Compute arrival lag statistics in seconds per event date, including exact percentiles."""
    lag = col("lag")
    is_late = lag > DAY.total_seconds()
    lags = silver.withColumn("lag", seconds_between("event_time_utc_ts", "landed_at"))
    rank_fns = {"p50_lag": percentile_rank(50), "p99_lag": percentile_rank(99)}
    additive_aggs = {
        "tx_count": F.count("*"),
        "early_count": count_if(lag < 0),
        "late_count": count_if(is_late),
        "late_amount": risk.amount_where(is_late),
    }
    max_aggs = {"max_lag": F.max(lag), "last_landed_at": F.max("landed_at")}
    keys = ["transaction_date"]
    measures = [
        measure.alias(name) for name, measure in (additive_aggs | max_aggs).items()
    ]
    bins = Workspace(silver.sparkSession, "lags").store(
        histogram(lags, keys, "lag", *measures)
    )
    return (
        bins.groupBy(*keys)
        .agg(
            *(F.sum(c).alias(c) for c in additive_aggs),
            *(F.max(c).alias(c) for c in max_aggs),
        )
        .join(order_statistics(lags, keys, "lag", rank_fns, bins), keys)
        .select(*keys, *additive_aggs, *rank_fns, *max_aggs)
    )
