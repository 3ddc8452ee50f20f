"""Tests for physical plans: predicate pushdown, column pruning, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    lit,
    md5,
    nullif,
    spark_partition_id,
    sqrt,
    substring,
    timestamp_micros,
    when,
)

from swipelake.operators import breakdowns, card_history, disputes, skew, timelines
from swipelake.operators.layers import card_daily_features, to_silver
from swipelake.queries import feeds, reports
from swipelake.queries.inputs import load_gold_rows, load_live_rows
from tests.comparing import assert_same_rows, plan_of
from tests.samples import timestamp_at

# These settings make Spark plan a few thousand rows as it would a terabyte-scale table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def steps(df, node_pattern):
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan_of(df), re.MULTILINE))


def test_gold_reads_six_columns_and_shuffles_partial_aggregates_once(
    spark, sample_archive
):
    gold_df = load_gold_rows(spark, sample_archive)
    plan = plan_of(gold_df)
    assert steps(gold_df, "Exchange") == 1
    assert "partial_sum(amount" in plan
    assert re.search(
        r"PushedFilters: .*IsNotNull\(card_id\).*GreaterThan\(amount,0.0\)", plan
    )
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 6


@pytest.mark.parametrize(
    "query",
    [
        feeds.risk_score_rules,
        feeds.high_risk_transactions,
        feeds.parse_message_envelopes,
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, sample_archive, query):
    assert steps(query(spark, sample_archive), "Exchange") == 0


def test_json_is_parsed_once_despite_downstream_filters(spark, sample_archive):
    assert plan_of(load_live_rows(spark, sample_archive)).count("from_json(") == 1


def test_top_n_queries_apply_limit_per_partition_first(spark, sample_archive):
    top_cards_df = reports.top_cards_by_total_amount(spark, sample_archive)
    assert steps(top_cards_df, "TakeOrderedAndProject") == 1
    assert "10, Partial" in plan_of(reports.daily_review_queue(spark, sample_archive))


@pytest.fixture
def lopsided(spark):
    """Return skewed silver data where a third of the rows share a card, date and transaction ID."""
    row_id = col("id")
    skewed_key = when(row_id % 3 == 0, "hot").otherwise((row_id % 500).cast("string"))
    return to_silver(
        spark.range(0, 30_000, numPartitions=8).select(
            skewed_key.alias("transaction_id"),
            skewed_key.alias("card_id"),
            md5(row_id.cast("string")).alias("merchant"),
            sqrt(row_id + 1).alias("amount"),
            lit(0).alias("is_high_risk"),
            lit(0.0).alias("risk_score"),
            timestamp_micros(row_id * 2_345_677).alias("event_time_utc_ts"),
        )
    )


def make_fraud_reports(silver):
    return silver.select(
        "transaction_id",
        lit("FRAUD").alias("reason"),
        lit(timestamp_at()).alias("reported_at"),
    )


def summarised(silver):
    max_amounts_df = silver.groupBy("card_id").agg(F.max("amount").alias("peak"))
    share = F.sum(col("amount") / col("peak")).alias("share")
    return skew.aggregate_after_join(
        skew.skew_safe_join(silver, max_amounts_df, "card_id"), ["card_id"], share
    )


SKEWED_JOINS = {
    "summary": (summarised, 1),
    "labels": (lambda df: disputes.with_labels(df, make_fraud_reports(df)), 1),
    "compromise": (
        lambda df: disputes.find_points_of_compromise(df, make_fraud_reports(df)),
        2,
    ),
    "outliers": (card_history.amount_outliers, 1),
    "prior": (
        lambda df: card_history.with_prior_features(df, card_daily_features(df)),
        1,
    ),
}


@pytest.mark.parametrize(("operator", "joins"), SKEWED_JOINS.values(), ids=SKEWED_JOINS)
def test_hot_key_triggers_aqe_skew_join(lopsided, configured, operator, joins):
    previous_day_df = lopsided.withColumn(
        "transaction_date", date_sub("transaction_date", 1)
    ).limit(300)
    with configured(LARGE_TABLE_CONF):
        result_df = operator(lopsided.union(previous_day_df))
        result_df.toArrow()
        assert steps(result_df, r"SortMergeJoin\(skew=true") == joins


def test_first_use_features_have_bounded_partition_sizes(lopsided, monkeypatch):
    monkeypatch.setattr(timelines, "TASK_ROWS", 1000)
    attributes = {
        name: substring("merchant", 1, n)
        for n, name in enumerate(card_history.USE_COUNT_COLUMNS, 1)
    }
    features_df = card_history.first_use_features(
        lopsided.filter("card_id != 'hot'").withColumns(attributes)
    )
    partition_ids = features_df.withColumn("task", spark_partition_id()).toArrow()[
        "task"
    ]
    assert len(partition_ids) == 20_000
    assert max(partition_ids.value_counts().field("counts").to_pylist()) <= 2000


def test_expand_is_only_used_for_high_volume_customer_days(lopsided, monkeypatch):
    monkeypatch.setattr(timelines, "TASK_ROWS", 1000)
    country = nullif(substring("merchant", 1, 1), lit("0"))
    silver_df = lopsided.withColumns(
        {"customer_id": col("card_id"), "country": country, "channel": lit("ONLINE")}
    )
    baseline_df = breakdowns.customer_daily_metrics(silver_df)
    assert steps(baseline_df, "Expand") == 0
    assert baseline_df.rdd.getNumPartitions() == 30
    monkeypatch.setattr(breakdowns, "BUSY_DAY_ROWS", 500)
    expanded_df = breakdowns.customer_daily_metrics(silver_df)
    assert steps(expanded_df, "Expand") == 1
    assert_same_rows(expanded_df, baseline_df)
