"""Tests that heavily duplicated rows (data skew) are spread across tasks without changing results."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, unix_micros, when

from swipelake.llm import pseudo_likelihood, repeats
from swipelake.llm.mixing import assign_cyclic_weights, plan_mix
from swipelake.llm.sharding import assign_shards
from swipelake.llm.simhash import drop_near_duplicates
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, generate_prose


def test_sharding_spreads_skewed_rows_across_tasks(spark):
    is_duplicate = col("id") % 3 == 0
    docs = spark.range(60_000).select(
        when(~is_duplicate, col("id")).alias("doc_id"), lit("same").alias("text")
    )
    sharded_pdf = (
        assign_shards(docs, 16).withColumn("task", spark_partition_id()).toPandas()
    )
    assert sorted(sharded_pdf.slot * 16 + sharded_pdf.shard) == list(range(60_000))
    duplicates_pdf = sharded_pdf[sharded_pdf.doc_id.isna()]
    assert sorted(duplicates_pdf.row_number) == list(range(40_000, 60_000))
    assert duplicates_pdf.task.value_counts().max() <= len(duplicates_pdf) / 2


def test_sharding_is_deterministic_for_duplicates_differing_in_other_columns(
    spark, monkeypatch
):
    timestamps = [datetime(2024, 1, 1, microsecond=n, tzinfo=UTC) for n in (1, 2)]
    rows = [
        (doc_id, "same", *labels, timestamp, {"n": n})
        for doc_id in (1, None)
        for labels in [("a", None), (None, "a")]
        for timestamp in timestamps
        for n in (0, 0, 0, 0, 0, 1)
    ] + [(2, "alone", None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, at timestamp, m map<string,int>"

    def collect_sharded_rows(rows):
        sharded_df = assign_shards(spark.createDataFrame(rows, schema), 4)
        return collect_rows(
            sharded_df.withColumns({"m": col("m")["n"], "at": unix_micros("at")})
        )

    expected = collect_sharded_rows(rows)
    assert_same_rows(collect_sharded_rows(rows[::-1]), expected)
    monkeypatch.setattr(repeats, "MAX_REPEATS", 2)
    assert_same_rows(collect_sharded_rows(rows), expected)


def test_skew_handling_does_not_change_mix(spark, monkeypatch):
    duplicates = [(None, "w " * 5, lang, None) for lang in ("ka", "zu")] * 6
    docs = documents(spark, [*duplicates, *((n, "w " * 5) for n in range(20))])
    mix = plan_mix(docs, assign_cyclic_weights(docs, [1, 1]))
    expected = collect_rows(mix.apply_to(docs))
    assert sum(row[0] is None for row in expected) == 16
    monkeypatch.setattr(repeats, "MAX_REPEATS", 2)
    assert_same_rows(mix.apply_to(docs), expected)


def test_deduplication_is_independent_of_input_order(spark):
    rows = [(1, "same text", "ka", source) for source in ("web", "books", None)]
    forward_result, reversed_result = (
        collect_rows(drop_near_duplicates(documents(spark, r)))
        for r in (rows, rows[::-1])
    )
    assert len(forward_result) == 1 and forward_result == reversed_result


def test_training_groups_are_bounded_and_include_all_duplicates(spark, monkeypatch):
    group_sizes = []

    def record_group_sizes(grouped_df, groups, network, weights, rate):
        group_sizes.extend(
            size for _, size in collect_rows(grouped_df.groupBy("group").count())
        )
        return weights

    monkeypatch.setattr(repeats, "MAX_REPEATS", 10)
    monkeypatch.setattr(pseudo_likelihood, "GROUP_TOKENS", 1000)
    monkeypatch.setattr(pseudo_likelihood, "_train_round", record_group_sizes)
    docs = documents(
        spark, [(n, generate_prose(n, 20)) for n in [*range(400), *[0] * 200]]
    )
    pseudo_likelihood.train_masked_model(pseudo_likelihood.encode(docs), rounds=1)
    assert sum(group_sizes) == 600
    assert max(group_sizes) == pytest.approx(50, abs=30)
