"""Test sketches against exact counts, and models against reference solutions or held-out labels."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, date_from_unix_date, lit, when

from swipelake.models import anomalies, forecast, fraud, logistic, segments
from swipelake.models.logistic import LogisticModel
from swipelake.operators import sketches
from swipelake.operators.layers import card_daily_features
from swipelake.queries import estimates, streams
from swipelake.queries.inputs import GOLD_CTE, LABELLED_CTE, LIVE_CTE, load_silver_rows
from swipelake.sources.archive import read_feed
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    collect_rows,
    run_sql_as_dicts,
)
from tests.samples import timestamp_at, make_feed_df, silver, make_transaction

CUTOFF = estimates.TRAINING_CUTOFF


def table(df):
    return pd.DataFrame(collect_dicts(df))


def load_labelled_rows(archive):
    return pd.DataFrame(run_sql_as_dicts(archive, f"WITH {LABELLED_CTE} FROM labelled"))


def gold(archive):
    return pd.DataFrame(run_sql_as_dicts(archive, f"WITH {GOLD_CTE} FROM gold"))


def load_fraud_ids(archive):
    reports = run_sql_as_dicts(archive, "FROM chargebacks WHERE reason = 'FRAUD'")
    return {row["transaction_id"] for row in reports}


def auc(is_fraud, scores):
    positives = is_fraud.sum()
    rank_sum = scores.rank()[is_fraud].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(scores) - positives)
    )


def test_active_card_estimates_are_exact_at_low_cardinality(spark, archive):
    pdf = load_labelled_rows(archive)

    def count_cards(day, span):
        in_window = (pdf.transaction_date <= day) & (
            pdf.transaction_date > day - timedelta(span)
        )
        return pdf.card_id[in_window].nunique()

    assert_same_rows(
        estimates.approx_active_cards(spark, archive),
        [
            (day, count, count_cards(day, 1), count_cards(day, 7), count_cards(day, 30))
            for day, count in Counter(pdf.transaction_date).items()
        ],
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(300_000).select(
        (col("id") % 200_000).cast("string").alias("card_id"),
        date_from_unix_date((col("id") / 100_000).cast("int")).alias(
            "transaction_date"
        ),
    )
    baseline = sorted(collect_rows(sketches.estimate_active_cards(df).drop("tx_count")))
    assert baseline[-1][1:] == pytest.approx((100_000, 200_000, 200_000), rel=0.03)
    with_duplicates_df = sketches.estimate_active_cards(df.union(df).repartition(5))
    assert sorted(collect_rows(with_duplicates_df.drop("tx_count"))) == baseline


def test_amount_quantiles_are_within_rank_error(spark, archive):
    amounts = {}
    for row in load_labelled_rows(archive).sort_values("amount").itertuples():
        amounts.setdefault((row.country, row.channel), []).append(row.amount)
    actual = collect_rows(estimates.approx_amount_quantiles(spark, archive))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in amounts.items()
    }
    for country, channel, size, *quantiles in actual:
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.002) * size))
            max_rank = math.ceil((probability + 0.002) * size) + 1
            assert value in amounts[country, channel][min_rank - 1 : max_rank]


def test_live_feed_heavy_hitters_are_within_error_bounds(spark, archive):
    live_rows = run_sql_as_dicts(
        archive, f"WITH {LIVE_CTE} SELECT card_id, customer_id, merchant FROM live"
    )
    counts = Counter(
        item for row in live_rows for item in row.items() if item[1] is not None
    )
    actual = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_heavy_hitters(spark, archive))
    }
    assert {
        key for key, count in counts.items() if count >= 0.005 * len(live_rows)
    } <= set(actual)
    for key, estimate in actual.items():
        assert counts[key] >= 0.0025 * len(live_rows)
        assert abs(estimate - counts[key]) <= max(1, 0.001 * len(live_rows))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    value = (
        when(row_id % 200 == 0, "frequent")
        .when(row_id % 500 == 1, "rare")
        .when(row_id % 3 != 0, row_id.cast("string"))
    )
    df = spark.range(600_000).select(value.alias("card_id"))
    ((_, card_id, estimate),) = collect_rows(sketches.heavy_hitters(df, ["card_id"]))
    assert card_id == "frequent"
    assert estimate == pytest.approx(3000, abs=600)


def test_partial_sketches_merge_across_partition_groups(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_LANE", 2)
    row_id = col("id")
    df = spark.range(0, 200_000, numPartitions=8).select(
        when(row_id % 200 == 0, "spread").when(row_id < 1010, "burst").alias("known"),
        coalesce("known", row_id.cast("string")).alias("card_id"),
        row_id.cast("double").alias("amount"),
        lit("US").alias("country"),
        lit("POS").alias("channel"),
        lit(timestamp_at().date()).alias("transaction_date"),
    )
    heavy_hitters = {
        row[1]: row[2] for row in collect_rows(sketches.heavy_hitters(df, ["card_id"]))
    }
    assert heavy_hitters == pytest.approx({"spread": 1000, "burst": 1004}, abs=100)
    (quantiles,) = collect_rows(sketches.estimate_amount_quantiles(df))
    assert quantiles[2:] == pytest.approx((200_000, 100_000, 190_000, 198_000), abs=400)
    (active_cards,) = collect_rows(sketches.estimate_active_cards(df, spans=[1]))
    assert active_cards[1:] == pytest.approx((200_000, 197_998), rel=0.03)


def test_transaction_model_outperforms_rule_on_holdout(spark, large_archive):
    holdout_pdf = load_labelled_rows(large_archive).query(
        "event_time_utc_ts >= @CUTOFF"
    )
    scored_pdf = table(estimates.transaction_fraud_model(spark, large_archive))
    is_fraud = scored_pdf.transaction_id.isin(load_fraud_ids(large_archive))
    assert sorted(scored_pdf.transaction_id) == sorted(holdout_pdf.transaction_id)
    rule_auc = auc(holdout_pdf.is_fraud, holdout_pdf.risk_score.fillna(0))
    assert auc(is_fraud, scored_pdf.fraud_probability) > rule_auc + 0.05
    assert 0.7 < scored_pdf.fraud_probability.mean() / is_fraud.mean() < 1.4


def test_card_day_model_outperforms_flag_on_holdout(spark, large_archive):
    labels = (
        load_labelled_rows(large_archive)
        .groupby(["card_id", "transaction_date"])
        .is_fraud.max()
    )
    card_days_pdf = gold(large_archive).merge(labels.reset_index())
    scored_pdf = table(estimates.card_day_fraud_model(spark, large_archive)).merge(
        card_days_pdf
    )
    assert len(scored_pdf) == (card_days_pdf.transaction_date >= CUTOFF.date()).sum()
    flag_auc = auc(scored_pdf.is_fraud, scored_pdf.is_card_high_risk_day)
    assert auc(scored_pdf.is_fraud, scored_pdf.fraud_probability) > flag_auc + 0.1
    assert 0.7 < scored_pdf.fraud_probability.mean() / scored_pdf.is_fraud.mean() < 1.4


def test_streaming_scores_outperform_rule(spark, large_archive):
    holdout_sql = "SELECT msg_partition, msg_offset, risk_score FROM live WHERE msg_time >= '2024-03-15'"
    holdout_pdf = pd.DataFrame(
        run_sql_as_dicts(large_archive, f"WITH {LIVE_CTE} {holdout_sql}")
    )
    scored_pdf = table(streams.stream_model_scoring(spark, large_archive))
    assert (
        len(scored_pdf)
        == len(holdout_pdf)
        == len(scored_pdf := scored_pdf.merge(holdout_pdf))
    )
    is_fraud = scored_pdf.transaction_id.isin(load_fraud_ids(large_archive))
    assert auc(is_fraud, scored_pdf.fraud_probability) > auc(
        is_fraud, scored_pdf.risk_score.fillna(0)
    )


def test_models_do_not_leak_future_data(spark, awkward_archive):
    silver_df = load_silver_rows(spark, awkward_archive)
    chargebacks_df = read_feed(spark, awkward_archive, "chargebacks")
    past_chargebacks_df = chargebacks_df.where(col("reported_at") < CUTOFF)
    through_cutoff = col("transaction_date") <= CUTOFF.date()

    assert_same_rows(
        fraud.label_as_of(silver_df, chargebacks_df, CUTOFF),
        fraud.label_as_of(silver_df.where(through_cutoff), past_chargebacks_df, CUTOFF),
    )
    full_pdf = table(
        fraud.predict_card_days(silver_df, chargebacks_df, CUTOFF).where(through_cutoff)
    )
    truncated_pdf = table(
        fraud.predict_card_days(
            silver_df.where(through_cutoff), past_chargebacks_df, CUTOFF
        )
    )
    assert dict(
        zip(truncated_pdf.card_id, truncated_pdf.fraud_probability)
    ) == pytest.approx(
        dict(zip(full_pdf.card_id, full_pdf.fraud_probability)), abs=1e-6
    )


def test_edge_case_rows_get_valid_probabilities(spark, awkward_archive):
    for query in (estimates.transaction_fraud_model, estimates.card_day_fraud_model):
        assert (
            table(query(spark, awkward_archive)).fraud_probability.between(0, 1).all()
        )


def test_model_trained_without_fraud_predicts_low_constant_after_reload(
    spark, tmp_path
):
    labelled_df = silver(spark, [make_transaction()] * 99).withColumn(
        "is_fraud", lit(False)
    )
    fraud.train_transaction_model(labelled_df).save(spark, str(tmp_path / "model.json"))
    model = LogisticModel.load(spark, str(tmp_path / "model.json"))
    probabilities = table(
        fraud.with_fraud_probability(labelled_df, model)
    ).fraud_probability
    assert probabilities.tolist() == pytest.approx([0.005] * 99)
    assert collect_rows(fraud.fit_rule_weights(labelled_df)) == []


def test_rule_weights_match_newtons_method(spark, archive):
    pdf = load_labelled_rows(archive)
    conditions = [pdf.amount > 1000, pdf.country != "US", pdf.channel == "ONLINE"]
    design = np.column_stack([np.ones(len(pdf)), *conditions])
    penalty = np.diag([0, 1e-4, 1e-4, 1e-4])
    weights = np.zeros(4)
    for _ in range(50):
        predicted = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (predicted - pdf.is_fraud) / len(pdf) + penalty @ weights
        hessian = (design.T * predicted * (1 - predicted)) @ design / len(pdf) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    names = ["intercept", "large_amount", "foreign_country", "online_channel"]
    fitted = dict(collect_rows(estimates.risk_rule_weight_fit(spark, archive)))
    assert fitted == pytest.approx(dict(zip(names, weights)), abs=1e-4)


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, archive):
    cards_pdf = table(estimates.card_segments(spark, archive))
    assert dict(zip(cards_pdf.card_id, cards_pdf.tx_count)) == Counter(
        load_labelled_rows(archive).card_id
    )
    shares_pdf = cards_pdf[["online_share", "foreign_share"]]
    points = np.c_[np.log(cards_pdf.tx_count), np.log(cards_pdf.avg_amount), shares_pdf]
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(20):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    squared_distances = compute_squared_distances(cards_pdf.segment)
    assert set(cards_pdf.segment) == set(range(5))
    assert (squared_distances.argmin(axis=1) == cards_pdf.segment).mean() >= 0.98
    assert squared_distances[
        np.arange(len(cards_pdf)), cards_pdf.segment
    ].sum() <= 1.1 * min(map(compute_kmeans_inertia, range(200)))


def test_segmentation_with_fewer_distinct_points_than_segments(spark):
    rows = [
        make_transaction(card_id=f"C{n}", amount=10.0 if n < 7 else 99.0)
        for n in range(10)
    ]
    segment_sizes = Counter(
        row["segment"]
        for row in collect_dicts(segments.segment_cards(silver(spark, rows)))
    )
    assert sorted(segment_sizes.values()) == [3, 7]


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, archive):
    scored_pdf = gold(archive).merge(
        table(estimates.card_day_anomalies(spark, archive)), how="outer"
    )
    points = np.c_[
        np.log(scored_pdf[["tx_count", "total_amount", "max_amount"]]),
        scored_pdf.high_risk_ratio,
    ]
    centred = points - points.mean(axis=0)
    expected = (centred @ np.linalg.inv(np.cov(points.T)) * centred).sum(axis=1)
    assert scored_pdf.anomaly_score.to_numpy() == pytest.approx(expected, rel=1e-8)
    assert (scored_pdf.is_anomaly == (expected > 18.467)).all()


@pytest.mark.parametrize(
    ("amounts", "scores"),
    [
        ([3.0], [0]),
        ([0.1] * 7, [0] * 7),
        ([1.0, 10.0, 100.0], [0, 1, 1]),
        ([7.0, 70.0, 700.0], [0, 1, 1]),
    ],
)
def test_anomaly_scores_ignore_zero_variance_directions(spark, amounts, scores):
    rows = [
        make_transaction(card_id=f"C{n}", amount=amount)
        for n, amount in enumerate(amounts)
    ]
    scored_pdf = table(
        anomalies.score_card_days(card_daily_features(silver(spark, rows)))
    )
    assert sorted(scored_pdf.anomaly_score) == pytest.approx(scores, abs=1e-9)


def test_infinite_amount_is_anomalous_without_affecting_other_scores(spark):
    amounts = {"A": 1.0, "B": 9.0, "C": math.inf}
    rows = [
        make_transaction(card_id=card, amount=amount)
        for card, amount in amounts.items()
    ]
    scored_df = anomalies.score_card_days(card_daily_features(silver(spark, rows)))
    expected = [("A", 0.5, False), ("B", 0.5, False), ("C", math.inf, True)]
    assert_same_rows(scored_df.drop("transaction_date"), expected)


def test_forecast_matches_reference_least_squares_fit(spark, archive):
    categories = {
        row["merchant"]: row["category"]
        for row in run_sql_as_dicts(archive, "FROM merchants")
    }
    pdf = load_labelled_rows(archive).assign(
        category=lambda df: df.merchant.map(categories).fillna("unknown")
    )
    start_date = pdf.transaction_date.min()
    day_offsets = np.array(
        [(tx_date - start_date).days for tx_date in pdf.transaction_date]
    )
    num_days = day_offsets.max() + 1
    design = np.c_[np.arange(num_days + 7), np.eye(7)[np.arange(num_days + 7) % 7]]
    expected = {}
    for category in set(pdf.category):
        daily_totals = np.bincount(day_offsets, pdf.amount * (pdf.category == category))
        predictions = (
            design[num_days:] @ np.linalg.lstsq(design[:num_days], daily_totals)[0]
        )
        for step, amount in enumerate(predictions):
            expected[category, start_date + timedelta(int(num_days + step))] = max(
                0, amount
            )
    actual = {
        row[:2]: row[2]
        for row in collect_rows(estimates.category_spend_forecast(spark, archive))
    }
    assert actual == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize(("days", "forecasts"), [(13, 0), (14, 7)])
def test_forecast_requires_two_weeks_of_history(spark, days, forecasts):
    silver_df = silver(
        spark, [make_transaction(), make_transaction(when=timestamp_at(days=days - 1))]
    )
    assert (
        forecast.forecast_category_spend(
            silver_df, make_feed_df(spark, "merchants", [])
        ).count()
        == forecasts
    )


def test_infinite_amount_does_not_collapse_segments(spark):
    rows = [
        make_transaction(card_id=f"C{n}", amount=10.0 ** (n % 6)) for n in range(30)
    ]
    segments_df = segments.segment_cards(
        silver(spark, [*rows, make_transaction(amount=math.inf)])
    )
    assert {row["segment"] for row in collect_dicts(segments_df)} == set(range(5))


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(segments, "MAX_PASSES", 1)
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 1)
    silver_df = silver(
        spark, [make_transaction(card_id=f"C{n}", amount=n + 1.0) for n in range(20)]
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        segments.segment_cards(silver_df)
    labelled_df = silver_df.withColumn("is_fraud", col("amount") > 15)
    with pytest.raises(RuntimeError, match="did not settle"):
        logistic.fit_logistic(labelled_df, {"amount": col("amount")}, penalty=0.01)
