"""Test fraud control effectiveness metrics against hand-computed cases and final labels."""

from datetime import date

import pytest
from pyspark.sql.functions import col, datediff, lit

from swipelake.models.logistic import LogisticModel
from swipelake.operators import effectiveness, late_labels
from swipelake.queries import estimates, fraud
from swipelake.queries.inputs import load_labelled_rows
from tests.comparing import assert_same_rows, collect_dicts, collect_rows
from tests.samples import timestamp_at, make_feed_df, make_df, silver, make_transaction


def make_fraud_report(transaction_id, reported_at, card_id="C1"):
    return {
        "transaction_id": transaction_id,
        "card_id": card_id,
        "reported_at": reported_at,
        "reason": "FRAUD",
    }


def test_capture_rates_prorate_tied_scores_at_cutoff(spark):
    rows = [
        (0.9, True),
        (0.5, True),
        *[(0.5, False)] * 3,
        (0.1, True),
        *[(0.1, False)] * 4,
    ]
    scores = {"ranked": col("score"), "blind": lit(0.3)}
    labelled_df = make_df(spark, "score double, is_fraud boolean", rows)
    assert_same_rows(
        effectiveness.capture_rates(labelled_df, scores, percents=[10, 30, 100]),
        [
            ("ranked", 10, 1.0, 1 / 3),
            ("ranked", 30, 0.5, 0.5),
            ("ranked", 100, 0.3, 1.0),
            *(("blind", percent, 0.3, percent / 100) for percent in (10, 30, 100)),
        ],
    )


def test_model_recall_exceeds_rule_recall_at_every_review_rate(spark, large_archive):
    rates_df = estimates.fraud_capture_rates(spark, large_archive)
    pivoted = rates_df.groupBy("reviewed_pct").pivot("score_name", ["model", "rule"])
    recalls = collect_dicts(pivoted.max("fraud_recall"))
    assert len(recalls) == 6
    assert all(
        row["model"] > row["rule"] > row["reviewed_pct"] / 100 for row in recalls
    )


def test_reasons_are_top_contributing_features(spark):
    model = LogisticModel(
        -4.0, {"a": 1.0, "b": 0.4, "c": -2.0, "d": 0.1}, rows=10, frauds=1
    )
    df = make_df(
        spark, "a int, b int, c int, d int", [(1, 3, 1, 1), (0, 0, 1, 1), (0, 0, 1, 0)]
    )
    reasons = model.reasons({name: col(name) for name in df.columns}, 2)
    assert collect_rows(df.select(reasons)) == [(["b", "a"],), (["d"],), ([],)]


def test_every_fraud_alert_has_reasons(spark, archive):
    alerts_df = estimates.fraud_alert_reasons(spark, archive)
    scored_df = estimates.transaction_fraud_model(spark, archive)
    likely_fraud_df = scored_df.filter(col("fraud_probability") >= 0.1).drop(
        "fraud_probability"
    )
    assert_same_rows(alerts_df.select(*likely_fraud_df.columns), likely_fraud_df)
    alerts = collect_dicts(alerts_df)
    assert alerts
    for row in alerts:
        assert row["reason_1"] not in (None, row["reason_2"], row["reason_3"])
        assert row["amount"] <= 5 or "tiny_online" not in row.values()


def test_recent_fraud_counts_are_projected_from_historical_reporting_lag(spark):
    delays = {0: [0, 0, 1, 1, 2, 9], 1: [0, 1, 2], 2: [-3, None], 3: [0]}
    cases = [
        (f"{day}-{n}", day, lag) for day in delays for n, lag in enumerate(delays[day])
    ]
    silver_df = silver(
        spark,
        [make_transaction(tx_id, timestamp_at(days=day)) for tx_id, day, _ in cases],
    )
    reports = [
        make_fraud_report(tx_id, timestamp_at(days=day + lag))
        for tx_id, day, lag in cases
        if lag is not None
    ]
    assert_same_rows(
        late_labels.project_fraud(
            silver_df, make_feed_df(spark, "chargebacks", reports), date(2024, 3, 3)
        ),
        [
            (date(2024, 3, 1), 6, 5, 1.0, 5.0),
            (date(2024, 3, 2), 3, 2, 0.8, 2.5),
            (date(2024, 3, 3), 2, 1, 0.4, 2.5),
        ],
    )


def test_projection_approximates_final_fraud_count(spark, large_archive):
    as_of_date = date(2024, 3, 10)
    in_window = datediff(lit(as_of_date), "transaction_date").between(1, 14)
    projection_df = fraud.fraud_count_projection(
        spark, large_archive, as_of_date
    ).filter(in_window)
    ((reported_count, projected_count),) = collect_rows(
        projection_df.groupBy().sum("reported_count", "projected_count")
    )
    final_count = (
        load_labelled_rows(spark, large_archive)
        .filter(in_window & col("is_fraud"))
        .count()
    )
    assert reported_count < 0.8 * final_count
    assert projected_count == pytest.approx(final_count, rel=0.1)


def test_response_times_count_transactions_from_first_report_until_block(spark):
    statuses = {
        "blocked later": {1: "BLOCKED", 2: "ACTIVE", 7: "BLOCKED", 8: "ACTIVE"},
        "blocked before": {3: "CLOSED"},
        "never blocked": {6: None},
        "unknown": {},
    }
    updates = [
        {
            "update_id": day,
            "card_id": card,
            "changed_at": timestamp_at(days=day),
            "card_status": status,
        }
        for card, changes in statuses.items()
        for day, status in changes.items()
    ]
    transactions = [
        make_transaction(f"T{n}", timestamp_at(days=n), card_id=card)
        for card in statuses
        for n in range(10)
    ]
    reports = [
        make_fraud_report("T6", timestamp_at(days=day), card)
        for card in statuses
        for day in (4, 5)
    ]
    assert_same_rows(
        effectiveness.response_times(
            silver(spark, transactions),
            make_feed_df(spark, "chargebacks", reports),
            make_feed_df(spark, "card_updates", updates),
        ),
        [
            (
                "blocked later",
                timestamp_at(days=4),
                timestamp_at(days=7),
                2,
                20.0,
                1,
                10.0,
            ),
            (
                "blocked before",
                timestamp_at(days=4),
                timestamp_at(days=4),
                0,
                0.0,
                0,
                0.0,
            ),
            ("never blocked", timestamp_at(days=4), None, 5, 50.0, 1, 10.0),
            ("unknown", timestamp_at(days=4), None, 5, 50.0, 1, 10.0),
        ],
    )
