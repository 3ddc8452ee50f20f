"""Test fraud patterns and audits on small datasets with hand-computed expected results."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from swipelake.operators import (
    card_profiles,
    disputes,
    late_labels,
    merchants,
    patterns,
)
from swipelake.operators.card_history import first_use_features
from swipelake.operators.layers import card_daily_features
from tests.comparing import assert_same_rows, collect_dicts
from tests.samples import timestamp_at, make_feed_df, silver, make_transaction


def march_date(day):
    return date(2024, 3, day)


def gold(spark, payments):
    rows = [
        make_transaction(when=timestamp_at(days=day), card_id=card_id, amount=amount)
        for card_id, day, amount in payments
    ]
    return card_daily_features(silver(spark, rows))


def test_traffic_spike_requires_four_stddevs_above_two_week_baseline(spark):
    counts_by_merchant = {
        "spike": {0: 56, 14: 12},
        "nearly": {0: 56, 14: 11},
        "too new": {1: 1, 14: 90},
    }
    rows = [
        make_transaction(when=timestamp_at(days=day), merchant=merchant)
        for merchant, daily_counts in counts_by_merchant.items()
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    spikes_df = merchants.detect_traffic_spikes(silver(spark, rows))
    assert_same_rows(spikes_df, [("spike", march_date(15), 12, 120.0, 0, 4.0, 4.0)])


def test_detects_split_payments_that_exceed_limit_only_in_total(spark):
    payments_by_merchant = {
        "split": [
            ("A", 0, 1000.0),
            ("B", 90, 0.5),
            ("B", 95, 0.25),
            ("big", 99, 5000.0),
        ],
        "at the limit": [("C", 0, 500.0), ("D", 1, 500.0)],
        "resent": [("E", 0, 600.0), ("E", 1, 600.0)],
        "two days": [("F", -1, 600.0), ("G", 0, 600.0)],
    }
    rows = [
        make_transaction(
            transaction_id,
            timestamp_at(seconds=second),
            merchant=merchant,
            amount=amount,
        )
        for merchant, payments in payments_by_merchant.items()
        for transaction_id, second, amount in payments
    ]
    split_payments_df = patterns.detect_split_payments(silver(spark, rows))
    assert_same_rows(
        split_payments_df, [("C1", "split", march_date(1), 2, 1000.5, 1000.0, 90.0)]
    )


def test_reactivation_requires_ten_idle_days_and_twice_peak_spend(spark):
    payments = [("woken", 0, 50.0), ("woken", 1, 20.0), ("woken", 12, 100.0)]
    payments += [
        ("soon", 0, 1.0),
        ("soon", 10, 99.0),
        ("modest", 0, 50.0),
        ("modest", 20, 99.99),
    ]
    reactivations_df = patterns.detect_reactivations(gold(spark, payments))
    assert_same_rows(
        reactivations_df, [("woken", march_date(13), 10, 1, 100.0, 0, 50.0)]
    )


def test_limit_breaches_compare_month_to_date_spend_with_end_of_day_limit(spark):
    payments = [("C1", day, 40.0) for day in (-2, -1, 0, 1, 2, 3)] + [
        ("no limit", 0, 1e6)
    ]
    limits = {
        timestamp_at(days=-9): 100.0,
        timestamp_at(days=1, hours=23): 70.0,
        timestamp_at(days=3): 160.0,
    }
    updates = [
        {"card_id": "C1", "changed_at": changed_at, "credit_limit": limit}
        for changed_at, limit in limits.items()
    ]
    breaches_df = card_profiles.limit_breaches(
        gold(spark, payments), make_feed_df(spark, "card_updates", updates)
    )
    assert_same_rows(breaches_df, [("C1", march_date(1), march_date(2), 80.0, 70.0, 2)])


def test_chargeback_audit_reports_each_mismatch_type(spark):
    valid_chargeback = {
        "transaction_id": "T1",
        "card_id": "C1",
        "reported_at": timestamp_at(),
        "disputed_amount": 12.0,
    }
    overrides = [{}, {"card_id": None}, {"transaction_id": "T9"}, {"card_id": "C9"}]
    overrides += [{"reported_at": timestamp_at(seconds=-1)}, {"disputed_amount": 12.01}]
    chargebacks = [
        valid_chargeback | override | {"chargeback_id": n}
        for n, override in enumerate(overrides)
    ]
    transactions_df = silver(spark, [make_transaction(), make_transaction(amount=12.0)])
    audit_df = disputes.audit_chargebacks(
        transactions_df, make_feed_df(spark, "chargebacks", chargebacks * 2)
    )
    expected_findings = [
        "NO_TRANSACTION",
        "OTHER_CARD",
        "BEFORE_TRANSACTION",
        "ABOVE_AMOUNT",
    ]
    assert_same_rows(
        audit_df.select("chargeback_id", "finding"),
        enumerate(expected_findings, start=2),
    )


def test_fraud_counts_from_day_after_report_until_it_leaves_lookback_window(spark):
    transactions_df = silver(
        spark,
        [
            make_transaction(f"T{day}", timestamp_at(days=day))
            for day in (0, 2, 3, 28, 29)
        ],
    )
    chargeback = {
        "transaction_id": "T0",
        "reported_at": timestamp_at(days=2),
        "reason": "FRAUD",
    }
    rates_df = late_labels.point_in_time_fraud_rates(
        transactions_df, make_feed_df(spark, "chargebacks", [chargeback])
    )
    assert_same_rows(
        rates_df.select(
            F.day("transaction_date"), "recent_tx_count", "known_fraud_rate"
        ),
        [(1, 0, None), (3, 1, 0.0), (4, 2, 0.5), (29, 3, 1 / 3), (30, 3, 0.0)],
    )


def test_weight_of_evidence_for_two_countries(spark):
    cases = [("DE", 1)] * 3 + [("DE", 0)] + [("US", 1)] + [("US", 0)] * 3
    transactions_df = silver(
        spark,
        [
            make_transaction(country=country, is_high_risk=flag)
            for country, flag in cases
        ],
    )
    labelled_df = transactions_df.withColumn("is_fraud", col("is_high_risk") == 1)
    signals = collect_dicts(
        disputes.compute_weight_of_evidence(
            labelled_df, make_feed_df(spark, "merchants", [])
        )
    )
    weights = {
        (row["signal"], row["bucket"]): row["evidence_weight"] for row in signals
    }
    assert weights.pop(("country", "DE")) == pytest.approx(math.log(3.5 / 1.5))
    assert weights.pop(("country", "US")) == pytest.approx(math.log(1.5 / 3.5))
    assert set(weights.values()) == {0.0}


def test_first_use_features_exclude_same_timestamp_rows_from_history(spark):
    visits = [(0, "A"), (0, "A"), (0, "B"), (1, None), (2, "A"), (3, "C")]
    transactions_df = silver(
        spark,
        [
            make_transaction(when=timestamp_at(hours=hour), merchant=merchant)
            for hour, merchant in visits
        ],
    )
    assert_same_rows(
        first_use_features(transactions_df).select(
            "history_count", "merchant_uses", "known_merchants"
        ),
        [(0, 0, 0)] * 3 + [(3, None, 2), (4, 2, 2), (5, 0, 2)],
    )


@pytest.mark.parametrize("shift", [0, 365])
def test_fraud_projection_uses_latest_date_in_data_as_cutoff(spark, shift):
    transactions_df = silver(
        spark, [make_transaction(when=timestamp_at(days=shift + 40))]
    )
    chargeback = {
        "transaction_id": "T1",
        "reported_at": timestamp_at(days=shift + 60),
        "reason": "FRAUD",
    }
    projection_df = late_labels.project_fraud(
        transactions_df, make_feed_df(spark, "chargebacks", [chargeback])
    )
    assert_same_rows(
        projection_df, [(timestamp_at(days=shift + 40).date(), 1, 1, 1.0, 1.0)]
    )
