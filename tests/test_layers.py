"""Test edge cases in event time parsing, cleaning rules, risk scoring and gold features."""

from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from swipelake.functions.risk import high_risk_ratio
from swipelake.functions.times import parse_event_time, utc_date, utc_hour
from swipelake.operators import layers, reports
from swipelake.schemas import (
    BRONZE_SCHEMA,
    GOLD_SCHEMA,
    SILVER_SCHEMA,
    TRANSACTION_SCHEMA,
)
from tests.awkward import BAD_TIMES
from tests.comparing import assert_same_rows, collect_dicts, collect_rows
from tests.samples import (
    NAN,
    timestamp_at,
    make_feed_df,
    make_df,
    make_raw_df,
    silver,
    make_transaction,
)

VALID_TIMES = {
    "2024-03-01T10:00:00Z": timestamp_at(hours=10),
    "2024-03-01 10:00:00": timestamp_at(hours=10),
    "  2024-03-01T10:00:00.5+00:00 ": timestamp_at(hours=10, seconds=0.5),
    "2024-02-29T23:30:00-05:00": timestamp_at(hours=4.5),
    "2024-03-01T23:59:59.999999": timestamp_at(days=1, microseconds=-1),
    "2024-03-01": timestamp_at(),
    "2024-03-10 02:30:00": timestamp_at(days=9, hours=2.5),
    "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_event_time_parsing_is_independent_of_session_config(
    spark, configured, zone, ansi
):
    invalid_times = [
        *BAD_TIMES,
        "2024-03-01T10:00:60Z",
        "2024-03-01T10:00:00Z\n",
        "2024-3-1",
        "now",
    ]
    with configured(
        {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        df = make_df(
            spark, "text string", [(text,) for text in [*VALID_TIMES, *invalid_times]]
        )
        event_time = parse_event_time(col("text"))
        parsed = collect_rows(
            df.select("text", event_time, utc_date(event_time), utc_hour(event_time))
        )
    expected = [(text, ts, ts.date(), ts.hour) for text, ts in VALID_TIMES.items()]
    assert_same_rows(
        parsed, expected + [(text, None, None, None) for text in invalid_times]
    )


def test_bronze_and_silver_filter_invalid_rows(spark):
    raw_df = make_raw_df(
        spark,
        [
            make_transaction("cent", amount=0.01),
            make_transaction("", card_id=""),
            make_transaction("zero", amount=0.0),
            make_transaction("refund", amount=-5.0),
            make_transaction("nan", amount=NAN),
            make_transaction("no amount", amount=None),
            make_transaction("no card", card_id=None),
            make_transaction("no time", event_time_utc="soon"),
            make_transaction(None),
        ],
    )
    bronze_df = layers.to_bronze(raw_df)
    assert {row["transaction_id"] for row in collect_dicts(bronze_df)} == {
        "cent",
        "",
        "zero",
        "refund",
    }
    assert {
        row["transaction_id"] for row in collect_dicts(layers.to_silver(bronze_df))
    } == {"cent", ""}
    assert_same_rows(layers.raw_to_silver(raw_df), layers.to_silver(bronze_df))


def test_layer_outputs_match_declared_schemas(spark):
    bronze_df = layers.to_bronze(
        make_raw_df(spark, []).select(*TRANSACTION_SCHEMA.names)
    )
    silver_df = layers.to_silver(bronze_df)
    layer_dfs = [bronze_df, silver_df, layers.card_daily_features(silver_df)]
    for df, schema in zip(layer_dfs, [BRONZE_SCHEMA, SILVER_SCHEMA, GOLD_SCHEMA]):
        assert df.schema.simpleString() == schema.simpleString()


def test_risk_levels_include_their_lower_bound(spark):
    levels = {
        None: "LOW",
        0.39: "LOW",
        0.4: "MEDIUM",
        0.79: "MEDIUM",
        0.8: "HIGH",
        1.2: "HIGH",
    }
    silver_df = silver(spark, [make_transaction(risk_score=score) for score in levels])
    assert dict(collect_rows(silver_df.select("risk_score", "risk_level"))) == levels


def test_risk_rule_truth_table(spark):
    cases = list(product([False, True], repeat=4))
    transactions = [
        make_transaction(
            str(n),
            amount=1000.01 if is_large else 1000.0,
            country="us" if is_foreign else "US",
            channel="ONLINE" if is_online else "online",
            anomaly_draw=0.0999 if is_anomalous else 0.1,
        )
        for n, (is_large, is_foreign, is_online, is_anomalous) in enumerate(cases)
    ]
    expected_points = [
        min(10, 4 * is_large + 3 * is_foreign + 2 * is_online + 3 * is_anomalous)
        for is_large, is_foreign, is_online, is_anomalous in cases
    ]
    scored_df = layers.score_transactions(
        make_feed_df(spark, "unscored_transactions", transactions)
    )
    assert sorted(
        collect_rows(scored_df.select("transaction_id", "risk_score", "is_high_risk"))
    ) == sorted(
        (str(n), points / 10, int(points == 10))
        for n, points in enumerate(expected_points)
    )


def test_risk_rule_with_missing_values_and_custom_parameters(spark):
    incomplete_df = make_feed_df(spark, "unscored_transactions", [{"amount": NAN}, {}])
    assert collect_rows(
        layers.score_transactions(incomplete_df).select("risk_score")
    ) == [(0.3,), (0.3,)]
    custom_scored_df = layers.score_transactions(
        incomplete_df, anomalous=lit(True), fraud_rate=0.5
    )
    assert set(collect_rows(custom_scored_df.select("risk_score", "is_high_risk"))) == {
        (0.6, 1)
    }


def test_high_risk_day_flag_uses_rounded_ratio(spark):
    rows = [make_transaction(is_high_risk=int(n < 62)) for n in range(207)]
    (card_day,) = collect_dicts(layers.card_daily_features(silver(spark, rows)))
    assert (card_day["high_risk_ratio"], card_day["is_card_high_risk_day"]) == (0.3, 1)


def test_high_risk_ratio_rounds_half_up(spark):
    counts = [
        (flagged, total) for total in range(1, 401) for flagged in range(total + 1)
    ]
    counts_df = make_df(spark, "high_risk_tx_count long, tx_count long", counts)
    for flagged, total, ratio in collect_rows(counts_df.select("*", high_risk_ratio())):
        assert ratio == (2000 * flagged + total) // (2 * total) / 1000


def test_gold_handles_null_scores_and_invalid_flags(spark):
    rows = [
        make_transaction(card_id="unscored", risk_score=None, is_high_risk=None),
        make_transaction(
            card_id="unscored", risk_score=None, is_high_risk=2, amount=30.0
        ),
        make_transaction(card_id="extreme", risk_score=0.9),
        make_transaction(card_id="extreme", risk_score=None),
    ]
    assert_same_rows(
        layers.card_daily_features(silver(spark, rows)),
        [
            (
                "unscored",
                date(2024, 3, 1),
                2,
                40.0,
                30.0,
                20.0,
                None,
                0,
                None,
                0.0,
                0,
                0,
            ),
            ("extreme", date(2024, 3, 1), 2, 20.0, 10.0, 10.0, 0.9, 0, 0.9, 0.0, 0, 1),
        ],
    )


def test_rankings_ignore_floating_point_error_and_break_ties_by_card_id(spark):
    rows = [
        make_transaction(card_id="B", amount=0.1),
        make_transaction(card_id="B", amount=0.2, when=timestamp_at(days=5)),
        make_transaction(card_id="A", amount=0.3),
    ]
    gold_df = layers.card_daily_features(silver(spark, rows))
    top_cards_df = reports.top_cards_by_total(gold_df)
    assert_same_rows(top_cards_df.select("position", "card_id"), [(1, "A"), (2, "B")])
    assert_same_rows(
        reports.latest_daily_totals(gold_df),
        [(1, date(2024, 3, 6), 0.2), (2, date(2024, 3, 1), 0.4)],
    )
