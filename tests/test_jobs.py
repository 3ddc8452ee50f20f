"""Test batch job outputs, preservation of unaffected data, and idempotency."""

import hmac
import math
import re
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from swipelake.operators.layers import card_daily_features, to_bronze
from swipelake.operators.tokens import TOKEN_COLUMNS, tokenise_ids
from swipelake.plans import exports, ingest, maintenance, medallion, retention
from swipelake.queries import maintenance as maintenance_queries
from swipelake.queries.inputs import load_silver_rows
from swipelake.schemas import SILVER_SCHEMA
from swipelake.sources.csv_files import export_transactions
from swipelake.sources.tables import Table, bronze_table, gold_table, silver_table
from swipelake.streaming.gold import LiveGold
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    plan_of,
    collect_rows,
)
from tests.samples import (
    timestamp_at,
    list_data_files,
    make_feed_df,
    make_raw_df,
    silver,
    make_transaction,
)

ROWS = [
    make_transaction("A", timestamp_at(days=0)),
    make_transaction("A", timestamp_at(days=0)),
    make_transaction("B", timestamp_at(days=1), card_id="C2"),
    make_transaction("C", timestamp_at(days=2)),
    make_transaction("D", timestamp_at(days=2), card_id="C2", amount=-1.0),
]


def fail(*arguments):
    raise OSError("the disk is gone")


@pytest.fixture
def lake(spark, tmp_path):
    sample_lake = medallion.Lake.under(str(tmp_path / "lake"))
    bronze_table(spark, sample_lake.bronze).overwrite(
        to_bronze(make_raw_df(spark, ROWS))
    )
    medallion.build_silver(spark, sample_lake.bronze, sample_lake.silver)
    medallion.build_gold(spark, sample_lake.silver, sample_lake.gold)
    return sample_lake


def test_refresh_stops_at_first_failure_and_can_be_retried(
    spark, lake, tmp_path, monkeypatch
):
    landing_path = str(tmp_path / "landing")
    export_transactions(make_raw_df(spark, ROWS[2:]), landing_path)
    gold_files_before = list_data_files(lake.gold)
    with monkeypatch.context() as patch, pytest.raises(
        medallion.RefreshFailedError
    ) as exc_info:
        patch.setattr(medallion, "build_silver", fail)
        medallion.refresh_lake(spark, landing_path, lake)
    steps = exc_info.value.steps
    assert [(result.step, result.rows) for result in steps] == [
        ("bronze", 3),
        ("silver", None),
    ]
    assert list_data_files(lake.gold) == gold_files_before

    steps = medallion.refresh_lake(spark, landing_path, lake)
    assert [(result.step, result.rows) for result in steps] == [
        ("bronze", 3),
        ("silver", 2),
        ("gold", 2),
    ]
    assert gold_table(spark, lake.gold).partitions() == ["2024-03-02", "2024-03-03"]


def test_missing_landing_directory_leaves_bronze_unchanged(spark, lake, tmp_path):
    files_before = list_data_files(lake.bronze)
    with pytest.raises(medallion.RefreshFailedError):
        medallion.refresh_lake(spark, str(tmp_path / "typo"), lake)
    assert list_data_files(lake.bronze) == files_before


def test_gold_range_refresh_clears_partitions_missing_from_silver(spark, lake):
    unaffected_files = list_data_files(f"{lake.gold}/transaction_date=2024-03-01")
    remaining_df = silver(
        spark, [make_transaction("C", timestamp_at(days=2), amount=7.0)]
    )
    silver_table(spark, lake.silver).overwrite(remaining_df)
    start_date = date(2024, 3, 2)
    end_date = date(2024, 3, 9)
    for _ in range(2):
        medallion.refresh_gold_dates(
            spark, lake.silver, lake.gold, start_date, end_date
        )
    gold_df = (
        gold_table(spark, lake.gold).read().select("transaction_date", "total_amount")
    )
    assert_same_rows(gold_df, [(date(2024, 3, 1), 20.0), (date(2024, 3, 3), 7.0)])
    assert unaffected_files <= list_data_files(lake.gold)


def test_silver_range_refresh_includes_entire_end_date(spark, lake):
    boundary_times = [
        timestamp_at(days=days, microseconds=offset)
        for days in (1, 2)
        for offset in (-1, 0)
    ]
    rows = [
        make_transaction(f"edge {n}", event_time)
        for n, event_time in enumerate(boundary_times)
    ]
    bronze_table(spark, lake.bronze).overwrite(to_bronze(make_raw_df(spark, rows)))
    day = date(2024, 3, 2)
    assert (
        medallion.refresh_silver_dates(spark, lake.bronze, lake.silver, day, day) == 2
    )
    silver_rows = collect_dicts(silver_table(spark, lake.silver).read())
    assert sorted(row["transaction_id"] for row in silver_rows) == [
        "A",
        "A",
        "C",
        "edge 1",
        "edge 2",
    ]


def test_late_arrival_merge_is_idempotent_and_matches_full_refresh(spark, lake):
    late_rows = [
        make_transaction(
            "E", timestamp_at(days=0), landed_at=timestamp_at(days=9), risk_score=0.9
        ),
        make_transaction("F", timestamp_at(days=1), landed_at=timestamp_at(days=9)),
    ]
    full_silver_df = silver(spark, ROWS + late_rows)
    unaffected_files = list_data_files(f"{lake.gold}/transaction_date=2024-03-03")
    with pytest.raises(ValueError, match="Add them to silver first"):
        maintenance.merge_late_arrivals(
            silver(spark, late_rows), lake.silver, lake.gold
        )
    silver_table(spark, lake.silver).append(silver(spark, late_rows))
    for file in list_data_files(f"{lake.silver}/transaction_date=2024-03-03"):
        file.write_text("opening this date would fail")
    for _ in range(2):
        actions_df = maintenance.merge_late_arrivals(
            silver(spark, late_rows), lake.silver, lake.gold
        )
    assert_same_rows(
        actions_df,
        [("C1", date(2024, 3, 1), "UPDATED"), ("C1", date(2024, 3, 2), "INSERTED")],
    )
    assert_same_rows(
        gold_table(spark, lake.gold).read(), card_daily_features(full_silver_df)
    )
    assert unaffected_files <= list_data_files(lake.gold)


def test_repair_rewrites_only_stale_partitions(spark, lake):
    updated_df = silver(
        spark, [*ROWS[:2], make_transaction("C", timestamp_at(days=2), amount=math.inf)]
    )
    unaffected_files = list_data_files(f"{lake.gold}/transaction_date=2024-03-01")
    for stale_days in ([(2,), (3,)], []):
        stale_df = maintenance.repair_stale_dates(updated_df, lake.gold).filter(
            "is_stale"
        )
        assert_same_rows(stale_df.select(F.day("transaction_date")), stale_days)
    assert_same_rows(
        gold_table(spark, lake.gold).read(), card_daily_features(updated_df)
    )
    assert unaffected_files <= list_data_files(lake.gold)


def test_correction_moves_row_without_rewriting_other_partitions(spark, lake):
    correction = make_transaction(
        "A",
        timestamp_at(days=5),
        correction_id=1,
        changed_at=timestamp_at(),
        change_type="UPSERT",
    )
    unaffected_files = list_data_files(f"{lake.silver}/transaction_date=2024-03-02")
    corrections_df = make_feed_df(spark, "transaction_corrections", [correction])
    for _ in range(2):
        result_df = maintenance.apply_corrections(corrections_df, lake.silver)
    assert_same_rows(
        result_df.select("transaction_id", F.day("transaction_date"), "corrected"),
        [("A", 6, True), ("B", 2, False), ("C", 3, False)],
    )
    assert unaffected_files <= list_data_files(lake.silver)


def test_purge_removes_card_from_all_data_files(spark, lake, tmp_path):
    cards_df = make_feed_df(
        spark, "card_updates", [{"card_id": "C2"}, {"card_id": "never used"}]
    )
    purge_counts_df = maintenance.purge_cards(cards_df, lake)
    assert_same_rows(purge_counts_df, [("C2", 2, 1, 1), ("never used", 0, 0, 0)])
    remaining_df = spark.read.schema("card_id string").parquet(
        *map(str, list_data_files(tmp_path))
    )
    assert collect_rows(remaining_df) == [("C1",)] * (3 + 3 + 2)


def test_purge_removes_rows_pending_merge_into_gold(
    spark, lake, workspace, monkeypatch
):
    monkeypatch.setattr("swipelake.streaming.gold.SMALL_DATE_BYTES", 0)
    live_gold = LiveGold(spark, lake.gold).create_if_missing()
    live_gold.add(silver(spark, [make_transaction(card_id="C7")]), 0, workspace)
    purge_counts_df = maintenance.purge_cards(
        make_feed_df(spark, "card_updates", [{"card_id": "C7"}]), lake
    )
    assert collect_rows(purge_counts_df) == [("C7", 0, 0, 1)]
    assert live_gold.read().filter("card_id = 'C7'").isEmpty()


def test_purge_fails_when_interrupted_rewrite_leaves_a_copy(spark, lake, monkeypatch):
    table = silver_table(spark, lake.silver)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_publish", fail)
        table.rewrite(table.read())
    with pytest.raises(maintenance.PurgeIncompleteError, match="silver.rewrites"):
        maintenance.purge_cards(
            make_feed_df(spark, "card_updates", [{"card_id": "C2"}]), lake
        )


def test_purge_fails_when_orphaned_staging_directory_exists(spark, lake):
    Path(lake.gold, ".spark-staging-1234").mkdir()
    with pytest.raises(maintenance.PurgeIncompleteError, match="spark-staging-1234"):
        maintenance.purge_cards(
            make_feed_df(spark, "card_updates", [{"card_id": "C9"}]), lake
        )


@pytest.mark.parametrize("failing_write", range(4))
def test_retention_recovers_from_failure_without_data_loss_or_duplicates(
    spark, lake, tmp_path, monkeypatch, failing_write
):
    archive_path = str(tmp_path / "expired")
    original_publish = Table._publish
    write_counter = count()
    gold_rows = collect_rows(gold_table(spark, lake.gold).read())

    def publish_with_injected_failure(*arguments):
        original_publish(*arguments)
        if next(write_counter) == failing_write:
            fail()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_publish", publish_with_injected_failure)
        retention.apply_retention(spark, lake, archive_path, date(2024, 3, 2))
    for _ in range(2):
        retention.apply_retention(spark, lake, archive_path, date(2024, 3, 3))
    row_counts_df = (
        retention.summarise_storage(spark, lake, archive_path)
        .groupBy("layer", "store")
        .sum("row_count")
    )
    expected_archived = [("bronze", "ARCHIVE", 3), ("silver", "ARCHIVE", 3)]
    expected_live = [("bronze", "LIVE", 2), ("silver", "LIVE", 1), ("gold", "LIVE", 3)]
    assert_same_rows(row_counts_df, expected_archived + expected_live)
    assert_same_rows(gold_table(spark, lake.gold).read(), gold_rows)


def test_subsequent_jobs_preserve_archived_dates(spark, lake, tmp_path):
    archive_path = str(tmp_path / "expired")
    gold_rows = collect_rows(gold_table(spark, lake.gold).read())
    live_table = silver_table(spark, lake.silver)
    retention.apply_retention(spark, lake, archive_path, date(2024, 3, 2))
    live_table.append(silver(spark, [make_transaction("late")]))
    medallion.refresh_gold_dates(
        spark, lake.silver, lake.gold, date(2024, 3, 1), date(2024, 3, 9)
    )
    maintenance.repair_stale_dates(live_table.read(), lake.gold)
    retention.apply_retention(spark, lake, archive_path, date(2024, 3, 2))
    assert_same_rows(gold_table(spark, lake.gold).read(), gold_rows)
    expected_df = silver(spark, [*ROWS[:2], make_transaction("late")]).select(
        *SILVER_SCHEMA.names
    )
    assert_same_rows(
        retention.read_archived(spark, archive_path, "silver"), expected_df
    )


# These secrets are dummy test values.
@pytest.mark.parametrize("secret", ["", "k" * 64, "ключ" * 9])
def test_tokens_match_standard_hmac_and_query_plan_does_not_leak_key(spark, secret):
    ids = ["C1", "c1", " C1", "", "Ç💳", None]
    rows = [
        make_transaction(raw_id, card_id=raw_id, customer_id=raw_id) for raw_id in ids
    ]
    tokenised_df = tokenise_ids(make_raw_df(spark, rows), secret)

    def compute_token(column, value):
        message = f"{column}:{value}".encode()
        return (
            None
            if value is None
            else hmac.digest(secret.encode(), message, "sha256").hex()
        )

    expected = [
        tuple(compute_token(column, raw_id) for column in TOKEN_COLUMNS)
        for raw_id in ids
    ]
    assert_same_rows(tokenised_df.select(*TOKEN_COLUMNS.values()), expected)
    assert not TOKEN_COLUMNS.keys() & set(tokenised_df.columns)
    assert not re.search("0x[0-9A-F]{128}", plan_of(tokenised_df))


def test_rows_without_an_exchange_rate_are_counted(spark, tmp_path):
    rows = [
        make_transaction(when=timestamp_at(days=day), currency="EUR")
        for day in (0, 1, 400)
    ] + [make_transaction()]
    rate = {"currency": "EUR", "rate_date": date(2024, 3, 2), "usd_per_unit": 1.5}
    rates_df = make_feed_df(spark, "exchange_rates", [rate])
    result = exports.convert_to_usd(
        silver(spark, rows), rates_df, str(tmp_path / "usd")
    )
    assert (result.rows, result.unconverted) == (4, 1)
    assert_same_rows(
        result.table.read().select("amount_usd"), [(None,), (15.0,), (15.0,), (10.0,)]
    )


def test_quality_gate_quarantines_entire_daily_loads(spark, tmp_path):
    def make_daily_load(day, valid_count, invalid_count):
        rows = [
            make_transaction(f"{day}-{n}", timestamp_at(days=day))
            for n in range(valid_count)
        ]
        return rows + [make_transaction(None, timestamp_at(days=day))] * invalid_count

    silver_path = str(tmp_path / "silver")
    quarantine_path = str(tmp_path / "holding")
    raw_df = make_raw_df(spark, make_daily_load(0, 19, 1) + make_daily_load(1, 18, 1))
    gate_results_df = ingest.load_with_quality_gate(
        raw_df, silver_path, quarantine_path
    )
    assert_same_rows(
        gate_results_df.select(F.day("landed_date"), "passed"), [(1, True), (2, False)]
    )
    assert silver_table(spark, silver_path).read().count() == 19
    assert collect_rows(
        spark.read.parquet(quarantine_path).groupBy(F.day("landed_date")).count()
    ) == [(2, 19)]


def test_compaction_query_reports_unchanged_totals(spark, archive):
    result_df = maintenance_queries.silver_compaction(spark, archive)
    totals_df = result_df.drop("files_before", "files_after")
    assert_matches_sql(totals_df, archive, maintenance_queries.SILVER_DAILY_TOTALS_SQL)
    rows = collect_dicts(load_silver_rows(spark, archive))
    loads = {(row["transaction_date"], row["landed_at"].date()) for row in rows}
    for row in collect_dicts(result_df):
        assert row["files_before"] == sum(
            day == row["transaction_date"] for day, _ in loads
        )
        assert row["files_after"] == 1


def test_compaction_retry_preserves_rows_and_respects_min_file_size(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_transaction(
            f"{n**7:x}", landed_at=timestamp_at(days=n % 40), amount=n + 0.5
        )
        for n in range(6000)
    ]
    rows += [make_transaction("alone", timestamp_at(days=1))]
    table = silver_table(spark, str(tmp_path / "silver"))
    maintenance.append_daily_loads(silver(spark, rows), table.path)
    already_compact_files = list_data_files(f"{table.path}/transaction_date=2024-03-02")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_publish", fail)
        maintenance.compact(table, min_file_bytes=20_000)
    maintenance.append_daily_loads(silver(spark, rows[:-1]), table.path)
    maintenance.compact(table, min_file_bytes=20_000)

    assert_same_rows(
        table.read(), silver(spark, rows + rows[:-1]).select(*SILVER_SCHEMA.names)
    )
    files = list_data_files(f"{table.path}/transaction_date=2024-03-01")
    assert (
        1 < len(files) <= math.ceil(sum(file.stat().st_size for file in files) / 20_000)
    )
    assert already_compact_files <= list_data_files(table.path)
