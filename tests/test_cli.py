"""End-to-end CLI tests that chain subcommands as an operator would."""

import pytest

from swipelake import cli
from swipelake.operators.messages import get_alert_messages
from swipelake.queries.catalog import all_queries
from swipelake.sources.archive import feed_path
from swipelake.streaming.alerts import read_alerts
from swipelake.streaming.monitors import read_feed_health
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import timestamp_at, make_message, make_transaction, write_archive

PAYMENTS = [
    make_transaction("usual", anomaly_draw=0.5),
    make_transaction(
        "risky", timestamp_at(days=1), amount=2000.0, country="DE", anomaly_draw=0.01
    ),
    make_transaction(
        "abroad",
        timestamp_at(days=1),
        card_id="C2",
        amount=1500.0,
        country="DE",
        anomaly_draw=0.5,
    ),
    make_transaction("refund", amount=-3.0),
]
TOPIC = feed_path("@", "topic_messages")
FEEDS = {
    "unscored_transactions": PAYMENTS,
    "raw_transactions": PAYMENTS,
    "topic_messages": [
        *(
            make_message(n, make_transaction(f"live {n}", card_id="C2", is_high_risk=1))
            for n in range(5)
        ),
        make_message(5, None),
    ],
    "transaction_corrections": [
        {
            "transaction_id": "usual",
            "correction_id": 1,
            "changed_at": timestamp_at(),
            "change_type": "DELETE",
        }
    ],
    "chargebacks": [
        {
            "chargeback_id": 1,
            "transaction_id": "live 0",
            "reported_at": timestamp_at(),
            "reason": "FRAUD",
        }
    ],
    "card_updates": [
        {
            "update_id": 1,
            "card_id": "C2",
            "changed_at": timestamp_at(),
            "card_status": "CLOSED",
        }
    ],
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that replaces ``@`` with ``tmp_path`` and returns captured stdout."""
    write_archive(tmp_path, **FEEDS)

    def run_command(command):
        cli.main([arg.replace("@", str(tmp_path)) for arg in command.split()], spark)
        return capsys.readouterr().out

    run_command(
        f"score --transactions {feed_path('@', 'unscored_transactions')} --output @/scored"
    )
    return run_command


def test_batch_pipeline_from_unscored_payments_to_reports(spark, run, tmp_path):
    export_output = run("export-csv --transactions @/scored --output @/landing")
    assert export_output == "exported 4 rows, 0 with line breaks\n"
    steps = run("refresh --landing @/landing --lake @/lake").splitlines()
    expected_steps = [
        "bronze: wrote 4 rows",
        "silver: wrote 3 rows",
        "gold: wrote 3 rows",
    ]
    assert [step.split(" in ")[0] for step in steps] == expected_steps

    layer_args = "--silver @/lake/silver --gold @/lake/gold"
    refresh_output = run(
        f"refresh-gold-dates {layer_args} --first 2024-03-02 --last 2024-03-02"
    )
    assert refresh_output == "gold: wrote 2 rows\n"
    assert "2024" not in run(f"repair-gold {layer_args}")
    assert "high_risk_ratio: double" in run("preview --table @/lake/gold --rows 1")

    run("reports --gold @/lake/gold --output @/reports")
    top_cards_df = spark.read.parquet(str(tmp_path / "reports")).filter(
        "report = 'top_cards'"
    )
    assert_same_rows(
        top_cards_df.select("card_id", "report_value"), [("C1", 2010.0), ("C2", 1500.0)]
    )
    assert "has_extreme_risk" in run(
        "report --gold @/lake/gold --report top_high_risk_card_days"
    )


def test_streaming_pipeline_from_unscored_payments_to_alerts(spark, run, tmp_path):
    assert (
        run("publish --transactions @/scored --broker @/topic") == "sent 4 messages\n"
    )
    for job in ("stream-alerts", "stream-alerts", "stream-feed-health"):
        run(
            f"{job} --broker @/topic --checkpoint @/{job}-progress --output @/{job} --every once"
        )
    alerts_df = read_alerts(spark, str(tmp_path / "stream-alerts"))
    assert collect_rows(alerts_df.select("transaction_id")) == [("risky",)]
    health_df = read_feed_health(spark, str(tmp_path / "stream-feed-health"))
    assert collect_rows(health_df.select("message_count", "unusable_count")) == [(4, 1)]


def test_alert_and_report_output_is_not_truncated(spark, run, sample_archive):
    topic_path = feed_path(sample_archive, "topic_messages")
    output = run(
        f"stream-alerts --broker {topic_path} --checkpoint @/progress --every once"
    )
    alert_count = get_alert_messages(spark.read.parquet(topic_path)).count()
    assert len(output.strip().splitlines()) - 1 == alert_count > 100

    raw_path = feed_path(sample_archive, "raw_transactions")
    output = run(
        f"build-silver-with-gate --transactions {raw_path} --silver @/s --rejects @/r"
    )
    assert output.count("|2024-") >= 60


@pytest.fixture
def count(spark, tmp_path):
    return lambda table: spark.read.parquet(str(tmp_path / table)).count()


def test_layer_build_and_maintenance_commands(run, count, tmp_path):
    (tmp_path / "secret").write_text("made up for the test\n")
    bronze, silver, gold = (
        f"--{layer} @/lake/{layer}" for layer in ("bronze", "silver", "gold")
    )
    feed = "--transactions @/raw_transactions.parquet"
    corrections = "--corrections @/transaction_corrections.parquet"
    first_day = "--first 2024-03-01 --last 2024-03-01"
    run("export-csv --transactions @/scored --output @/landing")
    for command, layer, expected_count in [
        (f"build-bronze-by-header --landing @/landing {bronze}", "bronze", 4),
        (
            f"build-bronze-with-quarantine --landing @/landing {bronze} --rejects @/bad",
            "bronze",
            4,
        ),
        (f"build-bronze --landing @/landing {bronze}", "bronze", 4),
        (
            f"build-silver-from-both-feeds {feed} --messages {TOPIC} {silver}",
            "silver",
            8,
        ),
        (f"build-silver {bronze} {silver}", "silver", 3),
        (f"build-silver-with-gate {feed} {silver} --rejects @/held", "silver", 2),
        (f"build-gold {silver} {gold}", "gold", 2),
        (f"refresh-silver-dates {bronze} {silver} {first_day}", "silver", 3),
        (f"merge-late-arrivals {feed} {silver} {gold} --since 2024-03-01", "gold", 3),
        (f"apply-corrections {corrections} {silver}", "silver", 2),
        (f"compact-silver {silver}", "silver", 2),
        (f"repair-gold {silver} {gold}", "gold", 2),
        (
            "purge-closed-cards --card-updates @/card_updates.parquet --lake @/lake",
            "gold",
            1,
        ),
        (
            f"convert-to-usd {silver} --rates @/exchange_rates.parquet --output @/lake/usd",
            "usd",
            1,
        ),
        (
            f"export-tokenised {silver} --secret-file @/secret --output @/lake/out",
            "out",
            1,
        ),
        (
            "apply-retention --lake @/lake --expired @/old --cutoff 2024-04-01",
            "silver",
            0,
        ),
        (f"build-gold {silver} {gold}", "gold", 1),
    ]:
        run(command)
        assert count(f"lake/{layer}") == expected_count, command


def test_every_stream_starts_and_writes_its_table(run, count):
    topic = f"--broker {TOPIC}"
    chargebacks = "--chargebacks @/chargebacks.parquet"
    run("export-csv --transactions @/scored --output @/landing")

    def run_and_count(job, options, table=""):
        run(
            f"stream-{job} {options} @/{job} --checkpoint @/{job}-progress --every once"
        )
        return count(f"{job}/{table}")

    assert run_and_count("bronze", "--landing @/landing --bronze") == 4
    assert run_and_count("lake", "--landing @/landing --lake", "gold") == 3
    assert (
        run_and_count(
            "publisher", "--transactions @/unscored_transactions.parquet --broker"
        )
        == 4
    )
    assert run_and_count("silver", f"{topic} --per-batch 1 --silver") == 5
    assert run_and_count("gold", f"{topic} --gold") == 1
    run("fold-gold --gold @/gold")
    assert run_and_count("country-hops", f"{topic} --output") == 0
    run("compact-stream-output --table @/country-hops")
    assert run_and_count("dead-letters", f"{topic} --output @/passed --rejects") == 1
    assert run_and_count("merchant-windows", f"{topic} --output") == 4
    assert run_and_count("velocity-alerts", f"{topic} --output") == 5
    assert run_and_count("alert-cases", f"{topic} --output") == 1
    assert run_and_count("alert-outcomes", f"{topic} {chargebacks} --output") == 5
    updates = "--card-updates @/card_updates.parquet"
    assert run_and_count("blocked-cards", f"{topic} {updates} --output") == 5

    training_args = f"--silver @/lake/silver {chargebacks}"
    assert "3 transactions" in run(
        f"train-model {training_args} --until 2024-04-01 --model @/model.json"
    )
    assert run_and_count("scores", f"{topic} --model @/model.json --output") == 5
    run(
        f"stream-retraining {training_args} --registry @/models --checkpoint @/trials --every once"
    )
    assert run_and_count("live-scores", f"{topic} --registry @/models --output") == 5


def test_higher_fraud_rate_flags_more_transactions(spark, run, tmp_path):
    unscored_path = feed_path("@", "unscored_transactions")
    run(f"score --transactions {unscored_path} --fraud-rate 0.35 --output @/strict")
    flagged_df = spark.read.parquet(str(tmp_path / "strict")).filter("is_high_risk = 1")
    assert_same_rows(flagged_df.select("transaction_id"), [("risky",), ("abroad",)])


def test_lists_and_runs_built_in_queries(run):
    assert [line.split(":")[0] for line in run("list-queries").splitlines()] == list(
        all_queries()
    )
    assert "|risky " in run("query --name risk_score_rules --archive @")


def test_every_subcommand_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.COMMANDS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0
        assert capsys.readouterr().out.startswith(f"usage: swipelake {name}")


def test_naive_timestamp_is_parsed_as_utc():
    command = "merge-late-arrivals --transactions t --silver s --gold g --since 2024-03-15T12:00"
    assert cli.build_parser().parse_args(command.split()).since == timestamp_at(
        days=14, hours=12
    )
