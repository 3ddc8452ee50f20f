"""Command-line interface with one subcommand per job.

Each subcommand is a function whose docstring is the help text and whose parameters are the options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipelake.functions.risk import FRAUD_RATE
from swipelake.models.fraud import label_as_of, train_transaction_model
from swipelake.operators.card_profiles import closed_cards
from swipelake.operators.layers import raw_to_silver, score_transactions
from swipelake.operators.reports import NAMED_REPORTS
from swipelake.plans import exports, ingest, maintenance, medallion, retention
from swipelake.printing import print_rows
from swipelake.queries.catalog import all_queries
from swipelake.schemas import TRANSACTION_SCHEMA
from swipelake.session import build_session
from swipelake.sources import csv_files
from swipelake.sources.archive import FEED_SCHEMAS
from swipelake.sources.filesystem import Location
from swipelake.sources.tables import silver_table, stream_parquet
from swipelake.sources.topics import DEFAULT_TOPIC, FolderTopic, StartAt, open_topic
from swipelake.streaming import alerts, loading, monitors, scoring
from swipelake.streaming.gold import LiveGold
from swipelake.streaming.logs import compact_batches
from swipelake.streaming.runtime import StreamRun

PREVIEW_ROWS = 50
DEFAULT_INTERVAL = timedelta(seconds=10)

COMMANDS: dict[str, Callable[..., None]] = {}


def _instant(text: str) -> datetime:
    ts = datetime.fromisoformat(text)
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


def _interval(text: str) -> timedelta | None:
    return None if text == "once" else timedelta(seconds=float(text))


OPTIONS: dict[str, dict] = {
    "landing": {"help": "folder of raw CSV files"},
    "bronze": {"help": "folder of the bronze table"},
    "silver": {"help": "folder of the silver table"},
    "gold": {"help": "folder of the gold table"},
    "lake": {"help": "folder that holds bronze/, silver/ and gold/"},
    "transactions": {"help": "Parquet table of raw transactions"},
    "messages": {"help": "Parquet table of archived topic messages"},
    "corrections": {"help": "Parquet table of corrections"},
    "card_updates": {"help": "Parquet table of the issuer's card updates"},
    "chargebacks": {"help": "Parquet table of chargebacks"},
    "rates": {"help": "Parquet table of exchange rates"},
    "secret_file": {
        "help": "file that holds the secret; a final line break is not part of it"
    },
    "expired": {
        "help": "folder of the archive for transactions past their retention date"
    },
    "cutoff": {"help": "first date that stays live", "type": date.fromisoformat},
    "report": {"help": "name of the report", "choices": list(NAMED_REPORTS)},
    "rejects": {"help": "folder for what the job turns away"},
    "output": {
        "help": "folder for the result; where optional, the default is to print it"
    },
    "model": {"help": "file of the saved model"},
    "registry": {"help": "folder of the model versions"},
    "archive": {"help": "folder with one Parquet table for each feed"},
    "name": {
        "help": "a name that list-queries shows",
        "choices": all_queries(),
        "metavar": "NAME",
    },
    "table": {"help": "folder of any Parquet table"},
    "rows": {"help": "number of rows to print (default: %(default)s)", "type": int},
    "fraud_rate": {
        "help": "flag scores above 1 minus this (default: %(default)s)",
        "type": float,
    },
    "first": {"help": "first date, as yyyy-mm-dd", "type": date.fromisoformat},
    "last": {"help": "last date, included", "type": date.fromisoformat},
    "since": {
        "help": "when gold was last brought up to date (UTC by default)",
        "type": _instant,
    },
    "until": {
        "help": "learn only from before this time (UTC by default)",
        "type": _instant,
    },
    "broker": {"help": "kafka://host:port, or a folder of messages"},
    "topic": {"help": "topic name (default: %(default)s)"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "every": {
        "help": "seconds between batches, or 'once' to catch up and stop",
        "type": _interval,
    },
    "per_batch": {
        "help": "most Kafka messages, or files of a folder, in one batch",
        "type": int,
    },
    "start_at": {
        "help": "where a new stream begins",
        "type": StartAt,
        "choices": list(StartAt),
    },
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _write_or_print(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        print_rows(df)


def _print_ingest_result(result: ingest.IngestResult) -> None:
    print(f"bronze: wrote {result.rows} rows, refused {result.refused_count} files")
    if result.refused_count:
        print_rows(result.refused_files.read())


@command
def refresh(spark, landing, lake):
    """Rebuild bronze, silver and gold from the CSV files, stopping at the first failure."""
    for step in medallion.refresh_lake(spark, landing, medallion.Lake.under(lake)):
        print(step)


@command
def build_bronze(spark, landing, bronze):
    """Overwrite bronze from the CSV files that have the standard header."""
    _print_ingest_result(ingest.ingest_csv(spark, landing, bronze))


@command
def build_bronze_by_header(spark, landing, bronze):
    """Overwrite bronze from CSV files whose columns may be reordered, added or missing."""
    _print_ingest_result(ingest.ingest_csv_by_header(spark, landing, bronze))


@command
def build_bronze_with_quarantine(spark, landing, bronze, rejects):
    """Overwrite bronze and quarantine each rejected line with its source and rejection reason."""
    lines = csv_files.read_numbered_lines(spark, landing)
    ingest.ingest_with_quarantine(lines, bronze, rejects).read().groupBy(
        "reason"
    ).count().show()


@command
def build_silver(spark, bronze, silver):
    """Overwrite silver from bronze."""
    print(f"silver: wrote {medallion.build_silver(spark, bronze, silver)} rows")


@command
def build_silver_with_gate(spark, transactions, silver, rejects, output=None):
    """Overwrite silver from the landing dates that pass the quality gate; quarantine the rest."""
    _write_or_print(
        ingest.load_with_quality_gate(
            spark.read.parquet(transactions), silver, rejects
        ),
        output,
    )


@command
def build_silver_from_both_feeds(spark, transactions, messages, silver):
    """Overwrite silver with the batch feed plus any live transactions missing from it."""
    live_messages = FolderTopic(messages).read(spark)
    loaded = ingest.load_batch_and_live_feeds(
        spark.read.parquet(transactions), live_messages, silver
    )
    loaded.read().groupBy("feed").count().show()


@command
def build_gold(spark, silver, gold):
    """Overwrite the daily card features from silver."""
    print(f"gold: wrote {medallion.build_gold(spark, silver, gold)} rows")


@command
def refresh_silver_dates(spark, bronze, silver, first, last):
    """Recompute a date range in silver, leaving other dates unchanged."""
    rows_written = medallion.refresh_silver_dates(spark, bronze, silver, first, last)
    print(f"silver: wrote {rows_written} rows")


@command
def refresh_gold_dates(spark, silver, gold, first, last):
    """Recompute a date range in gold, leaving other dates unchanged."""
    print(
        f"gold: wrote {medallion.refresh_gold_dates(spark, silver, gold, first, last)} rows"
    )


@command
def merge_late_arrivals(spark, transactions, silver, gold, since):
    """Recompute card-days with late-arriving transactions from silver and upsert them into gold."""
    late_arrivals = raw_to_silver(
        spark.read.parquet(transactions).filter(col("landed_at") >= since)
    )
    maintenance.merge_late_arrivals(late_arrivals, silver, gold).groupBy(
        "merge_action"
    ).count().show()


@command
def repair_gold(spark, silver, gold, output=None):
    """Reconcile gold with silver and recompute stale dates."""
    reconciliation = maintenance.repair_stale_dates(
        silver_table(spark, silver).read(), gold
    )
    _write_or_print(reconciliation.filter("is_stale"), output)


@command
def apply_corrections(spark, corrections, silver):
    """Upsert and delete transactions in silver."""
    maintenance.apply_corrections(spark.read.parquet(corrections), silver)


@command
def compact_silver(spark, silver, output=None):
    """Compact small files in silver."""
    _write_or_print(maintenance.compact(silver_table(spark, silver)), output)


@command
def compact_stream_output(spark, table):
    """Compact the micro-batch output directories of a stopped stream."""
    compact_batches(spark, table)


@command
def fold_gold(spark, gold):
    """Merge the pending deltas of a stopped gold stream into its table."""
    LiveGold(spark, gold).fold()


@command
def apply_retention(spark, lake, expired, cutoff, output=None):
    """Move expired transactions from bronze and silver to an archive; gold retains those dates."""
    layers = medallion.Lake.under(lake)
    retention.apply_retention(spark, layers, expired, cutoff)
    _write_or_print(retention.summarise_storage(spark, layers, expired), output)


@command
def purge_closed_cards(spark, card_updates, lake, output=None):
    """Purge closed cards from all three layers and report what was removed."""
    cards = closed_cards(spark.read.parquet(card_updates))
    _write_or_print(maintenance.purge_cards(cards, medallion.Lake.under(lake)), output)


@command
def reports(spark, gold, output=None):
    """Run the five standard reports over gold."""
    _write_or_print(medallion.report_on_gold(spark, gold), output)


@command
def report(spark, gold, report, output=None):
    """Run one standard report over gold, with all its columns."""
    _write_or_print(medallion.run_report(spark, gold, report), output)


@command
def preview(spark, table, rows=PREVIEW_ROWS):
    """Print the schema and the first rows of a Parquet table."""
    df = spark.read.parquet(table)
    df.printSchema()
    df.show(rows, truncate=False)


@command
def score(spark, transactions, output=None, fraud_rate=FRAUD_RATE):
    """Add the rule-based risk score and high-risk flag to unscored transactions."""
    scored = score_transactions(spark.read.parquet(transactions), fraud_rate=fraud_rate)
    _write_or_print(scored.select(*TRANSACTION_SCHEMA.names), output)


@command
def export_csv(spark, transactions, output):
    """Write transactions as CSV files that build-bronze can read."""
    stats = csv_files.export_transactions(spark.read.parquet(transactions), output)
    print(f"exported {stats.rows} rows, {stats.rows_with_line_breaks} with line breaks")


@command
def export_tokenised(spark, silver, output, secret_file):
    """Export silver with keyed tokens in place of transaction, card and customer IDs."""
    secret = Location(spark, secret_file).read_text().removesuffix("\n")
    exports.export_tokenised(spark, silver, output, secret)


@command
def convert_to_usd(spark, silver, rates, output):
    """Export silver with amounts converted to USD at each transaction date's exchange rate."""
    silver_df = silver_table(spark, silver).read()
    stats = exports.convert_to_usd(silver_df, spark.read.parquet(rates), output)
    print(f"wrote {stats.rows} rows, {stats.unconverted} left unconverted")


@command
def publish(spark, transactions, broker, topic=DEFAULT_TOPIC):
    """Publish transactions to a topic as JSON messages."""
    sent_count = ingest.publish_transactions(
        spark.read.parquet(transactions), open_topic(broker, topic)
    )
    print(f"sent {sent_count} messages")


@command
def train_model(spark, silver, chargebacks, until, model):
    """Train the transaction fraud model and save it."""
    silver_df = silver_table(spark, silver).read()
    trained_model = train_transaction_model(
        label_as_of(silver_df, spark.read.parquet(chargebacks), until)
    )
    trained_model.save(spark, model)
    print(
        f"learned from {trained_model.rows} transactions with {trained_model.frauds} frauds"
    )


@command
def stream_alerts(
    spark,
    broker,
    checkpoint,
    output=None,
    topic=DEFAULT_TOPIC,
    start_at=StartAt.EARLIEST,
    every=DEFAULT_INTERVAL,
    per_batch=None,
):
    """Emit high-risk transactions from a topic as they arrive."""
    source = open_topic(broker, topic, per_batch)
    run = StreamRun(checkpoint, every)
    alerts.start_alerts(spark, source, output, run, start_at).awaitTermination()


@command
def stream_bronze(spark, landing, bronze, checkpoint, every=DEFAULT_INTERVAL):
    """Append each new CSV file to bronze exactly once."""
    run = StreamRun(checkpoint, every)
    loading.start_bronze_loading(spark, landing, bronze, run).awaitTermination()


@command
def stream_lake(spark, landing, lake, checkpoint, every=DEFAULT_INTERVAL):
    """Incrementally load new CSV files through bronze and silver into gold."""
    run = StreamRun(checkpoint, every)
    loading.start_lake_loading(
        spark, landing, medallion.Lake.under(lake), run
    ).awaitTermination()


@command
def stream_publisher(
    spark, transactions, broker, checkpoint, topic=DEFAULT_TOPIC, every=DEFAULT_INTERVAL
):
    """Score unscored transactions as they arrive and publish them."""
    unscored_stream = stream_parquet(
        spark, transactions, FEED_SCHEMAS["unscored_transactions"]
    )
    run = StreamRun(checkpoint, every)
    alerts.start_scoring_publisher(
        unscored_stream, open_topic(broker, topic), run
    ).awaitTermination()


@command
def stream_retraining(
    spark, chargebacks, silver, registry, checkpoint, every=timedelta(days=1)
):
    """Train a challenger model as chargebacks arrive and promote it if it performs better."""
    scoring.start_retraining(
        stream_parquet(spark, chargebacks, FEED_SCHEMAS["chargebacks"]),
        lambda session: silver_table(session, silver).read(),
        registry,
        StreamRun(checkpoint, every),
    ).awaitTermination()


def topic_consumer(start: Callable) -> Callable:
    """Register a function that starts a stream over a topic's ``messages`` as a subcommand."""

    def consume(
        spark,
        *,
        broker,
        checkpoint,
        topic=DEFAULT_TOPIC,
        every=DEFAULT_INTERVAL,
        per_batch=None,
        **job_kwargs,
    ):
        messages = open_topic(broker, topic, per_batch).stream(spark)
        start(messages, StreamRun(checkpoint, every), **job_kwargs).awaitTermination()

    spark_param, *common_params, _ = inspect.signature(consume).parameters.values()
    _, _, *job_params = inspect.signature(start).parameters.values()
    consume.__signature__ = inspect.Signature(
        [spark_param, *job_params, *common_params]
    )
    consume.__name__, consume.__doc__ = start.__name__, start.__doc__
    return command(consume)


@topic_consumer
def stream_silver(messages, run, silver):
    """Load deduplicated transactions from a topic into silver."""
    return loading.start_silver_loading(messages, silver, run)


@topic_consumer
def stream_gold(messages, run, gold):
    """Keep daily card features up to date from a topic."""
    return loading.start_gold_loading(messages, gold, run)


@topic_consumer
def stream_dead_letters(messages, run, output, rejects):
    """Decode valid messages into the output table and route the rest to a dead-letter table."""
    return loading.start_dead_letter_routing(messages, output, rejects, run)


@topic_consumer
def stream_feed_health(messages, run, output):
    """Count invalid, late and flagged messages per hour."""
    return monitors.start_feed_health(messages, output, run)


@topic_consumer
def stream_merchant_windows(messages, run, output):
    """Track each merchant's volume and risk over a one-hour sliding window."""
    return monitors.start_merchant_windows(messages, output, run)


@topic_consumer
def stream_velocity_alerts(messages, run, output):
    """Alert when a card is used five times within ten minutes."""
    return monitors.start_velocity_alerts(messages, output, run)


@topic_consumer
def stream_country_hops(messages, run, output):
    """Alert when a card has card-present transactions in two countries within two hours."""
    return monitors.start_country_hops(messages, output, run)


@topic_consumer
def stream_alert_cases(messages, run, output):
    """Group each card's alerts into 24-hour cases."""
    return alerts.start_alert_cases(messages, output, run)


@topic_consumer
def stream_alert_outcomes(messages, run, chargebacks, output):
    """Join alerts with subsequent chargebacks."""
    chargeback_stream = stream_parquet(
        messages.sparkSession, chargebacks, FEED_SCHEMAS["chargebacks"]
    )
    return alerts.start_alert_outcomes(messages, chargeback_stream, output, run)


@topic_consumer
def stream_blocked_cards(messages, run, card_updates, output):
    """Alert on transactions made with blocked or closed cards."""
    return alerts.start_blocked_card_alerts(messages, card_updates, output, run)


@topic_consumer
def stream_scores(messages, run, model, output):
    """Score transactions from a topic with a saved model."""
    return scoring.start_model_scoring(messages, model, output, run)


@topic_consumer
def stream_live_scores(messages, run, registry, output):
    """Score transactions from a topic with the registry's live model version."""
    return scoring.start_live_model_scoring(messages, registry, output, run)


@command
def query(spark, name, archive, output=None):
    """Run a built-in query over a feed archive."""
    _write_or_print(all_queries()[name](spark, archive), output)


@command
def list_queries():
    """List the built-in queries."""
    for name, function in all_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "swipelake", description="Card-transaction jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name != "spark":
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                    **OPTIONS[parameter.name],
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand. Job failures propagate, so the process exits with a non-zero status."""
    args = vars(build_parser().parse_args(argv))
    name = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("swipelake").setLevel(logging.INFO)
    if "spark" in inspect.signature(COMMANDS[name]).parameters:
        args["spark"] = spark or build_session(f"swipelake {name}")
    COMMANDS[name](**args)
