"""The full history of each card with confirmed fraud, as a single timeline for investigators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, struct, when

from swipelake.operators.common import union_by_name
from swipelake.operators.disputes import fraud_cards
from swipelake.operators.timelines import MAX, SUM, RunningAggregate, Timeline
from swipelake.workspace import Workspace

# Listed in tie-break order for entries with the same timestamp.
ENTRY_TYPES = ["PROFILE", "TRANSACTION", "CHARGEBACK"]

_TRANSACTION_DETAIL_COLUMNS = [
    "transaction_id",
    "amount",
    "merchant",
    "country",
    "channel",
]


def case_timelines(
    silver: DataFrame, chargebacks: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return fraud cards' profile updates, transactions and disputes, numbered by ``position``.

    ``card_status`` is carried forward from the latest profile update, even if its status is null.
    """
    workspace = Workspace(silver.sparkSession, "case-files")
    profiles = updates.select(
        "card_id",
        col("changed_at").alias("entry_time"),
        col("update_id").alias("source_id"),
        "card_status",
    )
    transactions = silver.select(
        "card_id",
        col("event_time_utc_ts").alias("entry_time"),
        *_TRANSACTION_DETAIL_COLUMNS,
    )
    disputes = chargebacks.select(
        *("card_id", "transaction_id", "reason"),
        col("reported_at").alias("entry_time"),
        col("chargeback_id").alias("source_id"),
        col("disputed_amount").alias("amount"),
    ).distinct()
    entries = union_by_name(
        df.withColumn("kind", lit(type_index))
        for type_index, df in enumerate([profiles, transactions, disputes])
    ).join(workspace.store(fraud_cards(chargebacks)), "card_id", "left_semi")

    profile = when(col("kind") == 0, struct("entry_time", "source_id", "card_status"))
    order_by = ["entry_time", "kind", "source_id", *_TRANSACTION_DETAIL_COLUMNS]
    timeline = Timeline.cut(entries, ["card_id"], order_by, workspace).running(
        position=RunningAggregate(SUM, lit(1), by_row=True),
        profile=RunningAggregate(MAX, profile, by_row=True),
    )
    return timeline.rows.select(
        *("card_id", "position", "entry_time"),
        get(lit(ENTRY_TYPES), "kind").alias("entry_type"),
        *("source_id", *_TRANSACTION_DETAIL_COLUMNS, "reason", "profile.card_status"),
    )
