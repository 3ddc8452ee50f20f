"""A gold table updated incrementally, at a cost proportional to the micro-batch size.

Small date partitions are rewritten directly. Deltas for large ones are buffered in
``<gold>.pending`` and compacted once they reach a fixed fraction of the partition size, so each row
is rewritten only a few times on average. Every row records the last batch ID merged into it, which
makes batch replays and compaction idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit
from pyspark.sql.types import LongType

from swipelake.operators.common import union_by_name
from swipelake.operators.layers import card_daily_features, combine_card_days
from swipelake.schemas import CARD_DAY_KEYS, GOLD_SCHEMA, build_schema
from swipelake.sources.tables import gold_table
from swipelake.workspace import Workspace

LIVE_GOLD_SCHEMA = build_schema(
    *GOLD_SCHEMA, scored_tx_count=LongType(), batch_id=LongType()
)

SMALL_DATE_BYTES = 16 * 1024 * 1024
COMPACTION_THRESHOLD_RATIO = 0.25


class LiveGold:
    def __init__(self, spark: SparkSession, path: str):
        self._folded = gold_table(spark, path, LIVE_GOLD_SCHEMA)
        self._pending = gold_table(
            spark, f"{self._folded.path}.pending", LIVE_GOLD_SCHEMA
        )

    def create_if_missing(self) -> "LiveGold":
        self._folded.create_if_missing()
        self._pending.create_if_missing()
        return self

    def add(self, silver_df: DataFrame, batch_id: int, workspace: Workspace) -> None:
        """Merge a batch of silver rows into their card-day aggregates, regardless of age."""
        self._folded.recover()
        features_df = card_daily_features(
            silver_df, count("risk_score").alias("scored_tx_count")
        )
        deltas_df = workspace.store(
            features_df.withColumn("batch_id", lit(batch_id).cast("long"))
        )
        dates = self._folded.partitions_of(deltas_df)
        dates_to_compact = [date for date in dates if self._is_due(date)]
        needs_compaction = self._folded.in_partitions(dates_to_compact)
        if len(dates_to_compact) < len(dates):
            self._pending.append(deltas_df.filter(~needs_compaction))
        self._fold(dates_to_compact, deltas_df.filter(needs_compaction))

    def fold(self) -> None:
        """Compact all pending deltas into the base table, bringing it up to date."""
        self._folded.recover()
        if self._pending.partitions():
            self._fold(self._pending.partitions_of(self._pending.read()))

    def read(self) -> DataFrame:
        """Read the current card-day aggregates, re-aggregating only dates with pending deltas."""
        base_df = self._folded.read()
        pending_df = self._pending.read()
        has_pending = self._folded.in_partitions(
            self._pending.partitions_of(pending_df)
        )
        merged_df = _merge_card_days(base_df.filter(has_pending), pending_df)
        return union_by_name([base_df.filter(~has_pending), merged_df]).select(
            *GOLD_SCHEMA.names
        )

    def _is_due(self, date: str) -> bool:
        base_bytes = self._folded.bytes_in(date)
        return (
            base_bytes <= SMALL_DATE_BYTES
            or self._pending.bytes_in(date) >= base_bytes * COMPACTION_THRESHOLD_RATIO
        )

    def _fold(self, dates: Sequence[str], *extra_deltas: DataFrame) -> None:
        if dates:
            deltas_df = union_by_name(
                [self._pending.read_partitions(dates), *extra_deltas]
            )
            base_df = self._folded.read_partitions(dates)
            self._folded.rewrite(_merge_card_days(base_df, deltas_df), dates)
            self._pending.empty(date for date in dates if self._pending.bytes_in(date))


def _merge_card_days(base_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    last_batch_ids_df = base_df.select(
        *CARD_DAY_KEYS, col("batch_id").alias("included")
    )
    unapplied_df = (
        deltas_df.dropDuplicates([*CARD_DAY_KEYS, "batch_id"])
        .join(last_batch_ids_df, CARD_DAY_KEYS, "left")
        .filter(isnull("included") | (col("batch_id") > col("included")))
    )
    return combine_card_days(
        union_by_name([base_df, unapplied_df]), F.max("batch_id").alias("batch_id")
    )
