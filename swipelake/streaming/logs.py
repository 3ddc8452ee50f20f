"""Tables that streaming queries write per micro-batch, designed to tolerate batch replays.

Changed results are appended as new versions rather than updated in place, so a micro-batch writes
only its own rows. Every row has a ``batch_id``, and the latest version of a key is the current one.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import DateType, LongType, StructType

from swipelake.functions.times import end_of_day, shift_timestamp, utc_date
from swipelake.operators.skew import skew_safe_join
from swipelake.schemas import build_schema
from swipelake.sources.tables import Table

COMPACT_EVERY = 100
SMALL_FILE_BYTES = 8 * 1024 * 1024
MAX_LISTED_KEYS = 200

_BATCH_STAMPS = build_schema(written_in=LongType(), batch_id=LongType())


def get_latest_versions(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each key, dropping that column."""
    columns = [name for name in log_df.columns if name != "batch_id"]
    values = [
        max_by(name, "batch_id").alias(name) for name in columns if name not in keys
    ]
    return log_df.groupBy(*keys).agg(*values).select(*columns)


class BatchLog:
    """A Parquet table partitioned by micro-batch. A replayed batch overwrites its partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.path = path.rstrip("/")
        self._columns = schema.names
        self._table = Table(
            spark, path, build_schema(*schema, *_BATCH_STAMPS), "batch_id"
        )

    def create_if_missing(self) -> "BatchLog":
        self._table.create_if_missing().recover()
        return self

    def write(self, rows: DataFrame, batch_id: int) -> None:
        partition_path = f"{self.path}/batch_id={batch_id}"
        rows.select(*self._columns).write.mode("overwrite").parquet(partition_path)

    def read(self) -> DataFrame:
        """Read all rows. Use for streams that write final results or partial aggregates."""
        return self._table.read().select(*self._columns)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the current micro-batch, including the ``batch_id`` column."""
        return self._table.read_partitions([str(batch_id)]).drop("written_in")

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest version of each key. Use for streams that emit updates."""
        written_in = coalesce("written_in", "batch_id").alias("batch_id")
        return get_latest_versions(
            self._table.read().select(*self._columns, written_in), keys
        )


def compact_batches(spark: SparkSession, path: str) -> None:
    """Compact a :class:`BatchLog`, preserving every row. Its stream must be stopped.

    The last batch keeps its own partition because the stream may replay it. The rest are merged
    into one partition, with each row's original batch ID recorded in ``written_in``.
    """
    table = Table(spark, path, _BATCH_STAMPS, "batch_id").open_for_maintenance()
    if table.partition_by != "batch_id":
        raise ValueError(f"{path} does not have one folder for each micro-batch.")
    batch_ids = sorted(map(int, table.partitions()))
    if len(batch_ids) > 2:
        metadata_cols = {
            "written_in": coalesce("written_in", "batch_id"),
            "batch_id": greatest("batch_id", lit(batch_ids[-2])),
        }
        table.rewrite(table.read().withColumns(metadata_cols), partitions=None)


class DailyLog:
    """A streaming state table, partitioned by the UTC date of ``time`` and looked up by ``key``.

    Spark's state store keeps all state for a key in one task and evicts state behind the watermark.
    Keeping state in a table lets skew-aware operators split hot keys, and loses no data when an
    input lags. Each micro-batch reads only the date partitions around its own rows. A replayed
    batch appends duplicates, so readers must deduplicate by key.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str, time: str
    ):
        self._key, self._time = key, time
        log_schema = build_schema(*schema, batch_id=LongType(), day=DateType())
        self._table = Table(spark, path, log_schema, "day")

    def create_if_missing(self) -> "DailyLog":
        self._table.create_if_missing().recover()
        return self

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append rows. This may trigger compaction, so consume any :meth:`recall` results first."""
        metadata_cols = {
            "batch_id": lit(batch_id).cast("long"),
            "day": utc_date(self._time),
        }
        self._table.append(rows.withColumns(metadata_cols))
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.compact()

    def compact(self) -> None:
        """Compact small files in all but the latest partition, sorting their rows by key."""
        is_fragmented = col("files") > col("bytes") / SMALL_FILE_BYTES + 2
        latest_day = max(self._table.partitions(), default=None)
        days = set(
            self._table.partitions_of(self._table.file_totals().filter(is_fragmented))
        ) - {latest_day}

        def sort_by_key(df: DataFrame) -> DataFrame:
            return df.hint("rebalance", "day").sortWithinPartitions("day", self._key)

        if days:
            self._table.rewrite(
                self._table.read_partitions(days), sorted(days), sort_by_key
            )

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest version of each key. Use for streams that emit updates."""
        return get_latest_versions(self._table.read().drop("day"), keys)

    def recall(
        self,
        lookup_df: DataFrame,
        batch_id: int,
        since: Column,
        until: Column | None = None,
    ) -> DataFrame:
        """Return rows from earlier batches that match the key and time range of a lookup row.

        Both bounds are inclusive; omit ``until`` for an open-ended range. The result may include
        extra rows for the same keys. Small key sets are pushed down to skip sorted row groups.
        """
        partitions = self._table.partitions()
        key = self._key
        time_col = col(self._time)
        if not partitions:
            return self._table.read_partitions([]).drop("day")
        days = lit(partitions).cast("array<date>")
        until = end_of_day(array_max(days)) if until is None else until
        time_ranges = lookup_df.select(key, since.alias("_from"), until.alias("_until"))
        earliest_by_day = dict(
            time_ranges.groupBy(
                utc_date("_from").alias("first"), utc_date("_until").alias("last")
            )
            .agg(F.min(unix_micros("_from")).alias("earliest"))
            .withColumn("day", explode(days))
            .filter(col("day").between(col("first"), col("last")))
            .groupBy(col("day").cast("string"))
            .min("earliest")
            .collect()
        )
        earliest = timestamp_micros(lit(min(earliest_by_day.values(), default=0)))
        history = self._table.read_partitions(earliest_by_day).drop("day")
        history = history.filter((time_col >= earliest) & (col("batch_id") < batch_id))
        if (
            len(key_rows := lookup_df.select(key).take(MAX_LISTED_KEYS + 1))
            <= MAX_LISTED_KEYS
        ):
            history = history.filter(
                col(key).isin(list({row[key] for row in key_rows}))
            )

        key_bounds = time_ranges.groupBy(key).agg(
            F.min("_from").alias("_from"), F.max("_until").alias("_until")
        )
        in_range = time_col.between(col("_from"), col("_until"))
        return (
            skew_safe_join(history, key_bounds, key)
            .filter(in_range)
            .select(*history.columns)
        )

    def recall_around(
        self, batch: DataFrame, batch_id: int, reach: timedelta
    ) -> DataFrame:
        """Call :meth:`recall` with a range of ``reach`` before and after each row in the batch."""
        return self.recall(
            batch,
            batch_id,
            shift_timestamp(self._time, -reach),
            shift_timestamp(self._time, reach),
        )
