"""Jobs that modify stored tables in place. Each is safe to interrupt at any point and rerun."""

import math
from collections.abc import Mapping
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_if,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType

from swipelake.functions.times import utc_date
from swipelake.operators.changes import get_upsert_rows, get_latest_corrections
from swipelake.operators.common import union_by_name
from swipelake.operators.layers import card_daily_features
from swipelake.operators.quality import reconcile_control_totals
from swipelake.plans.medallion import Lake, is_open_date
from swipelake.schemas import CARD_DAY_KEYS, SILVER_SCHEMA, build_schema
from swipelake.sources.tables import Table, bronze_table, gold_table, silver_table
from swipelake.streaming.gold import LiveGold
from swipelake.workspace import Workspace

CORRECTED_SILVER_SCHEMA = build_schema(*SILVER_SCHEMA, corrected=BooleanType())

MIN_FILE_BYTES = 64 * 1024 * 1024
ROWS_PER_LOAD_TASK = 2_000_000


def merge_late_arrivals(
    arrivals_df: DataFrame, silver_path: str, gold_path: str
) -> DataFrame:
    """Upsert the gold card-days affected by ``arrivals_df``, the rows last added to silver.

    These card-days are recomputed from silver without listing other partitions of either table.
    Totals are replaced, not incremented, so no row is double-counted. Returns the card-days with
    their ``merge_action``: UPDATED if they had earlier rows, otherwise INSERTED.
    """
    spark = arrivals_df.sparkSession
    workspace = Workspace(arrivals_df.sparkSession, "merge")
    silver = silver_table(spark, silver_path)
    arrivals_df = arrivals_df.filter(is_open_date(spark, gold_path))
    arrival_counts_df = workspace.store(
        arrivals_df.groupBy(*CARD_DAY_KEYS).agg(count("*").alias("arrived"))
    )
    dates = silver.partitions_of(arrival_counts_df)
    action = when(col("tx_count") > col("arrived"), "UPDATED").otherwise("INSERTED")
    changes_df, metrics = workspace.store_and_measure(
        card_daily_features(silver.read_partitions(dates))
        .join(arrival_counts_df, CARD_DAY_KEYS, "right")
        .withColumn("merge_action", action),
        incomplete=count_if(zeroifnull("tx_count") < col("arrived")),
    )
    if metrics["incomplete"]:
        raise ValueError(
            f"{silver_path} lacks some of the arrivals. Add them to silver first."
        )
    if dates:
        gold_table(spark, gold_path).open_for_maintenance(dates).upsert(
            changes_df, CARD_DAY_KEYS
        )
    return changes_df.select(*CARD_DAY_KEYS, "merge_action")


def repair_stale_dates(silver_df: DataFrame, gold_path: str) -> DataFrame:
    """Recompute gold partitions whose totals differ from silver and return the reconciliation.

    Use this when the dates affected by late arrivals, corrections or a failed job are unknown.
    """
    gold = gold_table(silver_df.sparkSession, gold_path)
    gold.recover()
    is_open = is_open_date(silver_df.sparkSession, gold_path)
    reconciliation_df = reconcile_control_totals(
        silver_df.filter(is_open), gold.read().filter(is_open)
    )
    totals_df = Workspace(silver_df.sparkSession, "repair").store(reconciliation_df)
    if stale_dates := gold.partitions_of(totals_df.filter("is_stale")):
        features_df = card_daily_features(
            silver_df.filter(gold.in_partitions(stale_dates))
        )
        gold.overwrite_partitions(features_df, stale_dates)
    return totals_df


def apply_corrections(corrections_df: DataFrame, silver_path: str) -> DataFrame:
    """Apply each transaction's latest correction to silver and return the corrected table.

    Only partitions that lose or gain a row are rewritten. ``corrected`` flags the upserted rows.
    """
    spark = corrections_df.sparkSession
    silver = silver_table(
        spark, silver_path, CORRECTED_SILVER_SCHEMA
    ).open_for_maintenance()
    with Workspace(spark, "corrections") as workspace:
        latest_df = workspace.store(get_latest_corrections(corrections_df))
        upserts_df = get_upsert_rows(latest_df).withColumn("corrected", lit(True))
        removed_df = silver.read().join(latest_df, "transaction_id", "left_semi")
        if affected_dates := silver.partitions_of(
            union_by_name([removed_df, upserts_df])
        ):
            unchanged_df = silver.read_partitions(affected_dates).join(
                latest_df, "transaction_id", "left_anti"
            )
            silver.rewrite(
                union_by_name([unchanged_df, upserts_df]).fillna({"corrected": False}),
                affected_dates,
            )
    return silver.read().fillna({"corrected": False})


def append_daily_loads(silver_df: DataFrame, silver_path: str) -> int:
    """Append rows to silver in a single job, writing separate files for each landing date."""
    landed_date = utc_date("landed_at").cast("string")
    daily_counts = silver_df.groupBy(landed_date).count().collect()
    tasks = {
        day: math.ceil(row_count / ROWS_PER_LOAD_TASK)
        for day, row_count in daily_counts
    }
    table = silver_table(silver_df.sparkSession, silver_path)
    return table.append(
        _repartition_by_group(silver_df, landed_date, tasks), layout=lambda df: df
    )


def compact(table: Table, min_file_bytes: int = MIN_FILE_BYTES) -> DataFrame:
    """Compact partitions that have too many files for their size, preserving every row.

    Each partition ends up with at most ``ceil(bytes / min_file_bytes)`` files. The target file size
    is four times the minimum, since rows compress better together; if the files are still too
    small, the partition is compacted again. Returns per-partition file counts before and after.
    """
    table = table.open_for_maintenance()
    partition_col = col(table.partition_by).cast("string")
    target_file_count = ceil(col("bytes") / (4 * min_file_bytes))
    workspace = Workspace(table.spark, "compaction")
    before_df = after_df = workspace.store(table.file_totals())
    while True:
        fragmented_df = after_df.filter(
            col("files") > ceil(col("bytes") / min_file_bytes)
        )
        target_counts = dict(
            fragmented_df.select(partition_col, target_file_count).collect()
        )
        if not target_counts:
            break
        layout = partial(
            _repartition_by_group, group=partition_col, tasks=target_counts
        )
        table.rewrite(table.read_partitions(target_counts), list(target_counts), layout)
        after_df = workspace.store(table.file_totals())
    return before_df.select(
        table.partition_by, col("files").alias("files_before")
    ).join(
        after_df.select(table.partition_by, col("files").alias("files_after")),
        table.partition_by,
    )


def _repartition_by_group(
    rows: DataFrame, group: Column, tasks: Mapping[str, int]
) -> DataFrame:
    """Split each group into its given number of dedicated partitions, one per output file."""
    if not tasks:
        return rows

    def lookup_by_group(values: list[int]) -> Column:
        return map_from_arrays(lit(list(tasks)), lit(values))[group]

    # Include the input partition ID in the hash so that duplicate rows are also spread out.
    salt = pmod(
        F.hash(rows[0], spark_partition_id()), lookup_by_group(list(tasks.values()))
    )
    end_offsets = list(accumulate(tasks.values()))
    assigned_df = rows.withColumn("_task", lookup_by_group(end_offsets) - 1 - salt)
    return assigned_df.repartitionById(end_offsets[-1], "_task").drop("_task")


class PurgeIncompleteError(RuntimeError):
    """Raised when rows for purged cards may remain in storage."""


def purge_cards(cards_df: DataFrame, lake: Lake) -> DataFrame:
    """Delete the given cards from all three layers and return the deleted row counts per card.

    The purge is then verified by rescanning the layers and any copies left by interrupted rewrites.
    The job fails if any row remains, or if a killed write left files that cannot be scanned.
    """
    spark = cards_df.sparkSession
    LiveGold(spark, lake.gold).fold()
    layers = {
        "bronze_rows": bronze_table(spark, lake.bronze).open_for_maintenance(),
        "silver_rows": silver_table(spark, lake.silver).open_for_maintenance(),
        "gold_rows": gold_table(spark, lake.gold).open_for_maintenance(),
    }
    workspace = Workspace(spark, "purge")
    cards_df = workspace.store(cards_df.select("card_id").distinct())
    row_counts_df = workspace.store(
        union_by_name(
            _count_card_rows_by_partition(table, cards_df, name)
            for name, table in layers.items()
        )
    )
    partitions = dict(
        row_counts_df.groupBy("layer").agg(collect_set("partition")).collect()
    )
    for name, table in layers.items():
        if name in partitions:
            table.delete(cards_df, partitions[name])
    for table in layers.values():
        _verify_purged(spark, cards_df, [table.path, *table.leftover_copies()])
        if abandoned := table.abandoned_writes():
            raise PurgeIncompleteError(
                f"Remove {', '.join(abandoned)}, which may hold purged cards."
            )
    deleted_counts_df = (
        row_counts_df.groupBy("card_id").pivot("layer", list(layers)).sum("count")
    )
    return cards_df.join(deleted_counts_df, "card_id", "left").fillna(0)


def _count_card_rows_by_partition(
    table: Table, cards_df: DataFrame, layer: str
) -> DataFrame:
    """Count the rows for each of the given cards in each table partition."""
    partition_col = col(table.partition_by) if table.partition_by else lit(None)
    counts_df = (
        table.read()
        .groupBy("card_id", partition_col.cast("string").alias("partition"))
        .count()
    )
    return counts_df.join(cards_df, "card_id").withColumn("layer", lit(layer))


def _verify_purged(spark: SparkSession, cards_df: DataFrame, paths: list[str]) -> None:
    for path in paths:
        stored_df = spark.read.schema(cards_df.schema).parquet(
            path, recursiveFileLookup=True
        )
        if remaining := stored_df.join(cards_df, "card_id", "left_semi").count():
            raise PurgeIncompleteError(
                f"{path} still holds {remaining} row(s) of purged cards."
            )
