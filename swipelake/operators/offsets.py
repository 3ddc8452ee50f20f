"""Audit a stored topic for missing offsets and duplicate messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    row_number,
    sha2,
    unhex,
    zeroifnull,
)

from swipelake.functions.risk import indicator

OFFSETS_PER_BLOCK = 1 << 16


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report offset gaps and duplicate message counts for each topic partition."""
    return (
        _find_offset_gaps(messages)
        .join(_count_duplicate_messages(messages), "msg_partition", "left")
        .fillna(0, ["resent_count"])
    )


def _find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find gaps within and then between offset blocks, so no task sorts a whole topic partition."""
    offset = col("msg_offset")
    block_window = Window.partitionBy("msg_partition", "block").orderBy(offset)
    block_stats = (
        messages.withColumn(
            "block", call_function("div", offset, lit(OFFSETS_PER_BLOCK))
        )
        .withColumn("gap", zeroifnull(offset - lag(offset).over(block_window) - 1))
        .groupBy("msg_partition", "block")
        .agg(
            count("*").alias("messages"),
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
            count_if(col("gap") > 0).alias("gaps"),
            F.max("gap").alias("largest"),
        )
    )
    prev_block_end = lag("last").over(
        Window.partitionBy("msg_partition").orderBy("block")
    )
    return (
        block_stats.withColumn("gap", zeroifnull(col("first") - prev_block_end - 1))
        .groupBy("msg_partition")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            (F.sum("gaps") + count_if(col("gap") > 0)).alias("gap_count"),
            (F.max("last") - F.min("first") + 1 - F.sum("messages")).alias(
                "missing_offsets"
            ),
            F.max(greatest("largest", "gap")).alias("largest_gap"),
        )
    )


def _count_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Count duplicates per partition, using SHA-256 digests to avoid shuffling the payloads."""
    digest_counts = (
        messages.filter(col("msg_value").isNotNull())
        .groupBy(unhex(sha2("msg_value", 256)).alias("digest"), "msg_partition")
        .agg(count("*").alias("copies"), F.min("msg_time").alias("msg_time"))
    )
    digest_window = Window.partitionBy("digest").orderBy("msg_time", "msg_partition")
    is_original = row_number().over(digest_window) == 1
    return (
        digest_counts.withColumn("resent", col("copies") - indicator(is_original))
        .groupBy("msg_partition")
        .agg(F.sum("resent").alias("resent_count"))
    )
