"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

1. Convert the weights to a target word count per source, capped at a maximum number of epochs.
2. Allocate blocks to sources by highest quotient. Splitting that sequence into equal ranges gives
   every shard an integer number of blocks from each source.
3. Shuffle each source with a seed, repeat that order for every epoch, and split it into blocks.

Blocks are word offset ranges, so planning a mix does not require materializing them.
Single-partition sorts are limited to tables with a few rows per source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    nullifzero,
    octet_length,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from swipelake.llm.documents import (
    WORD,
    materialize_lookup,
    document_key,
    packed,
    unpack_row_struct,
)
from swipelake.llm.repeats import join_with_repeat_index
from swipelake.operators.ranking import with_prefix_sums
from swipelake.workspace import Workspace

MAX_BLOCK_WORDS = 1024
MIN_BLOCKS_PER_SOURCE = 100


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    ``documents`` has one row per input row: its ``key``, ``doc_id`` and ``source``, its ``size``
    in words, the ``source_size`` and ``target`` of its source, its ``offset`` in the shuffled
    source, and the number of words ``taken`` from it across all epochs. ``quotas`` has the number
    of ``blocks`` that each ``source`` contributes to each ``shard``, starting at ``first_block``.
    """

    documents: DataFrame
    quotas: DataFrame
    block_words: int

    def spans(self) -> DataFrame:
        """Return each block's document spans: ``words`` words from zero-based ``first_word``."""
        size = col("size")
        block_words = lit(self.block_words)
        doc_start = col("epoch") * col("source_size") + col("offset")
        doc_end = doc_start + least(size, col("taken") - col("epoch") * size)
        block_ids = sequence(
            _div(doc_start, block_words), _div(doc_end - 1, block_words)
        )
        span_start = greatest(doc_start, col("block") * block_words)
        span_end = least(doc_end, (col("block") + 1) * block_words)
        shard_ends = self.quotas.groupBy(_source_key()).agg(
            collect_list(col("first_block") + col("blocks")).alias("ends")
        )
        return (
            self.documents.filter(col("taken") > 0)
            .select("*", _source_key())
            .join(shard_ends, "source_key")
            .withColumn(
                "epoch", explode(sequence(lit(0), _div(col("taken") - 1, size)))
            )
            .withColumn("block", explode(block_ids))
            .select(
                F.size(F.filter("ends", lambda end: end <= col("block"))).alias(
                    "shard"
                ),
                *("source", "block", "epoch", "doc_id"),
                (span_start - doc_start).alias("first_word"),
                (span_end - span_start).alias("words"),
            )
        )

    def apply_to(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents with all their columns, one row per occurrence in the mix.

        Documents are never truncated. If a source's last block ends inside a document, that
        occurrence is included only when at least half of its words are covered.
        """
        num_copies = zeroifnull(F.round(try_divide("taken", "size"))).cast("int")
        copy_counts = self.documents.groupBy("key", _source_key()).agg(
            F.sum(num_copies).alias("times"), count("*").alias("repeats")
        )
        keyed_docs = packed(docs).select("*", _source_key("row.source"))
        joined = join_with_repeat_index(keyed_docs, copy_counts, ["key", "source_key"])
        copies_per_row = _div(col("times") + col("repeat"), col("repeats"))
        copies = array_repeat(lit(0), copies_per_row.cast("int"))
        return unpack_row_struct(joined.select("row", explode(copies)))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 3,
    shards: int = 16,
    block_words: int | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count by ``weights`` (``source``, ``weight``).

    No document is sampled more than ``ceil(max_epochs)`` times. A source's shortfall is
    redistributed to the others by weight. ``block_words`` defaults to the largest size, up to
    :data:`MAX_BLOCK_WORDS`, at which every target spans :data:`MIN_BLOCKS_PER_SOURCE` blocks.

    Null is treated as a separate source. Null or empty texts and sources without a positive weight
    are never sampled. Duplicate rows and rows with null ids all count. Quotient ties are broken by
    source, nulls last. Empty input yields an empty plan, and extra columns are ignored. The plan
    is independent of input partitioning.
    """
    if (
        share < 0
        or max_epochs <= 0
        or shards < 1
        or (block_words is not None and block_words < 1)
    ):
        raise ValueError(
            "Epochs, shards and block size must be positive, the share not negative."
        )
    workspace = Workspace(docs.sparkSession, "mix")
    offsets = _compute_word_offsets(docs, seed, workspace)
    sources, metrics = workspace.store_and_measure(
        _compute_source_targets(offsets, weights, share, max_epochs),
        smallest=zeroifnull(F.min(nullifzero("target"))),
    )
    auto_block_words = int(metrics["smallest"] // MIN_BLOCKS_PER_SOURCE)
    block_words = block_words or max(1, min(MAX_BLOCK_WORDS, auto_block_words))

    available_blocks = floor(col("source_size") * max_epochs / block_words)
    exact_quota = least(col("target") / block_words, available_blocks).alias("claim")
    quotas = workspace.store(
        apportion_blocks(sources.select("source", exact_quota), shards)
    )
    allocated = quotas.groupBy(_source_key()).agg(
        (F.sum("blocks") * block_words).alias("granted")
    )
    source_lookup = materialize_lookup(
        sources.drop("source").join(allocated, "source_key", "left"),
        workspace,
        octet_length("source_key.source"),
    )

    size = col("size")
    offset = col("before") - col("source_start")
    full_epochs = _div(col("granted"), nullifzero("source_size"))
    remainder = col("granted") - full_epochs * col("source_size")
    sampled_words = full_epochs * size + least(
        size, greatest(lit(0), remainder - offset)
    )
    documents = offsets.join(source_lookup, "source_key").select(
        *("key", "key.doc_id", "source_key.source", "size", "source_size", "target"),
        offset.alias("offset"),
        zeroifnull(sampled_words).alias("taken"),
    )
    return MixPlan(documents, quotas, block_words)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    index = (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % len(
        cycle
    )
    weight = get(lit([float(weight) for weight in cycle]), index)
    return docs.select("source").distinct().withColumn("weight", weight)


def apportion_blocks(exact_quotas: DataFrame, shards: int) -> DataFrame:
    """Convert fractional quotas (``claim``) to integer block counts per ``source`` and ``shard``.

    A source's n-th block has the quotient quota / (2n - 1), and no source gets more than its quota
    rounded up. The highest quotients fill shard 0, the next ones shard 1, and so on.

    Rounding changes each source's allocation by at most half a block. With house_size the
    cumulative block count at the end of a shard, a source's allocation is therefore bounded by its
    shares of (house_size - sources / 2) and (house_size + sources / 2). Only the few candidate
    blocks between those bounds need to be ranked.
    """
    global_window = Window.partitionBy()
    by_shard = Window.partitionBy("shard")
    quota = col("claim")
    total = col("total")
    margin = col("sources") / 2
    house_size = _div(F.round(total).cast("long") * (col("shard") + 1), lit(shards))
    min_blocks = greatest(lit(0), floor(quota * (house_size - margin) / total))
    max_blocks = least(ceil(quota), ceil(quota * (house_size + margin) / total))
    candidates = when(max_blocks > min_blocks, sequence(min_blocks + 1, max_blocks))
    quotient = quota / (2 * col("seat") - 1)
    rank = row_number().over(
        by_shard.orderBy(quotient.desc(), asc_nulls_last("source"))
    )
    first_block = lag("upto", default=0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return (
        exact_quotas.filter(quota > 0)
        # Decimal sums are order-independent, which keeps the block count deterministic.
        .withColumn(
            "total",
            F.sum(quota.cast("decimal(28,9)")).over(global_window).cast("double"),
        )
        .withColumn("sources", count("*").over(global_window))
        .filter(total > 0)
        .withColumn("shard", explode(sequence(lit(0), lit(shards - 1))))
        .withColumns(
            {
                "certain": min_blocks,
                "open": house_size - F.sum(min_blocks).over(by_shard),
            }
        )
        .withColumn("seat", explode_outer(candidates))
        .withColumn("won", col("seat").isNotNull() & (rank <= col("open")))
        .groupBy("source", "shard")
        .agg((F.max("certain") + count_if("won")).alias("upto"))
        .withColumn("first_block", first_block)
        .select(
            "source",
            "shard",
            "first_block",
            (col("upto") - first_block).alias("blocks"),
        )
    )


def _compute_word_offsets(
    docs: DataFrame, seed: int, workspace: Workspace
) -> DataFrame:
    """Compute each row's word count and offset (``before``), ordered by source and seeded hash."""
    size = zeroifnull(regexp_count("text", lit(WORD))).cast("long").alias("size")
    with Workspace(docs.sparkSession, "layout") as scratch:
        doc_sizes = scratch.store(docs.select(document_key(), _source_key(), size))
        hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "key"))
        sort_keys = ["source_key", "draw", "key"]
        offsets, _ = with_prefix_sums(hashed, sort_keys, scratch, before="size")
        return workspace.store(offsets.drop("draw"))


def _compute_source_targets(
    offsets: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target by water-filling: min(weight * common level, capacity).

    Sources saturate in order of capacity / weight. Assuming that all sources before a given one
    are saturated yields a lower bound on the level, so the true level is the largest such bound.
    """
    sources = offsets.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.min("before").alias("source_start")
    )
    weight = col("weight")
    capacity = col("source_size") * float(max_epochs)
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum(weight.cast("double")).alias("weight")
    )

    asc_window = Window.orderBy(capacity / weight, "source_key")
    all_rows = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    desc_window = Window.orderBy(desc(capacity / weight), desc("source_key"))
    saturated_words = zeroifnull(
        F.sum(when(weight.isNotNull(), capacity)).over(preceding_rows)
    )
    level = (F.sum("source_size").over(all_rows) * share - saturated_words) / F.sum(
        weight
    ).over(desc_window)
    target = least(capacity, zeroifnull(weight * F.max("level").over(all_rows)))
    return (
        sources.join(source_weights, "source_key", "left")
        .withColumn("level", level)
        .select(*sources.columns, "source_key.source", target.alias("target"))
    )


def _source_key(source_col: str = "source") -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col(source_col).alias("source")).alias("source_key")


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
