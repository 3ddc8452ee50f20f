"""Score each half of a corpus with the other half's Kneser-Ney model, without storing the models.

Most n-grams in a corpus occur once, so its model is many times larger than its text. Instead, the
n-gram ending at each token is shuffled twice: by suffix to get its counts, then by context to get
its probability. Both steps only combine n-grams with the same second-to-last token, so the corpus
is scored in passes over subsets of those tokens, and only one pass is on disk at a time. Discounts
and unigram counts depend on all n-grams and are precomputed. The results match those of
:mod:`swipelake.llm.kneser_ney`.

To avoid skew, n-grams and contexts are grouped by their shortest suffix that is not *hot*, that is,
too frequent for a single group. The few hot keys are aggregated across all groups and broadcast.

Model ids start at 0, and the lowest bit of an id identifies the model's half.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when, zeroifnull

from swipelake.llm.arrays import (
    HashIndex,
    hash_records,
    iter_cache_slices,
    index_in,
    argsort_hashes,
    mix,
    factorize_values,
    spread,
)
from swipelake.llm.documents import collect_at_most
from swipelake.llm.kneser_ney import ENTRY_DTYPE, START, TOKENS, compute_discounts
from swipelake.llm.packets import (
    PACKET_SCHEMA,
    partition_into_packets,
    merge_packets,
    coalesce_batches,
)
from swipelake.operators.common import union_by_name
from swipelake.workspace import Workspace, step_workspaces

# Target n-grams per group (a task holds a whole group in memory) and groups per task.
GROUP_GRAMS = 1 << 19
TASK_GROUPS = 16

# Each pass costs a few jobs, so the pass count starts at one for PASS_GRAMS n-grams and doubles per
# fourfold corpus growth, up to a power of two at which a pass uses less disk than the blocks.
PASS_GRAMS = 1 << 20
MAX_PASSES = 16

MAX_BUSY = 8_000_000

# Counting shuffles less data than scoring, so one counting pass covers two scoring passes.
_COUNTING_SPAN = 2

# Expected sample count of a key that fills a quarter of a group. Affects routing, never counts.
_BUSY_SIGHTINGS = 32

# Count classes are capped here, since discounts only distinguish lower counts.
_TOP_CLASS = 5

# Surprisal is shuffled as two small fixed-point integers, so that sums are order-independent.
_SURPRISE_UNIT = 2.0**-32
_SURPRISE_SPLIT = 1 << 24

_TALLY_KEYS = ("model", "length", "gram", "shorter", "context", "class")
_TALLY = (*_TALLY_KEYS, "grams", "count")

_Indexer = np.ndarray | slice


@dataclass(frozen=True)
class TokenBlock:
    """A batch of texts: the unique id, model and length of each, plus their concatenated tokens."""

    texts: np.ndarray
    models: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    def grams(self, at: np.ndarray, width: int) -> np.ndarray:
        """Return text id, model and reversed tokens of the n-grams ending at the sorted indices."""
        bounds = np.append(0, np.cumsum(self.lengths))
        record_bounds = np.searchsorted(at, bounds)
        records = np.empty((2 + width, len(at)), np.int64)
        records[:2] = np.repeat(
            [self.texts, self.models], np.diff(record_bounds), axis=1
        )
        positions = at - np.repeat(bounds[:-1], np.diff(record_bounds))
        for lag, field in enumerate(records[2:]):
            self.tokens.take(at - lag, mode="clip", out=field)
            field[positions < lag] = START
        return records

    def starts(self) -> np.ndarray:
        """Return the index of the first token of each non-empty text."""
        return (np.cumsum(self.lengths) - self.lengths)[self.lengths > 0]

    def in_pass(self, pass_id: int, num_passes: int, by_previous: bool) -> np.ndarray:
        """Return the indices whose token (previous token if ``by_previous``) is in the pass."""
        mask = self.tokens.astype(np.uint16) & (num_passes - 1) == pass_id
        if by_previous:
            mask = np.roll(mask, 1)
            mask[self.starts()] = START % num_passes == pass_id
        return np.flatnonzero(mask)


@dataclass(frozen=True)
class TokenBlockTable:
    """A stored table, a function that decodes each row into a block, and token and model counts."""

    rows: DataFrame
    read: Callable[..., TokenBlock]
    tokens: int
    models: int

    def map(
        self,
        func: Callable[[Iterator[TokenBlock]], Iterator[pa.Table]],
        schema: str,
        tasks: int = 0,
    ) -> DataFrame:
        """Apply ``func`` to the blocks of each partition."""
        read = self.read

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in zip(*batch.columns))
            for table in func(read(*(value.as_py() for value in row)) for row in rows):
                yield from table.to_batches()

        return self.rows.coalesce(tasks or self.tasks()).mapInArrow(
            map_partition, schema
        )

    def tasks(self, num_passes: int = 1) -> int:
        min_tasks = math.ceil(self.tokens / (num_passes * GROUP_GRAMS * TASK_GROUPS))
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return cores * max(1, math.ceil(min_tasks / cores))


@dataclass(frozen=True)
class _GlobalStats:
    """Statistics aggregated across all groups: discounts, and values per hot hash and half."""

    discounts: np.ndarray
    counts: np.ndarray
    masses: np.ndarray
    totals: np.ndarray


def compute_cross_scores(
    blocks: TokenBlockTable, order: int, workspace: Workspace
) -> DataFrame:
    """Return the total ``surprise`` and the number of ``seen`` n-grams per non-empty ``text``.

    Call it within :func:`swipelake.workspace.freed_shuffles`, or finished passes stay on disk.
    """
    spark = blocks.rows.sparkSession
    passes = min(
        MAX_PASSES, 1 << math.isqrt(blocks.tokens // (4 * PASS_GRAMS)).bit_length()
    )
    tasks = blocks.tasks(passes)
    span = min(passes, _COUNTING_SPAN)
    groups = tasks * max(1, math.ceil(blocks.tokens / (passes * tasks * GROUP_GRAMS)))
    with Workspace(spark, "tallies") as scratch, step_workspaces(
        spark, "sums"
    ) as steps:
        hot_index = HashIndex.of(_find_hot_hashes(blocks, order, scratch))
        index_bc = spark.sparkContext.broadcast(vars(hot_index))
        count_plan = _PassPlan(
            order, index_bc, passes // span, groups * span, blocks.tasks(passes // span)
        )
        counts_df = union_by_name(
            scratch.store(count_plan.tally(blocks, pass_id))
            for pass_id in range(count_plan.passes)
        )
        stats = _aggregate_global_stats(
            counts_df, hot_index, blocks.models, order, scratch
        )
        stats_bc = spark.sparkContext.broadcast(vars(stats))
        unigrams_df = counts_df.filter(col("data").isNotNull()).select(
            (col("group") / span).cast("int").alias("group"),
            "data",
            lit(1).alias("single"),
        )
        score_plan, sums = _PassPlan(order, index_bc, passes, groups, tasks), []
        for pass_id in range(passes):
            scores_df = union_by_name(
                [*sums, score_plan.score(blocks, pass_id, unigrams_df, stats_bc)]
            )
            totals_df = scores_df.groupBy("text").agg(
                *(F.sum(n).alias(n) for n in ("surprise", "seen"))
            )
            sums = [
                (next(steps) if pass_id < passes - 1 else workspace).store(totals_df)
            ]
    return sums[0]


@dataclass(frozen=True)
class _PassPlan:
    """The partitioning of n-grams into passes, and of each pass into groups and tasks."""

    order: int
    busy: Broadcast
    passes: int
    groups: int
    tasks: int

    def tally(self, blocks: TokenBlockTable, pass_id: int) -> DataFrame:
        """Count the n-grams whose last token belongs to the pass, returning three kinds of rows.

        Packet rows hold unigram counts. Rows with a ``gram`` hold a partial count of a hot n-gram.
        The remaining rows aggregate all other n-grams by count ``class``, and also by ``context``
        if the context is hot.
        """
        ngrams_df = self._grams(blocks, pass_id, by_previous=False)
        schema = ", ".join([PACKET_SCHEMA, *(f"{name} long" for name in _TALLY)])
        return (
            self._by_group(ngrams_df, lambda group: self._tally_group(group), schema)
            .groupBy("group", "data", *_TALLY_KEYS)
            .agg(F.sum("grams").alias("grams"), F.sum("count").alias("count"))
        )

    def score(
        self,
        blocks: TokenBlockTable,
        pass_id: int,
        unigrams_df: DataFrame,
        stats_bc: Broadcast,
    ) -> DataFrame:
        """Sum scores per text over the n-grams whose second-to-last token belongs to the pass."""
        df = union_by_name(
            [self._grams(blocks, pass_id, by_previous=True), unigrams_df]
        )
        df = self._by_group(
            df,
            lambda group: self._count(group, _GlobalStats(**stats_bc.value)),
            PACKET_SCHEMA,
        )
        df = self._by_group(
            df,
            lambda group: self._weigh(group, _GlobalStats(**stats_bc.value)),
            PACKET_SCHEMA,
        )
        return df.repartitionById(self.tasks, "group").mapInArrow(
            _sum_batches_by_text, "text long, surprise double, seen long"
        )

    def _by_group(
        self, packets_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        partitioned_df = packets_df.repartitionById(self.tasks, "group")
        return partitioned_df.groupBy("group").applyInArrow(func, schema)

    def _grams(
        self, blocks: TokenBlockTable, pass_id: int, by_previous: bool
    ) -> DataFrame:
        def emit_packets(partition: Iterator[TokenBlock]) -> Iterator[pa.Table]:
            parts = (
                b.grams(b.in_pass(pass_id, self.passes, by_previous), self.order)
                for b in partition
            )
            for records in coalesce_batches(parts, GROUP_GRAMS):
                group_ids = self._routes(_gram_hash, records[1], records[2:])
                yield partition_into_packets(
                    records if by_previous else records[1:], group_ids
                )

        return blocks.map(emit_packets, PACKET_SCHEMA, self.tasks)

    @property
    def _index(self) -> HashIndex:
        return HashIndex(**self.busy.value)

    def _routes(
        self, hash_func: Callable, models: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Assign each record a group by its shortest non-hot suffix, salting if all are hot."""
        keys = hash_func(models, tokens[:1])
        hot_idx = np.flatnonzero(self._index.holds(keys))
        for length in range(2, len(tokens) + 1):
            keys[hot_idx] = longer_keys = hash_func(
                models[hot_idx], tokens[:length].take(hot_idx, axis=1)
            )
            hot_idx = hot_idx[self._index.holds(longer_keys)]
        keys[hot_idx] += mix(hot_idx)
        return spread(keys, self.groups)

    def _tally_group(self, packets: pa.Table) -> pa.Table:
        records = merge_packets(packets, 1 + self.order)
        tables = []
        hot = np.empty((len(records), 0), np.int64)
        for level in reversed(range(self.order)):
            records = records[: level + 2]
            hot = hot[: level + 2]
            ngram_hashes = _gram_hash(records[0], records[1:])
            order, is_first = argsort_hashes(ngram_hashes ^ (records[0] << 63))
            starts = np.flatnonzero(is_first)
            unique_idx = order.take(starts)
            counts = np.diff(starts, append=len(order))
            is_hot = self._index.holds(ngram_hashes.take(unique_idx))

            # Emit a row for the suffix of each longer hot n-gram, even if nothing else shares it.
            columns = {"count": np.append(np.zeros_like(hot[0]), counts[is_hot])}
            hot = np.hstack([hot, records[:, unique_idx[is_hot]]])
            columns["gram"] = _gram_hash(hot[0], hot[1:])
            columns |= {"shorter": _gram_hash(hot[0], hot[1:-1])} if level else {}
            tables.append(
                _build_stats_table(
                    level, hot[0], _context_hash(hot[0], hot[2:]), columns
                )
            )

            records = records.take(unique_idx[~is_hot], axis=1)
            counts = counts[~is_hot]
            models = records[0]
            classes = np.minimum(counts, _TOP_CLASS)
            contexts = _context_hash(models, records[2:])
            contexts *= self._index.holds(contexts)
            codes, num_codes = factorize_values(
                contexts + models * (_TOP_CLASS + 1) + classes
            )
            representatives = _get_representative_indices(codes, num_codes)
            columns = {"class": classes[representatives], "grams": np.bincount(codes)}
            columns["count"] = np.bincount(codes, counts).astype(np.int64)
            tables.append(
                _build_stats_table(
                    level, models[representatives], contexts[representatives], columns
                )
            )
        unigrams = np.stack([records[1], models, counts])
        group_ids = np.full(len(counts), packets["group"][0].as_py())
        tables.append(
            partition_into_packets(
                unigrams.take(np.argsort(unigrams[0]), axis=1), group_ids
            )
        )
        tables.append(pa.table(dict.fromkeys(_TALLY, pa.array([], pa.int64()))))
        return pa.concat_tables(tables, promote_options="default").combine_chunks()

    def _count(self, packets: pa.Table, stats: _GlobalStats) -> pa.Table:
        """Replace each record's last token with the other half's counts and partition by context.

        One record per n-gram also carries the n-gram's count class in its own half, packed as two
        bits per n-gram length.
        """
        is_unigram = pc.is_valid(packets["single"])
        records = merge_packets(packets.filter(pc.invert(is_unigram)), 2 + self.order)
        text_ids = records[0]
        models = records[1]
        tokens = records[2:]
        halves = models.astype(np.uint8) & 1
        cross_counts = []
        classes = np.zeros(len(models), np.uint16)
        ngram_hashes = [
            _gram_hash(models, tokens[: level + 1]) for level in range(self.order)
        ]
        for level in range(self.order - 1, 0, -1):
            order, cells, num_cells = _assign_cells_sorted(ngram_hashes[level], halves)
            counts = np.bincount(
                cells[self._counted(level, classes, order)], minlength=num_cells
            )
            representatives = _get_representative_indices(cells, num_cells)
            level_classes = np.minimum(counts[cells[representatives]], 3).astype(
                np.uint16
            )
            classes[order[representatives]] |= level_classes << 2 * level
            cells ^= 1
            cross_counts.insert(0, np.empty_like(models))
            cross_counts[0][order] = counts[cells]
        unigrams = merge_packets(packets.filter(is_unigram), 3)
        unigram_keys = _gram_hash(unigrams[1], unigrams[:1]) ^ (unigrams[1] & 1)
        cross_counts.insert(
            0,
            np.append(unigrams[2], 0)[
                index_in(unigram_keys ^ 1, ngram_hashes[0] ^ halves)
            ],
        )
        hot_idx = np.flatnonzero(self._index.holds(ngram_hashes[0]))
        for hashes, counts in zip(ngram_hashes, cross_counts):
            stats_idx = self._index.find(hashes[hot_idx])
            hot_idx = hot_idx[stats_idx >= 0]
            stats_idx = stats_idx[stats_idx >= 0]
            counts[hot_idx] = stats.counts[stats_idx, halves[hot_idx] ^ 1]
        group_ids = self._routes(_context_hash, models, tokens[1:])
        return partition_into_packets(
            [text_ids, models, classes.astype(np.int64), *cross_counts, *tokens[1:]],
            group_ids,
        )

    def _weigh(self, packets: pa.Table, stats: _GlobalStats) -> pa.Table:
        """Convert counts to probabilities and partition the partial score sums by text."""
        records = merge_packets(packets, 2 + 2 * self.order)
        (text_ids, models, classes), cross_counts, history = np.split(
            records, [3, 3 + self.order]
        )
        classes, sums = classes.astype(np.uint16), []
        contexts = [
            self._contexts(models, classes, history[:n], stats)
            for n in range(self.order)
        ]
        for chunk in iter_cache_slices(len(text_ids)):
            probability = 1 / TOKENS
            discount_offsets = 4 * (models[chunk] ^ 1)
            for discounts, counts, weights in zip(
                stats.discounts, cross_counts[:, chunk], contexts
            ):
                discounted = (
                    counts - discounts.ravel()[discount_offsets + np.minimum(counts, 3)]
                )
                mass, total = (
                    weights[name][chunk].astype(np.float64)
                    for name in ENTRY_DTYPE.names
                )
                probability = (
                    _round_to_stored_precision(discounted) + mass * probability
                ) / total
            surprisal = np.rint(-np.log(probability) / _SURPRISE_UNIT).astype(np.int64)
            high = surprisal // _SURPRISE_SPLIT
            low = surprisal & (_SURPRISE_SPLIT - 1)
            sums.append(
                _sum_consecutive_records([text_ids[chunk], high, low, discounted > 0])
            )
        sums = _sum_by_text(np.hstack(sums))
        return partition_into_packets(sums, mix(sums[0] >> 8) % self.tasks)

    def _contexts(
        self,
        models: np.ndarray,
        classes: np.ndarray,
        history: np.ndarray,
        stats: _GlobalStats,
    ) -> np.ndarray:
        """Return the backoff mass and total count of each record's context in the other half."""
        level = len(history)
        if not level:
            # The empty context is always hot.
            stats_idx = self._index.find(
                _context_hash(np.arange(0, models.max() + 1, 2), [])
            )
            return _get_other_half_entries(
                stats.masses[stats_idx], stats.totals[stats_idx]
            ).take(models)
        hashes = _context_hash(models, history)
        discount_idx = 4 * models.astype(np.int32) + (classes >> 2 * level & 3)
        assign_cells = _assign_cells_sorted if level > 1 else _assign_cells_unsorted
        order, cells, num_cells = assign_cells(hashes, models.astype(np.uint8) & 1)
        masses = np.bincount(
            cells, stats.discounts[level].take(discount_idx[order]), num_cells
        ).reshape(-1, 2)
        counted_cells = cells[self._counted(level, classes, order)]
        totals = np.bincount(counted_cells, minlength=num_cells).reshape(-1, 2)
        contexts = np.empty(num_cells // 2, np.int64)
        contexts[cells >> 1] = hashes[order]
        hot_idx = np.flatnonzero(self._index.holds(contexts))
        stats_idx = self._index.find(contexts[hot_idx])
        masses[hot_idx], totals[hot_idx] = (
            stats.masses[stats_idx],
            stats.totals[stats_idx],
        )
        weights = np.empty(len(models), np.int64)
        weights[order] = _get_other_half_entries(masses, totals).view(np.int64)[cells]
        return weights.view(ENTRY_DTYPE)

    def _counted(self, level: int, classes: np.ndarray, order: _Indexer) -> _Indexer:
        """Select positions to count: all at the top level, else one per distinct (n+1)-gram."""
        if level == self.order - 1:
            return slice(None)
        return np.flatnonzero((classes >> 2 * level + 2 & 3 > 0)[order])


def _get_other_half_entries(masses: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the other half's entry for each (context, half) cell, or (1, 1) if it is unseen."""
    entries = np.empty(totals.size, ENTRY_DTYPE)
    unseen = totals == 0
    for name, values in zip(ENTRY_DTYPE.names, (masses + unseen, totals + unseen)):
        entries[name][::2], entries[name][1::2] = values[:, 1], values[:, 0]
    return entries


def _round_to_stored_precision(weights: np.ndarray) -> np.ndarray:
    """Round to float32 like a stored model, so that both scoring methods give the same scores."""
    return weights.astype(np.float32).astype(np.float64)


def _gram_hash(models: np.ndarray, tokens: Iterable[np.ndarray]) -> np.ndarray:
    """Hash each n-gram. The hash is the same in both halves."""
    return hash_records([models | 1, *tokens])


def _context_hash(models: np.ndarray, history: Iterable[np.ndarray]) -> np.ndarray:
    """Hash each context, which may be empty. The hash is the same in both halves."""
    return hash_records([~(models | 1), *history])


def _get_representative_indices(codes: np.ndarray, size: int) -> np.ndarray:
    """Return one index for each distinct code. Codes must be less than ``size``."""
    representatives = np.full(size, -1)
    representatives[codes] = np.arange(len(codes))
    return representatives[np.flatnonzero(representatives >= 0)]


def _assign_cells_sorted(
    hashes: np.ndarray, halves: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the hash sort order, the (hash, half) cell ids in that order, and the cell count."""
    order, is_first = argsort_hashes(hashes)
    cells = np.cumsum(is_first.view(np.uint8) * 2, dtype=np.int64)
    cells -= 2 - halves[order]
    return order, cells, 2 * np.count_nonzero(is_first)


def _assign_cells_unsorted(
    hashes: np.ndarray, halves: np.ndarray
) -> tuple[slice, np.ndarray, int]:
    """Like :func:`_assign_cells_sorted`, but in input order. Faster when most hashes repeat."""
    codes, num_codes = factorize_values(hashes)
    return slice(None), 2 * codes + halves, 2 * num_codes


def _build_stats_table(
    level: int, models: np.ndarray, contexts: np.ndarray, parts: dict
) -> pa.Table:
    lengths = np.full(len(models), level + 1)
    return pa.table({"model": models, "length": lengths, "context": contexts} | parts)


def _sum_consecutive_records(records: Iterable[np.ndarray]) -> np.ndarray:
    """Sum consecutive records that have the same text id."""
    text_ids, *fields = records
    ends = np.flatnonzero(np.append(text_ids[1:] != text_ids[:-1], True))
    return np.stack(
        [
            text_ids[ends],
            *(np.diff(np.cumsum(field)[ends], prepend=0) for field in fields),
        ]
    )


def _sum_by_text(records: np.ndarray) -> np.ndarray:
    return _sum_consecutive_records(
        records.take(np.argsort(records[0], kind="stable"), axis=1)
    )


def _sum_batches_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        merge_packets(batch[i : i + 1], 4)
        for batch in batches
        for i in range(len(batch))
    )
    sums = np.empty((4, 0), np.int64)
    for records in coalesce_batches(parts, GROUP_GRAMS):
        sums = _sum_by_text(np.hstack([sums, records]))
    text_ids, high, low, seen = sums
    surprisal = (high * float(_SURPRISE_SPLIT) + low) * _SURPRISE_UNIT
    yield pa.record_batch({"text": text_ids, "surprise": surprisal, "seen": seen})


def _find_hot_hashes(
    blocks: TokenBlockTable, order: int, workspace: Workspace
) -> np.ndarray:
    """Find hot n-gram and context hashes. A hot n-gram's suffixes and contexts are always hot."""
    sample_fraction = min(1, 4 * _BUSY_SIGHTINGS / GROUP_GRAMS)

    def sample_hashes(partition: Iterator[TokenBlock]) -> Iterator[pa.Table]:
        for block in partition:
            draws = np.random.default_rng(block.texts[0]).random(
                len(block.tokens), np.float32
            )
            _, models, *tokens = block.grams(
                np.flatnonzero(draws < sample_fraction), order
            )
            hashes = [_gram_hash(models, tokens[: level + 1]) for level in range(order)]
            hashes += [
                _context_hash(models, tokens[1 : level + 1])
                for level in range(1, order)
            ]
            yield pa.table({"hash": np.concatenate(hashes)})

    sample_counts_df = blocks.map(sample_hashes, "hash long").groupBy("hash").count()
    hot_df = sample_counts_df.filter(col("count") >= _BUSY_SIGHTINGS).select("hash")
    hashes = collect_at_most(hot_df, MAX_BUSY, "very frequent n-grams", workspace)[
        "hash"
    ]
    return np.union1d(hashes.to_numpy(), _context_hash(np.arange(blocks.models), []))


def _aggregate_global_stats(
    counts_df: DataFrame,
    hot_index: HashIndex,
    models: int,
    order: int,
    workspace: Workspace,
) -> _GlobalStats:
    def pivot_by_half(
        hashes: np.ndarray, model_ids: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        table = np.zeros((len(hot_index.keys), 2), values.dtype)
        table[hot_index.find(hashes), model_ids & 1] = values
        return table

    def collect_columns(df: DataFrame) -> list[np.ndarray]:
        table = collect_at_most(
            df, 2 * MAX_BUSY, "counts of very frequent n-grams", workspace
        )
        return [column.to_numpy() for column in table.columns]

    count = col("count")
    partial_counts_df = counts_df.filter(col("gram").isNotNull())
    continuations_df = partial_counts_df.filter(col("shorter").isNotNull()).select(
        "model", col("shorter").alias("gram"), lit(1).alias("count")
    )
    hot_df = workspace.store(
        union_by_name([partial_counts_df, continuations_df])
        .groupBy("model", "gram")
        .agg(
            F.sum(count).alias("count"),
            *(F.max(n).alias(n) for n in ("length", "context")),
        )
    )
    hot_classes_df = hot_df.withColumns(
        {"class": least(count, lit(_TOP_CLASS)), "grams": lit(1)}
    )
    classes_df = union_by_name(
        [counts_df.filter(col("class").isNotNull()), hot_classes_df]
    )
    n = {
        k: zeroifnull(F.sum(when(col("class") == k, col("grams"))))
        for k in (1, 2, 3, 4)
    }

    discounts_df = classes_df.groupBy("model", "length").agg(compute_discounts(n))
    discount_cols = (col("discounts")[k].alias(f"discount_{k}") for k in range(3))
    model_ids, lengths, *values = collect_columns(
        discounts_df.select("model", "length", *discount_cols)
    )
    discounts = np.zeros((order, models, 4))
    discounts[lengths - 1, model_ids, 1:] = np.transpose(values)

    sums = [F.sum(count), n[1], n[2], F.sum("grams") - n[1] - n[2]]
    model_ids, lengths, contexts, totals, *class_sizes = collect_columns(
        classes_df.filter(col("context") != 0)
        .groupBy("model", "length", "context")
        .agg(*(total.alias(f"sum_{i}") for i, total in enumerate(sums)))
    )
    masses = (discounts[lengths - 1, model_ids, 1:] * np.transpose(class_sizes)).sum(
        axis=1
    )
    weights = [pivot_by_half(contexts, model_ids, field) for field in (masses, totals)]
    model_ids, ngram_hashes, counts = collect_columns(
        hot_df.select("model", "gram", "count")
    )
    return _GlobalStats(
        discounts, pivot_by_half(ngram_hashes, model_ids, counts), *weights
    )
