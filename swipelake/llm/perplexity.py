"""Compute document perplexity under n-gram models trained on the corpus itself.

The word model counts every word verbatim, however rare, by its 64-bit hash. Invented words and
scrambled text get high perplexity. It cannot distinguish tables from prose, because predictable
separators offset unpredictable cells. A second model therefore scores the text's skeleton, which
keeps the common words of its language and replaces all others with their word shape. Tables,
keyword lists and all-caps text have repetitive skeletons and get low perplexity.

A model memorizes its training documents, especially heavily duplicated ones. To avoid this leakage,
each language is split into two folds, and each fold is scored by the other fold's model. Folds are
assigned by a MinHash of word bigrams, which keeps duplicates and most near-duplicates together.

The texts are materialized once as blocks of token ids, which both models read.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    length,
    monotonically_increasing_id,
    try_divide,
    xxhash64,
)

from swipelake.llm.arrays import (
    HashIndex,
    expand_ranges,
    hash_records,
    hash_spans,
    concat_text_bytes,
    look_up,
    merge_counts,
    mix,
    factorize_values,
    chunk_by_size,
    sort_by_key,
    spread,
)
from swipelake.llm.cross_scoring import (
    TokenBlock,
    TokenBlockTable,
    compute_cross_scores,
)
from swipelake.llm.documents import (
    materialize_lookup,
    collect_at_most,
    document_key,
    sanitize_text,
)
from swipelake.llm.kneser_ney import (
    MAX_ORDER,
    START,
    to_hash_arrays,
    estimate_weights,
    gram_columns,
    extract_ngrams,
    log_probabilities,
)
from swipelake.llm.packets import (
    PACKET_SCHEMA,
    partition_into_packets,
    merge_packets,
    coalesce_batches,
    pack,
    unpack,
)
from swipelake.llm.words import (
    TokenizedTexts,
    hash_words,
    iter_text_chunks,
    map_text_chunks,
    split_words,
)
from swipelake.workspace import Workspace, freed_shuffles

MAX_BROADCAST_ENTRIES = 8_000_000
MAX_COMMON_WORDS = 2_000_000

# The most frequent words get small integer ids to save disk space. All others keep their hash.
MAX_NUMBERED_WORDS = 4_000_000

# Common trailing punctuation.
SENTENCE_ENDS = ".?!…。"
PAUSES = ",;:"

_FIRST_SHAPE = START + 1
_FIRST_WORD = _FIRST_SHAPE + 32

# Per-task aggregation buffer sizes: for words, and for partial word and n-gram counts.
_HELD_WORDS = 1 << 22
_HELD_COUNTS = 1 << 19

# Minimum number of groups for aggregating word counts. A task holds one group in memory at a time.
_WORD_GROUPS = 128

_BLOCK = ("_texts", "_tokens", "_shapes")


@dataclass(frozen=True)
class ExtraMetrics:
    """Additional columns to compute from each chunk of texts and their words in the same scan."""

    columns: str
    compute: Callable[[pa.Array, TokenizedTexts], Mapping]


@dataclass(frozen=True)
class _VocabularyIndex:
    """Maps model ids and word hashes to compact ids.

    ``languages`` holds each language's even model id, and ``hashes`` the hashes of the words that
    have a compact id. Both are sorted.
    """

    languages: np.ndarray
    hashes: np.ndarray
    numbers: np.ndarray

    def models(self, models: np.ndarray) -> np.ndarray:
        return 2 * np.searchsorted(self.languages, models & ~1) + (models & 1)

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        order = np.argsort(hashes)
        tokens = np.empty_like(hashes)
        tokens[order] = look_up(self.hashes, self.numbers, hashes[order], hashes[order])
        return tokens


def language_id() -> Column:
    """Return the ``lang_id`` column, a hash of ``lang`` that is also defined for null."""
    return xxhash64("lang").alias("lang_id")


def word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's case, last character type and presence of digits as an id below 32."""

    def to_mask(flags: pa.Array) -> np.ndarray:
        return flags.to_numpy(zero_copy_only=False)

    cases = [
        to_mask(check(words))
        for check in (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    ]
    encoded = pc.utf8_slice_codeunits(words, -1).dictionary_encode()
    last_chars = encoded.dictionary
    punct_masks = [
        to_mask(pc.is_in(last_chars, pa.array(list(chars))))
        for chars in (SENTENCE_ENDS, PAUSES)
    ]
    endings = np.select(
        [to_mask(pc.utf8_is_alnum(last_chars)), *punct_masks], [0, 1, 2], 3
    )
    shapes = np.select(cases, [0, 1, 2], 3) + 4 * endings[encoded.indices.to_numpy()]
    data, bounds = concat_text_bytes(words)
    digit_offsets = np.flatnonzero((data >= ord("0")) & (data <= ord("9")))
    shapes[np.searchsorted(bounds, digit_offsets, "right") - 1] |= 16
    return shapes


def compute_corpus_perplexities(
    docs: DataFrame,
    order: int,
    common_share: float,
    extra_metrics: ExtraMetrics,
    workspace: Workspace,
) -> DataFrame:
    """Return ``key``, ``lang_id``, ``lang``, ``n_words``, extra metrics and scores for each row.

    ``log_perplexity`` comes from the word model, and ``seen_share`` is the fraction of the row's
    n-grams that also occur in the other fold. For ``skeleton_log_perplexity``, a word is common if
    it makes up at least ``common_share`` of its fold's words. Models known to have at most
    :data:`MAX_BROADCAST_ENTRIES` entries are broadcast as sorted hash arrays. Others are never
    fully materialized and use :func:`compute_cross_scores`, which gives the same result.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"Use an order from 1 to {MAX_ORDER}.")
    spark = docs.sparkSession
    texts = docs.select(document_key(), "lang", language_id(), sanitize_text())
    with freed_shuffles(spark), Workspace(spark, "tokens") as scratch:
        vocab, common, total_words = _collect_vocabulary_stats(texts, common_share)
        vocab_broadcast = spark.sparkContext.broadcast(vars(vocab))
        rows = scratch.store(_with_blocks(texts, vocab_broadcast, extra_metrics))
        vocab_broadcast.destroy()
        blocks = rows.filter(F.col("_tokens").isNotNull()).select(*_BLOCK)
        words = TokenBlockTable(
            blocks.drop("_shapes"), _read_words, total_words, 2 * len(vocab.languages)
        )
        skeleton_scores = _score_skeletons(
            replace(words, rows=blocks), common, order, workspace
        )
        word_scores = _score_words(words, order, workspace)
        rows = workspace.store(rows.drop(*_BLOCK))
    scores = word_scores.join(
        skeleton_scores.select("text", F.col("surprise").alias("skeleton")), "text"
    )
    return rows.join(
        scores.withColumnRenamed("text", "_number"), "_number", "left"
    ).select(
        *rows.drop("_number").columns,
        try_divide("surprise", "n_words").alias("log_perplexity"),
        try_divide("seen", "n_words").alias("seen_share"),
        try_divide("skeleton", "n_words").alias("skeleton_log_perplexity"),
    )


def _assign_models(
    chunk: pa.RecordBatch, hashes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each text's model id, given all word hashes in order. The lowest bit is the fold."""
    non_empty = np.diff(bounds) > 0
    bigram_hashes = 3 * np.roll(hashes, 1)
    starts = bounds[:-1][non_empty]
    bigram_hashes[starts] = 0
    bigram_hashes += hashes
    models = chunk["lang_id"].to_numpy() * 2
    models[non_empty] += mix(np.minimum.reduceat(bigram_hashes, starts)) & 1
    return models


def _collect_vocabulary_stats(
    texts: DataFrame, min_share: float
) -> tuple[_VocabularyIndex, tuple, int]:
    """Return the vocabulary index, each common word's model and token, and the total word count.

    A model has at most 1 / min_share common words.
    """
    with Workspace(texts.sparkSession, "vocabulary") as scratch:

        def collect_columns(df: DataFrame, limit: int, label: str) -> list[np.ndarray]:
            return [
                col.to_numpy()
                for col in collect_at_most(df, limit, label, scratch).columns
            ]

        counts = scratch.store(_count_words(texts))
        totals = materialize_lookup(
            counts.groupBy("model").agg(F.sum("count").alias("total")), scratch
        )
        common = counts.join(totals, "model").filter(
            F.col("count") >= F.col("total") * min_share
        )
        common_models, common_words = collect_columns(
            common.select("model", "word"),
            MAX_COMMON_WORDS,
            "common words of all languages",
        )
        models, fold_sizes = collect_columns(
            totals, MAX_COMMON_WORDS, "halves of languages"
        )
        frequent = counts.filter(
            F.col("count") >= _min_vocabulary_count(counts)
        ).select("word", "count")
        hashes, frequencies = collect_columns(
            frequent, MAX_NUMBERED_WORDS, "numbered words"
        )
    ranked_hashes = pc.unique(
        hashes[np.argsort(-frequencies, kind="stable")]
    ).to_numpy()
    token_ids = _FIRST_WORD + np.arange(len(ranked_hashes), dtype=np.int32)
    vocab = _VocabularyIndex(
        np.unique(models & ~1), *sort_by_key(ranked_hashes, token_ids)
    )
    return (
        vocab,
        (vocab.models(common_models), vocab.tokens(common_words)),
        int(fold_sizes.sum()),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` per ``model`` and ``word``.

    Most words are rare within a task, so partial counts are shuffled as packets and only expanded
    to rows after aggregation.
    """
    num_groups = max(_WORD_GROUPS, texts.sparkSession.sparkContext.defaultParallelism)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for by_model in _group_words_by_model(iter_text_chunks(batches)):
            partial_counts = (
                np.unique(np.hstack(hashes), return_counts=True)
                for hashes in by_model.values()
            )
            words, counts = zip(*partial_counts)
            models = np.repeat(list(by_model), list(map(len, words)))
            words = np.hstack(words)
            yield from partition_into_packets(
                [models, words, np.hstack(counts)], spread(words, num_groups)
            ).to_batches()

    def aggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.empty((3, 0), np.int64)
        for batch in batches:
            for chunk in chunk_by_size(
                8 * _HELD_COUNTS, pc.binary_length(batch["data"]).to_numpy()
            ):
                totals = merge_counts(
                    np.hstack([totals, merge_packets(batch[chunk], 3)])
                )
        yield pa.record_batch(list(totals), ["model", "word", "count"])

    packets = texts.select("lang_id", "text").mapInArrow(
        emit_partial_counts, PACKET_SCHEMA
    )
    return packets.groupBy("group").applyInArrow(
        aggregate_counts, "model long, word long, count long"
    )


def _group_words_by_model(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[dict[int, list[np.ndarray]]]:
    """Yield word hashes grouped by model, in batches of about :data:`_HELD_WORDS` words."""
    buffer, size = defaultdict(list), 0
    for chunk in chunks:
        hashes, bounds = hash_words(chunk["text"])
        models = _assign_models(chunk, hashes, bounds)
        order = np.argsort(models, kind="stable")
        lengths = np.diff(bounds)[order]
        unique_models, starts = np.unique(models[order], return_index=True)
        grouped_hashes = hashes[expand_ranges(bounds[order], lengths)[1]]
        for model, model_hashes in zip(
            unique_models, np.split(grouped_hashes, np.cumsum(lengths)[starts[1:] - 1])
        ):
            buffer[model].append(model_hashes)
        size += len(hashes)
        if size >= _HELD_WORDS:
            yield buffer
            buffer, size = defaultdict(list), 0
    if size:
        yield buffer


def _merge_partial_counts(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Pre-aggregate counts by key in bounded memory. A key may appear in several output batches."""
    buffer = []
    for records in coalesce_batches(parts, _HELD_COUNTS):
        buffer = [merge_counts(np.hstack([*buffer, records]))]
        if buffer[0].shape[1] >= _HELD_COUNTS:
            yield buffer.pop()
    yield from buffer


def _min_vocabulary_count(counts: DataFrame) -> int:
    """Return the smallest power-of-two cutoff keeping at most :data:`MAX_NUMBERED_WORDS` rows."""
    histogram = counts.groupBy(length(F.bin("count"))).agg(count("*")).collect()
    cumulative = 0
    for bit_length, bucket_size in sorted(histogram, reverse=True):
        cumulative += bucket_size
        if cumulative > MAX_NUMBERED_WORDS:
            return 1 << bit_length
    return 1


def _with_blocks(
    texts: DataFrame, vocab_broadcast: Broadcast, extra_metrics: ExtraMetrics
) -> DataFrame:
    """Add a row id (``_number``) and metrics, storing each chunk's token block in its first row."""

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        words = split_words(chunk["text"])
        vocab = _VocabularyIndex(**vocab_broadcast.value)
        data, byte_offsets = concat_text_bytes(words.distinct)
        hashes = hash_spans(data, byte_offsets[:-1], byte_offsets[1:])
        bounds = np.append(words.starts(), len(words.ids))
        models = _assign_models(chunk, hashes[words.ids], bounds)
        lengths = np.diff(bounds)
        block = (
            np.stack([chunk["_number"].to_numpy(), vocab.models(models), lengths]),
            vocab.tokens(hashes)[None, words.ids],
            word_shapes(words.distinct)[None, words.ids],
        )
        padding = [None] * (len(chunk) - 1)
        packed = {name: [pack(part), *padding] for name, part in zip(_BLOCK, block)}
        return (
            {"n_words": lengths} | extra_metrics.compute(chunk["text"], words) | packed
        )

    schema_fields = filter(
        None,
        ["n_words long", extra_metrics.columns, *(f"{name} binary" for name in _BLOCK)],
    )
    with_ids = texts.withColumn("_number", monotonically_increasing_id())
    return map_text_chunks(
        with_ids,
        encode_chunk,
        ", ".join(schema_fields),
        "_number",
        "key",
        "lang_id",
        "lang",
    )


def _read_words(texts: bytes, tokens: bytes) -> TokenBlock:
    return TokenBlock(*unpack(texts), *unpack(tokens))


def _read_skeletons(common: Broadcast, other: bool, *packed: bytes) -> TokenBlock:
    """Decode a block, replacing uncommon words with their word shapes.

    Uses the common words of each text's own fold, or of the opposite fold if ``other`` is true.
    """
    block, (shapes,) = _read_words(*packed[:2]), unpack(packed[2])
    models, (common_models, common_words) = block.models ^ other, common.value
    in_block = np.isin(common_models, models)
    index = HashIndex.of(
        np.sort(hash_records([common_models[in_block], common_words[in_block]]))
    )
    is_common = index.holds(
        hash_records([np.repeat(models, block.lengths), block.tokens])
    )
    return replace(
        block, tokens=np.where(is_common, block.tokens, _FIRST_SHAPE + shapes)
    )


def _read_both_skeletons(common: Broadcast, *packed: bytes) -> TokenBlock:
    """Decode both skeletons, treating each model as a language with evaluation and training folds."""
    eval_block, train_block = (
        _read_skeletons(common, other, *packed) for other in (True, False)
    )
    return TokenBlock(
        np.append(eval_block.texts, ~train_block.texts),
        np.append(2 * (eval_block.models ^ 1), 2 * train_block.models + 1),
        np.append(eval_block.lengths, train_block.lengths),
        np.append(eval_block.tokens, train_block.tokens),
    )


def _score_words(words: TokenBlockTable, order: int, workspace: Workspace) -> DataFrame:
    # Each token adds at most one n-gram and one context of each length.
    if 2 * order * words.tokens > MAX_BROADCAST_ENTRIES:
        return compute_cross_scores(words, order, workspace)
    return _score_by_broadcast(words, words, order, workspace)


def _score_skeletons(
    blocks: TokenBlockTable, common: tuple, order: int, workspace: Workspace
) -> DataFrame:
    common_broadcast = workspace.spark.sparkContext.broadcast(common)
    train_blocks, eval_blocks = (
        replace(blocks, read=partial(_read_skeletons, common_broadcast, other))
        for other in (False, True)
    )
    scores = _score_by_broadcast(train_blocks, eval_blocks, order, workspace)
    if scores is not None:
        return scores
    reader = partial(_read_both_skeletons, common_broadcast)
    combined_blocks = TokenBlockTable(
        blocks.rows, reader, 2 * blocks.tokens, 2 * blocks.models
    )
    return compute_cross_scores(combined_blocks, order, workspace).filter(
        F.col("text") >= 0
    )


def _distinct_grams(
    block: TokenBlock, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (model, n-gram) pairs and the index of the pair ending at each word."""
    models = np.repeat(block.models, block.lengths)
    starts = np.repeat(np.cumsum(block.lengths) - block.lengths, block.lengths)
    ngrams = extract_ngrams(block.tokens, np.arange(len(starts)) - starts, order)
    inverse, num_unique = factorize_values(hash_records([models, *ngrams]))
    unique_indices = np.empty(num_unique, np.intp)
    unique_indices[inverse] = np.arange(len(inverse))
    return models[unique_indices], ngrams.take(unique_indices, axis=1), inverse


def _score_by_broadcast(
    train_blocks: TokenBlockTable,
    eval_blocks: TokenBlockTable,
    order: int,
    workspace: Workspace,
) -> DataFrame | None:
    """Score like :func:`compute_cross_scores` with a broadcast model, or return None if too large."""
    key_columns = ["model", *gram_columns(order)]

    def count_ngrams(block: TokenBlock) -> np.ndarray:
        models, ngrams, inverse = _distinct_grams(block, order)
        return np.vstack([models, ngrams, np.bincount(inverse)])

    def emit_partial_counts(blocks: Iterator[TokenBlock]) -> Iterator[pa.Table]:
        for records in _merge_partial_counts(map(count_ngrams, blocks)):
            yield pa.table(list(records), [*key_columns, "count"])

    partial_counts = train_blocks.map(
        emit_partial_counts,
        ", ".join(f"{name} long" for name in (*key_columns, "count")),
    )
    counts = partial_counts.groupBy(*key_columns).agg(F.sum("count").alias("count"))
    with Workspace(workspace.spark, "grams") as scratch:
        weights, num_entries = scratch.store_and_count(
            estimate_weights(counts, order, scratch)
        )
        if num_entries > MAX_BROADCAST_ENTRIES:
            return None
        model_broadcast = workspace.spark.sparkContext.broadcast(
            to_hash_arrays(weights)
        )

    def score_blocks(blocks: Iterator[TokenBlock]) -> Iterator[pa.Table]:
        for block in blocks:
            models, ngrams, inverse = _distinct_grams(block, order)
            log_probs, seen = log_probabilities(
                model_broadcast.value, models ^ 1, ngrams
            )
            non_empty, starts = block.lengths > 0, block.starts()
            sums = (
                np.add.reduceat(values[inverse], starts)
                for values in (-log_probs, seen.astype(np.int64))
            )
            yield pa.table(
                [block.texts[non_empty], *sums], ["text", "surprise", "seen"]
            )

    return workspace.store(
        eval_blocks.map(score_blocks, "text long, surprise double, seen long")
    )
