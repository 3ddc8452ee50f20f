"""Filter out documents that are too short, too repetitive, or perplexity outliers."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, lit, struct, when

from swipelake.llm.arrays import HashIndex, hash_records
from swipelake.llm.documents import materialize_lookup, document_key, unpack_row_struct
from swipelake.llm.perplexity import (
    ExtraMetrics,
    compute_corpus_perplexities,
    language_id,
)
from swipelake.llm.words import TokenizedTexts
from swipelake.workspace import Workspace

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Bins per unit of log-perplexity in the histogram used to compute quartiles.
_BINS = 1000

# A text is a near-duplicate if more than this share of its n-grams is in the other corpus half.
_COPIED_SHARE_THRESHOLD = 0.5

# Column name prefixes for the word model and the skeleton model.
_MODEL_PREFIXES = ("", "skeleton_")


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the base rules, n-gram models and per-language perplexity bounds.

    On a log scale, the bounds lie ``fence`` interquartile ranges below the language's first
    quartile and above its third. The margin is at least a factor of ``min_factor``, so the range
    does not collapse on a uniform corpus. Quartiles are computed over the distinct texts that pass
    the base rules, and a language gets bounds only if at least ``min_documents`` of these differ in
    perplexity. ``common_share`` only controls which words the skeleton retains; the word model
    uses all words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 3
    common_share: float = 1 / 1000
    fence: float = 3.0
    min_factor: float = 2.5
    min_documents: int = 20


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each (``doc_id``, ``text``, ``lang``) row.

    ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and
    :data:`SYMBOLS`. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in repeated three-word windows. ``base_failed`` flags rows that
    fail the base rules. A row is kept if it passes them and its ``perplexity`` is between
    ``min_perplexity`` and ``max_perplexity`` inclusive; otherwise ``reason`` names the failure.
    ``skeleton_perplexity``, which detects tables and lists, must also be within its own bounds. A
    text that shares most of its n-grams with others (``seen_share``) may fall below
    ``min_perplexity``: the word model has memorized it, and rejecting it would drop the original
    along with its near-duplicates.

    Null and empty texts have zero counts and no perplexity, and are rejected as too short. A null
    language is treated as a separate language. Rows with null or duplicate ids are each counted and
    returned. Empty input gives empty output, and other columns are ignored.
    """
    quality_df = _evaluate_quality(docs, rules, Workspace(docs.sparkSession, "quality"))
    return quality_df.select("key.doc_id", *quality_df.drop("key", "lang_id").columns)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, with all input columns."""
    workspace = Workspace(docs.sparkSession, "rejected")
    join_keys = ["key", "lang_id"]
    with Workspace(docs.sparkSession, "quality") as scratch:
        quality_df = _evaluate_quality(docs, rules, scratch)
        rejected_df = materialize_lookup(
            quality_df.filter(~col("kept")).select(*join_keys), workspace
        )
    keyed_df = docs.select(document_key(), language_id(), struct("*").alias("row"))
    return unpack_row_struct(keyed_df.join(rejected_df, join_keys, "left_anti"))


def _evaluate_quality(
    docs: DataFrame, rules: QualityRules, workspace: Workspace
) -> DataFrame:
    metrics_ddl = (
        "word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    )
    with Workspace(docs.sparkSession, "perplexity") as scratch:
        base_metrics = ExtraMetrics(metrics_ddl, _compute_base_metrics)
        scored_df = workspace.store(
            compute_corpus_perplexities(
                docs, rules.order, rules.common_share, base_metrics, scratch
            )
        )
    too_short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    text_scores_df = workspace.store(
        scored_df.filter(~(too_short | repetitive))
        .groupBy("lang_id", "key.digest")
        .agg(
            *(
                F.min(f"{p}log_perplexity").alias(f"{p}log_perplexity")
                for p in _MODEL_PREFIXES
            )
        )
    )
    joined_df = scored_df
    for prefix in _MODEL_PREFIXES:
        joined_df = joined_df.join(
            materialize_lookup(
                _compute_perplexity_bounds(text_scores_df, prefix, rules), workspace
            ),
            "lang_id",
            "left",
        )
    too_low, skeleton_too_low = (
        col(f"{p}log_perplexity") < col(f"{p}low") for p in _MODEL_PREFIXES
    )
    too_high, skeleton_too_high = (
        col(f"{p}log_perplexity") > col(f"{p}high") for p in _MODEL_PREFIXES
    )
    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(
            skeleton_too_low
            | (too_low & (col("seen_share") <= _COPIED_SHARE_THRESHOLD)),
            "low_perplexity",
        )
        .when(skeleton_too_high | too_high, "high_perplexity")
    )
    return joined_df.select(
        *scored_df.drop(
            "log_perplexity", "skeleton_log_perplexity", "seen_share"
        ).columns,
        (too_short | repetitive).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        *(
            exp(prefix + log_col).alias(f"{bound}{prefix}perplexity")
            for prefix in _MODEL_PREFIXES
            for log_col, bound in (
                ("log_perplexity", ""),
                ("low", "min_"),
                ("high", "max_"),
            )
        ),
        "seen_share",
    )


def _compute_perplexity_bounds(
    text_scores_df: DataFrame, prefix: str, rules: QualityRules
) -> DataFrame:
    """Compute a model's ``low`` and ``high`` log-perplexity per language from one row per text."""
    score = col(f"{prefix}log_perplexity")
    score_bin = F.round(score * _BINS).alias("bin")
    histogram_df = (
        text_scores_df.filter(score.isNotNull()).groupBy("lang_id", score_bin).count()
    )
    lang_window = Window.partitionBy("lang_id")
    cdf = F.sum("count").over(lang_window.orderBy("bin")) / F.sum("count").over(
        lang_window
    )

    def quantile(probability: float) -> Column:
        return F.min(when(col("reached") >= probability, col("bin"))) / _BINS

    q1 = quantile(0.25)
    q3 = quantile(0.75)
    num_bins = count("*").alias("documents")
    margin = greatest((q3 - q1) * rules.fence, lit(math.log(rules.min_factor)))
    lower = (q1 - margin).alias(f"{prefix}low")
    upper = (q3 + margin).alias(f"{prefix}high")
    return (
        histogram_df.withColumn("reached", cdf)
        .groupBy("lang_id")
        .agg(lower, upper, num_bins)
        .filter(col("documents") >= rules.min_documents)
        .drop("documents")
    )


def _compute_base_metrics(texts: pa.Array, words: TokenizedTexts) -> dict:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return {
        "word_chars": words.sum_by_text(
            pc.utf8_length(words.distinct).to_numpy()[words.ids]
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [_count_repeated_lines(text) for text in encoded],
        "n_repeat_words": words.sum_by_text(_in_repeated_window(words)),
    }


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words in a window that occurs more than once in the same text.

    A hash prefilter eliminates nearly all windows in typical prose. The remaining candidates are
    compared exactly using dictionary encoding.
    """
    last_offset = REPEAT_WINDOW - 1
    text_indices = words.owners[last_offset:].astype(np.int64)
    hashes = hash_records(
        [
            text_indices,
            *(words.ids[n:][: len(text_indices)] for n in range(REPEAT_WINDOW)),
        ]
    )
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = HashIndex.of(
        np.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    starts = np.flatnonzero(
        duplicate_hashes.holds(hashes) & (words.owners[:-last_offset] == text_indices)
    )

    window_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_keys = (
            window_ids.astype(np.int64) * len(words.distinct)
            + words.ids[starts + offset]
        )
        window_ids = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    mask = np.zeros(len(words.ids), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
