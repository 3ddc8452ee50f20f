"""Word-based language identification with character n-gram backoff.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its longest known character n-grams, backing off to
shorter ones if none match. Features missing from a language incur a fixed penalty (Jauhiainen et
al., VarDial 2016).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exp,
    explode,
    inline,
    left,
    length,
    lit,
    log,
    min_by,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from swipelake.llm.arrays import (
    find_all_matches,
    expand_ranges,
    hash_pairs,
    hash_texts,
    sort_by_key,
)
from swipelake.llm.documents import materialize_lookup, document_key, sanitize_text
from swipelake.llm.words import map_text_chunks, split_letter_runs
from swipelake.operators.skew import skew_safe_join
from swipelake.workspace import Workspace

UNDETERMINED = "und"

# Each entry takes 16 bytes in the broadcast arrays.
MAX_BROADCAST_ENTRIES = 4_000_000

# Sentinel order for whole words. An n-gram's order is its length.
_WORD = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``features`` has ``entries`` rows, each holding the ``gain`` of a word or n-gram in a ``lang``.
    Words have ``order`` 0 and are keyed by ``hash``; n-grams store their text in ``gram``.
    A gain is a log frequency relative to the penalty, so missing features need no entry.
    """

    languages: list[str]
    longest_gram: int
    features: DataFrame
    entries: int


def fit_language_model(
    labelled_docs: DataFrame, *, longest_gram: int = 4, min_share: float = 1e-6
) -> LanguageModel:
    """Fit a model on word and n-gram counts from the full ``text`` of rows with a non-null ``lang``.

    Each language keeps the features whose relative frequency within their order is at least
    ``min_share``, regardless of the number of languages. The penalty is a tenth of that threshold.
    """
    if longest_gram < 1 or not 0 < min_share < 1:
        raise ValueError(
            "N-grams need at least one character, and the share must be from 0 to 1."
        )
    frequency = col("count") / col("total")
    with Workspace(labelled_docs.sparkSession, "counts") as scratch:
        word_counts = scratch.store(
            _count_words(labelled_docs.filter(col("lang").isNotNull()))
        )
        counts = scratch.store(
            _count_grams(word_counts, "lang", longest_gram)
        ).unionByName(
            word_counts.withColumnRenamed("word", "feature").withColumn(
                "order", lit(_WORD)
            )
        )
        totals = counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
        features, metrics = Workspace(
            labelled_docs.sparkSession, "languages"
        ).store_and_measure(
            counts.join(
                materialize_lookup(totals, scratch, octet_length("lang")),
                ["lang", "order"],
            )
            .filter(frequency >= min_share)
            .select(
                "lang",
                "order",
                # Store only the hash of each word to keep the row size bounded.
                when(col("order") != _WORD, col("feature")).alias("gram"),
                xxhash64("feature").alias("hash"),
                (log(frequency) - math.log(min_share / 10)).cast("float").alias("gain"),
            ),
            languages=collect_set("lang"),
            entries=count("*"),
        )
    return LanguageModel(
        sorted(metrics["languages"]), longest_gram, features, metrics["entries"]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the predicted language's normalised likelihood, from 0 to 1, for an average word of
    the text. Ties, such as for text in an unknown script, resolve to the language that sorts first.
    Models above :data:`MAX_BROADCAST_ENTRIES` are joined instead of broadcast, with the same result.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no
    languages. Rows with null or duplicate ids each get a result. Empty input produces an empty
    result, and other columns are ignored.
    """
    if model.entries <= MAX_BROADCAST_ENTRIES:
        return _identify_in_tasks(docs, model)
    return _identify_by_joins(docs, model)


def _identify_in_tasks(docs: DataFrame, model: LanguageModel) -> DataFrame:
    labels = np.array([*model.languages, UNDETERMINED], object)
    num_langs = len(model.languages)
    tables = docs.sparkSession.sparkContext.broadcast(_as_arrays(model))

    def predict(batch: pa.RecordBatch) -> dict:
        words = split_letter_runs(batch["text"])
        gains = _compute_word_gains(words.distinct, tables.value, max(num_langs, 1))
        sums = np.stack(
            [words.sum_by_text(lang_gains[words.ids]) for lang_gains in gains.T], axis=1
        )
        means = sums / np.maximum(words.counts(), 1)[:, None]
        scores = 1 / np.exp(means - means.max(axis=1, keepdims=True)).sum(axis=1)
        is_classifiable = _has_letter(batch["text"]) & (num_langs > 0)
        return {
            "lang_pred": labels[
                np.where(is_classifiable, means.argmax(axis=1), num_langs)
            ],
            "score": scores * is_classifiable,
        }

    texts = docs.select("doc_id", sanitize_text())
    return map_text_chunks(texts, predict, "lang_pred string, score double", "doc_id")


def _as_arrays(model: LanguageModel) -> list[tuple[np.ndarray, ...]]:
    """Collect sorted feature hashes, with their language indexes and gains, for each order."""
    features = model.features.toArrow()
    languages = pa.array(model.languages, pa.string())
    tables = []
    for order in range(model.longest_gram + 1):
        entries = features.filter(pc.equal(features["order"], order))
        hashes = (
            _hash_grams(entries["gram"], order)[1]
            if order
            else entries["hash"].to_numpy()
        )
        lang_indexes = pc.index_in(entries["lang"], languages).to_numpy()
        tables.append(sort_by_key(hashes, lang_indexes, entries["gain"].to_numpy()))
    return tables


def _identify_by_joins(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict languages using joins, scoring each distinct word once.

    A language with no matching features in a text has a mean gain of 0.
    """

    def tokenize(batch: pa.RecordBatch) -> dict:
        words = split_letter_runs(batch["text"])
        offsets = np.append(words.starts(), len(words.ids))
        word_lists = pa.ListArray.from_arrays(offsets, words.distinct.take(words.ids))
        return {"has_letter": _has_letter(batch["text"]), "words": word_lists}

    workspace = Workspace(docs.sparkSession, "words")
    mean = col("mean")
    texts = docs.select(document_key(), sanitize_text())
    schema = "has_letter boolean, words array<string>"
    tokenized = workspace.store(map_text_chunks(texts, tokenize, schema, "key"))
    tokens = tokenized.select("key", explode("words").alias("word"))
    gains = workspace.store(
        _compute_word_gains_by_joins(
            workspace.store(tokens.select("word").distinct()), model
        )
    )
    sums = (
        tokens.groupBy("key", xxhash64("word").alias("hash"))
        .count()
        .join(gains, "hash")
        .groupBy("key", "lang")
        .agg(F.sum(col("count") * col("gain")).alias("sum"))
    )
    lengths = tokenized.groupBy("key").agg(F.sum(size("words")).alias("length"))
    total_likelihood = F.sum(exp(mean)) + len(model.languages) - count("*")
    predictions = (
        sums.join(lengths, "key")
        # Round off floating-point summation error so that equal means tie.
        .withColumn("mean", F.round(col("sum") / col("length"), 9))
        .groupBy("key")
        .agg(
            min_by("lang", struct(-mean, "lang")).alias("lang"),
            (exp(F.max(mean)) / total_likelihood).alias("share"),
        )
    )
    lang = coalesce("lang", lit(model.languages[0]))
    score = coalesce("share", lit(1 / len(model.languages)))
    return skew_safe_join(tokenized.drop("words"), predictions, "key", "left").select(
        "key.doc_id",
        when(col("has_letter"), lang).otherwise(UNDETERMINED).alias("lang_pred"),
        when(col("has_letter"), score).otherwise(0.0).alias("score"),
    )


def _compute_word_gains_by_joins(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return word ``hash``, ``lang`` and ``gain``, like :func:`_compute_word_gains` but with joins."""
    order = col("order")
    word_window = Window.partitionBy("hash")
    word_gains = model.features.filter(order == _WORD).select("hash", "lang", "gain")
    hashed = words.withColumns({"hash": xxhash64("word"), "count": lit(1)})
    ngrams = _count_grams(
        hashed.join(word_gains, "hash", "left_anti"), "hash", model.longest_gram
    )
    ngram_gains = (
        model.features.filter(order != _WORD)
        .groupBy(col("gram").alias("feature"))
        .agg(collect_list(struct("lang", "gain")).alias("by_language"))
    )
    weight = col("count") / F.sum("count").over(word_window)
    backoff_gains = (
        skew_safe_join(ngrams, ngram_gains, "feature")
        .withColumn("longest", F.max(order).over(word_window))
        .filter(order == col("longest"))
        .withColumn("weight", weight)
        .select("hash", "weight", inline("by_language"))
        .groupBy("hash", "lang")
        .agg(F.sum(col("weight") * col("gain")).alias("gain"))
    )
    return word_gains.unionByName(backoff_gains)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _count_words(labelled_docs: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        words = split_letter_runs(batch["text"])
        langs, ids, counts = words.tally(batch["lang"])
        return {"lang": langs, "word": words.distinct.take(ids), "count": counts}

    texts = labelled_docs.select("lang", sanitize_text())
    partial_counts = map_text_chunks(
        texts, count_batch, "lang string, word string, count long"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _count_grams(words: DataFrame, group_col: str, max_order: int) -> DataFrame:
    """Count n-grams of space-padded words, deriving shorter n-grams as prefixes of the longest."""
    total = F.sum("count").alias("count")
    padded = concat(lit(" "), "word", lit(" "))
    longest_ngrams = regexp_extract_all(padded, lit(f"(?=(.{{1,{max_order}}}))"))
    return (
        words.select(group_col, "count", explode(longest_ngrams).alias("longest"))
        .groupBy(group_col, "longest")
        .agg(total)
        .withColumn("order", explode(sequence(lit(1), length("longest"))))
        .groupBy(group_col, "order", left("longest", "order").alias("feature"))
        .agg(total)
        .filter(col("feature") != " ")
    )


def _hash_grams(
    texts: pa.Array | pa.ChunkedArray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source text index and hash of every character n-gram in ``texts``."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<i4")
    text_indexes, starts = expand_ranges(
        np.cumsum(lengths) - lengths, np.maximum(lengths - order + 1, 0)
    )
    hashes = np.zeros(len(starts), np.int64)
    for offset in range(order):
        hashes = hash_pairs(hashes, code_points[starts + offset])
    return text_indexes, hashes


def _compute_word_gains(
    words: pa.Array, tables: list[tuple[np.ndarray, ...]], num_langs: int
) -> np.ndarray:
    """Compute each word's gain per language, backing off to the first order with a match."""
    gains = np.zeros((len(words), num_langs), np.float32, order="F")
    unmatched = np.arange(len(words))
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    for order in (_WORD, *range(len(tables) - 1, 0, -1)):
        if order == _WORD:
            word_indexes = unmatched
            hashes = hash_texts(words)
        else:
            word_indexes, hashes = _hash_grams(padded.take(unmatched), order)
        keys, lang_indexes, values = tables[order]
        feature_indexes, entry_indexes = find_all_matches(keys, hashes)
        has_match = np.bincount(feature_indexes, minlength=len(hashes)) > 0
        match_counts = np.bincount(word_indexes[has_match], minlength=len(unmatched))
        flat_indexes = (
            word_indexes[feature_indexes] * num_langs + lang_indexes[entry_indexes]
        )
        sums = np.bincount(
            flat_indexes, values[entry_indexes], len(unmatched) * num_langs
        ).reshape(-1, num_langs)
        gains[unmatched] = sums / np.maximum(match_counts, 1)[:, None]
        unmatched = unmatched[match_counts == 0]
    return gains
