"""Interpolated modified Kneser-Ney n-gram models (Chen and Goodman, 1998), estimated with Spark.

A token is any nonzero 64-bit integer, such as a word hash. N-grams are stored in reverse order,
last token first. Multiple models share one weights table, keyed by the hash of each model's n-grams
and contexts, such that

    P(w | h) = (mass(h w) + mass(h) * P(w | h without its oldest token)) / total(h)

where an unseen n-gram has zero mass and an unseen context backs off to the lower-order probability.
The base case is a uniform distribution over all :data:`TOKENS`, so the vocabulary is open.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_if,
    element_at,
    least,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from swipelake.llm.arrays import HashIndex, hash_longs, sort_by_key
from swipelake.llm.documents import materialize_lookup
from swipelake.operators.common import union_by_name
from swipelake.workspace import Workspace

TOKENS = 2**64 - 1
START = 1
MAX_ORDER = 5

# Standard discounts for counts of 1, 2 and 3+, used when the data is too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

ENTRY_DTYPE = np.dtype([("mass", np.float32), ("total", np.float32)])


def gram_columns(length: int) -> list[str]:
    """Return the column names for an n-gram's tokens, last token first."""
    return [f"token_{lag}" for lag in range(length)]


def extract_ngrams(tokens: np.ndarray, positions: np.ndarray, order: int) -> np.ndarray:
    """Return the START-padded n-gram ending at each token, one per array column.

    ``positions`` holds each token's position within its sequence.
    """
    ngrams = np.empty((order, len(tokens)), tokens.dtype)
    starts = np.flatnonzero(positions == 0)
    ngrams[0] = tokens
    for lag in range(1, order):
        ngrams[lag, 1:] = ngrams[lag - 1, :-1]
        ngrams[lag, starts] = START
    return ngrams


def estimate_weights(counts: DataFrame, order: int, workspace: Workspace) -> DataFrame:
    """Compute ``length``, ``hash``, ``mass`` and ``total`` from the highest-order n-gram counts.

    Lower-order n-grams use continuation counts: the number of distinct preceding tokens. An
    n-gram's mass is its count minus a discount, which is reallocated to its context. ``total`` is
    set only for contexts.
    """
    levels = {order: workspace.store(counts)}
    for length in range(order - 1, 0, -1):
        continuation_counts = (
            levels[length + 1].groupBy("model", *gram_columns(length)).count()
        )
        levels[length] = workspace.store(continuation_counts)
    ngrams = union_by_name(
        level.select(
            "model",
            lit(length).alias("length"),
            "count",
            *_gram_and_context_hashes(length),
        )
        for length, level in levels.items()
    )
    n = {k: count_if(col("count") == k) for k in (1, 2, 3, 4)}
    discounts = materialize_lookup(
        ngrams.groupBy("model", "length").agg(compute_discounts(n)), workspace
    )

    count = col("count")
    discount = element_at("discounts", least(count, lit(3)).cast("int"))
    ngrams = ngrams.join(discounts, ["model", "length"])
    ngram_weights = ngrams.select(
        "length", col("gram").alias("hash"), (count - discount).alias("mass")
    )
    context_weights = ngrams.groupBy("length", col("context").alias("hash")).agg(
        F.sum(discount).alias("mass"), F.sum(count).cast("float").alias("total")
    )
    entries = ngram_weights.unionByName(context_weights, allowMissingColumns=True)
    return entries.withColumn("mass", col("mass").cast("float"))


def to_hash_arrays(weights: DataFrame) -> tuple[dict, np.ndarray]:
    """Collect the weights to the driver as a hash index and an array of entries.

    Each row takes 16 bytes. Check the table size before calling.
    """
    table = weights.drop("length").toArrow()
    entries = np.empty(len(table), ENTRY_DTYPE)
    for name in ENTRY_DTYPE.names:
        entries[name] = table[name].to_numpy()
    hashes, entries = sort_by_key(table["hash"].to_numpy(), entries)
    return vars(HashIndex.of(hashes)), entries


def log_probabilities(
    arrays: tuple[dict, np.ndarray], models: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-probability of each n-gram's last token and whether the n-gram was seen."""
    index, weights = HashIndex(**arrays[0]), arrays[1]

    def lookup_entries(
        tokens: np.ndarray, history: np.ndarray, default: tuple
    ) -> np.ndarray:
        positions = index.find(hash_longs(tokens, history))
        entries = (
            weights.take(positions)
            if len(weights)
            else np.empty(len(positions), ENTRY_DTYPE)
        )
        entries[positions < 0] = default
        return entries

    probability, history = np.full(len(models), 1 / TOKENS), hash_longs(models)
    for lag, tokens in enumerate(ngrams):
        history = hash_longs(tokens, history) if lag else history
        ngram_mass = lookup_entries(ngrams[0], history, (0, 0))["mass"]
        context = lookup_entries(np.zeros(1, np.int64), history, (1, 1))
        probability = (ngram_mass + context["mass"] * probability) / context["total"]
    return np.log(probability), ngram_mass > 0


def with_log_probability(
    ngrams: DataFrame, weights: DataFrame, order: int, workspace: Workspace
) -> DataFrame:
    """Compute :func:`log_probabilities` using joins, for weights too large to broadcast."""
    rows = ngrams.withColumn("chance", lit(1 / TOKENS))
    is_context = col("total").isNotNull()
    ngram_mass = coalesce("own", lit(0.0))
    probability = coalesce(
        (ngram_mass + col("mass") * col("chance")) / col("total"), "chance"
    )
    for length in range(1, order + 1):
        level, (ngram_hash, context_hash) = weights.filter(
            col("length") == length
        ), _gram_and_context_hashes(length)
        ngram_weights = level.filter(~is_context).select(
            "hash", col("mass").alias("own")
        )
        context_weights = level.filter(is_context).select("hash", "mass", "total")
        if length == 1:
            # All tokens of a model share the empty context, which would skew a shuffle join.
            context_weights = materialize_lookup(context_weights, workspace)
        rows = (
            rows.withColumn("hash", ngram_hash)
            .join(ngram_weights, "hash", "left")
            .withColumn("hash", context_hash)
            .join(context_weights, "hash", "left")
            .select(
                *ngrams.columns,
                probability.alias("chance"),
                (ngram_mass > 0).alias("seen"),
            )
        )
    return rows.select(*ngrams.columns, log("chance").alias("log_probability"), "seen")


def _gram_and_context_hashes(length: int) -> tuple[Column, Column]:
    """Build the ``gram`` and ``context`` hash columns. A context uses 0 as its last token."""
    last, *history = gram_columns(length)
    return (
        xxhash64("model", *history, last).alias("gram"),
        xxhash64("model", *history, lit(0).cast("long")).alias("context"),
    )


def compute_discounts(n: dict[int, Column]) -> Column:
    """Compute D(k) = k - (k + 1) Y n(k + 1) / n(k), where n(k) n-grams have count k."""
    y = try_divide(n[1], n[1] + 2 * n[2])
    estimates = array(
        *(k - (k + 1) * y * try_divide(n[k + 1], n[k]) for k in (1, 2, 3))
    )
    is_valid = (least(*n.values()) > 0) & (array_min(estimates) > 0)
    return (
        when(is_valid, estimates)
        .otherwise(lit(list(FALLBACK_DISCOUNTS)))
        .alias("discounts")
    )
