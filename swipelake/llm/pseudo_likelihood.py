"""Score documents by masked pseudo-likelihood, using a network trained on the whole corpus.

A token is the 64-bit hash of a lowercased word. Exact corpus counts assign tokens to classes: one
per frequent token, equal-mass frequency buckets for the rest, and one for unseen tokens. Then

    log P(token | left and right context) = log P(class | context classes) + log P(token | class)

where the network gives the first term and the counts the second. The vocabulary is a table with one
row per distinct token. It is broadcast when small enough and joined otherwise.

Training uses local SGD. Documents are hash-partitioned into rounds, and each round into groups of
bounded size. Each group trains a model replica in its own task, and Spark averages the weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    floor,
    get,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from swipelake.llm.arrays import hash_texts, look_up, chunk_by_size, sort_by_key
from swipelake.llm.documents import sanitize_text
from swipelake.llm.repeats import split_skewed_keys
from swipelake.llm.window_network import WindowNetwork
from swipelake.llm.words import map_text_chunks, split_words
from swipelake.operators.ranking import with_prefix_sums
from swipelake.workspace import Workspace

MAX_BROADCAST_TOKENS = 8_000_000
GROUP_TOKENS = 1_000_000

_TOKEN, _CLASS = np.dtype("<i8"), np.dtype("<i4")


@dataclass(frozen=True)
class Vocabulary:
    """Token-to-class mapping.

    ``table`` has ``size`` rows of ``token``, ``class`` and ``log_share``, or log P(token | class).
    """

    table: DataFrame
    size: int
    class_shares: np.ndarray

    @property
    def unseen(self) -> tuple[int, float]:
        """The class and log-share of out-of-vocabulary (OOV) tokens.

        Assumes there are about as many OOV tokens as known ones.
        """
        return len(self.class_shares) - 1, -math.log(self.size + 1)


@dataclass(frozen=True)
class MaskedModel:
    """A trained model and its training ``corpus``, encoded as vocabulary classes."""

    network: WindowNetwork
    weights: np.ndarray
    vocabulary: Vocabulary
    corpus: DataFrame


def score_corpus(docs: DataFrame, **training) -> DataFrame:
    """Train on all of ``docs`` and score them, passing ``training`` to :func:`train_masked_model`.

    For each row, returns ``doc_id``, ``n_tokens``, the ``pseudo_log_likelihood`` summed over its
    tokens, and ``pseudo_perplexity``, which is length-normalized and high for anomalous texts.

    Null and empty texts have no tokens, a sum of 0 and a null perplexity. Rows with null or
    duplicate ids are all counted and scored, and identical texts get the same score. Empty input
    yields empty output, and extra columns are ignored.
    """
    with Workspace(docs.sparkSession, "tokens") as scratch:
        model = train_masked_model(scratch.store(encode(docs)), **training)
    return _score(model.corpus, model)


def encode(docs: DataFrame) -> DataFrame:
    """Tokenize into ``doc_id``, ``n_tokens`` and packed ``tokens``. Materialize before training."""

    def tokenize(chunk: pa.RecordBatch) -> dict:
        words = split_words(chunk["text"])
        tokens = hash_texts(pc.utf8_lower(words.distinct)).astype(_TOKEN)[words.ids]
        sequences = np.split(tokens, words.starts()[1:])
        return {
            "n_tokens": words.counts(),
            "tokens": [seq.tobytes() for seq in sequences],
        }

    texts = docs.select("doc_id", sanitize_text())
    return map_text_chunks(texts, tokenize, "n_tokens long, tokens binary", "doc_id")


def train_masked_model(
    encoded: DataFrame,
    *,
    network: WindowNetwork = WindowNetwork(),
    epochs: int = 1,
    rounds: int = 3,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> MaskedModel:
    """Train a model, masking every token once and averaging replicas ``rounds`` times per epoch.

    The learning rate decays linearly across rounds. Documents are assigned to rounds and groups by
    hash, so the model is independent of input partitioning and task retries.
    """
    if epochs < 0 or rounds < 1:
        raise ValueError(
            "There must be at least one round, and epochs cannot be negative."
        )
    workspace = Workspace(encoded.sparkSession, "masked")
    vocabulary, total_tokens = _build_frequency_classes(
        _count_tokens(encoded), network.classes, workspace
    )
    corpus = workspace.store(_classify(encoded, vocabulary))
    num_groups = max(1, math.ceil(total_tokens / rounds / GROUP_TOKENS))
    weights = network.initial_weights(vocabulary.class_shares, seed)
    examples = _build_training_examples(corpus)
    for step in range(epochs * rounds):
        epoch, round_index = divmod(step, rounds)
        shuffle_key = xxhash64(lit(seed), lit(epoch), *examples.columns)
        hashed = examples.select(shuffle_key.alias("draw"), "classes")
        round_examples = hashed.filter(
            pmod("draw", lit(rounds)) == round_index
        ).withColumn("group", pmod(xxhash64("draw"), lit(num_groups)))
        decayed_rate = learning_rate * (1 - step / (epochs * rounds))
        weights = _train_round(
            round_examples, num_groups, network, weights, decayed_rate
        )
    return MaskedModel(network, weights, vocabulary, corpus)


def score_encoded(encoded: DataFrame, model: MaskedModel) -> DataFrame:
    """Score encoded documents with a trained model. See :func:`score_corpus` for the output."""
    return _score(_classify(encoded, model.vocabulary), model)


def _score(classified: DataFrame, model: MaskedModel) -> DataFrame:
    network, weights = model.network, model.weights

    @arrow_udf("double")
    def log_likelihood(sequences: pa.Array) -> pa.Array:
        sums = np.zeros(len(sequences))
        for chunk in chunk_by_size(
            GROUP_TOKENS, pc.binary_length(sequences).to_numpy()
        ):
            classes, row_indices = _unpack(sequences[chunk], _CLASS)
            log_probs = network.log_probabilities(weights, classes, row_indices)
            sums[chunk] = np.bincount(row_indices, log_probs, chunk.stop - chunk.start)
        return pa.array(sums)

    total = (log_likelihood("classes") + col("log_shares")).alias(
        "pseudo_log_likelihood"
    )
    mean = try_divide("pseudo_log_likelihood", "n_tokens")
    scored = classified.select("doc_id", "n_tokens", total)
    return scored.withColumn("pseudo_perplexity", exp(-mean))


def _build_training_examples(encoded: DataFrame) -> DataFrame:
    """Select non-empty examples to hash into groups, salting heavily duplicated rows to avoid skew."""
    content_columns = ["doc_id", "classes"]
    rows = encoded.filter(col("n_tokens") > 0).select(
        xxhash64(*content_columns).alias("key"), struct(*content_columns).alias("row")
    )
    counts = rows.groupBy("key").agg(F.count("*").alias("repeats"))
    regular_rows, skewed_rows = split_skewed_keys(rows, counts, ["key"])
    examples = regular_rows.select("row.*")
    if skewed_rows is None:
        return examples
    return examples.unionByName(
        skewed_rows.select("row.*", "repeat"), allowMissingColumns=True
    )


def _unpack(
    sequences: pa.Array | pa.ChunkedArray, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of the packed sequences and the row index of each value."""
    lengths = pc.binary_length(sequences).to_numpy() // kind.itemsize
    values = np.frombuffer(b"".join(sequences.to_pylist()), kind)
    return values, np.repeat(np.arange(len(sequences)), lengths)


def _iter_token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield (rows, tokens, row index per token) in chunks of about :data:`GROUP_TOKENS` tokens."""
    for batch in batches:
        for chunk in chunk_by_size(GROUP_TOKENS, batch["n_tokens"].to_numpy()):
            yield batch[chunk], *_unpack(batch["tokens"][chunk], _TOKEN)


def _count_tokens(encoded: DataFrame) -> DataFrame:
    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _iter_token_chunks(batches):
            yield pa.record_batch(pc.value_counts(tokens).flatten(), ["token", "count"])

    partial_counts = encoded.select("n_tokens", "tokens").mapInArrow(
        emit_partial_counts, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _build_frequency_classes(
    counts: DataFrame, classes: int, workspace: Workspace
) -> tuple[Vocabulary, int]:
    """Bucket tokens by frequency and return the vocabulary and the total token count.

    As in Good-Turing smoothing, the number of singletons sets the mass reserved for unseen tokens.
    """
    count = col("count")
    rank = col("rank")
    top_k = classes // 2
    with Workspace(counts.sparkSession, "counts") as scratch:
        rows = scratch.store(counts).withColumns({"rarity": -count, "one": lit(1)})
        ranked, totals = with_prefix_sums(
            rows, ["rarity", "token"], scratch, rank="one", before="count"
        )
        top_k_mass, num_singletons = ranked.agg(
            zeroifnull(F.sum(when(rank < top_k, count))), count_if(count == 1)
        ).first()
        quantile = (col("before") - top_k_mass) / max(1, totals["before"] - top_k_mass)
        token_class = when(rank < top_k, rank).otherwise(
            top_k + floor(quantile * (classes - 1 - top_k))
        )
        classified = ranked.select(
            "token", "count", token_class.cast("int").alias("class")
        )

        mass = np.zeros(classes)
        for class_id, total in classified.groupBy("class").agg(F.sum(count)).collect():
            mass[class_id] = total
        mass[-1] += num_singletons + 1
        log_share = log(count / get(lit(mass), col("class"))).cast("float")
        table = workspace.store(
            classified.select("token", "class", log_share.alias("log_share"))
        )
    class_shares = np.maximum(mass / mass.sum(), 1e-12)
    return Vocabulary(table, totals["rank"], class_shares), totals["before"]


def _classify(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the tokens with their packed ``classes`` and the sum of their ``log_shares``."""
    can_broadcast = vocabulary.size <= MAX_BROADCAST_TOKENS
    classified = (_classify_in_tasks if can_broadcast else _classify_by_join)(
        encoded, vocabulary
    )
    return classified.select("doc_id", "n_tokens", "classes", "log_shares")


def _classify_in_tasks(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    columns = (column.to_numpy() for column in vocabulary.table.toArrow().columns)
    vocab_broadcast = encoded.sparkSession.sparkContext.broadcast(sort_by_key(*columns))
    oov_class, oov_log_share = vocabulary.unseen

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_tokens, vocab_classes, vocab_log_shares = vocab_broadcast.value
        for rows, tokens, row_indices in _iter_token_chunks(batches):
            # Deduplicate and sort the lookup keys for cache locality in the binary search.
            dict_encoded = pa.array(tokens).dictionary_encode()
            keys, key_indices = np.unique(
                dict_encoded.dictionary.to_numpy(), return_inverse=True
            )
            inverse = key_indices[dict_encoded.indices.to_numpy()]
            classes = look_up(vocab_tokens, vocab_classes, keys, oov_class).astype(
                _CLASS
            )[inverse]
            log_shares = look_up(
                vocab_tokens, vocab_log_shares, keys, np.float64(oov_log_share)
            )[inverse]
            sequences = np.split(classes, np.cumsum(rows["n_tokens"].to_numpy())[:-1])
            new_columns = {
                "classes": pa.array([seq.tobytes() for seq in sequences]),
                "log_shares": np.bincount(row_indices, log_shares, len(rows)).astype(
                    float
                ),
            }
            yield pa.record_batch(
                {name: rows[name] for name in ("doc_id", "n_tokens")} | new_columns
            )

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(
        classify, f"doc_id {id_type}, n_tokens long, classes binary, log_shares double"
    )


def _classify_by_join(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def explode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, row_indices in _iter_token_chunks(batches):
            digests = rows["digest"].take(row_indices)
            positions = np.arange(len(tokens))
            yield pa.record_batch(
                {"digest": digests, "place": positions, "token": tokens}
            )

    @arrow_udf("binary")
    def pack_classes(sequences: pa.Array) -> pa.Array:
        packed = [seq.values.to_numpy().astype(_CLASS).tobytes() for seq in sequences]
        return pa.array(packed, pa.binary())

    rows = encoded.withColumn("digest", xxhash64("tokens"))
    distinct_texts = rows.select("digest", "n_tokens", "tokens").distinct()
    oov_class, oov_log_share = map(lit, vocabulary.unseen)
    indexed_class = struct("place", coalesce("class", oov_class).alias("class"))
    classes_by_digest = (
        distinct_texts.mapInArrow(explode_tokens, "digest long, place long, token long")
        .join(vocabulary.table, "token", "left")
        .groupBy("digest")
        .agg(
            sort_array(collect_list(indexed_class))["class"].alias("classes"),
            F.sum(coalesce("log_share", oov_log_share)).alias("log_shares"),
        )
        .withColumn("classes", pack_classes("classes"))
    )
    joined = rows.join(classes_by_digest, "digest", "left").fillna({"log_shares": 0.0})
    return joined.withColumn("classes", coalesce("classes", lit(b"")))


def _train_round(
    examples: DataFrame,
    num_groups: int,
    network: WindowNetwork,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train one replica per group from ``weights`` and return their token-weighted average."""

    def train_replica(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        classes, row_indices = _unpack(group["classes"], _CLASS)
        seed = abs(group["draw"][0].as_py())
        trained_weights = network.train(
            weights, classes, row_indices, learning_rate, seed
        )
        return pa.table({"tokens": [len(classes)], "weights": [trained_weights]})

    replica_weights = (
        # Training is compute-heavy for its input size, so partitions must not be coalesced.
        examples.repartition(num_groups, "group")
        .groupBy("group")
        .applyInArrow(train_replica, "tokens long, weights array<float>")
        .select("tokens", posexplode("weights").alias("index", "weight"))
    )
    mean = F.sum(col("weight").cast("double") * col("tokens")) / F.sum("tokens")
    means = (
        replica_weights.groupBy("index")
        .agg(mean.alias("mean"))
        .toArrow()
        .sort_by("index")
    )
    return means["mean"].to_numpy().astype(np.float32) if len(means) else weights
