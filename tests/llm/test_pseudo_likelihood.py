"""Test the window network's gradients, output probabilities and distributed training."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, concat, lit, pmod, xxhash64

from swipelake.llm import pseudo_likelihood
from swipelake.llm.pseudo_likelihood import encode, score_encoded, train_masked_model
from swipelake.llm.window_network import WindowNetwork
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_numbered_docs,
    make_edge_case_rows,
    generate_prose,
)

TINY_NETWORK = WindowNetwork(reach=2, side=3, embedding=2, hidden=16)


@pytest.fixture
def weights():
    num_weights = len(
        TINY_NETWORK.initial_weights(
            np.full(TINY_NETWORK.classes, 1 / TINY_NETWORK.classes), seed=0
        )
    )
    return np.random.default_rng(1).normal(size=num_weights)


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(2)
    gradient = np.zeros(len(weights))
    batch = rng.integers(TINY_NETWORK.classes + 1, size=(30, 4)), rng.integers(
        TINY_NETWORK.classes, size=30
    )

    def compute_loss(params):
        return TINY_NETWORK.fill_gradient(
            TINY_NETWORK.layers(gradient), TINY_NETWORK.layers(params), *batch
        )

    steps = np.eye(len(weights)) * 1e-6
    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in steps
    ]
    compute_loss(weights)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_masked_token_distribution_sums_to_one_and_uses_only_context_window(weights):
    def score_center_token(tokens, doc_ids=(0,) * 7):
        return TINY_NETWORK.log_probabilities(
            weights, np.array(tokens), np.array(doc_ids)
        )[3]

    sequence = [1, 2, 3, 4, 5, 6, 7]
    log_probs = [
        score_center_token([*sequence[:3], token, *sequence[4:]])
        for token in range(TINY_NETWORK.classes)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)
    score_changed = [
        score_center_token([*sequence[:i], 0, *sequence[i + 1 :]])
        != score_center_token(sequence)
        for i in range(7)
    ]
    assert score_changed == [False, True, True, True, True, True, False]
    doc_ids = [0, 0, 0, 1, 2, 2, 2]
    assert score_center_token(sequence, doc_ids) == score_center_token(
        [0, 0, 0, 4, 0, 0, 0], doc_ids
    )


def generate_ordered_text(seed):
    """Generate synthetic words by advancing one or two steps through a cyclic vocabulary."""
    rng, position = random.Random(seed), seed
    return [
        f"w{(position := (position + rng.choice([1, 2])) % 30)}" for _ in range(1000)
    ]


def test_training_learns_word_order_regardless_of_partitioning(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(pseudo_likelihood, "GROUP_TOKENS", 50_000)
    docs = make_numbered_docs(
        spark, [" ".join(generate_ordered_text(n)) for n in range(400)]
    )
    encoded_df = workspace.store(encode(docs))
    model, repartitioned_model = (
        train_masked_model(df) for df in (encoded_df, encoded_df.repartition(5))
    )
    assert model.weights == pytest.approx(repartitioned_model.weights, abs=1e-4)

    held_out_words = generate_ordered_text(999)
    texts = [
        held_out_words,
        random.Random(0).sample(held_out_words, 1000),
        [f"new{n}" for n in range(1000)],
    ]
    held_out_df = encode(make_numbered_docs(spark, [" ".join(text) for text in texts]))
    actual = collect_by_doc_id(score_encoded(held_out_df, model))
    ordered_perplexity, shuffled_perplexity, oov_perplexity = (
        actual[n]["pseudo_perplexity"] for n in range(3)
    )
    assert ordered_perplexity < 3 and 30 < shuffled_perplexity < oov_perplexity

    tokens = np.frombuffer(
        collect_rows(held_out_df.where("doc_id = 0").select("tokens"))[0][0], "<i8"
    )
    vocabulary = model.vocabulary.table.toPandas().set_index("token")
    entries = vocabulary.loc[tokens]
    doc_ids = np.zeros(len(tokens), int)
    class_log_probs = model.network.log_probabilities(
        model.weights, entries["class"].to_numpy(), doc_ids
    )
    expected = (class_log_probs + entries["log_share"]).sum()
    assert actual[0]["pseudo_log_likelihood"] == pytest.approx(expected, rel=1e-5)
    prob_sums_by_class = np.bincount(
        vocabulary["class"], np.exp(vocabulary["log_share"])
    )
    assert prob_sums_by_class == pytest.approx(1, rel=1e-4)


def test_words_in_same_hash_bucket_are_counted_separately_with_broadcast_or_join(
    spark, workspace, monkeypatch
):
    words_df = spark.range(5000).select(
        concat(lit("w"), col("id").cast("string")).alias("word")
    )
    buckets_df = words_df.groupBy(pmod(xxhash64("word"), lit(2**20))).agg(
        collect_list("word")
    )
    frequent_word, rare_word = min(
        sorted(bucket) for _, bucket in collect_rows(buckets_df) if len(bucket) == 2
    )
    texts = [generate_prose(n) for n in range(20)] + [frequent_word] * 500 + [rare_word]
    encoded_df = workspace.store(encode(make_numbered_docs(spark, texts)))
    model = train_masked_model(encoded_df, network=TINY_NETWORK, rounds=1)

    query_df = encode(
        documents(
            spark, [(100, frequent_word), (101, rare_word), *make_edge_case_rows()]
        )
    )
    scored_df = workspace.store(score_encoded(query_df, model))
    actual = collect_by_doc_id(scored_df)
    assert actual[101]["pseudo_perplexity"] > 100 * actual[100]["pseudo_perplexity"]
    vocabulary = model.vocabulary.table.toPandas()
    assert len(vocabulary) == len(set(" ".join(texts).lower().split()))
    prob_sums_by_class = np.bincount(
        vocabulary["class"], np.exp(vocabulary["log_share"])
    )
    assert prob_sums_by_class == pytest.approx(
        [1] * (TINY_NETWORK.classes - 1), rel=1e-4
    )

    monkeypatch.setattr(pseudo_likelihood, "MAX_BROADCAST_TOKENS", 0)
    assert_same_rows(score_encoded(query_df, model), scored_df)
