"""Test the Kneser-Ney n-gram model against a recursive reference implementation."""

from collections import Counter
from functools import cache

import numpy as np
import pytest

from swipelake.llm import kneser_ney as kn
from tests.comparing import collect_rows
from tests.samples import make_df


def build_reference_model(counts, order):
    counts_by_order = {order: counts}
    for length in range(order - 1, 0, -1):
        counts_by_order[length] = Counter(
            ngram[1:] for ngram in counts_by_order[length + 1]
        )

    @cache
    def estimate_discounts(length):
        n = Counter(counts_by_order[length].values())
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, *kn.FALLBACK_DISCOUNTS]

    def probability(ngram):
        if not ngram:
            return 1 / kn.TOKENS
        ngram_counts = counts_by_order[len(ngram)]
        discounts = estimate_discounts(len(ngram))
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
        discounted_count = ngram_counts[ngram] - discounts[min(ngram_counts[ngram], 3)]
        return (discounted_count + backoff_mass * probability(ngram[1:])) / sum(
            context_counts
        )

    return probability


@pytest.mark.parametrize("order, length", [(1, 500), (3, 12), (3, 4000), (5, 4000)])
def test_probabilities_match_reference_and_sum_to_one(spark, workspace, order, length):
    def generate_ngrams(seed, num_tokens):
        tokens = (np.random.default_rng(seed).zipf(1.4, num_tokens) % 200 + 2).tolist()
        return list(zip(*(tokens[offset:] for offset in range(order))))

    counts = Counter(generate_ngrams(0, length))
    queries = sorted(set(generate_ngrams(1, 150)))
    ngram_cols = kn.gram_columns(order)[::-1]
    schema = ", ".join(f"{name} long" for name in ("model", *ngram_cols))
    rows = [(7, *ngram, count) for ngram, count in counts.items()]
    other_model_rows = [(8, *ngram, 5) for ngram in list(counts)[::2]]
    counts_df = make_df(spark, f"{schema}, count long", rows + other_model_rows)
    weights = workspace.store(kn.estimate_weights(counts_df, order, workspace))
    arrays = kn.to_hash_arrays(weights)

    def score_with_arrays(ngrams):
        return kn.log_probabilities(
            arrays, np.full(len(ngrams), 7), np.array(ngrams).T[::-1]
        )

    expected = pytest.approx(
        np.log(list(map(build_reference_model(counts, order), queries))), rel=1e-5
    )
    actual, seen = score_with_arrays(queries)
    assert actual == expected
    query_df = make_df(spark, schema, [(7, *ngram) for ngram in queries])
    joined_rows = sorted(
        collect_rows(kn.with_log_probability(query_df, weights, order, workspace))
    )
    assert np.array([row[-2] for row in joined_rows]) == expected
    assert (
        [row[-1] for row in joined_rows]
        == seen.tolist()
        == [ngram in counts for ngram in queries]
    )

    for context in (next(iter(counts))[:-1], (999,) * (order - 1)):
        # The last token is unseen, so its probability also applies to every higher token ID.
        probs = np.exp(
            score_with_arrays([(*context, token) for token in range(1, 4096)])[0]
        )
        assert probs.sum() + probs[-1] * float(kn.TOKENS - len(probs)) == pytest.approx(
            1, rel=1e-5
        )


def test_ngrams_do_not_cross_document_boundaries():
    ngrams = kn.extract_ngrams(np.array([5, 6, 7, 8]), np.array([0, 1, 2, 0]), 3)
    assert ngrams[::-1].T.tolist() == [[1, 1, 5], [1, 5, 6], [5, 6, 7], [1, 1, 8]]
