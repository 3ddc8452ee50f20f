"""Test multi-pass cross-scoring against reference Kneser-Ney, plus its shuffle packets."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pytest

from swipelake.llm import cross_scoring
from swipelake.llm.arrays import factorize_hashes
from swipelake.llm.cross_scoring import (
    TokenBlock,
    TokenBlockTable,
    compute_cross_scores,
)
from swipelake.llm.kneser_ney import START
from swipelake.llm.packets import partition_into_packets, merge_packets
from tests.comparing import collect_rows
from tests.llm.test_kneser_ney import build_reference_model
from tests.samples import make_df


def test_packets_round_trip_boundary_values():
    boundary_values = [0, 1, -1, 2**32 - 2, 2**32 - 1, 2**32, 2**63 - 1, -(2**63)]
    records = np.array([boundary_values, boundary_values[::-1]])
    groups = np.array([0, 300] * 4)
    packets = partition_into_packets(records, groups)
    assert packets["group"].to_pylist() == [0, 300]
    for i, group in enumerate((0, 300)):
        assert (
            merge_packets(packets[i : i + 1], 2).tolist()
            == records[:, groups == group].tolist()
        )


@pytest.mark.parametrize(
    "hashes", [[], [7], [1, 0, 1, 2], [0, 1, 2], [1 << 40, -5 << 40, 1 << 40]]
)
def test_factorize_assigns_one_code_per_distinct_hash(hashes):
    codes, num_distinct = factorize_hashes(np.array(hashes, np.int64))
    assert set(codes) == set(range(num_distinct))
    assert num_distinct == len(set(hashes)) == len(set(zip(hashes, codes)))


@pytest.mark.parametrize("order", [1, 3, 5])
def test_multi_pass_scores_match_reference_with_skewed_ngrams(
    spark, workspace, monkeypatch, order
):
    monkeypatch.setattr(cross_scoring, "GROUP_GRAMS", 128)
    monkeypatch.setattr(cross_scoring, "PASS_GRAMS", 64)
    monkeypatch.setattr(cross_scoring, "MAX_PASSES", 8 if order == 3 else 2)
    rng = np.random.default_rng(0)
    texts = [(n % 5, (rng.zipf(1.4, n) % 200 + 2).tolist()) for n in range(70)]
    texts += [texts[20]] * 40 + [(1, texts[20][1])] * 2

    def read_block(text, model, tokens):
        return TokenBlock(
            *np.array([[text], [model], [len(tokens)]]), np.array(tokens, np.int64)
        )

    def to_ngrams(tokens):
        padded = [START] * (order - 1) + tokens
        return list(zip(*(padded[offset:] for offset in range(order))))

    counts = [
        Counter(g for m, tokens in texts if m == n for g in to_ngrams(tokens))
        for n in range(6)
    ]
    reference_models = [
        cache(build_reference_model(model_counts, order)) for model_counts in counts
    ]
    schema = "text long, model long, tokens array<long>"
    tokens_df = make_df(spark, schema, [(n, *text) for n, text in enumerate(texts)])
    blocks = TokenBlockTable(
        tokens_df, read_block, sum(len(tokens) for _, tokens in texts), len(counts)
    )
    actual = {
        text_id: sums
        for text_id, *sums in collect_rows(
            compute_cross_scores(blocks, order, workspace)
        )
    }
    assert actual == {
        n: [
            pytest.approx(
                -sum(
                    math.log(reference_models[model ^ 1](g)) for g in to_ngrams(tokens)
                ),
                rel=1e-6,
            ),
            sum(ngram in counts[model ^ 1] for ngram in to_ngrams(tokens)),
        ]
        for n, (model, tokens) in enumerate(texts)
        if tokens
    }
