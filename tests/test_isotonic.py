"""Test isotonic regression against a sequential pool adjacent violators algorithm (PAVA)."""

import random

import pytest

from swipelake.models.isotonic import with_isotonic_rate
from tests.comparing import collect_rows
from tests.samples import make_df


def compute_pooled_rates(counts):
    pools = []
    for trials, hits in counts:
        pool = (trials, hits, 1)
        while pools and pools[-1][1] * pool[0] > pool[1] * pools[-1][0]:
            pool = tuple(map(sum, zip(pool, pools.pop())))
        pools.append(pool)
    return [
        hits / trials for trials, hits, num_points in pools for _ in range(num_points)
    ]


def generate_unrounded_score_counts(num_points):
    rng = random.Random(0)
    return [(1, int(rng.random() < (n / num_points) ** 2)) for n in range(num_points)]


CASES = {
    "no points": [],
    "one pool": [(4, 1), (4, 2), (4, 3), (100, 0)],
    "products beyond 64 bits": [(10**14, 10**13 + extra) for extra in (0, 3, 1, 2, 5)],
    "a score for each row": generate_unrounded_score_counts(20_000),
}


@pytest.mark.parametrize("case", CASES)
def test_isotonic_rates_match_pava_reference(spark, configured, stored_steps, case):
    rows = [(n, *counts) for n, counts in enumerate(CASES[case])]
    points_df = make_df(spark, "x long, trials long, hits long", rows[::-1])
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        fitted_df = with_isotonic_rate(points_df, "rate", "x", "trials", "hits")
    expected = [
        (*row, rate) for row, rate in zip(rows, compute_pooled_rates(CASES[case]))
    ]
    assert sorted(collect_rows(fitted_df)) == expected
    assert len(stored_steps) < 20
