"""Test data mixing targets, quotas and blocks against sequential reference allocations."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from swipelake.llm.mixing import apportion_blocks, assign_cyclic_weights, plan_mix
from tests.comparing import assert_same_rows, collect_dicts, plan_of, collect_rows
from tests.llm.corpus import documents
from tests.samples import make_df

# Document counts per source, sorted by source name in code point order with null last.
SOURCES = {"B": 200, "a": 3, "b": 40, "c": 60, "é": 1, None: 30}


def compute_reference_quotas(targets, num_shards):
    allocated = Counter()
    total_blocks = round(sum(targets.values()))
    quotas = Counter()
    for shard in range(num_shards):
        while allocated.total() < total_blocks * (shard + 1) // num_shards:
            eligible_sources = [
                source
                for source in targets
                if allocated[source] < math.ceil(targets[source])
            ]
            next_source = max(
                eligible_sources,
                key=lambda source: targets[source] / (2 * allocated[source] + 1),
            )
            allocated[next_source] += 1
            quotas[next_source, shard] += 1
    return [
        (source, shard, quotas[source, shard])
        for source in targets
        for shard in range(num_shards)
    ]


def redistribute_shares_reference(sizes, weights):
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sizes.total() - sum(capped.values())) / sum(uncapped_weights.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped_weights.items()
            if weight * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


@pytest.mark.parametrize("seed, shards", [(0, 1), (1, 7), (2, 50)])
def test_quotas_match_highest_averages_apportionment(spark, seed, shards):
    rng = random.Random(seed)
    values = [rng.choice([0.3, 2.0, 6.0, rng.uniform(0, 300)]) for _ in range(25)]
    targets = {f"s{n:02}": target for n, target in enumerate(values)}
    quotas_df = apportion_blocks(
        make_df(spark, "source string, claim double", list(targets.items())), shards
    )
    assert_same_rows(
        quotas_df.select("source", "shard", "blocks"),
        compute_reference_quotas(targets, shards),
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = Counter(SOURCES).elements()
    rows = [
        (n, "w\n" * rng.randrange(400), "ka", source)
        for n, source in enumerate(sources)
    ]
    return documents(spark, rows)


def test_sources_reach_their_targets_within_three_epochs(spark, docs):
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, [1, 2, 3])).documents
    rows = collect_dicts(plan_df)
    sizes = Counter()
    sampled_words = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = redistribute_shares_reference(sizes, dict(zip(SOURCES, [1, 2, 3] * 2)))
    assert targets["a"] == 3 * sizes["a"]
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
    assert sampled_words == pytest.approx(targets, rel=0.01)
    assert "Python" not in plan_of(plan_df) and "Arrow" not in plan_of(plan_df)

    repartitioned_df = docs.repartition(7)
    assert_same_rows(
        plan_mix(
            repartitioned_df, assign_cyclic_weights(repartitioned_df, [1, 2, 3])
        ).documents,
        plan_df,
    )


def test_blocks_have_equal_size_and_match_quotas(spark, docs):
    mix = plan_mix(
        docs, assign_cyclic_weights(docs, [1, 2, 3]), shards=5, block_words=256, seed=3
    )
    spans_df = mix.spans()
    blocks_df = spans_df.groupBy("source", "shard", "block").agg(
        F.sum("words").alias("words")
    )
    assert collect_rows(blocks_df.select("words").distinct()) == [(256,)]
    quotas_df = mix.quotas.filter("blocks > 0").select("source", "shard", "blocks")
    assert_same_rows(blocks_df.groupBy("source", "shard").count(), quotas_df)
    blocks_per_shard = [
        count for _, count in collect_rows(blocks_df.groupBy("shard").count())
    ]
    assert (
        len(blocks_per_shard) == 5
        and max(blocks_per_shard) - min(blocks_per_shard) <= 1
    )
    sampled_df = mix.documents.filter("taken > 0").select("doc_id", "taken")
    assert_same_rows(spans_df.groupBy("doc_id").sum("words"), sampled_df)


def test_mix_upsamples_and_downsamples_whole_documents(spark):
    ten_words = "w " * 10
    rows = [(n, ten_words, "ka", "big") for n in range(16)] + [
        (None, ten_words, "ka", None)
    ] * 3
    docs = documents(
        spark, [*rows, (50, ten_words, "ka", "unwanted"), (51, None, "ka", "big")]
    )
    weights_df = make_df(
        spark, "source string, weight double", [("big", 1.0), (None, 1.0)]
    )
    samples = []
    for seed in (0, 1):
        mixed_df = plan_mix(docs, weights_df, seed=seed).apply_to(docs)
        assert mixed_df.columns == docs.columns
        counts_df = mixed_df.groupBy("source", "text").count()
        assert_same_rows(counts_df, [("big", ten_words, 11), (None, ten_words, 9)])
        samples.append(set(collect_rows(mixed_df)))
    assert samples[0] != samples[1]
