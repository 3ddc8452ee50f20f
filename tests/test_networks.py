"""Compare graph operators with reference solutions on graphs that stress iterative algorithms."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from swipelake.operators import merchant_network, rings, similarity, skew
from swipelake.operators.communities import detect_fraud_communities
from swipelake.queries import networks
from swipelake.queries.inputs import LABELLED_CTE, SILVER_CTE
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    plan_of,
    collect_rows,
    run_sql,
)
from tests.samples import list_data_files, make_df, silver, make_transaction


def make_visits_df(spark, pairs):
    return silver(
        spark,
        [make_transaction(card_id=card, merchant=merchant) for card, merchant in pairs],
    )


def make_card_chain(spark, length):
    """Build silver rows for cards C000, C001, ..., each sharing a customer with the next."""
    rows = [
        make_transaction(card_id=f"C{n:03}", customer_id=f"U{n + step}")
        for n in range(length)
        for step in (0, 1)
    ]
    return silver(spark, rows)


def test_long_sorted_chain_forms_single_ring(spark):
    rings_df = rings.find_card_rings(make_card_chain(spark, 300))
    assert_same_rows(rings_df, [(f"C{n:03}", "C000", 300, 301, 0) for n in range(300)])


def test_distance_to_fraud_on_long_chain(spark):
    sources = [0, 100, 200, 299]
    fraud_cards_df = make_df(spark, "card_id string", [(f"C{n:03}",) for n in sources])
    nearest_sources = [
        min((abs(n - source), f"C{source:03}") for source in sources)
        for n in range(300)
    ]
    distances_df = rings.distance_to_fraud(make_card_chain(spark, 300), fraud_cards_df)
    assert_same_rows(
        distances_df,
        [(f"C{n:03}", *nearest) for n, nearest in enumerate(nearest_sources)],
    )
    assert "Union" not in plan_of(distances_df)


@pytest.mark.parametrize(
    "query", [networks.fraud_link_distance, networks.card_merchant_communities]
)
def test_graph_query_deletes_unreferenced_intermediate_files(
    spark, awkward_archive, query
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)
    input_files = {
        name.rpartition("/")[2] for name in query(spark, awkward_archive).inputFiles()
    }
    assert {
        path.name for path in list_data_files(checkpoint_dir) - files_before
    } == input_files


def test_connected_components_on_random_graph_with_hub(spark, workspace):
    rng = random.Random(1)
    edges = [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(200)]
    edges += [("hub", f"leaf{n}") for n in range(100)] + [("loop", "loop")]
    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    actual = {}
    components_df = rings.connected_components(
        make_df(spark, "a string, b string", edges), workspace
    )
    for node, component_id in collect_rows(components_df):
        actual.setdefault(component_id, set()).add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_distance_to_fraud_breaks_ties_by_lowest_card_id(spark):
    fraud_cards_df = make_df(
        spark, "card_id string", [("C000",), ("C012",), ("absent",), (None,)]
    )
    assert_same_rows(
        rings.distance_to_fraud(make_card_chain(spark, 13), fraud_cards_df),
        [(f"C{n:03}", min(n, 12 - n), "C000" if n <= 6 else "C012") for n in range(13)],
    )


def test_risk_propagation_matches_linear_system_solution(spark, archive):
    edges_sql = "SELECT DISTINCT card_id, merchant FROM silver WHERE merchant NOT NULL"
    _, edges = run_sql(archive, f"WITH {SILVER_CTE} {edges_sql}")
    _, fraud_cards = run_sql(
        archive, "SELECT card_id FROM chargebacks WHERE reason = 'FRAUD'"
    )
    cards, merchants = (
        {name: n for n, name in enumerate(sorted(set(nodes)))} for nodes in zip(*edges)
    )
    adjacency = np.zeros((len(cards), len(merchants)))
    for card, merchant in edges:
        adjacency[cards[card], merchants[merchant]] = 1
    card_to_merchant = (adjacency / adjacency.sum(axis=0)).T
    merchant_to_card = adjacency / adjacency.sum(axis=1, keepdims=True)
    seeds = np.array([(card,) in fraud_cards for card in cards])
    card_risk = np.linalg.solve(
        np.eye(len(cards)) - merchant_to_card @ card_to_merchant / 2, seeds / 2
    )

    expected = {("CARD", card): risk for card, risk in zip(cards, card_risk)}
    expected |= {
        ("MERCHANT", merchant): risk
        for merchant, risk in zip(merchants, card_to_merchant @ card_risk)
    }
    actual = {
        row[:2]: row[2]
        for row in collect_rows(networks.fraud_risk_propagation(spark, archive))
    }
    assert actual == pytest.approx(expected, abs=1e-9, rel=0)


def test_risk_propagation_when_merchants_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1)
    visits_df = make_visits_df(spark, [("C1", "A"), ("C1", "B"), ("C2", "B")])
    risk_df = merchant_network.propagate_risk(
        visits_df, make_df(spark, "card_id string", [("C1",)])
    )
    risks = dict(collect_rows(risk_df.select("node_id", "risk")))
    assert risks == pytest.approx(
        {"C1": 6 / 7, "C2": 2 / 7, "A": 6 / 7, "B": 4 / 7}, abs=1e-9
    )


@pytest.mark.parametrize(
    ("fraud_cards", "risk"), [([], 0.0), ([("C1",), ("C2",)], 1.0)]
)
def test_risk_propagation_with_no_or_all_fraud_cards(spark, fraud_cards, risk):
    visits_df = make_visits_df(spark, [("C1", "A"), ("C1", "B"), ("C2", "B")])
    risk_df = merchant_network.propagate_risk(
        visits_df, make_df(spark, "card_id string", fraud_cards)
    )
    assert [row["risk"] for row in collect_dicts(risk_df)] == pytest.approx(
        [risk] * 4, abs=1e-9
    )


def test_planted_communities_are_detected_and_ranked_by_fraud(spark):
    rng = random.Random(2)
    pairs = [
        (f"{group}-card{card}", f"{group}-shop{merchant}")
        for group in "abcd"
        for card in range(25)
        for merchant in rng.sample(range(10), 6)
    ]
    cross_community_cards = [f"{group}-card{n}" for group in "abcd" for n in range(8)]
    pairs += [(card, f"{rng.choice('abcd')}-shop0") for card in cross_community_cards]
    pairs += [("no merchant", None)]
    is_fraud = col("card_id").rlike("^c-card1|^a-card7$")
    members = collect_dicts(
        detect_fraud_communities(
            make_visits_df(spark, pairs).withColumn("is_fraud", is_fraud)
        )
    )

    assert len(members) == 4 * (25 + 10)
    ranks = {(row["node_id"][0], row["community_rank"]) for row in members}
    assert len(ranks) == 4
    assert {("c", 1), ("a", 2)} <= ranks
    assert {rank for _, rank in ranks} == {1, 2, 3, 4}


def test_detects_full_ring_that_shares_merchants_with_legitimate_cards(spark):
    rng = random.Random(3)
    cards = [
        f"{group}{n}"
        for group, size in {"ring": 60, "crowd": 900}.items()
        for n in range(size)
    ]
    pairs = [(card, f"shop{n}") for card in cards for n in rng.sample(range(150), 5)]
    pairs += [
        (card, f"front{n}") for card in cards[:60] for n in rng.sample(range(12), 4)
    ]
    labelled_df = make_visits_df(spark, pairs).withColumn(
        "is_fraud", col("merchant").startswith("front")
    )
    top_community_df = detect_fraud_communities(labelled_df).filter(
        col("community_rank") == 1
    )
    group_counts = Counter(
        row["node_id"].rstrip("0123456789") for row in collect_dicts(top_community_df)
    )
    assert (group_counts["ring"], group_counts["front"], group_counts["crowd"]) == (
        60,
        12,
        0,
    )


def test_community_metrics_reconcile_with_source_totals(spark, archive):
    members = collect_dicts(networks.card_merchant_communities(spark, archive))
    totals_sql = (
        "count(DISTINCT card_id), count(DISTINCT merchant), count(*) FILTER (is_fraud)"
    )
    _, [expected] = run_sql(
        archive,
        f"WITH {LABELLED_CTE} SELECT {totals_sql} FROM labelled WHERE merchant NOT NULL",
    )
    communities = {row["community_rank"]: row for row in members}
    ranked_communities = [communities[rank] for rank in range(1, len(communities) + 1)]
    metric_columns = ("community_cards", "community_merchants", "fraud_tx_count")
    assert (
        tuple(sum(row[name] for row in ranked_communities) for name in metric_columns)
        == expected
    )
    assert len(members) == len({(row["node_type"], row["node_id"]) for row in members})
    card_counts = Counter(
        row["community_rank"] for row in members if row["node_type"] == "CARD"
    )
    assert all(
        card_counts[rank] == row["community_cards"] for rank, row in communities.items()
    )
    scores = [row["fraud_score"] for row in ranked_communities]
    assert scores == sorted(scores, reverse=True)


def test_similar_pairs_have_high_recall_and_no_false_positives(spark, large_archive):
    _, expected = run_sql(large_archive, networks.ALL_SIMILAR_PAIRS_SQL)
    actual = collect_rows(networks.similar_card_pairs(spark, large_archive))
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0
    assert {pair for pair in expected if pair[3] == 1.0} <= set(actual) <= set(expected)


@pytest.mark.parametrize("hashes", [3, similarity.HASHES_PER_BAND, 11])
def test_lsh_band_count_is_minimal_for_target_miss_probability(hashes):
    num_bands = similarity.required_band_count(hashes, 0.7)
    band_miss_prob = 1 - 0.7**hashes
    assert (
        band_miss_prob**num_bands
        <= similarity.MISS_PROBABILITY
        < band_miss_prob ** (num_bands - 1)
    )


def test_similar_pairs_with_many_duplicate_and_near_duplicate_merchant_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "ROWS_PER_TILE", 4)
    sets = {f"same{n:02}": set(range(20)) for n in range(15)}
    sets |= {f"near{n:02}": set(range(20)) - {n} | {100 + n} for n in range(15)}
    sets |= {
        "at threshold": set(range(14)),
        "below": set(range(7, 20)),
        "small": set(range(9)),
    }
    sets["small twin"] = sets["small"]
    pairs = [(card, f"shop{n}") for card, merchants in sets.items() for n in merchants]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            sorted(card for card in sets if len(sets[card]) >= 10), 2
        )
    ]
    similar_df = similarity.find_similar_cards(
        make_visits_df(spark, pairs * 2 + [("small", None)])
    )
    assert_same_rows(similar_df, [pair for pair in expected if pair[3] >= 0.7])
