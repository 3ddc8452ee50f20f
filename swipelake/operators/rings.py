"""Card-customer graph analysis: ring detection and distance to known fraud.

The graph is bipartite: every edge connects a card to a customer. Card pairs are never enumerated,
so the edge count is linear rather than quadratic in the number of cards per customer.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from swipelake.functions.risk import is_flagged
from swipelake.operators.skew import skew_safe_join
from swipelake.workspace import Workspace, observe


def build_card_customer_edges(silver: DataFrame) -> DataFrame:
    """Return card-customer edges with their high-risk transaction counts, excluding empty IDs."""
    return (
        silver.filter((col("card_id") != "") & (col("customer_id") != ""))
        .groupBy("card_id", "customer_id")
        .agg(count_if(is_flagged()).alias("high_risk_tx_count"))
    )


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected edge list (``a``, ``b``).

    Uses randomized contraction (Bögeholz, Brand and Todor, ICDE 2020): each node is mapped to the
    lowest-hash node in its closed neighborhood, and the edges are relabeled accordingly. The graph
    shrinks by a constant factor per iteration regardless of topology, so even long chains converge
    in O(log n) iterations. The component ID is an arbitrary node in the component.
    """
    with Workspace(edges.sparkSession, "contraction") as scratch:
        mappings = []
        edges = scratch.store(edges)
        for seed in count():
            mappings.append(scratch.store(_lowest_neighbours(edges, seed)))
            edges, edge_count = scratch.store_and_count(
                _contract_edges(edges, mappings[-1])
            )
            if not edge_count:
                break

        # Compose the mappings in reverse, starting from the smallest graph, to keep the work linear.
        composed_mapping = mappings.pop()
        for mapping in reversed(mappings):
            composed_mapping = mapping.join(
                composed_mapping.toDF("target", "onward"), "target", "left"
            ).select("node", coalesce("onward", "target").alias("target"))
        return workspace.store(composed_mapping.toDF("node", "component"))


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("id"))
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["id"].alias("target"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    endpoint_cols = ["moved_a", "moved_b"]
    return (
        edges.join(mapping.toDF("a", "moved_a"), "a")
        .join(mapping.toDF("b", "moved_b"), "b")
        .filter(col("moved_a") != col("moved_b"))
        .select(least(*endpoint_cols).alias("a"), greatest(*endpoint_cols).alias("b"))
        .distinct()
    )


def find_card_rings(silver: DataFrame) -> DataFrame:
    """Assign each card to a ring, defined as its connected component in the card-customer graph."""
    workspace = Workspace(silver.sparkSession, "rings")
    edges = workspace.store(build_card_customer_edges(silver))

    # Represent each customer by their lowest card ID (the anchor) to get a card-only graph.
    anchors = edges.groupBy("customer_id").agg(F.min("card_id").alias("anchor"))
    anchored_edges = skew_safe_join(edges, anchors, "customer_id")
    is_anchor = col("card_id") == col("anchor")
    card_edges = (
        anchored_edges.filter(~is_anchor).select("anchor", "card_id").toDF("a", "b")
    )
    components = connected_components(card_edges, workspace).withColumnRenamed(
        "node", "card_id"
    )

    cards = workspace.store(
        anchored_edges.groupBy("card_id")
        .agg(
            count_if(is_anchor).alias("customers"),
            F.sum("high_risk_tx_count").alias("flagged"),
        )
        .join(components, "card_id", "left")
        .withColumn("component", coalesce("component", "card_id"))
    )
    rings = cards.groupBy("component").agg(
        F.min("card_id").alias("ring_id"),
        F.count("*").alias("ring_cards"),
        F.sum("customers").alias("ring_customers"),
        F.sum("flagged").alias("ring_high_risk_tx_count"),
    )
    return skew_safe_join(
        cards.select("component", "card_id"), rings, "component"
    ).drop("component")


def distance_to_fraud(silver: DataFrame, fraud_cards: DataFrame) -> DataFrame:
    """Return each reachable card's nearest fraud card and its distance in shared-customer hops.

    Runs a multi-source breadth-first search from all fraud cards, with no depth limit. Each
    iteration appends the newly visited cards to a single table. Edges are undirected, so a
    previously visited neighbor can only be in one of the last two levels. Only edges of customers
    with multiple cards are traversed, and edges of already expanded cards are pruned once they
    make up a significant share of the remaining edges.
    """
    spark = silver.sparkSession
    nearest_agg = F.min("nearest_fraud_card").alias("nearest_fraud_card")
    path = Workspace(spark, "distance").path("layers")

    def write_level(cards: DataFrame, hops: int) -> tuple[DataFrame, int]:
        observed_df, observation = observe(cards, size=F.count("*"))
        observed_df.write.parquet(f"{path}/hops={hops}")
        level_df = spark.read.schema(cards.schema).parquet(f"{path}/hops={hops}")
        return level_df, observation.get["size"]

    with Workspace(spark, "links") as scratch:
        edges = scratch.store(
            build_card_customer_edges(silver).select("card_id", "customer_id")
        )
        sources = (
            edges.select("card_id").distinct().join(fraud_cards, "card_id", "left_semi")
        )
        frontier, frontier_size = write_level(
            sources.withColumn("nearest_fraud_card", col("card_id")), 0
        )
        shared_customers = edges.groupBy("customer_id").count().filter(col("count") > 1)
        edges, edge_count = scratch.store_and_count(
            skew_safe_join(edges, shared_customers, "customer_id", "semi")
        )

        prev_frontier, expanded_since_prune, hops = frontier, 0, 0
        while frontier_size:
            if 4 * expanded_since_prune > edge_count:
                expanded_cards = spark.read.parquet(path).filter(col("hops") < hops)
                edges, edge_count = scratch.store_and_count(
                    edges.join(expanded_cards, "card_id", "left_anti")
                )
                expanded_since_prune = 0
            customers = (
                edges.join(frontier, "card_id").groupBy("customer_id").agg(nearest_agg)
            )
            neighbors = (
                skew_safe_join(edges, customers, "customer_id")
                .groupBy("card_id")
                .agg(nearest_agg)
            )
            unvisited_cards = neighbors.join(
                prev_frontier.union(frontier), "card_id", "left_anti"
            )
            prev_frontier, expanded_since_prune, hops = (
                frontier,
                expanded_since_prune + frontier_size,
                hops + 1,
            )
            frontier, frontier_size = write_level(unvisited_cards, hops)
    return spark.read.parquet(path).select("card_id", "hops", "nearest_fraud_card")
