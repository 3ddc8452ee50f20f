"""Community detection on the card-merchant graph, with communities ranked by confirmed fraud.

The algorithm optimizes bipartite modularity (Barber, 2007): intra-community edge weight minus the
weight expected by chance. Fraud labels are used only for ranking, never for detection.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log1p,
    rint,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from swipelake.operators.merchant_network import union_nodes
from swipelake.operators.ranking import with_global_rank
from swipelake.operators.skew import skew_safe_join
from swipelake.workspace import Workspace, step_workspaces

# Z-score for the 95% confidence interval whose lower bound is used to rank communities.
CONFIDENCE_Z = 1.96

# Maps a community's volume to the share of a node's edge weight it must exceed for a positive gain.
ThresholdFn = Callable[[Column], Column]


def detect_fraud_communities(
    labelled: DataFrame, resolution: float = 3.0, min_gain: float = 0.003
) -> DataFrame:
    """Assign each card and merchant to a community; ``community_rank`` 1 is the most suspicious.

    The odds of an edge being intra-community must be ``resolution`` times those expected by chance,
    so a small fraud ring is not absorbed into a larger community. Communities are ranked by a lower
    confidence bound on their share of cards with confirmed fraud, so a single defrauded card does
    not outrank a large ring. ``cohesion`` is the internal share of a community's edge weight.
    """
    workspace = Workspace(labelled.sparkSession, "communities")
    with Workspace(labelled.sparkSession, "links") as temp_workspace:
        edges, metrics = temp_workspace.store_and_measure(
            labelled.filter(col("merchant").isNotNull()).groupBy("card_id", "merchant")
            # Log-scale the transaction count so the most active card does not dominate.
            .agg(
                log1p(count("*")).alias("weight"), count_if("is_fraud").alias("frauds")
            ),
            weight=coalesce(F.sum("weight"), lit(1.0)),
        )
        with step_workspaces(labelled.sparkSession, "sweep") as iteration_workspaces:
            assignments = _search(
                edges,
                metrics["weight"],
                resolution,
                min_gain,
                temp_workspace,
                iteration_workspaces,
            )
            members = workspace.store(assignments)
    communities = members.groupBy("community").agg(
        count_if(col("node_type") == "CARD").alias("community_cards"),
        count_if(col("node_type") == "MERCHANT").alias("community_merchants"),
        (F.sum("inside") / (F.sum("strength") - F.sum("inside"))).alias("cohesion"),
        count_if(col("frauds") > 0).alias("fraud_cards"),
        F.sum("frauds").alias("fraud_tx_count"),
    )
    score = _wilson_lower_bound(col("fraud_cards"), col("community_cards"))
    scored = communities.withColumn("fraud_score", score)
    order_by = [desc("fraud_score"), "community"]
    ranked = with_global_rank(scored, "community_rank", order_by, workspace)
    return members.join(ranked, "community").select(
        "node_type", "node_id", "community_rank", *scored.columns[1:]
    )


def _search(
    edges: DataFrame,
    total_weight: float,
    resolution: float,
    min_gain: float,
    workspace: Workspace,
    iteration_workspaces: Iterator[Workspace],
) -> DataFrame:
    """Return each node with its ``community`` and intra-community edge weight (``inside``).

    Each merchant starts in its own community. With one side of the graph fixed, all nodes on the
    other side can be reassigned in parallel, so no randomization is needed. Single-node moves
    cannot merge two halves of a ring, so whole communities are merged between iterations. The
    search stops once an iteration improves modularity by less than ``min_gain``.
    """

    def threshold_fn(volume: Column) -> Column:
        return resolution * volume / (resolution * volume + total_weight - volume)

    node_aggs = [F.sum("weight").alias("strength"), F.sum("frauds").alias("frauds")]
    all_cards = workspace.store(edges.groupBy("card_id").agg(*node_aggs))
    all_merchants = workspace.store(edges.groupBy("merchant").agg(*node_aggs))
    merchants = all_merchants.withColumn("community", xxhash64("merchant"))
    modularity = float("-inf")
    while True:
        iteration_workspace = next(iteration_workspaces)
        community_weights = _community_edge_weights(
            edges, "card_id", merchants, "merchant"
        )
        cards = iteration_workspace.store(
            _assign_best_communities(
                all_cards, "card_id", community_weights, threshold_fn
            )
        )
        community_weights = iteration_workspace.store(
            _community_edge_weights(edges, "merchant", cards, "card_id")
        )
        merchants, metrics = iteration_workspace.store_and_measure(
            _assign_best_communities(
                all_merchants, "merchant", community_weights, threshold_fn
            ),
            modularity=zeroifnull(F.sum("surplus")) / total_weight,
        )
        if metrics["modularity"] - modularity < min_gain:
            return union_nodes(
                cards.withColumn("inside", lit(0.0)),
                merchants.withColumn("frauds", lit(0)),
                ["community", "frauds", "strength", "inside"],
            )
        modularity = metrics["modularity"]
        merchants = iteration_workspace.store(
            _merge_communities(merchants, community_weights, threshold_fn)
        )


def _community_edge_weights(
    edges: DataFrame, key: str, neighbours: DataFrame, neighbour_key: str
) -> DataFrame:
    """Compute each node-to-community ``weight`` and the community's opposite-side ``volume``."""
    volumes = neighbours.groupBy("community").agg(F.sum("strength").alias("volume"))
    neighbour_communities = skew_safe_join(neighbours, volumes, "community").select(
        neighbour_key, "community", "volume"
    )
    return (
        edges.join(neighbour_communities, neighbour_key)
        .groupBy(key, "community")
        .agg(F.sum("weight").alias("weight"), F.max("volume").alias("volume"))
    )


def _assign_best_communities(
    nodes: DataFrame, key: str, community_weights: DataFrame, threshold_fn: ThresholdFn
) -> DataFrame:
    """Assign each node to the community with the highest modularity gain."""
    gain = col("weight") - col("strength") * threshold_fn(col("volume"))
    candidate = struct(
        _round_gain(gain).alias("surplus"),
        "community",
        community_weights["weight"].alias("inside"),
    )
    return (
        community_weights.join(nodes, key)
        .groupBy(*nodes.columns)
        .agg(F.max(candidate).alias("best"))
        .select(*nodes.columns, "best.*")
    )


def _merge_communities(
    merchants: DataFrame, community_weights: DataFrame, threshold_fn: ThresholdFn
) -> DataFrame:
    """Merge pairs of adjacent communities that are mutual best matches with a positive gain."""
    card_volumes = community_weights.groupBy("community").agg(
        F.max("volume").alias("cards")
    )
    volumes = (
        merchants.groupBy("community")
        .agg(F.sum("strength").alias("merchants"))
        .join(card_volumes, "community")
    )
    endpoints = ["community", "home"]
    merged_threshold = threshold_fn(col("a_merchants") + col("b_merchants"))
    merge_cost = sum(
        col(f"{endpoint}_cards")
        * (merged_threshold - threshold_fn(col(f"{endpoint}_merchants")))
        for endpoint in "ab"
    )
    return (
        community_weights.join(
            merchants.select("merchant", col("community").alias("home")), "merchant"
        )
        .filter(col("community") != col("home"))
        .groupBy(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .agg(F.sum("weight").alias("weight"))
        .join(volumes.toDF("a", "a_merchants", "a_cards"), "a")
        .join(volumes.toDF("b", "b_merchants", "b_cards"), "b")
        .withColumn("gain", _round_gain(col("weight") - merge_cost))
        .filter(col("gain") > 0)
        .transform(_mutual_best_pairs)
        .join(merchants.withColumnRenamed("community", "b"), "b", "right")
        .select("merchant", "strength", coalesce("a", "b").alias("community"))
    )


def _mutual_best_pairs(pairs: DataFrame) -> DataFrame:
    """Return the disjoint pairs ``a``, ``b`` whose ``gain`` is the highest for both endpoints."""
    return (
        pairs.withColumn("end", explode(array("a", "b")))
        .groupBy("end")
        .agg(F.max(struct("gain", "a", "b")).alias("best"))
        .groupBy("best.a", "best.b")
        .count()
        .filter(col("count") == 2)
    )


def _round_gain(gain: Column) -> Column:
    """Round off floating-point summation error so that ties break deterministically."""
    return rint(gain * 1e9) / 1e9


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of a proportion's Wilson score interval, or 0 with no successes."""
    z = CONFIDENCE_Z
    margin = z * sqrt(successes * (1 - successes / trials) + z * z / 4)
    return when(
        successes > 0, (successes + z * z / 2 - margin) / (trials + z * z)
    ).otherwise(0.0)
