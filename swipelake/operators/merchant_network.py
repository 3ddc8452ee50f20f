"""Build the bipartite card-merchant graph and propagate risk across it."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    zeroifnull,
)

from swipelake.operators import skew
from swipelake.operators.common import union_by_name
from swipelake.workspace import Workspace, step_workspaces

MAX_SOLVER_STEPS = 200

CardMeansFn = Callable[[DataFrame], DataFrame]


def build_card_merchant_edges(silver: DataFrame) -> DataFrame:
    """Return the distinct card-merchant pairs with at least one transaction."""
    return (
        silver.filter(col("merchant").isNotNull())
        .select("card_id", "merchant")
        .distinct()
    )


def union_nodes(
    cards: DataFrame, merchants: DataFrame, columns: list[str]
) -> DataFrame:
    """Union cards and merchants into one table of ``node_type``, ``node_id`` and ``columns``."""
    node_sources = [("CARD", "card_id", cards), ("MERCHANT", "merchant", merchants)]
    return union_by_name(
        df.select(
            lit(node_type).alias("node_type"), col(id_col).alias("node_id"), *columns
        )
        for node_type, id_col, df in node_sources
    )


def propagate_risk(
    silver: DataFrame,
    fraud_cards: DataFrame,
    damping: float = 0.5,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute a risk score from 0 to 1 for every card and merchant based on its graph neighbours.

    A merchant's risk is the mean of its cards' risks. A card's risk is ``damping`` times the mean
    of its merchants' risks, plus ``1 - damping`` if it is a fraud card. The result is within
    ``tolerance`` of the unique solution to these equations.
    """
    workspace = Workspace(silver.sparkSession, "propagation")
    seeds = fraud_cards.withColumn("own_risk", lit(1.0 - damping))
    seeded_links = skew.skew_safe_join(
        build_card_merchant_edges(silver), seeds, "card_id", "left"
    )
    links = workspace.store(seeded_links.fillna({"own_risk": 0.0}))
    merchants, metrics = workspace.store_and_measure(
        links.groupBy("merchant").agg(
            count("*").alias("degree"), avg("own_risk").alias("residual")
        ),
        size=skew.broadcast_size_agg("merchant"),
    )
    with (
        _card_means(links, metrics["size"]) as card_means_fn,
        step_workspaces(silver.sparkSession, "solver") as workspaces,
    ):
        merchant_risks = _solve_merchant_risks(
            merchants, card_means_fn, damping, tolerance, workspaces
        )
        merchants = workspace.store(merchant_risks)
    cards = (
        links.join(merchants, "merchant")
        .groupBy("card_id")
        .agg((F.max("own_risk") + damping * avg("risk")).alias("risk"))
    )
    return union_nodes(cards, merchants, ["risk"])


@contextmanager
def _card_means(links: DataFrame, merchant_bytes: int) -> Iterator[CardMeansFn]:
    """Yield a function that adds each card's ``mean`` merchant ``residual`` to its edges.

    If the merchants are small enough to broadcast, any single card's edges fit in one task. The
    edges are then partitioned and sorted by card once, so no iteration has to reshuffle them.
    """

    def compute_with_joins(residuals: DataFrame) -> DataFrame:
        link_residuals = links.join(residuals, "merchant")
        means = link_residuals.groupBy("card_id").agg(avg("residual").alias("mean"))
        return skew.skew_safe_join(links, means, "card_id")

    def compute_with_broadcast(residuals: DataFrame) -> DataFrame:
        mean = avg("residual").over(Window.partitionBy("card_id"))
        return links_by_card.join(broadcast(residuals), "merchant").withColumn(
            "mean", mean
        )

    if merchant_bytes > skew.MAX_BROADCAST_BYTES:
        yield compute_with_joins
        return
    links_by_card = (
        links.drop("own_risk")
        .repartition("card_id")
        .sortWithinPartitions("card_id")
        .cache()
    )
    try:
        yield compute_with_broadcast
    finally:
        links_by_card.unpersist()


def _solve_merchant_risks(
    merchants: DataFrame,
    card_means_fn: CardMeansFn,
    damping: float,
    tolerance: float,
    workspaces: Iterator[Workspace],
) -> DataFrame:
    """Solve ``risk - damping * spread(risk) = mean(own_risk)`` with the conjugate gradient method.

    ``spread`` averages from merchants to cards and back. The system is symmetric when weighted by
    merchant degree, and converges in a few iterations versus about thirty for fixed-point iteration.
    The Chronopoulos and Gear (1989) variant computes both inner products in the same pass that
    materializes the iteration's state.
    """
    degree = col("degree")
    residual = col("residual")
    residual_image = col("image")
    zeros = dict.fromkeys(("risk", "direction", "direction_image"), lit(0.0))
    state = merchants.withColumns(zeros)
    prev_norm, prev_step_size = float("inf"), 1.0
    for _ in range(MAX_SOLVER_STEPS):
        card_means = card_means_fn(state.select("merchant", "residual"))
        spread = card_means.groupBy("merchant").agg(avg("mean").alias("spread"))
        state, metrics = next(workspaces).store_and_measure(
            state.join(spread, "merchant")
            .withColumn("image", residual - damping * col("spread"))
            .drop("spread"),
            norm=F.sum(degree * residual * residual),
            curvature=F.sum(degree * residual * residual_image),
            largest=zeroifnull(F.max(F.abs(residual))),
        )
        if metrics["largest"] / (1 - damping) <= tolerance:
            clamped_risk = least(greatest("risk", lit(0.0)), lit(1.0))
            return state.select("merchant", clamped_risk.alias("risk"))
        norm = metrics["norm"]
        momentum = norm / prev_norm
        step_size = norm / (metrics["curvature"] - momentum * norm / prev_step_size)
        direction = residual + momentum * col("direction")
        direction_image = residual_image + momentum * col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_image,
                "risk": col("risk") + step_size * direction,
                "residual": residual - step_size * direction_image,
            }
        )
        prev_norm, prev_step_size = norm, step_size
    raise RuntimeError(
        f"Risk did not settle to {tolerance} in {MAX_SOLVER_STEPS} steps."
    )
