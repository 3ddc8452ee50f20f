"""Card segmentation using k-means clustering on usage features.

K-means often converges to a poor local optimum, so it needs many restarts. Running them on all
cards would take hundreds of passes, so they run on a grid summary of the data instead. The best
centroids are then refined on the full dataset, which usually takes two or three passes.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    log,
    rint,
    stddev_pop,
    struct,
    zeroifnull,
)

from swipelake.functions import risk
from swipelake.functions.cleaning import finite_or_null
from swipelake.workspace import Workspace

AXES = ["count_axis", "amount_axis", "online_axis", "foreign_axis"]

# A standard deviation this small is floating-point noise in a constant feature.
MIN_DEVIATION = 1e-12

# Grid cells get wider farther from the mean. With 17 per axis there are at most 83,521 cells.
CELLS_PER_DEVIATION = 3
OUTERMOST_CELL = 8

STARTS = 40
STEPS_PER_START = 20
MAX_PASSES = 100
MAX_MISPLACED_SHARE = 0.01


def segment_cards(silver: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each card's usage metrics and its zero-based ``segment``.

    Count and mean amount are log-transformed, and all four features are standardised so that none
    of them dominates. An infinite mean amount is imputed with the feature mean for clustering.
    """
    usage = silver.groupBy("card_id").agg(
        count("*").alias("tx_count"),
        avg("amount").alias("avg_amount"),
        avg(risk.indicator(risk.is_online())).alias("online_share"),
        avg(risk.indicator(risk.is_foreign())).alias("foreign_share"),
    )
    shares = [col("online_share"), col("foreign_share")]
    features = [log("tx_count"), log(finite_or_null("avg_amount")), *shares]
    cards, stats = Workspace(silver.sparkSession, "segments").store_and_measure(
        usage,
        cards=count("*"),
        means=array(*map(avg, features)),
        deviations=array(*(zeroifnull(stddev_pop(feature)) for feature in features)),
    )
    if not stats["cards"]:
        return cards.withColumn("segment", lit(0))

    standardised = [
        zeroifnull((feature - mean) / stddev) if stddev > MIN_DEVIATION else lit(0.0)
        for feature, mean, stddev in zip(features, stats["means"], stats["deviations"])
    ]
    points = cards.withColumns(dict(zip(AXES, standardised)))
    centroids = _refine_centroids(
        points, _init_centroids(points, num_segments), num_segments
    )
    return points.select(
        *cards.columns, _nearest_centroid(centroids)["segment"].alias("segment")
    )


def _init_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Return the best centroids from multiple weighted k-means++ runs on the grid cells."""
    cell_indices = [
        least(
            greatest(rint(asinh(axis) * CELLS_PER_DEVIATION), lit(-OUTERMOST_CELL)),
            lit(OUTERMOST_CELL),
        )
        for axis in AXES
    ]
    cell_stats = points.groupBy(*cell_indices).agg(count("*"), *map(avg, AXES))
    grid = np.array(sorted(cell_stats.collect()))
    weights = grid[:, len(AXES)]
    means = grid[:, len(AXES) + 1 :]
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((means[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, len(AXES)))
        sampling_weights = weights
        while len(centroids) < num_segments and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(STEPS_PER_START):
            assignments = squared_distances(centroids).argmin(axis=1)
            member_weights = (assignments == np.unique(assignments)[:, None]) * weights
            centroids = (
                member_weights @ means / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    runs = [run_kmeans() for _ in range(STARTS)]
    return sorted(
        min(
            runs,
            key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
        ).tolist()
    )


def _refine_centroids(
    points: DataFrame, centroids: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all cards until at most ``MAX_MISPLACED_SHARE`` are reassigned."""
    prev_centroids = centroids
    for _ in range(MAX_PASSES):
        clusters = (
            points.select(*AXES, inline(array(_nearest_centroid(centroids))))
            .groupBy("segment")
            .agg(
                count("*").alias("cards"),
                count_if(
                    col("segment") != _nearest_centroid(prev_centroids)["segment"]
                ).alias("moved"),
                array(*map(avg, AXES)).alias("mean"),
                F.max(array("distance", *AXES)).alias("farthest"),
            )
            .collect()
        )
        means = [cluster.mean for cluster in sorted(clusters)]
        squared_distance, *farthest_point = max(
            cluster.farthest for cluster in clusters
        )
        if len(clusters) < num_segments and squared_distance > MIN_DEVIATION**2:
            prev_centroids = centroids = [*means, farthest_point]
            continue
        reassigned_share = sum(cluster.moved for cluster in clusters) / sum(
            cluster.cards for cluster in clusters
        )
        if prev_centroids is not centroids and reassigned_share <= MAX_MISPLACED_SHARE:
            return prev_centroids
        prev_centroids, centroids = centroids, means
    raise RuntimeError(f"The segments did not settle in {MAX_PASSES} passes.")


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct with the nearest centroid's squared ``distance`` and ``segment``."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        deltas = [col(axis) - value for axis, value in zip(AXES, centroid)]
        squared_distance = sum(delta * delta for delta in deltas)
        candidates.append(
            struct(squared_distance.alias("distance"), lit(segment).alias("segment"))
        )
    return array_min(array(*candidates))
