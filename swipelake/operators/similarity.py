"""Find cards with similar merchant sets using MinHash LSH with exact verification."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from swipelake.operators.common import set_fingerprint_aggs, union_by_name
from swipelake.operators.merchant_network import build_card_merchant_edges
from swipelake.operators.skew import skew_safe_join
from swipelake.workspace import Workspace

log = logging.getLogger(__name__)

MISS_PROBABILITY = 0.002
HASHES_PER_BAND = 6
ROWS_PER_TILE = 1000

# Merchant set summary: its size and a 128-bit XOR mask in which each merchant flips one bit.
_OUTLINE = ["size", "mask_0", "mask_1"]


def find_similar_cards(
    silver: DataFrame,
    min_similarity: float = 0.7,
    min_merchants: int = 10,
    hashes_per_band: int = HASHES_PER_BAND,
) -> DataFrame:
    """Return card pairs whose merchant sets have a Jaccard similarity of at least ``min_similarity``.

    Cards with identical sets are deduplicated into one profile and are always reported. Distinct
    profiles are compared only if a band of their MinHash signatures matches. The false negative
    rate is ``MISS_PROBABILITY`` at the threshold and much lower for more similar pairs.

    Each extra hash per band makes bucket collisions between unrelated cards about five times less
    likely, but requires more bands. The default suits about a million cards; add one hash for each
    fivefold increase.
    """
    if not 0 < min_similarity < 1:
        raise ValueError("The similarity threshold must lie strictly between 0 and 1.")
    workspace = Workspace(silver.sparkSession, "similarity")
    edges = workspace.store(build_card_merchant_edges(silver))
    card_profiles = workspace.store(_build_card_profiles(edges, min_merchants))
    distinct_profiles = card_profiles.filter(col("card_id") == col("profile"))
    profile_edges = edges.join(distinct_profiles, "card_id").drop("card_id")

    num_bands = required_band_count(hashes_per_band, min_similarity)
    log.info(
        "Signing merchant sets with %d bands of %d hashes.", num_bands, hashes_per_band
    )
    buckets = workspace.store(
        _build_lsh_buckets(profile_edges, num_bands, hashes_per_band)
    )
    similar_pairs = _verify_candidates(
        _find_candidate_pairs(buckets, min_similarity), edges, min_similarity
    )
    identical_pairs = distinct_profiles.select(
        col("profile").alias("profile_a"),
        col("profile").alias("profile_b"),
        col("size").alias("shared_merchants"),
        lit(1.0).alias("similarity"),
    )
    return _expand_to_card_pairs(
        workspace.store(union_by_name([similar_pairs, identical_pairs])), card_profiles
    )


def required_band_count(hashes_per_band: int, min_similarity: float) -> int:
    """Return the band count for a false negative rate of ``MISS_PROBABILITY`` at the threshold."""
    return math.ceil(
        math.log(MISS_PROBABILITY) / math.log1p(-(min_similarity**hashes_per_band))
    )


def _build_card_profiles(edges: DataFrame, min_merchants: int) -> DataFrame:
    """Return each card's merchant set summary and ``profile``, the lowest card ID with that set.

    Sets are identified by an order-independent 128-bit fingerprint, so they never need to be
    collected in a single task.
    """

    def build_mask(mask_index: int) -> Column:
        bit_index = pmod(F.hash(lit(mask_index), "merchant"), lit(64))
        bit_value = call_function("shiftleft", lit(1).cast("long"), bit_index)
        in_mask = pmod(F.hash("merchant"), lit(2)) == mask_index
        return bit_xor(when(in_mask, bit_value).otherwise(0)).alias(
            f"mask_{mask_index}"
        )

    fingerprint_cols = ["size", "print_0", "print_1"]
    cards = (
        edges.groupBy("card_id")
        .agg(
            count("*").alias("size"),
            *set_fingerprint_aggs("merchant"),
            build_mask(0),
            build_mask(1),
        )
        .filter(col("size") >= min_merchants)
    )
    profile_ids = cards.groupBy(*fingerprint_cols).agg(
        F.min("card_id").alias("profile")
    )
    return skew_safe_join(cards, profile_ids, fingerprint_cols).select(
        "card_id", "profile", *_OUTLINE
    )


def _build_lsh_buckets(
    profile_edges: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Compute one LSH ``bucket`` per profile and MinHash signature band.

    Edges are repartitioned by profile and tile before being exploded by band, so each task can
    partially aggregate a profile's edges to one row per band before the next shuffle.
    """
    tile = pmod("token", ceil(col("size") / ROWS_PER_TILE))
    minhashes = [
        F.min(xxhash64("token", "band", lit(i))) for i in range(hashes_per_band)
    ]
    return (
        profile_edges.select("profile", *_OUTLINE, xxhash64("merchant").alias("token"))
        .repartition("profile", tile)
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("profile", *_OUTLINE, "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )


def _find_candidate_pairs(buckets: DataFrame, min_similarity: float) -> DataFrame:
    """Return profile pairs that share a bucket and whose Jaccard upper bound meets the threshold.

    The symmetric difference of two sets is at least as large as both their size difference and the
    Hamming distance between their masks. This bound adds no false negatives and filters out nearly
    all random collisions within the join itself.
    """
    shared_buckets = buckets.groupBy("bucket").count().filter(col("count") > 1)
    colliding_profiles = skew_safe_join(buckets, shared_buckets, "bucket")
    left, right = (
        colliding_profiles.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("profile", *_OUTLINE)}
        )
        for side in "ab"
    )
    hamming_distance = sum(
        bit_count(col(f"mask_{i}_a").bitwiseXOR(col(f"mask_{i}_b"))) for i in (0, 1)
    )
    min_diff_size = greatest(hamming_distance, F.abs(col("size_a") - col("size_b")))
    total_size = col("size_a") + col("size_b")
    return (
        _tiled_join(left, right, ["bucket", "count"], "profile_b")
        .filter(
            (total_size - min_diff_size) / (total_size + min_diff_size)
            >= min_similarity
        )
        .filter(col("profile_a") < col("profile_b"))
        .select("profile_a", "size_a", "profile_b", "size_b")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, edges: DataFrame, min_similarity: float
) -> DataFrame:
    """Compute the exact overlap and Jaccard similarity, keeping pairs that meet the threshold."""
    overlap = col("shared_merchants")
    return (
        candidates.join(edges.toDF("profile_a", "merchant"), "profile_a")
        .join(
            edges.toDF("profile_b", "merchant"), ["profile_b", "merchant"], "left_semi"
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared_merchants"))
        .withColumn("similarity", overlap / (col("size_a") + col("size_b") - overlap))
        .filter(col("similarity") >= min_similarity)
        .drop("size_a", "size_b")
    )


def _expand_to_card_pairs(
    profile_pairs: DataFrame, card_profiles: DataFrame
) -> DataFrame:
    """Expand matching profile pairs into the corresponding card pairs."""
    cards = card_profiles.select("profile", "card_id")
    card_counts = cards.groupBy(col("profile").alias("profile_b")).count()
    left = skew_safe_join(
        profile_pairs.join(cards.toDF("profile_a", "one"), "profile_a"),
        card_counts,
        "profile_b",
    )
    right = skew_safe_join(cards.toDF("profile_b", "other"), card_counts, "profile_b")
    return (
        _tiled_join(left, right, ["profile_b", "count"], "other")
        .filter((col("profile_a") != col("profile_b")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("card_a"),
            greatest("one", "other").alias("card_b"),
            "shared_merchants",
            "similarity",
        )
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], right_id_col: str
) -> DataFrame:
    """Run a salted many-to-many join with about ``ROWS_PER_TILE`` right rows at most per salted key.

    Both sides must have a ``count`` column holding the number of right rows for the join key.
    """
    num_tiles = ceil(col("count") / ROWS_PER_TILE)
    replicated_left = left.withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
    salted_right = right.withColumn("tile", pmod(xxhash64(right_id_col), num_tiles))
    return replicated_left.join(salted_right, [*join_keys, "tile"])
