"""Graph queries linking cards to each other and to confirmed fraud via customers and merchants."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import (
    communities,
    disputes,
    merchant_network,
    rings,
    similarity,
)
from swipelake.queries.inputs import (
    FLAGGED_COUNT_SQL,
    SILVER_CTE,
    load_labelled_rows,
    load_silver_rows,
)
from swipelake.sources.archive import read_feed


def card_customer_rings(spark: SparkSession, archive: str) -> DataFrame:
    """Return each card's ring, its connected component in the card-customer graph."""
    return rings.find_card_rings(load_silver_rows(spark, archive))


CARD_NEIGHBOURS = f"""
links AS (
    SELECT card_id, customer_id, {FLAGGED_COUNT_SQL} AS flagged
    FROM silver WHERE card_id <> '' AND customer_id <> '' GROUP BY ALL
),
neighbours AS (
    SELECT DISTINCT a.card_id, b.card_id AS neighbour FROM links a JOIN links b USING (customer_id)
)"""

CARD_CUSTOMER_RINGS_SQL = f"""
WITH RECURSIVE {SILVER_CTE}, {CARD_NEIGHBOURS},
reach(origin, card_id) AS (
    SELECT card_id, card_id FROM links
    UNION
    SELECT origin, neighbour FROM reach JOIN neighbours USING (card_id)
),
members AS (SELECT card_id, min(origin) AS ring_id FROM reach GROUP BY ALL),
rings AS (
    SELECT ring_id, count(DISTINCT card_id) AS ring_cards,
           count(DISTINCT customer_id) AS ring_customers,
           sum(flagged)::BIGINT AS ring_high_risk_tx_count
    FROM members JOIN links USING (card_id) GROUP BY ALL
)
FROM members JOIN rings USING (ring_id)
"""


def fraud_link_distance(spark: SparkSession, archive: str) -> DataFrame:
    """Count the shared-customer hops from each card to the nearest card with confirmed fraud."""
    fraud_cards = disputes.fraud_cards(read_feed(spark, archive, "chargebacks"))
    return rings.distance_to_fraud(load_silver_rows(spark, archive), fraud_cards)


FRAUD_LINK_DISTANCE_SQL = f"""
WITH RECURSIVE {SILVER_CTE}, {CARD_NEIGHBOURS},
reached(card_id, hops, nearest_fraud_card) USING KEY (card_id) AS (
    SELECT DISTINCT card_id, 0, card_id FROM links
    WHERE card_id IN (SELECT card_id FROM chargebacks WHERE reason = 'FRAUD')
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_fraud_card)
    FROM reached JOIN neighbours USING (card_id)
    WHERE neighbour NOT IN (SELECT card_id FROM recurring.reached) GROUP BY neighbour
)
FROM reached
"""


def fraud_risk_propagation(spark: SparkSession, archive: str) -> DataFrame:
    """Score every card and merchant by propagating risk from cards with confirmed fraud."""
    fraud_cards = disputes.fraud_cards(read_feed(spark, archive, "chargebacks"))
    return merchant_network.propagate_risk(
        load_silver_rows(spark, archive), fraud_cards
    )


def card_merchant_communities(spark: SparkSession, archive: str) -> DataFrame:
    """Assign each card and merchant to a community and rank communities by confirmed fraud."""
    return communities.detect_fraud_communities(load_labelled_rows(spark, archive))


def similar_card_pairs(spark: SparkSession, archive: str) -> DataFrame:
    """Find card pairs with similar merchant sets, a sign that one actor controls both cards."""
    return similarity.find_similar_cards(load_silver_rows(spark, archive))


ALL_SIMILAR_PAIRS_SQL = f"""
WITH {SILVER_CTE},
links AS (
    SELECT *, count(*) OVER (PARTITION BY card_id) AS size
    FROM (SELECT DISTINCT card_id, merchant FROM silver WHERE merchant IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.card_id AS card_a, b.card_id AS card_b, count(*) AS shared_merchants,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM links a JOIN links b ON a.merchant = b.merchant AND a.card_id < b.card_id
GROUP BY a.card_id, b.card_id, a.size, b.size HAVING similarity >= 0.7
"""
