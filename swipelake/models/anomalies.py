"""Unsupervised anomaly detection for card-days using Mahalanobis distance."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_samp,
    lit,
    log,
    when,
    zeroifnull,
)

from swipelake.schemas import CARD_DAY_KEYS

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.467

# Principal components with a variance below either threshold are dropped as floating-point noise.
MIN_RELATIVE_VARIANCE = 1e-12
MIN_VARIANCE = 1e-24


def score_card_days(gold: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score card-days by squared Mahalanobis distance and flag those above ``threshold``.

    Counts and amounts are log-transformed, which makes the score independent of the currency
    unit. Means and covariances are computed in one pass; the score is then a row-wise expression.
    Rows with an infinite total get an infinite score and are excluded from those statistics.
    """
    features = [
        *map(log, ("tx_count", "total_amount", "max_amount")),
        col("high_risk_ratio"),
    ]
    is_finite = col("total_amount") < np.inf
    finite_days = gold.filter(is_finite)
    stats = finite_days.agg(
        array(*(zeroifnull(avg(x)) for x in features)).alias("means"),
        array(
            *(zeroifnull(covar_samp(x, y)) for x in features for y in features)
        ).alias("spread"),
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(stats.spread, (len(features), len(features)))
    )
    has_variance = eigenvalues > max(
        MIN_VARIANCE, MIN_RELATIVE_VARIANCE * eigenvalues.max()
    )
    whitening = (
        eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])
    ).T.tolist()

    centred = [x - mean for x, mean in zip(features, stats.means)]
    whitened = (
        sum(weight * x for weight, x in zip(axis, centred)) for axis in whitening
    )
    squared_distance = sum((component * component for component in whitened), lit(0.0))
    score = when(is_finite, squared_distance).otherwise(np.inf)
    return gold.select(*CARD_DAY_KEYS, score.alias("anomaly_score")).withColumn(
        "is_anomaly", col("anomaly_score") > threshold
    )
