"""Logistic regression on named features, trained with MLlib and scored as a column expression."""

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from swipelake.sources.filesystem import Location
from swipelake.workspace import Workspace

MAX_ITERATIONS = 500

FeatureColumns = Mapping[str, Column]


@dataclass(frozen=True)
class LogisticModel:
    """Fitted weights by feature name, with the training set's row and fraud counts."""

    intercept: float
    weights: dict[str, float]
    rows: int
    frauds: int

    def probability(self, features: FeatureColumns) -> Column:
        """Return the fraud probability as an expression usable in both batch and streaming."""
        contributions = (
            weight * features[name].cast("double")
            for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(contributions, lit(self.intercept))))

    def reasons(self, features: FeatureColumns, count: int) -> Column:
        """Return up to ``count`` feature names with a positive contribution, largest first."""
        if not self.weights:
            return array().cast("array<string>")
        contributions = [
            struct(
                (weight * features[name].cast("double")).alias("points"),
                lit(name).alias("of"),
            )
            for name, weight in self.weights.items()
        ]
        positive_contributions = F.filter(
            array(*contributions), lambda x: x["points"] > 0
        )
        return F.slice(sort_array(positive_contributions, asc=False), 1, count)["of"]

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).write_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        return cls(**json.loads(Location(spark, path).read_text()))


def fit_logistic(
    labelled_df: DataFrame,
    features: FeatureColumns,
    penalty: float,
    tolerance: float = 1e-5,
) -> LogisticModel:
    """Fit ``is_fraud`` by minimising mean log loss plus ``penalty / 2`` times the squared weights.

    Rows with the same features and label are aggregated into one weighted example, so with binned
    features the optimizer iterates over a few hundred examples regardless of input size. If only
    one class is present, the result is an intercept-only model with a smoothed base rate.
    """
    examples = labelled_df.groupBy(
        col("is_fraud").cast("double").alias("label"),
        *(feature.cast("double").alias(name) for name, feature in features.items()),
    ).count()
    with Workspace(labelled_df.sparkSession, "training") as workspace:
        examples, counts = workspace.store_and_measure(
            examples,
            rows=zeroifnull(F.sum("count")),
            frauds=zeroifnull(F.sum(when(col("label") == 1, col("count")))),
        )
        row_count = counts["rows"]
        fraud_count = counts["frauds"]
        if fraud_count in (0, row_count):
            return LogisticModel(
                math.log((fraud_count + 0.5) / (row_count - fraud_count + 0.5)),
                {},
                row_count,
                fraud_count,
            )
        lr_model = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=penalty,
            standardization=False,
            tol=tolerance,
            maxIter=MAX_ITERATIONS,
        ).fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                examples
            )
        )
    if lr_model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The weights did not settle in {MAX_ITERATIONS} iterations."
        )
    weights = dict(zip(features, lr_model.coefficients.toArray().tolist()))
    return LogisticModel(lr_model.intercept, weights, row_count, fraud_count)


def area_under_roc(labelled_df: DataFrame, score: Column) -> float:
    """Compute the ROC AUC of ``score`` against ``is_fraud``: 0.5 is random and 1 is perfect."""
    examples = labelled_df.groupBy(
        score.cast("double").alias("score"),
        col("is_fraud").cast("double").alias("label"),
    ).count()
    return BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count", numBins=0
    ).evaluate(examples)
