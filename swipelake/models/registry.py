"""Registry of transaction model versions, with champion/challenger promotion."""

import json
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros

from swipelake.functions.risk import FRAUD_RATE
from swipelake.functions.times import DAY, from_unix_micros
from swipelake.models.fraud import (
    clamp_score,
    label_as_of,
    train_transaction_model,
    transaction_features,
)
from swipelake.models.logistic import LogisticModel, area_under_roc
from swipelake.sources.filesystem import Location
from swipelake.workspace import Workspace

# Version 0 is the upstream rule-based score, which is live until a model outperforms it. To use it
# as a probability, it is scaled so that a score of 0.5 maps to the rule's assumed fraud rate.
RULE_VERSION = 0

_MODEL = "model.json"
_TRIAL = "trial.json"
_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class ChallengerEvaluation:
    """Holdout results for a challenger and the live version; AUCs are None if not evaluable."""

    version: int
    training_rows: int
    holdout_rows: int
    holdout_frauds: int
    auc: float | None
    live_version: int
    live_auc: float | None
    promoted: bool


class ModelRegistry:
    """File-based registry with one directory per version, committed by a completion marker."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Location(spark, path)

    def trials(self) -> list[ChallengerEvaluation]:
        """Return all completed evaluations, oldest version first."""
        version_dirs = [self._folder / name for name in self._folder.names()]
        completed_dirs = [
            directory for directory in version_dirs if (directory / _COMPLETE).exists()
        ]
        evaluations = [
            ChallengerEvaluation(**json.loads((directory / _TRIAL).read_text()))
            for directory in completed_dirs
        ]
        return sorted(evaluations, key=lambda evaluation: evaluation.version)

    def live_version(self) -> int:
        """Return the latest promoted version, or ``RULE_VERSION`` if there is none."""
        promoted_versions = [
            evaluation.version for evaluation in self.trials() if evaluation.promoted
        ]
        return max(promoted_versions, default=RULE_VERSION)

    def probability(self, version: int) -> Column:
        """Return the given version's fraud probability expression for silver rows."""
        if version == RULE_VERSION:
            return clamp_score() * 2 * FRAUD_RATE
        model = LogisticModel.load(
            self.spark, (self._folder / str(version) / _MODEL).path
        )
        return model.probability(transaction_features())

    def challenge(
        self,
        version: int,
        silver: DataFrame,
        chargebacks: DataFrame,
        cutoff: datetime,
        holdout_period: timedelta = 10 * DAY,
        min_frauds: int = 10,
        min_auc_gain: float = 0.001,
    ) -> ChallengerEvaluation:
        """Train a challenger on data as of ``cutoff`` and promote it if it beats the live AUC.

        Both versions are evaluated on a holdout of the latest events, which neither was trained on.
        If the holdout has too few frauds, the live version is kept. Idempotent per ``version``.
        """
        if existing := [
            evaluation for evaluation in self.trials() if evaluation.version == version
        ]:
            return existing[0]
        labelled_df = label_as_of(silver, chargebacks, cutoff)
        event_time = col("event_time_utc_ts")
        latest_micros = (
            silver.filter(event_time < cutoff)
            .agg(unix_micros(F.max(event_time)))
            .first()[0]
        )
        is_holdout = (
            event_time
            >= (cutoff if latest_micros is None else from_unix_micros(latest_micros))
            - holdout_period
        )
        model = train_transaction_model(labelled_df.filter(~is_holdout))
        live_version = self.live_version()

        auc = live_auc = None
        with Workspace(self.spark, "trial") as workspace:
            scored_df, counts = workspace.store_and_measure(
                labelled_df.filter(is_holdout).select(
                    "is_fraud",
                    model.probability(transaction_features()).alias("new"),
                    self.probability(live_version).alias("live"),
                ),
                rows=count("*"),
                frauds=count_if("is_fraud"),
            )
            if min_frauds <= counts["frauds"] < counts["rows"]:
                auc, live_auc = (
                    area_under_roc(scored_df, col(name)) for name in ("new", "live")
                )
        promoted = auc is not None and auc >= live_auc + min_auc_gain
        evaluation = ChallengerEvaluation(
            version,
            model.rows,
            counts["rows"],
            counts["frauds"],
            auc,
            live_version,
            live_auc,
            promoted,
        )

        version_dir = self._folder / str(version)
        model.save(self.spark, (version_dir / _MODEL).path)
        (version_dir / _TRIAL).write_text(json.dumps(asdict(evaluation)))
        (version_dir / _COMPLETE).touch()
        return evaluation
