"""Streaming queries that score the live feed with a trained model and retrain that model."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, StringType

from swipelake.functions.times import from_unix_micros
from swipelake.models.fraud import with_fraud_probability
from swipelake.models.logistic import LogisticModel
from swipelake.models.registry import ModelRegistry
from swipelake.operators.messages import get_valid_messages
from swipelake.schemas import POSITION_SCHEMA, build_schema
from swipelake.streaming.logs import BatchLog
from swipelake.streaming.runtime import StreamRun
from swipelake.workspace import Workspace

log = logging.getLogger(__name__)

SCORE = build_schema(
    *POSITION_SCHEMA, transaction_id=StringType(), fraud_probability=DoubleType()
)
VERSIONED_SCORE = build_schema(*SCORE, model_version=IntegerType())


def start_model_scoring(
    messages: DataFrame, model_path: str, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Append the saved model's fraud probability for each valid message; no shuffle or state."""
    model = LogisticModel.load(messages.sparkSession, model_path)
    scores = with_fraud_probability(get_valid_messages(messages), model)
    return run.to_parquet(scores.select(*SCORE.names), output_path)


def read_scores(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the scores committed by :func:`start_model_scoring`."""
    return spark.read.schema(SCORE).parquet(output_path)


def start_live_model_scoring(
    messages: DataFrame, registry_path: str, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Score each micro-batch with the current live model, so version changes need no restart."""
    registry = ModelRegistry(messages.sparkSession, registry_path)
    sink = BatchLog(
        messages.sparkSession, output_path, VERSIONED_SCORE
    ).create_if_missing()

    def process_batch(batch: DataFrame, batch_id: int, _: Workspace) -> None:
        version = registry.live_version()
        scored = batch.withColumns(
            {
                "fraud_probability": registry.probability(version),
                "model_version": lit(version),
            }
        )
        sink.write(scored, batch_id)

    return run.for_each_batch(get_valid_messages(messages), process_batch)


def read_versioned_scores(
    spark: SparkSession, output_path: str, registry_path: str
) -> DataFrame:
    """Read scores with the holdout AUC of their model version and of the version it replaced."""
    metrics = lit(None).cast("struct<holdout_auc: double, replaced_auc: double>")
    for trial in ModelRegistry(spark, registry_path).trials():
        if trial.promoted:
            trial_aucs = struct(
                lit(trial.auc).alias("holdout_auc"),
                lit(trial.live_auc).alias("replaced_auc"),
            )
            metrics = when(col("model_version") == trial.version, trial_aucs).otherwise(
                metrics
            )
    scores = BatchLog(spark, output_path, VERSIONED_SCORE).read()
    return scores.withColumn("results", metrics).select(*scores.columns, "results.*")


def start_retraining(
    chargebacks: DataFrame,
    read_silver: Callable[[SparkSession], DataFrame],
    registry_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Train and evaluate a challenger model after each micro-batch of chargebacks.

    The trigger interval sets the retraining frequency. The silver table is re-read for every trial.
    """
    spark = chargebacks.sparkSession
    reports = chargebacks.select("transaction_id", "reported_at", "reason")
    label_log = BatchLog(spark, f"{run.checkpoint}/labels", reports.schema)
    registry = ModelRegistry(spark, registry_path)

    def retrain(batch: DataFrame, batch_id: int, _: Workspace) -> None:
        label_log.write(batch, batch_id)
        labels = label_log.read()
        latest_micros = labels.agg(unix_micros(F.max("reported_at"))).first()[0]
        if latest_micros is not None:
            cutoff = from_unix_micros(latest_micros) + timedelta(microseconds=1)
            log.info(
                "%s",
                registry.challenge(batch_id + 1, read_silver(spark), labels, cutoff),
            )

    return run.for_each_batch(reports, retrain)
