"""Medallion layer jobs, the full refresh that runs them in order, and reports on the gold table."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from swipelake.functions.times import DAY, start_of_day
from swipelake.operators.layers import card_daily_features, to_silver
from swipelake.operators.reports import (
    NAMED_REPORTS,
    TREND_DAYS,
    latest_daily_totals,
    standard_reports,
)
from swipelake.plans.ingest import ingest_csv
from swipelake.sources.filesystem import Location
from swipelake.sources.tables import (
    Table,
    bronze_table,
    date_range,
    gold_table,
    silver_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Storage paths of the bronze, silver and gold layers."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        return cls(
            *(f"{root.rstrip('/')}/{layer}" for layer in ("bronze", "silver", "gold"))
        )


@dataclass(frozen=True)
class StepReport:
    """Row count and duration of one refresh step; ``rows`` is None if the step failed."""

    step: str
    rows: int | None
    seconds: float

    def __str__(self) -> str:
        outcome = "failed" if self.rows is None else f"wrote {self.rows} rows"
        return f"{self.step}: {outcome} in {self.seconds:.1f} s"


class RefreshFailedError(RuntimeError):
    """Raised when a refresh step fails; ``steps`` holds its report and those of earlier steps."""

    def __init__(self, steps: list[StepReport]):
        super().__init__("; ".join(map(str, steps)))
        self.steps = steps


def build_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> int:
    """Rebuild the date-partitioned silver table from bronze and return its row count."""
    cleaned_df = to_silver(bronze_table(spark, bronze_path).read())
    return silver_table(spark, silver_path).overwrite(cleaned_df)


def close_dates_before(spark: SparkSession, gold_path: str, cutoff: date) -> None:
    """Mark dates before ``cutoff`` as closed, so gold retains them once they expire from silver."""
    (_closed_dates_location(spark, gold_path) / str(cutoff)).touch()


def first_open_date(spark: SparkSession, gold_path: str) -> str:
    """Return the earliest gold date that jobs may modify, or an empty string if none is closed."""
    return max(_closed_dates_location(spark, gold_path).names(), default="")


def is_open_date(spark: SparkSession, gold_path: str) -> Column:
    first_open = first_open_date(spark, gold_path)
    return (
        col("transaction_date") >= date.fromisoformat(first_open)
        if first_open
        else lit(True)
    )


def _closed_dates_location(spark: SparkSession, gold_path: str) -> Location:
    return Location(spark, f"{gold_path.rstrip('/')}.closed-before")


def build_gold(spark: SparkSession, silver_path: str, gold_path: str) -> int:
    """Rebuild the date-partitioned gold table from silver and return the number of rows written.

    Dates closed by retention are left unchanged.
    """
    gold = gold_table(spark, gold_path)
    silver_df = silver_table(spark, silver_path).read()
    if first_open := first_open_date(spark, gold_path):
        features_df = card_daily_features(
            silver_df.filter(is_open_date(spark, gold_path))
        )
        return gold.overwrite_partitions(
            features_df, [d for d in gold.partitions() if d >= first_open]
        )
    return gold.overwrite(card_daily_features(silver_df))


def refresh_silver_dates(
    spark: SparkSession, bronze_path: str, silver_path: str, first: date, last: date
) -> int:
    """Recompute only the silver partitions from ``first`` to ``last``, inclusive.

    Bronze is unpartitioned, so the range is pushed down as a predicate on the stored event time,
    which lets Parquet skip row groups from other days.
    """
    dates = date_range(first, last)
    event_time = col("event_time_utc_ts")
    in_range = (event_time >= start_of_day(first)) & (
        event_time < start_of_day(last) + DAY
    )
    cleaned_df = to_silver(bronze_table(spark, bronze_path).read().filter(in_range))
    return silver_table(spark, silver_path).overwrite_partitions(cleaned_df, dates)


def refresh_gold_dates(
    spark: SparkSession, silver_path: str, gold_path: str, first: date, last: date
) -> int:
    """Recompute gold from ``first`` to ``last``, inclusive, without listing other dates' files.

    Each gold row depends only on its own date, so within the range this matches a full refresh.
    Dates closed by retention are left unchanged.
    """
    first_open = first_open_date(spark, gold_path)
    dates = [day for day in date_range(first, last) if day >= first_open]
    features_df = card_daily_features(
        silver_table(spark, silver_path).read_partitions(dates)
    )
    return gold_table(spark, gold_path).overwrite_partitions(features_df, dates)


def refresh_lake(spark: SparkSession, landing: str, lake: Lake) -> list[StepReport]:
    """Rebuild bronze, silver and gold from the landing directory, stopping at the first failure.

    Each step overwrites its whole table, so rerunning recovers from an interrupted refresh.
    """
    steps: dict[str, Callable[[], int]] = {
        "bronze": lambda: ingest_csv(spark, landing, lake.bronze).rows,
        "silver": lambda: build_silver(spark, lake.bronze, lake.silver),
        "gold": lambda: build_gold(spark, lake.silver, lake.gold),
    }
    reports: list[StepReport] = []
    for name, step in steps.items():
        start_time = time.monotonic()
        try:
            row_count = step()
        except Exception as error:
            reports.append(StepReport(name, None, time.monotonic() - start_time))
            log.error("%s", reports[-1])
            raise RefreshFailedError(reports) from error
        reports.append(StepReport(name, row_count, time.monotonic() - start_time))
        log.info("%s", reports[-1])
    return reports


def report_on_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """Run the five standard reports on gold. The trend report reads only the latest partitions."""
    gold = gold_table(spark, gold_path)
    return standard_reports(gold.read(), _latest_dates(gold))


def run_report(spark: SparkSession, gold_path: str, name: str) -> DataFrame:
    """Run one of :data:`NAMED_REPORTS` on the gold table and return all of the report's columns."""
    gold = gold_table(spark, gold_path)
    report = NAMED_REPORTS[name]
    return report(_latest_dates(gold) if report is latest_daily_totals else gold.read())


def _latest_dates(gold: Table) -> DataFrame:
    return gold.read_partitions(gold.partitions_of(gold.read())[-TREND_DAYS:])
