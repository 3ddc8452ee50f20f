"""Working storage for intermediate results, in the shared folder ``spark.checkpoint.dir``.

Intermediates are written as Parquet tables. They outlive the loss of any executor, they cut the
lineage of iterative jobs, and they tell the optimizer their true size, so that it broadcasts them
only while they are small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import cycle

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from swipelake.sources.filesystem import Location, ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
    )


class Workspace:
    """A temporary directory for intermediate tables.

    When used as a context manager, it is deleted on exit. Otherwise it is kept until the
    application ends, because DataFrames returned to the caller read from it lazily.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self._label = label
        self._folder: ManagedFolder | None = None
        self._stored = 0

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.clear()

    def clear(self) -> None:
        """Delete all stored tables. The workspace can be reused afterwards."""
        if self._folder:
            self._folder.remove()
            self._folder = None

    def path(self, name: str) -> str:
        """Return a path inside the workspace, creating the workspace directory on first use."""
        if self._folder is None:
            shared_dir = Location(self.spark, get_shared_dir(self.spark))
            self._folder = ManagedFolder(shared_dir, f"swipelake-{self._label}")
            self._folder.remove_at_exit()
        return f"{self._folder.path}/{name}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows in the shared directory and return a DataFrame that reads them."""
        self._stored += 1
        path = self.path(f"step-{self._stored}")
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def store_and_measure(
        self, rows: DataFrame, /, **measures: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize the rows and compute aggregate metrics in the same pass."""
        observed_df, observation = observe(rows, **measures)
        return self.store(observed_df), observation.get

    def store_and_count(self, rows: DataFrame) -> tuple[DataFrame, int]:
        stored_df, metrics = self.store_and_measure(rows, rows=count("*"))
        return stored_df, metrics["rows"]


@contextmanager
def step_workspaces(spark: SparkSession, label: str) -> Iterator[Iterator[Workspace]]:
    """Provide an empty workspace per iteration, retaining only the previous iteration's tables."""

    def rotate_workspaces(*workspaces: Workspace) -> Iterator[Workspace]:
        for workspace in cycle(workspaces):
            workspace.clear()
            yield workspace

    with Workspace(spark, label) as first, Workspace(spark, label) as second:
        yield rotate_workspaces(first, second)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes.

    Otherwise they remain until the next garbage collection and accumulate across iterations.
    """
    original_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, original_value)


def observe(rows: DataFrame, /, **measures: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be computed by the next action, avoiding a second scan."""
    observation = Observation()
    metric_cols = [expr.alias(name) for name, expr in measures.items()]
    return rows.observe(observation, *metric_cols), observation
