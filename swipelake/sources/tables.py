"""Parquet tables with full overwrites, partition overwrites and recoverable rewrites.

Each table assumes a single writer. Existing files are only deleted by Spark's overwrite mode.
"""

import json
import logging
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.types import StructType

from swipelake.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from swipelake.sources.filesystem import (
    UNLIMITED_FILE_AGE_OPTIONS,
    Location,
    ManagedFolder,
)
from swipelake.workspace import observe

log = logging.getLogger(__name__)

# Files in a rewrite's staging directory: the rewrite plan and the staged and committed markers.
_PLAN = "_plan.json"
_STAGED = "_STAGED"
_SETTLED = "_SETTLED"
_HANDOVER_MARKER = "handed-over"

LayoutFn = Callable[[DataFrame], DataFrame]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: int
) -> DataFrame:
    """Stream a Parquet directory or file. Spark only accepts a single file as a glob pattern."""
    if Location(spark, path).is_file():
        path = re.sub(r"(.)$", r"[\1]", path)
    return (
        spark.readStream.schema(schema)
        .options(**UNLIMITED_FILE_AGE_OPTIONS, **options)
        .parquet(path)
    )


def date_range(start_date: date, end_date: date) -> list[str]:
    """Return the date partition values from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The date range ends ({end_date}) before it starts ({start_date})."
        )
    return [
        str(start_date + timedelta(days=n))
        for n in range((end_date - start_date).days + 1)
    ]


class Table:
    """A Parquet table, optionally partitioned by one non-null date or integer column.

    Partitions are identified by their value as a string, such as ``"2024-03-01"``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self._folder = Location(spark, self.path)
        self._rewrites = Location(spark, f"{self.path}.rewrites")

    def create_if_missing(self) -> "Table":
        """Create the table directory so that reads before the first write return no rows."""
        self._folder.make_folder()
        return self

    def open_for_maintenance(self, partitions: Sequence[str] | None = None) -> "Table":
        """Recover any interrupted rewrite and return the table with its files' merged schema.

        Jobs add columns to the standard schemas, and a rewrite must preserve them. If
        ``partitions`` is given, only the files in those partitions are inspected.
        """
        self.recover()
        paths = [self.path] if partitions is None else self._folders_of(partitions)
        try:
            stored_schema = (
                self.spark.read.option("mergeSchema", True).parquet(*paths).schema
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self
        extra_fields = [
            field for field in stored_schema if field.name not in self.schema.names
        ]
        partition_by = next(
            (n.split("=")[0] for n in self._folder.names() if "=" in n), None
        )
        return Table(
            self.spark,
            self.path,
            StructType([*self.schema, *extra_fields]),
            partition_by,
        )

    def read(self) -> DataFrame:
        return self._scan(self.path)

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing the files of any other partition."""
        if not self._folder.exists():
            raise FileNotFoundError(f"There is no table at {self.path}.")
        paths = self._folders_of(partitions)
        return self._scan(*paths) if paths else empty_dataframe(self.spark, self.schema)

    def partitions(self) -> list[str]:
        """List the partitions that have a directory, including empty ones."""
        prefix = f"{self.partition_by}="
        names = self._folder.names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def in_partitions(self, partitions: Sequence[str]) -> Column:
        """Return a partition pruning predicate for any table with the same partition column."""
        return col(self.partition_by).cast("string").isin(list(partitions))

    def bytes_in(self, partition: str) -> int:
        return (self._folder / f"{self.partition_by}={partition}").size()

    def file_totals(self) -> DataFrame:
        """Return the number of data ``files`` and ``bytes`` per partition from the file listing."""
        files_df = self.spark.read.format("binaryFile").load(self.path)
        if self.partition_by not in files_df.columns:
            files_df = files_df.withColumn(self.partition_by, lit(None))
        partition_col = col(self.partition_by).cast(
            self.schema[self.partition_by].dataType
        )
        return files_df.groupBy(partition_col.alias(self.partition_by)).agg(
            count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in ``df``."""
        values_df = df.select(self.partition_by).distinct()
        return sorted(
            row[0] for row in values_df.select(values_df[0].cast("string")).collect()
        )

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the whole table, even partitions absent from ``df``; return the row count."""
        self.recover()
        return self._write(df, "overwrite", "static")["rows"]

    def append(self, df: DataFrame, layout: LayoutFn | None = None) -> int:
        """Append ``df`` and return the row count. Not idempotent: a retry writes duplicates."""
        self.recover()
        return self._write(df, "append", "static", layout)["rows"]

    def overwrite_partitions(self, df: DataFrame, partitions: Sequence[str]) -> int:
        """Overwrite the partitions present in ``df`` and truncate the rest of ``partitions``.

        ``df`` must not be derived from this table, because recovering from an interrupted write
        requires recomputing it. Use :meth:`rewrite` in that case.
        """
        self.recover()
        return self._publish(df, self._present(partitions))

    def empty(self, partitions: Iterable[str]) -> None:
        """Truncate the given partitions by overwriting them with an empty DataFrame."""
        for partition in partitions:
            empty_df = empty_dataframe(self.spark, self.schema).drop(self.partition_by)
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self.partition_by}={partition}"
            )

    def rewrite(
        self,
        df: DataFrame,
        partitions: Sequence[str] | None = (),
        layout: LayoutFn | None = None,
        handed_over: "tuple[DataFrame, Table] | None" = None,
    ) -> None:
        """Overwrite like :meth:`overwrite_partitions`, with data derived from this table.

        An interrupted overwrite would lose the source rows needed for a retry. The new data is
        therefore staged next to the table first, so :meth:`recover` can complete the write. The
        whole table is overwritten if it is unpartitioned or ``partitions`` is None.

        ``handed_over`` is a DataFrame and another table to overwrite with it in the same rewrite,
        so a failure cannot permanently leave moved rows in both tables or in neither.
        """
        staging_dir = ManagedFolder(self._rewrites, "rewrite")
        try:
            self._stage(staging_dir, df, partitions)
            if handed_over:
                moved_df, target_table = handed_over
                target_table._stage(staging_dir / _HANDOVER_MARKER, moved_df, None)
        except Exception:
            staging_dir.remove()
            raise
        (staging_dir / _STAGED).touch()
        self._publish_staged(staging_dir, layout)
        staging_dir.remove()

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by ``keys``, which must include the partition column."""
        self.recover()
        if affected_partitions := self.partitions_of(df):
            unchanged_df = self.read_partitions(affected_partitions).join(
                df, list(keys), "left_anti"
            )
            self.rewrite(
                unchanged_df.unionByName(df, allowMissingColumns=True),
                affected_partitions,
            )

    def delete(
        self, keys_df: DataFrame, partitions: Sequence[str] | None = None
    ) -> None:
        """Delete the rows matching ``keys_df``, rewriting only the affected partitions.

        Pass the affected ``partitions``, if known, to skip the scan that finds them.
        """
        self.recover()
        if self.partition_by is None:
            self.rewrite(self.read().join(keys_df, keys_df.columns, "left_anti"))
            return
        if partitions is None:
            partitions = self.partitions_of(
                self.read().join(keys_df, keys_df.columns, "left_semi")
            )
        if partitions:
            remaining_df = self.read_partitions(partitions).join(
                keys_df, keys_df.columns, "left_anti"
            )
            self.rewrite(remaining_df, partitions)

    def recover(self) -> None:
        """Complete any interrupted rewrite. Call this before reading data for a new rewrite."""
        for name in self._rewrites.names():
            staging_dir = self._rewrites / name
            if (staging_dir / _STAGED).exists() and not (
                staging_dir / _SETTLED
            ).exists():
                self._publish_staged(staging_dir)
                log.warning(
                    "Finished an interrupted rewrite; %s may now be removed.",
                    staging_dir.path,
                )

    def leftover_copies(self) -> list[str]:
        """List the staged data paths left by interrupted rewrites, which need manual cleanup."""
        staging_dirs = [self._rewrites / name for name in self._rewrites.names()]
        data_dirs = [
            parent / "rows"
            for root in staging_dirs
            for parent in (root, root / _HANDOVER_MARKER)
        ]
        return [data_dir.path for data_dir in data_dirs if data_dir.exists()]

    def abandoned_writes(self) -> list[str]:
        """List the temporary directories left by killed writes. Scans ignore their contents."""
        temp_prefixes = (".spark-staging-", "_temporary")
        return [
            f"{self.path}/{name}"
            for name in self._folder.names()
            if name.startswith(temp_prefixes)
        ]

    def _present(self, partitions: Iterable[str]) -> list[str]:
        return sorted(set(partitions).intersection(self.partitions()))

    def _folders_of(self, partitions: Iterable[str]) -> list[str]:
        return [
            f"{self.path}/{self.partition_by}={value}"
            for value in self._present(partitions)
        ]

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _stage(
        self, staging_dir: Location, df: DataFrame, partitions: Sequence[str] | None
    ) -> None:
        df.select(*self.schema.names).write.parquet((staging_dir / "rows").path)
        plan = {
            "path": self._folder.qualified_path(),
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "partitions": None if partitions is None else list(partitions),
        }
        (staging_dir / _PLAN).write_text(json.dumps(plan))

    def _publish_staged(
        self, staging_dir: Location, layout: LayoutFn | None = None
    ) -> None:
        def publish(
            source_dir: Location, path: str | None, layout: LayoutFn | None
        ) -> None:
            plan = json.loads((source_dir / _PLAN).read_text())
            schema = StructType.fromJson(plan["schema"])
            staged_df = self.spark.read.schema(schema).parquet(
                (source_dir / "rows").path
            )
            target_table = Table(
                self.spark, path or plan["path"], schema, plan["partition_by"]
            )
            target_table._publish(staged_df, plan["partitions"], layout)

        if (staging_dir / _HANDOVER_MARKER).exists():
            publish(staging_dir / _HANDOVER_MARKER, None, None)
        publish(staging_dir, self.path, layout)
        (staging_dir / _SETTLED).touch()

    def _publish(
        self,
        df: DataFrame,
        partitions: Sequence[str] | None,
        layout: LayoutFn | None = None,
    ) -> int:
        overwrite_mode = "static" if partitions is None else "dynamic"
        metrics = self._write(df, "overwrite", overwrite_mode, layout)
        self.empty(set(partitions or ()).difference(metrics.get("partitions", ())))
        return metrics["rows"]

    def _write(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str,
        layout: LayoutFn | None = None,
    ) -> dict:
        df = (layout or self._balanced)(df.select(*self.schema.names))
        metrics = {"rows": count("*")}
        if self.partition_by and overwrite_mode == "dynamic":
            metrics["partitions"] = collect_set(self.partition_by).cast("array<string>")
        df, observation = observe(df, **metrics)
        writer = df.write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self.path, partitionBy=self.partition_by)
        return observation.get

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df


def bronze_table(
    spark: SparkSession, path: str, schema: StructType = BRONZE_SCHEMA
) -> Table:
    return Table(spark, path, schema)


def silver_table(
    spark: SparkSession, path: str, schema: StructType = SILVER_SCHEMA
) -> Table:
    return Table(spark, path, schema, "transaction_date")


def gold_table(
    spark: SparkSession, path: str, schema: StructType = GOLD_SCHEMA
) -> Table:
    return Table(spark, path, schema, "transaction_date")
