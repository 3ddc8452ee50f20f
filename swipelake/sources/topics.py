"""Message topics backed by a Kafka broker or a directory of Parquet files.

Both return rows matching :data:`swipelake.schemas.MESSAGE_SCHEMA` and accept rows with a binary
``msg_value``, so jobs are independent of the backend.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum
from typing import ClassVar, Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from swipelake.schemas import MESSAGE_SCHEMA
from swipelake.sources.filesystem import Location
from swipelake.sources.tables import stream_parquet
from swipelake.workspace import observe

DEFAULT_TOPIC = "transactions"


class StartAt(StrEnum):
    """Where a consumer starts on its first run. Later runs resume from the checkpoint."""

    EARLIEST = "earliest"
    LATEST = "latest"


class ConnectorMissingError(RuntimeError):
    """Raised when a job uses Kafka but Spark was started without the Kafka connector."""


@contextmanager
def connector_required(spark: SparkSession) -> Iterator[None]:
    """Replace Spark's missing ``kafka`` source error with one that names the required package."""
    try:
        yield
    except AnalysisException as error:
        if "Failed to find data source: kafka" not in str(error):
            raise
        package = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{spark.version}"
        raise ConnectorMissingError(
            f"Spark's Kafka connector is missing. Add it with: spark-submit --packages {package}"
        ) from None


class Topic(Protocol):
    sink_format: ClassVar[str]
    skips_backlog: ClassVar[bool]
    """Whether :meth:`stream` natively supports ``StartAt.LATEST``."""

    def stream(
        self, spark: SparkSession, starting_offsets: StartAt = StartAt.EARLIEST
    ) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""

    def outgoing(self, messages_df: DataFrame) -> DataFrame:
        """Convert rows with a ``msg_value`` to the schema expected by the topic's sink."""

    def sink_options(self) -> dict[str, str]:
        """Return the options for a batch or streaming write to the topic."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Spark's Kafka connector must be on the classpath.

    ``max_messages_per_task`` splits a partition with a large backlog across several tasks.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    max_messages_per_batch: int | None = None
    max_messages_per_task: int = 500_000

    sink_format: ClassVar[str] = "kafka"
    skips_backlog: ClassVar[bool] = True

    def stream(
        self, spark: SparkSession, starting_offsets: StartAt = StartAt.EARLIEST
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.source_options(starting_offsets)
        )
        with connector_required(spark):
            return self.incoming(reader.load())

    def source_options(self, starting_offsets: StartAt) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": StartAt(starting_offsets).value,
            "maxRecordsPerPartition": str(self.max_messages_per_task),
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options

    @staticmethod
    def incoming(records_df: DataFrame) -> DataFrame:
        """Map Kafka source records to the message schema."""
        return records_df.select(
            col("partition").cast("long").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            col("topic").alias("msg_topic"),
            col("timestamp").alias("msg_time"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )

    def outgoing(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.select(col("msg_value").alias("value"))

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, used as a broker archive or to pass messages between jobs.

    Archived messages keep their broker partition and offset. For messages published directly to
    the directory, each file acts as a partition and the row index as the offset.
    """

    path: str
    name: str = DEFAULT_TOPIC
    max_files_per_batch: int | None = None

    sink_format: ClassVar[str] = "parquet"
    skips_backlog: ClassVar[bool] = False

    def create(self, spark: SparkSession) -> "FolderTopic":
        Location(spark, self.path).make_folder()
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return self._positioned(spark.read.schema(MESSAGE_SCHEMA).parquet(self.path))

    def stream(
        self, spark: SparkSession, starting_offsets: StartAt = StartAt.EARLIEST
    ) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": self.max_files_per_batch}
            if self.max_files_per_batch
            else {}
        )
        return self._positioned(
            stream_parquet(spark, self.path, MESSAGE_SCHEMA, **options)
        )

    def restore(self, messages_df: DataFrame) -> None:
        """Append archived messages, preserving their broker partitions, offsets and timestamps."""
        messages_df.select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(
            self.path
        )

    def outgoing(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.select(
            lit(self.name).alias("msg_topic"),
            current_timestamp().alias("msg_time"),
            "msg_value",
        )

    def sink_options(self) -> dict[str, str]:
        return {"path": self.path}

    @staticmethod
    def _positioned(messages_df: DataFrame) -> DataFrame:
        file_name_hash = shiftrightunsigned(xxhash64("_metadata.file_name"), 1)
        return messages_df.withColumns(
            {
                "msg_partition": coalesce("msg_partition", file_name_hash),
                "msg_offset": coalesce("msg_offset", "_metadata.row_index"),
            }
        )


def open_topic(
    address: str, name: str = DEFAULT_TOPIC, max_batch_size: int | None = None
) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port...]``, otherwise a folder topic.

    ``max_batch_size`` limits the messages (Kafka) or files (folder) read per micro-batch.
    """
    if address.startswith("kafka://"):
        return KafkaTopic(address.removeprefix("kafka://"), name, max_batch_size)
    return FolderTopic(address, name, max_batch_size)


def send_messages(messages_df: DataFrame, topic: Topic) -> int:
    """Publish messages in parallel from the executors and return the count. Raise on failure."""
    output_df, observation = observe(topic.outgoing(messages_df), sent=count("*"))
    with connector_required(messages_df.sparkSession):
        output_df.write.format(topic.sink_format).mode("append").options(
            **topic.sink_options()
        ).save()
    return observation.get["sent"]
