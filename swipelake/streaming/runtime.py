"""Checkpoint, trigger and sink configuration for starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from swipelake.functions.times import format_interval
from swipelake.printing import print_rows
from swipelake.sources.topics import Topic, connector_required
from swipelake.workspace import Workspace

BatchHandler = Callable[[DataFrame, int, Workspace], None]


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger settings of a streaming query.

    Without an ``interval``, the query processes all available data and stops. With ``one_batch``,
    it stops after a single batch: the uncommitted one if there is one, else all available data.
    """

    checkpoint: str
    interval: timedelta | None = None
    one_batch: bool = False

    def writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.one_batch:
            return writer.trigger(once=True)
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=format_interval(self.interval))

    def to_parquet(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append to a Parquet table exactly once, using the file sink's commit log."""
        return self.writer(df).format("parquet").start(path)

    def to_console(self, df: DataFrame) -> StreamingQuery:
        """Print every row of each micro-batch without truncating values."""
        return self.for_each_batch(df, lambda batch, *_: print_rows(batch))

    def to_topic(self, messages: DataFrame, topic: Topic) -> StreamingQuery:
        """Publish each ``msg_value``: exactly once to a directory, at least once to Kafka."""
        writer = self.writer(topic.outgoing(messages)).format(topic.sink_format)
        with connector_required(messages.sparkSession):
            return writer.options(**topic.sink_options()).start()

    def for_each_batch(
        self, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch, its ID and a workspace scoped to the call.

        The last batch may be replayed after a restart. The workspace uses the session that started
        the query, because Spark disables adaptive query execution in a stateful stream's session,
        which also disables skew handling and output file sizing.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with Workspace(df.sparkSession, "batch") as workspace:
                handler(batch, batch_id, workspace)

        return self.writer(df).outputMode(mode).foreachBatch(process_batch).start()
