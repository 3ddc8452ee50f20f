"""SparkSession defaults tuned for these jobs. No job requires these settings."""

from pyspark.sql import SparkSession

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings allow generated code to be reused across iterations and micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Listing a few months of date partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default INT96 timestamps have no statistics, which prevents data skipping on time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "swipelake",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set at submit time."""
    builder = SparkSession.builder.appName(name).config(
        map=SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
