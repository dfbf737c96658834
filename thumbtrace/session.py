"""Spark session setup and tuning for these jobs. None of the settings affect results."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These can only be set when a session starts.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # A micro-batch generates more classes than the default codegen cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless already set in the cluster configuration.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sizes shuffle partitions and splits skewed partitions in joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # High enough to broadcast the ids of a micro-batch or backlog, so the large tables they filter are not shuffled.
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    # The JVM does not JIT-compile larger methods, and payload validation would generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming deduplication never evicts hashes, so its state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "thumbtrace", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `settings` override the defaults above."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_CONF | (settings or {}))
        .getOrCreate()
    )
    existing_conf: SparkConf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if not existing_conf.contains(key):
            spark.conf.set(key, value)
    return spark
