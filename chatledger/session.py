"""SparkSession configuration for the CLI."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession

# These do not affect results. Values from spark-submit or spark-defaults take precedence.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Parquet stores min/max statistics for this timestamp type, but not for the default one.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch runs about a dozen plans; keep the generated code for all of them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use RocksDB to keep state for millions of open sessions on disk, off the executor heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Shuffle data is about a quarter of the size of the raw logs.
SPLITS_PER_PARTITION = 4
MAX_PARTITIONS = 60_000
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the defaults and `settings`; launcher config takes precedence."""
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for key, value in {**DEFAULT_SETTINGS, **(settings or {})}.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()


def tune_shuffle_partitions(source_df: DataFrame) -> DataFrame:
    """Scale the initial shuffle partition count up to fit the input, unless it is already set.

    Adaptive query execution coalesces small partitions, but does not split large ones.
    """
    conf = source_df.sparkSession.conf
    if conf.get(_INITIAL_PARTITIONS, None) is None:
        num_partitions = min(
            source_df.rdd.getNumPartitions() // SPLITS_PER_PARTITION, MAX_PARTITIONS
        )
        if num_partitions > int(conf.get("spark.sql.shuffle.partitions")):
            conf.set(_INITIAL_PARTITIONS, num_partitions)
    return source_df
