"""Read the message topic as a stream of `message_id`, `publish_time` and `message_text`.

Streaming jobs derive their watermark from `publish_time`. A row with a null id is a heartbeat tick:
it carries no log entry and only signals that the topic has reached that publish time.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft, timestamp_seconds, xxhash64

from chatledger.schemas import MESSAGE, conform_to_schema

_KAFKA_OFFSET_BITS = 47


def read_topic(
    spark: SparkSession,
    source: str,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the Kafka topic `source`, or stream a directory of message files in any format.

    `text` files contain raw log entries, and their modification time is used as the publish time.
    """
    reader = spark.readStream.format(source_format).options(**(options or {}))
    if source_format == "kafka":
        return from_kafka(reader.option("subscribe", source).load())
    if source_format == "text":
        return reader.load(source).select(
            xxhash64("_metadata.file_path", "value").alias("message_id"),
            col("_metadata.file_modification_time").alias("publish_time"),
            col("value").alias("message_text"),
        )
    return reader.schema(MESSAGE).load(source)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving the id from the partition and offset."""
    partition = shiftleft(col("partition").cast("bigint"), _KAFKA_OFFSET_BITS)
    return records.select(
        (partition + col("offset")).alias("message_id"),
        col("timestamp").alias("publish_time"),
        col("value").cast("string").alias("message_text"),
    )


def create_tick(spark: SparkSession, epoch_second: int) -> DataFrame:
    """Create a single heartbeat tick with the given publish time."""
    tick = spark.range(1, numPartitions=1).select(
        lit(None).alias("message_id"),
        timestamp_seconds(lit(epoch_second)).alias("publish_time"),
        lit(None).alias("message_text"),
    )
    return conform_to_schema(tick, MESSAGE)
