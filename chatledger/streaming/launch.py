"""Launch configuration and micro-batch load ids for streaming jobs."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatledger.runtime import read_text_file

JOB = "stream"


@dataclass(frozen=True)
class LaunchConfig:
    """Checkpoint location and trigger interval; uses `availableNow` if `every_seconds` is None."""

    checkpoint: str
    every_seconds: float | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if there is one."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.every_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.every_seconds} seconds").start()

    def closed_until(self, spark: SparkSession, batch_id: int) -> Column:
        """Return the time at or before which this batch's stateful operators drop rows as late.

        This is the previous batch's watermark. Spark records it in the checkpoint's offset log, so
        it is the same on a replay.
        """
        watermark_ms = 0
        if batch_id:
            metadata = read_text_file(
                spark, f"{self.checkpoint}/offsets/{batch_id - 1}"
            ).splitlines()[1]
            watermark_ms = json.loads(metadata)["batchWatermarkMs"]
        return timestamp_millis(lit(watermark_ms))


StreamJob = Callable[[DataFrame, LaunchConfig], StreamingQuery]


def load_id_prefix(spark: SparkSession) -> str:
    """Return this query's load id prefix, stable across restarts. Call inside `foreachBatch`."""
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None:
        raise RuntimeError("not called on the thread of a streaming query")
    return f"{JOB}-{query_id}-"


def batch_load_id(spark: SparkSession, batch_id: int) -> str:
    """Return this batch's unique load id, stable across replays. Call inside `foreachBatch`."""
    return f"{load_id_prefix(spark)}{batch_id:010d}"
