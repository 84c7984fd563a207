"""Replay a captured topic through a streaming job in publish order."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
)

from chatledger.runtime import Scratch, ensure_dir
from chatledger.schemas import MESSAGE, conform_to_schema
from chatledger.session import STREAM_SETTINGS
from chatledger.sources.topic import read_topic, create_tick
from chatledger.streaming.launch import LaunchConfig, StreamJob

# The start of the year 10001, which is later than any possible log entry timestamp.
END_OF_TIME = 253_433_923_200

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class Replay:
    """Replays the `captured` messages to one job, using a private topic directory and checkpoint.

    State partitions are never coalesced, so the stream runs in its own Spark session, with shuffle
    partitions capped by the number of input splits or cluster cores, whichever is larger. The cap
    is rounded down to a multiple of the core count so that no batch waits on a partial final wave
    of tasks. Each step holds much of the capture in state, so large captures keep state on disk.
    """

    def __init__(self, scratch: Scratch, captured: DataFrame) -> None:
        self.spark = scratch.spark
        self.captured = captured
        self.launch = LaunchConfig(scratch.path("checkpoint"))
        self._topic = ensure_dir(self.spark, scratch.path("topic"))
        num_cores = self.spark.sparkContext.defaultParallelism
        num_splits = captured.rdd.getNumPartitions()
        self._splits = max(num_splits // num_cores, 1) * num_cores
        settings = {
            _SHUFFLE_PARTITIONS_KEY: min(
                int(self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), self._splits
            )
        }
        if num_splits > 2 * num_cores:
            settings |= STREAM_SETTINGS
        self._session = self.spark.newSession()
        for key, value in settings.items():
            self._session.conf.set(key, value)

    def messages(self) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        return read_topic(self._session, self._topic)

    def publish(self, messages: DataFrame, last: bool = False) -> None:
        """Append messages to the topic. If `last`, add a final tick that closes all windows."""
        df = conform_to_schema(messages, MESSAGE)
        if last:
            df = df.union(create_tick(self.spark, END_OF_TIME))
        # Redeliveries share a publish time; salt with the partition id to spread them across files.
        salted_df = df.withColumn("split", spark_partition_id())
        partitioned_df = salted_df.repartitionByRange(
            self._splits, "publish_time", "split"
        )
        partitioned_df.drop("split").write.mode("append").parquet(self._topic)

    def catch_up(self, job: StreamJob) -> None:
        """Run the job until it has consumed all published messages."""
        job(self.messages(), self.launch).awaitTermination()

    def play(self, job: StreamJob, steps: int) -> None:
        """Replay the whole capture through the job in `steps` chunks of roughly equal size."""
        publish_time = col("publish_time")
        for start, end in pairwise([None, *self._cuts(steps), None]):
            chunk = (
                self.captured
                if start is None
                else self.captured.filter(publish_time > start)
            )
            self.publish(
                chunk if end is None else chunk.filter(publish_time <= end),
                last=end is None,
            )
            self.catch_up(job)

    def _cuts(self, steps: int) -> list[Column]:
        if steps < 2:
            return []
        quantiles = [step / steps for step in range(1, steps)]
        bounds_df = self.captured.agg(
            percentile_approx(unix_micros("publish_time"), quantiles, 100)
        )
        return [timestamp_micros(lit(bound)) for bound in bounds_df.head()[0] or []]
