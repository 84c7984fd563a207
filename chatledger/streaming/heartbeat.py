"""Close conversations by wall-clock time when the topic is idle.

A watermark advances only when rows arrive, so the last conversations before an idle period would
stay open until the next message. A heartbeat adds ticks to the job's input, but only while the job
is caught up: during a backlog, ticks would advance the watermark past unread messages.

An idle topic is assumed to have no messages in flight, so a conversation closes after just the
session gap. If a delayed row does arrive, it starts a new conversation. Future event times are
capped at the publish time, so a client's fast clock causes no delay.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chatledger.runtime import ensure_dir
from chatledger.sources.topic import read_topic, create_tick
from chatledger.streaming.conversations import ConversationStream
from chatledger.streaming.launch import LaunchConfig


@dataclass(frozen=True)
class Heartbeat:
    """Writes a job's ticks to `folder`, retaining them so that batch replays are deterministic."""

    job: ConversationStream
    folder: str
    clock: Callable[[], float] = time.time

    def __post_init__(self) -> None:
        if self.job.timing.gap_seconds <= self.job.watermark_delay:
            raise ValueError(
                "the gap must exceed the lateness, or ticks would overtake messages"
            )

    def start(self, messages: DataFrame, launch: LaunchConfig) -> StreamingQuery:
        """Start the job on the union of the messages and the ticks."""
        spark = self.job.outputs.spark
        ticks = read_topic(spark, ensure_dir(spark, self.folder))
        job = replace(
            self.job, timing=replace(self.job.timing, cap_at_publish_time=True)
        )
        return job.start(messages.unionByName(ticks), launch)

    def beat(self, query: StreamingQuery) -> bool:
        """Advance an idle query's watermark to the current time; return whether it was idle."""
        status = query.status
        if (
            query.lastProgress is None
            or status["isDataAvailable"]
            or status["isTriggerActive"]
        ):
            return False
        tick_time = int(self.clock()) + self.job.watermark_delay
        create_tick(self.job.outputs.spark, tick_time).write.mode("append").parquet(
            self.folder
        )
        return True

    def accompany(self, query: StreamingQuery, interval_seconds: float) -> None:
        """Attempt a heartbeat at the given interval until the query terminates."""
        while not query.awaitTermination(interval_seconds):
            self.beat(query)
