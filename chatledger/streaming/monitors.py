"""Live views of the topic. Each is an append-mode stream with watermark-based state eviction."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    exists,
    expr,
    lit,
    posexplode,
    sha2,
    struct,
    timestamp_add,
    timestamp_seconds,
    try_divide,
    unhex,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chatledger import vocabulary as words
from chatledger.functions import turns
from chatledger.functions.times import utc_day
from chatledger.rules import Rules, Timing
from chatledger.runtime import Scratch
from chatledger.schemas import COUNT, FLAG, REAL, TEXT, TIME, build_schema
from chatledger.sinks.outputs import Outputs
from chatledger.sinks.tables import Table
from chatledger.streaming.admission import (
    DEAD_LETTER,
    OUT_OF_ORDER,
    admitted,
    mark_out_of_order,
    route_messages,
)
from chatledger.streaming.alerts import fallback_alerts
from chatledger.streaming.copies import drop_duplicate_deliveries
from chatledger.streaming.launch import LaunchConfig, batch_load_id

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Monitor:
    """Appends each row of `view` once to the table `name`, partitioned by the day of `time`."""

    name: str
    view: Callable[[DataFrame, Rules, Timing], DataFrame]
    time: str
    schema: StructType

    def table(self, outputs: Outputs) -> Table:
        """Return the view's output table."""
        return outputs.table(self.name, self.schema, utc_day(col(self.time)).cast(TEXT))

    def dead_letters(self, outputs: Outputs) -> Table:
        """Return the table of admitted but out-of-order messages that the view may have dropped."""
        return outputs.rejects_table(f"{self.name}_dead_letters", DEAD_LETTER, "status")

    def start(
        self,
        messages: DataFrame,
        launch: LaunchConfig,
        outputs: Outputs,
        rules: Rules = Rules(),
        timing: Timing = Timing(),
    ) -> StreamingQuery:
        """Start the job on the union of the view and the raw messages.

        Only messages that may be behind the watermark are parsed again.
        """
        spark = outputs.spark
        is_view_row = col("row").isNotNull()

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            load_id = batch_load_id(spark, batch_id)
            watermark = launch.closed_until(spark, batch_id)
            min_event_time = timestamp_add(
                "second", lit(-timing.lateness_seconds), "publish_time"
            )
            with Scratch(spark) as scratch:
                materialized, counts = scratch.keep_and_measure(
                    batch.filter(is_view_row | (min_event_time <= watermark)),
                    rows_of_view=count_if(is_view_row),
                    stragglers=count("message_id"),
                )
                if counts["rows_of_view"]:
                    self.table(outputs).append(
                        materialized.filter(is_view_row).select("row.*"), load_id
                    )
                if counts["stragglers"]:
                    log.warning(
                        "%s read %d messages out of order",
                        self.name,
                        counts["stragglers"],
                    )
                    routed = route_messages(
                        materialized.filter(~is_view_row).drop("row"), rules, timing
                    )
                    marked = mark_out_of_order(routed, col("event_time") <= watermark)
                    out_of_order = marked.filter(col("status") == OUT_OF_ORDER)
                    self.dead_letters(outputs).append(out_of_order, load_id)

        view_rows = self.view(messages, rules, timing).select(struct("*").alias("row"))
        combined = view_rows.unionByName(messages, allowMissingColumns=True)
        return launch.start(combined.writeStream.foreachBatch(write_batch))


def distinct_entries(
    messages: DataFrame, rules: Rules = Rules(), timing: Timing = Timing()
) -> DataFrame:
    """Deduplicate admitted entries by message text, emitting the first occurrence of each.

    Duplicates share an event time, so a digest is evicted from state once another would be late.
    """
    fields = [
        "insert_id",
        "event_time",
        "session",
        "log_type",
        "request_id",
        "message",
        "intent",
    ]
    digest = unhex(sha2("message_text", 256)).alias("digest")
    entries = admitted(messages, rules, timing).select(*fields, digest)
    return drop_duplicate_deliveries(entries, ["digest", "event_time"]).select(fields)


def bot_health(
    messages: DataFrame,
    rules: Rules = Rules(),
    timing: Timing = Timing(),
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> DataFrame:
    """Count answers, fallbacks, escalations and webhook errors per completed sliding window."""
    return (
        admitted(messages, rules, timing)
        .groupBy(window("event_time", length, slide))
        .agg(
            col("window.start").alias("window_start"),
            count("*").alias("log_rows"),
            count_if(turns.is_answer()).alias("answers"),
            count_if(turns.is_fallback(rules)).alias("fallbacks"),
            count_if(turns.is_escalation()).alias("escalations"),
            count_if(col("log_type") == words.WEBHOOK_ERROR).alias("webhook_errors"),
        )
        .withColumn("fallback_rate", try_divide("fallbacks", "answers"))
        .drop("window")
    )


def unanswered_requests(
    messages: DataFrame,
    rules: Rules = Rules(),
    timing: Timing = Timing(),
    patience_seconds: int = 30,
) -> DataFrame:
    """Return user requests with no agent response within a timeout of `patience_seconds`.

    A stream-stream join would buffer every duplicate of a request and match it with every duplicate
    of its response. Instead, both are aggregated map-side into sliding windows of twice the timeout
    that overlap by half: the window whose first half contains a request also contains every timely
    response to it.
    """
    offset_seconds = unix_seconds("event_time") - unix_seconds("window.start")
    is_request = col("log_type") == words.USER_REQUEST
    is_response = col("log_type") == words.AGENT_RESPONSE
    length = f"{2 * patience_seconds} seconds"
    slide = f"{patience_seconds} seconds"
    windowed = (
        admitted(messages, rules, timing)
        .filter(
            (is_request | is_response)
            & col("session").isNotNull()
            & (col("request_id") != "")
        )
        .withColumn("window", window("event_time", length, slide))
        .withColumns(
            {
                "asked": when(is_request, offset_seconds),
                "answered": when(is_response, offset_seconds),
            }
        )
    )
    utterances_by_second = (
        expr(f"min(if(asked = {n}, message, null))") for n in range(patience_seconds)
    )
    request_offset = col("asked")
    is_answered = exists(
        "answered",
        lambda offset: offset.between(
            request_offset, request_offset + patience_seconds
        ),
    )
    return (
        windowed.groupBy("session", "request_id", "window")
        .agg(
            array(*utterances_by_second).alias("utterances"),
            collect_set("answered").alias("answered"),
        )
        .select("*", posexplode("utterances").alias("asked", "utterance"))
        .filter(col("utterance").isNotNull() & ~is_answered)
        .select(
            "session",
            "request_id",
            timestamp_seconds(unix_seconds("window.start") + request_offset).alias(
                "asked_at"
            ),
            "utterance",
        )
    )


DISTINCT_ENTRIES = Monitor(
    "distinct_entries",
    distinct_entries,
    "event_time",
    build_schema(
        insert_id=TEXT,
        event_time=TIME,
        session=TEXT,
        log_type=TEXT,
        request_id=TEXT,
        message=TEXT,
        intent=TEXT,
    ),
)
BOT_HEALTH = Monitor(
    "bot_health",
    bot_health,
    "window_start",
    build_schema(
        window_start=TIME,
        log_rows=COUNT,
        answers=COUNT,
        fallbacks=COUNT,
        escalations=COUNT,
        webhook_errors=COUNT,
        fallback_rate=REAL,
    ),
)
UNANSWERED_REQUESTS = Monitor(
    "unanswered_requests",
    unanswered_requests,
    "asked_at",
    build_schema(session=TEXT, request_id=TEXT, asked_at=TIME, utterance=TEXT),
)
FALLBACK_ALERTS = Monitor(
    "fallback_alerts",
    fallback_alerts,
    "alert_time",
    build_schema(
        session=TEXT, conversation_start=TIME, alert_time=TIME, already_escalated=FLAG
    ),
)
MONITORS = (DISTINCT_ENTRIES, BOT_HEALTH, UNANSWERED_REQUESTS, FALLBACK_ALERTS)
