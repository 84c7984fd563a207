"""Assign each message an event time and a status: admitted, late or rejected."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from chatledger.functions.times import MICROS_PER_SECOND, event_time, utc_hour_label
from chatledger.operators.columns import with_columns_no_inline
from chatledger.operators.parsing import parse_entries
from chatledger.operators.sessions import BAD_TIMESTAMP
from chatledger.rules import Rules, Timing
from chatledger.runtime import Scratch, together
from chatledger.schemas import COUNT, LOG, MESSAGE, TEXT, TIME, build_schema
from chatledger.sinks.outputs import Outputs
from chatledger.sinks.tables import Table
from chatledger.streaming.launch import LaunchConfig, batch_load_id

ADMITTED = "admitted"
LATE = "late"
OUT_OF_ORDER = "out_of_order"

_TIMING_FIELDS = build_schema(event_time=TIME, lag_us=COUNT)
ADMITTED_LOG = build_schema(
    build_schema(message_id=COUNT, publish_time=TIME), _TIMING_FIELDS, LOG
)
DEAD_LETTER = build_schema(MESSAGE, _TIMING_FIELDS, status=TEXT, session=TEXT)
JOURNAL_COLUMNS = build_schema(ADMITTED_LOG, DEAD_LETTER).names


def route_messages(
    messages: DataFrame, rules: Rules = Rules(), timing: Timing = Timing()
) -> DataFrame:
    """Parse the messages and add `status`, `event_time` and `lag_us`.

    Lateness is measured against the message's own publish time rather than a watermark, so the
    status does not depend on micro-batch boundaries. A rejected message has a null `session`.
    """
    is_parsed = col("reject_reason").isNull()
    event_ts = col("event_time")
    lag_us = unix_micros("publish_time") - unix_micros(event_ts)
    status = (
        when(~is_parsed, col("reject_reason"))
        .when(event_ts.isNull(), BAD_TIMESTAMP)
        .when(lag_us > timing.lateness_seconds * MICROS_PER_SECOND, LATE)
        .otherwise(ADMITTED)
    )
    entries = with_columns_no_inline(
        parse_entries(messages, "message_text", rules),
        event_time=when(is_parsed, event_time(col("timestamp"))),
    )
    if timing.cap_at_publish_time:
        publish_ts = timestamp_seconds(unix_seconds("publish_time"))
        entries = entries.withColumn(
            "event_time", when(event_ts > publish_ts, publish_ts).otherwise(event_ts)
        )
    session = when(event_ts.isNotNull(), col("session"))
    return entries.withColumns({"status": status, "lag_us": lag_us, "session": session})


def with_publish_watermark(
    messages: DataFrame, timing: Timing, delay_seconds: int = 0
) -> DataFrame:
    """Watermark `publish_time` with a delay of `delay_seconds` plus the out-of-order tolerance."""
    return messages.withWatermark(
        "publish_time", f"{delay_seconds + timing.disorder_seconds} seconds"
    )


def admitted(
    messages: DataFrame, rules: Rules = Rules(), timing: Timing = Timing()
) -> DataFrame:
    """Return the admitted messages, watermarked so that no subsequent `event_time` is late.

    A watermark derived from event times would let one client with a fast clock close every open
    window. It is derived from the publish time instead, minus the allowed lateness, and then
    transferred to `event_time` through the column metadata.
    """
    routed = route_messages(
        with_publish_watermark(messages, timing, timing.lateness_seconds), rules, timing
    )
    return with_watermark_on(routed.filter(is_admitted()), "event_time")


def with_watermark_on(df: DataFrame, time_col: str) -> DataFrame:
    """Make stateful operators apply the topic's watermark to `time_col`; drop `publish_time`."""
    return df.withMetadata(time_col, df.schema["publish_time"].metadata).drop(
        "publish_time"
    )


def mark_out_of_order(routed: DataFrame, is_behind_watermark: Column) -> DataFrame:
    """Mark admitted messages as dead letters if they were behind the watermark when read."""
    status = when(is_admitted() & is_behind_watermark, OUT_OF_ORDER).otherwise(
        col("status")
    )
    return routed.withColumn("status", status)


def is_admitted() -> Column:
    """Return whether a routed message is valid and on time."""
    return col("status") == ADMITTED


def is_dead_letter() -> Column:
    """Return whether a routed message is late, rejected or out of order, excluding ticks."""
    return ~is_admitted() & col("message_id").isNotNull()


@dataclass(frozen=True)
class Journal:
    """The admitted log and dead-letter tables, which together hold every delivered message."""

    outputs: Outputs

    @property
    def logs(self) -> Table:
        """The table of normalised admitted messages, partitioned by event hour."""
        hour = utc_hour_label(col("event_time"))
        return self.outputs.table(
            "admitted_logs", ADMITTED_LOG, hour, in_time_order=True
        )

    @property
    def dead_letters(self) -> Table:
        """The table of non-admitted messages with their raw text, partitioned by status."""
        return self.outputs.rejects_table("dead_letters", DEAD_LETTER, "status")

    @staticmethod
    def entries(routed: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the journal columns and `extra_cols`; only dead letters keep their raw text."""
        projected = routed.select(*JOURNAL_COLUMNS, *extra_cols)
        return projected.withColumn(
            "message_text", when(~is_admitted(), col("message_text"))
        )

    @staticmethod
    def counters() -> dict[str, Column]:
        """Return aggregates that count admitted, dead-letter and out-of-order entries."""
        return {
            "admitted": count_if(is_admitted()),
            "dead_letters": count_if(is_dead_letter()),
            "out_of_order": count_if(col("status") == OUT_OF_ORDER),
        }

    def logs_between(
        self, hours: list[str], first_second: int, last_second: int
    ) -> DataFrame:
        """Read the logs in a time range. A file holds one batch, so statistics prune most files."""
        bounds = (
            timestamp_seconds(lit(second)) for second in (first_second, last_second)
        )
        return self.logs.read(hours).filter(col("event_time").between(*bounds))

    def record(self, entries: DataFrame, counts: dict, load: str) -> None:
        """Append one micro-batch's entries; `counts` holds the results of `counters` for them."""
        writes: list[Callable[[], None]] = []
        if counts["admitted"]:
            writes.append(lambda: self.logs.append(entries.filter(is_admitted()), load))
        if counts["dead_letters"]:
            writes.append(
                lambda: self.dead_letters.append(entries.filter(is_dead_letter()), load)
            )
        together(self.outputs.spark, *writes)


def start_admission(
    messages: DataFrame,
    launch: LaunchConfig,
    outputs: Outputs,
    rules: Rules = Rules(),
    timing: Timing = Timing(),
) -> StreamingQuery:
    """Start a streaming job that only writes the journal."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch(outputs.spark) as scratch:
            entries, counts = scratch.keep_and_measure(batch, **Journal.counters())
            Journal(outputs).record(
                entries, counts, batch_load_id(outputs.spark, batch_id)
            )

    entries = Journal.entries(route_messages(messages, rules, timing))
    return launch.start(entries.writeStream.foreachBatch(write_batch))
