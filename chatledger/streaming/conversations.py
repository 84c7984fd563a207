"""Streaming job that publishes each conversation once, after it has been idle for the session gap.

Buffering a conversation's rows in the state store would put a hot session's whole day into a single
state value in one task. The state therefore holds only each open window's bounds. Rows are written
directly to the journal. When a window closes they are joined back, and the batch job's code builds
the records in parallel.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    sequence,
    session_window,
    spark_partition_id,
    struct,
    timestamp_micros,
    timestamp_seconds,
    transform,
    unix_micros,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from chatledger.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    period_index,
    utc_hour_label,
)
from chatledger.jobs.building import RecordBuilder, apply_sentiment_pruning
from chatledger.operators.conversations import with_row_id
from chatledger.operators.sessions import WINDOW_KEYS
from chatledger.rules import Rules, Timing
from chatledger.runtime import Scratch
from chatledger.sinks.outputs import Outputs
from chatledger.sinks.tables import LOAD
from chatledger.streaming.admission import (
    JOURNAL_COLUMNS,
    Journal,
    is_admitted,
    mark_out_of_order,
    with_publish_watermark,
    route_messages,
    with_watermark_on,
)
from chatledger.streaming.launch import LaunchConfig, batch_load_id, load_id_prefix

log = logging.getLogger(__name__)

# 40 MB at eight bytes per session hash.
MAX_BROADCAST_WINDOWS = 5_000_000


class BatchReport(NamedTuple):
    """Output counts for one micro-batch. Any `out_of_order` dead letters require a backfill."""

    load: str
    admitted: int
    dead_letters: int
    out_of_order: int
    windows: int


def log_report(report: BatchReport) -> None:
    """Log a micro-batch's counts."""
    log.log(logging.WARNING if report.out_of_order else logging.INFO, "%s", report)


@dataclass(frozen=True)
class ConversationStream:
    """Builds conversation records from a message stream.

    `after_batch` is called after each micro-batch is written and before it commits.
    """

    outputs: Outputs
    rules: Rules = Rules()
    timing: Timing = Timing()
    after_batch: Callable[[BatchReport], None] = log_report

    def __post_init__(self) -> None:
        if not self.outputs.warehouse:
            raise ValueError(
                "the streaming job needs a warehouse folder for its journal"
            )

    def start(self, messages: DataFrame, launch: LaunchConfig) -> StreamingQuery:
        """Start the job. Journal entries and closed windows share one query and one checkpoint."""
        parsed = _pack_for_shared_shuffle(self.routed(messages).select(JOURNAL_COLUMNS))
        windows = self.due_windows(
            _unpack_entries(self.on_clock(parsed)).filter(is_admitted())
        )
        combined = _unpack_entries(parsed).unionByName(
            windows, allowMissingColumns=True
        )
        return launch.start(
            combined.writeStream.foreachBatch(partial(self._take, launch))
        )

    @property
    def watermark_delay(self) -> int:
        """The number of seconds a window stays open past its end for in-flight messages."""
        return self.timing.lateness_seconds + self.timing.disorder_seconds

    def routed(self, messages: DataFrame) -> DataFrame:
        """Parse the messages and assign each a status."""
        return route_messages(messages, self.rules, self.timing)

    def on_clock(self, messages: DataFrame) -> DataFrame:
        """Apply this job's watermark to the messages."""
        return with_publish_watermark(
            messages, self.timing, self.timing.lateness_seconds
        )

    def deadline(self) -> Column:
        """Return the watermark at or after which `due_windows` drops a routed message."""
        return timestamp_micros(unix_micros("event_time") + self._gap_micros)

    def due_windows(self, admitted: DataFrame) -> DataFrame:
        """Emit `session`, `window_start` and `last_event_time` as each conversation closes."""
        window = session_window("event_time", f"{self._gap_micros} microseconds")
        last_event_time = timestamp_micros(
            unix_micros("session_window.end") - self._gap_micros
        )
        return (
            with_watermark_on(admitted, "event_time")
            .groupBy("session", window)
            .count()
            .select(
                "session",
                col("session_window.start").alias("window_start"),
                last_event_time.alias("last_event_time"),
            )
        )

    def publish(
        self, builder: RecordBuilder, windows: DataFrame, journal: DataFrame
    ) -> None:
        """Build and write the records for the closed `windows`."""
        rows = self.rows_of(windows.select(*WINDOW_KEYS, "last_event_time"), journal)
        self.outputs.append(
            builder.build(self.stored(builder, rows), WINDOW_KEYS), builder.load
        )

    def rows_of(self, windows: DataFrame, journal: DataFrame) -> DataFrame:
        """Range join the journal rows to the `windows` that contain them.

        The join key includes a gap-sized time bucket, so a row is compared only to nearby windows.
        """
        gap = self.timing.gap_seconds
        start = col("window_start")
        end = col("last_event_time")
        window_buckets = windows.withColumnRenamed("session", "_session").withColumn(
            "_cell", explode(sequence(period_index(start, gap), period_index(end, gap)))
        )
        join_conditions = [
            col("session").eqNullSafe(col("_session")),
            period_index(col("event_time"), gap) == col("_cell"),
            col("event_time").between(start, end),
        ]
        return journal.join(window_buckets, join_conditions).drop("_session", "_cell")

    def stored(self, builder: RecordBuilder, rows: DataFrame) -> DataFrame:
        """Materialize the joined rows so that the journal is read only once for all outputs."""
        return apply_sentiment_pruning(
            builder.scratch.keep(with_row_id(rows)), self.rules
        )

    @property
    def _gap_micros(self) -> int:
        # Spark merges adjacent session windows, but rows exactly one gap apart must be split.
        return self.timing.gap_seconds * MICROS_PER_SECOND - 1

    def _take(self, launch: LaunchConfig, batch: DataFrame, batch_id: int) -> None:
        spark = self.outputs.spark
        journal = Journal(self.outputs)
        load_id = batch_load_id(spark, batch_id)
        batch = mark_out_of_order(
            batch, self.deadline() <= launch.closed_until(spark, batch_id)
        )
        window_cols = (name for name in batch.columns if name not in JOURNAL_COLUMNS)
        batch = Journal.entries(batch, *window_cols)
        with Scratch(spark) as scratch:
            materialized, metrics = scratch.keep_and_measure(
                batch, **Journal.counters(), **_window_extent()
            )
            journal.record(materialized, metrics, load_id)
            if metrics["windows"]:
                windows = materialized.filter(col("window_start").isNotNull())
                builder = RecordBuilder(scratch, self.outputs, load_id, self.rules)
                self.publish(
                    builder, windows, _read_candidate_rows(journal, windows, metrics)
                )
        self.after_batch(
            BatchReport(load_id, *(metrics[name] for name in BatchReport._fields[1:]))
        )


def _pack_for_shared_shuffle(routed: DataFrame) -> DataFrame:
    """Shuffle the rows through an exchange that both query branches reuse, to parse them only once.

    Spark reuses an exchange only if the plans below it are identical, hence a struct that it cannot
    prune and a timestamp derived from the source column rather than the column itself. Rows from
    the same input partition stay together, which keeps the journal's file count low.
    """
    num_partitions = int(routed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entry = struct(*(name for name in routed.columns if name != "publish_time")).alias(
        "entry"
    )
    publish_time = timestamp_micros(unix_micros("publish_time")).alias("publish_time")
    packed = routed.select(publish_time, entry, spark_partition_id().alias("split"))
    return packed.repartitionById(num_partitions, "split")


def _unpack_entries(packed: DataFrame) -> DataFrame:
    return packed.select("publish_time", inline(array("entry")))


def _read_candidate_rows(
    journal: Journal, windows: DataFrame, extent: dict
) -> DataFrame:
    """Read this query's journal rows that may fall within the windows.

    Most rows in those hours belong to other conversations, so a broadcast semi join filters them
    out during the scan. A batch with too many windows to broadcast is catching up on a backlog, and
    needs most of the rows anyway.
    """
    is_current_query = col(LOAD).startswith(load_id_prefix(windows.sparkSession))
    rows = journal.logs_between(
        extent["hours"], extent["first"], extent["last"]
    ).filter(is_current_query)
    if extent["windows"] > MAX_BROADCAST_WINDOWS:
        return rows
    session_hashes = broadcast(windows.select(xxhash64("session").alias("_hash")))
    return rows.join(session_hashes, xxhash64("session") == col("_hash"), "left_semi")


def _window_extent() -> dict[str, Column]:
    """Return aggregates for the number of closed windows, their bounds and the hours they span."""
    first_hour, last_hour = (
        period_index(col(name), HOUR) for name in ("window_start", "last_event_time")
    )
    hours = array_distinct(flatten(collect_set(sequence(first_hour, last_hour))))
    return {
        "windows": count("window_start"),
        "first": F.min(unix_seconds("window_start")),
        "last": F.max(unix_seconds("last_event_time")),
        "hours": transform(
            hours, lambda hour: utc_hour_label(timestamp_seconds(hour * HOUR))
        ),
    }
