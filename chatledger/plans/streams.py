"""Queries that replay the captured topic through a streaming job and return what it wrote.

`steps` is the number of parts in which the messages are delivered. The job is restarted from its
checkpoint for each, and no result depends on their number.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, unix_seconds, when

from chatledger.functions.times import as_utc
from chatledger.functions.turns import record_key
from chatledger.jobs.backfill import run_backfill
from chatledger.jobs.batch import Scope
from chatledger.operators.sessions import WINDOW_KEYS, with_window_start
from chatledger.plans.batch import END_OF_INPUT
from chatledger.plans.workspace import create_empty_outputs, log_lines
from chatledger.runtime import Scratch
from chatledger.schemas import NUMBERED_TRANSCRIPT, SUMMARY
from chatledger.sinks.outputs import Outputs
from chatledger.sinks.tables import LOAD, load_job_name
from chatledger.sources.dataset import load
from chatledger.streaming import monitors, totals
from chatledger.streaming.admission import ADMITTED, Journal, start_admission
from chatledger.streaming.conversations import BatchReport, ConversationStream
from chatledger.streaming.heartbeat import Heartbeat
from chatledger.streaming.launch import StreamJob
from chatledger.streaming.refire import PANE, RefiringStream
from chatledger.streaming.replay import Replay

STEPS = 2
RESTART_AT = datetime(2024, 3, 11, tzinfo=UTC)


class DrillStop(Exception):
    """Ends a job between writing a batch and committing it."""


def stream_logs_to_summaries(
    spark: SparkSession, data_dir: str, steps: int = STEPS
) -> DataFrame:
    """Run the streaming job until every conversation has closed; return its summary table."""
    return (
        _run_conversation_stream(spark, data_dir, steps)
        .summary_table.read()
        .select(SUMMARY.names)
    )


def stream_logs_to_transcripts(
    spark: SparkSession, data_dir: str, steps: int = STEPS
) -> DataFrame:
    """Run the streaming job until every conversation has closed; return its numbered lines."""
    outputs = _run_conversation_stream(spark, data_dir, steps, numbered_lines=True)
    return outputs.numbered_table.read().select(NUMBERED_TRANSCRIPT.names)


def stream_then_backfill(
    spark: SparkSession,
    data_dir: str,
    steps: int = STEPS,
    cutoff: datetime = END_OF_INPUT,
) -> DataFrame:
    """The rollout: stream first, then backfill the finished conversations into the same tables."""
    outputs = _run_conversation_stream(spark, data_dir, steps)
    with Scratch(spark) as scratch:
        run_backfill(
            scratch, log_lines(spark, data_dir), outputs, scope=Scope(cutoff=cutoff)
        )
    return outputs.summary_table.read().select(
        *SUMMARY.names, load_job_name().alias("source")
    )


def stream_restart_recovery(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_AT
) -> DataFrame:
    """A recovery drill: stop the job with a written batch uncommitted, restart it, count the rows.

    Returns each record key's rows in both tables, and whether it was open across the stop.
    """

    def stop_when_caught_up(report: BatchReport) -> None:
        if not report.admitted and not report.dead_letters:
            raise DrillStop

    outputs = create_empty_outputs(Scratch(spark))
    job = ConversationStream(outputs)
    before_stop = col("publish_time") < as_utc(stop_at)
    with _open_replay(spark, data_dir) as replay:
        replay.publish(replay.captured.filter(before_stop))
        try:
            replay.catch_up(
                ConversationStream(outputs, after_batch=stop_when_caught_up).start
            )
        except StreamingQueryException as failure:
            if DrillStop.__name__ not in str(failure):
                raise
        replay.publish(replay.captured.filter(~before_stop), last=True)
        replay.catch_up(job.start)

    spans = (
        with_window_start(Journal(outputs).logs.read(), job.timing.gap_seconds)
        .groupBy(*WINDOW_KEYS)
        .agg(
            record_key(F.min("timestamp")).alias("record_key"),
            (bool_or(before_stop) & bool_or(~before_stop)).alias("spans_stop"),
        )
        .drop(*WINDOW_KEYS)
    )
    summaries = (
        outputs.summary_table.read()
        .groupBy("record_key")
        .agg(
            count("*").alias("summary_rows"), F.max("conversation_depth").alias("depth")
        )
    )
    lines = (
        outputs.transcript_table.read()
        .groupBy(col("record_lookup_key").alias("record_key"))
        .agg(count("*").alias("line_rows"))
    )
    counts = summaries.join(lines, "record_key", "full").fillna(
        0, ["summary_rows", "line_rows"]
    )
    return counts.select(
        "record_key",
        "summary_rows",
        "line_rows",
        col("depth").alias("conversation_depth"),
    ).join(spans, "record_key", "left")


def stream_late_refire(
    spark: SparkSession, data_dir: str, steps: int = STEPS
) -> DataFrame:
    """Publish at once when a window closes and again for late rows; return every pane's summary.

    `pane` counts a conversation's publications from 0, `fired_at` is when each fell due by the
    topic's clock, and `log_rows` is the number of rows that had arrived by then.
    """
    job = RefiringStream(create_empty_outputs(Scratch(spark), exports=False))
    _run_replay(spark, data_dir, job.start, steps)
    return job.panes.read().select(PANE.names)


def stream_idle_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Let the topic fall silent for one gap by the clock, and return the summaries published.

    `closed_by` is 'message' if a later message closed the conversation, and 'clock' if only the
    heartbeat did. The clock is simulated, so that nobody has to wait for it.
    """
    results, reports = Scratch(spark), []
    job = ConversationStream(create_empty_outputs(results), after_batch=reports.append)
    with _open_replay(spark, data_dir) as replay:
        silent_from = (
            replay.captured.agg(unix_seconds(F.max("publish_time"))).head()[0] or 0
        )
        now = silent_from + job.timing.gap_seconds
        heartbeat = Heartbeat(job, results.path("ticks"), clock=lambda: now)
        replay.publish(replay.captured)
        query = heartbeat.start(
            replay.messages(), replace(replay.launch, every_seconds=0)
        )
        try:
            query.processAllAvailable()
            by_message = col(LOAD).isin([report.load for report in reports])
            while not heartbeat.beat(query):
                query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    closed_by = when(by_message, "message").otherwise("clock").alias("closed_by")
    return job.outputs.summary_table.read().select(*SUMMARY.names, closed_by)


def admit_late_logs(
    spark: SparkSession, data_dir: str, steps: int = STEPS
) -> DataFrame:
    """Route every delivery to the log table or the dead letters, and return its status."""
    journal = Journal(create_empty_outputs(Scratch(spark)))
    _run_replay(
        spark, data_dir, partial(start_admission, outputs=journal.outputs), steps
    )
    columns = ["message_id", "status", "session", "event_time", "lag_us"]
    admitted = journal.logs.read().withColumn("status", lit(ADMITTED))
    return admitted.select(columns).union(journal.dead_letters.read().select(columns))


def stream_session_upsert(
    spark: SparkSession, data_dir: str, steps: int = STEPS
) -> DataFrame:
    """Maintain the live table of totals per session id, and return its final state."""
    outputs = create_empty_outputs(Scratch(spark))
    _run_replay(spark, data_dir, partial(totals.start_totals, outputs=outputs), steps)
    return totals.totals_table(outputs).read().select(totals.SESSION_TOTALS.names)


def stream_dedupe_messages(
    spark: SparkSession, data_dir: str, steps: int = STEPS
) -> DataFrame:
    """Each admitted log entry once, however often it was delivered or published."""
    return _run_monitor(spark, data_dir, steps, monitors.DISTINCT_ENTRIES)


def stream_bot_health(
    spark: SparkSession, data_dir: str, steps: int = STEPS
) -> DataFrame:
    """Answers, fallbacks, escalations and webhook errors over sliding one-hour windows."""
    return _run_monitor(spark, data_dir, steps, monitors.BOT_HEALTH)


def stream_unanswered_requests(
    spark: SparkSession, data_dir: str, steps: int = STEPS
) -> DataFrame:
    """The customers' requests that got no answer within 30 seconds."""
    return _run_monitor(spark, data_dir, steps, monitors.UNANSWERED_REQUESTS)


def stream_fallback_alerts(
    spark: SparkSession, data_dir: str, steps: int = STEPS
) -> DataFrame:
    """One alert per conversation in which the bot failed to understand three times."""
    return _run_monitor(spark, data_dir, steps, monitors.FALLBACK_ALERTS)


@contextmanager
def _open_replay(spark: SparkSession, data_dir: str) -> Iterator[Replay]:
    with Scratch(spark) as scratch:
        yield Replay(scratch, load(spark, data_dir, "log_messages"))


def _run_replay(spark: SparkSession, data_dir: str, job: StreamJob, steps: int) -> None:
    with _open_replay(spark, data_dir) as replay:
        replay.play(job, steps)


def _run_conversation_stream(
    spark: SparkSession, data_dir: str, steps: int, numbered_lines: bool = False
) -> Outputs:
    job = ConversationStream(
        create_empty_outputs(Scratch(spark), numbered_lines=numbered_lines)
    )
    _run_replay(spark, data_dir, job.start, steps)
    return job.outputs


def _run_monitor(
    spark: SparkSession, data_dir: str, steps: int, monitor: monitors.Monitor
) -> DataFrame:
    outputs = create_empty_outputs(Scratch(spark))
    _run_replay(spark, data_dir, partial(monitor.start, outputs=outputs), steps)
    return monitor.table(outputs).read().select(monitor.schema.names)
