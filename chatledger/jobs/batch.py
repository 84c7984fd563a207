"""Batch job: build summaries and transcripts from raw logs, one conversation per session ID."""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_add

from chatledger.functions.text import fill_null
from chatledger.functions.times import as_utc, event_time, instant
from chatledger.jobs.building import RecordBuilder, apply_sentiment_pruning
from chatledger.jobs.intake import ingest_lines
from chatledger.operators.conversations import SESSION_KEYS
from chatledger.rules import Rules, Timing
from chatledger.runtime import Scratch, together
from chatledger.sinks.outputs import Outputs, Records
from chatledger.sinks.tables import named_load_id, new_load_id

JOB = "batch"


@dataclass(frozen=True)
class Scope:
    """Filter for the conversations a run publishes; each is published in full or not at all.

    `start` (inclusive) and `end` (exclusive) bound the conversation start time. `cutoff` marks the
    end of the input; if set, only conversations idle for at least `gap_seconds` by then are
    published. Naive datetimes are treated as UTC.
    """

    start: datetime | None = None
    end: datetime | None = None
    cutoff: datetime | None = None
    gap_seconds: int = Timing.gap_seconds

    @property
    def is_everything(self) -> bool:
        return not (self.start or self.end or self.cutoff)

    def includes(self) -> Column:
        """Return the in-scope predicate for summaries with a `last_event_time` column."""
        start_time = instant(col("timestamp"))
        condition = lit(True)
        if self.start:
            condition &= start_time >= as_utc(self.start)
        if self.end:
            condition &= start_time < as_utc(self.end)
        if self.cutoff:
            close_time = timestamp_add(
                "second", lit(self.gap_seconds), "last_event_time"
            )
            condition &= close_time <= as_utc(self.cutoff)
        return fill_null(condition, False)


class RunResult(NamedTuple):
    """Result of a run. Its DataFrames are readable only while the scratch directory exists."""

    published: Records
    considered: DataFrame
    line_counts: dict[str, int]


def run_batch(
    scratch: Scratch,
    lines: DataFrame,
    outputs: Outputs,
    rules: Rules = Rules(),
    scope: Scope = Scope(),
    strict: bool = False,
    run_name: str | None = None,
) -> RunResult:
    """Append the conversations in `lines` to the tables and export them as CSV.

    All lines are read even for a narrow scope: a conversation may pause for days and late rows can
    appear in any file, so files cannot be pruned by name. A rerun appends duplicate rows unless it
    is a retry with the same input and `run_name`.
    """
    load_id = named_load_id(JOB, run_name) if run_name else new_load_id(JOB)
    builder = RecordBuilder(scratch, outputs, load_id, rules)
    ingested = ingest_lines(scratch, lines, outputs, load_id, rules, strict)
    logs = apply_sentiment_pruning(ingested.logs, rules)
    records, candidates = build_in_scope(builder, logs, SESSION_KEYS, scope)
    outputs.publish(scratch, records, JOB, load_id, repeatable=bool(run_name))
    return RunResult(records, candidates, ingested.counts)


def build_in_scope(
    builder: RecordBuilder, logs: DataFrame, keys: tuple[str, ...], scope: Scope
) -> tuple[Records, DataFrame]:
    """Return the records to publish and the summaries of all conversations, in scope or not."""
    if scope.is_everything:
        records = builder.build(logs, keys, **_activity_aggregates())
        return records, records.summaries
    candidates = build_candidate_summaries(builder, logs, keys)
    in_scope = candidates.filter(scope.includes())
    matched_logs = builder.scratch.keep(
        logs.join(in_scope.select(*keys), list(keys), "left_semi")
    )
    return Records(in_scope, builder.lines(matched_logs, keys)), candidates


def build_candidate_summaries(
    builder: RecordBuilder, logs: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Build summaries for a `Scope` to filter; quarantine rows of failed conversations."""
    summaries, _ = together(
        logs.sparkSession,
        lambda: builder.summaries(logs, keys, **_activity_aggregates()),
        lambda: builder.quarantine_failed(logs, keys),
    )
    return summaries


def _activity_aggregates() -> dict[str, Column]:
    return {
        "log_rows": count("*"),
        "last_event_time": F.max(event_time(col("timestamp"))),
    }
