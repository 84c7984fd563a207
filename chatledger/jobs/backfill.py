"""Backfill or correct the streaming job's warehouse output from archived logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from chatledger.functions.times import instant
from chatledger.jobs.batch import RunResult, Scope, build_candidate_summaries
from chatledger.jobs.building import (
    DROPPED_ROWS,
    RecordBuilder,
    apply_sentiment_pruning,
)
from chatledger.jobs.intake import ingest_lines
from chatledger.operators.conversations import BAD_SESSION
from chatledger.operators.sessions import (
    BAD_TIMESTAMP,
    WINDOW_KEYS,
    compute_window_starts,
    with_window_start,
)
from chatledger.rules import Rules
from chatledger.runtime import Scratch, together
from chatledger.schemas import LOG
from chatledger.sinks.outputs import Outputs, Records
from chatledger.sinks.tables import new_load_id

JOB = "backfill"


def run_backfill(
    scratch: Scratch,
    lines: DataFrame,
    outputs: Outputs,
    rules: Rules = Rules(),
    scope: Scope = Scope(),
    strict: bool = False,
    replace: bool = False,
) -> RunResult:
    """Insert conversations missing from the outputs or, with `replace`, upsert all of them.

    Sessions are split at inactivity gaps so that record keys match the streaming job's. Reruns add
    no duplicates, and a retry after an interruption completes any partially written outputs.
    Transcript lines are built only for conversations that need them, which are few when the
    streaming job has already run.
    """
    builder = RecordBuilder(scratch, outputs, new_load_id(JOB), rules)
    ingested = ingest_lines(scratch, lines, outputs, builder.load, rules, strict)
    logs = apply_sentiment_pruning(ingested.logs, rules)
    gap = scope.gap_seconds
    window_starts, _ = together(
        scratch.spark,
        lambda: scratch.keep(compute_window_starts(logs, gap)),
        lambda: outputs.quarantine(
            DROPPED_ROWS, _get_unsessionizable_rows(ingested.logs), new_load_id(JOB)
        ),
    )
    candidates = build_candidate_summaries(
        builder, with_window_start(logs, gap, window_starts), WINDOW_KEYS
    )
    in_scope = candidates.filter(scope.includes())

    def build_transcript_lines(summaries: DataFrame) -> DataFrame:
        matched_starts = scratch.keep(
            window_starts.join(summaries, list(WINDOW_KEYS), "left_semi")
        )
        return builder.lines(
            scratch.keep(with_window_start(logs, gap, matched_starts)), WINDOW_KEYS
        )

    if replace:
        records = Records(in_scope, build_transcript_lines(in_scope))
        outputs.replace(scratch, records, JOB)
    else:
        records = outputs.complete(scratch, in_scope, build_transcript_lines, JOB)
    return RunResult(records, candidates, ingested.counts)


def _get_unsessionizable_rows(logs: DataFrame) -> DataFrame:
    reason = when(instant(col("timestamp")).isNull(), BAD_TIMESTAMP).when(
        col("session").isNull(), BAD_SESSION
    )
    return logs.filter(reason.isNotNull()).select(
        *LOG.names, reason.alias("reject_reason")
    )
