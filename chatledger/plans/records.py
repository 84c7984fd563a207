"""Queries that build conversations from flat log rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chatledger.jobs.building import RecordBuilder
from chatledger.jobs.intake import ingest_lines
from chatledger.operators import sessions
from chatledger.operators.conversations import SESSION_KEYS, summarize, transcribe
from chatledger.plans.workspace import create_empty_outputs, log_lines
from chatledger.rules import CORRECTED, Rules, Timing
from chatledger.runtime import Scratch
from chatledger.schemas import (
    NUMBERED_TRANSCRIPT,
    NUMBERED_TRANSCRIPT_CSV,
    SUMMARY,
    conform_to_schema,
)
from chatledger.sinks.outputs import Outputs
from chatledger.sinks.tables import new_load_id
from chatledger.sources.dataset import load

CANDIDATE_GAPS = (60, 300, 900, 1_800, 3_600, 14_400)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sessions: fallbacks, escalation, channel, depth, rating, sentiment and shopper."""
    return conform_to_schema(
        summarize(Scratch(spark), load(spark, data_dir, "parsed_logs")), SUMMARY
    )


def transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row as a numbered line with its speaker and fallback trigger flag."""
    return conform_to_schema(
        transcribe(load(spark, data_dir, "parsed_logs")), NUMBERED_TRANSCRIPT
    )


def drop_failed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the conversations that cannot be built, and quarantine their rows."""
    scratch = Scratch(spark)
    builder = RecordBuilder(
        scratch, create_empty_outputs(scratch), new_load_id("validate")
    )
    return builder.quarantine_failed(load(spark, data_dir, "parsed_logs"), SESSION_KEYS)


def sessionize(
    spark: SparkSession, data_dir: str, gap_seconds: int = Timing.gap_seconds
) -> DataFrame:
    """Split each session into conversations by inactivity gap, as the streaming job does."""
    return sessions.sessionize(load(spark, data_dir, "parsed_logs"), gap_seconds)


def session_gap_sensitivity(
    spark: SparkSession, data_dir: str, gaps: Sequence[int] = CANDIDATE_GAPS
) -> DataFrame:
    """Compare conversation counts and sizes across candidate inactivity gaps."""
    return sessions.gap_sensitivity(load(spark, data_dir, "parsed_logs"), gaps)


def corrected_summary(
    spark: SparkSession, data_dir: str, rules: Rules = CORRECTED
) -> DataFrame:
    """Build summaries from the archive with the correction rules enabled."""
    with Scratch(spark) as scratch:
        logs = _parse_archive(scratch, data_dir, rules)
        return conform_to_schema(summarize(Scratch(spark), logs, rules=rules), SUMMARY)


def corrected_transcript(
    spark: SparkSession, data_dir: str, rules: Rules = CORRECTED
) -> DataFrame:
    """Build transcripts from the archive with the correction rules enabled."""
    with Scratch(spark) as scratch:
        lines = transcribe(_parse_archive(scratch, data_dir, rules), rules=rules)
        return Scratch(spark).keep(conform_to_schema(lines, NUMBERED_TRANSCRIPT))


def export_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summaries as CSV, and read them back."""
    table = create_empty_outputs(Scratch(spark)).summary_export
    with Scratch(spark) as scratch:
        table.replace(
            scratch, summarize(scratch, load(spark, data_dir, "parsed_logs")), "export"
        )
    return table.read().select(SUMMARY.names).fillna("")


def export_transcript_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the transcripts as CSV, and read them back."""
    table = create_empty_outputs(Scratch(spark)).transcript_export
    with Scratch(spark) as scratch:
        lines = scratch.keep(transcribe(load(spark, data_dir, "parsed_logs")))
        table.replace(scratch, lines, "export")
    return table.read().select(NUMBERED_TRANSCRIPT_CSV.names).fillna("")


def _parse_archive(scratch: Scratch, data_dir: str, rules: Rules) -> DataFrame:
    lines = log_lines(scratch.spark, data_dir)
    return ingest_lines(
        scratch, lines, Outputs(scratch.spark), new_load_id("parse"), rules
    ).logs
