"""Queries that compact the exports and deduplicate, restore and audit the stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chatledger import vocabulary as words
from chatledger.jobs import compaction, repair
from chatledger.jobs.building import apply_sentiment_pruning
from chatledger.operators.conversations import summarize
from chatledger.operators.parsing import filter_accepted, parse_entries
from chatledger.operators.sessions import WINDOW_KEYS, with_window_start
from chatledger.plans.workspace import (
    create_empty_outputs,
    export_files,
    log_lines,
    copy_warehouse,
)
from chatledger.reports import audits, tuning
from chatledger.rules import Rules, Timing
from chatledger.runtime import Scratch, together
from chatledger.schemas import (
    LOG,
    NUMBERED_TRANSCRIPT_CSV,
    SUMMARY,
    SUMMARY_CSV,
    TRANSCRIPT_CSV,
    conform_to_schema,
)
from chatledger.sinks.csv_files import read_csv, with_turn_index
from chatledger.sinks.tables import load_job_name
from chatledger.sources.dataset import load, ensure_parallelism
from chatledger.streaming.admission import is_admitted, route_messages

MONTH = "2024-01"
CANDIDATE_PATTERNS = (MONTH, "2024-0.", "kiosk-shared", "analytic", "/analytic")
CANDIDATE_LATENESS = (10, 60, 300, 900, 3_600, 86_400)


def compact_summaries(
    spark: SparkSession, data_dir: str, pattern: str = MONTH
) -> DataFrame:
    """Compact the exports matching `pattern` and return the compacted summaries."""
    result = _compact(spark, data_dir, pattern)
    return read_csv(spark, result.summaries, SUMMARY_CSV)


def compact_transcripts(
    spark: SparkSession, data_dir: str, pattern: str = MONTH
) -> DataFrame:
    """Compact the exports matching `pattern` and return the transcript lines with turn indexes."""
    result = _compact(spark, data_dir, pattern)
    transcripts = with_turn_index(read_csv(spark, result.transcripts, TRANSCRIPT_CSV))
    return transcripts.select(NUMBERED_TRANSCRIPT_CSV.names)


def count_record_files(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = CANDIDATE_PATTERNS
) -> DataFrame:
    """Count matching export files by pattern and record type, and report if compaction can run."""
    return compaction.count_files(export_files(spark, data_dir).names, patterns)


def dedupe_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a summary table with the most complete version of each conversation."""
    scratch = Scratch(spark)
    summaries = load(spark, data_dir, words.SUMMARIES)
    return repair.deduplicate_summary_table(
        scratch, summaries, create_empty_outputs(scratch)
    )


def dedupe_transcript_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a transcript table with duplicate lines removed."""
    scratch = Scratch(spark)
    transcripts = load(spark, data_dir, words.TRANSCRIPTS)
    return repair.deduplicate_transcript_table(
        scratch, transcripts, create_empty_outputs(scratch)
    )


def restore_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore conversations that exist only in CSV exports and return the inserted summaries."""
    outputs = copy_warehouse(Scratch(spark), data_dir)
    with Scratch(spark) as scratch:
        repair.restore(scratch, export_files(spark, data_dir), outputs.warehouse)
    return (
        outputs.summary_table.read()
        .filter(load_job_name() == repair.RESTORE)
        .select(SUMMARY.names)
    )


def log_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per archive file that the batch job would read, reject or see duplicated."""
    return audits.log_file_health(
        ensure_parallelism(load(spark, data_dir, "log_lines"))
    )


def archive_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with the topic by day, counting unmatched and duplicate entries."""
    sources = (
        ensure_parallelism(load(spark, data_dir, name))
        for name in ("log_lines", "log_messages")
    )
    return audits.archive_topic_reconciliation(*sources)


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the summary and transcript tables for consistency by record key."""
    return audits.warehouse_integrity(
        load(spark, data_dir, words.SUMMARIES), load(spark, data_dir, words.TRANSCRIPTS)
    )


def export_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the exported summaries with the warehouse by record key."""
    exported = export_files(spark, data_dir).rows(words.SUMMARIES)
    return audits.export_reconciliation(
        exported, load(spark, data_dir, words.SUMMARIES)
    )


def batch_stream_differences(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    timing: Timing = Timing(),
) -> DataFrame:
    """Compare the batch and streaming summaries for each session id.

    The final streaming output does not depend on micro-batch boundaries, so it is computed here
    as a single batch.
    """
    result_scratch = Scratch(spark)

    def build_batch_summaries() -> DataFrame:
        logs = filter_accepted(
            parse_entries(log_lines(spark, data_dir), "line_text", rules)
        )
        logs = apply_sentiment_pruning(scratch.keep(logs.select(LOG.names)), rules)
        return summarize(result_scratch, logs, rules=rules)

    def build_stream_summaries() -> DataFrame:
        routed = route_messages(
            ensure_parallelism(load(spark, data_dir, "log_messages")), rules, timing
        )
        logs = apply_sentiment_pruning(
            scratch.keep(routed.filter(is_admitted()).select(LOG.names)), rules
        )
        return summarize(
            result_scratch,
            with_window_start(logs, timing.gap_seconds),
            WINDOW_KEYS,
            rules,
        )

    with Scratch(spark) as scratch:
        results = together(spark, build_batch_summaries, build_stream_summaries)
    return audits.batch_stream_differences(
        *(conform_to_schema(df, SUMMARY) for df in results)
    )


def lateness_sensitivity(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = CANDIDATE_LATENESS
) -> DataFrame:
    """Count the late messages and affected sessions for each candidate lateness limit."""
    return tuning.lateness_sensitivity(
        route_messages(ensure_parallelism(load(spark, data_dir, "log_messages"))),
        limits,
    )


def _compact(
    spark: SparkSession, data_dir: str, pattern: str
) -> compaction.CompactionResult:
    output_dir = Scratch(spark).path("batches")
    return compaction.compact(export_files(spark, data_dir), pattern, output_dir)
