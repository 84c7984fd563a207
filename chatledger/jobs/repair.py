"""Warehouse maintenance: deduplicate after reruns, restore failed inserts, compact small loads."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, struct

from chatledger.functions.times import as_utc
from chatledger.jobs.compaction import quarantine_unreadable_files
from chatledger.operators.versions import dedupe_lines, dedupe_summaries
from chatledger.runtime import Scratch, qualify_path, together
from chatledger.schemas import SUMMARY_CSV, TRANSCRIPT_CSV
from chatledger.sinks.outputs import Outputs, Records
from chatledger.sinks.tables import PERIOD, KeySet, Table, new_load_id
from chatledger.sources.exports import (
    FAMILIES,
    SOURCE_ORDER,
    ExportFiles,
    in_family,
    parse_records,
)

NULL_KEY = "null_key"
NULL_KEY_SUMMARIES = "keyless_summaries"
NULL_KEY_LINES = "keyless_lines"
DEDUPE = "dedupe"
RESTORE = "restore"
MERGED = "merged"


def deduplicate_summary_table(
    scratch: Scratch, source_rows: DataFrame, target: Outputs
) -> DataFrame:
    """Upsert the most complete version of each summary into `target`; return them with counts."""
    deduplicated = scratch.keep(dedupe_summaries(source_rows))
    _write_deduplicated(
        scratch,
        source_rows,
        deduplicated,
        target,
        target.summary_table,
        NULL_KEY_SUMMARIES,
    )
    return deduplicated


def deduplicate_transcript_table(
    scratch: Scratch, source_rows: DataFrame, target: Outputs
) -> DataFrame:
    """Upsert deduplicated transcript lines into `target`; return them with counts."""
    deduplicated = scratch.keep(dedupe_lines(source_rows))
    _write_deduplicated(
        scratch,
        source_rows,
        deduplicated,
        target,
        target.transcript_table,
        NULL_KEY_LINES,
    )
    return deduplicated


def restore(scratch: Scratch, files: ExportFiles, warehouse: str) -> None:
    """Insert exported summaries and transcript lines whose keys are missing from the warehouse.

    If several exported summaries share a key, the first in source order is kept. Files that are not
    valid CSV are listed in the warehouse's `unreadable_exports` table.
    """
    outputs = Outputs(scratch.spark, warehouse)
    summary_result, transcript_result = read_results = [
        files.read(in_family(family)) for family in FAMILIES
    ]
    first_summary = min_by(struct(SUMMARY_CSV.names), struct(*SOURCE_ORDER))
    summaries = (
        parse_records(summary_result.records, SUMMARY_CSV)
        .groupBy("record_key")
        .agg(first_summary.alias("summary"))
        .select("summary.*")
    )
    lines = parse_records(transcript_result.records, TRANSCRIPT_CSV).drop(*SOURCE_ORDER)
    *exported, _ = together(
        scratch.spark,
        lambda: scratch.keep(summaries),
        lambda: scratch.keep(lines),
        lambda: quarantine_unreadable_files(read_results, outputs, RESTORE),
    )
    outputs.insert_missing(scratch, Records(*exported), RESTORE)


def compact_completed_days(source: Table, target: Table, cutoff: datetime) -> None:
    """Copy each daily partition that has ended by `cutoff` into `target` as a single load.

    Streaming adds a load per micro-batch, so multi-month reports read the compacted copy much
    faster. The source is unchanged and still accepts replays; a rerun refreshes the copy.
    """
    if qualify_path(source.spark, source.path) == qualify_path(
        target.spark, target.path
    ):
        raise ValueError("the merged days need a table of their own")
    is_completed_day = (
        col(PERIOD).try_cast("date") < as_utc(cutoff).astimezone(UTC).date()
    )
    target.append(source.read().filter(is_completed_day), MERGED)


def _write_deduplicated(
    scratch: Scratch,
    source_rows: DataFrame,
    deduplicated: DataFrame,
    target: Outputs,
    table: Table,
    quarantine_name: str,
) -> None:
    null_key_rows = source_rows.filter(col(table.key).isNull()).select(
        table.schema.names
    )
    null_key_rows = null_key_rows.withColumn("reject_reason", lit(NULL_KEY))
    target.quarantine(quarantine_name, null_key_rows, new_load_id(DEDUPE))
    # The source keys include null, so deduplicating in place also deletes null-key rows.
    keys = (
        KeySet.of(scratch, source_rows, table.key, table.period)
        if table.exists()
        else None
    )
    table.replace(scratch, deduplicated, DEDUPE, keys)
