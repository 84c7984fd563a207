"""Queries that run the batch jobs over the archive, unpacked as text files."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, lit

from chatledger import vocabulary as words
from chatledger.jobs.backfill import run_backfill
from chatledger.jobs.batch import Scope, run_batch
from chatledger.jobs.compaction import compact
from chatledger.jobs.incremental import IncrementalJob
from chatledger.plans.workspace import (
    EXISTING,
    create_empty_outputs,
    log_lines,
    unpack_archive,
    copy_warehouse,
)
from chatledger.reports.audits import daily_load_counts
from chatledger.runtime import Scratch, ensure_dir
from chatledger.schemas import NUMBERED_TRANSCRIPT, SUMMARY, TRANSCRIPT, TRANSCRIPT_CSV
from chatledger.sinks.csv_files import read_csv, with_turn_index
from chatledger.sinks.tables import PERIOD, load_job_name
from chatledger.sources.archive import read_log_files, unpack
from chatledger.sources.dataset import load
from chatledger.sources.exports import ExportFiles

RANGE_START = datetime(2024, 3, 4, tzinfo=UTC)
RANGE_END = datetime(2024, 3, 11, tzinfo=UTC)
END_OF_INPUT = datetime(2024, 3, 15, tzinfo=UTC)
RUN_BOUNDARIES = ("2024/03/04", "2024/03/11")
EARLY_MARCH = "2024-03-0"


def batch_logs_to_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job from log files into empty outputs, and return its summary table."""
    outputs = create_empty_outputs(Scratch(spark))
    with Scratch(spark) as scratch:
        run_batch(
            scratch, read_log_files(spark, unpack_archive(scratch, data_dir)), outputs
        )
    return outputs.summary_table.read().select(SUMMARY.names)


def batch_logs_to_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job from log files into empty outputs, and return its transcript lines."""
    outputs = create_empty_outputs(Scratch(spark), numbered_lines=True)
    with Scratch(spark) as scratch:
        run_batch(
            scratch, read_log_files(spark, unpack_archive(scratch, data_dir)), outputs
        )
    return outputs.numbered_table.read().select(NUMBERED_TRANSCRIPT.names)


def batch_logs_to_csv(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Run the CSV-only batch job `runs` times; return the exported summaries and line counts."""
    outputs = create_empty_outputs(Scratch(spark), tables=False)
    with Scratch(spark) as scratch:
        log_dir = unpack_archive(scratch, data_dir)
        for _ in range(runs):
            run_batch(scratch, read_log_files(spark, log_dir), outputs)
    line_counts = (
        outputs.transcript_export.read()
        .groupBy(col("record_lookup_key").alias("record_key"))
        .agg(count("*").alias("line_rows"))
    )
    summaries = outputs.summary_export.read().select(SUMMARY.names).fillna("")
    return summaries.join(line_counts, "record_key", "left").fillna({"line_rows": 0})


def batch_then_compact(
    spark: SparkSession, data_dir: str, days: str = EARLY_MARCH
) -> DataFrame:
    """Export the archive as CSV, compact the matching days, and return the compacted lines."""
    with Scratch(spark) as scratch:
        outputs = create_empty_outputs(scratch, tables=False)
        run_batch(scratch, log_lines(spark, data_dir), outputs)
        files = ExportFiles.in_folder(scratch, outputs.exports)
        batches = compact(files, f"{PERIOD}={days}", Scratch(spark).path("batches"))
    lines = with_turn_index(read_csv(spark, batches.transcripts, TRANSCRIPT_CSV))
    return lines.select(NUMBERED_TRANSCRIPT.names).fillna("")


def append_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job against a populated warehouse, and return daily load counts."""
    outputs = copy_warehouse(Scratch(spark), data_dir)
    with Scratch(spark) as scratch:
        run_batch(scratch, log_lines(spark, data_dir), outputs)
    tables = {
        words.SUMMARIES: outputs.summary_table,
        words.TRANSCRIPTS: outputs.transcript_table,
    }
    summary_counts, line_counts = (
        daily_load_counts(table.read(), table.key, load_job_name() != EXISTING).select(
            lit(name).alias("table_name"), "*"
        )
        for name, table in tables.items()
    )
    return summary_counts.union(line_counts)


def backfill_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Publish in full the conversations that start in a time range, and return their summaries."""
    outputs = create_empty_outputs(Scratch(spark))
    with Scratch(spark) as scratch:
        run_batch(scratch, log_lines(spark, data_dir), outputs, scope=Scope(start, end))
    return outputs.summary_table.read().select(SUMMARY.names)


def reject_open_sessions(
    spark: SparkSession, data_dir: str, cutoff: datetime = END_OF_INPUT
) -> DataFrame:
    """Publish only conversations closed by the cutoff; return all with a `held_back` flag."""
    output_scratch = Scratch(spark)
    scope = Scope(cutoff=cutoff)
    with Scratch(spark) as scratch:
        run = run_batch(
            scratch,
            log_lines(spark, data_dir),
            create_empty_outputs(output_scratch),
            scope=scope,
        )
        columns = ["session_id", "record_key", "log_rows", "last_event_time"]
        return output_scratch.keep(
            run.considered.select(*columns, (~scope.includes()).alias("held_back"))
        )


def merge_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the archived conversations missing from the warehouse; return its summary table."""
    outputs = copy_warehouse(Scratch(spark), data_dir)
    with Scratch(spark) as scratch:
        run_backfill(scratch, log_lines(spark, data_dir), outputs)
    return outputs.summary_table.read().select(
        *SUMMARY.names, load_job_name().alias("source")
    )


def replace_partial_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archived conversations into the warehouse; return its transcript table."""
    output_scratch = Scratch(spark)
    join_key = "record_lookup_key"
    outputs = copy_warehouse(output_scratch, data_dir)
    existing_keys = load(spark, data_dir, words.TRANSCRIPTS).select(join_key).distinct()
    with Scratch(spark) as scratch:
        run = run_backfill(scratch, log_lines(spark, data_dir), outputs, replace=True)
        changes = output_scratch.keep(
            run.published.summaries.select(col("record_key").alias(join_key))
            .join(existing_keys.withColumn("source", lit("replaced")), join_key, "left")
            .fillna({"source": "inserted"})
        )
    lines = outputs.transcript_table.read().select(TRANSCRIPT.names)
    return lines.join(changes, join_key, "left").fillna({"source": EXISTING})


def incremental_batch_runs(
    spark: SparkSession, data_dir: str, boundaries: Sequence[str] = RUN_BOUNDARIES
) -> DataFrame:
    """Ingest the log files incrementally, one run per path range; return the final summary table.

    `first_run` and `last_run` are the first and last runs that ingested a row for the session.
    """
    output_scratch = Scratch(spark)
    path = col("file_path")
    lines = load(spark, data_dir, "log_lines")
    run_numbers = []
    with Scratch(spark) as scratch:
        log_dir = ensure_dir(spark, scratch.path("logs"))
        job = IncrementalJob(
            log_dir,
            output_scratch.path("state"),
            create_empty_outputs(output_scratch, exports=False),
        )
        for run_number, (lower, upper) in enumerate(
            pairwise(["", *boundaries, None]), start=1
        ):
            unpack(
                lines.filter((path >= lower) & (path < upper if upper else True)),
                log_dir,
            )
            run_numbers += [run_number for _ in job.run()]

    # The job does not count runs that find no files, so map its counter back to our run numbers.
    run_col = element_at(lit(run_numbers).cast("array<bigint>"), col("run").cast("int"))
    session_runs = (
        job.sessions.read()
        .groupBy(col("session").alias("session_id"))
        .agg(F.min(run_col).alias("first_run"), F.max(run_col).alias("last_run"))
    )
    summaries = job.outputs.summary_table.read().join(
        session_runs, "session_id", "left"
    )
    return summaries.select(*SUMMARY.names, "first_run", "last_run")
