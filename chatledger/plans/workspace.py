"""Helpers that set up a job's files, topic and tables from a directory of captured tables."""

from pyspark.sql import DataFrame, SparkSession

from chatledger import vocabulary as words
from chatledger.runtime import Scratch, ensure_dir
from chatledger.sinks.outputs import Outputs, Records
from chatledger.sinks.tables import new_load_id
from chatledger.sources.archive import filter_log_files, unpack
from chatledger.sources.dataset import load, ensure_parallelism
from chatledger.sources.exports import ExportFiles

EXISTING = "existing"


def log_lines(
    spark: SparkSession, data_dir: str, in_time_order: bool = False
) -> DataFrame:
    """Load the lines of the archive's log files, partitioned for parallel parsing."""
    order_columns = ("file_path", "line_no") if in_time_order else ()
    return ensure_parallelism(
        filter_log_files(load(spark, data_dir, "log_lines")), *order_columns
    )


def export_files(spark: SparkSession, data_dir: str) -> ExportFiles:
    """Load the captured export files."""
    return ExportFiles.in_table(load(spark, data_dir, "export_files"))


def unpack_archive(scratch: Scratch, data_dir: str) -> str:
    """Unpack the archive into text files and return their root directory."""
    root = ensure_dir(scratch.spark, scratch.path("logs"))
    unpack(load(scratch.spark, data_dir, "log_lines"), root)
    return root


def create_empty_outputs(
    scratch: Scratch,
    tables: bool = True,
    exports: bool = True,
    numbered_lines: bool = False,
) -> Outputs:
    """Create empty outputs in the scratch directory."""
    return Outputs(
        scratch.spark,
        warehouse=scratch.path("warehouse") if tables else None,
        exports=scratch.path("exports") if exports else None,
        numbered_lines=numbered_lines,
    )


def copy_warehouse(scratch: Scratch, data_dir: str) -> Outputs:
    """Create output tables seeded with the captured warehouse rows."""
    outputs = create_empty_outputs(scratch, exports=False)
    source_tables = (
        load(scratch.spark, data_dir, name)
        for name in (words.SUMMARIES, words.TRANSCRIPTS)
    )
    outputs.append(Records(*source_tables), new_load_id(EXISTING))
    return outputs
