"""Read and write the log archive: one entry per line, at `<year>/<month>/<day>/<name>.json`."""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    format_string,
    lit,
    regexp_replace,
    when,
)

from chatledger.runtime import qualify_path
from chatledger.sources.files import TEXT_OPTIONS, relative_file_path

LINES_PER_FILE = 200_000
# Prefix, with an optional part number, that `unpack` adds to unsafe names and split files.
_PART_MARKER = "~unpacked{}~"


def is_log_file(path: Column) -> Column:
    """Check that a path relative to the log root has exactly three directories and ends in `.json`."""
    return path.rlike(r"\A([^/]*/){3}[^/]*\.json\z")


def filter_log_files(lines_df: DataFrame) -> DataFrame:
    """Keep only the lines whose `file_path` matches the archive layout."""
    return lines_df.filter(is_log_file(col("file_path")))


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the log files under `root` as one row of `file_path` and `line_text` per line."""
    return _lines(spark.read.options(**TEXT_OPTIONS).text(root), root)


def stream_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream the log lines under `root`, processing each file once regardless of its age."""
    return _lines(
        spark.readStream.options(**TEXT_OPTIONS, maxFileAge="36500d").text(root), root
    )


def unpack(
    lines_df: DataFrame, root: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write a DataFrame of `file_path`, `line_no` and `line_text` as text files under `root`.

    Large files are split into numbered parts so no single task writes the whole file. A marker
    prefix is added to parts after the first, and to names that Spark would treat as hidden or that
    would escape `root`. This module's readers strip it and report each line's original path.
    """
    escaped_path = regexp_replace(
        "file_path", r"(?<![^/])(?=[._/]|\z)", _PART_MARKER.format("")
    )
    part_index = floor((col("line_no") - 1) / lines_per_file)
    replacement = format_string(_PART_MARKER.format("%d") + "$0", part_index)
    part_path = regexp_replace(escaped_path, lit(r"[^/]+\z"), replacement)
    (
        lines_df.withColumn(
            "file_path", when(part_index == 0, escaped_path).otherwise(part_path)
        )
        .repartition("file_path")
        .sortWithinPartitions("file_path", "line_no")
        .select(
            "file_path", concat("line_text", lit("\n")).cast("binary").alias("line")
        )
        .mapInArrow(
            partial(_write_files, qualify_path(lines_df.sparkSession, root)),
            "path string",
        )
        .write.format("noop")
        .mode("append")
        .save()
    )


def _lines(scan_df: DataFrame, root: str) -> DataFrame:
    stored_path = relative_file_path(scan_df.sparkSession, root)
    original_path = regexp_replace(
        stored_path, f"(?<![^/])({_PART_MARKER.format('-?[0-9]*')})+", ""
    )
    file_path = (
        when(stored_path.contains("~"), original_path)
        .otherwise(stored_path)
        .alias("file_path")
    )
    return filter_log_files(scan_df.select(file_path, col("value").alias("line_text")))


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    uri = quote(root, safe="%/:@+=").replace("s3a://", "s3://", 1)
    file_system, base_path = FileSystem.from_uri(uri)
    for path, chunks in groupby(_file_parts(batches), itemgetter(0)):
        target_path = posixpath.join(base_path, path)
        target_dir = posixpath.dirname(target_path)
        file_system.create_dir(target_dir)
        # Write atomically via a temporary file, so retried or speculative tasks are safe.
        temp_path = posixpath.join(target_dir, f".{uuid.uuid4().hex}")
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            for _, chunk in chunks:
                stream.write(chunk.as_buffer())
        file_system.move(temp_path, target_path)
        yield pa.record_batch({"path": [path]})


def _file_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.BinaryScalar]]:
    """Yield the path and concatenated lines of each file in each batch."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["file_path"])
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), path_runs.run_ends])
        lines = pa.ListArray.from_arrays(offsets, batch["line"].cast(pa.binary()))
        yield from zip(
            path_runs.values.to_pylist(), pc.binary_join(lines, b""), strict=True
        )
