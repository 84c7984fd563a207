"""Compact small CSV exports into one ordered batch per export family."""

import logging
import re
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    inline,
    least,
    lit,
    struct,
)

from chatledger.functions.text import contains_after_start
from chatledger.runtime import Scratch, together
from chatledger.sinks.csv_files import DIALECT, format_csv_columns
from chatledger.sinks.outputs import Outputs, start_day
from chatledger.sinks.tables import PERIOD, new_load_id
from chatledger.sources.exports import (
    FAMILIES,
    EXPORT_SCHEMAS,
    SOURCE_ORDER,
    ExportFiles,
    CsvReadResult,
    in_family,
    parse_records,
)

log = logging.getLogger(__name__)

JOB = "compact"
UNREADABLE_EXPORTS = "unreadable_exports"
NOT_CSV = "not_csv"

_FULL_KEY_PATTERN = re.compile(r"(?s).*_\d{4}-\d\d-\d\dT[0-9:.]+Z")


class NothingToCompactError(ValueError):
    """Raised when either export family has no match for the pattern."""


class CompactionResult(NamedTuple):
    """Output directories written by a compaction."""

    summaries: str
    transcripts: str


def count_files(file_paths: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Count total and matching files per pattern and family, and flag if compaction can run."""
    rows = []
    for pattern in patterns:
        match_counts = {
            family: count_if(_matches_file_pattern(family, pattern))
            for family in FAMILIES
        }
        may_compact = least(*match_counts.values()) > 0
        rows += [
            struct(
                lit(pattern).alias("pattern"),
                lit(family).alias("family"),
                count_if(in_family(family)).alias("found"),
                match_counts[family].alias("matched"),
                may_compact.alias("may_compact"),
            )
            for family in FAMILIES
        ]
    return file_paths.agg(array(*rows).alias("counts")).select(inline("counts"))


def compact(files: ExportFiles, pattern: str, root: str) -> CompactionResult:
    """Compact all files whose path contains `pattern` into two batch directories under `root`.

    Rows are sorted by source path and position within the file, and this order holds across output
    part files. A rerun overwrites the batch; source files are not modified. Files that are not
    valid CSV are listed in the `unreadable_exports` table under `root`.
    """
    counts = count_files(files.names, [pattern]).collect()
    match_summary = ", ".join(
        f"{row.matched} of {row.found} in {row.family}" for row in counts
    )
    if not all(row.may_compact for row in counts):
        raise NothingToCompactError(f"files that match {pattern!r}: {match_summary}")
    log.info("compacting %s", match_summary)
    spark = files.names.sparkSession
    read_results = together(
        spark,
        *(
            partial(files.read, _matches_file_pattern(family, pattern))
            for family in FAMILIES
        ),
    )
    sorted_dfs = [
        parse_records(result.records.orderBy(*SOURCE_ORDER), schema)
        for result, schema in zip(read_results, EXPORT_SCHEMAS.values(), strict=True)
    ]
    return _write_batches(sorted_dfs, read_results, pattern, root)


def compact_by_key(
    scratch: Scratch, files: ExportFiles, pattern: str, root: str
) -> CompactionResult:
    """Like `compact`, but select rows whose record key contains `pattern`.

    Files written by this package hold many conversations, and their paths identify only the day.
    A full record key includes the day, so in that case the scan is pruned to that day's partition
    and legacy files named after the key.
    """
    sorted_dfs, read_results = [], []
    for family, schema in EXPORT_SCHEMAS.items():
        read_results.append(result := files.read(_may_contain_key(family, pattern)))
        rows = parse_records(result.records, schema)
        matching = rows.filter(col(schema.names[0]).contains(pattern))
        materialized, metrics = scratch.keep_and_measure(matching, found=F.count("*"))
        if not metrics["found"]:
            raise NothingToCompactError(f"no key in {family} matches {pattern!r}")
        sorted_dfs.append(materialized.orderBy(*SOURCE_ORDER))
    return _write_batches(sorted_dfs, read_results, pattern, root)


def quarantine_unreadable_files(
    read_results: Sequence[CsvReadResult], outputs: Outputs, job: str
) -> None:
    """Quarantine the paths of files that were skipped because they are not valid CSV."""
    files = reduce(
        lambda a, b: a.union(b), (result.unreadable for result in read_results)
    )
    if count := files.count():
        log.warning("export files that are not CSV, and were left out: %d", count)
        files = files.withColumn("reject_reason", lit(NOT_CSV))
        outputs.quarantine(UNREADABLE_EXPORTS, files, new_load_id(job))


def _may_contain_key(family: str, pattern: str) -> Column:
    if not _FULL_KEY_PATTERN.fullmatch(pattern):
        return in_family(family)
    day_prefix = concat(lit(f"{family}/{PERIOD}="), start_day(lit(pattern)), lit("/"))
    return col("file_path").startswith(day_prefix) | _matches_file_pattern(
        family, pattern
    )


def _matches_file_pattern(family: str, pattern: str) -> Column:
    return in_family(family) & contains_after_start(col("file_path"), pattern)


def _write_batches(
    sorted_dfs: list[DataFrame],
    read_results: list[CsvReadResult],
    pattern: str,
    root: str,
) -> CompactionResult:
    def write_batch(sorted_df: DataFrame, path: str) -> None:
        rows = sorted_df.drop(*SOURCE_ORDER)
        rows.select(format_csv_columns(rows.schema)).write.mode("overwrite").options(
            **DIALECT
        ).csv(path)

    # URL-encode the pattern so that slashes in it cannot point to another directory.
    suffix = quote(pattern, safe="")
    batch_dirs = CompactionResult(
        f"{root}/analytics_batch_{suffix}", f"{root}/conversations_batch_{suffix}"
    )
    write_tasks = (
        partial(write_batch, *pair) for pair in zip(sorted_dfs, batch_dirs, strict=True)
    )
    spark = sorted_dfs[0].sparkSession
    together(
        spark,
        *write_tasks,
        lambda: quarantine_unreadable_files(
            read_results, Outputs(spark, rejects=root), JOB
        ),
    )
    return batch_dirs
