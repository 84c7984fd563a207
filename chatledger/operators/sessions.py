"""Batch sessionization: split each session id into conversations by inactivity gap.

Rows are first aggregated into time cells no wider than the gap. A gap cannot occur within a cell,
so gaps are detected between cells, and the work per session is bounded by its time span rather
than its row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lit,
    timestamp_seconds,
    when,
)

from chatledger.functions.times import MINUTE, parse_epoch_seconds
from chatledger.functions.turns import record_key

WINDOW_KEYS = ("session", "window_start")
BAD_TIMESTAMP = "bad_timestamp"


def sessionize(logs: DataFrame, gap_seconds: int) -> DataFrame:
    """Return one row per conversation, ignoring logs with a null session or invalid timestamp."""
    cells = _aggregate_time_cells(
        logs, gap_seconds, F.min("timestamp").alias("least_text")
    )
    visit_no = F.sum(_is_conversation_start(gap_seconds).cast("bigint")).over(
        _running_window()
    )
    return (
        cells.withColumn("visit_no", visit_no)
        .groupBy("session", "visit_no")
        .agg(
            timestamp_seconds(F.min("first_second")).alias("window_start"),
            timestamp_seconds(F.max("last_second") + gap_seconds).alias("window_end"),
            F.sum("log_rows").alias("log_rows"),
            record_key(F.min("least_text")).alias("record_key"),
        )
    )


def compute_window_starts(logs: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the `window_start` for each non-empty time cell of each `session`."""
    start = F.max(when(_is_conversation_start(gap_seconds), col("first_second"))).over(
        _running_window()
    )
    return _aggregate_time_cells(logs, min(gap_seconds, MINUTE)).select(
        "session", "_cell", timestamp_seconds(start).alias("window_start")
    )


def with_window_start(
    logs: DataFrame, gap_seconds: int, window_starts: DataFrame | None = None
) -> DataFrame:
    """Add the conversation's `window_start` to each row that `sessionize` uses.

    If `window_starts` is a subset of the output of `compute_window_starts`, return only the rows
    of those conversations.
    """
    if window_starts is None:
        window_starts = compute_window_starts(logs, gap_seconds)
    return (
        _with_time_cell(logs, min(gap_seconds, MINUTE))
        .join(window_starts, ["session", "_cell"])
        .select(*logs.columns, "window_start")
    )


def gap_sensitivity(logs: DataFrame, gaps: Sequence[int]) -> DataFrame:
    """Compute conversation counts and sizes for each candidate gap in a single pass."""
    gap = col("gap_seconds")
    exploded_gaps = explode(lit(sorted(set(gaps))).cast("array<bigint>")).alias(
        "gap_seconds"
    )
    visit_no = F.sum(_is_conversation_start(gap).cast("bigint")).over(
        _running_window("gap_seconds")
    )
    conversations = (
        _aggregate_time_cells(logs, min(gaps))
        .select("*", exploded_gaps)
        .withColumn("visit_no", visit_no)
        .groupBy("session", "gap_seconds", "visit_no")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            (F.max("last_second") - F.min("first_second")).alias("seconds"),
        )
    )
    placeholder_rows = logs.sparkSession.range(1, numPartitions=1).select(exploded_gaps)
    return (
        conversations.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("gap_seconds")
        .agg(
            count("visit_no").alias("conversations"),
            count_if(col("visit_no") == 2).alias("split_sessions"),
            F.max("log_rows").alias("max_rows"),
            avg("seconds").alias("mean_seconds"),
        )
    )


def _with_time_cell(logs: DataFrame, width_seconds: int) -> DataFrame:
    with_seconds = logs.withColumn("_second", parse_epoch_seconds(col("timestamp")))
    return with_seconds.withColumn("_cell", floor(col("_second") / width_seconds))


def _aggregate_time_cells(
    logs: DataFrame, width_seconds: int, *extra_aggs: Column
) -> DataFrame:
    cells = (
        _with_time_cell(logs, width_seconds)
        .filter(col("session").isNotNull())
        .groupBy("session", "_cell")
        .agg(
            F.min("_second").alias("first_second"),
            F.max("_second").alias("last_second"),
            count("*").alias("log_rows"),
            *extra_aggs,
        )
        .filter(col("first_second").isNotNull())
    )
    prev_last_second = lag("last_second").over(
        Window.partitionBy("session").orderBy("_cell")
    )
    return cells.withColumn("idle_seconds", col("first_second") - prev_last_second)


def _is_conversation_start(gap_seconds: Column | int) -> Column:
    return col("idle_seconds").isNull() | (col("idle_seconds") >= gap_seconds)


def _running_window(*extra_keys: str) -> WindowSpec:
    return (
        Window.partitionBy("session", *extra_keys)
        .orderBy("_cell")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
