"""Data quality checks for inputs and reconciliation of independently written outputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    nullif,
    sha2,
    struct,
    unhex,
    when,
)

from chatledger.functions.times import instant, utc_day
from chatledger.functions.turns import is_fallback
from chatledger.operators.parsing import parse_entries, parse_envelopes
from chatledger.schemas import SUMMARY, TEXT, conform_to_schema
from chatledger.sources.archive import filter_log_files, is_log_file


def log_file_health(log_lines: DataFrame) -> DataFrame:
    """Report the total, rejected and duplicate line counts and time range of each archive file.

    A file's duplicate count is its accepted lines minus the distinct lines first seen in it. This
    needs only one aggregation by line hash and avoids sorting the copies of each line.
    """
    is_accepted = col("reject_reason").isNull()
    event_time = col("time")
    is_ingested = is_log_file(col("file_path"))
    file_and_digest_stats = (
        parse_entries(log_lines, "line_text")
        .withColumn("time", when(is_accepted, instant(col("timestamp"))))
        .withColumn(
            "digest", when(is_accepted & is_ingested, unhex(sha2("line_text", 256)))
        )
        .withColumn("path", col("file_path"))
        .groupingSets([["file_path"], ["digest"]], "file_path", "digest")
        .agg(
            F.min("path").alias("path"),
            count("*").alias("line_count"),
            count_if(~is_accepted).alias("refused"),
            count_if(is_accepted & event_time.isNull()).alias("bad_times"),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
        )
    )
    metric_columns = ["line_count", "refused", "bad_times", "first_time", "last_time"]
    is_file_row = col("file_path").isNotNull()
    duplicate_count = col("line_count") - col("refused") - col("new_texts")
    return (
        file_and_digest_stats.groupBy("path")
        .agg(
            *(
                F.max(when(is_file_row, col(name))).alias(name)
                for name in metric_columns
            ),
            count("digest").alias("new_texts"),
        )
        .withColumnRenamed("path", "file_path")
        .select(
            "file_path",
            is_ingested.alias("is_log_file"),
            "line_count",
            "refused",
            "bad_times",
            when(is_ingested, duplicate_count).otherwise(0).alias("repeats"),
            "first_time",
            "last_time",
        )
    )


def archive_topic_reconciliation(
    log_lines: DataFrame, messages: DataFrame
) -> DataFrame:
    """Count daily entries found in the archive, the topic or both, and the duplicates in each."""
    raw_entries = (
        filter_log_files(log_lines)
        .select(col("line_text").alias("text"), lit(True).alias("archived"))
        .union(messages.select("message_text", lit(False)))
    )
    entry_counts = (
        parse_envelopes(raw_entries, "text")
        .select("insert_id", "archived", instant(col("timestamp")).alias("time"))
        .dropna()
        .groupBy("insert_id")
        .agg(
            utc_day(F.min("time")).alias("day"),
            count_if("archived").alias("in_archive"),
            count_if(~col("archived")).alias("in_topic"),
        )
    )
    archive_count = col("in_archive")
    topic_count = col("in_topic")
    return entry_counts.groupBy("day").agg(
        count_if((archive_count > 0) & (topic_count > 0)).alias("in_both"),
        count_if(topic_count == 0).alias("archive_only"),
        count_if(archive_count == 0).alias("topic_only"),
        (F.sum(archive_count) - count_if(archive_count > 0)).alias("archive_repeats"),
        (F.sum(topic_count) - count_if(topic_count > 0)).alias("topic_repeats"),
    )


def warehouse_integrity(summaries: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Check that each record key has one summary, transcript lines and matching fallback counts."""
    combined = summaries.select(
        "record_key", "num_fallback_triggered", lit(True).alias("is_summary")
    ).unionByName(
        transcripts.select(
            col("record_lookup_key").alias("record_key"), "intent", "fallback_trigger"
        ),
        allowMissingColumns=True,
    )
    counts = combined.groupBy("record_key").agg(
        count("is_summary").alias("summary_rows"),
        count_if(col("is_summary").isNull()).alias("line_rows"),
        F.max("num_fallback_triggered").alias("stated_fallbacks"),
        count_if(is_fallback()).alias("fallback_lines"),
        count_if("fallback_trigger").alias("trigger_lines"),
    )
    summary_fallbacks = col("stated_fallbacks")
    status = (
        when(col("record_key").isNull(), "null_key")
        .when(col("summary_rows") == 0, "no_summary")
        .when(col("line_rows") == 0, "no_lines")
        .when(col("summary_rows") > 1, "repeated")
        .when(
            (summary_fallbacks == col("fallback_lines"))
            & (summary_fallbacks == col("trigger_lines")),
            "ok",
        )
        .otherwise("mismatch")
    )
    return counts.select("record_key", status.alias("status"), *counts.columns[1:])


def export_reconciliation(exported: DataFrame, stored: DataFrame) -> DataFrame:
    """Check, for each record key, whether any exported summary matches a stored summary."""
    # CSV cannot distinguish an empty string from null.
    string_columns = [field.name for field in SUMMARY if field.dataType == TEXT]
    empty_to_null = {name: nullif(name, lit("")) for name in string_columns}
    combined = (
        conform_to_schema(exported, SUMMARY)
        .withColumn("in_file", lit(True))
        .union(
            conform_to_schema(stored, SUMMARY).withColumns(
                {**empty_to_null, "in_file": lit(False)}
            )
        )
    )
    version_counts = combined.groupBy(SUMMARY.names).agg(
        count_if("in_file").alias("files"), count_if(~col("in_file")).alias("tables")
    )
    status = (
        when(F.sum("tables") == 0, "file_only")
        .when(F.sum("files") == 0, "table_only")
        .when(F.max(least("files", "tables")) > 0, "match")
        .otherwise("differs")
    )
    return (
        version_counts.filter(col("record_key").isNotNull())
        .groupBy("record_key")
        .agg(
            status.alias("status"),
            F.sum("files").alias("file_rows"),
            F.sum("tables").alias("table_rows"),
        )
    )


def batch_stream_differences(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Compare the batch summary with the streaming summaries for each session id."""
    summary = struct(SUMMARY.names)
    combined = batch.select("session_id", summary.alias("batch")).unionByName(
        stream.select("session_id", summary.alias("stream")), allowMissingColumns=True
    )
    status = (
        when(count("stream") == 0, "batch_only")
        .when(count("batch") == 0, "stream_only")
        .when(count("stream") > 1, "split")
        .when(F.max("batch") == F.max("stream"), "equal")
        .otherwise("differs")
    )
    return combined.groupBy("session_id").agg(
        status.alias("status"),
        F.max("batch.conversation_depth").alias("batch_depth"),
        count("stream").alias("stream_records"),
        F.sum("stream.conversation_depth").alias("stream_depth"),
    )


def daily_load_counts(df: DataFrame, key: str, is_new_row: Column) -> DataFrame:
    """Count rows before and after a load, and distinct keys after it, for each UTC day."""
    return df.groupBy(utc_day(col("timestamp")).alias("day")).agg(
        count_if(~is_new_row).alias("rows_before"),
        count("*").alias("rows_after"),
        count_distinct(key).alias("keys_after"),
    )
