"""Deduplicate warehouse records left by job reruns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from chatledger.schemas import SUMMARY, TRANSCRIPT


def select_most_complete_summaries(
    summaries: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Keep the highest-depth row per non-null key, breaking ties by the other columns in order."""
    tiebreakers = [
        name
        for name in SUMMARY.names
        if name not in ("record_key", "conversation_depth")
    ]
    return (
        summaries.filter(col("record_key").isNotNull())
        .groupBy("record_key")
        .agg(
            F.max(struct("conversation_depth", *tiebreakers)).alias("fullest"),
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        )
        .select("record_key", "fullest.*", *extra_aggs)
        .select(*SUMMARY.names, *extra_aggs)
    )


def dedupe_summaries(summaries: DataFrame) -> DataFrame:
    """Keep the most complete row per key, counting its stored `copies` and distinct `versions`."""
    versions = summaries.groupBy(SUMMARY.names).count()
    return select_most_complete_summaries(
        versions, copies=F.sum("count"), versions=count("*")
    )


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate transcript lines with a non-null key and count their `copies`.

    `fallback_trigger` is set if it is set on any duplicate.
    """
    dedupe_keys = [name for name in TRANSCRIPT.names if name != "fallback_trigger"]
    return (
        lines.filter(col("record_lookup_key").isNotNull())
        .groupBy(dedupe_keys)
        .agg(
            F.max("fallback_trigger").alias("fallback_trigger"),
            count("*").alias("copies"),
        )
        .select(*TRANSCRIPT.names, "copies")
    )
