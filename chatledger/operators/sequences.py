"""Mine frequent subsequences of any length by prefix growth.

MLlib's PrefixSpan requires one array per sequence and a maximum pattern length. Here sequences are
split into chunks, so that no row or task holds a very long one. A *match* is the earliest
occurrence of a pattern in a sequence. It stores all the state needed to extend it: `rest`, the
suffix of the chunk in which it ends, and `ahead`, a map from each item to the next chunk that
contains it.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    first,
    floor,
    map_from_entries,
    map_keys,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from chatledger.functions.text import fill_null
from chatledger.operators.timeline import Timeline, lag_value
from chatledger.runtime import Scratch

CHUNK_LENGTH = 256
_CHUNKS_PER_BUCKET = 4_096


def mine_frequent_sequences(
    scratch: Scratch,
    steps: DataFrame,
    min_sequences: int,
    chunk_length: int = CHUNK_LENGTH,
) -> DataFrame:
    """Return each `pattern` found in at least `min_sequences` sequences, with its count.

    `steps` has columns `sequence`, `position` and `item`. Positions must be consecutive from 1.
    Filter out infrequent items first to avoid unnecessary work.
    """
    chunks, metrics = scratch.keep_and_measure(
        _chunks(scratch, steps, chunk_length), later=count_if(col("chunk") > 0)
    )
    later_chunks = chunks.filter(col("chunk") > 0) if metrics["later"] else None
    # Deduplicate identical single-chunk sequences into one match, with their count as its `weight`.
    matches = (
        chunks.filter(col("chunk") == 0)
        .groupBy(when(size("ahead") > 0, col("sequence")).alias("sequence"), "rest")
        .agg(first("ahead").alias("ahead"), count("*").alias("weight"))
        .withColumn("pattern", array().cast("array<string>"))
    )
    levels = []
    while True:
        items = array_union("rest", map_keys("ahead"))
        candidates = matches.withColumn("item", explode(items)).withColumn(
            "pattern", array_append("pattern", col("item"))
        )
        counts = candidates.groupBy("pattern").agg(F.sum("weight").alias("sequences"))
        frequent, metrics = scratch.keep_and_measure(
            counts.filter(col("sequences") >= min_sequences), patterns=count("*")
        )
        levels.append(frequent)
        if not metrics["patterns"]:
            return reduce(DataFrame.union, levels)
        matches = scratch.keep(
            _advanced(candidates.join(frequent, "pattern", "left_semi"), later_chunks)
        )


def _chunks(scratch: Scratch, steps: DataFrame, chunk_length: int) -> DataFrame:
    chunk = floor((col("position") - 1) / chunk_length).alias("chunk")
    ordered_items = sort_array(collect_list(struct("position", "item")))["item"]
    chunks = scratch.keep(
        steps.groupBy("sequence", chunk).agg(ordered_items.alias("rest"))
    )

    items = chunks.select(
        "sequence", "chunk", explode(array_distinct("rest")).alias("item")
    )
    bucket = floor(col("chunk") / _CHUNKS_PER_BUCKET)
    item_timeline = Timeline(["sequence", "item"], bucket, ["chunk"])
    source_chunks = sequence(fill_null(col("before"), 0), col("chunk") - 1)
    next_chunk_lookup = (
        item_timeline.annotate(
            items.filter(col("chunk") > 0), before=lag_value(col("chunk"))
        )
        .select(
            "sequence",
            explode(source_chunks).alias("at"),
            struct("item", "chunk").alias("next"),
        )
        .groupBy("sequence", col("at").alias("chunk"))
        .agg(map_from_entries(collect_list("next")).alias("ahead"))
    )
    return chunks.join(next_chunk_lookup, ["sequence", "chunk"], "left").withColumn(
        "ahead", coalesce("ahead", create_map())
    )


def _advanced(candidates: DataFrame, later_chunks: DataFrame | None) -> DataFrame:
    """Advance each candidate past the first occurrence of its new item."""
    if later_chunks is not None:
        in_chunk = array_contains("rest", col("item"))
        chunk = col("ahead")[col("item")]
        unmatched = (
            candidates.filter(~in_chunk)
            .withColumn("chunk", chunk)
            .drop("rest", "ahead")
        )
        later_matches = unmatched.join(later_chunks, ["sequence", "chunk"]).drop(
            "chunk"
        )
        candidates = candidates.filter(in_chunk).unionByName(later_matches)
    suffix_start = array_position("rest", col("item")).cast("int") + 1
    return candidates.withColumn(
        "rest", F.slice("rest", suffix_start, size("rest"))
    ).drop("item")
