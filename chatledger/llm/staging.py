"""Helpers for materializing intermediate results and joining them back to a corpus."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from chatledger.runtime import Scratch

BROADCAST_BYTES = 16 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Yield shared scratch space, cleaning up each step's shuffle files once it is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_lookup(
    scratch: Scratch, rows: DataFrame, row_bytes: Column | int
) -> DataFrame:
    """Materialize one side of a join, with a broadcast hint if it fits in `BROADCAST_BYTES`.

    A larger lookup is shuffled. Because it is a plain table, Spark can split skewed join keys.
    """
    lookup_df, metrics = scratch.keep_and_measure(rows, size=F.sum(lit(row_bytes)))
    return (
        broadcast(lookup_df) if (metrics["size"] or 0) <= BROADCAST_BYTES else lookup_df
    )


def sanitize_text(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def content_hash(content: Column) -> Column:
    """Hash a text to a 128-bit shuffle key that, unlike an id, is never null or ambiguous."""
    return unhex(substring(sha2(content, 256), 1, 32))


def unique_column_name() -> str:
    """Generate a column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def join_lookup(
    rows: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join the lookup on `key` as a nullable struct column; return the result and column name."""
    match_col = unique_column_name()
    key_col = unique_column_name()
    right_df = lookup_df.select(
        col("key").alias(key_col), F.struct("*").alias(match_col)
    )
    return rows.join(right_df, key == col(key_col), "left").drop(key_col), match_col


def fetch_texts_by_key(
    scratch: Scratch, texts: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Join each key's `text` and occurrence count (`copies`) to `keys_df` and materialize the result.

    Texts are filtered by a semi join on a short hash, so more keys fit in a broadcast and Spark can
    split a skewed join. Duplicates are then aggregated map-side, so a hot key cannot overload a task.
    """
    keys_df = scratch.keep(keys_df)
    hashes_df = materialize_lookup(
        scratch, keys_df.select(xxhash64("key").alias("hash")), 32
    )
    matched_df = texts.join(hashes_df, xxhash64("key") == col("hash"), "left_semi")
    deduped_df = matched_df.groupBy("key").agg(
        first("text").alias("text"), count("*").alias("copies")
    )
    return scratch.keep(deduped_df.join(keys_df, "key"))


def flatten_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name()
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)
