"""Mine frequent intent sequences across sessions, allowing gaps between intents."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count_distinct,
    lit,
    try_divide,
)

from chatledger.operators.sequences import CHUNK_LENGTH, mine_frequent_sequences
from chatledger.operators.timeline import row_position
from chatledger.reports.flow import (
    PATH_SEPARATOR,
    answers_with_features,
    filter_answers,
)
from chatledger.runtime import Scratch


def frequent_intent_sequences(
    scratch: Scratch,
    logs: DataFrame,
    min_sessions: int = 10,
    min_support: Fraction = Fraction(1, 100),
    chunk_length: int = CHUNK_LENGTH,
) -> DataFrame:
    """Return sequences of two or more intents that meet both `min_sessions` and `min_support`."""
    session_counts, metrics = scratch.keep_and_measure(
        filter_answers(logs)
        .rollup("intent")
        .agg(count_distinct("session").alias("sessions")),
        sessions=F.max("sessions"),
    )
    total_sessions = metrics["sessions"] or 0
    min_count = max(min_sessions, math.ceil(total_sessions * min_support))
    pruned = logs.join(
        session_counts.filter(col("sessions") >= min_count), "intent", "left_semi"
    )
    steps = answers_with_features(pruned, position=row_position()).select(
        col("session").alias("sequence"), "position", col("intent").alias("item")
    )
    length = array_size("pattern").cast("bigint")
    return (
        mine_frequent_sequences(scratch, steps, min_count, chunk_length)
        .filter(length > 1)
        .select(
            array_join("pattern", PATH_SEPARATOR).alias("pattern"),
            length.alias("pattern_length"),
            col("sequences").alias("sessions"),
            try_divide("sequences", lit(total_sessions)).alias("support"),
        )
    )
