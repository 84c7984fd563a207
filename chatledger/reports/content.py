"""Intent, utterance and sentiment reports over the stored transcripts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from chatledger.functions.text import fold, fill_null
from chatledger.functions.times import MINUTE, period_index
from chatledger.functions.turns import is_answer
from chatledger.operators.ranking import top_n
from chatledger.operators.timeline import Timeline, lag_value
from chatledger.operators.versions import select_most_complete_summaries

# Number of intermediate groups that per-task sketches are merged into before the final merge.
SKETCH_GROUPS = 256


def intent_performance(
    transcripts: DataFrame, summaries: DataFrame, confidence_threshold: float = 0.7
) -> DataFrame:
    """Compute match counts, match confidence and conversation outcomes for each intent."""
    per_conversation = (
        transcripts.filter(is_answer() & col("record_lookup_key").isNotNull())
        .groupBy(col("record_lookup_key").alias("record_key"), "timestamp", "intent")
        .agg(F.max("match_confidence").alias("confidence"))
        .groupBy("record_key", "intent")
        .agg(
            count("*").alias("answers"),
            F.sum("confidence").alias("confidence"),
            count("confidence").alias("with_confidence"),
            count_if(col("confidence") < confidence_threshold).alias("unsure"),
        )
    )
    outcomes = select_most_complete_summaries(summaries).select(
        "record_key",
        col("escalated").eqNullSafe(True).cast("int").alias("escalated"),
        when(col("csat") > 0, col("csat")).alias("rating"),
    )
    return (
        per_conversation.join(outcomes, "record_key", "left")
        .groupBy("intent")
        .agg(
            F.sum("answers").alias("answers"),
            try_divide(F.sum("confidence"), F.sum("with_confidence")).alias(
                "mean_confidence"
            ),
            F.sum("unsure").alias("unsure"),
            count("*").alias("conversations"),
            count("escalated").alias("summarised"),
            avg("escalated").alias("escalation_rate"),
            avg("rating").alias("mean_csat"),
        )
    )


def extract_utterances(transcripts: DataFrame) -> DataFrame:
    """Return lines with non-blank customer text, adding the normalized text as `utterance`."""
    customer_lines = transcripts.filter(col("customer").rlike(r"[^ \t\r\n]"))
    return customer_lines.withColumn("utterance", fold(col("customer")))


def top_fallback_utterances(transcripts: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top utterances that triggered a fallback, ranked by conversation count."""
    counts = (
        extract_utterances(
            transcripts.filter(
                col("fallback_trigger") & col("record_lookup_key").isNotNull()
            )
        )
        .groupBy("utterance")
        .agg(
            count_distinct("record_lookup_key").alias("conversations"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    return top_n(counts, limit, desc("conversations"), asc("utterance"))


def frequent_utterances(
    transcripts: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return all utterances that make up at least `min_support` of the customer lines.

    Less frequent utterances may be included, but none below half of `min_support`. Counts come
    from frequent-items sketches, so the long tail is never shuffled. A sketch tracking m items has
    an error below 3.5 / m of the total, which here is less than a fifth of `min_support`.
    """
    max_items_tracked = math.ceil(20 / min_support)
    top_k = math.ceil(2 / min_support)
    sketches = (
        extract_utterances(transcripts)
        .withColumn("group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(utterance, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("lines"),
        )
        # Without a grouping key, an empty partition would yield a sketch that cannot be merged.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("lines").alias("total_lines"),
        )
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return sketches.select(
        estimates.alias("utterance", "estimated_lines"), "total_lines"
    ).filter(col("estimated_lines") >= col("total_lines") * (0.75 * min_support))


def sentiment_shift(transcripts: DataFrame) -> DataFrame:
    """Compute the net sentiment change and largest drop for conversations with multiple scores."""
    key = "record_lookup_key"
    score = col("sentiment_score")
    scored_lines = (
        transcripts.filter(col("sentiment_magnitude") > 0)
        .select(key, "timestamp", "sentiment_score")
        .dropna()
        .distinct()
    )
    timeline = Timeline(
        [key], period_index(col("timestamp"), MINUTE), ["timestamp", score]
    )
    first_score = min_by(score, timeline.sort_key())
    last_score = max_by(score, timeline.sort_key())
    score_drop = when(col("before") > score, col("before") - score)
    drop_sort_key = when(score_drop.isNotNull(), struct(-score_drop, "timestamp"))
    return (
        timeline.annotate(scored_lines, before=lag_value(score))
        .groupBy(key)
        .agg(
            count("*").alias("readings"),
            first_score.alias("first_score"),
            last_score.alias("last_score"),
            (last_score - first_score).alias("shift"),
            fill_null(F.max(score_drop), 0.0).alias("worst_drop"),
            min_by("timestamp", drop_sort_key).alias("drop_time"),
        )
        .filter(col("readings") > 1)
    )
