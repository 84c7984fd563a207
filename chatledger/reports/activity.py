"""Daily volume, quality and concurrency reports over the warehouse tables."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    rint,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from chatledger.functions.text import fill_null
from chatledger.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
    utc_day,
)
from chatledger.functions.turns import is_answer, is_fallback
from chatledger.operators.timeline import Timeline, sum_before
from chatledger.operators.versions import select_most_complete_summaries


def daily_kpis(summaries: DataFrame) -> DataFrame:
    """Compute dashboard KPIs by day and channel, with daily and grand-total rollups."""
    depth = col("conversation_depth")
    rating = when(col("csat") > 0, col("csat"))
    aggregations = {
        "conversations": count("*"),
        "engaged": count_if(depth > 0),
        "with_fallback": count_if(col("num_fallback_triggered") > 0),
        "escalations": count_if("escalated"),
        "depth": F.sum(depth.cast("double")),
        "with_depth": count(depth),
        "rating": F.sum(rating.cast("double")),
        "rated": count(rating),
        "thousandths": F.sum(rint(col("sentiment_score") * 1000)),
        "with_sentiment": count("sentiment_score"),
    }
    day_origin_totals = (
        select_most_complete_summaries(summaries)
        .filter(col("timestamp").isNotNull())
        .groupBy(utc_day(col("timestamp")).alias("day"), "origin")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )

    def aggregate_level(level: str, grouped: GroupedData) -> DataFrame:
        def total(column: str) -> Column:
            return fill_null(F.sum(column), 0).alias(column)

        def ratio(numerator: str, denominator: str) -> Column:
            return try_divide(F.sum(numerator), F.sum(denominator))

        return grouped.agg(
            lit(level).alias("level"),
            total("conversations"),
            total("engaged"),
            total("with_fallback"),
            ratio("escalations", "conversations").alias("escalation_rate"),
            ratio("depth", "with_depth").alias("mean_depth"),
            total("rated"),
            ratio("rating", "rated").alias("mean_csat"),
            (ratio("thousandths", "with_sentiment") / 1000).alias("mean_sentiment"),
        )

    grand_total = aggregate_level("total", day_origin_totals.groupBy())
    return (
        aggregate_level("day_origin", day_origin_totals.groupBy("day", "origin"))
        .unionByName(
            aggregate_level("day", day_origin_totals.groupBy("day")),
            allowMissingColumns=True,
        )
        .unionByName(grand_total, allowMissingColumns=True)
        .select("level", "day", "origin", *grand_total.columns[1:])
    )


def fallback_rate_spikes(
    transcripts: DataFrame, baseline_days: int = 7, z_threshold: float = 3
) -> DataFrame:
    """Compute daily fallback rates and flag spikes by z-score against a trailing baseline."""
    daily_counts = (
        transcripts.filter(is_answer() & col("timestamp").isNotNull())
        .select("record_lookup_key", "timestamp", "intent")
        .distinct()
        .groupBy(utc_day(col("timestamp")).alias("day"))
        .agg(count("*").alias("answered"), count_if(is_fallback()).alias("missed"))
    )
    is_current_day = col("days_later") == 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)))

    baseline = col("baseline")
    standard_error = sqrt(baseline * (1 - baseline) / col("answers"))
    return (
        daily_counts.withColumn(
            "days_later", explode(lit(list(range(baseline_days + 1))))
        )
        .groupBy(date_add("day", "days_later").alias("day"))
        .agg(
            sum_if("answered", is_current_day).alias("answers"),
            sum_if("missed", is_current_day).alias("fallbacks"),
            (
                sum_if("missed", is_current_day) / sum_if("answered", is_current_day)
            ).alias("rate"),
            (
                sum_if("missed", ~is_current_day) / sum_if("answered", ~is_current_day)
            ).alias("baseline"),
        )
        .filter(col("answers").isNotNull())
        .withColumn("z", try_divide(col("rate") - baseline, standard_error))
        .withColumn("spike", fill_null(col("z") > z_threshold, False))
    )


def peak_concurrency(transcripts: DataFrame) -> DataFrame:
    """Compute the active conversation count and peak concurrency for each day.

    Conversations are split at day boundaries, so each day's running count is independent.
    """
    active_days = sequence(
        period_index(col("first"), DAY), period_index(col("last"), DAY)
    )
    conversation_days = (
        transcripts.filter(
            col("record_lookup_key").isNotNull() & col("timestamp").isNotNull()
        )
        .groupBy("record_lookup_key")
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .withColumn("day", explode(active_days))
    )
    day_start_us = col("day") * (DAY * MICROS_PER_SECOND)
    start_us = greatest(unix_micros("first"), day_start_us)
    end_us = least(unix_micros("last") + 1, day_start_us + DAY * MICROS_PER_SECOND)
    start_event = struct(start_us.alias("at"), lit(1).alias("change"))
    end_event = struct(end_us.alias("at"), lit(-1).alias("change"))
    concurrency_deltas = (
        conversation_days.select("day", inline(array(start_event, end_event)))
        .groupBy("day", "at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("entered"),
        )
    )
    daily_timeline = Timeline(
        ["day"], floor(col("at") / (MINUTE * MICROS_PER_SECOND)), ["at"]
    )
    active_count = col("active_before") + col("change")
    return (
        daily_timeline.annotate(
            concurrency_deltas, active_before=sum_before(col("change"))
        )
        .groupBy(date_from_unix_date(col("day").cast("int")).alias("day"))
        .agg(
            F.sum("entered").alias("conversations"),
            F.max(active_count).alias("peak"),
            timestamp_micros(min_by("at", struct(-active_count, "at"))).alias(
                "peak_time"
            ),
        )
    )
