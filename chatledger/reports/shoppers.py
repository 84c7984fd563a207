"""Shopper reports: profiles, repeat contacts, retention, activity and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from chatledger import vocabulary as words
from chatledger.functions.text import fill_null
from chatledger.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    utc_day,
    utc_week_start,
)
from chatledger.functions.turns import has_known_shopper, is_answer
from chatledger.operators.components import connected_components
from chatledger.operators.timeline import (
    Timeline,
    latest_before,
    group_aggregate,
    salted_timeline,
    sum_before,
)
from chatledger.operators.versions import select_most_complete_summaries
from chatledger.runtime import Scratch

SHOPPER_KEY = "ext_shopper_id"
ACTIVITY_SPANS = (1, 7, 30)


def shopper_profiles(summaries: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Profile known shoppers: contacts, channels, escalations, fallbacks, last CSAT, top intent."""
    contacts = _deduplicated_contacts(summaries)
    top_intents = (
        transcripts.filter(is_answer())
        .select(col("record_lookup_key").alias("record_key"), "intent")
        .distinct()
        .join(contacts, "record_key")
        .groupBy(SHOPPER_KEY, "intent")
        .count()
        .groupBy(SHOPPER_KEY)
        .agg(min_by("intent", struct(-col("count"), "intent")).alias("top_intent"))
    )
    rating_sort_key = when(col("csat") > 0, struct("timestamp", "record_key"))
    profiles = contacts.groupBy(SHOPPER_KEY).agg(
        count("*").alias("conversations"),
        count_if("escalated").alias("escalations"),
        count_if(col("origin") == words.MESSAGING_ORIGIN).alias("bm_conversations"),
        fill_null(F.sum("num_fallback_triggered"), 0).alias("fallbacks"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        max_by("csat", rating_sort_key).alias("last_csat"),
    )
    return profiles.join(top_intents, SHOPPER_KEY, "left")


def repeat_contacts(
    summaries: DataFrame,
    resolved_after_seconds: int = DAY,
    lookback_seconds: int = 7 * DAY,
) -> DataFrame:
    """Return the shopper's next contact, prior contact count and resolution for each conversation.

    A range frame would put a high-volume shopper's entire lookback window in one task. Instead,
    each conversation adds two boundary events to its shopper's timeline, at its start and
    `lookback_seconds` earlier. The prior contact count is the difference of their running counts.
    """
    start_us = unix_micros("timestamp")
    sign = col("sign")

    def make_event(time_us: Column, event_sign: int) -> Column:
        return struct(time_us.alias("at"), lit(event_sign).alias("sign"))

    events = array(
        make_event(start_us, 0),
        make_event(start_us, 1),
        make_event(start_us - lookback_seconds * MICROS_PER_SECOND, -1),
    )
    is_contact = sign == 0
    contact = when(is_contact, struct("record_key", "at"))
    minute_bucket = floor(col("at") / (MINUTE * MICROS_PER_SECOND))
    annotated_events = Timeline(
        [SHOPPER_KEY], minute_bucket, ["at", is_contact, "record_key"]
    ).annotate(
        _deduplicated_contacts(summaries).select(
            SHOPPER_KEY, "record_key", "escalated", inline(events)
        ),
        earlier=sum_before(is_contact),
        forerunner=latest_before(contact),
    )
    # Attribute contact events to the previous conversation and boundary events to their own.
    target_key = when(is_contact, col("forerunner.record_key")).otherwise(
        col("record_key")
    )
    seconds_to_next = F.max(
        when(is_contact, expr(f"(at - forerunner.at) div {MICROS_PER_SECOND}"))
    )
    is_escalated = bool_or(~is_contact & col("escalated").eqNullSafe(True))
    return (
        annotated_events.groupBy(target_key.alias("record_key"), SHOPPER_KEY)
        .agg(
            F.max(contact["record_key"]).alias("next_record_key"),
            seconds_to_next.alias("seconds_to_next"),
            F.sum(sign * col("earlier")).alias("prior_week"),
            (
                ~is_escalated
                & fill_null(seconds_to_next >= resolved_after_seconds, True)
            ).alias("resolved"),
        )
        .filter(col("record_key").isNotNull())
    )


def shopper_retention(summaries: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each shopper's first active week."""
    shopper_weeks = _filter_known_shoppers(summaries).select(
        SHOPPER_KEY, utc_week_start(col("timestamp")).alias("week")
    )
    week_offset = (date_diff("week", "cohort_week") / 7).cast("bigint")
    return (
        shopper_weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(SHOPPER_KEY)))
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(count("*").alias("shoppers"))
        .withColumn(
            "cohort_size", F.max("shoppers").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("shoppers") / col("cohort_size"))
    )


def active_shoppers(summaries: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Estimate distinct active shoppers over trailing 1-, 7- and 30-day windows.

    One HyperLogLog sketch is built per day, and longer windows union the daily sketches.
    """
    daily_sketches = (
        _filter_known_shoppers(summaries)
        .groupBy(utc_day(col("timestamp")).alias("day"))
        .agg(
            F.max("timestamp").alias("last_start"),
            hll_sketch_agg(SHOPPER_KEY, sketch_bits).alias("sketch"),
        )
    )
    day_offset = col("days_later")

    def estimate_shoppers(window_days: int) -> Column:
        sketch = hll_union_agg(when(day_offset < window_days, col("sketch")))
        return hll_sketch_estimate(sketch).alias(f"shoppers_{window_days}d")

    return (
        daily_sketches.withColumn(
            "days_later", explode(lit(list(range(max(ACTIVITY_SPANS)))))
        )
        .groupBy(date_add("day", day_offset).alias("day"))
        .agg(
            F.max(when(day_offset == 0, col("last_start"))).alias("last_start"),
            *map(estimate_shoppers, ACTIVITY_SPANS),
        )
        .filter(col("last_start").isNotNull())
    )


def identity_groups(scratch: Scratch, logs: DataFrame) -> DataFrame:
    """Assign each known shopper to a connected component of shoppers linked by shared sessions."""
    session_shoppers = (
        logs.filter(has_known_shopper() & (col("session") != ""))
        .select("session", SHOPPER_KEY)
        .distinct()
    )
    # Linking to each session's minimum shopper id gives the same components as linking all pairs.
    edges = scratch.keep(
        salted_timeline("session", SHOPPER_KEY).annotate(
            session_shoppers, leader=group_aggregate(F.min, col(SHOPPER_KEY))
        )
    )
    components = connected_components(
        scratch, edges.select(SHOPPER_KEY, "leader")
    ).toDF(SHOPPER_KEY, "group_id")
    members = (
        edges.groupBy(SHOPPER_KEY)
        .agg(count_if(col(SHOPPER_KEY) == col("leader")).alias("sessions_led"))
        .join(components, SHOPPER_KEY, "left")
        .withColumn("group_id", coalesce("group_id", SHOPPER_KEY))
    )
    with_group_sizes = salted_timeline("group_id", SHOPPER_KEY).annotate(
        members,
        group_shoppers=group_aggregate(F.sum, lit(1)),
        group_sessions=group_aggregate(F.sum, col("sessions_led")),
    )
    return with_group_sizes.drop("sessions_led")


def _filter_known_shoppers(summaries: DataFrame) -> DataFrame:
    return summaries.filter(has_known_shopper() & col("timestamp").isNotNull())


def _deduplicated_contacts(summaries: DataFrame) -> DataFrame:
    return _filter_known_shoppers(select_most_complete_summaries(summaries))
