"""Conversation flow reports: fallback streaks, escalations, intent transitions and paths."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc,
    avg,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    floor,
    inline,
    length,
    lit,
    max_by,
    min_by,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chatledger.functions.times import parse_epoch_seconds, instant
from chatledger.functions.turns import is_answer, is_escalation, is_fallback
from chatledger.operators import timeline
from chatledger.operators.conversations import build_turn_timeline
from chatledger.operators.ranking import top_n
from chatledger.runtime import Scratch

PATH_SEPARATOR = " > "
ANSWERS_PER_BUCKET = 10_000


def filter_answers(logs: DataFrame) -> DataFrame:
    """Return rows with a matched intent and a non-null session and timestamp."""
    return logs.filter(
        is_answer() & col("session").isNotNull() & col("timestamp").isNotNull()
    )


def answers_with_features(
    logs: DataFrame, **features: timeline.WindowFeature
) -> DataFrame:
    """Return answers with window `features` computed over each session's ordered answers."""
    return build_turn_timeline(logs).annotate(filter_answers(logs), **features)


def fallback_streaks(logs: DataFrame, min_length: int = 2) -> DataFrame:
    """Find runs of consecutive fallbacks, with the preceding and following intents."""
    intent = col("intent")
    answers = answers_with_features(
        logs,
        position=timeline.row_position(),
        streak=timeline.sum_before(~is_fallback()),
        before=timeline.lag_value(intent),
        after=timeline.lead_value(intent),
    )
    return (
        answers.filter(is_fallback())
        .groupBy("session", "streak")
        .agg(
            F.min("position").alias("first_position"),
            count("*").alias("streak_length"),
            instant(F.min("timestamp")).alias("started_at"),
            min_by("before", "position").alias("intent_before"),
            max_by("after", "position").alias("intent_after"),
        )
        .filter(col("streak_length") >= min_length)
        .drop("streak")
    )


def escalation_lead_up(logs: DataFrame) -> DataFrame:
    """Summarize the activity leading up to the first escalation in each escalated session."""
    answers = answers_with_features(
        logs,
        position=timeline.row_position(),
        escalations_before=timeline.sum_before(is_escalation()),
        fallbacks_before=timeline.sum_before(is_fallback()),
        last_topic=timeline.latest_before(when(~is_fallback(), col("intent"))),
        began=timeline.first_in_group(col("timestamp")),
        answers=timeline.group_aggregate(F.sum, lit(1)),
    )
    elapsed_seconds = parse_epoch_seconds(col("timestamp")) - parse_epoch_seconds(
        col("began")
    )
    return answers.filter(is_escalation() & (col("escalations_before") == 0)).select(
        "session",
        (col("position") - 1).alias("answers_before"),
        "fallbacks_before",
        "last_topic",
        elapsed_seconds.alias("seconds_to_escalate"),
        (col("answers") - col("position")).alias("answers_after"),
    )


def intent_transitions(logs: DataFrame) -> DataFrame:
    """Count transitions between consecutive intents, using null for session start and end."""
    answers = answers_with_features(
        logs, position=timeline.row_position(), after=timeline.lead_value(col("intent"))
    )
    start_edge = struct(
        lit(None).alias("from_intent"), col("intent").alias("to_intent")
    )
    next_edge = struct(
        col("intent").alias("from_intent"), col("after").alias("to_intent")
    )
    edges = when(col("position") == 1, array(start_edge, next_edge)).otherwise(
        array(next_edge)
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_intent"))
    return (
        answers.select("session", inline(edges))
        .groupBy("from_intent", "to_intent")
        .agg(
            count("*").alias("transitions"), count_distinct("session").alias("sessions")
        )
        .withColumn("share", col("transitions") / outgoing_total)
    )


def top_intent_paths(scratch: Scratch, logs: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most common end-to-end intent paths, with session counts and mean CSAT.

    Sessions are counted by path hash. Path strings are built only for the top candidates, each
    from one representative session, so no task has to collect every answer of a very large session.
    """
    intent = col("intent")
    is_intent_change = ~intent.eqNullSafe(col("before"))
    answers = answers_with_features(
        logs, position=timeline.row_position(), before=timeline.lag_value(intent)
    )
    step = when(is_intent_change, intent).alias("step")
    answers = scratch.keep(
        answers.select("session", "position", step, "feedback_score")
    )
    candidates = find_top_path_candidates(scratch, answers, limit)
    session_hashes = candidates.select(xxhash64("session").alias("hash"))
    steps = sort_array(collect_list(struct("position", "step")))
    paths = (
        answers.filter(col("step").isNotNull())
        .join(session_hashes, xxhash64("session") == col("hash"), "left_semi")
        .groupBy("session")
        .agg(array_join(steps["step"], PATH_SEPARATOR).alias("intent_path"))
        .join(candidates, "session")
        .select("intent_path", "sessions", "mean_csat")
    )
    return top_n(paths, limit, desc("sessions"), asc("intent_path"))


def find_top_path_candidates(
    scratch: Scratch, answers: DataFrame, limit: int
) -> DataFrame:
    """Return a representative `session` and metrics for the top `limit` shared paths, with ties.

    The path hash XORs a hash of each character and its offset in the path string, so it is
    order-sensitive but still supports map-side aggregation.
    """
    step_text = concat("step", lit(PATH_SEPARATOR))
    position = col("position")
    session_timeline = timeline.Timeline(
        ["session"], floor(position / ANSWERS_PER_BUCKET), ["position"]
    )
    with_offsets = session_timeline.annotate(
        answers, place=timeline.sum_before(length(step_text))
    )

    def hash_path(seed: int) -> Column:
        char_hashes = transform(
            split(step_text, ""),
            lambda char, index: xxhash64(lit(seed), col("place") + index, char),
        )
        return bit_xor(
            aggregate(
                char_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
            )
        )

    latest_rating = max_by("feedback_score", when(col("feedback_score") > 0, position))
    shared_paths = scratch.keep(
        with_offsets.groupBy("session")
        .agg(
            array(hash_path(1), hash_path(2)).alias("digest"),
            latest_rating.alias("rating"),
        )
        .groupBy("digest")
        .agg(
            F.min("session").alias("session"),
            count("*").alias("sessions"),
            avg("rating").alias("mean_csat"),
        )
        .filter(col("sessions") > 1)
    )
    min_sessions = (
        shared_paths.orderBy(desc("sessions"))
        .limit(limit)
        .agg(F.min("sessions"))
        .head()[0]
    )
    return shared_paths.filter(col("sessions") >= (min_sessions or 0))
