"""Build conversation summaries and transcripts from flat log rows.

Rows are grouped into conversations by `keys`: the session id in the batch job, or the id and window
start when sessions are split on inactivity gaps. Results retain `keys` and the raw `timestamp`
string; use `schemas.conform_to_schema` to convert them to a table's schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    rint,
    struct,
    substring,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from chatledger import vocabulary as words
from chatledger.functions import turns
from chatledger.functions.numbers import round_thousandths
from chatledger.functions.text import fill_null
from chatledger.functions.times import MICROS_PER_SECOND, MINUTE, instant
from chatledger.operators.timeline import (
    Timeline,
    lead_value,
    first_in_group,
    group_aggregate,
    row_position,
)
from chatledger.rules import Rules
from chatledger.runtime import Scratch
from chatledger.schemas import SUMMARY

SESSION_KEYS = ("session",)
BAD_SESSION = "bad_session"
ROW_ID = "row_id"

_MAX_INSTANT_SENTINEL = 2**62
_DOUBLE_EPSILON = 2.0**-52


def build_turn_timeline(
    logs: DataFrame, keys: Sequence[str] = SESSION_KEYS, rules: Rules = Rules()
) -> Timeline:
    """Order turns by timestamp string, or by parsed time first if `rules.order_by_instant`."""
    order = ["timestamp", *tie_breakers(logs)]
    minute = _minute_bucket(fill_null(col("timestamp"), ""))
    if rules.order_by_instant:
        micros = fill_null(
            unix_micros(instant(col("timestamp"))), _MAX_INSTANT_SENTINEL
        )
        minute = floor(micros / (MINUTE * MICROS_PER_SECOND))
        order = [micros, *order]
    return Timeline(keys, minute, order, may_crowd=True)


def tie_breakers(logs: DataFrame) -> list[Column | str]:
    """Return the sort columns for rows with equal timestamps: arrival order (`seq`), if present.

    Otherwise sort by content, so that results do not depend on input order or file boundaries.
    If present, `row_id` orders exact duplicates so that large runs of them can be split.
    """
    if "seq" in logs.columns:
        return ["seq"]
    rank = lit(len(words.EXCHANGE_ORDER))
    for index, log_type in enumerate(words.EXCHANGE_ORDER):
        rank = when(col("log_type") == log_type, index).otherwise(rank)
    content_cols = [rank, "log_type", "request_id", "raw_payload"]
    return [*content_cols, ROW_ID] if ROW_ID in logs.columns else content_cols


def with_row_id(logs: DataFrame) -> DataFrame:
    """Add a unique row id. The ids are only stable across reads once the rows are materialised."""
    return logs.withColumn(ROW_ID, monotonically_increasing_id())


def summarize(
    scratch: Scratch,
    logs: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    rules: Rules = Rules(),
    **extra_aggs: Column,
) -> DataFrame:
    """Materialise one summary per valid conversation, including any `extra_aggs`.

    The logs are aggregated once and only rescanned if a sentiment score is on a rounding boundary.
    """
    totals, metrics = scratch.keep_and_measure(
        aggregate_conversations(logs, keys, rules, **extra_aggs),
        undecided=count_if("_undecided"),
    )
    total = col("_total")
    if metrics["undecided"]:
        ordered_sums = sum_sentiment_in_order(
            logs, totals.filter("_undecided"), build_turn_timeline(logs, keys, rules)
        )
        totals = totals.join(scratch.keep(ordered_sums), list(keys), "left")
        total = coalesce("_total_in_order", total)
    return (
        totals.withColumn(
            "_mean", fill_null(try_divide(total, "conversation_depth"), 0.0)
        )
        .withColumn("sentiment_score", round_thousandths(col("_mean")))
        .select(*keys, *SUMMARY.names, *extra_aggs)
    )


def aggregate_conversations(
    logs: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    rules: Rules = Rules(),
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate logs for `summarize`; `_undecided` flags an order-sensitive sentiment `_total`."""
    sort_key = build_turn_timeline(logs, keys, rules).sort_key()
    term = _sentiment_term()
    start = first_timestamp(rules)

    def last_where(name: str, condition: Column, default: str | int) -> Column:
        return fill_null(max_by(name, when(condition, sort_key)), default)

    has_shopper_id = col("ext_shopper_id") != words.UNKNOWN_SHOPPER
    aggregates = {
        "record_key": turns.record_key(start),
        "timestamp": start,
        "session_id": col("session"),
        "num_fallback_triggered": count_if(turns.is_fallback(rules)),
        "escalated": bool_or(turns.is_escalation()),
        "origin": turns.channel(),
        "conversation_depth": count_if(turns.counts_toward_depth(rules)),
        "csat": last_where("feedback_score", col("feedback_score") > 0, words.UNRATED),
        "ext_shopper_id": last_where(
            "ext_shopper_id", has_shopper_id, words.UNKNOWN_SHOPPER
        ),
        "_total": F.sum(term),
        "_undecided": _is_order_sensitive(rules),
        "_broken": bool_or(_is_missing_required_field()),
        **extra_aggs,
    }
    return (
        logs.filter(col("session").isNotNull())
        .groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .filter(~col("_broken"))
    )


def sum_sentiment_in_order(
    logs: DataFrame, conversations: DataFrame, timeline: Timeline
) -> DataFrame:
    """Sum the non-zero sentiment terms of `conversations` in row order, in a spillable window."""
    keys = list(timeline.keys)
    key_hashes = conversations.select(xxhash64(*keys).alias("_hash"))
    window = (
        Window.partitionBy(*keys)
        .orderBy(*timeline.order)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        logs.filter((col("sentiment_magnitude") != 0) & (col("sentiment_score") != 0))
        # Join on the key hash so that Spark can split hot keys here; collisions are harmless.
        .join(key_hashes, xxhash64(*keys) == col("_hash"), "left_semi")
        .select(*keys, F.sum(_sentiment_term()).over(window).alias("_total_in_order"))
        .distinct()
    )


def transcribe(
    logs: DataFrame, keys: Sequence[str] = SESSION_KEYS, rules: Rules = Rules()
) -> DataFrame:
    """Build one numbered transcript line per log row of each valid conversation."""
    fallback = turns.is_fallback(rules)
    # Share one struct between both features so that each bucket's first row is looked up once.
    turn_info = struct("timestamp", fallback.alias("is_fallback"))
    lines = build_turn_timeline(logs, keys, rules).annotate(
        logs,
        turn_index=row_position(),
        _first=first_in_group(turn_info),
        _next=lead_value(turn_info),
        _broken=group_aggregate(F.max, _is_missing_required_field()),
    )
    last_row_trigger = (
        lit(False) if rules.no_trigger_wrap else col("_first.is_fallback")
    )
    is_customer = turns.is_customer_turn()
    return lines.filter(~col("_broken")).select(
        *keys,
        turns.record_key(col("_first.timestamp")).alias("record_lookup_key"),
        "turn_index",
        "timestamp",
        when(is_customer, col("message")).otherwise("").alias("customer"),
        when(is_customer, "").otherwise(col("message")).alias("agent"),
        "intent",
        "event",
        "sentiment_score",
        "sentiment_magnitude",
        coalesce("_next.is_fallback", last_row_trigger).alias("fallback_trigger"),
        "match_confidence",
    )


def first_timestamp(rules: Rules = Rules()) -> Column:
    """Return an aggregate expression for the timestamp string of a conversation's first row."""
    if not rules.order_by_instant:
        return F.min("timestamp")
    event_time = instant(col("timestamp"))
    return min_by("timestamp", struct(event_time.isNull(), event_time, "timestamp"))


def find_failed_conversations(
    logs: DataFrame, keys: Sequence[str] = SESSION_KEYS
) -> DataFrame:
    """Return conversations with a null session, timestamp or log type, with invalid row counts."""
    counts = logs.groupBy(*keys).agg(
        lit(BAD_SESSION).alias("reject_reason"),
        count("*").alias("log_rows"),
        count_if(col("timestamp").isNull()).alias("null_timestamps"),
        count_if(col("log_type").isNull()).alias("null_log_types"),
    )
    null_count = col("null_timestamps") + col("null_log_types")
    return counts.filter(col("session").isNull() | (null_count > 0))


def get_failed_rows(
    logs: DataFrame, failed: DataFrame, keys: Sequence[str] = SESSION_KEYS
) -> DataFrame:
    """Return all log rows of the `failed` conversations, with a `reject_reason`."""
    join_condition = [
        col(f"logs.{key}").eqNullSafe(col(f"failed.{key}")) for key in keys
    ]
    failed_rows = logs.alias("logs").join(
        failed.alias("failed"), join_condition, "left_semi"
    )
    return failed_rows.withColumn("reject_reason", lit(BAD_SESSION))


def _minute_bucket(timestamp: Column) -> Column:
    """Return an order-preserving prefix: the minute if ISO format, or 100 seconds of epoch time."""
    is_iso = substring(timestamp, 5, 1) == "-"
    return substring(timestamp, 1, when(is_iso, len("YYYY-MM-DDTHH:MM")).otherwise(8))


def _is_missing_required_field() -> Column:
    return col("timestamp").isNull() | col("log_type").isNull()


def _sentiment_term() -> Column:
    return col("sentiment_score") * col("sentiment_magnitude")


def _is_order_sensitive(rules: Rules) -> Column:
    """Return an aggregate that checks whether summation order could change the rounded sentiment.

    The score is defined by a left-to-right floating-point sum, which cannot be split across tasks.
    Summing n terms in any other order differs by less than n * epsilon * sum(|term|), so the
    rounded result is the same unless the mean is within that error of a rounding boundary.
    """
    term = _sentiment_term()
    depth = count_if(turns.counts_toward_depth(rules))
    n = count_if(term != 0)
    thousandths = try_divide(F.sum(term), depth) * 1000
    error_bound = (
        try_divide(F.sum(F.abs(term)), depth) * 1000 * (n + 2) * 2 * _DOUBLE_EPSILON
    )
    boundary_distance = 0.5 - F.abs(thousandths - rint(thousandths))
    return (n > 2) & (boundary_distance <= error_bound)
