"""Request-response pairing, webhook health and latency reports."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    min_by,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from chatledger import vocabulary as words
from chatledger.functions.text import fill_null
from chatledger.functions.times import instant
from chatledger.operators.conversations import tie_breakers

LATENCY_QUANTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}


def pair_exchanges(logs: DataFrame) -> DataFrame:
    """Pair the earliest user request and agent response for each session and request id."""
    request_us = _first_time(words.USER_REQUEST)
    response_us = _first_time(words.AGENT_RESPONSE)
    return (
        _group_by_exchange(
            logs, words.USER_REQUEST, words.AGENT_RESPONSE, words.WEBHOOK_REQUEST
        )
        .agg(
            timestamp_micros(request_us).alias("asked_at"),
            _first_value(logs, words.USER_REQUEST, "message").alias("utterance"),
            timestamp_micros(response_us).alias("answered_at"),
            _first_value(logs, words.AGENT_RESPONSE, "intent").alias("intent"),
            _first_value(logs, words.AGENT_RESPONSE, "message").alias("reply"),
            _first_value(logs, words.AGENT_RESPONSE, "match_confidence").alias(
                "match_confidence"
            ),
            (response_us - request_us).alias("latency_us"),
            count_if(_is_log_type(words.USER_REQUEST)).alias("requests"),
            bool_or(_is_log_type(words.WEBHOOK_REQUEST)).alias("used_webhook"),
        )
        .dropna(how="all", subset=["asked_at", "answered_at"])
    )


def webhook_health(logs: DataFrame) -> DataFrame:
    """Report successful, failed and unanswered webhook calls and latency for each intent."""
    latency_us = _first_time(words.WEBHOOK_RESPONSE) - _first_time(
        words.WEBHOOK_REQUEST
    )
    has_failed = bool_or(_is_log_type(words.WEBHOOK_ERROR))
    calls = (
        _group_by_exchange(
            logs, words.WEBHOOK_REQUEST, words.WEBHOOK_RESPONSE, words.WEBHOOK_ERROR
        )
        .agg(
            bool_or(_is_log_type(words.WEBHOOK_REQUEST)).alias("is_call"),
            fill_null(_first_value(logs, words.WEBHOOK_REQUEST, "event"), "").alias(
                "intent"
            ),
            has_failed.alias("has_failed"),
            when(~has_failed, latency_us).alias("took_us"),
        )
        .filter("is_call")
    )
    return calls.groupBy("intent").agg(
        count("*").alias("calls"),
        count("took_us").alias("answered"),
        count_if("has_failed").alias("failed"),
        count_if(~col("has_failed") & col("took_us").isNull()).alias("silent"),
        (count_if("has_failed") / count("*")).alias("failure_rate"),
        (avg("took_us") / 1000).alias("mean_ms"),
        (F.max("took_us") / 1000).alias("max_ms"),
    )


def latency_quantiles(logs: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of response latency for each intent."""
    quantiles = percentile_approx(
        "latency_us", list(LATENCY_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        pair_exchanges(logs)
        .filter(col("latency_us").isNotNull())
        .groupBy("intent")
        .agg(
            count("*").alias("exchanges"),
            F.max("latency_us").alias("max_us"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )


def _group_by_exchange(logs: DataFrame, *log_types: str) -> GroupedData:
    return (
        logs.filter(col("log_type").isin(*log_types) & (col("request_id") != ""))
        .withColumn("micros", unix_micros(instant(col("timestamp"))))
        .filter(col("session").isNotNull() & col("micros").isNotNull())
        .groupBy("session", "request_id")
    )


def _is_log_type(log_type: str) -> Column:
    return col("log_type") == log_type


def _first_time(log_type: str) -> Column:
    return F.min(when(_is_log_type(log_type), col("micros")))


def _first_value(logs: DataFrame, log_type: str, column: str) -> Column:
    return min_by(
        column, when(_is_log_type(log_type), struct("micros", *tie_breakers(logs)))
    )
