"""Analytics and machine learning queries over conversation data."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatledger import vocabulary as words
from chatledger.models import (
    escalation_chain,
    intent_patterns,
    outcomes,
    utterances,
    volume,
)
from chatledger.reports import activity, content, exchanges, flow, shoppers
from chatledger.runtime import Scratch
from chatledger.sources.dataset import load

LOGS_TRAIN_BEFORE = datetime(2024, 3, 8, tzinfo=UTC)
RATINGS_TRAIN_BEFORE = datetime(2024, 2, 15, tzinfo=UTC)
FORECAST_FROM = datetime(2024, 2, 23, tzinfo=UTC)


def pair_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request-response pair, with its latency."""
    return exchanges.pair_exchanges(_load_logs(spark, data_dir))


def webhook_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize webhook successes, failures, missing responses and latency per intent."""
    return exchanges.webhook_health(_load_logs(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bot's median and tail response latency per intent."""
    return exchanges.latency_quantiles(_load_logs(spark, data_dir))


def fallback_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive fallbacks and report how each ended."""
    return flow.fallback_streaks(_load_logs(spark, data_dir))


def escalation_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic, failures and elapsed time before each escalation to a human agent."""
    return flow.escalation_lead_up(_load_logs(spark, data_dir))


def intent_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between intents, including session starts and ends."""
    return flow.intent_transitions(_load_logs(spark, data_dir))


def top_intent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most common end-to-end intent paths, with their ratings."""
    return _materialize_result(flow.top_intent_paths, _load_logs(spark, data_dir))


def daily_conversation_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dashboard KPIs by day and channel, with subtotals."""
    return activity.daily_kpis(_load_summaries(spark, data_dir))


def fallback_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fallback rate and flag spikes relative to the preceding week."""
    return activity.fallback_rate_spikes(_lines(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent conversations per day."""
    return activity.peak_concurrency(_lines(spark, data_dir))


def intent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize matches, confidence, escalations and ratings per intent."""
    return content.intent_performance(
        _lines(spark, data_dir), _load_summaries(spark, data_dir)
    )


def top_fallback_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 utterances that most often triggered a fallback."""
    return content.top_fallback_utterances(_lines(spark, data_dir))


def approx_frequent_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent customer utterances, with sketch-based count estimates."""
    return content.frequent_utterances(_lines(spark, data_dir))


def sentiment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sentiment change within each conversation and locate the largest drop."""
    return content.sentiment_shift(_lines(spark, data_dir))


def shopper_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one customer service profile per identified shopper."""
    return shoppers.shopper_profiles(
        _load_summaries(spark, data_dir), _lines(spark, data_dir)
    )


def repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure first-contact resolution: no escalation and no repeat contact within a day."""
    return shoppers.repeat_contacts(_load_summaries(spark, data_dir))


def shopper_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shopper retention in subsequent weeks for each weekly cohort."""
    return shoppers.shopper_retention(_load_summaries(spark, data_dir))


def approx_active_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active shoppers for each day."""
    return shoppers.active_shoppers(_load_summaries(spark, data_dir))


def shopper_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shopper IDs connected by shared sessions, such as members of a household."""
    return _materialize_result(shoppers.identity_groups, _load_logs(spark, data_dir))


def escalation_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the escalation probability and expected remaining responses per intent."""
    return escalation_chain.escalation_probability(
        Scratch(spark), _load_logs(spark, data_dir)
    )


def frequent_intent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent intent sequences of any length across sessions."""
    return _materialize_result(
        intent_patterns.frequent_intent_sequences, _load_logs(spark, data_dir)
    )


def predict_escalation(
    spark: SparkSession,
    data_dir: str,
    train_before: str = f"{LOGS_TRAIN_BEFORE:%Y-%m-%d}",
) -> DataFrame:
    """Predict a session's escalation probability from its first three responses."""
    return outcomes.predict_escalation(
        Scratch(spark), _load_logs(spark, data_dir), train_before
    )


def predict_csat(
    spark: SparkSession, data_dir: str, train_before: datetime = RATINGS_TRAIN_BEFORE
) -> DataFrame:
    """Predict CSAT ratings for recent conversations, both rated and unrated."""
    return outcomes.predict_csat(
        Scratch(spark), _load_summaries(spark, data_dir), train_before
    )


def suggest_fallback_intents(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = LOGS_TRAIN_BEFORE,
    features: int = utterances.HASHED_FEATURES,
) -> DataFrame:
    """Suggest the nearest known intent for recent utterances, including fallbacks."""
    suggest = partial(
        utterances.suggest_intents, train_before=train_before, features=features
    )
    return _materialize_result(suggest, _load_logs(spark, data_dir))


def fallback_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster fallback utterances into 12 topics as candidates for new intents."""
    return utterances.cluster_fallback_utterances(
        Scratch(spark), _lines(spark, data_dir)
    )


def forecast_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FORECAST_FROM,
    half_life_weeks: int = volume.HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return forecast and actual hourly conversation volume for one week."""
    return volume.forecast_week(
        _load_summaries(spark, data_dir), start, half_life_weeks
    )


def _materialize_result(
    transform: Callable[[Scratch, DataFrame], DataFrame], rows: DataFrame
) -> DataFrame:
    """Materialize a transform's result and release its much larger intermediate tables."""
    with Scratch(rows.sparkSession) as scratch:
        return Scratch(rows.sparkSession).keep(transform(scratch, rows))


def _load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "parsed_logs")


def _load_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, words.SUMMARIES)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, words.TRANSCRIPTS)
