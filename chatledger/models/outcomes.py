"""Predict conversation outcomes: escalation and CSAT rating."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    count_if,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from chatledger import vocabulary as words
from chatledger.functions.text import fill_null
from chatledger.functions.times import as_utc
from chatledger.functions.turns import is_answer, is_escalation, is_fallback
from chatledger.operators.conversations import build_turn_timeline
from chatledger.operators.timeline import sum_before
from chatledger.operators.versions import select_most_complete_summaries
from chatledger.rules import Rules
from chatledger.runtime import Scratch

LOWEST_RATING, HIGHEST_RATING = 1, 5


def build_opening_features(logs: DataFrame, num_answers: int = 3) -> DataFrame:
    """Build per-session features from the rows up to and including the first `num_answers` answers.

    Sessions that have fewer answers or escalate within them are excluded. The result also includes
    `began`, the first timestamp string, and the label `escalated`.
    """
    valid_logs = logs.dropna(subset=["session", "timestamp"])
    in_opening = F.col("answers_before") < num_answers
    ends_opening = (F.col("answers_before") == num_answers - 1) & is_answer()
    fallback = is_fallback(Rules(fallback_anywhere=True))
    sentiment = when(
        in_opening & (F.col("sentiment_magnitude") > 0), F.col("sentiment_score")
    )
    confidence = when(in_opening & is_answer(), F.col("match_confidence"))
    return (
        build_turn_timeline(valid_logs)
        .annotate(valid_logs, answers_before=sum_before(is_answer()))
        .groupBy("session")
        .agg(
            F.min("timestamp").alias("began"),
            bool_or(~in_opening & is_escalation()).alias("escalated"),
            bool_or(in_opening & is_escalation()).alias("escalated_early"),
            F.max(when(ends_opening, F.col("intent"))).alias("last_intent"),
            count_if(ends_opening & fallback).alias("ends_on_fallback"),
            count_if(in_opening & fallback).alias("fallbacks"),
            _clip(avg(confidence), 0, 1).alias("confidence"),
            _clip(fill_null(avg(sentiment), 0.0), -1, 1).alias("mood"),
        )
        .filter(F.col("last_intent").isNotNull() & ~F.col("escalated_early"))
        .drop("escalated_early")
    )


def predict_escalation(
    scratch: Scratch, logs: DataFrame, train_before: str
) -> DataFrame:
    """Predict the escalation probability of sessions that start at or after `train_before`.

    Fits a logistic regression on the opening features of earlier sessions. Timestamps are compared
    as strings.
    """
    hasher = FeatureHasher(
        inputCols=[
            "last_intent",
            "ends_on_fallback",
            "fallbacks",
            "confidence",
            "mood",
        ],
        outputCol="features",
        numFeatures=4_096,
    )
    is_train = F.col("began") < train_before
    sessions, metrics = scratch.keep_and_measure(
        build_opening_features(logs),
        known=count_if(is_train),
        escalated=count_if(is_train & F.col("escalated")),
    )
    sessions = hasher.transform(sessions)
    scored = sessions.filter(~is_train)
    if 0 < metrics["escalated"] < metrics["known"]:
        # Keep the total penalty constant so that regularisation weakens as the training set grows.
        lr = LogisticRegression(
            regParam=3 / metrics["known"], standardization=False, tol=1e-5
        )
        train_df = sessions.filter(is_train).withColumn(
            "label", F.col("escalated").cast("double")
        )
        # Save and reload the model to drop its SparkSession reference, which tasks cannot serialise.
        model_path = scratch.new_path()
        lr.fit(train_df).save(model_path)
        scored = LogisticRegressionModel.load(model_path).transform(scored)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((metrics["escalated"] + 1) / (metrics["known"] + 2))
    return scored.select("session", "escalated", probability.alias("probability"))


def predict_csat(
    scratch: Scratch, summaries: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict CSAT for conversations at or after `train_before`, training on earlier rated ones."""
    features = [
        _clip(F.col("num_fallback_triggered"), 0, 4),
        F.col("escalated"),
        _clip(fill_null(F.col("sentiment_score"), 0.0), -0.5, 0.5),
        log1p(greatest("conversation_depth", lit(0))),
        F.col("origin") == words.MESSAGING_ORIGIN,
    ]
    rating = when(F.col("csat").between(LOWEST_RATING, HIGHEST_RATING), F.col("csat"))
    is_train = F.col("is_earlier") & F.col("csat").isNotNull()
    conversations, metrics = scratch.keep_and_measure(
        select_most_complete_summaries(summaries).select(
            "record_key",
            rating.alias("csat"),
            (F.col("timestamp") < as_utc(train_before)).alias("is_earlier"),
            array(*(fill_null(col.cast("double"), 0.0) for col in features)).alias(
                "features"
            ),
        ),
        rated=count_if(is_train),
        mean=avg(when(is_train, F.col("csat"))),
    )
    conversations = conversations.withColumn("features", array_to_vector("features"))
    scored = conversations.filter(~F.col("is_earlier"))
    if metrics["rated"] > len(features):
        lr = LinearRegression(
            labelCol="csat", solver="normal", regParam=5 / metrics["rated"]
        )
        scored = lr.fit(conversations.filter(is_train)).transform(scored)
        prediction = _clip(F.col("prediction"), LOWEST_RATING, HIGHEST_RATING)
    else:
        prediction = lit(metrics["mean"] or (LOWEST_RATING + HIGHEST_RATING) / 2)
    return scored.select("record_key", "csat", prediction.alias("predicted_csat"))


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
