"""Queries that validate and flatten the raw archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatledger import vocabulary as words
from chatledger.jobs import intake
from chatledger.operators.parsing import filter_accepted, parse_entries
from chatledger.plans.workspace import create_empty_outputs, log_lines
from chatledger.runtime import Scratch
from chatledger.sinks.tables import new_load_id


def route_bad_logs(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine the lines that cannot be parsed, and return them with their rejection reasons."""
    outputs = create_empty_outputs(Scratch(spark))
    with Scratch(spark) as scratch:
        lines = log_lines(spark, data_dir)
        intake.ingest_lines(
            scratch, lines, outputs, new_load_id("validate"), strict=strict
        )
    table = outputs.rejects_table(intake.REJECTED_LINES, intake.REJECTED_LINE_SCHEMA)
    return table.read().select(table.schema.names)


def normalize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the four payload formats into one typed table, and return that table."""
    outputs = create_empty_outputs(Scratch(spark))
    with Scratch(spark) as scratch:
        intake.normalize(
            scratch, log_lines(spark, data_dir, in_time_order=True), outputs
        )
    return (
        intake.get_normalized_table(outputs)
        .read()
        .select(intake.NORMALIZED_LOG_SCHEMA.names)
    )


def parse_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the message text and triggered event from each user request."""
    return _parse_logs_of_type(
        spark, data_dir, words.USER_REQUEST, "message", "event", "readable"
    )


def parse_webhook_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the intent name, sentiment, channel and shopper id from each webhook request."""
    fields = [
        "message",
        "event",
        "sentiment_score",
        "origin",
        "ext_shopper_id",
        "readable",
    ]
    return _parse_logs_of_type(spark, data_dir, words.WEBHOOK_REQUEST, *fields)


def parse_webhook_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reply and follow-up event from each webhook response."""
    return _parse_logs_of_type(
        spark, data_dir, words.WEBHOOK_RESPONSE, "message", "event"
    )


def parse_agent_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the intent, message, confidence and rating from each agent response."""
    fields = ["intent", "message", "match_confidence", "feedback_score"]
    return _parse_logs_of_type(spark, data_dir, words.AGENT_RESPONSE, *fields)


def _parse_logs_of_type(
    spark: SparkSession, data_dir: str, log_type: str, *fields: str
) -> DataFrame:
    accepted_logs = filter_accepted(
        parse_entries(log_lines(spark, data_dir), "line_text")
    )
    matching_logs = accepted_logs.filter(col("log_type") == log_type)
    return matching_logs.select("file_path", "line_no", "session", *fields)
