"""Maintain a table of running totals per session id, including late messages.

The job has no watermark and no state outside its tables, so message order does not matter. Each
batch deduplicates against the message ids already counted and adds the remaining messages to the
stored totals of their sessions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from chatledger.functions import turns
from chatledger.functions.times import utc_hour_label
from chatledger.rules import Rules, Timing
from chatledger.runtime import Scratch, together
from chatledger.schemas import COUNT, FLAG, TEXT, TIME, build_schema
from chatledger.sinks.outputs import Outputs
from chatledger.sinks.tables import LOAD, Table
from chatledger.streaming.admission import route_messages
from chatledger.streaming.launch import JOB, LaunchConfig, batch_load_id

SESSION_TOTALS = build_schema(
    session=TEXT,
    first_time=TIME,
    last_time=TIME,
    log_rows=COUNT,
    conversation_depth=COUNT,
    num_fallback_triggered=COUNT,
    escalated=FLAG,
    origin=TEXT,
)
# Stored rows also hold their latest publish time and the batch that last updated them.
_STORED_TOTALS = build_schema(SESSION_TOTALS, publish_time=TIME, counted_to=TEXT)


def totals_table(outputs: Outputs) -> Table:
    """Return the totals table, partitioned by latest publish hour so old partitions stay cold."""
    hour = utc_hour_label(col("publish_time"))
    return outputs.table("session_totals", _STORED_TOTALS, hour, key="session")


def counted_ids_table(outputs: Outputs) -> Table:
    """Return the counted ids table, partitioned by publish hour, which redeliveries preserve."""
    hour = utc_hour_label(col("publish_time"))
    return outputs.table(
        "counted_messages", build_schema(message_id=COUNT, publish_time=TIME), hour
    )


def start_totals(
    messages: DataFrame,
    launch: LaunchConfig,
    outputs: Outputs,
    rules: Rules = Rules(),
    timing: Timing = Timing(),
) -> StreamingQuery:
    """Start a query that upserts changed sessions after each batch. Replays are idempotent."""
    spark = outputs.spark
    totals = totals_table(outputs)
    counted_ids = counted_ids_table(outputs)
    publish_micros = unix_micros("publish_time")
    time_range_aggs = {
        "hours": collect_set(counted_ids.period),
        "first": F.min(publish_micros),
        "last": F.max(publish_micros),
    }

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = batch_load_id(spark, batch_id)
        with Scratch(spark) as scratch:
            deduped_df, metrics = scratch.keep_and_measure(
                batch_df.dropDuplicates(["message_id"]), **time_range_aggs
            )
            if not metrics["hours"]:
                return
            bounds = (
                timestamp_micros(lit(metrics[bound])) for bound in ("first", "last")
            )
            counted_df = counted_ids.read(metrics["hours"]).filter(
                col("publish_time").between(*bounds) & (col(LOAD) != load_id)
            )
            new_df = scratch.keep(
                deduped_df.join(counted_df, "message_id", "left_anti")
            )
            together(
                spark,
                lambda: counted_ids.append(new_df, load_id),
                lambda: _upsert_totals(
                    scratch, totals, new_df.drop("message_id"), load_id
                ),
            )

    return launch.start(
        _per_message_totals(messages, rules, timing).writeStream.foreachBatch(
            upsert_batch
        )
    )


def _per_message_totals(messages: DataFrame, rules: Rules, timing: Timing) -> DataFrame:
    """Map each delivery that has a session and a log type to a single-message totals row."""
    return (
        route_messages(messages, rules, timing)
        .filter(col("session").isNotNull() & col("log_type").isNotNull())
        .select(
            "message_id",
            "session",
            col("event_time").alias("first_time"),
            col("event_time").alias("last_time"),
            lit(1).cast(COUNT).alias("log_rows"),
            turns.counts_toward_depth(rules).cast(COUNT).alias("conversation_depth"),
            turns.is_fallback(rules).cast(COUNT).alias("num_fallback_triggered"),
            turns.is_escalation().alias("escalated"),
            "origin",
            "publish_time",
            lit(None).cast(TEXT).alias("counted_to"),
        )
    )


def _upsert_totals(
    scratch: Scratch, table: Table, new_df: DataFrame, load_id: str
) -> None:
    table.recover()
    batch_totals = scratch.keep(_aggregate_totals(new_df))
    stored_totals = (
        table.read()
        .select(_STORED_TOTALS.names)
        .join(batch_totals, "session", "left_semi")
    )
    updates_df = _aggregate_totals(batch_totals.unionByName(stored_totals)).filter(
        ~col("counted_to").eqNullSafe(load_id)
    )
    updates_df, metrics = scratch.keep_and_measure(
        updates_df.withColumn("counted_to", lit(load_id)), sessions=count("*")
    )
    if metrics["sessions"]:
        table.refile(scratch, updates_df, JOB)


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    sum_columns = ("log_rows", "conversation_depth", "num_fallback_triggered")
    max_columns = ("last_time", "escalated", "publish_time", "counted_to")
    return totals.groupBy("session").agg(
        F.min("first_time").alias("first_time"),
        *(F.sum(name).alias(name) for name in sum_columns),
        *(F.max(name).alias(name) for name in max_columns),
        turns.channel().alias("origin"),
    )
