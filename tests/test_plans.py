"""Check that physical plans and partitioning scale to large and skewed inputs."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from chatledger.operators.conversations import (
    aggregate_conversations,
    summarize,
    sum_sentiment_in_order,
    transcribe,
    build_turn_timeline,
    with_row_id,
)
from chatledger.operators.parsing import filter_accepted, parse_entries
from chatledger.operators.sessions import with_window_start
from chatledger.plans.directory import discover_queries
from chatledger.session import tune_shuffle_partitions
from chatledger.sources.dataset import load

PARTITIONS = 16


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": str(PARTITIONS),
            "spark.sql.debug.maxToStringFields": "200",
        }
    )


@pytest.fixture
def skewed_logs(spark, scratch, data_dir):
    """Return parsed logs with a third of the rows assigned to one hot session key."""
    logs_df = load(spark, data_dir, "parsed_logs").dropna(
        subset=["timestamp", "log_type"]
    )
    session_key = when(col("seq") % 3 == 0, "hot").otherwise(col("request_id"))
    return scratch.keep(logs_df.withColumn("session", session_key).repartition(8))


@pytest.mark.parametrize(("splits", "partitions"), [(8, None), (4_000, "1000")])
def test_shuffle_partitions_are_tuned_for_large_inputs(spark, splits, partitions):
    session = spark.newSession()
    tune_shuffle_partitions(session.range(splits, numPartitions=splits))
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    assert session.conf.get(config_key, None) == partitions


def test_filters_do_not_duplicate_json_parsing(spark, data_dir):
    entries_df = filter_accepted(
        parse_entries(load(spark, data_dir, "log_lines"), "line_text")
    )
    plan = get_query_plan(
        entries_df.where("session != '' AND intent != '' AND message != event")
    )
    # One parse each for the envelope, three JSON bodies (at most one per row) and the inner query.
    assert plan.count("parseJson") == 5
    assert "Python" not in plan


@pytest.mark.parametrize(
    "operator", [transcribe, lambda df: with_window_start(df, 900)]
)
def test_hot_session_is_balanced_across_partitions(skewed_logs, operator):
    partition_sizes_df = operator(skewed_logs).groupBy(spark_partition_id()).count()
    max_rows, total_rows = partition_sizes_df.agg(F.max("count"), F.sum("count")).head()
    assert max_rows < 1.2 * total_rows / PARTITIONS


def test_duplicate_rows_are_balanced_across_partitions(spark, scratch, skewed_logs):
    logs_df = skewed_logs.drop("seq")
    single_row_df = logs_df.where("session = 'hot'").limit(1)
    duplicates_df = single_row_df.withColumn(
        "copy", explode(sequence(lit(1), lit(200_000)))
    ).drop("copy")
    transcript_df = transcribe(scratch.keep(with_row_id(logs_df.union(duplicates_df))))
    partition_sizes_df = transcript_df.groupBy(spark_partition_id()).count()
    max_rows, total_rows = partition_sizes_df.agg(F.max("count"), F.sum("count")).head()
    assert max_rows < 2 * total_rows / PARTITIONS
    hot_session_df = transcript_df.where("session = 'hot'")
    counts = hot_session_df.agg(
        count("*"), F.max("turn_index"), count_distinct("turn_index")
    ).head()
    assert counts[0] == counts[1] == counts[2]


def test_rounding_tie_resolution_uses_skew_join_for_hot_session(
    scratch, skewed_logs, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    logs_df = skewed_logs.withColumn("sentiment_magnitude", lit(1e15))
    rounding_ties_df = scratch.keep(aggregate_conversations(logs_df)).where(
        "_undecided"
    )
    totals_df = sum_sentiment_in_order(
        logs_df, rounding_ties_df, build_turn_timeline(logs_df)
    )
    totals_df.toArrow()
    assert "skew=true" in get_query_plan(totals_df)


def test_transcribe_shuffles_text_once_and_prunes_raw_payload(spark, data_dir):
    plan = get_query_plan(transcribe(load(spark, data_dir, "parsed_logs")))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert ["message#" in scan for scan in scans] == [True, False]
    assert plan[: plan.index("FileScan")].count("Exchange") == 1
    assert "raw_payload" not in plan


@pytest.mark.parametrize(("magnitude", "scans"), [(0.0, 1), (1e15, 2)])
def test_summarize_uses_one_partial_aggregation_and_rescans_only_for_rounding_ties(
    spark, scratch, data_dir, monkeypatch, magnitude, scans
):
    plans, original_keep = [], scratch.keep
    monkeypatch.setattr(
        scratch,
        "keep",
        lambda df: plans.append(get_query_plan(df)) or original_keep(df),
    )
    logs_df = load(spark, data_dir, "parsed_logs").withColumn(
        "sentiment_magnitude", lit(magnitude)
    )
    assert not set(logs_df.inputFiles()) & set(summarize(scratch, logs_df).inputFiles())
    assert len(plans) == scans
    assert plans[0].count("Exchange") == plans[0].count("FileScan") == 1
    assert "partial_max_by" in plans[0]
    assert not any("message#" in plan for plan in plans[1:])


@pytest.mark.parametrize(
    "name",
    [
        "session_summary",
        "sessionize",
        "session_gap_sensitivity",
        "pair_exchanges",
        "fallback_streaks",
        "fallback_rate_spikes",
        "peak_concurrency",
        "repeat_contacts",
        "approx_active_shoppers",
        "approx_frequent_utterances",
        "count_record_files",
        "export_warehouse_reconciliation",
    ],
)
def test_reports_avoid_cross_joins_broadcasts_python_udfs_and_raw_payload(
    spark, data_dir, name
):
    plan = get_query_plan(discover_queries()[name](spark, data_dir))
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|Pandas|raw_payload", plan
    )
