"""Tests for the streaming job and its variants. All messages are synthetic."""

import os
import time
from dataclasses import replace
from functools import partial
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, floor, lit

from chatledger.plans import sql, streams
from chatledger.rules import Timing
from chatledger.runtime import Scratch
from chatledger.sinks.outputs import Outputs
from chatledger.sources.topic import from_kafka, read_topic
from chatledger.streaming import monitors, totals
from chatledger.streaming.admission import ADMITTED_LOG, Journal, start_admission
from chatledger.streaming.conversations import ConversationStream
from chatledger.streaming.heartbeat import Heartbeat
from chatledger.streaming.launch import LaunchConfig
from chatledger.streaming.refire import RefiringStream
from chatledger.streaming.replay import Replay
from tests.compare import assert_same_rows, assert_same_table, run_query, rows_of
from tests.faults import fail_writes_to
from tests.made_up import (
    FALLBACK,
    START,
    make_agent_response,
    make_user_request,
    entry,
    make_df,
    messages,
    utc_time,
    naive_time,
    snapshot_files,
    write_files,
)
from tests.odd_tables import write_edge_case_tables
from tests.published import assert_published

MALFORMED_ENTRY = "not a log entry"


class StreamingJobHarness:
    """Publishes (publish time, text) pairs, and restarts a job from its checkpoint to read them."""

    def __init__(self, scratch, job):
        self.replay = Replay(scratch, messages(scratch.spark, []))
        self.job, self._ids = job, count()

    def publish(self, *deliveries, last=False):
        rows = [
            delivery if len(delivery) == 3 else (next(self._ids), *delivery)
            for delivery in deliveries
        ]
        self.replay.publish(messages(self.replay.spark, rows), last)

    def __call__(self, *deliveries, last=False):
        self.publish(*deliveries, last=last)
        self.replay.catch_up(self.job)

    def state_rows(self):
        return self.replay.spark.read.load(
            self.replay.launch.checkpoint, "statestore"
        ).count()


class MonitorHarness(StreamingJobHarness):
    """Runs a monitor as the streaming job and exposes its output rows and dead letters."""

    def __init__(self, scratch, monitor):
        outputs = Outputs(scratch.spark, scratch.path("warehouse"))
        super().__init__(scratch, partial(monitor.start, outputs=outputs))
        self._table = monitor.table(outputs)
        self.dead_letters = monitor.dead_letters(outputs)

    def rows(self, *columns):
        return self._table.read().select(*columns)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def make_stub_query(behind, working):
    status = {"isDataAvailable": behind, "isTriggerActive": working}
    return SimpleNamespace(lastProgress={}, status=status)


def make_on_time_message(second, session="s"):
    return second + 1, make_user_request(session=session, time=second)


def test_closed_conversation_is_published_and_evicted_from_state(scratch, outputs):
    harness = StreamingJobHarness(scratch, ConversationStream(outputs).start)
    harness(
        make_on_time_message(0),
        make_on_time_message(-500, "ended"),
        (1_199, MALFORMED_ENTRY),
    )
    assert_published(outputs, {("ended", -500): 1})
    assert harness.state_rows() == 1

    # Boundary case: a row still joins the conversation after an 899-second gap, 300 seconds late.
    harness(
        (1_199, make_user_request(time=899)),
        make_on_time_message(1_799),
        (2_100, MALFORMED_ENTRY),
    )
    assert_published(outputs, {("ended", -500): 1, ("s", 0): 2})
    assert harness.state_rows() == 1


@pytest.mark.parametrize(
    "name",
    [
        "stream_logs_to_transcripts",
        "stream_fallback_alerts",
        "stream_unanswered_requests",
    ],
)
def test_results_are_independent_of_micro_batch_count(spark, tmp_path, name):
    data_dir = write_edge_case_tables(tmp_path, seed=1)
    result_df = getattr(streams, name)(spark, data_dir, steps=6)
    assert_same_table(result_df, run_query(data_dir, sql.load_statement(name)))


def test_client_clock_skew_does_not_close_conversations(scratch, outputs):
    harness = StreamingJobHarness(scratch, ConversationStream(outputs).start)
    future_time = 200 * 365 * 86_400
    harness(make_on_time_message(0), (2, make_user_request(time=future_time)))
    harness(make_on_time_message(10), last=True)
    assert_published(outputs, {("s", 0): 2, ("s", future_time): 1})
    assert harness.state_rows() == 0


def test_restart_recovers_from_failure_between_sink_writes(spark, scratch, outputs):
    harness = StreamingJobHarness(scratch, ConversationStream(outputs).start)
    invalid_messages = [
        (5, entry(None, "", session="typeless")),
        make_on_time_message(5, None),
    ]
    with fail_writes_to(outputs.transcript_table), pytest.raises(
        StreamingQueryException
    ):
        harness(
            make_on_time_message(0),
            make_on_time_message(1),
            *invalid_messages,
            make_on_time_message(2_000, "open"),
        )
    assert (
        outputs.summary_table.read().count(),
        outputs.transcript_table.read().count(),
    ) == (1, 0)

    harness(make_on_time_message(2_001, "open"), last=True)
    assert_published(outputs, {("s", 0): 2, ("open", 2_000): 2})
    assert Journal(outputs).logs.read().count() == 6
    quarantined_df = spark.read.parquet(f"{outputs.warehouse}/dropped_rows").select(
        "session"
    )
    assert_same_rows(quarantined_df, [("typeless",), (None,)])


def test_new_stream_ignores_journal_of_previous_stream(spark, outputs):
    for session in ("first", "second"):
        with Scratch(spark) as scratch:
            harness = StreamingJobHarness(scratch, ConversationStream(outputs).start)
            harness(
                make_on_time_message(0),
                make_on_time_message(1, session),
                last=session == "second",
            )
    assert_published(outputs, {("s", 0): 1, ("second", 1): 1})


def test_messages_are_routed_exactly_once_after_batch_failure(scratch, outputs):
    journal = Journal(outputs)
    harness = StreamingJobHarness(scratch, partial(start_admission, outputs=outputs))
    late_entry = make_user_request("late", time=0.9)
    bad_timestamp_entry = make_user_request(time="soon")
    with fail_writes_to(journal.dead_letters), pytest.raises(StreamingQueryException):
        harness(
            (-5, make_user_request("early")),
            (1, MALFORMED_ENTRY),
            (2, bad_timestamp_entry),
            (300, make_user_request("just")),
            (300.001, late_entry),
        )
    harness(last=True)
    assert_same_rows(
        journal.logs.read().select("message", "lag_us"),
        [("early", -5_000_000), ("just", 300_000_000)],
    )
    assert_same_rows(
        journal.dead_letters.read().select("status", "message_text", "lag_us"),
        [
            ("bad_json", MALFORMED_ENTRY, None),
            ("bad_timestamp", bad_timestamp_entry, None),
            ("late", late_entry, 300_001_000),
        ],
    )


def test_late_rows_replace_on_time_pane(scratch, outputs):
    job = RefiringStream(outputs)
    harness = StreamingJobHarness(scratch, job.start)
    harness(make_on_time_message(100), (1_002, MALFORMED_ENTRY))
    assert_published(outputs, {("s", 100): 1})

    harness(
        (1_100, make_user_request(time=50)),
        (1_261, make_user_request(time=60)),
        (5_000, MALFORMED_ENTRY),
    )
    assert_published(outputs, {("s", 50): 2})
    assert_same_rows(
        job.panes.read().select("pane", "timestamp", "fired_at", "log_rows"),
        [
            (0, naive_time(100), naive_time(1_000), 1),
            (1, naive_time(50), naive_time(1_301), 2),
        ],
    )
    assert harness.state_rows() == 0


def test_heartbeat_closes_conversation_on_idle_topic(scratch, outputs):
    timing = Timing(gap_seconds=5, lateness_seconds=2)
    reports = []
    job = ConversationStream(outputs, timing=timing, after_batch=reports.append)
    heartbeat = Heartbeat(job, scratch.path("ticks"))
    harness = StreamingJobHarness(scratch, job.start)
    now = int(time.time() - START.timestamp())
    harness.publish((now, make_user_request(time=now)))

    query = heartbeat.start(
        harness.replay.messages(), LaunchConfig(scratch.path("live"), 0.1)
    )
    deadline = time.monotonic() + 120
    while not any(report.windows for report in reports) and time.monotonic() < deadline:
        heartbeat.beat(query)
        query.processAllAvailable()
    query.stop()
    assert_published(outputs, {("s", now): 1})
    assert Journal(outputs).dead_letters.read().isEmpty()


@pytest.mark.parametrize("kind", [ConversationStream, RefiringStream])
def test_message_arriving_after_heartbeat_is_not_dropped(scratch, outputs, kind):
    heartbeat = Heartbeat(
        kind(outputs), scratch.path("ticks"), lambda: START.timestamp() + 1_000
    )
    harness = StreamingJobHarness(scratch, heartbeat.start)
    assert heartbeat.beat(make_stub_query(behind=False, working=False))
    harness()
    harness((1_000, make_user_request(time=700)), last=True)
    assert_published(outputs, {("s", 700): 1})


@pytest.mark.parametrize(("behind", "working"), [(True, False), (False, True)])
def test_heartbeat_is_skipped_when_query_may_have_backlog(
    outputs, tmp_path, behind, working
):
    busy_query = make_stub_query(behind, working)
    assert not Heartbeat(ConversationStream(outputs), str(tmp_path)).beat(busy_query)
    assert not any(tmp_path.iterdir())


def test_deduplicates_across_restart_then_evicts_state(scratch):
    harness = MonitorHarness(scratch, monitors.DISTINCT_ENTRIES)
    harness(
        (1, make_user_request("a")), (1, make_user_request("a")), (300, MALFORMED_ENTRY)
    )
    assert_same_rows(harness.rows("message"), [("a",)])
    harness(
        (300, make_user_request("a")),
        (300, make_user_request("a ")),
        (302, MALFORMED_ENTRY),
    )
    assert_same_rows(harness.rows("message"), [("a",), ("a ",)])
    assert harness.state_rows() == 0


def test_health_window_is_written_only_when_complete(scratch):
    harness = MonitorHarness(scratch, monitors.BOT_HEALTH)
    harness((1, make_agent_response(FALLBACK)), (1_199, MALFORMED_ENTRY))
    assert harness.rows("answers").isEmpty()
    harness((1_199, make_agent_response(time=899)), (1_202, MALFORMED_ENTRY))
    health_df = harness.rows("window_start", "answers", "fallback_rate")
    assert_same_rows(health_df, [(naive_time(-2_700), 2, 0.5)])
    assert harness.state_rows() == 3


def test_request_is_reported_unanswered_after_response_window_closes(scratch):
    harness = MonitorHarness(scratch, monitors.UNANSWERED_REQUESTS)
    response_times = {
        "in time": 59.9,
        "too slow": 60,
        "too soon": 28,
        "same second": 29,
    }
    requests = [
        (30, make_user_request("b", request_id=request_id, time=29.5))
        for request_id in response_times
    ]
    harness(*requests, (30, make_user_request("a", request_id="too slow", time=29)))
    responses = [
        (second + 299, make_agent_response(request_id=request_id, time=second))
        for request_id, second in response_times.items()
    ]
    harness(*responses, (500, MALFORMED_ENTRY))
    assert_same_rows(
        harness.rows("request_id", "asked_at", "utterance"),
        [("too slow", naive_time(29), "a"), ("too soon", naive_time(29), "b")],
    )
    assert harness.state_rows() == 0


def test_alert_fires_once_while_conversation_is_open(scratch):
    def make_fallback(second):
        return make_agent_response(FALLBACK, time=second)

    harness = MonitorHarness(scratch, monitors.FALLBACK_ALERTS)
    redelivered = (-1, 11, make_fallback(10))
    harness(redelivered, redelivered, (21, make_fallback(20)), (41, make_fallback(40)))
    assert harness.rows("session").isEmpty()

    harness(
        (250, make_fallback(30)),
        (250, make_user_request(time=0)),
        (332, MALFORMED_ENTRY),
    )
    expected = [("s", naive_time(0), naive_time(30), False)]
    columns = ("session", "conversation_start", "alert_time", "already_escalated")
    assert_same_rows(harness.rows(*columns), expected)

    harness(
        *((600, make_fallback(second)) for second in (590, 591, 592)),
        (5_000, MALFORMED_ENTRY),
    )
    assert_same_rows(harness.rows(*columns), expected)
    assert harness.state_rows() == 0


def test_totals_include_late_messages_without_double_counting(scratch, outputs):
    table = totals.totals_table(outputs)
    harness = StreamingJobHarness(
        scratch, partial(totals.start_totals, outputs=outputs)
    )
    redelivered = (-1, 10, make_user_request(time=9))
    harness(redelivered, make_on_time_message(0, "other"))
    with fail_writes_to(table), pytest.raises(StreamingQueryException):
        harness(redelivered, (90_000, make_agent_response(FALLBACK, time=2)))
    harness()
    assert_same_rows(
        table.read().select(totals.SESSION_TOTALS.names),
        [
            ("s", naive_time(2), naive_time(9), 2, 1, 1, False, "SITE"),
            ("other", naive_time(0), naive_time(0), 1, 1, 0, False, "SITE"),
        ],
    )


def test_totals_count_out_of_order_messages_without_rewriting_old_partitions(
    scratch, outputs
):
    table = totals.totals_table(outputs)
    harness = StreamingJobHarness(
        scratch, partial(totals.start_totals, outputs=outputs)
    )
    redelivered = (-1, 1, make_user_request(time=0))
    harness(redelivered, make_on_time_message(0, "gone"))
    harness(make_on_time_message(9_000))
    first_hour_files = snapshot_files(f"{table.path}/period=2024-03-10T12")
    harness(make_on_time_message(8_998), make_on_time_message(7_500), redelivered)
    assert_same_rows(
        table.read().select("session", "log_rows"), [("s", 4), ("gone", 1)]
    )
    assert (
        first_hour_files
        and snapshot_files(f"{table.path}/period=2024-03-10T12") == first_hour_files
    )


@pytest.mark.parametrize("kind", [ConversationStream, RefiringStream])
def test_out_of_order_message_is_published_or_dead_lettered(scratch, outputs, kind):
    reports = []
    harness = StreamingJobHarness(
        scratch, kind(outputs, after_batch=reports.append).start
    )
    harness((2_000, MALFORMED_ENTRY))
    event_times = {
        "two seconds": 1_997,
        "just in": 800,
        "just out": 799,
        "25 minutes": 499,
    }
    harness(
        *(
            make_on_time_message(second, session)
            for session, second in event_times.items()
        ),
        last=True,
    )
    assert_published(outputs, {("two seconds", 1_997): 1, ("just in", 800): 1})
    assert_same_rows(
        Journal(outputs).dead_letters.read(["out_of_order"]).select("message_text"),
        [
            make_on_time_message(event_times[session], session)[1:]
            for session in ("just out", "25 minutes")
        ],
    )
    assert sum(report.out_of_order for report in reports) == 2


@pytest.mark.parametrize("monitor", monitors.MONITORS, ids=lambda monitor: monitor.name)
def test_monitor_processes_or_dead_letters_out_of_order_messages(scratch, monitor):
    def make_conversation(second):
        turns = [
            make_user_request(time=second, request_id="q"),
            *[make_agent_response(FALLBACK, time=second)] * 3,
        ]
        return [(second, text) for text in turns]

    harness = MonitorHarness(scratch, monitor)
    harness((2_000, MALFORMED_ENTRY))
    harness(*make_conversation(1_998), *make_conversation(500), last=True)
    assert not harness.rows("*").isEmpty()
    dead_letters_df = harness.dead_letters.read().select("status", "event_time")
    assert_same_rows(dead_letters_df, [("out_of_order", naive_time(500))] * 4)


@pytest.mark.parametrize("kind", [ConversationStream, RefiringStream])
def test_each_message_is_parsed_once(scratch, outputs, capsys, kind):
    harness = StreamingJobHarness(scratch, kind(outputs).start)
    # Publish at the epoch so the watermark does not advance and trigger a second micro-batch.
    harness.publish((-START.timestamp(), make_user_request()))
    query = harness.job(harness.replay.messages(), harness.replay.launch)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == plan.count("ReusedExchange") == 1


def test_one_message_updates_one_state_row(scratch):
    harness = MonitorHarness(scratch, monitors.FALLBACK_ALERTS)
    harness(*(make_on_time_message(0, str(session)) for session in range(2_000)))
    assert harness.state_rows() == 2_000
    harness.publish(make_on_time_message(0, "7"))
    query = harness.job(harness.replay.messages(), harness.replay.launch)
    query.awaitTermination()
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        == 1
    )


def test_heartbeat_closes_conversation_with_future_timestamp(scratch, outputs):
    job = ConversationStream(outputs)
    heartbeat = Heartbeat(job, scratch.path("ticks"), lambda: START.timestamp() + 901)
    harness = StreamingJobHarness(scratch, heartbeat.start)
    harness.publish(
        make_on_time_message(0), (1, make_user_request(session="fast", time=7_200))
    )
    assert heartbeat.beat(make_stub_query(behind=False, working=False))
    harness()
    assert_published(outputs, {("s", 0): 1, ("fast", 7_200): 1})
    assert harness.state_rows() == 0


def test_catalog_writes_are_idempotent_on_batch_replay(
    spark, scratch, outputs, tmp_path
):
    spark.sql(f"CREATE DATABASE replayed LOCATION '{tmp_path}/catalog'")
    outputs = replace(outputs, exports=None, catalog="replayed")
    harness = StreamingJobHarness(scratch, ConversationStream(outputs).start)
    with fail_writes_to(outputs.transcript_table), pytest.raises(
        StreamingQueryException
    ):
        harness(make_on_time_message(0), make_on_time_message(1), last=True)
    assert spark.table("replayed.analytic_records").count() == 1
    harness()
    assert spark.table("replayed.analytic_records").count() == 1
    assert spark.table("replayed.conversation_records").count() == 2


def test_closing_windows_scan_only_overlapping_batches(spark, outputs):
    journal = Journal(outputs)
    for minute in range(12):
        rows = [{"event_time": utc_time(60 * minute + second)} for second in range(60)]
        journal.logs.append(
            make_df(spark, rows, ADMITTED_LOG).coalesce(1), f"batch-{minute}"
        )
    window_start = int(utc_time(130).timestamp())
    logs_df = journal.logs_between(["2024-03-10T12"], window_start, window_start + 59)
    assert len(logs_df.collect()) == 60
    scan = logs_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 120


def test_text_source_uses_file_mtime_as_publish_time(spark, outputs, tmp_path):
    topic_dir = write_files(
        tmp_path / "topic",
        {
            "10": [make_user_request(), make_user_request(time=-291)],
            "2000": [MALFORMED_ENTRY],
        },
    )
    for file in Path(topic_dir).iterdir():
        os.utime(file, (0, START.timestamp() + int(file.name)))
    launch_config = LaunchConfig(str(tmp_path / "progress"))
    ConversationStream(outputs).start(
        read_topic(spark, topic_dir, "text"), launch_config
    ).awaitTermination()
    assert_published(outputs, {("s", 0): 1})


def test_kafka_records_get_distinct_ids(spark):
    kafka_df = spark.range(4).select(
        (col("id") % 2).cast("int").alias("partition"),
        floor(col("id") / 2).alias("offset"),
        lit(START).alias("timestamp"),
        lit("café").cast("binary").alias("value"),
    )
    rows = rows_of(from_kafka(kafka_df))
    assert len({row[0] for row in rows}) == 4
    assert {row[1:] for row in rows} == {(naive_time(0), "café")}
