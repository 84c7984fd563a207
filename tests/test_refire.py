"""Compare the panes emitted by the refiring job with a brute-force reference implementation.

Hand-built messages are synthetic.
"""

from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, unix_seconds

from chatledger.operators.conversations import summarize
from chatledger.operators.sessions import WINDOW_KEYS, with_window_start
from chatledger.plans import sql, streams
from chatledger.rules import Rules
from chatledger.schemas import SUMMARY, conform_to_schema
from chatledger.sources.dataset import load
from chatledger.streaming.admission import Journal
from chatledger.streaming.refire import RefiringStream
from chatledger.streaming.replay import Replay
from tests.compare import assert_same_rows, assert_same_table, run_query, rows_of
from tests.made_up import make_user_request, messages
from tests.odd_tables import write_edge_case_tables

GAP, LATENESS = 900, 300

ON_TIME_ROWS_SQL = sql.expand_template("""
    SELECT session, epoch_us(publish_time) // 1000000, epoch(event_time)::BIGINT,
        timestamp, log_type
    FROM ({{routed_messages}})
    WHERE status IN ('admitted', 'late') AND lag_us <= 1200000000 AND session IS NOT NULL
""")


def split_at_gaps(rows):
    rows = sorted(rows, key=lambda row: row[1])
    boundaries = [
        i for i, (a, b) in enumerate(pairwise(rows), start=1) if b[1] - a[1] >= GAP
    ]
    return [
        rows[start:end]
        for start, end in pairwise([0, *boundaries, len(rows)])
        if start < end
    ]


def expected_panes(data_dir):
    """Yield the panes due at each candidate trigger time, using only rows that arrived earlier."""
    rows_by_session = defaultdict(list)
    for session, *row in rows_of(run_query(data_dir, ON_TIME_ROWS_SQL)):
        rows_by_session[session].append(row)
    for session, rows in rows_by_session.items():
        for trigger_time in {
            row[1] + GAP + delay for row in rows for delay in (0, LATENESS + 1)
        }:
            for window_rows in split_at_gaps(
                row for row in rows if row[0] < trigger_time
            ):
                arrival_times, event_times, raw_timestamps, log_types = zip(
                    *window_rows, strict=True
                )
                window_end = max(event_times) + GAP
                due_time = (
                    window_end
                    if max(arrival_times) < window_end
                    else window_end + LATENESS + 1
                )
                if due_time == trigger_time and None not in log_types:
                    yield f"{session}_{min(raw_timestamps)}", trigger_time, len(
                        window_rows
                    )


def select_pane_columns(panes_df):
    return panes_df.select("record_key", unix_seconds("fired_at"), "log_rows")


def test_captured_topic_panes_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    panes_df = streams.stream_late_refire(spark, data_dir)
    assert_same_rows(select_pane_columns(panes_df), expected_panes(data_dir))


def test_late_pane_replaces_summary_keyed_by_earliest_instant(spark, scratch, outputs):
    first_ts = "2024-03-10T12:00:00Z"
    second_ts = "2024-03-10T12:00:00.5Z"
    payloads = {
        1: make_user_request(time=first_ts),
        2: make_user_request(time=second_ts),
        950: "",
        1_000: make_user_request(time=1),
    }
    messages_df = messages(
        spark, [(time, time, payload) for time, payload in payloads.items()]
    )
    job = RefiringStream(outputs, Rules(order_by_instant=True))
    replay = Replay(scratch, messages_df)
    for is_late in (False, True):
        replay.publish(
            messages_df.filter((col("message_id") == 1_000) == is_late), last=is_late
        )
        replay.catch_up(job.start)
    assert job.panes.read().count() == 2
    stored_df = outputs.summary_table.read().select("record_key", "conversation_depth")
    assert_same_rows(stored_df, [(f"s_{first_ts}", 3)])


@pytest.mark.parametrize("steps", [1, 3])
def test_edge_case_panes_are_independent_of_micro_batch_boundaries(
    spark, scratch, outputs, tmp_path, steps
):
    data_dir = write_edge_case_tables(tmp_path)
    job = RefiringStream(outputs)
    Replay(scratch, load(spark, data_dir, "log_messages")).play(job.start, steps)

    panes_df = job.panes.read()
    assert panes_df.filter("pane > 0").count() > 10
    assert_same_rows(select_pane_columns(panes_df), expected_panes(data_dir))
    batch_df = summarize(
        scratch, with_window_start(Journal(outputs).logs.read(), GAP), WINDOW_KEYS
    )
    stored_df = outputs.summary_table.read().select(SUMMARY.names)
    assert_same_table(stored_df, conform_to_schema(batch_df, SUMMARY))
