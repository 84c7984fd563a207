"""Tests for the batch jobs, using synthetic conversations and corrupted lines."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chatledger.jobs import building, intake, repair
from chatledger.jobs.backfill import run_backfill
from chatledger.jobs.batch import Scope, run_batch
from chatledger.jobs.incremental import IncrementalJob
from chatledger.schemas import SUMMARY, TRANSCRIPT
from chatledger.sinks.outputs import Outputs
from chatledger.sinks.tables import Table
from chatledger.sources.exports import ExportFiles
from tests.compare import assert_same_rows, assert_same_table, rows_of
from tests.faults import InjectedFailure, fail_writes_to
from tests.made_up import (
    make_agent_response,
    make_user_request,
    log_timestamp,
    make_webhook_request,
    entry,
    make_df,
    log_lines,
    utc_time,
    naive_time,
    make_webhook_response,
    snapshot_files,
    write_files,
)
from tests.published import assert_published


def make_exchange(session, time):
    return [
        make_user_request(session=session, time=time),
        make_agent_response(session=session, time=time + 1),
    ]


def test_batch_accounts_for_every_input_line(spark, scratch, outputs):
    entries = [
        *make_exchange("a", 0),
        "not json",
        "{}",
        *make_exchange("b", 0),
        make_user_request(session="b", time=None),
    ]
    result = run_batch(
        scratch, log_lines(spark, [*entries, make_user_request(session=None)]), outputs
    )

    assert_published(outputs, {("a", 0): 2})
    assert {name: count for name, count in result.line_counts.items() if count} == {
        "accepted": 6,
        "bad_json": 1,
        "missing_field": 1,
    }
    rejected_df = outputs.rejects_table(
        intake.REJECTED_LINES, intake.REJECTED_LINE_SCHEMA
    ).read()
    assert_same_rows(
        rejected_df.select("line_no", "reject_reason", "line_text"),
        [(3, "bad_json", "not json"), (4, "missing_field", "{}")],
    )
    dropped_df = outputs.rejects_table(
        building.DROPPED_ROWS, building.DROPPED_ROW_SCHEMA
    ).read()
    assert_same_rows(
        dropped_df.select("session", "reject_reason"),
        [(session, "bad_session") for session in ("b", "b", "b", None)],
    )
    for table, schema in [
        (outputs.summary_table, SUMMARY),
        (outputs.transcript_table, TRANSCRIPT),
    ]:
        assert [pq.read_schema(file).names for file in snapshot_files(table.path)] == [
            schema.names
        ]


def test_timestamp_ties_are_broken_by_content(spark, scratch, outputs):
    ordered_entries = [
        make_user_request("z", request_id=None),
        make_user_request("a"),
        make_user_request("b"),
        make_webhook_request(),
        make_webhook_response("c"),
        make_agent_response(),
        entry("a_request", ""),
    ]
    result = run_batch(scratch, log_lines(spark, ordered_entries[::-1]), outputs)
    assert rows_of(
        result.published.lines.orderBy("turn_index").select("customer", "agent")
    ) == [
        *[(text, "") for text in ("z", "a", "b", None)],
        *[("", text) for text in ("c", "Here you go", "")],
    ]


def test_strict_mode_quarantines_rejects_and_publishes_nothing(spark, scratch, outputs):
    with pytest.raises(intake.RejectedLinesError):
        run_batch(
            scratch,
            log_lines(spark, [make_user_request(), "not json"]),
            outputs,
            strict=True,
        )
    assert_published(outputs, {})
    assert (
        outputs.rejects_table(intake.REJECTED_LINES, intake.REJECTED_LINE_SCHEMA)
        .read()
        .count()
        == 1
    )


def test_write_failure_raises_and_retry_with_same_run_name_is_idempotent(
    spark, scratch, outputs
):
    with fail_writes_to(outputs.transcript_export), pytest.raises(InjectedFailure):
        run_batch(
            scratch,
            log_lines(spark, [make_user_request()]),
            outputs,
            run_name="march-10",
        )
    run_batch(
        scratch, log_lines(spark, [make_user_request()]), outputs, run_name="march-10"
    )
    assert_published(outputs, {("s", 0): 1})


def test_rerun_appends_to_tables_and_overwrites_only_matching_exports(
    spark, scratch, outputs
):
    unrelated_entries = [
        make_user_request(text, session="b", time=time)
        for time, text in enumerate("zyx")
    ]
    run_batch(
        scratch, log_lines(spark, [*make_exchange("a", 0), *unrelated_entries]), outputs
    )
    run_batch(
        scratch,
        log_lines(spark, [*make_exchange("a", 0), *make_exchange("a", 9)]),
        outputs,
    )

    assert outputs.summary_table.read().count() == 3
    assert_published(replace(outputs, warehouse=None), {("a", 0): 4, ("b", 0): 3})
    transcript_df = outputs.transcript_export.read().filter(
        "record_lookup_key LIKE 'b%'"
    )
    assert_same_rows(
        transcript_df.select("turn_index", "customer"), enumerate("zyx", start=1)
    )


def test_files_only_mode_writes_only_csv(spark, scratch, tmp_path):
    export_outputs = Outputs(spark, exports=str(tmp_path))
    run_batch(
        scratch, log_lines(spark, [make_user_request(), "not json"]), export_outputs
    )
    assert {path.suffix for path in snapshot_files(tmp_path)} == {".csv"}


def test_time_range_selects_whole_conversations_by_start_time(spark, scratch, outputs):
    times = {
        "earlier": [-1, 5, 6],
        "at start": [0, 900_000],
        "at end": [100],
        "odd": ["0", 5],
    }
    entries = [
        make_user_request(session=session, time=time)
        for session in times
        for time in times[session]
    ]
    run_batch(
        scratch,
        log_lines(spark, entries),
        outputs,
        scope=Scope(naive_time(0), utc_time(100)),
    )
    assert_published(outputs, {("at start", 0): 2})


def test_cutoff_excludes_potentially_open_conversations(spark, scratch, outputs):
    times = {"ended": [0, 100.9], "open": [0, 101], "untimed": ["soon"]}
    entries = [
        make_user_request(session=session, time=time)
        for session in times
        for time in times[session]
    ]
    run_batch(
        scratch, log_lines(spark, entries), outputs, scope=Scope(cutoff=utc_time(1_000))
    )
    assert_published(outputs, {("ended", 0): 2})


@pytest.mark.parametrize(("upsert", "lines_of_first"), [(False, 1), (True, 2)])
def test_backfill_retry_after_partial_write_is_idempotent(
    spark, scratch, outputs, upsert, lines_of_first
):
    run_batch(
        scratch,
        log_lines(
            spark, [make_user_request(session="a"), make_user_request(session="other")]
        ),
        outputs,
    )
    archive_df = log_lines(spark, [*make_exchange("a", 0), *make_exchange("a", 901)])
    with fail_writes_to(outputs.transcript_table), pytest.raises(InjectedFailure):
        run_backfill(scratch, archive_df, outputs, replace=upsert)
    for _ in range(2):
        run_backfill(scratch, archive_df, outputs, replace=upsert)
    assert_published(
        outputs, {("a", 0): lines_of_first, ("a", 901): 2, ("other", 0): 1}
    )


def test_backfill_builds_only_lines_missing_from_an_output(spark, scratch, outputs):
    fully_published, unexported, unpublished = (
        make_exchange(session, 0) for session in ("a", "b", "c")
    )
    run_batch(scratch, log_lines(spark, fully_published), outputs)
    run_batch(scratch, log_lines(spark, unexported), replace(outputs, exports=None))
    result = run_backfill(
        scratch,
        log_lines(spark, [*fully_published, *unexported, *unpublished]),
        outputs,
    )
    assert_same_rows(
        result.published.lines.groupBy("session").count(), [("b", 2), ("c", 2)]
    )
    assert_published(outputs, {("a", 0): 2, ("b", 0): 2, ("c", 0): 2})


def test_backfill_quarantines_all_dropped_rows(spark, scratch, outputs):
    null_type_conversation = [make_user_request(time=900), entry(None, "", time=901)]
    entries = [
        make_user_request(),
        make_user_request(time="soon"),
        make_user_request(session=None),
        *null_type_conversation,
    ]
    run_backfill(scratch, log_lines(spark, entries), outputs)
    assert_published(outputs, {("s", 0): 1})
    dropped_df = outputs.rejects_table(
        building.DROPPED_ROWS, building.DROPPED_ROW_SCHEMA
    ).read()
    assert_same_rows(
        dropped_df.select("timestamp", "reject_reason"),
        [
            ("soon", "bad_timestamp"),
            *[(log_timestamp(time), "bad_session") for time in (0, 900, 901)],
        ],
    )


def test_catalog_tables_match_declared_schemas(spark, scratch, tmp_path):
    spark.sql(f"CREATE DATABASE chats LOCATION '{tmp_path}'")
    outputs = Outputs(spark, catalog="chats")
    for _ in range(2):
        run_batch(
            scratch,
            log_lines(spark, make_exchange("a", 0)),
            outputs,
            run_name="retried",
        )
    run_backfill(
        scratch,
        log_lines(spark, [*make_exchange("a", 0), *make_exchange("b", 0)]),
        outputs,
    )
    summary_df = spark.table("chats.analytic_records")
    transcript_df = spark.table("chats.conversation_records")
    assert (summary_df.schema, transcript_df.schema) == (SUMMARY, TRANSCRIPT)
    assert (summary_df.count(), transcript_df.count()) == (2, 4)


def test_incremental_runs_extend_rekey_and_delete_conversations(tmp_path, outputs):
    first_batch = [
        make_user_request(session=session, time=10)
        for session in ("extended", "moved", "untouched")
    ]
    first_batch.append(make_user_request(session="x", time=-90_000))
    logs_dir = write_files(tmp_path / "logs", {"y/m/d/1.json": first_batch})
    job = IncrementalJob(logs_dir, str(tmp_path / "state"), outputs)
    assert job.run() == [1]

    second_batch = [
        make_user_request(session="extended", time=20),
        make_user_request(session="moved", time=-200_000),
    ]
    write_files(
        Path(logs_dir),
        {"y/m/d/2.json": [*second_batch, make_user_request(session="x", time=None)]},
    )
    with fail_writes_to(outputs.transcript_table), pytest.raises(
        StreamingQueryException
    ):
        job.run()
    # An ingested file is never parsed again, even if its contents change.
    write_files(
        Path(logs_dir), {"y/m/d/1.json": [make_user_request(session="intruder")]}
    )
    assert job.run() == [2]
    assert_published(
        outputs, {("extended", 10): 2, ("moved", -200_000): 2, ("untouched", 10): 1}
    )
    assert_same_rows(
        job.files.read().select("run", "file_path", "line_count"),
        [(1, "y/m/d/1.json", 4), (2, "y/m/d/2.json", 3)],
    )

    files_before = snapshot_files(outputs.warehouse)
    assert job.run() == []
    assert snapshot_files(outputs.warehouse) == files_before


def test_long_running_session_does_not_trigger_full_history_scan(
    tmp_path, outputs, monkeypatch
):
    logs_dir = tmp_path / "logs"
    outputs = replace(outputs, exports=None)
    job = IncrementalJob(str(logs_dir), str(tmp_path / "state"), outputs)
    rows_read, original_read = [], Table.read

    def read_and_count(table, periods=None):
        if table.path == job.rows.path:
            rows_read.append(original_read(table, periods).count())
        return original_read(table, periods)

    monkeypatch.setattr(Table, "read", read_and_count)
    for run in range(10):
        visitor_entries = [
            make_user_request(session=f"{run}-{number}") for number in range(100)
        ]
        write_files(
            logs_dir,
            {
                f"y/m/d/{run}.json": [
                    make_user_request(session="kiosk", time=run),
                    *visitor_entries,
                ]
            },
        )
        job.run()
    assert rows_read[-1] < 0.1 * 909
    kiosk_summary = outputs.summary_table.read().filter("session_id = 'kiosk'").head()
    assert kiosk_summary.conversation_depth == 10


def test_in_place_deduplication_removes_rows_from_partial_run(spark, scratch, outputs):
    outputs = replace(outputs, exports=None)
    for entries in (
        make_exchange("a", 0),
        [*make_exchange("a", 0), *make_exchange("a", 5)],
    ):
        run_batch(scratch, log_lines(spark, entries), outputs)
    repair.deduplicate_summary_table(scratch, outputs.summary_table.read(), outputs)
    repair.deduplicate_transcript_table(
        scratch, outputs.transcript_table.read(), outputs
    )
    assert_published(outputs, {("a", 0): 4})
    assert outputs.summary_table.read().head().conversation_depth == 2


def test_null_key_rows_are_quarantined(spark, scratch, outputs):
    outputs.summary_table.append(
        make_df(spark, [{"csat": 4}, {"record_key": ""}], SUMMARY), "old"
    )
    for _ in range(2):
        repair.deduplicate_summary_table(scratch, outputs.summary_table.read(), outputs)
    assert_same_rows(outputs.summary_table.read().select("record_key"), [("",)])
    null_key_df = spark.read.parquet(f"{outputs.warehouse}/{repair.NULL_KEY_SUMMARIES}")
    assert_same_rows(
        null_key_df.select("csat", "reject_reason"), [(4, repair.NULL_KEY)]
    )


def test_restores_warehouse_from_exports(spark, scratch, outputs, tmp_path):
    shopper_request = make_webhook_request(
        {"userId": "extShopperId=007"}, session="a", time=2
    )
    run_batch(
        scratch,
        log_lines(
            spark, [make_user_request('a, "b"\r\n', session="a"), shopper_request]
        ),
        outputs,
    )
    restored_outputs = Outputs(spark, str(tmp_path / "restored"))
    for _ in range(2):
        repair.restore(
            scratch,
            ExportFiles.in_folder(scratch, outputs.exports),
            restored_outputs.warehouse,
        )
    for name in ("summary_table", "transcript_table"):
        stored_dfs = (
            getattr(target, name).read() for target in (restored_outputs, outputs)
        )
        normalized_dfs = (df.drop("load").fillna("") for df in stored_dfs)
        assert_same_table(*normalized_dfs)
