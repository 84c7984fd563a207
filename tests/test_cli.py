"""End-to-end tests for each CLI command, using synthetic log entries."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from chatledger.cli import main
from chatledger.schemas import SUMMARY
from tests.compare import assert_same_rows, rows_of
from tests.made_up import (
    make_agent_response,
    make_user_request,
    log_timestamp,
    read_csv_files,
    make_df,
    naive_time,
    write_files,
)
from tests.published import assert_published


@pytest.fixture
def logs(tmp_path):
    lines = [
        make_user_request(),
        make_agent_response("Fallback", time=1),
        make_user_request(time=5_000),
        "not json",
    ]
    return write_files(tmp_path / "logs", {"2024/03/10/12.json": lines})


@pytest.fixture
def topic(tmp_path):
    lines = [
        json.dumps(
            {
                "message_id": time,
                "publish_time": log_timestamp(time),
                "message_text": make_user_request(time=time),
            }
        )
        for time in (0, 1, 5_000)
    ]
    source_dir = write_files(tmp_path / "topic", {"first.json": lines})
    checkpoint_dir = str(tmp_path / "progress")
    return [
        "--source",
        source_dir,
        "--format",
        "json",
        "--checkpoint",
        checkpoint_dir,
        "--once",
    ]


@pytest.fixture
def to_outputs(outputs):
    return ["--warehouse", outputs.warehouse, "--exports", outputs.exports]


def test_batch_twice_then_dedupe_and_compact(logs, outputs, to_outputs):
    for _ in range(2):
        assert main(["batch", "--logs", logs, *to_outputs, "--fallback-anywhere"]) == 0
    assert main(["dedupe", "--warehouse", outputs.warehouse]) == 0
    assert_published(outputs, {("s", 0): 3})
    assert outputs.summary_table.read().head().num_fallback_triggered == 1

    assert main(["compact", "--exports", outputs.exports, "--pattern", "2024-03"]) == 0
    [compacted_rows] = read_csv_files(f"{outputs.exports}/conversations_batch_2024-03")
    assert [row[1] for row in compacted_rows] == [
        "timestamp",
        log_timestamp(0),
        log_timestamp(1),
        log_timestamp(5_000),
    ]
    assert (
        main(["compact", "--exports", outputs.exports, "--pattern", "2025", "--by-key"])
        == 1
    )


def test_restore_includes_legacy_exports_after_files_only_batch(
    logs, outputs, to_outputs
):
    key = f"older_{log_timestamp(0)}"
    legacy_exports = {
        f"analytic_records/analytic_record_{key}": ["record_key", key],
        f"conversation_records/conversation_record_{key}": ["record_lookup_key", key],
    }
    write_files(Path(outputs.exports), legacy_exports)
    export_args = ["--exports", outputs.exports]
    assert main(["batch", "--logs", logs, *export_args, "--start", "2024-03-10"]) == 0
    assert main(["restore", *to_outputs]) == 0
    assert_published(replace(outputs, warehouse=None), {("s", 0): 3})
    assert_published(replace(outputs, exports=None), {("s", 0): 3, ("older", 0): 1})


def test_merge_copies_each_completed_day_as_single_load(spark, outputs, tmp_path):
    keys = [f"s_{log_timestamp(0)}", f"s_{log_timestamp(86_400)}", None]
    for load in ("one", "two"):
        outputs.summary_table.append(
            make_df(spark, [{"record_key": k} for k in keys], SUMMARY), load
        )
    merged_outputs = replace(outputs, warehouse=str(tmp_path / "merged"))
    command = [
        "merge",
        "--warehouse",
        outputs.warehouse,
        "--cutoff",
        "2024-03-11T00:00:00Z",
    ]
    for _ in range(2):
        assert main([*command, "--into", merged_outputs.warehouse]) == 0
    merged_df = merged_outputs.summary_table.read().select("record_key", "load")
    assert_same_rows(merged_df, [(keys[0], "merged")] * 2)
    assert outputs.summary_table.read().count() == 6
    with pytest.raises(ValueError, match="of their own"):
        main([*command, "--into", outputs.warehouse + "/"])


def test_strict_mode_exits_nonzero_on_rejected_lines(logs, to_outputs):
    assert main(["normalize", "--logs", logs, *to_outputs, "--strict"]) == 1


def test_incremental(logs, outputs, to_outputs, tmp_path):
    state_dir = str(tmp_path / "state")
    assert main(["incremental", "--logs", logs, *to_outputs, "--state", state_dir]) == 0
    assert_published(outputs, {("s", 0): 3})


def test_stream_then_backfill(logs, topic, outputs, to_outputs):
    assert main(["stream", *topic, *to_outputs]) == 0
    assert_published(outputs, {("s", 0): 2})
    assert (
        main(
            [
                "backfill",
                "--logs",
                logs,
                *to_outputs,
                "--cutoff",
                "2024-03-11T00:00:00Z",
            ]
        )
        == 0
    )
    assert_published(outputs, {("s", 0): 2, ("s", 5_000): 1})


@pytest.mark.parametrize("variant", ["--refire", "--idle-flush"])
def test_stream_variants(topic, outputs, to_outputs, variant):
    assert main(["stream", variant, *topic, *to_outputs]) == 0
    assert_published(outputs, {("s", 0): 2})


def test_monitor(spark, topic, outputs):
    assert (
        main(
            ["monitor", "unanswered_requests", *topic, "--warehouse", outputs.warehouse]
        )
        == 0
    )
    unanswered_df = spark.read.parquet(f"{outputs.warehouse}/unanswered_requests")
    assert_same_rows(unanswered_df.select("session"), [("s",), ("s",)])


@pytest.mark.parametrize(
    ("name", "setting", "least"),
    [
        ("session_gap_sensitivity", "gaps=120,45", 45),
        ("forecast_hourly_volume", "start=2024-03-10T12:00", naive_time(0)),
    ],
)
def test_query_with_parameter(spark, data_root, tmp_path, name, setting, least):
    output_dir = str(tmp_path / "result")
    data_dir = str(data_root / "sf0.001")
    assert (
        main(["query", name, "--data", data_dir, "--set", setting, "--out", output_dir])
        == 0
    )
    assert min(rows_of(spark.read.parquet(output_dir)))[0] == least


def test_query_rejects_unknown_parameter(spark):
    with pytest.raises(ValueError, match="no parameter"):
        main(["query", "transcript", "--data", "anywhere", "--set", "gap=1"])


def test_reports_run_on_warehouse_written_by_jobs(spark, logs, outputs, tmp_path):
    for command in ("batch", "normalize"):
        assert main([command, "--logs", logs, "--warehouse", outputs.warehouse]) == 0
    for name in ("intent_performance", "pair_exchanges"):
        output_dir = str(tmp_path / name)
        assert (
            main(["query", name, "--data", outputs.warehouse, "--out", output_dir]) == 0
        )
        assert_same_rows(
            spark.read.parquet(output_dir).select("intent"), [("Fallback",)]
        )


def test_job_requires_output(spark, logs):
    with pytest.raises(SystemExit):
        main(["batch", "--logs", logs])
