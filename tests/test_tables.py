from pathlib import Path
from threading import Event
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import substring

from chatledger.runtime import Scratch, get_shared_dir, together
from chatledger.schemas import COUNT, TEXT, build_schema
from chatledger.sinks.tables import CsvTable, KeySet, Table
from tests.compare import assert_same_rows
from tests.faults import InjectedFailure
from tests.made_up import make_df, snapshot_files

ROW_SCHEMA = build_schema(key=TEXT, value=COUNT)


@pytest.fixture(params=[Table, CsvTable])
def table(request, spark, tmp_path):
    """Return a table that uses the first letter of the key as its period partition."""
    return request.param(
        spark, str(tmp_path / "table"), ROW_SCHEMA, substring("key", 1, 1), "key"
    )


def content(table, periods=None):
    return table.read(periods).select(ROW_SCHEMA.names)


def test_nonexistent_table_reads_as_empty(table):
    assert not table.exists()
    assert_same_rows(content(table), [])


def test_repeated_append_overwrites_only_same_load(spark, table):
    table.append(make_df(spark, [("a1", 1), ("b1", 1)], ROW_SCHEMA), "one")
    for _ in range(2):
        table.append(make_df(spark, [("a1", 2)], ROW_SCHEMA), "two")
    assert_same_rows(content(table), [("a1", 1), ("b1", 1), ("a1", 2)])
    assert_same_rows(content(table, ["b", "z"]), [("b1", 1)])
    assert_same_rows(content(table, ["z"]), [])
    assert_same_rows(content(table, []), [])


def test_insert_missing_skips_existing_keys(spark, scratch, table):
    table.append(make_df(spark, [("a1", 1)], ROW_SCHEMA), "one")
    for _ in range(2):
        table.insert_missing(
            scratch,
            make_df(spark, [("a1", 2), ("a2", 2), ("a2", 2)], ROW_SCHEMA),
            "job",
        )
    assert_same_rows(content(table), [("a1", 1), ("a2", 2), ("a2", 2)])


def test_replace_rewrites_only_partitions_with_matching_keys(spark, scratch, table):
    table.append(make_df(spark, [("a1", 1), ("a2", 1), ("b1", 1)], ROW_SCHEMA), "one")
    table.append(make_df(spark, [("a1", 1)], ROW_SCHEMA), "rerun")
    table.append(make_df(spark, [("a3", 1)], ROW_SCHEMA), "other")
    unaffected_files = snapshot_files(f"{table.path}/period=b") | snapshot_files(
        f"{table.path}/period=a/load=other"
    )
    for _ in range(2):
        table.replace(
            scratch, make_df(spark, [("a1", 2), ("c1", 2)], ROW_SCHEMA), "job"
        )
    assert_same_rows(
        content(table), [("a1", 2), ("a2", 1), ("a3", 1), ("b1", 1), ("c1", 2)]
    )
    assert unaffected_files.items() <= snapshot_files(table.path).items()


def test_replace_can_delete_key_without_new_rows(spark, scratch, table):
    existing_df = make_df(spark, [("a1", 1), ("b1", 1)], ROW_SCHEMA)
    table.append(existing_df, "one")
    keys_to_delete = KeySet.of(
        scratch, existing_df.filter("key = 'a1'"), "key", table.period
    )
    table.replace(scratch, make_df(spark, [], ROW_SCHEMA), "job", keys_to_delete)
    assert_same_rows(content(table), [("b1", 1)])


def test_rerun_completes_upsert_interrupted_during_partition_swap(
    spark, scratch, table
):
    def clear_partition_and_fail(*_):
        table._empty("period=a/load=one")
        raise InjectedFailure

    table.append(make_df(spark, [("a1", 1), ("a2", 1), ("b1", 1)], ROW_SCHEMA), "one")
    updates_df = make_df(spark, [("a1", 2), ("b1", 2)], ROW_SCHEMA)
    with mock.patch.object(Table, "_write", clear_partition_and_fail), pytest.raises(
        InjectedFailure
    ):
        table.replace(scratch, updates_df, "job")
    assert_same_rows(content(table), [("b1", 1)])
    table.replace(scratch, updates_df, "job")
    table.replace(scratch, make_df(spark, [("a1", 3)], ROW_SCHEMA), "job")
    table.recover()
    assert_same_rows(content(table), [("a1", 3), ("a2", 1), ("b1", 2)])


def test_replace_rejects_path_traversal_in_partition_name(spark, scratch, table):
    existing_df = make_df(spark, [("a1", 1)], ROW_SCHEMA)
    table.append(existing_df, "x/../../..")
    files_before = snapshot_files(table.path)
    keys = KeySet.of(scratch, existing_df, "key", table.period)
    with pytest.raises(ValueError, match="partition"):
        table.replace(scratch, existing_df.limit(0), "job", keys)
    assert snapshot_files(table.path) == files_before


def test_scratch_uses_shared_dir_and_deletes_only_its_own_files(spark):
    with Scratch(spark) as other_scratch:
        other_df = other_scratch.keep(spark.range(3))
        with Scratch(spark) as scratch:
            files = scratch.keep(spark.range(1)).inputFiles()
            assert scratch.path("x").startswith(get_shared_dir(spark))
        assert not any(Path(uri.removeprefix("file://")).exists() for uri in files)
        assert other_df.count() == 3


def test_metrics_are_recomputed_when_observation_times_out(spark, scratch, monkeypatch):
    monkeypatch.setattr("chatledger.runtime.OBSERVATION_SECONDS", 0.1)
    monkeypatch.setattr(Observation, "get", property(lambda _: Event().wait()))
    assert scratch.keep_and_measure(spark.range(4), total=F.sum("id"))[1] == {
        "total": 6
    }


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_finishes_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        together(spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count()))
    assert results == [5]
