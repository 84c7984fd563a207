"""Per-session overhead and input handling of the stateful trackers. All rows are synthetic."""

import pytest
from pyspark.sql import GroupedData

from chatledger.schemas import TIME
from chatledger.streaming import monitors
from chatledger.streaming.alerts import fallback_alerts
from chatledger.streaming.refire import RefiringStream
from chatledger.streaming.replay import Replay
from tests.compare import assert_same_rows
from tests.made_up import FALLBACK, make_agent_response, messages, naive_time


@pytest.mark.parametrize("tracked", ["panes", "alerts"])
def test_stateful_udf_uses_narrow_input_and_output_schemas(
    spark, scratch, outputs, monkeypatch, tracked
):
    schemas = []
    original_apply = GroupedData.applyInPandasWithState

    def capture_schemas(grouped, func, output_schema, *args):
        schemas.append((grouped._df.schema, output_schema))
        return original_apply(grouped, func, output_schema, *args)

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", capture_schemas)
    topic_df = Replay(scratch, messages(spark, [])).messages()
    job = RefiringStream(outputs)
    if tracked == "panes":
        job.due_windows(job.on_clock(job.routed(topic_df)))
    else:
        fallback_alerts(topic_df)

    [(input_schema, result_schema)] = schemas
    assert (len(input_schema), len(result_schema)) == (3, 1)
    assert TIME not in [field.dataType for field in input_schema]


def test_large_ids_and_unusual_session_names_reach_tracker_unchanged(
    spark, scratch, outputs
):
    sessions = ["", 'a "b", [c]\\', "café \U0001f600\n"]
    payloads = [
        make_agent_response(FALLBACK, session=session)
        for session in sessions
        for _ in range(3)
    ]
    messages_df = messages(
        spark, [(2**62 + index, 1, payload) for index, payload in enumerate(payloads)]
    )
    monitor = monitors.FALLBACK_ALERTS
    Replay(scratch, messages_df).play(
        lambda topic_df, launch_config: monitor.start(topic_df, launch_config, outputs),
        1,
    )
    alerts_df = monitor.table(outputs).read().select("session", "alert_time")
    assert_same_rows(alerts_df, [(session, naive_time(0)) for session in sessions])


@pytest.mark.parametrize("turns", [1, 2])
def test_replay_state_partition_count_is_multiple_of_core_count(
    spark, scratch, configure, turns
):
    num_cores = spark.sparkContext.defaultParallelism
    configure({"spark.sql.shuffle.partitions": str(4 * num_cores)})
    topic_df = Replay(
        scratch, spark.range(1, numPartitions=turns * num_cores + 1)
    ).messages()
    assert (
        int(topic_df.sparkSession.conf.get("spark.sql.shuffle.partitions")) % num_cores
        == 0
    )
