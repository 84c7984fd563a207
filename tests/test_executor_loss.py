"""Test that jobs can recompute any data lost when an executor fails."""

import pytest

from chatledger.plans import sql
from chatledger.plans.directory import discover_queries
from chatledger.runtime import Scratch
from tests.compare import assert_same_table, run_query


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and remove cached blocks, as if the executor had failed."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "shopper_identity_groups",
        "frequent_intent_sequences",
        "batch_logs_to_transcripts",
    ],
)
def test_executor_loss_after_each_step_does_not_change_results(
    spark, data_root, monkeypatch, name
):
    original_keep = Scratch.keep

    def materialize_with_executor_loss(scratch, df):
        materialized_df = original_keep(scratch, df)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(Scratch, "keep", materialize_with_executor_loss)
    data_dir = str(data_root / "sf0.01")
    result_df = discover_queries()[name](spark, data_dir)
    assert_same_table(result_df, run_query(data_dir, sql.load_statement(name)))
