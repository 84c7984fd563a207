"""Sensitivity analysis for evaluating configuration changes before applying them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from chatledger.functions.times import MICROS_PER_SECOND


def lateness_sensitivity(
    routed_messages: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Count valid messages dropped and sessions affected under each lateness limit (in seconds)."""
    lag_us = col("lag_us")
    per_session = (
        routed_messages.filter(lag_us.isNotNull())
        .groupBy("session")
        .agg(
            count("*").alias("messages"),
            array(
                *(count_if(lag_us > limit * MICROS_PER_SECOND) for limit in limits)
            ).alias("late"),
        )
    )
    limit_metrics = []
    for index, limit in enumerate(limits):
        late_count = col("late")[index]
        limit_metrics.append(
            struct(
                lit(limit).cast("bigint").alias("lateness_seconds"),
                coalesce(F.sum(late_count), lit(0)).alias("late_messages"),
                (F.sum(late_count) / F.sum("messages")).alias("late_share"),
                count(when(late_count > 0, col("session"))).alias("sessions_affected"),
            )
        )
    return per_session.agg(array(*limit_metrics).alias("limits")).select(
        inline("limits")
    )
