"""Forecast hourly conversation volume from daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    least,
    lit,
    pmod,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from chatledger.functions.text import fill_null
from chatledger.functions.times import HOUR, as_utc

DAY_HOURS, WEEK_HOURS = 24, 168

# Approximate conversation count at which an hour-of-week slot's history outweighs the baseline.
SEASONALITY_WEIGHT = 50
HALF_LIFE_WEEKS = 26


def forecast_week(
    summaries: DataFrame, start: datetime, half_life_weeks: int = HALF_LIFE_WEEKS
) -> DataFrame:
    """Return `forecast` and `actual` conversation counts for each of the 168 hours from `start`.

    The seasonal baseline is the hour-of-day mean times a day-of-week factor. Each hour's own
    history adjusts the baseline, with more influence at higher volumes. All history is used, with
    exponentially decaying weights that halve every `half_life_weeks`.
    """
    decay = lit(0.5 ** (1 / half_life_weeks))
    start_epoch = int(as_utc(start).timestamp())
    hour, slot = col("hour"), col("slot")
    start_hours = (
        summaries.dropna(subset=["record_key", "timestamp"])
        .groupBy("record_key")
        .agg(
            floor((unix_seconds(F.min("timestamp")) - start_epoch) / HOUR).alias("hour")
        )
        .filter(hour < WEEK_HOURS)
        .select("hour", pmod(hour, lit(WEEK_HOURS)).alias("slot"))
    )
    weight = when(hour < 0, decay ** floor((-1 - hour) / WEEK_HOURS)).otherwise(0.0)
    all_slots = summaries.sparkSession.range(WEEK_HOURS, numPartitions=1).toDF("slot")
    slot_stats = (
        start_hours.unionByName(all_slots, allowMissingColumns=True)
        .groupBy("slot")
        .agg(
            count_if(hour >= 0).alias("actual"),
            F.sum(weight).alias("seen"),
            least(F.min(hour), lit(0)).alias("earliest"),
        )
    )

    # Only 168 rows remain, so the unpartitioned windows below are cheap.
    def rate(*partition_cols: Column) -> Column:
        window = Window.partitionBy(*partition_cols)
        return try_divide(F.sum("seen").over(window), F.sum("weeks").over(window))

    history_hours = -F.min("earliest").over(Window.partitionBy())
    day_factor = fill_null(try_divide(rate(floor(slot / DAY_HOURS)), rate()), 1.0)
    baseline = coalesce(rate(slot % DAY_HOURS), rate(), lit(0.0)) * day_factor
    adjustment = (col("seen") + SEASONALITY_WEIGHT) / (
        col("rhythm") * col("weeks") + SEASONALITY_WEIGHT
    )
    effective_weeks = (1 - decay ** floor((history_hours + slot) / WEEK_HOURS)) / (
        1 - decay
    )
    return (
        slot_stats.withColumn("weeks", effective_weeks)
        .withColumn("rhythm", baseline)
        .select(
            timestamp_seconds(start_epoch + slot * HOUR).alias("hour_start"),
            "actual",
            (col("rhythm") * adjustment).alias("forecast"),
        )
    )
