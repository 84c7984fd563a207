"""A mergeable quantile sketch stored as a DataFrame (Masson et al., "DDSketch", VLDB 2019).

Values are counted in buckets of equal relative width. Merging sums the counts, so the result is
independent of partitioning and merge order. A sketch has at most a few thousand rows regardless of
the input size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

RELATIVE_ERROR = 0.005
# Smaller values, including zero, are clamped to this minimum.
MIN_INDEXABLE_VALUE = 1e-6
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch of `value` per group, as rows of the keys, `bucket` and `count`."""
    bucket = ceil(
        log(greatest(value, lit(MIN_INDEXABLE_VALUE))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each group's value `count` and named quantiles, accurate to `RELATIVE_ERROR`."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") * (
        2 / (1 + _BUCKET_GROWTH_FACTOR)
    )
    quantile_cols = [
        F.min(when(col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    merged_df = merge_sketches(sketches, keys).withColumn("reached", cdf)
    return merged_df.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
