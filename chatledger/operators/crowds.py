"""Cutting the few groups that are still too large into ordered pieces of about equal size.

Samples decide only where the cuts fall. Every row is kept, and any cuts give the same order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chatledger.operators.columns import with_columns_no_inline

# A group is a crowd if it has more rows than this, and more than one in MAX_CROWDS of all rows.
CROWD_ROWS = 50_000
MAX_HOT_KEYS = 4_096
MAX_CUTS = 4_095

_SPLITS_PER_HOT_KEY = 32
_SAMPLES_PER_HOT_KEY = 50
_SAMPLES_PER_SPLIT = 8


def find_hot_keys(rows: DataFrame, group: list[str]) -> dict[int, float]:
    """The estimated size of each crowd, by the hash of its `group` columns. Runs one job."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / CROWD_ROWS)
    sample = rows.select(xxhash64(*group).alias("hash")).sample(fraction, seed=0)
    sizes = sample.rollup("hash").agg((count("*") / fraction).alias("size"))
    large = dict(
        sizes.filter(col("size") > CROWD_ROWS).sort(desc("size")).head(MAX_HOT_KEYS)
    )
    total = large.pop(None, 0)
    return {
        hashed: size for hashed, size in large.items() if size > total / MAX_HOT_KEYS
    }


def with_range_bucket(
    rows: DataFrame,
    name: str,
    group: list[str],
    sort_key: Column,
    crowds: dict[int, float],
) -> DataFrame:
    """Add a piece number that rises with `sort_key` within a crowd, and is 0 in other groups."""
    key = col("_key")
    in_crowd = xxhash64(*group).isin(*crowds)
    keyed = with_columns_no_inline(rows, _key=when(in_crowd, struct(*group, sort_key)))

    size = sum(crowds.values())
    wanted = min(MAX_CUTS, int(size / CROWD_ROWS * _SPLITS_PER_HOT_KEY))
    # Picked by hash, the sample is the same on every read. The limit bounds it if `size` is off.
    sampled = wanted * _SAMPLES_PER_SPLIT
    lot = xxhash64(key) / 2.0**64 + 0.5
    drawn = keyed.filter(in_crowd & (lot < sampled / size)).select(key)
    sample = drawn.sort(lot, key).limit(sampled)
    ordered = sort_array(collect_list(key))
    cuts = sample.agg(
        F.filter(ordered, lambda _, index: index % _SAMPLES_PER_SPLIT == 0)
    ).scalar()

    # A binary search for the number of cuts passed, unrolled so that it is compiled.
    passed = lit(0)
    for bit in reversed(range(wanted.bit_length())):
        further, step = passed + 2**bit, f"_passed_{bit}"
        keyed = keyed.withColumn("_beyond", key >= get(cuts, further - 1))
        passed = when(col("_beyond"), further).otherwise(passed)
        keyed = with_columns_no_inline(keyed, **{step: passed})
        passed = col(step)
    return keyed.select(*rows.columns, passed.alias(name))
