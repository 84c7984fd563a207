"""Skew-resistant window functions for groups that are too large for one task.

`Window.partitionBy(session)` sends a whole session to one task, and a shared kiosk or the blank id
can account for a third of all rows. A `Timeline` splits each group into consecutive buckets,
normally one per minute, and computes every window function in two parts:

* a window within each bucket gives a row's *local* value;
* each bucket is *reduced* to one row, map-side, and a window over those few rows computes the
  value that the bucket *inherits* from the other buckets.

The join between the two parts reuses the local window's partitioning and sort order, so the rows
are shuffled and sorted only once. The results match those of a standard window function.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from chatledger.operators.crowds import find_hot_keys, with_range_bucket

_BUCKET_COLUMN = "_stretch"


class WindowFeature(NamedTuple):
    """A two-level window function. `reduce` takes the sort key; `combine` merges both levels."""

    reduce: Callable[[Column], Column]
    inherit: Callable[[Column, WindowSpec], Column]
    local: Callable[[WindowSpec], Column] = lambda _: lit(None)
    combine: Callable[[Column, Column], Column] = coalesce


@dataclass(frozen=True, eq=False)
class Timeline:
    """Rows grouped by `keys` and ordered by the bucket expression `stretch`, then by `order`.

    `stretch` must never be null. Rows with a null key belong to no group and are dropped.
    Set `may_crowd` if traffic bursts or duplicates can skew a single bucket: `annotate` then runs
    a sampling job first to detect hot buckets, and splits them further.
    """

    keys: Sequence[str]
    stretch: Column
    order: Sequence[Column | str]
    may_crowd: bool = False

    def sort_key(self) -> Column:
        """Return the `order` columns as a single sortable struct."""
        return struct(*self.order)

    def annotate(self, rows: DataFrame, **features: WindowFeature) -> DataFrame:
        """Add one column per feature. `rows` is read twice, so it should be cheap to recompute."""
        bucket_keys = [*self.keys, _BUCKET_COLUMN]
        bucketed = rows.withColumn(_BUCKET_COLUMN, self.stretch)
        sort_key = self.sort_key()
        if self.may_crowd and (hot_keys := find_hot_keys(bucketed, bucket_keys)):
            sub_bucketed = with_range_bucket(
                bucketed, "_piece", bucket_keys, sort_key, hot_keys
            )
            bucketed = sub_bucketed.withColumn(
                _BUCKET_COLUMN, struct(_BUCKET_COLUMN, "_piece")
            )
        local_window = Window.partitionBy(*bucket_keys).orderBy(*self.order)
        group_window = Window.partitionBy(*self.keys).orderBy(_BUCKET_COLUMN)

        local_cols = {}
        partial_aggs = []
        inherited_cols = {}
        output_cols = []
        for name, feature in features.items():
            inherited_name = f"_inherited_{name}"
            local_cols[name] = feature.local(local_window)
            partial_aggs.append(feature.reduce(sort_key).alias(inherited_name))
            inherited_cols[inherited_name] = feature.inherit(
                col(inherited_name), group_window
            )
            output_cols.append(
                feature.combine(col(name), col(inherited_name)).alias(name)
            )

        bucket_aggs = (
            bucketed.groupBy(*bucket_keys)
            .agg(*partial_aggs)
            .withColumns(inherited_cols)
        )
        joined = bucketed.withColumns(local_cols).join(
            bucket_aggs.hint("merge"), bucket_keys
        )
        return joined.select(*rows.columns, *output_cols)


def salted_timeline(key: str, salt_col: str, num_salts: int = 4_096) -> Timeline:
    """Build an unordered timeline salted by a hash of `salt_col`, for `group_aggregate`."""
    return Timeline([key], pmod(xxhash64(salt_col), lit(num_salts)), [salt_col])


def row_position() -> WindowFeature:
    """Compute the 1-based row number within the group."""
    return WindowFeature(
        lambda _: count("*"), _exclusive_running_sum, row_number().over, add
    )


def sum_before(value: Column) -> WindowFeature:
    """Sum an integer or boolean column over the preceding rows, defaulting to 0."""
    amount = coalesce(value.cast("bigint"), lit(0))
    return WindowFeature(
        lambda _: F.sum(amount),
        _exclusive_running_sum,
        lambda window: _exclusive_running_sum(amount, window),
        add,
    )


def latest_before(value: Column) -> WindowFeature:
    """Get the last non-null `value` among the preceding rows."""

    def last_non_null(column: Column, window: WindowSpec) -> Column:
        return last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return WindowFeature(
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        last_non_null,
        lambda window: last_non_null(value, window),
    )


def lag_value(value: Column) -> WindowFeature:
    """Get `value` from the previous row, or null for the group's first row."""
    return _offset_feature(value, max_by, lag)


def lead_value(value: Column) -> WindowFeature:
    """Get `value` from the next row, or null for the group's last row."""
    return _offset_feature(value, min_by, lead)


def first_in_group(value: Column) -> WindowFeature:
    """Get `value` from the group's first row."""
    return WindowFeature(
        lambda sort_key: min_by(value, sort_key),
        lambda first_value, window: first(first_value).over(_running_frame(window)),
    )


def group_aggregate(agg_fn: Callable[[Column], Column], value: Column) -> WindowFeature:
    """Aggregate `value` over the whole group with `F.sum`, `F.min` or `F.max`."""
    return WindowFeature(
        lambda _: agg_fn(value),
        lambda partial_agg, window: agg_fn(partial_agg).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    )


def _offset_feature(
    value: Column, boundary_fn: Callable, offset_fn: Callable
) -> WindowFeature:
    # The struct distinguishes an adjacent row with a null value from one in another bucket.
    return WindowFeature(
        lambda sort_key: boundary_fn(value, sort_key),
        lambda boundary_value, window: offset_fn(boundary_value).over(window),
        offset_fn(struct(value.alias("value"))).over,
        lambda local, inherited: when(local.isNull(), inherited).otherwise(
            local["value"]
        ),
    )


def _exclusive_running_sum(amount: Column, window: WindowSpec) -> Column:
    return F.sum(amount).over(_running_frame(window)) - amount


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
