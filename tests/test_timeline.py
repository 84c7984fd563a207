import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    floor,
    lag,
    last,
    lead,
    lit,
    row_number,
)

from chatledger.operators import crowds, timeline
from chatledger.schemas import COUNT, TEXT, build_schema
from tests.compare import assert_same_table
from tests.made_up import make_df


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    records = [
        (
            rng.choice(["hot", f"k{rng.randrange(40)}"]),
            rng.randrange(-50, 50),
            tiebreaker,
            value,
        )
        for tiebreaker, value in enumerate(
            rng.choices([None, None, -1, 0, 3, 7], k=400)
        )
    ]
    return make_df(
        spark, records, build_schema(key=TEXT, at=COUNT, tie=COUNT, value=COUNT)
    )


@pytest.mark.parametrize(
    ("length", "crowded"), [(1, False), (7, False), (999, False), (999, True)]
)
def test_features_match_native_window_functions_for_any_bucketing(
    rows, monkeypatch, length, crowded
):
    monkeypatch.setattr(crowds, "CROWD_ROWS", 10)
    monkeypatch.setattr(crowds, "MAX_CUTS", 30)
    value = col("value")
    bucketed_timeline = timeline.Timeline(
        ["key"], floor(col("at") / length), ["at", "tie"], crowded
    )
    actual_df = bucketed_timeline.annotate(
        rows,
        position=timeline.row_position(),
        sum_before=timeline.sum_before(value),
        latest_before=timeline.latest_before(value),
        previous=timeline.lag_value(value),
        following=timeline.lead_value(value),
        opening=timeline.first_in_group(value),
        least=timeline.group_aggregate(F.min, value),
    )
    window = Window.partitionBy("key").orderBy("at", "tie")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "position": row_number().over(window).cast("bigint"),
        "sum_before": coalesce(F.sum(value).over(preceding_window), lit(0)),
        "latest_before": last(value, True).over(preceding_window),
        "previous": lag(value).over(window),
        "following": lead(value).over(window),
        "opening": first(value).over(window),
        "least": F.min(value).over(Window.partitionBy("key")),
    }
    assert_same_table(actual_df, rows.withColumns(expected_columns))


def test_salted_totals_match_unsalted_totals(rows):
    total = timeline.group_aggregate(F.sum, col("value"))
    expected_df = rows.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_table(
        timeline.salted_timeline("key", "tie", 5).annotate(rows, total=total),
        expected_df,
    )
