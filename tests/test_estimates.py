"""Test that sketch-based reports match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, sqrt, timestamp_seconds, when

from chatledger.plans import insights, sql
from chatledger.reports import content, shoppers
from chatledger.reports.exchanges import LATENCY_QUANTILES
from tests.compare import run_query, rows_of
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(params=["sf0.1", "odd rows"])
def data_dir(request, data_root, tmp_path):
    return (
        write_edge_case_tables(tmp_path)
        if request.param == "odd rows"
        else str(data_root / "sf0.1")
    )


def test_active_shoppers(spark, data_dir):
    visits = rows_of(
        run_query(
            data_dir,
            "SELECT timestamp, ext_shopper_id FROM analytic_records "
            "WHERE timestamp IS NOT NULL AND ext_shopper_id NOT IN ('', 'undefined')",
        )
    )
    rows = rows_of(insights.approx_active_shoppers(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted({time.date() for time, _ in visits})
    for day, last_start, *estimates in rows:
        assert last_start == max(time for time, _ in visits if time.date() == day)
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            exact_count = len(
                {
                    shopper_id
                    for time, shopper_id in visits
                    if 0 <= (day - time.date()).days < window_days
                }
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_active_shoppers_beyond_sketch_exact_range(spark):
    visits_df = spark.range(600_000).select(
        timestamp_seconds(col("id") % 2 * 86_400).alias("timestamp"),
        col("id").cast("string").alias("ext_shopper_id"),
    )
    second_day = max(rows_of(shoppers.active_shoppers(visits_df)))
    assert second_day[2:] == pytest.approx((300_000, 600_000, 600_000), rel=0.02)


def test_latency_quantiles(spark, data_dir):
    latencies = defaultdict(list)
    exchanges_sql = sql.load_statement("pair_exchanges")
    statement = f"SELECT intent, latency_us FROM ({exchanges_sql}) WHERE latency_us NOTNULL ORDER BY 2"
    for intent, latency in rows_of(run_query(data_dir, statement)):
        latencies[intent].append(latency)

    rows = rows_of(insights.approx_latency_quantiles(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(latencies)
    for intent, count, max_latency, *quantiles in rows:
        sorted_latencies = latencies[intent]
        assert (count, max_latency) == (len(sorted_latencies), sorted_latencies[-1])
        for rank, value in zip(LATENCY_QUANTILES.values(), quantiles, strict=True):
            assert value in sorted_latencies
            assert bisect_right(sorted_latencies, value) >= (rank - 0.005) * count
            assert bisect_left(sorted_latencies, value) <= (rank + 0.005) * count


def assert_frequency_estimates(rows, exact_counts):
    total = exact_counts.total()
    estimates = {utterance: estimate for utterance, estimate, _ in rows}
    assert len(estimates) == len(rows)
    assert {row[2] for row in rows} == {total}
    assert {
        text for text, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for utterance, estimate in estimates.items():
        assert exact_counts[utterance] >= 0.001 * total
        assert abs(estimate - exact_counts[utterance]) <= 0.001 * total


def test_frequent_utterances(spark, data_dir):
    utterances = run_query(
        data_dir, sql.expand_template("SELECT utterance FROM ({{utterances}})")
    )
    rows = rows_of(insights.approx_frequent_utterances(spark, data_dir))
    assert_frequency_estimates(rows, Counter(utterances["utterance"].to_pylist()))


def test_frequent_utterances_with_long_tail_exceeding_sketch_capacity(spark):
    id_col = col("id")
    text_col = when(id_col % 5 == 0, floor(sqrt(id_col % 50_000))).otherwise(-id_col)
    transcript_df = spark.range(400_000).select(
        text_col.cast("string").alias("customer")
    )
    exact_counts = Counter(dict(rows_of(transcript_df.groupBy("customer").count())))
    assert_frequency_estimates(
        rows_of(content.frequent_utterances(transcript_df)), exact_counts
    )
    assert (
        content.frequent_utterances(transcript_df.filter("customer = ''")).collect()
        == []
    )
