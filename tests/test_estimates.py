"""Tests that approximate queries stay within their error bounds relative to exact results."""

from math import ceil, floor

import pytest
from pyspark.sql.functions import col

from harvane.catalog import QUERIES
from harvane.functions.sketches import approx_distinct
from tests.comparison import collect_sorted_rows, run_reference_sql


def test_daily_percentiles_are_within_rank_error(spark, data_dir):
    daily_runtimes = collect_sorted_rows(
        run_reference_sql(data_dir, "sorted_daily_runtimes")
    )
    actual = collect_sorted_rows(QUERIES["approx_runtime_percentiles"](spark, data_dir))
    assert [row[:2] for row in actual] == [
        (day, len(values)) for day, values in daily_runtimes
    ]
    for (_, n, *estimates), (_, values) in zip(actual, daily_runtimes):
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = floor((quantile - 0.001) * n)
            max_rank = ceil((quantile + 0.001) * n)
            assert (
                values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]
            )


@pytest.mark.parametrize("subject", ["active_testcases", "distinct_urls"])
def test_distinct_counts_are_within_relative_error(spark, data_dir, subject):
    actual = collect_sorted_rows(QUERIES[f"approx_{subject}"](spark, data_dir))
    expected = collect_sorted_rows(run_reference_sql(data_dir, f"exact_{subject}"))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[2:] == pytest.approx(expected_row[2:], rel=0.03)


def test_sketches_are_accurate_beyond_sparse_mode(spark):
    values_df = spark.range(900_000).select(
        (col("id") % 300_000).cast("string").alias("value")
    )
    assert values_df.agg(approx_distinct("value")).first()[0] == pytest.approx(
        300_000, rel=0.03
    )
