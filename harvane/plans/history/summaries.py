"""Time series rollups for charts and overviews."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    last,
    lead,
    lit,
    percentile_approx,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
)

from harvane.functions.columns import null_if_negative, sum_or_zero
from harvane.functions.sketches import distinct_sketch
from harvane.functions.times import HOUR, as_utc, period_index, utc_date, utc_month
from harvane.operators.keyed import top_n_by_key
from harvane.plans.history.runtimes import filter_timed_runs
from harvane.schemas import RUN_TIME, RUNTIME

RESPONSE_TOTALS = {
    "responses_2xx": "number_of_200",
    "responses_4xx": "number_of_400",
    "responses_5xx": "number_of_500",
}


def response_total_aggregates() -> list[Column]:
    """Return aggregate expressions that sum each of the three status counts, treating null as 0."""
    return [
        sum_or_zero(count_col).alias(total_col)
        for total_col, count_col in RESPONSE_TOTALS.items()
    ]


def build_daily_summary(statistics: DataFrame) -> DataFrame:
    """Aggregate runs by testcase and day bucket, for charts beyond the 30-day lookup window.

    `runs` and the response totals cover all rows; the runtime columns cover only the `timed_runs`.
    """
    runtime = null_if_negative(RUNTIME)
    return statistics.groupBy("testcase_id", "day_bucket").agg(
        count("*").alias("runs"),
        count(runtime).alias("timed_runs"),
        avg(runtime).alias("avg_runtime_ms"),
        F.min(runtime).alias("min_runtime_ms"),
        F.max(runtime).alias("max_runtime_ms"),
        *response_total_aggregates(),
        count_if(col("number_of_500") > 0).alias("runs_with_5xx"),
    )


def status_totals(statistics: DataFrame) -> DataFrame:
    """Compute a cube of response totals over testcase and month; `*` marks a rolled-up dimension.

    `grain` is the aggregation level of a row. `error_share` is the fraction of counted responses
    that were 4xx or 5xx.
    """
    dimensions = ["testcase_id", "run_month"]
    grains = lit(["testcase_month", "testcase", "month", "all"])
    error_count = col("responses_4xx") + col("responses_5xx")
    return (
        statistics.groupBy("testcase_id", utc_month(RUN_TIME).alias("run_month"))
        .agg(count("*").alias("runs"), *response_total_aggregates())
        .cube(*dimensions)
        .agg(
            grains[grouping_id()].alias("grain"),
            *(
                F.sum(total_col).alias(total_col)
                for total_col in ("runs", *RESPONSE_TOTALS)
            ),
        )
        .fillna("*", dimensions)
        .select("grain", *dimensions, "runs", *RESPONSE_TOTALS)
        .withColumn(
            "error_share", try_divide(error_count, error_count + col("responses_2xx"))
        )
    )


def build_hourly_series(
    statistics: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Build a gap-filled hourly series per testcase, from its first run in the last `days` up to `as_of`.

    `shown_runtime_ms` forward-fills the last mean runtime into hours without a measurement.
    """
    end = as_utc(as_of)
    inclusive_end = lit(end - timedelta(microseconds=1))
    hour_window = Window.partitionBy("testcase_id").orderBy("hour")
    fill_end_hour = coalesce(
        lead("hour").over(hour_window) - 1, period_index(inclusive_end, HOUR)
    )
    has_runs = col("slot") == col("hour")
    return (
        statistics.filter(
            col(RUN_TIME).between(lit(end - timedelta(days=days)), inclusive_end)
        )
        .groupBy("testcase_id", period_index(RUN_TIME, HOUR).alias("hour"))
        .agg(count("*").alias("runs"), avg(null_if_negative(RUNTIME)).alias("mean"))
        .withColumns(
            {
                "through": fill_end_hour,
                "shown_runtime_ms": last("mean", ignorenulls=True).over(hour_window),
            }
        )
        .withColumn("slot", explode(sequence("hour", "through")))
        .select(
            "testcase_id",
            timestamp_seconds(col("slot") * HOUR).alias("hour_start"),
            when(has_runs, col("runs")).otherwise(0).alias("runs"),
            when(has_runs, col("mean")).alias("avg_runtime_ms"),
            "shown_runtime_ms",
        )
    )


def get_slowest_runs_per_day(statistics: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` slowest runs in each day bucket, across all testcases."""
    order_by = [desc(RUNTIME), "testcase_id", RUN_TIME]
    return top_n_by_key(
        filter_timed_runs(statistics), ["day_bucket"], order_by, n, "rank_no"
    ).select("day_bucket", "rank_no", "testcase_id", RUN_TIME, "testresult_id", RUNTIME)


def estimate_daily_percentiles(
    statistics: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate daily p50, p95 and p99 runtimes, with a relative rank error of at most `1 / accuracy`."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx(RUNTIME, list(quantiles.values()), accuracy)
    return (
        filter_timed_runs(statistics)
        .groupBy("day_bucket")
        .agg(
            count("*").alias("timed_runs"),
            *(
                estimates[index].cast("double").alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def estimate_active_testcases(
    statistics: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the number of distinct testcases that ran in the trailing windows ending on each day.

    The table is pre-aggregated to one HyperLogLog sketch per day, so only sketches are merged across days.
    """
    age = col("age")

    def estimate_active_count(days: int) -> Column:
        return hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch"))))

    return (
        statistics.groupBy(utc_date(RUN_TIME).alias("day"))
        .agg(count("*").alias("runs"), distinct_sketch("testcase_id").alias("sketch"))
        .withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("day", age).alias("run_day"))
        .agg(
            F.max(when(age == 0, col("runs"))).alias("runs"),
            *(
                estimate_active_count(days).alias(f"active_{days}d")
                for days in window_days
            ),
        )
        .filter(isnotnull("runs"))
    )
