"""Testcase runtime analysis: percentiles, rolling statistics, outliers, regressions and change points."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, struct, try_divide

from harvane.functions.times import utc_date, week_start
from harvane.operators.keyed import top_n_by_key, join_aggregates
from harvane.operators.percentiles import exact_median, exact_percentiles
from harvane.operators.trailing import with_trailing_summary
from harvane.schemas import RUN_TIME, RUNTIME, STATISTICS_KEY
from harvane.sources.scratch import materialize


def filter_timed_runs(statistics: DataFrame) -> DataFrame:
    """Return rows with a measured runtime, excluding nulls and the -1 sentinel for runs without requests."""
    return statistics.filter(col(RUNTIME) >= 0)


def compute_percentiles(statistics: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum runtime per testcase."""
    percentiles = {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99, "max_ms": 100}
    return exact_percentiles(
        filter_timed_runs(statistics),
        ["testcase_id"],
        RUNTIME,
        percentiles,
        "timed_runs",
    )


def compute_rolling_stats(statistics: DataFrame, hours: int = 24) -> DataFrame:
    """Return each timed run with its testcase's runtime count, mean and maximum over a trailing window."""
    timed_runs = filter_timed_runs(statistics).select(*STATISTICS_KEY, RUNTIME)
    return with_trailing_summary(
        timed_runs, ["testcase_id"], RUN_TIME, RUNTIME, hours, "recent"
    ).select(
        *timed_runs.columns,
        col("recent.count").alias("window_runs"),
        (col("recent.sum") / col("recent.count")).alias("window_avg_ms"),
        col("recent.max").alias("window_max_ms"),
    )


def detect_outliers(
    statistics: DataFrame, mad_threshold: int = 5, min_runs: int = 20
) -> DataFrame:
    """Return runs more than `mad_threshold` median absolute deviations (MAD) from their testcase's median.

    Medians are used because the outliers would skew a mean. Testcases with fewer than `min_runs`
    timed runs or a MAD of zero have no usable baseline and are skipped.
    """
    timed_runs = filter_timed_runs(statistics).select(*STATISTICS_KEY, RUNTIME)
    medians = exact_median(timed_runs, ["testcase_id"], RUNTIME, "median_ms", "runs")
    medians = materialize(medians.filter(col("runs") >= min_runs).drop("runs"))

    deviation = col(RUNTIME) - col("median_ms")
    abs_deviations = timed_runs.join(medians, "testcase_id").withColumn(
        "distance", F.abs(deviation)
    )
    baselines = exact_median(
        abs_deviations, ["testcase_id", "median_ms"], "distance", "deviation_ms"
    )
    return (
        join_aggregates(
            timed_runs, baselines.filter(col("deviation_ms") > 0), ["testcase_id"]
        )
        .filter(F.abs(deviation) > col("deviation_ms").cast("long") * mad_threshold)
        .withColumn("score", deviation / col("deviation_ms"))
    )


def detect_weekly_regressions(
    statistics: DataFrame, threshold_percent: int = 20, min_runs: int = 5
) -> DataFrame:
    """Compare each testcase's weekly median runtime with that of the previous calendar week.

    Weeks start on Monday, and both weeks must have at least `min_runs` timed runs. `regressed` is
    true if the median is more than `threshold_percent` percent above the previous week's.
    """
    timed_runs = filter_timed_runs(statistics).withColumn(
        "week_start", week_start(RUN_TIME)
    )
    weekly_medians = exact_median(
        timed_runs, ["testcase_id", "week_start"], RUNTIME, "median_ms", "timed_runs"
    )
    week_window = Window.partitionBy("testcase_id").orderBy("week_start")
    median = col("median_ms").cast("long")
    previous_median = col("previous_median_ms").cast("long")
    return (
        weekly_medians.filter(col("timed_runs") >= min_runs)
        .withColumn(
            "previous", lag(struct("week_start", "median_ms")).over(week_window)
        )
        .filter(datediff("week_start", "previous.week_start") == 7)
        .withColumn("previous_median_ms", col("previous.median_ms"))
        .withColumn("ratio", try_divide(median, previous_median))
        .withColumn(
            "regressed", median * 100 > previous_median * (100 + threshold_percent)
        )
        .drop("previous")
    )


def detect_change_points(statistics: DataFrame, min_days: int = 3) -> DataFrame:
    """Find the day that best splits each testcase's daily median runtimes into two segments.

    Minimizing the squared error is equivalent to maximizing
    `(sum_before * days - sum_all * days_before)**2 / (days_before * days_after)`. The fraction is
    compared by integer quotient and remainder, so exact ties resolve to the earliest day.
    """
    timed_runs = filter_timed_runs(statistics).withColumn(
        "change_day", utc_date(RUN_TIME)
    )
    daily_medians = exact_median(
        timed_runs, ["testcase_id", "change_day"], RUNTIME, "median_ms"
    )
    testcase_window = Window.partitionBy("testcase_id")
    preceding_window = testcase_window.orderBy("change_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    days_before = col("days_before")
    days_after = col("days_after")
    candidate_splits = (
        daily_medians.withColumns(
            {
                "days_before": count("*").over(preceding_window),
                "sum_before": F.sum("median_ms").over(preceding_window),
            }
        )
        .withColumns(
            {
                "days_after": count("*").over(testcase_window) - days_before,
                "sum_after": F.sum("median_ms").over(testcase_window)
                - col("sum_before"),
            }
        )
        .filter((days_before >= min_days) & (days_after >= min_days))
    )

    contrast = (col("sum_before") * days_after - col("sum_after") * days_before).cast(
        "decimal(19,0)"
    )
    numerator = contrast * contrast
    denominator = days_before * days_after
    remainder = numerator % denominator
    order_by = [
        ((numerator - remainder) / denominator).desc(),
        (remainder.cast("double") / denominator).desc(),
        "change_day",
    ]
    return top_n_by_key(candidate_splits, ["testcase_id"], order_by, 1).select(
        "testcase_id",
        "change_day",
        days_before.cast("int"),
        days_after.cast("int"),
        (col("sum_before") / days_before).alias("mean_before_ms"),
        (col("sum_after") / days_after).alias("mean_after_ms"),
    )
