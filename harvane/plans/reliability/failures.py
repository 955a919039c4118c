"""Error signatures, fleet-wide failure spikes, and server errors in passed and failed runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    regexp_replace,
    substring_index,
    try_divide,
)

from harvane.functions.times import HOUR, period_index, period_start
from harvane.operators.timeline import Timeline, sessionize, with_row_number
from harvane.operators.trailing import with_preceding_sums
from harvane.plans.reliability.outcomes import get_latest_outcomes
from harvane.schemas import RUN_TIME


def first_line(output_col: str) -> Column:
    """Return the first line of console output, or an empty string if there is none."""
    return substring_index(
        substring_index(coalesce(output_col, lit("")), "\n", 1), "\r", 1
    )


def error_signature(output_col: str) -> Column:
    """Return the first line of an error message, with quoted text and numbers masked."""
    masked = regexp_replace(first_line(output_col), '"[^"]*+"', '"*"')
    return btrim(regexp_replace(masked, "[0-9]+", "#"), lit(" \t"))


def group_by_error_signature(reports: DataFrame) -> DataFrame:
    """Aggregate failed outcomes by error signature."""
    return (
        get_latest_outcomes(
            reports.withColumn("output_text", first_line("output_text"))
        )
        .filter("failed")
        .groupBy(error_signature("output_text").alias("signature"))
        .agg(
            count("*").alias("failed_runs"),
            count_distinct("testcase_id").alias("testcases"),
            F.min("datetime_run").alias("first_seen"),
            F.max("datetime_run").alias("last_seen"),
            F.min("testresult_id").alias("example_testresult_id"),
        )
    )


def detect_failure_spikes(
    reports: DataFrame, baseline_hours: int = 168, min_failing: int = 3, factor: int = 2
) -> DataFrame:
    """Count failing testcases per hour and flag failure shares above `factor` times the baseline.

    Many testcases failing at once suggests a common cause. An hour with fewer than `min_failing`
    failing testcases, or with no outcomes in the preceding `baseline_hours`, is never a spike.
    """
    hourly = (
        get_latest_outcomes(reports)
        .groupBy(period_start("datetime_run", HOUR).alias("hour_start"), "testcase_id")
        .agg(bool_or("failed").alias("failing"))
        .groupBy("hour_start")
        .agg(
            count("*").alias("testcases"),
            count_if("failing").alias("failing_testcases"),
        )
    )
    baseline_sums = {"seen_before": "testcases", "failing_before": "failing_testcases"}

    def multiply(a: str, b: str) -> Column:
        return col(a).cast("decimal(19,0)") * col(b)

    # Cross-multiply so that rounding cannot flag a share exactly at the threshold as a spike.
    exceeds_threshold = multiply(
        "failing_testcases", "seen_before"
    ) > factor * multiply("failing_before", "testcases")
    return with_preceding_sums(
        hourly, period_index("hour_start", HOUR), baseline_hours, baseline_sums
    ).select(
        *hourly.columns,
        try_divide("failing_before", "seen_before").alias("baseline_share"),
        (exceeds_threshold & (col("failing_testcases") >= min_failing))
        .eqNullSafe(True)
        .alias("is_spike"),
    )


def server_error_episodes(statistics: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find each testcase's streaks of runs with 5xx responses, skipping rows with a null count."""
    valid_statistics = statistics.filter(isnotnull("number_of_500"))
    streaks = (
        sessionize(
            valid_statistics.withColumn("met_5xx", col("number_of_500") > 0),
            Timeline(["testcase_id"], RUN_TIME, ["day_bucket"]),
            breaks=lambda before, after: before["met_5xx"] != after["met_5xx"],
            columns=["met_5xx"],
            measures={
                "responses_5xx": (F.sum, "number_of_500"),
                "worst_5xx": (F.max, "number_of_500"),
            },
        )
        .filter(col("first.met_5xx") & (col("length") >= min_runs))
        .withColumn("started_at", col("first")[RUN_TIME])
    )
    streak_timeline = Timeline(["testcase_id"], "started_at", ["first"])
    return with_row_number(streaks, streak_timeline, "episode_no").select(
        "testcase_id",
        col("episode_no").cast("int"),
        "started_at",
        col("last")[RUN_TIME].alias("ended_at"),
        col("length").alias("runs"),
        "responses_5xx",
        "worst_5xx",
    )


def silent_server_errors(reports: DataFrame, statistics: DataFrame) -> DataFrame:
    """Count each testcase's runs by verdict and by whether they had 5xx responses.

    Outcomes are joined to statistics on run id, and dropped if they have no stored 5xx count.
    `silent_share` is the fraction of runs with 5xx responses that still passed.
    """
    error_flags = (
        statistics.filter(isnotnull("number_of_500"))
        .groupBy("testresult_id")
        .agg((F.max("number_of_500") > 0).alias("met_5xx"))
    )
    failed = col("failed")
    has_5xx = col("met_5xx")
    return (
        get_latest_outcomes(reports)
        .join(error_flags, "testresult_id")
        .groupBy("testcase_id")
        .agg(
            count_if(~failed & ~has_5xx).alias("passed_clean"),
            count_if(~failed & has_5xx).alias("passed_with_5xx"),
            count_if(failed & ~has_5xx).alias("failed_clean"),
            count_if(failed & has_5xx).alias("failed_with_5xx"),
            try_divide(count_if(~failed & has_5xx), count_if(has_5xx)).alias(
                "silent_share"
            ),
        )
    )
