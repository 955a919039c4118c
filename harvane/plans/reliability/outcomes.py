"""Run outcomes from the report feed, and the per-testcase reliability metrics derived from them."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    min_by,
    try_divide,
    unix_date,
    unix_seconds,
    when,
)

from harvane.functions.columns import sum_or_zero
from harvane.functions.times import seconds_between, utc_date, utc_month
from harvane.operators.keyed import latest_by_key
from harvane.operators.timeline import Timeline, sessionize, with_next

PASSING_EXIT_CODE = "0"

OUTCOME_TIMELINE = Timeline(["testcase_id"], "datetime_run", ["testresult_id"])


def extract_verdicts(reports: DataFrame) -> DataFrame:
    """Keep reports with a non-null testcase, run time and exit code, and add a `failed` flag."""
    is_complete = (
        isnotnull("testcase_id") & isnotnull("datetime_run") & isnotnull("exit_code")
    )
    return reports.filter(is_complete).withColumn(
        "failed", col("exit_code") != PASSING_EXIT_CODE
    )


def get_latest_outcomes(reports: DataFrame) -> DataFrame:
    """Return each run's latest report (its *outcome*), dropping it if it has no verdict."""
    return extract_verdicts(latest_by_key(reports, ["testresult_id"], ["report_id"]))


def verdict_changes(before: Column, after: Column) -> Column:
    """Return whether two consecutive outcomes have different verdicts."""
    return before["failed"] != after["failed"]


def compute_availability(reports: DataFrame) -> DataFrame:
    """Compute each testcase's monthly availability, by run count and by time.

    An outcome lasts until the testcase's next one; the duration counts towards its starting month.
    """
    duration = unix_seconds("next.datetime_run") - unix_seconds("datetime_run")
    observed_time = sum_or_zero(duration)
    downtime = sum_or_zero(when(col("failed"), duration))
    return (
        with_next(get_latest_outcomes(reports), OUTCOME_TIMELINE, ["datetime_run"])
        .groupBy("testcase_id", utc_month("datetime_run").alias("run_month"))
        .agg(
            count("*").alias("runs"),
            count_if("failed").alias("failed_runs"),
            (count_if(~col("failed")) / count("*")).alias("pass_share"),
            observed_time.alias("observed_seconds"),
            downtime.alias("down_seconds"),
            try_divide(observed_time - downtime, observed_time).alias("uptime_share"),
        )
    )


def compute_error_budget(
    reports: DataFrame, objective: Fraction = Fraction(99, 100), days: int = 30
) -> DataFrame:
    """Compute error budget consumption for each testcase and day with outcomes.

    `objective` is the target pass rate over a rolling window of `days`, including the current day.
    `burn_rate` is the day's failure rate divided by the allowed rate; 1 exactly uses up the budget.
    """
    error_budget = 1 - objective
    day_window = Window.partitionBy("testcase_id").orderBy(unix_date("run_day"))
    rolling_window = day_window.rangeBetween(1 - days, 0)

    def compute_usage(failed_col: str, runs_col: str) -> Column:
        return (col(failed_col) * error_budget.denominator) / (
            col(runs_col) * error_budget.numerator
        )

    return (
        get_latest_outcomes(reports)
        .groupBy("testcase_id", utc_date("datetime_run").alias("run_day"))
        .agg(count("*").alias("runs"), count_if("failed").alias("failed_runs"))
        .withColumn("period_runs", F.sum("runs").over(rolling_window))
        .withColumn("period_failed_runs", F.sum("failed_runs").over(rolling_window))
        .withColumn("burn_rate", compute_usage("failed_runs", "runs"))
        .withColumn("budget_used", compute_usage("period_failed_runs", "period_runs"))
    )


def find_incidents(reports: DataFrame) -> DataFrame:
    """Return one row per failure streak. Recovery columns are null while the incident is open.

    A new session starts only when a failure follows a pass, so each incident's session also
    contains the passing runs that follow it.
    """
    failed = col("failed")
    run_time = col("datetime_run")
    sessions = sessionize(
        get_latest_outcomes(reports),
        OUTCOME_TIMELINE,
        breaks=lambda before, after: after["failed"] & ~before["failed"],
        columns=["failed", "exit_code"],
        measures={
            "last_failed_at": (F.max, when(failed, run_time)),
            "failed_runs": (F.sum, failed.cast("int")),
            "recovered_at": (F.min, when(~failed, run_time)),
        },
    )
    return sessions.filter("first.failed").select(
        col("first.testresult_id").alias("first_testresult_id"),
        "testcase_id",
        col("first.exit_code").alias("first_exit_code"),
        col("first.datetime_run").alias("started_at"),
        "last_failed_at",
        "failed_runs",
        "recovered_at",
        seconds_between("first.datetime_run", "recovered_at").alias("recovery_seconds"),
    )


def compute_flakiness(reports: DataFrame) -> DataFrame:
    """Compute how often each testcase flips between passing and failing.

    `lone_failures` counts failures directly between two passes, so never the first or last run.
    """
    is_single_failure = col("first.failed") & (col("length") == 1)
    boundary_failures = sum(
        agg_fn(is_single_failure, "first").cast("int") for agg_fn in (min_by, max_by)
    )
    return (
        sessionize(
            get_latest_outcomes(reports), OUTCOME_TIMELINE, verdict_changes, ["failed"]
        )
        .groupBy("testcase_id")
        .agg(
            F.sum("length").alias("runs"),
            sum_or_zero(when(col("first.failed"), col("length"))).alias("failed_runs"),
            (count("*") - 1).alias("flips"),
            (count_if(is_single_failure) - boundary_failures).alias("lone_failures"),
        )
        .filter(col("runs") > 1)
        .withColumn("flip_rate", col("flips") / (col("runs") - 1))
    )
