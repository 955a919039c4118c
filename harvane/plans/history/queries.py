"""Time-series queries over a dataset folder."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from harvane.plans.history import runtimes, schedule, summaries
from harvane.sources.dataset import read_input
from harvane.sources.scratch import resolve_output_folder
from harvane.sources.table import save


def daily_testcase_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one summary row per testcase and day."""
    summary = summaries.build_daily_summary(_read_stored_statistics(spark, data_dir))
    return save(
        summary, f"{resolve_output_folder(spark, out_dir)}/daily_testcase_summary"
    )


def status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response totals and error rate by testcase and month, with subtotals."""
    return summaries.status_totals(_read_stored_statistics(spark, data_dir))


def hourly_chart_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 3, 25, tzinfo=timezone.utc),
) -> DataFrame:
    """Return a gap-filled hourly series of the last 30 days for each testcase."""
    return summaries.build_hourly_series(
        _read_stored_statistics(spark, data_dir), as_of
    )


def slowest_runs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest runs per day."""
    return summaries.get_slowest_runs_per_day(_read_stored_statistics(spark, data_dir))


def approx_runtime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail runtime percentiles per day."""
    return summaries.estimate_daily_percentiles(
        _read_stored_statistics(spark, data_dir)
    )


def approx_active_testcases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and 30-day active testcase counts."""
    return summaries.estimate_active_testcases(_read_stored_statistics(spark, data_dir))


def runtime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and tail runtime percentiles per testcase."""
    return runtimes.compute_percentiles(_read_stored_statistics(spark, data_dir))


def rolling_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run with its testcase's trailing 24-hour mean and maximum runtime."""
    return runtimes.compute_rolling_stats(_read_stored_statistics(spark, data_dir))


def runtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs whose runtime is a high or low outlier for their testcase."""
    return runtimes.detect_outliers(_read_stored_statistics(spark, data_dir))


def weekly_runtime_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median runtimes week over week and flag slowdowns of more than 20%."""
    return runtimes.detect_weekly_regressions(_read_stored_statistics(spark, data_dir))


def runtime_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the strongest level shift in each testcase's runtime."""
    return runtimes.detect_change_points(_read_stored_statistics(spark, data_dir))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each testcase's run schedule."""
    return schedule.missed_runs(_read_stored_statistics(spark, data_dir))


def peak_concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent runs per hour."""
    return schedule.compute_peak_concurrency(_read_stored_statistics(spark, data_dir))


def _read_stored_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_statistics")
