"""Maintenance jobs and audits over a dataset folder."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from harvane.plans.maintenance import audits, upkeep
from harvane.schemas import STATISTICS_COLUMNS
from harvane.sources.dataset import read_input
from harvane.sources.scratch import resolve_output_folder
from harvane.sources.warehouse import Warehouse


def rebucket_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair day buckets that were computed in a local time zone, and return the updated table."""
    table = Warehouse(spark, resolve_output_folder(spark, out_dir)).load_statistics(
        data_dir
    )
    upkeep.rebucket_by_utc_day(table)
    return table.read().select(*STATISTICS_COLUMNS)


def expire_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = datetime(2024, 3, 25, tzinfo=timezone.utc),
) -> DataFrame:
    """Archive days older than the lookback window and return daily sizes of the live and archive tables."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, out_dir))
    warehouse.load_statistics(data_dir)
    upkeep.archive_expired_days(warehouse, as_of)
    return upkeep.compute_tier_sizes(warehouse)


def reconcile_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that are lost, still staged, stored more than once or unreported."""
    return audits.reconcile_runs(
        read_input(spark, data_dir, "run_reports"),
        read_input(spark, data_dir, "testresults"),
        read_input(spark, data_dir, "stored_statistics"),
    )


def testcase_health_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each testcase's health from statistics, staging, reports and lookups."""
    return audits.build_health_summary(
        read_input(spark, data_dir, "stored_statistics"),
        read_input(spark, data_dir, "testresults"),
        read_input(spark, data_dir, "run_reports"),
        read_input(spark, data_dir, "lookups"),
    )


def report_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between each run and its first report, per arrival day."""
    return audits.compute_arrival_lag(read_input(spark, data_dir, "run_reports"))


def bucket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, p99 and maximum row count per testcase for each day bucket."""
    return audits.compute_bucket_skew(read_input(spark, data_dir, "stored_statistics"))


def har_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and inconsistent fields in valid HAR captures, per browser version."""
    return audits.profile_capture_quality(read_input(spark, data_dir, "testresults"))
