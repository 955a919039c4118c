"""Reliability queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from harvane.plans.reliability import causes, failures, outcomes
from harvane.sources.dataset import read_input


def availability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each testcase's monthly availability, by run count and by time."""
    return outcomes.compute_availability(_read_reports(spark, data_dir))


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each testcase's error budget consumption by day, for a rolling 30-day 99% SLO."""
    return outcomes.compute_error_budget(_read_reports(spark, data_dir))


def outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of failed runs, with their time to recovery."""
    return outcomes.find_incidents(_read_reports(spark, data_dir))


def flaky_testcases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each testcase flips between passing and failing."""
    return outcomes.compute_flakiness(_read_reports(spark, data_dir))


def failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed runs by error signature."""
    return failures.group_by_error_signature(_read_reports(spark, data_dir))


def fleet_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which unusually many testcases failed."""
    return failures.detect_failure_spikes(_read_reports(spark, data_dir))


def server_error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each testcase's streaks of consecutive runs with 5xx responses."""
    return failures.server_error_episodes(
        read_input(spark, data_dir, "stored_statistics")
    )


def silent_server_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each testcase passes despite 5xx responses, or fails without any."""
    return failures.silent_server_errors(
        _read_reports(spark, data_dir), read_input(spark, data_dir, "stored_statistics")
    )


def incident_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group concurrent incidents by likely root cause: site, third party, script or browser."""
    return causes.find_root_causes(
        _read_reports(spark, data_dir),
        read_input(spark, data_dir, "testresults"),
        read_input(spark, data_dir, "stored_statistics"),
    )


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "run_reports")
