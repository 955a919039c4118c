"""Model queries over a dataset directory."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from harvane.plans.models import anomalies, failures, peers, runtimes
from harvane.sources.dataset import read_input


def runtime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the factor by which each testcase's runtime changes per day."""
    return runtimes.fit_runtime_trend(read_input(spark, data_dir, "stored_statistics"))


def runtime_forecast(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = datetime(2024, 3, 18, tzinfo=timezone.utc),
) -> DataFrame:
    """Return forecast and actual runtimes for the held-out runs."""
    return runtimes.forecast_runtimes(
        read_input(spark, data_dir, "stored_statistics"), split_at
    )


def runtime_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the runtime cost in milliseconds per page, request and megabyte, across all sites."""
    return runtimes.fit_cost_model(read_input(spark, data_dir, "testresults"))


def failure_classifier(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = datetime(2024, 3, 11, tzinfo=timezone.utc),
) -> DataFrame:
    """Predict the failure probability of each held-out run from its statistics."""
    return failures.classify_failures(
        read_input(spark, data_dir, "stored_statistics"),
        read_input(spark, data_dir, "run_reports"),
        split_at,
    )


def testcase_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster testcases into four peer groups by page composition."""
    return peers.cluster_testcases(read_input(spark, data_dir, "testresults"))


def capture_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each run's deviation from its testcase's baseline in hosts, order, sizes and timing."""
    return anomalies.compute_anomaly_scores(read_input(spark, data_dir, "testresults"))
