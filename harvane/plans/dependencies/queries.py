"""Dependency queries over a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from harvane.plans.dependencies import graphs, third_parties
from harvane.sources.dataset import read_input


def third_party_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request, byte and duration totals per testcase and third-party domain."""
    return third_parties.compute_third_party_share(_read_staged_runs(spark, data_dir))


def third_party_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return third-party host outages with the number of affected testcases."""
    return third_parties.detect_outages(_read_staged_runs(spark, data_dir))


def third_party_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs and triples of third-party domains that are frequently used together."""
    return third_parties.find_frequent_bundles(_read_staged_runs(spark, data_dir))


def host_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each host's errors and run failures."""
    return third_parties.compute_failure_risk(
        _read_staged_runs(spark, data_dir), read_input(spark, data_dir, "run_reports")
    )


def cookie_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's cookies and the number of sites where they are third-party cookies."""
    return third_parties.cookie_inventory(_read_staged_runs(spark, data_dir))


def hosting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts that share server addresses and may therefore fail together."""
    return graphs.hosting_groups(_read_staged_runs(spark, data_dir))


def domain_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank domains by PageRank in the dependency graph of the monitored sites."""
    return graphs.domain_rank(_read_staged_runs(spark, data_dir))


def redirect_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domains reachable from each domain via redirects."""
    return graphs.redirect_reach(_read_staged_runs(spark, data_dir))


def similar_testcases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of testcases that load nearly the same resources."""
    return graphs.similar_testcases(_read_staged_runs(spark, data_dir))


def _read_staged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "testresults")
