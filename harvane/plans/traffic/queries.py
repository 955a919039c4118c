"""Traffic queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from harvane.plans.traffic import hosts, pages, resources, waterfall
from harvane.sources.dataset import read_input


def host_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, errors and latency per host and day."""
    return hosts.compute_daily_performance(_read_testresults(spark, data_dir))


def host_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each host's server addresses."""
    return hosts.build_address_history(_read_testresults(spark, data_dir))


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URL and resource counts per domain."""
    return hosts.estimate_distinct_urls(_read_testresults(spark, data_dir))


def page_weight_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each run's bytes by content type: HTML, CSS, script, image, video and other."""
    return pages.sum_bytes_by_content_type(_read_testresults(spark, data_dir))


def page_load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load time, size and error count per run and page."""
    return pages.compute_load_times(_read_testresults(spark, data_dir))


def step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs that reach and that end at each page, per testcase."""
    return pages.step_funnel(_read_testresults(spark, data_dir))


def broken_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources with 4xx or 5xx responses and flag those that still fail."""
    return resources.find_broken_resources(_read_testresults(spark, data_dir))


def slowest_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each testcase's top five endpoints by total request duration."""
    return resources.slowest_endpoints(_read_testresults(spark, data_dir))


def repeated_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs downloaded more than once within a run, and the bytes that caching would save."""
    return resources.repeated_downloads(_read_testresults(spark, data_dir))


def uncompressed_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text resources that are served without compression."""
    return resources.find_uncompressed_resources(_read_testresults(spark, data_dir))


def mixed_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources that HTTPS pages load over plain HTTP."""
    return resources.mixed_content(_read_testresults(spark, data_dir))


def heavy_hitter_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources that account for at least 0.2% of all requests."""
    return resources.find_heavy_hitters(_read_testresults(spark, data_dir))


def run_resource_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resources added and removed between consecutive runs of each testcase."""
    return resources.diff_consecutive_runs(_read_testresults(spark, data_dir))


def timing_phase_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each testcase's request time by phase, from queueing to receiving."""
    return waterfall.compute_phase_breakdown(_read_testresults(spark, data_dir))


def network_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network busy time, idle time and peak concurrency per run."""
    return waterfall.compute_busy_time(_read_testresults(spark, data_dir))


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the chain of requests that determined each run's duration."""
    return waterfall.find_critical_path(_read_testresults(spark, data_dir))


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every redirect chain within a run to its final target."""
    return waterfall.resolve_redirect_chains(_read_testresults(spark, data_dir))


def _read_testresults(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "testresults")
