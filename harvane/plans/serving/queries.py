"""Lookup and export queries over a dataset directory."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from harvane.functions.times import format_utc
from harvane.operators import keyed
from harvane.plans.serving import latest, lookups, responses
from harvane.schemas import RUN_TIME, STATISTICS_COLUMNS, STATISTICS_KEY
from harvane.sources.dataset import read_days, read_input
from harvane.sources.scratch import resolve_output_folder
from harvane.sources.table import save
from harvane.sources.warehouse import Warehouse

# Default reference time. Queries never read the system clock, which keeps them reproducible.
DEFAULT_AS_OF = datetime(2024, 3, 23, 12, tzinfo=timezone.utc)


def latest_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    testcase_id: str | None = None,
    since: str = latest.DEFAULT_SINCE,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return a testcase's last 30 days, newest first; defaults to the one with the most rows."""
    days = latest.days_between(latest.compute_lower_bound(as_of, since), as_of)
    if testcase_id is None:
        testcase_id = latest.find_busiest_testcase(_read_statistics(spark, data_dir))
    statistics = _read_statistics_days(spark, data_dir, out_dir, days)
    return latest.latest_statistics(statistics, testcase_id, as_of, since)


def scan_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    testcase_id: str | None = None,
) -> DataFrame:
    """Read the day partitions within the lookback window, pruning all others."""
    days = latest.days_between(latest.compute_lower_bound(as_of), as_of)
    statistics = _read_statistics_days(spark, data_dir, out_dir, days)
    return latest.filter_by_testcase(statistics, testcase_id).select(
        *STATISTICS_COLUMNS
    )


def filter_since(
    spark: SparkSession,
    data_dir: str,
    since: str = "2024-03-01 00:00:00+0100",
    testcase_id: str | None = None,
) -> DataFrame:
    """Return the stored rows at or after `since`, optionally filtered to one testcase."""
    statistics = latest.filter_by_testcase(
        _read_statistics(spark, data_dir), testcase_id
    )
    return latest.filter_since(statistics, latest.parse_timestamp(since))


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored rows within each testcase, newest first."""
    return latest.rank_newest_first(_read_statistics(spark, data_dir))


def last_runs_per_testcase(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the runtime and status counts of each testcase's latest `n` runs."""
    return latest.get_last_n_runs(_read_statistics(spark, data_dir), n)


def first_n_by_key(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the latest `n` rows per testcase and day bucket."""
    return keyed.top_n_by_key(
        _read_statistics(spark, data_dir), lookups.BUCKET_KEY, [desc(RUN_TIME)], n
    )


def parse_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup's lower bound as a timestamp, or the reason it was rejected."""
    return lookups.parse_since(_read_lookups(spark, data_dir)).select(
        "lookup_id", "since", "reject_reason"
    )


def limit_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each valid lookup's lower bound to the 30-day lookback window."""
    return lookups.limit_lookback(_read_lookups(spark, data_dir))


def day_bucket_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the day buckets that each valid lookup reads, newest first."""
    lookup_buckets = lookups.explode_day_buckets(limit_lookback(spark, data_dir))
    return lookup_buckets.select("lookup_id", "testcase_id", "bucket_no", "day_bucket")


def union_day_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookups' working set: the rows of every bucket read by at least one lookup."""
    return lookups.union_day_buckets(
        _read_statistics(spark, data_dir), day_bucket_range(spark, data_dir)
    )


def lookup_day_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the buckets that each valid lookup reads, with their row counts."""
    return lookups.count_bucket_rows(
        _read_lookups(spark, data_dir), _read_statistics(spark, data_dir)
    )


def lookup_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the lookups with an invalid bound and return them with their reject reasons."""
    invalid_lookups = lookups.find_invalid_lookups(_read_lookups(spark, data_dir))
    return save(
        invalid_lookups, f"{resolve_output_folder(spark, out_dir)}/lookup_rejects"
    )


def answer_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the results of all logged lookups, quarantining those with an invalid bound."""
    lookup_rejects(spark, data_dir, out_dir)
    return lookups.answer_lookups(
        _read_lookups(spark, data_dir), _read_statistics(spark, data_dir)
    )


def lookup_responses_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serialize and write the exact JSON response to every logged lookup, in chunks."""
    chunks = responses.build_response_chunks(
        _read_lookups(spark, data_dir), _read_statistics(spark, data_dir)
    )
    return save(chunks, f"{resolve_output_folder(spark, out_dir)}/lookup_responses")


def lookup_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of the testcase's latest run at the time of each lookup."""
    return lookups.compute_freshness(
        _read_lookups(spark, data_dir), _read_statistics(spark, data_dir)
    )


def redundant_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each testcase's lookups with no new run since the previous lookup."""
    return lookups.count_redundant_lookups(
        _read_lookups(spark, data_dir), _read_statistics(spark, data_dir)
    )


def to_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the stored rows to the response schema."""
    return responses.to_result_rows(_read_statistics(spark, data_dir))


def format_run_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored run time to the timestamp format used in responses."""
    return _read_statistics(spark, data_dir).select(
        *STATISTICS_KEY, format_utc(RUN_TIME).alias("run_time")
    )


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored row to the JSON object used in responses."""
    return _read_statistics(spark, data_dir).select(
        *STATISTICS_KEY, responses.result_json().alias("body")
    )


def export_statistics_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the full time series as one JSON array per testcase and day."""
    daily_arrays = responses.build_daily_arrays(_read_statistics(spark, data_dir))
    path = f"{resolve_output_folder(spark, out_dir)}/statistics_json"
    return responses.read_daily_arrays(
        responses.publish_daily_arrays(daily_arrays, path)
    )


def _read_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_statistics")


def _read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "lookups")


def _read_statistics_days(
    spark: SparkSession, data_dir: str, out_dir: str | None, days: list[str]
) -> DataFrame:
    """Read the given days from the source, or from a warehouse (loaded once) if `out_dir` is set."""
    if out_dir:
        return Warehouse(spark, out_dir).load_statistics(data_dir).read(days)
    return read_days(spark, data_dir, "stored_statistics", days)
