"""Compute per-run statistics and load them from staging into the time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from harvane.functions.columns import array_count
from harvane.functions.http import in_status_class
from harvane.functions.times import day_bucket
from harvane.operators.keyed import join_aggregates, latest_by_key
from harvane.plans.analysis.captures import parse_captures
from harvane.plans.ingest import staging
from harvane.schemas import (
    LINE_POSITION,
    METRICS,
    RUN_TIME,
    STATISTICS_COLUMNS,
    STATISTICS_KEY,
)
from harvane.sources.scratch import materialize
from harvane.sources.table import Table
from harvane.sources.warehouse import Warehouse

# Successes, client errors and server errors are counted; other statuses are ignored.
COUNTED_STATUS_CLASSES = (200, 400, 500)


def with_status_counts(runs: DataFrame) -> DataFrame:
    """Add a response count per status class, e.g. `number_of_200` for all 2xx responses."""

    def count_responses(status_class: int) -> Column:
        return array_count(
            "requests.status", lambda status: in_status_class(status, status_class)
        )

    return runs.withColumns(
        {f"number_of_{base}": count_responses(base) for base in COUNTED_STATUS_CLASSES}
    )


def with_day_bucket(runs: DataFrame) -> DataFrame:
    """Add `day_bucket`, the UTC day the run started, regardless of timestamps in its capture."""
    return runs.withColumn("day_bucket", day_bucket("datetime_run"))


def with_run_statistics(testresults: DataFrame) -> DataFrame:
    """Add the statistics columns and `reject_reason` to every run, including invalid ones."""
    with_counts = with_status_counts(parse_captures(testresults, "status")).drop(
        "requests"
    )
    return with_day_bucket(with_counts).withColumn(RUN_TIME, col("datetime_run"))


def run_statistics(testresults: DataFrame) -> DataFrame:
    """Return one row per valid run with its runtime and 2xx, 4xx and 5xx response counts.

    All metrics are computed row by row, so the plan has no shuffle.
    """
    return (
        with_run_statistics(testresults)
        .filter(isnull("reject_reason"))
        .select(*STATISTICS_COLUMNS)
    )


def rejected_runs(testresults: DataFrame) -> DataFrame:
    """Return invalid runs with all their input columns and `reject_reason`."""
    parsed = parse_captures(testresults)
    return parsed.filter(isnotnull("reject_reason")).select(
        *testresults.columns, "reject_reason"
    )


def upsert_statistics(table: Table, statistics: DataFrame) -> None:
    """Upsert rows by key, rewriting only the affected day partitions.

    New rows replace stored rows. Among new rows with the same key, the highest run id is kept.
    """

    def prefer_new(stored: DataFrame, new: DataFrame) -> DataFrame:
        combined = stored.withColumn("is_new", lit(False)).unionByName(
            new.withColumn("is_new", lit(True))
        )
        return latest_by_key(combined, STATISTICS_KEY, ["is_new", "testresult_id"])

    table.merge(table.padded(statistics), STATISTICS_KEY, prefer_new)


def run_analysis(warehouse: Warehouse) -> None:
    """Upsert the statistics of the staged runs, then purge the processed runs from staging.

    Every step is idempotent and the purge comes last, so an interrupted job can safely be rerun.
    Runs imported while the job is in progress remain staged for the next batch.
    """
    warehouse.staging.refresh()
    if not warehouse.staging.partitions():
        return
    is_rejected = isnotnull("reject_reason")
    analysed = with_run_statistics(warehouse.staging.read()).withColumn(
        "har", when(is_rejected, col("har"))
    )
    latest_runs = materialize(staging.get_latest_versions(analysed))

    rejected = latest_runs.filter(is_rejected)
    warehouse.rejected_runs.replace(
        rejected, warehouse.rejected_runs.partitions_of(rejected)
    )
    upsert_statistics(
        warehouse.statistics,
        latest_runs.filter(~is_rejected).select(*STATISTICS_COLUMNS, *LINE_POSITION),
    )
    staging.purge_processed(warehouse.staging, latest_runs)


def compute_change_set(statistics: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each new row by the change an upsert would make, without modifying the table.

    `change_kind` is `shadowed` if another new row with the same key supersedes it, `insert` if the
    key is not stored, `unchanged` if the stored row is equal, and `update` otherwise.
    """
    incoming = materialize(statistics)
    compared_values = struct("testresult_id", *METRICS)
    key_lookup = (
        incoming.groupBy(*STATISTICS_KEY)
        .agg(F.max("testresult_id").alias("winner"))
        .join(
            stored.select(*STATISTICS_KEY, compared_values.alias("stored")),
            [*STATISTICS_KEY],
            "left",
        )
    )
    change_kind = (
        when(col("testresult_id") != col("winner"), "shadowed")
        .when(isnull("stored"), "insert")
        .when(compared_values.eqNullSafe(col("stored")), "unchanged")
        .otherwise("update")
    )
    return join_aggregates(incoming, key_lookup, STATISTICS_KEY).select(
        "testresult_id",
        "testcase_id",
        RUN_TIME,
        "runtime_milliseconds",
        change_kind.alias("change_kind"),
        col("stored.testresult_id").alias("stored_testresult_id"),
        col("stored.runtime_milliseconds").alias("stored_runtime_milliseconds"),
    )
