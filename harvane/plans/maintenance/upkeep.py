"""Rebucketing and archival jobs for the statistics table. Both are safe to interrupt and rerun."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, lit

from harvane.functions.columns import at_least_zero
from harvane.functions.times import as_utc, day_bucket
from harvane.operators.keyed import latest_by_key
from harvane.plans.analysis.statistics import upsert_statistics
from harvane.plans.serving.latest import MAX_LOOKBACK_DAYS
from harvane.schemas import RUN_TIME
from harvane.sources.table import Table
from harvane.sources.warehouse import Warehouse


def rebucket_by_utc_day(table: Table) -> list[str]:
    """Move each row to the UTC day partition of its run time, and return the rewritten partitions.

    A run stored in several partitions is deduplicated, preferring the row in the correct partition,
    then the latest. Source and target partitions are replaced atomically, so no run is ever missing.
    """
    expected_bucket = day_bucket(RUN_TIME)
    is_correct_bucket = col("day_bucket") == expected_bucket
    misplaced_rows = table.read().filter(~is_correct_bucket)
    affected_partitions = table.partitions_of(
        misplaced_rows.select(
            explode(array("day_bucket", expected_bucket)).alias("day_bucket")
        )
    )
    if affected_partitions:
        affected_rows = table.read(affected_partitions)
        deduplicated = latest_by_key(
            affected_rows, ["testcase_id", RUN_TIME], [is_correct_bucket, "day_bucket"]
        )
        table.replace(
            deduplicated.withColumn("day_bucket", expected_bucket), affected_partitions
        )
    return sorted(affected_partitions)


def archive_expired_days(
    warehouse: Warehouse, as_of: datetime, max_days: int = MAX_LOOKBACK_DAYS
) -> list[str]:
    """Move day partitions older than the lookback window to the archive, and return those days.

    Partitions are dropped from the live table only after they are archived. Archiving is an upsert,
    so reruns create no duplicates and late-arriving runs are merged into the archived partition.
    """
    cutoff_day = (as_utc(as_of) - timedelta(days=max_days)).date().isoformat()
    expired_days = [
        day for day in warehouse.statistics.partitions() if day < cutoff_day
    ]
    if expired_days:
        upsert_statistics(warehouse.archive, warehouse.statistics.read(expired_days))
        warehouse.statistics.drop(expired_days)
    return expired_days


def compute_tier_sizes(warehouse: Warehouse) -> DataFrame:
    """Compute the row count, testcase count and total runtime per day in the live and archive tables."""
    live = warehouse.statistics.read().withColumn("tier", lit("live"))
    archived = warehouse.archive.read().withColumn("tier", lit("archive"))
    return (
        live.unionByName(archived)
        .groupBy("day_bucket", "tier")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("testcase_id").alias("testcases"),
            F.sum(at_least_zero("runtime_milliseconds")).alias("runtime_sum_ms"),
        )
    )
