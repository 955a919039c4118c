"""Analysis queries over a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from harvane.plans.analysis import captures, retention, statistics
from harvane.plans.analysis.captures import RUN_COLUMNS
from harvane.plans.ingest.staging import import_new_exports
from harvane.schemas import STATISTICS_COLUMNS, STATUS_COUNTS
from harvane.sources.dataset import read_input
from harvane.sources.scratch import materialize, resolve_output_folder
from harvane.sources.table import save
from harvane.sources.warehouse import Warehouse


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runtime and 2xx, 4xx and 5xx response counts of every valid staged run."""
    return statistics.run_statistics(_read_staged_runs(spark, data_dir))


def run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wall-clock runtime of every valid staged run."""
    runs = captures.get_valid_runs(_read_staged_runs(spark, data_dir))
    return runs.select("testresult_id", "runtime_milliseconds")


def status_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2xx, 4xx and 5xx response counts of every valid staged run."""
    return run_statistics(spark, data_dir).select("testresult_id", *STATUS_COUNTS)


def request_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end time of every request, in epoch milliseconds."""
    return captures.explode_requests(_read_staged_runs(spark, data_dir)).select(
        "testresult_id",
        "entry_no",
        "start_ms",
        (col("start_ms") + col("duration_ms")).alias("end_ms"),
    )


def with_day_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged run with the day partition it will be stored in."""
    return statistics.with_day_bucket(
        _read_staged_runs(spark, data_dir).select(*RUN_COLUMNS)
    )


def valid_testresults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid staged runs with their request counts."""
    runs = captures.get_valid_runs(_read_staged_runs(spark, data_dir))
    return runs.select(*RUN_COLUMNS, size("requests").alias("requests"))


def testresult_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid staged runs and return them with their reject reasons."""
    rejected = statistics.rejected_runs(_read_staged_runs(spark, data_dir))
    quarantined = save(
        rejected, f"{resolve_output_folder(spark, out_dir)}/testresult_rejects"
    )
    return quarantined.select(*RUN_COLUMNS, "reject_reason")


def har_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the requests of all valid staged runs to a table partitioned by day."""
    return save(
        retention.extract_har_entries(_read_staged_runs(spark, data_dir)),
        f"{resolve_output_folder(spark, out_dir)}/har_entries",
        partition_by="day_bucket",
        sort_by=["testcase_id"],
    )


def sample_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive up to three full captures per testcase and day, and return the sampled runs."""
    archived = save(
        retention.sample_captures(_read_staged_runs(spark, data_dir)),
        f"{resolve_output_folder(spark, out_dir)}/sampled_captures",
        partition_by="day_bucket",
        sort_by=["testcase_id"],
    )
    return archived.drop("datetime_run", "har")


def statistics_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which staged runs the analysis job would insert, update or discard."""
    stored = read_input(spark, data_dir, "stored_statistics")
    return statistics.compute_change_set(run_statistics(spark, data_dir), stored)


def upsert_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the staged runs' statistics and return the updated table."""
    table = Warehouse(spark, resolve_output_folder(spark, out_dir)).load_statistics(
        data_dir
    )
    statistics.upsert_statistics(table, materialize(run_statistics(spark, data_dir)))
    return table.read().select(*STATISTICS_COLUMNS)


def incremental_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run one full batch cycle (import, analyse, purge) and return the statistics table."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, out_dir))
    warehouse.load_statistics(data_dir)
    warehouse.load_staging(data_dir)
    import_new_exports(warehouse, read_input(spark, data_dir, "export_lines"))
    statistics.run_analysis(warehouse)
    return warehouse.statistics.read().select(*STATISTICS_COLUMNS)


def _read_staged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "testresults")
