"""Import and staging queries over a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from harvane.plans.ingest import exports, staging
from harvane.schemas import LINE_POSITION
from harvane.sources.dataset import read_input
from harvane.sources.scratch import resolve_output_folder
from harvane.sources.table import Batch, Table, save
from harvane.sources.warehouse import Warehouse


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported run as a typed record, with its outcome and HAR size."""
    return _with_har_size(
        exports.select_records(_read_classified_lines(spark, data_dir))
    )


def export_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid export lines and return their positions, reject reasons and sizes."""
    quarantined = save(
        exports.select_rejects(_read_classified_lines(spark, data_dir)),
        f"{resolve_output_folder(spark, out_dir)}/export_rejects",
    )
    return quarantined.select(
        *LINE_POSITION,
        "reject_reason",
        octet_length("line_text").cast("long").alias("line_bytes"),
    )


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness and line counts for each export file."""
    return exports.audit_export_files(read_input(spark, data_dir, "export_lines"))


def to_testresults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the exports to staging rows, without deduplicating."""
    return exports.to_testresults(
        exports.select_records(_read_classified_lines(spark, data_dir))
    )


def scan_testresults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all staged runs, including their HAR captures."""
    return read_input(spark, data_dir, "testresults")


def count_testresults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the backlog of runs awaiting analysis."""
    return staging.summarize_backlog(scan_testresults(spark, data_dir))


def upsert_testresults(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the exported runs into staging and return the resulting staged runs."""
    table = Warehouse(spark, resolve_output_folder(spark, out_dir)).load_staging(
        data_dir
    )
    staging.upsert_staged_runs(table, to_testresults(spark, data_dir))
    return _with_har_size(table.read()).drop("import_id", *LINE_POSITION)


def purge_processed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Snapshot staging, import the exports, then purge the scanned runs and return a purge report."""
    root = resolve_output_folder(spark, out_dir)
    table = Warehouse(spark, root).load_staging(data_dir)
    # The snapshot and the import are each applied exactly once, even across job restarts.
    snapshot = Table(spark, f"{root}/scanned_runs", table.read().drop("har").schema)
    if not snapshot.exists():
        snapshot.replace(table.read())
    post_scan_batch = Batch("after_scan", snapshot.version())
    staging.upsert_staged_runs(table, to_testresults(spark, data_dir), post_scan_batch)
    staging.purge_processed(table, snapshot.read())
    return staging.build_purge_report(snapshot.read(), table.read())


def _read_classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.classify_lines(read_input(spark, data_dir, "export_lines"))


def _with_har_size(runs: DataFrame) -> DataFrame:
    return runs.withColumn("har_bytes", octet_length("har").cast("long")).drop("har")
