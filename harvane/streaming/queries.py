"""Streaming queries over a dataset directory.

Each query processes the available files, stops, and returns its result table. When rerun with the
same `out_dir`, it resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from harvane.sources.dataset import stream_input
from harvane.sources.scratch import resolve_output_folder
from harvane.sources.warehouse import Warehouse
from harvane.streaming.exports import ExportStatisticsSink
from harvane.streaming.reports import (
    FailureSessionsSink,
    LatestReportsSink,
    LiveStatusSink,
)
from harvane.streaming.runner import run_stream
from harvane.streaming.runs import (
    HostErrorAlertsSink,
    HourlyStatusSink,
    RunsWithReportsSink,
)


def stream_export_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the statistics table as export files arrive."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, out_dir))
    warehouse.load_statistics(data_dir)
    lines = stream_input(spark, data_dir, "export_lines")
    return run_stream(
        lines, ExportStatisticsSink(warehouse), f"{warehouse.root}/export_statistics"
    )


def stream_hourly_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly run counts, maximum runtime and status totals per testcase."""
    root = f"{resolve_output_folder(spark, out_dir)}/hourly_status"
    return run_stream(
        stream_input(spark, data_dir, "testresults"),
        HourlyStatusSink(spark, root),
        root,
    )


def stream_host_error_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for one-hour sliding windows in which a host has a high 5xx error rate."""
    root = f"{resolve_output_folder(spark, out_dir)}/host_error_alerts"
    return run_stream(
        stream_input(spark, data_dir, "testresults"),
        HostErrorAlertsSink(spark, root),
        root,
    )


def stream_runs_with_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join incoming runs to their reports, and identify runs not reported within an hour."""
    root = f"{resolve_output_folder(spark, out_dir)}/runs_with_reports"
    events = RunsWithReportsSink.arrivals(
        stream_input(spark, data_dir, "testresults"), _stream_verdicts(spark, data_dir)
    )
    return run_stream(events, RunsWithReportsSink(spark, root), root)


def stream_latest_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest report for each run, handling duplicates and revisions."""
    root = f"{resolve_output_folder(spark, out_dir)}/latest_reports"
    return run_stream(
        _stream_verdicts(spark, data_dir), LatestReportsSink(spark, root), root
    )


def stream_testcase_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each testcase's up/down status, with its start time and consecutive run count."""
    root = f"{resolve_output_folder(spark, out_dir)}/testcase_state"
    return run_stream(
        _stream_verdicts(spark, data_dir), LiveStatusSink(spark, root), root
    )


def stream_failure_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally sessionize each testcase's failure reports."""
    root = f"{resolve_output_folder(spark, out_dir)}/failure_sessions"
    return run_stream(
        _stream_verdicts(spark, data_dir), FailureSessionsSink(spark, root), root
    )


def _stream_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reports without their output columns, which a micro-batch cannot prune from the scan."""
    reports = stream_input(spark, data_dir, "run_reports")
    return reports.drop("output_text", "fail_screenshot_filename")
