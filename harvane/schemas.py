"""Explicit schemas and keys for the five monitoring tables. Schema inference is never used."""

EXPORT_LINES = (
    "export_id BIGINT, line_no BIGINT, exported_at TIMESTAMP, line_text STRING"
)

TESTRESULTS = (
    "testresult_id STRING, testcase_id STRING, datetime_run TIMESTAMP, har STRING, "
    "is_analyzed BOOLEAN"
)

STATISTICS = (
    "testcase_id STRING, day_bucket STRING, testresult_datetime_run TIMESTAMP, "
    "testresult_id STRING, runtime_milliseconds INT, "
    "number_of_200 INT, number_of_400 INT, number_of_500 INT"
)

RUN_REPORTS = (
    "report_id BIGINT, received_at TIMESTAMP, testresult_id STRING, testcase_id STRING, "
    "datetime_run TIMESTAMP, exit_code STRING, output_text STRING, fail_screenshot_filename STRING"
)

LOOKUPS = "lookup_id BIGINT, requested_at TIMESTAMP, testcase_id STRING, min_datetime_run STRING"

TABLES = {
    "export_lines": EXPORT_LINES,
    "testresults": TESTRESULTS,
    "stored_statistics": STATISTICS,
    "run_reports": RUN_REPORTS,
    "lookups": LOOKUPS,
}

# Column names for a run's start time and duration in the statistics table.
RUN_TIME = "testresult_datetime_run"
RUNTIME = "runtime_milliseconds"

# Ordering key for lines across all exports; a higher position is a later version.
LINE_POSITION = ("export_id", "line_no")

# The run id is not part of the key: two runs of a testcase with the same timestamp share one row.
STATISTICS_KEY = ("testcase_id", "day_bucket", RUN_TIME)
STATUS_COUNTS = ("number_of_200", "number_of_400", "number_of_500")
METRICS = (RUNTIME, *STATUS_COUNTS)
STATISTICS_COLUMNS = (*STATISTICS_KEY, "testresult_id", *METRICS)
