"""Parse export lines into typed records and rejects, and audit export files.

An export is a JSON array with one run per line and the brackets on separate lines, so each line
can be validated independently. Invalid lines are quarantined and never fail the import.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from harvane.functions.columns import bind_once, strip_bytes
from harvane.functions.json_values import LeafType, json_text, parse_json_column
from harvane.functions.times import parse_export_time
from harvane.operators.keyed import with_column_no_pushdown
from harvane.schemas import LINE_POSITION
from harvane.session import configure
from harvane.sources.scratch import materialize

# Maps the fields of an exported run (all JSON strings) to column names.
RECORD_FIELDS = {
    "id": "testresult_id",
    "testcaseId": "testcase_id",
    "datetimeRun": "datetime_run",
    "exitCode": "exit_code",
    "output": "output_text",
    "failScreenshotFilename": "fail_screenshot_filename",
    "har": "har",
}
PADDING_CHARS = " \t\r"
FRAMING_LINES = ("", "[", "]")


def classify_lines(export_lines: DataFrame) -> DataFrame:
    """Classify each line as exactly one of framing, record or reject.

    Adds `framing` (the trimmed line, if it is blank or a single bracket), `reject_reason`,
    `is_record`, and the columns of `RECORD_FIELDS`. Reject reasons, in order of precedence:

    - `not_object`: the line is not a single JSON object after stripping padding and one trailing comma;
    - `bad_field`: the id is empty, or `id`, `testcaseId`, `datetimeRun` or `har` is not a string;
    - `bad_datetime`: the run time is not a valid `yyyy-MM-dd HH:mm:ss` timestamp.

    The contents of the HAR capture are validated later, during analysis.
    """
    configure(export_lines.sparkSession)
    trimmed = col("_bare")
    without_comma = when(
        trimmed.endswith(","), strip_bytes(trimmed, trailing=1)
    ).otherwise(trimmed)
    with_framing = export_lines.withColumn(
        "_bare", _strip_padding(col("line_text"))
    ).withColumns(
        {
            "framing": when(trimmed.isin(*FRAMING_LINES), trimmed),
            "_payload": without_comma,
        }
    )
    document = parse_json_column(
        "_payload", dict.fromkeys(RECORD_FIELDS, LeafType.VARIANT)
    )
    parsed = with_column_no_pushdown(
        with_framing,
        "_record",
        bind_once(document["value"], _parse_record_string_fields),
    )

    record = col("_record")
    run_time = parse_export_time(record["datetime_run"])
    has_required_fields = (
        (record["testresult_id"] != "")
        & record["testcase_id"].isNotNull()
        & record["datetime_run"].isNotNull()
        & record["har"].isNotNull()
    )
    reject_reason = (
        when(isnotnull("framing"), None)
        .when(record.isNull(), "not_object")
        .when(~has_required_fields.eqNullSafe(True), "bad_field")
        .when(run_time.isNull(), "bad_datetime")
    )
    fields = {name: record[name] for name in RECORD_FIELDS.values()} | {
        "datetime_run": run_time
    }
    return (
        parsed.withColumns({"reject_reason": reject_reason, **fields})
        .withColumn("is_record", isnull("framing") & isnull("reject_reason"))
        .drop("_bare", "_payload", "_record")
    )


def select_records(lines: DataFrame) -> DataFrame:
    """Select typed records and their positions from classified lines, without deduplicating."""
    return lines.filter("is_record").select(*LINE_POSITION, *RECORD_FIELDS.values())


def select_rejects(lines: DataFrame) -> DataFrame:
    """Select rejects from classified lines, with their position, reject reason and full text."""
    return lines.filter(isnotnull("reject_reason")).select(
        *LINE_POSITION, "reject_reason", "line_text"
    )


def clear_accepted_line_text(lines: DataFrame) -> DataFrame:
    """Null out `line_text` except on rejects, which need it for quarantine. Apply before storing lines."""
    return lines.withColumn(
        "line_text", when(isnotnull("reject_reason"), col("line_text"))
    )


def to_testresults(export_records: DataFrame) -> DataFrame:
    """Convert records to staging rows. Failed runs are included; the pass/fail outcome is dropped."""
    return export_records.select(
        "testresult_id",
        "testcase_id",
        "datetime_run",
        "har",
        lit(False).alias("is_analyzed"),
        *LINE_POSITION,
    )


def audit_export_files(export_lines: DataFrame) -> DataFrame:
    """Report completeness and counts of valid, rejected and superseded lines for each export file.

    A file is complete if, ignoring blank lines, it starts with `[` and ends with `]`; otherwise it
    was probably truncated in transfer. A record is superseded if its id appears again later in the
    same file or in a later file.
    """
    is_record = col("is_record")
    lines = materialize(
        classify_lines(export_lines).select(
            *LINE_POSITION,
            "framing",
            "reject_reason",
            "is_record",
            "testresult_id",
            "datetime_run",
        )
    )
    latest_version_counts = (
        lines.filter(is_record)
        .groupBy("testresult_id")
        .agg(F.max("export_id").alias("export_id"))
        .groupBy("export_id")
        .agg(count("*").alias("final_count"))
    )

    def line_no_if(condition: Column) -> Column:
        return when(condition, col("line_no"))

    framing = col("framing")
    non_blank_line_no = line_no_if(~framing.eqNullSafe(""))
    is_complete = (F.min(non_blank_line_no) == F.min(line_no_if(framing == "["))) & (
        F.max(non_blank_line_no) == F.max(line_no_if(framing == "]"))
    )
    run_time = when(is_record, col("datetime_run"))
    return (
        lines.groupBy("export_id")
        .agg(
            count("*").alias("line_count"),
            count_if(is_record).alias("record_count"),
            count("reject_reason").alias("rejected_count"),
            is_complete.eqNullSafe(True).alias("is_complete"),
            F.min(run_time).alias("oldest_run"),
            F.max(run_time).alias("newest_run"),
        )
        .join(latest_version_counts, "export_id", "left")
        .select(
            "export_id",
            "line_count",
            "record_count",
            "rejected_count",
            (col("record_count") - zeroifnull("final_count")).alias("superseded_count"),
            "is_complete",
            "oldest_run",
            "newest_run",
        )
    )


def _strip_padding(line: Column) -> Column:
    """Strip leading and trailing padding. Trimming scans every character, so unpadded lines skip it."""
    is_padded = reduce(
        or_, (line.startswith(pad) | line.endswith(pad) for pad in PADDING_CHARS)
    )
    return when(is_padded, btrim(line, lit(PADDING_CHARS))).otherwise(line)


def _parse_record_string_fields(value: Column) -> Column:
    """Extract the record's string fields as a struct, or null if the line is not a single JSON object."""
    fields = (
        json_text(value[field]).alias(name) for field, name in RECORD_FIELDS.items()
    )
    return when(value.isNotNull(), struct(*fields))
