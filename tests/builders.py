"""Builders for small test inputs. All sites, cookies and messages in the tests are synthetic."""

import json
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from harvane.schemas import TABLES

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema, rows):
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(", "))
    ]
    columns = [
        pa.array([row[i] for row in rows], dtype) for i, (_, dtype) in enumerate(fields)
    ]
    return pa.table(columns, schema=pa.schema(fields))


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples; `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(TABLES.get(schema, schema), list(rows))
    )


def write_dataset(data_dir, files=1, **tables):
    """Append the given rows to a dataset as new Parquet files. Omitted tables get empty files."""
    for name, schema in TABLES.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            rows = tables.get(name, [])[part::files]
            pq.write_table(
                make_arrow_table(schema, rows),
                table_dir / f"{uuid.uuid4().hex}.parquet",
            )
    return str(data_dir)


def entry(
    at_ms=0, time=10, status=200, url="https://shop.example/", start=None, **response
):
    """Build a HAR entry starting `at_ms` after noon on 2024-03-01, or at the raw string `start`."""
    started_at = utc("2024-03-01 12:00") + timedelta(milliseconds=at_ms)
    return {
        "startedDateTime": started_at.isoformat() if start is None else start,
        "time": time,
        "request": {"method": "GET", "url": url},
        "response": {"status": status, **response},
    }


def har(*entries):
    return json.dumps({"log": {"entries": list(entries)}})


def make_run(run_id, capture=None, testcase="shop", at="2024-03-01 12:00"):
    return (
        run_id,
        testcase,
        utc(at),
        har(entry()) if capture is None else capture,
        False,
    )


def make_statistics_row(
    testcase, at, run_id="r", runtime=100, counts=(1, 0, 0), bucket=None
):
    return (
        testcase,
        at[:10] if bucket is None else bucket,
        utc(at),
        run_id,
        runtime,
        *counts,
    )


def make_report(
    report_id, run_id, at, exit_code="0", testcase="shop", output="", received=None
):
    return (
        report_id,
        utc(received or at),
        run_id,
        testcase,
        utc(at),
        exit_code,
        output,
        None,
    )


def make_export_record(run_id, capture=None, testcase="shop", at="2024-03-01 12:00:00"):
    """Build the JSON export line for one run."""
    capture = har(entry()) if capture is None else capture
    return json.dumps(
        {"id": run_id, "testcaseId": testcase, "datetimeRun": at, "har": capture}
    )


def make_export(export_id, *lines):
    return [
        (export_id, line_no, utc("2024-04-01"), line)
        for line_no, line in enumerate(lines, start=1)
    ]
