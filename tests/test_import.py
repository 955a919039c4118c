"""Test that the import minimizes writes and shuffles of HAR captures. Malformed lines are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import concat_ws

from harvane.operators import keyed
from harvane.plans.ingest.staging import import_export_files
from harvane.sources.export_files import (
    compute_split_offsets,
    scan_export_files,
    with_line_no,
)
from harvane.streaming.exports import process_new_export_files
from tests.builders import make_export_record
from tests.comparison import collect_sorted_rows
from tests.harness import physical_plan, session_settings

LARGE_SCALE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def inbox(tmp_path):
    """Write one export file and return its directory.

    The file has runs 0-14 on lines 2-16, duplicates of runs 0-4, a blank line and a malformed line.
    """
    records = [
        make_export_record(f"r{i % 15:02}", testcase=f"t{i % 15}") + ","
        for i in range(20)
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/export-7.json").write_text(
        "\n".join(["[", *records, "", "{bad", "]"])
    )
    return str(tmp_path / "inbox")


@pytest.fixture
def capture_writes(monkeypatch):
    """Record the physical plan of every write that contains raw HAR text."""
    plans = []
    for method in ("parquet", "save"):

        def record_and_write(
            writer, *args, write=getattr(DataFrameWriter, method), **options
        ):
            df = writer._df
            text_cols = {"har", "line_text"} & set(df.columns)
            if (
                text_cols
                and df.filter(
                    concat_ws("", *text_cols).contains("startedDateTime")
                ).count()
            ):
                plans.append(physical_plan(df))
            write(writer, *args, **options)

        monkeypatch.setattr(DataFrameWriter, method, record_and_write)
    return plans


def assert_last_write_wins(table, warehouse):
    expected = [(f"r{i:02}", 7, i + (17 if i < 5 else 2)) for i in range(15)]
    assert (
        collect_sorted_rows(
            table.read().select("testresult_id", "export_id", "line_no")
        )
        == expected
    )
    assert collect_sorted_rows(warehouse.rejected_lines.read()) == [
        (7, 23, "not_object", "{bad")
    ]


def test_captures_are_written_once_and_never_shuffled(
    spark, warehouse, inbox, capture_writes
):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        import_export_files(warehouse, inbox)
    assert_last_write_wins(warehouse.staging, warehouse)
    (plan,) = capture_writes
    assert plan.count("Exchange") == plan.count("BroadcastExchange")


def test_import_result_is_unchanged_with_broadcast_disabled(
    spark, warehouse, inbox, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", 0)
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        import_export_files(warehouse, inbox)
    assert_last_write_wins(warehouse.staging, warehouse)


def test_streaming_import_does_not_write_valid_captures(
    spark, warehouse, inbox, capture_writes
):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        process_new_export_files(warehouse, inbox)
    assert_last_write_wins(warehouse.statistics, warehouse)
    assert capture_writes == []


def test_line_numbering_fails_on_mismatched_split_offsets(spark, inbox):
    lines_df = scan_export_files(spark, inbox)
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        split_offsets = compute_split_offsets(lines_df)
    with pytest.raises(PySparkException, match="split differently"):
        with_line_no(lines_df, split_offsets).collect()
