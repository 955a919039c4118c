"""Tests for the import, analysis, purge, repair and expiry jobs, including crash recovery.

The malformed lines and truncated captures are synthetic.
"""

import gzip

import pytest
from pyspark.errors import PySparkException

from harvane.catalog import QUERIES
from harvane.plans.analysis.statistics import run_analysis, upsert_statistics
from harvane.plans.ingest import staging
from harvane.plans.maintenance import upkeep
from harvane.sources.export_files import read_export_files
from harvane.sources.table import ConflictError
from harvane.sources.warehouse import Warehouse
from tests.builders import (
    entry,
    make_export,
    make_df,
    har,
    make_export_record,
    make_run,
    make_statistics_row,
    utc,
    write_dataset,
)
from tests.comparison import collect_sorted_rows
from tests.harness import SimulatedStop, session_settings, stop_at_commit


def import_lines(warehouse, export_id, *lines):
    lines_df = make_df(warehouse.spark, "export_lines", make_export(export_id, *lines))
    staging.import_exports(warehouse, lines_df)


def store_statistics(warehouse, *rows):
    upsert_statistics(
        warehouse.statistics, make_df(warehouse.spark, "stored_statistics", rows)
    )


def collect_columns(table, *columns):
    return [
        row if len(columns) > 1 else row[0]
        for row in collect_sorted_rows(table.read().select(*columns))
    ]


def make_har_with_duration(milliseconds):
    return har(entry(time=milliseconds))


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"line {line_no}\r" if line_no % 7 else "" for line_no in range(1, 3000)]
    (tmp_path / "export-12.json").write_text("\n".join(lines), newline="")
    (tmp_path / "v2-export-3.json.gz").write_bytes(gzip.compress(b"[\n]\n"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_export_files(spark, str(tmp_path)).drop("exported_at")
    numbered_lines = [
        (12, line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    assert collect_sorted_rows(lines_df) == [(3, 1, "["), (3, 2, "]"), *numbered_lines]


def test_export_file_name_without_id_raises(spark, tmp_path):
    (tmp_path / "export.json").write_text("[\n]\n")
    with pytest.raises(PySparkException, match="No export id"):
        read_export_files(spark, str(tmp_path))


def test_invalid_line_is_quarantined_once_without_failing_import(warehouse):
    invalid_line = make_export_record("b", at="2024-13-01 00:00:00")
    for _ in range(2):
        import_lines(
            warehouse,
            1,
            "[",
            make_export_record("a") + ",",
            invalid_line,
            make_export_record("c", capture=""),
            "]",
        )
    assert collect_columns(warehouse.rejected_lines, "reject_reason", "line_text") == [
        ("bad_datetime", invalid_line)
    ]
    assert collect_columns(warehouse.staging, "testresult_id", "is_analyzed") == [
        ("a", False),
        ("c", False),
    ]


def test_analysis_upserts_latest_version_and_preserves_other_rows(warehouse):
    same_key_row = make_statistics_row("shop", "2024-03-01 12:00", "z")
    store_statistics(
        warehouse, same_key_row, make_statistics_row("other", "2024-03-01", "y")
    )
    import_lines(warehouse, 1, make_export_record("b", make_har_with_duration(1)))
    import_lines(
        warehouse,
        2,
        make_export_record("b", make_har_with_duration(2)),
        make_export_record("b", make_har_with_duration(3)),
        make_export_record("a"),
    )
    run_analysis(warehouse)
    stored_rows = collect_columns(
        warehouse.statistics, "testresult_id", "runtime_milliseconds"
    )
    assert stored_rows == [("b", 3), ("y", 100)]
    assert warehouse.staging.partitions() == []


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_interrupted_analysis_completes_on_rerun(warehouse, commit):
    import_lines(
        warehouse,
        1,
        make_export_record("sound"),
        make_export_record("unsound", capture="{"),
    )
    with pytest.raises(SimulatedStop), stop_at_commit(commit):
        run_analysis(warehouse)
    assert warehouse.staging.read().count() == 2
    run_analysis(warehouse)
    run_analysis(warehouse)
    assert collect_columns(warehouse.statistics, "testresult_id") == ["sound"]
    assert collect_columns(warehouse.rejected_runs, "testresult_id", "har") == [
        ("unsound", "{")
    ]
    assert warehouse.staging.read().count() == 0


def test_purge_removes_only_scanned_rows(warehouse):
    import_lines(
        warehouse,
        1,
        make_export_record("replaced"),
        make_export_record("unscanned"),
        make_export_record("again"),
    )
    import_lines(warehouse, 2, make_export_record("replaced"))
    staged_df = staging.get_latest_versions(warehouse.staging.read())
    scanned_df = staged_df.filter("testresult_id <> 'unscanned'")
    import_lines(warehouse, 3, make_export_record("again"), make_export_record("new"))
    for _ in range(2):
        staging.purge_processed(warehouse.staging, scanned_df)
        assert collect_columns(warehouse.staging, "testresult_id") == [
            "again",
            "new",
            "unscanned",
        ]


def test_rebucket_moves_and_deduplicates_rows_without_rewriting_other_partitions(
    warehouse,
):
    table = warehouse.statistics
    store_statistics(
        warehouse,
        make_statistics_row("shop", "2024-03-01 23:30", "right"),
        make_statistics_row("shop", "2024-03-01 23:30", "double", bucket="2024-03-02"),
        make_statistics_row("shop", "2024-03-05 00:30", "earlier", bucket="2024-03-04"),
        make_statistics_row("shop", "2024-03-05 00:30", "later", bucket="2024-03-06"),
        make_statistics_row("shop", "2024-03-09 12:00", "fine"),
    )
    unaffected_files = table.read(["2024-03-09"]).inputFiles()
    with pytest.raises(SimulatedStop), stop_at_commit(1):
        upkeep.rebucket_by_utc_day(table)
    assert table.read().count() == 5

    upkeep.rebucket_by_utc_day(table)
    expected = [
        ("2024-03-01", "right"),
        ("2024-03-05", "later"),
        ("2024-03-09", "fine"),
    ]
    assert collect_columns(table, "day_bucket", "testresult_id") == expected
    assert table.read(["2024-03-09"]).inputFiles() == unaffected_files
    assert upkeep.rebucket_by_utc_day(table) == []


@pytest.mark.parametrize("commit", [1, 2])
def test_interrupted_expiry_does_not_lose_or_duplicate_rows(warehouse, commit):
    just_expired_row = make_statistics_row("a", "2024-02-23 23:59", "old")
    store_statistics(
        warehouse, just_expired_row, make_statistics_row("a", "2024-02-24", "new")
    )
    as_of = utc("2024-03-25 18:00")
    with pytest.raises(SimulatedStop), stop_at_commit(commit):
        upkeep.archive_expired_days(warehouse, as_of)
    assert upkeep.archive_expired_days(warehouse, as_of) == ["2024-02-23"]
    assert upkeep.archive_expired_days(warehouse, as_of) == []

    store_statistics(warehouse, make_statistics_row("a", "2024-02-23 10:00", "late"))
    upkeep.archive_expired_days(warehouse, as_of)
    assert collect_columns(warehouse.statistics, "testresult_id") == ["new"]
    assert collect_columns(warehouse.archive, "testresult_id") == ["late", "old"]


def test_expiry_does_not_drop_concurrently_written_run(spark, warehouse):
    store_statistics(warehouse, make_statistics_row("a", "2024-01-01 10:00", "old"))
    store_statistics(
        Warehouse(spark, warehouse.root),
        make_statistics_row("a", "2024-01-01 11:00", "late"),
    )
    with pytest.raises(ConflictError):
        upkeep.archive_expired_days(warehouse, utc("2024-03-25"))
    upkeep.archive_expired_days(warehouse, utc("2024-03-25"))
    assert collect_columns(warehouse.archive, "testresult_id") == ["late", "old"]


def test_run_imported_during_analysis_stays_staged(spark, warehouse, monkeypatch):
    def import_then_purge(*args, purge=staging.purge_processed):
        import_lines(
            Warehouse(spark, warehouse.root),
            2,
            make_export_record("again"),
            make_export_record("new"),
        )
        purge(*args)

    import_lines(warehouse, 1, make_export_record("done"), make_export_record("again"))
    monkeypatch.setattr(staging, "purge_processed", import_then_purge)
    run_analysis(warehouse)
    assert collect_columns(warehouse.staging, "testresult_id") == ["again", "new"]


def test_staging_keeps_latest_line_per_run_without_rewriting_other_imports(warehouse):
    import_lines(warehouse, 1, make_export_record("apart"))
    unaffected_files = set(warehouse.staging.read().inputFiles())
    import_lines(
        warehouse,
        2,
        make_export_record("a", make_har_with_duration(1)),
        make_export_record("b", make_har_with_duration(2)),
    )
    import_lines(
        warehouse,
        3,
        make_export_record("a", make_har_with_duration(3)),
        make_export_record("a", make_har_with_duration(4)),
    )
    expected = [
        ("a", make_har_with_duration(4)),
        ("apart", make_har_with_duration(10)),
        ("b", make_har_with_duration(2)),
    ]
    assert collect_columns(warehouse.staging, "testresult_id", "har") == expected
    assert unaffected_files < set(warehouse.staging.read().inputFiles())


@pytest.mark.parametrize("commit", [2, 3, 4])
def test_restarted_purge_reuses_original_scan(spark, tmp_path, commit):
    lines = make_export(
        1,
        make_export_record("again"),
        make_export_record("new"),
        make_export_record("new"),
    )
    data_dir = write_dataset(
        tmp_path, testresults=[make_run("done"), make_run("again")], export_lines=lines
    )
    output_dir = str(tmp_path / "out")
    with pytest.raises(SimulatedStop), stop_at_commit(commit):
        QUERIES["purge_processed"](spark, data_dir, output_dir)
    expected = [("again", "kept_reimported"), ("done", "purged"), ("new", "kept_new")]
    for _ in range(2):
        outcomes_df = QUERIES["purge_processed"](spark, data_dir, output_dir).select(
            "testresult_id", "fate"
        )
        assert collect_sorted_rows(outcomes_df) == expected
        assert collect_columns(
            Warehouse(spark, output_dir).staging, "testresult_id"
        ) == ["again", "new"]


def test_incremental_run_processes_only_new_exports(spark, tmp_path):
    def run_incremental_job():
        stored_df = QUERIES["incremental_statistics"](spark, data_dir, output_dir)
        return (
            collect_sorted_rows(stored_df.select("testresult_id")),
            Warehouse(spark, output_dir).staging.version(),
        )

    data_dir = write_dataset(
        tmp_path,
        testresults=[make_run("z")],
        export_lines=make_export(5, make_export_record("a")),
    )
    output_dir = str(tmp_path / "out")
    first_result = run_incremental_job()
    assert first_result[0] == [("z",)] and run_incremental_job() == first_result
    write_dataset(
        tmp_path,
        export_lines=make_export(4, make_export_record("late", testcase="other")),
    )
    assert run_incremental_job()[0] == [("late",), ("z",)]
