"""Tests that streaming results are independent of arrival order, batch boundaries, crashes and restarts."""

from contextlib import suppress
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from harvane.catalog import QUERIES
from harvane.sources import dataset
from harvane.sources.warehouse import Warehouse
from harvane.streaming import queries
from harvane.streaming.runner import run_stream
from tests.builders import (
    make_export,
    make_export_record,
    make_report,
    utc,
    write_dataset,
)
from tests.comparison import assert_same_result, collect_sorted_rows, run_reference_sql
from tests.harness import stop_at_commit

STREAMS = [
    name for name, query in QUERIES.items() if query.__module__ == queries.__name__
]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_sql_after_each_increment(
    spark, tmp_path, awkward_tables, name
):
    data_dir = str(tmp_path / "data")
    out_dir = tmp_path / "out"
    shuffled_tables = {
        table: Random(7).sample(rows, len(rows))
        for table, rows in awkward_tables.items()
    }
    write_dataset(data_dir, stored_statistics=shuffled_tables.pop("stored_statistics"))

    def write_increment(index):
        write_dataset(
            data_dir,
            **{table: rows[index::3] for table, rows in shuffled_tables.items()},
        )

    def run_and_verify():
        assert_same_result(
            QUERIES[name](spark, data_dir, str(out_dir)),
            run_reference_sql(data_dir, name),
        )

    run_and_verify()

    # Simulate a crash before the first table commit.
    write_increment(0)
    with pytest.raises(StreamingQueryException, match="SimulatedStop"), stop_at_commit(
        1
    ):
        run_and_verify()
    run_and_verify()

    # Simulate a crash between commits, for jobs that write two tables.
    write_increment(1)
    with suppress(StreamingQueryException), stop_at_commit(2):
        run_and_verify()
    write_increment(2)
    run_and_verify()

    # Simulate a crash after all table commits, but before the batch is committed to the checkpoint.
    last_commit_file = max(out_dir.glob("*/checkpoint/commits/[0-9]"))
    last_commit_file.unlink()
    last_commit_file.with_name(f".{last_commit_file.name}.crc").unlink(missing_ok=True)
    snapshots = sorted(out_dir.glob("**/_snapshots/*.json"))
    run_and_verify()
    assert sorted(out_dir.glob("**/_snapshots/*.json")) == snapshots


def test_backlog_is_processed_in_batches_and_bad_lines_are_quarantined_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dataset, "MAX_BYTES_PER_BATCH", 1)
    # The malformed line and the truncated capture are synthetic test data.
    data_dir = write_dataset(
        tmp_path / "data",
        export_lines=make_export(2, "oops", make_export_record("newer")),
    )
    write_dataset(
        data_dir,
        export_lines=make_export(
            1, "[", make_export_record("older"), make_export_record("cut", "{"), "]"
        ),
    )
    for _ in range(2):
        statistics_df = queries.stream_export_statistics(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(statistics_df.select("testresult_id")) == [("newer",)]

    warehouse = Warehouse(spark, tmp_path)
    assert warehouse.rejected_lines.version() == 2
    assert collect_sorted_rows(warehouse.rejected_lines.read()) == [
        (1, 3, "not_json", make_export_record("cut", "{")),
        (2, 1, "not_object", "oops"),
    ]


def test_micro_batches_keep_aqe_enabled_for_skewed_keys(spark, awkward_dir, tmp_path):
    sink = Mock()
    run_stream(dataset.stream_input(spark, awkward_dir, "lookups"), sink, str(tmp_path))
    batch_df, _ = sink.apply.call_args.args
    assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"


def test_late_arriving_failure_merges_two_sessions(spark, tmp_path):
    def ingest_and_collect_sessions(*failure_hours):
        rows = [
            make_report(hour, f"r{hour}", f"2024-03-01 {hour:02}:00", "1")
            for hour in failure_hours
        ]
        data_dir = write_dataset(tmp_path / "data", run_reports=rows)
        return collect_sorted_rows(
            queries.stream_failure_sessions(spark, data_dir, str(tmp_path))
        )

    assert len(ingest_and_collect_sessions(0, 12)) == 2
    assert ingest_and_collect_sessions(6, 12) == [
        ("shop", utc("2024-03-01"), utc("2024-03-01 12:00"), 3)
    ]


def test_new_reports_reassign_extend_split_and_merge_streaks(spark, tmp_path):
    def ingest_and_collect_states(*rows):
        data_dir = write_dataset(tmp_path / "data", run_reports=rows)
        states_df = queries.stream_testcase_state(spark, data_dir, str(tmp_path))
        return collect_sorted_rows(
            states_df.select("testcase_id", "state", "streak_runs")
        )

    assert ingest_and_collect_states(
        make_report(1, "a", "2024-03-01", "1", "wrong")
    ) == [("wrong", "down", 1)]
    assert ingest_and_collect_states(make_report(3, "a", "2024-03-01")) == [
        ("shop", "up", 1)
    ]
    assert ingest_and_collect_states(make_report(4, "c", "2024-03-03")) == [
        ("shop", "up", 2)
    ]
    assert ingest_and_collect_states(make_report(5, "b", "2024-03-02", "1")) == [
        ("shop", "up", 1)
    ]
    stale_report = make_report(2, "a", "2024-03-09", "1", "wrong")
    assert ingest_and_collect_states(
        make_report(6, "b", "2024-03-02"), stale_report
    ) == [("shop", "up", 3)]
    assert ingest_and_collect_states(make_report(7, "d", "2024-03-04", "1")) == [
        ("shop", "down", 1)
    ]
