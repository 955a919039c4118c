"""Test that the report streams write in proportion to each batch's changes and clean up temp files."""

from pathlib import Path

import pytest

from harvane.catalog import QUERIES
from harvane.sources.table import Batch
from harvane.streaming.reports import LatestReportsSink, LiveStatusSink
from tests.builders import make_df, make_report, write_dataset
from tests.comparison import collect_sorted_rows

REPORTS = [make_report(i, f"r{i}", f"2024-03-01 10:0{i}") for i in range(5)]


@pytest.mark.parametrize(
    "kind, name", [(LatestReportsSink, "latest"), (LiveStatusSink, "current")]
)
def test_duplicates_are_skipped_and_revisions_are_appended_until_compaction(
    spark, tmp_path, kind, name
):
    sink = kind(spark, str(tmp_path))
    report_store = getattr(sink, name)
    report_store.sweep_every = 4

    def apply_batch(batch_id, reports):
        sink.apply(make_df(spark, "run_reports", reports), Batch("feed", batch_id))
        return set(report_store.table.read().inputFiles())

    def collect_report_ids(df):
        return [
            report_id for (report_id,) in collect_sorted_rows(df.select("report_id"))
        ]

    initial_files = apply_batch(0, REPORTS)
    assert apply_batch(1, REPORTS) == initial_files
    assert (
        apply_batch(2, [make_report(7, "r2", "2024-03-01 10:02", "1")]) > initial_files
    )
    assert collect_report_ids(report_store.read()) == [0, 1, 3, 4, 7]
    apply_batch(3, [make_report(8, "r2", "2024-03-01 10:02")])
    assert collect_report_ids(report_store.table.read()) == [0, 1, 3, 4, 8]


def test_history_is_read_only_when_report_can_affect_current_streak(
    spark, tmp_path, monkeypatch
):
    sink = LiveStatusSink(spark, str(tmp_path))

    def apply_batch(batch_id, exit_codes):
        reports = [
            make_report(
                10 * batch_id + minute,
                f"r{minute}",
                f"2024-03-01 10:0{minute}",
                exit_code,
            )
            for minute, exit_code in exit_codes.items()
        ]
        sink.apply(make_df(spark, "run_reports", reports), Batch("feed", batch_id))
        return collect_sorted_rows(sink.read().select("state", "streak_runs"))

    assert apply_batch(0, {1: "1", 3: "1", 5: "0", 6: "0"}) == [("up", 2)]
    with monkeypatch.context() as patch:
        patch.setattr(sink.current, "read", lambda: pytest.fail("The history was read"))
        assert apply_batch(1, {1: "0", 7: "0"}) == [("up", 3)]
        assert apply_batch(2, {2: "0"}) == [("up", 3)]
    assert apply_batch(3, {3: "0"}) == [("up", 6)]


def test_batch_cleans_up_temp_directories(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("harvane-step-*"))
    data_dir = write_dataset(tmp_path, run_reports=REPORTS)
    assert QUERIES["stream_latest_reports"](spark, data_dir).count() == len(REPORTS)
    assert set(checkpoint_dir.glob("harvane-step-*")) == dirs_before
