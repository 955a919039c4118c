"""Tests that table commits are atomic, leave other partitions untouched and never delete files."""

from pathlib import Path

import pytest

from harvane.sources import scratch
from harvane.sources.table import Batch, ConflictError, Table, save
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.harness import SimulatedStop, session_settings, stop_at_commit

SCHEMA = "day STRING, value INT"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), SCHEMA, "day", ["value"])
    table.append(make_df(spark, SCHEMA, [("mon", 1), ("tue", 2)]))
    return table


def test_table_without_files_is_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, "day")
    assert not table.exists()
    assert (table.read().columns, table.read().count()) == (["day", "value"], 0)
    with pytest.raises(FileNotFoundError):
        Table.open(spark, str(tmp_path))


def merge(table, *rows):
    updates_df = make_df(table.spark, SCHEMA, rows)
    table.merge(
        updates_df,
        ["day", "value"],
        lambda target_df, source_df: target_df.union(source_df).distinct(),
    )


def test_merge_rewrites_only_changed_partitions(table):
    monday_files, tuesday_files = (
        set(table.read([day]).inputFiles()) for day in ("mon", "tue")
    )
    merge(table, ("mon", 7), ("tue", 2), ("wed", 4), ("wed", 4))
    assert collect_sorted_rows(table.read()) == [
        ("mon", 1),
        ("mon", 7),
        ("tue", 2),
        ("wed", 4),
    ]
    assert (monday_files | tuesday_files) & set(
        table.read().inputFiles()
    ) == monday_files


def test_merge_compacts_partition_at_folder_limit(table, monkeypatch):
    monkeypatch.setattr("harvane.sources.table.MAX_FOLDERS", 2)
    merge(table, ("mon", 7))
    merge(table, ("mon", 8))
    assert (table.read(["mon"]).count(), len(table.read(["mon"]).inputFiles())) == (
        3,
        1,
    )


def test_concurrent_insert_of_same_key_raises_conflict(spark, table):
    merge(Table.open(spark, table.path), ("wed", 4))
    with pytest.raises(ConflictError):
        merge(table, ("wed", 4))
    merge(table, ("wed", 4))
    assert table.read(["wed"]).count() == 1


def test_emptying_partition_preserves_existing_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.limit(0), ["tue"])
    assert table.partitions() == ["mon"]
    assert snapshot_df.count() == 2
    assert [Path(folder).name for folder in table.retired_folders()] == ["day=tue"]


def test_crash_before_commit_leaves_table_unchanged(spark, table):
    with pytest.raises(SimulatedStop), stop_at_commit(1):
        table.replace(make_df(spark, SCHEMA, [("mon", 9)]))
    assert collect_sorted_rows(Table.open(spark, table.path).read()) == [
        ("mon", 1),
        ("tue", 2),
    ]
    assert table.retired_folders() == []


def test_commit_from_another_writer_is_visible_and_preserved(spark, table):
    Table.open(spark, table.path).append(make_df(spark, SCHEMA, [("wed", 3)]))
    table.drop(["mon"])
    assert table.partitions() == ["tue", "wed"]


def test_batch_append_is_idempotent_per_source(spark, table):
    for batch in (
        Batch("a", 0),
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
    ):
        table.append(make_df(spark, SCHEMA, [("wed", 3)]), batch)
    assert table.read(["wed"]).count() == 3


def test_compaction_preserves_rows_and_reduces_file_count(spark, table):
    table.append(make_df(spark, SCHEMA, [("mon", 5)]))
    table.compact()
    assert collect_sorted_rows(table.read()) == [("mon", 1), ("mon", 5), ("tue", 2)]
    assert len(table.read().inputFiles()) == 2


def test_arbitrary_strings_round_trip_as_partition_values(spark, tmp_path):
    values = sorted(["", " ", *"007 1e3 2024-1-5 a/b=c 50% * {a,b} a+b null".split()])
    rows = [(value, 1) for value in values]
    assert (
        collect_sorted_rows(save(make_df(spark, SCHEMA, rows), str(tmp_path), "day"))
        == rows
    )
    assert Table.open(spark, str(tmp_path)).partitions() == values


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    overrides = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        scratch.CHECKPOINT_DIR_SETTING: str(tmp_path),
    }
    with session_settings(spark, overrides):
        files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)
