"""Partitioned tables with atomic, snapshot-based commits.

Plain Parquet has no MERGE or DELETE, and overwriting a directory in place loses data if the job
fails mid-write. Instead, every write goes to a new directory and is committed by a small snapshot
file, written last, that lists the table's data directories:

    statistics/write=w5f0c.../day_bucket=2024-03-24/part-....parquet
    statistics/_snapshots/0000000007.json

Commits are therefore atomic, and unaffected partitions keep their files. This module never deletes
data; `Table.retired_folders` lists the directories that a retention job may remove.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from harvane.sources.folder import Folder

# Once a partition has this many directories, a merge compacts it instead of adding another.
MAX_FOLDERS = 16

# The directory name that Spark uses for an empty-string partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConflictError(RuntimeError):
    """A concurrent job modified data that this commit depends on. Retry the job."""


class Batch(NamedTuple):
    """Identifies a batch by source and sequence number. A table applies each at most once."""

    source: str
    number: int


@dataclass
class Table:
    """A table at `path`, optionally partitioned by a non-null string column.

    With `sort_by`, each partition is written as a few evenly sized, sorted files. Without it,
    rows are written by the tasks that hold them, with no shuffle.

    An instance reflects the snapshot as of its creation, last refresh or last commit.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)
        self._snapshots = Folder(self.spark, f"{self.path}/_snapshots")
        self._snapshot = _read_latest_snapshot(self._snapshots)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table with the layout recorded in its latest snapshot."""
        layout = _read_latest_snapshot(Folder(spark, f"{path}/_snapshots")).get(
            "layout"
        )
        if layout is None:
            raise FileNotFoundError(f"No table at {path}")
        return cls(
            spark, path, **{**layout, "schema": StructType.fromJson(layout["schema"])}
        )

    def refresh(self) -> None:
        """Load the latest snapshot to pick up commits from other jobs."""
        if self._snapshots.contains(_snapshot_name(self.version() + 1)):
            self._snapshot = _read_latest_snapshot(self._snapshots)

    def version(self) -> int:
        """Return the snapshot version, which is the number of commits so far."""
        return self._snapshot["version"]

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self.version() > 0

    def partitions(self) -> list[str]:
        """Return the sorted values of the non-empty partitions."""
        return sorted({_parse_partition_value(folder) for folder in self._folders()})

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in `df`. The list is small: one per directory."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def has_applied(self, batch: Batch) -> bool:
        """Return whether `batch` has already been committed."""
        return self._snapshot["batches"].get(batch.source, -1) >= batch.number

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default). Later commits do not affect the result."""
        folders = self._folders(partitions)
        if not folders:
            return self.padded(self.spark.range(1).select()).filter(lit(False))
        df = self.spark.read.load(
            [f"{self.path}/{folder}" for folder in folders],
            self.file_format,
            self.schema,
            basePath=self.path,
        )
        if any(folder.endswith(_HIVE_DEFAULT_PARTITION) for folder in folders):
            df = df.fillna({self.partition_by: ""})
        return df.select(*self.schema.names)

    def padded(self, df: DataFrame) -> DataFrame:
        """Select exactly the table's columns from `df`, filling missing columns with nulls."""
        missing_fields = [
            field for field in self.schema if field.name not in df.columns
        ]
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in missing_fields
        }
        return df.withColumns(null_columns).select(*self.schema.names)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append `df` to the table."""
        self.replace(df, partitions=(), batch=batch)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Atomically remove the given partitions (all by default) and add the rows of `df`."""
        if batch is None or not self.has_applied(batch):
            self._publish(self._write(df), partitions, batch)

    def merge(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Upsert by `keys` using `merge_fn(existing, updates)`. Keys must determine the partition.

        An affected partition is rewritten only if it contains a matching key or has reached
        `MAX_FOLDERS` directories; otherwise the new rows are appended. `updates` is evaluated up to
        three times, so materialize it first if it is expensive to compute.
        """
        if batch is not None and self.has_applied(batch):
            return
        if not self.exists():
            self.replace(merge_fn(self.read(), updates), batch=batch)
            return
        affected_partitions = self.partitions_of(updates)
        matched_rows = self.read(affected_partitions).join(
            updates.select(*keys).distinct(), list(keys), "semi"
        )
        partitions_to_rewrite = {
            *self.partitions_of(matched_rows),
            *self._scattered(MAX_FOLDERS, affected_partitions),
        }
        added_folders = self._write(merge_fn(self.read(partitions_to_rewrite), updates))
        self._publish(
            added_folders, partitions_to_rewrite, batch, relied_on=affected_partitions
        )

    def drop(self, partitions: Collection[str]) -> None:
        """Drop whole partitions as a metadata-only operation."""
        if self._folders(partitions):
            self._publish([], partitions, None)

    def compact(self) -> None:
        """Rewrite each partition that spans multiple directories into a single directory."""
        if not self.partition_by and len(self._folders()) > 1:
            self.replace(self.read())
        elif self.partition_by and (fragmented_partitions := self._scattered(2)):
            self.replace(self.read(fragmented_partitions), fragmented_partitions)

    def retired_folders(self) -> list[str]:
        """Return the paths of directories still on disk that only older snapshots reference.

        They are safe to delete once all readers that started before this call have finished. Writes
        that are in progress or failed before committing are never listed.
        """
        snapshot_names = _list_snapshot_names(self._snapshots)
        self.refresh()
        committed_folders: set[str] = set()
        for name in snapshot_names:
            committed_folders.update(
                json.loads(self._snapshots.read_text(name))["folders"]
            )
        on_disk = filter(
            Folder(self.spark, self.path).contains,
            committed_folders - set(self._folders()),
        )
        return sorted(f"{self.path}/{folder}" for folder in on_disk)

    def _folders(self, partitions: Collection[str] | None = None) -> list[str]:
        folders = self._snapshot["folders"]
        if partitions is None:
            return folders
        requested_partitions = set(partitions)
        return [
            folder
            for folder in folders
            if _parse_partition_value(folder) in requested_partitions
        ]

    def _scattered(
        self, min_folders: int, partitions: Collection[str] | None = None
    ) -> list[str]:
        folder_counts = Counter(map(_parse_partition_value, self._folders(partitions)))
        return [
            partition
            for partition, count in folder_counts.items()
            if count >= min_folders
        ]

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        partition_cols = [self.partition_by] if self.partition_by else []
        df = df.select(*self.schema.names)
        if self.sort_by:
            # Unlike repartition, a rebalance splits a partition that is too large for one task.
            df = df.hint("rebalance", *(partition_cols or self.sort_by[:1]))
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        df.write.save(
            f"{self.path}/{write_dir}",
            self.file_format,
            partitionBy=partition_cols or None,
        )
        if not partition_cols:
            return [write_dir]
        names = Folder(self.spark, f"{self.path}/{write_dir}").names()
        return [f"{write_dir}/{name}" for name in names if "=" in name]

    def _publish(
        self,
        added_folders: list[str],
        replaced_partitions: Collection[str] | None,
        batch: Batch | None,
        relied_on: Collection[str] = (),
    ) -> None:
        removed_folders = set(self._folders(replaced_partitions))
        read_folders = self._folders(relied_on)
        self.refresh()
        if (
            set(self._folders(replaced_partitions)) != removed_folders
            or self._folders(relied_on) != read_folders
        ):
            raise ConflictError(
                f"Another job changed the same partitions of {self.path}"
            )
        snapshot = {
            "version": self.version() + 1,
            "folders": sorted(
                set(self._folders()) - removed_folders | set(added_folders)
            ),
            "batches": self._snapshot["batches"]
            | ({batch.source: batch.number} if batch else {}),
            "layout": {
                "schema": self.schema.jsonValue(),
                "partition_by": self.partition_by,
                "sort_by": list(self.sort_by),
                "file_format": self.file_format,
            },
        }
        self._snapshots.publish_text(
            _snapshot_name(snapshot["version"]), json.dumps(snapshot)
        )
        self._snapshot = snapshot


def save(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at `path` with `df` and return a DataFrame that reads it back."""
    table = Table(df.sparkSession, path, df.schema, partition_by, sort_by)
    table.replace(df)
    return table.read()


def _read_latest_snapshot(snapshot_dir: Folder) -> dict:
    names = _list_snapshot_names(snapshot_dir)
    if not names:
        return {"version": 0, "folders": [], "batches": {}}
    return json.loads(snapshot_dir.read_text(names[-1]))


def _list_snapshot_names(snapshot_dir: Folder) -> list[str]:
    return [name for name in snapshot_dir.names() if name.endswith(".json")]


def _snapshot_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    value = unquote(folder.rpartition("=")[2])
    return "" if value == _HIVE_DEFAULT_PARTITION else value
