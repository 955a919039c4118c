"""Write streams to tables with exactly-once semantics."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from harvane.sources.scratch import materialize, released_afterwards
from harvane.sources.table import Batch, Table

# The partition in which a `MergeOnReadTable` stores tombstones for deleted rows.
_TOMBSTONES = "withdrawn"


class Sink(Protocol):
    """A set of tables updated incrementally, one micro-batch at a time."""

    def apply(self, df: DataFrame, batch: Batch, /) -> None:
        """Process a micro-batch. Must be idempotent, even when replayed after a partial failure."""

    def read(self) -> DataFrame:
        """Return the current result."""


def run_stream(stream: DataFrame, sink: Sink, root: str) -> DataFrame:
    """Write all data since the last checkpoint under `root` to `sink` and return its result."""
    checkpoint = f"{root}/checkpoint"

    def process_batch(df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so it is stable across restarts.
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with released_afterwards():
            sink.apply(df, Batch(query_id or checkpoint, batch_id))

    (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return sink.read()


def filter_new_rows(table: Table, df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is not in `table` yet. Duplicates must share a partition."""
    if not table.exists():
        return df
    return df.join(table.read(table.partitions_of(df)), key, "anti")


def find_matching_rows(table: Table, df: DataFrame, key: str) -> DataFrame:
    """Return the table's rows whose `key` appears in `df`, scanning all partitions once."""
    if not table.exists():
        return table.read()
    return materialize(table.read().join(df.select(key).distinct(), key, "semi"))


def replace_rows(
    table: Table,
    stale_rows: DataFrame,
    new_rows: DataFrame,
    keys: Sequence[str],
    batch: Batch,
) -> None:
    """Replace a table's `stale_rows` with `new_rows`, which may belong to other partitions.

    Only the partitions that contain stale rows are rewritten.
    """
    affected_partitions = table.partitions_of(stale_rows) if table.exists() else []
    retained = table.read(affected_partitions).join(stale_rows, list(keys), "anti")
    table.replace(retained.unionByName(new_rows), affected_partitions, batch)


@dataclass
class MergeOnReadTable:
    """A partitioned merge-on-read table whose write cost scales with the size of the update.

    A replaced row stays in its file and is marked deleted by a tombstone. Every `sweep_every`
    commits, the partitions containing such rows are compacted. The (`key`, `version`) pair must
    be unique across all rows, including deleted ones.
    """

    table: Table
    key: str
    version: str
    sweep_every: int = 16

    def read(self) -> DataFrame:
        """Return the live rows, i.e. those without a tombstone."""
        df = self.table.read(self._days())
        if _TOMBSTONES not in self.table.partitions():
            return df
        return self._without(df, self.table.read([_TOMBSTONES]))

    def matches(self, df: DataFrame) -> DataFrame:
        """Return the live rows whose key appears in `df`."""
        matched = find_matching_rows(self.table, df, self.key)
        return self._without(
            matched, matched.filter(col(self.table.partition_by) == _TOMBSTONES)
        )

    def revise(self, stale_rows: DataFrame, new_rows: DataFrame, batch: Batch) -> None:
        """Atomically delete `stale_rows` and insert `new_rows`."""
        table = self.table
        if (table.version() + 1) % self.sweep_every:
            new_tombstones = stale_rows.withColumn(table.partition_by, lit(_TOMBSTONES))
            table.append(new_rows.unionByName(new_tombstones), batch)
            return
        tombstones = table.read([_TOMBSTONES]).unionByName(stale_rows)
        deleted_rows = table.read(self._days()).join(
            tombstones, [self.key, self.version], "semi"
        )
        affected_partitions = table.partitions_of(deleted_rows)
        retained = self._without(table.read(affected_partitions), tombstones)
        table.replace(
            retained.unionByName(new_rows), [*affected_partitions, _TOMBSTONES], batch
        )

    def _days(self) -> set[str]:
        return set(self.table.partitions()) - {_TOMBSTONES}

    def _without(self, df: DataFrame, tombstones: DataFrame) -> DataFrame:
        return df.join(tombstones, [self.key, self.version], "anti").select(*df.columns)
