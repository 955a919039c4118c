"""Skew-tolerant window operators that avoid sending all of a key's rows to a single task.

A window partitioned by testcase makes the busiest testcase the straggler of every job. Here each
key's timeline is split into one-hour blocks that are processed independently. Only the boundary
rows, at most two per key and hour, are then shuffled to one task to propagate state between
blocks. The input is read once, and nothing is joined or collected.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from harvane.functions.columns import ColumnOrName
from harvane.functions.times import HOUR, period_index

# F.sum, F.min or F.max: an aggregate that can also merge its own partial results.
Aggregate = Callable[[ColumnOrName], Column]


@dataclass(frozen=True)
class Timeline:
    """Per-key row ordering: by optional `sections`, a timestamp column and optional tie-breakers.

    `block_seconds` never affects results. Reduce it if one hour of a key's rows is too large for a
    task. None puts each key in a single block; use it only for keys known to have few rows.
    """

    keys: Sequence[str]
    time: str
    tiebreak: Sequence[str] = ()
    descending: bool = False
    sections: Sequence[str] = ()
    block_seconds: int | None = HOUR

    def reversed(self) -> "Timeline":
        """Return a copy with the opposite sort direction."""
        return replace(self, descending=not self.descending)


def with_previous(
    rows: DataFrame, timeline: Timeline, columns: Sequence[str], name: str = "previous"
) -> DataFrame:
    """Add the preceding row's `columns` as a struct, which is null for a key's first row."""
    block_window = _within_block_window(timeline)
    payload = struct(*columns)
    lagged_df = _with_block(rows, timeline).withColumns(
        {
            name: lag(payload).over(block_window),
            "_closes": _is_last_in_block(block_window),
        }
    )
    boundary_window = _cross_block_window(
        timeline, col(name).isNull() | col("_closes"), "_closes"
    )
    filled_df = lagged_df.withColumn(
        name, coalesce(name, lag(payload).over(boundary_window))
    )
    return filled_df.drop("_block", "_closes")


def with_next(
    rows: DataFrame, timeline: Timeline, columns: Sequence[str], name: str = "next"
) -> DataFrame:
    """Add the following row's `columns` as a struct, which is null for a key's last row."""
    return with_previous(rows, timeline.reversed(), columns, name)


def with_running_sum(
    rows: DataFrame, timeline: Timeline, value: ColumnOrName, name: str
) -> DataFrame:
    """Add the running sum of `value` per key, including the current row. Nulls count as 0."""
    return _with_running_aggregate(
        rows, timeline, value, name, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def with_running_max(
    rows: DataFrame, timeline: Timeline, value: ColumnOrName, name: str
) -> DataFrame:
    """Add the running maximum of `value` per key, including the current row."""
    return _with_running_aggregate(rows, timeline, value, name, F.max, greatest)


def with_row_number(rows: DataFrame, timeline: Timeline, name: str) -> DataFrame:
    """Add a 1-based BIGINT row number per key."""
    return with_running_sum(rows, timeline, lit(1), name)


def as_of_join(
    probes: DataFrame,
    probe_time_col: str,
    facts: DataFrame,
    timeline: Timeline,
    name: str,
) -> DataFrame:
    """Add to each probe row its key's latest fact at or before `probe_time_col`, as a struct.

    The struct is null if there is no such fact. Both inputs are unioned into one timeline, which
    avoids joining each probe to every older fact.
    """
    _require_plain_time_order(timeline)
    order_cols = [timeline.time, *timeline.tiebreak]
    payload_cols = [
        column
        for column in facts.columns
        if column not in (*timeline.keys, *order_cols)
    ]
    fact_events = facts.select(
        *timeline.keys,
        col(timeline.time).alias("_at"),
        lit(False).alias("_is_probe"),
        struct(*order_cols, *payload_cols).alias("_fact"),
    )
    probe_events = probes.withColumns(
        {"_at": col(probe_time_col), "_is_probe": lit(True)}
    )
    events = probe_events.unionByName(fact_events, allowMissingColumns=True)
    merged_timeline = replace(timeline, time="_at", tiebreak=["_is_probe"])
    matched_df = with_running_max(events, merged_timeline, "_fact", name)
    return matched_df.filter("_is_probe").select(*probes.columns, name)


def sessionize(
    rows: DataFrame,
    timeline: Timeline,
    breaks: Callable[[Column, Column], Column],
    columns: Sequence[str] = (),
    measures: Mapping[str, tuple[Aggregate, ColumnOrName]] | None = None,
) -> DataFrame:
    """Split each key's ascending timeline into sessions where `breaks(previous, current)` is true.

    Rows are passed to `breaks` as structs of their time, tie-breakers and `columns`. The result
    has one row per session: the keys, its `first` and `last` row as such structs, its `length`, and
    each of the `measures`.
    """
    _require_plain_time_order(timeline)
    row_struct = struct(timeline.time, *timeline.tiebreak, *columns)
    measures = {
        "first": (F.min, row_struct),
        "last": (F.max, row_struct),
        "length": (F.sum, lit(1)),
        **(measures or {}),
    }

    def is_session_start(previous: Column, current: Column) -> Column:
        return previous.isNull() | breaks(previous, current)

    block_window = _within_block_window(timeline)
    partial_sessions = (
        _with_block(rows, timeline)
        .withColumns(
            {
                "_before": lag(row_struct).over(block_window),
                "_closes": _is_last_in_block(block_window),
            }
        )
        .withColumn(
            "_piece",
            count_if(is_session_start(col("_before"), row_struct)).over(
                _cumulative_frame(block_window)
            ),
        )
        .groupBy(*timeline.keys, "_block", "_piece")
        .agg(
            bool_or("_closes").alias("_closes"),
            *(
                aggregate(value).alias(name)
                for name, (aggregate, value) in measures.items()
            ),
        )
    )

    # Only a block's first partial session can continue a session, and only from the previous block.
    is_first_in_block = col("_piece") == 1
    is_boundary = is_first_in_block | col("_closes")
    boundary_window = Window.partitionBy(*timeline.keys, "_lane").orderBy(
        "_block", "_piece"
    )
    is_new_session = ~is_first_in_block | is_session_start(col("_before"), col("first"))
    return (
        partial_sessions.withColumn("_lane", _boundary_partition_key(is_boundary))
        .withColumn("_before", lag("last").over(boundary_window))
        .withColumn(
            "_streak", count_if(is_new_session).over(_cumulative_frame(boundary_window))
        )
        .groupBy(*timeline.keys, "_lane", "_streak")
        .agg(
            *(aggregate(name).alias(name) for name, (aggregate, _) in measures.items())
        )
        .drop("_lane", "_streak")
    )


def _with_running_aggregate(
    rows: DataFrame,
    timeline: Timeline,
    value: ColumnOrName,
    name: str,
    aggregate: Aggregate,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate per block and combine it with the carry from earlier blocks."""
    blocked_df = _with_block(rows, timeline)
    block_window = _within_block_window(timeline)
    local_aggregate = aggregate(value).over(_cumulative_frame(block_window))
    if timeline.block_seconds is None:
        # A single block per key needs no carry, which saves two of the three shuffles.
        return blocked_df.withColumn(name, combine(local_aggregate, lit(None))).drop(
            "_block"
        )

    is_block_end = col("_closes")
    prior_blocks_window = _cross_block_window(timeline, is_block_end).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_block_window = Window.partitionBy(*timeline.keys, "_block")
    return (
        blocked_df.withColumns(
            {"_local": local_aggregate, "_closes": _is_last_in_block(block_window)}
        )
        .withColumn(
            "_carry",
            aggregate(when(is_block_end, col("_local"))).over(prior_blocks_window),
        )
        .withColumn("_carry", F.max("_carry").over(full_block_window))
        .withColumn(name, combine(col("_local"), col("_carry")))
        .drop("_block", "_closes", "_local", "_carry")
    )


def _require_plain_time_order(timeline: Timeline) -> None:
    if timeline.descending or timeline.sections:
        raise ValueError("This operator needs an ascending timeline without sections")


def _with_block(rows: DataFrame, timeline: Timeline) -> DataFrame:
    seconds = timeline.block_seconds
    period = lit(0) if seconds is None else period_index(timeline.time, seconds)
    block = (
        struct(*timeline.sections, period.alias("period"))
        if timeline.sections
        else period
    )
    return rows.withColumn("_block", block)


def _apply_sort_direction(timeline: Timeline, *columns: str) -> list[Column]:
    return [desc(column) if timeline.descending else asc(column) for column in columns]


def _within_block_window(timeline: Timeline) -> WindowSpec:
    order_cols = _apply_sort_direction(timeline, timeline.time, *timeline.tiebreak)
    return Window.partitionBy(*timeline.keys, "_block").orderBy(*order_cols)


def _cross_block_window(
    timeline: Timeline, is_boundary: Column, *tiebreak_cols: str
) -> WindowSpec:
    order_cols = [*_apply_sort_direction(timeline, "_block"), *tiebreak_cols]
    return Window.partitionBy(
        *timeline.keys, _boundary_partition_key(is_boundary)
    ).orderBy(*order_cols)


def _boundary_partition_key(is_boundary: Column) -> Column:
    """Return null for boundary rows, so they share one partition per key, and `_block` otherwise."""
    return when(~is_boundary, col("_block"))


def _is_last_in_block(block_window: WindowSpec) -> Column:
    return lead("_block").over(block_window).isNull()


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
