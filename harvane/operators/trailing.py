"""Trailing time-window aggregations in linear time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from harvane.functions.columns import make_struct
from harvane.functions.times import HOUR, period_index
from harvane.operators.keyed import repartition_for_parallelism
from harvane.sources.scratch import materialize

# A key is hot if any window-length block has more rows than this. Including expiry events, this is
# the number of rows that Spark's window operator buffers before switching to a spillable buffer.
MAX_BLOCK_ROWS = 2048

# Non-hot keys are partitioned into segments of this many blocks. Longer segments would duplicate
# fewer rows in the shuffle, but balance the tasks less evenly.
BLOCKS_PER_SEGMENT = 4


def with_trailing_summary(
    rows: DataFrame, keys: Sequence[str], time: str, value: str, hours: int, name: str
) -> DataFrame:
    """Add `struct<count, sum, max>` of `value` over the key's rows in `(time - hours, time]`.

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Instead, time
    is split into blocks and the window is assembled from cumulative aggregates: the prefix of the
    current block up to the row, and the suffix of the block in which the window starts. To compute
    the suffix, every row emits an expiry event in the block in which it leaves the window.

    Blocks are as long as the window, so the two parts are contiguous. Hot keys use one-hour blocks
    to spread them across tasks, and need a third aggregate over the full hours in between.
    If `hours` is greater than 1, rows with a null key or time are dropped.
    """
    hot_keys = materialize(_find_hot_keys(rows, keys, time, hours))
    flagged = rows.join(hot_keys, list(keys) or None, "left")

    block_window = Window.partitionBy(*keys, "_stretch", "_block")
    prefix_frame = block_window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_frame = block_window.orderBy(desc("_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    partial_aggs = (
        _add_expiry_events(flagged, keys, time, hours)
        .withColumn("_echo", when(col("_is_echo"), col(value)))
        .withColumn("_tail", _window_summary("_echo", suffix_frame))
        .filter(~col("_is_echo"))
        .withColumn("_head", _window_summary(value, prefix_frame))
    )

    parts = [col("_head"), col("_tail")]
    if hours > 1:
        middle_aggs = _summarise_preceding_hours(
            flagged.filter("_is_busy"), keys, time, value, hours - 1
        )
        partial_aggs = partial_aggs.join(middle_aggs, [*keys, "_stretch"], "left")
        for column in (*keys, time):
            partial_aggs = partial_aggs.filter(isnotnull(column))
        parts.append(col("_body"))
    summary = make_struct(
        count=sum(zeroifnull(part["count"]) for part in parts),
        sum=sum(zeroifnull(part["sum"]) for part in parts),
        max=greatest(*(part["max"] for part in parts)),
    )
    return partial_aggs.select(*rows.columns, summary.alias(name))


def with_preceding_sums(
    series: DataFrame, step: Column, steps: int, sums: Mapping[str, str]
) -> DataFrame:
    """Add rolling sums over the preceding `steps` steps to a series with one row per step.

    `sums` maps output columns to input columns. The series is partitioned into segments of length
    `steps`, and each row is replicated to the next segment, so no task needs the whole series.
    """
    segment = floor(col("_step") / steps)
    frame = Window.partitionBy("_stretch").orderBy("_step").rangeBetween(-steps, -1)
    return (
        series.withColumn("_step", step)
        .withColumn("_stretch", explode(array(segment, segment + 1)))
        .withColumns({name: F.sum(column).over(frame) for name, column in sums.items()})
        .filter(col("_stretch") == segment)
        .drop("_step", "_stretch")
    )


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], time: str, hours: int
) -> DataFrame:
    """Return keys that exceed `MAX_BLOCK_ROWS` in any block of `hours`, flagged `_is_busy`."""
    return (
        rows.groupBy(*keys, period_index(time, hours * HOUR))
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > MAX_BLOCK_ROWS)
        .select(*keys, lit(True).alias("_is_busy"))
        .distinct()
    )


def _add_expiry_events(
    flagged: DataFrame, keys: Sequence[str], time: str, hours: int
) -> DataFrame:
    """Return every row plus an expiry event (`_is_echo`) `hours` later.

    Each output row has an event time (`_at`), a block (`_block`) and a segment (`_stretch`).
    Expiry events are generated after the shuffle, so a row is shuffled twice only if it expires in
    a later segment. Hot keys use one-hour segments.
    """
    block_hours = when(col("_is_busy"), 1).otherwise(hours)
    segment_hours = when(col("_is_busy"), 1).otherwise(BLOCKS_PER_SEGMENT * hours)
    hour = period_index(time, HOUR)
    segments = array(floor(hour / segment_hours), floor((hour + hours) / segment_hours))
    replicated = flagged.withColumn("_stretch", explode(array_distinct(segments)))
    delay = when(col("_is_echo"), hours).otherwise(0).cast("long")
    # AQE cannot account for expiry events added after the shuffle and would over-coalesce.
    return (
        repartition_for_parallelism(replicated, [*keys, "_stretch"])
        .withColumn("_is_echo", explode(lit([False, True])))
        .filter(floor((hour + delay) / segment_hours).eqNullSafe(col("_stretch")))
        .withColumn("_block", floor((hour + delay) / block_hours))
        .withColumn("_at", unix_micros(time) + delay * HOUR * 10**6)
    )


def _summarise_preceding_hours(
    rows: DataFrame, keys: Sequence[str], time: str, value: str, hours: int
) -> DataFrame:
    """Aggregate the preceding `hours` into `_body` for each key and one-hour segment."""
    frame = Window.partitionBy(*keys).orderBy("_stretch").rangeBetween(-hours, -1)
    summary = make_struct(
        count=F.sum("_count").over(frame),
        sum=F.sum("_sum").over(frame),
        max=F.max("_max").over(frame),
    )
    return (
        rows.groupBy(*keys, period_index(time, HOUR).alias("_stretch"))
        .agg(
            count(value).alias("_count"),
            F.sum(value).alias("_sum"),
            F.max(value).alias("_max"),
        )
        .select(*keys, "_stretch", summary.alias("_body"))
    )


def _window_summary(value: str, frame: WindowSpec) -> Column:
    return make_struct(
        count=count(value).over(frame),
        sum=F.sum(value).over(frame),
        max=F.max(value).over(frame),
    )
