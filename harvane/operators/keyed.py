"""Per-key selection and joins that tolerate hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from harvane.functions.columns import ColumnOrName, as_column
from harvane.sources.scratch import materialize

TILE_ROWS = 256
MAX_BROADCAST_ROWS = 1_000_000


def top_n_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "row_no",
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit both before and after the shuffle, so a hot key contributes at most `n`
    rows per input task. This holds for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= n
    )


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version`. Nulls rank lowest."""
    version_desc = [as_column(column).desc() for column in version]
    return top_n_by_key(rows, keys, version_desc, 1, "_recency").drop("_recency")


def join_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` with `aggregates` that were just grouped by the join keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle, but the aggregates are already partitioned by the keys. Wrapping their keys in a no-op
    expression forces the planner to shuffle them again, unless it broadcasts them anyway.
    """
    rekeyed = aggregates.withColumns({key: greatest(key, key) for key in keys})
    return rows.join(rekeyed, list(keys), how)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` has at most `MAX_BROADCAST_ROWS` rows.

    Intended for materialized data with a few numeric columns, as it triggers a count. Larger
    inputs fall back to a shuffle join, which gives the same result.
    """
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that downstream filters depend on, blocking predicate pushdown.

    The optimizer pushes a filter below a projection by inlining the projected expression into it.
    It does not push filters through a generator, so the value is computed exactly once.
    """
    return rows.withColumn(name, explode_outer(array(value)))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_bucket: int = TILE_ROWS,
) -> DataFrame:
    """Inner join with salting, for keys that may have many rows on both sides.

    Such keys have small inputs but huge outputs, which AQE cannot anticipate. Their left rows are
    hashed into salt buckets of about `rows_per_bucket` rows, and their right rows are replicated
    to every bucket. `left` is read twice.
    """
    keys = list(keys)
    # Materialize so the planner knows this lookup is small; otherwise it shuffles both inputs for it.
    hot_keys = materialize(
        left.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_bucket).alias("_tiles"))
        .filter(col("_tiles") > 1)
    )
    num_buckets = coalesce("_tiles", lit(1))
    salted_left = join_aggregates(left, hot_keys, keys, "left").select(
        *left.columns, pmod(xxhash64(*left.columns), num_buckets).alias("_tile")
    )
    replicated_right = join_aggregates(right, hot_keys, keys, "left").select(
        *right.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_tile")
    )
    # The optimizer's size estimates ignore the replication, so neither side may be broadcast.
    salted_keys = [*keys, "_tile"]
    return (
        repartition_for_parallelism(salted_left, salted_keys)
        .join(replicated_right.hint("merge"), salted_keys)
        .drop("_tile")
    )


def repartition_for_parallelism(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions, for expensive work on a small input.

    The explicit partition count stops AQE from coalescing the partitions.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
