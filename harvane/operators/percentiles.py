"""Exact percentiles of integer values, for groups of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

from harvane.functions.columns import int_div

# Each histogram band spans 2**10 consecutive values, or about one second for millisecond data.
_BAND_BITS = 10


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    count_col: str | None = None,
) -> DataFrame:
    """Return, per key, the non-null values at ascending rank `ceil(n * percentile / 100)`.

    `percentiles` maps output column names to percentiles from 1 to 100. If given, `count_col`
    names an output column for n.

    No group is ever fully sorted or held in memory. The first pass builds a histogram of value
    bands and finds those containing the target ranks; the second counts rows per distinct value in
    those bands only. Both aggregate before shuffling. `df` is read twice, so materialize it first
    if it is expensive to compute.
    """
    banded_df = df.filter(col(value_col).isNotNull()).withColumn(
        "_band", shiftright(value_col, _BAND_BITS)
    )

    def contains_percentile(percentile: int) -> Column:
        rank = int_div(col("_total") * percentile + 99, 100)
        return (col("_through") - col("_rows") < rank) & (rank <= col("_through"))

    key_window = Window.partitionBy(*keys)
    target_bands = (
        banded_df.groupBy(*keys, "_band")
        .agg(count("*").alias("_rows"))
        .withColumn("_through", F.sum("_rows").over(key_window.orderBy("_band")))
        .withColumn("_total", F.sum("_rows").over(key_window))
        .filter(reduce(or_, map(contains_percentile, percentiles.values())))
        .select(
            *keys, "_band", "_total", (col("_through") - col("_rows")).alias("_below")
        )
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    percentile_exprs = [
        F.max(when(contains_percentile(percentile), col(value_col))).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        banded_df.groupBy(*keys, "_band", value_col)
        .agg(count("*").alias("_rows"))
        .join(target_bands, [*keys, "_band"])
        .withColumn("_through", col("_below") + F.sum("_rows").over(band_window))
        .groupBy(*keys)
        .agg(
            *([F.max("_total").alias(count_col)] if count_col else []),
            *percentile_exprs
        )
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    count_col: str | None = None,
) -> DataFrame:
    """Return the lower median per key: the value at ascending rank `ceil(n / 2)`."""
    return exact_percentiles(df, keys, value_col, {output_col: 50}, count_col)
