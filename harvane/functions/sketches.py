"""Approximate distinct counts in bounded memory, using HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    when,
    xxhash64,
)

from harvane.functions.columns import ColumnOrName

# 2**14 registers give a standard error of 0.8%. Small sets are stored sparsely and almost exactly.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch."""
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _HLL_LG_CONFIG_K)


def approx_distinct(value: ColumnOrName) -> Column:
    """Estimate the number of distinct non-null values in a group."""
    return hll_sketch_estimate(distinct_sketch(value))
