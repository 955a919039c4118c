"""Resample sources to target mixture weights using pivotal dependent rounding.

A source's target assigns each of its documents a fractional copy count. Each step randomly
redistributes the fractional parts of two documents until one count is an integer, preserving both
their combined word count and each document's expected count. The other document is then paired
with the next one (Deville and Tillé, "Unequal probability sampling without replacement through a
splitting method", 1998). Small groups are rounded in parallel, and their remaining fractions are
combined at the next level of a reduction tree.
"""

from collections.abc import Sequence
from functools import reduce
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from harvane.functions.columns import int_div, sum_or_zero
from harvane.llm.corpus import get_unused_column_name, row_key, flatten_struct
from harvane.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return `(source, weight)`, assigning weights round-robin in code point order, nulls last."""
    sorted_sources = materialize(
        docs.select(col("source").cast("string"))
        .distinct()
        .orderBy(asc_nulls_last("source"))
        .withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    # There can be one source per site, so run the global window over just one row per partition.
    preceding_count = F.sum(F.count("*")).over(Window.orderBy("part")) - F.count("*")
    offsets = sorted_sources.groupBy("part").agg(
        (preceding_count - F.min("serial")).alias("shift")
    )
    weight_index = ((col("serial") + col("shift")) % len(weight_cycle)).cast("int")
    weights = lit([float(weight) for weight in weight_cycle])
    return sorted_sources.join(offsets, "part").select(
        "source", weights[weight_index].alias("weight")
    )


def with_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute each document's copy count in the mixture, given a `(source, weight)` table.

    `budget` times the total word count is allocated to sources in proportion to their weights. Each
    source is capped at `max_copies` times its own word count, and any excess is redistributed among
    the others. Adds `size` (word count), `source_size`, the source's `target`, `copies` and `taken`
    (word count across all copies).

    Each source deviates from its target by less than its longest document, and a document's
    expected copy count is `target / source_size`. The result is deterministic for the given rows
    and `seed`, regardless of row order or partitioning. Each task holds at most about `fan_in`
    documents at once.

    Null is treated as a regular source. A source without a positive weight gets no copies, and one
    with multiple weights uses the maximum. Null or blank text has size 0 and no copies. Duplicate
    rows are all counted, and ids may be null.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    key_expr = row_key("source", "text")
    word_count = coalesce(
        regexp_count(col("text").cast("string"), lit(WORD_PATTERN)), lit(0)
    )
    units = materialize(
        docs.select(key_expr, col("source").cast("string"), word_count.cast("long"))
        .toDF("key", "source", "size")
        .groupBy("key", "source", "size")
        .agg(F.count("*").alias("rows"))
    )
    source_targets = _compute_source_targets(units, weights, budget, max_copies)
    sampling_rate = least(col("target") / col("source_size"), lit(max_copies))
    expected_copies = when(col("size") > 0, col("rows") * sampling_rate).otherwise(0.0)
    max_source_units = source_targets.agg(F.max("units")).first()[0] or 0
    rounded_units = _round_hierarchically(
        _join_by_source(units, source_targets).withColumn("copies", expected_copies),
        max_source_units,
        seed,
        fan_in,
    )

    key_col = get_unused_column_name(docs, "_key")
    plan_col = get_unused_column_name(docs, "_plan")
    plans = rounded_units.select(
        "key", struct("size", "source_size", "target", "copies", "rows")
    )
    # Duplicate rows were rounded as one sampling unit, so split its copies evenly among them.
    duplicate_no = row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    plan = col(plan_col)
    copies = int_div(plan["copies"].cast("long") + duplicate_no - 1, plan["rows"])
    planned_docs = (
        docs.withColumn(key_col, key_expr)
        .join(plans.toDF(key_col, plan_col), key_col)
        .withColumn(
            plan_col, plan.withField("copies", copies.cast("int")).dropFields("rows")
        )
    )
    return flatten_struct(planned_docs.drop(key_col), plan_col).withColumn(
        "taken", col("size") * col("copies")
    )


def explode_copies(planned_docs: DataFrame) -> DataFrame:
    """Explode the output of `with_copy_counts` into one row per copy, with a 1-based `copy_no`."""
    sampled_docs = planned_docs.filter(col("copies") > 0)
    return sampled_docs.withColumn("copy_no", explode(sequence(lit(1), "copies")))


def _join_by_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    lookup_df = lookup_df.withColumnRenamed("source", "of")
    return df.join(lookup_df, col("source").eqNullSafe(col("of")), "left").drop("of")


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Return `(source, source_size, units, target)`, allocating the budget by water-filling."""
    weight = col("weight")
    size = col("source_size")
    source_sizes = units.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        F.count("*").alias("units"),
    )
    weights = (
        weights.select(col("source").cast("string"), weight.cast("double"))
        .filter((weight > 0) & (weight < float("inf")))
        .groupBy("source")
        .agg(F.max(weight).alias("weight"))
    )
    sources = materialize(
        _join_by_source(source_sizes, weights).fillna({"weight": 0.0})
    )

    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= size * max_copies
        total_words, capped_words, uncapped_weight = sources.agg(
            sum_or_zero(size),
            sum_or_zero(when(is_capped, size)),
            F.sum(when(~is_capped, weight)),
        ).first()
        remaining_budget = budget * total_words - max_copies * capped_words
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            target = least(weight * words_per_weight, size * max_copies)
            return sources.withColumn("target", target).drop("weight")
        words_per_weight = remaining_budget / uncapped_weight


def _round_hierarchically(
    units: DataFrame, max_source_units: int, seed: int, fan_in: int
) -> DataFrame:
    """Round all `copies` to integers. Each tree level leaves at most one fraction per node."""
    is_integer = col("copies") == floor("copies")
    finalized_dfs, level = [], 0
    while not level or fan_in**level < max_source_units:
        units = materialize(units) if level else units
        finalized_dfs.append(units.filter(is_integer))
        level += 1
        key_hash = xxhash64("key", lit(seed), lit(level))
        n_nodes = ceil(col("units") / fan_in**level)
        bucketed_units = units.filter(~is_integer).withColumns(
            {"draw": key_hash, "node": pmod(key_hash, n_nodes), "is_root": n_nodes == 1}
        )
        rounded_units = bucketed_units.groupBy("source", "node").applyInArrow(
            _round_node, bucketed_units.schema
        )
        units = rounded_units.select(*units.columns)
    return reduce(DataFrame.union, finalized_dfs, units)


def _round_node(node: pa.Table) -> pa.Table:
    node = node.sort_by([("draw", "ascending"), ("key", "ascending")])
    copies = apply_pivotal_rounding(
        node["copies"].to_pylist(),
        node["size"].to_pylist(),
        Random(node["draw"][0].as_py()),
        node["is_root"][0].as_py(),
    )
    copies_index = node.schema.get_field_index("copies")
    return node.set_column(
        copies_index, node.field(copies_index), pa.array(copies, pa.float64())
    )


def apply_pivotal_rounding(
    copies: Sequence[float], sizes: Sequence[int], rng: Random, round_last: bool
) -> list[float]:
    """Round all but one of `copies`, preserving expected values and the sum weighted by `sizes`.

    With `round_last`, the remaining value is also rounded, so the sum holds only in expectation.
    """
    residuals = [count % 1 * size for count, size in zip(copies, sizes)]
    pivot = 0
    for other in range(1, len(residuals)):
        pair_total = residuals[pivot] + residuals[other]
        max_gain = min(sizes[pivot], pair_total) - residuals[pivot]
        max_loss = min(sizes[other], pair_total) - residuals[other]
        pivot_gains = rng.random() * (max_gain + max_loss) < max_loss
        recipient, donor = (pivot, other) if pivot_gains else (other, pivot)
        residuals[recipient] = min(sizes[recipient], pair_total)
        residuals[donor] = min(sizes[donor], pair_total - residuals[recipient])
        pivot = donor if residuals[donor] else recipient
    if round_last:
        residuals[pivot] = sizes[pivot] * (
            rng.random() * sizes[pivot] < residuals[pivot]
        )
    return [
        count // 1 + residual / size
        for count, residual, size in zip(copies, residuals, sizes)
    ]
