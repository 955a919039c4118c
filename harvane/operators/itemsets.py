"""Frequent itemset mining over sets stored as `(owner, item)` rows."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    product,
    size,
    sort_array,
    try_divide,
)

from harvane.operators.keyed import join_aggregates, repartition_for_parallelism
from harvane.sources.scratch import materialize

# A projected database is mined locally in one task only if it has at most this many items.
_MAX_ITEMS_PER_TASK = 200_000


def find_frequent_itemsets(
    memberships: DataFrame, max_size: int, min_owners: int, min_support: Fraction
) -> DataFrame:
    """Find itemsets of up to `max_size` items that meet both `min_owners` and `min_support`.

    Returns the sorted `items`, the number of `owners`, `support` (their fraction of all owners)
    and `lift` (support divided by the support expected if the items were independent).

    Each owner's set is mined as a single-element sequence because PrefixSpan, unlike FP-growth,
    can cap the pattern length. Otherwise a few owners sharing 40 items would yield 2**40 itemsets.
    """
    memberships = materialize(memberships.select("owner", "item").distinct())
    num_owners = memberships.select("owner").distinct().count()
    min_count = max(min_owners, ceil(num_owners * min_support))

    frequent_items = (
        memberships.groupBy("item").count().filter(col("count") >= min_count)
    )
    baskets = materialize(
        join_aggregates(memberships, frequent_items, ["item"], "semi")
        .groupBy("owner")
        .agg(array(collect_list("item")).alias("sequence"))
    )
    # PrefixSpan uses ceil(minSupport * basket count); subtracting 0.5 makes that exactly min_count.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / max(baskets.count(), min_count),
        maxPatternLength=max_size,
        maxLocalProjDBSize=_MAX_ITEMS_PER_TASK,
    )
    itemsets = materialize(
        prefix_span.findFrequentSequentialPatterns(
            repartition_for_parallelism(baskets, ["owner"])
        ).select(
            sort_array(col("sequence")[0]).alias("items"),
            col("freq").alias("owners"),
            try_divide("freq", lit(num_owners)).alias("support"),
        )
    )
    item_supports = itemsets.filter(size("items") == 1).select(
        col("items")[0].alias("item"), col("support").alias("single_support")
    )
    return (
        itemsets.withColumn("item", explode("items"))
        .join(item_supports, "item")
        .groupBy("items", "owners", "support")
        .agg((col("support") / product("single_support")).alias("lift"))
    )
