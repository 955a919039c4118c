"""Graph algorithms implemented as joins and aggregations over an edge table `(src, dst)`.

Iterations are checkpointed to shared storage, which truncates lineage and makes recovery from a
lost executor cheap. Only counts and totals are collected to the driver.
"""

from collections import Counter
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from harvane.operators.keyed import join_aggregates, salted_join
from harvane.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 5

# Join up to this many times more paths in exchange for fewer iterations.
_MAX_STRIDE_OVERHEAD = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node with an edge to another node.

    `component` is the ID of an arbitrary member. In each iteration, every node merges into the
    node with the smallest hash among itself and its neighbours. Reseeding the hash each time
    shrinks any graph by a constant factor, so even a long chain takes a logarithmic number of
    iterations, each smaller than the last. (Randomised contraction: Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020.)
    """
    is_not_self_loop = col("src") != col("dst")
    reversed_edges = edges.select(col("dst").alias("src"), col("src").alias("dst"))
    active_edges = materialize(
        edges.select("src", "dst")
        .union(reversed_edges)
        .filter(is_not_self_loop)
        .distinct()
    )
    mappings = [_find_representatives(active_edges, 0)]
    while True:
        for endpoint in ("src", "dst"):
            representatives = mappings[-1].withColumnRenamed("node", endpoint)
            active_edges = (
                join_aggregates(active_edges, representatives, [endpoint])
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        active_edges = materialize(active_edges.filter(is_not_self_loop).distinct())
        if active_edges.isEmpty():
            break
        mappings.append(_find_representatives(active_edges, len(mappings)))

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        final_mapping = later.toDF("component", "final")
        return join_aggregates(earlier, final_mapping, ["component"], "left").select(
            "node", coalesce("final", "component").alias("component")
        )

    return reduce(compose_mappings, reversed(mappings))


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return `(node, in_degree, out_degree, score)` after exactly `iterations` PageRank updates.

    Scores start at 1/N, and dangling nodes distribute their score evenly across all nodes.

    Each update propagates scores along the edges and then adds a uniform teleport term. Because
    it is linear, the result is a weighted sum of *walks*: the mass at each node after k steps if
    every node starts with 1. Walks need no global aggregate between steps, and the many nodes
    without incoming edges drop out early, so later steps touch only the core of the graph.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    endpoints = stack(lit(2), "src", lit(False), "dst", lit(True)).alias(
        "node", "is_incoming"
    )
    nodes = materialize(
        edges.select(endpoints)
        .groupBy("node")
        .agg(
            count_if("is_incoming").alias("in_degree"),
            count_if(~col("is_incoming")).alias("out_degree"),
        )
    )
    transitions = edges.join(nodes, col("src") == col("node")).select(
        "node", "dst", "in_degree", (damping / col("out_degree")).alias("share")
    )
    # Filter up front: a later join would otherwise add this to a step's plan and prevent its reuse.
    transitions = materialize(transitions).filter(isnotnull("dst"))
    core_transitions = transitions.filter(col("in_degree") > 0)

    walk = nodes.select("node", lit(1.0).alias("mass"), lit(0).alias("steps"))
    walks = walk
    for batch_start in range(1, iterations + 1, _CHECKPOINT_INTERVAL):
        batch_walks = []
        for step in range(
            batch_start, min(batch_start + _CHECKPOINT_INTERVAL, iterations + 1)
        ):
            walk = (
                walk.join(transitions if step == 1 else core_transitions, "node")
                .groupBy(col("dst").alias("node"))
                .agg(F.sum(col("mass") * col("share")).alias("mass"))
            )
            batch_walks.append(walk.withColumn("steps", lit(step)))
        checkpoint = materialize(reduce(DataFrame.union, batch_walks))
        walks = walks.union(checkpoint)
        walk = checkpoint.filter(col("steps") == step)

    # Choose each iteration's teleport term so that its scores sum to 1.
    mass_by_step = dict(walks.groupBy("steps").sum("mass").collect())
    teleport_terms: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            teleport_terms[-k] * mass_by_step.get(k, 0.0)
            for k in range(1, len(teleport_terms) + 1)
        )
        teleport_terms.append((1 - propagated_mass) / mass_by_step.get(0, 1.0))
    weight = lit(teleport_terms[::-1])[col("steps")]
    scores = walks.groupBy("node").agg(F.sum(col("mass") * weight).alias("score"))
    return nodes.join(scores, "node")


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return `(src, dst, hops)` for every ordered pair of distinct nodes connected by a path.

    Runs a breadth-first search from all nodes at once, extending only the frontier (the pairs at
    the greatest distance so far). When the overhead is low, the frontier is extended by known
    multi-hop paths, so a long chain takes a logarithmic rather than linear number of iterations.
    """
    is_not_self_loop = col("src") != col("dst")
    edges = materialize(edges.select("src", "dst").filter(is_not_self_loop).distinct())
    known_paths = new_paths = edges.withColumn("hops", lit(1))
    pair_counts = Counter({1: edges.count()})
    distance = 1
    while pair_counts[distance]:
        stride = _choose_stride(pair_counts, distance)
        frontier = (
            new_paths.filter(col("hops") == distance).drop("hops").toDF("src", "via")
        )
        extensions = known_paths.filter(col("hops") <= stride).toDF(
            "via", "dst", "hops"
        )
        new_paths = materialize(
            salted_join(frontier, extensions, ["via"])
            .filter(is_not_self_loop)
            .groupBy("src", "dst")
            .agg((F.min("hops") + distance).alias("hops"))
            .join(known_paths, ["src", "dst"], "anti")
        )
        known_paths = known_paths.union(new_paths)
        pair_counts.update(dict(new_paths.groupBy("hops").count().collect()))
        distance += stride
    return known_paths


def _choose_stride(pair_counts: Counter, distance: int) -> int:
    """Return the largest stride costing at most `_MAX_STRIDE_OVERHEAD` single-edge steps per hop."""
    cumulative_counts = accumulate(pair_counts[hops] for hops in range(1, distance + 1))
    return max(
        hops
        for hops, num_paths in enumerate(cumulative_counts, start=1)
        if num_paths <= _MAX_STRIDE_OVERHEAD * hops * pair_counts[1]
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return `(node, component)`, choosing the smallest hash among a node and its neighbours."""

    def build_candidate(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(seed)).alias("priority"), col(endpoint).alias("node")
        )

    representative = F.min(least(build_candidate("src"), build_candidate("dst")))[
        "node"
    ]
    return edges.groupBy(col("src").alias("node")).agg(
        representative.alias("component")
    )
