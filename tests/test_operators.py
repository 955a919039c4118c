"""Test the generic operators against brute-force reference implementations."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, combinations, groupby
from math import ceil, prod
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, nullif

from harvane.operators import graph, keyed, timeline, trailing
from harvane.operators.clustering import with_cluster
from harvane.operators.itemsets import find_frequent_itemsets
from harvane.operators.percentiles import exact_percentiles
from harvane.operators.regression import (
    fit_binned_logistic_regression,
    fit_least_squares,
)
from harvane.operators.similarity import find_similar_sets
from harvane.operators.trailing import with_trailing_summary
from tests.builders import make_df, utc
from tests.comparison import assert_same_result, collect_sorted_rows
from tests.harness import physical_plan, session_settings

EVENT_SCHEMA = "key STRING, at TIMESTAMP, no INT, value INT"
EVENT_TIMELINE = timeline.Timeline(["key"], "at", ["no"])


@pytest.fixture(scope="module")
def events():
    """Return sorted events around the Unix epoch, with one hot key and two sparse keys."""
    rng = Random(3)
    return sorted(
        (
            rng.choice(["hot"] * 12 + ["a", "b"]),
            utc("1969-12-31 12:00") + timedelta(minutes=10 * rng.randrange(200)),
            event_id,
            rng.choice([0, 0, 0, 0, 0, 0, 0, 1, -4000, 9000]),
        )
        for event_id in range(900)
    )


def group_by_key(events):
    return [list(rows) for _, rows in groupby(events, key=lambda row: row[0])]


@pytest.mark.parametrize("block_seconds", [1, 3600, 10**6, None])
def test_previous_and_next_rows(spark, events, block_seconds):
    event_timeline = replace(EVENT_TIMELINE, block_seconds=block_seconds)
    df = timeline.with_previous(
        make_df(spark, EVENT_SCHEMA, events), event_timeline, ["no"]
    )
    df = timeline.with_next(df, event_timeline, ["no"])
    expected = []
    for event_ids in ([row[2] for row in group] for group in group_by_key(events)):
        expected += zip(event_ids, [None, *event_ids], [*event_ids[1:], None])
    assert sorted(df.select("no", "previous.no", "next.no").collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("direction", [1, -1])
@pytest.mark.parametrize(
    ("operator", "step"),
    [(timeline.with_running_sum, None), (timeline.with_running_max, max)],
)
def test_running_aggregates(spark, events, operator, step, direction):
    event_timeline = EVENT_TIMELINE if direction == 1 else EVENT_TIMELINE.reversed()
    df = operator(
        make_df(spark, EVENT_SCHEMA, events), event_timeline, "value", "so_far"
    )
    expected = []
    for group in group_by_key(events[::direction]):
        expected += zip(
            (row[2] for row in group), accumulate((row[3] for row in group), step)
        )
    assert collect_sorted_rows(df.select("no", "so_far")) == sorted(expected)


@pytest.mark.parametrize(
    "operator", [timeline.with_running_sum, timeline.with_running_max]
)
def test_timeline_without_blocks_gives_same_result_in_one_shuffle(
    spark, events, operator
):
    rows_with_nulls = [
        (None, utc("1970-01-01"), 900, 5),
        ("a", None, 901, 7),
        ("c", None, 902, None),
    ]
    df = make_df(spark, EVENT_SCHEMA, events + rows_with_nulls)
    result_df = operator(
        df, replace(EVENT_TIMELINE, block_seconds=None), "value", "so_far"
    )
    assert physical_plan(result_df).count("Exchange") == 1
    assert_same_result(result_df, operator(df, EVENT_TIMELINE, "value", "so_far"))


@pytest.mark.parametrize("marked", [(0,), (9000,), ()])
def test_sessionize_within_and_across_hours(spark, events, marked):
    df = make_df(spark, EVENT_SCHEMA, events).withColumn(
        "mark", col("value").isin(*marked)
    )
    sessions_df = timeline.sessionize(
        df,
        EVENT_TIMELINE,
        lambda a, b: a["mark"] != b["mark"],
        ["mark"],
        {"total": (F.sum, "value")},
    )
    sessions = [
        list(rows)
        for _, rows in groupby(events, key=lambda row: (row[0], row[3] in marked))
    ]
    expected = [
        (rows[0][2], rows[-1][2], len(rows), sum(row[3] for row in rows))
        for rows in sessions
    ]
    assert collect_sorted_rows(
        sessions_df.select("first.no", "last.no", "length", "total")
    ) == sorted(expected)


@pytest.mark.parametrize("hours", [1, 2, 24])
def test_trailing_summary(spark, events, hours):
    df = make_df(spark, EVENT_SCHEMA, events)
    df = with_trailing_summary(df, ["key"], "at", "value", hours, "w")
    expected = []
    for key, ts, event_id, _ in events:
        window = [
            v
            for k, t, _, v in events
            if k == key and ts - timedelta(hours=hours) < t <= ts
        ]
        expected.append((event_id, len(window), sum(window), max(window)))
    assert collect_sorted_rows(df.select("no", "w.*")) == sorted(expected)


@pytest.mark.parametrize("hours", [1, 5, 24])
@pytest.mark.parametrize("max_block_rows", [0, 12, 10_000])
def test_trailing_summary_edge_cases_with_all_some_or_no_hot_keys(
    spark, monkeypatch, hours, max_block_rows
):
    monkeypatch.setattr(trailing, "MAX_BLOCK_ROWS", max_block_rows)
    rng, duration = Random(8), timedelta(hours=hours)
    boundaries = [utc("1970-01-01") + duration * i / 2 for i in range(-20, 20)]
    rows = [
        (
            rng.choice(["hot"] * 8 + ["a", None]),
            rng.choice(boundaries) + timedelta(microseconds=rng.choice([-1, 0, 1])),
            event_id,
            rng.choice([None, rng.randrange(-50, 9000)]),
        )
        for event_id in range(500)
    ]
    rows += rows[:20]
    expected = []
    for key, ts, event_id, _ in rows:
        window = [
            v
            for k, t, _, v in rows
            if k == key and ts - duration < t <= ts and v is not None
        ]
        if key is not None or hours == 1:
            expected.append(
                (event_id, len(window), sum(window), max(window, default=None))
            )
    if hours > 1:
        rows += [("hot", None, 500, 1), ("a", None, 501, 1)]
    rows = make_df(spark, EVENT_SCHEMA, rows)
    rows = with_trailing_summary(rows, ["key"], "at", "value", hours, "w")
    assert collect_sorted_rows(rows.select("no", "w.*")) == sorted(expected)


def test_percentiles_with_negative_duplicate_and_null_values(spark):
    rng = Random(4)
    groups = {
        n: [rng.randrange(-30, 30) * 256 for _ in range(n)] for n in (1, 2, 100, 701)
    }
    rows = [(n, value) for n, values in groups.items() for value in [*values, None]] + [
        (0, None)
    ]
    percentiles = {f"p{percent}": percent for percent in (1, 7, 50, 99, 100)}
    result_df = exact_percentiles(
        make_df(spark, "k INT, v INT", rows), ["k"], "v", percentiles, "n"
    )
    assert collect_sorted_rows(result_df) == [
        (
            n,
            n,
            *(
                sorted(values)[ceil(Fraction(n * p, 100)) - 1]
                for p in percentiles.values()
            ),
        )
        for n, values in groups.items()
    ]


def test_salted_join_matches_plain_join(spark):
    left_df = make_df(
        spark, "k INT, a INT", [(min(i % 7, 3), i % 90) for i in range(100)]
    )
    right_df = make_df(spark, "k INT, b INT", [(i % 6 or None, i) for i in range(40)])
    assert collect_sorted_rows(
        keyed.salted_join(left_df, right_df, ["k"], 16)
    ) == collect_sorted_rows(left_df.join(right_df, "k"))


@pytest.mark.parametrize(
    "tile_rows", [100, 10_000], ids=["crowded keys", "no crowded key"]
)
def test_salted_join_shuffles_each_side_once(spark, tile_rows):
    join_key = nullif(col("id") % 10, lit(0))
    left_df = spark.range(5000).select(
        join_key.alias("k"), (col("id") % 4000).alias("a")
    )
    right_df = spark.range(5000).select(
        nullif("id", lit(1)).alias("k"), col("id").alias("b")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined_df = keyed.salted_join(left_df, right_df, ["k"], tile_rows)
        assert physical_plan(joined_df).count("Exchange hashpartitioning") == 2
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            left_df.join(right_df, "k")
        )


def random_edges(num_nodes, num_edges):
    """Return random edges, including self-loops, duplicates, a long chain and a hub node."""
    rng = Random(5)
    edges = [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]
    chain = [(1000 + i, 1001 + i) for i in range(150)]
    return edges + edges[:5] + chain + [(2000 + i, 0) for i in range(40)] + [(9, 9)]


def shortest_distances(source, edges):
    distances, frontier = {source: 0}, {source}
    while frontier:
        hops = max(distances.values()) + 1
        frontier = {
            dst for src, dst in edges if src in frontier and dst not in distances
        }
        distances |= dict.fromkeys(frontier, hops)
    return distances


def test_connected_components(spark):
    edges = random_edges(200, 110)
    components_df = graph.connected_components(
        make_df(spark, "src INT, dst INT", edges)
    )
    components = components_df.groupBy("component").agg(collect_list("node")).collect()
    undirected_edges = edges + [edge[::-1] for edge in edges]
    expected = {
        tuple(sorted(shortest_distances(src, undirected_edges)))
        for src, dst in edges
        if src != dst
    }
    assert sorted(tuple(sorted(nodes)) for _, nodes in components) == sorted(expected)


@pytest.mark.parametrize(("nodes", "edges"), [(60, 260), (200, 1400)])
def test_shortest_hops_in_sparse_and_dense_graphs(spark, nodes, edges):
    edges = random_edges(nodes, edges)
    assert collect_sorted_rows(
        graph.shortest_hops(make_df(spark, "src INT, dst INT", edges))
    ) == sorted(
        (source, target, hops)
        for source in {src for src, _ in edges}
        for target, hops in shortest_distances(source, edges).items()
        if hops
    )


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank_matches_power_iteration(spark, iterations):
    edges = random_edges(30, 50)
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.array(
        [[(src, dst) in edges for dst in nodes] for src in nodes], dtype=float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * (scores / adjacency.sum(axis=1)) @ adjacency
    ranks_df = graph.page_rank(make_df(spark, "src INT, dst INT", edges), iterations)
    assert dict(ranks_df.select("node", "score").collect()) == pytest.approx(
        dict(zip(nodes, scores))
    )


@pytest.fixture(scope="module")
def baskets():
    """Return baskets sampled from a few templates, with shared items and exact duplicates."""
    rng = Random(6)
    templates = [rng.sample(range(3, 60), size) for size in (1, 4, 7, 10, 20)]
    sampled_baskets = [
        {0, 1, rng.randrange(200)}
        | {item for item in rng.choice(templates) if rng.random() < 0.85}
        for _ in range(120)
    ]
    boundary_baskets = [
        set(range(300, 307)),
        set(range(300, 310)),
        set(range(300, 311)),
    ]
    return dict(
        enumerate(sampled_baskets + boundary_baskets + [{0, 1, 2}] * 25 + [{777}])
    )


def make_basket_items(spark, baskets):
    rows = [(owner, item) for owner, items in baskets.items() for item in items]
    return make_df(spark, "owner INT, item INT", rows + rows[:50])


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(7, 10), Fraction(1)])
def test_similar_sets_include_all_pairs_meeting_jaccard_threshold(
    spark, baskets, threshold
):
    assert collect_sorted_rows(
        find_similar_sets(make_basket_items(spark, baskets), threshold)
    ) == [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(baskets.items(), 2)
        if len(x & y) >= threshold * len(x | y)
    ]


def test_frequent_itemsets(spark, baskets):
    counts = Counter(
        subset
        for items in baskets.values()
        for size in (1, 2, 3)
        for subset in combinations(sorted(items), size)
    )
    supports = {
        subset: n / len(baskets)
        for subset, n in counts.items()
        if n * 10 >= len(baskets)
    }
    lifts = {
        s: support / prod(supports[(item,)] for item in s)
        for s, support in supports.items()
    }
    itemsets = find_frequent_itemsets(
        make_basket_items(spark, baskets), 3, 3, Fraction(1, 10)
    ).collect()
    assert {tuple(row["items"]): row.support for row in itemsets} == supports
    assert {tuple(row["items"]): row.lift for row in itemsets} == pytest.approx(lifts)


def test_least_squares_is_exact_and_detects_rank_deficiency(spark):
    rows = [(1, x, 3 * x + 1, 7 - 2 * x) for x in (10**12, 10**12 + 1, 10**12 + 5)]
    rows = make_df(spark, "one INT, x BIGINT, same BIGINT, y BIGINT", rows)
    assert fit_least_squares(rows, ["one", "x"], "y") == ({"one": 7, "x": -2}, 3)
    assert fit_least_squares(rows, ["one", "x", "same"], "y") == (None, 3)
    assert fit_least_squares(rows.limit(0), ["one"], "y") == (None, 0)


def test_logistic_regression_learns_positive_rate_per_bin(spark):
    rates = {None: 0.5, -1.0: 0.1, 0.0: 0.8, 5.0: 0.0}
    rows = [(x, i < 2000 * rate) for x, rate in rates.items() for i in range(2000)]
    rows = make_df(spark, "x DOUBLE, label BOOLEAN", rows + [(5.0, None)] * 500)
    probability = fit_binned_logistic_regression(rows, {"x": (0, 1)}, "label")
    predicted_rates = dict(rows.select("x", probability).distinct().collect())
    assert predicted_rates == pytest.approx(rates, abs=0.01)


@pytest.mark.parametrize(
    ("values", "clusters"),
    [([0.5] * 3, 1), ([-1.0, 1.0], 2), ([0.0, 0.01, 0.02, 0.03, 9.0], 4)],
)
def test_k_means_uses_as_many_clusters_as_distinct_points_allow(
    spark, values, clusters
):
    rows = with_cluster(
        make_df(spark, "x DOUBLE", zip(values)), ["x"], 4, "cluster"
    ).collect()
    assert {row.cluster for row in rows} == set(range(1, clusters + 1))
