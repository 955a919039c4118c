"""Tests for multi-index nearest neighbour search, checked against brute-force inner products."""

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from harvane.llm import neighbours, queries
from harvane.llm.corpus import read_corpus


def make_embeddings(spark, rows):
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(pa.float64()))
    table = pa.table({"vec_id": ids, "embedding": vectors, "cell": ids, "score": ids})
    return spark.createDataFrame(table).coalesce(2)


def test_each_cell_is_yielded_once_in_summed_distance_order():
    first_distances, second_distances = np.random.default_rng(0).normal(size=(2, 9))
    expected_order = np.argsort(np.add.outer(first_distances, second_distances).ravel())
    assert (
        list(neighbours.iter_cells_by_distance(first_distances, second_distances))
        == expected_order.tolist()
    )


def test_recall_across_shards_with_one_third_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 16))[rng.integers(30, size=3000)]
    matrix += 0.4 * rng.normal(size=matrix.shape)
    matrix[1::3] = matrix[1]
    vectors_df = make_embeddings(spark, list(enumerate(matrix.tolist())))
    queries_df = neighbours.get_valid_vectors(vectors_df.filter("vec_id % 20 = 0"))
    index = neighbours.build_index(vectors_df, shard_rows=100)
    n_candidates = neighbours.estimate_candidates_for_recall(
        index, queries_df, 20, 0.96, max_sample=50
    )
    actual = neighbours.search(index, queries_df, 20, n_candidates).collect()

    scores = np.round(matrix[::20] @ matrix.T, 9)
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :20]
    assert len(actual) == 150 * 20 and n_candidates < len(matrix) / 2
    assert np.mean([row.vec_id in top_k[row.query_id // 20] for row in actual]) >= 0.9
    exact_scores = [scores[row.query_id // 20, row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(exact_scores)


def compute_recall(spark, data_dir):
    """Return recall@20 of the nearest neighbour search over all queries in a corpus."""
    table = (
        neighbours.get_valid_vectors(read_corpus(spark, data_dir, "embeddings"))
        .toArrow()
        .sort_by("vec_id")
    )
    ids = table["vec_id"].to_numpy()
    matrix = np.array(table["embedding"].to_pylist())
    expected = set()
    for row in np.flatnonzero(ids % 20 == 0):
        scores = np.round(matrix @ matrix[row], 9)
        scores[row] = -np.inf
        candidates = np.flatnonzero(scores >= np.partition(scores, -20)[-20])
        top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:20]]
        expected |= {(ids[row], vec_id) for vec_id in ids[top_k]}
    actual = queries.embedding_neighbours(spark, data_dir).collect()
    assert len(actual) == len(expected)
    return len(expected & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected
    )


def test_recall_on_sample_corpus(spark, sample_dir):
    assert compute_recall(spark, str(Path(sample_dir).with_name("sf0.1"))) >= 0.9


def test_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1, 2, 3]),
        (5, [1, 0, 1]),
        (4, [0, 2]),
        (4, [0, 2]),
        (3, [-1, 0, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 1],
        [math.nan, 1, 1],
        [1, -math.inf, 1],
    ]
    rows = [*valid_rows, (None, [9, 9, 9]), *zip(range(20, 200, 20), invalid_vectors)]
    vectors_df = make_embeddings(spark, rows)
    neighbours_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 4, 4.0),
        (0, 2, 5, 4.0),
        (0, 3, 3, -1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    vectors_df = make_embeddings(spark, [])
    assert neighbours.find_nearest_neighbours(vectors_df, vectors_df).collect() == []
