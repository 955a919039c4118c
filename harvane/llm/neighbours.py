"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each half of a vector is quantised with its own codebook, and the pair of centroids is the vector's
*cell*. A query probes cells in order of increasing distance until it has enough candidates, which
are then reranked exactly (Babenko and Lempitsky, "The inverted multi-index", 2012). Consecutive
cells form equally sized *shards*, and a query is routed only to the shards that contain its cells.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from harvane.llm.tasks import broadcast_model
from harvane.operators.keyed import (
    top_n_by_key,
    latest_by_key,
    repartition_for_parallelism,
)
from harvane.sources.scratch import materialize

TARGET_ROWS_PER_CELL = 32
MAX_CENTROIDS = 1024

_SEARCH_RESULT_SCHEMA = "query_id BIGINT, vec_id BIGINT, cell BIGINT, score DOUBLE"

# K-means stops once an iteration reduces the quantisation error by less than this fraction.
_CONVERGENCE_TOLERANCE = 2e-3


@dataclass(frozen=True)
class MultiIndex:
    """An index with two codebooks, cell sizes and `(vec_id, embedding, cell, shard)` entries."""

    codebooks: np.ndarray
    cell_sizes: np.ndarray
    shard_rows: int
    entries: DataFrame


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96
) -> DataFrame:
    """Return each query's approximate top `k` neighbours as `(query_id, rank, vec_id, score)`.

    Both inputs must have `vec_id` and `embedding` columns. `score` is the exact inner product in
    double precision, ties are broken by the smaller id, and a query never matches its own id. If
    there are fewer than `k` other vectors, all are returned. The number of candidates is tuned to
    reach the target `recall` by `estimate_candidates_for_recall`.

    Rows with a null id are ignored, as are null vectors, zero vectors and vectors with a null or
    non-finite component. Duplicate ids are deduplicated by keeping the greatest vector in sort
    order. Shorter vectors are zero-padded.
    """
    index = build_index(vectors)
    queries = materialize(get_valid_vectors(queries))
    return search(
        index, queries, k, estimate_candidates_for_recall(index, queries, k, recall)
    )


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `(vec_id, embedding)` for finite, non-zero vectors, one per non-null id."""
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    df = df.filter(isnotnull("vec_id") & is_finite & is_nonzero)
    return latest_by_key(df, ["vec_id"], ["embedding"])


def build_index(
    vectors: DataFrame, max_sample: int = 16_384, shard_rows: int = 8192
) -> MultiIndex:
    """Index all valid vectors, training the codebooks on a sample of at most `max_sample`.

    A cell may span several shards, so each task holds at most about `shard_rows` entries.
    """
    vectors = materialize(get_valid_vectors(vectors))
    n_vectors, max_dim = vectors.agg(count("*"), F.max(size("embedding"))).first()
    dim = 2 * math.ceil((max_dim or 1) / 2)
    n_centroids = min(
        MAX_CENTROIDS, max_sample, math.isqrt(n_vectors // TARGET_ROWS_PER_CELL) + 1
    )
    sample = _to_matrix(_sample_vectors(vectors, max_sample)["embedding"], dim)
    codebooks = np.stack(
        [
            _train_codebook(subvectors, n_centroids)
            for subvectors in np.hsplit(sample, 2)
        ]
    )

    @arrow_udf("BIGINT")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        first_codes, second_codes = map(
            _assign_to_centroids, np.hsplit(_to_matrix(embeddings, dim), 2), codebooks
        )
        return pa.array(first_codes * n_centroids + second_codes)

    entries = materialize(vectors.withColumn("cell", assign_cell("embedding")))
    cell_sizes = np.zeros(n_centroids**2, np.int64)
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    cell_offsets = np.cumsum(cell_sizes) - cell_sizes
    shard_rows = n_vectors // (n_vectors // shard_rows + 1) + 1

    @arrow_udf("BIGINT")
    def assign_shard(cells: pa.Array, id_hashes: pa.Array) -> pa.Array:
        cells = cells.to_numpy()
        return pa.array(
            (cell_offsets[cells] + id_hashes.to_numpy() % cell_sizes[cells])
            // shard_rows
        )

    entries = entries.withColumn("shard", assign_shard("cell", xxhash64("vec_id")))
    return MultiIndex(codebooks, cell_sizes, shard_rows, entries)


def estimate_candidates_for_recall(
    index: MultiIndex, queries: DataFrame, k: int, recall: float, max_sample: int = 128
) -> int:
    """Estimate the number of candidates per query needed to reach the target `recall` at `k`.

    Ground truth comes from a brute-force scan of the index for at most `max_sample` of the
    `queries`, which must already be valid.
    """
    query_sample = _sample_vectors(queries, max_sample)
    dim = 2 * index.codebooks.shape[2]

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(query_sample, pa.table(batch), dim, k).to_batches()

    ground_truth_cells = defaultdict(list)
    for row in _get_top_k(
        index.entries.drop("shard").mapInArrow(scan_partition, _SEARCH_RESULT_SCHEMA), k
    ).collect():
        ground_truth_cells[row.query_id].append(row.cell)
    required_candidates = []
    cell_sizes = index.cell_sizes
    for query_id, query in zip(
        query_sample["vec_id"].to_pylist(), _to_matrix(query_sample["embedding"], dim)
    ):
        distances = np.add.outer(
            *_compute_centroid_distances(index.codebooks, query)
        ).ravel()
        for cell in ground_truth_cells[query_id]:
            required_candidates.append(
                cell_sizes[distances <= distances[cell]].sum() - cell_sizes[cell] + 1
            )
    return int(np.quantile(required_candidates or [0], recall, method="higher"))


def search(
    index: MultiIndex, queries: DataFrame, k: int, min_candidates: int
) -> DataFrame:
    """Return the top `k` matches for each of the `queries`, which must already be valid.

    Each query probes whole cells until it has at least `min_candidates` entries to rerank.
    """
    shard_rows = index.shard_rows
    dim = 2 * index.codebooks.shape[2]
    index_broadcast = broadcast_model(
        queries.sparkSession, (index.codebooks, index.cell_sizes)
    )

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks, cell_sizes = index_broadcast.value
        cell_offsets = [0, *np.cumsum(cell_sizes).tolist()]
        for batch in batches:
            for row, query in enumerate(_to_matrix(batch["embedding"], dim)):
                cells_by_shard = defaultdict(list)
                n_candidates = 0
                for cell in iter_cells_by_distance(
                    *_compute_centroid_distances(codebooks, query)
                ):
                    start = cell_offsets[cell]
                    end = cell_offsets[cell + 1]
                    if start < end:
                        for shard in range(
                            start // shard_rows, (end - 1) // shard_rows + 1
                        ):
                            cells_by_shard[shard].append(cell)
                    if (n_candidates := n_candidates + end - start) >= max(
                        min_candidates, k + 1
                    ):
                        break
                yield (
                    batch.take(np.full(len(cells_by_shard), row))
                    .append_column("shard", pa.array(cells_by_shard.keys(), pa.int64()))
                    .append_column(
                        "cells", pa.array(cells_by_shard.values(), pa.list_(pa.int32()))
                    )
                )

    vector_type = queries.schema["embedding"].dataType.simpleString()
    probe_schema = (
        f"vec_id BIGINT, embedding {vector_type}, shard BIGINT, cells ARRAY<INT>"
    )
    probes = materialize(
        repartition_for_parallelism(queries, ["vec_id"]).mapInArrow(
            route_queries, probe_schema
        )
    )

    # Salt hot shards to limit skew: split their queries into blocks and replicate the shard per block.
    n_blocks = ceil(count("*") / shard_rows).alias("blocks")
    blocks_per_shard = materialize(probes.groupBy("shard").agg(n_blocks))
    group_keys = ["shard", "block"]

    def salt_and_repartition(df: DataFrame, salt) -> DataFrame:
        block_counts = blocks_per_shard.toDF("wanted", "blocks")
        joined = df.join(block_counts, col("shard") == col("wanted"), "left")
        return repartition_for_parallelism(
            joined.withColumn("block", salt).drop("wanted", "blocks"), group_keys
        )

    salted_probes = salt_and_repartition(probes, pmod(xxhash64("vec_id"), "blocks"))
    replicated_entries = salt_and_repartition(
        index.entries, explode(sequence(lit(0), col("blocks") - 1))
    )
    cogrouped = salted_probes.groupBy(*group_keys).cogroup(
        replicated_entries.groupBy(*group_keys)
    )
    matches = cogrouped.applyInArrow(
        lambda query_block, entries: _rerank(query_block, entries, dim, k),
        _SEARCH_RESULT_SCHEMA,
    )
    return _get_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def iter_cells_by_distance(
    row_distances: np.ndarray, column_distances: np.ndarray
) -> Iterator[int]:
    """Yield all cells by increasing sum of centroid distances, keeping only the frontier in a heap."""
    rows = np.argsort(row_distances).tolist()
    columns = np.argsort(column_distances).tolist()
    row_distances = row_distances[rows].tolist()
    column_distances = column_distances[columns].tolist()
    frontier = [(row_distances[0] + column_distances[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] * len(columns) + columns[column]
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(
                frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
            )
        if column + 1 < len(columns):
            heapq.heappush(
                frontier,
                (row_distances[row] + column_distances[column + 1], row, column + 1),
            )


def _compute_centroid_distances(codebooks: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the distance (negative inner product) from each half of `query` to its centroids."""
    return -np.einsum("hcd,hd->hc", codebooks, query.reshape(2, -1))


def _rerank(queries: pa.Table, entries: pa.Table, dim: int, k: int) -> pa.Table:
    """Return each query's exact top `k` entries, limited to its `cells` if that column exists."""
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["embedding"], dim)
    tolerance = 4 * dim * np.finfo(float).eps * np.abs(vectors).max(initial=0)
    query_ids = queries["vec_id"].to_numpy()
    matches = [(query_ids[:0], ids[:0], cells[:0], np.empty(0))]
    for row, query in enumerate(_to_matrix(queries["embedding"], dim)):
        is_candidate = ids != query_ids[row]
        if "cells" in queries.column_names:
            is_candidate &= np.isin(
                cells, queries["cells"][row].values.to_numpy(), kind="table"
            )
        indices = np.flatnonzero(is_candidate)
        if len(indices) > k:
            approx_scores = vectors[indices] @ query
            indices = indices[
                approx_scores
                >= np.partition(approx_scores, -k)[-k] - tolerance * np.abs(query).sum()
            ]
        # Sum left to right so identical vectors get identical scores, which BLAS does not guarantee.
        scores = np.cumsum(vectors[indices] * query, axis=1)[:, -1]
        top_k = np.lexsort((ids[indices], -scores))[:k]
        matches.append(
            (
                np.full(len(top_k), query_ids[row]),
                ids[indices[top_k]],
                cells[indices[top_k]],
                scores[top_k],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*matches))),
        ["query_id", "vec_id", "cell", "score"],
    )


def _get_top_k(matches: DataFrame, k: int) -> DataFrame:
    return top_n_by_key(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def _sample_vectors(vectors: DataFrame, sample_size: int) -> pa.Table:
    return vectors.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padding or truncating each row to `dim`.

    Truncation does not affect scores, because indexed vectors are zero beyond `dim`.
    """
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :dim]


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) / 2 - points @ centroids.T).argmin(axis=1)


def _train_codebook(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run k-means, initialised from the first `n_centroids` of the already shuffled `points`."""
    centroids = np.resize(points, (n_centroids, points.shape[1]))
    error = np.inf
    while True:
        assignments = _assign_to_centroids(points, centroids)
        for cluster in np.unique(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
        previous_error = error
        error = ((points - centroids[assignments]) ** 2).sum()
        if not error < previous_error * (1 - _CONVERGENCE_TOLERANCE):
            return centroids
