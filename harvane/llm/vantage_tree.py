"""Find all pairs of 64-bit fingerprints within a small Hamming distance using vantage-point trees.

Each node partitions its fingerprints by Hamming distance from a vantage point. By the triangle
inequality, two near-duplicate fingerprints are at nearly the same distance from it. The inner
branch overlaps the boundary by that margin, so no cross-branch comparisons are needed. The top
levels of a tree assign fingerprints to shards, and each shard's task builds the remaining levels.

The overlap compounds at every level, so it must be small. Two fingerprints within 3 bits are
within 1 bit on at least one 32-bit half, so one tree is built per half. For n fingerprints, the
cost grows as about n**1.25, compared with n**1.6 for a single tree over all 64 bits.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from harvane.llm.tasks import broadcast_model
from harvane.operators.keyed import repartition_for_parallelism

_FULL_MASK = np.uint64(2**64 - 1)
_HALF_MASKS = (np.uint64(2**32 - 1), np.uint64(2**64 - 2**32))

_SAMPLES_PER_SHARD = 64
_MAX_LEAF_ROWS = 256
_NUM_VANTAGE_CANDIDATES = 3

# A split is accepted only if it leaves at most this fraction of a node's pairwise comparisons.
_MAX_SPLIT_COST_RATIO = 0.9

Pairs = tuple[np.ndarray, np.ndarray]


class _Split(NamedTuple):
    """A node split on the bits in `mask`, where a matching pair differs by at most `reach` bits."""

    vantage: np.uint64
    mask: np.uint64
    reach: int
    radius: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return (
            points[distances <= self.radius + self.reach],
            points[distances > self.radius],
        )


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int = 3,
    spanning: bool = False,
    shard_rows: int = 8192,
    max_sample_size: int = 2**18,
) -> DataFrame:
    """Return `(src, dst)` for all pairs of `fingerprint` values within `max_distance` bits.

    The values must be distinct and non-null, and the input is read three times. With `spanning`,
    each shard returns only a spanning forest with the same connected components, so the output is
    linear in the size of a dense cluster. Those pairs may be more than `max_distance` bits apart.

    The top levels of the trees are fitted on at most `max_sample_size` fingerprints, targeting
    about `shard_rows` rows per shard. Sampling affects only load balancing, never the result.
    """
    fingerprints = fingerprints.select("fingerprint")
    sample_size = min(
        max_sample_size, fingerprints.count() * _SAMPLES_PER_SHARD // shard_rows
    )
    sample_df = fingerprints.orderBy(xxhash64("fingerprint")).limit(sample_size)
    sample = _concat_fingerprints(sample_df.toArrow()["fingerprint"].chunks)
    trees = broadcast_model(
        fingerprints.sparkSession,
        [_build_tree(sample, mask, max_distance) for mask in _HALF_MASKS],
    )

    def shard_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = _concat_fingerprints(batch["fingerprint"] for batch in batches)
        for tree_id, root in enumerate(trees.value):
            for shard_id, members in _assign_shards(root, points):
                yield pa.record_batch(
                    {
                        "tree": [tree_id],
                        "shard": [shard_id],
                        "members": [members.view(np.int64)],
                    }
                )

    def search_shard(shard: pa.Table) -> pa.Table:
        points = np.sort(
            _concat_fingerprints(chunk.flatten() for chunk in shard["members"].chunks)
        )
        pair_batches = _search_leaves(
            points, _HALF_MASKS[shard["tree"][0].as_py()], max_distance
        )
        src, dst = (
            _build_spanning_forest(points, pair_batches)
            if spanning
            else _deduplicate_pairs(pair_batches)
        )
        return pa.table({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    sharded_df = fingerprints.mapInArrow(
        shard_batches, "tree BIGINT, shard STRING, members ARRAY<BIGINT>"
    )
    shards = repartition_for_parallelism(sharded_df, ["tree", "shard"]).groupBy(
        "tree", "shard"
    )
    return shards.applyInArrow(search_shard, "src BIGINT, dst BIGINT").distinct()


def _concat_fingerprints(arrays: Iterable[pa.Array]) -> np.ndarray:
    chunks = [array.to_numpy() for array in arrays]
    return np.concatenate([np.empty(0, np.int64), *chunks]).view(np.uint64)


def _find_best_split(
    points: np.ndarray, half_mask: np.uint64, max_distance: int
) -> _Split | None:
    """Return the cheapest split on `half_mask`, falling back to all bits, or None if none helps."""
    for mask, overlap in ((half_mask, max_distance // 2), (_FULL_MASK, max_distance)):
        candidates = []
        for vantage in points[:: len(points) // _NUM_VANTAGE_CANDIDATES + 1]:
            distances = np.bitwise_count((points ^ vantage) & mask)
            cdf = np.bincount(distances, minlength=65 + overlap).cumsum() / len(points)
            cost = cdf[overlap:] ** 2 + (1 - cdf[:65]) ** 2
            candidates.append(
                (cost.min(), _Split(vantage, mask, overlap, int(cost.argmin())))
            )
        cost, split = min(candidates)
        if cost <= _MAX_SPLIT_COST_RATIO:
            return split
    return None


def _build_tree(
    sample: np.ndarray, half_mask: np.uint64, max_distance: int
) -> tuple | int:
    """Build a tree of `(split, inner, outer)` nodes. A leaf is its count of half-shard buckets."""
    if len(sample) > _SAMPLES_PER_SHARD and (
        split := _find_best_split(sample, half_mask, max_distance)
    ):
        return split, *(
            _build_tree(subset, half_mask, max_distance)
            for subset in split.sides(sample)
        )
    return max(2, 2 * len(sample) // _SAMPLES_PER_SHARD)


def _assign_shards(
    node: tuple | int, points: np.ndarray, path: str = ""
) -> Iterator[tuple]:
    """Yield `(shard_id, members)` for every non-empty shard under `node`."""
    if not len(points):
        return
    if isinstance(node, tuple):
        split, *children = node
        for direction, child, subset in zip("io", children, split.sides(points)):
            yield from _assign_shards(child, subset, path + direction)
        return
    # Hash points that no vantage point splits into buckets, and emit one shard per bucket pair.
    buckets = (points * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(
        node
    )
    for bucket_a, bucket_b in combinations(range(node), 2):
        if len(members := points[(buckets == bucket_a) | (buckets == bucket_b)]):
            yield f"{path}/{bucket_a}+{bucket_b}", members


def _search_leaves(
    points: np.ndarray, half_mask: np.uint64, max_distance: int
) -> Iterator[Pairs]:
    """Yield the matching pairs in each leaf, smaller fingerprint first. `points` must be sorted."""
    stack = [points]
    while stack:
        points = stack.pop()
        if len(points) > _MAX_LEAF_ROWS and (
            split := _find_best_split(points, half_mask, max_distance)
        ):
            stack += split.sides(points)
            continue
        for start in range(0, len(points), _MAX_LEAF_ROWS):
            remaining = points[start:]
            is_near = (
                np.bitwise_count(remaining[:_MAX_LEAF_ROWS, None] ^ remaining)
                <= max_distance
            )
            src_idx, dst_idx = np.divmod(np.flatnonzero(is_near), len(remaining))
            if (is_ordered := src_idx < dst_idx).any():
                yield remaining[src_idx[is_ordered]], remaining[dst_idx[is_ordered]]


def _deduplicate_pairs(pair_batches: Iterable[Pairs]) -> Pairs:
    src, dst = np.unique(
        np.hstack([np.empty((2, 0), np.uint64), *pair_batches]), axis=1
    )
    return src.copy(), dst.copy()


def _build_spanning_forest(points: np.ndarray, pair_batches: Iterable[Pairs]) -> Pairs:
    """Link each of the sorted `points` to the minimum of its component, using union-find."""
    parents = np.arange(len(points))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
            parents[nodes] = grandparents
        return grandparents

    for pairs in pair_batches:
        left, right = np.searchsorted(points, pairs)
        while len(left):
            left, right = find_roots(left), find_roots(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    roots = points[find_roots(np.arange(len(points)))]
    return roots[roots != points], points[roots != points]
