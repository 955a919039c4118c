"""Exact top-k dot product search over sparse vectors, using a block-max inverted index."""

from collections.abc import Sequence

import numpy as np

# Term ids in ascending order, and their positive weights.
SparseVector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Inverted index whose posting lists are split into *runs*, one per block of consecutive vectors.

    Each run stores its maximum weight. These give an upper bound on the score of any vector in a
    block, so a search can prune blocks that cannot affect the top k. (Ding and Suel,
    "Faster top-k document retrieval using block-max indexes", 2011.)
    """

    def __init__(
        self, vectors: Sequence[SparseVector], n_terms: int, block_size: int = 32
    ):
        terms = np.concatenate([np.empty(0, int), *(terms for terms, _ in vectors)])
        weights = np.concatenate([np.empty(0), *(weights for _, weights in vectors)])
        lengths = np.array([len(terms) for terms, _ in vectors], dtype=int)
        term_order = np.argsort(terms, kind="stable")
        self._owners = np.repeat(np.arange(len(vectors)), lengths)[term_order]
        self._weights = weights[term_order]

        self._n_blocks = len(vectors) // block_size + 1
        run_keys = terms[term_order] * self._n_blocks + self._owners // block_size
        run_keys, run_starts = np.unique(run_keys, return_index=True)
        self._run_starts = np.append(run_starts, len(terms))
        self._run_blocks = run_keys % self._n_blocks
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._first_runs = np.searchsorted(
            run_keys // self._n_blocks, np.arange(n_terms + 1)
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and scores of the top `k` vectors sharing a query term; lowest index wins ties."""
        terms, weights = query
        runs, term_indices = _expand_group_ranges(self._first_runs, terms)
        blocks = self._run_blocks[runs]
        query_weights = weights[term_indices]
        upper_bounds = np.bincount(
            blocks, query_weights * self._run_maxima[runs], self._n_blocks
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, int)
        scores = np.empty(0)
        batch_size = k
        while len(pending_blocks):
            block_mask = np.zeros(self._n_blocks, bool)
            block_mask[pending_blocks[:batch_size]] = True
            run_mask = block_mask[blocks]
            postings, run_indices = _expand_group_ranges(
                self._run_starts, runs[run_mask]
            )
            candidate_ids, inverse = np.unique(
                self._owners[postings], return_inverse=True
            )
            candidate_scores = np.bincount(
                inverse, query_weights[run_mask][run_indices] * self._weights[postings]
            )

            top_ids = np.append(top_ids, candidate_ids)
            scores = np.append(scores, candidate_scores)
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
            batch_size *= 4
        return top_ids, scores


def _expand_group_ranges(
    offsets: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all positions in `offsets[g]:offsets[g + 1]` per group, and each one's index in `groups`."""
    lengths = offsets[groups + 1] - offsets[groups]
    group_indices = np.repeat(np.arange(len(groups)), lengths)
    return (
        np.arange(len(group_indices))
        + (offsets[groups + 1] - np.cumsum(lengths))[group_indices],
        group_indices,
    )
