"""Top-k scan of one vector list with adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, the first d of D coordinates hold about d/D of a squared distance. A
candidate is read a block of columns at a time, and is pruned as soon as its partial distance
rejects the hypothesis that it is as near as the query's k-th best. An inner product of at least s
is a squared distance of at most 2 - 2s / (|q| |x|) between the unit vectors, for any norms.
"""

from typing import NamedTuple

import numpy as np

from threadlens.llm.arrays import run_offsets, expand_segments

_FIRST_SLAB, _WIDEST_SLAB = 64, 256
_PAIR_BATCH_SIZE = 8192
# Above this fraction of all pairs, one matrix product is faster than gathering columns.
_DENSITY_THRESHOLD = 0.1
_ROUNDING_TOLERANCE = 1e-5


class Vectors(NamedTuple):
    """A batch of vectors stored as ids, norms and rotated unit vectors."""

    ids: np.ndarray
    norms: np.ndarray
    rotated: np.ndarray

    def part(self, rows: slice | np.ndarray) -> "Vectors":
        """Return the vectors selected by ``rows``."""
        return Vectors(*(field[rows] for field in self))


class Matches(NamedTuple):
    """Query row indices, candidate ids and their inner products."""

    query: np.ndarray = np.zeros(0, np.int64)
    vec_id: np.ndarray = np.zeros(0, np.int64)
    score: np.ndarray = np.zeros(0)

    def merged(self, other: "Matches", k: int) -> tuple["Matches", np.ndarray]:
        """Return the combined top ``k`` per query and their ranks, breaking ties by smaller id."""
        query, vec_id, score = map(np.concatenate, zip(self, other))
        order = np.lexsort([vec_id, -score, query])
        _, rank = expand_segments(np.diff(run_offsets(query[order])))
        top_k = order[rank < k]
        return Matches(query[top_k], vec_id[top_k], score[top_k]), rank[rank < k]


def scan_top_k(
    queries: Vectors,
    min_scores: np.ndarray,
    candidates: Vectors,
    k: int,
    block_dims: int,
    margin: float,
) -> Matches:
    """Return each query's top ``k`` matches that meet its minimum score, excluding self-matches.

    Candidates are scanned in batches, and the thresholds rise to the k-th best score after each.
    """
    top_k, min_scores = Matches(), min_scores.copy()
    start = 0
    batch_size = _FIRST_SLAB if np.isneginf(min_scores).any() else _WIDEST_SLAB
    while start < len(candidates.ids):
        batch = candidates.part(slice(start, start + batch_size))
        min_cosines = (min_scores / queries.norms)[:, None] / batch.norms
        query, row = prune_pairs(
            queries.rotated, batch.rotated, min_cosines, block_dims, margin
        )
        cosine = pair_inner_products(queries.rotated, batch.rotated, query, row)
        score = cosine * queries.norms[query] * batch.norms[row]
        is_match = (score >= min_scores[query]) & (queries.ids[query] != batch.ids[row])
        top_k, rank = top_k.merged(
            Matches(query[is_match], batch.ids[row[is_match]], score[is_match]), k
        )
        min_scores[top_k.query[rank == k - 1]] = top_k.score[rank == k - 1]
        start = start + batch_size
        batch_size = min(2 * batch_size, _WIDEST_SLAB)
    return top_k


def prune_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    min_scores: np.ndarray,
    block_dims: int,
    margin: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate row indices that pass the distance test after every block.

    ``min_scores`` holds the minimum inner product, either per query or per pair.
    """
    num_dims = queries.shape[1]
    num_pairs = len(queries) * len(candidates)
    sq_norm_sums = _squared_norms(queries)[:, None] + _squared_norms(candidates)
    max_distances = (
        sq_norm_sums * (1 + _ROUNDING_TOLERANCE)
        - 2 * min_scores.reshape(len(queries), -1)
    ).ravel()
    pairs = np.arange(num_pairs)
    distances = np.zeros(num_pairs)
    for start in range(0, num_dims, block_dims):
        end = min(start + block_dims, num_dims)
        left = queries[:, start:end]
        right = candidates[:, start:end]
        if len(pairs) > _DENSITY_THRESHOLD * num_pairs:
            block_distances = (
                _squared_norms(left)[:, None]
                + _squared_norms(right)
                - (2 * left) @ right.T
            )
            distances += block_distances.ravel()[pairs]
        else:
            query, row = np.divmod(pairs, len(candidates))
            distances += _squared_norms(left[query] - right[row])
        fraction = min(end / num_dims * (1 + margin / end**0.5) ** 2, 1)
        keep_idx = np.flatnonzero(~(distances > fraction * max_distances))
        pairs = pairs[keep_idx]
        distances = distances[keep_idx]
        max_distances = max_distances[keep_idx]
    return np.divmod(pairs, len(candidates))


def pair_inner_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products of row pairs in a fixed summation order, so equal vectors tie."""
    products = np.empty(len(left_rows))
    for start in range(0, len(products), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        terms = np.multiply(left[left_rows[batch]], right[right_rows[batch]], order="C")
        products[batch] = terms.sum(axis=1)
    return products


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
