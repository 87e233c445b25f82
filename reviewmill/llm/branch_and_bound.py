"""Task-local exact top-k inner product search, using branch and bound over a columnar layout.

Candidates are stored dimension by dimension. Scores are accumulated one block of dimensions at a
time, and the remaining contribution is bounded by the product of the two vectors' remaining norms.
Candidates that can no longer reach a query's k-th best score are pruned and the rest are compacted,
so later blocks process progressively fewer values (de Vries et al., SIGMOD 2002).
"""

import numpy as np

from reviewmill.llm.arrays import reduce_over_runs, find_run_starts

_DIMENSION_BLOCKS = 8
_QUERIES_PER_PASS = 64
_INITIAL_CHUNK_SIZE = 128
_MAX_CHUNK_SIZE = 2_048
# Below this fraction of unpruned pairs, a list of pairs is cheaper than a dense matrix.
_SPARSE_THRESHOLD = 0.03
_INT64_INFO = np.iinfo(np.int64)


class Columns:
    """Integer-valued vectors in columnar layout, with their L2 norms from each block onward."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, remaining: np.ndarray):
        self.ids = ids
        self.values = values
        self.remaining = remaining

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Columns":
        """Transpose row vectors into an array of shape (block, dimension, vector)."""
        padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % _DIMENSION_BLOCKS)))
        shape = _DIMENSION_BLOCKS, padded.shape[1] // _DIMENSION_BLOCKS, len(vectors)
        values = np.ascontiguousarray(padded.T).reshape(shape)
        return cls(
            ids, values, np.sqrt(np.cumsum((values**2).sum(axis=1)[::-1], axis=0))[::-1]
        )

    def __getitem__(self, index: slice | np.ndarray) -> "Columns":
        return Columns(
            self.ids[index], self.values[:, :, index], self.remaining[:, index]
        )


def top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query index, candidate id, score) for each query's top ``k``, excluding self-matches.

    Ties go to the smaller id. Scores are clamped to the int64 range.
    """
    # Process high-energy dimensions first to tighten the bounds early, and high-norm candidates
    # first to raise the pruning thresholds early.
    dim_order = np.argsort(-(queries**2).sum(axis=0) * (candidates**2).sum(axis=0))
    norm_order = np.lexsort((ids, -(candidates**2).sum(axis=1)))
    query_vectors = Columns.of(query_ids, queries[:, dim_order])
    candidate_vectors = Columns.of(
        ids[norm_order], candidates[norm_order][:, dim_order]
    )
    results = []
    for start in range(0, len(queries), _QUERIES_PER_PASS):
        query_indices, best_ids, scores = _search(
            query_vectors[start : start + _QUERIES_PER_PASS], candidate_vectors, k
        )
        results.append((query_indices + start, best_ids, scores))
    return tuple(np.concatenate(column) for column in zip(*results))


def prune_candidates(
    queries: Columns, chunk: Columns, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Find the pairs whose score meets the query's threshold.

    Return their query indices, candidate indices and scores, plus the number of blocks evaluated.
    """
    active = np.arange(len(chunk.ids))
    partial_scores = np.zeros((len(thresholds), len(chunk.ids)))
    block, num_evaluated = 0, 0
    while True:
        partial_scores += queries.values[block].T @ chunk.values[block][:, active]
        block = block + 1
        num_evaluated = num_evaluated + partial_scores.size
        if block == _DIMENSION_BLOCKS:
            keep_mask = partial_scores >= thresholds[:, None]
            break
        upper_bounds = np.outer(
            queries.remaining[block], chunk.remaining[block, active]
        )
        upper_bounds += partial_scores
        keep_mask = upper_bounds >= thresholds[:, None]
        if np.count_nonzero(keep_mask) <= _SPARSE_THRESHOLD * keep_mask.size:
            break
        if not (column_mask := keep_mask.any(axis=0)).all():
            active = active[column_mask]
            partial_scores = partial_scores.compress(column_mask, axis=1)

    pairs = np.flatnonzero(keep_mask)
    rows = pairs // len(active)
    columns = active[pairs % len(active)]
    scores = partial_scores.take(pairs)
    for block in range(block, _DIMENSION_BLOCKS):
        remaining_bounds = (
            queries.remaining[block, rows] * chunk.remaining[block, columns]
        )
        keep_mask = scores + remaining_bounds >= thresholds[rows]
        rows = rows[keep_mask]
        columns = columns[keep_mask]
        num_evaluated = num_evaluated + np.count_nonzero(keep_mask)
        products = queries.values[block][:, rows] * chunk.values[block][:, columns]
        scores = scores[keep_mask] + products.sum(axis=0)
    meets_threshold = scores >= thresholds[rows]
    return (
        rows[meets_threshold],
        columns[meets_threshold],
        scores[meets_threshold],
        num_evaluated,
    )


def _search(queries: Columns, candidates: Columns, k: int) -> np.ndarray:
    """Scan candidates in growing chunks, raising each query's threshold to its k-th best score."""
    best = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    kth_best = np.array([[_INT64_INFO.max], [_INT64_INFO.min]]).repeat(
        len(thresholds), axis=1
    )
    start, chunk_size = 0, _INITIAL_CHUNK_SIZE
    while start < len(candidates.ids):
        chunk = candidates[start : start + chunk_size]
        start = start + chunk_size
        chunk_size = min(2 * chunk_size, _MAX_CHUNK_SIZE)
        tolerance = 1e-9 * queries.remaining[0] * chunk.remaining[0].max()
        rows, columns, scores, _ = prune_candidates(
            queries, chunk, thresholds - tolerance
        )
        ids = chunk.ids[columns]
        scores = _compute_exact_scores(queries, chunk, rows, columns, scores)
        kth_ids, kth_scores = kth_best[:, rows]
        qualifies = (scores > kth_scores) | ((scores == kth_scores) & (ids <= kth_ids))
        qualifies &= ids != queries.ids[rows]
        best = np.hstack([best, np.stack([rows, ids, scores])[:, qualifies]])
        if best.size:
            best = best[:, np.lexsort((best[1], ~best[2], best[0]))]
            ranks = np.arange(best.shape[1])
            ranks -= reduce_over_runs(np.minimum, ranks, find_run_starts(best[0]))
            kth_entries = best[:, ranks == k - 1]
            best = best[:, ranks < k]
            kth_best[:, kth_entries[0]] = kth_entries[1:]
            thresholds[kth_entries[0]] = np.where(
                kth_entries[2] > _INT64_INFO.min, kth_entries[2], -np.inf
            )
    return best


def _compute_exact_scores(
    queries: Columns,
    chunk: Columns,
    rows: np.ndarray,
    columns: np.ndarray,
    scores: np.ndarray,
) -> np.ndarray:
    """Convert scores to int64, recomputing exactly the few that may exceed double precision."""
    needs_recompute = queries.remaining[0, rows] * chunk.remaining[0, columns] >= 2**52
    exact_scores = np.where(needs_recompute, 0, scores).astype(np.int64)
    for pair in np.flatnonzero(needs_recompute):
        query, candidate = (
            queries.values[:, :, rows[pair]],
            chunk.values[:, :, columns[pair]],
        )
        score = sum(int(a) * int(b) for a, b in zip(query.flat, candidate.flat))
        exact_scores[pair] = min(max(score, _INT64_INFO.min), _INT64_INFO.max)
    return exact_scores
