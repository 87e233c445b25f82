"""Tests for top-k search against a brute-force reference implementation."""

import math

import numpy as np
import pytest

from reviewmill.llm.branch_and_bound import Columns, prune_candidates, top_k
from reviewmill.llm.search import search_top_k
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def reference_top_k(queries, candidates, k):
    def quantize_valid_rows(rows):
        return [
            (vec_id, tuple(math.floor(64 * x) for x in vector))
            for vec_id, vector in rows
            if None not in (vec_id, vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    def score(left, right):
        return min(max(sum(a * b for a, b in zip(left, right)), -(2**63)), 2**63 - 1)

    valid_candidates = quantize_valid_rows(candidates)
    results = []
    for query_id, query in set(quantize_valid_rows(queries)):
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in valid_candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(("width", "spread"), [(64, 8), (3, 1), (20, 0.3)])
def test_branch_and_bound_is_exact_with_many_ties(width, spread):
    rng = np.random.default_rng(15)
    vectors = np.floor(rng.normal(0.5, spread, (6_000, width)))
    ids = rng.permutation(6_000)
    query_indices, neighbour_ids, scores = top_k(
        ids[:70], vectors[:70], ids, vectors, 20
    )
    for query_idx in range(70):
        all_scores = vectors @ vectors[query_idx]
        top_indices = [
            i for i in np.lexsort((ids, -all_scores))[:21] if i != query_idx
        ][:20]
        assert (
            neighbour_ids[query_indices == query_idx].tolist()
            == ids[top_indices].tolist()
        )
        assert (
            scores[query_indices == query_idx].tolist()
            == all_scores[top_indices].tolist()
        )


def test_pruning_skips_most_blocks_when_leading_dimensions_dominate():
    scales = 99 * 0.9 ** np.arange(64)
    vectors = np.floor(np.random.default_rng(16).normal(size=(2_000, 64)) * scales)
    candidates = Columns.of(np.arange(2_000), vectors)
    all_scores = vectors[:30] @ vectors.T
    thresholds = np.sort(all_scores, axis=1)[:, -10]
    rows, columns, _, blocks_computed = prune_candidates(
        candidates[:30], candidates, thresholds - 0.5
    )
    assert np.array_equal(
        (rows, columns), np.nonzero(all_scores >= thresholds[:, None])
    )
    assert blocks_computed < 0.3 * all_scores.size * len(candidates.values)


@pytest.mark.parametrize(("k", "block_values"), [(5, 300), (500, 1 << 21)])
def test_edge_case_vectors_match_reference_across_block_sizes(spark, k, block_values):
    rows = list(enumerate(np.random.default_rng(17).normal(0, 0.02, (200, 9)).tolist()))
    edge_cases = [
        None,
        [],
        [0.0],
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e7, 3.3],
        [-1e30],
        [1e30] * 12,
    ]
    rows += [*enumerate(edge_cases, 200), (None, [1.0]), rows[0], (0, [0.5])]
    query_rows = [*rows[:200:7], *rows[200:]]
    input_dfs = (
        with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, data))
        for data in (query_rows, rows)
    )
    result_df = search_top_k(*input_dfs, k, block_values=block_values)
    assert collect_sorted_rows(result_df) == reference_top_k(query_rows, rows, k)


def test_returns_empty_without_queries_or_other_candidates(spark):
    single_row_df = make_df(spark, EMBEDDINGS_SCHEMA, [(1, [1.0])])
    empty_df = make_df(spark, EMBEDDINGS_SCHEMA, [])
    for input_dfs in (
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, empty_df),
    ):
        assert search_top_k(*input_dfs, 3).isEmpty()
