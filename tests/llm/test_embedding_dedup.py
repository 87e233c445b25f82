"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from reviewmill.llm.embedding_dedup import IndexOptions, find_embedding_duplicates
from reviewmill.llm.quantizer import ProductQuantizer
from reviewmill.llm.vectors import l2_normalize
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_similar_vectors(rng, vectors, cosine):
    """Rotate each unit vector in a random direction to reach the given cosine similarity."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalize(orthogonal)


def reference_clusters(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, row.sum(), component_ids[n], component_ids[n] == n)
        for n, row in enumerate(adjacency)
    ]


def make_embeddings_df(spark, vectors, labels):
    return make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
    )


def test_distance_error_is_bounded_by_quantization_error():
    vectors = l2_normalize(np.random.default_rng(12).normal(size=(1_500, 32)))
    quantizer = ProductQuantizer.fit(vectors, cells=4, subspaces=8)
    cells, codes, errors = quantizer.encode(vectors)
    approx_distances = np.sqrt(quantizer.distances(vectors[:50], 1, codes[cells == 1]))
    exact_distances = np.linalg.norm(vectors[cells == 1, None] - vectors[:50], axis=2)
    assert (
        np.abs(approx_distances - exact_distances) <= errors[cells == 1, None] + 1e-4
    ).all()
    assert codes.shape == (1_500, 8) and errors.mean() < 0.4


@pytest.mark.parametrize("sample_rows", [40, 10_000])
def test_exhaustive_probing_is_exact_for_skewed_cluster_across_tiles(
    spark, sample_rows
):
    rng = np.random.default_rng(13)
    base = l2_normalize(rng.normal(size=(300, 20))).astype(float)
    near_threshold = make_similar_vectors(rng, base, rng.uniform(0.97, 0.99, (300, 1)))
    hot_cluster = make_similar_vectors(
        rng, base[[0] * 300], rng.uniform(0.975, 1, (300, 1))
    )
    vectors = rng.permutation(
        np.vstack([base, 3 * near_threshold, hot_cluster, base[[0] * 40], base[:9]])
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    options = IndexOptions(
        sample_rows, cell_rows=80, probe_deviations=math.inf, tile_rows=150
    )
    clusters_df = find_embedding_duplicates(
        make_embeddings_df(spark, vectors, labels), options=options
    )
    assert collect_sorted_rows(clusters_df) == reference_clusters(vectors, labels)


def test_default_probing_has_high_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(14)
    base = l2_normalize(rng.normal(size=(5_000, 64))).astype(float)
    vectors = np.vstack([base, make_similar_vectors(rng, base, np.float64(0.9801))])
    clusters = collect_sorted_rows(
        find_embedding_duplicates(
            make_embeddings_df(spark, vectors, np.zeros(10_000, int))
        )
    )
    assert all(component_id in (n, n - 5_000) for n, _, component_id, _ in clusters)
    assert sum(degree for _, degree, _, _ in clusters) / 10_000 >= 0.99


def test_clusters_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    rows += [(22, [1.0, 1.0, 0.0], 1), (23, [1.0, 1.0], 2)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (31, [1e200, 1e200], 1),
        (30, [1e-200, 1e-200], 1),
        *[(32, [1.0, 1.0], 1)] * 2,
    ]
    clusters_df = find_embedding_duplicates(
        with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    )
    duplicates = [(30, 3, 30, True), (31, 3, 30, False), *[(32, 3, 30, False)] * 2]
    assert sorted(collect_sorted_rows(clusters_df), key=repr) == sorted(
        singletons + duplicates, key=repr
    )


@pytest.mark.parametrize("rows", [[], [(1, [2.0], 1)]])
def test_handles_empty_and_single_row_input(spark, rows):
    clusters_df = find_embedding_duplicates(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    assert collect_sorted_rows(clusters_df) == [(1, 0, 1, True)] * len(rows)
