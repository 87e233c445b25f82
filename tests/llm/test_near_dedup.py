"""Tests for SetSketch, connected components, and near-duplicate detection against brute force."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from reviewmill.llm import setsketch
from reviewmill.llm.components import label_components
from reviewmill.llm.near_dedup import (
    SimilarityOptions,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    reference_connected_components,
    generate_text,
)


def sketches_of(sets, registers=128):
    offsets = np.cumsum([0, *map(len, sets)])
    return setsketch.build_sketches(
        np.concatenate(sets).astype(np.uint64), offsets, registers
    )


def reference_clusters(texts):
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }

    shingle_sets = list(enumerate(map(extract_shingles, texts)))
    pairs = combinations(shingle_sets, 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 4 * len(a & b) >= 3 * len(a | b)
    ]
    component_ids = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingles), component_ids[n], component_ids[n] == n)
        for n, shingles in shingle_sets
    ]


def make_near_duplicate_texts():
    """Generate copies of varying similarity, a transitive chain, and unrelated texts sharing a passage."""
    rng = Random(8)
    original = generate_text(0, 150).split()
    passage = generate_text(1, 60)

    def mutate_words(words, num_changes):
        positions = set(rng.sample(range(len(words)), num_changes))
        return " ".join(
            f"x{rng.random()}" if n in positions else w for n, w in enumerate(words)
        )

    copies = [
        mutate_words(original, num_changes)
        for num_changes in [0, 0, *[*range(1, 8)] * 10]
    ]
    chain = [
        " ".join(generate_text(2, 900).split()[start : start + 100])
        for start in range(0, 800, 11)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(100 + n, rng.randrange(3, 60))}" for n in range(150)
    ]
    shared_prefix_variants = [
        mutate_words(text.split(), 2) for text in shared_prefix_texts[::5]
    ]
    texts = [*copies, *chain, *shared_prefix_texts, *shared_prefix_variants]
    return rng.sample(texts, len(texts))


def test_sketches_merge_and_estimate_similarity():
    left = np.arange(0, 900)
    right = np.arange(300, 1_000)
    sets = [left, right, np.arange(1_000), left[:1], left[:0]]
    a, b, union, singleton, empty = sketches_of(sets, registers=2_048)
    assert np.array_equal(setsketch.merge_sketches(a, b), union)
    assert (
        np.array_equal(setsketch.merge_sketches(a, singleton), a)
        and singleton.all()
        and not empty.any()
    )

    estimate = setsketch.JointEstimate(
        a[None], b[None], np.array([900]), np.array([700])
    )
    assert estimate.similarity() == pytest.approx(0.6, abs=0.03)
    grid = np.linspace(0.01, 0.77, 761)
    grid_mle = grid[estimate.log_likelihood(grid).argmax()]
    assert grid_mle == pytest.approx(estimate.similarity(), abs=2e-3)


@pytest.mark.parametrize(
    ("own", "shared", "other"), [(0, 3, 1), (1, 6, 1), (50, 300, 50), (0, 9, 0)]
)
def test_likelihood_filter_accepts_similar_sets_and_rejects_disjoint_sets(
    own, shared, other
):
    starts = np.arange(2_000) * 1_000
    left = sketches_of([np.arange(start, start + own + shared) for start in starts])
    right = sketches_of(
        [np.arange(start + own, start + own + shared + other) for start in starts]
    )
    sizes = np.full(2_000, own + shared), np.full(2_000, shared + other)
    assert setsketch.JointEstimate(left, right, *sizes).may_reach(0.75).all()
    assert not setsketch.JointEstimate(left, right[::-1], *sizes).may_reach(0.75).any()


@pytest.mark.parametrize("links_per_task", [10, 1_000])
def test_component_id_is_smallest_node_id(spark, links_per_task):
    rng = Random(9)
    path = rng.sample(range(-30, 30), 60)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(40, 90), 90 + n % 9) for n in range(20)),
    ]
    labels_df = label_components(
        make_df(spark, "a long, b long", edges), links_per_task
    )
    assert dict(collect_sorted_rows(labels_df)) == reference_connected_components(
        {n for edge in edges for n in edge}, edges
    )


@pytest.mark.parametrize("crowd", [2, 16])
def test_clusters_match_brute_force_reference(spark, crowd):
    long_text = generate_text(3, 60_000)
    boundary_texts = [
        "a b c d e f g",
        "A b c d e f g H",
        "a b c d e f g h i j",
        "É b",
        "é b",
        "é\tB ",
    ]
    texts = [*make_near_duplicate_texts(), *corpus.EDGE_CASE_TEXTS, "", *boundary_texts]
    expected = reference_clusters(texts)
    expected += [
        (len(texts) + n, size, len(texts) + component_id, is_canonical)
        for n, size, component_id, is_canonical in reference_clusters(
            [long_text, long_text[:200_000], long_text[20_000:]]
        )
    ]
    documents_df = make_documents_df(
        spark, [*texts, long_text, long_text[:200_000], long_text[20_000:]]
    )
    assert (
        collect_sorted_rows(
            find_near_duplicates(documents_df, SimilarityOptions(crowd=crowd))
        )
        == expected
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(4, 90)
    other_text = generate_text(5, 90)
    rows = [
        (1, text),
        (1, text),
        (2, text + " end"),
        (2, other_text),
        (3, other_text),
        (None, text),
    ]
    rows += [(4, None), (5, None), (6, generate_text(6, 9))]
    documents_df = corpus.with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows)
    )
    clusters_df = find_near_duplicates(documents_df)
    component_ids = [
        component_id
        for _, component_id in collect_sorted_rows(
            clusters_df, "doc_id", "component_id"
        )
    ]
    assert component_ids == [None, *[1] * 5, 4, 5, 6]
    deduplicated_df = drop_near_duplicates(documents_df, clusters_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (4,),
        (5,),
        (6,),
    ]


def test_empty_input_returns_no_rows(spark):
    documents_df = make_documents_df(spark, [])
    assert drop_near_duplicates(
        documents_df, find_near_duplicates(documents_df)
    ).isEmpty()
