"""Tests for balanced sampling (the cube method) and source mixing."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewmill.llm import cube, mixing, queries
from tests.builders import make_df, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS


def make_text(num_words):
    return " ".join(["w"] * num_words)


@pytest.mark.parametrize("spread", [0, 1.5])
def test_flight_phase_preserves_totals_and_landing_phase_approximates_them(spread):
    rng = np.random.default_rng(1)
    sizes = rng.lognormal(5, spread, 5_000).astype(int)
    ones = np.ones(5_000, int)
    inclusion_probs = rng.random(5_000)
    flight_probs = cube.fly(inclusion_probs, ones, sizes, rng)
    assert cube.is_undecided(flight_probs).sum() <= cube.LANDING_UNITS
    assert (flight_probs.sum(), flight_probs @ sizes) == pytest.approx(
        (inclusion_probs.sum(), inclusion_probs @ sizes)
    )

    selected = cube.land(flight_probs, ones, sizes, rng)
    assert set(selected) == {0, 1}
    assert abs(selected.sum() - inclusion_probs.sum()) <= 1
    assert abs((selected - inclusion_probs) @ sizes) <= np.median(sizes)


def test_flight_phase_is_unbiased():
    rng = np.random.default_rng(2)
    sizes = rng.lognormal(5, 1.5, 120).astype(int)
    inclusion_probs = rng.uniform(0.1, 0.9, 120)
    trials = [
        cube.fly(inclusion_probs, np.ones(120, int), sizes, rng) for _ in range(300)
    ]
    z_scores = (np.mean(trials, axis=0) - inclusion_probs) / np.sqrt(
        inclusion_probs * (1 - inclusion_probs) / 300
    )
    assert np.abs(z_scores).max() < 4.5


def test_excess_budget_of_capped_sources_is_redistributed_by_weight(spark):
    # Split 1,500 words by weights 3, 1, 2, 3. B is capped immediately, null after one redistribution.
    sizes = {"B": 100, "a": 300, "é": 340, None: 260}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    rows = [(doc_id, make_text(10), source) for doc_id, source in enumerate(sources)]
    plan_df = queries.plan_default_mix(make_df(spark, DOCUMENTS_SCHEMA, rows))
    targets = {"B": 200, None: 520, "a": 260, "é": 520}
    assert dict(collect_sorted_rows(plan_df, "source", "target")) == pytest.approx(
        targets
    )
    assert {
        s: 10 * n
        for s, n in collect_sorted_rows(plan_df.groupBy("source").sum("copies"))
    } == targets


def test_multi_block_source_is_balanced_regardless_of_partitioning(spark):
    sizes = np.random.default_rng(3).lognormal(3, 1, 900).astype(int).tolist()
    rows = [
        (n, make_text(size), "hot" if n % 9 else "cold") for n, size in enumerate(sizes)
    ]
    weight = mixing.named_weights({"hot": 5, "cold": 1})
    input_dfs = make_df(spark, DOCUMENTS_SCHEMA, rows), make_df(
        spark, DOCUMENTS_SCHEMA, rows[::-1]
    ).repartition(7)
    plan, shuffled_plan = (
        collect_sorted_rows(mixing.plan_mix(df, weight, block_units=60))
        for df in input_dfs
    )
    assert plan == shuffled_plan and len(plan) == 900

    for source in ("hot", "cold"):
        source_rows = np.array([row[3:] for row in plan if row[2] == source])
        size, _, source_size, target, copies = source_rows.T
        assert abs(copies @ size - target[0]) <= np.median(size)
        assert abs(copies.sum() - len(source_rows) * target[0] / source_size[0]) <= 1


def test_mix_handles_edge_case_rows_and_preserves_columns(spark):
    texts = [*EDGE_CASE_TEXTS, corpus.generate_text(1, 50_000)]
    rows = [(doc_id, text, "all") for doc_id, text in enumerate(texts)]
    rows += [rows[3], (3, "same id", "all"), (None, "no id", "all")]
    rows += [(50, "weightless", None), (51, None, "wordless")]
    documents_df = corpus.with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows)
    )
    plan_df = mixing.plan_mix(
        documents_df, mixing.named_weights({"all": 1, "wordless": 1}), 9
    )

    expected_counts = Counter(
        (row[0], len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or ""))) for row in rows
    )
    assert {
        row[:2]: row[2]
        for row in collect_sorted_rows(plan_df, "doc_id", "size", "n_rows")
    } == expected_counts
    mixed_df = mixing.apply_mix(documents_df, plan_df)
    assert mixed_df.columns == documents_df.columns
    assert Counter(
        collect_sorted_rows(mixed_df, "doc_id", "text", "source")
    ) == Counter(rows[:-2] * 2)


def test_empty_input_returns_empty_mix(spark):
    documents_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    assert mixing.apply_mix(
        documents_df, queries.plan_default_mix(documents_df)
    ).isEmpty()


def test_sample_corpus_mix_approximates_source_targets(spark, medium_dir):
    mix_rows = queries.source_mix(spark, medium_dir).collect()
    sampled_sizes = defaultdict(int)
    targets = {row.source: row.target for row in mix_rows}
    for row in mix_rows:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in mix_rows)
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
