"""Tests for quality ranking. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from reviewmill.llm import quality, queries
from reviewmill.llm.arrays import to_bytes_and_offsets
from reviewmill.llm.quality_features import FEATURES, extract_features
from tests.builders import make_df, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed, num_words=80):
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


TEXTS = [
    make_low_quality_text(n) if n % 4 == 0 else generate_text(n, 40 + n)
    for n in range(80)
]
LABEL_ROWS = [(n, int(n % 4 > 0)) for n in range(40)]


def features_of(texts):
    return extract_features(*to_bytes_and_offsets(pa.array(texts, pa.string())))[0]


def test_weights_are_recovered_from_noisy_preferences():
    rng = np.random.default_rng(6)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(40_000, 3))
    prefers_first = rng.random(40_000) < 1 / (1 + np.exp(-feature_diffs @ true_weights))
    preference_diffs = np.where(prefers_first[:, None], feature_diffs, -feature_diffs)
    assert quality.fit_weights(preference_diffs, ridge=1e-6) == pytest.approx(
        true_weights, abs=0.06
    )


def test_features_are_computed_independently_per_text():
    per_text_features = np.vstack([features_of([text]) for text in EDGE_CASE_TEXTS])
    assert (
        np.array_equal(features_of(EDGE_CASE_TEXTS), per_text_features)
        and np.isfinite(per_text_features).all()
    )
    features = dict(
        zip(FEATURES, features_of(["Go go go go\n| 7\n| 7"])[0], strict=True)
    )
    assert features["echoed_words"] == features["top_word"] == 3 / 10
    assert (features["repeated_triples"], features["repeated_lines"]) == (1 / 10, 1 / 5)
    assert (features["words_without_letters"], features["bars"]) == (4 / 10, 2 / 31)


def test_handles_edge_case_documents_and_labels(spark):
    text_with_bad_suffix = (
        generate_text(900, 5_000) + " " + make_low_quality_text(901, 50_000)
    )
    edge_case_rows = [
        (100, None),
        (101, " \n"),
        (102, text_with_bad_suffix),
        (103, generate_text(902, 50_000)),
    ]
    duplicate_id_rows = [
        (None, TEXTS[1]),
        (None, TEXTS[0]),
        (41, TEXTS[41]),
        (42, TEXTS[0]),
    ]
    rows = [*enumerate(TEXTS), *edge_case_rows, *duplicate_id_rows]
    documents_df = corpus.with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows)
    )
    unusable_labels = [
        (None, 0),
        (999, 0),
        (50, None),
        (51, 7),
        (53, 0),
        (53, 1),
        (100, 1),
        LABEL_ROWS[0],
    ]
    scores_df = quality.score_quality(
        documents_df, make_df(spark, LABELS_SCHEMA, LABEL_ROWS + unusable_labels)
    )

    assert scores_df.count() == len(rows)
    assert collect_sorted_rows(scores_df.filter("doc_id IN (100, 101)"), "score") == [
        (0.0,),
        (0.0,),
    ]
    filtered_df = quality.drop_rejected(documents_df, scores_df)
    assert filtered_df.columns == documents_df.columns
    expected_ids = sorted([41, 103, *(n for n in range(80) if n % 4)])
    assert [doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")] == [
        None,
        *expected_ids,
    ]


def test_reject_share_sets_threshold_at_corpus_quantile(spark):
    documents_df = make_documents_df(spark, TEXTS)
    labels_df = make_df(spark, LABELS_SCHEMA, LABEL_ROWS)
    small_sample_options = quality.TrainingOptions(sample_rows=5, pairs=50)
    scores_df = quality.score_quality(
        documents_df, labels_df, reject_share=0.1, training=small_sample_options
    )
    ranked = collect_sorted_rows(scores_df, "score", "predicted")
    assert [predicted for _, predicted in ranked] == [
        int(s >= ranked[8][0]) for s, _ in ranked
    ]


def test_duplicate_texts_do_not_skew_training_sample(spark):
    duplicates = [(doc_id, TEXTS[doc_id % 2]) for doc_id in range(100, 500)]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        LABEL_ROWS + [(doc_id, doc_id % 2) for doc_id, _ in duplicates],
    )

    def score_with_extra_rows(extra_rows):
        documents_df = make_df(
            spark, DOCUMENTS_SCHEMA, [*enumerate(TEXTS), *extra_rows]
        )
        scores_df = quality.score_quality(
            documents_df, labels_df, training=quality.TrainingOptions(30, 2_000)
        )
        return collect_sorted_rows(scores_df.filter("doc_id < 100"))

    assert score_with_extra_rows(duplicates) == score_with_extra_rows([])


def test_accepts_nonblank_texts_without_preferences_and_handles_empty_input(spark):
    labels_df = make_df(spark, LABELS_SCHEMA, [(0, 1)])
    scores_df = quality.score_quality(
        make_documents_df(spark, ["a", "!!!", None]), labels_df
    )
    assert collect_sorted_rows(scores_df, "doc_id", "predicted") == [
        (0, 1),
        (1, 1),
        (2, 0),
    ]
    assert quality.score_quality(
        make_documents_df(spark, []), labels_df.limit(0)
    ).isEmpty()


def test_held_out_predictions_are_accurate_without_label_leakage(spark, medium_dir):
    true_labels = dict(corpus.read_rows(medium_dir, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    for label in (0, 1):
        predictions = [
            s.predicted
            for s in scores
            if s.held_out and true_labels.get(s.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0

    documents_df, labels_df = (
        queries.read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    rescored_df = queries.score_with_defaults(
        documents_df, labels_df.withColumn("quality", flipped_label)
    )
    assert collect_sorted_rows(rescored_df, "doc_id", "score") == sorted(
        (row.doc_id, row.score) for row in scores
    )
