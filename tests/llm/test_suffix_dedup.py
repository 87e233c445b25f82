"""Tests for substring deduplication against a reference that indexes every sliding window."""

from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from reviewmill.llm import queries
from reviewmill.llm.multikey import common_prefix_lengths, multikey_quicksort
from reviewmill.llm.suffix_dedup import cut_spans, remove_spans, find_repeated_spans
from tests.builders import make_df, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_documents_df, generate_text


def reference_suffix_dedup(rows, window_size=50):
    """Yield each document's ID, size in bytes, number of removed spans and remaining bytes."""
    texts = sorted((doc_id, (text or "").encode()) for doc_id, text in rows)
    first_doc_by_window = {}
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    text[start : start + window_size], doc_id
                )
                < doc_id
            ):
                removed_mask[start : start + window_size] = True
        span_count = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        yield doc_id, len(text), span_count, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def run_suffix_dedup(documents_df, *args):
    deduped_df = cut_spans(documents_df, find_repeated_spans(documents_df, *args))
    return collect_sorted_rows(deduped_df.withColumn("spans", F.size("spans")))


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(0, 300), st.integers(1, 27), st.floats(0, 0.6), st.integers(0, 99))
def test_multikey_quicksort_is_stable(count, width, mutation_rate, seed):
    rng = np.random.default_rng(seed)
    strings = rng.choice(
        [0, 7, 255],
        (count, width),
        p=[mutation_rate / 2, 1 - mutation_rate, mutation_rate / 2],
    )
    strings = strings.astype(np.uint8)
    order = multikey_quicksort(strings)
    assert order.tolist() == sorted(
        range(count), key=lambda row: strings[row].tobytes()
    )
    matches_previous = strings[order][1:] == strings[order][:-1]
    assert np.array_equal(
        common_prefix_lengths(strings[order])[1:],
        matches_previous.cumprod(axis=1).sum(axis=1),
    )


@pytest.mark.parametrize(
    ("window", "bucket_suffixes", "fan_out"),
    [
        (50, 150_000, 1_024),
        (50, 150, 1_024),
        (50, 150, 16),
        (50, 150, 4),
        (17, 1_500, 8),
    ],
)
def test_overlapping_and_frequent_passages_match_reference(
    spark, window, bucket_suffixes, fan_out
):
    rng, source = Random(10), generate_text(0, 400)

    def generate_fragment():
        start = rng.randrange(len(source))
        choices = [
            source[start : start + rng.randrange(30, 140)],
            source[:90],
            rng.choice(["a", "ab", "é ", "\x00", "spam and "]) * rng.randrange(70),
            generate_text(rng.randrange(10**9), rng.randrange(9)),
            "".join(rng.choices("01", weights=[30, 1], k=80)),
        ]
        return rng.choice(choices)

    texts = [
        "".join(generate_fragment() for _ in range(rng.randrange(6)))
        for _ in range(300)
    ]
    rows = list(
        zip(
            rng.sample(range(-(2**62), 2**62, 2**40), 309),
            texts + corpus.EDGE_CASE_TEXTS,
        )
    )
    documents_df = corpus.with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows)
    )
    assert run_suffix_dedup(documents_df, window, bucket_suffixes, fan_out) == sorted(
        reference_suffix_dedup(rows, window)
    )


def test_boundary_cases_and_long_text_match_reference(spark):
    letters = "".join(Random(11).choices("abcdefghij", k=200))
    long_text = generate_text(1, 60_000)
    rows = [
        (1, letters[:100]),
        (2, letters[100:] * 2),
        (3, letters[:49] + "!" + letters[60:140]),
        (4, "?" + letters[:50] + "?"),
        (5, long_text),
        (5, long_text),
        (5, letters[20:90]),
        (6, "start " + long_text[1_000:]),
    ]
    results = run_suffix_dedup(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert results == sorted(reference_suffix_dedup(rows))
    assert [span_count for _, _, span_count, _ in results] == [0, 0, 0, 1, 1, 0, 0, 1]


def test_remove_spans_preserves_character_boundaries_and_schema(spark):
    shared = "0123456789" * 6
    rows = [
        (None, shared),
        *enumerate([f"é{shared}é", f"a©{shared}èb", shared, None, ""], 1),
    ]
    documents_df = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    documents_df = corpus.with_conflicting_columns(documents_df)
    deduped_df = remove_spans(documents_df, find_repeated_spans(documents_df))
    assert deduped_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_chars") == [
        (None, shared, 60),
        (1, f"é{shared}é", 62),
        (2, "ab", 2),
        (4, None, None),
        (5, "", 0),
    ]


@pytest.mark.parametrize("texts", [[], [None, "short", "short"]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, texts):
    assert run_suffix_dedup(make_documents_df(spark, texts)) == list(
        reference_suffix_dedup(enumerate(texts))
    )


def test_sample_corpus_digests_match_reference(spark, small_dir):
    reference_rows = reference_suffix_dedup(
        corpus.read_rows(small_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(queries.repeated_passages(spark, small_dir)) == [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            span_count,
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, span_count, remaining_bytes in reference_rows
    ]
