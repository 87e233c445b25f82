"""Tests for bin packing, optimality certificates, and the document-to-sequence round trip."""

import zlib
from collections import defaultdict
from itertools import accumulate, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmill.llm import packing, queries
from reviewmill.llm.bins import best_fit_decreasing, lower_bound
from reviewmill.llm.tokenizing import tokenizer_path
from tests.builders import make_df, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import DOCUMENTS_SCHEMA, token_ids_to_bytes, reference_token_ids


def optimal_bin_count(lengths, capacity):
    def count_next_fit_bins(permutation):
        num_bins, remaining = 0, 0
        for length in permutation:
            num_bins, remaining = (
                (num_bins, remaining - length)
                if length <= remaining
                else (num_bins + 1, capacity - length)
            )
        return num_bins

    return min(map(count_next_fit_bins, set(permutations(lengths))))


def count_gapless_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        offsets, lengths = zip(*chunks)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(text), 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), token_ids_to_bytes(chunk)


@settings(max_examples=300, deadline=None, database=None)
@given(st.data(), st.integers(1, 30))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=6))
    )
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    assert sorted(
        np.bincount(best_fit_decreasing(lengths, capacity), lengths)
    ) == sorted(bin_loads)
    assert lengths.sum() / capacity <= lower_bound(lengths, capacity)
    assert (
        lower_bound(lengths, capacity)
        <= optimal_bin_count(lengths.tolist(), capacity)
        <= len(bin_loads)
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.full(30, 34), 100) == 15
    assert lower_bound(np.array([70] * 10 + [40] * 10), 100) == 15


def test_repacking_across_partitions_reduces_sequence_count(spark):
    lengths = np.random.default_rng(4).integers(200, 480, 1_200)
    chunks_df = make_df(
        spark, "length long, offset string", [(int(n), "clash") for n in lengths]
    )
    result = packing.pack_pieces(chunks_df, 1_000, part_pieces=80)
    final_count = count_gapless_sequences(result.pieces, 1_000)

    assert [n for (n,) in collect_sorted_rows(result.pieces, "length")] == sorted(
        lengths
    )
    certificates = result.certificates.collect()
    assert all(row.lower_bound <= row.n_sequences for row in certificates)
    initial_count = sum(row.n_sequences for row in certificates if row.exchange == 0)
    assert (
        final_count
        == initial_count - sum(row.saved for row in certificates)
        < initial_count
    )


def test_provably_optimal_partitions_are_not_repacked(spark):
    result = packing.pack_pieces(
        make_df(spark, "length long", [(60,)] * 50), 100, part_pieces=10
    )
    assert {row.exchange for row in result.certificates.collect()} == {0}
    assert count_gapless_sequences(result.pieces, 100) == 50


def test_edge_case_documents_round_trip_through_sequences(spark):
    exact_fit_text = " ".join(["a"] * 63)
    rows = [
        *enumerate(
            [
                *corpus.EDGE_CASE_TEXTS,
                exact_fit_text,
                exact_fit_text + " a",
                corpus.generate_text(1, 9_000),
            ]
        )
    ]
    rows += [rows[4], (None, "no id")]
    documents_df = corpus.with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows)
    )
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(documents_df, tokenizer_path(), 0, 64), 64
    ).pieces
    count_gapless_sequences(packed_df, 64)

    sequences = dict(
        collect_sorted_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    unpacked_chunks = [
        (*chunk_key, length, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for *chunk_key, length, _, sequence_id, offset in collect_sorted_rows(packed_df)
    ]
    assert sorted(unpacked_chunks, key=repr) == sorted(
        reference_chunks(rows, 64), key=repr
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    empty_df = queries.tokenize_with_defaults(make_df(spark, DOCUMENTS_SCHEMA, []))
    assert packing.pack_pieces(empty_df, 8).pieces.isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            make_df(spark, "length long", [(9,), (0,), (None,), (8,)]), 8
        )


def test_sample_corpus_packing_is_near_optimal(spark, small_dir):
    rows = corpus.read_rows(small_dir, "documents", "doc_id", "text")
    expected = sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(rows, 2048)
    )
    packed_df = queries.packed_pieces(spark, small_dir)
    assert [row[:5] for row in collect_sorted_rows(packed_df)] == expected
    assert (
        count_gapless_sequences(packed_df, 2048)
        <= sum(row[3] for row in expected) / 2048 + 2
    )
