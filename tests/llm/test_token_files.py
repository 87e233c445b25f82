"""Tests for token files: lossless round trips, the on-disk format and task retries."""

import shutil
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest

from reviewmill.llm import queries
from reviewmill.llm.token_files import TokenShard, read_token_files, write_token_files
from reviewmill.llm.tokenizing import tokenizer_path
from tests.builders import make_df, collect_sorted_rows, settings
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    token_ids_to_bytes,
    reference_token_ids,
    generate_text,
)


def test_edge_case_and_long_texts_round_trip_in_id_order_across_shards(spark, tmp_path):
    output_dir = str(tmp_path / "token files %20")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *(generate_text(seed, 30) for seed in range(40)),
    ]
    documents_df = corpus.with_conflicting_columns(
        make_documents_df(spark, texts)
    ).repartition(3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        manifest_df = write_token_files(
            documents_df, output_dir, tokenizer_path(), 2, 3, shard_tokens=500
        )

    token_ids = [[*reference_token_ids(text), 2] for text in texts]
    starts = [0, *accumulate(map(len, token_ids))]
    expected = [
        (i, starts[i], len(tokens), token_ids_to_bytes(tokens))
        for i, tokens in enumerate(token_ids)
    ]
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == expected

    shards = collect_sorted_rows(manifest_df, "base", "shard", "id_bytes")
    assert len(shards) > 3
    memmaps = [
        np.memmap(f"{output_dir}/{name}.ids", "<u2", "r") for _, name, _ in shards
    ]
    assert np.concatenate(memmaps).tolist() == [
        token for tokens in token_ids for token in tokens
    ]
    offsets = [
        base + np.fromfile(f"{output_dir}/{name}.offsets", "<u8")
        for base, name, _ in shards
    ]
    assert sorted(set(np.concatenate(offsets).tolist())) == starts
    assert TokenShard(output_dir, *shards[0][1:]).ids(3, 4).tolist() == token_ids[3]


def test_writes_duplicate_and_null_doc_ids_and_widens_dtype_for_large_token_ids(
    spark, output
):
    rows = [(None, "b"), (5, "a"), (5, "a"), (-1, None)]
    write_token_files(
        make_df(spark, corpus.DOCUMENTS_SCHEMA, rows), output, tokenizer_path(), 70_000
    )
    a_bytes, b_bytes = (
        token_ids_to_bytes([*reference_token_ids(text), 70_000]) for text in "ab"
    )
    assert collect_sorted_rows(
        read_token_files(spark, output), "start", "doc_id", "ids"
    ) == [
        (0, -1, token_ids_to_bytes([70_000])),
        (1, 5, a_bytes),
        (3, 5, a_bytes),
        (5, None, b_bytes),
    ]


def test_ignores_orphaned_files_and_does_not_overwrite_committed_output(spark, output):
    documents_df = make_documents_df(spark, ["only"])
    write_token_files(documents_df, output, tokenizer_path(), 2)
    for path in [path for path in Path(output).iterdir() if path.is_file()]:
        shutil.copy(path, path.with_stem("lost"))
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, output, tokenizer_path(), 2)
    assert read_token_files(spark, output).count() == 1


def test_empty_input_writes_no_documents(spark, output):
    assert write_token_files(
        make_documents_df(spark, []), output, tokenizer_path(), 2
    ).isEmpty()
    assert read_token_files(spark, output).isEmpty()


def test_sample_corpus_index_matches_reference(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        corpus.read_rows(small_dir, "documents", "doc_id", "text")
    ):
        token_ids = [*reference_token_ids(text), 2]
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(token_ids_to_bytes(token_ids)))
        )
        start += len(token_ids)
    assert collect_sorted_rows(queries.token_file_index(spark, small_dir)) == expected
