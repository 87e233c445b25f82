"""Tests for incremental token counts against full re-encoding, using synthetic edits."""

from random import Random

import numpy as np
import pytest

from reviewmill.llm.segment_tree import TOKENS, SegmentTree
from reviewmill.llm.token_counts import apply_edits, count_tokens
from reviewmill.llm.tokenizing import tokenizer_path
from reviewmill.session import checkpoint_to_table
from tests.builders import make_df, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, reference_token_ids, generate_text
from tests.llm.test_tokenizing import FRAGMENTS, TOKENIZERS

EDITS_SCHEMA = "doc_id long, start long, end long, replacement string"


def edited(text, edits):
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits):
        start = min(max(start, cursor), len(text))
        parts += [text[cursor:start], replacement]
        cursor = min(max(end, start), len(text))
    return "".join(parts) + text[cursor:]


def test_segment_tree_finds_leaves_and_maintains_sums():
    tree = SegmentTree(SegmentTree.build(np.array([[2, 3, 1], [4, 4, 2], [1, 2, 5]])))
    assert [tree.find(offset) for offset in (-1, 2, 99)] == [
        (0, 0, 0, 3),
        (1, 2, 3, 7),
        (2, 6, 7, 9),
    ]
    tree.replace([(0, 1, np.array([[3, 3, 7]]))])
    assert (tree.find(3), tree.total(TOKENS)) == ((2, 3, 3, 5), 12)
    tree.replace([(2, 2, np.ones((6, 3), int))])
    assert (tree.find(8), tree.total(TOKENS)) == ((6, 8, 8, 9), 13)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_stay_exact_across_rounds_of_random_edits(spark, name):
    rng, path = Random(7), tokenizer_path(name)

    def make_random_text(fragment_limit):
        return "".join(
            rng.choices([*FRAGMENTS, *"    "], k=rng.randrange(fragment_limit))
        )

    def make_random_edits(text):
        starts = [rng.randint(-2, len(text) + 2) for _ in range(rng.randrange(5))]
        ends = [start + rng.choice([0, 1, 3, 40]) for start in starts]
        return [
            (*span, make_random_text(rng.choice([3, 30]))) for span in zip(starts, ends)
        ]

    texts = [*corpus.EDGE_CASE_TEXTS, *(make_random_text(90) for _ in range(1_000))]
    counts_df = count_tokens(
        corpus.with_conflicting_columns(make_documents_df(spark, texts)), path, 6
    )
    for _ in range(3):
        edits = [make_random_edits(text or "") for text in texts]
        edits_df = make_df(
            spark,
            EDITS_SCHEMA,
            [(i, *edit) for i, doc_edits in enumerate(edits) for edit in doc_edits],
        )
        counts_df = checkpoint_to_table(
            apply_edits(corpus.with_conflicting_columns(counts_df), edits_df, path, 6)
        )
        previous_counts = [len(reference_token_ids(text, name)) for text in texts]
        texts = [edited(text or "", doc_edits) for text, doc_edits in zip(texts, edits)]
        assert collect_sorted_rows(
            counts_df, "doc_id", "text", "n_tokens", "n_tokens_before"
        ) == [
            (i, text, len(reference_token_ids(text, name)), previous_counts[i])
            for i, text in enumerate(texts)
        ]


def test_small_edits_to_long_text_reencode_few_bytes(spark):
    text = generate_text(1, 50_000)
    edits = [(10, 14, "new"), (200_000, 200_000, " more words ")]
    counts_df = count_tokens(make_documents_df(spark, [text]), tokenizer_path())
    edits_df = make_df(spark, EDITS_SCHEMA, [(0, *edit) for edit in edits])
    result = (
        apply_edits(counts_df, edits_df, tokenizer_path()).drop("text", "tree").first()
    )
    assert result.n_tokens == len(reference_token_ids(edited(text, edits)))
    assert result.n_reencoded_bytes < 1_200


def test_apply_edits_handles_nulls_duplicates_and_invalid_ranges(spark):
    rows = [(1, "abc def"), (1, "abc def"), (None, "abc"), (2, None), (3, "xy")]
    edits = [(1, 0, 4, None), (1, 7, None, "!")]
    edits += [(1, None, 2, "no"), (None, 0, 1, "no"), (9, 0, 0, "")]
    edits += [(2, 5, 9, "a"), (2, 5, 9, "a"), (3, 1, 0, "-")]
    counts_df = count_tokens(
        make_df(spark, corpus.DOCUMENTS_SCHEMA, rows), tokenizer_path()
    )
    result_df = apply_edits(
        counts_df, make_df(spark, EDITS_SCHEMA, edits), tokenizer_path()
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_edits") == [
        (None, "abc", 0),
        (1, "def!", 2),
        (1, "def!", 2),
        (2, "aa", 2),
        (3, "x-y", 1),
    ]
    empty_df = count_tokens(make_documents_df(spark, []), tokenizer_path())
    assert apply_edits(
        empty_df, make_df(spark, EDITS_SCHEMA, []), tokenizer_path()
    ).isEmpty()
