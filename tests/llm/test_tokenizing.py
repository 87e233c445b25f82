"""Tests that cached, chunked encoding produces the same token IDs as encoding the full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from reviewmill.llm import tokenizing
from reviewmill.llm.arrays import to_bytes_and_offsets
from reviewmill.llm.tokenizing import Encoder, load_encoder, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, generate_text

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
UNICODE_SPACES = "\x85\xa0     　"
FRAGMENTS = [
    *"aZ .,\n\t\r'!7é́Σ한\x1c",
    *UNICODE_SPACES,
    "'s",
    "  ",
    "the",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def encode(encoder, texts):
    token_ids, offsets = encoder.encode(
        *to_bytes_and_offsets(pa.array(texts, pa.string()))
    )
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TRICKY_TEXTS | st.text(max_size=20), max_size=6))
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    encoder = load_encoder(tokenizer_path(name))
    assert encode(encoder, texts) == [reference_token_ids(text, name) for text in texts]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PARTS", 20)
    encoder = Encoder(tokenizer_path())
    for texts in (
        EDGE_CASE_TEXTS,
        [generate_text(1, 200)],
        [generate_text(1, 10)],
        EDGE_CASE_TEXTS,
    ):
        assert encode(encoder, texts) == [reference_token_ids(text) for text in texts]


def test_split_sensitive_tokenizer_encodes_full_text_without_truncation(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = generate_text(2, 50)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    tokenizer.enable_truncation(4)
    tokenizer.save(str(tmp_path / "other.json"))
    assert encode(Encoder(str(tmp_path / "other.json")), [text]) == [expected]
