"""Count tokens once, then maintain exact counts incrementally without re-encoding whole texts.

``count_tokens`` builds a segment tree per document. ``apply_edits`` uses the tree to find the
segments affected by an edit, re-encodes only those, and updates their ancestors' sums. Its output
can be persisted and edited again.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from reviewmill.llm import frames
from reviewmill.llm.arrays import to_bytes_and_offsets, concat_ranges
from reviewmill.llm.segment_tree import CHARS, TOKENS, SegmentTree
from reviewmill.llm.tokenizing import Encoder, load_encoder

_COUNTED_SCHEMA = "doc_id long, text string, n_tokens long, tree binary"
_EDITED_SCHEMA = (
    f"{_COUNTED_SCHEMA}, n_tokens_before long, n_edits long, n_reencoded_bytes long"
)
# A pre-token boundary depends on the two characters before it and the one after it.
_CONTEXT_BEFORE, _CONTEXT_AFTER = 2, 1


def count_tokens(
    documents: DataFrame, tokenizer_path: str, segment_bytes: int = 256
) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``n_tokens`` and segment ``tree``.

    No special tokens are added. Null text is treated as empty and has zero tokens. Every row is
    counted, even if its ``doc_id`` is null or duplicated. Empty input returns no rows. Other
    columns are ignored.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        leaves_by_doc = _split_into_segments(
            batch["text"], load_encoder(tokenizer_path), segment_bytes
        )
        counts = [int(leaves[:, TOKENS].sum()) for leaves in leaves_by_doc]
        return [
            batch["doc_id"],
            batch["text"],
            counts,
            [SegmentTree.build(leaves) for leaves in leaves_by_doc],
        ]

    return frames.map_texts(
        documents.select(frames.doc_id(), frames.valid_text()),
        count_batch,
        _COUNTED_SCHEMA,
    )


def apply_edits(
    token_counts: DataFrame,
    edits: DataFrame,
    tokenizer_path: str,
    segment_bytes: int = 256,
) -> DataFrame:
    """Apply edits and update counts, adding ``n_tokens_before``, ``n_edits``, ``n_reencoded_bytes``.

    Each edit targets a ``doc_id`` and replaces the zero-based code point range ``[start, end)``
    with ``replacement``. Positions refer to the text before this call and are clamped to its
    bounds. Edits are applied in (start, end, replacement) order. An edit that overlaps an earlier
    one starts where that one ends, so a duplicate edit inserts its text again.

    A null ``replacement`` is a deletion, and an ``end`` that is null or before ``start`` is an
    insertion. Edits with no ``start`` or no matching document are ignored. Edits apply to every
    row with their ``doc_id``. The tokenizer must be the one used to build the trees.
    """

    def edit_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        trees = [SegmentTree(packed) for packed in batch["tree"].to_pylist()]
        edits_by_doc = [doc_edits or [] for doc_edits in batch["edits"].to_pylist()]
        regions = [
            _find_edit_regions(*document) for document in zip(trees, edits_by_doc)
        ]
        patches = [
            [region.edit(text) for region in doc_regions]
            for text, doc_regions in zip(texts, regions)
        ]
        all_patches = pa.array(
            [patch for doc_patches in patches for patch in doc_patches], pa.binary()
        )
        leaves = iter(
            _split_into_segments(
                all_patches, load_encoder(tokenizer_path), segment_bytes
            )
        )
        for tree, doc_regions in zip(trees, regions):
            tree.replace(
                [
                    (region.first_leaf, region.last_leaf, next(leaves))
                    for region in doc_regions
                ]
            )
        return [
            batch["doc_id"],
            [_apply_patches(*document) for document in zip(texts, regions, patches)],
            [tree.total(TOKENS) for tree in trees],
            [tree.pack() for tree in trees],
            batch["n_tokens"],
            [len(doc_edits) for doc_edits in edits_by_doc],
            [sum(map(len, doc_patches)) for doc_patches in patches],
        ]

    start = col("start").cast("long")
    replacement = col("replacement").cast("string")
    edit_struct = struct(
        start.alias("start"),
        greatest(start, col("end").cast("long")).alias("end"),
        coalesce(make_valid_utf8(replacement), lit("")).alias("replacement"),
    )
    grouped_edits = (
        edits.filter(start.isNotNull() & col("doc_id").isNotNull())
        .groupBy(frames.doc_id())
        .agg(sort_array(collect_list(edit_struct)).alias("edits"))
    )
    joined = token_counts.select("doc_id", "text", "n_tokens", "tree").join(
        grouped_edits, "doc_id", "left"
    )
    return frames.map_texts(joined, edit_batch, _EDITED_SCHEMA)


@dataclass
class _EditRegion:
    """A contiguous range of segments and the edits within it."""

    first_leaf: int
    last_leaf: int
    first_char: int
    start: int
    end: int
    edits: list[tuple[int, int, str]]

    def edit(self, text: bytes) -> bytes:
        original = text[self.start : self.end].decode()
        parts = []
        cursor = 0
        for start, end, replacement in self.edits:
            parts += [original[cursor : start - self.first_char], replacement]
            cursor = end - self.first_char
        return "".join([*parts, original[cursor:]]).encode()


def _find_edit_regions(tree: SegmentTree, edits: list[dict]) -> list[_EditRegion]:
    """Group sorted edits into regions whose outer boundaries are unaffected by any edit."""
    regions: list[_EditRegion] = []
    length, cursor = tree.total(CHARS), 0
    for edit in edits:
        start = min(max(edit["start"], cursor), length)
        cursor = min(max(edit["end"], start), length)
        first_leaf, first_char, start_byte, _ = tree.find(start - _CONTEXT_AFTER)
        last_leaf, _, _, end_byte = tree.find(cursor + _CONTEXT_BEFORE - 1)
        if not regions or regions[-1].last_leaf < first_leaf:
            regions.append(
                _EditRegion(first_leaf, last_leaf, first_char, start_byte, end_byte, [])
            )
        regions[-1].last_leaf, regions[-1].end = last_leaf, end_byte
        regions[-1].edits.append((start, cursor, edit["replacement"]))
    return regions


def _apply_patches(
    text: bytes, regions: list[_EditRegion], patches: list[bytes]
) -> bytes:
    parts, cursor = [], 0
    for region, patch in zip(regions, patches):
        parts += [text[cursor : region.start], patch]
        cursor = region.end
    return b"".join([*parts, text[cursor:]])


def _split_into_segments(
    texts: pa.Array, encoder: Encoder, segment_bytes: int
) -> list[np.ndarray]:
    """Split each text into near-equal segments; return their code point, byte and token counts."""
    data, offsets = to_bytes_and_offsets(texts)
    split_points = encoder.cuts(data, offsets)
    sizes = np.diff(offsets)
    counts = np.maximum(np.rint(sizes / segment_bytes).astype(np.int64), 1)
    text_ids = np.repeat(np.arange(len(sizes)), counts)
    targets = (
        offsets[text_ids]
        + concat_ranges(0 * counts, counts) * sizes[text_ids] // counts[text_ids]
    )
    bounds = np.unique(
        np.append(split_points[np.searchsorted(split_points, targets)], len(data))
    )
    continuations = np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), bounds)
    columns = (
        np.diff(bounds - continuations),
        np.diff(bounds),
        encoder.count(data, bounds),
    )
    return np.split(np.column_stack(columns), np.searchsorted(bounds, offsets[1:]))[:-1]
