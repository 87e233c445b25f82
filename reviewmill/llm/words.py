"""Vectorized word splitting and shingling. Words are delimited by ASCII whitespace."""

import numpy as np

from reviewmill.llm.arrays import (
    sliding_uint64_view,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (0x09 to 0x0D and 0x20)."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of every word. Words never cross text boundaries."""
    is_word = ~is_space(data)
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = is_word[1:] & is_word[:-1]
    mid_word[offsets] = False
    return (
        np.flatnonzero(is_word & ~mid_word[:-1]),
        np.flatnonzero(is_word & ~mid_word[1:]) + 1,
    )


def word_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text."""
    return np.diff(np.searchsorted(word_bounds(data, offsets)[0], offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    n_blocks = (ends - starts + 7) // 8
    offsets = lengths_to_offsets(n_blocks)
    positions = np.repeat(starts - 8 * offsets[:-1], n_blocks) + 8 * np.arange(
        offsets[-1]
    )
    remaining = np.repeat(ends, n_blocks) - positions
    blocks = (
        sliding_uint64_view(data)[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        splitmix64(blocks ^ splitmix64(remaining.view(np.uint64))), offsets[:-1]
    )


def shingle_sets(
    data: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with per-text offsets.

    A shingle is ``shingle_size`` consecutive lowercased words. A shorter text yields one shingle
    of all its words; a text with no words yields none.
    """
    starts, ends = word_bounds(data, offsets)
    n_words = np.diff(np.searchsorted(starts, offsets))
    # Zero-pad each text so shingles never cross text boundaries and short texts fill one shingle.
    word_offsets = lengths_to_offsets(n_words + shingle_size - 1)
    hashes = np.zeros(word_offsets[-1], np.uint64)
    hashes[concat_ranges(word_offsets[:-1], n_words)] = span_hashes(
        lower_ascii(data), starts, ends
    )
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    positions = concat_ranges(word_offsets[:-1], n_shingles)
    shingles = hashes[positions]
    for shift in range(1, shingle_size):
        shingles = splitmix64(shingles) + hashes[shift:][positions]

    shingle_offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(shingle_offsets.tolist(), shingle_offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[shingle_offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[distinct_indices], np.searchsorted(
        distinct_indices, shingle_offsets
    )
