"""Multikey quicksort (Bentley and Sedgewick, 1997) for fixed-length byte strings, in NumPy."""

import numpy as np

from reviewmill.llm.arrays import lengths_to_offsets, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix.

    Each range of rows is partitioned three ways around a pivot on an eight-byte key, and only the
    equal partition advances to the next key. All ranges at one recursion level are partitioned in
    a single vectorised pass.
    """
    n_rows, width = strings.shape
    max_depth = (width + 7) // 8
    padded = np.zeros((n_rows, 8 * max_depth + 8), np.uint8)
    padded[:, :width] = strings
    words = padded.view(">u8")
    order = np.empty(n_rows, np.int64)
    rng = np.random.default_rng(n_rows)

    # Active ranges: their concatenated rows and current keys, and each range's output offset.
    rows = np.arange(n_rows)
    keys = words[:, 0].astype(np.uint64)
    offsets = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    while len(rows):
        starts = lengths_to_offsets(sizes)[:-1]
        a, b, c = keys[starts + (rng.random((3, 1)) * sizes).astype(np.int64)]
        pivots = np.repeat(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)), sizes
        )
        masks = keys < pivots, keys == pivots, keys > pivots
        n_less, n_equal = (
            np.add.reduceat(mask, starts, dtype=np.int64) for mask in masks[:2]
        )
        less, equal, greater = map(np.flatnonzero, masks)
        next_keys = words[rows[equal], np.repeat(depths + 1, n_equal)]
        keys = np.concatenate([keys[less], next_keys, keys[greater]], dtype=np.uint64)
        rows = rows[np.concatenate([less, equal, greater])]
        offsets = np.concatenate(
            [offsets, offsets + n_less, offsets + n_less + n_equal]
        )
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        depths = np.concatenate([depths, depths + 1, depths])

        is_active_range = (sizes > 1) & (depths < max_depth)
        is_active_row = np.repeat(is_active_range, sizes)
        done = np.flatnonzero(~is_active_range & (sizes > 0))
        order[concat_ranges(offsets[done], sizes[done])] = rows[
            np.flatnonzero(~is_active_row)
        ]
        active_rows = np.flatnonzero(is_active_row)
        active_ranges = np.flatnonzero(is_active_range)
        rows, keys = rows[active_rows], keys[active_rows]
        offsets = offsets[active_ranges]
        sizes = sizes[active_ranges]
        depths = depths[active_ranges]
    return order


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix length with the previous row; 0 for the first."""
    n_rows, width = strings.shape
    mismatches = np.ones((n_rows, width + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :width])
    return mismatches.argmax(axis=1)
