"""Minimizer-based sparse suffix array that finds every repeated substring of a given length.

A *window* is a substring of that length. Its *anchor* (minimizer position) is the start of its
``LEAD_BYTES``-byte substring with the lowest hash. The anchor depends only on the window's bytes,
so identical windows have anchors at the same offset, and the suffixes starting there share a
prefix. Adjacent windows usually share an anchor: with 50-byte windows, only one suffix in 18 needs
sorting. Each suffix record stores the bytes of all its windows, so matches are determined by byte
comparison, never by hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from reviewmill.llm.arrays import (
    sliding_uint64_view,
    splitmix64,
    reduce_over_runs,
    concat_ranges,
    find_run_starts,
)
from reviewmill.llm.multikey import common_prefix_lengths, multikey_quicksort

LEAD_BYTES = 16
KEY_BYTES = LEAD_BYTES + 8

_WINDOWS_PER_PASS = 1 << 16
_POSITION_BITS = np.uint64((1 << 18) - 1)


class SuffixProcessor:
    """Extracts, serializes and compares suffix records for windows of ``window`` bytes.

    A record's ``context`` holds the text from offset ``start``, with the anchor in a fixed column.
    Its windows start in columns ``first`` through ``last``, and bytes outside them are zeroed.
    """

    def __init__(self, window: int):
        if not LEAD_BYTES <= window <= LEAD_BYTES + 255:
            raise ValueError(f"A window has {LEAD_BYTES} to {LEAD_BYTES + 255} bytes")
        self.window = window
        self._anchor = window - LEAD_BYTES
        self._width = 2 * window - LEAD_BYTES
        content = [("context", "u1", (self._width,)), ("first", "u1"), ("last", "u1")]
        self.dtype = np.dtype(
            [*content, ("doc_id", "<i8"), ("version", "<i8"), ("start", "<i4")]
        )

    def extract(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        versions: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield suffix records that cover every window of every text exactly once."""
        padding = np.zeros(self._width, np.uint8)
        contexts = sliding_window_view(
            np.concatenate([padding, data, padding]), self._width
        )
        columns = np.arange(self._width)
        window_starts = np.arange(self._anchor + 1)[:, None]
        start_masks = columns >= window_starts
        end_masks = columns < window_starts + self.window
        tail_lengths = np.minimum(np.diff(offsets), self.window - 1)
        crosses_boundary = np.zeros(len(data), bool)
        crosses_boundary[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = True

        for base in range(0, len(data) - self.window + 1, _WINDOWS_PER_PASS):
            anchors = self._anchors(
                data[base : base + _WINDOWS_PER_PASS + self.window - 1]
            )
            anchors[crosses_boundary[base : base + len(anchors)]] = -1
            firsts = find_run_starts(anchors)
            lasts = np.append(firsts[1:], len(anchors)) - 1
            is_valid = anchors[firsts] >= 0
            firsts, lasts = firsts[is_valid], lasts[is_valid]
            starts = anchors[firsts] - self._anchor
            text_indices = np.searchsorted(offsets, base + firsts, side="right") - 1
            records = np.empty(len(starts), self.dtype)
            records["first"], records["last"] = firsts - starts, lasts - starts
            context_mask = start_masks[firsts - starts] & end_masks[lasts - starts]
            records["context"] = contexts[
                base + starts + self._width
            ] * context_mask.view(np.uint8)
            records["doc_id"], records["version"] = (
                doc_ids[text_indices],
                versions[text_indices],
            )
            records["start"] = base + starts - offsets[text_indices]
            yield records

    def sort_keys(self, records: np.ndarray) -> np.ndarray:
        """Return each suffix's prefix followed by a salt, so splitters can divide hot prefixes."""
        keys = np.empty((len(records), KEY_BYTES), np.uint8)
        keys[:, :LEAD_BYTES] = records["context"][:, self._anchor : self.window]
        doc_hashes = splitmix64(
            (records["doc_id"] ^ records["version"]).view(np.uint64)
        )
        keys.view(np.uint64)[:, -1] = splitmix64(
            doc_hashes + records["start"].astype(np.uint64)
        )
        return keys.view(f"S{KEY_BYTES}").ravel()

    def take(self, records: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Select records by index as raw bytes, several times faster than copying each field."""
        return self._bytes(records).take(indices, axis=0).view(self.dtype).ravel()

    def join(self, chunks: list[np.ndarray]) -> np.ndarray:
        """Concatenate records as raw bytes."""
        return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
            self.dtype
        )

    def pack(self, records: np.ndarray) -> bytes:
        """Compress records for the shuffle, byte-transposing their numeric fields."""
        rows = self._bytes(records)
        raw = rows[:, : self._width].tobytes(), rows[:, self._width :].T.tobytes()
        return b"".join(pa.compress(part, "zstd", asbytes=True) for part in raw)

    def unpack(self, packed: bytes, count: int) -> np.ndarray:
        """Deserialize ``count`` records produced by :meth:`pack`."""
        raw = np.frombuffer(
            pa.decompress(packed, count * self.dtype.itemsize, "zstd"), np.uint8
        )
        rows = np.empty((count, self.dtype.itemsize), np.uint8)
        rows[:, : self._width] = raw[: count * self._width].reshape(count, -1)
        rows[:, self._width :] = raw[count * self._width :].reshape(-1, count).T
        return rows.view(self.dtype).ravel()

    def compare(
        self, records: np.ndarray, boundary_prefixes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray | int, np.ndarray | int, bool]]:
        """Sort one bucket and find the windows that also occur in a document with a lower ID.

        Yield ``(records, first column, last column, is_duplicate)``. If ``is_duplicate`` is false,
        the window is the earliest occurrence in this bucket, but its prefix is in
        ``boundary_prefixes``: it straddles a splitter, so another bucket may hold an earlier one.
        """
        content = np.roll(
            self._bytes(records)[:, : self._width + 2], -self._anchor, axis=1
        )
        order = multikey_quicksort(content)
        records = self.take(records, order)
        content = content.take(order, axis=0)
        lcp = common_prefix_lengths(content)
        doc_ids = records["doc_id"].copy()

        # Exact duplicates of a record with a lower doc_id need no per-window comparison.
        is_duplicate = doc_ids > reduce_over_runs(
            np.minimum, doc_ids, np.flatnonzero(lcp < content.shape[1])
        )
        duplicates = self.take(records, np.flatnonzero(is_duplicate))
        yield duplicates, duplicates["first"], duplicates["last"], True

        # The rest are candidates only if another document or bucket shares their prefix.
        prefixes = (
            np.ascontiguousarray(content[:, :LEAD_BYTES]).view(f"S{LEAD_BYTES}").ravel()
        )
        on_boundary = np.isin(prefixes, boundary_prefixes)
        remaining = np.flatnonzero(~is_duplicate)
        run_starts = find_run_starts(np.cumsum(lcp < LEAD_BYTES)[remaining])
        min_ids, max_ids = (
            reduce_over_runs(op, doc_ids[remaining], run_starts)
            for op in (np.minimum, np.maximum)
        )
        candidates = remaining[(min_ids < max_ids) | on_boundary[remaining]]
        if len(candidates):
            yield from self._compare_windows(
                self.take(records, candidates), on_boundary[candidates]
            )

    def _compare_windows(
        self, records: np.ndarray, on_boundary: np.ndarray
    ) -> Iterator[tuple]:
        """Compare individual windows. ``records`` must be sorted by the suffix at their anchor.

        A second sort orders them by the reversed bytes leading up to the anchor. Two windows are
        equal if, in both orders, their records fall in the same run with a sufficient longest
        common prefix (LCP).
        """
        forward_lcp = common_prefix_lengths(records["context"][:, self._anchor :])
        reversed_bytes = np.ascontiguousarray(
            records["context"][:, self.window - 1 :: -1]
        )
        order = multikey_quicksort(reversed_bytes)
        backward_lcp = common_prefix_lengths(reversed_bytes.take(order, axis=0))
        rank = np.argsort(order)

        # A duplicate window must lie within the bytes its record shares with a sorted neighbour.
        max_forward, max_backward = (
            np.maximum(lcp, np.append(lcp[1:], 0))
            for lcp in (forward_lcp, backward_lcp)
        )
        firsts = np.maximum(
            records["first"], np.where(on_boundary, 0, self.window - max_backward[rank])
        )
        lasts = np.minimum(
            records["last"],
            np.where(on_boundary, self._anchor, max_forward - LEAD_BYTES),
        )
        doc_ids = records["doc_id"].copy()
        duplicate_mask = np.zeros((len(records), self._anchor + 3), bool)
        for column in range(self._anchor + 1):
            if not len(
                active := np.flatnonzero((firsts <= column) & (column <= lasts))
            ):
                continue
            group_ids = np.cumsum(forward_lcp < column + LEAD_BYTES)[active] * (
                len(records) + 1
            )
            group_ids += np.cumsum(backward_lcp < self.window - column)[rank[active]]
            group_order = np.argsort(group_ids)
            active = active[group_order]
            run_starts = find_run_starts(group_ids[group_order])
            is_duplicate = doc_ids[active] > reduce_over_runs(
                np.minimum, doc_ids[active], run_starts
            )
            duplicate_mask[active[is_duplicate], column + 1] = True
            yield self.take(
                records, active[~is_duplicate & on_boundary[active]]
            ), column, column, False
        record_indices, edges = np.nonzero(
            duplicate_mask[:, 1:] != duplicate_mask[:, :-1]
        )
        yield self.take(records, record_indices[::2]), edges[::2], edges[1::2] - 1, True

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor position, choosing the leftmost on ties."""
        words = sliding_uint64_view(data)[: len(data) - 7].copy()
        hashes = splitmix64(words[:-8])
        hashes += words[8:]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes &= ~_POSITION_BITS
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while shift := min(covered, self._anchor + 1 - covered):
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
            covered = covered + shift
        return (hashes & _POSITION_BITS).view(np.int64)

    def _bytes(self, records: np.ndarray) -> np.ndarray:
        return records.view(np.uint8).reshape(-1, self.dtype.itemsize)
