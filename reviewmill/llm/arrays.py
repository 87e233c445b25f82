"""Small numpy and Arrow helpers for the work inside tasks.

Ragged data is held as one flat array plus ``offsets``: row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Give the prefix sums of ``lengths``, starting with zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Find where each run of equal rows begins."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def reduce_over_runs(
    reduction: np.ufunc, values: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Reduce each run of ``values``, and give every element the result of its run."""
    return np.repeat(
        reduction.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one. The constants are those of SplitMix64."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes from every position of ``data`` as an integer, padding with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Give the bytes and offsets of a string or binary array. Null reads as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Make each row of a ragged array one binary value."""
    positions = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, positions, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_to_matrix(column: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Read a non-empty column of equally long binary values as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return to_bytes_and_offsets(column)[0].view(dtype).reshape(len(column), -1)


def binary_rows(values: np.ndarray) -> pa.Array:
    """Make each row of a matrix one binary value."""
    return to_binary_array(values.ravel(), np.arange(len(values) + 1) * values.shape[1])


def release_memory() -> None:
    """Hand freed memory back to the system, which neither Arrow nor glibc does soon by itself."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        c_library := ctypes.CDLL(None), "malloc_trim"
    ):
        c_library.malloc_trim(0)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of ``text``, or one longer text.

    A worker serves many operators in turn, so what they freed is released before and after.
    """
    release_memory()
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // most_bytes)
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)
    release_memory()
