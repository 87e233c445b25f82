"""Batch-encode texts with a ``tokenizers`` file, caching the token ids of each distinct word.

Tokenizers split text into pre-tokens before applying merges, so splitting at guaranteed pre-token
boundaries and encoding each segment yields the same ids as encoding the full text. Segments are
mostly single words and repeat often enough that caching makes encoding several times faster.
"""

import os
import time
from functools import lru_cache
from itertools import chain
from threading import Thread

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reviewmill.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    release_memory,
)
from reviewmill.llm.words import span_hashes

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Cache capacity: about 30 MB per Python worker.
_REMEMBERED_PARTS = 690_000
_MAX_CACHED_PART_BYTES = 64
_PARTS_PER_CALL = 2_000
_IDLE_TIMEOUT_SECONDS = 8
# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
# Synthetic text that covers every kind of split point.
_PROBE_TEXT = (
    "It's  12 o'clock, Ann...\n\n  Café,  naïve.\u00a0 x\t y 3.5 !? ΑΣ b,'s c.\n end "
)


def tokenizer_path(name: str = DEFAULT_TOKENIZER, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pre_token_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that follow a pre-token boundary, using a two-byte lookbehind.

    Matches a space or line feed after a visible character, and a period or comma after a letter.
    """
    is_boundary = np.zeros(len(data), bool)
    current, previous = data[1:], data[:-1]
    is_boundary[1:] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    multibyte_idx = np.flatnonzero(is_boundary[2:] & (data[1:-1] >= 0x80))
    is_boundary[
        multibyte_idx[np.isin(data[multibyte_idx], _UNICODE_SPACE_BYTES)] + 2
    ] = False
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:] |= ((current == ord(".")) | (current == ord(","))) & after_letter
    return is_boundary


class _TokenCache:
    """Array-backed cache of packed token ids for the first segments seen.

    Entries are looked up by hash, then compared byte for byte to rule out collisions.
    """

    def __init__(self):
        # Sentinel entry: keeps every search in bounds and never matches, as no segment is empty.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.zeros(1, np.int32)
        self._parts = self._ids = pa.array([b""])

    def room(self) -> int:
        return _REMEMBERED_PARTS - len(self._parts)

    def recall(
        self, segments: pa.Array, hashes: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Return token ids for all segments and a cache-miss mask. Ids for misses are invalid."""
        entries = self._entries[np.searchsorted(self._hashes, hashes)]
        return self._ids.take(entries), pc.not_equal(
            self._parts.take(entries), segments
        )

    def learn(self, segments: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        is_cacheable = pc.binary_length(segments).to_numpy() <= _MAX_CACHED_PART_BYTES
        if len(indices := np.flatnonzero(is_cacheable)[: self.room()]):
            indices = indices[np.argsort(hashes[indices])]
            insert_positions = np.searchsorted(self._hashes, hashes[indices])
            entries = len(self._parts) + np.arange(len(indices))
            self._hashes = np.insert(self._hashes, insert_positions, hashes[indices])
            self._entries = np.insert(self._entries, insert_positions, entries)
            # Arrow's default pool would temporarily retain the memory of every replaced array.
            pool = pa.system_memory_pool()
            self._parts = pa.concat_arrays([self._parts, segments.take(indices)], pool)
            self._ids = pa.concat_arrays([self._ids, ids.take(indices)], pool)
            release_memory()


class Encoder:
    """Cached equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``; never truncates.

    Falls back to encoding full texts if splitting at :func:`pre_token_ends` changes the token ids
    of a probe text that includes the tokenizer's added tokens.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _TokenCache()
        self.dtype = np.dtype(
            "u2" if max(self._tokenizer.get_vocab().values()) < 2**16 else "u4"
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join(
            [_PROBE_TEXT, *(token.content for token in added_tokens), _PROBE_TEXT]
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._may_cut = True
        self._may_cut = (
            self.encode(*to_bytes_and_offsets(pa.array([probe])))[0].tolist()
            == expected_ids
        )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of safe split points, including each text's start and end."""
        is_split_point = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_split_point[:-1] = pre_token_ends(data)
        is_split_point[offsets] = True
        return np.flatnonzero(is_split_point)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        encoded, segment_indices, segment_offsets = self._look_up(data, offsets)
        packed, byte_offsets = to_bytes_and_offsets(encoded.take(segment_indices))
        return (
            packed.view(self.dtype),
            byte_offsets[segment_offsets] // self.dtype.itemsize,
        )

    def encode_documents(
        self, texts: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but append ``eos_id`` to each text."""
        ids, offsets = self.encode(*to_bytes_and_offsets(texts))
        ids = ids.astype(
            np.promote_types(ids.dtype, np.min_scalar_type(eos_id)), copy=False
        )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the tokens in each text."""
        encoded, segment_indices, segment_offsets = self._look_up(data, offsets)
        token_counts = pc.binary_length(encoded).to_numpy() // self.dtype.itemsize
        return np.diff(
            lengths_to_offsets(token_counts[segment_indices])[segment_offsets]
        )

    def _look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into dictionary-encoded segments and tokenize the cache misses.

        Returns the packed token ids of the distinct segments, the dictionary index of every
        segment, and the position of each text's first segment.
        """
        self.last_used = time.monotonic()
        split_points = self.cuts(data, offsets)
        segments = to_binary_array(data, split_points).dictionary_encode()
        segment_bytes, byte_offsets = to_bytes_and_offsets(segments.dictionary)
        hashes = span_hashes(segment_bytes, byte_offsets[:-1], byte_offsets[1:])
        cached_ids, is_miss = self._memory.recall(segments.dictionary, hashes)
        misses = segments.dictionary.filter(is_miss)
        if not self._memory.room() and 4 * len(misses) > 3 * len(hashes):
            # Reset a full cache with a high miss rate, e.g. after the corpus switches language.
            self._memory = _TokenCache()
        new_ids = self._tokenize(misses)
        self._memory.learn(
            misses, hashes[is_miss.to_numpy(zero_copy_only=False)], new_ids
        )
        encoded = pc.replace_with_mask(cached_ids, is_miss, new_ids)
        return (
            encoded,
            segments.indices.to_numpy(),
            np.searchsorted(split_points, offsets),
        )

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        packed = [pa.array([], pa.binary())]
        for start in range(0, len(segments), _PARTS_PER_CALL):
            texts = segments.slice(start, _PARTS_PER_CALL).cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), self.dtype)
            packed.append(
                to_binary_array(
                    flat_ids, lengths_to_offsets(np.array([len(seq) for seq in ids]))
                )
            )
        return pa.concat_arrays(packed)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Load a tokenizer once per Python worker. Every executor must have the file at ``path``."""
    # Avoid CPU oversubscription: Spark already allocates cores per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = Encoder(path)
    Thread(target=_clear_cache_when_idle, args=[encoder], daemon=True).start()
    return encoder


def _clear_cache_when_idle(encoder: Encoder) -> None:
    """Evict the encoder once idle, since workers are reused and other operators need the memory."""
    while time.monotonic() - encoder.last_used < _IDLE_TIMEOUT_SECONDS:
        time.sleep(1)
    load_encoder.cache_clear()
