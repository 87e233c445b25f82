"""Extract language-independent, document-level text features."""

import string

import numpy as np

from reviewmill.llm.arrays import find_run_starts
from reviewmill.llm.words import lower_ascii, span_hashes, word_bounds

# Any byte outside these classes is a lowercase letter or non-ASCII.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t\r",
    "line_breaks": "\n",
    "stops": ".,;:?",
    "exclamations": "!",
    "quotes_and_brackets": "\"'()-",
    "symbols": "#$%&*+/<=>@[\\]^_`{}~",
    "bars": "|",
    "controls": "".join(
        chr(code) for code in [*range(32), 127] if chr(code) not in "\t\n\r"
    ),
}
FEATURES = (
    *_BYTE_CLASSES,
    "echoed_words",
    "repeated_triples",
    "repeated_lines",
    "top_word",
    "words_without_letters",
    "overlong_words",
    "word_length",
)
_OVERLONG_BYTES = 40
_LENGTH_UNIT = 20
# Pseudocounts of plain text, added to the denominators to smooth ratios for very short texts.
_PRIOR_BYTES = 12
_PRIOR_WORDS = 2


def extract_features(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of ``FEATURES`` per text (values roughly 0 to 1) and each text's word count."""
    n_texts = len(offsets) - 1
    text_lengths = np.diff(offsets)
    word_starts, word_ends = word_bounds(data, offsets)
    n_words = np.diff(np.searchsorted(word_starts, offsets))
    text_indices = np.repeat(np.arange(n_texts), n_words)
    word_lengths = word_ends - word_starts
    lowercased = lower_ascii(data)
    word_hashes = span_hashes(lowercased, word_starts, word_ends)

    def average_per_word(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(indices, values, n_texts) / (n_words + _PRIOR_WORDS)

    is_adjacent_repeat = (word_hashes[1:] == word_hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    in_same_text = text_indices[2:] == text_indices[:-2]
    trigram_hashes = (
        word_hashes[:-2]
        + np.uint64(3) * word_hashes[1:-1]
        + np.uint64(7) * word_hashes[2:]
    )[in_same_text]
    max_word_repeats = np.zeros(n_texts)
    np.maximum.at(max_word_repeats, *_count_repeats(text_indices, word_hashes))
    is_letter = (lowercased - np.uint8(ord("a")) < 26) | (data >= 0x80)
    line_numbers = np.searchsorted(np.flatnonzero(data == ord("\n")), word_starts)
    line_starts = find_run_starts(text_indices, line_numbers)
    repeated_lines = np.bincount(
        *_count_repeats(
            text_indices[line_starts], np.add.reduceat(word_hashes, line_starts)
        ),
        n_texts
    )
    features = [
        _count_byte_classes(data, text_lengths)
        / (text_lengths + _PRIOR_BYTES)[:, None],
        average_per_word(text_indices[1:], is_adjacent_repeat),
        average_per_word(
            *_count_repeats(text_indices[2:][in_same_text], trigram_hashes)
        ),
        repeated_lines
        / (np.bincount(text_indices[line_starts], minlength=n_texts) + _PRIOR_WORDS),
        max_word_repeats / (n_words + _PRIOR_WORDS),
        average_per_word(text_indices, ~np.logical_or.reduceat(is_letter, word_starts)),
        np.bincount(
            text_indices, word_lengths * (word_lengths > _OVERLONG_BYTES), n_texts
        )
        / (text_lengths + _PRIOR_BYTES),
        average_per_word(
            text_indices, (np.minimum(word_lengths, _LENGTH_UNIT) - 5) / _LENGTH_UNIT
        ),
    ]
    return np.column_stack(features), n_words


def _count_byte_classes(data: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
    n_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(chars.encode())] = class_id
    flat_indices = np.repeat(np.arange(len(text_lengths)) * n_classes, text_lengths)
    flat_indices += byte_to_class[data]
    return np.bincount(flat_indices, minlength=len(text_lengths) * n_classes).reshape(
        -1, n_classes
    )[:, :-1]


def _count_repeats(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and repeat count (occurrences - 1) of each distinct (text, hash)."""
    keys = np.sort(
        text_indices.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24)
    )
    run_starts = find_run_starts(keys)
    repeat_counts = np.diff(run_starts, append=len(keys)) - 1.0
    return (keys[run_starts] >> np.uint64(40)).astype(np.int64), repeat_counts
