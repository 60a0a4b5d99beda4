"""Per-line text features based on character classes, word statistics and repetition."""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd

from threadlens.llm.arrays import GOLDEN_RATIO, find_word_spans, hash_spans, run_offsets

# ASCII character classes. Two implicit classes follow: control characters and non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    ".",
    "!?",
    ",;:",
    "'\"`-()",
    "|/\\_=~",
    "<>[]{}",
    "#$%&*+@^",
    string.digits,
    string.whitespace,
)
_UPPER, _FULL_STOP = 1, 2
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = np.repeat(
    np.uint8([len(_CHAR_CLASSES), len(_CHAR_CLASSES) + 1]), 128
)
for _kind, _characters in enumerate(_CHAR_CLASSES):
    _BYTE_TO_CHAR_CLASS[list(_characters.encode())] = _kind

# Clip lengths to these limits so that lines far longer than any seen in training stay in range.
_LONG_LINE_BYTES = 200
_LONG_WORD_BYTES = 20

FEATURE_COUNT = _CHAR_CLASS_COUNT + 8


class LineFeatures(NamedTuple):
    """The source text index, byte length and feature vector of each non-blank line."""

    text: np.ndarray
    length: np.ndarray
    features: np.ndarray


def extract_line_features(data: np.ndarray, offsets: np.ndarray) -> LineFeatures:
    """Split texts on line feeds and compute features in [0, 1] for each non-blank line."""
    word_starts, word_ends = find_word_spans(data, offsets)
    line_breaks = np.union1d(np.flatnonzero(data == 0x0A), offsets)
    word_offsets = run_offsets(np.searchsorted(line_breaks, word_starts, side="right"))
    first_words = word_offsets[:-1]
    word_counts = np.diff(word_offsets)
    starts = word_starts[first_words]
    ends = word_ends[word_offsets[1:] - 1]
    text_ids = np.searchsorted(offsets, starts, side="right") - 1
    line_lengths = ends - starts

    char_classes = np.append(_BYTE_TO_CHAR_CLASS[data], np.uint8(0))
    bounds = np.column_stack([starts, ends]).ravel()
    features = np.empty((FEATURE_COUNT, len(text_ids)), np.float32)
    for char_class in range(_CHAR_CLASS_COUNT):
        counts = np.add.reduceat(char_classes == char_class, bounds, dtype=np.int32)[
            ::2
        ]
        features[char_class] = np.sqrt(counts / line_lengths)

    def average_by_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, first_words, dtype=np.int64) / word_counts

    # Salt the hashes with the text index so that the same word in different texts does not match.
    word_hashes = hash_spans(data, word_starts, word_ends) + np.repeat(
        text_ids, word_counts
    ).view(np.uint64)
    word_lengths = word_ends - word_starts
    lag1 = _shift_right(word_hashes, 1)
    lag2 = _shift_right(word_hashes, 2)
    trigrams = pd.Series((lag2 * GOLDEN_RATIO + lag1) * GOLDEN_RATIO + word_hashes)
    word_flags = (
        word_hashes == lag1,
        word_hashes == lag2,
        trigrams.duplicated().to_numpy(),
        word_lengths == 1,
    )
    features[_CHAR_CLASS_COUNT:] = [
        *(np.sqrt(average_by_line(flag)) for flag in word_flags),
        average_by_line(np.minimum(word_lengths, _LONG_WORD_BYTES)) / _LONG_WORD_BYTES,
        np.log(np.minimum(line_lengths, _LONG_LINE_BYTES)) / np.log(_LONG_LINE_BYTES),
        char_classes[starts] == _UPPER,
        char_classes[ends - 1] == _FULL_STOP,
    ]
    return LineFeatures(text_ids, line_lengths, features.T)


def _shift_right(values: np.ndarray, periods: int) -> np.ndarray:
    return np.concatenate([np.zeros(periods, values.dtype), values])[: len(values)]
