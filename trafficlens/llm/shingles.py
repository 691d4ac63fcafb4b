"""Sets of word shingles, as sorted arrays of 64-bit fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trafficlens.llm.buffers import (
    GOLDEN_GAMMA,
    SPACE,
    hash_spans,
    flatten,
    mix64,
    concatenate_ranges,
    find_true_runs,
    sorted_distinct,
)


def build_shingle_sets(texts: pa.BinaryArray, shingle_size: int) -> list[np.ndarray]:
    """Return the fingerprints of each text's distinct word shingles, after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with fewer than ``shingle_size`` words produces a single
    shingle of all its words, and a text with no words produces none.
    """
    data, offsets = flatten(pc.ascii_lower(texts.view(pa.string())))
    starts, ends = find_true_runs(
        (data != SPACE) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    word_offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(word_offsets)

    # Zero-pad each text's word hashes so that no shingle crosses into the next text.
    shingle_starts = word_offsets[:-1] + shingle_size * np.arange(len(texts))
    padded_length = len(starts) + shingle_size * len(texts)
    word_hashes = np.zeros(padded_length + shingle_size, np.uint64)
    word_hashes[concatenate_ranges(shingle_starts, n_words)] = hash_spans(
        data, starts, ends
    )
    shingles = word_hashes[:padded_length]
    for shift in range(1, shingle_size):
        shingles = shingles * GOLDEN_GAMMA + word_hashes[shift : padded_length + shift]
    shingles = mix64(shingles)

    shingle_ends = shingle_starts + np.maximum(n_words - shingle_size + 1, n_words > 0)
    return [
        sorted_distinct(shingles[start:end])
        for start, end in zip(shingle_starts.tolist(), shingle_ends.tolist())
    ]


def count_common(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values of ``left`` that appear in ``right``, which must be sorted and non-empty."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )
