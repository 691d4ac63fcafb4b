"""Helpers for viewing Arrow binary arrays as flat numpy buffers and hashing byte spans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# The mask at index n keeps the first n bytes of a little-endian word.
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

SPACE = 0x20


def flatten(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's contiguous byte buffer and the offsets that delimit each value."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying the bytes. Inverse of :func:`flatten`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concatenate_runs(values: pa.BinaryArray, run_offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate ``values[run_offsets[i]:run_offsets[i + 1]]`` into a single value for each ``i``."""
    data, offsets = flatten(values)
    return unflatten(data, offsets[run_offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, from 0 through the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenate_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` over all ``(start, length)`` pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Like ``np.unique``, but much faster on short arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of True in ``mask``, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def read_uint64_words(data: np.ndarray, margin: int = 0) -> np.ndarray:
    """Read the little-endian 64-bit word at each byte offset, including ``margin`` bytes of trailing zero padding."""
    padded = np.concatenate([data, np.zeros(margin + 8, np.uint8)])
    return np.ndarray(len(data) + margin, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span ``data[start:end]``. Spans must be non-empty."""
    lengths = ends - starts
    word_counts = (lengths + 7) // 8
    byte_offsets = 8 * concatenate_ranges(0, word_counts)
    words = read_uint64_words(data)[np.repeat(starts, word_counts) + byte_offsets]
    remaining = np.repeat(lengths, word_counts) - byte_offsets
    words &= LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    words += mix64(remaining.astype(np.uint64))
    return np.add.reduceat(mix64(words), lengths_to_offsets(word_counts)[:-1])
