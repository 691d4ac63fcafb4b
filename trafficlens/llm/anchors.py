"""Anchor selection for sliding byte windows (minimizers: Roberts et al., Bioinformatics 2004).

A window's anchor is its leftmost k-gram with the minimum hash. It depends only on the window's bytes,
so identical windows have identical anchors at the same offset. Adjacent windows usually share an
anchor; a maximal run of such windows is an *anchor span*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trafficlens.llm.buffers import (
    LOW_BYTE_MASKS,
    GOLDEN_GAMMA,
    read_uint64_words,
    mix64,
)

# Number of windows processed per batch, sized so that the arrays fit in the CPU cache.
WINDOW_BATCH_SIZE = 1 << 15


class AnchorSpans(NamedTuple):
    """Anchor spans as parallel arrays in text order. Positions are relative to the start of the block."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor_start: np.ndarray
    anchor_hash: np.ndarray


def get_anchor_length(window: int) -> int:
    """Return the largest power of two up to a third of the window, so anchors rarely change or match by chance."""
    return 1 << max(window // 3, 1).bit_length() - 1


def find_anchor_spans(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> AnchorSpans:
    """Find the anchor spans in a block of texts. Each window fully inside a text belongs to exactly one span."""
    n_windows = len(data) - window + 1
    parts = [np.zeros((3, 0), np.int64)]
    for base in range(0, n_windows, WINDOW_BATCH_SIZE):
        start, anchor, hashes = _find_anchor_changes(
            data[base : base + WINDOW_BATCH_SIZE + window - 1], window
        )
        parts.append(np.stack([base + start, base + anchor, hashes.view(np.int64)]))
    changes = np.concatenate(parts, axis=1)
    start, anchor, hashes = changes[:, np.diff(changes[1], prepend=-1) != 0]

    row = np.searchsorted(offsets, anchor, "right") - 1
    end = np.minimum(np.append(start, n_windows)[1:], offsets[row + 1] - window + 1)
    start = np.maximum(start, offsets[row])
    return AnchorSpans(
        *(column[end > start] for column in (row, start, end - start, anchor, hashes))
    )


def _find_anchor_changes(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, with each new anchor's start and hash."""
    anchor_length = get_anchor_length(window)
    hashes = _hash_substrings(data, anchor_length)
    position_mask = np.uint64((1 << (WINDOW_BATCH_SIZE + window).bit_length()) - 1)
    min_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    n_candidates = window - anchor_length + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    start = np.flatnonzero(np.append(True, min_keys[1:] != min_keys[:-1]))
    anchor = (min_keys[start] & position_mask).astype(np.int64)
    return start, anchor, hashes[anchor]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the substring at each position using prefix doubling. ``length`` must be a power of two."""
    covered = min(length, 8)
    hashes = mix64(
        read_uint64_words(data)[: len(data) - covered + 1] & LOW_BYTE_MASKS[covered]
    )
    multiplier = GOLDEN_GAMMA
    while covered < length:
        hashes = hashes[:-covered] * multiplier + hashes[covered:]
        covered = 2 * covered
        multiplier = np.uint64(pow(int(multiplier), 2, 1 << 64))
    return hashes
