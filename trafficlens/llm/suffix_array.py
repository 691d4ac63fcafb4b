"""Two-stage suffix sorting (Itoh and Tanaka, SPIRE 1999; Ko and Aluru, CPM 2003) of one block.

Stage one directly sorts the S-type suffixes, which are smaller than their successor. Stage two induces
the order of the remaining (L-type) suffixes: it scans the first-byte buckets in order and appends each
suffix's L-type predecessor to that predecessor's bucket. Suffixes are compared only to a given depth.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The terminator's suffix is S-type, so every induction chain has a starting point.
TERMINATOR = np.array([0x00, 0xFF], np.uint8)
# Number of suffix pairs per LCP batch, and the number of bytes compared in the first pass.
PAIR_BATCH_SIZE = 1 << 15
SHORT_PREFIX_BYTES = 16


def sort_suffixes(data: np.ndarray, is_selected: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of the selected suffixes, sorted by their first ``depth`` bytes.

    Each selected suffix must be at least ``depth`` bytes long.
    """
    text = np.concatenate([data, TERMINATOR, np.zeros(depth + 8, np.uint8)])
    is_selected = np.concatenate([is_selected, [False]])
    is_s_type = _compute_s_type_mask(text[: len(is_selected) + 1])
    is_required = _with_successors(is_selected, is_s_type)
    s_suffixes = _sort_directly(text, np.flatnonzero(is_required & is_s_type), depth)
    suffix_array = _induced_sort(text, s_suffixes, is_required & ~is_s_type)
    return suffix_array[is_selected[suffix_array]]


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent suffix pair, capped at ``depth``."""
    lengths = np.zeros(max(len(suffix_array) - 1, 0), np.int32)
    for batch_start in range(0, len(lengths), PAIR_BATCH_SIZE):
        pairs = np.arange(batch_start, min(batch_start + PAIR_BATCH_SIZE, len(lengths)))
        for width in (min(SHORT_PREFIX_BYTES, depth), depth):
            prefixes = sliding_window_view(data, width)
            differs = prefixes[suffix_array[pairs]] != prefixes[suffix_array[pairs + 1]]
            lengths[pairs] = first_mismatch = differs.argmax(axis=1)
            pairs = pairs[~differs[np.arange(len(pairs)), first_mismatch]]
            lengths[pairs] = width
    return lengths


def _compute_s_type_mask(text: np.ndarray) -> np.ndarray:
    """Return whether each position except the last is S-type, meaning the next different byte is larger."""
    changes = np.flatnonzero(text[:-1] != text[1:])
    return np.repeat(text[changes] < text[changes + 1], np.diff(changes, prepend=-1))


def _with_successors(is_selected: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend the selection with the successors needed for induction, through the next S-type suffix."""
    positions = np.arange(1, len(is_selected) + 1, dtype=np.int32)
    last_selected = np.maximum.accumulate(positions * is_selected)
    last_s_type = np.maximum.accumulate(positions * is_s_type)
    return np.concatenate([is_selected[:1], last_selected[1:] > last_s_type[:-1]])


def _sort_directly(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes as an integer, breaking ties on all ``depth`` bytes."""
    sort_keys = (
        sliding_window_view(text, 8)[starts].view(">u8").ravel().astype(np.uint64)
    )
    order = np.argsort(sort_keys)
    starts = starts[order]
    sort_keys = sort_keys[order]
    if depth > 8:
        equals_next = sort_keys[1:] == sort_keys[:-1]
        tied = np.flatnonzero(
            np.append(equals_next, False) | np.append(False, equals_next)
        )
        prefixes = (
            sliding_window_view(text, depth)[starts[tied]].view(f"S{depth}").ravel()
        )
        starts[tied] = starts[tied[np.argsort(prefixes, kind="stable")]]
    return starts


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, is_induced: np.ndarray
) -> np.ndarray:
    """Induce the full order from the sorted S-type suffixes. L-type suffixes come first in each bucket."""
    induces_predecessor = np.append(False, is_induced)
    bucket_bounds = np.searchsorted(text[s_suffixes], np.arange(257))
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    sorted_chunks = [s_suffixes[:0]]

    def scan(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        predecessors = suffixes[induces_predecessor[suffixes]] - 1
        if len(predecessors):
            predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
            buckets = text[predecessors]
            changes = np.flatnonzero(buckets[1:] != buckets[:-1]) + 1
            for start, end in pairwise([0, *changes.tolist(), len(buckets)]):
                queues[buckets[start]].append(predecessors[start:end])

    for bucket, (start, end) in enumerate(pairwise(bucket_bounds)):
        while queues[bucket]:
            pending, queues[bucket] = queues[bucket], []
            scan(np.concatenate(pending))
        if start < end:
            scan(s_suffixes[start:end])
    return np.concatenate(sorted_chunks)
