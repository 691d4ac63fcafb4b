"""Build a sequence packing plan from a histogram of chunk lengths.

A plan is a list of patterns, each repeated while enough chunks of its lengths remain. Plan size and
planning time depend only on the sequence length, not on the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout with ``copies[length]`` chunks of each length, repeated ``sequences`` times."""

    copies: Counter
    sequences: int


class ChunkInventory:
    """Remaining chunk counts, with lookup tables of the sums reachable with one, two and three lengths."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts.copy()
        self._singles = (counts > 0).astype(np.int64)
        self._pairs = np.convolve(self._singles, self._singles)[: len(counts)]
        self._triples = np.convolve(self._pairs, self._singles)[: len(counts)]

    def take(self, length: int, n_chunks: int) -> None:
        """Remove ``n_chunks`` chunks of ``length``. If none remain, remove its contributions to the sum tables."""
        self.counts[length] -= n_chunks
        if self.counts[length] == 0:
            self._singles[length] = 0
            unit_count = np.ones(1, np.int64)
            _subtract_shifted(self._pairs, length, 2 * self._singles)
            _subtract_shifted(self._pairs, 2 * length, unit_count)
            _subtract_shifted(self._triples, length, 3 * self._pairs)
            _subtract_shifted(self._triples, 2 * length, 3 * self._singles)
            _subtract_shifted(self._triples, 3 * length, unit_count)

    def complement(self, gap: int, available: np.ndarray) -> list[int] | None:
        """Find up to three lengths that sum to ``gap``, given the ``available`` count per length, or return None.

        Prefers fewer chunks of similar length, which saves the short chunks for gaps that need them.
        """
        if gap == 0:
            return []
        if available[gap]:
            return [gap]
        if self._pairs[gap] and (pair := _find_pair_with_sum(gap, available)):
            return pair
        if self._triples[gap]:
            candidates = np.arange(gap // 3, 0, -1)
            for length in candidates[
                (available[candidates] > 0) & (self._pairs[gap - candidates] > 0)
            ].tolist():
                remaining = available.copy()
                remaining[length] -= 1
                if pair := _find_pair_with_sum(gap - length, remaining):
                    return [*pair, length]
        return None


def plan_sequences(counts: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack ``counts[length]`` chunks of each length from 1 to the capacity (the last index).

    Each sequence starts with the longest remaining chunk and is filled exactly to capacity. Lengths
    for which no exact fill is found fall back to best-fit packing at the end.
    """
    inventory = ChunkInventory(counts)
    residual = np.zeros_like(counts)
    plan = []
    for longest in np.flatnonzero(counts)[::-1].tolist():
        while inventory.counts[longest]:
            if copies := _find_exact_fill(inventory, longest):
                n_sequences = int(
                    min(inventory.counts[length] // n for length, n in copies.items())
                )
                plan.append(PackingPattern(copies, n_sequences))
                for length, n in copies.items():
                    inventory.take(length, n * n_sequences)
            else:
                residual[longest] = inventory.counts[longest]
                inventory.take(longest, residual[longest])
    return plan + best_fit(residual)


def best_fit(counts: np.ndarray) -> list[PackingPattern]:
    """Pack by best-fit decreasing: assign each chunk, longest first, to the fullest sequence it fits in."""
    capacity = len(counts) - 1
    bins: list[tuple[int, PackingPattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(bins, length, key=_get_remaining_capacity)
            gap, pattern = (
                bins.pop(index)
                if index < len(bins)
                else (capacity, PackingPattern(Counter(), remaining))
            )
            n_copies = min(gap // length, remaining)
            n_filled = min(pattern.sequences, remaining // n_copies)
            remaining -= n_copies * n_filled
            extended_pattern = PackingPattern(
                pattern.copies + Counter({length: n_copies}), n_filled
            )
            insort(
                bins,
                (gap - n_copies * length, extended_pattern),
                key=_get_remaining_capacity,
            )
            if pattern.copies and n_filled < pattern.sequences:
                insort(
                    bins,
                    (gap, PackingPattern(pattern.copies, pattern.sequences - n_filled)),
                    key=_get_remaining_capacity,
                )
    return [pattern for _, pattern in bins]


def _get_remaining_capacity(entry: tuple[int, PackingPattern]) -> int:
    return entry[0]


def _find_exact_fill(inventory: ChunkInventory, first_length: int) -> Counter | None:
    """Find chunk counts that fill a sequence, greedily adding the longest chunks until the gap has a complement."""
    available = inventory.counts.copy()
    copies = Counter()
    gap = len(inventory.counts) - 1
    length, n_chunks = first_length, 1
    while True:
        copies[length] += n_chunks
        available[length] -= n_chunks
        gap -= n_chunks * length
        if (complement := inventory.complement(gap, available)) is not None:
            return copies + Counter(complement)
        lengths = np.flatnonzero(available[:gap])
        if len(lengths) == 0 or 2 * lengths[0] > gap:
            return None
        length = int(lengths[lengths <= gap - lengths[0]][-1])
        n_chunks = int(min(available[length], max(gap // length - 3, 1)))


def _find_pair_with_sum(total: int, available: np.ndarray) -> list[int] | None:
    candidates = np.arange(total // 2, 0, -1)
    matches = candidates[
        (available[candidates] > (2 * candidates == total))
        & (available[total - candidates] > 0)
    ]
    return [total - int(matches[0]), int(matches[0])] if len(matches) else None


def _subtract_shifted(
    sum_counts: np.ndarray, shift: int, decrements: np.ndarray
) -> None:
    target = sum_counts[shift : shift + len(decrements)]
    target -= decrements[: len(target)]
