"""Vectorized byte-pair encoding (BPE) that applies a vocabulary's merges to a batch of words.

All words are stored in one linked list of tokens. An inverted index maps each token pair, keyed by its
merge rank, to the positions where it occurs. Ranks are processed in ascending order across all words at
once, and only the neighbours of a merged pair are looked up and reindexed.

For any trained vocabulary, this is equivalent to merging each word separately, lowest rank and leftmost
first, because a token always ranks after the two tokens it was merged from.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

from trafficlens.llm.buffers import lengths_to_offsets

NO_TOKEN = -1


def build_merge_table(ranks: Mapping[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of all mergeable token pairs and the ranks of the resulting tokens."""
    merges = sorted(
        (_pair_key(ranks[token[:split]], ranks[token[split:]]), rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    )
    # Append a maximum-value sentinel key so that binary search results are always in bounds.
    keys, merged_ranks = np.array(
        [*merges, (np.iinfo(np.int64).max, NO_TOKEN)], np.int64
    ).T
    return keys.copy(), merged_ranks.copy()


def apply_merges(
    tokens: np.ndarray, offsets: np.ndarray, table: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to the words ``tokens[offsets[i]:offsets[i + 1]]`` and return the new tokens and offsets."""
    token_list = _TokenLinkedList(tokens, offsets, table)
    while token_list.pending:
        token_list.merge(heappop(token_list.pending))
    has_token = token_list.token[:-1] != NO_TOKEN
    return token_list.token[:-1][has_token], lengths_to_offsets(has_token)[offsets]


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left << 32 | right


class _TokenLinkedList:
    """Array-backed doubly linked list of tokens. Both ends of each word link to an empty sentinel node."""

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        table: tuple[np.ndarray, np.ndarray],
    ) -> None:
        sentinel = len(tokens)
        self.token = np.append(tokens.astype(np.int64), NO_TOKEN)
        self.pending: list[int] = []
        self._keys, self._merged = table
        self._before = np.arange(-1, sentinel)
        self._after = np.arange(1, sentinel + 2)
        self._before[offsets] = self._after[offsets - 1] = sentinel
        self._pair_rank = np.full(sentinel + 1, NO_TOKEN)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._index_pairs(np.arange(sentinel))

    def merge(self, rank: int) -> None:
        """Merge the remaining pairs with this rank. In overlapping runs, merge every other pair from the left."""
        left = np.sort(np.concatenate(self._positions.pop(rank)))
        left = left[
            (self._pair_rank[left] == rank) & np.append(True, left[1:] != left[:-1])
        ]
        if (overlaps := self._after[left[:-1]] == left[1:]).any():
            indices = np.arange(len(left))
            run_starts = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            left = left[(indices - run_starts) % 2 == 0]
        if len(left):
            right = self._after[left]
            self.token[left] = rank
            self.token[right] = self._pair_rank[right] = NO_TOKEN
            self._after[left] = next_positions = self._after[right]
            self._before[next_positions] = left
            self._index_pairs(np.concatenate([self._before[left], left]))

    def _index_pairs(self, positions: np.ndarray) -> None:
        keys = _pair_key(self.token[positions], self.token[self._after[positions]])
        table_indices = self._keys.searchsorted(keys)
        self._pair_rank[positions] = ranks = np.where(
            self._keys[table_indices] == keys, self._merged[table_indices], NO_TOKEN
        )
        sort_order = ranks.argsort()
        positions = positions[sort_order]
        ranks = ranks[sort_order]
        group_starts = np.flatnonzero(ranks != np.append(NO_TOKEN, ranks[:-1]))
        for rank, (start, end) in zip(
            ranks[group_starts].tolist(), pairwise([*group_starts.tolist(), len(ranks)])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heappush(self.pending, rank)
            self._positions[rank].append(positions[start:end])
