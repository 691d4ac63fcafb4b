"""Exact SentencePiece token counts using a two-tier map-side lookup.

No BPE piece contains a space after a non-space character, so a text's token count is the sum over its
pre-tokens (a run of spaces plus the following word). Tier one is a broadcast hash table of token counts
for the most frequent pre-tokens. Tier two is a per-worker cache in front of the tokenizer.
Texts and their pre-tokens are never shuffled; each task emits only one summary of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from trafficlens.llm.blocks import map_blocks, summarize_texts, text_or_empty
from trafficlens.llm.buffers import (
    LOW_BYTE_MASKS,
    SPACE,
    flatten,
    read_uint64_words,
    mix64,
    lengths_to_offsets,
)
from trafficlens.llm.vocabulary import WorkerSingleton, WordCache, split_into_words

# Maximum number of pre-tokens in the broadcast table, at 34 bytes each.
TABLE_ENTRIES = 1 << 17
MISS_CACHE_WORDS = 1 << 18
# Each table key stores the pre-token inline, with its length in the sixteenth byte.
MAX_KEY_BYTES = 15

# SentencePiece's whitespace marker. Literal occurrences in a text are treated as spaces.
SPACE_MARK = "▁"
# A model that leaves this text unchanged neither normalizes characters nor trims spaces.
NORMALIZER_PROBE = "  Aﬁ\u00a0e\u0301\t\n  b "


def count_tokens(
    docs: DataFrame,
    model_path: str | Path,
    keep_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    table_entries: int = TABLE_ENTRIES,
) -> DataFrame:
    """Return ``keep_columns`` plus ``n_bytes`` and ``n_tokens``, which replace columns of the same name.

    Counts use the SentencePiece model without BOS or EOS tokens; strings such as ``<s>`` are treated
    as plain text. Null and empty texts have zero tokens. Every row is counted regardless of its id.
    ``table_entries`` limits the broadcast size and does not affect results. Models that normalize text
    or have pieces that span words are rejected, since their counts are not additive over pre-tokens.
    """
    model = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    _validate_no_cross_word_tokens(processor)
    text = text_or_empty(text_column)
    counts = summarize_texts(
        docs,
        text,
        partial(_count_pre_tokens, table_entries),
        partial(_merge_counts, table_entries),
    )
    top_pre_tokens = counts["values"].combine_chunks()
    table = _build_hash_table(
        _keys(top_pre_tokens), _encode_lengths(processor, top_pre_tokens).to_numpy()
    )
    counter = WorkerSingleton(docs.sparkSession, _TwoTierCounter, model, *table)
    return map_blocks(
        docs,
        text,
        keep_columns,
        lambda texts: counter.get().count(texts),
        "n_bytes long, n_tokens long",
    )


def _validate_no_cross_word_tokens(processor: SentencePieceProcessor) -> None:
    if processor.normalize(NORMALIZER_PROBE) != f" {NORMALIZER_PROBE}".replace(
        " ", SPACE_MARK
    ):
        raise ValueError(
            "The model must add a leading space and leave the text unchanged otherwise"
        )
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    if any(map(re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}").search, pieces)):
        raise ValueError("The model has pieces that span words")


def _pre_tokenize(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into pre-tokens, prepending a space to each non-empty text as the model does."""
    prefixes = pc.if_else(pc.equal(pc.binary_length(texts), 0), b"", b" ")
    return split_into_words(
        pc.binary_join_element_wise(prefixes, texts, b""), _find_space_run_starts
    )


def _find_space_run_starts(data: np.ndarray) -> np.ndarray:
    # Skipping a split is always safe, so checking only the last byte of SPACE_MARK is enough.
    previous = data[:-1]
    return (
        np.flatnonzero(
            (data[1:] == SPACE)
            & (previous != SPACE)
            & (previous != SPACE_MARK.encode()[-1])
        )
        + 1
    )


def _encode_lengths(
    processor: SentencePieceProcessor, pre_tokens: pa.BinaryArray
) -> pa.Array:
    """Return the token count of each pre-token.

    The first space is stripped because the model adds it back. A single space would then encode to
    nothing, so it is counted as one token.
    """
    stripped = [
        pre_token[1:].decode(errors="replace") for pre_token in pre_tokens.to_pylist()
    ]
    return pa.array(
        [max(len(ids), 1) for ids in processor.encode(stripped, num_threads=1)],
        pa.int64(),
    )


def _count_pre_tokens(entries: int, texts: pa.BinaryArray) -> pa.Table:
    counts = pa.Table.from_struct_array(pc.value_counts(_pre_tokenize(texts)[0]))
    fits_in_key = pc.less_equal(pc.binary_length(counts["values"]), MAX_KEY_BYTES)
    return _take_most_frequent(counts.filter(fits_in_key), entries)


def _merge_counts(entries: int, left: pa.Table, right: pa.Table) -> pa.Table:
    grouped = pa.concat_tables([left, right]).group_by("values", use_threads=False)
    return _take_most_frequent(
        grouped.aggregate([("counts", "sum")]).rename_columns(left.column_names),
        entries,
    )


def _take_most_frequent(counts: pa.Table, entries: int) -> pa.Table:
    return counts.take(np.argsort(-counts["counts"].to_numpy())[:entries])


def _keys(pre_tokens: pa.BinaryArray) -> np.ndarray:
    """Pack each pre-token into a key of two 64-bit words. Keys of oversized pre-tokens always miss."""
    data, offsets = flatten(pre_tokens)
    words = read_uint64_words(data, margin=8)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), MAX_KEY_BYTES + 1)
    low_words = words[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    high_words = words[starts + 8] & LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    return np.stack(
        [low_words, high_words | lengths.astype(np.uint64) << np.uint64(56)]
    )


def _hash_to_slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    return mix64(mix64(keys[0]) + keys[1]).view(np.int64) % n_slots


def _build_hash_table(
    keys: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a linear-probing hash table with a load factor below 0.5. Length 0 marks an empty slot."""
    n_slots = 2 * len(lengths) + 1
    slot_keys = np.zeros((2, n_slots), np.uint64)
    slot_lengths = np.zeros(n_slots, np.uint8)
    pending = np.arange(len(lengths))
    slots = _hash_to_slots(keys, n_slots)
    while len(pending):
        target_slots, first_indices = np.unique(slots, return_index=True)
        to_insert = first_indices[slot_lengths[target_slots] == 0]
        slot_keys[:, slots[to_insert]] = keys[:, pending[to_insert]]
        slot_lengths[slots[to_insert]] = lengths[pending[to_insert]]
        pending = np.delete(pending, to_insert)
        slots = (np.delete(slots, to_insert) + 1) % n_slots
    return slot_keys, slot_lengths


class _TwoTierCounter:
    def __init__(
        self, model: bytes, slot_keys: np.ndarray, slot_lengths: np.ndarray
    ) -> None:
        self._slot_keys = slot_keys
        self._slot_lengths = slot_lengths
        processor = SentencePieceProcessor(model_proto=model)
        self._misses = WordCache(partial(_encode_lengths, processor), MISS_CACHE_WORDS)

    def count(self, texts: pa.BinaryArray) -> list[np.ndarray]:
        pre_tokens, bounds = _pre_tokenize(texts)
        lengths = self._look_up(_keys(pre_tokens))
        miss_indices = np.flatnonzero(lengths == 0)
        lengths[miss_indices] = self._misses(pre_tokens.take(miss_indices)).to_numpy()
        return [
            np.diff(flatten(texts)[1]),
            np.diff(lengths_to_offsets(lengths)[bounds]),
        ]

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the stored token count for each key, or 0 on a miss."""
        n_slots = len(self._slot_lengths)
        lengths = np.zeros(keys.shape[1], np.int64)
        pending = np.arange(len(lengths))
        slots = _hash_to_slots(keys, n_slots)
        (low_words, high_words), (slot_low_words, slot_high_words) = (
            keys,
            self._slot_keys,
        )
        while len(pending):
            stored_lengths = self._slot_lengths[slots]
            is_match = (slot_low_words[slots] == low_words[pending]) & (
                slot_high_words[slots] == high_words[pending]
            )
            lengths[pending[is_match]] = stored_lengths[is_match]
            is_collision = ~is_match & (stored_lengths > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % n_slots
        return lengths
