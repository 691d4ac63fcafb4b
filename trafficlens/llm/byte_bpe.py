"""Byte-level BPE encoding and decoding with a ``.tiktoken`` ranks file.

For each block of its partition, a task deduplicates the words, applies the BPE merges to those not yet
cached on its worker (:mod:`~trafficlens.llm.merge_replay`), and reassembles the token ids in text order.
No shuffle is needed. Token ids are stored as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Sequence
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from trafficlens.llm.blocks import map_blocks, named, text_or_empty
from trafficlens.llm.buffers import (
    SPACE,
    concatenate_runs,
    unflatten,
    flatten,
    lengths_to_offsets,
)
from trafficlens.llm.merge_replay import build_merge_table, apply_merges
from trafficlens.llm.vocabulary import (
    ID_BYTES,
    WorkerSingleton,
    WordCache,
    split_into_words,
)

# Pre-tokenization regex used by GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Larger than the default block size, since each block costs one pass over the ranks and one over the worker's cache.
REPLAY_BLOCK_BYTES = 8 << 20


def encode(
    docs: DataFrame,
    ranks_path: str | Path,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row, returning the ``keep`` columns plus ``n_tokens`` and ``ids``.

    Output columns replace ``keep`` columns of the same name. Token ids match tiktoken's ``encode_ordinary``.
    ``with_decoded`` adds ``decoded``, the round-tripped bytes, in the same pass. Null and empty texts
    produce no tokens. Every row is encoded regardless of its document id. Invalid UTF-8 bytes are split
    like punctuation and preserved.
    """
    codec = _build_codec(docs.sparkSession, ranks_path)

    def encode_block(texts: pa.BinaryArray) -> list[pa.Array | np.ndarray]:
        ids = codec.get().encode(texts)
        columns = [np.diff(flatten(ids)[1]) // ID_BYTES, ids]
        return [*columns, codec.get().decode(ids)] if with_decoded else columns

    schema = "n_tokens long, ids binary" + (", decoded binary" if with_decoded else "")
    return map_blocks(
        docs, text_or_empty(text_column), keep, encode_block, schema, REPLAY_BLOCK_BYTES
    )


def decode(
    encoded_df: DataFrame,
    ranks_path: str | Path,
    keep: Sequence[str] = ("doc_id",),
    ids_column: str = "ids",
) -> DataFrame:
    """Return the ``keep`` columns plus the ``decoded`` bytes. Null ids decode as empty; unknown ids raise an error."""
    codec = _build_codec(encoded_df.sparkSession, ranks_path)
    ids = coalesce(named(ids_column), lit(b""))
    return map_blocks(
        encoded_df,
        ids,
        keep,
        lambda block: [codec.get().decode(block)],
        "decoded binary",
    )


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


def _build_codec(
    spark: SparkSession, ranks_path: str | Path
) -> WorkerSingleton[_Codec]:
    ranks = read_ranks(ranks_path)
    return WorkerSingleton(
        spark,
        _Codec,
        ranks,
        build_merge_table(ranks),
        _find_chars_unknown_to_tiktoken(),
    )


@cache
def _find_chars_unknown_to_tiktoken() -> str:
    """Return the letters and digits that ``regex`` recognizes but tiktoken's older Unicode version does not.

    tiktoken splits them like punctuation. It is used only to detect these characters, never to encode documents.
    """
    code_points = (
        np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    alphanumeric = "".join(regex.findall(r"[\p{L}\p{N}]+", code_points))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=r"[^\p{L}\p{N}]", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(encoding.encode_ordinary(alphanumeric)).decode()


def _find_phrase_boundaries(data: np.ndarray) -> np.ndarray:
    """Find phrase boundaries: offsets where the split pattern starts a match regardless of the preceding text."""
    return (
        np.flatnonzero((data[1:] == SPACE) & (data[:-1] > SPACE) & (data[:-1] < 0x7F))
        + 1
    )


class _Codec:
    def __init__(
        self,
        ranks: dict[bytes, int],
        merges: tuple[np.ndarray, np.ndarray],
        unknown_chars: str,
    ) -> None:
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._merges = merges
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._unknown = frozenset(unknown_chars)
        self._as_punctuation = dict.fromkeys(map(ord, unknown_chars), "?")
        self._phrases = WordCache(self._encode_phrases)

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        phrases, bounds = split_into_words(texts, _find_phrase_boundaries)
        return concatenate_runs(self._phrases(phrases), bounds)

    def decode(self, ids: pa.BinaryArray) -> pa.BinaryArray:
        data, offsets = flatten(ids)
        if (offsets % ID_BYTES).any():
            raise ValueError(f"Ids must take {ID_BYTES} bytes each")
        tokens = self._tokens.take(data.view("<u4"))
        if tokens.null_count:
            raise ValueError("An id is not in the vocabulary")
        return concatenate_runs(tokens, offsets // ID_BYTES)

    def _encode_phrases(self, phrases: pa.BinaryArray) -> pa.BinaryArray:
        phrase_words = [self._words(phrase) for phrase in phrases.to_pylist()]
        phrase_offsets = lengths_to_offsets(list(map(len, phrase_words)))
        words = pa.array(
            chain.from_iterable(phrase_words), pa.binary()
        ).dictionary_encode()
        data, offsets = flatten(words.dictionary)
        ids, bounds = apply_merges(self._byte_ranks[data], offsets, self._merges)
        return concatenate_runs(
            unflatten(ids.astype("<u4"), ID_BYTES * bounds).take(words.indices),
            phrase_offsets,
        )

    def _words(self, phrase: bytes) -> list[bytes]:
        text = phrase.decode(errors="surrogateescape")
        if text.isascii() or self._unknown.isdisjoint(text):
            words = self._pattern.findall(text)
        else:
            matches = self._pattern.finditer(text.translate(self._as_punctuation))
            words = [text[match.start() : match.end()] for match in matches]
        return [word.encode(errors="surrogateescape") for word in words]
