"""Best-fit packing: split tokenized documents only when necessary, and pack the chunks with little padding.

Spark computes a histogram of chunk lengths, :mod:`~trafficlens.llm.packing_plan` turns it into exact-fit
packing patterns, and each chunk is assigned a slot by its rank among chunks of the same length. The
packing is therefore global, while the driver collects only one count per length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from trafficlens.functions.columns import create_local_df
from trafficlens.llm.blocks import (
    get_passthrough_columns,
    map_blocks,
    named,
    text_or_empty,
)
from trafficlens.llm.buffers import (
    concatenate_runs,
    unflatten,
    flatten,
    lengths_to_offsets,
    concatenate_ranges,
)
from trafficlens.llm.packing_plan import PackingPattern, plan_sequences
from trafficlens.llm.vocabulary import ID_BYTES, WorkerSingleton, WordCache
from trafficlens.session import get_shuffle_partitions
from trafficlens.workspace import materialize_as_table

SEQUENCE_LENGTH = 4_096
# Larger blocks than usual, since each costs one pass over the worker's cache.
TOKENIZE_BLOCK_BYTES = 8 << 20
STRING_BATCH_SIZE = 256
# Sentinel word that rarely occurs in real text.
SEPARATOR = b" \x01 "
# If this text has the same token ids when encoded whole and word by word, the tokenizer discards whitespace.
WHITESPACE_PROBE = " One,  two\tthree's\n\n4 5\x0b.\x0c!\r\u0301é "


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text with a ``tokenizers`` file, append ``end_id``, and split every ``sequence_length`` tokens.

    Returns one row per chunk with the ``keep`` columns, then ``piece`` (zero-based chunk index), ``start``
    (token offset in the document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). These
    replace passthrough columns of the same name. A null or empty text yields one chunk containing only
    ``end_id``. Every row is processed, regardless of its id.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    encoder = WorkerSingleton(
        docs.sparkSession, _TextEncoder, Path(tokenizer_path).read_text("utf-8")
    )
    keep = get_passthrough_columns(keep, ["piece", "start", "length", "ids"])
    chunk_fn = partial(_encode_and_split, encoder, end_id, sequence_length)
    chunked = map_blocks(
        docs,
        text_or_empty(text_column),
        keep,
        chunk_fn,
        "ids array<binary>",
        TOKENIZE_BLOCK_BYTES,
    )
    return chunked.select(
        *map(named, keep), posexplode("ids").alias("piece", "ids")
    ).select(
        *map(named, keep),
        "piece",
        (col("piece").cast("long") * sequence_length).alias("start"),
        expr(f"length(ids) div {ID_BYTES}").alias("length"),
        "ids",
    )


def pack_chunks(chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, replacing existing columns of the same name.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row, including duplicates,
    gets its own slot. Raises ``ValueError`` if a ``length`` is null or not between 1 and ``sequence_length``.
    """
    spark = chunks.sparkSession
    row = struct(
        *map(named, get_passthrough_columns(chunks.columns, ["sequence_id", "offset"]))
    )
    hashed = materialize_as_table(
        chunks.select("length", xxhash64(row).alias("hash"), row.alias("row")), "pieces"
    )

    valid_length = when(col("length").between(1, sequence_length), col("length"))
    histogram = dict(hashed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {sequence_length}"
        )
    counts = np.array(
        [histogram.get(length, 0) for length in range(sequence_length + 1)], np.int64
    )

    slots = broadcast(_build_slot_table(spark, plan_sequences(counts)))
    assigned = (
        _rank_within_length(hashed)
        .join(slots, "length")
        .filter("rank >= first AND rank < end")
    )
    return assigned.select(
        "row.*",
        expr("first_sequence + (rank - first) div copies").alias("sequence_id"),
        expr("first_offset + (rank - first) % copies * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the chunk ``ids`` of each ``sequence_id`` in order, and list the chunks' start ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_chunks)
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Rank the chunks of each length from 0, salting by hash to avoid skew on common lengths."""
    salted = chunks.withColumn(
        "salt", pmod("hash", lit(get_shuffle_partitions(chunks.sparkSession)))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("before"))
    )
    index = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("hash", "row"))
        - 1
    )
    return salted.join(offsets, ["length", "salt"]).select(
        "length", "row", (col("before") + index).alias("rank")
    )


def _build_slot_table(spark: SparkSession, plan: list[PackingPattern]) -> DataFrame:
    """Build one row per pattern and length, with its rank range and its first chunk's sequence id and offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern in plan:
        offset = 0
        for length, copies in pattern.copies.items():
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.sequences
            rows.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += pattern.sequences
    schema = "length long, first long, end long, copies long, first_sequence long, first_offset long"
    return create_local_df(spark, rows, schema)


class _TextEncoder:
    """Encodes texts to token ids, caching the ids of each distinct word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *word_ids = self._ids(
            [WHITESPACE_PROBE.encode(), *WHITESPACE_PROBE.encode().split()]
        )
        self._separator_ids = self._ids([SEPARATOR])[0]
        self._cache = (
            WordCache(self._encode_words)
            if text_ids == list(chain.from_iterable(word_ids))
            else None
        )

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        if self._cache is None:
            return _encode_in_batches(self._encode_each, texts)
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        return concatenate_runs(
            self._cache(words.values.view(pa.binary())), words.offsets.to_numpy()
        )

    def _ids(self, strings: list[bytes]) -> list[list[int]]:
        decoded = [raw.decode(errors="replace") for raw in strings]
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]

    def _encode_each(self, strings: list[bytes]) -> pa.BinaryArray:
        ids = self._ids(strings)
        return unflatten(
            np.fromiter(chain.from_iterable(ids), "<u4"),
            ID_BYTES * lengths_to_offsets(list(map(len, ids))),
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        return _encode_in_batches(
            self._encode_joined if len(self._separator_ids) == 1 else self._encode_each,
            words,
        )

    def _encode_joined(self, words: list[bytes]) -> pa.BinaryArray:
        """Encode words as one joined text to halve the cost, or individually if any contains the separator token."""
        ids = np.array(self._ids([SEPARATOR.join([b"", *words, b""])])[0], "<u4")
        separators = np.flatnonzero(ids == self._separator_ids[0])
        if len(separators) != len(words) + 1:
            return self._encode_each(words)
        return unflatten(
            np.delete(ids, separators),
            ID_BYTES * (separators - np.arange(len(separators))),
        )


def _encode_in_batches(
    encode: Callable[[list[bytes]], pa.BinaryArray], strings: pa.BinaryArray
) -> pa.BinaryArray:
    batches = (
        strings.slice(start, STRING_BATCH_SIZE)
        for start in range(0, len(strings), STRING_BATCH_SIZE)
    )
    return pa.concat_arrays(
        [strings[:0], *(encode(batch.to_pylist()) for batch in batches)]
    )


def _encode_and_split(
    encoder: WorkerSingleton[_TextEncoder],
    end_id: int,
    sequence_length: int,
    texts: pa.BinaryArray,
) -> list[pa.Array]:
    data, offsets = flatten(encoder.get().encode(texts))
    ids = np.insert(data.view("<u4"), offsets[1:] // ID_BYTES, end_id)
    doc_offsets = offsets // ID_BYTES + np.arange(len(offsets))
    n_chunks = -(-np.diff(doc_offsets) // sequence_length)
    chunk_starts = np.repeat(
        doc_offsets[:-1], n_chunks
    ) + sequence_length * concatenate_ranges(0, n_chunks)
    chunks = unflatten(ids, ID_BYTES * np.append(chunk_starts, len(ids)))
    return [pa.ListArray.from_arrays(lengths_to_offsets(n_chunks), chunks)]
