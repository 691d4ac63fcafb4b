"""Helpers for applying vectorized functions to a DataFrame's text column in size-bounded blocks."""

from __future__ import annotations

import io
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from trafficlens.session import get_shuffle_partitions

Summary = TypeVar("Summary")

# Approximate number of text bytes per block. A block may overshoot its target by at most one text.
BLOCK_BYTES = 4 << 20
# Lower than Spark's 64 MB default, because Spark and the worker each hold several copies of a batch.
BATCH_BYTES = 8 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Factor by which the task count shrinks at each level of a tree reduction.
FAN_IN = 8


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(named(name).cast("string"), lit(""))


def get_passthrough_columns(keep: Iterable[str], added: Iterable[str]) -> list[str]:
    """Return the column names in ``keep`` that are not in ``added``, ignoring case."""
    added_names = {name.lower() for name in added}
    return [name for name in keep if name.lower() not in added_names]


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless already set. Query plans read it only at execution time."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.BinaryArray, pa.RecordBatch]]:
    """Split batches into blocks, yielding each block's texts (the first column) and its remaining columns."""
    for batch in batches:
        byte_ends = np.cumsum(
            pc.binary_length(batch.column(0)).to_numpy(), dtype=np.int64
        )
        n_blocks = max(round(byte_ends.max(initial=0) / block_bytes), 1)
        split_points = (
            np.searchsorted(
                byte_ends, np.arange(1, n_blocks) * byte_ends.max(initial=0) // n_blocks
            )
            + 1
        )
        for start, end in pairwise(sorted({0, *split_points.tolist(), batch.num_rows})):
            block = batch.slice(start, end - start)
            yield block.column(0).cast(pa.binary()), block.remove_column(0)
        # Otherwise the Arrow and numpy allocators each retain their peak memory, even while the worker is idle.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def map_blocks(
    df: DataFrame,
    text: Column,
    keep: Sequence[str],
    func: Callable[[pa.BinaryArray], Sequence[pa.Array | np.ndarray]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns followed by the computed ``schema`` columns, which replace any of the same name.

    ``func`` receives each block of ``text`` as bytes and returns one array per column. ``text`` must not be null.
    """
    use_small_batches(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    keep = get_passthrough_columns(keep, added_schema.names)
    input_df = df.select(
        text.cast("binary").alias("_text"),
        *(named(name).alias(f"_{i}") for i, name in enumerate(keep)),
    )
    output_schema = StructType([*input_df.schema.fields[1:], *added_schema.fields])
    output_names = output_schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, passthrough in iter_text_blocks(batches, block_bytes):
            yield pa.record_batch([*passthrough.columns, *func(texts)], output_names)

    return input_df.mapInArrow(append_columns, output_schema).toDF(
        *keep, *added_schema.names
    )


def iter_key_aligned_blocks(
    batches: Iterable[pa.RecordBatch], key: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks that never split a key's rows. Input must be sorted by ``key``, with text as the first column."""
    pending = []
    for texts, passthrough in iter_text_blocks(batches, block_bytes):
        block = passthrough.add_column(0, "text", texts)
        keys = passthrough[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, block.slice(0, last_group_start)])
            pending = []
        pending.append(block.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def summarize_texts(
    df: DataFrame,
    text: Column,
    summarize: Callable[[pa.BinaryArray], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary:
    """Aggregate all texts into one summary, merging within each partition and then by tree reduction.

    Summaries must be bounded in size, and ``merge`` may mutate its first argument. Only summaries are
    shuffled, and only the final one is collected to the driver.
    """

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
        return (summarize(texts) for texts, _ in iter_text_blocks(batches))

    def read_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
        return (
            _deserialize_summary(payload.as_py())
            for batch in batches
            for payload in batch.column(0)
        )

    use_small_batches(df.sparkSession)
    summaries = df.select(text.cast("binary")).mapInArrow(
        partial(_merge_partition_summaries, summarize_blocks, merge), "summary binary"
    )
    n_partitions = max(get_shuffle_partitions(df.sparkSession), 2)
    while n_partitions > 1:
        n_partitions = -(-n_partitions // FAN_IN)
        summaries = summaries.repartition(n_partitions).mapInArrow(
            partial(_merge_partition_summaries, read_summaries, merge), "summary binary"
        )
    rows = summaries.collect()
    return _deserialize_summary(rows[0].summary) if rows else summarize(pa.array([b""]))


def _merge_partition_summaries(
    read: Callable, merge: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merged = None
    for summary in read(batches):
        merged = summary if merged is None else merge(merged, summary)
    if merged is not None:
        buffer = io.BytesIO()
        with zstandard.open(
            buffer, "wb", zstandard.ZstdCompressor(1), closefd=False
        ) as stream:
            pickle.dump(merged, stream, pickle.HIGHEST_PROTOCOL)
        yield pa.record_batch({"summary": [buffer.getvalue()]})


def _deserialize_summary(payload: bytes) -> Summary:
    with zstandard.open(io.BytesIO(payload)) as stream:
        return pickle.load(stream)
