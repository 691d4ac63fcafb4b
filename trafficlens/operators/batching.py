"""Group the files in a manifest into batches for load jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from trafficlens.operators.manifests import KEY_COLUMN, SIZE_COLUMN, file_total_aggs
from trafficlens.operators.ranking import with_running_totals
from trafficlens.workspace import materialize

# Files per load job when loading from a staging area, or directly from the download location.
STAGED_BATCH_FILES = 9_000
DIRECT_BATCH_FILES = 500

# Efficient size range for a load job or a stored file.
MIN_LOAD_BYTES = 100_000_000
MAX_LOAD_BYTES = 500_000_000


def _div(dividend: Column, divisor: int) -> Column:
    if divisor < 1:
        raise ValueError("A batch must have room for at least one file")
    return call_function("div", dividend, lit(divisor))


def assign_batches_by_count(files: DataFrame, files_per_batch: int) -> DataFrame:
    """Assign a 1-based ``batch_no`` to consecutive groups of files in key order."""
    batch_no = _div(col("rows_before"), files_per_batch) + 1
    return with_running_totals(files, [KEY_COLUMN], SIZE_COLUMN).select(
        *files.columns, batch_no.alias("batch_no")
    )


def summarize_batches_by_count(files: DataFrame, **files_per_batch: int) -> DataFrame:
    """Return each batch's file count, total bytes and key range, for every named batch size."""
    assignments = (
        struct(
            lit(load_path).alias("load_path"),
            (_div(col("rows_before"), batch_size) + 1).alias("batch_no"),
        )
        for load_path, batch_size in files_per_batch.items()
    )
    return (
        with_running_totals(
            files.select(KEY_COLUMN, SIZE_COLUMN), [KEY_COLUMN], SIZE_COLUMN
        )
        .select(KEY_COLUMN, SIZE_COLUMN, inline(array(*assignments)))
        .groupBy("load_path", "batch_no")
        .agg(
            *file_total_aggs(),
            F.min(KEY_COLUMN).alias("first_key"),
            F.max(KEY_COLUMN).alias("last_key"),
        )
    )


def assign_batches_by_size(
    files: DataFrame,
    min_bytes: int = MIN_LOAD_BYTES,
    max_bytes: int = MAX_LOAD_BYTES,
    max_files: int = STAGED_BATCH_FILES,
) -> DataFrame:
    """Assign ``batch_no`` so that batches stay within the limits and at most one is undersized.

    Files are sorted by ascending size and packed in three phases:

    1. By count, as long as ``max_files`` files fit within ``max_bytes``.
    2. By cumulative size, splitting every ``max_bytes - min_bytes`` to leave room for the file
       that crosses a boundary. Only the last of these batches can be undersized.
    3. One file per batch, for files of at least ``min_bytes``. Only these can exceed ``max_bytes``.
    """
    if max_bytes < 3 * min_bytes:
        raise ValueError("max_bytes must be at least three times min_bytes")
    ranked = materialize(
        with_running_totals(
            files.select(KEY_COLUMN, SIZE_COLUMN),
            [SIZE_COLUMN, KEY_COLUMN],
            SIZE_COLUMN,
        )
    )
    row_index = col("rows_before")
    offset = col("amount_before")
    size = col(SIZE_COLUMN)
    groups = (
        ranked.filter(size < min_bytes)
        .groupBy(_div(row_index, max_files))
        .agg(*file_total_aggs(), F.max(offset).alias("last_offset"))
    )
    fits_by_count = (col("file_count") == max_files) & (col("total_bytes") <= max_bytes)
    n_small_files, last_offset, by_count_batches, by_count_bytes = (
        value or 0
        for value in groups.agg(
            F.sum("file_count"),
            F.max("last_offset"),
            count_if(fits_by_count),
            F.sum(when(fits_by_count, col("total_bytes"))),
        ).first()
    )
    stride = max_bytes - min_bytes
    by_count_files = by_count_batches * max_files
    by_size_batches = (
        (last_offset - by_count_bytes) // stride + 1
        if n_small_files > by_count_files
        else 0
    )
    batch_no = (
        when(row_index < by_count_files, _div(row_index, max_files))
        .when(
            row_index < n_small_files,
            _div(offset - by_count_bytes, stride) + by_count_batches,
        )
        .otherwise(row_index - n_small_files + by_count_batches + by_size_batches)
    )
    return ranked.select(KEY_COLUMN, SIZE_COLUMN, (batch_no + 1).alias("batch_no"))
