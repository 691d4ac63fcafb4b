"""Suffix-array deduplication: find and remove long substrings that occur more than once in a corpus.

The corpus's suffix array is built in independent partitions. Identical windows have identical anchors
(see :mod:`~trafficlens.llm.anchors`), so suffixes are partitioned by anchor. A segment (or stretch) is
a run of consecutive windows that share an anchor.

1. Count anchors. Windows whose anchor occurs only once cannot be duplicates and are never shuffled.
2. Extract the remaining segments. Identical segments are aggregated into one row with a count, and
   skewed groups are split using more of the bytes around their anchor.
3. Sort the suffixes of each task's groups in two stages (:mod:`~trafficlens.llm.suffix_array`). A
   window is a duplicate if the adjacent suffixes that start with it total at least two occurrences.
4. Join the duplicate ranges back to the segment positions and merge them into spans.

Equality is determined by comparing bytes. Hashes are used only as partition and join keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from trafficlens.llm.anchors import get_anchor_length, find_anchor_spans
from trafficlens.llm.blocks import (
    get_passthrough_columns,
    map_blocks,
    named,
    iter_text_blocks,
    text_or_empty,
    iter_key_aligned_blocks,
)
from trafficlens.llm.buffers import (
    unflatten,
    flatten,
    lengths_to_offsets,
    concatenate_ranges,
)
from trafficlens.llm.suffix_array import compute_lcp_array, sort_suffixes
from trafficlens.workspace import Materializer, materialize_as_table, scratch_tables

MIN_LENGTH = 200
# Maximum number of distinct segments per group in a single task.
MAX_GROUP_SEGMENTS = 2_000
# Approximate block size for suffix sorting, and the number of segments extracted per batch.
SORT_BLOCK_BYTES = 1 << 20
SEGMENT_BATCH_SIZE = 8_192

# Join key that tolerates null or duplicate ids. Rows with the same key have the same spans.
ROW_KEY = ("id_hash", "text_hash")


def find_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_group_stretches: int = MAX_GROUP_SEGMENTS,
) -> DataFrame:
    """Return ``docs`` with a ``repeats`` column of duplicate spans, replacing any existing one.

    The column lists, in order, the maximal ``(start, end)`` spans covered by substrings of
    ``min_length`` bytes that also occur at another position. Spans are zero-based, end-exclusive UTF-8
    byte offsets. Every occurrence is reported, including the first, those in the same text and those
    that overlap. Matches never cross document boundaries. Null or empty texts and texts shorter than
    ``min_length`` have no spans. Each row is a document regardless of id, so duplicate rows match.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    content = text_or_empty(text_column).cast("binary")
    key_columns = [
        xxhash64(named(id_column)).alias("id_hash"),
        xxhash64(content).alias("text_hash"),
    ]
    texts = docs.select(content.alias("text"), *key_columns).filter(
        length("text") >= min_length
    )

    with scratch_tables(docs.sparkSession, "suffixes") as materialize:
        segments = materialize(
            _find_shared_segments(
                texts, materialize(_find_unique_segments(texts, min_length)), min_length
            )
        )
        segments = _split_skewed_groups(
            segments, min_length, max_group_stretches, materialize
        )
        covered_ranges = materialize(_covered_bytes(segments, min_length))
        spans = materialize_as_table(_merge_spans(segments, covered_ranges), "repeats")

    keyed_docs = docs.select(
        struct(*map(named, get_passthrough_columns(docs.columns, ["repeats"]))).alias(
            "doc"
        ),
        *key_columns,
    )
    repeats = coalesce("repeats", array()).alias("repeats")
    return keyed_docs.join(spans.hint("shuffle_hash"), list(ROW_KEY), "left").select(
        "doc.*", repeats
    )


def remaining_bytes(
    text_column: str = "text", whole_characters: bool = False
) -> Column:
    """Concatenate the bytes of a text that fall outside its ``repeats`` spans.

    With ``whole_characters``, partially covered characters are also removed to keep the result valid UTF-8.
    """

    def remove_spans(content: Column) -> Column:
        def align_to_boundary(offset: Column, step: int) -> Column:
            if not whole_characters:
                return offset
            candidates = [offset + step * distance for distance in range(4)]
            return coalesce(
                *(
                    when(~_is_utf8_continuation(content, pos), pos)
                    for pos in candidates
                ),
                offset,
            )

        starts = transform(
            array_prepend("repeats.end", 0), lambda offset: align_to_boundary(offset, 1)
        )
        ends = array_append("repeats.start", length(content))
        ends = transform(ends, lambda offset: align_to_boundary(offset, -1))
        parts = zip_with(
            starts, ends, lambda start, end: substring(content, start + 1, end - start)
        )
        return array_join(parts.cast("array<string>"), "").cast("binary")

    # The lambda makes Spark cast the text to binary once rather than once per span.
    return transform(array(text_or_empty(text_column).cast("binary")), remove_spans)[0]


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each text, extended to character boundaries.

    Rows whose text is removed entirely are dropped. Texts without spans, including nulls, are unchanged.
    """
    passthrough = struct(
        *map(named, get_passthrough_columns(docs.columns, [text_column]))
    )
    rows = docs.select(
        named(id_column).alias("doc_id"),
        named(text_column).alias("text"),
        passthrough.alias("doc"),
    )
    has_repeats = size("repeats") > 0
    remaining_text = when(
        has_repeats, remaining_bytes(whole_characters=True).cast("string")
    ).otherwise(col("text"))
    # The explode stops Spark from inlining the span removal into the filter below.
    cleaned = find_repeats(rows, min_length).select(
        "doc", "repeats", explode(array(remaining_text)).alias("rest")
    )
    columns = (
        col("rest") if name == text_column else col("doc")[name]
        for name in docs.columns
    )
    return (
        cleaned.filter(~has_repeats | (col("rest") != ""))
        .select(*columns)
        .toDF(*docs.columns)
    )


def _is_utf8_continuation(content: Column, offset: Column) -> Column:
    return substring(content, offset + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))


def _find_unique_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return, per row, the indices of the segments whose anchor occurs only once in the corpus.

    Finding unique rather than shared segments takes one aggregation and no join, so each anchor
    costs one shuffled row per task regardless of its frequency.
    """
    anchor_lists = map_blocks(
        texts,
        col("text"),
        ROW_KEY,
        partial(_compute_anchor_hashes, window),
        "anchors array<long>",
    )
    anchors = anchor_lists.select(
        *ROW_KEY, posexplode("anchors").alias("number", "anchor")
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        count("*").alias("occurrences"),
        *(F.min(name).alias(name) for name in (*ROW_KEY, "number")),
    )
    return (
        anchor_counts.filter("occurrences = 1")
        .groupBy(*ROW_KEY)
        .agg(collect_list("number").alias("lone"))
    )


def _compute_anchor_hashes(window: int, texts: pa.BinaryArray) -> list[pa.Array]:
    anchor_spans = find_anchor_spans(*flatten(texts), window)
    bounds = np.searchsorted(anchor_spans.row, np.arange(len(texts) + 1))
    return [pa.ListArray.from_arrays(bounds, anchor_spans.anchor_hash)]


def _find_shared_segments(
    texts: DataFrame, unique_segments: DataFrame, window: int
) -> DataFrame:
    """Return the position, ``text``, ``group`` and ``digest`` of each segment with a non-unique anchor.

    Periodic text produces runs of identical segments. Each run is collapsed into its first segment,
    and ``echo`` holds the number of additional bytes that the run covers.
    """
    schema = "id_hash long, text_hash long, start int, echo int, anchor_offset int, group long, text binary"
    joined = texts.join(
        unique_segments.hint("shuffle_hash"), list(ROW_KEY), "left"
    ).select("text", *ROW_KEY, "lone")
    return _with_digest(joined.mapInArrow(partial(_extract_segments, window), schema))


def _with_digest(stretches: DataFrame) -> DataFrame:
    return stretches.withColumn("digest", unhex(substring(sha2("text", 256), 1, 32)))


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts, rows in iter_text_blocks(batches):
        data, offsets = flatten(texts)
        anchor_spans = find_anchor_spans(data, offsets, window)
        row_starts = np.searchsorted(
            anchor_spans.row, pc.list_parent_indices(rows["lone"]).to_numpy()
        )
        shared_indices = np.delete(
            np.arange(len(anchor_spans.row)),
            row_starts + rows["lone"].flatten().to_numpy(),
        )
        for batch_start in range(0, len(shared_indices), SEGMENT_BATCH_SIZE):
            batch_indices = shared_indices[
                batch_start : batch_start + SEGMENT_BATCH_SIZE
            ]
            row, start, n_windows, anchor_start, anchor_hash = (
                column[batch_indices] for column in anchor_spans
            )
            lengths = n_windows + window - 1
            text = unflatten(
                data[concatenate_ranges(start, lengths)], lengths_to_offsets(lengths)
            )
            continues_run = np.asarray(pc.equal(text[1:], text[:-1])) & (
                np.diff(start) == n_windows[:-1]
            )
            continues_run &= np.diff(row) == 0
            run_first, run_last = np.flatnonzero(
                np.append(True, ~continues_run)
            ), np.flatnonzero(np.append(~continues_run, True))
            yield pa.record_batch(
                {
                    **{name: rows[name].take(row[run_first]) for name in ROW_KEY},
                    "start": (start - offsets[row])[run_first].astype(np.int32),
                    "echo": (start[run_last] - start[run_first]).astype(np.int32),
                    "anchor_offset": (anchor_start - start)[run_first].astype(np.int32),
                    "group": anchor_hash[run_first],
                    "text": text.take(run_first),
                }
            )


def _split_skewed_groups(
    stretches: DataFrame, window: int, max_segments: int, materialize: Materializer
) -> DataFrame:
    """Split groups with over ``max_segments`` distinct segments into bands, then single windows if needed."""
    unskewed_dfs = []
    for band_width in (isqrt(window), 1):
        group_sizes = (
            stretches.select("group", "digest").distinct().groupBy("group").count()
        )
        skewed_groups = materialize(
            group_sizes.filter(col("count") > max_segments).select("group")
        )
        if skewed_groups.isEmpty():
            break
        unskewed_dfs.append(stretches.join(skewed_groups, "group", "left_anti"))
        stretches = materialize(
            _regroup_by_band(
                stretches.join(skewed_groups, "group", "left_semi"), window, band_width
            )
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, stretches)


def _regroup_by_band(stretches: DataFrame, window: int, band_width: int) -> DataFrame:
    """Regroup windows by their anchor offset band and by the bytes common to that band.

    Every window with an anchor offset between ``min_offset`` and ``max_offset`` contains the
    ``min_offset`` bytes before the anchor and the ``window - max_offset`` bytes starting at it, so
    identical windows stay in the same group.
    """
    anchor_offset = col("anchor_offset")
    last_window = length("text") - window
    bands = sequence(
        ((anchor_offset - last_window) / band_width).cast("int"),
        (anchor_offset / band_width).cast("int"),
    )
    min_offset = col("band") * band_width
    max_offset = least(
        min_offset + band_width - 1, lit(window - get_anchor_length(window))
    )
    first_start = greatest(anchor_offset - max_offset, lit(0))
    last_start = least(anchor_offset - min_offset, last_window)
    common_bytes = substring(
        "text", anchor_offset - min_offset + 1, min_offset + window - max_offset
    )
    regrouped = stretches.withColumn("band", explode(bands)).select(
        *ROW_KEY,
        (col("start") + first_start).alias("start"),
        "echo",
        (anchor_offset - first_start).alias("anchor_offset"),
        xxhash64("band", common_bytes).alias("group"),
        substring("text", first_start + 1, last_start - first_start + window).alias(
            "text"
        ),
    )
    return _with_digest(regrouped)


def _covered_bytes(stretches: DataFrame, window: int) -> DataFrame:
    """Return the byte range covered by duplicate windows for each ``digest``.

    A segment's windows all overlap, so the covered bytes form a single span.
    """
    copies = count("*") + count_if(col("echo") > 0)
    distinct_segments = stretches.groupBy("text", "group", "digest").agg(
        copies.alias("copies")
    )
    partitioned = distinct_segments.repartition("group").sortWithinPartitions("group")
    schema = "digest binary, covered_from int, covered_to int"
    return partitioned.mapInArrow(partial(_find_repeated_windows, window), schema)


def _find_repeated_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_key_aligned_blocks(batches, "group", SORT_BLOCK_BYTES):
        data, offsets = flatten(block["text"])
        n_windows = np.diff(offsets) - window + 1
        occurrences = np.zeros(len(data), np.int8)
        copies = np.minimum(block["copies"].to_numpy(), 2)
        occurrences[concatenate_ranges(offsets[:-1], n_windows)] = np.repeat(
            copies, n_windows
        )

        suffix_array = sort_suffixes(data, occurrences > 0, window)
        run_ids = lengths_to_offsets(
            compute_lcp_array(data, suffix_array, window) < window
        )
        repeat_starts = np.sort(
            suffix_array[np.bincount(run_ids, occurrences[suffix_array])[run_ids] > 1]
        )

        bounds = np.searchsorted(repeat_starts, offsets)
        matched_rows = np.flatnonzero(np.diff(bounds))
        yield pa.record_batch(
            {
                "digest": block["digest"].take(matched_rows),
                "covered_from": (
                    repeat_starts[bounds[matched_rows]] - offsets[matched_rows]
                ).astype(np.int32),
                "covered_to": (
                    repeat_starts[bounds[matched_rows + 1] - 1]
                    - offsets[matched_rows]
                    + window
                ).astype(np.int32),
            }
        )


def _merge_spans(stretches: DataFrame, covered_ranges: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into a ``repeats`` array for each row that has any."""
    span = expr(
        "struct(start + covered_from AS start, start + covered_to + echo AS end)"
    )
    joined = stretches.join(covered_ranges.hint("shuffle_hash"), "digest")
    spans_by_row = joined.groupBy(*ROW_KEY).agg(collect_set(span).alias("spans"))

    def merge_sorted(spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(left["end"] < right["start"], lit(True))

        opening_spans = F.filter(
            spans, lambda span, i: has_gap(get(spans, i - 1), span)
        )
        closing_spans = F.filter(
            spans, lambda span, i: has_gap(span, get(spans, i + 1))
        )
        return zip_with(
            opening_spans,
            closing_spans,
            lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
        )

    return spans_by_row.select(
        *ROW_KEY,
        transform(array(sort_array("spans")), merge_sorted)[0].alias("repeats"),
    )
