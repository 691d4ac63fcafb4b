"""Exact top-k inner-product search using three-phase uniform threshold (TPUT; Cao and Wang, PODC 2004).

The dimensions are split into slices. For a given query, each slice produces a list of partial scores,
and a vector's score is the sum of its partial scores.

1. Each vector shard takes the top k entries of each list and reports their full scores. The k-th
   highest score across all shards is the cutoff, a lower bound on the final results.
2. Each query is sent to all shards with its cutoff. A vector can reach the cutoff only if one of its
   partial scores is at least ``cutoff / slices``, so only those vectors become candidates.
3. Full scores are computed for the candidates whose upper bound still meets the cutoff.

Work is partitioned into tiles of one query block by one vector shard. Both are bounded in size, so the
inputs can be arbitrarily large, and a tile returns at most k rows per query regardless of ties.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from trafficlens.llm.blocks import named
from trafficlens.operators.ranking import first_per_group
from trafficlens.workspace import materialize_as_table

SHARD_VECTORS = 8_192
BLOCK_QUERIES = 8_192
NUM_SLICES = 2
# Approximate number of partial scores per slice that a task holds in memory.
SCORE_BATCH_SIZE = 1 << 20
INT64_INFO = np.iinfo(np.int64)
# Dot products below this limit are exact in float64. Larger ones fall back to Python integers.
FLOAT64_EXACT_LIMIT = 1 << 52


def quantize(
    embeddings: DataFrame,
    scale: int = 1_024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each ``vec_id`` with its ``vector`` quantized to ``floor(scale * x)``, clamped to int64.

    Rows whose vector is null or has a null or non-finite component are dropped.
    """
    vector = named(vector_column).cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    quantized = transform(vector, lambda x: floor(x * scale))
    return embeddings.filter(is_finite).select(
        named(id_column).alias("vec_id"), quantized.alias("vector")
    )


def search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    slices: int = NUM_SLICES,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` vectors as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and a ``vector`` of integers, as produced by :func:`quantize`.
    Vectors with the same id as the query are excluded. Ranks start at 1, and ties are broken by
    ascending id. Shorter vectors are zero-padded, and scores are clamped to the int64 range. Rows with
    a null id are ignored. Duplicate rows in ``vectors`` are separate candidates, while queries are
    deduplicated by id, keeping the smallest vector. The last three parameters do not affect results.
    """
    if min(k, slices, shard_vectors, block_queries) < 1:
        raise ValueError(
            "k, slices, shard_vectors and block_queries must be at least 1"
        )
    columns = col("vec_id").cast("long").alias("id"), col("vector").cast(
        "array<long>"
    ).alias("vector")
    # Keep at most k copies of a row: a result cannot hold more, and they would all hash to one shard.
    vectors = first_per_group(
        vectors.select(*columns).dropna(), ["id", "vector"], ["id"], k
    )
    vectors = materialize_as_table(vectors, "vectors")
    queries = (
        queries.select(*columns)
        .dropna()
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    queries = materialize_as_table(queries, "queries")
    n_blocks = queries.count() // block_queries + 1
    n_shards = vectors.count() // shard_vectors + 1
    shards = _group_by_tile(
        vectors, block=_explode_buckets(n_blocks), shard=_hash_bucket(n_shards)
    )

    def search_all_tiles(query_df: DataFrame, select_candidates: Callable) -> DataFrame:
        tiles = _group_by_tile(
            query_df, block=_hash_bucket(n_blocks), shard=_explode_buckets(n_shards)
        ).cogroup(shards)
        tile_results = tiles.applyInArrow(
            lambda block, shard: _search_tile(
                block, shard, select_candidates, k, slices
            ),
            "query_id long, vec_id long, score long",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return tile_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    initial_top_k = search_all_tiles(
        queries.withColumn("cutoff", lit(INT64_INFO.min)),
        partial(_select_top_candidates, k),
    )
    cutoffs = initial_top_k.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score AS cutoff"
    )
    with_cutoffs = queries.join(cutoffs, "id", "left").withColumn(
        "cutoff", coalesce("cutoff", lit(INT64_INFO.min))
    )
    return search_all_tiles(with_cutoffs, _select_threshold_candidates)


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("id", "vector"), lit(n_buckets)).cast("int")


def _group_by_tile(df: DataFrame, block: Column, shard: Column):
    return df.select("*", block.alias("block"), shard.alias("shard")).groupBy(
        "block", "shard"
    )


class _PartialScores(NamedTuple):
    """Partial scores for a query batch, as ``partials[slice, query, vector]``, with query ids and cutoffs."""

    query_ids: np.ndarray
    cutoffs: np.ndarray
    partials: np.ndarray


def _select_top_candidates(
    k: int, lists: _PartialScores
) -> tuple[np.ndarray, np.ndarray]:
    """Phase one: return the query and vector indices of the entries in the top k of any slice."""
    is_top_k = np.zeros(lists.partials.shape[1:], bool)
    top_k_start = max(is_top_k.shape[1] - k, 0)
    for partial_scores in lists.partials:
        np.put_along_axis(
            is_top_k,
            np.argpartition(partial_scores, top_k_start, axis=1)[:, top_k_start:],
            True,
            axis=1,
        )
    return np.nonzero(is_top_k)


def _select_threshold_candidates(
    lists: _PartialScores,
) -> tuple[np.ndarray, np.ndarray]:
    """Phase two: select the entries that meet the threshold in any slice, then prune by upper bound."""
    thresholds = lists.cutoffs // len(lists.partials)
    query_idx, vector_idx = np.nonzero(
        (lists.partials >= thresholds[:, None]).any(axis=0)
    )
    upper_bounds = np.maximum(
        lists.partials[:, query_idx, vector_idx], thresholds[query_idx]
    ).sum(axis=0)
    can_meet_cutoff = upper_bounds >= lists.cutoffs[query_idx]
    return query_idx[can_meet_cutoff], vector_idx[can_meet_cutoff]


def _search_tile(
    block: pa.Table, shard: pa.Table, select_candidates: Callable, k: int, slices: int
) -> pa.Table:
    """Score the selected candidates and return each query's top k that meet its cutoff."""
    vec_ids = shard["id"].to_numpy()
    results = [np.zeros((3, 0), np.int64)]
    for batch in (
        _compute_partial_scores(block, shard, slices)
        if block.num_rows and shard.num_rows
        else ()
    ):
        query_idx, vector_idx = select_candidates(batch)
        scores = batch.partials[:, query_idx, vector_idx].sum(axis=0)
        meets_cutoff = scores >= batch.cutoffs[query_idx]
        query_idx = query_idx[meets_cutoff]
        candidate_ids = vec_ids[vector_idx[meets_cutoff]]
        scores = np.clip(scores[meets_cutoff], INT64_INFO.min, INT64_INFO.max).astype(
            np.int64
        )
        order = np.lexsort((candidate_ids, ~scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        results.append(
            np.stack(
                [batch.query_ids[query_idx[top_k]], candidate_ids[top_k], scores[top_k]]
            )
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _compute_partial_scores(
    block: pa.Table, shard: pa.Table, slices: int
) -> Iterator[_PartialScores]:
    """Yield a tile's partial scores in query batches. Vectors with the query's id score negative infinity."""
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (block, shard)
    )
    queries, vectors = _to_matrix(block["vector"], n_dims), _to_matrix(
        shard["vector"], n_dims
    )
    score_bound = n_dims * _max_abs(queries) * _max_abs(vectors)
    dtype = np.float64 if score_bound < FLOAT64_EXACT_LIMIT else object
    queries, vectors = (
        np.array_split(matrix.astype(dtype), slices, axis=1)
        for matrix in (queries, vectors)
    )

    query_ids = block["id"].to_numpy()
    vec_ids = shard["id"].to_numpy()
    raw_cutoffs = block["cutoff"].to_numpy()
    cutoffs = raw_cutoffs.astype(dtype)
    cutoffs[raw_cutoffs == INT64_INFO.min] = -score_bound
    batch_size = max(SCORE_BATCH_SIZE // len(vec_ids), 1)
    for batch_start in range(0, len(query_ids), batch_size):
        batch_rows = slice(batch_start, batch_start + batch_size)
        partials = np.stack(
            [
                query_slice[batch_rows] @ vector_slice.T
                for query_slice, vector_slice in zip(queries, vectors)
            ]
        )
        partials[:, query_ids[batch_rows, None] == vec_ids] = -np.inf
        yield _PartialScores(query_ids[batch_rows], cutoffs[batch_rows], partials)


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), n_dims), np.int64)
    matrix[np.arange(n_dims) < lengths[:, None]] = (
        pc.list_flatten(vectors).fill_null(0).to_numpy()
    )
    return matrix


def _max_abs(matrix: np.ndarray) -> int:
    return max(-int(matrix.min(initial=0)), int(matrix.max(initial=0)))
