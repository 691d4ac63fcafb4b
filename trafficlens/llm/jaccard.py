"""Exact Jaccard similarity join on word shingles, using prefix filtering with multiple global orderings.

Under any global token ordering, two sets that meet the threshold share a token within short prefixes
(Rong et al., "Efficient and scalable processing of string similarity join", TKDE 2013). The primary
ordering puts rare shingles first, and its prefixes form the inverted index. The secondary orderings sort
by fingerprint, each from a different starting point. Only pairs that pass every filter are verified.

Groups are found without enumerating their pairs. Early rounds compare each token's posting list with one
pivot and merge the matches into groups. The final round checks all remaining candidates, but only across
different groups. Long posting lists are split into blocks so that a hot token does not skew one task.

Shingles are compared by 64-bit fingerprint. Nothing else is approximate.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import iadd
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    pmod,
    posexplode_outer,
    sequence,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from trafficlens.functions.columns import create_empty_df
from trafficlens.llm.blocks import (
    BLOCK_BYTES,
    map_blocks,
    named,
    summarize_texts,
    text_or_empty,
    iter_key_aligned_blocks,
)
from trafficlens.llm.buffers import lengths_to_offsets
from trafficlens.llm.shingles import count_common, build_shingle_sets
from trafficlens.operators.components import connected_components
from trafficlens.operators.skew import lookup_join
from trafficlens.workspace import Materializer, materialize_as_table, scratch_tables

# Shingles are counted in a sketch with this many cells, and the counts are broadcast as 16-bit logarithms.
# They only determine token order, so neither collisions nor rounding can cause a missed match.
SKETCH_CELLS = 1 << 22
LEVELS_PER_LOG = 2_048
# A shingle whose sketch count exceeds the median by this many documents is salted across tasks.
FREQUENT_EXCESS = 1_000
# Target weight of a posting list block. A document's weight is its shingle count plus a fixed overhead.
BLOCK_WEIGHT = 500_000
DOC_FREQUENCY_WEIGHT = 1_000
# Use pivots above this many candidate pairs per posting: in the first round, then while rounds find matches.
INITIAL_PAIRS_PER_POSTING = 4
PAIRS_PER_POSTING = 1_000
# Maximum number of 64-bit words in the broadcast bitmap of documents to verify.
BITMAP_WORDS = 1 << 20

POSTING_COLUMNS = ("token", "doc", "size", "reach", "previous")


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: sets of ``width``-word shingles match at a Jaccard similarity of ``percent`` or more.

    ``orders`` is the number of global orderings used to filter candidates. It does not affect results.
    """

    percent: int = 80
    width: int = 5
    orders: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1 or self.orders < 1:
            raise ValueError(
                f"{self} needs a percent from 1 to 100, and a positive width and orders"
            )

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that guarantees overlap with every matching set, under any ordering."""
        return min(size, size * (100 - self.percent) // 100 + 1)


def find_similarity_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles`` and ``component_id`` (its connected component's minimum id).

    A text that is null or has no words has no shingles and matches nothing. A row with a null id also
    matches nothing and gets a null component. Rows that share an id keep their own shingle counts but
    form a single node with the matches of all their texts. Other columns are ignored.
    """
    return _compute_groups(
        _select_texts(docs, id_column, text_column), similarity
    ).withColumnRenamed("doc", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep rows with the minimum id in their :func:`find_similarity_groups` group, and rows with a null id.

    Rows with the same id and text are deduplicated. The schema is unchanged.
    """
    duplicates_df = _compute_groups(
        _select_texts(docs, id_column, text_column), similarity
    ).filter("doc != component_id")
    keyed_df = docs.select(
        named(id_column).cast("long").alias("doc"), struct("*").alias("row")
    )
    text = col("row")[text_column]
    # Partition null-id rows by text hash to avoid skew. The join and the window share one shuffle.
    partition_key = coalesce("doc", xxhash64(text)).alias("home")
    duplicates_df = duplicates_df.select(col("doc").alias("follower"))
    is_duplicate = (col("home") == col("follower")) & col("doc").isNotNull()
    representatives_df = keyed_df.select("*", partition_key).join(
        duplicates_df, is_duplicate, "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("home", xxhash64(text)).orderBy("doc")
    )
    return (
        representatives_df.withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )


class SimilarityJoinResult(NamedTuple):
    """All similar pairs in a corpus, with exact duplicates represented by their minimum id.

    ``pairs`` has the representative ids ``a < b`` and their ``jaccard`` similarity.
    ``members`` has each row's id, its ``representative`` and ``n_links``, the number of other rows it matches.
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarityJoinResult:
    """Compute the full similarity join, which is quadratic in group size, unlike :func:`find_similarity_groups`.

    Rows with a null id are excluded, and texts without words have no matches.
    """
    texts = (
        _select_texts(docs, id_column, text_column)
        .dropna()
        .withColumn("digest", unhex(sha2("text", 256)))
    )
    with scratch_tables(docs.sparkSession, "jaccard") as materialize:
        digests_df = materialize(
            texts.select(
                "doc",
                "digest",
                col("text").rlike(r"[^\x20\x09-\x0D]").alias("has_words"),
            )
        )
        representatives_df = materialize(
            digests_df.groupBy("digest").agg(
                F.min("doc").alias("doc"), count("*").alias("copies")
            )
        )
        distinct_texts_df = materialize(
            texts.join(representatives_df, ["doc", "digest"], "left_semi").drop(
                "digest"
            )
        )
        postings_df = _find_candidate_postings(
            _select_postings(
                materialize(_build_prefix_index(distinct_texts_df, similarity))
            ),
            materialize,
        )
        candidates = _generate_candidate_pairs(
            postings_df.filter("label != leader"), postings_df
        )
        matches_df = _verify_candidates(
            materialize(_tiles(candidates)),
            distinct_texts_df,
            similarity,
            spanning=False,
        )
        pairs_df = materialize_as_table(
            matches_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "jaccard"),
            "links",
        )

        symmetric_pairs_df = pairs_df.selectExpr(
            "inline(array((a AS own, b AS doc), (b AS own, a AS doc)))"
        )
        match_counts_df = (
            lookup_join(symmetric_pairs_df, representatives_df, "doc")
            .groupBy("own")
            .sum("copies")
            .toDF("doc", "linked")
        )
        representatives_df = representatives_df.join(
            match_counts_df, "doc", "left"
        ).withColumnRenamed("doc", "representative")
        n_links = F.expr("if(has_words, copies - 1, 0) + coalesce(linked, 0)").alias(
            "n_links"
        )
        members_df = lookup_join(digests_df, representatives_df, "digest").select(
            col("doc").alias(id_column), "representative", n_links
        )
        return SimilarityJoinResult(
            pairs_df, materialize_as_table(members_df, "members")
        )


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        text_or_empty(text_column).alias("text"),
        named(id_column).cast("long").alias("doc"),
    )


def _compute_groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize each row's ``doc``, ``n_shingles`` and ``component_id`` as a table in the shared folder."""
    groups_df = create_empty_df(texts.sparkSession, "doc long, group long")
    with scratch_tables(texts.sparkSession, "jaccard") as materialize:
        index_df = materialize(_build_prefix_index(texts, similarity))
        postings_df = _find_candidate_postings(_select_postings(index_df), materialize)
        use_pivots = _has_too_many_pairs(postings_df, INITIAL_PAIRS_PER_POSTING)
        while not postings_df.isEmpty():
            non_leader_df = postings_df.filter("label != leader")
            candidates = _generate_candidate_pairs(
                _select_pivots(non_leader_df) if use_pivots else non_leader_df,
                postings_df,
            )
            matches_df = materialize(
                _verify_candidates(
                    materialize(_tiles(candidates)), texts, similarity, spanning=True
                )
            )
            has_matches = not matches_df.isEmpty()
            if has_matches:
                groups_df = connected_components(
                    matches_df.select("a", "b").union(groups_df)
                ).toDF("doc", "group")
            if not use_pivots:
                break
            labelled_df = _select_postings(postings_df).join(groups_df, "doc", "left")
            postings_df = _find_candidate_postings(
                materialize(
                    labelled_df.select(
                        *POSTING_COLUMNS, coalesce("group", "doc").alias("label")
                    )
                ),
                materialize,
            )
            use_pivots = has_matches and _has_too_many_pairs(
                postings_df, PAIRS_PER_POSTING
            )

        min_ids_df = lookup_join(
            groups_df,
            groups_df.groupBy("group").agg(F.min("doc").alias("least")),
            "group",
        )
        result_df = index_df.filter("is_first").join(min_ids_df, "doc", "left")
        result_df = result_df.selectExpr(
            "doc", "bigint(size) AS n_shingles", "coalesce(least, doc) AS component_id"
        )
        return materialize_as_table(result_df, "groups")


def _build_prefix_index(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index of the rare-first prefixes, pruning tokens that occur in only one prefix.

    ``reach`` is the maximum size of a set that could match if ``token`` were their first shared token, and
    ``previous`` is the document's preceding token in the index. Each text keeps one ``is_first`` row,
    with a null token if necessary, so that its size is preserved.
    """
    counts = summarize_texts(
        texts, col("text"), partial(_count_shingles, similarity.width), iadd
    )
    counts -= counts.min()
    levels = texts.sparkSession.sparkContext.broadcast(_quantize_counts(counts))
    build_prefixes = partial(
        _build_rare_first_prefixes,
        similarity,
        levels,
        _quantize_counts(np.median(counts) + FREQUENT_EXCESS),
    )
    prefixes_df = map_blocks(
        texts,
        col("text"),
        ["doc"],
        build_prefixes,
        "size int, n_rare int, prefix array<long>",
    )
    postings_df = prefixes_df.select(
        "doc", "size", "n_rare", posexplode_outer("prefix").alias("place", "token")
    )

    # Assume frequent tokens are shared, and salt their rows by document to avoid skew.
    salt = when(zeroifnull("place") >= col("n_rare"), col("doc")).alias("salt")
    postings_df = postings_df.select(
        "token", "doc", "size", zeroifnull("place").alias("place"), salt
    )
    postings_df = postings_df.filter("doc IS NOT NULL OR place = 0")
    n_postings = count("*").over(Window.partitionBy("token", "salt"))
    shared_postings_df = postings_df.withColumn("holders", n_postings).filter(
        "holders > 1 OR salt IS NOT NULL OR place = 0"
    )
    percent = similarity.percent
    max_match_size = F.expr(
        f"(bigint(size - place) * {100 + percent}) div {percent} - size"
    ).alias("reach")
    previous_token = (
        lag("token")
        .over(Window.partitionBy("doc", "size").orderBy("place", "token"))
        .alias("previous")
    )
    return shared_postings_df.select(
        "token",
        "doc",
        "size",
        max_match_size,
        previous_token,
        (col("place") == 0).alias("is_first"),
    )


def _select_postings(df: DataFrame) -> DataFrame:
    return df.select(*POSTING_COLUMNS).dropna(subset=["token", "doc"])


def _get_sketch_indices(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (SKETCH_CELLS - 1)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return (np.log1p(counts) * LEVELS_PER_LOG).astype(np.uint16)


def _count_shingles(width: int, texts: pa.BinaryArray) -> np.ndarray:
    counts = np.zeros(SKETCH_CELLS, np.float32)
    np.add.at(
        counts,
        _get_sketch_indices(np.concatenate(build_shingle_sets(texts, width))),
        np.float32(1),
    )
    return counts


def _build_rare_first_prefixes(
    similarity: SimilarityConfig,
    levels: Broadcast,
    frequent_level: int,
    texts: pa.BinaryArray,
) -> list[pa.Array]:
    sizes, rare_counts, prefixes = [], [], []
    for shingles in build_shingle_sets(texts, similarity.width):
        shingle_levels = levels.value[_get_sketch_indices(shingles)]
        prefix_indices = shingle_levels.argsort(kind="stable")[
            : similarity.prefix_length(len(shingles))
        ]
        sizes.append(len(shingles))
        rare_counts.append(shingle_levels[prefix_indices].searchsorted(frequent_level))
        prefixes.append(shingles[prefix_indices])
    offsets = lengths_to_offsets([len(prefix) for prefix in prefixes])
    tokens = pa.ListArray.from_arrays(offsets, np.concatenate(prefixes).view(np.int64))
    return [pa.array(sizes, pa.int32()), pa.array(rare_counts, pa.int32()), tokens]


def _find_candidate_postings(
    postings_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the postings whose token could be the first one shared with a document of another ``label``.

    Unlabelled postings use their document id as the label. Adds ``leader`` (the token's most common
    label), ``outsiders`` (the number of its postings with any other label) and ``blocks`` (the number of
    blocks its posting list is split into).
    """
    # If all of a token's postings have the same previous token, that token already covers their pairs.
    previous_key = coalesce("previous", "doc")
    aggregations = {
        "holders": (F.sum, lit(1)),
        "weight": (F.sum, col("size") + DOC_FREQUENCY_WEIGHT),
        "least_size": (F.min, col("size")),
        "most_reach": (F.max, col("reach")),
        "least_before": (F.min, previous_key),
        "most_before": (F.max, previous_key),
    }
    if "label" in postings_df.columns:
        label_stats_df = postings_df.groupBy("token", "label").agg(
            *(agg_fn(expr).alias(name) for name, (agg_fn, expr) in aggregations.items())
        )
    else:
        postings_df = postings_df.withColumn("label", col("doc"))
        label_stats_df = postings_df.select(
            "token",
            "label",
            *(expr.alias(name) for name, (_, expr) in aggregations.items()),
        )
    # Break ties in favour of the worst pivot candidate, since pivots are chosen from the non-leader labels.
    leader_score = col("holders") + col("least_size") / (
        col("least_size") + col("most_reach")
    )
    token_stats_df = label_stats_df.groupBy("token").agg(
        max_by("label", leader_score).alias("leader"),
        (F.sum("holders") - F.max("holders")).alias("outsiders"),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()),
    )
    n_blocks = ceil(col("weight") / BLOCK_WEIGHT).alias("blocks")
    candidate_tokens_df = token_stats_df.filter(
        "outsiders > 0 AND least_before != most_before AND most_reach >= least_size"
    )
    candidate_tokens_df = materialize(
        candidate_tokens_df.select(
            "token", "leader", "outsiders", n_blocks, "least_size", "most_reach"
        )
    )
    joined_df = postings_df.join(candidate_tokens_df.hint("shuffle_hash"), "token")
    return materialize(
        joined_df.filter("reach >= least_size AND size <= most_reach").drop(
            "least_size", "most_reach"
        )
    )


def _has_too_many_pairs(postings_df: DataFrame, max_pairs_per_posting: int) -> bool:
    return (postings_df.agg(avg("outsiders")).first()[0] or 0) > max_pairs_per_posting


def _select_pivots(non_leader_df: DataFrame) -> DataFrame:
    """For each token, select the non-leader posting where it occurs earliest, after the fewest rarer shingles."""
    sort_key = struct(
        (col("reach") / col("size")).alias("earliness"), *non_leader_df.columns
    )
    pivots_df = non_leader_df.groupBy("token").agg(F.max(sort_key).alias("pivot"))
    return pivots_df.select("pivot.*").drop("earliness")


def _generate_candidate_pairs(
    probes_df: DataFrame, postings_df: DataFrame
) -> DataFrame:
    """Join probes to postings on token and return the pairs that pass the length and position filters.

    Probes are replicated to every posting list block. A pair's ``tile`` hashes its token and two blocks.
    """
    block_id = pmod(xxhash64("doc"), col("blocks"))
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
    replicated_probes_df = (
        probes_df.withColumn("home", block_id)
        .withColumn("block", all_block_ids)
        .alias("x")
    )
    salted_postings_df = postings_df.withColumn("block", block_id).alias("y")
    pairs_df = replicated_probes_df.join(salted_postings_df, ["token", "block"]).filter(
        """x.label != y.label AND x.size <= y.reach AND y.size <= x.reach
           AND NOT coalesce(x.previous = y.previous, false)"""
    )
    endpoints = struct("x.doc", "x.label"), struct("y.doc", "y.label")
    tile_id = xxhash64("token", least("home", "block"), greatest("home", "block"))
    return pairs_df.groupBy(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).agg(F.min(tile_id).alias("tile"))


def _tiles(candidates: DataFrame) -> DataFrame:
    """Collect the ``partners`` to compare per tile and document, so each text is shuffled once per tile."""
    endpoints = col("a").withField("partner", col("b.doc")), col("b").withField(
        "partner", lit(None)
    )
    endpoints_df = candidates.select("tile", inline(array(*endpoints)))
    return endpoints_df.groupBy("tile", "doc", "label").agg(
        collect_list("partner").alias("partners")
    )


def _verify_candidates(
    tiles_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return the pairs that meet the threshold. If ``spanning``, skip those already connected in their tile."""
    prefiltered_df = _prefilter_by_bitmap(texts, tiles_df)
    tile_docs_df = prefiltered_df.join(tiles_df.hint("shuffle_hash"), "doc").select(
        "text", "tile", "doc", "label", "partners"
    )
    partitioned_df = (
        tile_docs_df.repartition("tile").distinct().sortWithinPartitions("tile")
    )
    return partitioned_df.mapInArrow(
        partial(_verify_tiles, similarity, spanning), "a long, b long, jaccard double"
    )


def _prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` with a broadcast bitmap of the ``doc`` ids in ``keys_df`` to avoid shuffling most texts."""
    word_index = pmod(xxhash64(shiftright("doc", 6)), lit(BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(doc & 63))")
    bitmap_df = keys_df.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    return df.join(
        broadcast(bitmap_df),
        (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0),
        "left_semi",
    )


class _TileDocument(NamedTuple):
    tile: int
    doc: int
    label: int
    partners: list[int]
    shingles: np.ndarray
    prefixes: list[np.ndarray]


def _verify_tiles(
    similarity: SimilarityConfig, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_key_aligned_blocks(batches, "tile", BLOCK_BYTES):
        shingle_sets = build_shingle_sets(block["text"], similarity.width)
        prefixes = (
            _build_secondary_prefixes(shingles, similarity) for shingles in shingle_sets
        )
        documents = map(
            _TileDocument,
            *(column.to_pylist() for column in block.columns[1:]),
            shingle_sets,
            prefixes,
        )
        tiles = (
            list(tile) for _, tile in groupby(documents, lambda document: document.tile)
        )
        if matches := [
            pair
            for tile in tiles
            for pair in _find_similar_pairs_in_tile(tile, similarity, spanning)
        ]:
            yield pa.record_batch(dict(zip(("a", "b", "jaccard"), zip(*matches))))


def _build_secondary_prefixes(
    shingles: np.ndarray, similarity: SimilarityConfig
) -> list[np.ndarray]:
    """Return a set's prefix for each secondary ordering: ascending fingerprints from an origin, with wraparound."""
    n_secondary = similarity.orders - 1
    origins = np.array(
        [(order << 64) // n_secondary for order in range(n_secondary)], np.uint64
    )
    offsets = np.arange(similarity.prefix_length(len(shingles)))
    return [
        np.sort(shingles.take(start + offsets, mode="wrap"))
        for start in shingles.searchsorted(origins)
    ]


def _find_similar_pairs_in_tile(
    documents: list[_TileDocument], similarity: SimilarityConfig, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    documents_by_id = defaultdict(list)
    for document in documents:
        documents_by_id[document.doc].append(document)
    parent = {document.label: document.label for document in documents}

    def find_root(label: int) -> int:
        while parent[label] != label:
            parent[label] = parent[parent[label]]
            label = parent[label]
        return label

    for x in documents:
        for y in (y for partner_id in x.partners for y in documents_by_id[partner_id]):
            if spanning and find_root(x.label) == find_root(y.label):
                continue
            if all(map(count_common, x.prefixes, y.prefixes)):
                intersection_size = count_common(x.shingles, y.shingles)
                union_size = len(x.shingles) + len(y.shingles) - intersection_size
                if 100 * intersection_size >= similarity.percent * union_size:
                    parent[find_root(x.label)] = find_root(y.label)
                    yield x.doc, y.doc, intersection_size / union_size
