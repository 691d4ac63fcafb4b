"""Tests for the Jaccard similarity join against a brute-force comparison of all pairs of shingle sets."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset
from trafficlens.llm import jaccard
from trafficlens.llm.jaccard import SimilarityConfig
from trafficlens.llm.queries import near_duplicate_groups
from trafficlens.llm.shingles import count_common, build_shingle_sets


def get_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(rows, similarity):
    shingle_sets = [
        (doc_id, set(map(hash, get_shingles(text, similarity.width))))
        for doc_id, text in rows
    ]
    for (a, x), (b, y) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        if 100 * min(len(x), len(y)) >= similarity.percent * max(len(x), len(y)):
            intersection_size = len(x & y)
            if 100 * intersection_size >= similarity.percent * (
                len(x) + len(y) - intersection_size
            ):
                yield a, b, intersection_size / (len(x) + len(y) - intersection_size)


def brute_force_similarity_groups(rows, similarity=SimilarityConfig()):
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    edges = list(brute_force_similar_pairs(rows, similarity))
    while any(component_ids[a] != component_ids[b] for a, b, _ in edges):
        for a, b, _ in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return [
        (doc_id, len(get_shingles(text, similarity.width)), component_ids[doc_id])
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    words = generate_text(rng, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "Three short words",
        "three  SHORT\nwords",
        "three short",
        "É b c",
        "é b c",
        "",
        " ",
    ]
    texts += [
        replace_random_words(rng, base_text, rng.randrange(7)) for _ in range(120)
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(1, 25))} {passage}" for _ in range(40)
    ]
    # Add a chain where only adjacent texts match, then boundary cases around the 80% similarity threshold.
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 10)]
    texts += [" ".join(words[300 : 300 + size]) for size in (35, 44, 54)]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -5),
        (None, base_text),
        (None, base_text),
        (900, passage),
        (900, passage),
        (900, "a"),
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(50, 2, 5), SimilarityConfig(100, 1, 1)],
)
def test_groups_match_brute_force(spark, rows, similarity):
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["doc", "component_id", "token"]
    )
    assert to_multiset(jaccard.find_similarity_groups(docs, similarity)) == to_multiset(
        brute_force_similarity_groups(rows, similarity)
    )


def test_blocking_salting_and_extra_pivot_rounds_preserve_results(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", 10_000)
    monkeypatch.setattr(jaccard, "FREQUENT_EXCESS", 5)
    monkeypatch.setattr(jaccard, "PAIRS_PER_POSTING", 0)
    monkeypatch.setattr(jaccard, "BITMAP_WORDS", 2)
    assert to_multiset(
        jaccard.find_similarity_groups(create_documents_df(spark, rows))
    ) == to_multiset(brute_force_similarity_groups(rows))


def test_large_near_duplicate_group_avoids_pair_explosion(spark, monkeypatch):
    rng = Random(4)
    base_text = generate_text(rng, 200)
    pair_counts, original_tiles = [], jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda pairs: pair_counts.append(pairs.count()) or original_tiles(pairs),
    )
    docs = create_documents_df(
        spark,
        enumerate(replace_random_words(rng, base_text, n % 3) for n in range(2_000)),
    )
    assert {
        row.component_id for row in jaccard.find_similarity_groups(docs).collect()
    } == {0}
    assert sum(pair_counts) < 10 * 2_000


def test_secondary_prefixes_prune_low_overlap_pairs():
    rng, similarity = Random(5), SimilarityConfig()
    texts = [f"{generate_text(rng, 200)} one phrase that all have" for _ in range(40)]
    shingle_sets = build_shingle_sets(pa.array(texts, pa.binary()), similarity.width)
    prefixes = [
        jaccard._build_secondary_prefixes(shingles, similarity)
        for shingles in shingle_sets
    ]
    assert all(count_common(x, y) for x, y in combinations(shingle_sets, 2))
    assert not any(all(map(count_common, x, y)) for x, y in combinations(prefixes, 2))


def test_finds_all_similar_pairs_of_distinct_texts(spark, rows):
    unique_id_rows = rows[:-5]
    representatives = {text or "": doc_id for doc_id, text in reversed(unique_id_rows)}
    expected = brute_force_similar_pairs(
        sorted((doc_id, text) for text, doc_id in representatives.items()),
        SimilarityConfig(),
    )
    pairs_df, members_df = jaccard.find_similar_pairs(
        create_documents_df(spark, [*unique_id_rows, (None, "a")])
    )
    assert to_multiset(pairs_df) == to_multiset(list(expected))
    degrees = Counter(
        doc_id
        for edge in brute_force_similar_pairs(unique_id_rows, SimilarityConfig())
        for doc_id in edge[:2]
    )
    assert to_multiset(members_df) == to_multiset(
        [
            (doc_id, representatives[text or ""], degrees[doc_id])
            for doc_id, text in unique_id_rows
        ]
    )


def test_deduplication_keeps_one_document_per_group(spark, rows):
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["doc", "row", "home", "copy"]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(
            rows, brute_force_similarity_groups(rows)
        )
        if doc_id == component_id
    }
    assert deduplicated_df.columns == docs.columns and to_multiset(
        deduplicated_df.select("doc_id", "text")
    ) == to_multiset(expected)


def test_empty_input(spark):
    assert jaccard.find_similarity_groups(create_documents_df(spark, [])).count() == 0


def test_near_duplicate_groups_job_matches_brute_force(spark, site_dir):
    expected = brute_force_similarity_groups(
        read_table_rows(site_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(near_duplicate_groups(spark, site_dir)) == to_multiset(expected)
