"""Test threshold-based top-k search against brute-force scoring of every pair."""

from random import Random

import pytest

from tests.llm.corpora import assert_equals_sql, with_conflicting_columns
from tests.support import to_multiset
from trafficlens.functions.columns import create_local_df
from trafficlens.llm import top_k
from trafficlens.llm.queries import nearest_vectors
from trafficlens.llm.queries_sql import NEAREST_VECTORS

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, vectors, k):
    def clamped_dot_product(query, vector):
        return max(min(sum(x * y for x, y in zip(query, vector)), 2**63 - 1), -(2**63))

    for query_id, query in queries:
        ranked = sorted(
            (-clamped_dot_product(query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id not in (None, query_id)
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def generate_vectors(kind):
    rng = Random(15)
    sample_vector = {
        "spread": lambda n: [rng.randint(-500, 500) for _ in range(9)],
        "tied": lambda n: (
            [2, 1, 1] if n % 3 == 0 else [rng.randint(-1, 1) for _ in range(3)]
        ),
        "opposed": lambda n: [
            rng.randint(1, 9) * (1 if n == 0 else -1) for _ in range(4)
        ],
        "ragged": lambda n: [rng.randint(-9, 9) for _ in range(n % 7)],
        "huge": lambda n: [rng.randint(-1, 1) * 2 ** (n % 63) + n for _ in range(3)],
    }[kind]
    return [(n, sample_vector(n)) for n in range(-40, 260)]


@pytest.mark.parametrize(
    "kind, slices",
    [("spread", 2), ("tied", 2), ("opposed", 3), ("ragged", 8), ("huge", 2)],
)
def test_search_matches_brute_force(spark, kind, slices):
    vectors = generate_vectors(kind)
    queries = vectors[::20]
    vectors += [*vectors[:30], (None, [9, 9, 9])]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, [*vectors, (999, None)], SCHEMA),
        ["id", "score", "block"],
    )
    queries_df = create_local_df(spark, queries * 2, SCHEMA)
    result_df = top_k.search(
        queries_df, vectors_df, 10, slices, shard_vectors=60, block_queries=4
    )
    assert to_multiset(result_df) == to_multiset(
        list(brute_force_top_k(queries, vectors, 10))
    )


@pytest.mark.parametrize("count", [0, 1, 4])
def test_search_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors = generate_vectors("spread")[:count]
    vectors_df = create_local_df(spark, vectors, SCHEMA)
    assert to_multiset(
        top_k.search(vectors_df, vectors_df, shard_vectors=1)
    ) == to_multiset(list(brute_force_top_k(vectors, vectors, 10)))


def test_quantize_floors_values_and_drops_null_or_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001, 1e30], [], None, [None], [float("nan")], [float("-inf")]]
    embeddings_df = create_local_df(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    assert dict(top_k.quantize(embeddings_df).collect()) == {
        0: [512, -1, 2**63 - 1],
        1: [],
    }


def test_nearest_vectors_job_matches_sql(spark, site_dir):
    assert_equals_sql(
        nearest_vectors(spark, site_dir), site_dir, "embeddings", NEAREST_VECTORS
    )
