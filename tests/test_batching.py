"""Test that load batches respect size and file count limits across file size distributions."""

from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest

from tests.support import to_multiset, rows_of, query_duckdb
from trafficlens.functions.columns import create_local_df
from trafficlens.operators.batching import assign_batches_by_size
from trafficlens.operators.ranking import with_running_totals
from trafficlens.plans.inventory import load_batches_by_size
from trafficlens.session import scoped_settings
from trafficlens.sources.listing import MANIFEST_SCHEMA

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

FILE_SIZE_CASES = {
    "empty files": [0] * 95,
    "exact multiple": [1] * 40,
    "just under the minimum": [99] * 57,
    "large only": [100, 500, 501, 4_000],
    "two short tails": [0] * 39 + [30, 30],
    "at the count limit": [25] * 20 + [26] * 45,
    "mixed": [int(Random(n).lognormvariate(2.5, 2)) for n in range(2_000)],
}


def create_manifest_df(spark, sizes):
    return create_local_df(
        spark, ((f"file-{n:05}", size) for n, size in enumerate(sizes)), MANIFEST_SCHEMA
    )


def assert_within_limits(assignments, min_bytes, max_bytes, max_files):
    batches = defaultdict(list)
    for _, size, batch_no in assignments:
        batches[batch_no].append(size)
    assert sorted(batches) == list(range(1, len(batches) + 1))
    for sizes in batches.values():
        assert len(sizes) <= max_files
        assert sum(sizes) <= max_bytes or len(sizes) == 1
    assert (
        sum(
            sum(sizes) < min_bytes and len(sizes) < max_files
            for sizes in batches.values()
        )
        <= 1
    )


@pytest.mark.parametrize("case", FILE_SIZE_CASES)
def test_batches_respect_limits_and_are_independent_of_partitioning(spark, case):
    manifest_df = create_manifest_df(spark, FILE_SIZE_CASES[case])
    assignments = rows_of(assign_batches_by_size(manifest_df, 100, 500, 20))
    assert to_multiset(row[:2] for row in assignments) == to_multiset(manifest_df)
    assert_within_limits(assignments, 100, 500, 20)
    with scoped_settings(spark, NO_COALESCE_CONF):
        assert to_multiset(
            assign_batches_by_size(manifest_df.repartition(5), 100, 500, 20)
        ) == to_multiset(assignments)


def test_object_listing_is_packed_into_batches_of_100_to_500_mb(spark, data_dir):
    assignments = rows_of(load_batches_by_size(spark, data_dir))
    query = "SELECT object_key, size_bytes FROM export_objects WHERE object_key LIKE '%.parquet'"
    assert to_multiset(row[:2] for row in assignments) == to_multiset(
        query_duckdb(data_dir, query)
    )
    assert_within_limits(assignments, 100_000_000, 500_000_000, 9_000)


def test_running_totals_accumulate_across_range_partitions(spark):
    sizes = FILE_SIZE_CASES["mixed"]
    with scoped_settings(spark, NO_COALESCE_CONF):
        totals = rows_of(
            with_running_totals(
                create_manifest_df(spark, sizes), ["object_key"], "size_bytes"
            )
        )
    assert [row[2:] for row in sorted(totals)] == list(
        enumerate(accumulate(sizes[:-1], initial=0))
    )
