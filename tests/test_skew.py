"""Test that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    raise_error,
    rand,
    spark_partition_id,
)

from tests.support import assert_equals_sql, to_multiset
from tests.test_jobs_against_sql import REFERENCE_SQL_BY_JOB
from trafficlens.operators import skew
from trafficlens.plans import canonical, impact, quality
from trafficlens.session import scoped_settings

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 180_000
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates of one key and another third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN string(id % 5000) END")
    return spark.range(NUM_ROWS, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(0, 5_000, 2).select(col("id").cast("string").alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(skewed, lookup, how):
    actual_df = skew.lookup_join(skewed, lookup, "key", how)
    expected_df = skewed.join(lookup, "key", how)
    assert to_multiset(actual_df.groupBy(actual_df.columns).count()) == to_multiset(
        expected_df.groupBy(expected_df.columns).count()
    )


def test_hot_key_is_distributed_across_tasks(spark, skewed, lookup):
    with scoped_settings(spark, SHUFFLE_JOIN_CONF):
        input_df = skewed.withColumn("load", rand(0))
        aggregated_df = lookup.groupBy("key").agg(F.max("id").alias("id"))
        joined_df = skew.lookup_join(input_df, aggregated_df, "key", "left").withColumn(
            "task", spark_partition_id()
        )
        counts_df = joined_df.groupBy("task", "key").agg(
            count("*").alias("count"), F.max("load"), F.max("id")
        )
        max_count = max(row["count"] for row in counts_df.collect())
    assert max_count <= NUM_ROWS / 3 / 2


def test_uniform_distribution_has_no_hot_keys(spark):
    assert skew.build_hot_key_predicate(spark.range(NUM_ROWS), "id") is None


def test_lookup_join_is_lazy_and_broadcasts_small_tables(spark, skewed, lookup, capsys):
    failing_df = skewed.filter(raise_error("made-up failure").isNull())
    skew.lookup_join(failing_df, lookup, "key")
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        skew.lookup_join(skewed, lookup, "key").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_rejects_mismatched_join_key_types(skewed, lookup):
    with pytest.raises(ValueError, match="different types"):
        skew.lookup_join(skewed, lookup.select(col("id").alias("key")), "key")


@pytest.mark.parametrize(
    "job",
    [
        canonical.merge_new_decisions,
        canonical.upsert_rerun_corrections,
        impact.visitor_session_profile,
        impact.write_human_decisions,
        quality.duplicate_id_audit,
        quality.events_without_decision,
        quality.finished_day_totals,
        quality.merge_conflict_audit,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_match_reference_sql_with_hot_keys(spark, awkward_dir, monkeypatch, job):
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 12)
    with scoped_settings(
        spark,
        {
            name: value.replace("16k", "100b")
            for name, value in SHUFFLE_JOIN_CONF.items()
        },
    ):
        assert_equals_sql(
            job(spark, awkward_dir), awkward_dir, REFERENCE_SQL_BY_JOB[job]
        )
