"""Test rule selection by greedy set cover and sampling for review."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit

from tests.support import to_multiset, rows_of, query_duckdb
from trafficlens.operators.rule_audits import sample_for_review
from trafficlens.plans.families_sql import TRAFFIC_WITH_MATCHING_RULES
from trafficlens.plans.rule_reviews import family_review_sample, tight_rule_cover


def compute_reference_set_cover(data_dir):
    query = f"""SELECT DISTINCT unnest(matching).rule_id, visitor_month
                    FROM {TRAFFIC_WITH_MATCHING_RULES} WHERE visitor_id IS NOT NULL"""
    coverage_by_rule = defaultdict(set)
    for rule_id, visitor_month in query_duckdb(data_dir, query):
        coverage_by_rule[rule_id].add(visitor_month)
    total, covered, selected_rules = (
        len(set().union(*coverage_by_rule.values())),
        set(),
        [],
    )
    while 100 * len(covered) < 95 * total:
        best_rule_id = min(
            coverage_by_rule,
            key=lambda rule_id: (-len(coverage_by_rule[rule_id] - covered), rule_id),
        )
        gain = len(coverage_by_rule[best_rule_id] - covered)
        covered |= coverage_by_rule[best_rule_id]
        selected_rules.append(
            (len(selected_rules) + 1, best_rule_id, gain, len(covered) / total)
        )
    return selected_rules


def test_rule_cover_matches_reference_greedy_set_cover(spark, data_dir):
    assert rows_of(tight_rule_cover(spark, data_dir)) == compute_reference_set_cover(
        data_dir
    )


def test_rule_cover_rejects_share_above_one(spark, empty_dir):
    with pytest.raises(ValueError, match="share"):
        tight_rule_cover(spark, empty_dir, share=1.5)


def test_sample_has_exact_sizes_and_hit_counts(spark, data_dir):
    query = f"""SELECT matching[1].bot_family AS family, ua, count(*)
                    FROM {TRAFFIC_WITH_MATCHING_RULES} WHERE family IS NOT NULL GROUP BY 1, 2"""
    agents = query_duckdb(data_dir, query)
    sample = rows_of(family_review_sample(spark, data_dir))
    assert to_multiset(sample) <= to_multiset(agents)
    family_sizes = Counter(row[0] for row in agents)
    assert Counter(row[0] for row in sample) == {
        family: min(size, 20) for family, size in family_sizes.items()
    }


def test_sample_is_deterministic_and_not_weighted_by_hits(spark):
    user_agent = explode(lit([0] * 50 + list(range(1, 10))).cast("array<string>"))
    family = col("id").cast("string")
    bots_df = spark.range(1_000).select(
        family.alias("bot_family"), user_agent.alias("ua")
    )
    sample = to_multiset(sample_for_review(bots_df, 2, seed=1))
    assert to_multiset(sample_for_review(bots_df.repartition(3), 2, seed=1)) == sample
    assert to_multiset(sample_for_review(bots_df, 2, seed=2)) != sample
    assert all(
        150 < count < 250 for count in Counter(agent for _, agent, _ in sample).values()
    )
