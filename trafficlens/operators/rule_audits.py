"""Audit rule sets against traffic, other rule sets and analyst verdicts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from trafficlens.functions.columns import normalize_header, create_local_df
from trafficlens.functions.dates import start_of_day
from trafficlens.functions.patterns import BOUNDARY_MODES
from trafficlens.functions.rules import RuleSet
from trafficlens.functions.verdicts import header_bot
from trafficlens.operators.ranking import first_per_group
from trafficlens.operators.traffic import (
    classify_by_rule_sets,
    visitor_months,
    with_matching_ranks,
)


def _rules_to_df(spark: SparkSession, rules: RuleSet) -> DataFrame:
    rows = ((rank, rule.rule_id, rule.family) for rank, rule in enumerate(rules))
    return create_local_df(spark, rows, "rank int, rule_id bigint, bot_family string")


def compare_boundary_modes(traffic: DataFrame, rules: RuleSet) -> DataFrame:
    """Count flagged rows and visitor-months per bot family for each word boundary mode."""
    rules_by_mode = {mode: rules.with_boundary(mode) for mode in BOUNDARY_MODES}
    return (
        classify_by_rule_sets(traffic, **rules_by_mode)
        .unpivot(
            ["visitor_id", "month_start"], list(rules_by_mode), "boundary", "bot_family"
        )
        .filter(col("bot_family").isNotNull())
        .groupBy("boundary", "bot_family")
        .agg(count("*").alias("rows_flagged"), visitor_months())
    )


def cross_tabulate(traffic: DataFrame, **rule_sets: RuleSet) -> DataFrame:
    """Count rows and distinct user agents for each combination of families assigned by the rule sets.

    Each rule set's keyword is used as its column name.
    """
    return (
        classify_by_rule_sets(traffic, **rule_sets)
        .groupBy(*rule_sets)
        .agg(count("*").alias("row_count"), count_distinct("ua").alias("agents"))
    )


def compute_rule_hits(
    traffic: DataFrame, rules: RuleSet, stale_before: date
) -> DataFrame:
    """Count each rule's total and top-priority matches, and label it dead, shadowed, stale or active."""
    hits = (
        with_matching_ranks(traffic, rules)
        .select(
            "ts", array_min("ranks").alias("winner"), explode("ranks").alias("rank")
        )
        .groupBy("rank")
        .agg(
            count("*").alias("matched_rows"),
            count_if(col("rank") == col("winner")).alias("won_rows"),
            F.max("ts").alias("last_match"),
        )
    )
    state = (
        when(col("matched_rows") == 0, "dead")
        .when(col("won_rows") == 0, "shadowed")
        .when(col("last_match") < start_of_day(stale_before), "stale")
        .otherwise("active")
    )
    return (
        _rules_to_df(traffic.sparkSession, rules)
        .join(hits, "rank", "left")
        .fillna(0, ["matched_rows", "won_rows"])
        .withColumn("rule_state", state)
        .drop("rank")
    )


def find_family_changes(
    traffic: DataFrame, old_rules: RuleSet, new_rules: RuleSet
) -> DataFrame:
    """Summarize traffic whose bot family (possibly null) differs between ``old_rules`` and ``new_rules``."""
    return (
        classify_by_rule_sets(traffic, old_family=old_rules, new_family=new_rules)
        .filter(~col("old_family").eqNullSafe(col("new_family")))
        .groupBy("old_family", "new_family")
        .agg(count("*").alias("row_count"), visitor_months())
    )


def find_edge_coverage_gaps(bots: DataFrame) -> DataFrame:
    """Measure how much of each bot family's traffic the edge header rules would catch or miss."""
    has_unscreened_hits = col("visitor_id").isNotNull() & (
        col("screened") < col("hits")
    )
    return (
        bots.withColumn("is_screened", header_bot())
        .groupBy("bot_family", "visitor_id", "month_start")
        .agg(count("*").alias("hits"), count_if("is_screened").alias("screened"))
        .groupBy("bot_family")
        .agg(
            F.sum("hits").alias("rows_flagged"),
            F.sum("screened").alias("rows_screened"),
            count("visitor_id").alias("visitor_months"),
            count_if(has_unscreened_hits).alias("visitor_months_left"),
        )
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_bot`` verdict for each lowercased user agent ``ua``."""
    labeled = reviews.filter(col("is_bot").isNotNull()).withColumn(
        "ua", normalize_header("user_agent")
    )
    latest = first_per_group(labeled, ["ua"], [desc("reviewed_at"), desc("review_id")])
    return latest.select("ua", "is_bot")


def rule_precision(verdicts: DataFrame, rules: RuleSet) -> DataFrame:
    """Compute precision and recall for each user-agent rule independently on the labeled user agents."""
    rules = rules.on_field("user_agent")
    matches = (
        verdicts.select("is_bot", explode(rules.matching_ranks()).alias("rank"))
        .groupBy("rank")
        .agg(count_if("is_bot").alias("right"), count_if(~col("is_bot")).alias("wrong"))
    )
    total_bots = verdicts.agg(count_if("is_bot")).scalar()
    true_positives = zeroifnull("right")
    false_positives = zeroifnull("wrong")
    return (
        _rules_to_df(verdicts.sparkSession, rules)
        .join(matches, "rank", "left")
        .select(
            "rule_id",
            true_positives.alias("true_positives"),
            false_positives.alias("false_positives"),
            try_divide(true_positives, true_positives + false_positives).alias(
                "rule_precision"
            ),
            try_divide(true_positives, total_bots).alias("rule_recall"),
        )
    )


def sample_for_review(bots: DataFrame, samples_per_family: int, seed: int) -> DataFrame:
    """Return a uniform sample of each bot family's distinct user agents, with their hit counts.

    User agents are ordered by a seeded hash, so the sample does not depend on input row order.
    """
    user_agents = bots.groupBy("bot_family", col("ua").alias("user_agent")).agg(
        count("*").alias("hits")
    )
    sample_hash = xxhash64(lit(seed), "bot_family", "user_agent")
    return first_per_group(
        user_agents, ["bot_family"], [sample_hash, "user_agent"], samples_per_family
    )
