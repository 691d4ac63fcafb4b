"""Jobs that audit bot rule sets for redundancy, accuracy and consistency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trafficlens.functions.dates import REPORTING_YEAR, DateWindow
from trafficlens.functions.rules import COMPACT_RULES, EXTENDED_RULES
from trafficlens.operators import rule_audits, traffic
from trafficlens.operators.cover import greedy_set_cover
from trafficlens.plans.families import extended_bots
from trafficlens.sources.site import TableSource, read_rules, read_table, read_traffic


def boundary_mode_audit(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Compare extended rule matches with regex word boundaries kept, read as backspaces, or removed.

    Returns one row per ``boundary`` mode and family, for traffic with a user agent. ``literal``
    shows the matches lost when string escaping turns word boundaries into backspace characters,
    and ``none`` shows the matches that substring matching would add.
    """
    traffic_df = traffic.drop_missing_user_agents(read_traffic(spark, data_dir, window))
    return rule_audits.compare_boundary_modes(traffic_df, EXTENDED_RULES)


def rule_set_disagreement(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Cross-tabulate extended and compact bot families to explain why the two reports differ.

    Returns one row per observed pair of families, where null means no rule in that set matched.
    No rows are filtered out, so ``row_count`` sums to the total traffic in the window.
    """
    return rule_audits.cross_tabulate(
        read_traffic(spark, data_dir, window),
        extended_family=EXTENDED_RULES,
        compact_family=COMPACT_RULES,
    )


def rule_hit_audit(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    stale_before: date = date(2025, 8, 1),
) -> DataFrame:
    """Identify site rules that are unused, shadowed or stale.

    Returns one row per rule with ``matched_rows``, ``won_rows`` and ``last_match``. ``rule_state``
    is ``dead`` if the rule never matches, ``shadowed`` if an earlier rule always takes precedence,
    ``stale`` if it last matched before ``stale_before``, and ``active`` otherwise. Rules that are
    not active are candidates for removal.
    """
    rules = read_rules(spark, data_dir)
    return rule_audits.compute_rule_hits(
        read_traffic(spark, data_dir, window), rules, stale_before
    )


def rule_precision_review(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compute precision and recall for the site's user-agent rules against analyst verdicts.

    Returns one row per rule, evaluated independently. Reviews are deduplicated by lowercased user
    agent, keeping the latest non-null verdict, and agents without a verdict are excluded. Ratios
    with a zero denominator are null.
    """
    verdicts_df = rule_audits.get_latest_verdicts(
        read_table(spark, data_dir, "agent_reviews")
    )
    return rule_audits.rule_precision(verdicts_df, read_rules(spark, data_dir))


def rule_change_impact(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    added_from: date = date(2025, 7, 1),
) -> DataFrame:
    """Summarize the traffic reclassified by site rules added on or after ``added_from``.

    All traffic in the window is classified with both the rules added before ``added_from`` and the
    full rule set. Returns one row per transition from ``old_family`` to a different ``new_family``,
    where null means unclassified. A transition between two non-null families means a new rule takes
    precedence over an existing one.
    """
    rules = read_rules(spark, data_dir)
    traffic_df = read_traffic(spark, data_dir, window)
    return rule_audits.find_family_changes(
        traffic_df, rules.added_before(added_from), rules
    )


def edge_rule_gap_report(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Report the coverage gaps of the edge header rules for each extended bot family.

    The edge uses fewer patterns than the reports. ``rows_screened`` counts the rows it would have
    filtered, and ``visitor_months_left`` counts the visitor-months that would still be billable.
    """
    return rule_audits.find_edge_coverage_gaps(extended_bots(spark, data_dir, window))


def family_review_sample(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    per_family: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample user agents for analyst review, stratified by the site's bot families.

    Returns up to ``per_family`` distinct lowercased user agents per family, with their ``hits``.
    Agents are sampled uniformly regardless of hit count, because false positives tend to be rare
    agents. The sample is deterministic for a given ``seed``.
    """
    bots_df = traffic.filter_bots(
        read_traffic(spark, data_dir, window), read_rules(spark, data_dir)
    )
    return rule_audits.sample_for_review(bots_df, per_family, seed)


def tight_rule_cover(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    share: float = 0.95,
) -> DataFrame:
    """Select a small subset of site rules that covers most visitor-months matched by the full set.

    Each rule adds latency to every request at the edge. Greedy set cover repeatedly selects the
    rule matching the most uncovered visitor-months, breaking ties by lowest rule ID, until coverage
    reaches ``share``. Returns one row per selected rule with its ``newly_covered`` count and the
    cumulative ``covered_share``.
    """
    return greedy_set_cover(
        read_traffic(spark, data_dir, window), read_rules(spark, data_dir), share
    )
