"""Select a small subset of rules that retains most of the full rule set's coverage (greedy set cover)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, collect_set, explode, lit, sort_array

from trafficlens.functions.columns import create_local_df
from trafficlens.functions.rules import RuleSet
from trafficlens.operators.traffic import drop_missing_visitors, with_matching_ranks
from trafficlens.workspace import materialize

PICK_SCHEMA = "pick_no int, rule_id bigint, newly_covered bigint, covered_share double"


def greedy_set_cover(
    traffic: DataFrame, rules: RuleSet, target_coverage: float
) -> DataFrame:
    """Select rules by largest marginal gain until they cover ``target_coverage`` of matched visitor-months.

    Traffic is scanned once and aggregated to one row per distinct combination of matching rules. Each
    iteration then runs a small aggregation over those combinations and collects one count per rule.
    """
    if not 0 <= target_coverage <= 1:
        raise ValueError("The share to cover must lie between 0 and 1")
    combinations = materialize(
        with_matching_ranks(drop_missing_visitors(traffic), rules)
        .select("visitor_id", "month_start", explode("ranks").alias("rank"))
        .groupBy("visitor_id", "month_start")
        .agg(sort_array(collect_set("rank")).alias("ranks"))
        .groupBy("ranks")
        .count()
    )
    total = combinations.agg(F.sum("count")).first()[0] or 0
    selected_ranks: list[int] = []
    rows = []
    covered = 0
    while covered < Fraction(str(target_coverage)) * total:
        gains = _compute_marginal_gains(combinations, selected_ranks)
        best_rank = min(gains, key=lambda rank: (-gains[rank], rank))
        selected_ranks.append(best_rank)
        covered += gains[best_rank]
        rows.append(
            (
                len(selected_ranks),
                rules.rules[best_rank].rule_id,
                gains[best_rank],
                covered / total,
            )
        )
    return create_local_df(traffic.sparkSession, rows, PICK_SCHEMA)


def _compute_marginal_gains(
    combinations: DataFrame, selected_ranks: list[int]
) -> dict[int, int]:
    """Count, per rule rank, the matching visitor-months not yet covered by the selected rules."""
    uncovered = combinations.filter(
        ~arrays_overlap("ranks", lit(selected_ranks).cast("array<int>"))
    )
    by_rule = uncovered.select(explode("ranks").alias("rank"), "count").groupBy("rank")
    return dict(by_rule.sum("count").collect())
