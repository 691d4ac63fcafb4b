"""Streaming aggregations that maintain exact reports on the decision and event logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from trafficlens.functions.columns import normalize_header
from trafficlens.functions.dates import DateWindow
from trafficlens.functions.rules import COMPACT_RULES, RuleSet
from trafficlens.operators import traffic
from trafficlens.operators.families import aggregate_agent_activity
from trafficlens.operators.merge import EVENT_ID
from trafficlens.operators.quality import event_date, reconcile_daily_counts
from trafficlens.streaming.live_table import LiveTable
from trafficlens.streaming.runner import deduplicate_stream


def _count_rows_and_members(
    stream: DataFrame, group_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Count total (``rows``), null (``unnamed``) and distinct (``members``) values of a column per group.

    Structured Streaming does not support exact distinct aggregations. Instead, the first occurrence of
    each value is unioned back into the stream as a flagged row, and the flagged rows are counted.
    """
    df = stream.select(*group_keys, value_column)
    has_value = col(value_column).isNotNull()
    first_occurrences = deduplicate_stream(df.filter(has_value)).withColumn(
        "is_arrival", lit(True)
    )
    return (
        df.withColumn("is_arrival", lit(False))
        .unionByName(first_occurrences)
        .groupBy(*group_keys)
        .agg(
            count_if(~col("is_arrival")).alias("rows"),
            count_if(~has_value).alias("unnamed"),
            count_if("is_arrival").alias("members"),
        )
    )


def build_daily_reconciliation(
    decisions: DataFrame, control_counts: DataFrame, window: DateWindow, path: str
) -> LiveTable:
    """Build a live table that reconciles daily deduplicated decision counts with static control counts.

    Rows with a null ID cannot be deduplicated, so each counts as a separate decision.
    """
    group_keys = ["event_date"]
    dated_decisions = traffic.filter_by_window(decisions, window).select(
        event_date(), EVENT_ID
    )
    daily_counts = _count_rows_and_members(
        dated_decisions, group_keys, EVENT_ID
    ).select(
        *group_keys,
        col("rows").alias("row_count"),
        (col("members") + col("unnamed")).alias("decisions"),
    )
    return LiveTable(
        daily_counts,
        group_keys,
        path,
        lambda df: reconcile_daily_counts(df, control_counts, "decisions"),
    )


def build_monthly_family_counts(
    decisions: DataFrame,
    events: DataFrame,
    window: DateWindow,
    path: str,
    rules: RuleSet = COMPACT_RULES,
) -> LiveTable:
    """Build a live table of monthly row and exact distinct visitor counts per bot family, across both logs."""
    group_keys = ["bot_family", "month_start"]
    visitor_traffic = traffic.drop_missing_visitors(
        traffic.normalize(decisions, events, window)
    )
    monthly_counts = _count_rows_and_members(
        traffic.filter_bots(visitor_traffic, rules), group_keys, "visitor_id"
    ).select(
        *group_keys, col("rows").alias("rows_flagged"), col("members").alias("visitors")
    )
    return LiveTable(monthly_counts, group_keys, path)


def filter_unreviewed_agents(agents: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the user agents that have no review verdict. ``agents`` must already be lowercased."""
    completed_reviews = reviews.filter(col("is_bot").isNotNull())
    reviewed_agents = completed_reviews.select(
        normalize_header("user_agent").alias("user_agent")
    ).distinct()
    return agents.join(reviewed_agents, "user_agent", "left_anti")


def build_agent_review_queue(
    events: DataFrame, reviews: DataFrame, path: str
) -> LiveTable:
    """Build a live table of likely bot user agents awaiting analyst review.

    To exclude agents that were reviewed after being queued, pass the table's rows to
    :func:`filter_unreviewed_agents`.
    """
    bots = traffic.filter_likely_bots(
        traffic.with_normalized_headers(events.filter(col("ts").isNotNull()))
    )
    return LiveTable(
        aggregate_agent_activity(bots),
        ["user_agent"],
        path,
        lambda df: filter_unreviewed_agents(df, reviews),
    )
