"""Incrementally updated summary tables of bot traffic."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from trafficlens.functions.dates import DateWindow
from trafficlens.functions.rules import COMPACT_RULES, RuleSet
from trafficlens.operators import traffic
from trafficlens.operators.families import (
    update_agent_list,
    aggregate_bot_activity,
    compute_family_totals,
)
from trafficlens.sinks.batch_table import BatchTable
from trafficlens.sinks.tables import load_table, read_dataset

# Agents not seen for this many months, including the current one, are pruned from the agent list.
IDLE_MONTHS = 3


def add_delivery(
    summary_table: BatchTable,
    delivery_name: str,
    decisions_df: DataFrame,
    events_df: DataFrame,
    window: DateWindow,
    rules: RuleSet = COMPACT_RULES,
) -> bool:
    """Append a delivery's bot activity to the summary. Return False if it was already added.

    Rows without a visitor are dropped. The summary stores visitor-months rather than counts, so
    distinct counts stay exact when a visitor reappears in late-arriving data.
    """
    if summary_table.has(delivery_name):
        return False
    identified_df = traffic.drop_missing_visitors(
        traffic.normalize(decisions_df, events_df, window)
    )
    return summary_table.append(
        aggregate_bot_activity(traffic.filter_bots(identified_df, rules)), delivery_name
    )


def build_summary_report(summary_table: BatchTable) -> DataFrame:
    """Compute totals per bot family across all loaded deliveries."""
    return compute_family_totals(summary_table.read())


def get_last_covered_date(agent_table: BatchTable) -> date | None:
    """Return the last date merged into the agent list, or None if it has no batches."""
    batches = agent_table.batches()
    return date.fromisoformat(batches[-1].name) if batches else None


def merge_monthly_agents(
    agent_table: BatchTable,
    updates_df: DataFrame,
    end_date: date,
    idle_months: int = IDLE_MONTHS,
) -> bool:
    """Upsert a month's agents through ``end_date`` and prune idle ones. Return False if already applied.

    ``updates_df`` holds the agents seen on that month's days after :func:`get_last_covered_date`. Updates
    must be applied in date order. Mid-month pruning is provisional: pruned agents are saved under
    ``_idle/`` and keep their counts if they reappear later in the month.
    """
    batch_name = end_date.isoformat()
    last_covered_date = get_last_covered_date(agent_table)
    if agent_table.has(batch_name):
        return False
    if last_covered_date is not None and end_date < last_covered_date:
        raise ValueError(
            f"The list has reached {last_covered_date} and cannot go back to {end_date}"
        )
    spark = agent_table.spark
    month_start = end_date.replace(day=1)
    existing_df = agent_table.read() if last_covered_date else updates_df.limit(0)
    if last_covered_date is not None and last_covered_date >= month_start:
        existing_df = existing_df.unionByName(
            read_dataset(
                spark,
                f"{agent_table.path}/_idle/{last_covered_date}",
                existing_df.schema,
            )
        )
    merged_df = update_agent_list(existing_df, updates_df, month_start, idle_months)
    if (end_date + timedelta(1)).month == end_date.month:
        load_table(
            existing_df.join(merged_df, "user_agent", "left_anti"),
            f"{agent_table.path}/_idle/{batch_name}",
            "overwrite",
        )
    return agent_table.replace(merged_df, batch_name)
