"""Reports on bot families and their user agents.

Family is a low-cardinality key and one visitor may account for a third of the rows. To avoid skew,
data is grouped by family alone only after it has been reduced. Distinct counts are computed in stages,
from visitor-months to visitors to families, with partial aggregation before each shuffle.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    asc,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from trafficlens.functions.dates import DateWindow, utc_month
from trafficlens.operators.ranking import first_per_group
from trafficlens.operators.traffic import SOURCES, visitor_months
from trafficlens.workspace import materialize

SAMPLES_PER_FAMILY = 3
EXEMPLARS_PER_FAMILY = 50
FLAT_LIST_LENGTH = 2_000


class BotReports(NamedTuple):
    """Impact metrics and highest-impact user agents for each bot family."""

    families: DataFrame
    exemplars: DataFrame


def first_last_seen_aggs(
    first_column: str = "first_seen", last_column: str = "last_seen"
) -> tuple[Column, Column]:
    """Return the ``first_seen`` and ``last_seen`` aggregate expressions."""
    return F.min(first_column).alias("first_seen"), F.max(last_column).alias(
        "last_seen"
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _impact_sort_order() -> list[Column]:
    return [desc("visitor_months"), desc("hits"), asc("user_agent")]


def aggregate_bot_activity(bots: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate labelled rows by family, visitor and month.

    Aggregates from separate deliveries can be unioned directly, because every report below
    re-aggregates rows that share a key.
    """
    return bots.groupBy("bot_family", "visitor_id", "month_start", *extra_keys).agg(
        count("*").alias("rows_flagged"),
        *(
            count_if(col("source") == source).alias(f"rows_{source}")
            for source in SOURCES
        ),
        *first_last_seen_aggs("ts", "ts"),
    )


def compute_family_totals(activity: DataFrame) -> DataFrame:
    """Count each family's rows, visitor-months and visitors, overall and per source."""
    total_aggs = [
        *_sum_columns("rows_flagged", "rows_decisions", "rows_events"),
        *first_last_seen_aggs(),
    ]
    monthly_totals = activity.groupBy("bot_family", "visitor_id", "month_start").agg(
        *total_aggs
    )
    visitor_totals = monthly_totals.groupBy("bot_family", "visitor_id").agg(
        *total_aggs,
        _count_identified("rows_flagged").alias("visitor_months_impacted"),
        _count_identified("rows_decisions").alias("vm_decisions"),
        _count_identified("rows_events").alias("vm_events"),
    )
    return visitor_totals.groupBy("bot_family").agg(
        *_sum_columns("visitor_months_impacted"),
        _count_identified("rows_flagged").alias("distinct_visitors_bw"),
        *_sum_columns(
            "rows_flagged", "rows_decisions", "rows_events", "vm_decisions", "vm_events"
        ),
        _count_identified("rows_decisions").alias("visitors_decisions"),
        _count_identified("rows_events").alias("visitors_events"),
        *first_last_seen_aggs(),
    )


def _count_identified(count_column: str) -> Column:
    """Count rows with a non-null ``visitor_id`` and a positive value in ``count_column``."""
    return count_if(col("visitor_id").isNotNull() & (col(count_column) > 0))


def sample_family_agents(
    activity: DataFrame, limit: int = SAMPLES_PER_FAMILY
) -> DataFrame:
    """Concatenate each family's first ``limit`` distinct user agents, in sort order, into ``sample_uas``."""
    agents = activity.select("bot_family", "ua").distinct()
    samples = first_per_group(agents, ["bot_family"], ["ua"], limit)
    sample_uas = array_join(sort_array(collect_list("ua")), " | ")
    return samples.groupBy("bot_family").agg(sample_uas.alias("sample_uas"))


def get_top_agents_per_family(
    activity: DataFrame, limit: int = EXEMPLARS_PER_FAMILY
) -> DataFrame:
    """Return each family's top user agents, ranked by visitor-months and then hits."""
    agents = activity.groupBy("bot_family", col("ua").alias("user_agent")).agg(
        F.sum("rows_flagged").alias("hits"), count("visitor_id").alias("visitor_months")
    )
    return first_per_group(agents, ["bot_family"], _impact_sort_order(), limit).orderBy(
        "bot_family", *_impact_sort_order()
    )


def build_bot_reports(
    bots: DataFrame, exemplars_per_family: int = EXEMPLARS_PER_FAMILY
) -> BotReports:
    """Build both family reports in a single pass over the labelled rows."""
    activity = materialize(aggregate_bot_activity(bots, "ua"))
    families = compute_family_totals(activity).join(
        sample_family_agents(activity), "bot_family"
    )
    return BotReports(
        families.orderBy(desc("visitor_months_impacted"), "bot_family"),
        get_top_agents_per_family(activity, exemplars_per_family),
    )


def get_top_user_agents(traffic: DataFrame, limit: int = FLAT_LIST_LENGTH) -> DataFrame:
    """Return the top user agents overall, ranked by visitor-months and then hits."""
    return (
        traffic.groupBy(col("ua").alias("user_agent"))
        .agg(
            count("*").alias("hits"),
            visitor_months(),
            *first_last_seen_aggs("ts", "ts"),
        )
        .orderBy(*_impact_sort_order())
        .limit(limit)
    )


def compute_monthly_trend(bots: DataFrame, window: DateWindow) -> DataFrame:
    """Compute each family's rows, visitors, new visitors and visitor change for every month in the window."""
    first_month = F.min("month_start").over(
        Window.partitionBy("bot_family", "visitor_id")
    )
    counts = struct(
        F.sum("count").alias("rows_flagged"),
        count("visitor_id").alias("visitors"),
        count(when(col("is_new"), col("visitor_id"))).alias("new_visitors"),
    )
    by_month = (
        bots.groupBy("bot_family", "visitor_id", "month_start")
        .count()
        .withColumn("is_new", col("month_start") == first_month)
        .groupBy("bot_family", "month_start")
        .agg(counts.alias("counts"))
        .groupBy("bot_family")
        .agg(
            map_from_entries(collect_list(struct("month_start", "counts"))).alias(
                "months"
            )
        )
        .withColumn("month_start", explode(lit(window.months()).cast("array<date>")))
    )
    month = col("month_start")

    def get_count(target_month: Column, name: str) -> Column:
        return zeroifnull(try_element_at("months", target_month)[name])

    visitor_change = get_count(month, "visitors") - get_count(
        add_months(month, -1), "visitors"
    )
    return by_month.select(
        "bot_family",
        "month_start",
        *(
            get_count(month, name).alias(name)
            for name in ("rows_flagged", "visitors", "new_visitors")
        ),
        when(month > window.start, visitor_change).alias("visitor_change"),
    )


def aggregate_agent_activity(traffic: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the hit count and the first-seen and last-seen timestamps for each user agent."""
    return traffic.groupBy(*extra_keys, col("ua").alias("user_agent")).agg(
        count("*").alias("hits"), *first_last_seen_aggs("ts", "ts")
    )


def update_agent_list(
    existing_agents: DataFrame, new_activity: DataFrame, month: date, idle_months: int
) -> DataFrame:
    """Merge one month's activity into the agent list and drop agents inactive for ``idle_months`` months."""
    return (
        existing_agents.unionByName(new_activity)
        .groupBy("user_agent")
        .agg(*_sum_columns("hits"), *first_last_seen_aggs())
        .filter(utc_month("last_seen") > add_months(lit(month), -idle_months))
    )
