"""Measure the impact of bot traffic on visitor counts and experiment results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    regexp_extract_all,
    try_divide,
    when,
)

from trafficlens.functions.columns import is_non_empty
from trafficlens.functions.verdicts import is_likely_bot, matches_proxy
from trafficlens.operators.ranking import first_per_group
from trafficlens.operators.skew import lookup_join
from trafficlens.operators.traffic import (
    union_logs,
    flag_likely_bots,
    filter_by_headers,
    filter_likely_bots,
    visitor_months,
    with_normalized_headers,
)

VARIATION_KEYS = ("experiment_key", "variation_key")


def compute_bot_share(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows, bot rows and visitors per group, plus visitors with any or only ``is_bot`` rows."""
    has_visitor_id = col("visitor_id").isNotNull()
    return (
        df.groupBy(*keys, "visitor_id")
        .agg(count("*").alias("hits"), count_if("is_bot").alias("bot_hits"))
        .groupBy(*keys)
        .agg(
            F.sum("hits").alias("row_count"),
            F.sum("bot_hits").alias("bot_rows"),
            count("visitor_id").alias("visitors"),
            count_if(has_visitor_id & (col("bot_hits") > 0)).alias("bot_visitors"),
            count_if(has_visitor_id & (col("bot_hits") == col("hits"))).alias(
                "bot_only_visitors"
            ),
        )
        .withColumn("bot_share", try_divide("bot_visitors", "visitors"))
    )


def compute_conversion_rates(
    decisions: DataFrame, events: DataFrame, goal: str = "purchase"
) -> DataFrame:
    """Compute each variation's conversion rate for all visitors and for those never flagged as bots.

    A visitor is assigned to the variation of their earliest decision in an experiment, and converts
    with a ``goal`` event at or after it. Both sides are aggregated per visitor before the join.
    """
    decisions, events = (
        log_df.filter(is_non_empty("visitor_id")) for log_df in (decisions, events)
    )
    assignments = first_per_group(
        decisions.select("visitor_id", "ts", *VARIATION_KEYS).dropna(),
        ["visitor_id", "experiment_key"],
        ["ts", "variation_key"],
    )
    activity = union_logs(
        decisions.withColumn("goal_at", lit(None).cast("timestamp")),
        events.withColumn("goal_at", when(col("event_name") == goal, col("ts"))),
        "visitor_id",
        "user_agent",
        "goal_at",
    )
    visitor_summary = (
        flag_likely_bots(with_normalized_headers(activity))
        .filter(col("is_bot") | col("goal_at").isNotNull())
        .groupBy("visitor_id")
        .agg(bool_or("is_bot").alias("is_bot"), F.max("goal_at").alias("last_goal_at"))
    )
    has_converted = col("last_goal_at") >= col("ts")
    is_human = ~col("is_bot").eqNullSafe(True)
    return (
        assignments.join(visitor_summary, "visitor_id", "left")
        .groupBy(*VARIATION_KEYS)
        .agg(
            count("*").alias("visitors"),
            count_if(has_converted).alias("converters"),
            count_if(is_human).alias("human_visitors"),
            count_if(is_human & has_converted).alias("human_converters"),
        )
        .withColumn("rate", try_divide("converters", "visitors"))
        .withColumn("human_rate", try_divide("human_converters", "human_visitors"))
    )


def filter_human_decisions(decisions: DataFrame, events: DataFrame) -> DataFrame:
    """Drop likely-bot decisions and all decisions from visitors ever flagged as likely bots.

    Rows without a visitor id are classified individually and bypass the join.
    """
    has_visitor_id = is_non_empty("visitor_id")
    traffic = union_logs(decisions, events, "visitor_id", "user_agent").filter(
        has_visitor_id
    )
    bot_visitors = (
        filter_likely_bots(with_normalized_headers(traffic))
        .select("visitor_id")
        .distinct()
    )
    anonymous_humans = filter_by_headers(
        with_normalized_headers(decisions.filter(~has_visitor_id)), ~is_likely_bot()
    )
    identified_humans = lookup_join(
        decisions.filter(has_visitor_id), bot_visitors, "visitor_id", "left_anti"
    )
    return identified_humans.unionByName(anonymous_humans.select(*decisions.columns))


def find_proxy_hosts(traffic: DataFrame) -> DataFrame:
    """Aggregate proxy referers by host and flag whether the host itself matches a proxy pattern."""
    hosts = regexp_extract_all("ref", lit(r"\A[a-z]+://([^/?#:]*)"), 1)
    return (
        filter_by_headers(traffic, matches_proxy())
        .groupBy(get(hosts, 0).alias("referer_host"))
        .agg(count("*").alias("hits"), visitor_months())
        .select(
            "referer_host",
            coalesce(matches_proxy("referer_host"), lit(False)).alias("host_matches"),
            "hits",
            "visitor_months",
        )
    )
