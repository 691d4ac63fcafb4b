"""Approximate aggregations using fixed-size, mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    trunc,
    unix_micros,
    when,
    xxhash64,
)

from trafficlens.functions.dates import MICROS_PER_SECOND, DateWindow
from trafficlens.operators.quality import event_date
from trafficlens.operators.traffic import union_logs, flag_likely_bots

# 2^14 registers take 8 KB and give a standard error of 0.8%.
HLL_PRECISION = 14
# Tracking this many items keeps the frequent-items sketch's error below 0.03% of the total row count.
TRACKED_AGENTS = 10_000
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A large scan yields a million partial sketches per group, so pre-aggregate them into this many buckets.
MERGE_BUCKETS = 256


def _partition_bucket() -> Column:
    return pmod(spark_partition_id(), lit(MERGE_BUCKETS))


def _visitor_sketch(*extra_columns: str, where: Column | None = None) -> Column:
    """Build an HLL sketch of non-null visitor IDs. IDs are hashed first because sketches ignore ``''``."""
    has_visitor = col("visitor_id").isNotNull()
    condition = has_visitor if where is None else has_visitor & where
    return hll_sketch_agg(
        when(condition, xxhash64("visitor_id", *extra_columns)), HLL_PRECISION
    )


def _estimate_cardinality(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column)).alias(
        f"{sketch_column}_estimate"
    )


def estimate_family_totals(bots: DataFrame) -> DataFrame:
    """Return the exact row count and estimated distinct visitors and visitor-months per bot family."""
    return (
        bots.withColumn("lane", _partition_bucket())
        .groupBy("bot_family", "lane")
        .agg(
            count("*").alias("rows_flagged"),
            _visitor_sketch().alias("visitors"),
            _visitor_sketch("month_start").alias("visitor_months"),
        )
        .groupBy("bot_family")
        .agg(
            F.sum("rows_flagged").alias("rows_flagged"),
            _estimate_cardinality("visitors"),
            _estimate_cardinality("visitor_months"),
        )
    )


def build_daily_visitor_sketches(traffic: DataFrame) -> DataFrame:
    """Return the row count and HLL sketches of visitors and bot visitors for each day."""
    return (
        flag_likely_bots(traffic)
        .groupBy(event_date())
        .agg(
            count("*").alias("row_count"),
            _visitor_sketch().alias("visitors"),
            _visitor_sketch(where=col("is_bot")).alias("bot_visitors"),
        )
    )


def estimate_rolling_visitors(
    daily_sketches: DataFrame, window: DateWindow, days: int
) -> DataFrame:
    """Return rolling totals for each date in the window, over the ``days`` days ending on that date."""
    day = col("event_date")
    totals = (
        daily_sketches.withColumn(
            "event_date", explode(sequence(day, date_add(day, days - 1)))
        )
        .filter(window.holds_day(day))
        .groupBy("event_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            _estimate_cardinality("visitors"),
            _estimate_cardinality("bot_visitors"),
        )
    )
    return (
        window.calendar(daily_sketches.sparkSession)
        .join(totals, "event_date", "left")
        .fillna(0)
    )


def find_heavy_hitter_agents(traffic: DataFrame, share: float) -> DataFrame:
    """Return every user agent with at least ``share`` of all rows, and none below ``0.8 * share``."""
    if not 0.004 <= share <= 1:
        raise ValueError("The sketch resolves shares from 0.4% to 100%")
    threshold = 0.9 * share
    bucket_sketches = (
        traffic.withColumn("lane", _partition_bucket())
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(ua, {TRACKED_AGENTS})").alias("sketch"),
            count("*").alias("row_count"),
        )
    )
    # Combining zero sketches fails, so group by a constant: empty input then produces no groups.
    merged = bucket_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_AGENTS})").alias("sketch"),
        F.sum("row_count").alias("total_rows"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / threshold)})")
    agents = merged.select(
        inline(top_k).alias("user_agent", "hits_estimate"), "total_rows"
    )
    return agents.filter(col("hits_estimate") >= col("total_rows") * threshold)


def estimate_delivery_lag_quantiles(
    decisions: DataFrame, events: DataFrame
) -> DataFrame:
    """Estimate quantiles of the event-to-arrival lag in seconds, per log and export month."""
    lag = (unix_micros("received_at") - unix_micros("ts")) / MICROS_PER_SECOND
    month = trunc("export_date", "month")
    quantiles = percentile_approx("lag", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        union_logs(decisions, events, month.alias("month_start"), lag.alias("lag"))
        .filter(col("lag").isNotNull())
        .groupBy("source", "month_start")
        .agg(count("*").alias("row_count"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )
