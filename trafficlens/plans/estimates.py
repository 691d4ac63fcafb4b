"""Approximate jobs that accept a small, documented error in exchange for a single pass and minimal shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.functions.dates import REPORTING_YEAR, DateWindow
from trafficlens.operators import sketches
from trafficlens.plans.families import extended_bots
from trafficlens.sinks.tables import write_result
from trafficlens.sources.site import TableSource, read_logs, read_traffic


def approx_family_report(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Count rows per extended family, and estimate its visitors and visitor-months to within about 1%.

    Covers the same traffic as the exact extended report, but shuffles only fixed-size
    sketches. ``rows_flagged`` is exact.
    """
    return sketches.estimate_family_totals(extended_bots(spark, data_dir, window))


def approx_rolling_bot_visitors(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    days: int = 30,
    output: str | None = None,
) -> DataFrame:
    """Write daily sketches and use them to estimate rolling visitor and bot visitor counts.

    Returns one row per date in the window, covering the ``days`` days ending on that date, clipped to
    the window. ``row_count`` is exact, and the estimates have a standard error below 1%. A bot
    visitor has at least one likely-bot row in the period. Other periods can be computed from the
    sketches in ``output`` without rescanning the logs.
    """
    daily_sketches = sketches.build_daily_visitor_sketches(
        read_traffic(spark, data_dir, window)
    )
    return sketches.estimate_rolling_visitors(
        write_result(daily_sketches, "daily-visitor-sketches", output), window, days
    )


def approx_heavy_user_agents(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    share: float = 0.005,
) -> DataFrame:
    """Find heavy-hitter user agents without keeping a count for every agent.

    Returns every lowercased agent with at least ``share`` of ``total_rows``, and none below
    ``0.8 * share``. A null agent is treated as an empty string. The error in ``hits_estimate`` is
    well below 0.1% of the total row count.
    """
    return sketches.find_heavy_hitter_agents(
        read_traffic(spark, data_dir, window), share
    )


def approx_delivery_lag_quantiles(
    spark: SparkSession, data_dir: TableSource
) -> DataFrame:
    """Estimate median and tail delivery lag, to help decide when a day's data is complete.

    Returns one row per log and export month. ``p50``, ``p90`` and ``p99`` are seconds from an event
    to its arrival at the vendor, and can be negative due to clock skew. Rows with a null timestamp
    are excluded.
    """
    return sketches.estimate_delivery_lag_quantiles(*read_logs(spark, data_dir))
