"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from datetime import date

from pyspark.sql.functions import add_months, expr, lit

from tests.support import rows_of, query_duckdb
from trafficlens.operators import sketches
from trafficlens.plans import estimates
from trafficlens.plans.shared_sql import (
    COMBINED_LOGS,
    CALENDAR,
    EXTENDED_BOTS,
    IS_LIKELY_BOT,
    TRAFFIC,
)


def assert_close(estimated, exact):
    """Assert that each row's key and count match exactly and its two distinct counts are within tolerance."""
    assert sorted(row[:2] for row in estimated) == sorted(row[:2] for row in exact)
    for estimated_row, exact_row in zip(sorted(estimated), sorted(exact)):
        for estimate, count in zip(estimated_row[2:], exact_row[2:], strict=True):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_family_estimates(spark, data_dir):
    query = f"""SELECT bot_family, count(*), count(DISTINCT visitor_id), count(DISTINCT visitor_month)
                    FROM {EXTENDED_BOTS} GROUP BY 1"""
    assert_close(
        rows_of(estimates.approx_family_report(spark, data_dir)),
        query_duckdb(data_dir, query),
    )


def test_family_estimates_at_high_cardinality(spark):
    bots_df = spark.range(900_000, numPartitions=7).select(
        lit("curl").alias("bot_family"),
        expr("string(id div 3)").alias("visitor_id"),
        add_months(lit(date(2025, 1, 1)), expr("int(id % 2)")).alias("month_start"),
    )
    assert_close(
        rows_of(sketches.estimate_family_totals(bots_df)),
        [("curl", 900_000, 300_000, 600_000)],
    )


def test_rolling_visitors(spark, data_dir, tmp_path):
    query = f"""
        SELECT event_date, count(ts), count(DISTINCT visitor_id), count(DISTINCT visitor_id) FILTER (is_bot)
        FROM {CALENDAR} LEFT JOIN (SELECT ts, visitor_id, {IS_LIKELY_BOT} AS is_bot FROM {TRAFFIC})
            ON ts::DATE BETWEEN event_date - 29 AND event_date
        GROUP BY 1"""
    output = str(tmp_path / "sketches")
    estimated_df = estimates.approx_rolling_bot_visitors(spark, data_dir, output=output)
    assert_close(rows_of(estimated_df), query_duckdb(data_dir, query))
    assert (
        spark.read.parquet(output)
        .groupBy("event_date")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def assert_heavy_hitters(estimated, exact_counts):
    total = sum(exact_counts.values())
    heavy_hitters = {
        agent for agent, count in exact_counts.items() if count >= 0.005 * total
    }
    assert heavy_hitters <= {row[0] for row in estimated}
    for agent, estimate, total_rows in estimated:
        assert exact_counts[agent] >= 0.004 * total
        assert abs(estimate - exact_counts[agent]) <= 0.001 * total
        assert total_rows == total


def test_heavy_hitter_agents(spark, data_dir):
    exact_counts = dict(
        query_duckdb(data_dir, f"SELECT ua, count(*) FROM {TRAFFIC} GROUP BY 1")
    )
    assert_heavy_hitters(
        rows_of(estimates.approx_heavy_user_agents(spark, data_dir)), exact_counts
    )


def test_heavy_hitter_agents_when_cardinality_exceeds_sketch_capacity(spark):
    agent = "CASE WHEN id % 1000 < 5 THEN 'heavy' WHEN id % 1000 < 8 THEN 'light' ELSE string(id) END AS ua"
    traffic_df = spark.range(400_000, numPartitions=5).selectExpr(agent)
    ((agent, estimate, total),) = rows_of(
        sketches.find_heavy_hitter_agents(traffic_df, 0.005)
    )
    assert (agent, total) == ("heavy", 400_000)
    assert abs(estimate - 2_000) <= 400


def test_lag_quantiles(spark, data_dir):
    query = f"""
        SELECT source, date_trunc('month', export_date)::DATE,
               list_sort(list((epoch_us(received_at) - epoch_us(ts)) / 1e6))
        FROM {COMBINED_LOGS} WHERE ts IS NOT NULL GROUP BY 1, 2"""
    exact = {
        (source, month): lags for source, month, lags in query_duckdb(data_dir, query)
    }
    estimated = rows_of(estimates.approx_delivery_lag_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in estimated) == sorted(exact)
    for source, month, count, *quantiles in estimated:
        lags = exact[source, month]
        assert count == len(lags)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((q - 0.005) * count), 1)
            max_rank = math.ceil((q + 0.005) * count)
            assert lags[min_rank - 1] <= estimate <= lags[min(max_rank, count - 1)]
