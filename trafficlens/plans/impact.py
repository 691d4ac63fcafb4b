"""Jobs that measure bot impact on visitor counts and experiments, and filter out bot traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trafficlens.functions.columns import is_non_empty
from trafficlens.functions.dates import REPORTING_YEAR, DateWindow
from trafficlens.functions.rules import EXTENDED_RULES
from trafficlens.operators import impact
from trafficlens.operators.sessions import sessionize
from trafficlens.operators.traffic import (
    classify,
    flag_likely_bots,
    filter_by_window,
    with_normalized_headers,
)
from trafficlens.sinks.tables import write_result, write_report
from trafficlens.sources.site import TableSource, read_logs, read_table, read_traffic


def monthly_bot_share(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Compute monthly bot row counts, visitor counts and bot share using the extended rules.

    Returns one row per month with traffic. ``bot_visitors`` have at least one bot row in the month,
    while ``bot_only_visitors`` have only bot rows. Screening would remove only the latter from the
    billable visitor count. Rows without a user agent are never counted as bot traffic.
    """
    classified_df = classify(read_traffic(spark, data_dir, window), EXTENDED_RULES)
    is_bot = is_non_empty("user_agent") & col("bot_family").isNotNull()
    return impact.compute_bot_share(
        classified_df.withColumn("is_bot", is_bot), ["month_start"]
    )


def experiment_bot_contamination(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Count likely-bot decisions and visitors for each experiment variation.

    Returns one row per experiment and variation, including null keys. If ``bot_share`` differs
    between an experiment's variations, bots are biasing the result rather than just diluting it.
    """
    decisions_df = with_normalized_headers(
        filter_by_window(read_table(spark, data_dir, "decision_log"), window)
    )
    return impact.compute_bot_share(
        flag_likely_bots(decisions_df), impact.VARIATION_KEYS
    ).drop("bot_only_visitors")


def conversion_without_bots(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    goal: str = "purchase",
) -> DataFrame:
    """Compute each variation's conversion rate with and without likely-bot visitors.

    Visitors are attributed to their first assigned variation and convert if they have a ``goal``
    event at or after assignment. The ``human_`` columns exclude visitors with a likely-bot row in
    either log. Rows without a visitor ID and decisions without an experiment or variation do not
    count as assignments.
    """
    decisions_df, events_df = (
        filter_by_window(df, window) for df in read_logs(spark, data_dir)
    )
    return impact.compute_conversion_rates(decisions_df, events_df, goal)


def proxy_referer_hosts(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Aggregate proxy referers by host, flagging those that match only in the path or query string.

    Returns one row per ``referer_host``, which is null if the referer is not a URL. If
    ``host_matches`` is false, the pattern matched elsewhere in the URL and may be a false positive.
    """
    return impact.find_proxy_hosts(read_traffic(spark, data_dir, window))


def visitor_session_profile(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Summarize each session's time range, hits and user agents to compare bot and human hit rates.

    Each visitor's rows from both logs are sessionized with a 30-minute inactivity timeout.
    ``agents`` counts distinct user agents and ``bot_hits`` counts likely-bot rows. Rows without a
    visitor ID are excluded.
    """
    return sessionize(read_traffic(spark, data_dir, window))


def write_human_decisions(
    spark: SparkSession,
    data_dir: TableSource,
    output: str | None = None,
    report_output: str | None = None,
) -> DataFrame:
    """Write the decision log, excluding likely-bot rows and any visitor ever flagged as a likely bot.

    A single likely-bot row in either log, at any time, removes all of that visitor's decisions.
    Decisions without a visitor ID are filtered on their own user agent. The output table keeps all
    columns. The ``kept`` and ``removed`` row counts are written as JSON to ``report_output``, or to
    the shared directory by default.
    """
    decisions_df, events_df = read_logs(spark, data_dir)
    human_df = write_result(
        impact.filter_human_decisions(decisions_df, events_df),
        "human-decisions",
        output,
    )
    n_kept = human_df.count()
    write_report(
        spark,
        {"kept": n_kept, "removed": decisions_df.count() - n_kept},
        "human-decisions",
        report_output,
    )
    return human_df.select("event_uuid", "ts", "visitor_id", *impact.VARIATION_KEYS)
