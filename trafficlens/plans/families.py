"""Jobs that classify traffic from the decision and event logs and report on bot families."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trafficlens.functions.dates import REPORTING_YEAR, DateWindow
from trafficlens.functions.rules import COMPACT_RULES, EXTENDED_RULES
from trafficlens.operators import families, traffic
from trafficlens.sinks.batch_table import BatchTable
from trafficlens.sinks.summaries import merge_monthly_agents, get_last_covered_date
from trafficlens.sinks.tables import write_result
from trafficlens.sources.site import TableSource, read_rules, read_traffic
from trafficlens.workspace import new_scratch_path


def extended_bots(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow,
    boundary: str = "word",
) -> DataFrame:
    """Load traffic that has a user agent and matches an extended rule."""
    traffic_df = traffic.drop_missing_user_agents(read_traffic(spark, data_dir, window))
    return traffic.filter_bots(traffic_df, EXTENDED_RULES.with_boundary(boundary))


def load_compact_bots(
    spark: SparkSession, data_dir: TableSource, window: DateWindow
) -> DataFrame:
    """Load traffic that has a visitor ID and matches a compact rule."""
    return traffic.filter_bots(
        traffic.drop_missing_visitors(read_traffic(spark, data_dir, window)),
        COMPACT_RULES,
    )


def build_extended_reports(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    cap_at_today: bool = True,
    boundary: str = "word",
) -> families.BotReports:
    """Build the extended family report and its top user agents in a single pass over the logs."""
    return families.build_bot_reports(
        extended_bots(spark, data_dir, window.capped(cap_at_today), boundary)
    )


def family_report_extended(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    cap_at_today: bool = True,
    boundary: str = "word",
    exemplars_output: str | None = None,
) -> DataFrame:
    """Report rows, visitors and visitor-months for the 26 extended families, highest impact first.

    The site is billed by visitor-month, so this shows which bots to filter first. Returns one row
    per observed family, with combined and per-log totals, first- and last-seen times, and three
    ``sample_uas``. Rows without a user agent are excluded. Rows without a visitor ID contribute
    only to row counts. A visitor present in both logs is counted in each, so the per-log counts can
    sum to more than the total.

    If ``exemplars_output`` is set, each family's top 50 user agents are written there from the same pass.
    """
    reports = build_extended_reports(spark, data_dir, window, cap_at_today, boundary)
    if exemplars_output is not None:
        write_result(reports.exemplars, "family-exemplars", exemplars_output)
    return reports.families


def family_exemplars(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    cap_at_today: bool = True,
    boundary: str = "word",
) -> DataFrame:
    """Return each extended family's top 50 user agents by visitor-months, as examples for writing rules.

    There is one row per ``bot_family`` and lowercased ``user_agent``. Ties are broken by ``hits``
    descending, then by user agent ascending. An agent that also came through a proxy is listed
    under both families.
    """
    bots = extended_bots(spark, data_dir, window.capped(cap_at_today), boundary)
    return families.get_top_agents_per_family(
        families.aggregate_bot_activity(bots, "ua")
    )


def family_report_compact(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    cap_at_today: bool = True,
) -> DataFrame:
    """Report the impact of the 18 compact families on identified visitors, highest impact first.

    The schema matches :func:`family_report_extended`, but the input filters differ: rows without a
    visitor ID are dropped, and rows without a user agent are kept if their referer is a proxy.
    """
    return families.build_bot_reports(
        load_compact_bots(spark, data_dir, window.capped(cap_at_today))
    ).families


def flat_bot_user_agents(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Return the top 2,000 likely bot user agents by visitor-months.

    Uses the broadest match, to find bots that have no family yet: any bot-like substring in the
    user agent counts, even inside a word, and the referer is ignored. There is one row per lowercased
    ``user_agent``, with its ``hits`` and first- and last-seen times.
    """
    return families.get_top_user_agents(
        traffic.filter_likely_bots(read_traffic(spark, data_dir, window))
    )


def family_monthly_trend(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Report monthly rows, visitors, first-time visitors and growth for each compact family.

    Every observed family has a row for every month of the window, zero-filled where it had no
    traffic. ``new_visitors`` were not seen with that family earlier in the window, so a high share
    indicates a bot that discards its cookies. ``visitor_change`` is null in the first month.
    """
    return families.compute_monthly_trend(
        load_compact_bots(spark, data_dir, window), window
    )


def normalize_traffic(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    cap_at_today: bool = True,
    today: date | None = None,
) -> DataFrame:
    """Normalize both logs to a common schema, up to ``today`` (by default the current UTC date).

    This is the input to every bot report. Returns one row per log row in the window, including
    duplicates, with its ``source``, ``month_start`` and the lowercased headers ``ua`` and ``ref``.
    Missing headers become empty strings. ``visitor_month`` is null if the visitor ID is null.
    """
    traffic_df = read_traffic(spark, data_dir, window.capped(cap_at_today, today))
    return traffic_df.drop("user_agent").withColumn(
        "visitor_month", traffic.count_visitor_months()
    )


def traffic_up_to_mid_june(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Return a fixed snapshot of :func:`normalize_traffic` for the reporting year, as of 2025-06-15."""
    return normalize_traffic(spark, data_dir, today=date(2025, 6, 15))


def label_traffic_extended(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    boundary: str = "word",
    output: str | None = None,
) -> DataFrame:
    """Write every traffic row with its extended family, so that reports do not need to reclassify it.

    Human traffic is kept, with a null ``bot_family``. In addition to the returned columns, the stored
    table has ``month_start``, ``ua`` and ``ref``, so any subset of it can be passed to the reports in
    :mod:`trafficlens.operators.families`.
    """
    traffic_df = read_traffic(spark, data_dir, window, keep=["event_uuid"])
    labelled = traffic.classify(traffic_df, EXTENDED_RULES.with_boundary(boundary))
    stored = write_result(labelled.drop("user_agent"), "labelled-traffic", output)
    return stored.select("source", "event_uuid", "visitor_id", "ts", "bot_family")


def classify_custom_rules(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Label every traffic row with the first of the site's custom rules that matches it, if any.

    Rules come from the ``bot_rules`` table, and the lowest matching ``rule_id`` takes precedence. An
    unknown field or invalid pattern raises an error before any traffic is read.
    """
    rules = read_rules(spark, data_dir)
    labelled = traffic.with_first_matching_rule(
        read_traffic(spark, data_dir, window, keep=["event_uuid"]), rules
    )
    return labelled.select("source", "event_uuid", "ts", "rule_id", "bot_family")


def rebuild_agent_list(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the stored list of likely bot user agents by month, pruning inactive ones.

    Each monthly merge inserts new agents, updates existing ones, and deletes those inactive for
    three months. Counts restart from zero if a deleted agent reappears. Returns the list after
    the last month, with one row per lowercased ``user_agent``.

    The logs are read once. Days already merged into the list in ``output`` are skipped, so incremental
    runs give the same result as a single run. Today is left for a later run because it is incomplete.
    """
    bots = traffic.filter_likely_bots(read_traffic(spark, data_dir, window))
    schema = families.aggregate_agent_activity(bots).schema
    agent_list = BatchTable(
        spark, output or new_scratch_path(spark, "agent-list"), schema=schema
    )
    last_covered_date = get_last_covered_date(agent_list)
    start_date = last_covered_date + timedelta(1) if last_covered_date else window.start
    end_date = min(window.last, datetime.now(timezone.utc).date() - timedelta(1))
    if start_date <= end_date:
        pending_window = DateWindow(start_date, end_date)
        monthly_activity = families.aggregate_agent_activity(
            traffic.filter_by_window(bots, pending_window), "month_start"
        )
        stored_activity = write_result(
            monthly_activity, "agent-sightings", partition_by=["month_start"]
        )
        for month, last_day in {
            day.replace(day=1): day for day in pending_window.days()
        }.items():
            merge_monthly_agents(
                agent_list,
                stored_activity.filter(col("month_start") == month).drop("month_start"),
                last_day,
            )
    return agent_list.read()
