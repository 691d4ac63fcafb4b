"""Normalize the decision and event logs to a common schema and classify bot traffic.

A *traffic* DataFrame has the columns ``source``, ``visitor_id``, ``ts``, ``month_start``, the raw
``user_agent``, and the lowercased headers ``ua`` and ``ref``. None of these transformations shuffle
the traffic, and all of them support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    inline,
    lit,
    struct,
)

from trafficlens.functions.columns import (
    with_pushdown_barrier,
    is_non_empty,
    normalize_header,
)
from trafficlens.functions.dates import DateWindow, utc_day, utc_month
from trafficlens.functions.rules import HEADER_COLUMNS, RuleSet
from trafficlens.functions.verdicts import is_likely_bot

SOURCES = ("decisions", "events")


def filter_by_window(
    df: DataFrame, window: DateWindow, ts_column: str = "ts"
) -> DataFrame:
    """Keep rows whose UTC date falls within the window.

    Also filters on ``event_date``, if present, to enable partition pruning.
    """
    if "event_date" in df.columns:
        df = df.filter(window.holds_day(col("event_date")))
    return df.filter(window.holds_time(col(ts_column).cast("timestamp")))


def filter_by_date_bounds(
    df: DataFrame, bounds: DataFrame, ts_column: str = "ts"
) -> DataFrame:
    """Keep rows with a UTC date from ``start_date`` to ``end_date`` (inclusive) of the one-row ``bounds``."""
    start_date = bounds.select("start_date").scalar()
    end_date = bounds.select("end_date").scalar()
    return df.filter(utc_day(ts_column).between(start_date, end_date))


def with_normalized_headers(df: DataFrame) -> DataFrame:
    """Add the normalized ``ua`` and ``ref`` columns for whichever raw headers are present."""
    existing_columns = df.columns
    return df.withColumns(
        {
            alias: normalize_header(name)
            for name, alias in HEADER_COLUMNS.items()
            if name in existing_columns
        }
    )


def union_logs(
    decisions: DataFrame, events: DataFrame, *columns: Column | str
) -> DataFrame:
    """Union the given columns of both logs, keeping duplicates and tagging each row with its ``source``."""
    tagged_decisions, tagged_events = (
        df.select(lit(source).alias("source"), *columns)
        for source, df in zip(SOURCES, (decisions, events))
    )
    return tagged_decisions.unionByName(tagged_events)


def normalize(
    decisions: DataFrame,
    events: DataFrame,
    window: DateWindow,
    extra_columns: Sequence[str] = (),
    ts_column: str = "ts",
) -> DataFrame:
    """Filter both logs to the window and union them into the traffic schema, plus any ``extra_columns``."""
    decisions, events = (
        filter_by_window(df, window, ts_column) for df in (decisions, events)
    )
    ts = col(ts_column).cast("timestamp").alias("ts")
    combined = union_logs(
        decisions, events, *extra_columns, "visitor_id", ts, *HEADER_COLUMNS
    )
    return with_normalized_headers(
        combined.withColumn("month_start", utc_month("ts"))
    ).drop("referer")


def count_visitor_months() -> Column:
    """Build a composite string key from the visitor ID and month, or null if the ID is null."""
    return concat("visitor_id", lit("|"), col("month_start").cast("string"))


def visitor_months() -> Column:
    """Return an aggregate that counts distinct (visitor, month) pairs, ignoring null visitors."""
    return count_distinct("visitor_id", "month_start").alias("visitor_months")


def filter_by_headers(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on a header predicate, blocking pushdown so the header is not lowercased again for each pattern."""
    return (
        df.withColumn("_keep", with_pushdown_barrier(condition))
        .filter("_keep")
        .drop("_keep")
    )


def drop_missing_visitors(traffic: DataFrame) -> DataFrame:
    """Drop rows with a null visitor ID. An empty string counts as a valid ID."""
    return traffic.filter(col("visitor_id").isNotNull())


def drop_missing_user_agents(traffic: DataFrame) -> DataFrame:
    """Drop rows whose user agent is null or empty."""
    return traffic.filter(is_non_empty("user_agent"))


def with_first_match_ranks(traffic: DataFrame, **rule_sets: RuleSet) -> DataFrame:
    """Add a column per rule set, named by its keyword, with the first matching rule's rank or null."""
    ranks = struct(
        *(rules.first_rank().alias(name) for name, rules in rule_sets.items())
    )
    # Project through a generator so that a downstream filter on a rank does not re-evaluate the rules.
    return traffic.select("*", inline(array(ranks)))


def classify_by_rule_sets(traffic: DataFrame, **rule_sets: RuleSet) -> DataFrame:
    """Add a column per rule set, named by its keyword, with the first matching rule's family or null."""
    families = {name: rules.family_at(name) for name, rules in rule_sets.items()}
    return with_first_match_ranks(traffic, **rule_sets).withColumns(families)


def classify(traffic: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``bot_family``: the family of the first matching rule, or null."""
    return classify_by_rule_sets(traffic, bot_family=rules)


def with_first_matching_rule(traffic: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the ``rule_id`` and ``bot_family`` of the first matching rule, or nulls if none matches."""
    rule_columns = {
        "rule_id": rules.id_at("_rank"),
        "bot_family": rules.family_at("_rank"),
    }
    return (
        with_first_match_ranks(traffic, _rank=rules)
        .withColumns(rule_columns)
        .drop("_rank")
    )


def with_matching_ranks(traffic: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``ranks``: the ranks of all matching rules, regardless of precedence."""
    return traffic.withColumn("ranks", with_pushdown_barrier(rules.matching_ranks()))


def filter_bots(traffic: DataFrame, rules: RuleSet) -> DataFrame:
    """Keep rows that match a rule and add their ``bot_family``."""
    return classify(traffic, rules).filter(col("bot_family").isNotNull())


def flag_likely_bots(traffic: DataFrame) -> DataFrame:
    """Add ``is_bot``: whether the user agent shows any sign of automation."""
    return traffic.withColumn("is_bot", with_pushdown_barrier(is_likely_bot()))


def filter_likely_bots(traffic: DataFrame) -> DataFrame:
    """Keep rows whose user agent shows any sign of automation."""
    return filter_by_headers(traffic, is_likely_bot())
