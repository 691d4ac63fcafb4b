"""Data quality checks for log completeness, consistency and timeliness.

All window functions here run over daily aggregates, so partition size is bounded by the number of days.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    lit,
    percentile,
    try_divide,
    when,
)

from trafficlens.functions.columns import is_non_empty
from trafficlens.functions.dates import DateWindow, utc_day
from trafficlens.operators.merge import EVENT_ID
from trafficlens.operators.skew import lookup_join
from trafficlens.operators.traffic import SOURCES, union_logs, filter_by_window


def event_date() -> Column:
    """Return the UTC date of ``ts``, aliased as ``event_date``."""
    return utc_day("ts").alias("event_date")


def count_rows_per_day(log_df: DataFrame, count_column: str = "row_count") -> DataFrame:
    """Count rows per event date. Rows with a null timestamp are grouped under a null date."""
    return log_df.groupBy(event_date()).agg(F.count("*").alias(count_column))


def count_daily_rows_by_log(window: DateWindow, **logs: DataFrame) -> DataFrame:
    """Count each log's rows for every day in the window, using its keyword as the column name."""
    tagged_logs = [
        filter_by_window(log_df, window).select(event_date(), lit(name))
        for name, log_df in logs.items()
    ]
    date_spine = window.calendar(tagged_logs[0].sparkSession).withColumn(
        "log", lit(None).cast("string")
    )
    return (
        reduce(lambda acc, df: acc.union(df), tagged_logs, date_spine)
        .groupBy("event_date")
        .agg(*(count_if(col("log") == name).alias(name) for name in logs))
    )


def count_rows_and_ids(log_df: DataFrame, *keys: str) -> DataFrame:
    """Count rows and distinct event ids per group. A lossless load preserves both counts."""
    return log_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), count_distinct(EVENT_ID).alias("uuid_count")
    )


def compute_event_totals(events: DataFrame) -> DataFrame:
    """Compute an event extract's control totals: row count and revenue per export date and event name."""
    return events.groupBy("export_date", "event_name").agg(
        F.count("*").alias("row_count"), F.sum("revenue").alias("revenue")
    )


def compute_merge_backlog(canonical: DataFrame, staged: DataFrame) -> DataFrame:
    """Count the staged ids not yet in the canonical table, and their rows, per event date."""
    id_counts = staged.dropna(subset=[EVENT_ID]).groupBy(EVENT_ID, event_date()).count()
    return (
        id_counts.join(canonical.select(EVENT_ID).distinct(), EVENT_ID, "left_anti")
        .groupBy("event_date")
        .agg(F.sum("count").alias("staged_rows"), F.count("*").alias("unmerged_ids"))
    )


def count_rows_per_experiment(log_df: DataFrame) -> DataFrame:
    """Count rows per experiment, largest first. Null experiment keys form their own group."""
    counts = log_df.groupBy("experiment_key").agg(F.count("*").alias("row_count"))
    return counts.orderBy(desc("row_count"), "experiment_key")


def expected_rows(control_totals: DataFrame, key: str) -> DataFrame:
    """Sum the support file's ``expected_rows`` by ``key``. The sum is null if all its counts are null."""
    return (
        control_totals.dropna(subset=[key])
        .groupBy(key)
        .agg(F.sum("expected_rows").alias("expected_rows"))
    )


def reconcile_daily_counts(
    counts: DataFrame, control_totals: DataFrame, actual_column: str
) -> DataFrame:
    """Add the support file's ``expected_rows`` and the ``difference`` (actual - expected) to daily counts."""
    joined = counts.join(
        expected_rows(control_totals, "event_date"), "event_date", "left"
    )
    return joined.withColumn("difference", col(actual_column) - col("expected_rows"))


def validate_daily_counts(
    log_df: DataFrame, control_totals: DataFrame, window: DateWindow
) -> DataFrame:
    """Return actual and expected row counts, the experiment count and a verdict for every day in the window."""
    counts = (
        filter_by_window(log_df, window)
        .groupBy(event_date())
        .agg(
            F.count("*").alias("actual_rows"),
            count_distinct("experiment_key").alias("experiments"),
        )
    )
    daily_counts = (
        window.calendar(log_df.sparkSession)
        .join(counts, "event_date", "left")
        .fillna(0)
    )
    verdict = (
        when(col("actual_rows") == 0, "empty")
        .when(col("expected_rows").isNull(), "uncontrolled")
        .when(col("difference") < 0, "short")
        .when(col("difference") > 0, "over")
        .otherwise("match")
    )
    return reconcile_daily_counts(
        daily_counts, control_totals, "actual_rows"
    ).withColumn("verdict", verdict)


def find_missing_days(log_df: DataFrame, window: DateWindow) -> DataFrame:
    """Return the dates in the window for which the log has no rows."""
    observed_dates = filter_by_window(log_df, window).select(event_date()).distinct()
    return window.calendar(log_df.sparkSession).join(
        observed_dates, "event_date", "left_anti"
    )


def collapse_date_ranges(dates_df: DataFrame, key: str) -> DataFrame:
    """Collapse each group's distinct ``event_date`` values into consecutive ranges (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("event_date"))
    return (
        dates_df.withColumn("run", date_sub("event_date", row_number))
        .groupBy(key, "run")
        .agg(
            F.min("event_date").alias("gap_start"),
            F.max("event_date").alias("gap_end"),
            F.count("*").cast("int").alias("day_count"),
        )
        .drop("run")
    )


def find_batch_mismatches(staged: DataFrame, control_totals: DataFrame) -> DataFrame:
    """Find upstream batches whose deduplicated row count differs from the support file's count."""
    deduplicated_count = count_distinct(EVENT_ID) + count_if(col(EVENT_ID).isNull())
    delivered_counts = (
        staged.dropna(subset=["batch_id"])
        .groupBy("batch_id")
        .agg(deduplicated_count.alias("delivered_rows"))
    )
    actual = col("delivered_rows")
    expected = col("expected_rows")
    verdict = (
        when(expected.isNull(), "uncontrolled")
        .when(actual == 0, "lost")
        .when(actual < expected, "short")
        .otherwise("over")
    )
    return (
        delivered_counts.join(
            expected_rows(control_totals, "batch_id"), "batch_id", "full"
        )
        .fillna(0, ["delivered_rows"])
        .filter(~actual.eqNullSafe(expected))
        .withColumn("verdict", verdict)
    )


def compute_lateness_profile(decisions: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each log's row count and cumulative share by export delay in days."""
    days_late = datediff("export_date", utc_day("ts")).alias("days_late")
    has_known_delay = col("days_late").isNotNull()
    known_delay_count = F.sum(when(has_known_delay, col("row_count")))
    by_source = Window.partitionBy("source")
    share = try_divide(
        known_delay_count.over(by_source.orderBy("days_late")),
        known_delay_count.over(by_source),
    )
    return (
        union_logs(decisions, events, days_late)
        .groupBy("source", "days_late")
        .agg(F.count("*").alias("row_count"))
        .withColumn("cumulative_share", share)
    )


def detect_volume_anomalies(
    decisions: DataFrame,
    events: DataFrame,
    window: DateWindow,
    baseline_days: int = 14,
    factor: float = 2.0,
) -> DataFrame:
    """Classify each log's daily volume as ``spike``, ``drop`` or ``normal`` against a trailing median.

    The window's first ``baseline_days`` days are used only as a baseline.
    """
    traffic = filter_by_window(union_logs(decisions, events, "ts"), window)
    counts = traffic.groupBy("source", event_date()).agg(
        F.count("*").alias("row_count")
    )
    trailing_window = (
        Window.partitionBy("source")
        .orderBy("event_date")
        .rowsBetween(-baseline_days, -1)
    )
    count = col("row_count")
    baseline = col("baseline")
    verdict = (
        when(count > baseline * factor, "spike")
        .when(count < baseline / factor, "drop")
        .otherwise("normal")
    )
    return (
        window.calendar(decisions.sparkSession)
        .withColumn("source", explode(lit(list(SOURCES))))
        .join(counts, ["source", "event_date"], "left")
        .fillna(0)
        .withColumn("baseline", percentile("row_count", 0.5).over(trailing_window))
        .filter(col("event_date") >= window.start + timedelta(baseline_days))
        .withColumn("verdict", verdict)
    )


def summarize_event_attribution(decisions: DataFrame, events: DataFrame) -> DataFrame:
    """Count daily events that are anonymous, have no decision, precede the first decision, or are matched."""
    has_visitor_id = is_non_empty("visitor_id")
    first_decisions = (
        decisions.filter(has_visitor_id)
        .groupBy("visitor_id")
        .agg(F.min("ts").alias("since"))
    )
    first_decision_ts = col("since")
    return (
        lookup_join(
            events.select("visitor_id", "ts"), first_decisions, "visitor_id", "left"
        )
        .groupBy(event_date())
        .agg(
            F.count("*").alias("event_rows"),
            count_if(~has_visitor_id).alias("anonymous_rows"),
            count_if(has_visitor_id & first_decision_ts.isNull()).alias("unknown_rows"),
            count_if(first_decision_ts > col("ts")).alias("early_rows"),
            count_if(first_decision_ts <= col("ts")).alias("matched_rows"),
        )
    )
