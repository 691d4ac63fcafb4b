"""Data quality jobs that check staged and canonical decisions for gaps, duplicates and late data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trafficlens.functions.dates import REPORTING_YEAR, DateWindow
from trafficlens.functions.keys import EXPORT_PARTITION_COLUMNS
from trafficlens.operators import merge, quality
from trafficlens.operators.manifests import filter_complete_days
from trafficlens.operators.traffic import filter_by_date_bounds, filter_by_window
from trafficlens.sinks.tables import write_result
from trafficlens.sources.site import TableSource, read_logs, read_table

log = logging.getLogger(__name__)


def daily_counts(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Count canonical rows per event date, in date order, including dates caused by clock skew.

    No date filter is applied, and rows with a null timestamp sort first under a null
    ``event_date``, so the counts sum to the table's row count.
    """
    return quality.count_rows_per_day(
        read_table(spark, data_dir, "decision_canon")
    ).orderBy("event_date")


def experiment_coverage(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Count canonical rows per experiment to verify that every experiment was loaded.

    Returns one row per ``experiment_key``, sorted by descending row count. Keys are not normalized,
    so misspelled, empty and null keys each get their own row.
    """
    return quality.count_rows_per_experiment(
        read_table(spark, data_dir, "decision_canon")
    )


def validate_completeness(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    output: str | None = None,
    require_coverage: bool = False,
) -> DataFrame:
    """Write a report comparing daily canonical and control counts, and log whether any day is empty.

    Returns one row per day in the window. ``verdict`` is ``empty`` if the day has no rows and
    ``uncontrolled`` if it has no control count. Otherwise it is ``short``, ``over`` or ``match``,
    based on the ``difference`` between ``actual_rows`` and ``expected_rows``.

    If ``require_coverage`` is set, an empty day raises ``ValueError`` after the report is written.
    """
    canonical_df = read_table(spark, data_dir, "decision_canon")
    validation_df = quality.validate_daily_counts(
        canonical_df, read_table(spark, data_dir, "control_counts"), window
    )
    report_df = write_result(validation_df, "daily-validation", output)
    if n_empty_days := report_df.filter(col("verdict") == "empty").count():
        message = f"{n_empty_days} days from {window.start} through {window.last} have no rows"
        if require_coverage:
            raise ValueError(message)
        log.warning(message)
    else:
        log.info("Every day from %s through %s is covered", window.start, window.last)
    return report_df


def finished_day_totals(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Count staged rows and distinct IDs per completed export partition. These totals are final.

    Returns one row per account, export kind and export date with both data and a success marker.
    """
    staged_df = read_table(spark, data_dir, "decision_log")
    markers_df = read_table(spark, data_dir, "day_markers")
    return quality.count_rows_and_ids(
        filter_complete_days(staged_df, markers_df), *EXPORT_PARTITION_COLUMNS
    )


def unmerged_decisions_by_day(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Count unmerged staged IDs per day, over the date range covered by the control counts.

    A day that validation reports as short or empty needs a merge if it is listed here, and must be
    re-extracted otherwise.
    """
    date_bounds_df = read_table(spark, data_dir, "control_counts").agg(
        F.min("event_date").alias("start_date"), F.max("event_date").alias("end_date")
    )
    staged_df = filter_by_date_bounds(
        read_table(spark, data_dir, "decision_log"), date_bounds_df
    )
    return quality.compute_merge_backlog(
        read_table(spark, data_dir, "decision_canon"), staged_df
    )


def missing_day_ranges(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Find date ranges missing from the staged or canonical decision table.

    Returns one row per table and range of consecutive days, with inclusive bounds. A gap in
    ``decision_log`` must be re-extracted. A gap only in ``decision_canon`` just needs a merge.
    """
    staged_gaps_df, canonical_gaps_df = (
        quality.find_missing_days(read_table(spark, data_dir, name), window).withColumn(
            "table_name", lit(name)
        )
        for name in ("decision_log", "decision_canon")
    )
    return quality.collapse_date_ranges(
        staged_gaps_df.unionByName(canonical_gaps_df), "table_name"
    )


def reconcile_batches(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Reconcile upstream batches against the control counts and return the mismatches.

    ``delivered_rows`` is the batch's number of distinct IDs plus its rows with a null ID.
    ``verdict`` is ``uncontrolled`` (no control count), ``lost`` (no rows delivered), ``short`` or
    ``over``.
    """
    staged_df = read_table(spark, data_dir, "decision_log")
    return quality.find_batch_mismatches(
        staged_df, read_table(spark, data_dir, "control_counts")
    )


def duplicate_id_audit(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Find duplicate decision IDs in the staging table and report whether their rows conflict.

    Returns one row per duplicate ID. Multiple ``copies`` of one delivery suggest a file was loaded
    twice, multiple ``deliveries`` suggest an upstream retry, and multiple ``variants`` suggest a
    correction to the timestamp, visitor, experiment or variation.
    """
    return merge.find_duplicate_ids(read_table(spark, data_dir, "decision_log"))


def merge_conflict_audit(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Find staged corrections that an insert-only merge would silently discard.

    Returns one row per staged version of an existing ID that differs from all of its canonical rows
    in timestamp, visitor, experiment or variation. ``copies`` counts that version's staged rows.
    """
    canonical_df = read_table(spark, data_dir, "decision_canon")
    return merge.find_merge_conflicts(
        canonical_df, read_table(spark, data_dir, "decision_log")
    )


def late_arrival_profile(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compute the distribution of export lag in days, to help size the extract lookback window.

    Returns one row per log and ``days_late``, which is negative if the source clock runs ahead and
    null if the timestamp is null. ``cumulative_share`` is the fraction of the log's timestamped
    rows that arrived within that lag.
    """
    return quality.compute_lateness_profile(*read_logs(spark, data_dir))


def daily_volume_anomalies(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Detect anomalies in daily row counts. Drops suggest missing files and spikes suggest bots.

    Returns one row per log and day, starting on day 15 of the window. ``baseline`` is the median of
    the previous 14 days, counting empty days as zero. A count above twice the baseline is a
    ``spike``, one below half the baseline is a ``drop``, and anything else is ``normal``.
    """
    return quality.detect_volume_anomalies(*read_logs(spark, data_dir), window)


def events_without_decision(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Count events per day whose visitor has no prior decision, to cross-check the two exports.

    ``event_rows`` is broken down into ``anonymous_rows`` (no visitor ID), ``unknown_rows`` (the
    visitor has no decision), ``early_rows`` (before the visitor's first decision) and
    ``matched_rows`` (all others). Decisions outside the window are also considered.
    """
    decisions_df, events_df = read_logs(spark, data_dir)
    return quality.summarize_event_attribution(
        decisions_df, filter_by_window(events_df, window)
    )
