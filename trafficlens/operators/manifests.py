"""DataFrame operations on file manifests.

A *manifest* has one row per file, with its ``object_key`` and ``size_bytes``. It can be a bucket's
inventory or come from :func:`trafficlens.sources.listing.list_files`.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    length,
    lit,
    struct,
    substr,
    substring_index,
    when,
)

from trafficlens.functions import keys
from trafficlens.functions.columns import with_pushdown_barrier, create_local_df
from trafficlens.functions.dates import DateWindow
from trafficlens.functions.keys import EXPORT_KINDS, SUCCESS_MARKER, Export
from trafficlens.operators.ranking import first_per_group
from trafficlens.operators.skew import lookup_join

KEY_COLUMN = "object_key"
SIZE_COLUMN = "size_bytes"


def file_total_aggs(size: Column | str = SIZE_COLUMN) -> tuple[Column, Column]:
    """Return the ``file_count`` and ``total_bytes`` aggregates over rows with a non-null size."""
    return count(size).alias("file_count"), coalesce(F.sum(size), lit(0)).alias(
        "total_bytes"
    )


def filter_parquet_files(manifest: DataFrame) -> DataFrame:
    """Filter a manifest to Parquet data files."""
    return manifest.filter(keys.is_parquet(col(KEY_COLUMN)))


def with_lineage(df: DataFrame, key_column: str = KEY_COLUMN) -> DataFrame:
    """Add ``date_text``, ``event_text``, ``file_name`` and ``flat_name``, derived from the object key."""
    key = col(key_column)
    lineage_columns = {
        "date_text": keys.extract_partition_value(key, "date"),
        "event_text": keys.extract_partition_value(key, "event"),
        "file_name": substring_index(key, "/", -1),
    }
    return df.withColumns(lineage_columns).withColumn(
        "flat_name", keys.build_flat_name(*lineage_columns)
    )


def find_name_collisions(manifest: DataFrame) -> DataFrame:
    """Find flattened file names that more than one data file maps to."""
    return (
        with_lineage(filter_parquet_files(manifest))
        .groupBy("flat_name")
        .agg(
            count("*").alias("file_count"),
            count_distinct(SIZE_COLUMN).alias("distinct_sizes"),
            F.min(KEY_COLUMN).alias("first_key"),
            F.max(KEY_COLUMN).alias("last_key"),
        )
        .filter(col("file_count") > 1)
    )


def filter_keys_in_window(manifest: DataFrame, window: DateWindow) -> DataFrame:
    """Keep objects whose key contains a date in the window, adding the first match and match count."""
    return (
        manifest.withColumn(
            "_dates",
            with_pushdown_barrier(
                keys.extract_dates_in_window(col(KEY_COLUMN), window)
            ),
        )
        .withColumns(
            {"matched_date": get("_dates", 0), "dates_in_range": array_size("_dates")}
        )
        .filter(col("dates_in_range") > 0)
        .drop("_dates")
    )


def select_objects_by_date(
    manifest: DataFrame,
    prefixes: Sequence[str],
    window: DateWindow,
    force_scan: bool = False,
) -> DataFrame:
    """Select objects in the date window under each prefix, adding ``key_prefix`` and the detected ``layout``.

    A prefix with any object in the start date's ``YYYY/MM/DD/`` folder uses the ``folders`` layout
    and is filtered by day folder. Other prefixes use ``scan``, which matches dates anywhere in the key.
    """
    key = col(KEY_COLUMN)
    prefix = col("key_prefix")
    candidate_prefixes = explode(lit(sorted(set(prefixes))))
    # The first filter is pushed down to the scan. The second pairs each key with its matching prefixes.
    prefiltered = manifest.filter(reduce(operator.or_, map(key.startswith, prefixes)))
    prefix_matches = prefiltered.withColumn("key_prefix", candidate_prefixes).filter(
        key.startswith(prefix)
    )
    relative_key = substr(key, length(prefix) + 1)
    has_folders = bool_or(relative_key.startswith(keys.ymd_folder(window.start))) & (
        not force_scan
    )
    layouts = prefix_matches.groupBy("key_prefix").agg(
        when(has_folders, "folders").otherwise("scan").alias("layout")
    )
    is_in_window = when(
        col("layout") == "folders",
        window.holds_day(keys.parse_date_prefix(relative_key)),
    ).otherwise(array_size(keys.extract_dates_in_window(key, window)) > 0)
    # Safe to broadcast: one layout row per requested prefix.
    return prefix_matches.join(broadcast(layouts), "key_prefix").filter(is_in_window)


def _get_completed_folders(markers: DataFrame) -> DataFrame:
    marker = col("marker_key")
    folder = keys.extract_export_prefix(marker)
    is_day_marker = marker == concat(folder, lit(SUCCESS_MARKER))
    return markers.filter(is_day_marker).select(folder.alias("folder"))


def filter_complete_days(decisions: DataFrame, markers: DataFrame) -> DataFrame:
    """Keep decisions whose export folder has a success marker in ``markers``."""
    with_folder = decisions.withColumn("folder", keys.build_export_prefix())
    return lookup_join(
        with_folder, _get_completed_folders(markers), "folder", "left_semi"
    ).drop("folder")


def select_export_files(
    manifest: DataFrame, export: Export, window: DateWindow, markers: DataFrame
) -> DataFrame:
    """Select data files, at any depth, from the window's day folders that have a success marker."""
    day_folders = create_local_df(
        manifest.sparkSession, zip(export.day_folders(window)), "folder string"
    )
    # Safe to broadcast: at most one folder per day in the window.
    completed_folders = broadcast(
        day_folders.join(_get_completed_folders(markers), "folder", "left_semi")
    )
    files = filter_parquet_files(manifest).filter(
        col(KEY_COLUMN).startswith(export.prefix)
    )
    return files.join(
        completed_folders,
        keys.extract_export_prefix(col(KEY_COLUMN)) == col("folder"),
        "left_semi",
    )


def compute_day_status(
    manifest: DataFrame, markers: DataFrame, account_id: str, window: DateWindow
) -> DataFrame:
    """Return an account's status per export kind and day: ``no_marker``, ``no_files`` or ``ready``."""
    files = filter_parquet_files(manifest).filter(
        col(KEY_COLUMN).startswith(f"v1/account_id={account_id}/")
    )
    totals = files.groupBy(
        keys.extract_export_prefix(col(KEY_COLUMN)).alias("folder")
    ).agg(*file_total_aggs())
    completed_folders = (
        _get_completed_folders(markers).distinct().withColumn("is_marked", lit(True))
    )
    state = (
        when(col("is_marked").isNull(), "no_marker")
        .when(col("file_count") == 0, "no_files")
        .otherwise("ready")
    )
    return (
        window.calendar(manifest.sparkSession, "export_date")
        .withColumn("export_kind", explode(lit(list(EXPORT_KINDS))))
        .withColumn("folder", keys.build_export_prefix(lit(account_id)))
        .join(totals, "folder", "left")
        .join(completed_folders, "folder", "left")
        .fillna(0)
        .select(
            "export_kind",
            "export_date",
            "file_count",
            "total_bytes",
            state.alias("day_state"),
        )
    )


def summarize_folders(manifest: DataFrame) -> DataFrame:
    """Summarize each export day folder with a marker or data. The manifest must include marker files."""
    key = col(KEY_COLUMN)
    folder = keys.extract_export_prefix(key)
    is_marker = key == concat(folder, lit(SUCCESS_MARKER))
    is_data = keys.is_parquet(key)
    return (
        manifest.filter(key.rlike(keys.EXPORT_KEY_PATTERN) & (is_marker | is_data))
        .groupBy(folder.alias("folder"))
        .agg(
            bool_or(is_marker).alias("has_marker"),
            bool_or(is_data).alias("has_data"),
            *file_total_aggs(when(is_data, col(SIZE_COLUMN))),
        )
    )


def compute_export_totals(manifest: DataFrame) -> DataFrame:
    """Count export data files and bytes at three grains: ``day``, ``kind`` (per account) and ``total``."""
    key = col(KEY_COLUMN)
    levels = ("account_id", "export_kind", "date_text")
    daily_totals = (
        filter_parquet_files(manifest)
        .filter(key.rlike(keys.EXPORT_KEY_PATTERN))
        .groupBy(*(keys.extract_export_field(key, level) for level in levels))
        .agg(*file_total_aggs())
    )
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("file_count", "total_bytes")
    ]
    grain = when(col("date_text").isNull(), "kind").otherwise("day")
    subtotals = daily_totals.groupingSets([levels, levels[:2]], *levels).agg(*sums)
    # Unlike a rollup, a global aggregate returns a row even when there are no files.
    grand_total = daily_totals.agg(lit("total").alias("grain"), *sums)
    return subtotals.select(grain.alias("grain"), "*").unionByName(
        grand_total, allowMissingColumns=True
    )


def get_loaded_files(ledger: DataFrame) -> DataFrame:
    """Build the destination manifest from the latest successful load of each key."""
    loads = ledger.filter(col("outcome") == "loaded")
    latest = first_per_group(
        loads, [KEY_COLUMN], [desc("attempted_at"), desc("attempt_id")]
    )
    return latest.select(KEY_COLUMN, SIZE_COLUMN)


def plan_fetch(source_files: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Add ``planned``: ``fetch`` for new files, ``skip`` if loaded with the same size, else ``refetch``.

    Change detection uses size only, so a file that was rewritten at the same size is skipped.
    """
    destination = loaded_files.select(KEY_COLUMN, struct(SIZE_COLUMN).alias("held"))
    action = (
        when(col("held").isNull(), "fetch")
        .when(col("held")[SIZE_COLUMN] == col(SIZE_COLUMN), "skip")
        .otherwise("refetch")
    )
    return source_files.join(destination, KEY_COLUMN, "left").select(
        KEY_COLUMN, SIZE_COLUMN, action.alias("planned")
    )


def summarize_runs(ledger: DataFrame) -> DataFrame:
    """Summarize each run's outcome counts, timing and failed files with no later successful load."""
    is_loaded, is_skipped, is_failed = (
        col("outcome") == name for name in ("loaded", "skipped", "failed")
    )
    failures = (
        ledger.filter(is_failed)
        .groupBy("run_id", KEY_COLUMN)
        .agg(F.max("attempted_at").alias("failed_at"))
    )
    loads = (
        ledger.filter(is_loaded)
        .groupBy(KEY_COLUMN)
        .agg(F.max("attempted_at").alias("loaded_at"))
    )
    open_failures = (
        failures.join(loads, KEY_COLUMN, "left")
        .filter(col("loaded_at").isNull() | (col("loaded_at") <= col("failed_at")))
        .groupBy("run_id")
        .agg(count("*").alias("open_failures"))
    )
    runs = ledger.groupBy("run_id").agg(
        count_if(is_loaded).alias("loaded"),
        count_if(is_skipped).alias("skipped"),
        count_if(is_failed).alias("failed"),
        F.sum(when(is_loaded, col(SIZE_COLUMN))).alias("loaded_bytes"),
        F.min("attempted_at").alias("started_at"),
        F.max("attempted_at").alias("ended_at"),
    )
    metric_columns = ["loaded", "skipped", "failed", "loaded_bytes", "open_failures"]
    return (
        runs.join(open_failures, "run_id", "left")
        .fillna(0, metric_columns)
        .select("run_id", *metric_columns, "started_at", "ended_at")
    )
