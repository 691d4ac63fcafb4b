"""Read a date range of an export in place, without copying it.

Only partitions in the range are listed. Pass a ``schema`` to read a range that may be empty, and
to avoid reading every file's footer for schema inference.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, substr, substring_index, when

from trafficlens.functions import keys
from trafficlens.functions.dates import DateWindow
from trafficlens.functions.keys import SUCCESS_MARKER, UNKNOWN, Export, ymd_folder
from trafficlens.operators.manifests import KEY_COLUMN, filter_keys_in_window
from trafficlens.sources import storage
from trafficlens.sources.listing import list_data_files
from trafficlens.sources.parquet import Schema, object_key
from trafficlens.sources.trees import read_parquet_tree, read_parts

log = logging.getLogger(__name__)

EVENT_PARTITION_PREFIX = "event="


def with_export_columns(df: DataFrame, root: str, export: Export) -> DataFrame:
    """Add the columns encoded in an export's file paths.

    These are ``account_id`` and ``export_date``, plus ``export_kind`` for decisions or ``event_name``
    for events. Outside an event partition, ``event_name`` falls back to the stored column, then ``unknown``.
    """
    # The part of the key after "date=": the date, an optional event partition, and the file name.
    key_suffix = col("_rest")
    if export.kind == "events":
        fallback_columns = ["event_name"] if "event_name" in df.columns else []
        kind_columns = {
            "event_name": coalesce(
                _extract_event_name(key_suffix), *fallback_columns, lit(UNKNOWN)
            )
        }
    else:
        kind_columns = {"export_kind": lit(export.kind)}
    export_date = substring_index(key_suffix, "/", 1).try_cast("date")
    key = object_key(df.sparkSession, root)
    date_position = len(f"{export.prefix}date=") + 1
    return (
        df.withColumn("_rest", substr(key, lit(date_position)))
        .withColumns(
            {
                "account_id": lit(export.account_id),
                **kind_columns,
                "export_date": export_date,
            }
        )
        .drop("_rest")
    )


def _extract_event_name(key_suffix: Column) -> Column:
    first_two_segments = substring_index(key_suffix, "/", 2)
    event_segment = substring_index(first_two_segments, "/", -1)
    is_event_partition = (
        event_segment.startswith(EVENT_PARTITION_PREFIX)
        & (event_segment != EVENT_PARTITION_PREFIX)
        & (first_two_segments != key_suffix)
    )
    event_name = keys.percent_decode(
        substr(event_segment, lit(len(EVENT_PARTITION_PREFIX) + 1))
    )
    return when(is_event_partition, event_name)


def list_ready_partitions(
    spark: SparkSession,
    root: str,
    export: Export,
    window: DateWindow,
    require_marker: bool = True,
) -> list[str]:
    """List the window's existing date partitions, by default only those with a ``_SUCCESS`` marker.

    Skipped dates are logged because a later run needs to pick them up.
    """
    storage.require_path_exists(spark, root)
    marker_suffix = f"/{SUCCESS_MARKER}" if require_marker else ""
    matches = storage.glob_paths(spark, root, f"{export.prefix}date=*{marker_suffix}")
    ready_partitions = {path.removesuffix(marker_suffix) + "/" for path in matches}
    partition_dates = dict(zip(export.day_folders(window), window.days()))
    if skipped_dates := [
        str(day)
        for partition, day in partition_dates.items()
        if partition not in ready_partitions
    ]:
        reason = "not marked as finished" if require_marker else "absent"
        log.info(
            "%d days of %s are %s: %s",
            len(skipped_dates),
            export.prefix,
            reason,
            ", ".join(skipped_dates),
        )
    return [partition for partition in partition_dates if partition in ready_partitions]


def read_export(
    spark: SparkSession,
    root: str,
    export: Export,
    window: DateWindow,
    schema: Schema = None,
    require_marker: bool = True,
) -> DataFrame:
    """Read an export's date partitions in the window, by default only those with a ``_SUCCESS`` marker."""
    partitions = list_ready_partitions(spark, root, export, window, require_marker)
    return with_export_columns(
        read_parquet_tree(spark, root, schema, partitions), root, export
    )


def has_ymd_partitions(spark: SparkSession, root: str, window: DateWindow) -> bool:
    """Return whether the window's start date has a ``YYYY/MM/DD/`` partition containing a file."""
    return storage.contains_file(spark, f"{root}/{ymd_folder(window.start)}")


def read_ymd_partitions(
    spark: SparkSession, root: str, window: DateWindow, schema: Schema = None
) -> DataFrame:
    """Read the window's ``YYYY/MM/DD/`` partitions, adding the partition date as ``export_date``."""
    storage.require_path_exists(spark, root)
    years = ",".join(sorted({f"{month:%Y}" for month in window.months()}))
    matches = storage.glob_paths(spark, root, f"{{{years}}}/[0-9][0-9]/[0-9][0-9]")
    partitions = {f"{path}/" for path in matches} & set(map(ymd_folder, window.days()))
    df = read_parquet_tree(spark, root, schema, sorted(partitions))
    return df.withColumn("export_date", keys.parse_date_prefix(object_key(spark, root)))


def read_dated_export(
    spark: SparkSession,
    root: str,
    window: DateWindow,
    schema: Schema = None,
    force_scan: bool = False,
) -> DataFrame:
    """Read a date window from an export of unknown layout, adding ``export_date``.

    Uses ``YYYY/MM/DD/`` partitions if the start date has one. Otherwise, reads files whose key contains
    a date in the window, taking the leftmost such date as ``export_date``. Listing and filtering run on
    the executors, so other files are never opened and their keys are never collected to the driver.
    """
    if not force_scan and has_ymd_partitions(spark, root, window):
        return read_ymd_partitions(spark, root, window, schema)
    matching_files = (
        filter_keys_in_window(list_data_files(spark, root), window)
        .select(KEY_COLUMN)
        .collect()
    )
    export_date = get(keys.extract_dates_in_window(object_key(spark, root), window), 0)
    return read_parts(
        spark, root, sorted(file[KEY_COLUMN] for file in matching_files), schema
    ).withColumn("export_date", export_date)
