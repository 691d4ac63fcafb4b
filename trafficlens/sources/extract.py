"""Extract a date range of an export into a landing directory.

Copied files keep their full key, which prevents path collisions and lets the readers in
:mod:`trafficlens.sources.exports` read a landing directory just like the original export.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from trafficlens.functions.dates import DateWindow
from trafficlens.functions.keys import Export, extract_export_prefix, ymd_folder
from trafficlens.operators.manifests import KEY_COLUMN, filter_keys_in_window
from trafficlens.sources import storage
from trafficlens.sources.exports import has_ymd_partitions, list_ready_partitions
from trafficlens.sources.listing import list_data_files, list_files
from trafficlens.sources.transfer import TransferReport, mirror_files

log = logging.getLogger(__name__)


def extract_export(
    spark: SparkSession,
    root: str,
    landing_dir: str,
    export: Export,
    window: DateWindow,
    require_marker: bool = True,
    dry_run: bool = False,
) -> TransferReport:
    """Copy an export's Parquet files for the date window to the landing directory.

    A partition without a ``_SUCCESS`` marker is still being written and is left for a later run, unless
    ``require_marker`` is False. Empty or missing partitions are logged and do not raise an error.
    """
    # Check markers before listing files, so a partition that completes in between is not partially copied.
    partitions = list_ready_partitions(spark, root, export, window, require_marker)
    manifest_df = list_data_files(spark, root, partitions)
    non_empty_partitions = {
        partition
        for (partition,) in manifest_df.select(extract_export_prefix(col(KEY_COLUMN)))
        .distinct()
        .collect()
    }
    if empty_partitions := [
        partition.removeprefix(export.prefix).rstrip("/")
        for partition in partitions
        if partition not in non_empty_partitions
    ]:
        log.warning(
            "%d days of %s have no Parquet files: %s",
            len(empty_partitions),
            export.prefix,
            ", ".join(empty_partitions),
        )
    return mirror_files(manifest_df, root, landing_dir, partitions, dry_run)


def extract_dated_export(
    spark: SparkSession,
    root: str,
    landing_dir: str,
    window: DateWindow,
    force_scan: bool = False,
    dry_run: bool = False,
) -> TransferReport:
    """Copy the window's files, of any type, from an export of unknown layout to the landing directory.

    If the start date has a non-empty ``YYYY/MM/DD/`` partition, only the window's partitions are
    listed. Otherwise, the whole tree is listed and files whose key contains a date in the window are copied.
    """
    storage.require_path_exists(spark, root)
    if not force_scan and has_ymd_partitions(spark, root, window):
        log.info("%s has year, month and day folders", root)
        partitions = [ymd_folder(day) for day in window.days()]
        return mirror_files(
            list_files(spark, root, partitions), root, landing_dir, partitions, dry_run
        )
    log.info("Scanning the keys under %s for dates", root)
    return mirror_files(
        filter_keys_in_window(list_files(spark, root), window),
        root,
        landing_dir,
        dry_run=dry_run,
    )
