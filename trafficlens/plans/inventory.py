"""Jobs that plan and audit extracts and loads from a bucket manifest, without transferring files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trafficlens.functions.dates import REPORTING_YEAR, DateWindow
from trafficlens.functions.keys import Export
from trafficlens.operators import batching, manifests
from trafficlens.operators.manifests import KEY_COLUMN, SIZE_COLUMN
from trafficlens.sinks.tables import write_report
from trafficlens.sources.site import TableSource, read_table
from trafficlens.sources.transfer import build_transfer_report
from trafficlens.workspace import materialize

SITE_ACCOUNT = "7001"
DATED_PREFIXES = ("decision_events/", "legacy_dump/")


def _read_manifest(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    return read_table(spark, data_dir, "export_objects").select(KEY_COLUMN, SIZE_COLUMN)


def extract_plan(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    account_id: str = SITE_ACCOUNT,
    kind: str = "decisions",
    report_output: str | None = None,
) -> DataFrame:
    """Build a dry-run plan showing whether each file would be fetched, refetched or skipped.

    Returns one row per Parquet file in the date partitions that have a success marker, for one
    account and export kind. ``planned`` compares the file size with its last successful load in the
    ledger: ``skip`` if equal, ``refetch`` if different, and ``fetch`` if it was never loaded. File
    and byte totals are written as JSON to ``report_output``, or to the shared directory by default.
    """
    markers_df = read_table(spark, data_dir, "day_markers")
    files_df = manifests.select_export_files(
        _read_manifest(spark, data_dir), Export(account_id, kind), window, markers_df
    )
    loaded_df = manifests.get_loaded_files(read_table(spark, data_dir, "load_ledger"))
    plan_df = materialize(manifests.plan_fetch(files_df, loaded_df))
    report = build_transfer_report(plan_df)
    metrics = {
        name: getattr(report, name)
        for name in ("total_files", "total_bytes", "fetched", "skipped")
    }
    write_report(spark, metrics, "extract-plan", report_output)
    return plan_df


def export_day_status(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    account_id: str = SITE_ACCOUNT,
) -> DataFrame:
    """Report whether the partition for each export kind and date is incomplete, empty or ready.

    Distinguishes days the vendor has not finished exporting (``no_marker``) from days with no
    traffic (``no_files``). Parquet file and byte counts are also reported for incomplete partitions.
    """
    markers_df = read_table(spark, data_dir, "day_markers")
    return manifests.compute_day_status(
        _read_manifest(spark, data_dir), markers_df, account_id, window
    )


def dated_listing_plan(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow = REPORTING_YEAR,
    prefixes: Sequence[str] = DATED_PREFIXES,
    force_scan: bool = False,
) -> DataFrame:
    """Detect the layout of each prefix and list its objects within the date window.

    Each prefix is checked independently. If it has a ``YYYY/MM/DD/`` partition for the start date,
    ``layout`` is ``folders`` and the window's date partitions are selected. Otherwise ``layout`` is
    ``scan`` and any key containing a date in the window is selected. All file types are included.
    """
    selected_df = manifests.select_objects_by_date(
        _read_manifest(spark, data_dir), prefixes, window, force_scan
    )
    return selected_df.select(KEY_COLUMN, "key_prefix", "layout", SIZE_COLUMN)


def keys_in_date_range(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Return the objects whose key contains a date within the window, sorted by key.

    Dates are parsed as year, month and day, optionally separated by ``-``, ``/`` or ``_``. Invalid
    dates are ignored. ``dates_in_range`` counts a key's matches and ``matched_date`` is the leftmost.
    """
    return manifests.filter_keys_in_window(
        _read_manifest(spark, data_dir), window
    ).orderBy(KEY_COLUMN)


def file_lineage(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Derive each data file's date, event, file name and flat name from its path.

    Returns one row per Parquet file, regardless of layout. ``date_text`` and ``event_text`` hold the
    raw ``date=`` and ``event=`` partition values, or ``unknown`` if the path segment is missing.
    """
    return manifests.with_lineage(
        manifests.filter_parquet_files(_read_manifest(spark, data_dir))
    ).drop(SIZE_COLUMN)


def flat_name_collisions(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Find files that would collide if they were landed under flat names.

    A flat name omits the account and export kind and truncates the event. Returns one row per name
    shared by multiple files. Files of equal size would be skipped as already present, while files
    of different sizes (see ``distinct_sizes``) would overwrite each other. This library's extracts
    avoid collisions by preserving the full object key.
    """
    return manifests.find_name_collisions(_read_manifest(spark, data_dir))


def manifest_summary(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Roll up the export's file and byte counts by day, by account and kind, and overall.

    ``grain`` is ``day``, ``kind`` or ``total``, and rolled-up columns are null. Only Parquet files
    in the ``v1/`` layout are counted. The grand total row is returned even if no files match.
    """
    return manifests.compute_export_totals(_read_manifest(spark, data_dir))


def load_run_summary(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Summarize each past run's loaded, skipped and failed files, and its unresolved failures.

    Returns one row per ``run_id``, counting every attempt. ``open_failures`` counts the files that
    still need a retry: they failed in this run and have not since been loaded by any run.
    """
    return manifests.summarize_runs(read_table(spark, data_dir, "load_ledger"))


def load_batches_by_count(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Split the sorted data files into batches of 9,000 for staged loads and 500 for direct loads.

    Returns one row per ``load_path`` and ``batch_no`` with the file count, total bytes and key
    range, so each batch can be loaded or rerun independently.
    """
    return batching.summarize_batches_by_count(
        manifests.filter_parquet_files(_read_manifest(spark, data_dir)),
        staged=batching.STAGED_BATCH_FILES,
        direct=batching.DIRECT_BATCH_FILES,
    )


def load_batches_by_size(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Assign each data file to a load batch with a target size of 100 to 500 MB.

    A batch has at most 9,000 files and exceeds 500 MB only if it holds a single file. At most one
    batch is below both 100 MB and 9,000 files. ``batch_no`` is deterministic for a given manifest.
    """
    return batching.assign_batches_by_size(
        manifests.filter_parquet_files(_read_manifest(spark, data_dir))
    )
