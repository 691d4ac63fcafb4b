"""Jobs that build persisted decision tables from the staging log.

The merge jobs target the canonical table in ``output``. If it does not exist, it is initialized
from a copy of ``decision_canon``, which is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from trafficlens.operators.merge import DECISION_FIELDS, EVENT_ID, RERUN_KIND
from trafficlens.operators.quality import event_date, count_rows_and_ids
from trafficlens.sinks.batch_table import BatchTable
from trafficlens.sinks.canonical import (
    upsert_rerun,
    open_canonical_table,
    insert_new_records,
)
from trafficlens.sinks.tables import load_table, read_dataset, overwrite_partitions
from trafficlens.sources.site import TableSource, read_table
from trafficlens.workspace import new_scratch_path

_OUTPUT_COLUMNS = (EVENT_ID, "ts", "received_at", *DECISION_FIELDS[1:])


def _init_canonical_table(
    spark: SparkSession, data_dir: TableSource, output: str | None
) -> BatchTable:
    initial_df = read_table(spark, data_dir, "decision_canon")
    return open_canonical_table(
        spark, output or new_scratch_path(spark, "canonical"), initial_df
    )


def merge_new_decisions(
    spark: SparkSession, data_dir: TableSource, output: str | None = None
) -> DataFrame:
    """Run an insert-only merge of staged rows with new IDs, including duplicates and null IDs.

    Staged rows are compared with the pre-merge canonical table, not with each other. Rerunning
    therefore inserts only the rows with a null ID. Returns the merged table, read back from storage.
    """
    table = _init_canonical_table(spark, data_dir, output)
    insert_new_records(table, read_table(spark, data_dir, "decision_log"))
    return table.read().select(*_OUTPUT_COLUMNS, "export_kind")


def merge_deduplicated(
    spark: SparkSession, data_dir: TableSource, output: str | None = None
) -> DataFrame:
    """Insert the earliest received row for each new ID, plus all rows with a null ID.

    This deduplicates retries and files that were loaded twice. Ties on ``received_at`` are broken by
    event time, visitor, experiment and variation, in ascending order. Duplicates already in the
    canonical table are kept. Returns the merged table, read back from storage.
    """
    table = _init_canonical_table(spark, data_dir, output)
    insert_new_records(
        table, read_table(spark, data_dir, "decision_log"), dedupe_source=True
    )
    return table.read().select(*_OUTPUT_COLUMNS)


def upsert_rerun_corrections(
    spark: SparkSession, data_dir: TableSource, output: str | None = None
) -> DataFrame:
    """Upsert the latest row for each ID in the rerun export into the canonical table.

    A correction replaces all existing rows with its ID. The upsert is atomic and idempotent.
    Returns the corrected table, read back from storage.
    """
    table = _init_canonical_table(spark, data_dir, output)
    upsert_rerun(table, read_table(spark, data_dir, "decision_log"))
    return table.read().select(*_OUTPUT_COLUMNS, "export_kind")


def replace_rerun_days(
    spark: SparkSession, data_dir: TableSource, output: str | None = None
) -> DataFrame:
    """Load the regular export partitioned by account and date, then overwrite only the rerun partitions.

    A rerun is the vendor's full replacement for a day. Other partitions are left untouched.
    Returns one row per stored partition, with its current ``export_kind``, row count and
    distinct ID count.
    """
    staged = read_table(spark, data_dir, "decision_log")
    table_path = output or new_scratch_path(spark, "raw-by-day")
    partition_columns = ["account_id", "export_date"]
    load_table(
        staged.filter(col("export_kind") == "decisions"),
        table_path,
        "create",
        partition_columns,
    )
    overwrite_partitions(
        staged.filter(col("export_kind") == RERUN_KIND), table_path, partition_columns
    )
    return count_rows_and_ids(
        read_dataset(spark, table_path, staged.schema),
        *partition_columns,
        "export_kind",
    )


def load_by_event_day(
    spark: SparkSession, data_dir: TableSource, output: str | None = None
) -> DataFrame:
    """Write decisions partitioned by event date and clustered by experiment, and summarize each date.

    This lets reports prune partitions outside their window. Late-arriving rows go to their event date's
    partition, and rows with a null timestamp go to a null partition. Returns one row per partition.
    """
    decisions = read_table(spark, data_dir, "decision_log").select("*", event_date())
    table_path = output or new_scratch_path(spark, "decisions-by-event-day")
    load_table(
        decisions,
        table_path,
        "create",
        partition_by=["event_date"],
        cluster_by=["experiment_key"],
    )
    return (
        read_dataset(spark, table_path, decisions.schema)
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("experiment_key").alias("experiments"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
