"""Merge staged decisions into the canonical table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trafficlens.operators.merge import (
    EVENT_ID,
    find_rows_to_upsert,
    find_rows_to_insert,
    get_latest_corrections,
)
from trafficlens.operators.times import find_time_columns, with_event_date
from trafficlens.sinks.batch_table import BatchTable
from trafficlens.workspace import scratch_tables


class _CanonicalTable(BatchTable):
    def _layout(self, df: DataFrame) -> tuple[Sequence[str], Sequence[str]]:
        columns = df.columns
        if "event_date" not in columns:
            return (), ()
        return ["event_date"], ["experiment_key"] if "experiment_key" in columns else ()


def open_canonical_table(
    spark: SparkSession, path: str, initial_df: DataFrame | None = None
) -> BatchTable:
    """Open the canonical table, seeding it with ``initial_df`` if it does not exist yet.

    If the first batch has an ``event_date`` column, the table is partitioned by it and clustered by experiment.
    """
    table = _CanonicalTable(spark, path, key=[EVENT_ID])
    if initial_df is not None and not table.batches():
        table.append(initial_df, "initial")
    return table


def align_event_date_column(table: BatchTable, df: DataFrame) -> DataFrame:
    """Add or drop ``event_date`` to match the table, so that all batches share the same layout."""
    if not table.batches():
        return df
    if "event_date" not in table.rows_of([]).columns:
        return df.drop("event_date")
    if "event_date" in df.columns:
        return df
    return (
        with_event_date(df)
        if find_time_columns(df)
        else df.withColumn("event_date", lit(None).cast("date"))
    )


def insert_new_records(
    table: BatchTable,
    staged_df: DataFrame,
    dedupe_source: bool = False,
    name: str | None = None,
) -> bool:
    """Atomically insert the staged rows whose ID is not in the table, without rewriting existing data.

    Rows with a null ID would be reinserted on every merge. Pass a ``name`` to make the merge
    idempotent; it returns False if that name was already committed.
    """
    if name is not None and table.has(name):
        return False
    # Upserts never remove an ID, so there is no need to resolve them here.
    existing_df = (
        table.rows_of(batches) if (batches := table.batches()) else staged_df.limit(0)
    )
    return table.append(
        find_rows_to_insert(
            existing_df,
            align_event_date_column(table, staged_df),
            dedupe_source=dedupe_source,
        ),
        name,
    )


def upsert_rerun(table: BatchTable, staged_df: DataFrame) -> bool:
    """Upsert the latest rerun record for each ID.

    Only corrections that change the table are written. Returns False if there were none.
    """
    corrections_df = get_latest_corrections(align_event_date_column(table, staged_df))
    with scratch_tables(table.spark, "corrections") as materialize:
        changes_df = materialize(
            find_rows_to_upsert(table.read(), materialize(corrections_df))
            if table.batches()
            else corrections_df
        )
        return not changes_df.isEmpty() and table.upsert(changes_df)
