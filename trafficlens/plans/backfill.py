"""End-to-end backfill job implementing the runbook: extract, stage, merge and validate."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from trafficlens.functions.columns import create_empty_df
from trafficlens.functions.dates import DateWindow
from trafficlens.functions.keys import Export
from trafficlens.operators import quality
from trafficlens.operators.batching import STAGED_BATCH_FILES
from trafficlens.operators.times import event_time
from trafficlens.operators.traffic import filter_by_window
from trafficlens.sinks.batch_table import BatchTable
from trafficlens.sinks.canonical import open_canonical_table, insert_new_records
from trafficlens.sinks.resumable import ResumableLoad
from trafficlens.sources.exports import with_export_columns
from trafficlens.sources.extract import extract_export
from trafficlens.sources.parquet import Schema
from trafficlens.sources.transfer import TransferReport


class BackfillReports(NamedTuple):
    """Validation reports for a backfill, stored under ``reports`` in its working directory."""

    daily_counts: DataFrame
    experiment_coverage: DataFrame
    uncovered_days: DataFrame


@dataclass(frozen=True)
class Backfill:
    """Load an export's completed days within a window into the canonical table in ``canonical_dir``.

    ``work_dir`` holds the landed files, the staging table, its ledger and the reports. Each stage
    uses this state to skip completed work, so call :meth:`run` again to resume after any interruption
    or to load newly completed days. ``schema`` is the schema of the export files, and
    ``time_column`` names their event time column if it has a non-standard name.
    """

    spark: SparkSession
    export_root: str
    work_dir: str
    canonical_dir: str
    export: Export
    window: DateWindow
    schema: Schema = None
    batch_files: int = STAGED_BATCH_FILES
    time_column: str | None = None

    @cached_property
    def staging(self) -> BatchTable:
        """The staging table, which holds each landed row exactly once."""
        return BatchTable(self.spark, f"{self.work_dir}/staging")

    @cached_property
    def canonical(self) -> BatchTable:
        """The target table for merges."""
        return open_canonical_table(self.spark, self.canonical_dir)

    def run(self, control: DataFrame) -> BackfillReports:
        """Run all stages and reconcile the result against the ``control`` totals from the support file."""
        self.stage(self.extract())
        self.merge()
        return self.validate(control)

    def extract(self) -> TransferReport:
        """Copy files for days marked complete to the landing directory, skipping those already there."""
        return extract_export(
            self.spark, self.export_root, self._landing, self.export, self.window
        )

    def stage(self, transfer_report: TransferReport) -> int:
        """Append the landed files that are not staged yet, and return the number of batches."""
        return ResumableLoad(
            self._landing,
            self.staging,
            f"{self.work_dir}/ledger",
            self.batch_files,
            self.schema,
            lambda df: with_export_columns(df, self._landing, self.export),
        ).run(transfer_report.files)

    def merge(self) -> bool:
        """Merge all batches staged since the last merge. Return False if there was nothing to merge.

        Each merge is named after its latest staging batch, which is the high-water mark for the next one.
        """
        pending_batches = list(
            takewhile(
                lambda batch: not self.canonical.has(batch.name),
                reversed(self.staging.batches()),
            )
        )
        merged = bool(pending_batches) and insert_new_records(
            self.canonical,
            self.staging.rows_of(pending_batches),
            name=pending_batches[0].name,
        )
        self._count_inserted()
        return merged

    def validate(self, control: DataFrame) -> BackfillReports:
        """Write reports of reconciled daily counts, row counts per experiment and days with no rows."""
        canonical = self._reported(self.canonical)
        counts = (
            quality.count_daily_rows_by_log(
                self.window,
                staged_rows=self._reported(self.staging),
                canonical_rows=canonical,
            )
            .join(
                self._inserted.read()
                .groupBy("event_date")
                .agg(F.sum("rows").alias("rows")),
                "event_date",
                "left",
            )
            .select(
                "event_date",
                "staged_rows",
                zeroifnull("rows").alias("inserted_rows"),
                "canonical_rows",
            )
        )
        daily_counts = self._publish(
            "daily_counts",
            quality.reconcile_daily_counts(counts, control, "canonical_rows"),
        )
        coverage = quality.count_rows_per_experiment(
            filter_by_window(canonical, self.window)
        )
        uncovered_days = daily_counts.filter(col("canonical_rows") == 0).select(
            "event_date"
        )
        return BackfillReports(
            daily_counts,
            self._publish("experiment_coverage", coverage),
            self._publish("uncovered_days", uncovered_days),
        )

    @cached_property
    def _inserted(self) -> BatchTable:
        """Daily insert counts per merge, stored separately because compacting the canonical table loses them."""
        return BatchTable(
            self.spark,
            f"{self.work_dir}/inserted",
            schema="event_date date, rows bigint",
        )

    def _count_inserted(self) -> None:
        staged_names = {batch.name for batch in self.staging.batches()}
        for batch in self.canonical.batches():
            if batch.name in staged_names and not self._inserted.has(batch.name):
                batch_df = self._timed(self.canonical.rows_of([batch]))
                self._inserted.append(
                    quality.count_rows_per_day(batch_df, "rows"), batch.name
                )

    def _reported(self, table: BatchTable) -> DataFrame:
        """Read a table with the columns that reports need, even if it is missing or lacks ``experiment_key``."""
        empty_df = create_empty_df(self.spark, "ts timestamp, experiment_key string")
        return (
            self._timed(table.read()).unionByName(empty_df, allowMissingColumns=True)
            if table.batches()
            else empty_df
        )

    def _timed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("ts", event_time(df, self.time_column))

    @property
    def _landing(self) -> str:
        return f"{self.work_dir}/landing"

    def _publish(self, name: str, report: DataFrame) -> DataFrame:
        table = BatchTable(self.spark, f"{self.work_dir}/reports/{name}")
        table.replace(report)
        return table.read()
