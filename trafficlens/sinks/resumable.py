"""Resumable batch loading that can be interrupted at any point without losing or duplicating rows."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string

from trafficlens.operators.batching import STAGED_BATCH_FILES, assign_batches_by_count
from trafficlens.operators.manifests import KEY_COLUMN, SIZE_COLUMN
from trafficlens.session import run_concurrently
from trafficlens.sinks.batch_table import BatchTable
from trafficlens.sinks.tables import MAX_CONCURRENT_BATCHES, drafting, write_table
from trafficlens.sources import storage
from trafficlens.sources.listing import MANIFEST_SCHEMA, list_data_files
from trafficlens.sources.parquet import Schema
from trafficlens.sources.schemas import infer_merged_schema
from trafficlens.sources.trees import read_parts
from trafficlens.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResumableLoad:
    """Append each Parquet file under ``source`` to ``table`` exactly once.

    ``ledger`` is the checkpoint directory. New files are first assigned to named batches under
    ``planned/``. Each batch is then committed to the table under its name, and its manifest is moved
    to ``loaded/``. If a run is interrupted between those two steps, the next run finds the batch in
    the table and only moves the manifest. A file whose size has changed is treated as a new file.

    Up to ``batches_at_once`` batches are written concurrently. If ``schema`` is omitted, every batch uses
    the merged schema of all pending files and new columns are added to the table, so the result does not
    depend on batch size. ``prepare`` is an optional transform applied to each batch before it is written.
    """

    source: str
    table: BatchTable
    ledger: str
    batch_files: int = STAGED_BATCH_FILES
    schema: Schema = None
    prepare: Callable[[DataFrame], DataFrame] | None = None
    batches_at_once: int = MAX_CONCURRENT_BATCHES

    def run(self, manifest_df: DataFrame | None = None) -> int:
        """Resume pending batches, load any new files, and return the number of batches processed.

        If ``manifest_df`` is given, it is used instead of listing the source.
        """
        spark, batch_paths, schema = (
            self.table.spark,
            self.plan(manifest_df),
            self.schema,
        )
        if batch_paths and schema is None:
            schema = infer_merged_schema(
                read_parts(spark, self.ledger, ["planned"], MANIFEST_SCHEMA),
                self.source,
            )

        def load_batch(batch_path: str) -> None:
            self.write(batch_path, schema)
            self.record(batch_path)

        run_concurrently(spark, load_batch, batch_paths, self.batches_at_once)
        log.info(
            "Loaded %d batches from %s into %s",
            len(batch_paths),
            self.source,
            self.table.path,
        )
        return len(batch_paths)

    def plan(self, manifest_df: DataFrame | None = None) -> list[str]:
        """Assign files not yet in the checkpoint to batches, and return the paths of all pending batches."""
        spark = self.table.spark
        storage.make_directory(spark, self.ledger)
        source_files_df = (
            list_data_files(spark, self.source)
            if manifest_df is None
            else manifest_df.select(KEY_COLUMN, SIZE_COLUMN)
        )
        known_files_df = read_parts(spark, self.ledger, [""], MANIFEST_SCHEMA)
        new_files_df = materialize(
            source_files_df.join(known_files_df, [KEY_COLUMN, SIZE_COLUMN], "left_anti")
        )
        if not new_files_df.isEmpty():
            plan_id = uuid.uuid4().hex
            batch_name = format_string(f"{plan_id}-%09d", "batch_no").alias("name")
            with drafting(spark, f"{self.ledger}/planned/{plan_id}") as staging_dir:
                plan_df = assign_batches_by_count(
                    new_files_df, self.batch_files
                ).select(KEY_COLUMN, SIZE_COLUMN, batch_name)
                write_table(plan_df, staging_dir, partition_by=["name"])
        return storage.glob_paths(spark, self.ledger, "planned/[!_]*/name=*")

    def write(self, batch_path: str, schema: Schema = None) -> None:
        """Append a pending batch to the table, unless it has already been committed."""
        spark = self.table.spark
        batch_name = _parse_batch_name(batch_path)
        if self.table.has(batch_name):
            return
        manifest_rows = read_parts(
            spark, self.ledger, [batch_path], MANIFEST_SCHEMA
        ).collect()
        batch_df = read_parts(
            spark,
            self.source,
            [row[KEY_COLUMN] for row in manifest_rows],
            schema or self.schema,
        )
        self.table.append(
            self.prepare(batch_df) if self.prepare else batch_df, batch_name
        )

    def record(self, batch_path: str) -> None:
        """Mark a committed batch's files as loaded in the checkpoint."""
        batch_name = _parse_batch_name(batch_path)
        if not self.table.has(batch_name):
            raise ValueError(f"The batch {batch_name} has not been written yet")
        storage.rename(
            self.table.spark,
            f"{self.ledger}/{batch_path}",
            f"{self.ledger}/loaded/name={batch_name}",
        )


def _parse_batch_name(batch_path: str) -> str:
    return batch_path.rpartition("=")[2]
