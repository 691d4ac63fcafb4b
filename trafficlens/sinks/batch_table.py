"""A Parquet table written in named batches, each committed atomically and at most once.

A plain Parquet append is neither atomic nor idempotent. Here each batch is written to a hidden
staging directory and then renamed to ``batch=<number>.<kind>.<name>``. A restarted job skips any
batch whose name is already committed. Stored files are never modified or deleted: superseded batches
are archived in ``_replaced``, and their names, which must outlive the data, are recorded in ``_applied``.

A table with no upserts since it was created or last consolidated is an ordinary partitioned directory
that any engine can read. Like a streaming checkpoint, it assumes a single writer application and a file
system with atomic renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trafficlens.functions.columns import create_empty_df, merge_data_types
from trafficlens.sinks.tables import repartition_for_write, write_table
from trafficlens.sources import storage
from trafficlens.sources.batches import (
    BATCH_NAME_PATTERN,
    Batch,
    TableMetadata,
    get_active_batches,
    read_batch_table,
    scan_batches,
    list_batches,
)
from trafficlens.sources.parquet import Schema


class BatchTable:
    """A batch table stored at ``path``, which need not exist yet.

    ``key`` is required for upserts. ``schema`` is required to read the table before its first batch.
    ``partition_by`` cannot change after the first batch. Later batches may add or omit columns, and
    missing values are read as null. Multiple threads may append concurrently through one instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: Schema = None,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.key = key
        self.partition_by = partition_by
        self.cluster_by = cluster_by
        self._first_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._committing = Lock()

    def batches(self) -> list[Batch]:
        """Return the active batches, oldest first."""
        return get_active_batches(list_batches(self.spark, self.path))

    def has(self, name: str) -> bool:
        """Return whether a batch with this name was ever committed."""
        matching_paths = storage.glob_paths(self.spark, self.path, f"batch=*.{name}")
        return bool(matching_paths) or storage.exists(
            self.spark, f"{self.path}/_applied/{name}"
        )

    def append(self, df: DataFrame, name: str | None = None) -> bool:
        """Append rows. Like ``upsert`` and ``replace``, returns False if ``name`` was already committed."""
        return self._apply("append", df, name)

    def upsert(self, df: DataFrame, name: str | None = None) -> bool:
        """Upsert rows, superseding all existing rows with the same key.

        Only the new rows are written. The library's readers filter out superseded rows (merge-on-read).
        """
        if not self.key:
            raise ValueError(f"Upserts need the key of the table {self.path}")
        return self._apply("upsert", df, name)

    def replace(self, df: DataFrame, name: str | None = None) -> bool:
        """Overwrite the table's contents with ``df``."""
        return self._apply("replace", df, name, since=1)

    def consolidate(self) -> None:
        """Rewrite the table as a single batch, so that reads avoid a join and list only one directory."""
        self.replace(self.read())

    def compact(
        self, min_batches: int, name: str | None = None, cluster_by: Sequence[str] = ()
    ) -> None:
        """Compact the newest batches after the last upsert, if the table has at least ``min_batches`` batches.

        An older batch is included only if it is at most twice the combined size of all newer ones. This
        bounds the number of batches while keeping write amplification logarithmic.
        """
        batches = self.batches()
        selected = []
        total_bytes = 0
        if len(batches) < min_batches:
            return
        for batch in reversed(batches):
            batch_bytes = storage.get_directory_size(
                self.spark, f"{self.path}/{batch.folder}"
            )
            if batch.kind == "upsert" or (selected and batch_bytes > 2 * total_bytes):
                break
            selected = [batch, *selected]
            total_bytes = total_bytes + batch_bytes
        if len(selected) > 1:
            self._apply(
                "replace",
                repartition_for_write(self.rows_of(selected), (), cluster_by),
                name,
                selected[0].number,
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. It excludes later batches and is valid until its batches are replaced."""
        return (
            read_batch_table(self.spark, self.path)
            if self.batches()
            else self.rows_of([])
        )

    def rows_of(self, batches: Sequence[Batch]) -> DataFrame:
        """Return the rows written by the given batches."""
        schema = self._shape(self.batches()).schema
        if not schema:
            raise FileNotFoundError(
                f"{self.path} has no rows yet, and no schema was given"
            )
        if not batches:
            return create_empty_df(self.spark, schema)
        return scan_batches(self.spark, self.path, batches, schema).drop("batch")

    def _shape(self, batches: Sequence[Batch]) -> TableMetadata:
        if batches:
            return TableMetadata.load(self.spark, f"{self.path}/{batches[-1].folder}")
        return TableMetadata(
            self._first_schema or StructType(), self.key, self.partition_by
        )

    def _apply(
        self, kind: str, df: DataFrame, name: str | None, since: int | None = None
    ) -> bool:
        if name is not None and not re.fullmatch(BATCH_NAME_PATTERN, name):
            raise ValueError(
                f"A batch name has only letters, digits, '_' and '-', unlike {name!r}"
            )
        if "batch" in map(str.lower, df.columns):
            raise ValueError("The column name 'batch' is taken by the table's folders")
        if name is not None and self.has(name):
            return False
        metadata = self._shape(batches := self.batches())
        schema, (partition_by, cluster_by) = merge_data_types(
            metadata.schema, df.schema
        ), self._layout(df)
        if batches:
            partition_by = metadata.partition_by
        with storage.own_folder(self.spark, f"{self.path}/_drafts") as staging_dir:
            write_table(
                repartition_for_write(df, partition_by, cluster_by),
                staging_dir,
                partition_by=partition_by,
            )
            with self._committing:
                committed = list_batches(self.spark, self.path)
                batch = Batch(
                    committed[-1].number + 1 if committed else 1,
                    kind,
                    name or uuid.uuid4().hex,
                    since,
                )
                latest_metadata = self._shape(committed)
                TableMetadata(
                    merge_data_types(latest_metadata.schema, schema),
                    latest_metadata.key or self.key,
                    partition_by,
                ).save(self.spark, staging_dir)
                storage.rename(self.spark, staging_dir, f"{self.path}/{batch.folder}")
                self._set_aside(
                    set(committed) - set(get_active_batches([*committed, batch]))
                )
        return True

    def _set_aside(self, superseded_batches: set[Batch]) -> None:
        for batch in sorted(superseded_batches):
            storage.make_directory(self.spark, f"{self.path}/_applied/{batch.name}")
            storage.rename(
                self.spark,
                f"{self.path}/{batch.folder}",
                f"{self.path}/_replaced/{batch.folder}",
            )

    def _layout(self, df: DataFrame) -> tuple[Sequence[str], Sequence[str]]:
        """Return the partition columns for a new table and the clustering columns for a batch."""
        return self.partition_by, self.cluster_by
