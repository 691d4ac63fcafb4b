"""Read tables written by :class:`~trafficlens.sinks.batch_table.BatchTable`."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from trafficlens.sources import storage
from trafficlens.sources.parquet import read_parquet

BATCH_NAME_PATTERN = r"[\w-]+"
# Stored in each batch directory; holds the table metadata as of that batch.
METADATA_FILE = "_shape.json"

_BATCH_DIR_PATTERN = re.compile(
    rf"batch=(\d+)\.(append|upsert|replace)(?:-from-(\d+))?\.({BATCH_NAME_PATTERN})"
)


class Batch(NamedTuple):
    """A single commit to a table. A replace batch supersedes earlier batches numbered ``since`` or higher."""

    number: int
    kind: str
    name: str
    since: int | None = None

    @property
    def folder(self) -> str:
        """The batch's directory name within the table. Names sort in commit order."""
        since_suffix = "" if self.since is None else f"-from-{self.since}"
        return f"batch={self.number:09d}.{self.kind}{since_suffix}.{self.name}"


class TableMetadata(NamedTuple):
    """A table's schema, its upsert key, and the partition columns shared by all its batches."""

    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str]

    def save(self, spark: SparkSession, batch_dir: str) -> None:
        """Write the metadata to a batch directory."""
        metadata = self._asdict() | {"schema": self.schema.jsonValue()}
        storage.write_text(spark, f"{batch_dir}/{METADATA_FILE}", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, batch_dir: str) -> TableMetadata:
        """Read the metadata from a batch directory."""
        metadata = json.loads(storage.read_text(spark, f"{batch_dir}/{METADATA_FILE}"))
        return cls(**metadata | {"schema": StructType.fromJson(metadata["schema"])})


def is_batch_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains at least one batch directory."""
    return any(
        map(_BATCH_DIR_PATTERN.fullmatch, storage.glob_paths(spark, path, "batch=*"))
    )


def list_batches(spark: SparkSession, path: str) -> list[Batch]:
    """List the batches in a table directory, oldest first."""
    batches = []
    for entry in storage.glob_paths(spark, path, "[!_.]*"):
        match = _BATCH_DIR_PATTERN.fullmatch(entry)
        if match is None:
            raise ValueError(f"{path} is not a table of batches: it holds {entry}")
        batches.append(
            Batch(int(match[1]), match[2], match[4], match[3] and int(match[3]))
        )
    return batches


def get_active_batches(batches: Sequence[Batch]) -> list[Batch]:
    """Return the batches that are not superseded. Superseded ones remain only after an interrupted write."""
    active_batches = []
    for batch in batches:
        while (
            active_batches
            and batch.since is not None
            and active_batches[-1].number >= batch.since
        ):
            active_batches.pop()
        active_batches.append(batch)
    return active_batches


def scan_batches(
    spark: SparkSession, path: str, batches: Sequence[Batch], schema: StructType
) -> DataFrame:
    """Read the given batches, with a ``batch`` column identifying each row's source batch."""
    batch_dirs = [f"{path}/{batch.folder}" for batch in batches]
    options = {"basePath": path} if batch_dirs else {}
    df = read_parquet(
        spark, batch_dirs, StructType(list(schema)).add("batch", "string"), **options
    )
    return df.select(*schema.names, "batch")


def read_batch_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table's active batches, excluding rows whose key appears in a later upsert.

    Filters are pushed down through the anti join to the scan, and Spark handles join skew automatically.
    """
    active_batches = get_active_batches(list_batches(spark, path))
    schema, key_columns, _ = TableMetadata.load(
        spark, f"{path}/{active_batches[-1].folder}"
    )
    df = scan_batches(spark, path, active_batches, schema)
    if upserts := [batch for batch in active_batches[1:] if batch.kind == "upsert"]:
        upsert_keys_df = (
            scan_batches(spark, path, upserts, schema)
            .select(struct(*key_columns), "batch")
            .toDF("_key", "_batch")
        )
        df = df.join(
            upsert_keys_df,
            (struct(*key_columns) == col("_key")) & (col("batch") < col("_batch")),
            "left_anti",
        )
    return df.drop("batch")
