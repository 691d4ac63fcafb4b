"""Write plain Parquet tables to a path or to the catalog."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from trafficlens.functions.columns import create_empty_df
from trafficlens.session import run_concurrently, scoped_settings
from trafficlens.sinks import catalog
from trafficlens.sources import storage
from trafficlens.sources.batches import (
    BATCH_NAME_PATTERN,
    is_batch_table,
    read_batch_table,
)
from trafficlens.sources.parquet import Schema, read_parquet
from trafficlens.workspace import new_scratch_path

log = logging.getLogger(__name__)

LOAD_MODES = ("create", "append", "overwrite")

# Batches are written concurrently so that cores do not sit idle waiting for a batch's straggler task.
MAX_CONCURRENT_BATCHES = 8

# Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping on time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Writing a file's rows costs far more than opening it. With Spark's default open cost of 4 MB,
# a few large files among many small ones would all be packed into one task.
BALANCED_READ_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}

# Every output partition needs a directory and a file regardless of its row count, so avoid coalescing
# even a small shuffle into a single task.
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"
}


def is_path(table: str) -> bool:
    """Return whether ``table`` is a path rather than a catalog name such as ``raw.decisions``."""
    return "/" in table


def read_dataset(
    spark: SparkSession, table: str, schema: Schema = None, merge_columns: bool = True
) -> DataFrame:
    """Read a catalog table, a batch table with its upserts applied, or a plain Parquet file or directory.

    For a plain directory, ``schema`` keeps type inference from altering partition values. If it is omitted,
    file schemas are merged because later loads may have added columns, unless ``merge_columns`` is False.
    """
    if not is_path(table):
        return spark.table(table)
    if is_batch_table(spark, table):
        return read_batch_table(spark, table)
    return read_parquet(spark, [table], schema, mergeSchema=merge_columns)


def repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition rows to produce a small number of evenly sized files, even with skewed partitions."""
    if cluster_by:
        # Use the input partition ID as a tiebreaker so that a hot key can be split across ranges.
        return (
            rows.withColumn("_origin", spark_partition_id())
            .repartitionByRange(*partition_by, *cluster_by, "_origin")
            .drop("_origin")
            .sortWithinPartitions(*partition_by, *cluster_by)
        )
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def write_table(
    rows: DataFrame,
    table: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write rows as Parquet without repartitioning. Create a catalog table's database if needed."""
    spark = rows.sparkSession
    writer = rows.write.format("parquet").mode(mode).options(**options)
    settings = PARQUET_SETTINGS | BALANCED_READ_SETTINGS
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        settings |= PARTITIONED_WRITE_SETTINGS
    with scoped_settings(spark, settings):
        if is_path(table):
            writer.save(table)
            return
        if database := table.rpartition(".")[0]:
            spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
            )
        writer.saveAsTable(table)


def load_table(
    rows: DataFrame | Iterable[DataFrame],
    table: str,
    mode: str = "append",
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    ingest_date: date | None = None,
    name: str | None = None,
    max_concurrent_batches: int = MAX_CONCURRENT_BATCHES,
) -> int:
    """Load a DataFrame, or several batches with the same columns, and return the number of batches written.

    The table is created if needed and any new columns are added. In ``create`` mode it must not exist yet.
    Batches are staged concurrently and moved into the table only after all have succeeded, so a failure
    during staging leaves existing data unchanged. An append with a ``name`` is idempotent: a retry after
    staging has completed only moves the remaining staged files.

    ``cluster_by`` sorts rows within and across each partition's files to enable data skipping on those
    columns. ``ingest_date`` adds the load date as the top-level partition column.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"Unknown load mode {mode!r}; use one of {list(LOAD_MODES)}")
    if name is not None and not re.fullmatch(BATCH_NAME_PATTERN, name):
        raise ValueError(
            f"A load's name has only letters, digits, '_' and '-', unlike {name!r}"
        )
    batches = [rows] if isinstance(rows, DataFrame) else rows
    if mode == "append" and not is_path(table):
        batches = (catalog.cast_to_table_types(batch, table) for batch in batches)
    batches = (
        repartition_for_write(batch, partition_by, cluster_by) for batch in batches
    )
    partition_columns = list(partition_by)
    if ingest_date is not None:
        batches = (
            batch.withColumn("ingest_date", lit(ingest_date)) for batch in batches
        )
        partition_columns.insert(0, "ingest_date")
    first_batch = next(batches)
    spark = first_batch.sparkSession
    indexed_batches = enumerate(chain([first_batch], batches))

    with _prepare_table_location(
        first_batch, table, mode, partition_columns
    ) as target_dir, storage.own_folder(spark, f"{target_dir}/_drafts") as attempt_dir:

        def stage_batch(indexed_batch: tuple[int, DataFrame]) -> None:
            write_table(
                indexed_batch[1],
                f"{attempt_dir}/{indexed_batch[0]}",
                partition_by=partition_columns,
            )

        staging_dir, batch_count = (
            attempt_dir if name is None else f"{target_dir}/_drafts/named/{name}"
        ), 0
        if not storage.exists(spark, staging_dir):
            batch_count = run_concurrently(
                spark, stage_batch, indexed_batches, max_concurrent_batches
            )
            if staging_dir != attempt_dir:
                storage.rename(spark, attempt_dir, staging_dir)
        for batch_dir in storage.glob_paths(spark, staging_dir):
            storage.move_data(spark, f"{staging_dir}/{batch_dir}", target_dir)
    return batch_count


def overwrite_partitions(
    rows: DataFrame, folder: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    if not (partition_by and is_path(folder)):
        raise ValueError("Only the partitions of a partitioned folder can be replaced")
    write_table(
        repartition_for_write(rows, partition_by),
        folder,
        "overwrite",
        partition_by,
        partitionOverwriteMode="dynamic",
    )


def write_result(
    rows: DataFrame,
    label: str,
    output: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a job's result to a new table and return a DataFrame that reads from it.

    ``output`` defaults to a path named after ``label`` in the shared scratch directory.
    """
    table = output or new_scratch_path(rows.sparkSession, label)
    write_table(
        repartition_for_write(rows, partition_by), table, partition_by=partition_by
    )
    log.info("Wrote %s to %s", label, table)
    return read_dataset(rows.sparkSession, table, rows.schema).select(*rows.columns)


def write_report(
    spark: SparkSession,
    figures: Mapping[str, object],
    label: str,
    output: str | None = None,
) -> None:
    """Write a job's metrics to a new JSON file, by default in the shared scratch directory, and log them."""
    path = output or f"{new_scratch_path(spark, label)}.json"
    storage.write_text(spark, path, json.dumps(figures) + "\n")
    log.info("Wrote the report %s to %s", figures, path)


@contextmanager
def drafting(spark: SparkSession, folder: str, replace: bool = False) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``folder`` when the block succeeds.

    Readers never see a partially written directory. With ``replace``, an existing directory stays
    in place until the block succeeds, and is then archived in the sibling ``_replaced`` directory.
    """
    if not replace and storage.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    parent, _, name = storage.qualify_path(spark, folder).rpartition("/")
    with storage.own_folder(spark, f"{parent}/_drafts") as staging_dir:
        yield staging_dir
        if replace and storage.exists(spark, folder):
            storage.rename(
                spark, folder, f"{parent}/_replaced/{name}-{uuid.uuid4().hex}"
            )
        storage.rename(spark, staging_dir, folder)


def _prepare_table_location(
    template_df: DataFrame, table: str, mode: str, partition_by: Sequence[str]
) -> AbstractContextManager[str]:
    """Return a context manager that yields the target directory for a load's staged files."""
    spark = template_df.sparkSession
    if not is_path(table):
        return _prepare_catalog_location(
            create_empty_df(spark, template_df.schema), table, mode, partition_by
        )
    if mode == "append" and is_batch_table(spark, table):
        raise ValueError(f"{table} is a table of batches, which takes no plain appends")
    return (
        nullcontext(table)
        if mode == "append"
        else drafting(spark, table, replace=mode == "overwrite")
    )


@contextmanager
def _prepare_catalog_location(
    empty: DataFrame, table: str, mode: str, partition_by: Sequence[str]
) -> Iterator[str]:
    """Prepare a catalog table for the schema of ``empty`` and yield its location.

    An overwrite loads a staging table and then swaps it in. The old table is kept as ``<table>_replaced_<version>``.
    """
    spark = empty.sparkSession
    version = uuid.uuid4().hex[:12]
    table_exists = spark.catalog.tableExists(table)
    target_table = (
        f"{table}_draft_{version}" if table_exists and mode == "overwrite" else table
    )
    if table_exists and mode == "append":
        empty = create_empty_df(
            spark, catalog.add_missing_columns(spark, table, empty.schema)
        )
    # An empty write creates the table, or validates that it is Parquet with matching partition columns.
    write_table(
        empty,
        target_table,
        "append" if mode == "append" else "errorifexists",
        partition_by,
    )
    yield catalog.location(spark, target_table)
    if target_table != table:
        catalog.rename(spark, table, f"{table}_replaced_{version}")
        catalog.rename(spark, target_table, table)
    else:
        catalog.refresh_table(spark, table)
