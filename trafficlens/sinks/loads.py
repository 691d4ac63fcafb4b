"""Load directories of Parquet or JSON files into tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from hashlib import sha256
from itertools import islice

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, struct, when

from trafficlens.operators.batching import STAGED_BATCH_FILES
from trafficlens.operators.manifests import KEY_COLUMN
from trafficlens.operators.times import find_time_columns, with_event_date
from trafficlens.sinks.tables import (
    MAX_CONCURRENT_BATCHES,
    is_path,
    load_table,
    read_dataset,
)
from trafficlens.sources import storage
from trafficlens.sources.jsonl import list_jsonl, read_jsonl
from trafficlens.sources.listing import list_data_files
from trafficlens.sources.parquet import Schema
from trafficlens.sources.schemas import infer_merged_schema
from trafficlens.sources.site import FEED_RECORD_SCHEMA
from trafficlens.sources.transfer import mirror_files
from trafficlens.sources.trees import read_parts
from trafficlens.workspace import scratch_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """File and batch counts for a load, and the resulting table row count (None if not counted)."""

    files: int
    batches: int
    table_rows: int | None


@dataclass(frozen=True)
class FeedReport:
    """Counts of loaded and quarantined lines for a JSON feed."""

    loaded: int
    quarantined: int


def load_parquet_files(
    spark: SparkSession,
    source: str,
    table: str,
    mode: str = "append",
    *,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    ingest_date: date | None = None,
    event_time: str | None = None,
    batch_files: int = STAGED_BATCH_FILES,
    schema: Schema = None,
    files: DataFrame | None = None,
    name: str | None = None,
    max_concurrent_batches: int = MAX_CONCURRENT_BATCHES,
    count_table: bool = True,
) -> LoadReport:
    """Load the Parquet files under ``source``, or those in the ``files`` manifest, ``batch_files`` at a time.

    Spark plans scans on the driver, so batching limits the number of file names held in its memory.
    Batches are written concurrently and committed together (see ``load_table``), so the batch size does
    not affect the result. If there are no files, the table is left unchanged.

    If ``schema`` is omitted, the schemas of all files are merged by column name. ``event_time`` names
    the column to derive ``event_date`` from. An append with a ``name`` is idempotent; use
    ``ResumableLoad`` for loads that are too long to restart from scratch. Disable ``count_table`` to
    avoid listing the whole table.
    """
    if batch_files < 1:
        raise ValueError("A batch must have room for at least one file")
    if is_path(table):
        storage.require_disjoint_paths(spark, source, table)
    if files is None:
        files = list_data_files(spark, source)
    file_count = files.count()
    if not file_count:
        log.warning("There are no Parquet files under %s", source)
        return LoadReport(files=0, batches=0, table_rows=None)
    if schema is None and file_count > batch_files:
        schema = infer_merged_schema(files, source)
    batches = (
        read_parts(spark, source, keys, schema)
        for keys in _iter_key_batches(files, file_count, batch_files)
    )
    if event_time is not None:
        batches = (with_event_date(df, event_time) for df in batches)
    batch_count = load_table(
        batches,
        table,
        mode,
        partition_by,
        cluster_by,
        ingest_date,
        name,
        max_concurrent_batches,
    )
    table_rows = (
        read_dataset(spark, table, merge_columns=False).count() if count_table else None
    )
    report = LoadReport(file_count, batch_count, table_rows)
    log.info("Loaded %s into %s: %s", source, table, report)
    return report


def _iter_key_batches(
    files: DataFrame, file_count: int, batch_files: int
) -> Iterator[list[str]]:
    """Yield sorted object keys in batches, fetching one roughly batch-sized range partition at a time."""
    partitioned_df = files.select(KEY_COLUMN).repartitionByRange(
        file_count // batch_files + 1, KEY_COLUMN
    )
    keys = (
        row[KEY_COLUMN]
        for row in partitioned_df.sortWithinPartitions(KEY_COLUMN).toLocalIterator()
    )
    while batch := list(islice(keys, batch_files)):
        yield batch


def stage_and_load(
    spark: SparkSession,
    source: str,
    staging_dir: str,
    table: str,
    ingest_date: date | None = None,
    batch_files: int = STAGED_BATCH_FILES,
) -> LoadReport:
    """Copy a directory's Parquet files to ``staging_dir`` and append them under the ingestion date.

    Files already staged with the same size are not copied again, but they are appended again.
    The append is not idempotent; the canonical merge handles deduplication.
    """
    mirror_result = mirror_files(list_data_files(spark, source), source, staging_dir)
    return load_parquet_files(
        spark,
        staging_dir,
        table,
        ingest_date=ingest_date or datetime.now(timezone.utc).date(),
        batch_files=batch_files,
        files=mirror_result.files,
    )


def load_json_files(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine_table: str,
    schema: str = FEED_RECORD_SCHEMA,
    event_time: str | None = None,
    name: str | None = None,
) -> FeedReport:
    """Append a JSON feed's valid records to ``table`` and its malformed lines to ``quarantine_table``.

    Valid records get an ``event_date`` derived from the ``event_time`` field, or from a recognized time
    field if ``schema`` has one. Malformed lines keep their raw text and source file name.

    Both appends use the same ``name``, which defaults to a hash of the source path and its file keys and
    sizes. Reloading the same files is therefore idempotent, even after an interrupted run.
    """
    files = list_jsonl(spark, source)
    name = (
        name
        or sha256(
            json.dumps([storage.qualify_path(spark, source), files]).encode()
        ).hexdigest()
    )
    is_malformed = col("record").isNull()
    observation = Observation()
    rejected = when(is_malformed, struct("file_name", "line_text")).alias("rejected")
    lines_df = read_jsonl(spark, source, schema, files).select("record", rejected)
    lines_df = lines_df.observe(
        observation,
        count("record").alias("loaded"),
        count("rejected").alias("quarantined"),
    )
    with scratch_tables(spark, "json-feed") as materialize:
        parsed_df = materialize(lines_df)
        valid_df = parsed_df.filter(~is_malformed).select("record.*")
        load_table(
            (
                with_event_date(valid_df, event_time)
                if event_time or find_time_columns(valid_df)
                else valid_df
            ),
            table,
            name=name,
        )
        load_table(
            parsed_df.dropna(subset="rejected").select("rejected.*").hint("rebalance"),
            quarantine_table,
            name=name,
        )
    report = FeedReport(**observation.get)
    log.info("Loaded %s into %s: %s", source, table, report)
    return report
