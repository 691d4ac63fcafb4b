"""Streaming ingestion of decisions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from trafficlens.functions.columns import create_local_df
from trafficlens.functions.keys import (
    EXPORT_PARTITION_COLUMNS,
    SUCCESS_MARKER,
    build_export_prefix,
)
from trafficlens.operators.merge import EVENT_ID
from trafficlens.sinks.batch_table import BatchTable
from trafficlens.sinks.canonical import align_event_date_column
from trafficlens.sinks.tables import drafting, write_table
from trafficlens.sources import storage
from trafficlens.sources.trees import read_parts
from trafficlens.streaming.gate import SignalGate
from trafficlens.streaming.runner import StreamConfig, read_file_stream


def ingest_canonical(
    decisions: DataFrame,
    canonical: BatchTable,
    quarantine: BatchTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Insert one row per new event ID into the canonical table, and quarantine rows with a null ID.

    Seen IDs are kept in Spark's state store, so the work per micro-batch does not grow with the table. IDs
    already in the table, or added later by a batch merge, are loaded into the state once from seed files.
    """
    seeds = _StateSeedFiles(decisions.sparkSession, f"{config.checkpoint}/seeds")
    has_id = col(EVENT_ID).isNotNull()
    row_struct = struct("*").alias("row")
    keyed_df = (
        decisions.filter(has_id)
        .mapInArrow(_deduplicate_batches_by_id, decisions.schema)
        .select(EVENT_ID, row_struct)
    )
    deduplicated_df = keyed_df.unionByName(
        seeds.stream(), allowMissingColumns=True
    ).dropDuplicates([EVENT_ID, "seed"])

    def insert_batch(batch_df: DataFrame, batch_name: str) -> None:
        try:
            # This action also consumes the entire micro-batch, which Spark requires to commit its state.
            (loaded_seeds,) = batch_df.persist().agg(collect_list("seed")).first()
            incoming_rows = batch_df.filter(col("row").isNotNull()).select("row.*")
            seeds.sow(canonical, own_prefix=batch_name.rpartition("-")[0])
            quarantine.append(incoming_rows.filter(~has_id), batch_name)
            canonical.append(
                align_event_date_column(
                    canonical, seeds.without_pending(incoming_rows.filter(has_id))
                ),
                batch_name,
            )
        finally:
            batch_df.unpersist()
        seeds.mark_arrived(loaded_seeds)
        canonical.compact(config.consolidate_after, f"{batch_name}-compacted")
        quarantine.compact(config.consolidate_after)

    return config.for_each_batch(
        deduplicated_df.unionByName(decisions.filter(~has_id).select(row_struct), True),
        insert_batch,
    )


def _deduplicate_batches_by_id(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by event ID before the shuffle to reduce skew from hot keys."""
    for batch in batches:
        yield batch.take(
            np.unique(batch[EVENT_ID].dictionary_encode().indices, return_index=True)[1]
        )


class _StateSeedFiles:
    """Files that seed the deduplication state with IDs added to the canonical table by other writers.

    Each seed is named after the last table batch it covers. A sentinel row with that name and a null ID
    signals that the seed has been loaded into the state. Until then, its IDs are excluded by an anti join.
    """

    SCHEMA = f"{EVENT_ID} string, seed string"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._sown = f"{folder}/sown"
        self._arrived = f"{folder}/arrived"
        storage.make_directory(spark, self._sown)

    def stream(self) -> DataFrame:
        return read_file_stream(self._spark, self._sown, self.SCHEMA)

    def sow(self, canonical: BatchTable, own_prefix: str) -> None:
        last_seeded_batch = max(map(int, self._names(self._sown)), default=0)
        new_batches = (
            batch for batch in canonical.batches() if batch.number > last_seeded_batch
        )
        if external_batches := [
            batch for batch in new_batches if not batch.name.startswith(own_prefix)
        ]:
            seed_name = str(external_batches[-1].number)
            ids = (
                canonical.rows_of(external_batches).select(EVENT_ID).dropna().distinct()
            )
            with drafting(self._spark, f"{self._sown}/{seed_name}") as staging_path:
                write_table(
                    create_local_df(
                        self._spark, [(None, seed_name)], self.SCHEMA
                    ).unionByName(ids, True),
                    staging_path,
                )

    def without_pending(self, df: DataFrame) -> DataFrame:
        if not (
            pending_seeds := sorted(
                self._names(self._sown) - self._names(self._arrived)
            )
        ):
            return df
        return df.join(
            read_parts(self._spark, self._sown, pending_seeds, self.SCHEMA),
            EVENT_ID,
            "left_anti",
        )

    def mark_arrived(self, names: list[str]) -> None:
        for name in names:
            storage.make_directory(self._spark, f"{self._arrived}/{name}")

    def _names(self, folder: str) -> set[str]:
        return set(storage.glob_paths(self._spark, folder, "[0-9]*"))


def count_rows_per_id(existing_df: DataFrame, inserted_df: DataFrame) -> DataFrame:
    """Count rows per event ID (``copies``) and flag IDs written only by the stream (``inserted``).

    Used to audit ingestion: every inserted ID must appear exactly once.
    """
    return (
        existing_df.select(EVENT_ID, lit(False).alias("inserted"))
        .unionByName(inserted_df.select(EVENT_ID, lit(True).alias("inserted")))
        .filter(col(EVENT_ID).isNotNull())
        .groupBy(EVENT_ID)
        .agg(count("*").alias("copies"), bool_and("inserted").alias("inserted"))
    )


def build_marker_gate(
    decisions: DataFrame, markers: DataFrame, path: str, work_dir: str
) -> SignalGate:
    """Build a gate that appends decisions to a raw table once their export partition has a success marker."""
    join_key = "marker_key"
    keyed_df = decisions.withColumn(
        join_key, concat(build_export_prefix(), lit(SUCCESS_MARKER))
    )
    return SignalGate(
        keyed_df,
        markers.select(join_key),
        join_key,
        path,
        work_dir,
        lambda df: df.drop(join_key),
    )


def summarize_gate_status(released_df: DataFrame, buffered_df: DataFrame) -> DataFrame:
    """Count released and buffered decisions for each non-empty export partition."""
    is_released = col("is_released")
    return (
        released_df.select(*EXPORT_PARTITION_COLUMNS, lit(True).alias("is_released"))
        .unionByName(
            buffered_df.select(
                *EXPORT_PARTITION_COLUMNS, lit(False).alias("is_released")
            )
        )
        .groupBy(*EXPORT_PARTITION_COLUMNS)
        .agg(
            count_if(is_released).alias("released_rows"),
            count_if(~is_released).alias("held_rows"),
        )
    )
