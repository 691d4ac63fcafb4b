"""Shared streaming utilities: file sources, checkpointed queries and exact deduplication.

These logs accept arbitrarily late data, so watermarks are opt-in. State is stored in RocksDB,
on disk and off-heap, and contains only keys and counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trafficlens.session import scoped_settings, get_shuffle_partitions
from trafficlens.sinks.tables import PARQUET_SETTINGS
from trafficlens.sources import storage

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Changelog checkpointing speeds up micro-batches in long-running queries. However, an availableNow
# query stops before taking a snapshot and would replay the entire changelog on every start.
CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


@dataclass(frozen=True)
class StreamConfig:
    """Streaming query configuration. Restarting with the same ``checkpoint`` resumes the query.

    Without a trigger ``interval`` (e.g. ``"5 minutes"``), the query processes available data and stops.
    ``state_partitions`` is fixed on the first start and defaults to the session's shuffle
    partitions. The query's tables are compacted once they have ``consolidate_after`` batches.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None
    consolidate_after: int = 50

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer`` with the configured checkpoint, trigger and state store."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            **STATE_SETTINGS,
            **PARQUET_SETTINGS,
            CHANGELOG_SETTING: "true" if self.interval else "false",
            "spark.sql.shuffle.partitions": str(
                self.state_partitions or get_shuffle_partitions(spark)
            ),
        }
        with scoped_settings(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def for_each_batch(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_handler`` with each micro-batch and a batch name that is stable across replays."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_handler(batch_df, f"{query_id}-{batch_id}")

        return self.start(
            stream.sparkSession,
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Recursively stream the Parquet files under a directory, processing each file once."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        pathGlobFilter="*.parquet",
        # By default Spark ignores files more than a week older than the newest file it has seen.
        maxFileAge="36500d",
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(storage.literal_path(path))


def deduplicate_stream(
    stream: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Drop duplicate rows from a stream. ``watermark_delay`` sets an optional watermark on ``ts``.

    Spark's streaming deduplication shuffles all duplicates of a row to one task. To reduce skew,
    each Arrow batch is deduplicated before the shuffle.
    """
    pre_deduplicated_df = stream.mapInArrow(_deduplicate_batches, stream.schema)
    return (
        pre_deduplicated_df.withWatermark("ts", watermark_delay)
        if watermark_delay
        else pre_deduplicated_df
    ).dropDuplicates()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
