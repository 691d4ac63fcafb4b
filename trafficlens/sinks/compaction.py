"""Small-file compaction for date-partitioned datasets."""

from __future__ import annotations

import logging
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    flatten,
    get,
    instr,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    substr,
    substring_index,
    when,
    xxhash64,
)

from trafficlens.functions.columns import create_local_df
from trafficlens.functions.keys import is_hidden, percent_decode
from trafficlens.operators.batching import (
    MAX_LOAD_BYTES,
    MIN_LOAD_BYTES,
    STAGED_BATCH_FILES,
)
from trafficlens.operators.manifests import KEY_COLUMN, SIZE_COLUMN, file_total_aggs
from trafficlens.session import run_concurrently
from trafficlens.sinks.tables import MAX_CONCURRENT_BATCHES, drafting, write_table
from trafficlens.sources import storage
from trafficlens.sources.listing import list_data_files
from trafficlens.sources.parquet import Schema, object_key
from trafficlens.sources.trees import read_parts

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 4

# Partition keys in the export layout that map to a different column name.
COLUMN_NAMES = {"event": "event_name"}
# Placeholder for null in partition directory names.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def compact_daily_partitions(
    spark: SparkSession,
    source: str,
    target: str,
    day_column: str = "export_date",
    min_bytes: int = MIN_LOAD_BYTES,
    max_bytes: int = MAX_LOAD_BYTES,
    schema: Schema = None,
    batch_files: int = STAGED_BATCH_FILES,
) -> DataFrame:
    """Compact the ``<day_column>=<date>/`` partitions at any depth of ``source`` into a new ``target`` directory.

    Parent directories are preserved. Nested ``<name>=<value>`` subpartitions become string columns,
    so a landed event export keeps its ``event_name``. Partitions are read in concurrent batches of
    about ``batch_files`` files.

    No output file exceeds ``max_bytes``, and at most one per partition is smaller than ``min_bytes``.
    Small files shrink unpredictably when merged, so the output is measured, and partitions outside the
    limits are rewritten using the measured size. Returns ``files_before`` and ``files_after`` for each
    date. Only one row of statistics per partition is collected to the driver.
    """
    if max_bytes < 4 * min_bytes:
        raise ValueError("max_bytes must be at least four times min_bytes")
    storage.require_disjoint_paths(spark, source, target)
    with drafting(spark, target) as staging_dir:
        storage.make_directory(spark, staging_dir)
        job = _Compaction(
            spark, source, staging_dir, day_column, min_bytes, max_bytes, schema
        )
        source_stats = job.measure(source)
        output_stats, pending = {}, source_stats
        for _ in range(MAX_ATTEMPTS):
            if not pending:
                break
            partitions = [
                (source_stats[partition_key], stats.total_bytes)
                for partition_key, stats in pending.items()
            ]
            run_concurrently(
                spark,
                job.rewrite,
                _group_days_into_batches(partitions, batch_files),
                MAX_CONCURRENT_BATCHES,
            )
            output_stats = job.measure(staging_dir)
            pending = {
                partition_key: stats
                for partition_key, stats in output_stats.items()
                if not stats.in_limits
            }
        if pending:
            raise RuntimeError(
                f"The rows of {list(pending)} are too uneven for the size limits"
            )
    log.info(
        "Compacted %d day folders of %s into %s", len(output_stats), source, target
    )

    files_before, files_after = Counter(), Counter()
    for partition_key, stats in output_stats.items():
        files_before[stats.day] += source_stats[partition_key].file_count
        files_after[stats.day] += stats.file_count
    rows = ((day, files_before[day], count) for day, count in files_after.items())
    return create_local_df(
        spark, rows, f"`{day_column}` date, files_before bigint, files_after bigint"
    )


def _group_days_into_batches(
    partitions: Sequence[tuple[Row, int]], batch_files: int
) -> Iterator[list[tuple[Row, int]]]:
    """Yield batches of consecutive daily partitions that share a parent directory.

    Each batch has at most ``batch_files`` files, unless it consists of a single partition.
    """
    batch, file_count = [], 0
    for partition, size_bytes in partitions:
        if batch and (
            partition.parent != batch[0][0].parent
            or file_count + partition.file_count > batch_files
        ):
            yield batch
            batch, file_count = [], 0
        batch.append((partition, size_bytes))
        file_count += partition.file_count
    yield batch


@dataclass(frozen=True)
class _Compaction:
    spark: SparkSession
    source: str
    draft: str
    day_column: str
    min_bytes: int
    max_bytes: int
    schema: Schema

    def measure(self, root: str) -> dict[tuple[str, date | None], Row]:
        """Return file totals, the ``in_limits`` flag and input paths, keyed by ``(parent, day)``."""
        key = col(KEY_COLUMN)
        subpath = self._key_part(col(KEY_COLUMN), 3)
        partition_dir = substr(key, lit(1), length(key) - length(subpath))
        subpartition_names = regexp_extract_all(
            subpath, lit(r"(?<![^/])([^/=]+)=[^/]*/")
        )
        in_limits = (F.max(SIZE_COLUMN) <= self.max_bytes) & (
            count_if(col(SIZE_COLUMN) < self.min_bytes) <= 1
        )
        grouped_files = list_data_files(self.spark, root).groupBy(
            self._key_part(key, 1).alias("parent"), self._day(key)
        )
        partition_stats = grouped_files.agg(
            *file_total_aggs(),
            in_limits.alias("in_limits"),
            collect_set(when(is_hidden(subpath), key).otherwise(partition_dir)).alias(
                "parts"
            ),
            flatten(collect_set(subpartition_names)).alias("inner_names"),
            F.min(when(subpath == "", key)).alias("stray"),
        ).collect()
        if unpartitioned_keys := [
            stats.stray for stats in partition_stats if stats.stray
        ]:
            raise ValueError(
                f"{unpartitioned_keys[0]} is in no folder {self.day_column}=<date> of {root}"
            )
        return {
            (stats.parent, stats.day): stats
            for stats in sorted(partition_stats, key=lambda stats: min(stats.parts))
        }

    def rewrite(self, partitions: Sequence[tuple[Row, int]]) -> None:
        """Rewrite daily partitions under one parent as evenly sized files, deriving the file count from their size.

        A partition's output files are assigned to consecutive tasks, so no two share a task and get merged.
        Rows are distributed by a hash of their source file and row index, which also spreads exact duplicates.
        """
        plan, total_files = [], 0
        for partition, size_bytes in partitions:
            plan.append(
                (
                    partition.day,
                    total_files,
                    max(
                        1, math.ceil(2 * size_bytes / (self.min_bytes + self.max_bytes))
                    ),
                )
            )
            total_files += plan[-1][2]
        large_partition_files = sum(count for _, _, count in plan if count > 1)
        num_tasks = min(
            total_files,
            max(large_partition_files, self.spark.sparkContext.defaultParallelism),
        )

        source_df = read_parts(
            self.spark,
            self.source,
            [path for partition, _ in partitions for path in partition.parts],
            self.schema,
        )
        key = object_key(self.spark, self.source)
        path_columns = {self.day_column: self._day(key)}
        for name in sorted(
            {name for partition, _ in partitions for name in partition.inner_names}
        ):
            column = COLUMN_NAMES.get(name, name)
            values = regexp_extract_all(
                self._key_part(key, 3), lit(rf"(?<![^/]){re.escape(name)}=([^/]+)/")
            )
            value = nullif(percent_decode(get(values, 0)), lit(NULL_PARTITION_VALUE))
            path_columns[column] = (
                coalesce(value, column) if column in source_df.columns else value
            )
        hashed_df = source_df.withColumns(
            {
                **path_columns,
                "_place": xxhash64("_metadata.file_path", "_metadata.row_index"),
            }
        )
        plan_df = create_local_df(
            self.spark, plan, "_day date, _first_file int, _files int"
        )
        repartitioned_df = (
            hashed_df.join(
                broadcast(plan_df), col(self.day_column).eqNullSafe(col("_day"))
            )
            .repartitionById(
                num_tasks, (col("_first_file") + pmod("_place", "_files")).cast("int")
            )
            .drop("_place", *plan_df.columns)
        )
        output_dir = f"{self.draft}/{partitions[0][0].parent}"
        write_table(
            repartitioned_df,
            output_dir,
            "overwrite",
            [self.day_column],
            partitionOverwriteMode="dynamic",
        )

    def _key_part(self, key: Column, group_index: int) -> Column:
        """Extract the key's prefix before the date partition (1), the partition value (2) or the suffix (3)."""
        return regexp_extract(
            key,
            rf"(?s)\A(.*?)(?<![^/]){re.escape(self.day_column)}=([^/]*)/(.*)",
            group_index,
        )

    def _day(self, key: Column) -> Column:
        partition_prefix = f"/{self.day_column}="
        suffix = substr(
            key,
            instr(concat(lit("/"), key), partition_prefix) + len(partition_prefix) - 1,
        )
        return substring_index(suffix, "/", 1).try_cast("date").alias("day")
