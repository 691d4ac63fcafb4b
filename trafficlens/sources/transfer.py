"""Parallel, resumable copying of a manifest's files between directory trees."""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from trafficlens.functions.columns import create_local_df
from trafficlens.operators.manifests import (
    KEY_COLUMN,
    SIZE_COLUMN,
    file_total_aggs,
    plan_fetch,
)
from trafficlens.sources import storage
from trafficlens.sources.listing import list_files, get_arrow_filesystem, spread
from trafficlens.workspace import materialize

log = logging.getLogger(__name__)

# Approximate maximum bytes per copy task, and the cost of opening a file in equivalent bytes copied.
TASK_BYTES = 1 << 30
FILE_COST_BYTES = 4 << 20

_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class TransferReport:
    """Summary of a transfer, or of the planned transfer in a dry run. ``files`` has one row per file."""

    fetched: int
    skipped: int
    failed: int
    total_files: int
    total_bytes: int
    fetched_bytes: int
    files: DataFrame = field(repr=False, compare=False)


class TransferError(RuntimeError):
    """Raised when some files fail to copy. The rest are still transferred; see ``report`` for details."""

    def __init__(self, report: TransferReport) -> None:
        example = report.files.filter(col("error").isNotNull()).first()
        super().__init__(
            f"{report}; for example {example[KEY_COLUMN]}: {example['error']}"
        )
        self.report = report


def build_transfer_report(files: DataFrame) -> TransferReport:
    """Aggregate a fetch plan into a report, counting failures from ``error`` if the plan was executed."""
    is_skipped = col("planned") == "skip"
    is_failed = col("error").isNotNull() if "error" in files.columns else lit(False)
    counts = map(count_if, (~is_skipped & ~is_failed, is_skipped, is_failed))
    fetched_bytes = zeroifnull(F.sum(when(~is_skipped & ~is_failed, col(SIZE_COLUMN))))
    return TransferReport(
        *files.agg(*counts, *file_total_aggs(), fetched_bytes).first(), files
    )


def mirror_files(
    files: DataFrame,
    source: str,
    target: str,
    folders: Sequence[str] = ("",),
    dry_run: bool = False,
) -> TransferReport:
    """Copy files to the same keys under ``target``, skipping those that already exist with the same size.

    ``folders`` gives the relative directories that contain the files, which avoids listing the whole
    target. Every file is attempted before failures are raised as a :class:`TransferError`.
    """
    spark = files.sparkSession
    storage.require_disjoint_paths(spark, source, target)
    plan = materialize(plan_fetch(files, list_files(spark, target, folders)))
    is_skipped = col("planned") == "skip"
    report = build_transfer_report(plan)
    if not dry_run:
        storage.make_directory(spark, target)
    if report.fetched and not dry_run:
        tasks = partition_copy_tasks(
            plan.filter(~is_skipped), report.fetched, report.fetched_bytes
        )
        results = materialize(
            _run_copy_tasks(
                tasks.withColumn("new_key", col(KEY_COLUMN)), source, target
            ).drop("new_key")
        )
        report = build_transfer_report(
            results.unionByName(plan.filter(is_skipped), allowMissingColumns=True)
        )
    log.info(
        "%s from %s to %s: %s",
        "Dry run" if dry_run else "Copied",
        source,
        target,
        report,
    )
    if report.failed:
        raise TransferError(report)
    return report


def partition_copy_tasks(
    files: DataFrame, file_count: int, total_bytes: int
) -> DataFrame:
    """Repartition a manifest into tasks of about ``TASK_BYTES``, not counting each task's largest file.

    Tasks are smaller if cores would otherwise be idle. Files are assigned round-robin, largest first.
    Limiting the task size keeps retries cheap.
    """
    cost_bytes = total_bytes + file_count * FILE_COST_BYTES
    num_tasks = max(
        math.ceil(cost_bytes / TASK_BYTES),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    position = monotonically_increasing_id() + F.hash(spark_partition_id())
    assigned_files = files.orderBy(desc(SIZE_COLUMN), KEY_COLUMN).withColumn(
        "_task", pmod(position, lit(num_tasks)).cast("int")
    )
    return assigned_files.repartitionById(num_tasks, "_task").drop("_task")


def copy_to_keys(
    spark: SparkSession, source: str, target: str, key_mapping: Mapping[str, str]
) -> None:
    """Copy files from ``source`` to ``target`` using a mapping of source keys to target keys."""
    files = spread(
        create_local_df(
            spark, key_mapping.items(), f"{KEY_COLUMN} string, new_key string"
        )
    )
    if (
        failures := _run_copy_tasks(files, source, target)
        .filter(col("error").isNotNull())
        .collect()
    ):
        raise OSError(
            f"Could not copy {failures[0][KEY_COLUMN]}: {failures[0]['error']}"
        )


def _run_copy_tasks(files: DataFrame, source: str, target: str) -> DataFrame:
    """Lazily copy each file to its ``new_key``, adding an ``error`` column that is null on success."""
    copy_partition = partial(
        _copy_files,
        *(storage.qualify_path(files.sparkSession, root) for root in (source, target)),
    )
    return files.mapInArrow(
        copy_partition, StructType(list(files.schema)).add("error", "string")
    )


def _copy_files(
    source: str, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (source_fs, source_base), (target_fs, target_base) = get_arrow_filesystem(
        source
    ), get_arrow_filesystem(target)

    def try_copy(key: str, new_key: str) -> str | None:
        try:
            _copy_file_atomically(
                source_fs, source_base + key, target_fs, target_base + new_key
            )
        except OSError as error:
            return str(error)
        return None

    for batch in batches:
        errors = map(
            try_copy, batch[KEY_COLUMN].to_pylist(), batch["new_key"].to_pylist()
        )
        yield batch.append_column("error", pa.array(list(errors), pa.string()))


def _copy_file_atomically(
    source_fs: fs.FileSystem, source: str, target_fs: fs.FileSystem, target: str
) -> None:
    """Copy via a hidden temporary file, so a failed or retried task never leaves a partial file at ``target``."""
    target_dir = target.rpartition("/")[0]
    temp_path = f"{target_dir}/.{uuid.uuid4().hex}.part"
    with source_fs.open_input_stream(source, compression=None) as reader:
        target_fs.create_dir(target_dir)
        with target_fs.open_output_stream(temp_path, compression=None) as writer:
            while chunk := reader.read_buffer(_BUFFER_BYTES):
                writer.write(chunk)
    target_fs.move(temp_path, target)
