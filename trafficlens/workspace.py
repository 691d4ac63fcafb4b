"""Shared scratch directory for checkpoints and for outputs without an explicit location."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trafficlens.session import scoped_settings
from trafficlens.sources.storage import literal_path, own_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Materializing a table truncates the lineage, so upstream shuffle files can be cleaned up immediately.
TABLE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="trafficlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/trafficlens/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet files to give the optimizer accurate size statistics.

    A checkpoint from :func:`materialize` inherits the size estimate of its inputs, so a result that is
    much larger than its inputs could be underestimated and broadcast.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize_as_table` whose tables are deleted on exit.

    The tables are written to a dedicated temporary directory, and only that directory is removed.
    """
    with own_folder(spark, f"{get_shared_dir(spark)}/trafficlens/{label}") as temp_dir:
        yield lambda df: _write_and_read(df, f"{temp_dir}/{uuid.uuid4().hex}")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with scoped_settings(df.sparkSession, TABLE_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))
