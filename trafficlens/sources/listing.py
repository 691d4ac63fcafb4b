"""Build a file manifest by listing a directory tree in parallel on the executors.

Spark's built-in file index collects every entry on the driver, and omits marker files and empty files.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial, reduce
from itertools import islice
from operator import or_

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from trafficlens.functions.columns import create_empty_df, create_local_df
from trafficlens.functions.keys import is_temporary_path
from trafficlens.operators.manifests import KEY_COLUMN, SIZE_COLUMN
from trafficlens.sources import storage
from trafficlens.workspace import materialize_as_table

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = f"{KEY_COLUMN} string, {SIZE_COLUMN} bigint"

# When a task finds this many directories at one depth, they are redistributed across tasks.
FAN_OUT = 64
# Maximum number of entries a task buffers before emitting a record batch.
CHUNK_ENTRIES = 10_000

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CHECKSUM_FILE_PATTERN = r"(?:\A|/)\.[^/]*\.crc\z"


def get_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified directory URI to an Arrow filesystem and a path ending in ``/``."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), f"{location}/"
    authority, _, path = f"{location}/".removeprefix("//").partition("/")
    filesystem, root_path = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, f"{root_path.rstrip('/')}/{path}"


def spread(files: DataFrame) -> DataFrame:
    """Repartition a manifest across all cores. Its rows are tiny, so Spark would otherwise use one task."""
    return files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, KEY_COLUMN
    )


def list_files(
    spark: SparkSession, root: str, folders: Sequence[str] = ("",)
) -> DataFrame:
    """Recursively list the root-relative key and size of every file, without opening any.

    ``folders`` restricts the listing to the given relative directories, each ending in ``/``. Missing
    directories are treated as empty. Hadoop checksum files are excluded, as in Hadoop's own listings.

    The listing is eagerly materialized in the shared scratch directory, so later changes to the
    tree do not affect the result, even if a task is retried.
    """
    return _build_manifest(spark, root, folders, lit(False))


def list_data_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] = ("",),
    endings: Sequence[str] = (".parquet",),
) -> DataFrame:
    """Return a manifest of files with a suffix in ``endings``, including hidden files.

    Files in a writer's temporary directory are skipped with a warning.
    """
    storage.require_path_exists(spark, root)
    is_data_file = reduce(or_, map(col(KEY_COLUMN).endswith, endings))
    return _build_manifest(
        spark, root, folders, is_data_file & is_temporary_path(col(KEY_COLUMN))
    ).filter(is_data_file)


def _build_manifest(
    spark: SparkSession, root: str, folders: Sequence[str], unfinished: Column
) -> DataFrame:
    manifest_df = create_empty_df(spark, MANIFEST_SCHEMA)
    if not (folders and storage.exists(spark, root)):
        return manifest_df
    expand_directories = partial(_expand_directories, storage.qualify_path(spark, root))
    pending_dirs_df = create_local_df(
        spark, ((directory, None) for directory in folders), MANIFEST_SCHEMA
    )
    is_directory = col(SIZE_COLUMN).isNull()
    metrics = (
        count_if(is_directory).alias("folders"),
        count_if(unfinished).alias("unfinished"),
        F.min(when(unfinished, col(KEY_COLUMN))).alias("example"),
    )
    while True:
        observation = Observation()
        entries_df = materialize_as_table(
            pending_dirs_df.mapInArrow(expand_directories, MANIFEST_SCHEMA).observe(
                observation, *metrics
            ),
            "listing",
        )
        manifest_df = manifest_df.union(entries_df.filter(~is_directory))
        observed_metrics = observation.get
        if skipped_count := observed_metrics["unfinished"]:
            log.warning(
                "Left out %d files in work folders under %s, such as %s",
                skipped_count,
                root,
                observed_metrics["example"],
            )
        if not observed_metrics["folders"]:
            return manifest_df.filter(
                ~col(KEY_COLUMN).rlike(_CHECKSUM_FILE_PATTERN) & ~unfinished
            )
        pending_dirs_df = spread(entries_df.filter(is_directory))


def _expand_directories(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each directory into the files under it and any subdirectories still to list (with null size)."""
    filesystem, base_path = get_arrow_filesystem(uri)
    for batch in batches:
        entries = (
            entry
            for directory in batch[KEY_COLUMN].to_pylist()
            for entry in _walk(filesystem, base_path, directory)
        )
        while chunk := list(islice(entries, CHUNK_ENTRIES)):
            yield pa.record_batch(list(zip(*chunk)), batch.schema)


def _walk(
    filesystem: fs.FileSystem, base_path: str, start_dir: str
) -> Iterator[tuple[str, int | None]]:
    """Yield keys and sizes breadth-first. Once a level reaches ``FAN_OUT`` directories, yield them unexpanded."""
    current_level = [start_dir]
    while 0 < len(current_level) < FAN_OUT:
        next_level = []
        for directory in current_level:
            for name, size in _list_directory(filesystem, base_path + directory):
                if size is None and len(next_level) < FAN_OUT:
                    next_level.append(f"{directory}{name}/")
                else:
                    yield f"{directory}{name}{'/' if size is None else ''}", size
        current_level = next_level
    yield from ((directory, None) for directory in current_level)


def _list_directory(
    filesystem: fs.FileSystem, directory: str
) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size of each entry in a directory. Subdirectories have a size of None.

    Local and mounted directories are streamed. Arrow's other filesystems only return complete listings.
    """
    if not isinstance(filesystem, fs.LocalFileSystem):
        file_infos = filesystem.get_file_info(
            fs.FileSelector(directory, allow_not_found=True)
        )
        yield from (
            (info.base_name, info.size if info.is_file else None) for info in file_infos
        )
        return
    try:
        entries = os.scandir(directory)
    except (FileNotFoundError, NotADirectoryError):
        return
    with entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                yield entry.name, None if entry.is_dir() else entry.stat().st_size
