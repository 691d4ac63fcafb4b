"""File and directory utilities backed by the Hadoop file system that Spark uses for each path.

These calls run on the driver, so they are intended for directories whose entry count is bounded by
the number of dates or batches. Use :mod:`trafficlens.sources.listing` for larger directories.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_hadoop_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    file_system, hadoop_path = get_hadoop_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def to_url_prefix(spark: SparkSession, folder: str) -> str:
    """Return the URL-encoded prefix of a directory's files, without the scheme and ending in ``/``."""
    file_system, hadoop_path = get_hadoop_filesystem(spark, folder)
    url = file_system.makeQualified(hadoop_path).toUri()
    return f"{url.getRawAuthority() or ''}{url.getRawPath().rstrip('/')}/"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. Errors other than a missing path propagate."""
    file_system, hadoop_path = get_hadoop_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def require_path_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no folder {path}")


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if the two directories are the same or one contains the other."""
    outer, inner = sorted(qualify_path(spark, path) + "/" for path in (source, target))
    if inner.startswith(outer):
        raise ValueError(f"The source {source} and the target {target} overlap")


def contains_file(spark: SparkSession, folder: str, ending: str = "") -> bool:
    """Return whether ``folder`` exists and contains, at any depth, a file with the suffix ``ending``."""
    file_system, hadoop_path = get_hadoop_filesystem(spark, folder)
    if file_system.exists(hadoop_path):
        files = file_system.listFiles(hadoop_path, True)
        while files.hasNext():
            if files.next().getPath().getName().endswith(ending):
                return True
    return False


def glob_paths(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    base = qualify_path(spark, folder) + "/"
    file_system, hadoop_path = get_hadoop_filesystem(
        spark, literal_path(base) + pattern
    )
    if not (statuses := file_system.globStatus(hadoop_path)):
        return []
    # Fetch all paths as one string, since a Py4J round trip takes longer than listing an entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(
        joined_paths.removeprefix("{" + base).removesuffix("}").split("," + base)
    )


def get_directory_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = get_hadoop_filesystem(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = get_hadoop_filesystem(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent directories. Fail if the file already exists."""
    file_system, hadoop_path = get_hadoop_filesystem(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary path under ``parent`` and delete it recursively on exit."""
    temp_dir = f"{parent}/{uuid.uuid4().hex}"
    try:
        yield temp_dir
    finally:
        file_system, hadoop_path = get_hadoop_filesystem(spark, temp_dir)
        file_system.delete(hadoop_path, True)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = get_hadoop_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    file_system, source_path = get_hadoop_filesystem(spark, source)
    _, target_path = get_hadoop_filesystem(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def move_data(spark: SparkSession, source: str, target: str) -> None:
    """Move Parquet files and partitions from ``source`` to ``target``, merging into existing partitions."""
    for entry in glob_paths(spark, source):
        if "=" in entry and exists(spark, f"{target}/{entry}"):
            move_data(spark, f"{source}/{entry}", f"{target}/{entry}")
        elif "=" in entry or entry.endswith(".parquet"):
            rename(spark, f"{source}/{entry}", f"{target}/{entry}")
