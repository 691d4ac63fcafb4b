"""Readers for all files in a directory tree or manifest, including those Spark treats as hidden.

Spark skips names that start with ``_`` or ``.``. A file in a hidden directory is read by its explicit
path. A file whose own name is hidden is read from a renamed copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from trafficlens.functions.keys import is_hidden
from trafficlens.operators.manifests import KEY_COLUMN
from trafficlens.sources import storage
from trafficlens.sources.listing import list_data_files
from trafficlens.sources.parquet import Schema, object_key, read_parquet
from trafficlens.sources.transfer import copy_to_keys
from trafficlens.workspace import new_scratch_path

# File name prefix for the readable copies of hidden files.
VISIBLE_PREFIX = "visible-copy-of-"


def read_parquet_tree(
    spark: SparkSession,
    root: str,
    schema: Schema = None,
    folders: Sequence[str] = ("",),
) -> DataFrame:
    """Recursively read all completed ``.parquet`` files under ``root``, or under its relative ``folders``."""
    return read_parts(
        spark,
        root,
        [*folders, *list_hidden_keys(list_data_files(spark, root, folders))],
        schema,
    )


def read_parts(
    spark: SparkSession, root: str, relative_paths: Sequence[str], schema: Schema = None
) -> DataFrame:
    """Read Parquet data from the given file keys and directories under ``root``.

    Without a ``schema``, file schemas are merged by column name and missing columns are filled
    with nulls. A schema is required if there are no files to read.
    """
    paths = prepare_readable_paths(spark, root, relative_paths)
    return read_parquet(
        spark,
        paths,
        schema,
        recursiveFileLookup=True,
        pathGlobFilter="*.parquet",
        mergeSchema=True,
    )


def original_key(spark: SparkSession, root: str) -> Column:
    """Return each row's source file key relative to ``root``, restoring the original name of a copied file."""
    return replace(object_key(spark, root), lit(VISIBLE_PREFIX), lit(""))


def list_hidden_keys(files: DataFrame) -> list[str]:
    """Return the manifest keys that Spark would skip as hidden when listing the root directory."""
    return [
        file[KEY_COLUMN]
        for file in files.filter(is_hidden(col(KEY_COLUMN)))
        .select(KEY_COLUMN)
        .collect()
    ]


def prepare_readable_paths(
    spark: SparkSession, root: str, relative_paths: Sequence[str]
) -> list[str]:
    """Return paths that Spark can read, copying hidden files to a scratch path that embeds the ``root`` path."""
    visible_keys = {}
    for key in relative_paths:
        directory, separator, name = key.rpartition("/")
        if name.startswith(".") or (name.startswith("_") and "=" not in name):
            visible_keys[key] = f"{directory}{separator}{VISIBLE_PREFIX}{name}"
    if not visible_keys:
        return [f"{root.rstrip('/')}/{path}" for path in relative_paths]
    root_without_scheme = (
        storage.qualify_path(spark, root).partition(":")[2].lstrip("/")
    )
    copy_root = f"{new_scratch_path(spark, 'visible-copies')}/{root_without_scheme}"
    copy_to_keys(spark, root, copy_root, visible_keys)
    return [
        (
            f"{copy_root}/{visible_keys[path]}"
            if path in visible_keys
            else f"{root.rstrip('/')}/{path}"
        )
        for path in relative_paths
    ]
