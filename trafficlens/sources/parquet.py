"""Read Parquet files by path."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, instr, substr
from pyspark.sql.types import StructType

from trafficlens.functions.keys import percent_decode
from trafficlens.session import scoped_settings
from trafficlens.sources import storage

Schema = StructType | str | None


def read_parquet(
    spark: SparkSession,
    paths: Sequence[str],
    schema: Schema = None,
    **options: str | bool,
) -> DataFrame:
    """Read the given Parquet files or directories, treating paths as literals rather than globs."""
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    with limit_listing_parallelism(spark):
        return reader.parquet(*map(storage.literal_path, paths))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps file listing parallelism to avoid launching one task per path."""
    max_tasks = str(2 * spark.sparkContext.defaultParallelism)
    return scoped_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": max_tasks}
    )


def object_key(spark: SparkSession, root: str) -> Column:
    """Return the root-relative key of each row's source file, for files under ``root`` or copies of them."""
    file_url = col("_metadata.file_path")
    root_prefix = storage.to_url_prefix(spark, root)
    return percent_decode(
        substr(file_url, instr(file_url, root_prefix) + len(root_prefix))
    )
