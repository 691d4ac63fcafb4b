"""Discover the schemas of the Parquet files in a manifest.

Footers are read on the executors. Even large datasets have few distinct schemas, so only one
sample file per schema is passed to Spark's schema inference.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, count_distinct, inline
from pyspark.sql.types import StructType

from trafficlens.operators.manifests import KEY_COLUMN
from trafficlens.sources import storage
from trafficlens.sources.listing import get_arrow_filesystem, spread
from trafficlens.sources.trees import read_parts

# A dataset with more distinct schemas than this is assumed to mix unrelated tables and is rejected.
MAX_SCHEMAS = 10_000

_FOOTER_SCHEMA = (
    f"{KEY_COLUMN} string, row_count bigint, names array<string>, types array<string>"
)


def get_schema_versions(files: DataFrame, root: str) -> DataFrame:
    """Return one row per distinct file schema in a manifest whose keys are relative to ``root``.

    A schema is identified by its ordered column ``names`` and Arrow ``types``. Each row also has the
    ``file_count``, total ``row_count`` and ``first_key`` of the files with that schema.
    """
    read_footers = partial(
        _read_footers, storage.qualify_path(files.sparkSession, root)
    )
    return (
        spread(files.select(KEY_COLUMN))
        .mapInArrow(read_footers, _FOOTER_SCHEMA)
        .groupBy("names", "types")
        .agg(
            count("*").alias("file_count"),
            F.sum("row_count").alias("row_count"),
            F.min(KEY_COLUMN).alias("first_key"),
        )
    )


def infer_merged_schema(files: DataFrame, root: str) -> StructType | None:
    """Merge the schemas of all files in a manifest by column name. Return None if the manifest is empty."""
    versions = (
        get_schema_versions(files, root).select("first_key").take(MAX_SCHEMAS + 1)
    )
    if len(versions) > MAX_SCHEMAS:
        raise ValueError(
            f"The files under {root} have over {MAX_SCHEMAS} different schemas"
        )
    sample_keys = sorted(version.first_key for version in versions)
    return (
        read_parts(files.sparkSession, root, sample_keys).schema
        if sample_keys
        else None
    )


def summarize_column_presence(versions_df: DataFrame) -> DataFrame:
    """Count the rows in files with and without each column, given the output of :func:`get_schema_versions`.

    A load fills the column with nulls for the rows counted in ``rows_without``. If ``type_count`` is
    above one and the types cannot be merged, the load fails.
    """
    total_rows = versions_df.agg(F.sum("row_count")).scalar()
    return (
        versions_df.select("row_count", inline(arrays_zip("names", "types")))
        .groupBy(col("names").alias("column_name"))
        .agg(
            count_distinct("types").alias("type_count"),
            F.sum("row_count").alias("rows_with"),
        )
        .withColumn("rows_without", total_rows - col("rows_with"))
    )


def _read_footers(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = get_arrow_filesystem(uri)

    def read_footer(key: str) -> dict:
        try:
            with filesystem.open_input_file(base_path + key) as stream:
                parquet_file = pq.ParquetFile(stream)
        except pa.ArrowInvalid as error:
            raise ValueError(f"{key} is not a readable Parquet file") from error
        schema = parquet_file.schema_arrow
        types = [str(column_type) for column_type in schema.types]
        return {
            KEY_COLUMN: key,
            "row_count": parquet_file.metadata.num_rows,
            "names": schema.names,
            "types": types,
        }

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [read_footer(key) for key in batch[KEY_COLUMN].to_pylist()]
        )
