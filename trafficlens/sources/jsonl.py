"""Read newline-delimited JSON with strict parsing, so malformed lines never yield partial records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get_json_object,
    lit,
    when,
    xxhash64,
)

from trafficlens.functions.columns import with_pushdown_barrier
from trafficlens.sources import storage
from trafficlens.sources.listing import list_data_files
from trafficlens.sources.parquet import limit_listing_parallelism
from trafficlens.sources.trees import original_key, prepare_readable_paths

# Gzip is not splittable. Lines from files above this size are rebalanced so they can be parsed in parallel.
LARGE_GZIP_BYTES = 8 << 20

_CORRUPT_RECORD_COLUMN = "_corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse ``line_text`` into a ``record`` struct with the given schema, or null if the line is invalid.

    A valid line is exactly one JSON object whose fields have the declared types.
    """
    line, record = col("line_text"), col("record")
    parsed_json = from_json(
        line, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )
    is_valid = record[_CORRUPT_RECORD_COLUMN].isNull() & _is_single_json_value(line)
    return lines_df.withColumn("record", with_pushdown_barrier(parsed_json)).withColumn(
        "record", when(is_valid, record.dropFields(_CORRUPT_RECORD_COLUMN))
    )


def _is_single_json_value(line: Column) -> Column:
    """Check that nothing follows a line's first JSON value, since ``from_json`` ignores trailing content.

    Wraps the line as ``[<line>,<sentinel>]`` and checks that the second element is the sentinel.
    The sentinel is the line's own hash, so the line cannot spoof it.
    """
    sentinel = xxhash64(line).cast("string")
    return (
        get_json_object(concat(lit("["), line, lit(","), sentinel, lit("]")), "$[1]")
        == sentinel
    )


def list_jsonl(spark: SparkSession, root: str) -> dict[str, int]:
    """Return the size of each plain or gzipped JSON Lines file under ``root``, indexed and sorted by key."""
    return dict(
        sorted(list_data_files(spark, root, endings=(".jsonl", ".jsonl.gz")).collect())
    )


def read_jsonl(
    spark: SparkSession, root: str, schema: str, keys: Iterable[str] | None = None
) -> DataFrame:
    """Read the JSON Lines files under ``root``, or only those in ``keys``, skipping blank lines.

    Each row has the root-relative ``file_name``, the ``line_text`` and its parsed ``record``.
    """
    paths = prepare_readable_paths(
        spark, root, list(list_jsonl(spark, root) if keys is None else keys)
    )
    with limit_listing_parallelism(spark):
        text_df = spark.read.text(
            list(map(storage.literal_path, paths)), recursiveFileLookup=True
        )
    columns = original_key(spark, root).alias("file_name"), col("value").alias(
        "line_text"
    )
    file_metadata = col("_metadata")
    is_large_gzip = file_metadata["file_name"].endswith(".gz") & (
        file_metadata["file_size"] > LARGE_GZIP_BYTES
    )
    rebalanced_df = text_df.filter(is_large_gzip).select(*columns).hint("rebalance")
    lines_df = text_df.filter(~is_large_gzip).select(*columns).union(rebalanced_df)
    return parse_lines(lines_df.filter(col("line_text").rlike(r"(?U)\S")), schema)
