"""Shared helpers for column expressions, DataFrames and schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, lower
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


def normalize_header(column: Column | str) -> Column:
    """Lowercase a header for rule matching and replace null with an empty string. Whitespace is preserved."""
    return lower(coalesce(column, lit("")))


def is_non_empty(column: str) -> Column:
    """Return true where a string column is neither null nor empty."""
    return col(column).isNotNull() & (col(column) != "")


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap an expensive expression so that filtering on it does not re-evaluate it.

    Predicate pushdown inlines a projected expression and its inputs into every filter that uses it.
    Spark does not inline generator output, so the value is exploded from a single-element array.
    """
    return explode(array(column))


def to_sql_literal(value: str) -> str:
    """Escape and quote ``value`` as a Spark SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size that Spark can read without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    )
    return spark.range(0).select(*columns).limit(0)


def merge_data_types(
    existing: DataType, incoming: DataType, column: str = ""
) -> DataType:
    """Recursively merge two types by field name, making all fields nullable. Raise ``ValueError`` on a conflict."""
    if isinstance(existing, StructType) and isinstance(incoming, StructType):
        fields: dict[str, StructField] = {}
        for field in (*existing, *incoming):
            base_field = fields.get(field.name.lower(), field)
            fields[field.name.lower()] = StructField(
                base_field.name,
                merge_data_types(base_field.dataType, field.dataType, base_field.name),
            )
        return StructType(list(fields.values()))
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(
            merge_data_types(existing.elementType, incoming.elementType, column)
        )
    if (
        isinstance(existing, MapType)
        and isinstance(incoming, MapType)
        and existing.keyType == incoming.keyType
    ):
        return MapType(
            existing.keyType,
            merge_data_types(existing.valueType, incoming.valueType, column),
        )
    if existing != incoming:
        raise ValueError(
            f"The rows and the table differ in {column}: {incoming.simpleString()}, {existing.simpleString()}"
        )
    return existing
