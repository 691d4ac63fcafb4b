"""Catalog table helpers used by the loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, StructField, StructType

from trafficlens.functions.columns import merge_data_types


def location(spark: SparkSession, table: str) -> str:
    """Return the table's storage location."""
    table_info = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table}
    ).collect()
    return [row.data_type for row in table_info if row.col_name == "Location"][-1]


def cast_to_table_types(df: DataFrame, table: str) -> DataFrame:
    """Cast atomic columns as an insert would, so that the written files match the table schema."""
    if not df.sparkSession.catalog.tableExists(table):
        return df
    table_types = {
        field.name.lower(): field.dataType
        for field in df.sparkSession.table(table).schema
    }
    atomic_types = {
        name: data_type
        for name, data_type in table_types.items()
        if isinstance(data_type, AtomicType)
    }
    return df.to(
        StructType(
            [
                StructField(f.name, atomic_types.get(f.name.lower(), f.dataType))
                for f in df.schema
            ]
        )
    )


def add_missing_columns(
    spark: SparkSession, table: str, schema: StructType
) -> StructType:
    """Add any columns in ``schema`` that are missing from the table and return the merged schema."""
    table_schema = merge_data_types(spark.table(table).schema, StructType())
    merged_schema = merge_data_types(table_schema, schema)
    if changed_columns := [
        field.name for field in table_schema if merged_schema[field.name] != field
    ]:
        raise ValueError(
            f"The catalog cannot add fields inside the columns {changed_columns} of {table}"
        )
    if new_columns := StructType(merged_schema.fields[len(table_schema) :]):
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({new_columns.toDDL()})",
            {"name": table},
        )
    return merged_schema


def rename(spark: SparkSession, table: str, new_name: str) -> None:
    """Rename a table. ``new_name`` must not already exist."""
    spark.sql(
        "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
        {"old": table, "new": new_name},
    )
    # Some catalogs do not update partition locations when the table location changes.
    refresh_table(spark, new_name, "SYNC")


def refresh_table(spark: SparkSession, table: str, repair_mode: str = "ADD") -> None:
    """Repair the table's partition metadata in the catalog and refresh the session's cached file listing."""
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        spark.sql(
            f"REPAIR TABLE IDENTIFIER(:name) {repair_mode} PARTITIONS", {"name": table}
        )
    spark.catalog.refreshTable(table)
