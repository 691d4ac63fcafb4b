"""Test helpers for creating small tables and files and for comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trafficlens.sources.site import SCHEMAS

_DUCKDB_TYPE_REPLACEMENTS = {
    "timestamp": "timestamptz",
    ":": "",
    "array<struct<": "struct(",
    ">>": ")[]",
    "<": "(",
    ">": ")",
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


@cache
def _get_arrow_schema(table: str) -> pa.Schema:
    ddl = SCHEMAS[table]
    for spark_syntax, duckdb_syntax in _DUCKDB_TYPE_REPLACEMENTS.items():
        ddl = ddl.replace(spark_syntax, duckdb_syntax)
    connection = duckdb.connect()
    connection.execute(f"CREATE TABLE shaped ({ddl})")
    return pa.table(connection.sql("FROM shaped")).schema


def create_arrow_table(table: str, records: Iterable[dict]) -> pa.Table:
    """Create an Arrow table from records using a site table's schema. Missing columns are null."""
    return pa.Table.from_pylist(list(records), _get_arrow_schema(table))


def frame(spark: SparkSession, table: str, records: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from records using a site table's schema. Missing columns are null."""
    return spark.createDataFrame(create_arrow_table(table, records))


def write_parquet_file(path: Path, data: pa.Table | dict) -> None:
    """Write a single Parquet file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("wb") as stream:
        pq.write_table(pa.table(data), stream)


def write_text_file(path: Path, text: str = "") -> None:
    """Write a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def write_tables(directory: Path, **tables: Iterable[dict]) -> str:
    """Write all site tables to a directory and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet_file(
            directory / f"{name}.parquet",
            create_arrow_table(name, tables.get(name, ())),
        )
    return str(directory)


def get_file_stats(
    directory: Path, pattern: str = "[!.]*"
) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of each matching file in a directory tree, keyed by relative path."""
    files = (path for path in directory.rglob(pattern) if path.is_file())
    return {
        str(path.relative_to(directory)): (path.stat().st_size, path.stat().st_mtime_ns)
        for path in files
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each site table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return all rows."""
    return connect_duckdb(data_dir).execute(query).fetchall()


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timestamps to naive UTC datetimes."""

    def normalize_value(value: object) -> object:
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalize_value, row)) for row in df.collect()]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset for order-insensitive comparison, rounding floats to 12 significant digits."""
    local_rows = rows_of(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in local_rows
    )


def values(df: DataFrame, column: str) -> Counter:
    """Count the occurrences of each value in a column."""
    return Counter(row[0] for row in rows_of(df.select(column)))


def assert_equals_sql(
    df: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    cursor = connect_duckdb(data_dir).execute(query)
    assert df.columns == [column[0] for column in cursor.description]
    actual, expected = rows_of(df), cursor.fetchall()
    assert to_multiset(actual) == to_multiset(expected)
    assert not ordered or actual == expected
