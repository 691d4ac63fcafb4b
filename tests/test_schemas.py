"""Test schema version detection from Parquet file footers."""

import pytest
from pyspark.errors import PythonException

from tests.support import to_multiset, write_text_file, write_parquet_file
from trafficlens.sources import schemas
from trafficlens.sources.listing import list_data_files


@pytest.fixture
def root(tmp_path):
    write_parquet_file(tmp_path / "1.parquet", {"a": [1, 2]})
    write_parquet_file(tmp_path / "x y/2.parquet", {"a": [3]})
    write_parquet_file(tmp_path / "x y/[z]/3.parquet", {"b": ["four"], "a": [4]})
    return str(tmp_path)


def test_groups_files_by_schema(spark, root):
    versions_df = schemas.get_schema_versions(list_data_files(spark, root), root)
    assert sorted(map(tuple, versions_df.collect())) == [
        (["a"], ["int64"], 2, 3, "1.parquet"),
        (["b", "a"], ["string", "int64"], 1, 1, "x y/[z]/3.parquet"),
    ]
    assert schemas.infer_merged_schema(list_data_files(spark, root), root).names == [
        "a",
        "b",
    ]


def test_reports_missing_columns_and_type_changes(spark, root, tmp_path):
    write_parquet_file(tmp_path / "4.parquet", {"a": ["five"]})
    versions_df = schemas.get_schema_versions(list_data_files(spark, root), root)
    assert to_multiset(schemas.summarize_column_presence(versions_df)) == to_multiset(
        [("a", 2, 5, 0), ("b", 1, 1, 4)]
    )


def test_merged_schema_is_none_for_empty_directory(spark, tmp_path):
    assert (
        schemas.infer_merged_schema(
            list_data_files(spark, str(tmp_path)), str(tmp_path)
        )
        is None
    )


def test_unreadable_file_error_includes_file_name(spark, root, tmp_path):
    write_text_file(tmp_path / "empty.parquet")
    with pytest.raises(PythonException, match="empty.parquet is not a readable"):
        schemas.infer_merged_schema(list_data_files(spark, root), root)


def test_rejects_too_many_distinct_schemas(spark, root, monkeypatch):
    monkeypatch.setattr(schemas, "MAX_SCHEMAS", 1)
    with pytest.raises(ValueError, match="different schemas"):
        schemas.infer_merged_schema(list_data_files(spark, root), root)
