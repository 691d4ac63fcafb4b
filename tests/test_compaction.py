"""Test that compaction preserves all rows and keeps each daily partition's files within the size limits."""

from datetime import date

import pytest
from pyspark.sql.functions import array, col, sha2, struct, to_json

from tests.support import to_multiset, get_file_stats, rows_of, write_parquet_file
from trafficlens.functions.dates import REPORTING_YEAR
from trafficlens.functions.keys import Export
from trafficlens.sinks.compaction import compact_daily_partitions
from trafficlens.sources.exports import read_export

MIN_BYTES, MAX_BYTES = 20_000, 100_000


def test_large_small_and_shrinking_partitions_meet_file_size_limits(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    # (row count, file count) per day. The second day's files are mostly Parquet footers, so compaction shrinks it a lot.
    partitions = {
        date(2025, 1, 1): (6_000, 40),
        date(2025, 1, 2): (90, 90),
        None: (3, 1),
    }
    for day, (n_rows, n_files) in partitions.items():
        nested_col = struct(
            array(sha2(col("id").cast("string"), 256)).alias("texts")
        ).alias("nested")
        df = spark.range(n_rows, numPartitions=n_files).select("id", nested_col)
        df.write.parquet(f"{source}/export_date={day or '__HIVE_DEFAULT_PARTITION__'}")

    report = rows_of(
        compact_daily_partitions(
            spark, str(source), str(target), min_bytes=MIN_BYTES, max_bytes=MAX_BYTES
        )
    )

    assert {day: files_before for day, files_before, _ in report} == {
        day: n_files for day, (_, n_files) in partitions.items()
    }
    for day, files_before, files_after in report:
        partition_dir = target / f"export_date={day or '__HIVE_DEFAULT_PARTITION__'}"
        sizes = [
            size for size, _ in get_file_stats(partition_dir, "*.parquet").values()
        ]
        assert 1 <= len(sizes) == files_after <= files_before
        assert max(sizes) <= MAX_BYTES and sum(size < MIN_BYTES for size in sizes) <= 1
    row_json = to_json(struct("*"))
    source_df, compacted_df = (
        spark.read.parquet(str(root)).select(row_json) for root in (source, target)
    )
    assert to_multiset(compacted_df) == to_multiset(source_df)
    with pytest.raises(FileExistsError):
        compact_daily_partitions(spark, str(source), str(target))


def test_empty_source_produces_empty_target(spark, tmp_path):
    (tmp_path / "source").mkdir()
    assert compact_daily_partitions(
        spark, str(tmp_path / "source"), str(tmp_path / "target")
    ).isEmpty()
    assert (tmp_path / "target").is_dir()


def test_batched_compaction_of_mixed_partition_depths_preserves_event_names(
    spark, tmp_path
):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    events = Export("1", "events")
    decisions = Export("1", "decisions")
    for day in ("2025-01-01", "2025-01-02", "2025-01-03"):
        write_parquet_file(
            tmp_path / f"source/{decisions.prefix}date={day}/a.parquet",
            {"variation": [day]},
        )
        for key in (
            "a.parquet",
            "event=click/a.parquet",
            "event=click/_b.parquet",
            "event=a%2Fb ä/x/a.parquet",
        ):
            write_parquet_file(
                tmp_path / f"source/{events.prefix}date={day}/{key}", {"origin": [key]}
            )

    report_df = compact_daily_partitions(spark, source, target, "date", batch_files=8)

    assert to_multiset(report_df.drop("date")) == {(5, 2): 3}
    for export in (events, decisions):
        source_df, compacted_df = (
            read_export(spark, root, export, REPORTING_YEAR, require_marker=False)
            for root in (source, target)
        )
        assert to_multiset(compacted_df.select(source_df.columns)) == to_multiset(
            source_df
        ) and source_df.count() == (12 if export == events else 3)


def test_unpartitioned_file_raises_error_with_file_name(spark, tmp_path):
    write_parquet_file(tmp_path / "source/stray.parquet", {"n": [1]})
    with pytest.raises(ValueError, match="stray.parquet"):
        compact_daily_partitions(
            spark, str(tmp_path / "source"), str(tmp_path / "target")
        )
