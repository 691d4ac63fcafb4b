"""Tests for listing, extracting and reading export directories."""

import os
from datetime import date
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    to_multiset,
    get_file_stats,
    rows_of,
    write_text_file,
    write_parquet_file,
)
from trafficlens.functions.columns import create_local_df
from trafficlens.functions.dates import DateWindow
from trafficlens.functions.keys import Export
from trafficlens.sizes import estimate_size_bytes
from trafficlens.sources import listing
from trafficlens.sources.exports import read_dated_export, read_export
from trafficlens.sources.extract import extract_dated_export, extract_export
from trafficlens.sources.listing import FAN_OUT, list_data_files, list_files
from trafficlens.sources.transfer import TASK_BYTES, TransferError, partition_copy_tasks

WINDOW = DateWindow(date(2025, 1, 1), date(2025, 1, 5))
DECISIONS = Export("1", "decisions")
EVENTS = Export("1", "events")

COMPLETE_KEYS = [
    f"{DECISIONS.prefix}date=2025-01-01/a.parquet",
    f"{DECISIONS.prefix}date=2025-01-05/more/b.parquet",
]
INCOMPLETE_KEY = f"{DECISIONS.prefix}date=2025-01-02/a.parquet"
UNRELATED_KEYS = [
    f"{DECISIONS.prefix}date=2025-01-06/a.parquet",
    "v1/account_id=11/type=decisions/date=2025-01-01/a.parquet",
    "v1/account_id=1/type=decisions-rerun/date=2025-01-01/a.parquet",
]


@pytest.fixture
def root(tmp_path):
    """Return a root path containing glob characters, URL escapes and a date, none of which should affect results."""
    return tmp_path / "ex port+%41 [2025-01-03]"


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing é"


def write_source_files(root, *keys):
    for key in keys:
        write_parquet_file(root / key, {"origin": [key]})


@pytest.fixture
def export(root):
    write_source_files(root, *COMPLETE_KEYS, INCOMPLETE_KEY, *UNRELATED_KEYS)
    for key in (*COMPLETE_KEYS, *UNRELATED_KEYS, f"{DECISIONS.prefix}date=2025-01-03/"):
        write_text_file(root.joinpath(*key.split("/")[:4], "_SUCCESS"))
    write_text_file(root / DECISIONS.prefix / "date=2025-01-01/notes.txt", "stray")
    write_text_file(root / DECISIONS.prefix / "date=2025-01-02/deeper/_SUCCESS")
    return str(root)


def counts(report):
    return report.fetched, report.skipped, report.failed


def test_lists_all_files_in_wide_and_deep_tree(spark, root):
    for i in range(FAN_OUT + 1):
        write_text_file(root / f"{i}/_SUCCESS")
        write_text_file(root / f"0/{i}/x/y/ä {i}.parquet", "x" * i)
    write_text_file(root / "_temporary/0/half.parquet")
    write_text_file(root / "top.parquet", "abc")
    write_text_file(root / ".top.parquet.crc", "abc")
    (root / "empty").mkdir()
    expected = [(key, size) for key, (size, _) in get_file_stats(root).items()]
    assert to_multiset(list_files(spark, str(root))) == to_multiset(expected)
    assert list_data_files(spark, str(root)).count() == FAN_OUT + 2


def test_listing_is_snapshot_with_size_statistics(spark, root):
    for i in range(1_000):
        write_text_file(root / sha256(bytes(i)).hexdigest())
    files_df = list_files(spark, str(root))
    write_text_file(root / "too late")
    assert files_df.count() == 1_000
    assert estimate_size_bytes(files_df) >= 1_000 * sha256().digest_size


def test_extract_copies_only_complete_partitions_of_requested_export(
    spark, export, root, landing
):
    report = extract_export(spark, export, str(landing), DECISIONS, WINDOW)
    assert counts(report) == (2, 0, 0)
    assert sorted(get_file_stats(landing, "*")) == COMPLETE_KEYS
    assert all(
        (landing / key).read_bytes() == (root / key).read_bytes()
        for key in COMPLETE_KEYS
    )
    assert report.total_bytes == sum(
        (root / key).stat().st_size for key in COMPLETE_KEYS
    )


def test_extract_logs_skipped_dates(spark, export, landing, caplog):
    with caplog.at_level("INFO", "trafficlens"):
        extract_export(spark, export, str(landing), DECISIONS, WINDOW, dry_run=True)
    assert "not marked as finished: 2025-01-02, 2025-01-04" in caplog.text
    assert "no Parquet files: date=2025-01-03" in caplog.text


def test_rerun_copies_only_new_or_resized_files(spark, export, landing):
    extract_export(spark, export, str(landing), DECISIONS, WINDOW)
    before = get_file_stats(landing)
    os.truncate(landing / COMPLETE_KEYS[1], 10)
    report = extract_export(
        spark, export, str(landing), DECISIONS, WINDOW, require_marker=False
    )
    after = get_file_stats(landing)
    assert counts(report) == (2, 1, 0)
    assert after[COMPLETE_KEYS[0]] == before[COMPLETE_KEYS[0]]
    assert after[COMPLETE_KEYS[1]][0] == before[COMPLETE_KEYS[1]][0]
    assert INCOMPLETE_KEY in after


def test_dry_run_writes_nothing(spark, export, landing):
    assert counts(
        extract_export(spark, export, str(landing), DECISIONS, WINDOW, dry_run=True)
    ) == (2, 0, 0)
    assert not landing.exists()


def test_copy_failure_raises_after_remaining_files_are_copied(spark, export, landing):
    write_text_file(
        landing / DECISIONS.prefix / "date=2025-01-01",
        "a file where a folder is needed",
    )
    with pytest.raises(TransferError, match="date=2025-01-01") as exc_info:
        extract_export(spark, export, str(landing), DECISIONS, WINDOW)
    assert counts(exc_info.value.report) == (1, 0, 1)
    assert (landing / COMPLETE_KEYS[1]).exists()


def test_rejects_invalid_arguments(spark, export, landing):
    with pytest.raises(ValueError, match="export type"):
        Export("1", "clicks")
    with pytest.raises(ValueError, match="digits"):
        Export("../1")
    with pytest.raises(FileNotFoundError):
        extract_export(spark, f"{export}/missing", str(landing), DECISIONS, WINDOW)
    with pytest.raises(ValueError, match="overlap"):
        extract_export(spark, export, f"{export}/landing", DECISIONS, WINDOW)


def test_reads_export_in_place(spark, export):
    days = (date(2025, 1, 1), date(2025, 1, 5))
    expected = [(key, "1", "decisions", day) for key, day in zip(COMPLETE_KEYS, days)]
    assert to_multiset(read_export(spark, export, DECISIONS, WINDOW)) == to_multiset(
        expected
    )
    assert (
        read_export(spark, export, DECISIONS, WINDOW, require_marker=False).count() == 3
    )
    assert read_export(spark, export, EVENTS, WINDOW, "origin string").isEmpty()


def test_parses_event_names_from_mixed_depth_partition_paths(spark, root, landing):
    event_names = {
        "": "unknown",
        "event=a+b%2Fc%3D50%25 ä/": "a+b/c=50% ä",
        "event=50% off/": "50% off",
        f"event={'x' * 50}1/": "x" * 50 + "1",
        f"event={'x' * 50}2/": "x" * 50 + "2",
    }
    write_source_files(
        root,
        *(
            f"{EVENTS.prefix}date=2025-01-02/{subdir}same.parquet"
            for subdir in event_names
        ),
    )
    extract_export(spark, str(root), str(landing), EVENTS, WINDOW, require_marker=False)
    extracted_df = read_export(
        spark, str(landing), EVENTS, WINDOW, require_marker=False
    )
    assert to_multiset(extracted_df.select("event_name")) == to_multiset(
        zip(event_names.values())
    )


@pytest.mark.parametrize(
    ("first_day", "force_scan", "scanned"),
    [("01", False, False), ("02", False, True), ("01", True, True)],
)
def test_detects_layout_from_start_date(
    spark, root, landing, first_day, force_scan, scanned
):
    partitioned = {
        f"2025/01/{first_day}/a.parquet": int(first_day),
        "2025/01/04/x/a.parquet": 4,
    }
    unpartitioned = {"2023-01-01/copy_20250105.parquet": 5}
    write_source_files(
        root,
        *partitioned,
        *unpartitioned,
        "2025/01/06/a.parquet",
        "undated/a.parquet",
        "120250102.parquet",
    )
    (root / "2025/01/01").mkdir(exist_ok=True)
    expected = partitioned | unpartitioned if scanned else partitioned

    extract_dated_export(spark, str(root), str(landing), WINDOW, force_scan)
    assert sorted(get_file_stats(landing)) == sorted(expected)
    source_rows = rows_of(
        read_dated_export(spark, str(root), WINDOW, force_scan=force_scan)
    )
    assert to_multiset(source_rows) == to_multiset(
        (key, date(2025, 1, day)) for key, day in expected.items()
    )


def test_dated_extract_copies_any_file_type_unchanged(spark, root, landing):
    write_text_file(
        root / "2025/01/01/lines.jsonl.gz", "made up, and not really compressed"
    )
    assert counts(extract_dated_export(spark, str(root), str(landing), WINDOW)) == (
        1,
        0,
        0,
    )
    assert counts(extract_dated_export(spark, str(root), str(landing), WINDOW)) == (
        0,
        1,
        0,
    )
    assert (
        landing / "2025/01/01/lines.jsonl.gz"
    ).read_text() == "made up, and not really compressed"


def test_date_scan_prunes_files_outside_window(spark, root):
    write_source_files(root, "_dump/2025-01-02.parquet", "_20250103.parquet")
    write_text_file(root / "dump/2025-02-01.parquet", "made up, and no Parquet")
    assert to_multiset(
        read_dated_export(spark, str(root), WINDOW).select(F.day("export_date"))
    ) == to_multiset([(2,), (3,)])


def test_lists_large_directory_in_chunks(root, monkeypatch):
    monkeypatch.setattr(listing, "CHUNK_ENTRIES", 10)
    for i in range(25):
        write_text_file(root / str(i))
    root_batch = pa.record_batch(
        {"object_key": [""], "size_bytes": pa.array([None], pa.int64())}
    )
    assert [
        chunk.num_rows
        for chunk in listing._expand_directories(f"file:{root}", [root_batch])
    ] == [10, 10, 5]


def test_copy_tasks_are_sized_by_bytes(spark):
    sizes = [3 * TASK_BYTES if i % 100 == 0 else TASK_BYTES // 50 for i in range(1_000)]
    files_df = create_local_df(
        spark, zip(map(str, range(1_000)), sizes), listing.MANIFEST_SCHEMA
    )
    tasks = (
        partition_copy_tasks(files_df, len(sizes), sum(sizes))
        .withColumn("task", spark_partition_id())
        .groupBy("task")
    )
    task_stats = tasks.agg(
        F.sum("size_bytes").alias("total"), F.max("size_bytes").alias("largest")
    ).collect()
    assert sum(task.total for task in task_stats) == sum(sizes)
    assert all(task.total - task.largest <= TASK_BYTES for task in task_stats)
