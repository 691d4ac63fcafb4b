"""Tests for loading Parquet and JSON files into tables. The malformed JSON lines are synthetic."""

import gzip
import threading
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, struct, to_json

from tests.support import (
    to_multiset,
    get_file_stats,
    write_text_file,
    values,
    write_parquet_file,
)
from trafficlens.functions.columns import create_local_df
from trafficlens.session import scoped_settings
from trafficlens.sinks import tables
from trafficlens.sinks.batch_table import BatchTable
from trafficlens.sinks.loads import (
    FeedReport,
    LoadReport,
    load_json_files,
    load_parquet_files,
    stage_and_load,
)
from trafficlens.sinks.resumable import ResumableLoad
from trafficlens.sinks.tables import load_table, read_dataset, overwrite_partitions
from trafficlens.sources import jsonl, storage
from trafficlens.sources.site import read_table
from trafficlens.sources.trees import read_parquet_tree

VALID_LINES = {
    r'{"event_uuid": " é\t\"", "event_timestamp": 86400000000}': (
        ' é\t"',
        date(1970, 1, 2),
    ),
    '{"event_timestamp": -1, "sdk": {"event_uuid": "inner"}, "_corrupt": 1}': (
        None,
        date(1969, 12, 31),
    ),
    '  {"Event_UUID": "other case", "event_timestamp": null} ': (None, None),
    '{"event_uuid": "far", "event_timestamp": 9223372036854775807}': ("far", None),
}
INVALID_TIMESTAMPS = ['"1"', '""', "1.5", "1e3", "true", "[1]"]
INVALID_LINES = [
    *(f'{{"event_uuid": "x", "event_timestamp": {ts}}}' for ts in INVALID_TIMESTAMPS),
    *(
        '{"event_uuid": "cut',
        "{'event_uuid': 'x'}",
        '{"event_uuid": "x",}',
        '{"other": NaN}',
        '{"a": 01}',
    ),
    *(
        "{} trailing",
        "{}{}",
        "{},{}",
        "{}]}",
        "{},0]",
        "[{}]",
        "[]",
        "null",
        "42",
        '"text"',
        '""',
        "words",
    ),
]


@pytest.fixture
def source(tmp_path):
    """Write five single-row Parquet files at different depths, plus non-data files."""
    for i, subdir in enumerate(["", "a", "a/b", "day=1", "[x]*"]):
        write_parquet_file(tmp_path / "source" / subdir / f"{i}.parquet", {"n": [i]})
    write_text_file(tmp_path / "source/a/notes.txt", "stray")
    write_text_file(tmp_path / "source/_temporary/0/half.parquet", "unfinished")
    return str(tmp_path / "source")


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.mark.parametrize(("batch_files", "batches"), [(2, 3), (500, 1)])
def test_overwrite_replaces_table_once_across_batches(
    spark, source, table, batch_files, batches
):
    load_table(spark.range(100, 103).toDF("n"), table)
    report = load_parquet_files(
        spark, source, table, "overwrite", batch_files=batch_files
    )
    assert report == LoadReport(files=5, batches=batches, table_rows=5)
    assert values(read_dataset(spark, table), "n") == dict.fromkeys(range(5), 1)


def test_failed_overwrite_preserves_existing_data(spark, source, table, tmp_path):
    load_table(spark.range(100, 103).toDF("n"), table)
    write_text_file(tmp_path / "source/z.parquet", "made up, and no Parquet")
    with pytest.raises(Exception, match="z.parquet"):
        load_parquet_files(
            spark, source, table, "overwrite", batch_files=5, schema="n bigint"
        )
    assert set(values(read_dataset(spark, table), "n")) == {100, 101, 102}


def test_overwrite_backs_up_previous_data(spark, table, tmp_path):
    for i in (1, 2):
        load_table(spark.range(i, i + 1), table, "overwrite")
    (backup_dir,) = tmp_path.glob("_replaced/table-*")
    assert [
        to_multiset(read_dataset(spark, str(path))) for path in (backup_dir, table)
    ] == [{(1,): 1}, {(2,): 1}]


def test_creates_catalog_table_and_database_then_appends(spark, source):
    assert load_parquet_files(spark, source, "raw_test.numbers").table_rows == 5
    assert load_parquet_files(spark, source, "raw_test.numbers").table_rows == 10
    assert (
        load_parquet_files(
            spark, source, "raw_test.numbers", "overwrite", batch_files=3
        ).table_rows
        == 5
    )


def test_append_casts_to_catalog_table_schema(spark):
    for dtype in ("double", "int"):
        load_table(
            create_local_df(
                spark, [(1, [{"p": 1}])], f"n {dtype}, s array<struct<p: int>>"
            ),
            "raw_test.typed",
        )
    assert values(spark.table("raw_test.typed"), "n") == {1.0: 2}


def test_load_rejects_overlapping_paths_and_missing_source(
    spark, source, table, tmp_path
):
    with pytest.raises(ValueError, match="overlap"):
        load_parquet_files(spark, source, str(tmp_path), "overwrite")
    with pytest.raises(FileNotFoundError):
        stage_and_load(
            spark, str(tmp_path / "missing"), str(tmp_path / "staging"), table
        )


def test_merges_schemas_by_column_name_across_batches(spark, table, tmp_path):
    write_parquet_file(tmp_path / "source/1.parquet", {"a": [1]})
    write_parquet_file(
        tmp_path / "source/x/2.parquet", {"b": ["two"], "a": [2], "s": [{"p": 1}]}
    )
    write_parquet_file(tmp_path / "source/y/z/3.parquet", {"s": [{"q": 3}]})
    load_parquet_files(spark, str(tmp_path / "source"), table, batch_files=1)
    expected = [(1, None, None, None), (2, "two", 1, None), (None, None, None, 3)]
    assert to_multiset(
        read_dataset(spark, table).select("a", "b", "s.p", "s.q")
    ) == to_multiset(expected)


def test_reads_column_added_by_later_load(spark, table):
    load_table(
        create_local_df(spark, [(1,)], "a int"), table, ingest_date=date(2025, 1, 1)
    )
    load_table(
        create_local_df(spark, [(2, "new")], "a int, b string"),
        table,
        ingest_date=date(2025, 1, 2),
    )
    assert to_multiset(read_dataset(spark, table).select("a", "b")) == to_multiset(
        [(1, None), (2, "new")]
    )


def test_stages_files_once_and_appends_per_ingest_date(spark, source, table, tmp_path):
    staging_dir = tmp_path / "staging"
    ingest_dates = (date(2025, 1, 1), date(2025, 1, 2))
    assert (
        stage_and_load(
            spark, source, str(staging_dir), table, ingest_dates[0]
        ).table_rows
        == 5
    )
    staged_stats = get_file_stats(staging_dir)
    assert (
        stage_and_load(
            spark, source, str(staging_dir), table, ingest_dates[1]
        ).table_rows
        == 10
    )
    assert (
        get_file_stats(staging_dir) == staged_stats and "a/b/2.parquet" in staged_stats
    )
    assert values(read_dataset(spark, table), "ingest_date") == dict.fromkeys(
        ingest_dates, 5
    )
    (tmp_path / "nothing").mkdir()
    assert (
        stage_and_load(spark, str(tmp_path / "nothing"), str(staging_dir), table).files
        == 0
    )


def test_load_partitions_by_derived_event_date(spark, table, tmp_path):
    write_parquet_file(tmp_path / "source/1.parquet", {"micros": [0, None]})
    load_parquet_files(
        spark,
        f"{tmp_path}/source",
        table,
        partition_by=["event_date"],
        event_time="micros",
    )
    assert to_multiset(read_dataset(spark, table)) == to_multiset(
        [(0, date(1970, 1, 1)), (None, None)]
    )


def test_clustered_files_are_sorted_and_preserve_nested_columns(
    spark, awkward_dir, table, tmp_path
):
    decisions_df = read_table(spark, awkward_dir, "decision_log")
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        load_table(
            decisions_df,
            table,
            partition_by=["export_kind"],
            cluster_by=["experiment_key"],
        )
    for file in (tmp_path / "table").rglob("*.parquet"):
        keys = pq.read_table(file)["experiment_key"].to_pylist()
        assert keys == sorted(keys, key=lambda key: (key is not None, key))
    row_json = to_json(struct(*decisions_df.columns))
    assert to_multiset(read_dataset(spark, table).select(row_json)) == to_multiset(
        decisions_df.select(row_json)
    )


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, table, tmp_path):
    schema = "origin string, day int"
    load_table(
        create_local_df(spark, [("old", 1), ("old", 2)], schema),
        table,
        partition_by=["day"],
    )
    stats_before = get_file_stats(tmp_path / "table/day=1")
    for _ in range(2):
        overwrite_partitions(
            create_local_df(spark, [("new", 2), ("new", 3)], schema), table, ["day"]
        )
    assert to_multiset(read_dataset(spark, table)) == to_multiset(
        [("old", 1), ("new", 2), ("new", 3)]
    )
    assert get_file_stats(tmp_path / "table/day=1") == stats_before


@pytest.mark.parametrize("large_gzip_bytes", [jsonl.LARGE_GZIP_BYTES, 0])
def test_loads_valid_json_lines_and_quarantines_invalid(
    spark, table, tmp_path, monkeypatch, large_gzip_bytes
):
    monkeypatch.setattr(jsonl, "LARGE_GZIP_BYTES", large_gzip_bytes)
    text = "\n".join([*INVALID_LINES, "", " \t", *VALID_LINES])
    write_text_file(tmp_path / "feed/day 1/a.jsonl", text)
    write_text_file(tmp_path / "feed/notes.txt", text)
    (tmp_path / "feed/b.jsonl.gz").write_bytes(gzip.compress(text.encode()))
    quarantine_dir = str(tmp_path / "quarantine")

    report = load_json_files(spark, str(tmp_path / "feed"), table, quarantine_dir)

    rejected = (
        (name, line)
        for name in ("day 1/a.jsonl", "b.jsonl.gz")
        for line in INVALID_LINES
    )
    assert to_multiset(read_dataset(spark, quarantine_dir)) == to_multiset(rejected)
    loaded_df = read_dataset(spark, table).select("event_uuid", "event_date")
    assert to_multiset(loaded_df) == to_multiset([*VALID_LINES.values()] * 2)
    assert report == FeedReport(
        loaded=2 * len(VALID_LINES), quarantined=2 * len(INVALID_LINES)
    )


def create_resumable_load(spark, source, tmp_path, **options):
    return ResumableLoad(
        source, BatchTable(spark, f"{tmp_path}/raw"), f"{tmp_path}/ledger", 2, **options
    )


@pytest.mark.parametrize("steps_before_stop", range(4))
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, source, tmp_path, steps_before_stop
):
    interrupted = create_resumable_load(spark, source, tmp_path)
    steps = [
        (step, batch)
        for batch in interrupted.plan()
        for step in (interrupted.write, interrupted.record)
    ]
    for step, batch in steps[:steps_before_stop]:
        step(batch)
    write_parquet_file(tmp_path / "source/00-arrived-meanwhile.parquet", {"n": [5]})

    restarted = create_resumable_load(spark, source, tmp_path)
    restarted.run()
    assert values(restarted.table.read(), "n") == dict.fromkeys(range(6), 1)


def test_resume_after_write_failure_skips_committed_files(spark, source, tmp_path):
    def fail_on_last_batch(df):
        return df.filter(assert_true(col("n") != 3, "made-up failure").isNull())

    with pytest.raises(Exception, match="made-up failure"):
        create_resumable_load(spark, source, tmp_path, prepare=fail_on_last_batch).run()
    committed_file = tmp_path / "source/0.parquet"
    committed_file.write_bytes(bytes(committed_file.stat().st_size))

    restarted = create_resumable_load(spark, source, tmp_path)
    assert (restarted.run(), restarted.run()) == (1, 0)
    assert values(restarted.table.read(), "n") == dict.fromkeys(range(5), 1)


@pytest.mark.parametrize("batch_files", [1, 9_000])
def test_handles_schema_drift_across_batch_sizes_and_runs(spark, tmp_path, batch_files):
    load = ResumableLoad(
        f"{tmp_path}/source",
        BatchTable(spark, f"{tmp_path}/raw"),
        f"{tmp_path}/ledger",
        batch_files,
    )
    write_parquet_file(tmp_path / "source/1.parquet", {"a": [1]})
    write_parquet_file(tmp_path / "source/2.parquet", {"a": [2], "s": [{"p": 2}]})
    load.run()
    write_parquet_file(tmp_path / "source/3.parquet", {"b": ["three"], "s": [{"q": 3}]})
    load.run()
    expected = [(1, None, None, None), (2, 2, None, None), (None, None, 3, "three")]
    assert to_multiset(load.table.read().select("a", "s.*", "b")) == to_multiset(
        expected
    )


def test_loads_hidden_files_and_logs_skipped_temporary_files(
    spark, table, tmp_path, caplog
):
    keys = [
        "a.parquet",
        "_c.parquet",
        "_late/b.parquet",
        ".d/.e.parquet",
        "_k=v/_f.parquet",
    ]
    for key in (*keys, "_temporary/0/g.parquet", "x/.spark-staging-1/h.parquet"):
        write_parquet_file(tmp_path / "source" / key, {"origin": [key]})
    assert stage_and_load(
        spark, f"{tmp_path}/source", f"{tmp_path}/staging", table
    ).files == len(keys)
    assert "Left out 2 files" in caplog.text
    for df in (
        read_dataset(spark, table),
        read_parquet_tree(spark, f"{tmp_path}/source"),
    ):
        assert values(df, "origin") == dict.fromkeys(keys, 1)


def test_writes_batches_concurrently(spark, source, table, monkeypatch):
    barrier = threading.Barrier(3, timeout=60)
    write_table = tables.write_table
    monkeypatch.setattr(
        tables,
        "write_table",
        lambda *args, **kwargs: (barrier.wait(), write_table(*args, **kwargs)),
    )
    original_conf = spark.conf.getAll
    assert load_parquet_files(spark, source, table, batch_files=2) == LoadReport(
        files=5, batches=3, table_rows=5
    )
    assert spark.conf.getAll == original_conf


def test_load_recomputes_existing_event_date_column(spark, table, tmp_path):
    write_parquet_file(
        tmp_path / "source/1.parquet", {"event_date": ["stale"], "micros": [0]}
    )
    load_parquet_files(
        spark,
        f"{tmp_path}/source",
        table,
        partition_by=["event_date"],
        event_time="micros",
    )
    assert to_multiset(read_dataset(spark, table)) == to_multiset(
        [(0, date(1970, 1, 1))]
    )


@pytest.mark.parametrize("partition_by", [(), ("day",)])
def test_catalog_table_evolves_schema_and_survives_failed_overwrite(
    spark, tmp_path, partition_by
):
    table_name = f"raw_test.drifting_{len(partition_by)}"
    source = f"{tmp_path}/source"
    load_table(
        create_local_df(spark, [(1, 1)], "n long, day long"),
        table_name,
        partition_by=partition_by,
    )
    write_parquet_file(
        tmp_path / "source/a.parquet", {"day": [1, 2], "note": ["new"] * 2}
    )
    load_parquet_files(spark, source, table_name, partition_by=partition_by)
    write_text_file(tmp_path / "source/z.parquet", "made up, and no Parquet")
    with pytest.raises(Exception, match="z.parquet"):
        options = {
            "partition_by": partition_by,
            "batch_files": 1,
            "schema": "day long, note string",
        }
        load_parquet_files(spark, source, table_name, "overwrite", **options)
    assert to_multiset(
        spark.table(table_name).select("n", "day", "note")
    ) == to_multiset([(1, 1, None), (None, 1, "new"), (None, 2, "new")])
    load_table(
        create_local_df(spark, [(7, 7)], "n long, day long"),
        table_name,
        "overwrite",
        partition_by,
    )
    assert to_multiset(spark.table(table_name)) == to_multiset([(7, 7)])


@pytest.mark.parametrize("moves_before_stop", [0, 1])
def test_json_load_is_idempotent_after_interruption(
    spark, table, tmp_path, moves_before_stop
):
    write_text_file(tmp_path / "feed/_a.jsonl", '{"n": 1}\n{"n": "x"}')
    load_args = (spark, f"{tmp_path}/feed", table, f"{tmp_path}/quarantine", "n int")
    moves = iter([storage.move_data] * moves_before_stop)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(storage, "move_data", lambda *args: next(moves, None)(*args))
        load_json_files(*load_args)
    for _ in range(2):
        assert load_json_files(*load_args) == FeedReport(loaded=1, quarantined=1)
    assert to_multiset(read_dataset(spark, table)) == {(1,): 1}
    assert to_multiset(read_dataset(spark, f"{tmp_path}/quarantine")) == {
        ("_a.jsonl", '{"n": "x"}'): 1
    }
