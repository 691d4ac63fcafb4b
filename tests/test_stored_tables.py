"""Test incremental batch updates to the canonical table, the family summary and the agent list."""

import shutil
from datetime import date

import pytest
from pyspark.sql.functions import raise_error, xxhash64

from tests.support import (
    create_arrow_table,
    parse_utc,
    to_multiset,
    get_file_stats,
    frame,
    write_text_file,
    values,
    write_parquet_file,
)
from trafficlens.functions.columns import create_local_df
from trafficlens.functions.dates import REPORTING_YEAR, DateWindow
from trafficlens.operators.times import with_event_date
from trafficlens.plans.families import rebuild_agent_list
from trafficlens.plans.quality import daily_counts, validate_completeness
from trafficlens.plans.views import create_views
from trafficlens.sinks.batch_table import BatchTable
from trafficlens.sinks.canonical import (
    upsert_rerun,
    open_canonical_table,
    insert_new_records,
)
from trafficlens.sinks.summaries import (
    add_delivery,
    merge_monthly_agents,
    build_summary_report,
)
from trafficlens.sinks.tables import read_dataset

SCHEMA = "key string, value int"


def create_decisions_df(spark, *ids, **columns):
    return frame(
        spark, "decision_log", [{"event_uuid": event_id, **columns} for event_id in ids]
    )


@pytest.mark.parametrize("partition_by", [(), ("value",)])
def test_interleaved_appends_upserts_and_replacements(spark, tmp_path, partition_by):
    def open_table():
        return BatchTable(spark, str(tmp_path), key=["key"], partition_by=partition_by)

    open_table().append(create_local_df(spark, [("gone", 0)], SCHEMA))
    open_table().replace(
        create_local_df(spark, [("a", 1), ("a", 1), ("b", 1), (None, 1)], SCHEMA)
    )
    open_table().upsert(create_local_df(spark, [("a", 2), ("c", 2)], SCHEMA))
    open_table().append(create_local_df(spark, [("a", 3)], SCHEMA))
    open_table().upsert(create_local_df(spark, [("c", 4)], SCHEMA))
    open_table().upsert(create_local_df(spark, [], SCHEMA))
    expected = to_multiset([("a", 2), ("a", 3), ("b", 1), ("c", 4), (None, 1)])
    assert to_multiset(open_table().read()) == expected
    open_table().consolidate()
    assert (
        to_multiset(open_table().read()) == expected
        and len(open_table().batches()) == 1
    )


def test_named_append_is_idempotent_and_readable_as_plain_parquet(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    df = create_local_df(spark, [("a", 1)], SCHEMA)
    assert [table.append(df, name) for name in ("one", "one", "other-one")] == [
        True,
        False,
        True,
    ]
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_batch_table_rejects_invalid_usage(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), schema=SCHEMA)
    assert table.read().isEmpty()
    with pytest.raises(ValueError, match="differ"):
        table.append(create_local_df(spark, [], "key string, value bigint"))
    with pytest.raises(ValueError, match="batch name"):
        table.append(table.read(), "../elsewhere")
    with pytest.raises(ValueError, match="key"):
        table.upsert(table.read())
    write_text_file(tmp_path / "table/part-0.parquet")
    with pytest.raises(ValueError, match="not a table of batches"):
        table.read()


@pytest.mark.parametrize(("dedupe_source", "copies"), [(False, 2), (True, 1)])
def test_merge_is_insert_only_and_reinserts_only_null_ids(
    spark, tmp_path, dedupe_source, copies
):
    table = open_canonical_table(
        spark, str(tmp_path), create_decisions_df(spark, "a", None)
    )
    initial_stats = get_file_stats(tmp_path)
    staged_df = create_decisions_df(spark, "a", "b", "b", None, None)
    insert_new_records(table, staged_df, dedupe_source, "first")
    assert not insert_new_records(table, staged_df, dedupe_source, "first")
    assert values(table.read(), "event_uuid") == {"a": 1, "b": copies, None: 3}
    insert_new_records(table, staged_df, dedupe_source)
    assert values(table.read(), "event_uuid") == {"a": 1, "b": copies, None: 5}
    assert get_file_stats(tmp_path).items() >= initial_stats.items()
    assert table.read().dtypes == staged_df.dtypes


def test_canonical_table_is_partitioned_by_event_date_when_present(spark, tmp_path):
    def create_dated_df(day, *ids):
        return with_event_date(
            create_decisions_df(spark, *ids, ts=day and parse_utc(day)), "ts"
        )

    open_canonical_table(spark, str(tmp_path), create_dated_df("2025-01-01", "a"))
    for staged_df in (
        create_dated_df("2025-01-02", "a", "b"),
        create_dated_df(None, "c"),
        create_dated_df("2025-01-03", "c"),
    ):
        insert_new_records(open_canonical_table(spark, str(tmp_path)), staged_df)
    stored_df = (
        open_canonical_table(spark, str(tmp_path))
        .read()
        .select("event_uuid", "event_date")
    )
    assert to_multiset(stored_df) == to_multiset(
        [("a", date(2025, 1, 1)), ("b", date(2025, 1, 2)), ("c", None)]
    )
    assert len(list(tmp_path.glob("batch=*/event_date=*"))) == 3
    BatchTable(spark, str(tmp_path)).consolidate()
    assert len(list(tmp_path.glob("batch=*/event_date=*"))) == 3


def test_rerun_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table = open_canonical_table(
        spark,
        str(tmp_path),
        create_decisions_df(spark, "a", "a", "b", variation_key="old"),
    )
    rerun_df = create_decisions_df(
        spark, "a", "c", None, variation_key="new", export_kind="decisions-rerun"
    )
    with pytest.raises(Exception, match="made-up failure"):
        failing_expr = raise_error("made-up failure").cast("string")
        upsert_rerun(table, rerun_df.repartition(2).withColumn("referer", failing_expr))
    assert values(table.read(), "variation_key") == {"old": 3}
    for _ in range(2):
        upsert_rerun(table, rerun_df)
        corrected_df = table.read().select("event_uuid", "variation_key")
        assert to_multiset(corrected_df) == to_multiset(
            [("a", "new"), ("b", "old"), ("c", "new")]
        )


def test_summary_deduplicates_visitors_and_repeated_deliveries(spark, tmp_path):
    summary = BatchTable(spark, str(tmp_path))
    day_by_delivery = {"one": "2025-01-20", "two": "2025-02-01", "late": "2025-01-05"}
    for name in ("one", "two", "two", "late"):
        hits_df = create_decisions_df(
            spark,
            "id",
            ts=parse_utc(day_by_delivery[name]),
            visitor_id="v",
            user_agent="curl/8",
        )
        add_delivery(summary, name, hits_df, hits_df.limit(0), REPORTING_YEAR)
    (report,) = build_summary_report(summary).collect()
    assert (
        report.rows_flagged,
        report.visitor_months_impacted,
        report.distinct_visitors_bw,
    ) == (3, 2, 1)


def test_agent_list_expires_agents_after_three_inactive_months(spark, tmp_path):
    agent_list = BatchTable(spark, str(tmp_path))
    agents_by_month = {
        1: ["back in time", "back too late", "never back"],
        4: ["back in time"],
        5: ["back too late"],
    }

    def merge_month(month):
        seen_at = parse_utc(f"2025-{month:02}-15")
        schema = (
            "user_agent string, hits bigint, first_seen timestamp, last_seen timestamp"
        )
        monthly_agents_df = create_local_df(
            spark,
            [(agent, 1, seen_at, seen_at) for agent in agents_by_month.get(month, [])],
            schema,
        )
        return merge_monthly_agents(agent_list, monthly_agents_df, date(2025, month, 1))

    assert [merge_month(month) for month in (1, 3, 4, 4, 5, 1)] == [
        True,
        True,
        True,
        False,
        True,
        False,
    ]
    active_agents_df = agent_list.read().select("user_agent", "hits")
    assert to_multiset(active_agents_df) == to_multiset(
        [("back in time", 2), ("back too late", 1)]
    )
    with pytest.raises(ValueError, match="cannot go back"):
        merge_month(2)


@pytest.mark.parametrize("stops", [["09-10"], ["08-31", "10-01", "10-02"]])
def test_incremental_runs_ending_mid_month_match_full_rebuild(
    spark, site_dir, tmp_path, stops
):
    start = date(2025, 6, 1)
    for end in (*stops, "10-29", "10-29"):
        rebuild_agent_list(
            spark,
            site_dir,
            DateWindow(start, date.fromisoformat(f"2025-{end}")),
            str(tmp_path),
        )
    full_rebuild_df = rebuild_agent_list(
        spark, site_dir, DateWindow(start, date(2025, 10, 29))
    )
    assert to_multiset(read_dataset(spark, str(tmp_path))) == to_multiset(
        full_rebuild_df
    )
    assert spark.read.parquet(str(tmp_path)).count() == full_rebuild_df.count()


def test_job_row_counts_are_correct_after_repeated_upsert_and_consolidation(
    spark, tmp_path
):
    noon = parse_utc("2025-01-01 12:00")
    table = open_canonical_table(
        spark,
        f"{tmp_path}/decision_canon.parquet",
        create_decisions_df(spark, "a", "a", "b", None, ts=noon),
    )
    write_parquet_file(
        tmp_path / "control_counts.parquet", create_arrow_table("control_counts", [])
    )
    rerun_df = create_decisions_df(
        spark, "a", "c", "d", ts=noon, export_kind="decisions-rerun"
    )
    for operation in (
        lambda: upsert_rerun(table, rerun_df),
        lambda: upsert_rerun(table, rerun_df),
        table.consolidate,
    ):
        operation()
        create_views(spark, str(tmp_path))
        assert to_multiset(daily_counts(spark, str(tmp_path))) == {(noon.date(), 5): 1}
        assert (
            max(values(validate_completeness(spark, str(tmp_path)), "actual_rows")) == 5
        )
        assert spark.sql("SELECT count(*) FROM decision_canon").first()[0] == 5
    assert spark.read.parquet(table.path).count() == 5


def test_upsert_skips_no_op_corrections(spark, tmp_path):
    def create_rerun_df(*ids, time="12:00:00"):
        return create_decisions_df(
            spark,
            *ids,
            ts=parse_utc(f"2025-01-01 {time}"),
            export_kind="decisions-rerun",
        )

    table = open_canonical_table(
        spark, str(tmp_path), create_rerun_df("same", "twice", "twice", "later")
    )
    corrections_df = create_rerun_df("same", "twice", "new").union(
        create_rerun_df("later", time="12:00:00.000001")
    )
    assert [upsert_rerun(table, corrections_df) for _ in range(2)] == [True, False]
    assert set(values(table.rows_of(table.batches()[1:]), "event_uuid")) == {
        "twice",
        "later",
        "new",
    }


def test_named_merge_is_idempotent_after_replaced_batches_expire(spark, tmp_path):
    table = open_canonical_table(spark, f"{tmp_path}/table")
    staged_df = create_decisions_df(spark, "a", None)
    insert_new_records(table, staged_df, name="once")
    table.consolidate()
    shutil.copytree(
        tmp_path / "table",
        tmp_path / "expired",
        ignore=shutil.ignore_patterns("_replaced"),
    )
    vacuumed_table = open_canonical_table(spark, f"{tmp_path}/expired")
    assert (
        not insert_new_records(vacuumed_table, staged_df, name="once")
        and vacuumed_table.read().count() == 2
    )


def test_interruption_before_archiving_replaced_batches_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path))
    table.append(create_local_df(spark, [("a", 1)], SCHEMA))
    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "_set_aside", lambda *_: None)
        table.consolidate()
    assert read_dataset(spark, str(tmp_path)).count() == 1
    table.append(create_local_df(spark, [("b", 2)], SCHEMA))
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_compaction_limits_batch_count_without_rewriting_large_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(spark.range(-500_000, 0).select(xxhash64("id").alias("id")), "large")
    for index in range(200):
        table.append(
            spark.range(100 * index, 100 * index + 100, numPartitions=1),
            f"small-{index}",
        )
        table.compact(20)
        assert len(list(tmp_path.glob("batch=*"))) <= 20
    assert table.read().distinct().count() == table.read().count() == 520_000
    assert table.batches()[0].name == "large" and table.has("small-0")
