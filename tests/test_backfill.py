"""Test that the backfill is idempotent and can resume after an interruption."""

from datetime import date

import pytest

from tests.support import (
    create_arrow_table,
    parse_utc,
    to_multiset,
    frame,
    write_text_file,
    values,
    write_parquet_file,
)
from trafficlens.functions.dates import DateWindow
from trafficlens.functions.keys import EXPORT_PARTITION_COLUMNS, Export
from trafficlens.plans.backfill import Backfill
from trafficlens.sinks.canonical import open_canonical_table

EXPORT = Export("1", "decisions")
DAYS = [date(2025, 1, 1), date(2025, 1, 2), date(2025, 1, 3)]


def deliver(tmp_path, day, event_ids, finished=True):
    partition_dir = tmp_path / f"export/{EXPORT.prefix}date={day}"
    records = [
        {"event_uuid": event_id, "ts": parse_utc(f"{day} 23:30"), "experiment_key": "x"}
        for event_id in event_ids
    ]
    write_parquet_file(
        partition_dir / "part.parquet",
        create_arrow_table("decision_log", records).drop_columns(
            list(EXPORT_PARTITION_COLUMNS)
        ),
    )
    if finished:
        write_text_file(partition_dir / "_SUCCESS")


def start(spark, tmp_path):
    paths = (str(tmp_path / name) for name in ("export", "work", "canonical"))
    return Backfill(spark, *paths, EXPORT, DateWindow(DAYS[0], DAYS[-1]), batch_files=1)


@pytest.mark.parametrize("stages_before_stop", [1, 2, 3])
def test_restart_between_stages_produces_same_result(
    spark, tmp_path, stages_before_stop
):
    deliver(tmp_path, DAYS[0], ["known", "twice", None])
    deliver(tmp_path, DAYS[1], ["twice"])
    deliver(tmp_path, DAYS[2], ["unfinished"], finished=False)
    existing_df = frame(
        spark, "decision_log", [{"event_uuid": "known", "ts": parse_utc("2025-01-01")}]
    )
    open_canonical_table(spark, str(tmp_path / "canonical"), existing_df)
    interrupted = start(spark, tmp_path)
    extracted = interrupted.extract()
    for stage in [lambda: interrupted.stage(extracted), interrupted.merge][
        : stages_before_stop - 1
    ]:
        stage()

    restarted = start(spark, tmp_path)
    reports = restarted.run(
        frame(
            spark, "control_counts", [{"event_date": DAYS[0], "expected_rows": 2}] * 2
        )
    )

    assert values(restarted.canonical.read(), "event_uuid") == {
        "known": 1,
        "twice": 2,
        None: 1,
    }
    assert to_multiset(reports.daily_counts) == to_multiset(
        [
            (DAYS[0], 3, 2, 3, 4, -1),
            (DAYS[1], 1, 1, 1, None, None),
            (DAYS[2], 0, 0, 0, None, None),
        ]
    )
    assert to_multiset(reports.experiment_coverage) == to_multiset(
        [("x", 3), (None, 1)]
    )
    assert to_multiset(reports.uncovered_days) == to_multiset([(DAYS[2],)])


def test_reruns_load_newly_completed_partitions(spark, tmp_path):
    control_df = frame(spark, "control_counts", [])
    deliver(tmp_path, DAYS[0], ["a", None], finished=False)
    assert start(spark, tmp_path).run(control_df).uncovered_days.count() == 3
    deliver(tmp_path, DAYS[0], ["a", None])
    assert start(spark, tmp_path).run(control_df).uncovered_days.count() == 2
    deliver(tmp_path, DAYS[1], ["a", "b"])
    assert start(spark, tmp_path).run(control_df).uncovered_days.count() == 1
    canonical_df = (
        start(spark, tmp_path).canonical.read().select("event_uuid", "export_date")
    )
    assert to_multiset(canonical_df) == to_multiset(
        [("a", DAYS[0]), (None, DAYS[0]), ("b", DAYS[1])]
    )


def test_supports_schema_evolution_and_consolidation_between_runs(spark, tmp_path):
    control_df = frame(spark, "control_counts", [])
    deliver(tmp_path, DAYS[0], ["a", None])
    start(spark, tmp_path).run(control_df)
    start(spark, tmp_path).canonical.consolidate()
    deliver(tmp_path, DAYS[1], ["b"])
    evolved_data = {
        "event_uuid": ["c"],
        "timestamp": [parse_utc("2025-01-02")],
        "note": ["new"],
    }
    write_parquet_file(
        tmp_path / f"export/{EXPORT.prefix}date={DAYS[1]}/_more.parquet", evolved_data
    )
    reports = start(spark, tmp_path).run(control_df)
    assert values(start(spark, tmp_path).canonical.read(), "note") == {
        None: 3,
        "new": 1,
    }
    assert values(reports.daily_counts, "inserted_rows") == {2: 2, 0: 1}
