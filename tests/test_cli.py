"""Test each runbook step through the CLI."""

import json
from datetime import date

import pytest

from tests.support import (
    create_arrow_table,
    parse_utc,
    to_multiset,
    write_text_file,
    values,
    write_parquet_file,
    write_tables,
)
from trafficlens.cli import build_parser, discover_jobs, main
from trafficlens.plans.families import family_exemplars, family_report_extended

PARTITION_PREFIX = "v1/account_id=1/type=decisions/date=2025-01-01"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temporary directory containing a one-day export."""
    records = [
        {"event_uuid": event_id, "ts": parse_utc("2025-01-01")}
        for event_id in ("a", "a", "b")
    ]
    write_parquet_file(
        tmp_path / f"export/{PARTITION_PREFIX}/part.parquet",
        create_arrow_table("decision_log", records),
    )
    write_parquet_file(
        tmp_path / "control/part.parquet", create_arrow_table("control_counts", [])
    )
    write_text_file(tmp_path / f"export/{PARTITION_PREFIX}/_SUCCESS")
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_extract_stage_and_merge(spark, run, tmp_path, capsys):
    assert run("extract @export @landing --account 1") == 0
    assert "fetched=1" in capsys.readouterr().out
    assert run("stage @landing @staging @raw --ingest-date 2025-01-02") == 0
    assert run("merge @raw @canonical --dedupe") == 0
    assert values(spark.read.parquet(f"{tmp_path}/canonical"), "event_uuid") == {
        "a": 1,
        "b": 1,
    }


def test_load_compact_and_backfill_commands_preserve_row_count(spark, run, tmp_path):
    assert (
        run("extract-dated @export @landing --start 2025-01-01 --end 2025-01-01") == 0
    )
    assert run("load @landing @by-day --event-time ts --partition-by event_date") == 0
    assert run("compact @by-day @compacted --day-column event_date") == 0
    assert run("load-new @landing @once @ledger") == 0
    assert run("backfill @export @work @canonical @control --account 1") == 0
    for table in ("compacted", "once", "canonical"):
        assert spark.read.parquet(f"{tmp_path}/{table}").count() == 3


def test_error_exit_codes(run, tmp_path):
    assert (
        run("extract @export @landing --account 1 --start 2025-02-01 --end 2025-01-01")
        == 1
    )
    write_text_file(
        tmp_path / f"landing/{PARTITION_PREFIX}", "a file where a folder is needed"
    )
    assert run("extract @export @landing --account 1") == 2


def test_job_accepts_parameters_as_cli_options(spark, run, awkward_dir, tmp_path):
    assert (
        run(f"run family_review_sample {awkward_dir} --per-family 1 --output @sample")
        == 0
    )
    assert set(
        values(spark.read.parquet(f"{tmp_path}/sample"), "bot_family").values()
    ) == {1}


def test_require_coverage_fails_validation_on_missing_day(spark, run, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables", decision_canon=[{"ts": parse_utc("2025-01-01")}]
    )
    base_command = (
        f"run validate_completeness {tables_dir} --require-coverage --start 2025-01-01"
    )
    assert run(f"{base_command} --end 2025-01-01") == 0
    assert run(f"{base_command} --end 2025-01-02 --output @report") == 1
    assert values(spark.read.parquet(f"{tmp_path}/report"), "verdict") == {
        "uncontrolled": 1,
        "empty": 1,
    }


def test_single_run_writes_family_report_and_exemplars(
    spark, run, awkward_dir, tmp_path
):
    assert (
        run(
            f"run family_report_extended {awkward_dir} --output @report --exemplars-output @agents"
        )
        == 0
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/report")) == to_multiset(
        family_report_extended(spark, awkward_dir)
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/agents")) == to_multiset(
        family_exemplars(spark, awkward_dir)
    )


def test_schemas_command_prints_columns(run, capsys):
    assert run("schemas @export") == 0
    assert "visitor_attrs" in capsys.readouterr().out


def test_sql_on_labelled_traffic_matches_family_report(spark, awkward_dir, tmp_path):
    query = """
        SELECT bot_family, count(*) AS rows_flagged FROM extended_traffic
        WHERE bot_family IS NOT NULL AND ua <> '' GROUP BY bot_family"""
    assert main(["sql", awkward_dir, query, "--output", f"{tmp_path}/counts"]) == 0
    report_df = family_report_extended(spark, awkward_dir).select(
        "bot_family", "rows_flagged"
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/counts")) == to_multiset(
        report_df
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())
    assert (
        "family_report_extended" in discover_jobs()
        and "extended_bots" not in discover_jobs()
    )


def test_json_is_loaded_merged_and_counted_by_day(spark, run, tmp_path):
    lines = [
        json.dumps({"event_uuid": f"id-{day}", "event_timestamp": day * 86_400_000_000})
        for day in (1, 1, 2)
    ]
    write_text_file(tmp_path / "feed/a.jsonl", "\n".join(lines))
    paths = [f"{tmp_path}/{name}" for name in ("feed", "raw", "quarantine")]
    assert (
        main(
            [
                "load-json",
                *paths,
                "--schema",
                "event_uuid string, event_timestamp bigint",
            ]
        )
        == 0
    )
    assert run("merge @raw @canonical --dedupe") == 0
    assert (
        run("run daily_counts @ --table decision_canon=@canonical --output @counts")
        == 0
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/counts")) == to_multiset(
        [(date(1970, 1, 2), 1), (date(1970, 1, 3), 1)]
    )
