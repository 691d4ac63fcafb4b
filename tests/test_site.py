"""Test that jobs resolve alternative table and timestamp column names and write the required reports."""

import json
from datetime import date, datetime, timedelta, timezone
from statistics import fmean

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tests.support import to_multiset, query_duckdb, values, write_tables
from trafficlens.functions.dates import DateWindow
from trafficlens.plans import discovery, families, impact, inventory
from trafficlens.sinks.tables import load_table
from trafficlens.sources.site import Site, read_table

LOG_TABLES = ("decision_log", "event_log")


@pytest.mark.parametrize(
    ("time", "time_column"),
    [
        ("ts AS timestamp", None),
        ("unix_micros(ts) AS event_timestamp", None),
        ("ts AS seen_at", "seen_at"),
    ],
)
def test_catalog_logs_with_alternative_time_column_produce_same_report(
    spark, awkward_dir, time, time_column
):
    tables = {name: f"site_test.{name}_{time.split()[-1]}" for name in LOG_TABLES}
    for name, table in tables.items():
        load_table(
            read_table(spark, awkward_dir, name).selectExpr("* EXCEPT (ts)", time),
            table,
        )
    report_df = families.family_report_extended(
        spark, Site(tables=tables, time_column=time_column)
    )
    assert to_multiset(report_df) == to_multiset(
        families.family_report_extended(spark, awkward_dir)
    )


@pytest.mark.parametrize("absent", ["ts", "user_agent"])
def test_missing_column_raises(spark, awkward_dir, tmp_path, absent):
    for name in LOG_TABLES:
        load_table(
            read_table(spark, awkward_dir, name).drop(absent),
            f"{tmp_path}/{name}.parquet",
        )
    with pytest.raises(AnalysisException, match=absent):
        families.family_report_extended(spark, str(tmp_path))


def test_partition_values_keep_their_declared_types(spark, awkward_dir, tmp_path):
    log_df = read_table(spark, awkward_dir, "decision_log").withColumn(
        "account_id", lit("007")
    )
    load_table(
        log_df,
        f"{tmp_path}/decision_log.parquet",
        partition_by=["account_id", "export_date"],
    )
    stored_df = read_table(spark, str(tmp_path), "decision_log")
    assert dict(stored_df.dtypes) == dict(log_df.dtypes) and set(
        values(stored_df, "account_id")
    ) == {"007"}


def test_today_defaults_to_current_date(spark, tmp_path):
    now = datetime.now(timezone.utc)
    data_dir = write_tables(
        tmp_path, event_log=[{"ts": now}, {"ts": now + timedelta(2)}]
    )
    assert (
        families.normalize_traffic(
            spark, data_dir, DateWindow(date(2025, 1, 1), date.max)
        ).count()
        == 1
    )


def run_with_report(job, spark, data_dir, report_dir):
    rows = job(spark, data_dir, report_output=f"{report_dir}/report.json").collect()
    return rows, json.loads((report_dir / "report.json").read_text())


def test_dry_run_reports_file_and_byte_counts(spark, site_dir, tmp_path):
    rows, report = run_with_report(inventory.extract_plan, spark, site_dir, tmp_path)
    assert (report["total_files"], report["total_bytes"]) == (
        len(rows),
        sum(row.size_bytes for row in rows),
    )
    assert (
        report["skipped"]
        == sum(row.planned == "skip" for row in rows)
        == len(rows) - report["fetched"]
    )


def test_publishing_reports_kept_and_removed_row_counts(spark, site_dir, tmp_path):
    rows, report = run_with_report(
        impact.write_human_decisions, spark, site_dir, tmp_path
    )
    ((total,),) = query_duckdb(site_dir, "SELECT count(*) FROM decision_log")
    assert report == {"kept": len(rows), "removed": total - len(rows)}


def test_classifier_reports_accuracy_and_auc(spark, site_dir, tmp_path):
    rows, report = run_with_report(
        discovery.learn_agent_classifier, spark, site_dir, tmp_path
    )
    is_correct = [
        (row.bot_probability >= 0.5) == row.is_bot
        for row in rows
        if row.is_bot is not None
    ]
    assert (report["verdicts"], report["accuracy"]) == (
        len(is_correct),
        pytest.approx(fmean(is_correct)),
    )
    assert report["area_under_roc"] >= 0.9


def test_score_model_reports_mean_absolute_error(spark, site_dir, tmp_path):
    rows, report = run_with_report(
        discovery.learn_missing_bot_scores, spark, site_dir, tmp_path
    )
    abs_errors = [
        abs(row.bot_score - row.predicted_score)
        for row in rows
        if row.bot_score is not None
    ]
    assert (report["scores"], report["mean_absolute_error"]) == (
        len(abs_errors),
        pytest.approx(fmean(abs_errors)),
    )
