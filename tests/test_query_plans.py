"""Test the physical plan properties that determine whether jobs scale."""

import re

import pytest
from pyspark.sql.functions import col, concat, explode, lit, sequence, sha2

from tests.support import parse_utc, frame
from trafficlens.operators.times import with_event_date
from trafficlens.plans import (
    canonical,
    families,
    impact,
    quality,
    rule_reviews,
    screening,
)
from trafficlens.sinks.canonical import upsert_rerun, open_canonical_table
from trafficlens.sinks.tables import load_table, read_dataset
from trafficlens.sources.site import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (families.normalize_traffic, 0),
        (families.flat_bot_user_agents, 2),
        (impact.monthly_bot_share, 2),
        (impact.visitor_session_profile, 2),
        (quality.late_arrival_profile, 2),
        (rule_reviews.boundary_mode_audit, 2),
        (rule_reviews.rule_set_disagreement, 2),
        (screening.flag_requests, 1),
        (screening.script_source_inventory, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_jobs_run_in_jvm_with_expected_shuffle_count(
    spark, site_dir, plan_of, job, shuffles
):
    plan = plan_of(job(spark, site_dir))
    assert count_plan_nodes(plan, "Exchange") == shuffles
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, site_dir, plan_of):
    plan = plan_of(families.flat_bot_user_agents(spark, site_dir))
    assert (
        plan.count(
            "ReadSchema: struct<ts:timestamp,visitor_id:string,user_agent:string>"
        )
        == 2
    )
    assert (
        len(
            re.findall(r"PushedFilters: .*GreaterThanOrEqual\(ts,.*LessThan\(ts,", plan)
        )
        == 2
    )
    assert count_plan_nodes(plan, "TakeOrderedAndProject") == 1


def test_rules_run_once_per_row_and_group_limit_precedes_shuffle(
    spark, site_dir, plan_of
):
    plan = plan_of(families.family_exemplars(spark, site_dir))
    assert plan.count("yandex(bot)?") == 1
    assert plan.count("lower(coalesce(referer") == 2
    assert re.search(r"row_number\(\), 50, Partial", plan)


def test_event_date_filter_prunes_partitions(spark, awkward_dir, tmp_path, plan_of):
    table_path = str(tmp_path / "table")
    canonical.load_by_event_day(spark, awkward_dir, table_path)
    single_day_df = read_dataset(spark, table_path).where(
        col("event_date") == "2025-03-09"
    )
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ = 2025-03-09", plan_of(single_day_df)
    )


def test_report_prunes_partitions_outside_date_window(
    spark, awkward_dir, tmp_path, plan_of
):
    for name in ("decision_log", "event_log"):
        dated_df = with_event_date(read_table(spark, awkward_dir, name), "ts")
        load_table(dated_df, f"{tmp_path}/{name}.parquet", partition_by=["event_date"])
    report_df = families.flat_bot_user_agents(spark, str(tmp_path))
    assert (
        len(
            re.findall(
                r"PartitionFilters: .*>= 2024-10-30.*<= 2025-10-29", plan_of(report_df)
            )
        )
        == 2
    )
    assert (
        report_df.collect()
        == families.flat_bot_user_agents(spark, awkward_dir).collect()
    )


def test_custom_rules_use_one_arrow_eval_and_no_shuffle(spark, site_dir, plan_of):
    plan = plan_of(families.classify_custom_rules(spark, site_dir))
    assert [
        count_plan_nodes(plan, name)
        for name in ("Exchange", "ArrowEvalPython", "BatchEvalPython")
    ] == [0, 1, 0]


def test_labelling_scans_each_log_once_at_any_size(
    spark, site_dir, tmp_path, plan_of, as_if_large
):
    for name in ("decision_log", "event_log"):
        replicated_df = read_table(spark, site_dir, name).withColumn(
            "copy", explode(sequence(lit(1), lit(20)))
        )
        user_agent = concat("user_agent", sha2(concat("event_uuid", "copy"), 256))
        replicated_df.withColumn("user_agent", user_agent).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    for data_dir in (site_dir, str(tmp_path)):
        assert (
            count_plan_nodes(
                plan_of(families.family_exemplars(spark, data_dir)), "Scan parquet"
            )
            == 2
        )


def test_upserted_table_prunes_partitions_despite_hot_key(
    spark, tmp_path, plan_of, as_if_large
):
    decisions_df = frame(
        spark,
        "decision_log",
        [{"ts": parse_utc(day)} for day in ("2025-01-01", "2025-01-02")],
    )
    null_ids_df = decisions_df.withColumn(
        "batch_id", explode(sequence(lit(1), lit(50_000).cast("long")))
    )
    table = open_canonical_table(spark, str(tmp_path), with_event_date(null_ids_df))
    rerun_row = {
        "event_uuid": "a",
        "ts": parse_utc("2025-01-02"),
        "export_kind": "decisions-rerun",
    }
    upsert_rerun(table, frame(spark, "decision_log", [rerun_row]))
    single_day_df = read_dataset(spark, str(tmp_path)).where(
        col("event_date") == "2025-01-02"
    )
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ = 2025-01-02", plan_of(single_day_df)
    )
    assert single_day_df.count() == 50_001
