"""Compare every job expressible in SQL with its DuckDB reference query on typical, edge-case and empty tables."""

import pytest

from tests.support import assert_equals_sql
from trafficlens.plans import (
    canonical,
    canonical_sql,
    families,
    families_sql,
    impact,
    impact_sql,
    inventory,
    inventory_sql,
    quality,
    quality_sql,
    rule_reviews,
    rule_reviews_sql,
    screening,
    screening_sql,
)

REFERENCE_SQL_BY_JOB = {
    inventory.extract_plan: inventory_sql.FETCH_PLAN,
    inventory.export_day_status: inventory_sql.DAY_STATES,
    inventory.dated_listing_plan: inventory_sql.DATED_SELECTION,
    inventory.keys_in_date_range: inventory_sql.KEYS_WITH_DATES,
    inventory.file_lineage: inventory_sql.LINEAGE,
    inventory.flat_name_collisions: inventory_sql.FLAT_NAME_COLLISIONS,
    inventory.manifest_summary: inventory_sql.EXPORT_TOTALS,
    inventory.load_run_summary: inventory_sql.RUN_SUMMARIES,
    inventory.load_batches_by_count: inventory_sql.BATCHES_BY_COUNT,
    canonical.merge_new_decisions: canonical_sql.MERGED,
    canonical.merge_deduplicated: canonical_sql.MERGED_DEDUPLICATED,
    canonical.upsert_rerun_corrections: canonical_sql.CORRECTED,
    canonical.replace_rerun_days: canonical_sql.PARTITIONS_AFTER_RERUN,
    canonical.load_by_event_day: canonical_sql.EVENT_DAY_SUMMARIES,
    quality.daily_counts: quality_sql.ROWS_PER_DAY,
    quality.experiment_coverage: quality_sql.ROWS_PER_EXPERIMENT,
    quality.validate_completeness: quality_sql.DAILY_VALIDATION,
    quality.finished_day_totals: quality_sql.COMPLETED_FOLDER_TOTALS,
    quality.unmerged_decisions_by_day: quality_sql.MERGE_BACKLOG,
    quality.missing_day_ranges: quality_sql.MISSING_DATE_RANGES,
    quality.reconcile_batches: quality_sql.BATCH_MISMATCHES,
    quality.duplicate_id_audit: quality_sql.DUPLICATE_IDS,
    quality.merge_conflict_audit: quality_sql.MERGE_CONFLICTS,
    quality.late_arrival_profile: quality_sql.LATENESS,
    quality.daily_volume_anomalies: quality_sql.VOLUME_ANOMALIES,
    quality.events_without_decision: quality_sql.EVENT_ATTRIBUTION,
    families.family_report_extended: families_sql.EXTENDED_FAMILY_IMPACT,
    families.family_exemplars: families_sql.TOP_AGENTS_PER_FAMILY,
    families.family_report_compact: families_sql.COMPACT_FAMILY_IMPACT,
    families.flat_bot_user_agents: families_sql.TOP_LIKELY_BOT_AGENTS,
    families.family_monthly_trend: families_sql.FAMILY_MONTHS,
    families.traffic_up_to_mid_june: families_sql.TRAFFIC_UP_TO_MID_JUNE,
    families.label_traffic_extended: families_sql.EXTENDED_LABELS,
    families.classify_custom_rules: families_sql.CUSTOM_LABELS,
    families.rebuild_agent_list: families_sql.FINAL_AGENT_LIST,
    rule_reviews.boundary_mode_audit: rule_reviews_sql.BOUNDARY_MODE_COMPARISON,
    rule_reviews.rule_set_disagreement: rule_reviews_sql.FAMILY_CROSSTAB,
    rule_reviews.rule_hit_audit: rule_reviews_sql.RULE_STATES,
    rule_reviews.rule_precision_review: rule_reviews_sql.RULE_PRECISION,
    rule_reviews.rule_change_impact: rule_reviews_sql.FAMILY_CHANGES,
    rule_reviews.edge_rule_gap_report: rule_reviews_sql.EDGE_COVERAGE_GAPS,
    impact.monthly_bot_share: impact_sql.BOT_SHARE_PER_MONTH,
    impact.experiment_bot_contamination: impact_sql.BOT_SHARE_PER_VARIATION,
    impact.conversion_without_bots: impact_sql.CONVERSION_RATES,
    impact.proxy_referer_hosts: impact_sql.PROXY_HOSTS,
    impact.visitor_session_profile: impact_sql.SESSIONS,
    impact.write_human_decisions: impact_sql.HUMAN_DECISIONS,
    screening.flag_requests: screening_sql.REQUEST_VERDICTS,
    screening.firewall_assets_scored: screening_sql.ASSETS_BLOCKED_BY_SCORE,
    screening.firewall_assets_headers: screening_sql.ASSETS_BLOCKED_BY_HEADERS,
    screening.firewall_collateral_report: screening_sql.BLOCKED_BUYERS,
    screening.family_verification_report: screening_sql.VERIFICATION_PER_FAMILY,
    screening.unlisted_bot_candidates: screening_sql.UNLISTED_BOTS,
    screening.score_threshold_sweep: screening_sql.FLAGS_PER_THRESHOLD,
}

SORTED_JOBS = {
    families.family_report_extended,
    families.family_report_compact,
    families.family_exemplars,
    families.flat_bot_user_agents,
    inventory.keys_in_date_range,
    quality.daily_counts,
    quality.experiment_coverage,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_equals_sql(
        job(spark, data_dir),
        data_dir,
        REFERENCE_SQL_BY_JOB[job],
        ordered=job in SORTED_JOBS,
    )
