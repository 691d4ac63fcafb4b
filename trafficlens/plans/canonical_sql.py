"""DuckDB reference queries for the expected results of the merge and load jobs."""

from trafficlens.plans.shared_sql import CANONICAL_DECISIONS, DECISIONS

_COLUMNS = "event_uuid, ts, received_at, visitor_id, experiment_key, variation_key"
_TIE_BREAKERS = "ts NULLS LAST, visitor_id NULLS LAST, experiment_key NULLS LAST, variation_key NULLS LAST"

MERGED = f"""
    SELECT {_COLUMNS}, export_kind FROM {CANONICAL_DECISIONS}
    UNION ALL
    SELECT {_COLUMNS}, export_kind FROM {DECISIONS} ANTI JOIN decision_canon USING (event_uuid)"""

MERGED_DEDUPLICATED = f"""
    SELECT {_COLUMNS} FROM {CANONICAL_DECISIONS}
    UNION ALL
    SELECT {_COLUMNS} FROM {DECISIONS} ANTI JOIN decision_canon USING (event_uuid)
    QUALIFY event_uuid IS NULL
         OR row_number() OVER (PARTITION BY event_uuid ORDER BY received_at, {_TIE_BREAKERS}) = 1"""

CORRECTED = f"""
    WITH corrections AS (
        SELECT DISTINCT ON (event_uuid) {_COLUMNS}, export_kind FROM {DECISIONS}
        WHERE export_kind = 'decisions-rerun' AND event_uuid IS NOT NULL
        ORDER BY received_at DESC, {_TIE_BREAKERS})
    SELECT {_COLUMNS}, export_kind FROM {CANONICAL_DECISIONS} ANTI JOIN corrections USING (event_uuid)
    UNION ALL FROM corrections"""

PARTITIONS_AFTER_RERUN = """
    SELECT DISTINCT ON (account_id, export_date) account_id, export_date, export_kind,
           count(*) AS row_count, count(DISTINCT event_uuid) AS uuid_count
    FROM decision_log GROUP BY 1, 2, 3 ORDER BY export_kind = 'decisions-rerun' DESC"""

EVENT_DAY_SUMMARIES = f"""
    SELECT ts::DATE AS event_date, count(*) AS row_count,
           count(DISTINCT experiment_key) AS experiments, min(ts) AS first_ts, max(ts) AS last_ts
    FROM {DECISIONS} GROUP BY 1"""
