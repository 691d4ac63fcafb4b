"""Reference DuckDB SQL for the data quality jobs."""

from trafficlens.plans.shared_sql import (
    COMBINED_LOGS,
    CALENDAR,
    CANONICAL_DECISIONS,
    DECISIONS,
    EVENTS,
    EXPECTED_ROWS_BY_DAY,
    IN_YEAR,
    HAS_SUCCESS_MARKER,
    START,
    TRAFFIC,
)

ROWS_PER_DAY = f"""
    SELECT ts::DATE AS event_date, count(*) AS row_count
    FROM {CANONICAL_DECISIONS} GROUP BY ALL ORDER BY event_date NULLS FIRST"""

ROWS_PER_EXPERIMENT = """
    SELECT experiment_key, count(*) AS row_count
    FROM decision_canon GROUP BY ALL ORDER BY row_count DESC, experiment_key NULLS FIRST"""

DAILY_VALIDATION = f"""
    SELECT *, actual_rows - expected_rows AS difference,
           CASE WHEN actual_rows = 0 THEN 'empty' WHEN expected_rows IS NULL THEN 'uncontrolled'
                ELSE ['short', 'match', 'over'][sign(difference) + 2] END AS verdict
    FROM (SELECT event_date, count(ts) AS actual_rows, count(DISTINCT experiment_key) AS experiments
          FROM {CALENDAR} LEFT JOIN {CANONICAL_DECISIONS} ON ts::DATE = event_date GROUP BY 1)
    LEFT JOIN {EXPECTED_ROWS_BY_DAY} USING (event_date)"""

COMPLETED_FOLDER_TOTALS = f"""
    SELECT account_id, export_kind, export_date, count(*) AS row_count,
           count(DISTINCT event_uuid) AS uuid_count
    FROM decision_log WHERE {HAS_SUCCESS_MARKER} GROUP BY ALL"""

MERGE_BACKLOG = f"""
    SELECT ts::DATE AS event_date, count(*) AS staged_rows,
           count(DISTINCT event_uuid) AS unmerged_ids
    FROM {DECISIONS} ANTI JOIN decision_canon USING (event_uuid)
    WHERE event_uuid IS NOT NULL AND ts::DATE BETWEEN (SELECT min(event_date) FROM control_counts)
                                                  AND (SELECT max(event_date) FROM control_counts)
    GROUP BY 1"""

MISSING_DATE_RANGES = f"""
    WITH present AS (
        SELECT 'decision_log' AS table_name, ts::DATE AS event_date, 1 AS filled FROM {DECISIONS}
        UNION SELECT 'decision_canon', ts::DATE, 1 FROM {CANONICAL_DECISIONS}),
    days AS (
        SELECT *, count(filled) OVER (PARTITION BY table_name ORDER BY event_date) AS filled_so_far
        FROM (SELECT unnest(['decision_log', 'decision_canon']) AS table_name, * FROM {CALENDAR})
        LEFT JOIN present USING (table_name, event_date))
    SELECT table_name, min(event_date) AS gap_start, max(event_date) AS gap_end,
           count(*)::INT AS day_count
    FROM days WHERE filled IS NULL GROUP BY table_name, filled_so_far"""

BATCH_MISMATCHES = """
    WITH lines AS (
        SELECT batch_id, 1 AS delivered, NULL AS expected
        FROM (SELECT DISTINCT batch_id, event_uuid FROM decision_log WHERE event_uuid IS NOT NULL)
        UNION ALL SELECT batch_id, 1, NULL FROM decision_log WHERE event_uuid IS NULL
        UNION ALL SELECT batch_id, 0, expected_rows FROM control_counts)
    SELECT batch_id, sum(delivered)::BIGINT AS delivered_rows, sum(expected)::BIGINT AS expected_rows,
           CASE WHEN expected_rows IS NULL THEN 'uncontrolled' WHEN delivered_rows = 0 THEN 'lost'
                WHEN delivered_rows < expected_rows THEN 'short' ELSE 'over' END AS verdict
    FROM lines WHERE batch_id IS NOT NULL
    GROUP BY 1 HAVING expected_rows IS DISTINCT FROM delivered_rows"""

DUPLICATE_IDS = f"""
    SELECT event_uuid, count(*) AS copies, count(DISTINCT received_at) AS deliveries,
           count(DISTINCT (ts, visitor_id, experiment_key, variation_key)) AS variants,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM {DECISIONS} WHERE event_uuid IS NOT NULL GROUP BY 1 HAVING copies > 1"""

MERGE_CONFLICTS = f"""
    SELECT event_uuid, ts, visitor_id, experiment_key, variation_key, count(*) AS copies
    FROM {DECISIONS} AS s
    WHERE event_uuid IN (SELECT event_uuid FROM decision_canon) AND NOT EXISTS (
        FROM {CANONICAL_DECISIONS} AS c
        WHERE c.event_uuid = s.event_uuid AND c.ts IS NOT DISTINCT FROM s.ts
          AND c.visitor_id IS NOT DISTINCT FROM s.visitor_id
          AND c.experiment_key IS NOT DISTINCT FROM s.experiment_key
          AND c.variation_key IS NOT DISTINCT FROM s.variation_key)
    GROUP BY ALL"""

LATENESS = f"""
    WITH lags AS (
        SELECT source, (export_date - ts::DATE)::INT AS days_late FROM {COMBINED_LOGS})
    SELECT source, days_late, count(*) AS row_count,
           if(days_late IS NULL, NULL, max(share)) AS cumulative_share
    FROM (SELECT *, cume_dist() OVER (PARTITION BY source, days_late IS NULL ORDER BY days_late)
                    AS share FROM lags)
    GROUP BY 1, 2"""

VOLUME_ANOMALIES = f"""
    WITH counts AS (
        SELECT days.source, event_date, count(ts) AS row_count
        FROM (SELECT unnest(['decisions', 'events']) AS source, * FROM {CALENDAR}) AS days
        LEFT JOIN {TRAFFIC} AS hits ON hits.source = days.source AND ts::DATE = event_date
        GROUP BY 1, 2)
    SELECT *, CASE WHEN row_count > 2 * baseline THEN 'spike'
                   WHEN 2 * row_count < baseline THEN 'drop' ELSE 'normal' END AS verdict
    FROM (SELECT *, median(row_count::DOUBLE) OVER (
              PARTITION BY source ORDER BY event_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
              AS baseline FROM counts)
    WHERE event_date >= {START} + 14"""

EVENT_ATTRIBUTION = f"""
    SELECT ts::DATE AS event_date, count(*) AS event_rows,
           count(*) FILTER (kind = 'anonymous') AS anonymous_rows,
           count(*) FILTER (kind = 'unknown') AS unknown_rows,
           count(*) FILTER (kind = 'early') AS early_rows,
           count(*) FILTER (kind = 'matched') AS matched_rows
    FROM (SELECT ts, CASE WHEN coalesce(visitor_id, '') = '' THEN 'anonymous'
                          WHEN since IS NULL THEN 'unknown'
                          WHEN since > ts THEN 'early' ELSE 'matched' END AS kind
          FROM (SELECT *, (SELECT min(d.ts) FROM {DECISIONS} AS d
                           WHERE d.visitor_id = e.visitor_id) AS since
                FROM {EVENTS} AS e WHERE {IN_YEAR}))
    GROUP BY 1"""
