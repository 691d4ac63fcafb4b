"""Reference DuckDB SQL for the rule review jobs."""

from trafficlens.plans.families_sql import TRAFFIC_WITH_MATCHING_RULES
from trafficlens.plans.shared_sql import (
    COMPACT_FAMILY,
    EXTENDED_BOTS,
    EXTENDED_FAMILY,
    IS_HEADER_BOT,
    TRAFFIC,
)

_WITH_BACKSPACES = EXTENDED_FAMILY.replace(r"\b", r"\x08")
_WITHOUT_BOUNDARIES = EXTENDED_FAMILY.replace(r"\b", "")

BOUNDARY_MODE_COMPARISON = f"""
    SELECT boundary, bot_family, count(*) AS rows_flagged,
           count(DISTINCT visitor_month) AS visitor_months
    FROM (SELECT visitor_month, unnest(['word', 'literal', 'none']) AS boundary,
                 unnest([{EXTENDED_FAMILY}, {_WITH_BACKSPACES}, {_WITHOUT_BOUNDARIES}]) AS bot_family
          FROM {TRAFFIC} WHERE ua <> '')
    WHERE bot_family IS NOT NULL GROUP BY ALL"""

FAMILY_CROSSTAB = f"""
    SELECT {EXTENDED_FAMILY} AS extended_family, {COMPACT_FAMILY} AS compact_family,
           count(*) AS row_count, count(DISTINCT ua) AS agents
    FROM {TRAFFIC} GROUP BY 1, 2"""

RULE_STATES = f"""
    WITH hits AS (
        SELECT ts, matching[1].rule_id AS winner, unnest(matching).rule_id AS rule_id
        FROM {TRAFFIC_WITH_MATCHING_RULES})
    SELECT rule_id, bot_family, count(ts) AS matched_rows,
           count(*) FILTER (winner = rule_id) AS won_rows, max(ts) AS last_match,
           CASE WHEN matched_rows = 0 THEN 'dead' WHEN won_rows = 0 THEN 'shadowed'
                WHEN last_match < TIMESTAMP '2025-08-01' THEN 'stale' ELSE 'active' END AS rule_state
    FROM bot_rules LEFT JOIN hits USING (rule_id) GROUP BY 1, 2"""

RULE_PRECISION = """
    WITH agents AS (
        SELECT lower(user_agent) AS ua, last(is_bot ORDER BY reviewed_at, review_id) AS is_bot
        FROM agent_reviews WHERE is_bot IS NOT NULL GROUP BY 1)
    SELECT rule_id, count(*) FILTER (is_bot) AS true_positives,
           count(*) FILTER (NOT is_bot) AS false_positives,
           true_positives / nullif(count(is_bot), 0) AS rule_precision,
           true_positives / (SELECT nullif(count(*), 0) FROM agents WHERE is_bot) AS rule_recall
    FROM bot_rules LEFT JOIN agents ON regexp_matches(ua, rule_pattern)
    WHERE rule_field = 'user_agent' GROUP BY 1"""

FAMILY_CHANGES = f"""
    SELECT list_filter(matching, lambda r: r.added_on < DATE '2025-07-01')[1].bot_family
               AS old_family,
           matching[1].bot_family AS new_family,
           count(*) AS row_count, count(DISTINCT visitor_month) AS visitor_months
    FROM {TRAFFIC_WITH_MATCHING_RULES}
    GROUP BY 1, 2 HAVING old_family IS DISTINCT FROM new_family"""

EDGE_COVERAGE_GAPS = f"""
    SELECT bot_family, count(*) AS rows_flagged, count(*) FILTER ({IS_HEADER_BOT}) AS rows_screened,
           count(DISTINCT visitor_month) AS visitor_months,
           count(DISTINCT visitor_month) FILTER (NOT {IS_HEADER_BOT}) AS visitor_months_left
    FROM {EXTENDED_BOTS} GROUP BY 1"""
