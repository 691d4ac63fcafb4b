"""Reference DuckDB SQL for the bot classification jobs and bot family reports."""

from trafficlens.plans.shared_sql import (
    CALENDAR,
    COMPACT_BOTS,
    END,
    EXTENDED_BOTS,
    EXTENDED_FAMILY,
    IS_LIKELY_BOT,
    TRAFFIC,
)


def _per_source_aggs_sql(agg_expr: str, prefix: str) -> str:
    return ", ".join(
        f"{agg_expr} FILTER (source = '{source}') AS {prefix}_{source}"
        for source in ("decisions", "events")
    )


def _family_impact_sql(bots_sql: str) -> str:
    return f"""
    SELECT bot_family,
           count(DISTINCT visitor_month) AS visitor_months_impacted,
           count(DISTINCT visitor_id) AS distinct_visitors_bw,
           count(*) AS rows_flagged,
           {_per_source_aggs_sql("count(*)", "rows")},
           {_per_source_aggs_sql("count(DISTINCT visitor_month)", "vm")},
           {_per_source_aggs_sql("count(DISTINCT visitor_id)", "visitors")},
           min(ts) AS first_seen, max(ts) AS last_seen,
           array_to_string(list_sort(list(DISTINCT ua))[1:3], ' | ') AS sample_uas
    FROM {bots_sql} GROUP BY 1 ORDER BY 2 DESC, 1"""


EXTENDED_FAMILY_IMPACT = _family_impact_sql(EXTENDED_BOTS)

COMPACT_FAMILY_IMPACT = _family_impact_sql(COMPACT_BOTS)

TOP_AGENTS_PER_FAMILY = f"""
    SELECT * EXCLUDE (place) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY bot_family ORDER BY -visitor_months, -hits, user_agent) AS place
        FROM (SELECT bot_family, ua AS user_agent, count(*) AS hits,
                     count(DISTINCT visitor_month) AS visitor_months
              FROM {EXTENDED_BOTS} GROUP BY ALL))
    WHERE place <= 50 ORDER BY bot_family, place"""

TOP_LIKELY_BOT_AGENTS = f"""
    SELECT ua AS user_agent, count(*) AS hits, count(DISTINCT visitor_month) AS visitor_months,
           min(ts) AS first_seen, max(ts) AS last_seen
    FROM {TRAFFIC} WHERE {IS_LIKELY_BOT}
    GROUP BY 1 ORDER BY 3 DESC, 2 DESC, 1 LIMIT 2000"""

FAMILY_MONTHS = f"""
    WITH bots AS (
        SELECT *, min(month_start) OVER (PARTITION BY bot_family, visitor_id) AS first_month
        FROM {COMPACT_BOTS}),
    months AS (SELECT list(DISTINCT date_trunc('month', event_date)::DATE) FROM {CALENDAR}),
    grid AS (
        SELECT bot_family, unnest((FROM months)) AS month_start
        FROM (SELECT DISTINCT bot_family FROM bots))
    SELECT *, visitors - lag(visitors) OVER (PARTITION BY bot_family ORDER BY month_start)
              AS visitor_change
    FROM (SELECT bot_family, month_start, count(ts) AS rows_flagged,
                 count(DISTINCT visitor_id) AS visitors,
                 count(DISTINCT visitor_id) FILTER (month_start = first_month) AS new_visitors
          FROM grid LEFT JOIN bots USING (bot_family, month_start) GROUP BY 1, 2)"""

TRAFFIC_UP_TO_MID_JUNE = f"""
    SELECT source, visitor_id, ts, month_start, ua, ref, visitor_month
    FROM {TRAFFIC} WHERE ts::DATE <= DATE '2025-06-15'"""

EXTENDED_LABELS = f"""
    SELECT source, event_uuid, visitor_id, ts, {EXTENDED_FAMILY} AS bot_family FROM {TRAFFIC}"""

# Add a ``matching`` column listing the site rules that match each traffic row, in rule order.
TRAFFIC_WITH_MATCHING_RULES = f"""(
    WITH hits AS (FROM {TRAFFIC}),
    headers AS (
        SELECT 'user_agent' AS field, ua AS text FROM hits UNION SELECT 'referer', ref FROM hits),
    matched AS (
        SELECT field, text, list(struct_pack(rule_id, bot_family, added_on)) AS rules
        FROM headers JOIN bot_rules ON field = rule_field AND regexp_matches(text, rule_pattern)
        GROUP BY 1, 2)
    SELECT hits.*, list_sort(list_concat(by_agent.rules, by_referer.rules)) AS matching
    FROM hits
    LEFT JOIN matched AS by_agent ON by_agent.field = 'user_agent' AND by_agent.text = ua
    LEFT JOIN matched AS by_referer ON by_referer.field = 'referer' AND by_referer.text = ref)"""

CUSTOM_LABELS = f"""
    SELECT source, event_uuid, ts, matching[1].rule_id AS rule_id,
           matching[1].bot_family AS bot_family
    FROM {TRAFFIC_WITH_MATCHING_RULES}"""

FINAL_AGENT_LIST = f"""
    WITH paced AS (
        SELECT ua, ts, date_diff('month', lag(ts) OVER (PARTITION BY ua ORDER BY ts), ts) AS pause
        FROM {TRAFFIC} WHERE {IS_LIKELY_BOT}),
    spells AS (SELECT *, max(if(pause <= 3, NULL, ts)) OVER (PARTITION BY ua) AS added FROM paced)
    SELECT ua AS user_agent, count(*) AS hits, min(ts) AS first_seen, max(ts) AS last_seen
    FROM spells WHERE ts >= added GROUP BY 1 HAVING date_diff('month', max(ts), {END}) <= 2"""
