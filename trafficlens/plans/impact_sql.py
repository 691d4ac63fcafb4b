"""Reference DuckDB SQL for the bot impact jobs."""

from trafficlens.plans.shared_sql import (
    COMBINED_LOGS,
    DECISIONS,
    EXTENDED_FAMILY,
    IS_LIKELY_BOT,
    PROXY_PATTERNS,
    IS_PROXY_REFERER,
    TRAFFIC,
    matches,
)

BOT_SHARE_PER_MONTH = f"""
    SELECT month_start, count(*) AS row_count, count(*) FILTER (is_bot) AS bot_rows,
           count(DISTINCT visitor_id) AS visitors,
           count(DISTINCT visitor_id) FILTER (is_bot) AS bot_visitors,
           visitors - count(DISTINCT visitor_id) FILTER (NOT is_bot) AS bot_only_visitors,
           bot_visitors / nullif(visitors, 0) AS bot_share
    FROM (SELECT *, ua <> '' AND {EXTENDED_FAMILY} IS NOT NULL AS is_bot FROM {TRAFFIC})
    GROUP BY 1"""

BOT_SHARE_PER_VARIATION = f"""
    SELECT experiment_key, variation_key, count(*) AS row_count,
           count(*) FILTER ({IS_LIKELY_BOT}) AS bot_rows, count(DISTINCT visitor_id) AS visitors,
           count(DISTINCT visitor_id) FILTER ({IS_LIKELY_BOT}) AS bot_visitors,
           bot_visitors / nullif(visitors, 0) AS bot_share
    FROM {TRAFFIC} WHERE source = 'decisions' GROUP BY 1, 2"""

CONVERSION_RATES = f"""
    WITH hits AS (FROM {TRAFFIC} WHERE visitor_id <> ''),
    members AS (
        SELECT DISTINCT ON (visitor_id, experiment_key) visitor_id, experiment_key, variation_key, ts
        FROM hits WHERE experiment_key IS NOT NULL AND variation_key IS NOT NULL
        ORDER BY ts, variation_key),
    judged AS (
        SELECT *,
               EXISTS (FROM hits WHERE visitor_id = m.visitor_id AND event_name = 'purchase'
                       AND ts >= m.ts) AS converts,
               visitor_id NOT IN (SELECT visitor_id FROM hits WHERE {IS_LIKELY_BOT}) AS is_human
        FROM members AS m)
    SELECT experiment_key, variation_key, count(*) AS visitors,
           count(*) FILTER (converts) AS converters, count(*) FILTER (is_human) AS human_visitors,
           count(*) FILTER (is_human AND converts) AS human_converters,
           converters / visitors AS rate, human_converters / nullif(human_visitors, 0) AS human_rate
    FROM judged GROUP BY 1, 2"""

PROXY_HOSTS = f"""
    SELECT referer_host, {matches("referer_host", *PROXY_PATTERNS)} IS TRUE AS host_matches,
           count(*) AS hits, count(DISTINCT visitor_month) AS visitor_months
    FROM (SELECT *, if(regexp_matches(ref, '^[a-z]+://'),
                       regexp_extract(ref, '^[a-z]+://([^/?#:]*)', 1), NULL) AS referer_host
          FROM {TRAFFIC} WHERE {IS_PROXY_REFERER})
    GROUP BY 1"""

SESSIONS = f"""
    WITH hits AS (FROM {TRAFFIC} WHERE visitor_id <> ''),
    openings AS (
        SELECT visitor_id, ts AS session_start FROM (SELECT DISTINCT visitor_id, ts FROM hits)
        QUALIFY coalesce(
            ts > lag(ts) OVER (PARTITION BY visitor_id ORDER BY ts) + INTERVAL 30 MINUTE, true))
    SELECT hits.visitor_id, session_start, max(ts) AS session_end, count(*) AS hits,
           count(DISTINCT ua) AS agents, count(*) FILTER ({IS_LIKELY_BOT}) AS bot_hits
    FROM hits ASOF JOIN openings ON hits.visitor_id = openings.visitor_id AND ts >= session_start
    GROUP BY 1, 2"""

HUMAN_DECISIONS = f"""
    SELECT event_uuid, ts, visitor_id, experiment_key, variation_key
    FROM {DECISIONS}
    ANTI JOIN (SELECT visitor_id FROM {COMBINED_LOGS} WHERE {IS_LIKELY_BOT} AND visitor_id <> '')
        USING (visitor_id)
    WHERE NOT {IS_LIKELY_BOT}"""
