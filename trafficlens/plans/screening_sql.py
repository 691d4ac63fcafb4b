"""DuckDB reference queries for the request screening jobs. Page jobs need a tokenizer, so they have none."""

from trafficlens.plans.shared_sql import (
    IS_USER_AGENT_BOT,
    IS_ABTEST_ASSET,
    EXTENDED_FAMILY,
    IS_HEADER_BOT,
    IS_PROXY_REFERER,
    REQUESTS,
    IS_SCORE_BOT,
)

REQUEST_VERDICTS = f"""
    SELECT request_id, {IS_USER_AGENT_BOT} AS by_agent, {IS_PROXY_REFERER} AS by_referer,
           {IS_SCORE_BOT} AS by_score, {IS_HEADER_BOT} AS header_bot, header_bot OR by_score AS is_bot
    FROM {REQUESTS}"""

ASSETS_BLOCKED_BY_SCORE = f"""
    SELECT request_id, ts, client_addr, bot_score, url_path, url_query
    FROM {REQUESTS} WHERE {IS_ABTEST_ASSET} AND {IS_SCORE_BOT}"""

_BLOCKLIST_PREDICATE = r"""
    regexp_matches(ua, 'petalbot|headlesschrome|google-read-aloud')
    OR regexp_matches(ref, 'translate\.google|googleweblight|webcache\.googleusercontent')
    OR regexp_matches(ref, 'translatetheweb\.com|translate\.bing\.com')"""

ASSETS_BLOCKED_BY_HEADERS = f"""
    SELECT request_id, ts, user_agent, referer, url_path, url_query
    FROM {REQUESTS} WHERE {IS_ABTEST_ASSET} AND ({_BLOCKLIST_PREDICATE})"""

BLOCKED_BUYERS = f"""
    WITH stopped AS (
        SELECT 'score' AS rule, * FROM {REQUESTS} WHERE {IS_ABTEST_ASSET} AND {IS_SCORE_BOT}
        UNION ALL
        SELECT 'headers', * FROM {REQUESTS} WHERE {IS_ABTEST_ASSET} AND ({_BLOCKLIST_PREDICATE}))
    SELECT rule, date_trunc('month', ts)::DATE AS month_start, count(*) AS requests,
           count(DISTINCT nullif(visitor_id, '')) AS visitors, count(buyer) AS buyer_requests,
           count(DISTINCT buyer) AS buyers
    FROM stopped
    LEFT JOIN (SELECT DISTINCT visitor_id AS buyer FROM event_log WHERE event_name = 'purchase')
        ON buyer = visitor_id AND buyer <> ''
    GROUP BY 1, 2"""

VERIFICATION_PER_FAMILY = f"""
    SELECT bot_family, count(*) AS requests, count(*) FILTER (verified_bot) AS verified,
           count(*) FILTER ({IS_SCORE_BOT}) AS score_bots, requests - verified - score_bots AS unnoticed,
           count(DISTINCT client_addr) FILTER (verified_bot IS NOT TRUE) AS unverified_addresses
    FROM (SELECT *, {EXTENDED_FAMILY} AS bot_family FROM {REQUESTS})
    WHERE bot_family IS NOT NULL GROUP BY 1"""

UNLISTED_BOTS = f"""
    SELECT ua AS user_agent, count(*) AS requests, count(bot_score) AS scored_requests,
           count(*) FILTER ({IS_SCORE_BOT}) AS score_bots, count(DISTINCT client_addr) AS addresses
    FROM {REQUESTS} WHERE ua <> '' AND NOT {IS_HEADER_BOT}
    GROUP BY 1 HAVING score_bots > 0 AND score_bots >= scored_requests / 2"""

FLAGS_PER_THRESHOLD = f"""
    WITH requests AS (SELECT *, {IS_HEADER_BOT} AS by_header FROM {REQUESTS})
    SELECT cut::INT AS threshold, count(request_id) AS flagged,
           count(*) FILTER (by_header) AS also_header, flagged - also_header AS score_only,
           (SELECT count(*) FROM requests WHERE by_header) - also_header AS header_only
    FROM range(1, 101) AS cuts(cut)
    LEFT JOIN requests ON bot_score < cut AND verified_bot IS NOT TRUE
    GROUP BY cut"""
