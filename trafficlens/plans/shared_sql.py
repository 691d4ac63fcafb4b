"""DuckDB SQL fragments shared by the reference queries of several jobs.

Dates and patterns are duplicated on purpose, so that an error in the library's definitions causes a mismatch.
"""

from __future__ import annotations

START = "DATE '2024-10-30'"
END = "DATE '2025-10-29'"
IN_YEAR = f"ts::DATE BETWEEN {START} AND {END}"
CALENDAR = f"(SELECT {START} + n::INT AS event_date FROM range({END} - {START} + 1) AS days(n))"


def in_utc(table: str, *timestamp_columns: str) -> str:
    """Build a subquery that converts the given columns to timezone-naive UTC timestamps."""
    replacements = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in timestamp_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def matches(column: str, *patterns: str) -> str:
    """Build a predicate that is true where the column matches any of the regex patterns."""
    return f"regexp_matches({column}, '{'|'.join(patterns)}')"


_NORMALIZED_HEADERS = (
    "lower(coalesce(user_agent, '')) AS ua, lower(coalesce(referer, '')) AS ref"
)

DECISIONS = f"(SELECT *, {_NORMALIZED_HEADERS} FROM {in_utc('decision_log', 'ts', 'received_at')})"
EVENTS = (
    f"(SELECT *, {_NORMALIZED_HEADERS} FROM {in_utc('event_log', 'ts', 'received_at')})"
)
CANONICAL_DECISIONS = in_utc("decision_canon", "ts", "received_at")
LOGGED_REQUESTS = (
    f"(SELECT *, {_NORMALIZED_HEADERS} FROM {in_utc('edge_requests', 'ts')})"
)
REQUESTS = f"(SELECT DISTINCT * FROM {LOGGED_REQUESTS})"

COMBINED_LOGS = f"""(
    SELECT 'decisions' AS source, * FROM {DECISIONS}
    UNION ALL BY NAME
    SELECT 'events' AS source, * FROM {EVENTS})"""

TRAFFIC = f"""(
    SELECT * EXCLUDE (user_agent), date_trunc('month', ts)::DATE AS month_start,
           visitor_id || '|' || strftime(ts, '%Y-%m-01') AS visitor_month
    FROM {COMBINED_LOGS} WHERE {IN_YEAR})"""

PROXY_PATTERNS = (
    r"translate\.goog|googleweblight|webcache\.googleusercontent",
    r"translatetheweb\.com|translate\.bing\.com",
)
_GENERIC_BOT_PATTERN = r"\b(bot|crawl|crawler|spider|slurp|scrape|scraper|fetch)\b"

# Bot families of the two built-in rule sets, in evaluation order.
EXTENDED_FAMILY = rf"""CASE
    WHEN regexp_matches(ua, 'google-read[- ]?aloud') THEN 'google-read-aloud'
    WHEN regexp_matches(ua, 'read[- ]?aloud|speechify') THEN 'tts-reader'
    WHEN regexp_matches(ref, '{PROXY_PATTERNS[0]}') THEN 'google-translation/proxy'
    WHEN regexp_matches(ref, '{PROXY_PATTERNS[1]}') THEN 'microsoft-translation/proxy'
    WHEN regexp_matches(ua, '\bgooglebot\b') THEN 'googlebot'
    WHEN regexp_matches(ua, '\bbingbot\b') THEN 'bingbot'
    WHEN regexp_matches(ua, '\bbingpreview\b') THEN 'bingpreview'
    WHEN regexp_matches(ua, '\bduckduckbot\b') THEN 'duckduckbot'
    WHEN regexp_matches(ua, '\byandex(bot)?\b') THEN 'yandexbot'
    WHEN regexp_matches(ua, '\bahrefs\b') THEN 'ahrefs'
    WHEN regexp_matches(ua, '\bsemrush\b') THEN 'semrush'
    WHEN regexp_matches(ua, '\bmj12\b') THEN 'mj12bot'
    WHEN regexp_matches(ua, '\bpetalbot\b') THEN 'petalbot'
    WHEN regexp_matches(ua, 'screaming\s?frog') THEN 'screaming-frog'
    WHEN regexp_matches(ua, '\bapplebot\b') THEN 'applebot'
    WHEN regexp_matches(ua, '\bphantomjs\b') THEN 'phantomjs'
    WHEN regexp_matches(ua, '\bheadlesschrome\b') THEN 'headlesschrome'
    WHEN regexp_matches(ua, '\bpuppeteer|playwright\b') THEN 'headless-automation'
    WHEN regexp_matches(ua, '\bpython-requests|aiohttp|urllib\b') THEN 'python-http'
    WHEN regexp_matches(ua, '\bokhttp\b') THEN 'okhttp'
    WHEN regexp_matches(ua, '\bnode\.js|axios\b') THEN 'node-http'
    WHEN regexp_matches(ua, '\bhttpclient|libwww\b') THEN 'httpclient'
    WHEN regexp_matches(ua, '\bcurl\b') THEN 'curl'
    WHEN regexp_matches(ua, '\bwget\b') THEN 'wget'
    WHEN regexp_matches(ua, '\bgo-http-client\b') THEN 'go-http-client'
    WHEN regexp_matches(ua, '{_GENERIC_BOT_PATTERN}') THEN 'other-bot-generic' END"""
COMPACT_FAMILY = rf"""CASE
    WHEN regexp_matches(ua, 'google-read[- ]?aloud') THEN 'google-read-aloud'
    WHEN regexp_matches(ref, '{PROXY_PATTERNS[0]}') THEN 'google-translation/proxy'
    WHEN contains(ua, 'googlebot') THEN 'googlebot'
    WHEN contains(ua, 'bingbot') THEN 'bingbot'
    WHEN contains(ua, 'bingpreview') THEN 'bingpreview'
    WHEN contains(ua, 'duckduckbot') THEN 'duckduckbot'
    WHEN contains(ua, 'yandexbot') THEN 'yandexbot'
    WHEN contains(ua, 'ahrefs') THEN 'ahrefs'
    WHEN contains(ua, 'semrush') THEN 'semrush'
    WHEN contains(ua, 'mj12') THEN 'mj12bot'
    WHEN contains(ua, 'petalbot') THEN 'petalbot'
    WHEN regexp_matches(ua, 'screaming\s?frog') THEN 'screaming-frog'
    WHEN contains(ua, 'python-requests') THEN 'python-requests'
    WHEN contains(ua, 'curl') THEN 'curl'
    WHEN contains(ua, 'httpclient') THEN 'httpclient'
    WHEN contains(ua, 'phantomjs') THEN 'phantomjs'
    WHEN contains(ua, 'headlesschrome') THEN 'headlesschrome'
    WHEN regexp_matches(ua, '\b(bot|crawl|crawler|spider|slurp)\b') THEN 'other-bot-generic' END"""

EXTENDED_BOTS = f"""(
    SELECT *, {EXTENDED_FAMILY} AS bot_family FROM {TRAFFIC}
    WHERE bot_family IS NOT NULL AND ua <> '')"""

COMPACT_BOTS = f"""(
    SELECT *, {COMPACT_FAMILY} AS bot_family FROM {TRAFFIC}
    WHERE bot_family IS NOT NULL AND visitor_id IS NOT NULL)"""

_BOT_NAME_PATTERN = "headlesschrome|google-read[- ]?aloud|phantomjs|ahrefs|semrush|mj12"
IS_LIKELY_BOT = matches("ua", "bot|crawl|spider|slurp|scrape|fetch", _BOT_NAME_PATTERN)
IS_USER_AGENT_BOT = matches(
    "ua", "(^|[^a-z])petalbot([^a-z]|$)", _BOT_NAME_PATTERN, _GENERIC_BOT_PATTERN
)
IS_PROXY_REFERER = matches("ref", *PROXY_PATTERNS)
IS_HEADER_BOT = f"({IS_USER_AGENT_BOT} OR {IS_PROXY_REFERER})"
IS_SCORE_BOT = "((bot_score < 30) IS TRUE AND verified_bot IS NOT TRUE)"
IS_ABTEST_ASSET = "((url_path LIKE '%/abtest%' OR url_query LIKE '%abtest%') IS TRUE)"

EXPECTED_ROWS_BY_DAY = "(SELECT event_date, sum(expected_rows)::BIGINT AS expected_rows FROM control_counts GROUP BY 1)"

HAS_SUCCESS_MARKER = """format('v1/account_id={}/type={}/date={}/_SUCCESS', account_id, export_kind, export_date)
    IN (SELECT marker_key FROM day_markers)"""
