"""Boolean predicates on a request or log row. None of them ever evaluates to null.

Header predicates read the lowercased columns ``ua`` and ``ref``.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from trafficlens.functions.patterns import matches_any_pattern, with_boundary
from trafficlens.functions.rules import GOOGLE_PROXY_PATTERN, MICROSOFT_PROXY_PATTERN

# Substring that identifies the experiment vendor's scripts and assets.
DEFAULT_MARKER = "abtest"

# Bot scores range from 1 to 99. Scores below this threshold count as automated.
SCORE_THRESHOLD = 30

# High-recall patterns for analysis: known bot names, then generic keywords. Both match inside other words.
LIKELY_BOT_PATTERNS = (
    r"petalbot|headlesschrome|google-read[- ]?aloud|phantomjs|ahrefs|semrush|mj12",
    r"bot|crawl|spider|slurp|crawler|scrap(e|er)|fetch",
)

# Stricter user-agent patterns used to filter page requests at the edge.
EDGE_AGENT_PATTERNS = (
    r"(^|[^a-z])petalbot([^a-z]|$)",
    r"headlesschrome",
    r"google-read[- ]?aloud",
    r"phantomjs",
    r"ahrefs|semrush|mj12",
    r"\b(bot|crawl|spider|slurp|crawler|scrap(e|er)|fetch)\b",
)

# The firewall does not support regexes, so it matches these literal substrings.
FIREWALL_AGENTS = ("petalbot", "headlesschrome", "google-read-aloud")
FIREWALL_REFERERS = (
    "translate.google",
    "googleweblight",
    "webcache.googleusercontent",
    "translatetheweb.com",
    "translate.bing.com",
)


def is_likely_bot() -> Column:
    """Check whether the user agent looks automated. Phones with ``bot`` in their name are false positives."""
    return matches_any_pattern("ua", *LIKELY_BOT_PATTERNS)


def is_edge_agent_bot(boundary: str = "word") -> Column:
    """Check whether the user agent matches an edge bot pattern."""
    return matches_any_pattern(
        "ua", *(with_boundary(pattern, boundary) for pattern in EDGE_AGENT_PATTERNS)
    )


def matches_proxy(column: str = "ref") -> Column:
    """Check whether the column matches a translation or cache proxy pattern."""
    return matches_any_pattern(column, GOOGLE_PROXY_PATTERN, MICROSOFT_PROXY_PATTERN)


def header_bot(boundary: str = "word") -> Column:
    """Check whether the edge classifies the request as a bot from its headers alone."""
    return is_edge_agent_bot(boundary) | matches_proxy()


def unverified_score() -> Column:
    """Return the bot score, or null for verified bots and unscored requests."""
    return when(~col("verified_bot").eqNullSafe(True), col("bot_score"))


def is_score_bot(threshold: int = SCORE_THRESHOLD) -> Column:
    """Check whether the request scores below ``threshold`` and is not from a verified bot."""
    score = col("bot_score")
    return (
        score.isNotNull() & (score < threshold) & ~col("verified_bot").eqNullSafe(True)
    )


def is_firewall_listed() -> Column:
    """Check whether the user agent or referer contains a substring listed in the firewall."""
    return _contains_any("ua", *FIREWALL_AGENTS) | _contains_any(
        "ref", *FIREWALL_REFERERS
    )


def is_asset_request(marker: str = DEFAULT_MARKER) -> Column:
    """Check whether the raw, unnormalized URL points to a self-hosted experiment asset."""
    return _contains_any("url_path", f"/{marker}") | _contains_any("url_query", marker)


def _contains_any(column_name: str, *substrings: str) -> Column:
    column = col(column_name)
    return column.isNotNull() & reduce(operator.or_, map(column.contains, substrings))
