"""Header and URL tokenization for model training and bot family discovery."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    upper,
)

from trafficlens.functions.columns import normalize_header

# User-agent parts that vary between requests from the same software: contact URLs and hexadecimal ids.
_CONTACT_URL = r"https?://[^\s;)]*+"
_HEX_ID = r"(?<![0-9a-z])(?=[a-f]*+[0-9]|[a-f]{6})[0-9a-f]{4,}+(?![0-9a-z])"


def fold_case(text: Column | str) -> Column:
    """Case-fold text for case-insensitive comparison."""
    return lower(upper(normalize_header(text)))


def tokenize_user_agent(ua: Column | str) -> Column:
    """Return the distinct tokens that identify the software in a lowercased user agent, preserving order."""
    cleaned_ua = regexp_replace(ua, f"{_CONTACT_URL}|{_HEX_ID}", " ")
    return array_distinct(
        regexp_extract_all(cleaned_ua, lit(r"\p{L}(?:[0-9]*+\p{L})++"), 0)
    )


def extract_user_agent_features(ua: Column | str) -> Column:
    """Extract model features from a lowercased user agent.

    Features are its words, their three-letter suffixes (so ``bot`` generalizes to unseen names), and
    each product suffix with its major version minus the last digit (to separate old and new versions).
    """
    patterns = (r"\p{L}{3,}+", r"\p{L}{3}(?!\p{L})", r"\p{L}{3}/[0-9]*(?=[0-9])")
    return concat(*(regexp_extract_all(ua, lit(pattern), 0) for pattern in patterns))


def tokenize_with_prefix(text: Column, prefix: str) -> Column:
    """Split text into ``<prefix>:<word>`` tokens, so that tokens from different fields do not collide."""
    return split(
        concat(lit(f"{prefix}:"), regexp_replace(text, r"\P{L}++", f" {prefix}:")), " "
    )
