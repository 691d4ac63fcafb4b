"""Test that regex semantics are consistent across engines and substring prefilters never drop a match."""

import re
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from trafficlens.functions.columns import create_local_df
from trafficlens.functions.patterns import (
    matches_any_pattern,
    find_re2_matches,
    extract_required_substrings,
    with_boundary,
)

TEXTS = [
    "".join(letters)
    for length in range(5)
    for letters in product("ab.é\n", repeat=length)
]


def generate_random_pattern(rng: Random, depth: int = 0) -> str:
    def generate_term() -> str:
        if rng.random() < 0.15:
            return rng.choice([r"\b", "^", "$"])
        atom = rng.choice(
            ["a", "a", "b", "b", r"\.", ".", "é", "[ab]", "[^a]", r"\w", r"\s"]
        )
        if depth < 2 and rng.random() < 0.2:
            atom = (
                f"{rng.choice(['(', '(?:'])}{generate_random_pattern(rng, depth + 1)})"
            )
        return atom + rng.choice(["", "", "", "", "?", "*", "+", "{0,2}", "+?"])

    branches = (
        "".join(generate_term() for _ in range(rng.randint(1, 4)))
        for _ in range(rng.randint(1, 2))
    )
    return "|".join(branches)


def compile_python_regex(pattern: str) -> re.Pattern:
    return re.compile(pattern.replace("$", r"\Z"), re.ASCII)


@pytest.mark.parametrize(
    ("pattern", "substrings"),
    [
        (r"\bcurl\b", ["curl"]),
        (r"\bnode\.js|axios\b", ["axios", "node.js"]),
        (r"\b(bot|crawl|crawler|scrap(e|er))\b", ["bot", "crawl", "scrap"]),
        (r"(longer)?ab", ["ab"]),
        (r"colou?r", ["colo"]),
        (r"a|[bc]", []),
        (r"bot|", []),
        (r"(?i)BOT", []),
        (r"\x62ot", []),
    ],
)
def test_extracts_required_substrings(pattern, substrings):
    assert extract_required_substrings(pattern) == substrings


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers())
def test_every_match_contains_a_required_substring(seed):
    pattern = generate_random_pattern(Random(seed))
    substrings = extract_required_substrings(pattern) or [""]
    for text in filter(compile_python_regex(pattern).search, TEXTS):
        assert any(substring in text for substring in substrings), (pattern, text)


def test_spark_agrees_with_python_on_random_patterns(spark):
    patterns = [generate_random_pattern(Random(seed)) for seed in range(150)]
    texts_df = create_local_df(spark, zip(TEXTS), "text string")
    java_matches = array(*(matches_any_pattern("text", p) for p in patterns))
    re2_matches = find_re2_matches("text", dict(enumerate(patterns)))
    for text, java_flags, re2_indices in texts_df.select(
        "text", java_matches, re2_matches
    ).collect():
        for index, (pattern, is_java_match) in enumerate(zip(patterns, java_flags)):
            assert (
                is_java_match
                == (index in re2_indices)
                == bool(compile_python_regex(pattern).search(text))
            ), (pattern, text)


@pytest.mark.parametrize(
    ("pattern", "text", "expected"),
    [
        (r"\bbot\b", "ébot", True),
        (r"\bbot\b", "my_bot", False),
        (r"a\sb", "a\vb", False),
        (r"a$", "a\n", False),
        (r"a.b", "a\rb", True),
        (r"[a&&b]", "&", True),
        (r"[[a]", "[", True),
        (r"[]a]x", "]x", True),
        (r"a\\b", r"a\b", True),
        (r"'\$\{x\}", "'${x}", True),
    ],
)
def test_uses_re2_semantics_where_java_differs(spark, pattern, text, expected):
    assert (
        create_local_df(spark, [[text]], "text string")
        .select(matches_any_pattern("text", pattern))
        .first()[0]
        is expected
    )


def test_boundary_modes_preserve_escaped_backslash():
    assert with_boundary(r"\ba\\b", "none") == r"a\\b"
    with pytest.raises(ValueError, match="boundary mode"):
        with_boundary("a", "loose")
