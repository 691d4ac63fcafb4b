r"""Match rule patterns against string columns.

Patterns have the same semantics as in a SQL warehouse or at the edge: ``\b`` and ``\s`` are ASCII-only, and
``$`` matches only at the end of the input. Java interprets all three differently, so they are translated.

Most traffic matches no rule, and a failing regex search is slow. Each pattern is therefore guarded
by a prefilter that checks for substrings required by any match.

Java's regex engine backtracks and recurses on each repetition of a group. On a long header, an unbounded
quantifier can take hours or overflow the stack. Such patterns are matched by RE2 instead, in linear time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from trafficlens.functions.columns import to_sql_literal

# Possible interpretations of ``\b``. It becomes a backspace when a pattern is pasted into a string
# that processes escapes, and plain substring matching ignores it.
BOUNDARY_MODES = {"word": r"\b", "literal": "\b", "none": ""}

_ASCII_SPACE = r"\t\n\f\r "
_JAVA_ATOMS = {
    r"\b": r"(?:(?<!\w)(?=\w)|(?<=\w)(?!\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
    r"\s": f"[{_ASCII_SPACE}]",
    r"\S": f"[^{_ASCII_SPACE}]",
    "$": r"\z",
    ".": r"[^\n]",
}
_JAVA_CLASS_MEMBERS = {r"\s": _ASCII_SPACE, r"\b": r"\x08", "[": r"\[", "&": r"\&"}

# Matches one atom (an escape, character class, group opener or single character) and its optional quantifier.
_TOKEN_PATTERN = re.compile(
    r"(\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\(\?:|.)((?:[?*+]|\{\d*,?\d*\})[?+]?|)", re.DOTALL
)
_LITERAL = re.compile(r"\\(\W)|([^\\.^$|()\[\]{}?*+])")
# An alternation of literals can be evaluated with substring checks alone.
_LITERAL_ALTERNATION = re.compile(rf"(?:{_LITERAL.pattern}|\|)+")
# Inline flags, lookarounds and character code escapes change the meaning of the tokens that follow.
_UNANALYZABLE_SYNTAX = re.compile(r"\(\?(?!:)|\\(?![bBdDsSwWtnfr])\w")
# Each optional token or group can double the backtracking paths that Java tries at one position.
_MAX_BRANCHINGS = 8


def with_boundary(pattern: str, mode: str) -> str:
    r"""Replace every ``\b`` in ``pattern`` according to ``mode``, one of :data:`BOUNDARY_MODES`."""
    if mode not in BOUNDARY_MODES:
        raise ValueError(
            f"Unknown boundary mode {mode!r}; use one of {list(BOUNDARY_MODES)}"
        )
    return "".join(
        (BOUNDARY_MODES[mode] if atom == r"\b" else atom) + quantifier
        for atom, quantifier in _TOKEN_PATTERN.findall(pattern)
    )


def to_java_pattern(pattern: str) -> str:
    """Translate ``pattern`` to Java regex syntax, preserving its portable semantics."""
    return "".join(
        _to_java_atom(atom) + quantifier
        for atom, quantifier in _TOKEN_PATTERN.findall(pattern)
    )


def _to_java_atom(atom: str) -> str:
    if not atom.startswith("["):
        return _JAVA_ATOMS.get(atom, atom)
    members = re.findall(r"\\.|.", atom[1:], re.DOTALL)
    return "[" + "".join(_JAVA_CLASS_MEMBERS.get(member, member) for member in members)


def extract_required_substrings(pattern: str) -> list[str]:
    """Return substrings such that every match contains at least one, or an empty list if none can be derived."""
    if _UNANALYZABLE_SYNTAX.search(pattern):
        return []
    substrings = _extract_group_substrings(iter(_TOKEN_PATTERN.findall(pattern + ")")))
    if "" in substrings:
        return []
    return sorted(
        text
        for text in substrings
        if not any(other in text for other in substrings - {text})
    )


def _extract_group_substrings(tokens: Iterator[tuple[str, str]]) -> set[str]:
    """Consume one group and return the most selective required substrings for each of its branches."""
    required: set[str] = set()
    candidates: list[set[str]] = []
    literal_run = ""
    for atom, quantifier in tokens:
        literal_match = _LITERAL.fullmatch(atom)
        if literal_match and not quantifier:
            literal_run += literal_match[1] or literal_match[2]
            continue
        candidates.append({literal_run})
        literal_run = ""
        if atom in ("(", "(?:"):
            candidates.append(_extract_group_substrings(tokens))
        elif atom in ("|", ")"):
            required |= max(
                candidates, key=lambda substrings: min(map(len, substrings))
            )
            candidates = []
        if atom == ")":
            return required if quantifier[:1] in ("", "+") else {""}
    return {""}


def build_match_sql(column: str, pattern: str) -> str:
    """Build a SQL predicate that is true where ``pattern`` matches the named column."""
    substrings = extract_required_substrings(pattern)
    # Spark searches binary values nearly twice as fast as strings, with identical results for UTF-8.
    prefilter_sql = " OR ".join(
        f"contains(binary(`{column}`), binary({to_sql_literal(text)}))"
        for text in substrings
    )
    if substrings and _LITERAL_ALTERNATION.fullmatch(pattern):
        return prefilter_sql
    regex_sql = f"regexp_like(`{column}`, {to_sql_literal(to_java_pattern(pattern))})"
    return f"(({prefilter_sql}) AND {regex_sql})" if prefilter_sql else regex_sql


def matches_any_pattern(column: str, *patterns: str) -> Column:
    """Return true where any of the patterns matches the named column."""
    return expr(" OR ".join(build_match_sql(column, pattern) for pattern in patterns))


def is_re2_compatible(pattern: str) -> bool:
    """Return whether RE2 can compile a pattern. RE2 does not support lookarounds or backreferences."""
    try:
        pc.match_substring_regex(pa.array([""]), pattern)
    except pa.ArrowInvalid:
        return False
    return True


def needs_re2(pattern: str) -> bool:
    """Return whether a pattern is RE2-compatible and Java could misinterpret it or backtrack excessively."""
    tokens = _TOKEN_PATTERN.findall(pattern)
    has_repetition = any(quantifier[:1] in ("*", "+", "{") for _, quantifier in tokens)
    branch_count = sum(bool(quantifier) or atom == ")" for atom, quantifier in tokens)
    has_nonportable_syntax = (
        "[:" in pattern or _UNANALYZABLE_SYNTAX.search(pattern) is not None
    )
    return (
        has_repetition or branch_count > _MAX_BRANCHINGS or has_nonportable_syntax
    ) and is_re2_compatible(pattern)


def find_re2_matches(column: str, patterns: Mapping[int, str]) -> Column:
    """Return the IDs of the patterns that match the named column, in ascending order.

    Each batch is dictionary-encoded so that every distinct value is searched only once.
    """
    pattern_ids = np.array(sorted(patterns), np.int32)

    @arrow_udf("array<int>")
    def re2_matches(values: pa.Array) -> pa.Array:
        encoded = values.fill_null("").dictionary_encode()
        match_masks = (
            pc.match_substring_regex(encoded.dictionary, patterns[pattern_id])
            for pattern_id in pattern_ids
        )
        value_indices, pattern_indices = np.nonzero(
            np.stack(
                [mask.to_numpy(zero_copy_only=False) for mask in match_masks], axis=1
            )
        )
        offsets = np.searchsorted(value_indices, np.arange(len(encoded.dictionary) + 1))
        return pa.ListArray.from_arrays(offsets, pattern_ids[pattern_indices]).take(
            encoded.indices
        )

    return re2_matches(column)
