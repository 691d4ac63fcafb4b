"""Ordered bot detection rules and the two built-in rule sets.

A rule set compiles to a ``CASE`` expression over the lowercased headers ``ua`` and ``ref``, so
labelling needs no shuffle. Only patterns that are unsafe in Java fall back to RE2; no built-in one does.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, concat, expr, get, least, sort_array

from trafficlens.functions.columns import to_sql_literal
from trafficlens.functions.patterns import (
    find_re2_matches,
    build_match_sql,
    is_re2_compatible,
    needs_re2,
    with_boundary,
)

# Maps each header that a rule can match to the column holding its lowercased value.
HEADER_COLUMNS = {"user_agent": "ua", "referer": "ref"}

# Rule sets are written by hand, so a larger table is assumed to be the wrong input and rejected.
MAX_RULES = 5_000

# Spark codegen compiles a rule set into a single method, which takes minutes with hundreds of rules.
MAX_COMPILED_RULES = 64


@dataclass(frozen=True)
class Rule:
    """A rule that assigns ``family`` to traffic whose lowercased ``field`` matches ``pattern``."""

    rule_id: int
    family: str
    field: str
    pattern: str
    added_on: date = date.min

    def __post_init__(self) -> None:
        if self.field not in HEADER_COLUMNS:
            raise ValueError(
                f"Rule {self.rule_id} tests the unknown field {self.field!r}"
            )
        try:
            if not is_re2_compatible(self.pattern):
                re.compile(self.pattern)
        except (re.error, TypeError) as error:
            raise ValueError(
                f"Rule {self.rule_id} has an invalid pattern: {error}"
            ) from error

    @property
    def condition(self) -> str:
        """The rule as a SQL condition."""
        return build_match_sql(HEADER_COLUMNS[self.field], self.pattern)


class RuleSet:
    """Rules ordered by id. The first matching rule takes precedence.

    A rule's *rank* is its zero-based position in the rule set.
    """

    def __init__(self, rules: Iterable[Rule]) -> None:
        self.rules = tuple(sorted(rules, key=lambda rule: rule.rule_id))
        if len({rule.rule_id for rule in self.rules}) < len(self.rules):
            raise ValueError("Two rules have the same id, so their order is undefined")

    @classmethod
    def of(cls, *rules: tuple[str, str, str]) -> RuleSet:
        """Build a rule set from ``(family, field, pattern)`` tuples, assigning ids in order."""
        return cls(Rule(rule_id, *rule) for rule_id, rule in enumerate(rules, start=1))

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> RuleSet:
        """Load and validate a rule set from a DataFrame."""
        columns = ("rule_id", "bot_family", "rule_field", "rule_pattern", "added_on")
        rows = rules_df.select(*columns).take(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            raise ValueError(f"A rule table may hold at most {MAX_RULES} rules")
        return cls(Rule(*row) for row in rows)

    def __iter__(self) -> Iterator[Rule]:
        return iter(self.rules)

    def __len__(self) -> int:
        return len(self.rules)

    def on_field(self, field: str) -> RuleSet:
        """Return the rules that apply to the given header."""
        return RuleSet(rule for rule in self if rule.field == field)

    def added_before(self, cutoff_date: date) -> RuleSet:
        """Return the rules added before ``cutoff_date``."""
        return RuleSet(rule for rule in self if rule.added_on < cutoff_date)

    def with_boundary(self, mode: str) -> RuleSet:
        """Return the same rules with their word boundaries rewritten for ``mode``."""
        return RuleSet(
            replace(rule, pattern=with_boundary(rule.pattern, mode)) for rule in self
        )

    def first_rank(self, field: str | None = None) -> Column:
        """Return the rank of the first matching rule, or null. ``field`` limits matching to one header."""
        branches = " ".join(
            f"WHEN {condition} THEN {rank}" for rank, condition in self._tests(field)
        )
        sql_rank = self._expression(f"CASE {branches} END" if branches else "int(NULL)")
        re2_ranks = self._re2_ranks(field)
        return least(sql_rank, *map(array_min, re2_ranks)) if re2_ranks else sql_rank

    def matching_ranks(self, field: str | None = None) -> Column:
        """Return the ranks of all matching rules, ascending. ``field`` limits matching to one header."""
        rank_exprs = ", ".join(
            f"if({condition}, {rank}, -1)" for rank, condition in self._tests(field)
        )
        sql_ranks = self._expression(f"array_remove(array({rank_exprs or -1}), -1)")
        re2_ranks = self._re2_ranks(field)
        return sort_array(concat(sql_ranks, *re2_ranks)) if re2_ranks else sql_ranks

    def family_at(self, rank: Column | str) -> Column:
        """Look up a rule's family by rank. A null rank returns null."""
        families = ", ".join(to_sql_literal(rule.family) for rule in self)
        return get(expr(f"array({families})").cast("array<string>"), rank)

    def id_at(self, rank: Column | str) -> Column:
        """Look up a rule's id by rank. A null rank returns null."""
        ids = ", ".join(str(rule.rule_id) for rule in self)
        return get(expr(f"array({ids})").cast("array<bigint>"), rank)

    def family(self) -> Column:
        """Return the family of the first matching rule, or null."""
        return self.family_at(self.first_rank())

    def _expression(self, sql: str) -> Column:
        """Convert rule SQL to a column. Large rule sets are wrapped in a lambda to bypass codegen."""
        return expr(
            sql
            if len(self) <= MAX_COMPILED_RULES
            else f"transform(array(0), _ -> {sql})[0]"
        )

    def _tests(self, field: str | None) -> list[tuple[int, str]]:
        candidates = (
            (rank, rule)
            for rank, rule in enumerate(self)
            if field in (None, rule.field)
        )
        return [
            (rank, rule.condition)
            for rank, rule in candidates
            if not needs_re2(rule.pattern)
        ]

    def _re2_ranks(self, field: str | None) -> list[Column]:
        """Return the ranks of the matching RE2 rules, as one column per header that has such rules."""
        patterns_by_column = defaultdict(dict)
        for rank, rule in enumerate(self):
            if field in (None, rule.field) and needs_re2(rule.pattern):
                patterns_by_column[HEADER_COLUMNS[rule.field]][rank] = rule.pattern
        return [
            find_re2_matches(column, patterns)
            for column, patterns in patterns_by_column.items()
        ]


# Referers of services that fetch a page in order to translate or cache it.
GOOGLE_PROXY_PATTERN = (
    r"translate\.google|translate\.goog|googleweblight|webcache\.googleusercontent"
)
MICROSOFT_PROXY_PATTERN = r"translatetheweb\.com|translate\.bing\.com"

# The 26 families of the detailed report: text-to-speech readers, proxies, crawlers, headless browsers, HTTP
# libraries and a catch-all. In an ungrouped alternation, a word boundary applies only to the adjacent alternative.
EXTENDED_RULES = RuleSet.of(
    ("google-read-aloud", "user_agent", r"google-read[- ]?aloud"),
    ("tts-reader", "user_agent", r"read[- ]?aloud|speechify"),
    ("google-translation/proxy", "referer", GOOGLE_PROXY_PATTERN),
    ("microsoft-translation/proxy", "referer", MICROSOFT_PROXY_PATTERN),
    ("googlebot", "user_agent", r"\bgooglebot\b"),
    ("bingbot", "user_agent", r"\bbingbot\b"),
    ("bingpreview", "user_agent", r"\bbingpreview\b"),
    ("duckduckbot", "user_agent", r"\bduckduckbot\b"),
    ("yandexbot", "user_agent", r"\byandex(bot)?\b"),
    ("ahrefs", "user_agent", r"\bahrefs\b"),
    ("semrush", "user_agent", r"\bsemrush\b"),
    ("mj12bot", "user_agent", r"\bmj12\b"),
    ("petalbot", "user_agent", r"\bpetalbot\b"),
    ("screaming-frog", "user_agent", r"screaming\s?frog"),
    ("applebot", "user_agent", r"\bapplebot\b"),
    ("phantomjs", "user_agent", r"\bphantomjs\b"),
    ("headlesschrome", "user_agent", r"\bheadlesschrome\b"),
    ("headless-automation", "user_agent", r"\bpuppeteer|playwright\b"),
    ("python-http", "user_agent", r"\bpython-requests|aiohttp|urllib\b"),
    ("okhttp", "user_agent", r"\bokhttp\b"),
    ("node-http", "user_agent", r"\bnode\.js|axios\b"),
    ("httpclient", "user_agent", r"\bhttpclient|libwww\b"),
    ("curl", "user_agent", r"\bcurl\b"),
    ("wget", "user_agent", r"\bwget\b"),
    ("go-http-client", "user_agent", r"\bgo-http-client\b"),
    (
        "other-bot-generic",
        "user_agent",
        r"\b(bot|crawl|spider|slurp|crawler|scrap(e|er)|fetch)\b",
    ),
)

# The 18 families of the short report. These rules match inside words and rank HTTP libraries above
# headless browsers, so they are not a subset of EXTENDED_RULES.
COMPACT_RULES = RuleSet.of(
    ("google-read-aloud", "user_agent", r"google-read[- ]?aloud"),
    ("google-translation/proxy", "referer", GOOGLE_PROXY_PATTERN),
    ("googlebot", "user_agent", r"googlebot"),
    ("bingbot", "user_agent", r"bingbot"),
    ("bingpreview", "user_agent", r"bingpreview"),
    ("duckduckbot", "user_agent", r"duckduckbot"),
    ("yandexbot", "user_agent", r"yandexbot"),
    ("ahrefs", "user_agent", r"ahrefs"),
    ("semrush", "user_agent", r"semrush"),
    ("mj12bot", "user_agent", r"mj12"),
    ("petalbot", "user_agent", r"petalbot"),
    ("screaming-frog", "user_agent", r"screaming\s?frog"),
    ("python-requests", "user_agent", r"python-requests"),
    ("curl", "user_agent", r"curl"),
    ("httpclient", "user_agent", r"httpclient"),
    ("phantomjs", "user_agent", r"phantomjs"),
    ("headlesschrome", "user_agent", r"headlesschrome"),
    ("other-bot-generic", "user_agent", r"\b(bot|crawl|spider|slurp|crawler)\b"),
)

GENERIC_FAMILY = "other-bot-generic"
