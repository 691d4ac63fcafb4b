"""Tests that custom rules follow RE2 semantics on headers of any length. All user agents are synthetic."""

from datetime import date

import pytest

from tests.support import assert_equals_sql, parse_utc, values, write_tables
from tests.test_jobs_against_sql import REFERENCE_SQL_BY_JOB
from trafficlens.functions.patterns import needs_re2
from trafficlens.functions.rules import COMPACT_RULES, EXTENDED_RULES
from trafficlens.functions.verdicts import EDGE_AGENT_PATTERNS, LIKELY_BOT_PATTERNS
from trafficlens.plans import discovery, families, rule_reviews

PATTERNS = [
    "mozilla([a-z]|[^a-z])*bot",
    "bot[[:digit:]]",
    "^(a+)+$",
    ".*a.*a.*a.*z",
    "plain",
]
USER_AGENTS = [
    "Mozilla" + "x;" * 50_000 + "Bot",
    "mozilla" + "x;" * 50_000,
    "a" * 100_000 + "!",
    "bot7",
    "plain bot",
    None,
]


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    ts = parse_utc("2025-01-01")
    rules = [
        {
            "rule_id": n,
            "rule_field": field,
            "rule_pattern": pattern,
            "bot_family": f"family-{n}",
        }
        | {"added_on": date(2025, 1 + n, 1)}
        for n, (field, pattern) in enumerate(
            [*(("user_agent", p) for p in PATTERNS), ("referer", PATTERNS[0])]
        )
    ]
    hits = [
        {"ts": ts, "visitor_id": "v", "user_agent": ua, "referer": referer}
        for ua, referer in zip(USER_AGENTS, USER_AGENTS[::-1])
    ]
    reviews = [
        {"review_id": n, "user_agent": agent, "is_bot": n % 2 == 0, "reviewed_at": ts}
        for n, agent in enumerate(USER_AGENTS[:-1])
    ]
    return write_tables(
        tmp_path_factory.mktemp("long"),
        bot_rules=rules,
        event_log=hits,
        agent_reviews=reviews,
    )


@pytest.mark.parametrize(
    "job",
    [
        families.classify_custom_rules,
        rule_reviews.rule_hit_audit,
        rule_reviews.rule_change_impact,
        rule_reviews.rule_precision_review,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql_on_long_headers(spark, long_dir, job):
    assert_equals_sql(job(spark, long_dir), long_dir, REFERENCE_SQL_BY_JOB[job])


def test_other_rule_jobs_do_not_truncate_headers(spark, long_dir):
    assert USER_AGENTS[0].lower() in values(
        rule_reviews.family_review_sample(spark, long_dir), "user_agent"
    )
    assert rule_reviews.tight_rule_cover(spark, long_dir).count() == 1
    assert discovery.propose_bot_patterns(spark, long_dir).isEmpty()


def test_builtin_patterns_do_not_require_re2():
    patterns = [
        *(rule.pattern for rule in (*EXTENDED_RULES, *COMPACT_RULES)),
        *EDGE_AGENT_PATTERNS,
    ]
    assert not any(map(needs_re2, [*patterns, *LIKELY_BOT_PATTERNS]))
