"""Test the built-in rules and bot verdicts on synthetic, hand-labelled headers."""

from datetime import date

import pytest

from tests.support import to_multiset, frame, rows_of
from trafficlens.functions.rules import COMPACT_RULES, EXTENDED_RULES, Rule, RuleSet
from trafficlens.functions.verdicts import is_edge_agent_bot, is_likely_bot
from trafficlens.operators.screening import find_firewall_matches, flag_requests
from trafficlens.operators.traffic import classify, with_normalized_headers

GENERIC = "other-bot-generic"
GOOGLE = "google-translation/proxy"
MICROSOFT = "microsoft-translation/proxy"

# User agent, extended family, compact family, likely bot, screened at the edge.
USER_AGENT_CASES = [
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/120.0", None, None, False, False),
    (None, None, None, False, False),
    ("Google-Read-Aloud", "google-read-aloud", "google-read-aloud", True, True),
    ("Speechify/2.0", "tts-reader", None, False, False),
    ("Mozilla/5.0 (compatible; Googlebot/2.1)", "googlebot", "googlebot", True, False),
    ("bingbot/2.0", "bingbot", "bingbot", True, False),
    ("BingPreview/1.0b", "bingpreview", "bingpreview", False, False),
    ("DuckDuckBot/1.1", "duckduckbot", "duckduckbot", True, False),
    ("YandexBot/3.0", "yandexbot", "yandexbot", True, False),
    ("YandexImages/3.0", None, None, False, False),
    ("AhrefsBot/7.0; +ahrefs.example", "ahrefs", "ahrefs", True, True),
    ("SemrushBot/7; +semrush.example", "semrush", "semrush", True, True),
    ("MJ12/1.4", "mj12bot", "mj12bot", True, True),
    ("MJ12bot/v1.4.8", None, "mj12bot", True, True),
    ("PetalBot", "petalbot", "petalbot", True, True),
    ("petalbot_1", None, "petalbot", True, True),
    ("Screaming Frog SEO Spider/19", "screaming-frog", "screaming-frog", True, True),
    ("Applebot/0.1", "applebot", None, True, False),
    ("PhantomJS/2.1.1", "phantomjs", "phantomjs", True, True),
    ("HeadlessChrome/120.0", "headlesschrome", "headlesschrome", True, True),
    ("Playwright/1.40", "headless-automation", None, False, False),
    ("python-requests/2.31", "python-http", "python-requests", False, False),
    ("Python/3.11 xaiohttpx/3.9", "python-http", None, False, False),
    ("okhttp/4.12", "okhttp", None, False, False),
    ("axios/1.6", "node-http", None, False, False),
    ("Apache-HttpClient/4.5", "httpclient", "httpclient", False, False),
    ("curl/8.4.0", "curl", "curl", False, False),
    ("Wget/1.21", "wget", None, False, False),
    ("Go-http-client/2.0", "go-http-client", None, False, False),
    ("Yahoo! Slurp", GENERIC, GENERIC, True, True),
    ("node-fetch/3.3", GENERIC, None, True, True),
    ("Mozilla/5.0 (Android 10; CUBOT X30)", None, None, True, False),
    ("HeadlessChrome/120.0 curl/8", "headlesschrome", "curl", True, True),
    ("curl/8 HttpClient/4", "httpclient", "curl", False, False),
    ("HeadlessChrome/120.0 Googlebot/2.1", "googlebot", "googlebot", True, True),
    ("my_bot/1.0", None, None, True, False),
    ("ébot/1.0", GENERIC, GENERIC, True, True),
]


def create_requests_df(spark, columns, rows):
    return frame(
        spark, "edge_requests", [dict(zip(columns.split(), row)) for row in rows]
    )


def test_every_user_agent_rule_labels_its_family(spark):
    verdicts = (
        EXTENDED_RULES.family(),
        COMPACT_RULES.family(),
        is_likely_bot(),
        is_edge_agent_bot(),
    )
    headers_df = with_normalized_headers(
        create_requests_df(spark, "user_agent", USER_AGENT_CASES)
    )
    assert rows_of(headers_df.select("user_agent", *verdicts)) == USER_AGENT_CASES
    for column_index, rules in enumerate((EXTENDED_RULES, COMPACT_RULES), start=1):
        assert {rule.family for rule in rules.on_field("user_agent")} <= {
            row[column_index] for row in USER_AGENT_CASES
        }


def test_proxy_referers_rank_between_readers_and_crawlers(spark):
    cases = [
        ("Googlebot/2.1", "https://translate.google.com/x", GOOGLE, GOOGLE),
        (
            "Google-Read-Aloud",
            "https://a.translate.goog/",
            "google-read-aloud",
            "google-read-aloud",
        ),
        (None, "HTTPS://WWW.TRANSLATETHEWEB.COM/", MICROSOFT, None),
    ]
    headers_df = with_normalized_headers(
        create_requests_df(spark, "user_agent referer", cases)
    )
    families = (EXTENDED_RULES.family(), COMPACT_RULES.family())
    assert rows_of(headers_df.select("user_agent", "referer", *families)) == cases


def test_boundary_modes(spark):
    cases = [
        ("Googlebot/2.1", "googlebot", None, "googlebot"),
        ("\bgooglebot\b", "googlebot", "googlebot", "googlebot"),
        ("MJ12bot/1", None, None, "mj12bot"),
        ("aiohttp/3", "python-http", "python-http", "python-http"),
    ]
    families = (
        EXTENDED_RULES.with_boundary(mode).family()
        for mode in ("word", "literal", "none")
    )
    headers_df = with_normalized_headers(create_requests_df(spark, "user_agent", cases))
    assert rows_of(headers_df.select("user_agent", *families)) == cases


def test_verified_bots_are_exempt_only_from_score_check(spark):
    cases = [
        ("browser", 29, False, True),
        ("browser", 29, None, True),
        ("browser", 30, False, False),
        ("browser", 5, True, False),
        (None, None, None, False),
        ("HeadlessChrome", 99, True, True),
    ]
    flagged_df = flag_requests(
        create_requests_df(spark, "user_agent bot_score verified_bot", cases)
    )
    assert (
        rows_of(flagged_df.select("user_agent", "bot_score", "verified_bot", "is_bot"))
        == cases
    )


def test_header_verdicts_do_not_require_score_columns(spark):
    rows = [("google-read-aloud", "/abtest.js"), ("google-read aloud", "/abtest.js")]
    unscored_df = create_requests_df(spark, "user_agent url_path", rows).drop(
        "bot_score", "verified_bot"
    )
    assert rows_of(flag_requests(unscored_df, use_score=False).select("is_bot")) == [
        (True,),
        (True,),
    ]
    assert (
        rows_of(
            find_firewall_matches(unscored_df, use_score=False).select(
                "user_agent", "url_path"
            )
        )
        == rows[:1]
    )


@pytest.mark.parametrize(
    ("field", "pattern", "message"),
    [("cookie", "a", "unknown field"), ("referer", "(a", "invalid pattern")],
)
def test_rejects_invalid_rule_on_load(spark, field, pattern, message):
    rule = {
        "rule_id": 1,
        "rule_field": field,
        "rule_pattern": pattern,
        "added_on": date(2025, 1, 1),
    }
    with pytest.raises(ValueError, match=message):
        RuleSet.from_table(frame(spark, "bot_rules", [rule]))


def test_rejects_duplicate_rule_ids():
    with pytest.raises(ValueError, match="same id"):
        RuleSet([Rule(1, "a", "referer", "a"), Rule(1, "b", "referer", "b")])


def test_large_rule_set_labels_rows(spark):
    rules = RuleSet.of(
        *((f"family-{n}", "user_agent", rf"\btool{n}\b") for n in range(1_500))
    )
    headers_df = with_normalized_headers(
        create_requests_df(spark, "user_agent", [["tool1499 tool700"]])
    ).repartition(1)
    assert rows_of(headers_df.select(rules.family(), rules.matching_ranks())) == [
        ("family-700", [700, 1499])
    ]


def test_large_rule_set_labels_large_tables(spark, as_if_large):
    fields = ("user_agent", "referer")
    rules = RuleSet.of(
        *((f"family-{n}", fields[n % 2], rf"\btool{n}\b") for n in range(300))
    )
    cases = [
        ("tool200", "tool201", "family-200"),
        ("tool200", "tool7", "family-7"),
        ("tool7", None, None),
    ]
    labelled_df = classify(
        with_normalized_headers(
            create_requests_df(spark, "user_agent referer", cases)
        ).repartition(1),
        rules,
    )
    assert to_multiset(labelled_df.select(*fields, "bot_family")) == to_multiset(cases)
