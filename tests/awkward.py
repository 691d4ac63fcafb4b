"""Site tables sampled from small pools of edge-case values to produce many duplicates and key collisions.

All values, including the malformed ones, are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from random import Random

from tests.support import parse_utc

IDS = [None, None, "", " ", "a", "A", "a ", "é", "é", *(f"id-{n}" for n in range(90))]
VISITOR_IDS = [
    None,
    "",
    "v1",
    "V1",
    "v1 ",
    "v|2025-01-01",
    "𝒗",
    "ｖ",
    *(f"p{n}" for n in range(12)),
]
EXPERIMENTS = [None, "", "cart", "Cart", "größe", "größe"]
VARIATIONS = [None, "", "a", "b", "𝒂", "ａ"]
BROWSER_USER_AGENTS = [None, "", " ", "Mozilla/5.0 Lumora/120.0", "x" * 5_000 + " tail"]
USER_AGENTS = [
    *BROWSER_USER_AGENTS,
    "Googlebot/2.1",
    "GOOGLEBOT/2.1",
    " googlebot/2.1",
    "\bgooglebot\b",
    "ébot/1.0",
    "my_bot/1.0",
    "bot\n",
    "𝒃 bot",
    "ｂ bot",
    "Screaming\vFrog",
    "Screaming\tFrog",
    "HeadlessChrome/120 curl/8",
    "MJ12bot/1.4",
    "petalbot9",
    "Google-Read Aloud",
    "google-read-aloud",
    "tool/1.0\n",
    "tool/1.0",
    "it's \\ ${odd}",
    "y" * 5_000 + " spider",
]
REFERERS = [
    None,
    "",
    *["https://shop.example/"] * 8,
    "HTTPS://Translate.Google.com:443/x",
    "https://shop-example.translate.goog/",
    "https://shop.example/?from=translate.bing.com",
    "file:///googleweblight",
    " https://translatetheweb.com",
    "translateXgoog",
]
TIMESTAMPS = [
    None,
    parse_utc("1969-12-31 23:59:59.999999"),
    parse_utc("2024-10-29 23:59:59.999999"),
    parse_utc("2024-10-30 00:00:00"),
    parse_utc("2024-11-30 23:59:59.999999"),
    parse_utc("2024-12-01 00:00:00"),
    parse_utc("2025-03-09 09:45:00"),
    parse_utc("2025-03-09 10:15:00"),
    parse_utc("2025-03-09 10:45:00.000001"),
    parse_utc("2025-06-15 23:59:59.999999"),
    parse_utc("2025-06-16 00:00:00"),
    parse_utc("2025-07-31 23:59:59.999999"),
    parse_utc("2025-08-01 00:00:00"),
    parse_utc("2025-10-29 23:59:59.999999"),
    parse_utc("2025-10-30 00:00:00"),
    parse_utc("2031-01-01 00:00:00"),
]
ARRIVAL_TIMES = [
    parse_utc("2025-01-01 00:00:00"),
    parse_utc("2025-01-01 09:00:00"),
    parse_utc("2025-09-01 18:00:00"),
]
EXPORT_DATES = [
    date(2024, 10, 29),
    date(2024, 10, 30),
    date(2025, 5, 1),
    date(2025, 10, 29),
    date(2025, 10, 30),
]
ACCOUNT_IDS = ["7001", "7001", "7001", "70011", "07001"]
EVENT_NAMES = [
    *(None, "", "purchase", "purchase", "Purchase", "unknown"),
    *("a/b=c", "a+b %41", "*{x}?", "_x", "..", "ä" * 40, "ä" * 41),
]

KEY_PREFIXES = [
    "v1/account_id=7001/type=decisions/date=2024-10-30/",
    "v1/account_id=7001/type=decisions/date=2024-10-30/retry/date=2023-01-01/",
    "v1/account_id=7001/type=decisions/date=2025-05-01/",
    "v1/account_id=7001/type=decisions/date=2025-10-29/",
    "v1/account_id=7001/type=decisions/date=2025-02-30/",
    "v1/account_id=7001/type=decisions/date=2025-5-1/",
    "v1/account_id=70011/type=decisions/date=2025-05-01/",
    "v1/account_id=7001/type=decisions-rerun/date=2025-05-01/",
    "v1/account_id=7001/type=events/date=2025-05-01/event=a b=c/",
    "v1/account_id=7001/type=events/date=2025-05-01/event=/",
    f"v1/account_id=7001/type=events/date=2025-05-01/event={'𝒆' * 50}1/",
    f"v1/account_id=7001/type=events/date=2025-05-01/event={'𝒆' * 50}2/",
    "v1/account_id=/type=/date=/",
    "v1/account_id=7001/type=decisions/date=2025-05-01",
    "decision_events/2024/10/30/",
    "decision_events/2025/02/29/",
    "decision_events/2025/10/30/20250101/",
    "legacy_dump/2023-01-01_2025_03/04-20250304/",
    "legacy_dump/120250302/202503021/2025-19-01/",
    "legacy_dump/2025/01/02/xdate=1/",
]
KEY_FILE_NAMES = [
    "",
    "a.parquet",
    "b.parquet",
    "c.PARQUET",
    "a.parquet.crc",
    ".parquet",
]

RULES = [
    (70, "user_agent", r"^[a-z]+/[0-9.]+$", "tool", date(2025, 7, 1)),
    (-5, "referer", r"^https?://[^/]*translat", "proxy", date(2025, 6, 30)),
    (2**40, "user_agent", r"\bbot\b", "it's generic", date(2024, 1, 1)),
    (10, "user_agent", r"(google|mj12)?bot/", "named", date(2025, 8, 1)),
    (20, "user_agent", r"googlebot/2", "named", date(2024, 1, 1)),
    (30, "user_agent", r"never", "dead", date(2024, 1, 1)),
    (40, "user_agent", r"^$", "", date(2025, 9, 1)),
    (50, "user_agent", r"'s \\ \$\{odd|[&]", "quoted\\", date(2024, 1, 1)),
]

PAGES = [
    None,
    "",
    "<p>abtest</p>",
    '<script src="/abtest.js"></script><p>é𝒆</p><script>ABTest()</script><script src=/app.js></script>',
    '<!-- <script src="/abtest.js"></script> --><textarea><script>abtest</script></textarea>',
    "<script>abtest(",
    '<script src="/abtest.js',
]

FEED_FILES = ["a b.jsonl", "b.jsonl.gz"]
FEED_LINES = [
    json.dumps(
        {
            "event_uuid": " a\tb ",
            "event_timestamp": 1_735_689_599_999_999,
            "referer": "é𝒆",
        }
    ),
    json.dumps(
        {
            "event_timestamp": -1,
            "nested": {"event_uuid": "inner", "event_timestamp": "x"},
        }
    ),
    json.dumps({"event_timestamp": 2**63 - 1, "EVENT_UUID": "other case"}),
    *('{"event_timestamp": null}', " {} ", "{}", "", " \t"),
    *(
        '{"event_timestamp": "1"}',
        '{"event_timestamp": 1.0}',
        '{"event_uuid": "cut',
        "[{}]",
        "null",
        "{} {}",
    ),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case records for every table, keyed by table name."""
    rng = Random(seed)

    def sample_records(count: int, **pools: list) -> list[dict]:
        return [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    def with_duplicates(records: list[dict]) -> list[dict]:
        return records + rng.choices(records, k=len(records) // 5)

    def with_row_ids(column: str, records: list[dict]) -> list[dict]:
        return [{column: row_id, **record} for row_id, record in enumerate(records)]

    hit_pools = {
        "event_uuid": IDS,
        "ts": TIMESTAMPS,
        "received_at": ARRIVAL_TIMES,
        "visitor_id": VISITOR_IDS,
        "user_agent": USER_AGENTS,
        "referer": REFERERS,
        "account_id": ACCOUNT_IDS,
        "export_date": EXPORT_DATES,
    }
    decision_pools = {
        **hit_pools,
        "experiment_key": EXPERIMENTS,
        "variation_key": VARIATIONS,
        "visitor_attrs": [None, [], [None, {"name": "plan", "value": None}]],
        "batch_id": [None, *range(60)],
        "export_kind": ["decisions"] * 4 + ["decisions-rerun"],
    }
    event_pools = {
        **hit_pools,
        "event_name": EVENT_NAMES,
        "revenue": [None, None, 5],
        "device": [None, {"locale": "de"}],
    }
    human_pools = {
        "visitor_id": ["h1", "h2", "h3", "h4"],
        "user_agent": BROWSER_USER_AGENTS,
    }
    decisions = with_duplicates(
        sample_records(400, **decision_pools)
        + sample_records(20, **decision_pools | human_pools)
    )
    events = sample_records(300, **event_pools) + sample_records(
        30, **event_pools | human_pools | {"visitor_id": ["h1", "h2", "stranger"]}
    )

    sizes = [0, 1, 99_999_999, 100_000_000, 3_000_000_000]
    object_keys = sorted(
        {prefix + name for prefix in KEY_PREFIXES for name in KEY_FILE_NAMES}
    )
    completed_partitions = [
        ("7001", "decisions", day) for day in [*EXPORT_DATES[:3], date(2025, 5, 2)]
    ]
    completed_partitions += [
        ("70011", "decisions", EXPORT_DATES[3]),
        ("7001", "decisions-rerun", EXPORT_DATES[3]),
    ]

    request_pools = {
        "ts": [
            parse_utc("2025-07-31 23:59:30") + timedelta(seconds=n)
            for n in (0, 29.999999, 30, 59.999999, 60)
        ],
        "client_addr": [None, "", "v1", "192.0.2.1", "192.0.2.1"],
        "visitor_id": VISITOR_IDS[:6],
        "user_agent": USER_AGENTS,
        "referer": REFERERS,
        "bot_score": [None, 1, 29, 30, 99],
        "verified_bot": [None, True, False],
        "url_path": ["/", "/abtest/a.js", "/ABTest", "/xabtest", "/%61btest"],
        "url_query": [None, "", "lib=abtest", "lib=ABTEST"],
    }
    high_cardinality_pools = {
        "client_addr": [f"192.0.2.{n}" for n in range(2, 60)],
        "visitor_id": VISITOR_IDS[6:],
    }
    responses = sample_records(
        120,
        request_id=[-1, *range(40)],
        responded_at=ARRIVAL_TIMES,
        content_type=[None, "text/html", "text/html; charset=utf-8", "TEXT/HTML"],
        html=PAGES,
    )
    attempts = sample_records(
        400,
        run_id=range(30),
        object_key=[*object_keys, "gone"],
        size_bytes=[None, *sizes],
        outcome=["loaded", "skipped", "failed"],
        attempted_at=ARRIVAL_TIMES,
    )
    reviews = sample_records(
        80,
        user_agent=USER_AGENTS[1:],
        is_bot=[None, True, False],
        reviewed_at=ARRIVAL_TIMES,
    )
    feed = [
        {"file_name": name, "line_text": line}
        for name in FEED_FILES
        for line in FEED_LINES
    ]
    rule_columns = ("rule_id", "rule_field", "rule_pattern", "bot_family", "added_on")
    event_dates = [ts and ts.date() for ts in TIMESTAMPS]
    marker_template = "v1/account_id={}/type={}/date={}/_SUCCESS"
    return {
        "decision_log": decisions,
        "decision_canon": with_duplicates(
            rng.sample(decisions, 40) + sample_records(20, **decision_pools)
        ),
        "event_log": with_duplicates(events),
        "decision_feed": with_row_ids("line_id", feed),
        "control_counts": sample_records(
            60,
            batch_id=[None, *range(70)],
            event_date=event_dates,
            expected_rows=[None, 0, 3, 6],
        ),
        "export_objects": [
            {
                "object_key": key,
                "size_bytes": rng.choice(sizes),
                "modified_at": ARRIVAL_TIMES[0],
            }
            for key in object_keys
        ],
        "day_markers": [
            {
                "marker_key": marker_template.format(*partition),
                "written_at": ARRIVAL_TIMES[0],
            }
            for partition in completed_partitions
        ],
        "load_ledger": with_row_ids("attempt_id", attempts),
        "edge_requests": with_duplicates(
            with_row_ids(
                "request_id",
                sample_records(300, **request_pools)
                + sample_records(90, **request_pools | high_cardinality_pools),
            )
        ),
        "edge_responses": with_row_ids("response_id", responses),
        "agent_reviews": with_row_ids("review_id", reviews),
        "bot_rules": [dict(zip(rule_columns, rule)) for rule in RULES],
    }
