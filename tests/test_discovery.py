"""Tests that clustering and pattern proposals recover seeded bot families. All user agents are synthetic."""

import re
from collections import defaultdict
from datetime import date
from random import Random
from statistics import fmean
from zlib import crc32

import pytest

from tests.support import parse_utc, to_multiset, query_duckdb, write_tables
from trafficlens.plans.discovery import cluster_unlabelled_agents, propose_bot_patterns
from trafficlens.plans.shared_sql import EXTENDED_FAMILY, TRAFFIC

BROWSER_UA_TEMPLATE = (
    "Mozilla/5.0 (Pocketos {n}; {device}) Mobile Tessel/610.4 Lumora/{n}.0"
)

# Family -> (user agent template, is_bot, hit count).
SYNTHETIC_AGENTS = {
    "people": (BROWSER_UA_TEMPLATE, False, 1_500),
    "glimmer": ("Glimmer-Gatherer/{n}.1 job/{job}", True, 120),
    "quartz": ("Quartz Bot/{n} (+https://{device}.example/{job})", True, 60),
    "lurker": (BROWSER_UA_TEMPLATE + " Lurker/{n}", True, 30),
    "known": ("Known-Monitor/{n}", True, 40),
}


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write synthetic tables and return their directory and a mapping of lowercased user agent to family."""
    rng, hits, family_by_agent = Random(5), [], {}
    for family, (template, _, count) in SYNTHETIC_AGENTS.items():
        for _ in range(count):
            device = rng.choice(["Nimbra", "Okari", "Pelto"])
            job = f"{rng.getrandbits(32):08x}"
            agent = template.format(n=rng.randrange(40), device=device, job=job)
            family_by_agent[agent.lower()] = family
            hits.append(
                {"ts": parse_utc("2025-01-01"), "visitor_id": job, "user_agent": agent}
            )
    reviews = [
        {
            "review_id": n,
            "user_agent": agent,
            "is_bot": SYNTHETIC_AGENTS[family][1] != (n % 25 == 0),
        }
        | {"reviewed_at": parse_utc("2025-01-02")}
        for n, (agent, family) in enumerate(family_by_agent.items())
    ]
    rule = {
        "rule_id": 7,
        "rule_field": "user_agent",
        "rule_pattern": "known",
        "bot_family": "known",
    }
    rule["added_on"] = date(2025, 1, 1)
    tables = {"event_log": hits, "agent_reviews": reviews, "bot_rules": [rule]}
    return write_tables(tmp_path_factory.mktemp("planted"), **tables), family_by_agent


def test_each_bot_family_forms_one_pure_cluster_with_matching_keyword(spark, planted):
    data_dir, family_by_agent = planted
    clusters = defaultdict(set)
    for row in cluster_unlabelled_agents(spark, data_dir).collect():
        clusters[row.cluster_id, row.keyword].add(family_by_agent[row.user_agent])
    assert all(len(members) == 1 for members in clusters.values())
    bot_clusters = sorted(
        (keyword, *members)
        for (_, keyword), members in clusters.items()
        if members != {"people"}
    )
    assert bot_clusters == sorted(
        (family, family) for family in SYNTHETIC_AGENTS if family != "people"
    )


def test_every_unlabelled_agent_is_in_one_cluster(spark, data_dir):
    query = f"""
        SELECT ua, count(*), count(DISTINCT visitor_month) FROM {TRAFFIC}
        WHERE ua <> '' AND coalesce({EXTENDED_FAMILY} = 'other-bot-generic', true) GROUP BY 1"""
    rows = cluster_unlabelled_agents(spark, data_dir).collect()
    assert to_multiset(row[-3:] for row in rows) == to_multiset(
        query_duckdb(data_dir, query)
    )
    hits_by_cluster = defaultdict(list)
    for row in rows:
        hits_by_cluster[row.cluster_id].append(row.hits)
    for row in rows:
        hit_counts = hits_by_cluster[row.cluster_id]
        assert (row.cluster_agents, row.cluster_hits) == (
            len(hit_counts),
            sum(hit_counts),
        )


def test_proposes_one_pattern_per_unmatched_bot_family(spark, planted):
    data_dir, _ = planted
    proposals = (
        propose_bot_patterns(spark, data_dir)
        .select("rule_id", "rule_pattern", "new_hits")
        .collect()
    )
    assert proposals == [(8, "glimmer", 120), (9, "quartz", 60), (10, "lurker", 30)]
    assert propose_bot_patterns(spark, data_dir, count=1).count() == 1


def test_rejected_candidate_does_not_count_toward_limit_or_coverage(spark, tmp_path):
    """The token "glimm" occurs only in bot agents, but as a pattern it also matches the human agent "glimmering"."""
    specs = {
        "glimm quartz": (True, 30),
        "glimm": (True, 40),
        "glimmering": (False, 90),
        "quartz": (True, 20),
    }
    agents = [
        (f"{name}/{n}", is_bot)
        for name, (is_bot, count) in specs.items()
        for n in range(count)
    ]
    hits = [{"ts": parse_utc("2025-01-01"), "user_agent": agent} for agent, _ in agents]
    reviews = [{"user_agent": agent, "is_bot": is_bot} for agent, is_bot in agents]
    proposals_df = propose_bot_patterns(
        spark, write_tables(tmp_path, event_log=hits, agent_reviews=reviews), count=1
    )
    (rule,) = proposals_df.collect()
    assert (
        rule.rule_id,
        rule.rule_pattern,
        rule.new_hits,
        rule.held_out_precision,
    ) == (1, "quartz", 50, 1)


def test_proposal_metrics_match_review_labels(spark, data_dir):
    query = """SELECT lower(user_agent), last(is_bot ORDER BY reviewed_at, review_id)
                   FROM agent_reviews WHERE is_bot IS NOT NULL GROUP BY 1"""
    labels = query_duckdb(data_dir, query)
    for row in propose_bot_patterns(spark, data_dir).collect():
        pattern = re.compile(row.rule_pattern, re.ASCII)
        matches = [
            (crc32(agent.encode()) % 4 == 0, is_bot)
            for agent, is_bot in labels
            if pattern.search(agent)
        ]
        train, holdout = (
            [is_bot for held_out, is_bot in matches if held_out == split]
            for split in (False, True)
        )
        assert (row.held_out_agents, row.held_out_precision) == (
            len(holdout),
            fmean(holdout) if holdout else None,
        )
        assert (row.true_positives, row.false_positives) == (
            train.count(True),
            train.count(False),
        )
        assert row.rule_precision >= 0.8
        assert pattern.search(row.example)
