"""Test connected components and bot farm detection against a reference breadth-first search."""

from collections import defaultdict
from random import Random

from tests.support import to_multiset, query_duckdb
from trafficlens.functions.columns import create_local_df
from trafficlens.operators import components
from trafficlens.plans.discovery import bot_farm_components
from trafficlens.plans.shared_sql import IS_SCORE_BOT
from trafficlens.session import scoped_settings

SMALL_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def find_reference_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    all_components, unvisited = set(), set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        all_components.add(frozenset(component))
    return all_components


def test_graph_split_across_tasks_converges_in_few_iterations(spark, monkeypatch):
    rng = Random(1)
    chain = [(f"c{n:05}", f"c{n + 1:05}") for n in range(3_000)]
    star = [("hub", f"s{n}") for n in range(2_000)]
    sparse = [
        (f"r{rng.randrange(1_500)}", f"r{rng.randrange(1_500)}") for _ in range(800)
    ]
    edges = [*chain, *star, *sparse, ("alone", "alone"), ("", "hub")]
    contract_calls = []
    original_contract = components._contract
    monkeypatch.setattr(
        components,
        "_contract",
        lambda *args: contract_calls.append(1) or original_contract(*args),
    )

    with scoped_settings(spark, SMALL_TASKS_CONF):
        edges_df = create_local_df(spark, edges, "a string, b string")
        labels = components.connected_components(edges_df, chunk_edges=100).collect()

    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert len(labels) == len(dict(labels))
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_reference_components(edges)
    assert 2 < len(contract_calls) < 25


def test_bot_farm_components_match_reference(spark, data_dir):
    query = f"""SELECT visitor_id, client_addr FROM edge_requests
                    WHERE {IS_SCORE_BOT} AND visitor_id <> '' AND client_addr <> ''"""
    pairs = query_duckdb(data_dir, query)
    edges = [(("visitor", visitor), ("address", address)) for visitor, address in pairs]
    expected = []
    for component in find_reference_components(edges):
        visitors = [
            node_id for node_type, node_id in component if node_type == "visitor"
        ]
        expected += [
            (visitor, min(visitors), len(visitors), len(component) - len(visitors))
            for visitor in visitors
        ]
    assert to_multiset(bot_farm_components(spark, data_dir)) == to_multiset(expected)
