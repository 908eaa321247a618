"""Tests for the graph algorithms against brute force, on graphs that need many iterations."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from corpledger.operators import graph, ownership
from corpledger.plans.catalog import build_duckdb_sql
from corpledger.plans.ownership.queries import approx_control_reach
from tests.support import data_dir, make_df, collect_sorted_rows, run_sql


def build_test_graph():
    """Build a long chain, a long cycle, chained cycles, a hub, a self-loop and a random subgraph."""
    rng = random.Random(7)
    edges = {(n, n + 1) for n in range(24)}
    edges |= {(100 + n, 100 + (n + 1) % 14) for n in range(14)} | {
        (24, 100),
        (105, 200),
    }
    for base in range(200, 212, 3):
        edges |= {
            (base, base + 1),
            (base + 1, base),
            (base + 1, base + 2),
            (base + 2, base + 3),
        }
    edges |= {(300, 301 + n) for n in range(60)} | {(400, 400)}
    edges |= {(rng.randrange(500, 540), rng.randrange(500, 540)) for _ in range(60)}
    node_ids = rng.sample(range(1000), 1000)
    return sorted((f"{node_ids[a]:03d}", f"{node_ids[b]:03d}") for a, b in edges)


EDGES = build_test_graph()
NODES = sorted({node for edge in EDGES for node in edge})
# So many paths pass through the hub that self-joining the edges would multiply the row count.
HUB_EDGES = [
    edge for n in range(60) for edge in ((f"in-{n}", "hub"), ("hub", f"out-{n}"))
]


def compute_distances(source, edges):
    distances, frontier = {source: 0}, {source}
    while frontier:
        depth = max(distances.values()) + 1
        frontier = {b for a, b in edges if a in frontier and b not in distances}
        distances |= dict.fromkeys(frontier, depth)
    return distances


@pytest.fixture(scope="module")
def edges(spark):
    return make_df(spark, "src string, dst string", *EDGES)


@pytest.mark.parametrize("extra", [[], HUB_EDGES], ids=["doubling", "step by step"])
def test_shortest_distances_from_every_node(spark, extra):
    edges = make_df(spark, "src string, dst string", *EDGES, *extra).withColumn(
        "weight", lit(1)
    )
    seeds = make_df(
        spark, "node string, origin string, value int", *((n, n, 0) for n in NODES)
    )
    distances = graph.propagate(
        seeds, edges, F.min, expr("value + weight"), by=["origin"]
    )
    expected = sorted(
        (n, *item)
        for n in NODES
        for item in compute_distances(n, EDGES + extra).items()
    )
    assert collect_sorted_rows(distances, "origin", "node", "value") == expected


def test_propagation_converges_on_very_long_chain(spark):
    edges = spark.range(3000).selectExpr("id AS src", "id + 1 AS dst", "1 AS weight")
    seeds = make_df(spark, "node bigint, value int", (0, 0))
    distances = graph.propagate(seeds, edges, F.min, expr("value + weight"))
    assert collect_sorted_rows(distances) == [(n, n) for n in range(3001)]


def test_sums_each_path_once_when_path_doubling_stops_early(spark):
    branches = range(40)
    chain_edges = [(f"s{n}", f"s{n + 1}") for n in range(2)]
    edge_list = (
        [(f"in{n}", "s0") for n in branches]
        + chain_edges
        + [("s2", f"out{n}") for n in branches]
    )
    edge_list += [("out0", "tail0"), *((f"tail{n}", f"tail{n + 1}") for n in range(5))]
    edges = make_df(spark, "src string, dst string", *edge_list).withColumn(
        "weight", lit(1.0)
    )
    nodes = {node for edge in edge_list for node in edge}
    seeds = make_df(
        spark, "node string, value double", *((node, 1.0) for node in nodes)
    )
    totals = graph.propagate(
        seeds, edges, F.sum, expr("value * weight"), graph.FRACTION_WEIGHTS
    )
    reachable = [compute_distances(node, edge_list) for node in nodes]
    assert collect_sorted_rows(totals) == sorted(
        (n, sum(n in distances for distances in reachable)) for n in nodes
    )


def test_connected_components(edges):
    undirected_edges = EDGES + [(b, a) for a, b in EDGES]
    labels = dict(
        collect_sorted_rows(graph.connected_components(edges), "node", "component")
    )
    assert sorted(labels) == NODES
    for node in NODES:
        assert {n for n in NODES if labels[n] == labels[node]} == set(
            compute_distances(node, undirected_edges)
        )


def test_cyclic_components(edges):
    reachable = {node: compute_distances(node, EDGES) for node in NODES}
    scc_by_node = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in NODES
    }
    expected = [
        (n, min(scc))
        for n, scc in scc_by_node.items()
        if len(scc) > 1 or (n, n) in EDGES
    ]
    assert collect_sorted_rows(graph.find_cyclic_components(edges)) == expected


def test_effective_ownership_sums_over_exponentially_many_paths(spark):
    edge_list = [
        (f"{n}{a}", f"{n + 1}{b}", 0.5) for n in range(14) for a in "ab" for b in "ab"
    ]
    edges = make_df(
        spark,
        "parent_number string, company_number string, min_share double",
        *edge_list,
    )
    controllers = make_df(
        spark,
        "company_number string, natures array<string>, status string",
        ("0a", ["shares-75-to-100"], "verified"),
        ("0b", ["shares-25-to-50"], "overdue"),
    )
    shares = ownership.compute_effective_ownership(edges, controllers)
    assert collect_sorted_rows(shares.filter("company_number = '14a'")) == [
        ("14a", 0.5, 0.125)
    ]


def test_reach_estimate_is_exact_for_typical_group_sizes(spark):
    folder = data_dir("sf0.01")
    expected = run_sql(
        "SELECT control_id, via_number, status, count(*) "
        f"FROM ({build_duckdb_sql('ultimate_controllers')}) WHERE status <> 'verified' GROUP BY ALL",
        folder,
    )
    assert collect_sorted_rows(
        approx_control_reach(spark, folder)
    ) == collect_sorted_rows(expected)


def test_reach_estimate_is_within_tolerance_for_large_group_with_cycle(spark):
    subsidiaries = [
        (parent, str(n)) for n in range(20_000) for parent in ("a", "b")[: 1 + n % 2]
    ]
    edges = make_df(
        spark,
        "parent_number string, company_number string",
        ("a", "b"),
        ("b", "a"),
        *subsidiaries,
    )
    controllers = make_df(
        spark,
        "role_id bigint, company_number string, status string",
        (1, "b", "pending"),
        (2, "7", "overdue"),
    )
    reach = dict(
        collect_sorted_rows(
            ownership.estimate_control_reach(edges, controllers), "control_id", "reach"
        )
    )
    assert reach == {1: pytest.approx(20_002, rel=0.05), 2: 1}
