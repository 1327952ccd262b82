import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tarnhouse.operators.graphs import EDGES_PER_TASK, connected_components
from tarnhouse.operators.reach import BROADCAST_THRESHOLD, summarise_ancestors
from tarnhouse.sources.literals import create_literal_df
from tests.comparing import values

EDGE_SCHEMA = "source string, target string"


def bfs_distances(edges):
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    for source in list(successors):
        visited, frontier, hops = set(), successors[source], 1
        while frontier:
            yield from ((source, target, hops) for target in frontier)
            visited |= frontier
            frontier, hops = {
                successor for node in frontier for successor in successors[node]
            } - visited, hops + 1


def make_edge_case_graph():
    rng = random.Random(5)
    chain_nodes = [f"chain{i:03d}" for i in rng.sample(range(70), 70)]
    hub_edges = [(f"fan{i}", "hub") for i in range(100)]
    random_edges = [
        (f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(70)
    ]
    return [
        *pairwise(chain_nodes),
        *hub_edges,
        *random_edges,
        ("x", "y"),
        ("y", "x"),
        ("x", "y"),
        ("self", "self"),
    ]


def assert_ancestors_match_bfs(spark, edges, nodes, broadcast_size):
    distances_by_target = defaultdict(dict)
    for source, target, hops in bfs_distances(edges):
        distances_by_target[target][source] = hops
    expected = []
    for node, distances in sorted(distances_by_target.items()):
        ancestor_hops = [hops for source, hops in distances.items() if source != node]
        expected.append(
            (
                node,
                len(ancestor_hops),
                max(ancestor_hops, default=0),
                node in distances,
                min(distances),
            )
        )
    summary_df = summarise_ancestors(
        create_literal_df(spark, edges, "source long, target long"),
        nodes,
        broadcast_size,
    )
    assert sorted(summary_df.collect()) == expected


def test_ancestors_match_bfs_for_chains_hubs_and_cycles(spark):
    node_ids = {
        name: i
        for i, name in enumerate(
            sorted({name for edge in make_edge_case_graph() for name in edge})
        )
    }
    edges = [
        (node_ids[source], node_ids[target])
        for source, target in make_edge_case_graph()
    ]
    assert_ancestors_match_bfs(spark, edges, len(node_ids), BROADCAST_THRESHOLD)


def test_ancestors_match_bfs_above_broadcast_threshold(spark):
    rng = random.Random(1)
    layered_edges = [
        (node, node // 50 * 50 + 50 + rng.randrange(50))
        for node in range(150)
        for _ in range(2)
    ]
    assert_ancestors_match_bfs(
        spark, [*layered_edges, (63, 63), (200, 255), (255, 200)], 256, broadcast_size=0
    )


def test_long_cycle_is_fully_traversed(spark):
    cycle_df = spark.range(1500).selectExpr("id AS source", "(id + 1) % 1500 AS target")
    assert summarise_ancestors(cycle_df, 1500).drop("node").distinct().collect() == [
        (1499, 1499, True, 0)
    ]


@pytest.mark.parametrize("links_per_task", [20, EDGES_PER_TASK])
def test_connected_components_match_bfs_regardless_of_task_count(spark, links_per_task):
    edges = make_edge_case_graph()
    roots = {}
    for source, target, _ in bfs_distances(
        edges + [(target, source) for source, target in edges]
    ):
        roots[source] = min(roots.get(source, source), target)

    components_df = connected_components(
        create_literal_df(spark, edges, EDGE_SCHEMA), links_per_task
    )
    assert values(components_df, "node", "root") == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_empty_edge_list_returns_no_rows(spark):
    empty_df = create_literal_df(spark, [], EDGE_SCHEMA)
    assert_ancestors_match_bfs(spark, [], 0, BROADCAST_THRESHOLD)
    assert_ancestors_match_bfs(spark, [], 3, BROADCAST_THRESHOLD)
    assert connected_components(empty_df).isEmpty()
