import random

import numpy as np
import pytest

from playledger.operators import graph
from tests.builders import make_df
from tests.compare import collect_sorted_rows

EDGES_SCHEMA = "source int, target int"
WEIGHTED_EDGES_SCHEMA = "left int, right int, weight int"


def nodes(spark, count):
    return make_df(spark, "node int", [(node,) for node in range(count)])


def test_pagerank_matches_power_iteration_with_sharded_hub(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_SHARD", 3)
    num_nodes, rng = 30, np.random.default_rng(1)
    weights = rng.integers(1, 5, (num_nodes, num_nodes)) * (
        rng.random((num_nodes, num_nodes)) < 0.05
    )
    weights[0, 1:-1], weights[-1], weights[:, -1] = 2, 0, 0
    edges = [
        (int(source), int(target), int(weights[source, target]))
        for source, target in np.argwhere(weights)
    ]

    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(5):
        expected = 0.15 / num_nodes + 0.85 * expected @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )
    scores_df = graph.pagerank(
        nodes(spark, num_nodes),
        make_df(spark, f"{EDGES_SCHEMA}, weight int", edges),
        iterations=5,
    )
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        expected, rel=1e-12
    )


def test_connected_components_handles_long_chains_cycle_and_singleton(spark):
    shuffled = random.Random(1).sample(range(200), 200)
    groups = [
        shuffled[:120],
        sorted(shuffled[120:190]),
        [*shuffled[190:199], shuffled[190]],
        [shuffled[199]] * 2,
    ]
    edges = [edge for group in groups for edge in zip(group, group[1:])]
    components_df = graph.connected_components(
        nodes(spark, 200), make_df(spark, EDGES_SCHEMA, edges)
    )
    assert collect_sorted_rows(components_df) == sorted(
        {(node, min(group)) for group in groups for node in group}
    )


def make_undirected_edges(spark):
    edges = [(0, 3), (1, 3), (2, 3), (3, 4), (3, 5), (4, 5), (4, 6), (5, 6), (7, 8)]
    return graph.symmetrize_edges(make_df(spark, EDGES_SCHEMA, edges))


def test_label_propagation_uses_majority_vote(spark):
    seeds_df = make_df(
        spark, "node int, label int", [(0, 10), (1, 20), (2, 20), (2, 30)]
    )
    assert collect_sorted_rows(
        graph.propagate_labels(seeds_df, make_undirected_edges(spark))
    ) == [(3, 20, 1), (4, 20, 2), (5, 20, 2), (6, 20, 3)]


def test_shortest_paths_breaks_ties_by_lowest_predecessor_id(spark):
    expected = [(1, 3, 2), (2, 3, 2), (3, 0, 1), (4, 3, 2), (5, 3, 2), (6, 4, 3)]
    assert (
        collect_sorted_rows(
            graph.shortest_paths(nodes(spark, 1), make_undirected_edges(spark))
        )
        == expected
    )


def test_bipartite_communities_separates_groups_with_shared_hubs(spark):
    groups = [range(4), range(4, 8), range(8, 12)]
    edges = [(left, right, 10) for group in groups for left in group for right in group]
    edges += [(node, 99, 10) for node in range(12)] + [
        (99, node, 10) for node in range(12)
    ]
    for labels_df in graph.bipartite_communities(
        make_df(spark, WEIGHTED_EDGES_SCHEMA, edges)
    ):
        assert collect_sorted_rows(labels_df.filter("node < 99")) == [
            (node, group[0]) for group in groups for node in group
        ]


def test_bipartite_communities_converges_to_local_modularity_optimum(spark):
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 9, (40, 60)) * (rng.random((40, 60)) < 0.2)
    edges = [
        (int(left), int(right), int(weights[left, right]))
        for left, right in np.argwhere(weights)
    ]
    left_labels, right_labels = (
        np.array(collect_sorted_rows(labels_df))[:, 1]
        for labels_df in graph.bipartite_communities(
            make_df(spark, WEIGHTED_EDGES_SCHEMA, edges)
        )
    )
    modularity_matrix = weights * weights.sum() - np.outer(
        weights.sum(axis=1), weights.sum(axis=0)
    )
    for matrix, labels, neighbour_labels in [
        (modularity_matrix, left_labels, right_labels),
        (modularity_matrix.T, right_labels, left_labels),
    ]:
        gains = matrix @ (neighbour_labels[:, None] == np.arange(60))
        assert (gains[np.arange(len(labels)), labels] == gains.max(axis=1)).all()
